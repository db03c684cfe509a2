"""An exact n-gram Jaccard self-join by vertical partitioning (Rong et al., ICDE 2017).

The global shingle order is partitioned into *fragments*, which split every set into *segments*. The
overlap of two sets is counted per fragment and summed per pair. Lossless filters prune candidate
pairs, so that shared passages and duplicate groups are never expanded into all pairs:

1. A document is pruned if its leading fragments alone contain more corpus-unique shingles than the
   threshold allows. For most of a corpus, only these fragments are ever shuffled.
2. Documents with identical sets are deduplicated into one *node*.
3. Matching nodes must share one of their rarest shingles, early enough in both sets to still reach
   the threshold (the prefix and position filters of Xiao et al., WWW 2008).
4. Nodes already in the same component are not compared. Each node is first compared with the best
   candidate for each of its rare shingles, which connects a near-duplicate group with linear work.

Shingles are compared by 64-bit hashes and whole sets by 128-bit fingerprints.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count,
    explode,
    get,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from staylens.llm.columns import wrap_rows, content_hash, unwrap_rows
from staylens.llm.ragged import (
    lengths_to_bounds,
    count_marked,
    from_lists,
    matrix_to_lists,
    parent_indices,
    local_indices,
    to_lists,
)
from staylens.llm.shingles import (
    iter_text_blocks,
    hash_range_index,
    shingle_sets,
    map_blocks_with_frequencies,
)
from staylens.llm.words import mix_bits
from staylens.operators.components import connected_components, with_component
from staylens.operators.lookup import broadcast_if_few, look_up, never_broadcast
from staylens.storage.workspace import Passes

# Candidate pairs left after the initial comparisons are verified in passes. The first pass budgets
# about this many comparisons per posting, and each later pass multiplies the budget by this factor.
MEETING_GROWTH = 4
_LOTS = 2**20


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their ``width``-word shingle sets have Jaccard similarity >= ``percent``."""

    width: int = 5
    percent: int = 80
    fragments: int = 8

    def __post_init__(self):
        if not (self.width > 0 and 0 < self.percent <= 100 and self.fragments > 0):
            raise ValueError(
                "width and fragments must be positive, and percent from 1 to 100"
            )

    @property
    def leading_fragments(self) -> int:
        """Number of prefix fragments, sized to hold nearly twice the allowed unshared shingles."""
        return min(self.fragments, max(1, self.fragments * (100 - self.percent) // 50))

    def spare(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum number of a set's shingles that a matching set can lack."""
        return sizes * (100 - self.percent) // 100

    def reach(self, sizes: np.ndarray, overlaps: np.ndarray) -> np.ndarray:
        """Return the maximum size of a matching set for the given sizes and overlaps."""
        return overlaps * (100 + self.percent) // self.percent - sizes


@dataclass(frozen=True)
class NearDuplicateResult:
    """The result of a similarity self-join.

    ``documents`` has one row per input row: the key, ``n_shingles`` and ``component_id``, the
    smallest key in its connected component. ``links`` has the ``similarity`` of sets ``one`` and
    ``other``, each identified by its smallest key. ``members`` gives that ``representative`` for
    every document that has a duplicate or an edge, and for some others.
    """

    documents: DataFrame
    links: DataFrame
    members: DataFrame
    _grouped: DataFrame
    _identity: Column

    def keep_one_per_group(self, docs: DataFrame) -> DataFrame:
        """Deduplicate the join's input, keeping the document with the smallest key per component.

        Ties between rows with the same key and text are broken by the other columns.
        """
        rows = wrap_rows(docs, doc=self._identity)
        doc_counts = self._grouped.groupBy("doc", "keeper").count()
        with Passes("near-copies") as passes:
            duplicates = passes.keep(
                passes.add(doc_counts.filter("doc != keeper OR count > 1"))
            )
        deduplicated = rows.join(
            broadcast_if_few(duplicates.select("doc")), "doc", "anti"
        )
        tied_docs = duplicates.filter("doc = keeper").select("doc")
        if not tied_docs.isEmpty():
            tied_rows = rows.join(broadcast_if_few(tied_docs), "doc", "semi")
            canonical_row = min_by("row", content_hash(rows)).alias("row")
            deduplicated = deduplicated.unionByName(
                tied_rows.groupBy("doc").agg(canonical_row)
            )
        return unwrap_rows(deduplicated)


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    every_link: bool = False,
    key: str = "doc_id",
    text: str = "text",
) -> NearDuplicateResult:
    """Group near-duplicate documents into connected components.

    The components are always exact. By default, enough edges are returned to connect them. With
    ``every_link``, all edges between distinct sets are returned, which can be quadratic in the
    component size. The input is read twice, and once more if some rows share both key and text.

    Texts are split on ASCII whitespace, with A-Z lowercased, and are never truncated. A text
    shorter than the shingle width yields one shingle. A null, empty or blank text has no shingles
    and matches nothing. The threshold is inclusive. Repeated rows are treated like any other
    duplicates, and a null key is used as a component ID only if the component has no other key.
    Other columns are ignored, and empty input gives empty results.
    """
    identity = struct(
        isnull(key).alias("unnamed"),
        col(key).alias("key"),
        xxhash64(text).alias("version"),
    )
    texts = docs.select(identity.alias("doc"), col(text).cast("string").alias("text"))
    with Passes("jaccard") as passes:
        profiles = passes.keep(_profile_documents(texts, similarity, passes))
        candidates = profiles.filter("is_suspect")
        nodes = passes.add(_deduplicate_shingle_sets(candidates))
        sets = passes.add(_build_node_shingle_sets(texts, nodes, similarity))
        postings = passes.add(
            map_blocks_with_frequencies(
                sets.drop("cuts"),
                _sum_column(nodes, "size"),
                partial(_build_postings, similarity),
                "node bigint, size bigint, reach bigint, shingle bigint",
            )
        )
        links, components = _find_edges_and_components(
            postings, sets, similarity, every_link, passes
        )
        node_roots = with_component(
            passes.keep(nodes), "node", broadcast_if_few(components), "root"
        )
    canonical_docs = node_roots.groupBy("root").agg(F.min("doc").alias("keeper"))
    canonical_docs = look_up(node_roots, canonical_docs, ["root"]).select(
        "fingerprint", "keeper"
    )
    grouped = look_up(candidates, canonical_docs, ["fingerprint"])
    singletons = profiles.filter("NOT is_suspect").withColumn("keeper", col("doc"))
    documents = grouped.unionByName(singletons).select(
        col("doc.key").alias(key),
        col("size").alias("n_shingles"),
        col("keeper.key").alias("component_id"),
    )
    representatives = nodes.select(
        "node", "fingerprint", col("doc.key").alias("representative")
    )
    members = look_up(candidates, representatives, ["fingerprint"])
    return NearDuplicateResult(
        documents,
        _map_edges_to_representatives(links, representatives),
        members.select(col("doc.key").alias(key), "representative"),
        grouped,
        identity,
    )


def _map_edges_to_representatives(
    links: DataFrame, representatives: DataFrame
) -> DataFrame:
    for side in ("one", "other"):
        joined = look_up(
            links,
            representatives.select(col("node").alias(side), "representative"),
            [side],
        )
        links = joined.drop(side).withColumnRenamed("representative", side)
    return links.select("one", "other", "similarity")


def _sum_column(rows: DataFrame, name: str) -> int:
    return rows.agg(F.sum(name)).first()[0] or 0


def _profile_documents(
    texts: DataFrame, similarity: SimilarityConfig, passes: Passes
) -> DataFrame:
    """Compute each ``doc``'s ``size``, ``fingerprint`` and candidate flag (``is_suspect``)."""
    doc_type = texts.schema["doc"].dataType.simpleString()
    profile_schema = f"doc {doc_type}, size bigint, fingerprint binary"
    prefixes = passes.add(
        texts.mapInArrow(
            partial(_extract_prefix_shingles, similarity),
            f"{profile_schema}, block bigint, shingles array<bigint>",
        )
    )
    estimated_shingles = (
        _sum_column(prefixes, "size")
        * similarity.leading_fragments
        // similarity.fragments
    )
    flag_block = partial(_flag_candidates, similarity)
    profiles = map_blocks_with_frequencies(
        prefixes,
        estimated_shingles,
        flag_block,
        f"{profile_schema}, is_suspect boolean",
    )
    return passes.add(profiles, replacing=prefixes)


def _extract_prefix_shingles(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        shingles, bounds = shingle_sets(block["text"], similarity.width)
        in_prefix = (
            hash_range_index(shingles, similarity.fragments)
            < similarity.leading_fragments
        )
        yield pa.record_batch(
            {
                "doc": block["doc"],
                "size": np.diff(bounds),
                "fingerprint": _compute_fingerprints(shingles, bounds),
                "block": block["block"],
                "shingles": to_lists(
                    shingles[in_prefix],
                    lengths_to_bounds(count_marked(in_prefix, bounds)),
                ),
            }
        )


def _compute_fingerprints(shingles: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Compute a 128-bit fingerprint per set from two independent hash sums."""
    hashes = mix_bits(np.append(0, shingles).view(np.uint64))
    sums = np.column_stack(
        [np.diff(np.cumsum(mixed)[bounds]) for mixed in (hashes, mix_bits(hashes))]
    )
    packed = pa.Array.from_buffers(pa.binary(16), len(sums), [None, pa.py_buffer(sums)])
    return packed.cast(pa.binary())


def _flag_candidates(
    similarity: SimilarityConfig, rows: pa.Table, frequencies: np.ndarray
) -> pa.Table:
    sizes = rows["size"].to_numpy()
    unshared_counts = count_marked(frequencies == 1, from_lists(rows["shingles"])[1])
    is_candidate = pa.array((sizes > 0) & (unshared_counts <= similarity.spare(sizes)))
    return rows.select(["doc", "size", "fingerprint"]).append_column(
        "is_suspect", is_candidate
    )


def _deduplicate_shingle_sets(candidates: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct set, with its smallest ``doc``.

    ``is_repeated`` is true if that ``doc`` occurs in more than one row.
    """
    first, last = (
        F.min(struct("doc", (sign * col("number")).alias("number"))) for sign in (1, -1)
    )
    return (
        candidates.withColumn("number", monotonically_increasing_id())
        .groupBy("fingerprint", "size")
        .agg(
            first["doc"].alias("doc"),
            (first["number"] != -last["number"]).alias("is_repeated"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _get_node_texts(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return one ``text`` per node. Only repeated rows are shuffled for deduplication."""

    def join_texts(node_subset: DataFrame) -> DataFrame:
        return texts.join(
            broadcast_if_few(node_subset.select("doc", "node")), "doc"
        ).drop("doc")

    unique_texts = join_texts(nodes.filter("NOT is_repeated"))
    repeated_nodes = nodes.filter("is_repeated")
    return (
        unique_texts
        if repeated_nodes.isEmpty()
        else unique_texts.union(join_texts(repeated_nodes).distinct())
    )


def _build_node_shingle_sets(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute each node's ``shingles`` and their segment offsets (``cuts``)."""

    def segment_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_fragments = similarity.fragments
        for block in iter_text_blocks(batches):
            shingles, bounds = shingle_sets(block["text"], similarity.width)
            bins = (
                (n_fragments + 1) * parent_indices(bounds)
                + hash_range_index(shingles, n_fragments)
                + 1
            )
            counts = np.bincount(
                bins, minlength=(n_fragments + 1) * len(block)
            ).reshape(-1, n_fragments + 1)
            yield pa.record_batch(
                {
                    "node": block["node"],
                    "block": block["block"],
                    "shingles": to_lists(shingles, bounds),
                    "cuts": matrix_to_lists(counts.cumsum(axis=1)),
                }
            )

    schema = "node bigint, block bigint, shingles array<bigint>, cuts array<bigint>"
    return _get_node_texts(texts, nodes).mapInArrow(segment_shingles, schema)


def _build_postings(
    similarity: SimilarityConfig, rows: pa.Table, frequencies: np.ndarray
) -> pa.Table:
    """Build a posting for each shared shingle that could be the rarest one common to a match.

    In that case no rarer shingle is in the overlap, which caps the other set's size at ``reach``.
    """
    shingles, bounds = from_lists(rows["shingles"])
    row_indices = parent_indices(bounds)
    ranks = local_indices(bounds)
    rarest_first = np.argsort(row_indices << 40 | frequencies, kind="stable")
    sizes = np.diff(bounds)[row_indices]
    is_indexed = (frequencies[rarest_first] > 1) & (ranks <= similarity.spare(sizes))
    sizes = sizes[is_indexed]
    return pa.table(
        {
            "node": rows["node"].to_numpy()[row_indices[is_indexed]],
            "size": sizes,
            "reach": similarity.reach(sizes, sizes - ranks[is_indexed]),
            "shingle": shingles[rarest_first[is_indexed]],
        }
    )


def _find_edges_and_components(
    postings: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    every_link: bool,
    passes: Passes,
) -> tuple[DataFrame, DataFrame]:
    """Return edges and connected components, iterating until no components can be merged.

    The smaller node of a matching pair has a posting with ``reach >= size``: an *anchor* (``host``
    in column names). Anchors are processed by hash bucket. Usually few comparisons remain and one
    pass covers them all; otherwise the edges from the first buckets prune most of the rest.
    """
    anchors = postings.filter("reach >= size")
    scored = passes.add(
        _count_overlaps(_initial_candidate_pairs(postings, anchors), sets, similarity)
    )
    components = connected_components(scored.filter("is_link").select("one", "other"))
    bucket = pmod(xxhash64("node"), lit(_LOTS))
    next_bucket = 0
    budget = MEETING_GROWTH * postings.count()
    while next_bucket < _LOTS:
        roots = components.limit(0) if every_link else broadcast_if_few(components)
        pending = with_component(
            anchors.filter(bucket >= next_bucket), "node", roots, "host_root"
        )
        probes = passes.add(
            _probe_other_components(
                with_component(postings, "node", roots, "root"), pending
            )
        )
        n_comparisons = _sum_column(probes, "hosts")
        if not n_comparisons:
            break
        next_bucket += max(1, (_LOTS - next_bucket) * budget // n_comparisons)
        anchor_batch = pending.filter(bucket < next_bucket).select(
            "shingle", "host_root", _anchor_posting().alias("host")
        )
        pairs = _filter_candidate_pairs(
            look_up(probes, anchor_batch, ["shingle", "host_root"])
        )
        pairs = pairs.join(scored, ["one", "other"], "anti")
        newly_scored = passes.add(
            _count_overlaps(pairs, sets, similarity), replacing=probes
        )
        scored = passes.add(scored.union(newly_scored), replacing=scored)
        if not newly_scored.filter("is_link").isEmpty():
            components = connected_components(
                scored.filter("is_link").select("one", "other")
            )
        budget *= MEETING_GROWTH
    return passes.keep(scored).filter("is_link"), components


def _anchor_posting() -> Column:
    """Build an anchor's posting struct; the maximum is the most tolerant of differences."""
    return struct((col("reach") / col("size")).alias("room"), "size", "node", "reach")


def _initial_candidate_pairs(postings: DataFrame, anchors: DataFrame) -> DataFrame:
    best_anchors = anchors.groupBy("shingle").agg(
        F.max(_anchor_posting()).alias("host")
    )
    return _filter_candidate_pairs(look_up(postings, best_anchors, ["shingle"]))


def _probe_other_components(postings: DataFrame, anchors: DataFrame) -> DataFrame:
    """Join each posting, by shingle, to the other components with anchors it could match."""
    anchor_stats = anchors.groupBy("shingle", "host_root").agg(
        count("*").alias("hosts"),
        F.min("size").alias("smallest"),
        F.max("reach").alias("farthest"),
    )
    return (
        look_up(postings, anchor_stats, ["shingle"])
        .filter(
            "root != host_root AND smallest <= size AND size <= farthest AND smallest <= reach"
        )
        .select("node", "size", "reach", "shingle", "host_root", "hosts")
    )


def _filter_candidate_pairs(candidates: DataFrame) -> DataFrame:
    return (
        candidates.filter(
            "node != host.node AND size <= host.reach AND host.size <= reach"
        )
        .selectExpr(
            "least(node, host.node) AS one", "greatest(node, host.node) AS other"
        )
        .distinct()
    )


def _count_overlaps(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Sum each pair's per-fragment overlaps to compute its Jaccard similarity and ``is_link``."""
    fragment = explode(sequence(lit(0), lit(similarity.fragments - 1)))
    start, stop = (get("cuts", col("fragment") + step).cast("int") for step in (0, 1))
    segments = never_broadcast(
        sets.withColumn("fragment", fragment).select(
            "node", "fragment", F.slice("shingles", start + 1, stop - start)
        )
    )
    pair_segments = pairs.withColumn("fragment", fragment)
    for side in ("one", "other"):
        pair_segments = look_up(
            pair_segments,
            segments.toDF(side, "fragment", f"of_{side}"),
            [side, "fragment"],
        )
    pair_totals = pair_segments.groupBy("one", "other").agg(
        F.sum(size(array_intersect("of_one", "of_other"))).alias("overlap"),
        F.sum(size("of_one") + size("of_other")).alias("sizes"),
    )
    overlap = col("overlap")
    union = col("sizes") - col("overlap")
    is_match = 100 * overlap >= similarity.percent * union
    return pair_totals.select(
        "one", "other", (overlap / union).alias("similarity"), is_match.alias("is_link")
    )
