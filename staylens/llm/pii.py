"""Pseudonymize PII with keyed, format-preserving surrogates that keep text natural and coherent.

An entity maps to the same surrogate throughout the corpus, formatted to match each mention.
Distinct entities get distinct surrogates, and no surrogate collides with a real entity. Without the
secret, surrogates cannot be reversed by a dictionary attack.
"""

import hmac
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    inline,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    upper,
    when,
    zip_with,
)

from staylens.llm.columns import wrap_rows, unwrap_rows
from staylens.llm.entities import (
    MENTION_PATTERN,
    NAME,
    PERSON_PATTERN,
    ALL_ENTITY_TYPES,
    WORD_END,
    WORD_START,
    apply_original_format,
    has_mention,
    normalise_entity,
)
from staylens.llm.names import given_name_pools
from staylens.operators.fence import fence
from staylens.operators.lookup import look_up
from staylens.storage.workspace import Passes

# Repeated collisions mean a format has too few values, so surrogates then grow by one character.
ATTEMPTS_PER_LENGTH = 4
MAX_ATTEMPTS = 64

ENTITY_KEY = ["kind", "original"]


def replace_pii(docs: DataFrame, secret: str, text_col: str = "text") -> DataFrame:
    """Replace PII and add ``n_replaced`` and ``pii_kinds`` (distinct, sorted, comma-separated).

    Covers ``entities.ENTITY_TYPES`` and person names. A name is detected when it follows a title or
    starts with a known given name; its words are then replaced throughout that text. A known given
    name maps to another of the same gender and script, which may be someone else's real name.

    The full text is scanned. Rows with no match, including null and empty texts, pass through
    unchanged without a shuffle, at the cost of reading the input twice. Duplicate rows are
    rewritten identically, and no key column is required. Existing columns with the same names as
    the output columns are overwritten. Empty input returns an empty result. The query plan contains
    a value derived from the secret, so protect Spark's event logs as you would the secret.
    """
    rows = wrap_rows(docs).withColumn("text", col("row")[text_col].cast("string"))
    has_pii = has_mention(col("text"))
    with Passes("pii") as passes:
        pii_docs = passes.keep(
            passes.add(_split_on_mentions(rows.filter(has_pii), text_col))
        )
        mentions = passes.add(_classify_mentions(pii_docs))
        entities = passes.add(mentions.select(ENTITY_KEY).distinct())
        surrogates = choose_surrogates(entities, secret, passes)
        edits = passes.keep(
            passes.add(_collect_replacements(look_up(mentions, surrogates, ENTITY_KEY)))
        )
    segments = zip_with(
        "gaps", "replacements", lambda gap, replacement: concat_ws("", gap, replacement)
    )
    rewritten = pii_docs.join(edits, "number").select(
        "row",
        array_join(segments, "").alias("text"),
        size("replacements").cast("long").alias("n_replaced"),
        "pii_kinds",
    )
    no_pii_defaults = {"n_replaced": lit(0), "pii_kinds": lit("")}
    unchanged = rows.filter(~has_pii).withColumns(no_pii_defaults)
    combined = unchanged.unionByName(rewritten)
    combined = combined.withColumn(
        "row", col("row").withField(f"`{text_col}`", col("text"))
    )
    return unwrap_rows(combined, "n_replaced", "pii_kinds")


def choose_surrogates(entities: DataFrame, secret: str, passes: Passes) -> DataFrame:
    """Add a ``surrogate`` column to a materialized table of distinct entities.

    Each attempt generates a candidate for every unassigned entity. Candidates that collide with a
    real entity or an assigned surrogate are rejected. If several entities generate the same
    candidate, it goes to the one with the smallest ``original``.
    """
    given_name_map = _build_given_name_mapping(secret)
    is_given_name = (col("kind") == NAME.name) & col("original").isin(*given_name_map)
    mapped_name = map_from_arrays(
        lit(list(given_name_map)), lit(list(given_name_map.values()))
    )[col("original")]
    assignments = [entities.filter(is_given_name).withColumn("surrogate", mapped_name)]
    pending = entities.filter(~is_given_name)
    reserved = entities.toDF("kind", "surrogate")
    for attempt in range(MAX_ATTEMPTS):
        candidates = fence(
            pending.withColumn(
                "surrogate", _generate_candidate_surrogate(secret, attempt)
            ),
            "surrogate",
        )
        accepted = passes.add(
            candidates.filter(~col("surrogate").isin(*given_name_map))
            .join(reserved, ["kind", "surrogate"], "anti")
            .groupBy("kind", "surrogate")
            .agg(F.min("original").alias("original"))
        )
        assignments.append(accepted)
        if accepted.count() == pending.count():
            return reduce(DataFrame.unionByName, assignments)
        pending = passes.add(
            pending.join(accepted, ENTITY_KEY, "anti"), replacing=pending
        )
        reserved = reserved.union(accepted.select("kind", "surrogate"))
    raise RuntimeError(f"no free surrogate is left for some {pending.first().kind}")


def _build_given_name_mapping(secret: str) -> dict[str, str]:
    """Map each given name to the next in its HMAC-sorted pool (one-to-one, never to itself)."""
    successors = {}
    for pool in given_name_pools():
        sorted_names = sorted(
            map(str.lower, pool), key=lambda name: _hmac_digest(secret, name)
        )
        successors.update(zip(sorted_names, sorted_names[1:] + sorted_names[:1]))
    return successors


def _hmac_digest(secret: str, message: str) -> str:
    return hmac.digest(secret.encode(), message.encode(), "sha256").hex()


def _generate_candidate_surrogate(secret: str, attempt: int) -> Column:
    key = lit(_hmac_digest(secret, f"attempt {attempt}"))
    extra_length = attempt // ATTEMPTS_PER_LENGTH

    def keyed_hash(value: Column) -> Column:
        return sha2(concat(key, sha2(concat(key, value), 256)), 256)

    types_by_generator = defaultdict(list)
    for entity_type in ALL_ENTITY_TYPES:
        types_by_generator[entity_type.draw].append(entity_type.name)
    return coalesce(
        *(
            when(
                col("kind").isin(type_names),
                generate(col("original"), keyed_hash, extra_length),
            )
            for generate, type_names in types_by_generator.items()
        )
    )


def _split_on_mentions(df: DataFrame, text_col: str) -> DataFrame:
    """Assign row ids and split each text into its ``mentions`` and the ``gaps`` around them."""
    person_matches = array_join(regexp_extract_all("text", lit(PERSON_PATTERN), 1), " ")
    names = array_join(
        array_distinct(regexp_extract_all(person_matches, lit(NAME.body), 0)), "|"
    )
    pattern_with_names = concat(
        lit(rf"{MENTION_PATTERN}|(?=\p{{Lu}}){WORD_START}(?:"),
        concat_ws("|", "names", upper("names")),
        lit(f"){WORD_END}"),
    )
    pattern = when(col("names") == "", MENTION_PATTERN).otherwise(pattern_with_names)
    return df.withColumn("names", names).select(
        monotonically_increasing_id().alias("number"),
        col("row").withField(f"`{text_col}`", lit("")).alias("row"),
        split("text", pattern).alias("gaps"),
        regexp_extract_all("text", pattern, 0).alias("mentions"),
    )


def _classify_mentions(pii_docs: DataFrame) -> DataFrame:
    """Return one row per mention with ``kind``, ``head``, ``body`` and normalised ``original``."""
    mention = col("mention")
    type_matches = (
        when(
            mention.rlike(entity_type.whole),
            struct(
                lit(entity_type.name).alias("kind"),
                regexp_extract(mention, entity_type.whole, 1).alias("head"),
                regexp_extract(mention, entity_type.whole, 2).alias("body"),
                lit(entity_type.significant).alias("significant"),
            ),
        )
        for entity_type in ALL_ENTITY_TYPES
    )
    return (
        pii_docs.select("number", posexplode("mentions").alias("place", "mention"))
        .select("number", "place", inline(array(coalesce(*type_matches))))
        .withColumn("original", normalise_entity(col("body"), col("significant")))
    )


def _collect_replacements(mentions: DataFrame) -> DataFrame:
    """Collect each document's ``replacements`` in mention order."""
    formatted = apply_original_format(col("body"), col("surrogate"), col("significant"))
    edit = struct("place", concat("head", formatted).alias("replacement"))
    return mentions.groupBy("number").agg(
        sort_array(collect_list(edit))["replacement"].alias("replacements"),
        array_join(sort_array(collect_set("kind")), ",").alias("pii_kinds"),
    )
