"""Pack documents into training sequences using shortest-pack-first (Krell et al., 2021).

Packing is planned on the length histogram, whose size is bounded by the sequence length regardless
of corpus size. Sequences with the same layout so far are grouped into one *pattern* with a count,
so each step places many pieces at once. Pieces are then assigned to sequences by their rank among
pieces of the same length.
"""

import heapq
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    broadcast,
    col,
    collect_list,
    expr,
    inline_outer,
    lit,
    make_valid_utf8,
    rpad,
    sort_array,
    when,
)

from staylens.llm.columns import wrap_rows, unwrap_rows
from staylens.llm.feistel import integer_divide
from staylens.llm.offsets import with_offsets
from staylens.llm.ragged import (
    lengths_to_bounds,
    parent_indices,
    local_indices,
    to_lists,
)
from staylens.llm.tokens import ID_TYPE, ids_to_binary, build_encoder
from staylens.llm.words import iter_text_slices
from staylens.operators.lookup import MAX_BROADCAST_ROWS, look_up
from staylens.storage.workspace import materialize

SEQUENCE_LENGTH = 4096
TOKENIZE_BATCH_BYTES = 4 * 2**20

_PIECE_FIELDS = {
    "start": "bigint",
    "length": "bigint",
    "doc_tokens": "bigint",
    "ids": "binary",
}


class Placement(NamedTuple):
    """An assignment of same-length pieces, starting at ``first_rank``, to a range of sequences.

    Every sequence in the range receives ``each`` pieces, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    each: int
    first_offset: int


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and emit a row per piece of up to ``capacity`` tokens.

    The text column is replaced by the piece's ``start`` in the document, its ``length``, the
    document's ``doc_tokens``, and the token ``ids`` as little-endian 32-bit integers. Only
    documents longer than ``capacity`` are split. Null or empty text yields just ``end_id``, and
    duplicate rows each yield their own pieces. Existing columns with the same names as the output
    columns are overwritten. The tokenizer file is read on the driver and shipped with the job.
    """
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")

    def tokenize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = build_encoder(tokenizer_json)
        for texts in batches:
            for batch_slice in iter_text_slices(texts, TOKENIZE_BATCH_BYTES):
                yield _split_into_pieces(encode(texts[batch_slice]), end_id, capacity)
            pa.default_memory_pool().release_unused()

    valid_text = make_valid_utf8(col(text_col).cast("string"))
    overwritten_cols = [name for name in _PIECE_FIELDS if name != text_col.lower()]
    piece_schema = ", ".join(
        f"{name}: {dtype}" for name, dtype in _PIECE_FIELDS.items()
    )
    pieces = arrow_udf(tokenize_batches, f"array<struct<{piece_schema}>>")(valid_text)
    return (
        docs.drop(*overwritten_cols)
        .select("*", inline_outer(pieces))
        .drop(docs[text_col])
    )


def _split_into_pieces(ids: pa.Array, end_id: int, capacity: int) -> pa.Array:
    terminated_ids = pc.binary_join_element_wise(
        ids, np.array(end_id, ID_TYPE).tobytes(), b""
    )
    token_counts = (
        pc.binary_length(terminated_ids).to_numpy().astype(np.int64) // ID_TYPE.itemsize
    )
    bounds = lengths_to_bounds(-(-token_counts // capacity))
    start = capacity * local_indices(bounds)
    doc_tokens = token_counts[parent_indices(bounds)]
    length = np.minimum(capacity, doc_tokens - start)
    pieces = {"start": start, "length": length, "doc_tokens": doc_tokens}
    pieces["ids"] = ids_to_binary(
        terminated_ids.buffers()[2], lengths_to_bounds(length)
    )
    return to_lists(pa.record_batch(pieces).to_struct_array(), bounds)


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign pieces, longest first, to the least-filled pattern they fit in.

    Each sequence in a pattern takes as many of the remaining pieces as fit. If there are fewer
    pieces than sequences, the pattern is split in two. If no pattern has space, new sequences are
    allocated. Each length adds at most two patterns, and filling a pattern at least halves its free
    space, so the plan has fewer than ``2 * capacity * (log2(capacity) + 2)`` placements.
    """
    placements, patterns, num_sequences = [], [], 0
    for length in sorted(histogram, reverse=True):
        rank = 0
        while remaining := histogram[length] - rank:
            if patterns and patterns[0][0] + length <= capacity:
                used, first_seq, count = heapq.heappop(patterns)
            else:
                used = 0
                first_seq = num_sequences
                count = -(-remaining // (capacity // length))
                num_sequences += count
            if remaining < count:
                heapq.heappush(
                    patterns, (used, first_seq + remaining, count - remaining)
                )
                count = remaining
            pieces_per_seq = min((capacity - used) // length, remaining // count)
            placements.append(
                Placement(length, rank, first_seq, count, pieces_per_seq, used)
            )
            heapq.heappush(patterns, (used + pieces_per_seq * length, first_seq, count))
            rank += pieces_per_seq * count
    return placements


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    key_cols: Sequence[str] = ("doc_id", "start"),
    length_col: str = "length",
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` within it, both zero-based and contiguous.

    Lengths must be between 1 and ``capacity``. Pieces of equal length are ranked by the hash of
    ``key_cols``, so the result is independent of partitioning and adjacent input rows are spread
    out. Pieces with a null or duplicate key each get their own position. Existing columns with the
    same names as the output columns are overwritten. Empty input returns an empty result.
    """
    materialized = materialize(
        wrap_rows(pieces, length=col(length_col).cast("long")), "pieces"
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    placements = np.array(plan_packing(histogram, capacity), np.int64)
    columns = placements.reshape(-1, len(Placement._fields)).T
    plan = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(Placement._fields, columns)))
    )
    if len(placements) <= MAX_BROADCAST_ROWS:
        plan = broadcast(plan)

    ranked = with_offsets(
        materialized, ["length"], [col("row")[name] for name in key_cols], lit(1)
    )
    local_rank = col("offset") - col("first_rank")
    pieces_per_seq = col("each")
    in_placement = (local_rank >= 0) & (local_rank < pieces_per_seq * col("sequences"))
    assigned = look_up(ranked, plan, ["length"]).filter(in_placement)
    return unwrap_rows(
        assigned,
        sequence_id=col("first_sequence") + integer_divide(local_rank, pieces_per_seq),
        offset=col("first_offset") + local_rank % pieces_per_seq * col("length"),
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int = 0, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, ``n_tokens`` and piece ``offsets``.

    A sequence is padded to ``capacity`` unless its length is a power of two. The offsets mark where
    the attention mask must reset.
    """
    sequences = packed.groupBy("sequence_id").agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list("offset")).alias("offsets"),
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    padded = rpad("ids", capacity * ID_TYPE.itemsize, padding)
    return sequences.withColumn(
        "ids", when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded)
    )
