"""Shingle sets (word n-grams as sorted 64-bit hashes) and their document frequencies."""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from staylens.llm.ragged import (
    lengths_to_bounds,
    count_marked,
    from_lists,
    parent_indices,
    run_bounds,
    is_run_start,
    to_lists,
)
from staylens.llm.words import hash_windows, split_words, iter_text_slices

# Approximate text size of each shuffled block of documents, and approximate number of shingles
# aggregated in each hash range. Both limit per-task memory.
BLOCK_BYTES = 4 * 2**20
SHINGLES_PER_RANGE = 250_000

_PACKET_SCHEMA = (
    "block bigint, range bigint, shingles array<bigint>, counts array<bigint>"
)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles in ascending order, and the bounds between texts.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width``
    words yields one shingle, and a text with no words yields none.
    """
    slice_results = [
        _shingle_sets_for_slice(texts[row_slice], width)
        for row_slice in iter_text_slices(texts)
    ]
    shingles, sizes = map(np.concatenate, zip(*slice_results))
    return shingles, lengths_to_bounds(sizes)


def _shingle_sets_for_slice(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, lower=True)
    word_counts = np.diff(words.bounds)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    window_hashes, is_complete = hash_windows(
        hashes, lengths_to_bounds(word_counts + padding), width
    )
    shingles = window_hashes[is_complete].view(np.int64)
    sizes = np.maximum(word_counts + padding - width + 1, 0)
    bounds = lengths_to_bounds(sizes)
    for start, stop in zip(bounds.tolist(), bounds[1:].tolist()):
        shingles[start:stop].sort()
    is_first = is_run_start(shingles)
    is_first[bounds[:-1][sizes > 0]] = True
    return shingles[is_first], sizes - count_marked(~is_first, bounds)


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split a partition into blocks by ``text`` size, adding a globally unique ``block`` id."""
    block_id = TaskContext.get().partitionId() << 32
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], BLOCK_BYTES):
            block_id += 1
            yield batch[row_slice].append_column(
                "block", pa.repeat(block_id, row_slice.stop - row_slice.start)
            )


def map_blocks_with_frequencies(
    shingles_df: DataFrame,
    total_shingles: int,
    func: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func(rows, frequencies)`` to each ``block`` of a materialized ``shingles`` table.

    ``frequencies`` holds the table-wide document frequency of each shingle in the block, in
    flattened row order. ``total_shingles`` is the number of shingles in the table. Counts are
    pre-aggregated per block and summed per hash range, and only totals above one are joined back.
    A shingle found in a billion documents therefore adds just one entry per block to its range.
    """

    def process_block(rows: pa.Table, totals: pa.Table) -> pa.Table:
        frequencies = pd.Series(
            from_lists(totals["counts"])[0], from_lists(totals["shingles"])[0]
        )
        frequencies = frequencies[~frequencies.index.duplicated()]
        indices = frequencies.index.get_indexer(from_lists(rows["shingles"])[0])
        return func(rows, np.append(frequencies.to_numpy(), 1)[indices])

    ranges = max(1, math.ceil(total_shingles / SHINGLES_PER_RANGE))
    block_counts_df = shingles_df.select("block", "shingles").mapInArrow(
        partial(_count_shingles_per_block, ranges), _PACKET_SCHEMA
    )
    totals_df = block_counts_df.groupBy("range").applyInArrow(
        _aggregate_shingle_counts, _PACKET_SCHEMA
    )
    return (
        shingles_df.groupBy("block")
        .cogroup(totals_df.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def hash_range_index(shingles: np.ndarray, ranges: int) -> np.ndarray:
    """Assign each shingle to one of ``ranges`` equal, contiguous ranges of the hash space."""
    return ((shingles >> 33) + 2**30) * ranges >> 31


def _count_shingles_per_block(
    ranges: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_ids = batch["block"].to_numpy()
        block_bounds = run_bounds(block_ids)
        for start, stop in zip(block_bounds, block_bounds[1:]):
            shingles = np.sort(from_lists(batch["shingles"][start:stop])[0])
            shingle_bounds = run_bounds(shingles)
            distinct = shingles[shingle_bounds[:-1]]
            range_ids = hash_range_index(distinct, ranges)
            range_bounds = run_bounds(range_ids)
            source_block_ids = np.full(len(range_bounds) - 1, block_ids[start])
            yield _build_packets(
                source_block_ids,
                range_ids[range_bounds[:-1]],
                distinct,
                np.diff(shingle_bounds),
                range_bounds,
            )


def _aggregate_shingle_counts(packets: pa.Table) -> pa.Table:
    (shingles, bounds), (counts, _) = from_lists(packets["shingles"]), from_lists(
        packets["counts"]
    )
    codes, _ = pd.factorize(shingles)
    totals = np.bincount(codes, counts).astype(np.int64)[codes]
    is_shared = totals > 1
    packet_indices = parent_indices(bounds)[is_shared]
    bounds = run_bounds(packet_indices)
    packet_keys = (
        packets[name].to_numpy()[packet_indices[bounds[:-1]]]
        for name in ("block", "range")
    )
    return pa.table(
        _build_packets(*packet_keys, shingles[is_shared], totals[is_shared], bounds)
    )


def _build_packets(block_ids, ranges, shingles, counts, bounds) -> pa.RecordBatch:
    list_cols = {
        "shingles": to_lists(shingles, bounds),
        "counts": to_lists(counts, bounds),
    }
    return pa.record_batch({"block": block_ids, "range": ranges, **list_cols})
