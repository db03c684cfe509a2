"""Vectorised word splitting and hashing for text batches, without a Python object per word."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_count

from staylens.llm.ragged import (
    lengths_to_bounds,
    slice_by_weight,
    parent_indices,
    local_indices,
)

# Texts are processed in slices of about this size to bound memory and improve CPU cache locality.
SLICE_BYTES = 2**20

WHITESPACE = " \t\n\v\f\r"
NON_ALPHANUMERIC = "".join(chr(code) for code in range(128) if not chr(code).isalnum())

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long")


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, each about ``max_bytes`` unless a single text is larger."""
    return slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + 16, max_bytes
    )


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to a text column in an Arrow UDF, one slice at a time."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_text_slices(texts)]
        )

    return arrow_udf(process_batch, return_type)(text.cast("string"))


@dataclass(frozen=True)
class TokenizedBatch:
    """The words of a text batch, stored as spans in a single buffer of newline-terminated texts."""

    original: bytes
    offsets: np.ndarray
    folded: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_bytes`` bytes if given."""
        ends = (
            np.minimum(self.ends, self.starts + max_bytes) if max_bytes else self.ends
        )
        return hash_spans(self.folded, self.starts, ends)


def split_words(
    texts: pa.Array, separators: str = WHITESPACE, lower: bool = False
) -> TokenizedBatch:
    """Split on ASCII ``separators``, which must include whitespace, optionally lowercasing A-Z.

    In the result, ``offsets`` holds the text boundaries in bytes and ``bounds`` in word indices.
    Null text is treated as empty.
    """
    empty, newline = (pa.scalar(text, pa.large_binary()) for text in (b"", b"\n"))
    lines = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(empty), empty, newline
    )
    offsets = lengths_to_bounds(pc.binary_length(lines).to_numpy())
    original = lines.buffers()[2][: offsets[-1]].to_pybytes() + b" " * 8
    from_chars = separators
    to_chars = " " * len(separators)
    if lower:
        from_chars = from_chars + string.ascii_uppercase
        to_chars = to_chars + string.ascii_lowercase
    folded = original.translate(bytes.maketrans(from_chars.encode(), to_chars.encode()))
    word_boundaries = np.flatnonzero(
        np.diff(np.frombuffer(folded, np.uint8) != _SPACE, prepend=False)
    )
    starts = word_boundaries[0::2].copy()
    ends = word_boundaries[1::2].copy()
    return TokenizedBatch(
        original, offsets, folded, starts, ends, np.searchsorted(starts, offsets)
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash spans of any length in 8-byte chunks. ``data`` needs 8 bytes of trailing padding."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(chunk_starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = uint64_view[chunk_starts] & _BYTE_MASKS.take(remaining, mode="clip")
        return mix_bits(chunks + remaining.view(np.uint64) * _HASH_MULTIPLIER)

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    chunk_bounds = lengths_to_bounds((lengths[long_spans] - 1) // 8)
    span_indices = long_spans[parent_indices(chunk_bounds)]
    chunk_starts = starts[span_indices] + 8 * (local_indices(chunk_bounds) + 1)
    hashes[long_spans] += np.add.reduceat(
        hash_chunks(chunk_starts, ends[span_indices] - chunk_starts), chunk_bounds[:-1]
    )
    return hashes


def hash_windows(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the ``width``-word window starting at each word, and flag those within a single text."""
    window_hashes = hashes.copy()
    is_complete = np.ones(len(hashes), bool)
    for shift in range(1, width):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes[:-shift] += hashes[shift:]
        is_complete[bounds[bounds >= shift] - shift] = False
    return window_hashes, is_complete


def window_coverage_mask(start_mask: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the words covered by ``width``-word windows starting at ``start_mask``."""
    covered = start_mask.copy()
    for shift in range(1, width):
        covered[shift:] |= start_mask[:-shift]
    return covered


def isin_hashes(hashes: np.ndarray, known_hashes: np.ndarray) -> np.ndarray:
    """Test each hash for membership in ``known_hashes``, using a hash table to avoid a sort."""
    return pc.is_in(pa.array(hashes), pa.array(known_hashes)).to_numpy(
        zero_copy_only=False
    )
