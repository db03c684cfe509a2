"""Quality filter combining two hard rules with boosted trees trained on document statistics."""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from staylens.llm.boosting import BoostingConfig, Forest
from staylens.llm.columns import with_fields
from staylens.llm.ragged import count_marked, parent_indices, is_run_start
from staylens.llm.training import (
    sample_by_hash,
    select_valid_labels,
    get_labelled_texts,
)
from staylens.llm.words import (
    TokenizedBatch,
    window_coverage_mask,
    hash_spans,
    hash_windows,
    isin_hashes,
    map_texts,
    mix_bits,
    split_words,
)

MAX_TRAINING_ROWS = 20_000
REPEAT_WINDOW = 5

# Byte classes counted per text. UTF-8 continuation bytes do not start a code point.
COUNTED_BYTES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_stops": b".!?",
    "n_continuations": bytes(range(0x80, 0xC0)),
}

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_capitals",
    "n_digits",
    "n_stops",
)

# Model features as (numerator, denominator, monotonic constraint).
FEATURES = {
    "length": ("n_words", None, 1),
    "word_length": ("word_chars", "n_words", 0),
    "line_length": ("n_words", "n_lines", 0),
    "word_variety": ("n_distinct_words", "n_words", 0),
    "stops_per_word": ("n_stops", "n_words", 0),
    "symbols_per_word": ("n_symbols", "n_words", -1),
    "repeated_line_share": ("n_dup_lines", "n_lines", -1),
    "repeated_word_share": ("n_repeat_words", "n_words", -1),
    "capital_share": ("n_capitals", "word_chars", -1),
    "digit_share": ("n_digits", "word_chars", -1),
}

_BYTE_CLASSES = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(COUNTED_BYTES.values(), 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)


@dataclass(frozen=True)
class QualityRules:
    """Hard limits the model cannot override, and the minimum score for documents that pass them."""

    min_words: int = 10
    max_repeated_percent: int = 20
    min_score: float = 0.5


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingConfig = BoostingConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> Forest:
    """Train a classifier to predict label 1 from a uniform sample of at most ``max_rows`` rows.

    Null labels are ignored. With no labels, the model scores 0.5 and only the hard rules apply.
    """
    sample = sample_by_hash(
        select_valid_labels(docs, labels, label_col, key_col), max_rows
    )
    examples = get_labelled_texts(sample, docs, key_col, col(text_col))
    stats_df = with_fields(
        examples, map_texts(col("text"), _score_texts, _statistics_schema())
    ).drop("text")
    table = stats_df.orderBy(xxhash64(*stats_df.columns)).limit(max_rows).toArrow()
    columns = {name: table[name].to_numpy() for name in table.column_names}
    monotonic_constraints = [constraint for _, _, constraint in FEATURES.values()]
    return boosting.fit(
        build_feature_matrix(columns), columns["label"], monotonic_constraints
    )


def score_quality(
    docs: DataFrame,
    model: Forest,
    rules: QualityRules = QualityRules(),
    text_col: str = "text",
) -> DataFrame:
    """Add the ``STATISTICS``, ``quality_score``, ``base_failed`` and ``kept``, without a shuffle.

    Each row is scored only on its own full text, so duplicate rows get the same result. Null or
    empty text gets 0 for every statistic and fails the rules. Existing columns with the same names
    as the output columns are overwritten. Empty input returns an empty result.
    """
    schema = f"{_statistics_schema()}, quality_score double"
    scored = with_fields(
        docs, map_texts(col(text_col), partial(_score_texts, model=model), schema)
    )
    num_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeated_percent * num_words
    fails_rules = (num_words < rules.min_words) | is_repetitive
    passes_filter = ~fails_rules & (col("quality_score") >= rules.min_score)
    return scored.withColumns({"base_failed": fails_rules, "kept": passes_filter})


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` for each text, splitting words on ASCII whitespace.

    ``word_chars`` counts the code points in words. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by n-grams of ``REPEAT_WINDOW`` words that occur more than once in the text.
    """
    words = split_words(texts)
    hashes = words.hashes()
    text_indices = parent_indices(words.bounds)
    counts = _count_bytes(words) | _count_lines(words)
    word_bytes = np.bincount(
        text_indices, words.ends - words.starts, len(texts)
    ).astype(np.int64)
    text_word_keys = (text_indices << 40) | (hashes >> np.uint64(24)).view(np.int64)
    counts |= {
        "n_words": np.diff(words.bounds),
        "word_chars": word_bytes - counts["n_continuations"],
        "n_distinct_words": count_marked(
            is_run_start(np.sort(text_word_keys)), words.bounds
        ),
        "n_repeat_words": _count_repeated_words(hashes, text_indices, words.bounds),
    }
    return {name: counts[name] for name in STATISTICS}


def build_feature_matrix(statistics: dict[str, np.ndarray]) -> np.ndarray:
    """Build a matrix with one row per text and one column per entry in ``FEATURES``."""
    return np.column_stack(
        [
            statistics[numerator]
            / (np.maximum(statistics[denominator], 1) if denominator else 1)
            for numerator, denominator, _ in FEATURES.values()
        ]
    )


def _statistics_schema() -> str:
    return ", ".join(f"{name} bigint" for name in STATISTICS)


def _score_texts(texts: pa.Array, model: Forest | None = None) -> pa.Array:
    columns = compute_text_statistics(texts)
    if model is not None:
        columns["quality_score"] = model.predict(build_feature_matrix(columns))
    return pa.record_batch(columns).to_struct_array()


def _salt_hashes_by_text(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Salt hashes with their text index so equal values match only within the same text."""
    return hashes + mix_bits(text_indices.view(np.uint64))


def _count_bytes(words: TokenizedBatch) -> dict[str, np.ndarray]:
    classes = np.frombuffer(words.original.translate(_BYTE_CLASSES), np.uint8)
    positions = np.flatnonzero(classes != 0)
    classes, bounds = classes[positions], np.searchsorted(positions, words.offsets)
    return {
        name: count_marked(classes == class_id, bounds)
        for class_id, name in enumerate(COUNTED_BYTES, 1)
    }


def _count_lines(words: TokenizedBatch) -> dict[str, np.ndarray]:
    ends = np.flatnonzero(np.frombuffer(words.original, np.uint8) == ord("\n"))
    starts = np.append(0, ends + 1)[:-1]
    has_word = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_word], ends[has_word]
    bounds = np.searchsorted(starts, words.offsets)
    line_hashes = _salt_hashes_by_text(
        hash_spans(words.original, starts, ends), parent_indices(bounds)
    )
    is_duplicate = np.ones(len(line_hashes), bool)
    is_duplicate[np.unique(line_hashes, return_index=True)[1]] = False
    return {
        "n_lines": np.diff(bounds),
        "n_dup_lines": count_marked(is_duplicate, bounds),
    }


def _count_repeated_words(
    hashes: np.ndarray, text_indices: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    window_hashes, in_bounds = hash_windows(hashes, bounds, REPEAT_WINDOW)
    window_hashes = _salt_hashes_by_text(window_hashes, text_indices)
    sorted_hashes = np.sort(window_hashes[in_bounds])
    is_repeated = in_bounds & isin_hashes(
        window_hashes, sorted_hashes[~is_run_start(sorted_hashes)]
    )
    return count_marked(window_coverage_mask(is_repeated, REPEAT_WINDOW), bounds)
