"""Toxicity filtering with a convolutional network and per-language score thresholds."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    coalesce,
    col,
    collect_list,
    floor,
    isnotnull,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from staylens.llm.columns import wrap_rows, unwrap_rows
from staylens.llm.convnet import ConvNet, TrainingConfig
from staylens.llm.training import (
    sample_by_hash,
    select_valid_labels,
    get_labelled_texts,
)
from staylens.llm.words import map_texts
from staylens.operators.lookup import broadcast_if_few, look_up
from staylens.storage.workspace import Passes, materialize

MAX_ROWS_PER_CLASS = 4000
MAX_TRAINING_BYTES = 32 * 2**20
DEFAULT_THRESHOLD = 0.3
# One in this many labelled documents is held out from training for threshold calibration.
CALIBRATION_FOLDS = 5
MIN_CALIBRATION_ROWS = 10
THRESHOLD_STEPS = 100


def fit_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "toxic",
    max_rows_per_class: int = MAX_ROWS_PER_CLASS,
    max_bytes: int = MAX_TRAINING_BYTES,
    training: TrainingConfig = TrainingConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> ConvNet:
    """Train on full texts, capped at ``max_rows_per_class`` per label and ``max_bytes`` in total.

    Classes are balanced during training, then the network's bias is corrected for the true class
    prior. Null labels are ignored. If either class has no examples, every text scores roughly the
    fraction of toxic labels, which is near 0 if there are no labels at all.
    """
    with Passes("toxicity-sample") as passes:
        train_labels_df = passes.add(
            select_valid_labels(docs_df, labels_df, label_col, key_col).filter(
                ~_is_calibration_row(col("key"))
            )
        )
        class_counts = dict(train_labels_df.groupBy("label").count().collect())
        clean_df, toxic_df = (
            sample_by_hash(
                train_labels_df.filter(col("label") == value), max_rows_per_class
            )
            for value in (0, 1)
        )
        examples_df = passes.add(
            get_labelled_texts(
                clean_df.union(toxic_df),
                docs_df,
                key_col,
                _to_valid_utf8(col(text_col)),
            )
        )
        texts, labels = _take_within_byte_limit(examples_df, max_bytes)
    pa.default_memory_pool().release_unused()
    model = training.fit(texts, labels)
    model.bias += math.log(
        (class_counts.get(1, 0) + 0.01) / (class_counts.get(0, 0) + 1)
    )
    return model


def toxicity_score(text: Column, model: ConvNet) -> Column:
    """Return the probability that the full text is toxic. The text is the model's only input."""
    return map_texts(
        _to_valid_utf8(text), lambda texts: pa.array(model.score(texts)), "double"
    )


def calibrate_thresholds(
    docs_df: DataFrame,
    labels_df: DataFrame,
    model: ConvNet,
    label_col: str = "toxic",
    default: float = DEFAULT_THRESHOLD,
    min_rows: int = MIN_CALIBRATION_ROWS,
    key_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Return the ``threshold`` per ``lang`` that minimises the cost over all held-out labels.

    A false positive costs ``default`` and a false negative ``1 - default``, so ``default`` is
    optimal when scores are true probabilities. Ties go to the threshold closest to it. Languages
    with fewer than ``min_rows`` examples of either class are omitted.
    """
    scored_df = docs_df.filter(_is_calibration_row(col(key_col))).select(
        col(key_col).alias("key"),
        col(lang_col).alias("lang"),
        floor(THRESHOLD_STEPS * toxicity_score(col(text_col), model)).alias("step"),
    )
    holdout_labels_df = select_valid_labels(
        docs_df, labels_df, label_col, key_col
    ).filter(_is_calibration_row(col("key")))
    histograms_df = (
        scored_df.join(holdout_labels_df, "key")
        .groupBy("lang", "step")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean"))
        .groupBy("lang")
        .agg(
            collect_list(struct("step", "toxic", "clean")).alias("bars"),
            least(F.sum("toxic"), F.sum("clean")).alias("rarer"),
        )
    )

    def evaluate_threshold(step: Column) -> Column:
        def sum_buckets(count_fn) -> Column:
            return aggregate(
                "bars", lit(0).cast("long"), lambda acc, bucket: acc + count_fn(bucket)
            )

        false_positives = sum_buckets(
            lambda bucket: when(bucket["step"] >= step, bucket["clean"]).otherwise(0)
        )
        false_negatives = sum_buckets(
            lambda bucket: when(bucket["step"] < step, bucket["toxic"]).otherwise(0)
        )
        threshold = step / THRESHOLD_STEPS
        cost = default * false_positives + (1 - default) * false_negatives
        return struct(cost, F.abs(threshold - default), threshold.alias("threshold"))

    best = array_min(
        transform(sequence(lit(1), lit(THRESHOLD_STEPS - 1)), evaluate_threshold)
    )
    eligible_df = histograms_df.filter(isnotnull("lang") & (col("rarer") >= min_rows))
    thresholds_df = eligible_df.select("lang", best["threshold"].alias("threshold"))
    return materialize(thresholds_df, "thresholds")


def classify_toxicity(
    docs_df: DataFrame,
    model: ConvNet,
    thresholds_df: DataFrame,
    default: float = DEFAULT_THRESHOLD,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Add ``score``, the language's ``threshold``, and ``rejected`` (``score >= threshold``).

    Null or uncalibrated languages use the ``default`` threshold. Null text is scored as empty, long
    text is not truncated, and duplicate rows get the same result. Input columns with the same names
    as the new ones are replaced. Empty input produces an empty result.
    """
    joined_df = look_up(
        wrap_rows(docs_df, lang=col(lang_col)),
        broadcast_if_few(thresholds_df),
        ["lang"],
        "left",
    )
    scored_df = joined_df.withColumns(
        {
            "score": toxicity_score(col("row")[text_col], model),
            "threshold": coalesce("threshold", lit(default)),
        }
    )
    return unwrap_rows(
        scored_df, "score", "threshold", rejected=col("score") >= col("threshold")
    )


def _is_calibration_row(key: Column) -> Column:
    return pmod(F.hash(key.cast("string")), lit(CALIBRATION_FOLDS)) == 0


def _to_valid_utf8(text: Column) -> Column:
    return coalesce(make_valid_utf8(text.cast("string")), lit(""))


def _take_within_byte_limit(
    examples_df: DataFrame, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Collect texts and labels in hash order up to ``max_bytes``, skipping texts over 10% of it."""
    sized_df = examples_df.withColumns(
        {"lot": xxhash64("*"), "size": octet_length("text")}
    )
    eligible_df = sized_df.filter(col("size") <= max_bytes // 10)
    sizes = eligible_df.select("lot", "size").toArrow().sort_by("lot")
    over_limit_hashes = sizes["lot"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > max_bytes
    ]
    if len(over_limit_hashes):
        eligible_df = eligible_df.filter(col("lot") < int(over_limit_hashes[0]))
    table = eligible_df.toArrow().sort_by("lot")
    return table["text"].combine_chunks(), table["label"].to_numpy()
