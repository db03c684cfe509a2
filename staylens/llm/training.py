"""Build size-limited samples of labelled rows for training classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, broadcast, col, xxhash64


def select_valid_labels(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, key_col: str
) -> DataFrame:
    """Return ``key`` and ``label`` for labels that are 0 or 1 and have a matching document."""
    normalized_df = labels_df.select(
        col(key_col).alias("key"), col(label_col).cast("int").alias("label")
    )
    return normalized_df.filter("label IN (0, 1)").join(
        docs_df.select(col(key_col).alias("key")), "key", "semi"
    )


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic, uniform sample of the distinct rows.

    A first pass estimates the distinct count, so only about twice the sample size is shuffled.
    """
    row_hash = xxhash64(*df.columns)
    (distinct_count,) = df.agg(approx_count_distinct(row_hash)).first()
    hash_range_size = min(
        2**64 - 1, 2**64 * (2 * max_rows + 50) // max(distinct_count, 1)
    )
    return (
        df.filter(row_hash <= hash_range_size - 2**63)
        .distinct()
        .orderBy(row_hash)
        .limit(max_rows)
    )


def get_labelled_texts(
    sample_df: DataFrame, docs_df: DataFrame, key_col: str, text: Column
) -> DataFrame:
    """Return distinct ``text`` and ``label`` pairs for a bounded label sample, in one corpus scan.

    Deduplication prevents repeated documents from dominating training.
    """
    texts_df = docs_df.select(col(key_col).alias("key"), text.alias("text"))
    return texts_df.join(broadcast(sample_df), "key").select("text", "label").distinct()
