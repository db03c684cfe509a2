"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All but
the last return ``DOCUMENT_COLUMNS``; any other input columns are dropped, regardless of name.
Every stage processes full texts and returns an empty DataFrame for empty input.

When run as a script, it persists the stage outputs and training shards to an output directory.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from staylens.llm.jaccard import find_near_duplicates
from staylens.llm.mixing import sample_mixture
from staylens.llm.queries import (
    PII_SECRET_CONF_KEY,
    SHARDS,
    compute_mixture_targets,
    build_packing_manifest,
    read_corpus_table,
    build_training_sequences,
    with_surrogates,
    with_toxicity,
)
from staylens.llm.run_folder import RunFolder
from staylens.llm.sharding import assign_shards, write_shards
from staylens.llm.words import word_count
from staylens.session import get_spark_session
from staylens.storage.workspace import Passes, materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language.

    Thresholds are learned from the labelled documents in ``sf_dir``. Null text is scored as empty,
    a null language uses the global threshold, and duplicate rows get the same result.
    """
    scored_df = with_toxicity(spark, docs.select(DOCUMENT_COLUMNS), sf_dir)
    return scored_df.filter(~col("rejected")).select(DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group.

    Documents with no words are not grouped and are always kept.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return find_near_duplicates(docs).keep_one_per_group(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` where the text changed.

    No rows are dropped, and null text stays null.
    """
    is_changed = col("n_replaced") > 0
    n_chars = when(is_changed, length("text")).otherwise(col("n_chars"))
    masked_df = with_surrogates(docs.select(DOCUMENT_COLUMNS))
    return masked_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source's share of words matches its weight.

    Upsampled copies keep their ``doc_id``. Null counts as a separate source, duplicate rows are
    sampled independently, and documents with no words are dropped. Row order is not preserved,
    since packing determines the final order.
    """
    sized_df = docs.select(*DOCUMENT_COLUMNS, word_count(col("text")).alias("size"))
    sized_df = materialize(sized_df, "sized-documents")
    return sample_mixture(sized_df, compute_mixture_targets(sized_df)).select(
        DOCUMENT_COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its sequence and offset.

    Every copy of a document is packed. Null text is treated as empty.
    """
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("pii", replace_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with Passes("corpus-pipeline") as passes:
        for _, stage in STAGES:
            docs = passes.add(stage(spark, docs, sf_dir), replacing=docs)
        return passes.keep(docs)


def prepare_corpus(
    spark: SparkSession, data_dir: str, output_dir: str, shards: int = SHARDS
) -> dict[str, DataFrame]:
    """Persist each text stage's output, then write the packed token ids as shuffled ``shards``.

    Returns the tables keyed by directory name. Rerunning with the same directories skips completed
    steps. The secret for PII surrogates must be set in the session config.
    """
    if not spark.conf.get(PII_SECRET_CONF_KEY, None):
        raise ValueError(f"set {PII_SECRET_CONF_KEY}; the default is public")
    run_folder = RunFolder(spark, output_dir, data_dir)
    tables = {}
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = tables[name] = run_folder.table(
            name, partial(stage, spark, docs, data_dir)
        )

    def build_sharded_sequences() -> DataFrame:
        sequences_df = materialize(build_training_sequences(docs), "sequences")
        return assign_shards(sequences_df, shards, key=["sequence_id"])

    return tables | {
        "shards": run_folder.table("shards", build_sharded_sequences, write_shards)
    }


def main() -> None:
    """Prepare the corpus given on the command line and print each table's row count."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder, or that of a run to resume")
    parser.add_argument(
        "--shards", type=int, default=SHARDS, help="default: %(default)s"
    )
    args = vars(parser.parse_args())
    for name, table in prepare_corpus(
        get_spark_session("corpus-pipeline"), **args
    ).items():
        print(f"{name}: {table.count()} rows")


if __name__ == "__main__":
    main()
