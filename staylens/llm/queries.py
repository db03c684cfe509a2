"""Run each corpus operator with its production settings on the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
)

from staylens.llm.embedding_dedup import dedup_embeddings
from staylens.llm.jaccard import find_near_duplicates
from staylens.llm.licenses import scan_licenses
from staylens.llm.mixing import (
    cyclic_weights,
    sample_mixture,
    compute_source_sizes,
    compute_source_targets,
)
from staylens.llm.packing import assemble_sequences, pack_pieces, tokenize_pieces
from staylens.llm.pii import replace_pii
from staylens.llm.quality import fit_quality_model, score_quality
from staylens.llm.sharding import assign_shards
from staylens.llm.toxicity import (
    DEFAULT_THRESHOLD,
    calibrate_thresholds,
    fit_toxicity_model,
    classify_toxicity,
)
from staylens.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_url_model,
    has_blocked_host_keyword,
    classify_urls,
)
from staylens.llm.words import word_count
from staylens.operators.lookup import broadcast_if_few
from staylens.sources.tables import table_path
from staylens.storage.filesystem import escape_glob
from staylens.storage.workspace import materialize

SOURCE_WEIGHTS = (1, 2, 3)
SHARDS = 40
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

PII_SECRET_CONF_KEY = "spark.staylens.pii.secret"
# For trial runs only: this secret is public, so anyone can check a guess against a surrogate.
TRIAL_PII_SECRET = "trial"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(escape_glob(table_path(data_dir, name)))


def is_held_out() -> Column:
    """Flag the 25% of documents whose labels are held out to evaluate the toxicity filter."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def with_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Classify ``docs`` using a model and thresholds fit on labelled documents in ``data_dir``."""
    examples = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    model = fit_toxicity_model(examples, labels)
    return classify_toxicity(docs, model, calibrate_thresholds(examples, labels, model))


def with_surrogates(docs: DataFrame) -> DataFrame:
    """Replace PII using the secret set under ``PII_SECRET_CONF_KEY`` in the session config."""
    return replace_pii(
        docs, docs.sparkSession.conf.get(PII_SECRET_CONF_KEY, TRIAL_PII_SECRET)
    )


def compute_mixture_targets(doc_sizes: DataFrame) -> DataFrame:
    """Allocate the total document ``size`` across sources, cycling through ``SOURCE_WEIGHTS``."""
    targets = compute_source_targets(
        compute_source_sizes(doc_sizes), cyclic_weights(SOURCE_WEIGHTS)
    )
    return materialize(targets, "mix-targets")


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    pieces = _tokenize_documents(docs, tokenizer_dir)
    checksum = crc32("ids").alias("ids_crc32")
    return pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed and padded training sequences with their token ids."""
    return assemble_sequences(pack_pieces(_tokenize_documents(docs, tokenizer_dir)))


def _tokenize_documents(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_pieces(
        docs.select("doc_id", "text"), tokenizer_file, END_OF_DOCUMENT_ID
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and ``shard:slot`` positions in the weighted mix.

    Each row is treated as a separate document, even if its id is null or duplicated.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = docs.select("doc_id", "source", word_count(col("text")).alias("size"))
    doc_sizes = materialize(
        doc_sizes.withColumn("row_id", monotonically_increasing_id()), "sizes"
    )
    targets = compute_mixture_targets(doc_sizes)
    positions = sort_array(collect_list(concat_ws(":", "shard", "slot")))
    sampled = (
        sample_mixture(doc_sizes, targets)
        .groupBy("row_id")
        .agg(F.sum("size").alias("taken"), array_join(positions, ",").alias("places"))
    )
    targets = broadcast_if_few(targets.withColumnRenamed("source", "name"))
    return (
        doc_sizes.join(targets, col("source").eqNullSafe(col("name")))
        .join(sampled, "row_id", "left")
        .select("doc_id", "size", "source_size", "target", "taken", "source", "places")
        .fillna({"taken": 0, "places": ""})
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules and model."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, read_corpus_table(spark, data_dir, "labels"))
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored = score_quality(docs, model)
    return scored.select("doc_id", *stat_cols, "base_failed", "kept", "quality_score")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by ``URL_RULES``, falling back to the model.

    Pages are unlabelled, so the model is trained using blocked host keywords as weak labels.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    model = fit_url_model(pages, has_blocked_host_keyword(col("url")))
    return classify_urls(pages, model, URL_RULES).drop("url")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and its group at Jaccard similarity 0.8."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    ).documents


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's stored size, checksum and position in shards balanced by row count."""
    digests = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (coalesce(octet_length("text").cast("long"), lit(0)) + 16).alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    sharded = assign_shards(digests, SHARDS)
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(*digests.columns, "shard", "slot", grown_shard, "row_number")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links, group and representative flag at cosine similarity 0.95."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    return dedup_embeddings(vectors).drop("embedding")


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and a summary of the PII replaced."""
    return with_surrogates(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``build_packing_manifest`` on all documents."""
    return build_packing_manifest(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and predictions at the default and per-language thresholds."""
    scored = with_toxicity(
        spark, read_corpus_table(spark, data_dir, "documents"), data_dir
    )
    predicted = (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    held_out = is_held_out().alias("held_out")
    return scored.select(
        "doc_id", held_out, "score", predicted, "threshold", "rejected"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_licenses(docs).drop("text", "spans")
