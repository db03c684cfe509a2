"""End-to-end corpus pipeline tests. The toxic term and the email address are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from staylens.llm.queries import PII_SECRET_CONF_KEY, TOKENIZER_FILE
from staylens.storage.workspace import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_colliding_columns,
    tokenize,
)
from tests.support import make_dataframe

TOXIC_DOC_IDS = range(0, 200, 5)
COPY, NEAR_COPY, PERSONAL, LONG = range(200, 204)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [random_text(rng, 80) + " grelk" * (n in TOXIC_DOC_IDS) for n in range(200)]
    texts += [
        texts[1],
        f"{texts[2]} more",
        "ask ann@example.org",
        random_text(rng, 30_000),
    ]
    texts += EDGE_CASE_TEXTS
    docs = documents(
        spark, texts, langs=["en", "de", None], sources=["a", "a", "b", None]
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = [(n, int(n in TOXIC_DOC_IDS)) for n in range(150)]
    make_dataframe(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    null_id_df = make_dataframe(
        spark, [(None,) * 5, (None, "has no id", None, None, None)], DOCUMENTS_SCHEMA
    )
    docs = docs.union(docs.filter("doc_id = 3")).union(null_id_df)
    results = [docs.collect()]
    for _, stage in STAGES:
        assert docs.columns == DOCUMENT_COLUMNS
        colliding_df = with_colliding_columns(
            docs, "score", "size", "shard", "n_replaced", "length"
        )
        docs = materialize(stage(spark, colliding_df, folder), "test")
        results.append(docs.collect())
    raw, non_toxic, deduplicated, pseudonymized, mixed, packed = results

    def id_counts(rows):
        return Counter(row.doc_id for row in rows)

    assert id_counts(raw) - id_counts(non_toxic) == Counter(TOXIC_DOC_IDS)
    edge_case_duplicate_id = LONG + 2 + EDGE_CASE_TEXTS.index("one")
    assert id_counts(non_toxic) - id_counts(deduplicated) == Counter(
        [3, COPY, NEAR_COPY, edge_case_duplicate_id]
    )
    (changed,) = set(pseudonymized) - set(deduplicated)
    assert (
        id_counts(pseudonymized) == id_counts(deduplicated)
        and changed.doc_id == PERSONAL
    )
    assert "ann@example" not in changed.text and changed.n_chars == len(changed.text)
    assert set(mixed) < set(pseudonymized) and max(id_counts(mixed).values()) in (2, 3)
    assert all(tokenize(row.text) for row in mixed)
    assert id_counts(piece for piece in packed if piece.start == 0) == id_counts(mixed)


@pytest.mark.parametrize("name", dict(STAGES))
def test_stage_returns_no_rows_for_empty_input(spark, folder, name):
    assert dict(STAGES)[name](spark, documents(spark, []), folder).collect() == []


def test_run_excludes_toxic_and_duplicate_documents(spark, folder):
    packed_ids = {
        piece.doc_id for piece in corpus_pipeline.run(spark, folder).collect()
    }
    assert len(packed_ids) > 100 and packed_ids.isdisjoint(
        [*TOXIC_DOC_IDS, COPY, NEAR_COPY]
    )


def test_shard_token_ids_match_tokenized_mixture(
    spark, settings, folder, tokenizer_dir, tmp_path
):
    output = str(tmp_path / "corpus")
    with pytest.raises(ValueError, match="secret"):
        corpus_pipeline.prepare_corpus(spark, folder, output)
    with settings({PII_SECRET_CONF_KEY: "made up for the test"}):
        tables = corpus_pipeline.prepare_corpus(spark, folder, output, shards=3)

    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{TOKENIZER_FILE}")
    expected = Counter()
    for row in tables["mixing"].collect():
        token_ids = (*tokenizer.encode(row.text, add_special_tokens=False).ids, 2)
        expected.update(
            token_ids[start : start + 4096] for start in range(0, len(token_ids), 4096)
        )
    sequences = tables["shards"].collect()
    assert {row.shard for row in sequences} == {0, 1, 2}
    assert expected == Counter(
        tuple(piece.tolist())
        for row in sequences
        for piece in np.split(
            np.frombuffer(row.ids, "<u4")[: row.n_tokens], row.offsets[1:]
        )
    )
