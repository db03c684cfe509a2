"""Tests for null handling in the built-in queries and for the README example."""

import random
import re
from pathlib import Path

import pytest

from staylens.llm import queries
from tests.llm.support import DOCUMENTS_SCHEMA, documents, random_text
from tests.support import make_dataframe

SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Expected leading columns of each query's result for a row with id 7 and all other columns null.
EXPECTED_FOR_NULL_ROW = {
    queries.source_mix: (7, 0, 0, 0.0, 0),
    queries.quality_verdicts: (7, 0, 0, 0, 0, 0, True, False),
    queries.url_verdicts: (7, "", "", None, "allow"),
    queries.near_duplicate_groups: (7, 0, 7),
    queries.shard_manifest: (7, 16, 0, "rows", 0, 0, None),
    queries.embedding_duplicates: (7, 0, 7, True),
    queries.pii_surrogates: (7, None, 0, ""),
    queries.packed_pieces: (7, 0, 1, 0x8B4D1797, 1, 0, 0),
    queries.toxicity_scores: (7, True, pytest.approx(0.01, abs=0.001), 0),
    queries.license_findings: (7, 0, 0, None, None, "", "", 0.0),
}


@pytest.fixture(scope="module")
def null_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("nulls")
    for name, schema in SCHEMAS.items():
        make_dataframe(spark, [(7,)], schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED_FOR_NULL_ROW)
def test_query_handles_null_row(spark, null_dir, query):
    (row,), expected = query(spark, null_dir).collect(), EXPECTED_FOR_NULL_ROW[query]
    assert row[: len(expected)] == expected


def test_readme_example_writes_sharded_sequences(spark, tokenizer_dir, tmp_path):
    readme = Path(queries.__file__).with_name("README.md").read_text("utf-8")
    rng = random.Random(0)
    namespace = {
        "docs": documents(
            spark, [random_text(rng, 300) for _ in range(40)], sources=["web", "books"]
        ),
        "secret": "made up for the test",
        "tokenizer_file": f"{tokenizer_dir}/{queries.TOKENIZER_FILE}",
        "output": str(tmp_path / "shards"),
    }
    exec(re.search("```python\n(.*?)```", readme, re.DOTALL)[1], namespace)
    rows = spark.read.parquet(namespace["output"]).collect()
    assert {(row.shard, len(row.ids)) for row in rows} == {
        (n, 4 * 4096) for n in range(4)
    }


def test_source_mix_counts_rows_with_duplicate_and_null_ids_separately(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (n % 7 or None, random_text(rng, 1 + n % 9), "en", "ab"[n % 2], 0)
        for n in range(300)
    ]
    make_dataframe(spark, rows + rows[:50], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    mixed = queries.source_mix(spark, str(tmp_path)).collect()
    assert len(mixed) == 350 and all(row.taken <= 3 * row.size for row in mixed)
    for source, target in {(row.source, row.target) for row in mixed}:
        assert (
            abs(sum(row.taken for row in mixed if row.source == source) - target)
            <= 9 / 2
        )
