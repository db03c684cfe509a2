"""Small test corpora and shared helpers. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "one",
    "ONE  Two\tthree",
    "no\u00a0break thin\u2009space\u0085next\x1cline \x00 nul\x00",
    "ÉTÉ été Straße ΟΔΟΣ İstanbul 東京 🌴🌴 e\u0301",
    "x" * 70_000,
    "a a a a a a a a a a a a",
    "same line\nsame line\r\nsame line\n\n \n \nsame line",
]

# Column names that the operators use internally, plus one that needs quoting.
INTERNAL_COLUMN_NAMES = (
    "row fields key rank _lot _bucket position number doc a.b".split()
)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, num_words: int) -> str:
    syllables = "ba de ki lo mu na pe ri so tu".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(words)


def documents(
    spark: SparkSession, texts: Sequence, langs=("en",), sources=("web",)
) -> DataFrame:
    """Build a documents DataFrame with IDs starting at 0, cycling through languages and sources."""
    rows = [
        (i, text, langs[i % len(langs)], sources[i % len(sources)], len(text or ""))
        for i, text in enumerate(texts)
    ]
    return make_dataframe(spark, rows, DOCUMENTS_SCHEMA)


def with_colliding_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add sentinel columns with the internal column names and the uppercased output names."""
    names = [*INTERNAL_COLUMN_NAMES, *map(str.upper, output_columns)]
    return df.select("*", *(lit("mine").alias(name) for name in names))


def assert_collisions_resolved(rows: list, *output_columns: str) -> None:
    """Assert that input columns with internal names are kept and those with output names replaced."""
    names = [name.lower() for name in rows[0].__fields__]
    assert len(names) == len(set(names))
    assert all(row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES)
    assert all(row[name] != "mine" for row in rows for name in output_columns)


def reference_connected_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in node_ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_in_plan(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", get_executed_plan(df))
