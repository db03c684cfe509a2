import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staylens.llm.quality import (
    fit_quality_model,
    score_quality,
    compute_text_statistics,
)
from staylens.llm.queries import read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_collisions_resolved,
    documents,
    get_executed_plan,
    random_text,
    with_colliding_columns,
    tokenize,
)
from tests.support import make_dataframe

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def counted_by_hand(text):
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@pytest.fixture(scope="module")
def untrained(spark):
    labels = make_dataframe(spark, [(0, None), (99, 1)], "doc_id bigint, quality int")
    return fit_quality_model(documents(spark, ["text"]), labels)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a ", *"é\n#\r"])).map("".join), min_size=1
    )
)
def test_statistics_match_reference_implementation(texts):
    statistics = compute_text_statistics(pa.array(texts))
    assert list(zip(*(statistics[name] for name in COUNT_COLUMNS))) == list(
        map(counted_by_hand, texts)
    )


def test_scores_edge_case_texts_without_truncation_or_shuffle(spark, untrained):
    long_text = random_text(random.Random(0), 300_000)
    texts = [*EDGE_CASE_TEXTS, f"{long_text} {long_text[:200]}"]
    scored_df = score_quality(
        with_colliding_columns(documents(spark, texts), "n_words", "kept"), untrained
    )
    rows = scored_df.collect()
    counts = [tuple(row[name] for name in COUNT_COLUMNS) for row in rows]
    assert counts == list(map(counted_by_hand, texts))
    assert [row.kept for row in rows] == [False] * len(EDGE_CASE_TEXTS) + [True]
    assert_collisions_resolved(rows, "n_words", "kept")
    assert "Exchange" not in get_executed_plan(scored_df)


def test_base_rules_at_threshold_boundaries(spark, untrained):
    def unique_words(count):
        return " ".join(f"w{n}" for n in range(count))

    repeated = "a b c d e a b c d e "
    texts = [
        unique_words(9),
        unique_words(10),
        repeated + unique_words(39),
        repeated + unique_words(40),
    ]
    rows = score_quality(documents(spark, texts), untrained).collect()
    assert [(row.base_failed, row.kept) for row in rows] == [
        (True, False),
        (False, True),
    ] * 2


def test_empty_input_returns_no_rows(spark, untrained):
    assert score_quality(documents(spark, []), untrained).collect() == []


def test_held_out_predictions_match_labels(spark, corpus_dir):
    docs, labels = (
        read_corpus_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels.filter("doc_id % 3 != 0"), max_rows=250)
    rows = (
        score_quality(docs, model)
        .join(labels.filter("doc_id % 3 = 0"), "doc_id")
        .collect()
    )
    n_correct = sum(row.kept == row.quality for row in rows)
    assert n_correct > 0.93 * len(rows)
    assert n_correct > sum(row.base_failed != row.quality for row in rows)
