import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from staylens.llm.shingles import shingle_sets
from staylens.llm.words import split_words, iter_text_slices, word_count
from tests.llm.support import EDGE_CASE_TEXTS, ascii_lower, documents, tokenize

TEXTS = st.lists(
    st.none() | st.text("abAé\x00 \n", max_size=60), min_size=1, max_size=8
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_hashes_are_consistent_and_collision_free(texts):
    words = split_words(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in tokenize(text)]
    hashes = words.hashes().tolist()
    assert np.diff(words.bounds).tolist() == [len(tokenize(text)) for text in texts]
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_long_word_hash_depends_on_every_byte_and_its_position():
    variants = ["a" * n + "b" + "a" * (40 - n) for n in range(41)] + [
        "a" * n for n in range(1, 42)
    ]
    assert len(set(split_words(pa.array(variants)).hashes())) == len(variants)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_overlap_matches_word_ngram_overlap(texts, width):
    shingles, bounds = shingle_sets(pa.array(texts, pa.string()), width)
    actual = [hashes.tolist() for hashes in np.split(shingles, bounds[1:-1])]
    expected = [
        {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        }
        for words in (tokenize(ascii_lower(text)) for text in texts)
    ]
    assert all(hashes == sorted(set(hashes)) for hashes in actual)
    overlaps = [len(set(left) & set(right)) for left in actual for right in actual]
    assert overlaps == [len(left & right) for left in expected for right in expected]


def test_text_slices_cover_input_and_split_by_size():
    texts = pa.array(["x" * 84] * 25 + ["x" * 5000, None])
    slices = list(iter_text_slices(texts, 1000))
    assert [(s.start, s.stop) for s in slices] == [
        (0, 10),
        (10, 20),
        (20, 26),
        (26, 27),
    ]


def test_word_count_splits_on_ascii_whitespace(spark):
    counts = documents(spark, EDGE_CASE_TEXTS).select(word_count(col("text"))).collect()
    assert [count for (count,) in counts] == [
        len(tokenize(text)) for text in EDGE_CASE_TEXTS
    ]
