import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staylens.llm.automaton import SuffixAutomaton
from staylens.llm.license_texts import LICENSE_PHRASES, LICENSE_TEMPLATES
from staylens.llm.licenses import LicenseScanner, read_templates, scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_collisions_resolved,
    documents,
    get_executed_plan,
    random_text,
    with_colliding_columns,
)

SCANNER = LicenseScanner()


def scan_spans(text):
    return [
        tuple(span.values())
        for span in SCANNER.scan(pa.array([text]))[0].as_py()["spans"]
    ]


def searched_by_hand(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (i, label)
        for phrase, label in zip(
            map(str.split, LICENSE_PHRASES), LICENSE_PHRASES.values()
        )
        for i in range(len(words))
        if words[i : i + len(phrase)] == phrase
    ]
    starts = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text("abc", min_size=1, max_size=9), max_size=4),
    st.text("abcd", max_size=25),
)
def test_matching_statistics_match_brute_force_suffix_search(sequences, text):
    automaton = SuffixAutomaton(sequences)
    for stop, (state, length) in enumerate(automaton.matching_statistics(text), 1):
        match_lengths = [
            n
            for n in range(stop + 1)
            if any(text[stop - n : stop] in s for s in sequences)
        ]
        assert length == max(match_lengths, default=0)
        match = text[stop - length : stop]
        full_matches = {
            sequence_id
            for sequence_id, size in automaton.wholes[state]
            if size <= length
        }
        assert full_matches == {
            i for i, sequence in enumerate(sequences) if match.endswith(sequence)
        }
        if length:
            end_positions = [
                (i, end) for i, s in enumerate(sequences) for end in range(len(s) + 1)
            ]
            expected = [
                (i, end)
                for i, end in end_positions
                if sequences[i][:end].endswith(match)
            ]
            assert sorted(automaton.ends[state]) == expected


@pytest.mark.parametrize("label", LICENSE_TEMPLATES)
def test_each_template_matches_only_its_own_label(label):
    for template in LICENSE_TEMPLATES[label]:
        num_words = searched_by_hand(template)[0]
        assert scan_spans(f"ba de\n# {template.upper()} ki") == [
            (label, 2, 2 + num_words, 1.0, True)
        ]


def test_custom_template_match_suppresses_nested_license_mentions(tmp_path):
    with pytest.raises(FileNotFoundError):
        read_templates(str(tmp_path))
    # Synthetic license text for this test.
    text = f"{random_text(random.Random(3), 50)} unlike the GNU Affero General Public License"
    (tmp_path / "Own-1.0.txt").write_text(text)
    scanner = LicenseScanner(read_templates(str(tmp_path)))
    rows = scanner.scan(pa.array([text, "All rights reserved"])).to_pylist()
    assert [label for label, *_ in scan_spans(text)] == ["agpl"]
    assert [span["label"] for row in rows for span in row["spans"]] == [
        "own-1.0",
        "all-rights-reserved",
    ]


def test_license_with_substitutions_and_insertions_matches_as_one_span():
    # Deliberately garbled for the test.
    words = LICENSE_TEMPLATES["mit"][0].split()
    words[7:-7:11] = ["typo"] * len(words[7:-7:11])
    words[60:60] = random_text(random.Random(0), 20).split()
    ((label, start, stop, coverage, accepted),) = scan_spans(" ".join(words))
    assert (label, start, stop, accepted) == (
        "mit",
        0,
        searched_by_hand(" ".join(words))[0],
        True,
    )
    assert 0.85 < coverage < 0.95


def test_out_of_order_or_distant_fragments_are_not_accepted():
    words = LICENSE_TEMPLATES["mit"][0].split()
    fragments = [" ".join(words[i : i + 20]) for i in range(0, len(words), 20)]
    for text in (
        " ".join(reversed(fragments)),
        f" {random_text(random.Random(1), 60)} ".join(fragments),
    ):
        assert scan_spans(text) and not any(
            accepted for *_, accepted in scan_spans(text)
        )


def test_phrase_search_matches_brute_force_on_edge_case_and_random_texts(spark):
    rng = random.Random(2)
    fragments = [
        *LICENSE_PHRASES,
        "gnu general",
        *"CC-BY cc by MIT license licenseé the nc".split(),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "ends with cc",
        "by the way",
        f"{random_text(rng, 250_000)} MIT_License",
    ]
    texts += [rng.choice(" \n/").join(rng.choices(fragments, k=12)) for _ in range(300)]
    scanned = scan_licenses(
        with_colliding_columns(documents(spark, texts), "labels", "score")
    )
    rows = scanned.collect()
    actual = [
        (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows
    ]
    assert actual == list(map(searched_by_hand, texts))
    assert all(
        set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) for r in rows
    )
    assert (rows[0].labels, rows[0].score, rows[0].spans) == ("", 0.0, [])
    assert_collisions_resolved(rows, "labels", "score")
    assert "Exchange" not in get_executed_plan(scanned)


def test_labels_include_both_span_and_phrase_labels(spark):
    texts = [
        "Licensed under CC BY-NC 4.0.",
        f"{LICENSE_TEMPLATES['isc'][0]} All rights reserved.",
    ]
    rows = (
        scan_licenses(documents(spark, texts))
        .select("base_labels", "labels", "score")
        .collect()
    )
    assert rows == [
        ("cc-by", "cc-by,cc-by-nc", 1.0),
        ("", "all-rights-reserved,isc", 1.0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
