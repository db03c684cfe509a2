"""Detect licence texts and notices, allowing for edits, insertions and filled-in placeholders.

All templates share one suffix automaton. Streaming a text through it gives the longest template
substring ending at each word. Long matches that occur in the same order in the text and in one
template are chained into a *span*, whose coverage is the fraction of that template it matches.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    lit,
    sort_array,
)
from pyspark.sql.pandas.types import from_arrow_type

from staylens.llm.automaton import SuffixAutomaton
from staylens.llm.columns import wrap_rows, unwrap_rows
from staylens.llm.license_texts import LICENSE_PHRASES, LICENSE_TEMPLATES
from staylens.llm.ragged import run_bounds
from staylens.llm.words import (
    NON_ALPHANUMERIC,
    window_coverage_mask,
    hash_windows,
    isin_hashes,
    map_texts,
    split_words,
)

_MATCH_FIELDS = [("label", pa.string()), ("start", pa.int64())]
_SPAN_FIELDS = [
    *_MATCH_FIELDS,
    ("stop", pa.int64()),
    ("coverage", pa.float64()),
    ("accepted", pa.bool_()),
]
_SCAN_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("places", pa.list_(pa.struct(_MATCH_FIELDS))),
        ("spans", pa.list_(pa.struct(_SPAN_FIELDS))),
    ]
)


@dataclass(frozen=True)
class ChainingConfig:
    """Matches of at least ``min_match`` words are chained across gaps of up to ``max_gap`` words.

    A span is accepted if it covers at least ``min_coverage`` of its template. It is only reported
    if it matches at least ``min_words`` or the whole template, so short templates must match fully.
    """

    min_match: int = 3
    max_gap: int = 40
    min_words: int = 12
    min_coverage: float = 0.6


class _MatchChain(NamedTuple):
    """Chained matches in one template: matched word count, text range and template end offset."""

    covered: int
    start: int
    stop: int
    template_stop: int


class LicenseScanner:
    """Match texts against ``templates`` (label to texts) and ``phrases`` (text to label).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    """

    def __init__(
        self,
        templates: Mapping[str, Sequence[str]] = LICENSE_TEMPLATES,
        phrases: Mapping[str, str] = LICENSE_PHRASES,
        chaining: ChainingConfig = ChainingConfig(),
    ):
        labelled_texts = [
            (text, label) for label, texts in templates.items() for text in texts
        ]
        texts, self._labels = zip(*phrases.items(), *labelled_texts)
        words = split_words(pa.array(texts), NON_ALPHANUMERIC, lower=True)
        hashes = words.hashes()
        sizes = np.diff(words.bounds)
        self._phrase_count = len(phrases)
        self._sizes = sizes.tolist()
        self._chaining = chaining
        sequences = np.split(hashes, words.bounds[1:-1])
        self._automaton = SuffixAutomaton([sequence.tolist() for sequence in sequences])
        seed_widths = np.repeat(np.minimum(sizes, chaining.min_match), sizes)
        self._seeds = {}
        for width in np.unique(seed_widths).tolist():
            windows, in_bounds = hash_windows(hashes, words.bounds, width)
            self._seeds[width] = windows[in_bounds & (seed_widths == width)]

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``n_words``, phrase matches (``places``) and template ``spans``."""
        words = split_words(texts, NON_ALPHANUMERIC, lower=True)
        phrase_matches = defaultdict(list)
        chains = defaultdict(lambda: defaultdict(list))
        for text_id, offset, tokens in self._promising_runs(
            words.hashes(), words.bounds
        ):
            for pattern_id, match in self._matches(offset, tokens):
                if pattern_id < self._phrase_count:
                    phrase_matches[text_id].append(
                        (self._labels[pattern_id], match.start)
                    )
                else:
                    prior_chains = chains[text_id][pattern_id]
                    prior_chains.append(self._best_chain(prior_chains, match))
        spans = {
            text_id: self._spans(by_template) for text_id, by_template in chains.items()
        }
        word_counts = enumerate(np.diff(words.bounds).tolist())
        return pa.array(
            [(n, phrase_matches.get(i, []), spans.get(i, [])) for i, n in word_counts],
            _SCAN_RESULT_TYPE,
        )

    def _promising_runs(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (text index, word offset, tokens) for each run that could contain a match.

        Every qualifying match consists of overlapping seeds, the shortest such matches. A
        vectorized seed lookup lets the automaton skip nearly all of a typical text.
        """
        is_candidate = np.zeros(len(hashes), bool)
        for width, seeds in self._seeds.items():
            windows, in_bounds = hash_windows(hashes, bounds, width)
            is_candidate |= window_coverage_mask(
                in_bounds & isin_hashes(windows, seeds), width
            )
        positions = np.flatnonzero(is_candidate)
        text_ids = np.searchsorted(bounds, positions, "right") - 1
        runs = run_bounds(positions - np.arange(len(positions)) + text_ids).tolist()
        tokens, offsets, text_ids = (
            hashes[positions].tolist(),
            (positions - bounds[text_ids]).tolist(),
            text_ids.tolist(),
        )
        return (
            (text_ids[start], offsets[start], tokens[start:stop])
            for start, stop in zip(runs, runs[1:])
        )

    def _matches(
        self, offset: int, tokens: list[int]
    ) -> Iterator[tuple[int, _MatchChain]]:
        """Yield full phrase and template matches, and long matches the next word cannot extend."""
        statistics = [*self._automaton.matching_statistics(tokens), (0, 0)]
        steps = zip(statistics, statistics[1:])
        for stop, ((state, length), (_, next_length)) in enumerate(steps, offset + 1):
            is_anchor = length >= max(self._chaining.min_match, next_length)
            if length < min(self._seeds):
                continue
            for pattern_id, size in self._automaton.wholes[state]:
                if size <= length:
                    yield pattern_id, _MatchChain(size, stop - size, stop, size)
            for pattern_id, end in self._automaton.ends[state] if is_anchor else ():
                if (
                    pattern_id >= self._phrase_count
                    and length < self._sizes[pattern_id]
                ):
                    yield pattern_id, _MatchChain(length, stop - length, stop, end)

    def _best_chain(
        self, prior_chains: list[_MatchChain], match: _MatchChain
    ) -> _MatchChain:
        """Return the highest-coverage chain ending with ``match``.

        ``prior_chains`` must be in text order.
        """
        best, max_gap = match, self._chaining.max_gap
        for chain in reversed(prior_chains):
            if match.start - chain.stop > max_gap:
                break
            template_advance = match.template_stop - chain.template_stop
            gain = min(match.covered, template_advance, match.stop - chain.stop)
            if gain > 0 and template_advance - match.covered <= max_gap:
                best = max(
                    best,
                    match._replace(covered=chain.covered + gain, start=chain.start),
                )
        return best

    def _spans(self, by_template: dict[int, list[_MatchChain]]) -> list[tuple]:
        """Greedily select non-overlapping spans: accepted first, then by matched word count."""
        candidates = []
        for pattern_id, chains in by_template.items():
            size = self._sizes[pattern_id]
            for covered, start, stop, _ in chains:
                if covered >= min(size, self._chaining.min_words):
                    accepted = covered / size >= self._chaining.min_coverage
                    candidates.append(
                        (accepted, covered, covered / size, start, stop, pattern_id)
                    )
        spans, used_positions = [], set()
        for accepted, _, coverage, start, stop, pattern_id in sorted(
            candidates, reverse=True
        ):
            if used_positions.isdisjoint(range(start, stop)):
                used_positions.update(range(start, stop))
                spans.append(
                    (self._labels[pattern_id], start, stop, coverage, accepted)
                )
        return sorted(spans, key=lambda span: span[1])


def read_templates(folder: str) -> dict[str, list[str]]:
    """Return the built-in templates plus a local folder's ``*.txt`` files, labelled by file name.

    A full-text match suppresses overlapping spans, so licences it only mentions add no spans.
    """
    files = sorted(Path(folder).glob("*.txt"))
    if not files:
        raise FileNotFoundError(f"{folder} has no licence texts")
    templates = {label: list(texts) for label, texts in LICENSE_TEMPLATES.items()}
    for file in files:
        templates.setdefault(file.stem.lower(), []).append(file.read_text("utf-8"))
    return templates


def scan_licenses(
    docs: DataFrame, scanner: LicenseScanner | None = None, text: str = "text"
) -> DataFrame:
    """Scan each full text and add licence detection columns, without a shuffle.

    ``n_base`` counts the matches of the scanner's phrases, ``first_word`` and ``last_word`` are the
    start offsets of the first and last match (null if none), and ``base_labels`` are their labels.
    ``labels`` adds those of the accepted ``spans``; both are distinct, sorted and comma-separated.
    ``score`` is the maximum span coverage. Word offsets are zero-based.

    A null or empty text has no words, empty labels and a score of 0. Duplicate rows get the same
    result. Existing columns with the same names are overwritten. Empty input gives empty output.
    """
    scanner = scanner or LicenseScanner()
    schema = from_arrow_type(_SCAN_RESULT_TYPE).simpleString()
    scanned = wrap_rows(docs, found=map_texts(col(text), scanner.scan, schema))
    phrase_matches = col("found.places")
    spans = col("found.spans")
    accepted_spans = F.filter(spans, lambda span: span["accepted"])
    return unwrap_rows(
        scanned,
        n_words=col("found.n_words"),
        n_base=F.size(phrase_matches).cast("long"),
        first_word=array_min(phrase_matches["start"]),
        last_word=array_max(phrase_matches["start"]),
        base_labels=_format_labels(phrase_matches["label"]),
        labels=_format_labels(concat(phrase_matches["label"], accepted_spans["label"])),
        score=coalesce(array_max(spans["coverage"]), lit(0.0)),
        spans=spans,
    )


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
