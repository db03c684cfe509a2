"""URL filtering with host and path rules, falling back to boosted trees on lexical features."""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    left,
    lit,
    max_by,
    octet_length,
    regexp_count,
    regexp_extract,
    sequence,
    struct,
    transform,
    translate,
    when,
)

from staylens.llm.boosting import BoostingConfig, Forest
from staylens.llm.columns import wrap_rows, unwrap_rows
from staylens.llm.ragged import lengths_to_bounds, parent_indices
from staylens.llm.training import sample_by_hash
from staylens.llm.words import iter_text_slices
from staylens.operators.lookup import look_up
from staylens.storage.workspace import materialize

ALLOW, BLOCK = "allow", "block"
MAX_TRAINING_ROWS = 20_000
# Longer URLs are still scored, but are excluded from the training sample to bound its byte size.
MAX_TRAINING_URL_BYTES = 4096
# Pseudo-count for smoothing a suffix's block rate towards the overall block rate.
SUFFIX_PRIOR = 20

# Hostname keywords that indicate gambling, adult, pharmacy, advertising and spam sites.
UNWANTED_HOST_WORDS = (
    "ads adult bet bets betting casino escort pills poker porn slots spam viagra warez xxx"
).split()

_DIGITS = list(string.digits.encode())
_VOWELS = list(b"aeiou")


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        """The concatenated host and path. The matching rule with the longest name applies."""
        return self.host + self.path


@dataclass(frozen=True)
class SuffixStatistics:
    """Total and blocked counts of training URLs per top-level domain."""

    suffixes: list[str]
    seen: np.ndarray
    blocked: np.ndarray

    @classmethod
    def of(cls, hosts: pa.Array, labels: np.ndarray) -> "SuffixStatistics":
        """Count labelled hosts by their suffix."""
        dict_encoded = _extract_host_suffixes(hosts).dictionary_encode()
        codes = dict_encoded.indices.to_numpy()
        num_bins = len(dict_encoded.dictionary) + 1
        counts = np.bincount(codes, minlength=num_bins), np.bincount(
            codes, labels, num_bins
        )
        return cls(dict_encoded.dictionary.to_pylist(), *counts)

    def features(self, hosts: pa.Array) -> dict[str, np.ndarray]:
        """Return suffix features for each host. Unseen suffixes get the overall block rate."""
        suffixes = _extract_host_suffixes(hosts)
        indices = pc.index_in(
            suffixes, pa.array(self.suffixes, suffixes.type)
        ).fill_null(-1)
        seen = self.seen[indices.to_numpy()]
        blocked = self.blocked[indices.to_numpy()]
        base_rate = self.blocked.sum() / max(self.seen.sum(), 1)
        return {
            "suffix_length": pc.binary_length(suffixes).to_numpy(),
            "suffix_count": seen,
            "suffix_blocked_share": (blocked + SUFFIX_PRIOR * base_rate)
            / (seen + SUFFIX_PRIOR),
        }


@dataclass(frozen=True)
class UrlModel:
    """A boosted tree classifier and the suffix statistics it uses as features."""

    suffixes: SuffixStatistics
    forest: Forest

    def score(self, urls: pa.Array, hosts: pa.Array, paths: pa.Array) -> pa.Array:
        """Return the probability that each URL should be blocked."""
        features = extract_lexical_features(
            urls, hosts, paths
        ) | self.suffixes.features(hosts)
        return pa.array(self.forest.predict(np.column_stack(list(features.values()))))


def parse_url_parts(url: Column) -> dict[str, Column]:
    """Return columns for ``url`` (empty if null), ``host`` (with A-Z lowercased) and ``path``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, and the path from there to ``?``
    or ``#``. Both are empty if the URL has no ``://``.
    """
    url = coalesce(url.cast("string"), lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return {"url": url, "host": _ascii_lower(host), "path": path}


def has_blocked_host_keyword(
    url: Column, keywords: Sequence[str] = UNWANTED_HOST_WORDS
) -> Column:
    """Return whether the host contains a keyword. Use as a weak label when no better one exists."""
    pattern = "|".join(map(re.escape, keywords))
    return parse_url_parts(url)["host"].rlike(f"(?<![a-z])(?:{pattern})(?![a-z])")


def fit_url_model(
    pages_df: DataFrame,
    is_blocked: Column,
    max_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingConfig = BoostingConfig(),
    url_col: str = "url",
) -> UrlModel:
    """Fit a model to predict ``is_blocked`` on a uniform sample of up to ``max_rows`` distinct URLs.

    Rows with a null URL or label are ignored. With no training examples, the model scores 0.5.
    """
    labelled_df = pages_df.select(
        col(url_col).alias("url"), is_blocked.cast("int").alias("label")
    ).dropna()
    labelled_df = labelled_df.filter(octet_length("url") <= MAX_TRAINING_URL_BYTES)
    table = (
        sample_by_hash(labelled_df, max_rows)
        .withColumns(parse_url_parts(col("url")))
        .toArrow()
    )
    urls, hosts, paths = (
        table[name].combine_chunks() for name in ("url", "host", "path")
    )
    labels = table["label"].to_numpy()
    suffix_stats = SuffixStatistics.of(hosts, labels)
    features = extract_lexical_features(urls, hosts, paths) | suffix_stats.features(
        hosts
    )
    monotone_constraints = [int(name == "suffix_blocked_share") for name in features]
    feature_matrix = np.column_stack(list(features.values()))
    return UrlModel(
        suffix_stats, boosting.fit(feature_matrix, labels, monotone_constraints)
    )


def classify_urls(
    pages_df: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] | DataFrame = (),
    max_score: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

    The longest matching rule applies; ties go to the longer host, then to a block rule.
    If no rule matches, ``rule`` is null and the URL is blocked if its score exceeds ``max_score``.

    A sequence of rules is inlined in the query plan, which avoids a shuffle and suits a few hundred
    rules. For a blocklist of any size, pass a DataFrame of ``verdict``, ``host`` and ``path`` to be
    joined. In that DataFrame, null paths are treated as empty and rules without a host never match.

    Null URLs are treated as empty, long URLs are not truncated, and duplicate rows get the same
    result. Input columns with the same names as the new ones are replaced. Empty input produces
    an empty result.
    """

    def score_batch(urls: pa.Array, hosts: pa.Array, paths: pa.Array) -> pa.Array:
        slices = iter_text_slices(urls)
        return pa.concat_arrays(
            [
                model.score(urls[row_slice], hosts[row_slice], paths[row_slice])
                for row_slice in slices
            ]
        )

    parsed_df = wrap_rows(pages_df, **parse_url_parts(col(url_col)))
    if isinstance(rules, DataFrame):
        matched_df = look_up(
            parsed_df,
            _match_longest_rules_from_table(parsed_df, rules),
            ["host", "path"],
            "left",
        )
    else:
        matched_df = parsed_df.withColumn(
            "match", _match_longest_rule(col("host"), col("path"), rules)
        )
    scored_df = matched_df.withColumn(
        "score", arrow_udf(score_batch, "double")("url", "host", "path")
    )
    model_verdict = when(col("score") > max_score, BLOCK).otherwise(ALLOW)
    return unwrap_rows(
        scored_df,
        "host",
        "path",
        rule=col("match.name"),
        verdict=coalesce("match.verdict", model_verdict),
        block_score=col("score"),
    )


def extract_lexical_features(
    urls: pa.Array, hosts: pa.Array, paths: pa.Array
) -> dict[str, np.ndarray]:
    """Compute lengths, depths, digit ratios, entropies and parameter counts via byte histograms."""
    url_hist, host_hist, path_hist = map(_byte_histograms, (urls, hosts, paths))
    queries = pc.replace_substring_regex(urls, r"(?s)^[^?#]*|#.*", "")
    features = {
        "host_depth": host_hist[:, ord(".")],
        "host_hyphens": host_hist[:, ord("-")],
        "host_vowel_share": host_hist[:, _VOWELS].sum(axis=1)
        / np.maximum(host_hist.sum(axis=1), 1),
        "host_has_port_or_user": host_hist[:, list(b":@")].any(axis=1),
        "path_depth": path_hist[:, ord("/")],
        "path_dots": path_hist[:, ord(".")],
        "escapes": url_hist[:, ord("%")],
        "parameters": pc.count_substring_regex(queries, "[?&][^?&]").to_numpy(),
        "query_length": pc.binary_length(queries).to_numpy(),
        "is_secure": pc.starts_with(urls, "https:").to_numpy(zero_copy_only=False),
    }
    for part, counts in (("url", url_hist), ("host", host_hist), ("path", path_hist)):
        length = counts.sum(axis=1)
        row, byte = np.nonzero(counts)
        probs = counts[row, byte] / length[row]
        features[f"{part}_length"] = length
        features[f"{part}_digit_share"] = counts[:, _DIGITS].sum(axis=1) / np.maximum(
            length, 1
        )
        features[f"{part}_entropy"] = np.bincount(
            row, -probs * np.log2(probs), len(counts)
        )
    return features


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    def get_precedence(rule: UrlRule) -> tuple:
        return len(rule.name), len(rule.host), rule.verdict == BLOCK

    match = when(lit(False), lit(None).cast("struct<name: string, verdict: string>"))
    for rule in sorted(rules, key=get_precedence, reverse=True):
        host_matches = (host == rule.host.lower()) | host.endswith(
            f".{rule.host.lower()}"
        )
        outcome = struct(
            lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
        )
        match = match.when(host_matches & path.startswith(rule.path), outcome)
    return match


def _match_longest_rules_from_table(
    parsed_df: DataFrame, rules_df: DataFrame
) -> DataFrame:
    """Return the best ``match`` for each distinct ``host`` and ``path`` that matches a rule.

    Each URL generates one equi-join key per parent domain and distinct rule path length for that
    domain. A site with a million rules therefore costs no more per URL than one with a hundred.
    """
    normalized_rules_df = rules_df.select(
        "verdict",
        _ascii_lower(col("host")).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
    )
    normalized_rules_df = materialize(
        normalized_rules_df.filter("domain != ''").distinct(), "url-rules"
    )
    is_valid_verdict = coalesce(col("verdict").isin(ALLOW, BLOCK), lit(False))
    max_dots_expr = F.max(regexp_count("domain", lit(r"\.")))
    invalid_count, max_dots = normalized_rules_df.agg(
        count_if(~is_valid_verdict), coalesce(max_dots_expr, lit(0))
    ).first()
    if invalid_count:
        raise ValueError(
            f"{invalid_count} rules have a verdict other than {ALLOW} and {BLOCK}"
        )

    depths = sequence(lit(1), lit(max_dots + 1))
    domains = transform(
        depths,
        lambda depth: call_function("substring_index", col("host"), lit("."), -depth),
    )
    host_paths_df = parsed_df.select("host", "path").distinct()
    prefix_lengths_df = normalized_rules_df.select(
        "domain", F.length("prefix").alias("length")
    ).distinct()
    join_keys_df = look_up(
        host_paths_df.withColumn("domain", explode(array_distinct(domains))),
        prefix_lengths_df,
        ["domain"],
    ).withColumn("prefix", left("path", "length"))
    rule_name = concat("domain", "prefix")
    precedence = struct(
        F.length(rule_name), F.length("domain"), col("verdict") == BLOCK
    )
    return (
        look_up(join_keys_df, normalized_rules_df, ["domain", "prefix"])
        .groupBy("host", "path")
        .agg(
            max_by(struct(rule_name.alias("name"), "verdict"), precedence).alias(
                "match"
            )
        )
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_host_suffixes(hosts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(hosts, r"(?s)^.*\.|:\d*$", "")


def _byte_histograms(texts: pa.Array) -> np.ndarray:
    """Return a 256-bin byte histogram for each text, one per row."""
    bounds = lengths_to_bounds(pc.binary_length(texts).to_numpy())
    data = np.frombuffer(pa.concat_arrays([texts]).buffers()[2] or b"", np.uint8)[
        : bounds[-1]
    ]
    return np.bincount(
        256 * parent_indices(bounds) + data, minlength=256 * len(texts)
    ).reshape(-1, 256)
