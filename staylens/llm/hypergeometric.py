"""Deterministic, keyed sampling without replacement, as column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from staylens.llm.columns import let

# By Hoeffding's bound, outcomes more than this multiple of sqrt(draws) from the mean have a total
# probability below 1e-21, far less than a double-precision random number can resolve.
_TAIL_CUTOFF = 5


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample the number of ``successes`` among ``draws`` from ``population``, seeded by ``key``.

    Uses the Gumbel-max trick to sample the exact distribution: a single pass over the outcomes
    updates the log-probability by recurrence and takes the argmax after adding Gumbel noise.
    """
    excess_failures = population - successes - draws
    mean = try_divide(successes.cast("double") * draws, population)
    max_deviation = _TAIL_CUTOFF * sqrt(least(successes, draws))
    min_outcome = greatest(lit(0), -excess_failures, floor(mean - max_deviation))
    max_outcome = least(successes, draws, ceil(mean + max_deviation))

    def make_state(log_prob: Column, score: Column, outcome: Column) -> Column:
        best = struct(score.alias("score"), outcome.alias("outcome"))
        return struct(log_prob.alias("log_chance"), best.alias("best"))

    def update_state(acc: Column, k: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key, k), 12) + 0.5) / 2.0**52
        score = acc["log_chance"] - log(-log(uniform))
        candidate = struct(score.alias("score"), k.alias("outcome"))
        pmf_ratio = (successes - k) / (k + 1) * (draws - k) / (excess_failures + k + 1)
        return struct(
            (acc["log_chance"] + log(pmf_ratio)).alias("log_chance"),
            greatest(acc["best"], candidate).alias("best"),
        )

    initial = make_state(lit(0.0), lit(float("-inf")), min_outcome)
    return aggregate(sequence(min_outcome, max_outcome), initial, update_state)["best"][
        "outcome"
    ]


def sample_multivariate_hypergeometric(
    totals: Column, depth: int, draws: Column, key: Column
) -> Column:
    """Sample without replacement from ``2 ** depth`` categories by bisecting the category range.

    ``totals`` and the result are cumulative counts over the categories, from 0 to the overall sum.
    """

    def bisect_ranges(cum_draws: Column, span: Column) -> Column:
        def split_range(offset: Column, index: Column) -> Column:
            low, middle, high = (
                get(totals, (2 * index + step) * span) for step in range(3)
            )
            params = array(high - low, middle - low, get(cum_draws, index + 1) - offset)
            range_key = xxhash64(key, span, index)
            left_draws = let(
                params, lambda p: sample_hypergeometric(p[0], p[1], p[2], range_key)
            )
            is_last = index == size(cum_draws) - 1
            return when(is_last, array(offset)).otherwise(
                array(offset, offset + left_draws)
            )

        return flatten(transform(cum_draws, split_range))

    spans = array(*(lit(2**level) for level in reversed(range(depth)))).cast(
        "array<int>"
    )
    return aggregate(spans, array(lit(0), draws).cast("array<bigint>"), bisect_ranges)
