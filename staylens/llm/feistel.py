"""A keyed permutation of 0..n-1 as a column expression (Black and Rogaway, CT-RSA 2002).

Indices are laid out in a nearly square grid. Each Feistel round shifts the row by a hash of the
column and transposes. Out-of-range results are re-encrypted until they are below n (cycle walking).
A walk visits each of the few padding cells at most once, so no iterative Spark jobs are needed.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    call_function,
    cbrt,
    ceil,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

from staylens.llm.columns import let

FEISTEL_ROUNDS = 6


def permute(index: Column, n: Column, key: Column) -> Column:
    """Return the position of ``index`` in the permutation of 0..n-1 defined by ``key``."""
    height, width = _grid_shape(n)

    def encrypt_round(cell: Column, round_number: Column) -> Column:
        row = integer_divide(cell, width)
        column = cell % width
        return (
            column * height
            + (row + _round_function(key, round_number, column)) % height
        )

    return _cycle_walk(index, n, encrypt_round, sequence(lit(1), lit(FEISTEL_ROUNDS)))


def unpermute(position: Column, n: Column, key: Column) -> Column:
    """Return the index that ``permute`` maps to ``position``."""
    height, width = _grid_shape(n)

    def decrypt_round(cell: Column, round_number: Column) -> Column:
        column = integer_divide(cell, height)
        row = cell % height
        return (
            pmod(row - _round_function(key, round_number, column), height) * width
            + column
        )

    return _cycle_walk(
        position, n, decrypt_round, sequence(lit(FEISTEL_ROUNDS), lit(1))
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact over the full 64-bit range."""
    return call_function("div", dividend, lit(divisor))


def _grid_shape(n: Column) -> tuple[Column, Column]:
    height = ceil(sqrt(n))
    return height, integer_divide(n + height - 1, height)


def _round_function(key: Column, round_number: Column, column: Column) -> Column:
    return shiftrightunsigned(xxhash64(key, round_number, column), 2)


def _cycle_walk(
    start: Column,
    n: Column,
    apply_round: Callable[[Column, Column], Column],
    rounds: Column,
) -> Column:
    """Apply the cipher repeatedly until the result is below ``n``.

    Three nested loops cover the longest possible walk; each is skipped once the value is in range.
    """
    height, width = _grid_shape(n)
    iterations = sequence(lit(0), ceil(cbrt(height * width - n)))

    def walk(cell: Column, depth: int) -> Column:
        if depth:
            next_cell = aggregate(iterations, cell, lambda acc, _: walk(acc, depth - 1))
        else:
            next_cell = aggregate(rounds, cell, apply_round)
        return when(cell < n, cell).otherwise(next_cell)

    return let(
        aggregate(rounds, start.cast("long"), apply_round), lambda cell: walk(cell, 3)
    )
