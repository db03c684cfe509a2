"""The result of validating an input."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, struct, when

from staylens.storage.workspace import materialize


@dataclass(frozen=True)
class Screened:
    """A validated input in which every row is either accepted or rejected with a reason.

    ``rows`` holds both kinds, with the original columns, the parsed columns and a ``reason`` that
    is null for accepted rows. It may be a streaming DataFrame.
    """

    rows: DataFrame
    original_columns: tuple[str, ...]
    record_columns: tuple[str, ...]

    @cached_property
    def accepted(self) -> DataFrame:
        """The typed records that passed validation."""
        return self.rows.filter("reason IS NULL").selectExpr(*self.record_columns)

    @cached_property
    def rejected(self) -> DataFrame:
        """The rejected rows in their original form, with their ``reason``.

        They are a small fraction of each input split, so they are rebalanced to avoid small files.
        """
        rejects = self.rows.filter("reason IS NOT NULL").select(
            *self.original_columns, "reason"
        )
        return rejects.hint("rebalance")

    def accepted_with(self, *original_columns: str) -> DataFrame:
        """Return the accepted records with the given original columns appended."""
        return self.rows.filter("reason IS NULL").selectExpr(
            *self.record_columns, *original_columns
        )

    def parsed_once(self) -> "Screened":
        """Eagerly materialize the result in scratch space to avoid re-parsing an expensive source.

        Only rejected rows keep their original columns, so the table is far smaller than the input.
        """
        original = when(isnotnull("reason"), struct(*self.original_columns))
        projected = self.rows.select(
            *map(expr, self.record_columns), original.alias("original"), "reason"
        )
        materialized = materialize(projected, "parsed")
        return Screened(materialized, ("original.*",), tuple(self.accepted.columns))
