"""Stay classification: length-of-stay buckets, per-class counts and the most popular class."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from staylens.functions.reuse import built_once


@dataclass(frozen=True)
class StayClass:
    """A length-of-stay bucket, ``min_days`` to ``max_days`` inclusive; ``None`` means unbounded."""

    code: int
    label: str
    count_column: str
    min_days: int | None = None
    max_days: int | None = None

    def covers(self, days: Column) -> Column:
        """Return whether the length of stay falls in this bucket."""
        meets_min = days.isNotNull() if self.min_days is None else days >= self.min_days
        return (
            meets_min if self.max_days is None else meets_min & (days <= self.max_days)
        )


@dataclass(frozen=True)
class StayScheme:
    """A scheme for classifying stays by length.

    A stay is assigned to the first matching bucket in ``bands``. Stays with no match or a null
    length fall back to ``default``. ``tie_order`` lists every label in tie-break order: when counts
    are equal, the earlier class ranks as more popular. It also sets the order of the count columns.
    """

    bands: tuple[StayClass, ...]
    default: StayClass
    tie_order: tuple[str, ...]

    def __post_init__(self) -> None:
        classes = (*self.bands, self.default)
        for attribute in ("code", "label", "count_column"):
            if len({getattr(stay, attribute) for stay in classes}) < len(classes):
                raise ValueError(f"every stay class needs a {attribute} of its own")
        if sorted(self.tie_order) != sorted(stay.label for stay in classes):
            raise ValueError("tie_order must name every stay class exactly once")

    @property
    def classes(self) -> list[StayClass]:
        """All stay classes, in tie-break order."""
        by_label = {stay.label: stay for stay in (*self.bands, self.default)}
        return [by_label[label] for label in self.tie_order]

    @property
    def count_columns(self) -> list[str]:
        """Summary count column names: all bookings, bookings with children, and one per class."""
        return ["all_cnt", "child_cnt", *(stay.count_column for stay in self.classes)]

    @built_once
    def code(self, days_col: str = "stay_days") -> Column:
        """Map a length of stay to its class code."""
        matches = [when(band.covers(col(days_col)), band.code) for band in self.bands]
        return coalesce(*matches, lit(self.default.code))

    @built_once
    def label(self, code: str = "stay_type") -> Column:
        """Map a class code to its label."""
        return coalesce(
            *(when(col(code) == stay.code, stay.label) for stay in self.classes)
        )

    @built_once
    def counts(self) -> tuple[Column, ...]:
        """Return aggregate expressions that compute the count columns from classified bookings."""
        return (
            F.count("*").alias("all_cnt"),
            count_if(has_children()).alias("child_cnt"),
            *(
                count_if(col("stay_type") == stay.code).alias(stay.count_column)
                for stay in self.classes
            ),
        )

    @built_once
    def sums(self) -> tuple[Column, ...]:
        """Return aggregate expressions that sum each count column."""
        return tuple(F.sum(name).alias(name) for name in self.count_columns)

    @built_once
    def sums_where(self, flag_col: str, prefix: str) -> tuple[Column, ...]:
        """Like :meth:`sums`, but only sum rows where ``flag_col`` is true and prefix the names."""
        return tuple(
            F.sum(when(col(flag_col), col(name)).otherwise(0)).alias(prefix + name)
            for name in self.count_columns
        )

    @built_once
    def most_popular(self, prefix: str = "") -> Column:
        """Return the class label with the highest count, or null if there are no bookings."""
        counts = {stay.label: col(prefix + stay.count_column) for stay in self.classes}
        max_count = greatest(*counts.values(), lit(1))
        return coalesce(
            *(when(count == max_count, label) for label, count in counts.items())
        )

    @built_once
    def class_rows(self) -> Column:
        """Unpivot the count columns into one (stay_label, stay_cnt) row per class."""
        structs = [
            struct(
                lit(stay.label).alias("stay_label"),
                col(stay.count_column).alias("stay_cnt"),
            )
            for stay in self.classes
        ]
        return inline(array(*structs))


@built_once
def has_children(name: str = "cnt_child") -> Column:
    """Return whether a booking includes at least one child."""
    return col(name) > 0


@built_once
def is_regular_stay(name: str = "stay_days") -> Column:
    """Return whether a stay lasts between 1 and :data:`MAX_STAY_DAYS` nights, inclusive."""
    return col(name).between(1, MAX_STAY_DAYS)


# Stay classes in the published summary: code, label, count column and range in days.
MAX_STAY_DAYS = 30
ERRONEOUS = StayClass(0, "ERRONEOUS_DATA", "erroneous_stay_cnt")
SHORT = StayClass(1, "SHORT_STAY", "short_stay_cnt", None, 1)
STANDARD = StayClass(2, "STANDARD_STAY", "stand_stay_cnt", 2, 7)
EXTENDED = StayClass(3, "STANDARD_EXTENDED_STAY", "stand_extended_stay_cnt", 8, 14)
LONG = StayClass(4, "LONG_STAY", "long_stay_cnt", 15, MAX_STAY_DAYS)

STANDARD_SCHEME = StayScheme(
    bands=(SHORT, STANDARD, EXTENDED, LONG),
    default=ERRONEOUS,
    tie_order=(
        SHORT.label,
        ERRONEOUS.label,
        STANDARD.label,
        EXTENDED.label,
        LONG.label,
    ),
)
