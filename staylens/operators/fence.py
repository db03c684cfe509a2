"""An optimizer barrier that prevents expensive columns from being recomputed."""

from pyspark.sql import DataFrame


def fence(rows: DataFrame, *names: str) -> DataFrame:
    """Block predicate pushdown on the named columns so that they are evaluated only once.

    Spark pushes a filter below a projection by inlining the projected expressions, so a record
    that is parsed and then filtered gets parsed once per predicate. Filters on generator output
    cannot be pushed down, so the columns are wrapped in a generator that emits exactly one row.
    The named columns move to the end; filters on other columns are still pushed down to the scan.
    """
    passthrough_cols = [f"`{name}`" for name in rows.columns if name not in names]
    struct_fields = ", ".join(f"`{name}`" for name in names)
    return rows.selectExpr(*passthrough_cols, f"inline(array(struct({struct_fields})))")
