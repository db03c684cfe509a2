"""Helpers for passing input columns through an operator without name collisions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, struct, transform, xxhash64


def wrap_rows(input_df: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack the input into a ``row`` struct and add working columns that cannot collide with it."""
    aliased_cols = [column.alias(name) for name, column in working_cols.items()]
    return input_df.select(struct("*").alias("row"), *aliased_cols)


def unwrap_rows(
    wrapped_df: DataFrame, *kept: str, **computed_cols: Column
) -> DataFrame:
    """Unpack ``row`` and append result columns, which replace input columns of the same name."""
    result_names = {name.lower() for name in (*kept, *computed_cols)}
    input_names = [
        name
        for name in wrapped_df.schema["row"].dataType.names
        if name.lower() not in result_names
    ]
    return wrapped_df.select(
        *(col("row")[name].alias(name) for name in input_names),
        *kept,
        *(column.alias(name) for name, column in computed_cols.items()),
    )


def content_hash(wrapped_df: DataFrame) -> Column:
    """Hash all fields of ``row``. Spark cannot hash maps or variants, so cast those to strings."""
    hash_inputs = []
    for field in wrapped_df.schema["row"].dataType:
        value = col("row")[field.name]
        type_name = field.dataType.simpleString()
        is_hashable = "map<" not in type_name and "variant" not in type_name
        hash_inputs += [value.isNull(), value if is_hashable else value.cast("string")]
    return xxhash64(*hash_inputs)


def with_fields(input_df: DataFrame, struct_col: Column) -> DataFrame:
    """Append the fields of a struct, which replace input columns of the same name."""
    wrapped_df = wrap_rows(input_df, fields=struct_col)
    names = wrapped_df.schema["fields"].dataType.names
    return unwrap_rows(wrapped_df, **{name: col("fields")[name] for name in names})


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even inside an array function's lambda."""
    return transform(array(value), lambda bound: body(bound))[0]
