"""Expression helpers for row-level operators that use only built-in SQL functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    sequence,
    size,
    transform,
    zip_with,
)

from barflow.functions.columns import unique_column_name


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it.

    Spark does not eliminate common subexpressions inside higher-order functions, so a word list
    referenced in a lambda would otherwise be recomputed for every element.
    """
    return transform(array(value), lambda x: func(x))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns, replacing any with the same names.

    The struct goes through a generator so that predicate pushdown cannot cause it to be recomputed.
    """
    field_names = df.select(struct_col).schema[0].dataType.names
    temp_col = unique_column_name(df, "_record")
    exploded_df = df.withColumn(temp_col, explode(array(struct_col)))
    return exploded_df.withColumns(
        {name: col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of a non-negative integer array in ``log n`` passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        shifted = F.slice(concat(array_repeat(lit(0), stride), acc), 1, size(acc))
        return zip_with(acc, shifted, lambda x, y: combine(x, y))

    def scan(initial: Column) -> Column:
        exponents = sequence(lit(0), length(F.bin(size(initial))) - 1)
        return aggregate(exponents, initial, scan_step)

    return bind_once(values.cast("array<int>"), scan)
