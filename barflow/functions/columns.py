"""Helpers for building and naming columns."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    equal_null,
    inline,
    lit,
    struct,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark does not parse dots as nested field access."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix a temporary column name with underscores until it collides with none in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def null_safe_not_equal(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Check whether two columns differ, treating two nulls as equal."""
    return ~equal_null(left, right)


def concat_true_flags(conditions: Mapping[str, Column]) -> Column:
    """Join the names of the true conditions with ``;``, in order. Empty string if none is true."""
    return concat_ws(
        ";", *[when(condition, name) for name, condition in conditions.items()]
    )


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into one row per record. Record values are columns or literals."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return inline(array(*structs))


def sum_where(condition: Column, amount: ColumnOrName) -> Column:
    """Sum ``amount`` over the rows matching the condition, returning 0 if none match."""
    return F.sum(when(condition, as_column(amount)).otherwise(0))
