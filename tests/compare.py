"""Helpers for comparing a job's output with its reference SQL or with another result."""

from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

INPUT_TABLES = (
    "raw_bars",
    "rate_batches",
    "bar_file_lines",
    "ticks",
    "trade_log",
    "trade_setups",
    "instruments",
    "market_calendar",
)
TOLERANCE = 1e-9


def run_sql(
    query: str, data_dir: str, tables: Sequence[str] = INPUT_TABLES
) -> pa.Table:
    """Run a DuckDB query against the input tables that exist in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in tables:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{source}')"
                )
        return pa.table(connection.sql(query))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats use ``TOLERANCE``."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        mismatches = np.flatnonzero(~_null_safe_equal(actual[name], expected[name]))[:3]
        assert (
            not mismatches.size
        ), f"{name}: {actual.take(mismatches).to_pylist()} != {expected.take(mismatches).to_pylist()}"


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _null_safe_equal(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    both_null = pc.and_(left.is_null(), right.is_null()).to_numpy()
    if pa.types.is_floating(left.type):
        return both_null | np.isclose(
            left.to_numpy(), right.to_numpy(), TOLERANCE, TOLERANCE
        )
    return both_null | pc.equal(left, right).fill_null(False).to_numpy()
