"""Builders for test rows and tables. All symbols, prices and trades are synthetic."""

import calendar
from collections.abc import Iterable, Mapping
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barflow import schemas
from barflow.market import TIMEFRAMES

HEADER = ",".join(schemas.RAW_COLUMNS)
Record = Mapping[str, object]


def clock(text: str) -> datetime:
    return datetime.fromisoformat(text)


def seconds(text: str) -> int:
    """Convert a wall-clock time to epoch seconds without applying a time zone offset."""
    return calendar.timegm(clock(text).timetuple())


def rate(
    time: int | str | None, price: float = 100.0, **values: object
) -> dict[str, object]:
    """Build the eight columns of a valid bar centered on ``price``."""
    return {
        "time": seconds(time) if isinstance(time, str) else time,
        "open": price,
        "high": price + 10,
        "low": price - 10,
        "close": price,
        "tick_volume": 10,
        "spread": 5,
        "real_volume": 20,
        **values,
    }


def bar(
    time: int | str | None,
    price: float = 100.0,
    timeframe: str = "M5",
    **values: object,
) -> dict[str, object]:
    return {"symbol": "AAA", "timeframe": timeframe, **rate(time, price, **values)}


def make_raw_rows(*bars: Record) -> list[dict[str, object]]:
    """Convert bars to raw rows, assigning ``ingest_seq`` in the given order."""
    return [{"ingest_seq": seq, **row} for seq, row in enumerate(bars, start=1)]


def make_clean_bars(symbol: str) -> list[dict[str, object]]:
    """Build the minimal set of bars a symbol needs to pass the quality gate."""
    return [
        bar("2024-03-04 12:00", timeframe=timeframe, symbol=symbol)
        for timeframe in TIMEFRAMES
    ]


def batch(batch_id: int, rates: list | None, **overrides: object) -> dict[str, object]:
    return {
        "batch_id": batch_id,
        "symbol": "AAA",
        "timeframe": "M5",
        "range_start": 0,
        "range_end": 1,
        "requested_at": clock("2024-01-01"),
        "rates": rates,
        **overrides,
    }


def tick(
    seq: int, ts: str | None, price: float = 100.0, **overrides: object
) -> dict[str, object]:
    row = {
        "seq": seq,
        "symbol": "AAA",
        "ts": ts and clock(ts),
        "price": price,
        "volume": 1,
    }
    return {**row, "spread": 5, **overrides}


def trade(
    trade_id: int, entry_ts: str, exit_ts: str | None, **overrides: object
) -> dict[str, object]:
    return {
        "trade_id": trade_id,
        "run_id": 1,
        "strategy": "test",
        "symbol": "AAA",
        "side": 1,
        "contracts": 1,
        "entry_time": clock(entry_ts),
        "exit_time": exit_ts and clock(exit_ts),
        "entry_price": Decimal(100),
        "exit_price": Decimal(100),
        **overrides,
    }


def make_instrument(symbol: str = "AAA", **overrides: object) -> dict[str, object]:
    row = {
        "symbol": symbol,
        "kind": "continuous",
        "tick_size": 5.0,
        "point_value": Decimal("0.20"),
    }
    return {**row, **overrides}


def make_arrow_table(schema: StructType, rows: Iterable[Record]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Record]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_raw_bars_df(spark: SparkSession, *bars: Record) -> DataFrame:
    return make_df(spark, schemas.RAW_BARS, make_raw_rows(*bars))


def write_tables(data_dir: Path, **tables: Iterable[Record]) -> str:
    """Write input tables to ``data_dir`` as Parquet, overwriting any with the same name."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        schema = getattr(schemas, name.upper())
        pq.write_table(make_arrow_table(schema, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in ascending order, as tuples or as scalars for a single column."""
    rows = [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
    return rows if len(columns) > 1 else [value for (value,) in rows]


def read_data_files(data_dir: Path) -> dict[Path, bytes]:
    """Return the contents of every part file under ``data_dir``, keyed by path."""
    return {path: path.read_bytes() for path in data_dir.rglob("part-*")}
