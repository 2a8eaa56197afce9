"""Column names and types of the input tables and of the stored bar tables.

A bar's ``time`` is its start, in seconds since 1970 on the market's wall clock. It is not UTC.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
WALL_CLOCK = TimestampNTZType()
POINTS = DecimalType(12, 2)
MONEY = DecimalType(28, 4)


def build_schema(*parts: StructType, **columns: DataType) -> StructType:
    """The fields of ``parts`` followed by the named ``columns``."""
    inherited = [field for part in parts for field in part]
    return StructType(
        inherited + [StructField(name, kind) for name, kind in columns.items()]
    )


SERIES = ("symbol", "timeframe")
BAR_KEY = (*SERIES, "time")
PRICES = ("open", "high", "low", "close")
VOLUMES = ("tick_volume", "real_volume")

SERIES_FIELDS = build_schema(symbol=STRING, timeframe=STRING)
VALUE_FIELDS = build_schema(
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    tick_volume=LONG,
    spread=LONG,
    real_volume=LONG,
)
RAW_FIELDS = build_schema(build_schema(time=LONG), VALUE_FIELDS)
PROCESSED_FIELDS = build_schema(
    build_schema(
        time=LONG,
        datetime=WALL_CLOCK,
        datetime_market=WALL_CLOCK,
        datetime_utc_to_market=WALL_CLOCK,
        timeframe=STRING,
    ),
    VALUE_FIELDS,
    minutes_since_prev=DOUBLE,
    expected_minutes=INT,
    has_time_gap=BOOLEAN,
    is_session_start=BOOLEAN,
    gap_points=DOUBLE,
    gap_pct=DOUBLE,
    gap_abs=DOUBLE,
    gap_direction=INT,
)
VALUES = tuple(VALUE_FIELDS.names)
RAW_COLUMNS = tuple(RAW_FIELDS.names)
PROCESSED_COLUMNS = tuple(PROCESSED_FIELDS.names)

BARS = build_schema(SERIES_FIELDS, RAW_FIELDS)
PROCESSED_BARS = build_schema(build_schema(symbol=STRING), PROCESSED_FIELDS)

RAW_BARS = build_schema(build_schema(ingest_seq=LONG), BARS)
RATE_BATCHES = build_schema(
    build_schema(batch_id=LONG),
    SERIES_FIELDS,
    range_start=LONG,
    range_end=LONG,
    requested_at=WALL_CLOCK,
    rates=ArrayType(RAW_FIELDS),
)
BAR_FILE_LINES = build_schema(file_name=STRING, line_no=LONG, line=STRING)
TICKS = build_schema(
    seq=LONG, symbol=STRING, ts=WALL_CLOCK, price=DOUBLE, volume=LONG, spread=LONG
)
TRADE_LOG = build_schema(
    trade_id=LONG,
    run_id=LONG,
    strategy=STRING,
    symbol=STRING,
    side=INT,
    contracts=INT,
    signal_time=WALL_CLOCK,
    entry_time=WALL_CLOCK,
    exit_time=WALL_CLOCK,
    entry_price=POINTS,
    exit_price=POINTS,
    stop_price=POINTS,
    target_price=POINTS,
    exit_reason=STRING,
    note=STRING,
)
TRADE_SETUPS = build_schema(trade_id=LONG, setup=STRING)
INSTRUMENTS = build_schema(
    symbol=STRING,
    kind=STRING,
    expiry_date=DATE,
    tick_size=DOUBLE,
    point_value=DecimalType(8, 2),
    description=STRING,
)
MARKET_CALENDAR = build_schema(
    market_date=DATE, day_kind=STRING, open_minute=INT, close_minute=INT
)


def require_columns(rows: DataFrame, required: Iterable[str], source: str) -> None:
    """Raise ``ValueError``, before any job starts, if ``rows`` lacks a required column."""
    absent = [name for name in required if name not in rows.columns]
    if absent:
        raise ValueError(f"{source} lacks required columns: {', '.join(absent)}")
