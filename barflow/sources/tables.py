"""Readers for the input tables, each a Parquet file or folder named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barflow import schemas


@dataclass(frozen=True)
class Tables:
    """The input tables in ``data_dir``, read with their declared schemas."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{str(self.data_dir).rstrip('/')}/{name}.parquet"

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files."""
        return self.spark.read.parquet(self.path(name))

    def raw_bars(self, *, strict: bool = False) -> DataFrame:
        """Read all downloaded bars, including duplicates. A higher ``ingest_seq`` was loaded later.

        A missing column is read as null, or raises ``ValueError`` if ``strict`` is set.
        """
        if strict:
            stored_df = self.as_stored("raw_bars")
            schemas.require_columns(
                stored_df, schemas.RAW_BARS.names, self.path("raw_bars")
            )
        return self._read("raw_bars", schemas.RAW_BARS)

    def rate_batches(self) -> DataFrame:
        """Read the feed's responses to range requests, delivered in ``batch_id`` order."""
        return self._read("rate_batches", schemas.RATE_BATCHES)

    def bar_file_lines(self) -> DataFrame:
        """Read the archived raw CSV files, one row per line."""
        return self._read("bar_file_lines", schemas.BAR_FILE_LINES)

    def ticks(self) -> DataFrame:
        """Read individual market trades, with their arrival order in ``seq``."""
        return self._read("ticks", schemas.TICKS)

    def trade_log(self) -> DataFrame:
        """Read the trades logged by paper-trading runs."""
        return self._read("trade_log", schemas.TRADE_LOG)

    def trade_setups(self) -> DataFrame:
        """Read the setup reported for each logged trade."""
        return self._read("trade_setups", schemas.TRADE_SETUPS)

    def instruments(self) -> DataFrame:
        """Read the symbol catalogue."""
        return self._read("instruments", schemas.INSTRUMENTS)

    def market_calendar(self) -> DataFrame:
        """Read the exchange calendar, with session open and close times."""
        return self._read("market_calendar", schemas.MARKET_CALENDAR)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))
