"""Naming convention for bar CSV files: ``SYMBOL_TIMEFRAME`` followed by a suffix."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, nullif, regexp_extract

from barflow.market import TIMEFRAMES


@dataclass(frozen=True)
class FileNaming:
    """Case-sensitive mapping between a series and its file name. Symbols may contain ``_``."""

    suffix: str

    @property
    def pattern(self) -> str:
        """Regular expression that matches a file name and captures its symbol and timeframe."""
        return rf"(?s)\A(.+)_({'|'.join(TIMEFRAMES)}){re.escape(self.suffix)}(?!.)"

    def file_name(self) -> Column:
        """Build the file name from the ``symbol`` and ``timeframe`` columns."""
        return concat("symbol", lit("_"), "timeframe", lit(self.suffix))

    def series(self) -> dict[str, Column]:
        """Parse symbol and timeframe from ``file_name``; both are null if it does not match."""
        return {
            "symbol": nullif(regexp_extract("file_name", self.pattern, 1), lit("")),
            "timeframe": nullif(regexp_extract("file_name", self.pattern, 2), lit("")),
        }


RAW_FILES = FileNaming(".csv")
PROCESSED_FILES = FileNaming("_processed.csv")
