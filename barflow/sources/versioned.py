"""Versioned Parquet tables that support appends and upserts without rewriting existing data.

Each load writes only its own rows to a separate folder and is committed once its marker file
exists. A partial load is therefore invisible and loses no data, and retries are idempotent. Each
folder is partitioned by time period and each file is sorted by symbol and day, so a load reads
only data near the rows it affects. Small folders are compacted as they accumulate.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_set, expr, isnull, pmod, xxhash64
from pyspark.sql.types import StructType

from barflow.functions.columns import ColumnOrName, any_of, alias_columns
from barflow.market import DAY
from barflow.operators.dedup import keep_last
from barflow.operators.joins import MAX_BROADCAST_ROWS
from barflow.operators.timeline import BLOCK_SECONDS, time_block
from barflow.schemas import LONG, SERIES, build_schema
from barflow.session import can_rebalance
from barflow.sources import storage

BAR_PERIOD_SECONDS = 4 * BLOCK_SECONDS
FOLDERS_PER_FOLD = 16
SYMBOL_BUCKETS = 4096
# Parquet skips whole pages using min/max statistics, so a lookup reads at least this many rows.
ROWS_PER_PAGE = 2000
_PLACE = build_schema(period=LONG, bucket=LONG, stored_day=LONG)


class _VersionRange(NamedTuple):
    """The inclusive range of versions stored in one folder."""

    first: int
    last: int


class VersionedTable:
    """A single-writer table built from loads with increasing version numbers.

    With a ``key``, a row replaces earlier rows with that key; otherwise the table is append-only.
    Rows have a ``symbol`` and are partitioned by ``time``, in epoch seconds. Both must be the same
    for all rows of a key. If given, ``replaces`` must be true for every row that updates an existing
    key. Reads then look for superseded rows of those keys only, instead of comparing all rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *,
        key: Sequence[str] = (),
        replaces: Column | None = None,
        time: ColumnOrName = "time",
        period_seconds: int = BAR_PERIOD_SECONDS,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._key = list(key)
        self._replaces = replaces
        self._place = {
            "period": time_block(time, period_seconds),
            "bucket": pmod(xxhash64("symbol"), SYMBOL_BUCKETS),
            "stored_day": time_block(time, DAY),
        }

    def next_version(self) -> int:
        """Return the version number for the next load, or 0 if nothing has been committed."""
        return (
            max((version_range.last for version_range in self._finished()), default=-1)
            + 1
        )

    def commit(self, version: int, rows: DataFrame) -> DataFrame:
        """Commit ``rows`` as a version and return the rows stored in that version.

        Recommitting the latest version is a no-op. An older version raises ``ValueError``, since it
        means the caller is out of sync, for example a stream whose checkpoint was deleted.
        """
        latest_version = self.next_version() - 1
        if version < latest_version:
            raise ValueError(
                f"{self._path} is at version {latest_version} and cannot take {version}"
            )
        if version > latest_version:
            self._write(_VersionRange(version, version), rows)
            self._fold_small_folders()
        return self.changes(version)

    def changes(self, version: int) -> DataFrame:
        """Read the rows written in a single version."""
        return self._scan([_VersionRange(version, version)]).select(*self._schema.names)

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._combine(self._live())

    def read_near(self, rows: DataFrame, *, onward: bool = False) -> DataFrame:
        """Read the current rows for the symbols and days in ``rows``, possibly with a few extras.

        With ``onward``, all later days are included too.
        """
        if not (version_ranges := self._live()):
            return self.read()
        # Safe to collect: periods are bounded by the calendar and buckets by SYMBOL_BUCKETS.
        periods, buckets, first_day, last_day = (
            rows.select(*alias_columns(self._place))
            .agg(
                *map(collect_set, ("period", "bucket")),
                F.min("stored_day"),
                F.max("stored_day"),
            )
            .first()
        )
        if not periods:
            return self._combine([])
        day_predicate = (
            f"period >= {min(periods)} AND stored_day >= {first_day}"
            if onward
            else f"{_in_predicate('period', periods)} AND stored_day BETWEEN {first_day} AND {last_day}"
        )
        return self._combine(
            version_ranges,
            expr(f"{_in_predicate('bucket', buckets)} AND {day_predicate}"),
        )

    def expired_paths(self) -> list[str]:
        """List the folders and markers made obsolete by compaction, without deleting them."""
        latest_version = self.next_version() - 1
        expired_ranges = sorted(
            set(self._finished())
            - {*self._live(), _VersionRange(latest_version, latest_version)}
        )
        return [
            path
            for version_range in expired_ranges
            for path in (self._marker(version_range), self._folder(version_range))
        ]

    def _fold_small_folders(self) -> None:
        """Compact the latest folders, except the first load, if that at least doubles the largest.

        This keeps write amplification and the folders to read logarithmic in the number of loads.
        """
        version_ranges = self._live()[1:][-FOLDERS_PER_FOLD:]
        if len(version_ranges) < FOLDERS_PER_FOLD:
            return
        oldest_range = version_ranges[0]
        compacted_range = _VersionRange(
            version_ranges[0].first, version_ranges[-1].last
        )
        if (
            compacted_range.last - oldest_range.last
            > oldest_range.last - oldest_range.first
        ):
            self._write(compacted_range, self._combine(version_ranges))

    def _combine(
        self, version_ranges: Sequence[_VersionRange], predicate: Column | None = None
    ) -> DataFrame:
        """Merge versions on read. The base folder is large, so it is only filtered by delta keys."""
        if not version_ranges:
            return storage.empty_table(self._spark, self._schema)
        if not self._key or len(version_ranges) == 1:
            return self._scan(version_ranges, predicate).select(*self._schema.names)
        if self._replaces is not None:
            return self._without_replaced(
                self._scan(version_ranges, predicate),
                self._scan(version_ranges[1:], predicate),
            )
        base_df = self._scan(version_ranges[:1], predicate)
        delta_df = self._scan(version_ranges[1:], predicate)
        key_conditions = [
            base_df[name].eqNullSafe(delta_df[name]) for name in self._key
        ]
        upserts_df = (
            keep_last(delta_df, self._key, "version")
            if len(version_ranges) > 2
            else delta_df
        )
        unchanged_df = base_df.join(delta_df, key_conditions, "left_anti")
        return unchanged_df.unionByName(upserts_df).select(*self._schema.names)

    def _without_replaced(self, rows: DataFrame, delta_df: DataFrame) -> DataFrame:
        # A writer that joins on the key cannot match keys containing nulls, so assume an update.
        is_update = self._replaces | any_of(isnull(name) for name in self._key)
        updated_keys = (
            delta_df.filter(is_update).select(*self._key, "version").alias("later")
        )
        if updated_keys.count() <= MAX_BROADCAST_ROWS:
            updated_keys = broadcast(updated_keys)
        key_conditions = [expr(f"stored.{name} <=> later.{name}") for name in self._key]
        join_conditions = [*key_conditions, expr("stored.version < later.version")]
        return (
            rows.alias("stored")
            .join(updated_keys, join_conditions, "left_anti")
            .select(*self._schema.names)
        )

    def _finished(self) -> list[_VersionRange]:
        marker_names = storage.list_child_names(self._spark, f"{self._path}/finished")
        return [
            _VersionRange(*map(int, name.split("-")))
            for name in marker_names
            if name[0].isdigit()
        ]

    def _live(self) -> list[_VersionRange]:
        """Return the committed version ranges not contained in any other, oldest first."""
        live_ranges: list[_VersionRange] = []
        for version_range in sorted(self._finished(), key=lambda r: (r.first, -r.last)):
            if not live_ranges or version_range.first > live_ranges[-1].last:
                live_ranges.append(version_range)
        return live_ranges

    def _write(self, version_range: _VersionRange, rows: DataFrame) -> None:
        series_columns = [name for name in SERIES if name in self._schema.names]
        sort_columns = ["period", "bucket", *series_columns, "stored_day"]
        output_df = rows.select(*self._schema.names, *alias_columns(self._place))
        # Prefer rebalancing: range partitioning samples the input, which computes it twice.
        repartitioned_df = (
            output_df.hint("rebalance", "period")
            if can_rebalance(rows.sparkSession)
            else output_df.repartitionByRange(*sort_columns)
        )
        (
            repartitioned_df.sortWithinPartitions(*sort_columns)
            .write.partitionBy("period")
            .mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .option("parquet.page.row.count.limit", ROWS_PER_PAGE)
            .parquet(self._folder(version_range))
        )
        storage.mark(self._spark, self._marker(version_range))

    def _scan(
        self, version_ranges: Sequence[_VersionRange], predicate: Column | None = None
    ) -> DataFrame:
        reader = (
            self._spark.read.format("parquet")
            .schema(build_schema(self._schema, _PLACE, since=LONG, version=LONG))
            .option("basePath", f"{self._path}/data")
        )
        df = storage.load(self._spark, reader, *map(self._folder, version_ranges))
        return (df if predicate is None else df.filter(predicate)).drop(
            "since", *_PLACE.names
        )

    def _folder(self, version_range: _VersionRange) -> str:
        return f"{self._path}/data/since={version_range.first}/version={version_range.last}"

    def _marker(self, version_range: _VersionRange) -> str:
        return f"{self._path}/finished/{version_range.first}-{version_range.last}"


def _in_predicate(column: str, values: Sequence[int]) -> str:
    return f"{column} IN ({', '.join(map(str, values))})"
