"""Append-only raw store, seeded with downloaded bars and extended with new bars from the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id

from barflow.operators import feed
from barflow.schemas import BAR_KEY, LONG, RAW_BARS, build_schema
from barflow.sources import storage
from barflow.sources.versioned import VersionedTable


class RawStore(VersionedTable):
    """Raw rows with their source ``batch_id``, which is null for rows from the initial load."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, build_schema(RAW_BARS, batch_id=LONG))

    def seed(self, raw_bars: DataFrame) -> None:
        """Initialize the store with a copy of ``raw_bars``, unless it is already initialized."""
        if self.next_version() == 0:
            self.commit(0, raw_bars.withColumn("batch_id", lit(None).cast(LONG)))
            self._highest_sequence()

    def top_up(self, version: int, batches: DataFrame) -> DataFrame:
        """Append the first delivery of each bar that is not yet stored, and return the new rows.

        New rows get an ``ingest_seq`` higher than any already stored.
        """
        delivered_bars = feed.get_first_delivered_bars(batches)
        new_bars = feed.filter_new_bars(delivered_bars, self.read_near(delivered_bars))
        # Sort first so that sequence numbers are deterministic across task retries.
        sorted_bars = new_bars.sortWithinPartitions(*BAR_KEY)
        ingest_seq = monotonically_increasing_id() + (self._highest_sequence() + 1)
        return self.commit(version, sorted_bars.withColumn("ingest_seq", ingest_seq))

    def _highest_sequence(self) -> int:
        """Refresh and return the ``ingest_seq`` high-water mark, which lags by at most one load."""
        marker_folder = f"{self._path}/highest_sequence"
        latest_version = self.next_version() - 1
        marker_names = storage.list_child_names(self._spark, marker_folder)
        high_water_marks = [
            tuple(map(int, name.split("-")))
            for name in marker_names
            if name[0].isdigit()
        ]
        recorded_version, max_seq = max(high_water_marks, default=(-1, 0))
        if recorded_version < latest_version:
            max_seq = max(
                max_seq,
                self.changes(latest_version).agg(F.max("ingest_seq")).first()[0] or 0,
            )
            storage.mark(self._spark, f"{marker_folder}/{latest_version}-{max_seq}")
        return max_seq
