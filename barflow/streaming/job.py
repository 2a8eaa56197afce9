"""Base class for streaming jobs, with a file source, checkpointing and historical replay."""

from abc import ABC, abstractmethod
from itertools import pairwise
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from barflow.sources import storage

# By default Spark ignores files over a week older than the newest one, which could skip backfills.
_MAX_FILE_AGE = "100000d"


class StreamJob(ABC):
    """Streams Parquet files from ``inbox`` and writes tables and checkpoints under ``out_dir``.

    The micro-batch ID is used as the table version, which makes writes idempotent. If the job
    fails between writing a batch and checkpointing it, reprocessing it on restart is a no-op.
    """

    schema: ClassVar[StructType]
    arrival_order: ClassVar[str]

    def __init__(self, spark: SparkSession, inbox: str, out_dir: str) -> None:
        self.spark = spark
        self.inbox = inbox
        self.out_dir = out_dir

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations before micro-batches are passed to ``store``."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, version: int) -> None:
        """Update the output tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(self, **trigger: object) -> StreamingQuery:
        """Start or resume the stream with a trigger, such as ``processingTime="1 minute"``."""
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
        )
        return (
            self.transform(reader.schema(self.schema).parquet(self.inbox))
            .writeStream.option("checkpointLocation", f"{self.out_dir}/progress")
            .foreachBatch(storage.scratch_scope()(self.store))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process all available files, then stop."""
        self.start(availableNow=True).awaitTermination()

    def replay(self, history_df: DataFrame, n_batches: int) -> DataFrame:
        """Replay historical rows through ``inbox`` in arrival order and return the result.

        The stream stops after each batch and resumes from its checkpoint. Batches already
        landed by an earlier, interrupted replay are not rewritten.
        """
        order_col = col(self.arrival_order)
        first, last = (
            bound or 0
            for bound in history_df.agg(F.min(order_col), F.max(order_col)).first()
        )
        boundaries = [
            first + (last - first + 1) * i // n_batches for i in range(n_batches + 1)
        ]
        for batch_index, (start, end) in enumerate(pairwise(boundaries)):
            batch_dir = f"{self.inbox}/delivery-{batch_index:05d}"
            if not storage.exists(self.spark, f"{batch_dir}/_LANDED"):
                batch_df = history_df.filter(order_col.between(start, end - 1))
                batch_df.write.mode("overwrite").parquet(batch_dir)
                storage.mark(self.spark, f"{batch_dir}/_LANDED")
            elif batch_index + 1 < n_batches:
                # Don't start the stream yet: the next batch may be only partially written.
                continue
            self.catch_up()
        return self.result()
