"""Load a stored corpus with enough partitions to use all cores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id, zeroifnull

from barflow.sources import storage
from barflow.sources.tables import Tables

MIN_ROWS_PER_TASK = 500
MIN_SPEEDUP = 4


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full ``documents`` table from ``data_dir`` and apply ``rebalance_input``."""
    return rebalance_input(Tables(spark, data_dir).as_stored("documents"))


def rebalance_input(df: DataFrame, cores: int | None = None) -> DataFrame:
    """Repartition and materialize the input if its file layout would leave most cores idle.

    Spark cannot split a Parquet row group, and processing a text costs far more than shuffling it.
    A table with enough row groups, as any large one has, is returned unchanged; otherwise it is
    rewritten to the shared folder. The check does not read any columns.
    """
    partition_counts = df.groupBy(spark_partition_id()).count()
    n_nonempty, n_rows = partition_counts.agg(
        count("*"), zeroifnull(F.sum("count"))
    ).first()
    cores = cores or df.sparkSession.sparkContext.defaultParallelism
    target_partitions = min(cores, n_rows // MIN_ROWS_PER_TASK)
    if target_partitions < MIN_SPEEDUP * max(n_nonempty, 1):
        return df
    return storage.materialize(df.repartition(target_partitions))
