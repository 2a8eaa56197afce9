"""Size-bounded sampling for model fitting and cost estimation."""

from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, pmod, xxhash64

MAX_CLASSES = 256
_HASH_RANGE = 1 << 48


def bounded_sample(
    df: DataFrame, size: int, stratify_by: str | None = None
) -> DataFrame:
    """Sample up to ``size`` distinct rows, overall or per non-null value of ``stratify_by``.

    The rows with the lowest hashes are selected, so the sample does not depend on partitioning.
    Rows are pre-filtered map-side, so only about twice the sample size is shuffled.
    """
    stratum = col(stratify_by) if stratify_by else lit("all")
    counts = (
        df.filter(stratum.isNotNull()).groupBy(stratum).count().take(MAX_CLASSES + 1)
    )
    if len(counts) > MAX_CLASSES:
        raise ValueError(f"{stratify_by} has more than {MAX_CLASSES} values")
    if not counts:
        return df.limit(0)
    fractions = {value: (2 * size + 20) / count for value, count in counts}
    fraction = create_map(*map(lit, chain(*fractions.items())))[stratum]
    row_hash = pmod(xxhash64(*df.columns), lit(_HASH_RANGE))
    row_number = F.row_number().over(Window.partitionBy(stratum).orderBy(row_hash))
    candidates = (
        df.filter(row_hash < fraction * _HASH_RANGE)
        .distinct()
        .withColumn("_place", row_number)
    )
    return candidates.filter(col("_place") <= size).drop("_place")
