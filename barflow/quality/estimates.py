"""Approximate metrics for quickly profiling an archive that is too large to audit exactly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    struct,
    year,
)

from barflow.functions.clocks import hour_of_day, market_date
from barflow.functions.columns import explode_records
from barflow.operators.bars import filter_timestamped_rows
from barflow.schemas import SERIES

MEASURES = ("spread", "tick_volume", "real_volume")
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 500
# 2**14 registers give a standard error of 0.8%, so a 5% tolerance is six standard errors.
SKETCH_BITS = 14


def estimate_hourly_quantiles(raw: DataFrame) -> DataFrame:
    """Estimate spread and volume quantiles per market hour, within a rank error of 1%.

    Rows with a null symbol aggregate all symbols. The error bound is deterministic.
    """
    keys = (*SERIES, "hour")
    probabilities = list(QUANTILES.values())

    def build_summary(measure: str) -> Column:
        estimates = percentile_approx(measure, probabilities, QUANTILE_ACCURACY)
        return struct(count(measure).alias("n"), estimates.alias("estimates")).alias(
            measure
        )

    per_measure = explode_records(
        {"measure": name, "summary": col(name)} for name in MEASURES
    )
    quantile_exprs = [
        f"summary.estimates[{i}] AS {name}" for i, name in enumerate(QUANTILES)
    ]
    return (
        filter_timestamped_rows(raw)
        .withColumn("hour", hour_of_day("time"))
        .groupingSets([keys, keys[1:]], *keys)
        .agg(*map(build_summary, MEASURES))
        .select(*keys, per_measure)
        .filter("summary.n > 0")
        .selectExpr(*keys, "measure", "summary.n", *quantile_exprs)
    )


def build_yearly_time_sketches(raw: DataFrame) -> DataFrame:
    """Return the timestamped row count and a HyperLogLog sketch of ``time`` per series and year."""
    return (
        filter_timestamped_rows(raw)
        .groupBy(*SERIES, year(market_date("time")).alias("year"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("time", SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_timestamp_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct and duplicate timestamp counts per series and year.

    Rows with a null year aggregate all years. ``sketches`` may be the union of
    ``build_yearly_time_sketches`` results from several loads.
    """
    keys = (*SERIES, "year")
    merged = sketches.groupingSets([keys, SERIES], *keys).agg(
        F.sum("rows").alias("rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("unique_times"),
    )
    clamped = merged.withColumn(
        "unique_times", expr("greatest(least(unique_times, rows), 1)")
    )
    return clamped.withColumn("duplicate_rows", expr("rows - unique_times"))
