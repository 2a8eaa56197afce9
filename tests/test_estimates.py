"""Test that sketch-based estimates match exact results within their error bounds."""

from collections import defaultdict

import numpy as np

from barflow.plans import diagnostics
from barflow.plans.definitions import with_shared_subqueries
from barflow.quality import estimates
from tests.compare import run_sql

TIMESTAMPED_ROWS_SQL = with_shared_subqueries(
    "-- uses: series_rows\nFROM series_rows WHERE time IS NOT NULL"
)


def assert_within_rank_error(row, exact_values):
    exact_values = np.asarray(exact_values)
    assert row.n == len(exact_values)
    for name, probability in estimates.QUANTILES.items():
        assert row[name] in exact_values
        assert np.mean(exact_values < row[name]) <= probability + 0.01
        assert np.mean(exact_values <= row[name]) >= probability - 0.01


def make_long_series(spark, start, end):
    return spark.range(start, end).selectExpr(
        "'AAA' AS symbol",
        "'M5' AS timeframe",
        "id * 300 AS time",
        *[f"id * id % 100003 AS {name}" for name in estimates.MEASURES],
    )


def test_quantiles_cover_every_group_and_all_symbols(spark, awkward_data):
    groups = defaultdict(list)
    for row in run_sql(TIMESTAMPED_ROWS_SQL, awkward_data).to_pylist():
        for measure in (name for name in estimates.MEASURES if row[name] is not None):
            for symbol in (row["symbol"], None):
                groups[symbol, row["timeframe"], row["clock"].hour, measure].append(
                    row[measure]
                )
    for row in diagnostics.approx_hourly_quantiles(spark, awkward_data).collect():
        assert_within_rank_error(row, groups.pop(tuple(row[:4])))
    assert not groups


def test_quantiles_stay_within_rank_error_for_large_groups(spark):
    ids = np.arange(600_000)
    for row in estimates.estimate_hourly_quantiles(
        make_long_series(spark, 0, len(ids))
    ).collect():
        ids_in_hour = ids[ids // 12 % 24 == row.hour]
        assert_within_rank_error(row, ids_in_hour * ids_in_hour % 100003)


def test_estimates_distinct_timestamps_per_year_and_overall(spark, awkward_data):
    groups = defaultdict(list)
    for row in run_sql(TIMESTAMPED_ROWS_SQL, awkward_data).to_pylist():
        for year in (row["clock"].year, None):
            groups[row["symbol"], row["timeframe"], year].append(row["time"])
    for row in diagnostics.approx_timestamp_counts(spark, awkward_data).collect():
        times = groups.pop(tuple(row[:3]))
        assert row.rows == len(times) == row.unique_times + row.duplicate_rows
        assert abs(row.unique_times - len(set(times))) <= max(2, 0.05 * len(set(times)))
    assert not groups


def test_merges_sketches_from_overlapping_loads(spark):
    first_df = estimates.build_yearly_time_sketches(make_long_series(spark, 0, 200_000))
    second_df = estimates.build_yearly_time_sketches(
        make_long_series(spark, 100_000, 300_000)
    )
    counts_df = estimates.estimate_timestamp_counts(first_df.union(second_df))
    overall = counts_df.filter("year IS NULL").first()
    assert overall.rows == 400_000
    assert abs(overall.unique_times - 300_000) <= 0.05 * 300_000
