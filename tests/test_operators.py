"""Tests comparing the skew-resistant operators with naive reference implementations."""

import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, lag, last

from barflow.operators import joins
from barflow.operators.dedup import keep_first, keep_last
from barflow.operators.quantiles import Histogram
from barflow.operators.runs import find_constant_runs
from barflow.operators.smoothing import Smoothing, add_exponential_averages
from barflow.operators.timeline import (
    BLOCK_SECONDS,
    MAX,
    Timeline,
    preceding_frame,
    cumulative_frame,
)
from barflow.schemas import DOUBLE, LONG, STRING, build_schema
from tests.builders import make_df, values
from tests.compare import assert_same_rows

POINTS_SCHEMA = build_schema(key=STRING, time=LONG, value=DOUBLE)
TIME_STEPS = (1, 1, 1, 1, 2, BLOCK_SECONDS // 3, BLOCK_SECONDS, 5 * BLOCK_SECONDS)


def generate_random_points(seed):
    """Generate series with dense, sparse and empty blocks, and many null or repeated values."""
    rng, points = random.Random(seed), []
    for key, length in {"long": 300, "short": 5, "single": 1}.items():
        time = -BLOCK_SECONDS
        for _ in range(length):
            time += rng.choice(TIME_STEPS)
            points.append(
                {"key": key, "time": time, "value": rng.choice([None, 1.0, 2.0, -7.0])}
            )
    return points


@pytest.fixture(scope="module")
def points(spark):
    return make_df(spark, POINTS_SCHEMA, generate_random_points(0))


@pytest.fixture
def whole(spark):
    return Window.partitionBy("key").orderBy(asc_nulls_last("time"))


def test_with_previous_matches_lag_across_blocks_and_null_timestamps(
    spark, points, whole
):
    df = points.union(
        make_df(
            spark, POINTS_SCHEMA, [{"key": "long", "value": 3.0}, {"key": "untimed"}]
        )
    )
    lag_columns = {f"prev_{name}": lag(name).over(whole) for name in ("time", "value")}
    actual = Timeline(["key"]).with_previous(df, "time", "value")
    assert_same_rows(actual.drop("block"), df.withColumns(lag_columns))


def test_running_totals_and_row_numbers(points, whole):
    timeline = Timeline(["key"])
    actual = timeline.numbered(
        timeline.running_totals(points, total="value").drop("block")
    )
    expected = points.withColumns(
        {"total": F.sum("value").over(whole), "position": count("*").over(whole)}
    )
    assert_same_rows(actual.drop("block"), expected)


def test_fill_forward_spans_blocks_without_values(points, whole):
    filled = last("value", ignorenulls=True).over(cumulative_frame(whole))
    actual = Timeline(["key"]).fill_forward(points, "value")
    assert_same_rows(actual.drop("block"), points.withColumn("value", filled))


@pytest.mark.parametrize("carried_only", [False, True])
def test_scan_computes_max_of_preceding_rows(points, whole, carried_only):
    def build_preceding_max(window):
        return {"record": F.max("value").over(preceding_frame(window))}

    actual = Timeline(["key"]).scan(
        points, build_preceding_max, {"value": MAX}, carried_only=carried_only
    )
    assert_same_rows(
        actual.drop("block"), points.withColumns(build_preceding_max(whole))
    )


@pytest.mark.parametrize("length", [1, 2, 14])
def test_trailing_frames_span_sparse_blocks(points, whole, length):
    def build_aggregates(window):
        return {"total": F.sum("time").over(window), "rows": count("*").over(window)}

    actual = Timeline(["key"]).trailing(points, length, build_aggregates)
    expected = points.withColumns(build_aggregates(whole.rowsBetween(1 - length, 0)))
    assert_same_rows(actual.drop("block"), expected)


def test_constant_runs_are_merged_across_blocks(points):
    expected = []
    for (key, value), run in groupby(
        generate_random_points(0), lambda row: (row["key"], row["value"])
    ):
        times = [row["time"] for row in run]
        expected.append((key, times[0], times[-1], len(times), value))
    runs = find_constant_runs(points, ["key"], ["value"])
    assert values(runs, "key", "first_time", "last_time", "bars", "value") == sorted(
        expected
    )


def test_asof_join_returns_latest_value_at_or_before_timestamp(spark, points):
    history = [row for row in generate_random_points(0) if row["value"] is not None]
    probes = [
        {**row, "time": row["time"] + offset}
        for row in history[::3]
        for offset in (-1, 0, 0)
    ]
    left = make_df(spark, POINTS_SCHEMA, probes + [{"key": "unknown", "time": 0}]).drop(
        "value"
    )

    def build_expected_row(probe):
        matches = [
            r for r in history if r["key"] == probe.key and r["time"] <= probe.time
        ]
        return {**probe.asDict(), "value": matches[-1]["value"] if matches else None}

    actual = joins.asof_join(left, points, ["key"], "time")
    assert_same_rows(
        actual.drop("block"),
        make_df(spark, POINTS_SCHEMA, map(build_expected_row, left.collect())),
    )


@pytest.mark.parametrize(
    "smoothing", [Smoothing.ema(2), Smoothing.ema(200), Smoothing.wilder(14)]
)
def test_exponential_average_matches_recurrence_across_chunks(spark, smoothing):
    rng = random.Random(1)
    # After a spike and a long run of zeros, the average must keep decaying, never drop to zero.
    inputs = [rng.uniform(0, 500) for _ in range(12_000)] + [1e7] + [0.0] * 500
    level = sum(inputs[: smoothing.warm_up]) / smoothing.warm_up
    expected = [None] * (smoothing.warm_up - 1) + [level]
    for value in inputs[smoothing.warm_up :]:
        level += smoothing.weight * (value - level)
        expected.append(level)
    rows = [
        {"key": "a", "time": 3000 * n, "value": value} for n, value in enumerate(inputs)
    ]
    numbered = Timeline(["key"]).numbered(make_df(spark, POINTS_SCHEMA, rows))
    actual = add_exponential_averages(
        numbered, ["key"], "value", {"average": smoothing}
    )
    averages = [average for _, average in values(actual, "time", "average")]
    np.testing.assert_allclose(
        np.array(averages, float), np.array(expected, float), rtol=1e-11
    )


def test_smoothing_rejects_period_below_two():
    with pytest.raises(ValueError, match="at least 2"):
        Smoothing.wilder(1)


@pytest.mark.parametrize("fraction", [0.0, 0.34, 0.5, 0.95, 1.0])
def test_histogram_quantiles_interpolate(points, fraction):
    histogram = Histogram(["key"], "value")
    counts = points.groupBy("key", "value", col("time") % 2).agg(
        count("*").alias("rows")
    )
    actual = histogram.summarize(counts, histogram.quantile(fraction), histogram.mean())
    for key, quantile, mean in actual.collect():
        samples = [
            r["value"]
            for r in generate_random_points(0)
            if r["key"] == key and r["value"]
        ]
        expected = (
            (np.quantile(samples, fraction), np.mean(samples))
            if samples
            else (None, None)
        )
        assert (quantile, mean) == pytest.approx(expected)


@pytest.mark.parametrize("order", [("time",), ("time", "key")])
def test_deduplication_keeps_whole_rows_even_with_nulls(spark, order):
    duplicates = [(1, None), (2, 5.0), (3, None)]
    df = make_df(
        spark,
        POINTS_SCHEMA,
        [{"key": "a", "time": t, "value": value} for t, value in duplicates],
    )
    assert values(keep_first(df, ["key"], *order), "time", "value") == [(1, None)]
    assert values(keep_last(df, ["key"], *order), "time", "value") == [(3, None)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", [0, 10])
def test_broadcast_and_salted_lookups_match_plain_join(
    spark, points, monkeypatch, how, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    lookup_rows = [{"key": "long", "name": "x"}, {"key": "other", "name": "y"}]
    lookup = make_df(spark, build_schema(key=STRING, name=STRING), lookup_rows)
    assert_same_rows(
        joins.lookup_join(points, lookup, ["key"], how), points.join(lookup, "key", how)
    )
