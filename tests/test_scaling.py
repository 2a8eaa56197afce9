"""Tests for the query plans and partitioning that keep jobs parallel on large, skewed data."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import input_file_name, isnotnull, lit, spark_partition_id

from barflow import schemas
from barflow.operators import joins
from barflow.operators.gaps import preprocess
from barflow.plans import examples
from barflow.plans.audit import gap_extremes, timestamp_counts
from barflow.plans.catalog import discover_jobs
from barflow.quality.profile import STEP_DETAIL_COLUMNS, time_steps
from barflow.research import features
from barflow.sources import storage
from barflow.sources.outputs import write_series
from tests.builders import bar, make_df, make_raw_rows, values
from tests.compare import assert_same_rows

JOBS_WITHOUT_OUTPUT = [
    name
    for name, job in discover_jobs().items()
    if "data_dir" in job.__annotations__ and "out_dir" not in job.__annotations__
]


@pytest.fixture
def plan(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def one_long_series(spark):
    """Yield ten years of bars for a single series, with AQE partition coalescing disabled."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark.range(350_000).selectExpr(
        "id AS ingest_seq",
        "'AAA' AS symbol",
        "'M15' AS timeframe",
        "id * 900 AS time",
        *[f"100D + id % 7 AS {name}" for name in ("open", "high", "low", "close")],
        *[f"5L AS {name}" for name in ("tick_volume", "spread", "real_volume")],
    )
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def many_tasks_worth(one_long_series, tmp_path, monkeypatch):
    """Return a function that writes the long series with a given timeframe, sized for 35 tasks."""
    monkeypatch.setattr("barflow.session.ROWS_PER_TASK", 10_000, raising=False)

    def write_raw_bars(timeframe):
        df = one_long_series.withColumn("timeframe", lit(timeframe))
        df.write.parquet(str(tmp_path / "raw_bars.parquet"))
        return str(tmp_path)

    return write_raw_bars


def get_largest_partition_share(df, partition_col):
    sizes = values(
        df.select(partition_col.alias("group")).groupBy("group").count(), "count"
    )
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("name", JOBS_WITHOUT_OUTPUT)
def test_plan_has_no_cross_joins_python_udfs_or_unpartitioned_windows(
    spark, sample_data, plan, name
):
    plan_text = plan(
        getattr(examples, name, discover_jobs()[name])(spark, sample_data["small"])
    )
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|Pandas", plan_text)
    assert not re.search(
        r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)", plan_text
    )


@pytest.mark.parametrize(
    ("operator", "column"),
    [
        (preprocess, "gap_points"),
        (features.average_true_range, "atr"),
        (features.decision_features, "mean_range"),
    ],
)
def test_single_series_is_distributed_across_partitions(
    one_long_series, operator, column
):
    result = operator(one_long_series).where(isnotnull(column))
    assert get_largest_partition_share(result, spark_partition_id()) < 0.25


def test_single_series_is_written_in_parallel(one_long_series, tmp_path):
    assert (
        get_largest_partition_share(
            write_series(one_long_series, str(tmp_path)), input_file_name()
        )
        < 0.25
    )


def test_range_filters_are_pushed_down(spark, sample_data, plan):
    plan_text = plan(
        examples.extract_bar_range(spark, sample_data["small"]), "formatted"
    )
    pushed_filters = re.search("PushedFilters: (.*)", plan_text)[1]
    assert all(
        part in pushed_filters
        for part in ("EqualTo(symbol", "EqualTo(timeframe", "OrEqual(time")
    )


def test_unused_columns_are_pruned(spark, sample_data, plan):
    plan_text = plan(timestamp_counts(spark, sample_data["small"]), "formatted")
    assert "ReadSchema: struct<symbol:string,timeframe:string,time:bigint>" in plan_text


def test_lookback_rows_reuse_shuffle_without_rescanning(spark, sample_data, plan):
    extremes = gap_extremes(spark, sample_data["small"])
    extremes.collect()
    executed_plan = plan(extremes).split("== Initial Plan ==")[0]
    assert executed_plan.count("FileScan") == 1
    assert re.search("WindowGroupLimit.*Partial", executed_plan)


@pytest.mark.parametrize("name", ["average_true_range", "trend_averages"])
def test_smoothing_reuses_block_partitioning_from_row_numbering(
    spark, sample_data, plan, name
):
    smoothed = discover_jobs()[name](spark, sample_data["small"])
    smoothed.collect()
    executed_plan = plan(smoothed).split("== Initial Plan ==")[0]
    assert executed_plan.count("FileScan") == 1
    assert executed_plan.count("Union") == 1
    assert not re.search(r"Exchange hashpartitioning\([^)]*_chunk", executed_plan)


@pytest.mark.parametrize("operator", [preprocess, time_steps])
def test_rescan_avoids_separate_deduplication_shuffle(one_long_series, plan, operator):
    result = operator(one_long_series, rescan=True)
    assert not re.search(r"Exchange hashpartitioning\([^)]*time#", plan(result))
    assert get_largest_partition_share(result, spark_partition_id()) < 0.25


@pytest.mark.parametrize("in_ranges", [False, True])
def test_single_shuffle_deduplication_matches_two_shuffle_result(spark, in_ranges):
    times = [-300, 0, 0, "2020-01-01", None, 0, "2024-01-01", None]
    bars = [bar(time, 100.0 + n) for n, time in enumerate(times)]
    rows = make_raw_rows(*bars, bar("2020-01-01", close=None), bar(None, symbol="BBB"))
    raw = make_df(spark, schemas.RAW_BARS, rows[::-1])
    actual = preprocess(raw, *STEP_DETAIL_COLUMNS, rescan=True, in_ranges=in_ranges)
    assert_same_rows(actual, preprocess(raw, *STEP_DETAIL_COLUMNS))


def test_rollup_parallelism_scales_with_input_using_one_shuffle(
    spark, many_tasks_worth, plan
):
    rolled_up = discover_jobs()["roll_up_bars"](spark, many_tasks_worth("M5"))
    assert plan(rolled_up).count("Exchange") == 1
    assert get_largest_partition_share(rolled_up, spark_partition_id()) < 0.05


@pytest.mark.parametrize(
    ("name", "column"), [("average_true_range", "atr"), ("trend_averages", "ema_slow")]
)
def test_smoothing_parallelism_scales_with_input(spark, many_tasks_worth, name, column):
    smoothed = discover_jobs()[name](spark, many_tasks_worth("M15")).where(
        isnotnull(column)
    )
    assert get_largest_partition_share(smoothed, spark_partition_id()) < 0.1


def test_trade_block_summaries_avoid_sorting(spark, sample_data, plan):
    assert "max_by" not in plan(
        discover_jobs()["trade_rule_violations"](spark, sample_data["small"])
    )


def test_broadcast_hint_is_omitted_above_row_limit(spark, plan, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    for size, expect_hint in ((10, True), (11, False)):
        joined = joins.lookup_join(spark.range(100), spark.range(size), ["id"])
        assert ("strategy=broadcast" in plan(joined, "extended")) == expect_hint


def test_join_aggregate_splits_skewed_key(spark):
    session = spark.newSession()
    for name in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{name}", "1k")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    df = session.range(40_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 > 0, -1, id) AS key"
    )
    joined = joins.join_aggregate(df, df.groupBy("key").count(), "key")
    sizes = Counter(
        row.task for row in joined.withColumn("task", spark_partition_id()).collect()
    )
    assert max(sizes.values()) < 10_000


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
