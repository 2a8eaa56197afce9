"""Tests for idempotency and crash recovery of appends, merges, refreshes and releases."""

import pytest
from pyspark.sql.functions import udf

from barflow import schemas
from barflow.operators.gaps import preprocess
from barflow.plans import diagnostics, ingestion, preprocessing, refresh, releases
from barflow.plans.definitions import load_job_sql, with_shared_subqueries
from barflow.quality import release
from barflow.session import run_concurrently
from barflow.sources import storage, versioned
from barflow.sources.processed_table import ProcessedTable
from barflow.sources.raw_store import RawStore
from barflow.sources.tables import Tables
from barflow.sources.versioned import VersionedTable
from tests.builders import (
    bar,
    batch,
    make_clean_bars,
    read_data_files,
    make_df,
    make_instrument,
    make_raw_rows,
    rate,
    seconds,
    values,
    write_tables,
)
from tests.compare import assert_same_rows, run_sql
from tests.failures import Stopped, stopping_before_marker


def test_commits_upsert_by_key_and_only_latest_version_can_be_retried(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), schemas.BARS, key=schemas.BAR_KEY)

    def commit(version, *bars):
        table.commit(version, make_df(spark, schemas.BARS, bars))

    commit(0, bar(0, 1.0), bar("2020-01-01", 1.0), bar("2024-01-01", 1.0))
    commit(1, bar(0, 2.0))
    commit(2)
    commit(5, bar(0, 3.0))
    commit(5, bar(0, 99.0))
    with pytest.raises(ValueError, match="is at version 5"):
        commit(4, bar(0, 99.0))
    commit(table.next_version(), bar("2020-01-01", 4.0))
    assert [price for _, price in values(table.read(), "time", "open")] == [3, 4, 1]
    nearby_df = table.read_near(make_df(spark, schemas.BARS, [bar("2020-01-01 10:00")]))
    assert values(nearby_df, "open") == [4]


@pytest.mark.parametrize("key", [(), schemas.BAR_KEY])
def test_compaction_preserves_rows(spark, tmp_path, monkeypatch, key):
    monkeypatch.setattr(versioned, "FOLDERS_PER_FOLD", 3)
    table = VersionedTable(spark, str(tmp_path), schemas.BARS, key=key)
    loads = [(version * version % 11, float(version)) for version in range(20)]
    for version, (time, price) in enumerate(loads):
        table.commit(version, make_df(spark, schemas.BARS, [bar(time, price)]))
    assert values(table.read(), "time", "open") == sorted(
        dict(loads).items() if key else loads
    )
    files = table.read().inputFiles()
    assert len(files) <= 6
    assert not any(
        f"{path}/" in file for path in table.expired_paths() for file in files
    )


def count_scanned_rows(df):
    """Return the number of rows output by the Parquet scan of a simple filtered read."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def make_multi_symbol_series(spark, num_partitions):
    """Generate 139 days of unsorted five-minute bars for ten symbols."""
    return spark.range(400_000, numPartitions=num_partitions).selectExpr(
        "id AS ingest_seq",
        "concat('S', id DIV 40000) AS symbol",
        "'M5' AS timeframe",
        "id * 7919 % 40000 * 300 AS time",
        *[
            f"CAST(1 AS {f.dataType.simpleString()}) AS {f.name}"
            for f in schemas.VALUE_FIELDS
        ],
    )


def test_single_bar_append_prunes_scan_by_symbol_and_day(spark, tmp_path, monkeypatch):
    store = RawStore(spark, str(tmp_path))
    store.seed(make_multi_symbol_series(spark, 8))
    known_df, new_df = (
        make_df(spark, schemas.BARS, [bar("1970-02-01", symbol=s)])
        for s in ("S3", "NEW")
    )
    assert store.read_near(known_df).count() == 288
    # The day may span two Parquet pages, and the two pages shared with other symbols cover all days.
    assert count_scanned_rows(store.read_near(known_df)) <= 4 * versioned.ROWS_PER_PAGE
    assert count_scanned_rows(store.read_near(new_df)) == 0
    monkeypatch.delattr(VersionedTable, "read")
    for version in (1, 2):
        feed_df = make_df(
            spark, schemas.RATE_BATCHES, [batch(version, [rate(version)])]
        )
        assert values(store.top_up(version, feed_df), "ingest_seq") == [
            399_999 + version
        ]


def test_file_count_is_independent_of_input_partitions(spark, tmp_path):
    RawStore(spark, str(tmp_path)).seed(make_multi_symbol_series(spark, 64))
    periods, shuffle_partitions = 2, 8
    assert len(read_data_files(tmp_path)) < periods + shuffle_partitions


def test_commit_evaluates_input_once(spark, tmp_path):
    call_count = spark.sparkContext.accumulator(0)

    @udf("double")
    def count_calls(price):
        call_count.add(1)
        return price

    bars_df = make_df(spark, schemas.BARS, [bar(0), bar(300)]).withColumn(
        "open", count_calls("open")
    )
    VersionedTable(spark, str(tmp_path), schemas.BARS).commit(0, bars_df)
    assert call_count.value == 2


@pytest.mark.parametrize("adaptive", [True, False])
def test_large_period_partition_is_written_by_multiple_tasks(spark, tmp_path, adaptive):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", adaptive)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    RawStore(session, str(tmp_path)).seed(make_multi_symbol_series(session, 8))
    assert len(read_data_files(tmp_path / "data/since=0/version=0/period=0")) >= 4


def test_append_is_idempotent_and_preserves_existing_rows(
    spark, awkward_data, tmp_path
):
    appended_count = ingestion.append_new_bars(spark, awkward_data, tmp_path).count()
    assert ingestion.append_new_bars(spark, awkward_data, tmp_path).count() == 0
    raw_df = Tables(spark, awkward_data).raw_bars()
    store = RawStore(spark, f"{tmp_path}/raw_store")
    original_df = (
        store.read().filter(f"ingest_seq <= {raw_df.count()}").drop("batch_id")
    )
    assert original_df.exceptAll(raw_df).isEmpty()
    assert (
        store.read().select("ingest_seq").distinct().count()
        == raw_df.count() + appended_count
    )


def test_upsert_preserves_existing_files_and_recovers_from_crash(
    spark, awkward_data, tmp_path
):
    with stopping_before_marker("finished/1-1"), pytest.raises(Stopped):
        ingestion.upsert_revised_bars(spark, awkward_data, tmp_path)
    existing_files = read_data_files(tmp_path / "current_bars/data/since=0")
    merged_df = ingestion.upsert_revised_bars(spark, awkward_data, tmp_path)
    assert_same_rows(
        merged_df, run_sql(load_job_sql("upsert_revised_bars"), awkward_data)
    )
    rerun_df = ingestion.upsert_revised_bars(spark, awkward_data, tmp_path)
    assert values(rerun_df.select("action").distinct(), "action") == ["unchanged"]
    assert_same_rows(rerun_df.drop("action"), merged_df.drop("action"))
    assert (
        existing_files and existing_files.items() <= read_data_files(tmp_path).items()
    )


def test_incremental_table_matches_full_rebuild(spark, awkward_data, tmp_path):
    assert (
        preprocessing.preprocess_incremental(spark, awkward_data, tmp_path).count() > 0
    )
    assert (
        preprocessing.preprocess_incremental(spark, awkward_data, tmp_path).count() == 0
    )
    merged_df = ingestion.upsert_revised_bars(spark, awkward_data, tmp_path)
    incremental_df = ProcessedTable(spark, f"{tmp_path}/processed_current").read()
    rebuilt_df = preprocess(merged_df.selectExpr("*", "0L AS ingest_seq"))
    assert_same_rows(incremental_df.select(*rebuilt_df.columns), rebuilt_df)


def test_late_bar_updates_next_bar_across_multi_year_gap(spark, tmp_path):
    table = ProcessedTable(spark, str(tmp_path))
    initial_bars = [bar(f"{year}-01-01") for year in (2010, 2012, 2020, 2024)]
    table.merge(0, make_df(spark, schemas.BARS, initial_bars))
    changes_df = table.merge(
        1, make_df(spark, schemas.BARS, [bar("2016-01-01", 130.0), initial_bars[0]])
    )
    assert values(changes_df, "time", "change", "gap_points") == [
        (seconds("2016-01-01"), "inserted", 30),
        (seconds("2020-01-01"), "neighbour", -30),
    ]


@pytest.mark.parametrize("few_revisions", [True, False])
def test_merged_bars_are_read_without_aggregation(
    spark, tmp_path, monkeypatch, few_revisions
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    if not few_revisions:
        monkeypatch.setattr(versioned, "MAX_BROADCAST_ROWS", 0)
    table = ProcessedTable(session, str(tmp_path))
    loads = [
        [bar(0), bar(600), bar(1, symbol=None)],
        [bar(0, 101.0), bar(900), bar(1, 104.0, symbol=None)],
        [bar(0, 102.0), bar(300, 103.0), bar(900, 105.0)],
    ]
    for version, bars in enumerate(loads):
        table.merge(version, make_df(session, schemas.BARS, bars))
    current_df = table.read()
    assert values(current_df, "time", "open", "gap_points") == [
        (0, 102, None),
        (1, 104, None),
        (300, 103, 1),
        (600, 100, -3),
        (900, 105, 5),
    ]
    plan = current_df._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan
    assert ("Exchange hashpartitioning" not in plan) == few_revisions


def test_refresh_resumes_after_crash_in_each_stage(spark, sample_data, tmp_path):
    data_dir = sample_data["small"]
    for marker in ("finished/0-0", "finished/1-1", "ingest", "preprocess", "audit"):
        with stopping_before_marker(marker), pytest.raises(Stopped):
            refresh.refresh_market_data(spark, data_dir, tmp_path)
    processed_files = read_data_files(tmp_path / "processed")
    overview_df = refresh.refresh_market_data(spark, data_dir, tmp_path)
    assert_same_rows(
        overview_df, run_sql(load_job_sql("refresh_market_data"), data_dir)
    )
    assert processed_files and processed_files == read_data_files(
        tmp_path / "processed"
    )


def test_refresh_enforces_stage_order_and_appends_across_runs(spark, tmp_path):
    def run_stage(run_number, stage, *times):
        feed = [batch(1, [rate(time) for time in times])]
        tables = {
            "raw_bars": make_raw_rows(bar(0)),
            "rate_batches": feed,
            "instruments": [make_instrument()],
        }
        data_dir = write_tables(tmp_path / "data", **tables)
        return refresh.refresh_market_data(
            spark, data_dir, tmp_path, run=run_number, stage=stage
        )

    with pytest.raises(ValueError, match="ingest of run 1 has not finished"):
        run_stage(1, "preprocess")
    assert values(run_stage(1, "ingest", 0, 300), "time") == [300]
    assert values(run_stage(2, "ingest", 300, 600), "time") == [600]
    assert values(run_stage(2, "preprocess"), "time") == [0, 300, 600]
    with pytest.raises(ValueError, match="latest run"):
        run_stage(1, "ingest")


def test_quarantine_accounts_for_every_row(spark, awkward_data, tmp_path):
    quarantined_df = diagnostics.quarantine_bad_bars(spark, awkward_data, tmp_path)
    usable_df = spark.read.parquet(str(tmp_path / "judged_bars/status=usable"))
    combined_df = usable_df.select("ingest_seq").union(
        quarantined_df.select("ingest_seq")
    )
    assert_same_rows(
        combined_df, Tables(spark, awkward_data).raw_bars().select("ingest_seq")
    )


def test_republishing_removes_newly_blocked_symbol(spark, tmp_path):
    def publish(*extra_bars):
        rows = make_raw_rows(
            *make_clean_bars("AAA"), *make_clean_bars("BBB"), *extra_bars
        )
        data_dir = write_tables(tmp_path / "data", raw_bars=rows)
        return values(
            releases.publish_approved_bars(spark, data_dir, tmp_path), "symbol"
        )

    assert publish() == ["AAA", "AAA", "BBB", "BBB"]
    assert publish(bar(None, high=1.0)) == ["BBB", "BBB"]
    withheld_df = spark.read.parquet(str(tmp_path / "withheld_symbols"))
    assert values(withheld_df, "symbol", "blocker_rules") == [("AAA", "high_below_low")]


def test_manifest_describes_each_series(spark, awkward_data):
    expected_sql = with_shared_subqueries("""-- uses: common_spans
        SELECT symbol, timeframe, count(*) AS bars, min(clock) AS first_datetime,
            max(clock) AS last_datetime, common_start, common_end
        FROM latest_bars LEFT JOIN common_spans USING (symbol) GROUP BY ALL
    """)
    manifest_df = releases.freeze_dataset(spark, awkward_data)
    assert_same_rows(
        manifest_df.drop("content_hash"), run_sql(expected_sql, awkward_data)
    )


def test_content_hash_depends_only_on_content(spark):
    first_bar = bar(0, spread=None, real_volume=5)
    variants = {
        "original": [first_bar, bar(300)],
        "reordered": [bar(300), first_bar],
        "shorter": [first_bar],
        "moved": [first_bar, bar(600)],
        "swapped": [{**first_bar, "time": 300}, bar(0)],
        "zero_for_null": [{**first_bar, "spread": 0}, bar(300)],
        "shifted_null": [{**first_bar, "spread": 5, "real_volume": None}, bar(300)],
    }
    rows = [{**row, "symbol": name} for name, bars in variants.items() for row in bars]
    fingerprints_df = release.compute_fingerprints(make_df(spark, schemas.BARS, rows))
    hashes = dict(values(fingerprints_df, "symbol", "content_hash"))
    assert hashes.pop("reordered") == hashes["original"]
    assert len(set(hashes.values())) == len(hashes)


def test_completed_snapshot_is_not_overwritten_and_tampering_is_detected(
    spark, tmp_path
):
    def create_snapshot(*bars):
        data_dir = write_tables(tmp_path / "data", raw_bars=make_raw_rows(*bars))
        return values(
            releases.freeze_dataset(spark, data_dir, tmp_path, name="v1"), "bars"
        )

    with stopping_before_marker("FINISHED"), pytest.raises(Stopped):
        create_snapshot(bar(0))
    assert create_snapshot(bar(0), bar(300)) == [2]
    assert create_snapshot(bar(0), bar(300), bar(600)) == [2]
    extra_df = make_df(spark, schemas.BARS, [bar(900)])
    extra_df.write.mode("append").parquet(str(tmp_path / "snapshots/v1/bars"))
    with pytest.raises(ValueError, match="AAA M5 does not match"):
        releases.verify_snapshot(spark, str(tmp_path / "snapshots/v1"))


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files = storage.materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir in path for path in files)


def test_scratch_scope_deletes_only_its_own_intermediate_tables(spark):
    def materialize_table():
        return storage.materialize(spark.range(3)).inputFiles()[0]

    unscoped_path = materialize_table()
    with storage.scratch_scope():
        scoped_paths = [
            materialize_table(),
            *run_concurrently(spark, materialize_table),
        ]
    paths = [unscoped_path, *scoped_paths, materialize_table()]
    assert [storage.exists(spark, path) for path in paths] == [True, False, False, True]
