"""Jobs that ingest bars from the feed, aggregate them from ticks and resample them."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from barflow.functions.clocks import lookback_range
from barflow.market import EXECUTION_TIMEFRAME
from barflow.operators import feed, resample
from barflow.operators.bars import get_bar_range, get_latest_bars, count_rows_per_series
from barflow.schemas import BAR_KEY, BARS, RAW_FIELDS, STRING, build_schema
from barflow.session import run_concurrently, estimate_num_partitions
from barflow.sources import outputs
from barflow.sources.file_names import RAW_FILES
from barflow.sources.raw_store import RawStore
from barflow.sources.storage import materialize, resolve_output_folder, scratch_scope
from barflow.sources.tables import Tables
from barflow.sources.versioned import VersionedTable

HISTORY_YEARS = 4


@scratch_scope()
def ingest_bars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    symbols: Sequence[str] = (),
    years: int = HISTORY_YEARS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write the last ``years`` years of deduplicated feed bars as raw CSV, one file per series.

    The lookback period ends at ``as_of`` in market time, which defaults to now. Ingests all symbols
    in the feed unless ``symbols`` is given. Keeps the first delivery of each bar, and leaves the
    existing file of a series with no rows unchanged. Writes ``raw``, ``rows_saved``,
    ``rows_out_of_range`` and ``rejected_symbols`` (those missing from the instrument catalogue).
    Returns the bars read back from the output.
    """
    tables, out_dir = Tables(spark, data_dir), resolve_output_folder(
        spark, out_dir, "ingest"
    )
    batches = tables.rate_batches()
    instruments = tables.instruments()
    requested = batches.select("symbol")
    if symbols:
        batches = batches.filter(col("symbol").isin(*symbols))
        requested = spark.range(1).select(explode(lit(list(symbols))).alias("symbol"))
    rejected = requested.distinct().join(instruments, "symbol", "left_anti")
    deduplicated = materialize(
        feed.get_first_delivered_bars(feed.filter_known_symbols(batches, instruments))
    )
    in_range = col("time").between(*lookback_range(as_of, years))
    bars = deduplicated.filter(in_range)
    out_of_range = deduplicated.filter(~in_range)
    raw_dir = f"{out_dir}/raw"
    written, *_ = run_concurrently(
        spark,
        lambda: outputs.write_series_csv(
            bars, raw_dir, RAW_FILES, RAW_FIELDS, keep_others=True
        ),
        lambda: outputs.write_csv_report(
            count_rows_per_series(bars), f"{out_dir}/rows_saved"
        ),
        lambda: outputs.write_csv_report(
            count_rows_per_series(out_of_range), f"{out_dir}/rows_out_of_range"
        ),
        lambda: outputs.write_csv_report(rejected, f"{out_dir}/rejected_symbols"),
    )
    return written


def append_new_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the feed's bars that are not yet in the raw store, and return them.

    ``raw_store`` is seeded from ``raw_bars``. Existing rows are never modified, and the job is
    idempotent: a rerun appends nothing.
    """
    tables = Tables(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir, "append")
    store = RawStore(spark, f"{out_dir}/raw_store")
    store.seed(tables.raw_bars())
    batches = feed.filter_known_symbols(tables.rate_batches(), tables.instruments())
    return store.top_up(store.next_version(), batches).select(*BARS.names, "batch_id")


def upsert_revised_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new and revised feed bars into ``current_bars``, keeping each bar's latest delivery.

    The table is seeded from the latest ``raw_bars``. Each merge atomically commits only the changed
    bars as a new version, so existing files are never modified and an interrupted run loses no
    data. Returns the full table with this merge's ``action`` for each bar.
    """
    tables = Tables(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir, "upsert")
    schema = build_schema(BARS, action=STRING)
    table = VersionedTable(spark, f"{out_dir}/current_bars", schema, key=BAR_KEY)
    if table.next_version() == 0:
        table.commit(
            0, get_latest_bars(tables.raw_bars()).withColumn("action", lit("inserted"))
        )
    target = table.read()
    source = feed.get_last_delivered_bars(
        feed.filter_known_symbols(tables.rate_batches(), tables.instruments())
    )
    changed = table.commit(
        table.next_version(), feed.find_changed_bars(source, table.read_near(source))
    )
    unchanged = target.join(changed, list(BAR_KEY), "left_anti")
    return changed.unionByName(unchanged.withColumn("action", lit("unchanged")))


def fetch_coverage_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the time ranges to backfill: those that failed to download and were never delivered."""
    return feed.find_coverage_gaps(Tables(spark, data_dir).rate_batches())


def extract_bar_range(
    spark: SparkSession,
    data_dir: str,
    symbol: str,
    *,
    timeframe: str = EXECUTION_TIMEFRAME,
    years: int = HISTORY_YEARS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return each bar's first version for one series, over ``years`` up to ``as_of`` or now."""
    raw = Tables(spark, data_dir).raw_bars()
    return get_bar_range(raw, symbol, timeframe, *lookback_range(as_of, years))


def build_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate ticks into bars at all six timeframes, written per series as ``built_bars``."""
    raw_ticks = Tables(spark, data_dir).ticks()
    ticks = resample.deduplicate_ticks(resample.filter_priced_ticks(raw_ticks))
    bars = resample.aggregate_ticks_to_bars(
        ticks, tasks=estimate_num_partitions(raw_ticks)
    )
    out_dir = resolve_output_folder(spark, out_dir, "build")
    return outputs.write_series(bars, f"{out_dir}/built_bars")


def roll_up_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the stored five-minute bars to the five coarser timeframes."""
    return resample.resample_bars(
        resample.partition_fine_bars_by_day(Tables(spark, data_dir).raw_bars())
    )
