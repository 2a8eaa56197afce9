"""Routine store refresh pipeline: ingest, preprocess and audit, resumable at every stage."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barflow.operators import feed
from barflow.plans.preprocessing import write_processed
from barflow.quality.report import write_report
from barflow.quality.summaries import Source
from barflow.schemas import PROCESSED_BARS, SERIES
from barflow.sources import storage
from barflow.sources.outputs import read_series
from barflow.sources.raw_store import RawStore
from barflow.sources.tables import Tables

STAGES = ("ingest", "preprocess", "audit")


def refresh_market_data(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run: int = 1,
    stage: str | None = None,
) -> DataFrame:
    """Append the feed's new bars to the store, preprocess it and audit it.

    Rerunning with the same ``out_dir`` and ``run`` skips completed stages and never appends twice;
    use a higher ``run`` for the next refresh. Returns the row counts and verdict for each series.
    If ``stage`` is given, runs only that stage and returns its output.
    """
    if stage not in (None, *STAGES):
        raise ValueError(f"stage must be one of {', '.join(STAGES)}")
    out_dir = storage.resolve_output_folder(spark, out_dir, "refresh")
    pipeline = _RefreshPipeline(Tables(spark, data_dir), out_dir, run)
    if run < max(1, pipeline.store.next_version() - 1):
        raise ValueError("run must be at least 1 and not below the store's latest run")
    stage_handlers = {
        "ingest": (pipeline.ingest, pipeline.added_bars),
        "preprocess": (pipeline.preprocess, pipeline.processed_bars),
        "audit": (pipeline.audit, pipeline.overview),
    }
    for name in [stage] if stage else STAGES:
        run_stage, read_result = stage_handlers[name]
        pipeline.run_once(name, run_stage)
    return read_result()


@dataclass(frozen=True)
class _RefreshPipeline:
    """The stages of a single refresh run. Each stage reads the previous stage's output."""

    tables: Tables
    out_dir: str
    run: int

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    @property
    def store(self) -> RawStore:
        return RawStore(self.spark, f"{self.out_dir}/raw_store")

    def run_once(self, stage: str, run_stage: Callable[[], None]) -> None:
        marker_dir = f"{self.out_dir}/finished_stages/run={self.run}"
        finished_stages = storage.list_child_names(self.spark, marker_dir)
        if stage in finished_stages:
            return
        for upstream_stage in STAGES[: STAGES.index(stage)]:
            if upstream_stage not in finished_stages:
                raise ValueError(
                    f"stage {upstream_stage} of run {self.run} has not finished"
                )
        run_stage()
        storage.mark(self.spark, f"{marker_dir}/{stage}")

    def ingest(self) -> None:
        self.store.seed(self.tables.raw_bars(strict=True))
        batches = feed.filter_known_symbols(
            self.tables.rate_batches(), self.tables.instruments()
        )
        self.store.top_up(self.run, batches)

    def preprocess(self) -> None:
        write_processed(self.store.read(), self.out_dir)

    def audit(self) -> None:
        write_report(
            Source.table(self.store.read(), f"{self.out_dir}/raw_store"),
            Source.table(self.processed_bars(), f"{self.out_dir}/processed"),
            f"{self.out_dir}/report",
        )

    def added_bars(self) -> DataFrame:
        return self.store.changes(self.run)

    def processed_bars(self) -> DataFrame:
        return read_series(self.spark, f"{self.out_dir}/processed", PROCESSED_BARS)

    def overview(self) -> DataFrame:
        summary, comparison, verdicts = (
            self.spark.read.parquet(f"{self.out_dir}/report/{name}")
            for name in ("raw_summary", "comparison", "verdicts")
        )
        return (
            summary.filter("raw_exists")
            .join(comparison, list(SERIES))
            .join(self.added_bars().groupBy(*SERIES).count(), list(SERIES), "left")
            .join(verdicts, "symbol")
            .selectExpr(
                *SERIES,
                "raw_rows",
                "coalesce(count, 0) AS added_rows",
                "processed_rows",
                "gap_rows",
                "last_raw_clock AS last_datetime",
                "verdict",
            )
        )
