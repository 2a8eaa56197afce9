"""Jobs that publish data for research: the common period, approved bars and snapshots."""

from pyspark.sql import DataFrame, SparkSession

from barflow.operators.bars import get_latest_bars
from barflow.quality import release
from barflow.schemas import BAR_KEY, BARS
from barflow.session import run_concurrently
from barflow.sources import storage
from barflow.sources.outputs import (
    read_table,
    sorted_for_writing,
    write_series,
    write_table,
)
from barflow.sources.tables import Tables


def common_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the period shared by decision (M15) and execution (M5) bars, and its coverage."""
    return release.compute_common_period(Tables(spark, data_dir).raw_bars())


def publish_approved_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish M15 and M5 bars of the symbols that pass the quality gate, in their common period.

    Writes ``released_bars`` per series and ``withheld_symbols`` with their blockers. Both are
    fully overwritten, so a rerun removes any newly blocked symbol from the release.
    """
    raw = Tables(spark, data_dir).raw_bars(strict=True)
    out_dir = storage.resolve_output_folder(spark, out_dir, "publish")
    withheld = write_table(release.withheld_symbols(raw), f"{out_dir}/withheld_symbols")
    bars = release.get_releasable_bars(raw, withheld)
    return write_series(bars, f"{out_dir}/released_bars")


def freeze_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    name: str = "research",
) -> DataFrame:
    """Write the latest bars as a named snapshot, and return its manifest of content hashes.

    The manifest is written only after the written bars are verified against the source hashes. A
    completed snapshot is immutable: rerunning with the same name only verifies it.
    """
    snapshot_dir = (
        f"{storage.resolve_output_folder(spark, out_dir, 'freeze')}/snapshots/{name}"
    )
    marker = f"{snapshot_dir}/FINISHED"
    if storage.exists(spark, marker):
        return verify_snapshot(spark, snapshot_dir)
    bars = get_latest_bars(Tables(spark, data_dir).raw_bars()).select(*BARS.names)
    snapshot, fingerprints = run_concurrently(
        spark,
        lambda: write_table(sorted_for_writing(bars, *BAR_KEY), f"{snapshot_dir}/bars"),
        lambda: storage.materialize(release.compute_fingerprints(bars)),
    )
    release.verify_fingerprints(snapshot, fingerprints)
    manifest = write_table(release.manifest(fingerprints), f"{snapshot_dir}/manifest")
    storage.mark(spark, marker)
    return manifest


def verify_snapshot(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Verify a snapshot against its manifest and return the manifest; raise on a mismatch."""
    manifest = spark.read.parquet(f"{snapshot_dir}/manifest")
    release.verify_fingerprints(
        read_table(spark, f"{snapshot_dir}/bars", BARS), manifest
    )
    return manifest
