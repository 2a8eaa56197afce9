"""Test the command-line interface."""

from pathlib import Path

import pytest

from barflow import cli
from barflow.plans.catalog import discover_jobs
from tests.builders import (
    bar,
    make_clean_bars,
    clock,
    read_data_files,
    make_raw_rows,
    values,
    write_tables,
)


def test_parses_options_to_job_parameter_types():
    argv = "ingest_bars data --symbols A B --years 2 --as-of 2024-02-29T12:00".split()
    args = cli.build_parser().parse_args(argv)
    assert (args.symbols, args.years) == (["A", "B"], 2)
    assert args.as_of == clock("2024-02-29 12:00")


def test_runs_job_and_saves_result(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, raw_bars=make_raw_rows(bar(0), bar(600), bar(3000))
    )
    cli.main(
        ["gap_extremes", data_dir, "--limit", "1", "--save", str(tmp_path / "result")]
    )
    assert values(
        spark.read.parquet(str(tmp_path / "result")), "minutes_since_prev"
    ) == [40]


@pytest.mark.usefixtures("spark")
def test_invalid_option_prints_error_and_exits_nonzero(tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["refresh_market_data", str(tmp_path), "--stage", "polish"])
    assert (
        "barflow: stage must be one of ingest, preprocess, audit"
        in capsys.readouterr().err
    )


@pytest.mark.usefixtures("spark")
def test_report_pages_include_verdict_and_findings(tmp_path):
    data_dir = write_tables(
        tmp_path,
        raw_bars=make_raw_rows(*make_clean_bars("AAA"), *make_clean_bars("BBB")[1:]),
    )
    cli.main(["quality_report", data_dir, "--out-dir", str(tmp_path)])
    pages = read_data_files(tmp_path / "report/pages")
    approved, blocked = (pages[path].decode() for path in sorted(pages))
    assert "Verdict: **approved**" in approved and "## Findings" not in approved
    assert (
        "Verdict: **blocked**" in blocked
        and "| missing_raw | blocker | D1 |" in blocked
    )


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []
