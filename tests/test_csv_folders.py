"""Test jobs against on-disk folders of synthetic CSV files, some deliberately malformed."""

import time

import pytest

from barflow import schemas
from barflow.market import TIMEFRAMES
from barflow.plans import files
from barflow.plans.ingestion import ingest_bars
from barflow.sources import outputs, text_folder
from barflow.sources.file_names import RAW_FILES
from tests.builders import (
    HEADER,
    batch,
    clock,
    read_data_files,
    make_df,
    make_instrument,
    rate,
    seconds,
    values,
    write_tables,
)
from tests.compare import assert_same_rows

NOON = seconds("2024-03-04 12:00")
LINE = f"{NOON},100,110,90,105,10,5,20"


def write_files(folder, lines_by_file):
    folder.mkdir(exist_ok=True)
    for name, lines in lines_by_file.items():
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def read_output_lines(folder):
    return "".join(
        part.read_text() for part in sorted(folder.glob("part-*"))
    ).splitlines()


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.usefixtures("tiny_splits")
def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path):
    lines = ["é" * (n % 7) + "x" * 700 * (n == 50) for n in range(400)]
    df = text_folder.read_folder(
        spark, write_files(tmp_path, {"a b+%.csv": lines})
    ).lines
    assert values(df, *df.columns) == [
        ("a b+%.csv", *row) for row in enumerate(lines, 1)
    ]


def test_restored_files_round_trip_through_multiple_part_files(spark, tmp_path):
    lines_by_file = {
        "A=$ %2F.csv": [f' "{n}", ' * (n % 3) for n in range(3000)],
        "b.txt": ["", "x"],
    }
    rows = [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 1)
    ]
    archive_df = make_df(spark, schemas.BAR_FILE_LINES, rows[::-1])
    outputs.write_lines(archive_df, str(tmp_path))
    assert len(read_data_files(tmp_path)) > 4
    assert_same_rows(text_folder.read_folder(spark, str(tmp_path)).lines, archive_df)


def test_output_file_is_readable_after_manual_edit(spark, tmp_path):
    row = {"file_name": "AAA_M5.csv", "line_no": 1, "line": HEADER.title()}
    outputs.write_lines(make_df(spark, schemas.BAR_FILE_LINES, [row]), str(tmp_path))
    (part_file,) = read_data_files(tmp_path)
    part_file.write_text(HEADER)
    assert values(files.validate_folder(spark, str(tmp_path)), "status") == ["accepted"]


def test_read_folder_skips_backup_subfolders_and_superseded_files(spark, tmp_path):
    write_files(tmp_path, {"a.csv": ["plain"], "b.csv": ["old"]})
    write_files(tmp_path / "backup", {"a.csv": ["copy"], "c.csv": ["copy"]})
    write_files(
        tmp_path / "file_name=b.csv", {"1.csv": ["head", "x"], "2.csv": ["head", "y"]}
    )
    df = text_folder.read_folder(spark, tmp_path).lines
    assert values(df, *df.columns) == [
        ("a.csv", 1, "plain"),
        ("b.csv", 1, "head"),
        ("b.csv", 2, "x"),
        ("b.csv", 3, "y"),
    ]


def test_ignored_files_are_not_opened_and_listing_avoids_sort_aggregate(
    spark, tmp_path, capsys
):
    write_files(
        tmp_path, {"AAA_M5.csv": [HEADER, LINE], "notes.gz": ["not an archive"]}
    )
    write_files(tmp_path / "backup", {"AAA_M5.csv.gz": ["not an archive"]})
    write_files(
        tmp_path / "backup/file_name=AAA_M5.csv", {"part.gz": ["not an archive"]}
    )
    assert values(
        files.validate_folder(spark, str(tmp_path)), "file_name", "status"
    ) == [
        ("AAA_M5.csv", "accepted"),
        ("backup", "ignored"),
        ("notes.gz", "ignored"),
    ]
    text_files = text_folder.read_folder(spark, str(tmp_path), RAW_FILES.pattern)
    text_files.listing.explain()
    text_folder.TextFiles.from_lines(text_files.lines).listing.explain()
    assert "SortAggregate" not in capsys.readouterr().out


def test_line_numbers_are_stable_when_split_size_changes_between_scans(
    spark, tmp_path, request
):
    lines = [str(line_no) for line_no in range(1, 900)]
    df = text_folder.read_folder(
        spark, write_files(tmp_path, {"a": lines, "b": lines})
    ).lines
    request.getfixturevalue("tiny_splits")
    assert df.filter("line = line_no").count() == df.count() == 2 * len(lines)


def test_reads_hidden_files_and_rejects_empty_files(spark, tmp_path):
    lines_by_file = {
        "_X_M5.csv": [HEADER, LINE],
        ".%Y_H1.csv": [HEADER, LINE],
        "Z_M5.csv": [],
        "_SUCCESS": [],
    }
    folder = write_files(tmp_path, lines_by_file)
    assert values(files.read_raw_folder(spark, folder), "symbol") == [".%Y", "_X"]
    assert values(files.validate_folder(spark, folder), "file_name", "status") == [
        (".%Y_H1.csv", "accepted"),
        ("Z_M5.csv", "missing_columns"),
        ("_X_M5.csv", "accepted"),
    ]


def write_archive_table(folder, lines_by_file):
    rows = [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return write_tables(folder, bar_file_lines=rows)


@pytest.mark.parametrize("job", [files.preprocess_bar_files, files.audit_bar_files])
def test_rerun_matches_fresh_run_after_series_are_rejected_emptied_or_removed(
    spark, tmp_path, job
):
    lines_by_file = {
        f"{symbol}_{tf}.csv": [HEADER, LINE] for symbol in "ABCD" for tf in TIMEFRAMES
    }
    job(
        spark,
        write_archive_table(tmp_path / "data", lines_by_file),
        tmp_path / "reused",
    )
    write_files(tmp_path / "reused/processed_files", {"notes.txt": ["mine"]})
    write_files(
        tmp_path / "reused/processed_files/old", {"A_M5_processed.csv": ["mine too"]}
    )
    lines_by_file |= {"A_M5.csv": [HEADER, LINE, "bad time"], "B_M5.csv": [HEADER]}
    del lines_by_file["C_M5.csv"]
    data_dir = write_archive_table(tmp_path / "data", lines_by_file)
    rerun_df = job(spark, data_dir, tmp_path / "reused")
    assert_same_rows(rerun_df, job(spark, data_dir, tmp_path / "fresh"))
    is_unaffected = (
        "verdict = 'approved'" if "verdict" in rerun_df.columns else "timeframe = 'M5'"
    )
    assert values(rerun_df.filter(is_unaffected), "symbol") == ["D"]
    assert (tmp_path / "reused/processed_files/notes.txt").read_text() == "mine\n"


def test_rerun_with_missing_source_returns_no_rows(spark, tmp_path):
    raw_dir = write_files(tmp_path / "raw", {"A%_M5.csv": [HEADER, LINE]})
    out_dir = tmp_path / "out"
    assert files.preprocess_folder(spark, raw_dir, str(out_dir)).count() == 1
    assert (
        files.preprocess_folder(spark, str(tmp_path / "gone"), str(out_dir)).count()
        == 0
    )
    assert files.read_processed_folder(spark, str(out_dir)).count() == 0


def test_columns_resolve_by_name_regardless_of_layout_or_line_ending(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {
            "A_B_M5.csv": [f"\ufeff{HEADER}\r", f"{LINE}\r"],
            "A_B_H1.csv": [
                "note,close,real_volume,time,close",
                f"hi,105,20,{NOON},1,2",
            ],
            "A_B_M1.csv": [HEADER, LINE],
        },
    )
    bars_df = files.read_raw_folder(spark, folder)
    assert values(bars_df, *schemas.BAR_KEY, "close", "real_volume") == [
        ("A_B", "H1", NOON, 105, 20),
        ("A_B", "M5", NOON, 105, 20),
    ]


def test_quoted_fields_are_parsed_only_when_enabled(spark, tmp_path):
    lines = ['note,"time",open', f'"a ""b"", c","{NOON}",7', f'5" disk,{NOON + 1},']
    folder = write_files(tmp_path, {"A_M5.csv": lines})
    parsed_df = files.read_raw_folder(spark, folder, quoted=True)
    assert values(parsed_df, "time", "open") == [(NOON, 7), (NOON + 1, None)]
    assert values(files.read_raw_folder(spark, folder), "time") == [None, None]


@pytest.mark.parametrize("texts", [None, {}, {"AAA_M5.csv": [HEADER]}])
def test_empty_source_returns_full_schema(spark, tmp_path, texts):
    raw_dir = (
        str(tmp_path / "raw") if texts is None else write_files(tmp_path / "raw", texts)
    )
    processed_df = files.preprocess_folder(spark, raw_dir, str(tmp_path / "processed"))
    assert_same_rows(processed_df, make_df(spark, schemas.PROCESSED_BARS, []))


def test_preprocessing_writes_plain_csv_and_reports_rejected_files(spark, tmp_path):
    lines_by_file = {
        "AAA_M5.csv": [
            HEADER,
            f"{NOON + 600},110,,90,100,1,5,2",
            f"{NOON},1,1,1,1,1,1,1",
            LINE,
        ],
        "AAA_H1.csv": ["time,open,high,low,close,tick_volume"],
        "AAA_D1.csv": [HEADER, LINE, "2024-03-04,1,1,1,1,1,1,1"],
    }
    files.preprocess_folder(
        spark, write_files(tmp_path / "raw", lines_by_file), str(tmp_path / "out")
    )
    lines = read_output_lines(tmp_path / "out/file_name=AAA_M5_processed.csv")
    assert list(dict.fromkeys(lines)) == [
        ",".join(schemas.PROCESSED_COLUMNS),
        f"{NOON},2024-03-04 12:00:00,2024-03-04 12:00:00,2024-03-04 09:00:00,M5,"
        "100.0,110.0,90.0,105.0,10,5,20,,5,false,true,,,,0",
        f"{NOON + 600},2024-03-04 12:10:00,2024-03-04 12:10:00,2024-03-04 09:10:00,M5,"
        f"110.0,,90.0,100.0,1,5,2,10.0,5,true,false,5.0,{5 / 105},5.0,1",
    ]
    rejected_df = spark.read.csv(str(tmp_path / "out/_rejected"), header=True)
    assert values(rejected_df, "file_name", "missing_columns", "first_bad_line") == [
        ("AAA_D1.csv", None, "3"),
        ("AAA_H1.csv", "spread;real_volume", None),
    ]
    assert {
        p.name: p.read_text().splitlines() for p in (tmp_path / "raw").iterdir()
    } == lines_by_file


@pytest.mark.parametrize(
    ("lines", "message"),
    [
        (
            ["Time," + HEADER.partition(",")[2]],
            "AAA_M5.csv lacks required columns: time",
        ),
        ([HEADER, LINE, "", "1d"], "AAA_M5.csv has a non-numeric time on line 4"),
    ],
)
def test_strict_mode_raises_with_file_name_and_reason(spark, tmp_path, lines, message):
    with pytest.raises(ValueError, match=message):
        files.validate_folder(
            spark, write_files(tmp_path, {"AAA_M5.csv": lines}), strict=True
        )


def test_processed_profile_falls_back_to_datetime_column(spark, tmp_path):
    lines_by_file = {
        "A_M5_processed.csv": [
            "datetime,datetime_market",
            "x,2024-03-10 02:30:00",
            "x,?",
            "y,?",
        ],
        "A_H1_processed.csv": ["close,datetime", "1,2024-03-04 12:00:00"],
        "A_H4_processed.csv": ["close", "1", "1"],
        "A_M15_processed.csv": [",".join(schemas.PROCESSED_COLUMNS)],
    }
    profile_df = files.profile_processed_folder(
        spark, write_files(tmp_path, lines_by_file)
    )
    columns = ("processed_rows", "processed_datetime_column", "last_processed_datetime")
    assert values(
        profile_df,
        "timeframe",
        *columns,
        "processed_official_pct",
        "duplicate_datetime_rows",
    ) == [
        ("H1", 1, "datetime", clock("2024-03-04 12:00"), 100, 0),
        ("H4", 2, "datetime", None, None, None),
        ("M15", 0, "datetime_market", None, None, 0),
        ("M5", 3, "datetime_market", clock("2024-03-10 02:30"), 0, 1),
    ]


def test_processed_files_round_trip(spark, awkward_data, tmp_path):
    written_df = files.preprocess_bar_files(spark, awkward_data, tmp_path)
    assert_same_rows(
        files.read_processed_folder(spark, f"{tmp_path}/processed_files"), written_df
    )


def test_reads_legacy_schema_using_column_alias(spark, tmp_path):
    lines_by_file = {
        "A_H1_processed.csv": [
            "datetime,has_time_gap",
            "2024-03-10 02:30:00,True",
            "?,?",
        ]
    }
    bars_df = files.read_processed_folder(spark, write_files(tmp_path, lines_by_file))
    assert values(bars_df, "datetime", "datetime_market", "has_time_gap") == [
        (None, None, None),
        (clock("2024-03-10 02:30"), clock("2024-03-10 02:30"), True),
    ]


def test_audit_reports_missing_and_malformed_data_as_findings(spark, tmp_path):
    lines_by_file = {
        "AAA_M5.csv": ["open", "abc", "abc"],
        "AAA_H1.csv": ["time", f"{NOON}000", "-9e18", "9e18"],
    }
    raw_dir = write_files(tmp_path / "raw", lines_by_file)
    audit_df = files.audit_folders(
        spark, raw_dir, str(tmp_path / "none"), str(tmp_path / "report")
    )
    assert values(audit_df, "blocker_rules", "warning_rules") == [
        ("missing_raw;session_misfit;missing_raw_columns", "missing_processed")
    ]


def test_ingest_preprocess_and_audit_end_to_end(spark, tmp_path):
    raw_dir, processed_dir, report_dir = (
        str(tmp_path / n) for n in ("raw", "processed", "report")
    )

    def run_ingest(num_bars):
        rates = [rate(NOON + day * 86400) for day in range(num_bars)]
        batches = [
            batch(batch_id, rates, timeframe=tf)
            for batch_id, tf in enumerate(TIMEFRAMES)
        ]
        data_dir = write_tables(
            tmp_path / "data", rate_batches=batches, instruments=[make_instrument()]
        )
        ingest_bars(spark, data_dir, tmp_path, as_of=clock("2025-01-01"))

    def run_audit():
        audit_df = files.audit_folders(spark, raw_dir, processed_dir, report_dir)
        return values(audit_df, "warning_rules", "verdict")

    run_ingest(num_bars=40)
    assert (
        files.preprocess_folder(spark, raw_dir, processed_dir, strict=True).count()
        == 240
    )
    assert run_audit() == [("", "approved")]
    run_ingest(num_bars=41)
    assert run_audit() == [("row_delta", "approved_with_warnings")]


def test_ingest_defaults_load_recent_bar_and_count_out_of_range_rows(spark, tmp_path):
    recent_ts = int(time.time()) - 4 * 3600
    year_secs = 366 * 86400
    batches = [
        batch(
            1,
            [
                rate(recent_ts - 4 * year_secs),
                rate(recent_ts),
                rate(recent_ts + year_secs),
            ],
        )
    ]
    data_dir = write_tables(
        tmp_path / "data", rate_batches=batches, instruments=[make_instrument()]
    )
    assert values(ingest_bars(spark, data_dir, tmp_path), "time") == [recent_ts]
    assert read_output_lines(tmp_path / "rows_out_of_range")[1:] == ["AAA,M5,2"]


def test_ingest_rejects_unknown_symbols_and_preserves_series_without_new_rows(
    spark, tmp_path
):
    def run_ingest(*batches, **options):
        instruments = [make_instrument(), make_instrument("BBB")]
        data_dir = write_tables(
            tmp_path / "data", rate_batches=batches, instruments=instruments
        )
        return ingest_bars(
            spark, data_dir, tmp_path, years=1, as_of=clock("2024-02-29"), **options
        )

    start = seconds("2023-02-28")
    end = seconds("2024-02-29")
    boundary_rates = [rate(ts) for ts in (start - 1, start, end, end + 1)]
    run_ingest(batch(1, boundary_rates), batch(2, boundary_rates, timeframe="H1"))
    ingested_df = run_ingest(
        batch(1, None),
        batch(2, [rate(end, 200.0), rate(end, 300.0)], timeframe="H1"),
        batch(3, boundary_rates, symbol="BBB"),
        symbols=["AAA", "aaa"],
    )
    assert values(ingested_df, *schemas.BAR_KEY, "open") == [
        ("AAA", "H1", end, 200),
        ("AAA", "M5", start, 100),
        ("AAA", "M5", end, 100),
    ]
    assert read_output_lines(tmp_path / "raw/file_name=AAA_H1.csv")[0] == HEADER
    assert read_output_lines(tmp_path / "rejected_symbols") == ["symbol", "aaa"]
    assert read_output_lines(tmp_path / "rows_saved") == [
        "symbol,timeframe,rows",
        "AAA,H1,1",
    ]
