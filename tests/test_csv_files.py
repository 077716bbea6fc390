"""Tests for ingesting directories of CSV downloads. The malformed lines are synthetic."""

import gzip
from datetime import date, datetime

import pytest

from barsignal.jobs.downloads import to_price_bars, load_by_heading, load_csv_folder
from barsignal.operators.bars import deduplicate_bars
from barsignal.operators.csv_headings import extract_file_table
from barsignal.operators.csv_lines import CsvColumn, classify_lines
from barsignal.small_tables import create_small_df
from barsignal.sources import text_files
from barsignal.sources.text_files import read_csv_lines
from tests.awkward_tables import MALFORMED_CSV_LINES, HEADER
from tests.support import INF, NAN, assert_rows


@pytest.fixture
def downloads(tmp_path):
    download_dir = tmp_path / "downloads"
    download_dir.mkdir()
    return download_dir


def create_lines_df(spark, lines):
    return create_small_df(spark, [(line,) for line in lines], "line_text string")


def test_only_well_formed_lines_become_bars(spark):
    valid_df = (
        classify_lines(create_lines_df(spark, MALFORMED_CSV_LINES))
        .where("kind = 'good'")
        .drop("line_text", "kind")
    )
    expected = [
        (None,) * 7,
        (None,) * 7,
        (date(2030, 1, 2), 1.5, 2.0, 3.0, -0.5, NAN, 7),
        (date(2030, 1, 3), 1.0, 100.0, INF, 0.0, 0.0, -(2**63)),
        (date(2030, 1, 5), 1.0, 1.0, 1.0, 1.0, 1.0, 3_000_000_000),
        (date(1500, 3, 1), 1.0, 1.0, 1.0, 1.0, 1.0, 1),
    ]
    assert_rows(valid_df, expected)
    assert (
        valid_df.count() == len(valid_df.select("low_price").collect()) == len(expected)
    )


def test_supports_custom_csv_schema(spark):
    schema = [
        CsvColumn("Qty (k)", "quantity", "bigint"),
        CsvColumn("Day", "day", "date"),
    ]
    lines = classify_lines(
        create_lines_df(spark, ["Qty (k),Day", "3,2020-2-29", "3,2021-2-29", "3"]),
        schema,
    )
    assert_rows(
        lines.drop("line_text"),
        [
            (None, None, "header"),
            (3, date(2020, 2, 29), "good"),
            (None, None, "malformed"),
            (None, None, "malformed"),
        ],
    )


def test_parses_symbol_from_file_name(spark, downloads):
    symbol_by_file = {
        "AB.X.csv": "AB.X",
        "A_B_2024-01-31.csv": "A_B",
        "BRK%2FB_2.csv": "BRK/B",
        "C+ 5%.csv": "C+ 5%",
    }
    for name in [*symbol_by_file, "notes.txt"]:
        (downloads / name).write_text(HEADER)
    (downloads / "Z.csv.gz").write_bytes(gzip.compress(HEADER.encode()))
    result = read_csv_lines(spark, str(downloads)).select("file_name", "symbol")
    assert dict(result.collect()) == symbol_by_file | {"Z.csv.gz": "Z"}


@pytest.mark.parametrize("whole_file_bytes", [100, 1_000_000])
def test_line_numbers_are_independent_of_file_splits(
    spark, downloads, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(text_files, "WHOLE_FILE_BYTES", whole_file_bytes)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    lines = [f"{HEADER}\r", "", "a\rb", *(f"line {i}" for i in range(500)), ""]
    (downloads / "BIG.csv").write_bytes(
        "".join(f"{line}\n" for line in lines).encode("utf-8-sig")
    )
    (downloads / "SMALL.csv").write_text("no line feed")
    (downloads / "EMPTY.csv").write_text("")
    assert_rows(
        read_csv_lines(session, str(downloads)).select(
            "symbol", "line_no", "line_text"
        ),
        [
            ("SMALL", 1, "no line feed"),
            *(("BIG", n, line) for n, line in enumerate(lines, start=1)),
        ],
    )


def test_quarantines_malformed_lines_and_deduplicates_by_latest_download(
    spark, downloads, tmp_path
):
    (downloads / "A_2020-01-09.csv").write_text(
        f"{HEADER}\n2020-1-2,1,1,1,1,1,10\n2020-1-3,1,1,1,1,1,20\noops\n"
    )
    (downloads / "A_2020-02-01.csv").write_text(f"{HEADER}\n2020-1-3,1,1,1,1,1,21\n")
    bars = deduplicate_bars(
        to_price_bars(load_csv_folder(spark, str(downloads), f"{tmp_path}/out"))
    )
    assert_rows(bars.select("symbol", "volume"), [("A", 10), ("A", 21)])
    quarantine = spark.read.parquet(f"{tmp_path}/out/kind=malformed")
    assert_rows(
        quarantine.select("file_name", "line_no", "line_text"),
        [("A_2020-01-09.csv", 4, "oops")],
    )


def test_header_based_load_handles_reordered_missing_and_extra_columns(
    spark, downloads, tmp_path
):
    (downloads / "A.csv").write_text(
        'Adj_Close,"a.b:c",Close,Date,Split\n9.5,x,10,2020-1-2,\n1,2\n,y,11,2020-1-3,2\n'
    )
    (downloads / "B.csv").write_text("Date,Close\n2020-2-30,1d\n")
    bars = load_by_heading(spark, str(downloads), f"{tmp_path}/out")
    assert_rows(
        bars.select("symbol", "bar_date", "close_price", "adj_close", "volume"),
        [
            ("A", date(2020, 1, 2), 10.0, 9.5, None),
            ("A", date(2020, 1, 3), 11.0, None, None),
            ("B", *[None] * 4),
        ],
    )
    table = extract_file_table(spark.read.parquet(f"{tmp_path}/out/rows"), "A.csv")
    expected_types = {
        "Adj_Close": "double",
        "a.b:c": "string",
        "Close": "int",
        "Date": "timestamp_ntz",
        "Split": "int",
    }
    assert table.dtypes == list(expected_types.items())
    assert_rows(
        table,
        [
            (9.5, "x", 10, datetime(2020, 1, 2), None),
            (None, "y", 11, datetime(2020, 1, 3), 2),
        ],
    )
