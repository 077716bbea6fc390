"""Ingest CSV downloads into a bars table and quarantine malformed lines."""

from pyspark.sql import DataFrame, SparkSession

from barsignal.folders import scratch_scope, write_and_reload
from barsignal.functions.sql import with_columns, project, aggregate_by
from barsignal.operators.bars import BAR_VALUES
from barsignal.operators.csv_headings import (
    parse_rows_with_headers,
    select_by_header,
    with_column_types,
)
from barsignal.operators.csv_lines import classify_lines, build_reject_report
from barsignal.sources.text_files import DEFAULT_SYMBOL_PATTERN, read_csv_lines


def prepare_lines_for_storage(lines_df: DataFrame) -> DataFrame:
    """Classify lines by ``kind``, keeping typed values for valid lines and raw text for the rest."""
    return with_columns(
        classify_lines(lines_df), {"line_text": "if(kind = 'good', NULL, line_text)"}
    )


@scratch_scope()
def load_csv_folder(
    spark: SparkSession,
    csv_folder: str,
    out: str,
    symbol_pattern: str = DEFAULT_SYMBOL_PATTERN,
) -> DataFrame:
    """Parse a CSV directory in one pass and return the stored bars with their source file and line number.

    Writes bars to ``out/kind=good`` and quarantines malformed lines in ``out/kind=malformed`` with their file
    name, line number and raw text. Headers and blank lines go to separate partitions.
    """
    stored_df = write_and_reload(
        prepare_lines_for_storage(read_csv_lines(spark, csv_folder, symbol_pattern)),
        out,
        partition_by=["kind"],
    )
    return project(
        stored_df.where("kind = 'good'"),
        "file_name",
        "line_no",
        "symbol",
        "bar_date",
        *BAR_VALUES,
    )


@scratch_scope()
def load_by_heading(
    spark: SparkSession,
    csv_folder: str,
    out: str,
    symbol_pattern: str = DEFAULT_SYMBOL_PATTERN,
) -> DataFrame:
    """Load CSV files by header name, allowing any column order or count, and return the stored bars.

    ``out/bars`` contains each loaded line's bar columns and its file's inferred ``column_types``. ``out/rows`` keeps
    all fields, so ``csv_headings.extract_file_table`` can reconstruct any file with its own headers and types.
    """
    parsed_df = write_and_reload(
        parse_rows_with_headers(read_csv_lines(spark, csv_folder, symbol_pattern)),
        f"{out}/rows",
    )
    return write_and_reload(
        select_by_header(with_column_types(parsed_df)).drop("headings", "cells"),
        f"{out}/bars",
    )


def to_price_bars(csv_bars: DataFrame) -> DataFrame:
    """Convert CSV bars to the price history schema, with timestamps at midnight.

    When downloads overlap, ``bar_id`` orders the versions of a bar by file name and then line number.
    The one that sorts last is the latest.
    """
    bar_time_expr = "CAST(bar_date AS timestamp_ntz)"
    return project(
        csv_bars,
        "symbol",
        *BAR_VALUES,
        bar_time=bar_time_expr,
        bar_id="struct(file_name, line_no)",
    )


def validate_lines(lines_df: DataFrame, out: str) -> DataFrame:
    """Validate lines without loading them and return the report from ``build_reject_report``.

    Quarantines to ``out/kind=malformed`` with file name, line number and raw text. Valid lines are only counted.
    """
    classified_df = with_columns(
        prepare_lines_for_storage(lines_df),
        {"line_no": "if(kind = 'good', NULL, line_no)"},
    )
    counts_df = aggregate_by(
        classified_df,
        ["file_name", "line_no", "line_text", "kind"],
        {"n_lines": "count(*)"},
    )
    return build_reject_report(
        write_and_reload(counts_df, out, partition_by=["kind"]), weight="n_lines"
    )
