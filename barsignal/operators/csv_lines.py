"""Validate the lines of downloaded CSV files and parse them into typed columns.

Input DataFrames have one row per line, with its ``line_text``. Spark's CSV reader isn't used because
the rows it drops as malformed depend on which columns a query reads, and it accepts values such as
``1.5d`` or a date with trailing text. Here a line's classification depends only on its text.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from barsignal.functions.sql import with_columns, literal, project, quoted, aggregate_by
from barsignal.functions.text import DECIMAL


class CsvColumn(NamedTuple):
    """A CSV column definition: source header, target column name and data type (date, double or bigint)."""

    heading: str
    name: str
    type: str


#: The schema of a downloaded CSV file of daily bars.
BAR_CSV = (
    CsvColumn("Date", "bar_date", "date"),
    CsvColumn("Open", "open_price", "double"),
    CsvColumn("High", "high_price", "double"),
    CsvColumn("Low", "low_price", "double"),
    CsvColumn("Close", "close_price", "double"),
    CsvColumn("Adj_Close", "adj_close", "double"),
    CsvColumn("Volume", "volume", "bigint"),
)

#: The possible values of a line's ``kind``.
LINE_KINDS = ("good", "blank", "header", "malformed")

#: Aggregate expression that infers a column's type from the values in the ``cell_type`` column.
COLUMN_TYPE_EXPR = """CASE
    WHEN every(cell_type = 'int') THEN 'int'
    WHEN every(cell_type IN ('int', 'bigint')) THEN 'bigint'
    WHEN every(cell_type IN ('int', 'bigint', 'double')) THEN 'double'
    WHEN every(cell_type = 'timestamp') THEN 'timestamp'
    ELSE 'string'
END"""

# Regex for the accepted format of each type. Dates are yyyy-M-d.
_TYPE_PATTERNS = {
    "date": "(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}",
    "double": f"(?:{DECIMAL}|NaN)",
    "bigint": "[+-]?+[0-9]++",
}
_WHITE_SPACE = " \t\n\x0b\f\r"


def classify_lines(
    lines: DataFrame, schema: Sequence[CsvColumn] = BAR_CSV
) -> DataFrame:
    """Add each line's ``kind`` and the typed ``schema`` columns, which are null unless ``kind`` is 'good'.

    A line is 'good' if it has one cell per column and each is empty or a valid value of the column's
    type. Surrounding whitespace, and then enclosing double quotes, are ignored.
    """
    cell_patterns = [
        rf'\s*+(?:"(?:{_TYPE_PATTERNS[c.type]})?+"|{_TYPE_PATTERNS[c.type]})?+\s*+'
        for c in schema
    ]
    is_well_formed = _matches("line_text", ",".join(cell_patterns))
    rows = with_columns(
        lines,
        {
            "_cells": f"if({is_well_formed}, split(replace(line_text, '\"', ''), ','), NULL)"
        },
    )
    rows = with_columns(
        rows,
        {c.name: f"try_cast(_cells[{i}] AS {c.type})" for i, c in enumerate(schema)},
    )

    # A well-formed cell can still be out of range, such as 30 February or a volume that overflows 64 bits.
    range_checks = [
        f"({quoted(c.name)} IS NOT NULL OR {_trim(f'_cells[{i}]')} = '')"
        for i, c in enumerate(schema)
        if c.type != "double"
    ]
    header_pattern = (
        r"\x{FEFF}?\s*+" + re.escape(",".join(c.heading for c in schema)) + r"\s*+"
    )
    kind_expr = f"""CASE
        WHEN {" AND ".join(["_cells IS NOT NULL", *range_checks])} THEN 'good'
        WHEN {is_blank("line_text")} THEN 'blank'
        WHEN {_matches("line_text", header_pattern)} THEN 'header'
        ELSE 'malformed'
    END"""
    rows = with_columns(rows, {"kind": kind_expr}, drop=["_cells"])
    return with_columns(
        rows, {c.name: f"if(kind = 'good', {quoted(c.name)}, NULL)" for c in schema}
    )


def build_reject_report(classified: DataFrame, weight: str = "1") -> DataFrame:
    """Report line counts by kind and the first malformed line number per file. Each row counts as ``weight`` lines."""
    counts = {
        f"n_{kind}": f"sum(if(kind = '{kind}', {weight}, 0))" for kind in LINE_KINDS
    }
    first_bad = "min(line_no) FILTER (WHERE kind = 'malformed')"
    return aggregate_by(
        classified,
        ["file_name"],
        {"n_lines": f"sum({weight})", **counts, "first_bad_line": first_bad},
    )


def ingest_report(classified: DataFrame) -> DataFrame:
    """Report ingested and dropped line counts, the date range and the maximum volume per symbol."""
    aggs = {
        "n_bars": "count_if(kind = 'good')",
        "n_dropped": "count_if(kind <> 'good')",
        "first_date": "min(bar_date)",
        "last_date": "max(bar_date)",
        "max_volume": "max(volume)",
    }
    return aggregate_by(classified, ["symbol"], aggs)


def infer_types(lines: DataFrame, n_columns: int = len(BAR_CSV)) -> DataFrame:
    """Infer the narrowest type that fits every non-empty cell after the header, per file and column.

    The types, from narrowest to widest, are int, bigint, double, timestamp and string. Lines that
    don't have exactly ``n_columns`` cells are skipped.
    """
    split_lines = project(
        lines.where("line_no > 1"), "file_name", cells="split(line_text, ',')"
    )
    cells = split_lines.selectExpr(
        "file_name",
        f"posexplode(if(size(cells) = {n_columns}, cells, NULL)) AS (place, cell)",
    )
    cells = with_columns(cells, {"column_no": "place + 1", "cell": _trim("cell")})
    cells = with_columns(cells, {"cell": _unquote("cell")})
    return aggregate_by(
        with_columns(cells, {"cell_type": infer_cell_type("cell")}),
        ["file_name", "column_no"],
        {
            "inferred_type": COLUMN_TYPE_EXPR,
            "n_values": "count(cell_type)",
            "n_empty": "count_if(cell_type IS NULL)",
        },
    )


def split_cells(line: str) -> str:
    """Return SQL that splits a line into an array of cells, trimming and then unquoting each one."""
    return f"transform(transform(split({line}, ','), raw -> {_trim('raw')}), cell -> {_unquote('cell')})"


def infer_cell_type(cell: str) -> str:
    """Return SQL for the narrowest type that fits a cell (see ``infer_types``), or null if the cell is empty."""
    return f"""CASE
        WHEN {cell} = '' THEN NULL
        WHEN {_matches(cell, _TYPE_PATTERNS["bigint"])} THEN CASE
            WHEN try_cast({cell} AS bigint) BETWEEN {-(2**31)} AND {2**31 - 1} THEN 'int'
            WHEN try_cast({cell} AS bigint) IS NOT NULL THEN 'bigint'
            ELSE 'double'
        END
        WHEN {_matches(cell, _TYPE_PATTERNS["double"])} THEN 'double'
        WHEN {cast_cell(cell, "date")} IS NOT NULL THEN 'timestamp'
        ELSE 'string'
    END"""


def cast_cell(cell: str, data_type: str) -> str:
    """Return SQL that casts a cell to date, double or bigint. Invalid values become null."""
    return f"if({_matches(cell, _TYPE_PATTERNS[data_type])}, try_cast({cell} AS {data_type}), NULL)"


def is_blank(line: str) -> str:
    """Return a SQL predicate that is true for empty or whitespace-only lines."""
    return f"({_trim(line)} = '')"


def _unquote(cell: str) -> str:
    return f"if({cell} LIKE '\"%\"', substring({cell}, 2, length({cell}) - 2), {cell})"


def _matches(text: str, pattern: str) -> str:
    anchored_pattern = literal(rf"\A(?:{pattern})\z")
    return f"({text} RLIKE {anchored_pattern})"


def _trim(text: str) -> str:
    return f"btrim({text}, {literal(_WHITE_SPACE)})"
