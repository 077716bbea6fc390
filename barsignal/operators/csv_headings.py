"""Read CSV lines by the headings in each file's first line, whatever the order and number of columns.

The functions take lines with a ``file_name``, a ``line_no`` from 1 and a ``line_text``. Cells are split at
every comma, and lose the white space and then the double quotes around them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barsignal.folders import materialize
from barsignal.functions.sql import with_columns, literal, project, quoted, aggregate_by
from barsignal.operators.csv_lines import (
    BAR_CSV,
    COLUMN_TYPE_EXPR,
    CsvColumn,
    infer_cell_type,
    split_cells,
    is_blank,
    cast_cell,
)
from barsignal.operators.lookups import Lookup

#: The bar columns to look for. Without a declared layout, a volume may turn out to be fractional.
BAR_HEADER_COLUMNS = tuple(
    column._replace(type="double") if column.type == "bigint" else column
    for column in BAR_CSV
)

_LEADING_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def parse_rows_with_headers(lines: DataFrame) -> DataFrame:
    """The lines below the first, with their file's ``headings`` and their own ``cells`` in place of the text.

    Lines that are blank, have another number of cells or repeat the headings are left out.
    """
    unmarked = f"regexp_replace(line_text, {literal(_LEADING_BYTE_ORDER_MARK)}, '')"
    headings = project(
        lines.where("line_no = 1"), "file_name", headings=split_cells(unmarked)
    )
    rows = _build_file_lookup(headings, "headings").attach(
        lines.where(f"line_no > 1 AND NOT {is_blank('line_text')}")
    )
    # As a generator, the splitting isn't repeated for each condition of the filter.
    rows = with_columns(
        rows,
        {"cells": f"explode(array({split_cells('line_text')}))"},
        drop=["line_text"],
    )
    return rows.where("size(cells) = size(headings) AND cells <> headings")


def infer_file_schemas(rows: DataFrame) -> DataFrame:
    """Per file of ``headed_rows``, its ``column_types``: 'heading:type' for each column, from all its cells."""
    cells = rows.selectExpr(
        "file_name", "headings", "posexplode(cells) AS (place, cell)"
    )
    cells = project(
        cells,
        "file_name",
        "place",
        heading="headings[place]",
        cell_type=infer_cell_type("cell"),
    )
    columns = aggregate_by(
        cells, ["file_name", "place", "heading"], {"type": COLUMN_TYPE_EXPR}
    )
    in_order = "sort_array(collect_list(struct(place, concat(heading, ':', type) AS described))).described"
    return aggregate_by(columns, ["file_name"], {"column_types": in_order})


def with_column_types(rows: DataFrame) -> DataFrame:
    """Add to stored ``headed_rows`` their file's ``column_types``."""
    return _build_file_lookup(infer_file_schemas(rows), "column_types").attach(rows)


def select_by_header(
    rows: DataFrame, wanted: Sequence[CsvColumn] = BAR_HEADER_COLUMNS
) -> DataFrame:
    """Add each wanted column from the first cell under its heading; null if there is none or it is invalid."""
    cells = {
        c.name: f"get(cells, int(array_position(headings, {literal(c.heading)})) - 1)"
        for c in wanted
    }
    return with_columns(
        with_columns(rows, cells),
        {c.name: cast_cell(quoted(c.name), c.type) for c in wanted},
    )


def extract_file_table(rows: DataFrame, file_name: str) -> DataFrame:
    """One file of ``headed_rows`` under its own headings, extra ones included, with the inferred types."""
    own = rows.where(f"file_name = {literal(file_name)}")
    layout = infer_file_schemas(own).first()
    if layout is None:
        raise LookupError(f"no line of {file_name} was loaded")
    columns = []
    for place, described in enumerate(layout.column_types):
        heading, _, inferred = described.rpartition(":")
        data_type = "timestamp_ntz" if inferred == "timestamp" else inferred
        columns.append(
            f"CAST(nullif(cells[{place}], '') AS {data_type}) AS {quoted(heading)}"
        )
    return own.selectExpr(*columns)


def _build_file_lookup(table: DataFrame, texts: str) -> Lookup:
    return Lookup(
        materialize(table, texts),
        ["file_name"],
        f"octet_length(concat_ws(',', file_name, {texts}))",
    )
