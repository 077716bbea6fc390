"""Batch and streaming readers for folders of text files: CSV downloads and training logs."""

from pyspark.sql import DataFrame, SparkSession

from barsignal.functions.sql import with_columns, literal, project
from barsignal.functions.text import all_matches, first_match
from barsignal.operators.blocks import SeriesSpec
from barsignal.operators.series import add_row_numbers
from barsignal.small_tables import create_small_df

#: Extracts the symbol from a download's file name: ``ABC.csv``, or ``ABC_2024-01-31.csv`` if there are several.
DEFAULT_SYMBOL_PATTERN = r"^(.*?)(?:_[0-9-]+)?\.csv"

#: Extracts the run ID from a log path: ``run_17.txt``, or ``run_17/part-...`` when written by Spark.
DEFAULT_RUN_ID_PATTERN = r"/run_(-?[0-9]+)(?:\.|/part-)[^/]*$"

#: Uncompressed CSV files up to this size are read with ``wholetext``; all others are read line by line.
WHOLE_FILE_BYTES = 16 << 20

_CSV_GLOB = "*.{csv,csv.gz,csv.bz2}"


def read_csv_lines(
    spark: SparkSession, folder: str, symbol_pattern: str = DEFAULT_SYMBOL_PATTERN
) -> DataFrame:
    """Read a folder's CSV files as one row per line: ``file_name``, ``symbol``, ``line_no`` and ``line_text``.

    The symbol is the first capture group of ``symbol_pattern`` in the file name. Characters that are
    invalid in file names may be percent-encoded. Line feed is the only line separator.
    """
    whole_files = spark.read.text(
        folder, wholetext=True, pathGlobFilter=_CSV_GLOB
    ).where(_is_small())
    lines = spark.read.text(folder, lineSep="\n", pathGlobFilter=_CSV_GLOB).where(
        f"NOT {_is_small()}"
    )
    return _explode_file_lines(whole_files, symbol_pattern).unionByName(
        _number_split_file_lines(lines, symbol_pattern)
    )


def stream_csv_lines(
    spark: SparkSession, folder: str, symbol_pattern: str = DEFAULT_SYMBOL_PATTERN
) -> DataFrame:
    """Stream CSV files as they are moved into the folder, with the same schema as ``read_csv_lines``.

    A stream cannot number lines across file splits, so ``line_no`` is null for large or compressed files.
    """
    whole_files = spark.readStream.text(
        folder, wholetext=True, pathGlobFilter=_CSV_GLOB
    ).where(_is_small())
    lines = spark.readStream.text(folder, lineSep="\n", pathGlobFilter=_CSV_GLOB).where(
        f"NOT {_is_small()}"
    )
    lines = _with_symbol(
        project(lines, file_name="_metadata.file_name", line_text="value"),
        symbol_pattern,
    )
    return _explode_file_lines(whole_files, symbol_pattern).unionByName(
        lines, allowMissingColumns=True
    )


def read_logs(
    spark: SparkSession, folder: str, run_id_pattern: str = DEFAULT_RUN_ID_PATTERN
) -> DataFrame:
    """Recursively read logs as one row per file: ``run_id``, ``file_name``, ``saved_at`` and ``log_text``.

    The run ID is the first capture group of ``run_id_pattern`` in the file path, falling back to a hash of the path.
    """
    return _to_log_rows(
        spark.read.text(folder, wholetext=True, recursiveFileLookup=True),
        run_id_pattern,
    )


def stream_logs(
    spark: SparkSession, folder: str, run_id_pattern: str = DEFAULT_RUN_ID_PATTERN
) -> DataFrame:
    """Stream log files as they are moved into the folder, with the same schema as ``read_logs``."""
    return _to_log_rows(
        spark.readStream.text(folder, wholetext=True, recursiveFileLookup=True),
        run_id_pattern,
    )


def write_log(spark: SparkSession, folder: str, run_id: int, text: str) -> None:
    """Write a run's log to a folder so that ``read_logs`` returns it with the given ``run_id``."""
    create_small_df(spark, [(text,)], "value string").write.text(
        f"{folder}/run_{run_id}"
    )


def _is_small() -> str:
    return f"(_metadata.file_size <= {WHOLE_FILE_BYTES} AND endswith(_metadata.file_name, '.csv'))"


def _explode_file_lines(files: DataFrame, symbol_pattern: str) -> DataFrame:
    files_with_symbol = _with_symbol(
        project(files, "value", file_name="_metadata.file_name"), symbol_pattern
    )
    # Strip a leading byte-order mark to match Spark's line reader.
    lines_expr = all_matches("value", r"(?!\z)(?:\A\x{FEFF})?+([^\n]*+)\n?")
    lines = files_with_symbol.selectExpr(
        "file_name", "symbol", f"posexplode({lines_expr}) AS (place, value)"
    )
    return project(lines, "file_name", "symbol", line_no="place + 1", line_text="value")


def _number_split_file_lines(lines: DataFrame, symbol_pattern: str) -> DataFrame:
    lines_with_position = project(
        lines,
        "value",
        file_name="_metadata.file_name",
        split_start="_metadata.file_block_start",
        place="monotonically_increasing_id()",
    )
    numbered_lines = add_row_numbers(
        lines_with_position,
        SeriesSpec(keys=("file_name",), order=("split_start", "place")),
    )
    lines_with_symbol = _with_symbol(numbered_lines, symbol_pattern)
    return project(
        lines_with_symbol,
        "file_name",
        "symbol",
        line_no="int(row_no)",
        line_text="value",
    )


def _with_symbol(rows: DataFrame, symbol_pattern: str) -> DataFrame:
    # Spark reports file names in URL-encoded form.
    rows = with_columns(rows, {"file_name": _percent_decode_expr("file_name")})
    return with_columns(
        rows,
        {
            "symbol": _percent_decode_expr(
                f"regexp_extract(file_name, {literal(symbol_pattern)}, 1)"
            )
        },
    )


def _to_log_rows(files: DataFrame, run_id_pattern: str) -> DataFrame:
    run_id_expr = (
        f"try_cast({first_match('_metadata.file_path', run_id_pattern)} AS bigint)"
    )
    return project(
        files,
        run_id=f"coalesce({run_id_expr}, xxhash64(_metadata.file_path))",
        file_name=_percent_decode_expr("_metadata.file_name"),
        saved_at="CAST(_metadata.file_modification_time AS timestamp_ntz)",
        log_text="value",
    )


def _percent_decode_expr(text: str) -> str:
    return f"coalesce(try_url_decode(replace({text}, '+', '%2B')), {text})"
