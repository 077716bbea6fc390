"""Queries that validate, load and maintain price bars."""

from pyspark.sql import DataFrame, SparkSession

from barsignal.folders import new_temp_path, write_and_reload
from barsignal.jobs.downloads import validate_lines
from barsignal.jobs.history import PriceHistory
from barsignal.operators import bars
from barsignal.operators.csv_lines import infer_types
from barsignal.sources.tables import read_table, read_text_table


def ordered_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 earliest raw rows, breaking ties deterministically."""
    raw_df = read_table(spark, data_dir, "price_bars").drop("received_at")
    return bars.preview(raw_df, ["bar_time", "symbol", "bar_id"], rows=20)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that have no missing values."""
    return bars.drop_incomplete(read_table(spark, data_dir, "price_bars"))


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, superseded, incomplete, implausible and late-arriving rows per symbol."""
    return bars.build_quality_report(read_table(spark, data_dir, "price_bars"))


def daily_bars_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to one bar per symbol and day, then write and return the table."""
    return write_and_reload(
        bars.resample_daily(read_table(spark, data_dir, "price_bars")),
        new_temp_path(spark, "daily-bars"),
    )


def bars_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the updates into the price history and return every bar with its change type."""
    history = PriceHistory(spark, new_temp_path(spark, "price-history"))
    history.load(read_table(spark, data_dir, "price_bars"))
    history.merge(1, read_table(spark, data_dir, "bar_updates"))
    return history.bars.read().drop("update_id")


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, blank, header and malformed lines per CSV file, and quarantine the malformed lines."""
    return validate_lines(
        read_text_table(spark, data_dir, "bar_csv_lines"),
        new_temp_path(spark, "csv-check"),
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column types, showing where invalid values make numeric columns fall back to string."""
    return infer_types(read_text_table(spark, data_dir, "bar_csv_lines"))
