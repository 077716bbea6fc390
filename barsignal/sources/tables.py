"""Schemas and readers for the Parquet tables stored at ``<data_dir>/<name>.parquet``."""

import re

from pyspark.sql import DataFrame, SparkSession

_BAR_FIELDS = (
    "symbol string, bar_time timestamp_ntz, open_price double, high_price double, low_price double, "
    "close_price double, adj_close double, volume bigint, received_at timestamp_ntz"
)

#: In every table, a higher ID means a newer row, and rows with the same ID are duplicates.
SCHEMAS = {
    "price_bars": f"bar_id bigint, {_BAR_FIELDS}",
    "bar_updates": f"update_id bigint, {_BAR_FIELDS}",
    "bar_csv_lines": "line_id bigint, file_name string, symbol string, line_no int, line_text string",
    "labeled_examples": (
        "example_id bigint, symbol string, bar_time timestamp_ntz, buy_label int, features array<double>"
    ),
    "issued_signals": (
        "signal_id bigint, model_name string, symbol string, bar_time timestamp_ntz, "
        "probability double, prediction int, issued_at timestamp_ntz"
    ),
    "training_logs": "run_id bigint, file_name string, saved_at timestamp_ntz, log_text string",
    "saved_models": "model_id bigint, model_name string, weights array<double>, bias double, threshold double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table defined in ``SCHEMAS`` from a single Parquet file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table that is expensive to parse, repartitioning it if needed to use all cores."""
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() > parallelism
        else df.repartition(parallelism, df.columns[0])
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream that processes each file once."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source accepts a folder or a glob, but not a plain path to a single file.
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(data_dir))
    return reader.parquet(f"{escaped_dir}/{{{name}.parquet}}")
