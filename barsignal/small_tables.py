"""Helpers for small DataFrames built from driver-side values, such as a fitted model or its training history."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so reading it does not start a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as tuples that round-trip losslessly through ``create_small_df``."""
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def double_columns_ddl(*names: str) -> str:
    """Return DDL declaring the given columns as double."""
    return ", ".join(f"{name} double" for name in names)


def bigint_columns_ddl(*names: str) -> str:
    """Return DDL declaring the given columns as bigint."""
    return ", ".join(f"{name} bigint" for name in names)
