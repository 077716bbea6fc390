"""Temporary Spark configuration overrides scoped to a single job step."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@contextmanager
def overriding(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Override a Spark setting for queries executed in this context, and restore it on exit."""
    previous_value = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, previous_value)


def increased_shuffle_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily start shuffles with at least twice the session's partitions. AQE coalesces the small ones."""
    doubled_partitions = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    initial_partitions = int(spark.conf.get(_INITIAL_PARTITIONS) or 0)
    return overriding(
        spark, _INITIAL_PARTITIONS, str(max(doubled_partitions, initial_partitions))
    )
