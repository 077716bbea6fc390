"""Deduplicate repeated and corrected rows, keeping the latest version of each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barsignal.functions.sql import (
    column_list,
    columns,
    with_columns,
    project,
    quoted,
    aggregate_by,
)
from barsignal.operators.hot_keys import HOT_KEY_ROWS, find_hot_keys


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], version: str, join_on: Sequence[str] = ()
) -> DataFrame:
    """Return the full row with the highest ``version`` for each key.

    Rows with the same key and version must be exact duplicates. Keys with many versions or duplicates
    are reduced map-side before the shuffle.

    Uses an aggregation by default. If the result will be joined on some of the keys, pass them as ``join_on``
    to rank the rows instead, reusing the shuffle and sort that the join needs anyway. If ``join_on`` doesn't
    cover all the keys, its columns are first scanned for hot keys.
    """
    if join_on:
        return _deduplicate_for_join(df, keys, version, join_on)
    latest_exprs = {
        name: f"max_by({quoted(name)}, {quoted(version)})"
        for name in df.columns
        if name not in keys
    }
    if not latest_exprs:
        return df.distinct()
    return project(aggregate_by(df, keys, latest_exprs), *df.columns)


def _deduplicate_for_join(
    df: DataFrame, keys: Sequence[str], version: str, join_on: Sequence[str]
) -> DataFrame:
    non_join_keys = [name for name in keys if name not in join_on]
    if non_join_keys:
        # Spark filters by rank map-side only when shuffling by all the keys, so deduplicate hot keys first.
        if hot_keys := find_hot_keys(df, join_on, HOT_KEY_ROWS):
            df = hot_keys.without(df).unionByName(
                get_latest_versions(hot_keys.only(df), keys, version)
            )
        df = df.repartition(*columns(join_on))
    version_rank = f"row_number() OVER (PARTITION BY {column_list([*join_on, *non_join_keys])} ORDER BY {quoted(version)} DESC)"
    latest_df = with_columns(df, {"_version_no": version_rank}).where("_version_no = 1")
    # Match the max_by aggregation: a null version yields nulls in all non-key columns.
    value_exprs = {
        name: f"if({quoted(version)} IS NULL, NULL, {quoted(name)})"
        for name in df.columns
        if name not in keys
    }
    return with_columns(latest_df, value_exprs, drop=["_version_no"])
