"""Aggregate by high-cardinality keys while keeping task size bounded as the table grows."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from barsignal.functions.sql import column_list, columns, with_columns, aggregate_by
from barsignal.operators.hot_keys import HOT_KEY_ROWS, find_hot_keys

#: Target number of rows per aggregation task. In the worst case, a task holds one group per row.
ROWS_PER_TASK = 500_000

#: The columns to group by, and the aggregates to compute for each group.
type Level = tuple[Sequence[str], Mapping[str, str]]

_KEY_HASH = "_key_hash"


def roll_up(df: DataFrame, levels: Sequence[Level]) -> DataFrame:
    """Apply ``aggregate_by`` for each level in turn. A level's keys must be a subset of the previous level's.

    By default, Spark uses at most the session's shuffle partition count, so each task holds more groups
    as the table grows. Here the rows are counted and repartitioned once by the last level's keys, with
    the partition count based on the row count. Hot keys are pre-aggregated by the earlier levels in the
    same way, so no single task receives all of a hot key's rows. The input is read several times.
    """
    return _roll_up(df, levels, df.count())


def _roll_up(df: DataFrame, levels: Sequence[Level], n_rows: int) -> DataFrame:
    if not levels:
        return df
    *finer_levels, (keys, aggregations) = levels
    # Null keys never match in a join, so join on a hash of the key. The hash only selects the execution path.
    hashed_df = with_columns(df, {_KEY_HASH: f"xxhash64({column_list(keys)})"})
    hot_keys = find_hot_keys(hashed_df, [_KEY_HASH], HOT_KEY_ROWS)
    if not hot_keys:
        return _roll_up_single_shuffle(df, levels, n_rows)
    non_hot_df = _roll_up_single_shuffle(
        hot_keys.without(hashed_df).drop(_KEY_HASH), levels, n_rows
    )
    preaggregated_df = _roll_up(
        hot_keys.only(hashed_df).drop(_KEY_HASH), finer_levels, hot_keys.n_rows
    )
    return non_hot_df.unionByName(aggregate_by(preaggregated_df, keys, aggregations))


def _roll_up_single_shuffle(
    df: DataFrame, levels: Sequence[Level], n_rows: int
) -> DataFrame:
    n_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_rows / ROWS_PER_TASK),
    )
    partition_keys, _ = levels[-1]
    result_df = df.repartition(n_partitions, *columns(partition_keys))
    for keys, aggregations in levels:
        result_df = aggregate_by(result_df, keys, aggregations)
    return result_df
