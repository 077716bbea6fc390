"""Skew-aware joins against lookup tables with one row per join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignal.folders import materialize
from barsignal.functions.sql import project
from barsignal.operators.hot_keys import HOT_KEY_ROWS, find_hot_keys

#: Maximum row count for broadcasting a lookup table.
MAX_BROADCAST_ROWS = 200_000

#: Maximum size in bytes for broadcasting a lookup table whose rows may be wide.
MAX_BROADCAST_BYTES = 32 << 20


class Lookup:
    """A lookup table with one row per key, materialised once and then joined to large inputs.

    A table with at most ``MAX_BROADCAST_ROWS`` rows is broadcast, which avoids shuffling the large side.
    For a larger table, only rows matching the input's hot keys are broadcast; the rest use a shuffle join.
    For wide rows, pass a SQL expression for the row size as ``row_bytes`` to also enforce ``MAX_BROADCAST_BYTES``.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], row_bytes: str | None = None
    ):
        self.keys = list(keys)
        within_byte_limit = (
            not row_bytes
            or (table.selectExpr(f"sum({row_bytes})").first()[0] or 0)
            <= MAX_BROADCAST_BYTES
        )
        head = (
            table.limit(MAX_BROADCAST_ROWS + 1).toArrow() if within_byte_limit else None
        )
        self._is_small = within_byte_limit and head.num_rows <= MAX_BROADCAST_ROWS
        if self._is_small:
            self.table = table.sparkSession.createDataFrame(head, table.schema)
        else:
            self.table = materialize(table, "lookup")

    def attach(self, rows: DataFrame) -> DataFrame:
        """Inner join the rows to the lookup table, adding its non-key columns."""
        return self._join(rows, "inner")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows with no matching key in the lookup table (anti join)."""
        return project(self._join(rows, "anti"), *rows.columns)

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        if self._is_small:
            return rows.join(F.broadcast(self.table), self.keys, how)
        return skew_join(rows, self.table, self.keys, how)


def skew_join(
    rows: DataFrame, lookup_df: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a lookup table of any size with one row per key. Both are read twice if there are hot keys.

    Rows with a hot key avoid the shuffle: only the few matching lookup rows are broadcast.
    """
    hot_keys = find_hot_keys(rows, keys, HOT_KEY_ROWS)
    if not hot_keys:
        return rows.join(lookup_df, keys, how)
    hot_joined_df = hot_keys.only(rows).join(
        F.broadcast(hot_keys.only(lookup_df)), keys, how
    )
    return hot_keys.without(rows).join(lookup_df, keys, how).unionByName(hot_joined_df)
