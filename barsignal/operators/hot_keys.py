"""Detect hot (skewed) keys, which have too many rows for one task, so they can be processed separately."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignal.functions.sql import project, quoted, aggregate_by
from barsignal.small_tables import create_small_df, collect_rows

#: Row count above which a key is considered hot.
HOT_KEY_ROWS = 50_000

#: Maximum number of hot keys to collect and broadcast. If exceeded, the row count threshold is raised.
MAX_HOT_KEYS = 1 << 17

_SAMPLED_ROWS_PER_HOT_KEY = 256


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a table and their estimated total row count."""

    values: DataFrame
    n_rows: int

    def only(self, df: DataFrame) -> DataFrame:
        """Return the rows with a hot key."""
        return self._filter(df, "semi")

    def without(self, df: DataFrame) -> DataFrame:
        """Return the rows without a hot key."""
        return self._filter(df, "anti")

    def _filter(self, df: DataFrame, how: str) -> DataFrame:
        return project(
            df.join(F.broadcast(self.values), self.values.columns, how), *df.columns
        )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], min_rows: int, count: str | None = None
) -> HotKeys | None:
    """Return the keys whose estimated row count exceeds ``min_rows``, or ``None`` if there are none.

    Counts are estimated from a small sample, so this costs one scan of the key columns and almost no
    shuffle. The estimate only selects each key's execution path; both paths must give exact results.
    For pre-aggregated input, ``count`` names a column of row counts, which is summed instead of sampling.
    """
    keys_df = project(df, *keys)
    if count:
        counts_df = aggregate_by(df, keys, {"_rows": f"sum({quoted(count)})"})
    else:
        sample_weight = max(1, min_rows // _SAMPLED_ROWS_PER_HOT_KEY)
        counts_df = aggregate_by(
            keys_df.sample(1 / sample_weight, seed=0),
            keys,
            {"_rows": f"count(*) * {sample_weight}"},
        )
    while (
        len(
            hot_key_counts := collect_rows(
                counts_df.where(f"_rows > {min_rows}").limit(MAX_HOT_KEYS + 1)
            )
        )
        > MAX_HOT_KEYS
    ):
        min_rows *= 8
    if not hot_key_counts:
        return None
    hot_keys_df = create_small_df(
        df.sparkSession, [row[:-1] for row in hot_key_counts], keys_df.schema
    )
    return HotKeys(hot_keys_df, sum(row[-1] for row in hot_key_counts))
