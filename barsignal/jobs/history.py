"""Incrementally update the stored price history and its feature table.

Each update batch has a strictly increasing ID, ``delivery``. Both merges are keyed by this ID, so they are
idempotent when retried after a failure or rerun by mistake. Both tables are partitioned by month, and
a batch reads and writes only the partitions it can affect.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from barsignal.folders import scratch_scope
from barsignal.functions.sql import with_columns, project
from barsignal.operators.bars import BAR_KEY, PRICES, deduplicate_bars
from barsignal.operators.blocks import SeriesSpec
from barsignal.operators.features import (
    DEFAULT_FEATURE_CONFIG,
    FeatureRecipe,
    prepare_feature_inputs,
    feature_table,
)
from barsignal.operators.series import recompute_affected_rows, required_context_rows
from barsignal.small_tables import double_columns_ddl
from barsignal.sources.bar_counts import BarCounts
from barsignal.sources.keyed_table import BY_MONTH, DELETED, KeyedTable
from barsignal.sources.tables import SCHEMAS

#: The stored history is already deduplicated to one row per bar.
STORED_SERIES = SeriesSpec(keys=("symbol",), order=("bar_time",))

_KEY_FIELDS = "symbol string, bar_time timestamp_ntz"


class PriceHistory:
    """Directory-backed store for the latest version of each bar.

    Attributes:
        bars: One row per bar. ``change_kind`` is 'kept' for rows unchanged since the initial load. Otherwise it
            records whether the latest update, ``update_id``, 'inserted' the row or 'replaced' an existing one.
        set_aside: Updates quarantined because their ``bar_time`` is null.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        schema = f"{_KEY_FIELDS}, {double_columns_ddl(*PRICES)}, volume bigint, change_kind string, update_id bigint"
        self.bars = KeyedTable(
            spark, f"{base_path}/bars", schema, BAR_KEY, partitioning=BY_MONTH
        )
        self.set_aside = KeyedTable(
            spark, f"{base_path}/set_aside", SCHEMAS["bar_updates"], ["update_id"]
        )

    def load(self, bars: DataFrame) -> None:
        """Deduplicate the bars and write them as the initial snapshot (batch 0)."""
        self.bars.write_snapshot(
            0,
            with_columns(
                deduplicate_bars(bars),
                {"change_kind": "'kept'", "update_id": "bigint(NULL)"},
            ),
        )

    @scratch_scope()
    def merge(self, delivery: int, updates: DataFrame) -> None:
        """Upsert the latest update for each bar, replacing the entire stored row unless that row is newer."""
        self.set_aside.write_changes(
            delivery, updates.where("bar_time IS NULL").distinct()
        )
        stored_df = self.bars.read(within=project(updates, *BAR_KEY))
        existing_keys_df = project(
            stored_df, *BAR_KEY, is_known="true", stored_id="update_id"
        )
        changes_df = deduplicate_bars(updates, "update_id").join(
            existing_keys_df, list(BAR_KEY), "left"
        )
        changes_df = changes_df.where("stored_id IS NULL OR stored_id < update_id")
        self.bars.write_changes(
            delivery,
            with_columns(
                changes_df, {"change_kind": "if(is_known, 'replaced', 'inserted')"}
            ),
        )


class FeatureStore:
    """A materialized ``feature_table``, refreshed incrementally from a price history's update batches.

    Attributes:
        table: The features and label of every usable bar.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        history: PriceHistory,
        feature_config: FeatureRecipe = DEFAULT_FEATURE_CONFIG,
    ):
        self.recipe = feature_config
        schema = f"{_KEY_FIELDS}, {double_columns_ddl(*feature_config.model_features)}, buy_label int"
        self.table = KeyedTable(
            spark, f"{base_path}/features", schema, BAR_KEY, partitioning=BY_MONTH
        )
        self._bars = history.bars
        self._counts = BarCounts(spark, f"{base_path}/bar_counts")

    def build(self) -> None:
        """Compute the full feature table as of the history's latest batch."""
        delivery = self._bars.last_commit()
        bars = self._bars.read()
        if delivery is None:
            raise LookupError(f"{self._bars.path} holds no history yet")
        sizes = self._counts.start(delivery, bars)
        self.table.write_snapshot(
            delivery,
            feature_table(bars, self.recipe, replace(STORED_SERIES, sizes=sizes)),
        )

    @scratch_scope()
    def refresh(self, delivery: int) -> None:
        """Insert, update and delete the rows affected by a merged batch. Batches must not be skipped.

        Reads only the months around each update and recomputes only rows whose window frames contain an update.
        """
        last_applied = self.table.last_commit()
        previous_commit = self._bars.last_commit(as_of=delivery - 1)
        if (
            last_applied is None
            or previous_commit is not None
            and last_applied < previous_commit
        ):
            raise ValueError(
                f"delivery {delivery} follows {previous_commit}, but {self.table.path} is at {last_applied}"
            )
        if last_applied >= delivery:
            return
        steps = self.recipe.steps()
        bars, sizes = self._counts.around_changes(
            delivery,
            self._bars,
            required_context_rows(steps),
            _get_stored_feature_inputs,
        )
        recomputed_df = recompute_affected_rows(
            bars,
            self._bars.written_by(delivery),
            replace(STORED_SERIES, sizes=sizes),
            *steps,
        )
        # Bars are never deleted, so a bar still in the warm-up period can't have an existing feature row.
        changes_df = with_columns(
            recomputed_df.where("past_warmup"),
            {DELETED: f"NOT ({self.recipe.is_usable})"},
        )
        self.table.write_changes(delivery, changes_df)


def _get_stored_feature_inputs(bars: DataFrame) -> DataFrame:
    return prepare_feature_inputs(bars.drop("change_kind", "update_id"))
