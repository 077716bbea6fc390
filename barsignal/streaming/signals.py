"""Keep each symbol's current indicators and signals up to date as bars arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barsignal.functions.sql import with_columns, project, aggregate_by
from barsignal.operators.bars import BAR_KEY, BAR_SERIES, nullify_non_finite_prices
from barsignal.operators.blocks import SeriesSpec
from barsignal.operators.features import (
    DEFAULT_FEATURE_CONFIG,
    FeatureRecipe,
    get_latest_model_inputs,
)
from barsignal.operators.indicators import combined_indicators, ma_name, rsi_name
from barsignal.operators.scoring import predict_with_saved_models
from barsignal.operators.series import (
    compute_last_row,
    get_last_rows,
    required_trailing_rows,
)
from barsignal.small_tables import double_columns_ddl
from barsignal.sources.keyed_table import DELETED, KeyedTable
from barsignal.streaming.base import UpsertJob

_TAIL_SERIES = SeriesSpec(keys=("symbol",), order=("bar_time",), block_rows=None)


class _RecentBars:
    """State table holding the latest ``length`` bars of every symbol, as one row per symbol.

    Bars are upserted but never deleted, so a bar evicted from the trailing window can't re-enter
    it. The state therefore stays bounded even when bars arrive late or out of order.
    """

    def __init__(
        self, spark: SparkSession, path: str, length: int, fields: str, version: str
    ):
        schema = f"symbol string, bars array<struct<bar_time timestamp_ntz, {fields}>>"
        self.table = KeyedTable(spark, path, schema, ["symbol"])
        self.columns = ["symbol", *self.table.schema["bars"].dataType.elementType.names]
        self.length = length
        self._spec = SeriesSpec(version=version)

    def absorb(self, commit_id: int, bars: DataFrame) -> DataFrame:
        """Merge new bars into their symbols' trailing windows, then commit and return those windows."""
        stored_df = self.table.read(
            as_of=commit_id - 1, within=project(bars, "symbol").distinct()
        )
        return self.commit(
            commit_id,
            get_last_rows(
                self._unpacked(stored_df).unionByName(bars), self._spec, self.length
            ),
        )

    def commit(self, commit_id: int, recent_bars: DataFrame) -> DataFrame:
        """Overwrite the trailing window of each symbol in ``recent_bars`` and read the bars back from storage."""
        bars_expr = f"collect_list(struct({', '.join(self.columns[1:])}))"
        self.table.write_changes(
            commit_id, aggregate_by(recent_bars, ["symbol"], {"bars": bars_expr})
        )
        return self._unpacked(self.table.written_by(commit_id))

    @staticmethod
    def _unpacked(state_df: DataFrame) -> DataFrame:
        return state_df.selectExpr("symbol", "inline(bars)")


class CurrentIndicators(UpsertJob):
    """Upserts the price indicators for each symbol's latest bar after every micro-batch of raw bars."""

    def __init__(
        self, spark: SparkSession, folder: str, periods: Sequence[int] = (14, 200)
    ):
        super().__init__(spark, folder)
        self._step = combined_indicators(["adj_close"], ["adj_close"], periods)
        self._recent = _RecentBars(
            spark,
            f"{folder}/recent_bars",
            required_trailing_rows([self._step]),
            "bar_id bigint, adj_close double",
            "bar_id",
        )
        indicator_columns = [
            name_fn("adj_close", period)
            for period in periods
            for name_fn in (ma_name, rsi_name)
        ]
        schema = f"symbol string, bar_time timestamp_ntz, {double_columns_ddl('adj_close', *indicator_columns)}"
        self.indicators = KeyedTable(spark, f"{folder}/indicators", schema, ["symbol"])

    def result(self) -> DataFrame:
        return self.indicators.read()

    def _messages(self, bars: DataFrame) -> DataFrame:
        return nullify_non_finite_prices(project(bars, *self._recent.columns))

    def _absorb(self, bars: DataFrame, batch_id: int) -> None:
        recent_bars = self._recent.absorb(batch_id, bars)
        self.indicators.write_changes(
            batch_id, compute_last_row(recent_bars, _TAIL_SERIES, self._step)
        )


class LiveSignals(UpsertJob):
    """Maintains each valid saved model's signal for each symbol's latest bar from a stream of updates.

    The job bootstraps its state from the raw bars in ``history``, which it reads only on its first start.
    Updates always take precedence over historical bars. A symbol whose latest bar can't be scored has no signal.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame,
        saved_models: DataFrame,
        feature_config: FeatureRecipe = DEFAULT_FEATURE_CONFIG,
    ):
        super().__init__(spark, folder)
        self.history = history
        self.saved_models = saved_models
        self.recipe = feature_config
        length = required_trailing_rows(feature_config.feature_steps())
        fields = "adj_close double, volume bigint, version struct<is_update boolean, id bigint>"
        self._recent = _RecentBars(
            spark, f"{folder}/recent_bars", length, fields, "version"
        )
        schema = "model_id bigint, symbol string, bar_time timestamp_ntz, probability double, prediction int"
        self.signals = KeyedTable(
            spark, f"{folder}/signals", schema, ["model_id", "symbol"]
        )

    def start(self, *streams: DataFrame, **trigger: str | bool) -> StreamingQuery:
        if self.signals.last_commit() is None:
            recent_bars = get_last_rows(self.history, BAR_SERIES, self._recent.length)
            self._publish(
                0,
                self._recent.commit(0, self._versioned(recent_bars, "false", "bar_id")),
            )
        return super().start(*streams, **trigger)

    def result(self) -> DataFrame:
        return self.signals.read()

    def _messages(self, updates: DataFrame) -> DataFrame:
        return self._versioned(updates, "true", "update_id")

    def _absorb(self, updates: DataFrame, batch_id: int) -> None:
        # Commit IDs are offset by one because commit 0 holds the historical bars.
        self._publish(batch_id + 1, self._recent.absorb(batch_id + 1, updates))

    def _publish(self, commit_id: int, recent_bars: DataFrame) -> None:
        inputs = get_latest_model_inputs(recent_bars, self.recipe, _TAIL_SERIES)
        signals = predict_with_saved_models(
            inputs, self.saved_models, self.recipe.inputs
        )
        self.signals.write_changes(
            commit_id, with_columns(signals, {DELETED: "NOT is_scorable"})
        )

    @staticmethod
    def _versioned(bars: DataFrame, is_update: str, id_column: str) -> DataFrame:
        version = f"named_struct('is_update', {is_update}, 'id', {id_column})"
        return project(bars, *BAR_KEY, "adj_close", "volume", version=version)
