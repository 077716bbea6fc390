"""Build features and labels from price bars for model training and scoring."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from barsignal.functions.sql import all_not_null, with_columns, project, aggregate_by
from barsignal.operators.bars import (
    BAR_SERIES,
    BAR_VALUES,
    PRICES,
    nullify_non_finite_prices,
)
from barsignal.operators.blocks import SeriesSpec
from barsignal.operators.examples import numbered_columns
from barsignal.operators.indicators import (
    PERIODS,
    combined_indicators,
    ma_name,
    rsi_name,
)
from barsignal.operators.scaling import can_scale, scale_columns
from barsignal.operators.series import (
    WindowStep,
    apply_window_steps,
    compute_last_row,
    combine_independent_steps,
)
from barsignal.operators.splits import chronological_split
from barsignal.operators.windows import (
    direction_label,
    forward_return,
    lag_value,
    lead_value,
    past_warmup,
    pct_change,
)


@dataclass(frozen=True)
class FeatureRecipe:
    """Configuration for feature and label generation. All lengths are measured in rows.

    Attributes:
        periods: Indicator window lengths. The longest is also the warm-up period.
        lookback: Length of the trailing return window.
        horizon: Length of the forward return window used for the label.
        features: Model features, chosen from ``all_features``. Defaults to the trailing return, the
            volume change and the three indicators of the longest period.
        volume_indicators: Whether to also compute moving-average ratios and RSIs of the raw volume.
        train_share: Fraction of each symbol's rows used for training.
    """

    periods: tuple[int, ...] = PERIODS
    lookback: int = 5
    horizon: int = 5
    features: tuple[str, ...] | None = None
    volume_indicators: bool = False
    train_share: float = 0.8

    def __post_init__(self):
        unknown = set(self.model_features) - set(self.all_features)
        if unknown:
            raise ValueError(
                f"unknown features {sorted(unknown)}; choose from {self.all_features}"
            )

    @property
    def warmup(self) -> int:
        """Number of rows at the start of each series that are excluded from the model input."""
        return max(self.periods)

    @property
    def forward_return(self) -> str:
        """Name of the forward return column that the label is derived from."""
        return f"adj_close_fwd{self.horizon}"

    @property
    def primary_features(self) -> tuple[str, ...]:
        """Column names of the trailing return and the volume change."""
        return (f"adj_close_pct{self.lookback}", "volume_pct1")

    @property
    def indicators(self) -> tuple[str, ...]:
        """Indicator column names for all periods."""
        return tuple(
            name
            for n in self.periods
            for name in (*get_indicator_names(n), *self._volume_indicators_of(n))
        )

    @property
    def all_features(self) -> tuple[str, ...]:
        """Names of all available features."""
        return self.primary_features + self.indicators

    @property
    def model_features(self) -> tuple[str, ...]:
        """Names of the selected features, in model input order."""
        return self.features or self.primary_features + get_indicator_names(
            max(self.periods)
        )

    @property
    def inputs(self) -> tuple[str, ...]:
        """Column names of the scaled model features: x1, x2, ..."""
        return numbered_columns("x", len(self.model_features))

    def feature_steps(self) -> list[WindowStep]:
        """Return the window steps that add all features and ``past_warmup``, with no look-ahead."""
        volume_columns = ["volume"] if self.volume_indicators else []
        indicators = combined_indicators(
            ["adj_close", "volume_pct1", *volume_columns],
            ["adj_close", *volume_columns],
            self.periods,
        )
        return [
            combine_independent_steps(
                pct_change("adj_close", self.lookback), pct_change("volume", 1)
            ),
            combine_independent_steps(past_warmup(self.warmup), indicators),
        ]

    def steps(self) -> list[WindowStep]:
        """Return the window steps that add all features, the label and the columns ``is_usable`` requires."""
        return [
            lag_value("adj_close", 1),
            forward_return("adj_close", self.horizon),
            *self.feature_steps(),
            direction_label(self.forward_return),
        ]

    @property
    def is_usable(self) -> str:
        """SQL predicate for bars the model can use: past the warm-up, with no missing values.

        Unselected features are checked too, so every feature selection yields the same rows.
        The predicate is written so that Spark can skip computing them: a ratio is non-null whenever its
        divisor is nonzero, and a non-null RSI for the shortest period implies one for every longer period.
        """
        shortest_indicators = (
            rsi_name("adj_close", min(self.periods)),
            *self._volume_indicators_of(min(self.periods)),
        )
        required = (
            "past_adj_close",
            *self.primary_features,
            self.forward_return,
            *shortest_indicators,
        )
        return f"past_warmup AND is_complete AND {all_not_null(required)} AND adj_close <> 0 AND volume_pct1 <> 0"

    def _volume_indicators_of(self, period: int) -> tuple[str, ...]:
        return (
            (ma_name("volume", period), rsi_name("volume", period))
            if self.volume_indicators
            else ()
        )


def get_indicator_names(period: int) -> tuple[str, str, str]:
    """Return the three indicator column names for a period, in model input order."""
    return (
        ma_name("adj_close", period),
        rsi_name("adj_close", period),
        ma_name("volume_pct1", period),
    )


DEFAULT_FEATURE_CONFIG = FeatureRecipe()


def prepare_feature_inputs(bars: DataFrame) -> DataFrame:
    """Prepare bars for the feature steps by nullifying non-finite prices and adding ``is_complete``.

    Features use no price except ``adj_close``, so the other four are dropped to reduce shuffle size.
    """
    flagged_df = with_columns(
        nullify_non_finite_prices(bars), {"is_complete": all_not_null(BAR_VALUES)}
    )
    return flagged_df.drop(*(price for price in PRICES if price != "adj_close"))


def add_features_and_label(
    bars: DataFrame,
    recipe: FeatureRecipe = DEFAULT_FEATURE_CONFIG,
    spec: SeriesSpec = BAR_SERIES,
) -> DataFrame:
    """Add all features, the forward return, the label and ``past_warmup`` to every bar, without filtering."""
    return apply_window_steps(prepare_feature_inputs(bars), spec, *recipe.steps())


def select_model_columns(
    df: DataFrame, features: Sequence[str], spec: SeriesSpec = BAR_SERIES
) -> DataFrame:
    """Select the row key, the given features and the label."""
    return project(df, *spec.row_key, *features, "buy_label")


def feature_table(
    bars: DataFrame,
    recipe: FeatureRecipe = DEFAULT_FEATURE_CONFIG,
    spec: SeriesSpec = BAR_SERIES,
) -> DataFrame:
    """Return the unscaled model features and the label for every usable bar."""
    usable_df = add_features_and_label(bars, recipe, spec).where(recipe.is_usable)
    return select_model_columns(usable_df, recipe.model_features, spec)


def split_features(
    bars: DataFrame,
    recipe: FeatureRecipe = DEFAULT_FEATURE_CONFIG,
    spec: SeriesSpec = BAR_SERIES,
    also: Sequence[str] = (),
) -> DataFrame:
    """Return the ``feature_table`` with ``row_no`` and ``split_name`` from a chronological train/test split.

    ``also`` lists extra columns to keep: any from ``add_features_and_label``, or ``label_time``, the
    timestamp of the future bar that the label is derived from.
    """
    steps = recipe.steps()
    if "label_time" in also:
        steps.insert(0, lead_value(spec.order[0], recipe.horizon, "label_time"))
    output_columns = list(dict.fromkeys([*recipe.model_features, "buy_label", *also]))
    return chronological_split(
        prepare_feature_inputs(bars),
        spec,
        *steps,
        keep=recipe.is_usable,
        only=output_columns,
        train_share=recipe.train_share,
    )


def train_test_rows(
    bars: DataFrame,
    recipe: FeatureRecipe = DEFAULT_FEATURE_CONFIG,
    spec: SeriesSpec = BAR_SERIES,
    also: Sequence[str] = (),
) -> DataFrame:
    """Return the output of ``split_features`` with the row-scaled ``recipe.inputs`` added.

    Rows that can't be scaled are dropped after the split, so they don't shift the train/test boundary.
    """
    split_df = split_features(bars, recipe, spec, also)
    return scale_columns(
        split_df.where(can_scale(recipe.model_features)),
        recipe.model_features,
        recipe.inputs,
    )


def get_latest_model_inputs(
    bars: DataFrame,
    recipe: FeatureRecipe = DEFAULT_FEATURE_CONFIG,
    spec: SeriesSpec = BAR_SERIES,
) -> DataFrame:
    """Return the latest bar of each series, with the row-scaled ``recipe.inputs`` and ``is_scorable``.

    The bar is scorable if it is past the warm-up and its model features can be scaled. No label is
    required, and there is no fallback to an earlier bar.
    """
    latest_df = compute_last_row(
        nullify_non_finite_prices(bars), spec, *recipe.feature_steps()
    )
    latest_df = with_columns(
        latest_df,
        {"is_scorable": f"past_warmup AND {can_scale(recipe.model_features)}"},
    )
    scaled_df = scale_columns(latest_df, recipe.model_features, recipe.inputs)
    return project(scaled_df, *spec.row_key, "is_scorable", *recipe.inputs)


def count_dropped_rows(
    bars: DataFrame,
    recipe: FeatureRecipe = DEFAULT_FEATURE_CONFIG,
    spec: SeriesSpec = BAR_SERIES,
) -> DataFrame:
    """Count kept and dropped bars per series, attributing each dropped bar to the first matching reason."""
    status_conditions = {
        "warmup": "NOT past_warmup",
        "missing_input": "NOT is_complete",
        "no_label": "buy_label IS NULL",
        "no_indicator": f"NOT ({recipe.is_usable})",
        "kept": "true",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{status}'"
        for status, condition in status_conditions.items()
    )
    status_df = with_columns(
        add_features_and_label(bars, recipe, spec), {"fate": f"CASE {when_clauses} END"}
    )
    counts = {
        f"n_{status}": f"count_if(fate = '{status}')" for status in status_conditions
    }
    return aggregate_by(status_df, spec.keys, {"n_bars": "count(*)"} | counts)
