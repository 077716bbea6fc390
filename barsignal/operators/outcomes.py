"""Analyse feature distributions and their relationship to forward returns.

The functions take the output of ``features.add_features_and_label`` or ``features.train_test_rows``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barsignal.functions.calendar import year_of
from barsignal.functions.sql import all_not_null, with_columns, project, aggregate_by
from barsignal.operators.features import DEFAULT_FEATURE_CONFIG, FeatureRecipe
from barsignal.operators.indicators import rsi_name
from barsignal.operators.quantiles import approximate_quantiles
from barsignal.operators.scoring import predict_with_saved_models

# Values with a range below this tolerance differ only by floating-point noise and are treated as constant.
_EPSILON = "1e-9"


def compute_yearly_feature_quantiles(
    features_df: DataFrame,
    features: Sequence[str],
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Compute approximate feature quantiles per calendar year, across all symbols."""
    with_year_df = project(features_df, *features, bar_year=year_of("bar_time"))
    unpivoted_df = with_year_df.unpivot(
        "bar_year", list(features), "feature_name", "value"
    )
    return approximate_quantiles(
        unpivoted_df, ["bar_year", "feature_name"], "value", percentiles
    )


def compute_rsi_band_outcomes(
    features_df: DataFrame, recipe: FeatureRecipe = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Compute the buy label rate and mean forward return per 10-point band of the shortest-period RSI."""
    rsi_column = rsi_name("adj_close", min(recipe.periods))
    valid_df = features_df.where(
        f"past_warmup AND {all_not_null([rsi_column, recipe.forward_return])}"
    )
    # Round to six decimals so floating-point noise can't put an RSI of exactly 50 in the band below.
    binned_df = with_columns(
        valid_df, {"band": f"least(int(floor(round({rsi_column}, 6) / 10)), 9)"}
    )
    aggregations = {
        "n_bars": "count(*)",
        "n_rises": "count_if(buy_label = 1)",
        "rise_share": "count_if(buy_label = 1) / count(*)",
        "mean_return": f"avg({recipe.forward_return})",
    }
    return aggregate_by(binned_df, ["band"], aggregations)


def compute_indicator_correlations(
    features_df: DataFrame, recipe: FeatureRecipe = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Compute each indicator's Pearson correlation with the forward return per symbol, excluding the warm-up.

    Only the ``n_bars`` bars with both values are used. The correlation is null if either variable is constant.
    """
    indicators_df = project(
        features_df.where("past_warmup"),
        "symbol",
        *recipe.indicators,
        y=recipe.forward_return,
    )
    unpivoted_df = indicators_df.unpivot(
        ["symbol", "y"], list(recipe.indicators), "indicator_name", "x"
    )
    pairs_df = with_columns(
        unpivoted_df, {"x": "if(y IS NULL, NULL, x)", "y": "if(x IS NULL, NULL, y)"}
    )
    has_variance = f"max(x) - min(x) >= {_EPSILON} AND max(y) - min(y) >= {_EPSILON}"
    # Computed explicitly because corr() fails on a constant column in ANSI mode.
    pearson = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    aggregations = {
        "n_bars": "count(x)",
        "correlation": f"if({has_variance}, {pearson}, NULL)",
    }
    return aggregate_by(pairs_df, ["symbol", "indicator_name"], aggregations)


def compute_signal_returns(
    df: DataFrame,
    saved_models: DataFrame,
    recipe: FeatureRecipe = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Compute signal counts, buy label counts and the mean forward return per saved model, year and prediction."""
    with_year_df = project(
        df,
        "buy_label",
        recipe.forward_return,
        *recipe.inputs,
        bar_year=year_of("bar_time"),
    )
    aggregations = {
        "n_signals": "count(*)",
        "n_rises": "count_if(buy_label = 1)",
        "mean_return": f"avg({recipe.forward_return})",
    }
    signals_df = predict_with_saved_models(with_year_df, saved_models, recipe.inputs)
    return aggregate_by(
        signals_df, ["model_id", "bar_year", "prediction"], aggregations
    )
