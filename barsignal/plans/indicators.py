"""Queries that compute and analyze per-bar lags, leads, returns and technical indicators."""

from pyspark.sql import DataFrame, SparkSession

from barsignal.functions.sql import project
from barsignal.operators import indicators, outcomes, series, windows
from barsignal.operators.bars import BAR_KEY, BAR_SERIES, nullify_non_finite_prices
from barsignal.operators.features import DEFAULT_FEATURE_CONFIG
from barsignal.sources.tables import read_table


def lag_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1-row and 5-row price lags and the 1-row volume lag for each bar."""
    return _compute_per_bar(
        spark,
        data_dir,
        windows.lag_value("adj_close", 1, "adj_close_lag1"),
        windows.lag_value("adj_close", 5, "adj_close_lag5"),
        windows.lag_value("volume", 1, "volume_lag1"),
    )


def lead_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp and price five rows ahead of each bar."""
    lead_time_step = windows.lead_value("bar_time", 5, "future_time")
    return _compute_per_bar(
        spark, data_dir, lead_time_step, windows.lead_value("adj_close", 5)
    )


def first_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first differences of price and volume for each bar."""
    return _compute_per_bar(
        spark,
        data_dir,
        windows.first_difference("adj_close"),
        windows.first_difference("volume"),
    )


def price_pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 1-row and 5-row trailing returns for each bar."""
    return _compute_per_bar(
        spark,
        data_dir,
        windows.pct_change("adj_close", 1),
        windows.pct_change("adj_close", 5),
    )


def volume_pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's relative change in volume from the previous row."""
    return _compute_per_bar(spark, data_dir, windows.pct_change("volume", 1))


def forward_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5-row forward return for each bar."""
    return _compute_per_bar(spark, data_dir, windows.forward_return("adj_close", 5))


def price_volume_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's two primary features and the lagged values used to compute them."""
    return _compute_per_bar(
        spark,
        data_dir,
        windows.lag_value("adj_close", 5),
        windows.lag_value("volume", 1),
        windows.pct_change("adj_close", 5),
        windows.pct_change("volume", 1),
    )


def direction_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's buy/sell label with the underlying future price and forward return."""
    return _compute_per_bar(
        spark,
        data_dir,
        windows.lead_value("adj_close", 5),
        windows.forward_return("adj_close", 5),
        windows.direction_label("adj_close_fwd5"),
    )


def gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each bar's price difference into gain and loss components."""
    diff_step = windows.first_difference("adj_close", "price_diff")
    return _compute_per_bar(spark, data_dir, diff_step, windows.gain_loss("adj_close"))


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-row rolling mean of price and the 200-row rolling mean of volume."""
    return _compute_per_bar(
        spark, data_dir, indicators.rolling_mean({"adj_close": 30, "volume": 200})
    )


def ma_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 50-row moving-average ratios of price and volume change for each bar."""
    ratio_step = indicators.combined_indicators(
        ma_columns=["adj_close", "volume_pct1"], periods=[50]
    )
    return _compute_per_bar(
        spark, data_dir, windows.pct_change("volume", 1), ratio_step
    ).drop("volume_pct1")


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's 14-row relative strength index (RSI) with the underlying mean gain and loss."""
    mean_step = indicators.rolling_mean({"up_change": 14, "down_change": 14})
    rsi_df = _compute_per_bar(
        spark,
        data_dir,
        windows.gain_loss("adj_close"),
        indicators.rsi("adj_close", 14),
        mean_step,
    )
    return project(
        rsi_df,
        *BAR_KEY,
        mean_gain="mean14_up_change",
        mean_loss="abs(mean14_down_change)",
        rsi14_adj_close="rsi14_adj_close",
    )


def indicator_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all twelve default indicators for each bar, including warm-up rows."""
    indicator_step = indicators.combined_indicators(
        ma_columns=["adj_close", "volume_pct1"], rsi_columns=["adj_close"]
    )
    return _compute_per_bar(
        spark, data_dir, windows.pct_change("volume", 1), indicator_step
    ).drop("volume_pct1")


def volume_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving-average ratios and RSI on raw trading volume."""
    return _compute_per_bar(
        spark, data_dir, indicators.combined_indicators(["volume"], ["volume"])
    )


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's row number within its series and the row count of that series."""
    return project(
        series.add_row_numbers(_bars(spark, data_dir), BAR_SERIES),
        *BAR_KEY,
        "row_no",
        "series_rows",
    )


def warmup_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the bars and drop the first 200 per series, the warm-up period of the longest window."""
    trimmed_df = series.drop_warmup_rows(
        _bars(spark, data_dir), BAR_SERIES, DEFAULT_FEATURE_CONFIG.warmup
    )
    return project(trimmed_df, *BAR_KEY, "row_no", "adj_close", "volume")


def indicator_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate yearly quantiles of the two primary features to detect drift and heavy tails."""
    return outcomes.compute_yearly_feature_quantiles(
        price_volume_changes(spark, data_dir), DEFAULT_FEATURE_CONFIG.primary_features
    )


def rsi_band_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of positive forward returns for each band of the 14-row RSI."""
    return outcomes.compute_rsi_band_outcomes(
        _compute_per_bar(spark, data_dir, *DEFAULT_FEATURE_CONFIG.steps())
    )


def indicator_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-symbol correlation between each of the twelve indicators and the forward return."""
    return outcomes.compute_indicator_correlations(
        _compute_per_bar(spark, data_dir, *DEFAULT_FEATURE_CONFIG.steps())
    )


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_df = read_table(spark, data_dir, "price_bars")
    return nullify_non_finite_prices(
        project(raw_df, *BAR_KEY, "bar_id", "adj_close", "volume")
    )


def _compute_per_bar(
    spark: SparkSession, data_dir: str, *steps: series.WindowStep
) -> DataFrame:
    """Apply the window steps and return the bar key followed by the derived columns."""
    return series.apply_window_steps(_bars(spark, data_dir), BAR_SERIES, *steps).drop(
        "bar_id", "adj_close", "volume"
    )
