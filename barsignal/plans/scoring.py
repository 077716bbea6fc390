"""Queries that apply the saved models."""

from pyspark.sql import DataFrame, SparkSession

from barsignal.folders import new_temp_path, write_and_reload
from barsignal.functions.sql import project
from barsignal.jobs.signals import backtest, generate_latest_signals
from barsignal.operators import calls
from barsignal.operators.bars import BAR_KEY
from barsignal.operators.examples import (
    filter_scorable_examples,
    filter_training_examples,
)
from barsignal.operators.features import DEFAULT_FEATURE_CONFIG, train_test_rows
from barsignal.operators.outcomes import compute_signal_returns
from barsignal.operators.scoring import compute_loss_gradient, predict_with_saved_models
from barsignal.sources.tables import read_table


def logistic_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log odds and probability of each feature vector under each valid saved model."""
    return project(
        _score_examples(spark, data_dir),
        "model_id",
        "example_id",
        "log_odds",
        "probability",
    )


def predict_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict buy or sell for every example using each saved model's threshold, and write the results."""
    predictions_df = project(
        _score_examples(spark, data_dir),
        "model_id",
        "example_id",
        *BAR_KEY,
        "buy_label",
        "prediction"
    )
    return write_and_reload(predictions_df, new_temp_path(spark, "calls"))


def logloss_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean log loss and its gradient for each saved model."""
    return _compute_gradients(spark, data_dir).drop("penalty")


def weighted_logloss_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's log loss and gradient with class weights of 2 (buy) and 3 (sell)."""
    return _compute_gradients(spark, data_dir, pos_weight=2.0, neg_weight=3.0).drop(
        "penalty"
    )


def l2_logloss_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's cost and gradient with the default L2 regularization."""
    return _compute_gradients(spark, data_dir, l2=0.1)


def latest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each saved model's daily buy/sell signal for the latest bar of every symbol."""
    bars_df = read_table(spark, data_dir, "price_bars")
    return generate_latest_signals(
        bars_df,
        _read_saved_models(spark, data_dir),
        new_temp_path(spark, "latest-signals"),
    )


def daily_top_buys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten buy signals per saved model and day, ranked by log odds."""
    features_df = train_test_rows(read_table(spark, data_dir, "price_bars"))
    return calls.daily_top_buys(
        features_df, _read_saved_models(spark, data_dir), top=10
    )


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the forward returns of each saved model's buy and sell signals by year."""
    features_df = train_test_rows(
        read_table(spark, data_dir, "price_bars"),
        also=[DEFAULT_FEATURE_CONFIG.forward_return],
    )
    return compute_signal_returns(features_df, _read_saved_models(spark, data_dir))


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a newly trained model and all saved models against buy-and-hold; write equity curves and drawdowns."""
    return backtest(
        read_table(spark, data_dir, "price_bars"),
        _read_saved_models(spark, data_dir),
        new_temp_path(spark, "backtest"),
    )


def _read_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_models")


def _score_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    examples_df = filter_scorable_examples(
        read_table(spark, data_dir, "labeled_examples")
    )
    return predict_with_saved_models(examples_df, _read_saved_models(spark, data_dir))


def _compute_gradients(spark: SparkSession, data_dir: str, **cost: float) -> DataFrame:
    examples_df = filter_training_examples(
        read_table(spark, data_dir, "labeled_examples")
    )
    return compute_loss_gradient(
        examples_df, _read_saved_models(spark, data_dir), **cost
    )
