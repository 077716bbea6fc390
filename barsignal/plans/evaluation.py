"""Queries that evaluate and summarize predictions from external models."""

from pyspark.sql import DataFrame, SparkSession

from barsignal.folders import materialize, storing_result
from barsignal.functions.calendar import month_of
from barsignal.functions.metrics import BUY_METRICS
from barsignal.functions.sql import with_columns, project
from barsignal.operators import calls, evaluation
from barsignal.operators.blocks import SeriesSpec
from barsignal.operators.evaluation import SIGNAL_KEY
from barsignal.operators.series import apply_window_steps
from barsignal.sources.tables import read_table


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each model's latest prediction for a bar to that bar's latest label."""
    return project(
        _load_prediction_label_pairs(spark, data_dir),
        *SIGNAL_KEY,
        "signal_id",
        "example_id",
        "prediction",
        "buy_label"
    )


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts per model and symbol."""
    return evaluation.confusion_counts(
        _load_prediction_label_pairs(spark, data_dir), ["model_name", "symbol"]
    )


def precision_recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1 for the buy class, pooled across symbols."""
    metrics_df = evaluation.binary_metrics(
        _load_prediction_label_pairs(spark, data_dir), ["model_name"]
    )
    return project(metrics_df, "model_name", "n_pairs", *BUY_METRICS)


def per_label_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1 per class (sell and buy)."""
    return evaluation.compute_class_metrics(
        _load_prediction_label_pairs(spark, data_dir), ["model_name"]
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics at buy thresholds from 5% to 95%, and flag the best threshold."""
    return evaluation.sweep_thresholds(
        _load_prediction_label_pairs(spark, data_dir), ["model_name"]
    )


def model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's threshold-independent ranking metrics: ROC AUC and average precision."""
    return evaluation.ranking_scores(
        _load_prediction_label_pairs(spark, data_dir), ["model_name"]
    )


def always_buy_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model with the always-buy baseline, by month."""
    pairs_df = with_columns(
        _load_prediction_label_pairs(spark, data_dir),
        {"month_start": month_of("bar_time")},
    )
    return evaluation.compare_to_always_buy_baseline(
        pairs_df, ["model_name", "month_start"]
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on the bars for which both have a prediction."""
    return evaluation.compute_model_agreement(
        _load_prediction_label_pairs(spark, data_dir)
    )


@storing_result
def rolling_signal_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling F1 over the last 50 predictions per model and symbol, to detect model degradation."""
    pairs_df = materialize(
        project(
            _load_prediction_label_pairs(spark, data_dir),
            *SIGNAL_KEY,
            "prediction",
            "buy_label"
        ),
        "pairs",
    )
    rolling_df = apply_window_steps(
        pairs_df, SeriesSpec(keys=("model_name", "symbol")), evaluation.rolling_f1(50)
    )
    return project(rolling_df, *SIGNAL_KEY, "n_pairs", "buy_f1")


@storing_result
def signal_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive buy or sell signals per model and symbol."""
    return calls.find_signal_runs(read_table(spark, data_dir, "issued_signals"))


def buy_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the thresholds at which each model would predict a buy for only 1% to 50% of its bars."""
    return calls.estimate_buy_thresholds(read_table(spark, data_dir, "issued_signals"))


def _load_prediction_label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.align_predictions(
        evaluation.current_calls(read_table(spark, data_dir, "issued_signals")),
        evaluation.current_labels(read_table(spark, data_dir, "labeled_examples")),
    )
