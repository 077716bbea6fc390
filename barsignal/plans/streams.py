"""Streaming queries that process all available input and return their stored output."""

from pyspark.sql import DataFrame, SparkSession

from barsignal.folders import new_temp_path
from barsignal.functions.sql import project
from barsignal.operators.bars import BAR_KEY, BAR_VALUES
from barsignal.operators.csv_lines import ingest_report
from barsignal.operators.examples import numbered_columns, expand_vector
from barsignal.sources.tables import read_table, stream_table
from barsignal.streaming.bars import CsvIngest, DirectionLabels, LatestBars
from barsignal.streaming.monitoring import MonthlyScores, TrainingMonitor
from barsignal.streaming.online_fit import OnlineTraining
from barsignal.streaming.signals import CurrentIndicators, LiveSignals


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV line stream and report the loaded and dropped rows per symbol."""
    job = CsvIngest(spark, new_temp_path(spark, "csv-ingest"))
    return ingest_report(job.catch_up(stream_table(spark, data_dir, "bar_csv_lines")))


def stream_bars_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bars from the update feed and return the latest version of each."""
    job = LatestBars(spark, new_temp_path(spark, "newest-bars"))
    bars_df = job.catch_up(stream_table(spark, data_dir, "bar_updates"))
    return project(bars_df, *BAR_KEY, "update_id", *BAR_VALUES, "received_at")


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current 14-row and 200-row price indicators for each symbol."""
    job = CurrentIndicators(spark, new_temp_path(spark, "current-indicators"))
    return job.catch_up(stream_table(spark, data_dir, "price_bars"))


def stream_direction_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar in the update feed whose 5-row forward return is available."""
    job = DirectionLabels(spark, new_temp_path(spark, "direction-labels"))
    return job.catch_up(stream_table(spark, data_dir, "bar_updates"))


def stream_latest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a live signal per saved model and symbol from the price history and the update feed."""
    history_df = read_table(spark, data_dir, "price_bars")
    saved_models_df = read_table(spark, data_dir, "saved_models")
    job = LiveSignals(
        spark, new_temp_path(spark, "live-signals"), history_df, saved_models_df
    )
    return job.catch_up(stream_table(spark, data_dir, "bar_updates"))


def stream_signal_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's monthly metrics from separate prediction and label streams."""
    job = MonthlyScores(spark, new_temp_path(spark, "monthly-scores"))
    return job.catch_up(
        stream_table(spark, data_dir, "issued_signals"),
        stream_table(spark, data_dir, "labeled_examples"),
    )


def stream_training_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the training run count, failure counts and best cost per day."""
    job = TrainingMonitor(spark, new_temp_path(spark, "training-monitor"))
    return job.catch_up(stream_table(spark, data_dir, "training_logs"))


def stream_online_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train incrementally on each micro-batch of examples and return the final model with its loss metrics."""
    job = OnlineTraining(spark, new_temp_path(spark, "online-fit"))
    model_df = expand_vector(
        job.catch_up(stream_table(spark, data_dir, "labeled_examples")),
        "weights",
        numbered_columns("w"),
    )
    return project(
        model_df,
        "n_batches",
        "n_examples",
        *numbered_columns("w"),
        "bias",
        "loss_before",
        "loss_after"
    )
