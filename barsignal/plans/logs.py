"""Queries over the console logs of past training runs."""

from pyspark.sql import DataFrame, SparkSession

from barsignal.folders import new_temp_path, write_and_reload
from barsignal.operators import logs
from barsignal.sources.tables import read_text_table


def training_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each logged epoch's weights, bias, cost and learning rate, and write them to a table."""
    return write_and_reload(
        logs.epoch_records(_read_training_logs(spark, data_dir)),
        new_temp_path(spark, "epoch-records"),
    )


def training_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's last epoch, best cost, restarts, divergence and early stopping."""
    return logs.run_summaries(_read_training_logs(spark, data_dir))


def logged_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hyperparameters and test metrics logged by each run."""
    return logs.logged_metrics(_read_training_logs(spark, data_dir))


def cost_curve_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, mean and maximum cost per epoch across all runs."""
    return logs.compute_cost_bands(
        logs.get_training_curves(
            logs.epoch_records(_read_training_logs(spark, data_dir))
        )
    )


def _read_training_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "training_logs")
