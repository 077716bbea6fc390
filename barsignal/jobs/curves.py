"""Build loss curves from a directory of training logs."""

from pyspark.sql import DataFrame, SparkSession

from barsignal.folders import write_and_reload
from barsignal.operators.logs import epoch_records, get_training_curves
from barsignal.sources.text_files import read_logs


def build_loss_curves(spark: SparkSession, log_dir: str, output_path: str) -> DataFrame:
    """Read one log file per run, then write and return the per-epoch loss for all runs."""
    return write_and_reload(
        get_training_curves(epoch_records(read_logs(spark, log_dir))), output_path
    )
