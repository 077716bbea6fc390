"""Streaming jobs that maintain running aggregates of model performance and training runs."""

from pyspark.sql import DataFrame, SparkSession

from barsignal.functions.calendar import month_of
from barsignal.functions.metrics import (
    BUY_METRICS,
    CONFUSION_CELLS,
    confusion_conditions,
)
from barsignal.functions.sql import with_columns, project, aggregate_by
from barsignal.operators.bars import BAR_KEY
from barsignal.operators.evaluation import (
    SIGNAL_KEY,
    align_predictions,
    current_calls,
    current_labels,
)
from barsignal.operators.logs import compute_daily_run_totals
from barsignal.session import increased_shuffle_partitions
from barsignal.small_tables import bigint_columns_ddl, double_columns_ddl
from barsignal.sources.keyed_table import BY_MONTH, KeyedTable
from barsignal.streaming.base import UpsertJob

_MONTH_KEY = ("model_name", "month_start")
_RUN_COUNTS = ("n_runs", "n_empty", "n_diverged", "n_records")


class MonthlyScores(UpsertJob):
    """Computes monthly metrics per model from two streams: issued signals and labeled examples, in that order.

    Either side may arrive first or be superseded later. Each batch retracts its bars' previous
    contributions from the totals and adds their current ones; other bars are not joined again.
    Predictions and labels are stored as received and deduplicated in the same shuffle that joins them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        bar_key_ddl = "symbol string, bar_time timestamp_ntz"
        predictions_schema = (
            f"model_name string, {bar_key_ddl}, signal_id bigint, prediction int"
        )
        labels_schema = f"{bar_key_ddl}, example_id bigint, buy_label int"
        scores_schema = f"model_name string, month_start date, {bigint_columns_ddl(*CONFUSION_CELLS)}, {double_columns_ddl(*BUY_METRICS)}"
        self.calls = KeyedTable(
            spark,
            f"{folder}/calls",
            predictions_schema,
            SIGNAL_KEY,
            "signal_id",
            BY_MONTH,
            combine=current_calls,
        )
        self.labels = KeyedTable(
            spark,
            f"{folder}/labels",
            labels_schema,
            BAR_KEY,
            "example_id",
            BY_MONTH,
            combine=current_labels,
        )
        self.scores = KeyedTable(spark, f"{folder}/scores", scores_schema, _MONTH_KEY)

    def result(self) -> DataFrame:
        return self.scores.read()

    def _messages(self, signals: DataFrame, examples: DataFrame) -> DataFrame:
        predictions = project(signals, *self.calls.schema.names)
        labels = project(examples, *self.labels.schema.names)
        return predictions.unionByName(labels, allowMissingColumns=True)

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.calls.write_changes(batch_id, batch_df.where("signal_id IS NOT NULL"))
        self.labels.write_changes(batch_id, batch_df.where("example_id IS NOT NULL"))
        if batch_id == 0:
            partial_counts = _signed_confusion_counts(
                align_predictions(self.calls.read(), self.labels.read()), sign=1
            )
        else:
            partial_counts = project(
                self.scores.read(as_of=batch_id - 1), *_MONTH_KEY, *CONFUSION_CELLS
            ).unionByName(self._changes(batch_id))
        totals = aggregate_by(
            partial_counts,
            _MONTH_KEY,
            {cell: f"sum({cell})" for cell in CONFUSION_CELLS},
        )
        # Join tasks also hold IDs and superseded rows, so use more partitions to reduce the bars per task.
        with increased_shuffle_partitions(self.spark):
            self.scores.write_snapshot(
                batch_id,
                with_columns(totals.where("tp + fp + fn + tn > 0"), BUY_METRICS),
            )

    def _changes(self, batch_id: int) -> DataFrame:
        """Return confusion count deltas for a batch's bars: current counts minus those before the batch."""
        prediction_keys, label_keys = (
            project(table.written_by(batch_id), *BAR_KEY)
            for table in (self.calls, self.labels)
        )
        changed_keys = prediction_keys.unionByName(label_keys)

        def read_labeled_predictions(as_of: int) -> DataFrame:
            predictions, labels = (
                table.read(as_of, within=changed_keys)
                for table in (self.calls, self.labels)
            )
            return align_predictions(predictions, labels)

        return _signed_confusion_counts(
            read_labeled_predictions(batch_id), sign=1
        ).unionByName(
            _signed_confusion_counts(read_labeled_predictions(batch_id - 1), sign=-1)
        )


def _signed_confusion_counts(labeled_predictions: DataFrame, sign: int) -> DataFrame:
    count_exprs = {
        cell: f"if({condition}, {sign}L, 0L)"
        for cell, condition in confusion_conditions().items()
    }
    return project(
        labeled_predictions,
        "model_name",
        month_start=month_of("bar_time"),
        **count_exprs,
    )


class TrainingMonitor(UpsertJob):
    """Maintains daily run counts, failure counts and the best cost from a stream of complete training logs."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            f"saved_date date, {bigint_columns_ddl(*_RUN_COUNTS)}, best_cost double"
        )
        self.days = KeyedTable(spark, f"{folder}/days", schema, ["saved_date"])

    def result(self) -> DataFrame:
        return self.days.read()

    def _messages(self, logs: DataFrame) -> DataFrame:
        return project(logs, "saved_at", "log_text")

    def _absorb(self, logs: DataFrame, batch_id: int) -> None:
        partial_totals = self.days.read(as_of=batch_id - 1).unionByName(
            compute_daily_run_totals(logs)
        )
        agg_exprs = {column: f"sum({column})" for column in _RUN_COUNTS} | {
            "best_cost": "min(best_cost)"
        }
        self.days.write_snapshot(
            batch_id, aggregate_by(partial_totals, ["saved_date"], agg_exprs)
        )
