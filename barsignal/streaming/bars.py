"""Streaming jobs that ingest CSV downloads, keep the latest version of each bar, and compute labels."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from barsignal.functions.sql import with_columns, project
from barsignal.jobs.downloads import prepare_lines_for_storage
from barsignal.jobs.history import STORED_SERIES
from barsignal.operators.bars import (
    BAR_KEY,
    deduplicate_bars,
    nullify_non_finite_prices,
)
from barsignal.operators.csv_lines import BAR_CSV
from barsignal.operators.series import (
    recompute_affected_rows,
    apply_window_steps,
    combine_independent_steps,
    required_context_rows,
)
from barsignal.operators.windows import direction_label, forward_return, lead_value
from barsignal.sources.bar_counts import BarCounts
from barsignal.sources.keyed_table import BY_MONTH, DELETED, KeyedTable
from barsignal.sources.tables import SCHEMAS
from barsignal.streaming.base import UpsertJob, StreamJob


class CsvIngest(StreamJob):
    """Appends a stream of CSV lines to ``<folder>/lines`` with exactly-once semantics.

    The ``kind=good`` partition holds the parsed bars; the others hold quarantined lines with their raw text.
    """

    def result(self) -> DataFrame:
        columns_ddl = ", ".join(f"{column.name} {column.type}" for column in BAR_CSV)
        schema = f"file_name string, symbol string, line_no int, line_text string, {columns_ddl}, kind string"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/lines")

    def _writer(self, lines: DataFrame) -> DataStreamWriter:
        writer = (
            prepare_lines_for_storage(lines)
            .writeStream.format("parquet")
            .partitionBy("kind")
        )
        return writer.option("path", f"{self.folder}/lines")


class LatestBars(UpsertJob):
    """Keeps the record with the highest ``update_id`` for each bar, regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.bars = KeyedTable(
            spark,
            f"{folder}/bars",
            SCHEMAS["bar_updates"],
            BAR_KEY,
            "update_id",
            BY_MONTH,
        )

    def result(self) -> DataFrame:
        return self.bars.read()

    def _messages(self, updates: DataFrame) -> DataFrame:
        return project(updates, *self.bars.schema.names)

    def _absorb(self, updates: DataFrame, batch_id: int) -> None:
        self.bars.write_changes(batch_id, deduplicate_bars(updates, "update_id"))


class DirectionLabels(UpsertJob):
    """Labels each bar in a stream once the bar ``horizon`` rows later is available.

    A late or corrected bar updates or deletes the labels it affects. Only the months around a
    batch's bars are read, and only bars whose lookahead window includes one of them are relabeled.
    """

    def __init__(self, spark: SparkSession, folder: str, horizon: int = 5):
        super().__init__(spark, folder)
        key_ddl = "symbol string, bar_time timestamp_ntz"
        return_column = f"adj_close_fwd{horizon}"
        prices_schema = f"{key_ddl}, update_id bigint, adj_close double"
        labels_schema = f"{key_ddl}, future_time timestamp_ntz, {return_column} double, buy_label int"
        self.prices = KeyedTable(
            spark, f"{folder}/prices", prices_schema, BAR_KEY, "update_id", BY_MONTH
        )
        self.labels = KeyedTable(
            spark, f"{folder}/labels", labels_schema, BAR_KEY, partitioning=BY_MONTH
        )
        self._counts = BarCounts(spark, f"{folder}/bar_counts")
        self._steps = (
            combine_independent_steps(
                lead_value("bar_time", horizon, "future_time"),
                forward_return("adj_close", horizon),
            ),
            direction_label(return_column),
        )

    def result(self) -> DataFrame:
        return self.labels.read()

    def _messages(self, updates: DataFrame) -> DataFrame:
        return nullify_non_finite_prices(project(updates, *self.prices.schema.names))

    def _absorb(self, updates: DataFrame, batch_id: int) -> None:
        self.prices.write_changes(batch_id, deduplicate_bars(updates, "update_id"))
        changed_bars = self.prices.written_by(batch_id)
        if batch_id == 0:
            sizes = self._counts.start(batch_id, changed_bars)
            labeled_bars = apply_window_steps(
                changed_bars, replace(STORED_SERIES, sizes=sizes), *self._steps
            )
        else:
            context_rows = required_context_rows(self._steps)
            prices, sizes = self._counts.around_changes(
                batch_id, self.prices, context_rows, lambda df: df.drop("update_id")
            )
            labeled_bars = recompute_affected_rows(
                prices, changed_bars, replace(STORED_SERIES, sizes=sizes), *self._steps
            )
        self.labels.write_changes(
            batch_id, with_columns(labeled_bars, {DELETED: "buy_label IS NULL"})
        )
