"""Test that streaming jobs match the batch result regardless of input order, batching or interruptions."""

import gzip
import re

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from barsignal.operators.bars import BAR_KEY, BAR_VALUES
from barsignal.operators.csv_lines import ingest_report
from barsignal.operators.examples import filter_scorable_examples
from barsignal.operators.scoring import predict_with_saved_models
from barsignal.plans import streams_sql
from barsignal.plans.shared_sql import EXAMPLE_CTES
from barsignal.sources import keyed_table, text_files
from barsignal.sources.keyed_table import KeyedTable
from barsignal.sources.tables import read_table, stream_table
from barsignal.sources.text_files import stream_csv_lines, stream_logs, write_log
from barsignal.streaming.bars import CsvIngest, DirectionLabels, LatestBars
from barsignal.streaming.monitoring import MonthlyScores, TrainingMonitor
from barsignal.streaming.online_fit import OnlineTraining
from barsignal.streaming.signals import CurrentIndicators, LiveSignals
from tests.awkward_tables import HEADER, add_file, record, shuffle_and_split
from tests.brute_force import arrays_of, min_log_loss, mean_log_loss
from tests.support import assert_matches_sql, assert_rows, day, run_sql


class IncrementalFileSource:
    """A data directory where streamed tables grow one file at a time and static tables are written up front."""

    def __init__(self, spark, tmp_path, tables, streamed_tables, n_parts=3):
        self.spark = spark
        self.data_dir = f"{tmp_path}/data"
        self.job_folder = tmp_path / "job"
        self.parts = {
            name: shuffle_and_split(tables[name], n_parts) for name in streamed_tables
        }
        for name in tables.keys() - streamed_tables:
            add_file(self.data_dir, name, tables[name])

    def deliver(self):
        for name, parts in self.parts.items():
            add_file(self.data_dir, name, parts.pop())

    def streams(self):
        return [
            stream_table(self.spark, self.data_dir, name, files_per_batch=1)
            for name in self.parts
        ]

    def forget_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash after a batch is written but before it is committed."""
        commits_dir = self.job_folder / "checkpoint" / "commits"
        last_commit = max(path.name for path in commits_dir.glob("[0-9]*"))
        for path in (commits_dir / last_commit, commits_dir / f".{last_commit}.crc"):
            path.unlink()


def live_signals(spark, folder, data_dir):
    history = read_table(spark, data_dir, "price_bars")
    saved_models = read_table(spark, data_dir, "saved_models")
    return LiveSignals(spark, folder, history, saved_models)


def make_job_factory(job_class):
    return lambda spark, folder, data_dir: job_class(spark, folder)


def by_bar(bars):
    return bars.select(*BAR_KEY, "update_id", *BAR_VALUES, "received_at")


def as_stored(table):
    return table


JOBS = {
    "csv_ingest": (
        make_job_factory(CsvIngest),
        ["bar_csv_lines"],
        ingest_report,
        streams_sql.INGESTED_LINES,
    ),
    "newest_bars": (
        make_job_factory(LatestBars),
        ["bar_updates"],
        by_bar,
        streams_sql.LATEST_UPDATES,
    ),
    "indicators": (
        make_job_factory(CurrentIndicators),
        ["price_bars"],
        as_stored,
        streams_sql.CURRENT_INDICATORS,
    ),
    "labels": (
        make_job_factory(DirectionLabels),
        ["bar_updates"],
        as_stored,
        streams_sql.KNOWN_LABELS,
    ),
    "signals": (live_signals, ["bar_updates"], as_stored, streams_sql.LIVE_SIGNALS),
    "scores": (
        make_job_factory(MonthlyScores),
        ["issued_signals", "labeled_examples"],
        as_stored,
        streams_sql.MONTHLY_SCORES,
    ),
    "monitor": (
        make_job_factory(TrainingMonitor),
        ["training_logs"],
        as_stored,
        streams_sql.DAILY_RUN_TOTALS,
    ),
}


def fail_writes_to(patch, table_name):
    original_write = KeyedTable._write

    def failing_write(table, *args):
        if table.path.endswith(table_name):
            raise OSError("storage is down")
        return original_write(table, *args)

    patch.setattr(KeyedTable, "_write", failing_write)


@pytest.mark.parametrize("name", JOBS)
def test_result_matches_sql_after_each_restart_and_replay(
    spark, tmp_path, awkward_rows, name
):
    make_job, streamed_tables, transform, expected_sql = JOBS[name]
    source = IncrementalFileSource(spark, tmp_path, awkward_rows, streamed_tables)
    for _ in range(3):
        source.deliver()
        result = make_job(spark, str(source.job_folder), source.data_dir).catch_up(
            *source.streams()
        )
        assert_matches_sql(transform(result), expected_sql, source.data_dir)
        source.forget_last_commit()


@pytest.mark.parametrize("name", ["indicators", "labels", "signals", "scores"])
def test_recovers_from_crash_between_writes_in_a_batch(
    spark, tmp_path, awkward_rows, monkeypatch, name
):
    make_job, streamed_tables, _, expected_sql = JOBS[name]
    source = IncrementalFileSource(
        spark, tmp_path, awkward_rows, streamed_tables, n_parts=2
    )
    job = make_job(spark, str(source.job_folder), source.data_dir)
    source.deliver()
    result_before_crash = job.catch_up(*source.streams()).toArrow()

    source.deliver()
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage is down"
    ):
        fail_writes_to(patch, name)
        job.catch_up(*source.streams())
    assert_rows(job.result(), result_before_crash)
    assert_matches_sql(job.catch_up(*source.streams()), expected_sql, source.data_dir)


def test_signals_and_labels_shuffle_once_for_write_and_once_for_join(
    spark, tmp_path, awkward_dir, monkeypatch
):
    session = spark.newSession()
    plans = {}
    original_write = keyed_table.write
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def capture_plan_and_write(df, path, **options):
        plans[path.split("/")[-2]] = df._jdf.queryExecution().executedPlan().toString()
        original_write(df, path, **options)

    monkeypatch.setattr(keyed_table, "write", capture_plan_and_write)
    streams = [
        stream_table(session, awkward_dir, name)
        for name in ("issued_signals", "labeled_examples")
    ]
    MonthlyScores(session, str(tmp_path)).catch_up(*streams)
    assert plans["calls"].count("Exchange ") == plans["labels"].count("Exchange ") == 1
    n_partitions = str(2 * int(session.conf.get("spark.sql.shuffle.partitions")))
    assert re.findall(
        r"hashpartitioning\(.*bar_time#\d+, (\d+)\)", plans["scores"]
    ) == [n_partitions, n_partitions]
    assert (
        session.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
        is None
    )


def test_scores_ignore_duplicate_superseded_and_null_id_rows_in_a_batch(
    spark, tmp_path
):
    signals = [
        (1, "m", "A", 0),
        (2, "m", "A", 1),
        (None, "m", "A", 0),
        (3, None, "A", 0),
        (4, "m", None, 1),
    ]
    signals += [(5, "m", "B", 1), (6, "m", "B", None), (7, "m", "C", 1)]
    labels = [
        (1, "A", 0),
        (2, "A", 1),
        (None, "A", 0),
        (3, None, 1),
        (4, "B", 1),
        (5, "C", 1),
        (6, "C", -1),
    ]
    tables = {
        "issued_signals": [
            (*key, day(0), 0.5, prediction, day(0)) for *key, prediction in signals * 2
        ],
        "labeled_examples": [(*key, day(0), label, []) for *key, label in labels * 2],
    }
    source = IncrementalFileSource(spark, tmp_path, tables, list(tables), n_parts=1)
    source.deliver()
    scores = MonthlyScores(spark, str(source.job_folder)).catch_up(*source.streams())
    assert_rows(
        scores.select("model_name", "tp", "fp", "fn", "tn"),
        [("m", 1, 0, 0, 0), (None, 0, 0, 1, 0)],
    )


def test_ingests_csv_files_incrementally_from_watched_directory(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job = CsvIngest(spark, f"{tmp_path}/job")
    input_dir.mkdir()
    for name, lines in {
        "A%2FB_1.csv": "2020-1-2,1,1,1,1,1,10\noops",
        "C D.csv": "2020-1-2,1,1,1,1,1,20",
    }.items():
        (input_dir / name).write_text(f"{HEADER}\n{lines}")
        ingested_df = job.catch_up(stream_csv_lines(spark, str(input_dir)))
    assert_rows(
        ingested_df.where("kind = 'good'").select("symbol", "volume"),
        [("A/B", 10), ("C D", 20)],
    )
    assert_rows(
        ingested_df.where("kind = 'malformed'").select("line_no", "line_text"),
        [(3, "oops")],
    )


def test_large_and_compressed_csv_files_are_streamed_line_by_line(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(text_files, "WHOLE_FILE_BYTES", 1000)
    input_dir = tmp_path / "inbox"
    line = "2020-1-2,1,1,1,1,1,10\n"
    input_dir.mkdir()
    (input_dir / "SMALL.csv").write_text(line)
    (input_dir / "LARGE.csv").write_text(line * 100)
    (input_dir / "PACKED.csv.gz").write_bytes(gzip.compress(line.encode() * 200))
    ingested_df = CsvIngest(spark, f"{tmp_path}/job").catch_up(
        stream_csv_lines(spark, str(input_dir))
    )
    counts = ingested_df.groupBy("symbol", "line_no").count()
    assert_rows(counts, [("SMALL", 1, 1), ("LARGE", None, 100), ("PACKED", None, 200)])


@pytest.mark.parametrize("outlier", [1e160, -1e160])
def test_online_training_keeps_learning_after_extreme_outlier(spark, tmp_path, outlier):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(3000, 5))
    y = (x @ [1.5, -1, 0.5, 0, 0.3] + rng.logistic(size=3000) > 0).astype(int)
    x[150, 0], y[150] = outlier, 1
    for batch in np.split(np.arange(3000), [100, 200]):
        add_file(
            tmp_path, "labeled_examples", [(i, "A", day(0), y[i], x[i]) for i in batch]
        )
        job = OnlineTraining(spark, f"{tmp_path}/job")
        (model,) = job.catch_up(
            stream_table(spark, tmp_path, "labeled_examples")
        ).collect()

    # An outlier on the wrong side of the decision boundary forces the first weight to 0, as in a full-batch fit.
    x, y = np.delete(x, 150, axis=0), np.delete(y, 150)
    unconstrained_x = np.column_stack([x, np.ones(len(x))])[:, int(outlier < 0) :]
    assert (model.n_batches, model.n_examples) == (3, 3000)
    assert mean_log_loss(x @ model.weights + model.bias, y) == pytest.approx(
        min_log_loss(unconstrained_x, y), abs=1e-3
    )


def test_training_monitor_aggregates_run_logs_incrementally(spark, tmp_path):
    job = TrainingMonitor(spark, f"{tmp_path}/job")
    for run_id, cost in enumerate(["0.25", "nan"]):
        write_log(spark, f"{tmp_path}/logs", run_id, f"{record(0)}\n{record(1, cost)}")
        daily_totals = job.catch_up(stream_logs(spark, f"{tmp_path}/logs"))
    assert_rows(
        daily_totals.selectExpr("sum(n_runs)", "sum(n_diverged)", "min(best_cost)"),
        [(2, 1, 0.25)],
    )


def test_monthly_score_is_removed_when_its_only_label_is_retracted(spark, tmp_path):
    data_dir = f"{tmp_path}/data"
    job = MonthlyScores(spark, f"{tmp_path}/job")

    def process_batch(signals, examples):
        add_file(data_dir, "issued_signals", signals)
        add_file(data_dir, "labeled_examples", examples)
        streams = [
            stream_table(spark, data_dir, name)
            for name in ("issued_signals", "labeled_examples")
        ]
        return job.catch_up(*streams).select("tp", "fp")

    assert_rows(process_batch([(5, "m", "A", day(0), 0.9, 1, day(0))], []), [])
    assert_rows(process_batch([], [(5, "A", day(0), 1, None)]), [(1, 0)])
    assert_rows(
        process_batch(
            [(4, "m", "A", day(0), 0.1, 0, day(0))], [(6, "A", day(0), 0, None)]
        ),
        [(0, 1)],
    )
    assert_rows(process_batch([], [(7, "A", day(0), None, None)]), [])


def test_online_training_counts_examples_exactly_once_across_crashes(
    spark, tmp_path, awkward_rows, monkeypatch
):
    source = IncrementalFileSource(
        spark, tmp_path, awkward_rows, ["labeled_examples"], n_parts=4
    )
    for batch_index in range(4):
        source.deliver()
        job = OnlineTraining(spark, str(source.job_folder))
        if batch_index == 2:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="storage is down"
            ):
                fail_writes_to(patch, "model")
                job.catch_up(*source.streams())
        job.catch_up(*source.streams())
        source.forget_last_commit()

    x, y = arrays_of(
        run_sql(f"WITH {EXAMPLE_CTES} SELECT * FROM examples", source.data_dir)
    )
    (model,) = job.result().collect()
    assert (model.n_batches, model.n_examples) == (4, len(x))
    assert (
        mean_log_loss(x @ model.weights + model.bias, y)
        < min_log_loss(np.column_stack([x, np.ones(len(x))]), y) + 0.02
    )
    examples = filter_scorable_examples(
        read_table(spark, source.data_dir, "labeled_examples")
    )
    assert predict_with_saved_models(examples, job.result()).count() == examples.count()
