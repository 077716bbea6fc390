"""Tests for writing and parsing training logs. The malformed records are synthetic."""

import numpy as np

from barsignal.jobs.curves import build_loss_curves
from barsignal.jobs.models import record_run
from barsignal.operators.logs import (
    epoch_records,
    split_log_lines,
    logged_metrics,
    run_summaries,
)
from barsignal.small_tables import create_small_df
from barsignal.sources.text_files import read_logs
from barsignal.training.descent import fit_descent
from barsignal.training.epochs import DescentSettings
from barsignal.training.passes import Objective
from tests.awkward_tables import record
from tests.support import INF, NAN, assert_rows


def create_log_df(spark, *lines):
    return create_small_df(
        spark, [(1, "\n".join(lines))], "run_id bigint, log_text string"
    )


def test_malformed_record_is_skipped_without_affecting_next_record(spark):
    log_df = create_log_df(
        spark,
        "Epoch timing is off; Cost centre 5",
        record(0, "0.7", "-1.0e-06 2.\n -3"),
        "Epoch 1: w=[0.1",
        f"  {record(2, 'nan', 'inf')} ",
        record(3)[:-20],
        record(4, weights="0.1\nWARN disk\n0.2"),
        record(0, "6.9e-01", ""),
    )
    assert_rows(
        epoch_records(log_df).select("record_no", "epoch", "weights", "cost"),
        [(1, 0, [-1e-6, 2.0, -3.0], 0.7), (2, 2, [INF], NAN), (3, 0, [], 0.69)],
    )


def test_each_line_ending_style_counts_as_one_line_break(spark):
    lines = split_log_lines(create_log_df(spark, " a\tb\xa0\r", "\rc\r"))
    assert_rows(lines.drop("run_id"), [(1, "a\tb"), (2, ""), (3, "c")])


def test_parser_does_not_hang_on_long_incomplete_records(spark):
    log_df = create_log_df(
        spark,
        " " * 500_000,
        "Epoch 1: w=[" + "1 \n" * 200_000,
        "Epoch 2: w=[" + "9" * 500_000,
        record(3),
    )
    assert_rows(run_summaries(log_df).select("n_records", "last_epoch"), [(1, 3)])


def test_training_log_round_trips_exactly(spark, tmp_path):
    examples = create_small_df(
        spark, [(1, 1.0), (0, 2.0), (1, 3.0)], "buy_label int, x1 double"
    )
    run = fit_descent(
        examples,
        DescentSettings(max_epochs=2000, learning_rate=0.5),
        Objective(("x1",)),
    )
    history = record_run(
        spark,
        run,
        str(tmp_path),
        {"descent": (1 / 3, 1.0, 0.5), "max_likelihood": (0.0, 1e-5, 0.25)},
    )
    logs = read_logs(spark, f"{tmp_path}/logs")

    parsed_df = epoch_records(logs).selectExpr(
        "epoch", "cost", "learning_rate", "weights[0] AS w1", "bias"
    )
    assert_rows(parsed_df, history.select(parsed_df.columns), rel=0, tol=0)
    assert_rows(
        logged_metrics(logs).drop("run_id"),
        [
            ("descent", 1 / 3, 1.0, 0.5, 0.5, 0.1, True),
            ("max_likelihood", 0.0, 1e-5, 0.25, 0.5, 0.1, True),
        ],
    )
    best_cost = float(np.min([epoch.cost for epoch in run.history]))
    assert_rows(
        run_summaries(logs).select("n_records", "best_cost", "stopped_early"),
        [(len(run.history), best_cost, True)],
    )


def test_writes_loss_curves_from_log_directory(spark, tmp_path):
    log_dir = tmp_path / "run_5" / "logs"
    log_dir.mkdir(parents=True)
    log_text = "\r\n".join(record(epoch, f"0.{9 - epoch}") for epoch in range(3))
    for name, text in {
        "run_7.txt": log_text,
        "run_8.txt": record(0),
        "a.txt": log_text,
        "b": log_text,
    }.items():
        (log_dir / name).write_text(text)
    build_loss_curves(spark, str(log_dir), f"{tmp_path}/curves")

    curves = spark.read.parquet(f"{tmp_path}/curves")
    assert_rows(curves.where("run_id = 7"), [(7, 2, 1, 0.8), (7, 3, 2, 0.7)])
    assert curves.select("run_id").distinct().count() == 3
