"""Tests for prediction evaluation metrics and signal summaries."""

from dataclasses import replace

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from barsignal.functions.metrics import BUY_METRICS
from barsignal.operators import versions
from barsignal.operators.bars import BAR_KEY
from barsignal.operators.blocks import SeriesSpec
from barsignal.operators.calls import SIGNAL_SERIES, daily_top_buys, find_signal_runs
from barsignal.operators.evaluation import (
    SIGNAL_KEY,
    align_predictions,
    binary_metrics,
    current_calls,
    current_labels,
    compute_class_metrics,
    rolling_f1,
    sweep_thresholds,
)
from barsignal.operators.series import apply_window_steps
from barsignal.plans import evaluation, evaluation_sql
from barsignal.small_tables import create_small_df
from barsignal.sources.tables import SCHEMAS, read_table
from tests.support import NAN, assert_matches_sql, assert_rows, day


def create_predictions_df(spark, tp, fp, fn, tn):
    rows = [(1, 1)] * tp + [(1, 0)] * fp + [(0, 1)] * fn + [(0, 0)] * tn
    return create_small_df(spark, rows, "prediction int, buy_label int")


@pytest.mark.parametrize(
    ("counts", "scores"),
    [
        ((6, 2, 4, 9), (0.75, 0.6, 2 / 3)),
        ((3, 2, 0, 0), (0.6, 1, 0.75)),
        ((0, 0, 3, 1), (0, 0, 0)),
        ((0, 2, 3, 0), (0, 0, 0)),
        ((0, 0, 0, 0), (0, 0, 0)),
    ],
)
def test_precision_recall_and_f1(spark, counts, scores):
    assert_rows(
        binary_metrics(create_predictions_df(spark, *counts)),
        [(sum(counts), *counts, *scores)],
    )


def test_per_class_metrics_match_spark_ml(spark):
    predictions = create_predictions_df(spark, 6, 2, 4, 9)
    evaluator_df = predictions.selectExpr(
        "double(prediction) AS prediction", "double(buy_label) AS label"
    )
    for row in compute_class_metrics(predictions).collect():
        expected = [
            MulticlassClassificationEvaluator(
                metricName=name, metricLabel=row.class_label
            ).evaluate(evaluator_df)
            for name in ("precisionByLabel", "recallByLabel", "fMeasureByLabel")
        ]
        assert row[-3:] == pytest.approx(expected)


def test_invalid_latest_version_does_not_fall_back_to_older_version(spark):
    signals = [
        (1, "m", "A", day(0), 0.5, 1, day(0)),
        (2, "m", "A", day(0), 0.5, None, day(0)),
    ]
    signals += [
        (3, "m", "A", day(1), 0.5, 1, day(0)),
        (4, "m", "A", day(2), None, 0, day(0)),
    ] * 2
    examples = [
        (1, "A", day(0), 1, []),
        (2, "A", day(1), 1, []),
        (3, "A", day(1), -1, []),
        (4, "A", day(2), 1, None),
    ]
    aligned_df = align_predictions(
        current_calls(create_small_df(spark, signals, SCHEMAS["issued_signals"])),
        current_labels(
            create_small_df(spark, examples * 2, SCHEMAS["labeled_examples"])
        ),
    )
    assert_rows(aligned_df.select("signal_id", "example_id"), [(4, 4)])


@pytest.mark.parametrize(
    ("join_on", "hot_rows"), [(SIGNAL_KEY, 100), (BAR_KEY, 100), (BAR_KEY, 3)]
)
def test_signals_partitioned_by_join_key_preserve_nulls_and_are_deduplicated(
    spark, monkeypatch, join_on, hot_rows
):
    monkeypatch.setattr(versions, "HOT_KEY_ROWS", hot_rows)
    latest_rows = [
        (2, "m", "A", day(0), 0),
        (4, None, "A", day(0), 1),
        (6, "m", None, day(0), None),
        (8, "m", "A", None, 1),
    ]
    superseded_rows = [(signal_id - 1, *key, -1) for signal_id, *key, _ in latest_rows]
    null_id_rows = [(None, "m", "A", day(0), 1), (None, "m", "a", day(0), 1)]
    schema = "signal_id bigint, model_name string, symbol string, bar_time timestamp_ntz, prediction int"
    signals = create_small_df(
        spark, (superseded_rows + latest_rows + null_id_rows) * 2, schema
    )
    for join_keys in (join_on, ()):
        assert_rows(
            current_calls(signals, join_keys),
            [*latest_rows, (None, "m", "a", day(0), None)],
        )
        assert_rows(current_calls(signals.limit(0), join_keys), [])


def test_threshold_sweep_predicts_sell_at_threshold_and_breaks_ties_by_lowest_threshold(
    spark,
):
    predictions = create_small_df(
        spark,
        [(0.35, 0), (0.9, 1), (NAN, 1), (1.2, 0)],
        "probability double, buy_label int",
    )
    result = sweep_thresholds(predictions, percents=[90, 30, 50, 35]).drop(*BUY_METRICS)
    assert_rows(
        result,
        [
            (30, 1, 1, 0, 0, False),
            (35, 1, 0, 0, 1, True),
            (50, 1, 0, 0, 1, False),
            (90, 0, 0, 1, 1, False),
        ],
    )


@pytest.mark.parametrize("block_rows", [1, 9])
def test_signal_runs_span_block_boundaries(spark, awkward_dir, block_rows):
    result = find_signal_runs(
        read_table(spark, awkward_dir, "issued_signals"),
        replace(SIGNAL_SERIES, block_rows=block_rows),
    )
    assert_matches_sql(result, evaluation_sql.PREDICTION_STREAKS, awkward_dir)


def test_rolling_f1_spans_block_boundaries(spark, awkward_dir):
    spec = SeriesSpec(keys=("model_name", "symbol"), block_rows=20)
    result = apply_window_steps(
        evaluation.align_predictions(spark, awkward_dir), spec, rolling_f1(50)
    )
    assert_matches_sql(
        result.select(*spec.row_key, "n_pairs", "buy_f1"),
        evaluation_sql.ROLLING_F1,
        awkward_dir,
    )


def test_top_buys_use_the_last_row_of_the_day_and_break_ties_by_symbol(spark):
    rows = [
        ("b", day(0), 1.0),
        ("B", day(0), 1.0),
        ("c", day(0), 0.5),
        ("A", day(0.1), 9.0),
        ("A", day(0.2), -1.0),
    ]
    rows = create_small_df(
        spark, rows, "symbol string, bar_time timestamp_ntz, x1 double"
    )
    models = create_small_df(
        spark, [(1, "m", [1.0], 0.0, None)], SCHEMAS["saved_models"]
    )
    assert_rows(
        daily_top_buys(rows, models, top=2, features=["x1"]).select(
            "buy_rank", "symbol"
        ),
        [(1, "B"), (2, "b")],
    )
