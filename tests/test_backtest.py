"""Tests for equity curves, ranking scores and purged splits against hand-computed results."""

from dataclasses import replace

import pytest

from barsignal.operators.backtest import STRATEGY_SERIES, compute_equity_curves
from barsignal.operators.blocks import SeriesSpec
from barsignal.operators.evaluation import ranking_scores
from barsignal.operators.splits import chronological_split, mark_purged_rows
from barsignal.small_tables import create_small_df
from tests.support import assert_rows, collect_column


@pytest.mark.parametrize("block_rows", [None, 2])
def test_buy_signal_earns_next_bar_return(spark, block_rows):
    rows = [
        ("s", "A", time, *signal)
        for time, signal in enumerate(
            [(10, 1), (20, 1), (5, 0), (50, 1), (100, 0), (1, 1)]
        )
    ]
    signals = create_small_df(
        spark,
        rows,
        "strategy string, symbol string, bar_time int, adj_close double, prediction int",
    )
    curves = compute_equity_curves(
        signals, replace(STRATEGY_SERIES, block_rows=block_rows)
    )
    assert collect_column(curves, "equity") == pytest.approx([1, 2, 0.5, 0.5, 1, 1])
    assert collect_column(curves, "hold_equity") == [1, 2, 0.5, 5, 10, 0.1]
    assert collect_column(curves, "drawdown") == pytest.approx(
        [0, 0, 0.75, 0.75, 0.5, 0.5]
    )


@pytest.mark.parametrize("block_rows", [1000, 1])
def test_auc_gives_ties_half_credit_and_is_null_for_single_class(spark, block_rows):
    rows = [
        ("mixed", p, label)
        for p, label in [
            (0.9, 1),
            (0.8, 0),
            (0.5, 1),
            (0.5, 0),
            (-0.0, 0),
            (0.0, 0),
            (1.5, 1),
        ]
    ]
    rows += [
        ("constant", 0.3, 1),
        ("constant", 0.3, 0),
        ("buys", 0.1, 1),
        ("sells", 0.1, 0),
        ("none", None, 1),
    ]
    predictions = create_small_df(
        spark, rows, "model_name string, probability double, buy_label int"
    )
    assert_rows(
        ranking_scores(predictions, ["model_name"], block_rows),
        [
            ("mixed", 2, 4, 6.5 / 8, 0.75),
            ("constant", 1, 1, 0.5, 0.5),
            ("buys", 1, 0, None, 1.0),
            ("sells", 0, 1, None, None),
        ],
    )


def test_purging_marks_last_train_rows_and_preserves_test_set(spark):
    rows = [
        (length, time, time + 5) for length in (100, 5, 1) for time in range(length)
    ]
    split_df = chronological_split(
        create_small_df(spark, rows, "symbol int, bar_time int, label_time int"),
        SeriesSpec(),
    )
    assert_rows(
        mark_purged_rows(split_df, SeriesSpec())
        .groupBy("symbol", "split_name")
        .count(),
        [
            (100, "train", 74),
            (100, "purged", 5),
            (100, "test", 21),
            (5, "purged", 3),
            (5, "test", 2),
            (1, "test", 1),
        ],
    )
