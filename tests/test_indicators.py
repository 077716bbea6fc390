"""Tests for returns, labels and indicators on individual time series."""

import random

import pytest

from barsignal.operators.blocks import SeriesSpec
from barsignal.operators.indicators import (
    combined_indicators,
    ma_ratio,
    rolling_mean,
    rsi,
)
from barsignal.operators.series import apply_window_steps
from barsignal.operators.windows import (
    direction_label,
    first_difference,
    forward_return,
    gain_loss,
    pct_change,
)
from barsignal.small_tables import create_small_df
from tests.brute_force import rolling_means, relative_strength_indexes
from tests.support import assert_rows, collect_column, day, is_close


def compute_indicators(spark, values, *steps, value_type="double"):
    """Apply the window steps to a single series with ``values`` in column ``p``."""
    rows = [("A", day(i), value) for i, value in enumerate(values)]
    df = create_small_df(
        spark, rows, f"symbol string, bar_time timestamp_ntz, p {value_type}"
    )
    return apply_window_steps(df, SeriesSpec(), *steps)


def test_indicators_match_hand_computed_values(spark):
    prices = [10, 12, 11, 11, 14, 15, 13, 12, 9]
    volumes = [100, 200, 200, 0, 50, 100, 50, 150, 300]
    rows = [
        ("A", day(i * i), float(p), v) for i, (p, v) in enumerate(zip(prices, volumes))
    ]
    rows += [("a", day(i), 1000.0 - i, 7) for i in range(70)]
    bars = create_small_df(
        spark, rows[::-1], "symbol string, bar_time timestamp_ntz, p double, v bigint"
    )
    steps = (
        pct_change("p"),
        ma_ratio("p", 3),
        rsi("p", 3),
        pct_change("v"),
        ma_ratio("v_pct1", 3),
    )
    result = apply_window_steps(
        bars, SeriesSpec(), *steps, forward_return("p", 1), direction_label("p_fwd1")
    )

    expected = {
        "p_pct1": [None, 0.2, -1 / 12, 0, 3 / 11, 1 / 14, -2 / 15, -1 / 13, -0.25],
        "ma3_p": [1, 11 / 12, 1, 34 / 33, 6 / 7, 8 / 9, 14 / 13, 10 / 9, 34 / 27],
        "rsi3_p": [None, None, 200 / 3, 200 / 3, 75, None, 200 / 3, 25, 0],
        "v_pct1": [None, 1, 0, -1, None, 1, -0.5, 2, 1],
        "ma3_v_pct1": [None, 1, None, 0, None, 0, -0.5, 5 / 12, 5 / 6],
        "buy_label": [1, 0, 0, 1, 1, 0, 0, 0, None],
    }
    assert set(result.columns) == {*bars.columns, *expected, "p_fwd1"}
    assert_rows(
        result.where("symbol = 'A'").select("bar_time", *expected),
        list(zip([day(i * i) for i in range(9)], *expected.values())),
    )


def test_indicators_match_brute_force_across_window_sizes(spark):
    rng = random.Random(5)
    values = [None if rng.random() < 0.1 else rng.uniform(1, 9) for _ in range(700)]
    periods = [1, 2, 10, 16, 17, 20, 49, 50, 51, 73, 200, 250, 251, 617, 1300]
    result = (
        compute_indicators(spark, values, combined_indicators(["p"], ["p"], periods))
        .toArrow()
        .sort_by("bar_time")
    )
    for n in periods:
        ratios = [
            value and mean / value
            for value, mean in zip(values, rolling_means(values, n))
        ]
        assert is_close(result[f"ma{n}_p"].to_pylist(), ratios)
        assert is_close(
            result[f"rsi{n}_p"].to_pylist(), relative_strength_indexes(values, n)
        )


def test_rolling_mean_is_null_only_when_window_is_all_null(spark):
    result = compute_indicators(
        spark, [None, 4.0, None, None, -2.0], rolling_mean({"p": 2})
    )
    assert collect_column(result, "mean2_p") == [None, 4.0, 4.0, None, -2.0]


def test_outlier_has_no_effect_after_leaving_window(spark):
    result = compute_indicators(
        spark, [0.25, 1e300] + [0.25] * 260, rolling_mean({"p": 200}), rsi("p", 200)
    )
    assert set(collect_column(result, "mean200_p")[201:]) == {0.25}
    assert set(collect_column(result, "rsi200_p")[202:]) == {None}


def test_gain_loss_propagates_null_prices(spark):
    result = compute_indicators(spark, [1.0, 3.0, None, 2.0, 1.5, 1.5], gain_loss("p"))
    assert collect_column(result, "up_change") == [None, 2.0, None, None, 0.0, 0.0]
    assert collect_column(result, "down_change") == [None, 0.0, None, None, -0.5, 0.0]


def test_bigint_difference_avoids_overflow_and_precision_loss(spark):
    result = compute_indicators(
        spark,
        [2**63 - 1, 2**63 - 2, -(2**63)],
        first_difference("p"),
        value_type="bigint",
    )
    assert collect_column(result, "p_diff") == [None, -1.0, -(2.0**64)]


def test_indicators_are_scale_invariant_and_have_no_lookahead(spark):
    values = [float(v) for v in random.Random(6).choices(range(1, 50), k=120)]
    indicators = combined_indicators(["p"], ["p"], [14, 50])
    result = compute_indicators(
        spark, [8 * v for v in values] + [1e9, None], indicators
    ).where(f"bar_time < '{day(120)}'")
    assert_rows(
        result.drop("p"), compute_indicators(spark, values, indicators).drop("p")
    )


def test_supports_special_characters_in_column_names(spark):
    df = create_small_df(
        spark, [(1, 2.0), (2, 4.0), (3, 3.0)], "`the day` int, `5d.close``s` double"
    )
    result = apply_window_steps(
        df,
        SeriesSpec(keys=(), order=("the day",)),
        ma_ratio("5d.close`s", 2),
        rsi("5d.close`s", 2),
    )
    assert_rows(
        result, [(1, 2.0, 1.0, None), (2, 4.0, 0.75, None), (3, 3.0, 3.5 / 3, 200 / 3)]
    )


def test_rejects_zero_length_window(spark):
    with pytest.raises(ValueError, match="at least one row"):
        compute_indicators(spark, [1.0], rsi("p", 0))
