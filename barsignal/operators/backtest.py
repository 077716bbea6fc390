"""Backtest trading strategies from their signals."""

from pyspark.sql import DataFrame

from barsignal.functions.sql import project
from barsignal.operators.blocks import SeriesSpec
from barsignal.operators.series import (
    RunningAggregate,
    add_running_aggregates,
    combine_independent_steps,
)
from barsignal.operators.windows import lag_value

#: One equity curve per strategy and symbol.
STRATEGY_SERIES = SeriesSpec(keys=("strategy", "symbol"), order=("bar_time",))


def compute_equity_curves(
    signals: DataFrame, spec: SeriesSpec = STRATEGY_SERIES
) -> DataFrame:
    """Compute equity curves, starting at 1, from signals with a ``prediction`` and a positive ``adj_close``.

    Each signal executes at its row's price and the position is held until the next row: 1 is fully invested
    and 0 is cash, with no fees or interest. ``hold_equity`` is the buy-and-hold benchmark, and ``drawdown`` is
    the fractional decline of ``equity`` from its running peak.
    """
    lag_step = combine_independent_steps(
        lag_value("adj_close"), lag_value("prediction")
    )
    # Compound with log returns, whose running sums can be carried across the blocks of a long series.
    log_return = "if(past_prediction = 1, ln(adj_close) - ln(past_adj_close), 0D)"
    aggs = [
        RunningAggregate("log_equity", "sum", log_return),
        RunningAggregate("first_price", "first", "adj_close"),
    ]
    rows = add_running_aggregates(
        signals,
        spec,
        [lag_step],
        aggs,
        [RunningAggregate("log_peak", "max", "log_equity")],
    )
    return project(
        rows,
        *spec.row_key,
        "prediction",
        equity="exp(log_equity)",
        hold_equity="adj_close / first_price",
        drawdown="0 - expm1(log_equity - log_peak)",
    )
