"""Lag and lead window steps that compare a row with another at a fixed offset.

Offsets count rows, not days, and include rows with null values. A missing or null operand, or a
zero divisor, yields null. Run the steps with ``series.apply_window_steps``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from barsignal.functions.indicators import direction, negative_part, positive_part
from barsignal.functions.numeric import difference, relative_change
from barsignal.functions.sql import with_columns, quoted
from barsignal.operators.series import WindowStep


def lag_value(
    column: str, periods: int = 1, output_col: str | None = None
) -> WindowStep:
    """Add ``past_<column>``: the value ``periods`` rows earlier."""
    return _offset_step(
        column,
        -_require_positive(periods),
        lambda current, past: {output_col or f"past_{column}": past},
    )


def lead_value(
    column: str, periods: int = 1, output_col: str | None = None
) -> WindowStep:
    """Add ``future_<column>``: the value ``periods`` rows later."""
    return _offset_step(
        column,
        _require_positive(periods),
        lambda current, future: {output_col or f"future_{column}": future},
    )


def first_difference(column: str, output_col: str | None = None) -> WindowStep:
    """Add ``<column>_diff``: the current value minus the previous row's value."""
    return _offset_step(
        column,
        -1,
        lambda current, past: {
            output_col or f"{column}_diff": difference(current, past)
        },
    )


def pct_change(
    column: str, periods: int = 1, output_col: str | None = None
) -> WindowStep:
    """Add ``<column>_pct<periods>``: the fractional change from ``periods`` rows earlier."""
    output_col = output_col or f"{column}_pct{periods}"
    return _offset_step(
        column,
        -_require_positive(periods),
        lambda current, past: {output_col: relative_change(current, past)},
    )


def forward_return(
    column: str, horizon: int = 5, output_col: str | None = None
) -> WindowStep:
    """Add ``<column>_fwd<horizon>``: the fractional change over the next ``horizon`` rows."""
    output_col = output_col or f"{column}_fwd{horizon}"
    return _offset_step(
        column,
        _require_positive(horizon),
        lambda current, future: {output_col: relative_change(future, current)},
    )


def direction_label(
    forward_return_column: str, output_col: str = "buy_label"
) -> WindowStep:
    """Add ``buy_label``: 1 if the forward return is positive, 0 if it is zero or negative."""
    return WindowStep(
        lambda df, window: with_columns(
            df, {output_col: direction(quoted(forward_return_column))}
        )
    )


def gain_loss(
    column: str, gain_col: str = "up_change", loss_col: str = "down_change"
) -> WindowStep:
    """Split the difference from the previous row into its positive (gain) and negative (loss) parts."""

    def split_change(current: str, past: str) -> dict[str, str]:
        change = difference(current, past)
        return {gain_col: positive_part(change), loss_col: negative_part(change)}

    return _offset_step(column, -1, split_change)


def past_warmup(warmup_rows: int = 200, output_col: str = "past_warmup") -> WindowStep:
    """Add ``past_warmup``: whether at least ``warmup_rows`` rows precede the current row in its series."""
    return WindowStep(
        lambda df, window: with_columns(
            df, {output_col: f"row_number() OVER ({window}) > {warmup_rows}"}
        ),
        before=warmup_rows,
    )


def _offset_step(
    column: str, offset: int, build_exprs: Callable[[str, str], dict[str, str]]
) -> WindowStep:
    """Build a step adding ``build_exprs(current value, offset value)``. Positive offsets lead, negative ones lag."""
    current_expr = quoted(column)
    offset_expr = (
        f"lead({current_expr}, {offset})"
        if offset > 0
        else f"lag({current_expr}, {-offset})"
    )

    def apply(df: DataFrame, window: str) -> DataFrame:
        df = with_columns(df, {"_other": f"{offset_expr} OVER ({window})"})
        return with_columns(df, build_exprs(current_expr, "_other"), drop=["_other"])

    return WindowStep(apply, before=max(-offset, 0), after=max(offset, 0))


def _require_positive(offset: int) -> int:
    if offset < 1:
        raise ValueError(f"an offset must be at least one row, not {offset}")
    return offset
