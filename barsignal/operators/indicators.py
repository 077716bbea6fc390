"""Window steps that compute rolling technical indicators.

Each frame covers the latest ``period`` rows, including the current row, or fewer at the start of a series.
Nulls count towards the frame length but are excluded from its sums and counts. Run the steps with
``series.apply_window_steps``.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame

from barsignal.functions.indicators import relative_strength_index, positive_part
from barsignal.functions.numeric import difference
from barsignal.functions.sql import with_columns, project, quoted
from barsignal.operators.frames import total_column, add_rolling_totals
from barsignal.operators.series import WindowStep

#: The standard indicator periods, in rows.
PERIODS = (14, 30, 50, 200)


def rolling_mean(periods: Mapping[str, int]) -> WindowStep:
    """Return a step that adds ``mean<period>_<column>`` for each column and its period; null for an all-null frame."""

    def apply(df: DataFrame, window: str) -> DataFrame:
        totals_df = add_rolling_totals(
            df, window, periods.values(), *_mean_terms(periods)
        )
        return _select_output_columns(
            df,
            totals_df,
            {f"mean{n}_{column}": _mean(column, n) for column, n in periods.items()},
        )

    return WindowStep(apply, before=max(periods.values()) - 1)


def ma_ratio(column: str, period: int) -> WindowStep:
    """Return a step that adds ``ma<period>_<column>``, the moving average divided by the current value."""
    return combined_indicators(ma_columns=[column], periods=[period])


def rsi(column: str, period: int = 14) -> WindowStep:
    """Return a step that adds ``rsi<period>_<column>``, the relative strength index (RSI).

    It uses simple, unsmoothed means. It is null when the frame has no losses, and 0 when it has losses but no gains.
    """
    return combined_indicators(rsi_columns=[column], periods=[period])


def combined_indicators(
    ma_columns: Sequence[str] = (),
    rsi_columns: Sequence[str] = (),
    periods: Sequence[int] = PERIODS,
) -> WindowStep:
    """Return a step that computes ``ma_ratio`` and ``rsi`` for several columns and periods from shared rolling sums."""

    def apply(df: DataFrame, window: str) -> DataFrame:
        sums, counts = _mean_terms(ma_columns)
        lag_exprs = {
            f"_{column}_previous": f"lag({quoted(column)}) OVER ({window})"
            for column in rsi_columns
        }
        for column, lag_column in zip(rsi_columns, lag_exprs, strict=True):
            change = difference(quoted(column), quoted(lag_column))
            sums |= {
                f"{column}_rises": positive_part(change),
                f"{column}_falls": positive_part(f"-{change}"),
            }
        totals_df = add_rolling_totals(
            with_columns(df, lag_exprs), window, periods, sums, counts
        )

        indicators = {}
        for n in periods:
            for column in ma_columns:
                indicators[ma_name(column, n)] = (
                    f"try_divide({_mean(column, n)}, {quoted(column)})"
                )
            for column in rsi_columns:
                gains = total_column(f"{column}_rises", n)
                losses = total_column(f"{column}_falls", n)
                indicators[rsi_name(column, n)] = relative_strength_index(gains, losses)
        return _select_output_columns(df, totals_df, indicators)

    # RSI needs one extra preceding row to compute the first difference in the frame.
    return WindowStep(apply, before=max(periods) if rsi_columns else max(periods) - 1)


def ma_name(column: str, period: int) -> str:
    """Return the column name of a moving-average ratio."""
    return f"ma{period}_{column}"


def rsi_name(column: str, period: int) -> str:
    """Return the column name of a relative strength index."""
    return f"rsi{period}_{column}"


def _mean_terms(column_names: Collection[str]) -> tuple[dict[str, str], dict[str, str]]:
    """Return the sum expressions and count predicates needed to compute the columns' means."""
    sums = {f"{column}_sum": quoted(column) for column in column_names}
    return sums, {
        f"{column}_count": f"{quoted(column)} IS NOT NULL" for column in column_names
    }


def _mean(column: str, period: int) -> str:
    return f"try_divide({total_column(f'{column}_sum', period)}, {total_column(f'{column}_count', period)})"


def _select_output_columns(
    input_df: DataFrame, totals_df: DataFrame, exprs: Mapping[str, str]
) -> DataFrame:
    """Select the input columns and the given expressions, dropping temporary columns."""
    return project(
        totals_df, *(name for name in input_df.columns if name not in exprs), **exprs
    )
