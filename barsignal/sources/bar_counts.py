"""Look up the stored bars around a change without scanning each symbol's full history."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barsignal.folders import materialize
from barsignal.functions.sql import with_columns, project, aggregate_by
from barsignal.sources.keyed_table import (
    BY_MONTH,
    PARTITION_COLUMN,
    KeyedTable,
    Partitioning,
)

_SYMBOL_MONTH = ["symbol", "month"]


class BarCounts:
    """Tracks bar counts per symbol and month for a table partitioned ``BY_MONTH``.

    Window frames are row-based, so these counts are needed to find which months hold a symbol's last 200 bars.
    """

    def __init__(self, spark: SparkSession, path: str):
        by_year = Partitioning("month", "month DIV 12")
        self._counts = KeyedTable(
            spark,
            path,
            "symbol string, month int, n_bars bigint",
            _SYMBOL_MONTH,
            None,
            by_year,
        )

    def start(self, commit_number: int, bars: DataFrame) -> DataFrame:
        """Initialize the counts from all bars as of ``commit_number`` and return their ``SeriesSpec.sizes``."""
        self._counts.write_snapshot(commit_number, _count_monthly_bars(bars))
        return _to_series_sizes(self._counts.read(commit_number))

    def around_changes(
        self,
        commit_number: int,
        bars: KeyedTable,
        context_rows: int,
        select_columns: Callable[[DataFrame], DataFrame],
    ) -> tuple[DataFrame, DataFrame]:
        """Update the counts for a commit to ``bars``, and return the bars around its changes and their series sizes.

        The bars are materialized in a scratch table with the columns chosen by ``select_columns``. They cover
        whole months, with at least ``context_rows`` bars on either side of each change.
        Must be called for every commit, in order.
        """
        changed_months = materialize(
            _count_monthly_bars(bars.written_by(commit_number)).drop("n_bars"),
            "changed-months",
        )
        previous_counts = self._counts.read(as_of=commit_number - 1).join(
            changed_months, "symbol", "semi"
        )
        affected_months = _find_affected_months(
            previous_counts.join(
                with_columns(changed_months, {"is_changed": "true"}),
                _SYMBOL_MONTH,
                "full",
            ),
            context_rows,
        )

        context_bars = bars.read(
            commit_number,
            within=project(affected_months, "symbol", **{PARTITION_COLUMN: "month"}),
        )
        context_bars = materialize(select_columns(context_bars), "changed-series")
        counts = materialize(_count_monthly_bars(context_bars), "changed-series-counts")
        self._counts.write_changes(
            commit_number, counts.join(changed_months, _SYMBOL_MONTH, "semi")
        )
        return context_bars, _to_series_sizes(counts)


def _find_affected_months(months: DataFrame, context_rows: int) -> DataFrame:
    """Return the changed months and any month separated from one by fewer than ``context_rows`` bars."""
    asc_window, desc_window = (
        f"OVER (PARTITION BY symbol ORDER BY month {direction})"
        for direction in ("ASC", "DESC")
    )
    months = with_columns(
        months, {"unchanged_so_far": f"sum(if(is_changed, 0, n_bars)) {asc_window}"}
    )
    count_at_change = "if(is_changed, unchanged_so_far, NULL)"
    gap_exprs = {
        "since_change": f"unchanged_so_far - n_bars - max({count_at_change}) {asc_window}",
        "until_change": f"min({count_at_change}) {desc_window} - unchanged_so_far",
    }
    return with_columns(months, gap_exprs).where(
        f"is_changed OR least(since_change, until_change) < {context_rows}"
    )


def _count_monthly_bars(bars: DataFrame) -> DataFrame:
    return aggregate_by(
        with_columns(bars, {"month": BY_MONTH.formula}),
        _SYMBOL_MONTH,
        {"n_bars": "count(*)"},
    )


def _to_series_sizes(counts: DataFrame) -> DataFrame:
    return project(counts, "symbol", n_rows="n_bars")
