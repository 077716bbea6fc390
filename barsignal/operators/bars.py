"""Price bars: cleaning, previews, data quality checks and daily resampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barsignal.functions.calendar import day_of
from barsignal.functions.numeric import finite_or_null, is_finite
from barsignal.functions.sql import (
    all_not_null,
    column_list,
    columns,
    with_columns,
    project,
    aggregate_by,
)
from barsignal.operators.blocks import SeriesSpec
from barsignal.operators.rollups import roll_up
from barsignal.operators.versions import get_latest_versions

PRICES = ("open_price", "high_price", "low_price", "close_price", "adj_close")
BAR_VALUES = (*PRICES, "volume")
BAR_KEY = ("symbol", "bar_time")

#: Raw bars form one series per symbol, deduplicated by keeping the highest ``bar_id`` for each bar.
BAR_SERIES = SeriesSpec(keys=("symbol",), order=("bar_time",), version="bar_id")


def nullify_non_finite_prices(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with null, which all indicators skip."""
    return with_columns(
        bars,
        {price: finite_or_null(price) for price in PRICES if price in bars.columns},
    )


def deduplicate_bars(bars: DataFrame, version_col: str = "bar_id") -> DataFrame:
    """Return the latest version of each bar, dropping rows with a null ``bar_time``."""
    return get_latest_versions(bars.where("bar_time IS NOT NULL"), BAR_KEY, version_col)


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any column, or in any of ``subset``. Infinite values are kept."""
    return df.na.drop(subset=subset)


def preview(df: DataFrame, order_by: Sequence[str], rows: int = 20) -> DataFrame:
    """Return the first rows in the given order, numbered as ``row_no``. Rows with a null sort key are skipped."""
    top_rows = df.where(all_not_null(order_by)).orderBy(*columns(order_by)).limit(rows)
    numbered = with_columns(
        top_rows, {"row_no": f"row_number() OVER (ORDER BY {column_list(order_by)})"}
    )
    return project(numbered, "row_no", *df.columns)


def build_quality_report(bars: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Reconcile input row counts and count data quality issues per symbol.

    ``n_rows`` is the sum of duplicate rows, versions with a null timestamp, superseded versions and ``n_bars``.
    A bar is incomplete if any price is null or non-finite, or its volume is null. It is implausible if it is
    complete but has a non-positive price, a negative volume or a high below the low.
    """
    is_complete = " AND ".join([*map(is_finite, PRICES), "volume IS NOT NULL"])
    is_invalid = (
        f"least({column_list(PRICES)}) <= 0 OR volume < 0 OR high_price < low_price"
    )
    flags = {
        "incomplete": f"NOT ({is_complete})",
        "implausible": f"{is_complete} AND ({is_invalid})",
        "late": f"received_at > bar_time + INTERVAL {late_after_hours} HOURS",
    }
    version_aggs = {"n_rows": "count(*)"} | {flag: f"bool_or({flag})" for flag in flags}
    bar_aggs = {"n_rows": "sum(n_rows)", "n_versions": "count(*)"} | {
        f: f"max_by({f}, bar_id)" for f in flags
    }
    version_key = [*BAR_KEY, "bar_id"]
    bar_stats = roll_up(
        project(bars, *version_key, **flags),
        [(version_key, version_aggs), (BAR_KEY, bar_aggs)],
    )
    return aggregate_by(
        bar_stats,
        ["symbol"],
        {
            "n_rows": "sum(n_rows)",
            "n_repeats": "sum(n_rows - n_versions)",
            "n_no_time": "sum(if(bar_time IS NULL, n_versions, 0))",
            "n_superseded": "sum(if(bar_time IS NULL, 0, n_versions - 1))",
            "n_bars": "count(bar_time)",
            **{
                f"n_{flag}": f"count_if(bar_time IS NOT NULL AND {flag})"
                for flag in flags
            },
            "first_time": "min(bar_time)",
            "last_time": "max(bar_time)",
        },
    )


def resample_daily(bars: DataFrame) -> DataFrame:
    """Resample to one bar per symbol and calendar day, ignoring nulls independently in each column."""

    def endpoint_price_expr(agg_func: str, price_col: str) -> str:
        return f"{agg_func}({price_col}, if({price_col} IS NULL, NULL, bar_time))"

    dated_bars = with_columns(
        nullify_non_finite_prices(deduplicate_bars(bars)),
        {"bar_date": day_of("bar_time")},
    )
    return aggregate_by(
        dated_bars,
        ["symbol", "bar_date"],
        {
            "n_bars": "count(*)",
            "open_price": endpoint_price_expr("min_by", "open_price"),
            "high_price": "max(high_price)",
            "low_price": "min(low_price)",
            "close_price": endpoint_price_expr("max_by", "close_price"),
            "adj_close": endpoint_price_expr("max_by", "adj_close"),
            # Sum as decimal so that overflow gives null only if the final total exceeds 64 bits, in any row order.
            "volume": "try_cast(sum(CAST(volume AS decimal(19, 0))) AS bigint)",
        },
    )
