"""Ordered window computations over many series of any length.

Computations are expressed as *steps* (see ``windows`` and ``indicators``). Each step declares its lookback
and lookahead, so any chain of steps shares one shuffle and one sort, even for long series::

    apply_window_steps(bars, spec, pct_change("adj_close", 5), rsi("adj_close", 14))
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignal.folders import materialize
from barsignal.functions.sql import (
    all_not_null,
    column_list,
    with_columns,
    project,
    quoted,
    aggregate_by,
)
from barsignal.operators.blocks import (
    BLOCK_COL,
    OWNED_COL,
    SeriesSpec,
    find_long_series,
    split_into_blocks,
)
from barsignal.operators.lookups import Lookup
from barsignal.operators.versions import get_latest_versions

_DUMMY_SERIES_KEY = "_series"
_LAYOUT_COLUMNS = (_DUMMY_SERIES_KEY, BLOCK_COL, OWNED_COL)

# Up to this limit (spark.sql.optimizer.windowGroupLimitThreshold), Spark also filters by rank before the shuffle.
_MAX_RANK_LIMIT = 1000
_ROWS_PER_TAIL_SAMPLE = 16

# How to merge a block's running aggregate with the carry-over from earlier blocks (null for the first block).
_CARRY_RULES = {
    "sum": "{own} + coalesce({carried}, 0)",
    "max": "greatest({own}, {carried})",
    "first": "coalesce({carried}, {own})",
}


@dataclass(frozen=True)
class WindowStep:
    """A window transformation that adds columns without adding, dropping or reordering rows.

    Attributes:
        apply: Takes a DataFrame and a SQL window clause, and returns the DataFrame with the new columns.
        before: Lookback, the number of preceding rows a value may depend on.
        after: Lookahead, the number of following rows a value may depend on.
    """

    apply: Callable[[DataFrame, str], DataFrame]
    before: int = 0
    after: int = 0


class RunningAggregate(NamedTuple):
    """A column ``name`` holding the cumulative 'sum', 'max' or 'first' of a non-null ``value`` within a series."""

    name: str
    function: str
    value: str


def combine_independent_steps(*steps: WindowStep) -> WindowStep:
    """Combine steps that don't read each other's columns into one with their maximum lookback and lookahead."""
    return WindowStep(
        partial(_apply_steps, steps),
        max(step.before for step in steps),
        max(step.after for step in steps),
    )


def apply_window_steps(
    df: DataFrame, spec: SeriesSpec, *steps: WindowStep
) -> DataFrame:
    """Apply the steps in order, returning one row per series and position with the added columns."""
    blocks = split_into_blocks(
        *_ensure_series_keys(df, spec), *_get_window_extent(steps)
    )
    return (
        _apply_steps(steps, blocks.rows, blocks.window)
        .where(OWNED_COL)
        .drop(*_LAYOUT_COLUMNS)
    )


def add_running_aggregates(
    df: DataFrame,
    spec: SeriesSpec,
    steps: Sequence[WindowStep],
    *stages: Sequence[RunningAggregate],
) -> DataFrame:
    """Apply the steps as in ``apply_window_steps``, then add running aggregates stage by stage.

    Each stage may read the columns of earlier stages. Long series are aggregated per block, and each
    block is then merged with the carry-over from the preceding blocks.
    """
    df, spec = _ensure_series_keys(df, spec)
    blocks = split_into_blocks(df, spec, *_get_window_extent(steps))
    rows = _apply_steps(steps, blocks.rows, blocks.window).where(OWNED_COL)
    block_keys = [*spec.keys, BLOCK_COL]
    prior_blocks_window = f"PARTITION BY {column_list(spec.keys)} ORDER BY {BLOCK_COL} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    for stage in stages:
        running_exprs = {
            agg.name: f"{agg.function}({agg.value}) OVER ({blocks.window} ROWS UNBOUNDED PRECEDING)"
            for agg in stage
        }
        rows = with_columns(rows, running_exprs)
        if blocks.has_long_series:
            block_end_exprs = {
                agg.name: f"max_by({agg.name}, {spec.position})" for agg in stage
            }
            carry_exprs = {
                f"_carried_{agg.name}": f"{agg.function}({agg.name}) OVER ({prior_blocks_window})"
                for agg in stage
            }
            # Safe to broadcast: one row per block of a long series, bounded by MAX_BLOCKS and MAX_HOT_KEYS.
            carry_df = project(
                aggregate_by(
                    rows.where(f"{BLOCK_COL} IS NOT NULL"), block_keys, block_end_exprs
                ),
                *block_keys,
                **carry_exprs,
            )
            merge_exprs = {
                agg.name: _CARRY_RULES[agg.function].format(
                    own=agg.name, carried=carry_col
                )
                for agg, carry_col in zip(stage, carry_exprs)
            }
            rows = project(
                with_columns(
                    rows.join(F.broadcast(carry_df), block_keys, "left"), merge_exprs
                ),
                *rows.columns,
            )
    return rows.drop(*_LAYOUT_COLUMNS)


def add_row_numbers(
    df: DataFrame,
    spec: SeriesSpec,
    *steps: WindowStep,
    keep: str = "true",
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Apply the steps as in ``apply_window_steps``, filter by ``keep`` and number the remaining rows.

    Adds ``row_no``, starting at 1 in each series, and ``series_rows``, the series' row count after filtering.
    Long series are materialized so that the steps run only once. To make that cheaper, pass the non-key
    columns you need as ``only``.
    """
    df, spec = _ensure_series_keys(df, spec)
    blocks = split_into_blocks(df, spec, *_get_window_extent(steps))
    filtered_df = _apply_steps(steps, blocks.rows, blocks.window).where(
        f"{OWNED_COL} AND ({keep})"
    )
    if only is not None:
        filtered_df = project(filtered_df, *spec.row_key, *only, BLOCK_COL)
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    rows = with_columns(
        filtered_df,
        {
            "row_no": f"bigint(row_number() OVER ({blocks.window}))",
            "series_rows": f"count(*) OVER ({blocks.window} {unbounded_frame})",
        },
    )
    output_cols = [name for name in rows.columns if name not in _LAYOUT_COLUMNS]
    if not blocks.has_long_series:
        return project(rows, *output_cols)

    long_series_df = materialize(
        rows.where(f"{BLOCK_COL} IS NOT NULL").drop("series_rows"), "long-series"
    )
    # Safe to broadcast: one row per block of a long series, bounded by MAX_BLOCKS and MAX_HOT_KEYS.
    long_series_df = long_series_df.join(
        F.broadcast(_compute_block_offsets(long_series_df, spec)),
        [*spec.keys, BLOCK_COL],
    )
    long_series_df = with_columns(
        long_series_df,
        {"row_no": "row_no + _rows_before", "series_rows": "_series_rows"},
    )
    return project(rows.where(f"{BLOCK_COL} IS NULL"), *output_cols).unionByName(
        project(long_series_df, *output_cols)
    )


def drop_warmup_rows(df: DataFrame, spec: SeriesSpec, rows: int = 200) -> DataFrame:
    """Add ``row_no`` and drop the first ``rows`` rows of each series."""
    return add_row_numbers(df, spec).where(f"row_no > {rows}").drop("series_rows")


def get_last_rows(df: DataFrame, spec: SeriesSpec, n: int) -> DataFrame:
    """Return the last ``n`` rows of each series, without shuffling a whole long series into one partition."""
    if n > _MAX_RANK_LIMIT:
        return (
            add_row_numbers(df, spec)
            .where(f"row_no > series_rows - {n}")
            .drop("row_no", "series_rows")
        )

    rows, spec = _ensure_series_keys(df.where(all_not_null(spec.order)), spec)
    if spec.version and (long_series := find_long_series(rows, spec)):
        # Deduplicate first: all versions of a row share a rank, so the rank filter below wouldn't limit them.
        deduplicated_df = get_latest_versions(
            _prefilter_tail(long_series.only(rows), spec, n), spec.row_key, spec.version
        )
        rows = long_series.without(rows).unionByName(deduplicated_df)
    descending_order = ", ".join(f"{quoted(name)} DESC" for name in spec.order)
    rank_from_end = f"dense_rank() OVER (PARTITION BY {column_list(spec.keys)} ORDER BY {descending_order})"
    rows = with_columns(rows, {"_from_end": rank_from_end}).where(f"_from_end <= {n}")
    if spec.version:
        rows = get_latest_versions(rows, spec.row_key, spec.version)
    return project(rows, *df.columns)


def compute_last_row(df: DataFrame, spec: SeriesSpec, *steps: WindowStep) -> DataFrame:
    """Return the last row of each series with the steps' columns, computed from only the trailing rows."""
    if spec.block_rows is not None:
        df = get_last_rows(df, spec, required_trailing_rows(steps))
        spec = replace(spec, version=None, block_rows=None)
    flag_last_row = WindowStep(
        lambda rows, window: with_columns(
            rows, {"_last": f"lead(false, 1, true) OVER ({window})"}
        )
    )
    return (
        apply_window_steps(df, spec, flag_last_row, *steps).where("_last").drop("_last")
    )


def recompute_affected_rows(
    df: DataFrame, changes_df: DataFrame, spec: SeriesSpec, *steps: WindowStep
) -> DataFrame:
    """Recompute the rows of ``apply_window_steps`` whose values may differ after an upsert.

    ``df`` holds the series after the upsert, and ``changes_df`` the keys and positions that changed.
    Unchanged series are skipped. In the others, only rows with a change in their lookback or lookahead
    are recomputed. For long series, only the blocks containing such rows are shuffled.
    """
    (df, _), (changes_df, spec) = _ensure_series_keys(df, spec), _ensure_series_keys(
        changes_df.where(all_not_null(spec.order)), spec
    )
    lookback, lookahead = _get_window_extent(steps)
    affected_series_df = Lookup(
        project(changes_df, *spec.keys).distinct(), spec.keys
    ).attach(df)
    blocks = split_into_blocks(
        affected_series_df, spec, lookback, lookahead, around=changes_df
    )
    rows = blocks.rows.join(
        project(changes_df, *spec.row_key, _changed="true").distinct(),
        list(spec.row_key),
        "left",
    )
    rows = project(
        rows,
        *blocks.rows.columns,
        "_changed",
        _row=f"row_number() OVER ({blocks.window})",
    )

    def has_change_within(preceding: int, following: int) -> str:
        # An expanding frame is evaluated incrementally, so the cost per row is constant whatever its size.
        frame = f"{blocks.window} ROWS BETWEEN UNBOUNDED PRECEDING AND {following} FOLLOWING"
        return f"max(if(_changed, _row, NULL)) OVER ({frame}) >= _row - {preceding}"

    flag_exprs = {
        "_stale": has_change_within(lookback, lookahead),
        "_needed": has_change_within(lookback + lookahead, lookback + lookahead),
    }
    rows = _apply_steps(
        steps,
        with_columns(rows, flag_exprs, drop=["_changed", "_row"]).where("_needed"),
        blocks.window,
    )
    return rows.where(f"{OWNED_COL} AND _stale").drop(*flag_exprs, *_LAYOUT_COLUMNS)


def required_trailing_rows(steps: Sequence[WindowStep]) -> int:
    """Return the number of trailing rows the steps depend on, including the current row."""
    return 1 + _get_window_extent(steps)[0]


def required_context_rows(steps: Sequence[WindowStep]) -> int:
    """Return the number of rows ``recompute_affected_rows`` needs on either side of a change."""
    return sum(_get_window_extent(steps))


def _prefilter_tail(long_series_df: DataFrame, spec: SeriesSpec, n: int) -> DataFrame:
    """Keep rows at or after each series' ``n``-th last sampled position, always a superset of its last ``n`` rows."""
    sampled_df = (
        project(long_series_df, *spec.keys, _mark=spec.position)
        .sample(1 / _ROWS_PER_TAIL_SAMPLE, seed=0)
        .distinct()
    )
    rank_from_end = (
        f"row_number() OVER (PARTITION BY {column_list(spec.keys)} ORDER BY _mark DESC)"
    )
    lower_bounds_df = with_columns(sampled_df, {"_from_end": rank_from_end}).where(
        f"_from_end = {n}"
    )
    # Safe to broadcast: one row per long series, bounded by MAX_HOT_KEYS.
    rows = long_series_df.join(F.broadcast(lower_bounds_df), list(spec.keys), "left")
    return project(
        rows.where(f"_mark IS NULL OR {spec.position} >= _mark"),
        *long_series_df.columns,
    )


def _get_window_extent(steps: Sequence[WindowStep]) -> tuple[int, int]:
    """Return the total lookback and lookahead of the steps, assuming each depends on the previous one."""
    return sum(step.before for step in steps), sum(step.after for step in steps)


def _ensure_series_keys(
    df: DataFrame, spec: SeriesSpec
) -> tuple[DataFrame, SeriesSpec]:
    if spec.keys:
        return df, spec
    sizes_df = (
        None
        if spec.sizes is None
        else with_columns(spec.sizes, {_DUMMY_SERIES_KEY: "0"})
    )
    return with_columns(df, {_DUMMY_SERIES_KEY: "0"}), replace(
        spec, keys=(_DUMMY_SERIES_KEY,), sizes=sizes_df
    )


def _apply_steps(
    steps: Sequence[WindowStep], rows: DataFrame, window: str
) -> DataFrame:
    for step in steps:
        rows = step.apply(rows, window)
    return rows


def _compute_block_offsets(rows: DataFrame, spec: SeriesSpec) -> DataFrame:
    """For each block of a long series, count the rows in the preceding blocks and in the whole series."""
    block_keys = [*spec.keys, BLOCK_COL]
    block_sizes_df = aggregate_by(rows, block_keys, {"_rows": "count(*)"})
    series_window = f"PARTITION BY {column_list(spec.keys)}"
    return project(
        block_sizes_df,
        *block_keys,
        _rows_before=f"sum(_rows) OVER ({series_window} ORDER BY {BLOCK_COL}) - _rows",
        _series_rows=f"sum(_rows) OVER ({series_window})",
    )
