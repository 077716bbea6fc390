"""Split long series into overlapping blocks to bound the size of window partitions.

A window partitioned by symbol sends each symbol to one task, which fails on heavily skewed data.
This module splits any series longer than a block at boundaries sampled from its own rows. Each block
also receives copies of the adjacent rows, so a window function returns the same value within the
block as it would over the whole series. Short series are not split.

Boundaries come from a sample of the distinct positions in a series. Sampling only determines the
boundaries; no rows are dropped. Since every sampled position is a real row, looking back ``n`` samples
from a boundary always covers at least ``n`` rows, even if the rows are unevenly spaced in time.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignal.functions.sql import (
    all_not_null,
    column_list,
    columns,
    with_columns,
    project,
    aggregate_by,
)
from barsignal.operators.hot_keys import HOT_KEY_ROWS, HotKeys, find_hot_keys
from barsignal.operators.versions import get_latest_versions
from barsignal.small_tables import create_small_df, collect_rows

#: Approximate limit on the boundaries that are collected and broadcast. Larger inputs get larger blocks instead.
MAX_BLOCKS = 1 << 17

BLOCK_COL = "_block"
OWNED_COL = "_owned"

_MIN_SAMPLES_PER_BLOCK = 64
_BLOCK_TO_OVERLAP_RATIO = 12
_BLOCKS_PER_RANGE = 64


@dataclass(frozen=True)
class SeriesSpec:
    """Defines how a table's rows are partitioned and ordered into series.

    Attributes:
        keys: Columns that identify a series. If empty, the whole table is one series.
        order: Columns that define a row's position in its series. Rows with a null in any of them are skipped.
        version: Column used to deduplicate rows at the same position; the highest value is kept.
            If not set, positions must be unique.
        block_rows: Series longer than this are split across tasks. ``None`` assumes that all
            series are short and skips the job that measures them.
        sizes: Optional precomputed row counts, with the key columns and ``n_rows``, possibly in several rows
            per series. Used to find the long series without scanning the input.
    """

    keys: tuple[str, ...] = ("symbol",)
    order: tuple[str, ...] = ("bar_time",)
    version: str | None = None
    block_rows: int | None = HOT_KEY_ROWS
    sizes: DataFrame | None = None

    @property
    def row_key(self) -> tuple[str, ...]:
        """The columns that identify one row of one series."""
        return (*self.keys, *self.order)

    @property
    def position(self) -> str:
        """A row's sort key within its series, as a single comparable SQL expression."""
        order_by = column_list(self.order)
        return order_by if len(self.order) == 1 else f"struct({order_by})"


@dataclass(frozen=True)
class Blocks:
    """Series partitioned into blocks for window functions.

    Attributes:
        rows: The input with two added columns. ``BLOCK_COL`` increases along a split series and is null in a
            short one. ``OWNED_COL`` is false for overlap rows, which are copied only to provide window context.
        window: The ``PARTITION BY ... ORDER BY ...`` clause to compute over.
        has_long_series: Whether any row may have a non-null ``BLOCK_COL``.
    """

    rows: DataFrame
    window: str
    has_long_series: bool


def split_into_blocks(
    df: DataFrame,
    spec: SeriesSpec,
    before: int = 0,
    after: int = 0,
    around: DataFrame | None = None,
) -> Blocks:
    """Partition the series so that each owned row's block includes ``before`` preceding and ``after`` following rows.

    If ``around`` provides keys and positions, split series are pruned to the blocks that cover one of those
    positions, overlap included.

    Runs one small job to find the long series and, if there are any, another to choose the boundaries.
    The input is read more than once, so it must be deterministic and should be cheap to read.
    """
    df = df.where(all_not_null(spec.order))
    rows = with_columns(df, {BLOCK_COL: "int(NULL)", OWNED_COL: "true"})
    partition_by = list(spec.keys)

    long_series = find_long_series(df, spec)
    if long_series:
        partition_by.append(BLOCK_COL)
        bounds = _choose_block_boundaries(
            long_series.only(df), spec, long_series.n_rows, before, after
        )
        # Long and short series share one scan, unless the long ones must be deduplicated first.
        blocks = _assign_blocks(
            long_series.only(df) if spec.version else df, spec, bounds
        )
        if around is not None:
            targets = _assign_blocks(
                long_series.only(project(around, *spec.row_key)), spec, bounds
            )
            targets = F.broadcast(
                project(targets, *partition_by, _wanted="true").distinct()
            )
            blocks = (
                blocks.join(targets, partition_by, "left")
                .where(f"{BLOCK_COL} IS NULL OR _wanted")
                .drop("_wanted")
            )
        if spec.version:
            # A non-nullable block column lets Spark prune this branch when a query filters for short series only.
            long_rows = with_columns(blocks, {BLOCK_COL: f"coalesce({BLOCK_COL}, 0)"})
            # Only a long series can have a huge number of versions at one position, which no boundary can split.
            long_rows = get_latest_versions(
                long_rows, [*spec.row_key, BLOCK_COL, OWNED_COL], spec.version
            )
            rows = long_series.without(rows).unionByName(long_rows)
        else:
            rows = project(blocks, *rows.columns)

    window = (
        f"PARTITION BY {column_list(partition_by)} ORDER BY {column_list(spec.order)}"
    )
    if spec.version:
        rows = _drop_superseded(rows, spec, window)
    return Blocks(rows, window, long_series is not None)


def find_long_series(df: DataFrame, spec: SeriesSpec) -> HotKeys | None:
    """Find the series that are longer than a block, if any."""
    if spec.block_rows is None:
        return None
    if spec.sizes is None:
        return find_hot_keys(df, spec.keys, spec.block_rows)
    return find_hot_keys(spec.sizes, spec.keys, spec.block_rows, count="n_rows")


def _choose_block_boundaries(
    rows: DataFrame, spec: SeriesSpec, n_rows: int, before: int, after: int
) -> list[tuple]:
    """Return one tuple per series: its key, then its sorted list of ``[start, lead_in, run_out]`` boundaries.

    A new block begins at ``start``. Rows in ``[lead_in, start)`` are copied into it, and its
    rows in ``[start, run_out)`` are copied into the previous block.
    """
    block_rows = max(spec.block_rows, n_rows // MAX_BLOCKS)
    target_samples = max(
        _MIN_SAMPLES_PER_BLOCK, _BLOCK_TO_OVERLAP_RATIO * (before + after)
    )
    rows_per_sample = max(1, block_rows // target_samples)
    # Use more samples per block than the overlap needs, so that only adjacent blocks share rows.
    samples_per_block = max(block_rows // rows_per_sample, before + after + 1)
    n_partitions = 1 + n_rows // (
        rows_per_sample * samples_per_block * _BLOCKS_PER_RANGE
    )

    # Even one series' samples may be too large for a task, so choose boundaries within each range partition.
    samples = (
        project(rows, *spec.keys, _start=spec.position)
        .sample(1 / rows_per_sample, seed=0)
        .distinct()
        .repartitionByRange(n_partitions, *columns([*spec.keys, "_start"]))
        .withColumn("_stretch", F.spark_partition_id())
    )
    over = f"OVER (PARTITION BY {column_list(spec.keys)}, _stretch ORDER BY _start)"
    bounds = with_columns(
        samples,
        {
            "_mark_no": f"row_number() {over}",
            "_lead_in": f"lag(_start, {before}) {over}",
            "_run_out": f"lead(_start, {after}) {over}",
        },
    ).where(f"_mark_no % {samples_per_block} = 0 AND _run_out IS NOT NULL")
    sorted_bounds = "sort_array(collect_list(array(_start, _lead_in, _run_out)))"
    return collect_rows(aggregate_by(bounds, spec.keys, {"_cuts": sorted_bounds}))


def _assign_blocks(
    rows: DataFrame, spec: SeriesSpec, bounds_by_series: list[tuple]
) -> DataFrame:
    """Assign each row to its owning block, and replicate rows near a boundary to the adjacent block.

    A series without boundaries passes through unsplit, with a null block ID.
    """
    if not bounds_by_series:
        return with_columns(rows, {BLOCK_COL: "int(NULL)", OWNED_COL: "true"})

    # Concatenate the boundaries of all series into constant arrays, which are shipped once with the plan.
    # Each row carries only its series' index range in those arrays, never the boundaries themselves.
    spark = rows.sparkSession
    bounds, ranges = [], []
    for *key, series_bounds in bounds_by_series:
        ranges.append((*key, len(bounds), len(bounds) + len(series_bounds)))
        bounds += series_bounds
    ranges = create_small_df(
        spark, ranges, project(rows, *spec.keys, _first="0", _end="0").schema
    )
    schema = project(rows, positions=f"array({spec.position})").schema
    starts, overlap_starts, overlap_ends = (
        create_small_df(spark, [(vals,)], schema).scalar() for vals in zip(*bounds)
    )

    position, first, end, block_id = map(
        F.expr, (spec.position, "_first", "_end", "_home")
    )
    rows = rows.join(F.broadcast(ranges), list(spec.keys), "left")
    rows = with_columns(rows, {"_home": "_first"})
    # Binary search, one projection per bit: advance past every boundary at or before the row's position.
    for bit in reversed(
        range(max(len(series[-1]) for series in bounds_by_series).bit_length())
    ):
        candidate = block_id + (1 << bit)
        can_advance = (candidate <= end) & (F.get(starts, candidate - 1) <= position)
        rows = rows.withColumn(
            "_home", F.when(can_advance, candidate).otherwise(block_id)
        )

    copy_to_prev = (block_id > first) & (position < F.get(overlap_ends, block_id - 1))
    copy_to_next = (block_id < end) & (position >= F.get(overlap_starts, block_id))
    block_ids = F.sequence(
        F.when(copy_to_prev, block_id - 1).otherwise(block_id),
        F.when(copy_to_next, block_id + 1).otherwise(block_id),
    )
    rows = rows.withColumn(BLOCK_COL, F.explode_outer(block_ids))
    return with_columns(
        rows, {OWNED_COL: f"{BLOCK_COL} <=> _home"}, drop=["_first", "_end", "_home"]
    )


def _drop_superseded(rows: DataFrame, spec: SeriesSpec, window: str) -> DataFrame:
    """Keep the highest version at each position, using a sort that downstream windows reuse."""
    prev_position = (
        f"lag({spec.position}) OVER ({window}, {column_list([spec.version])} DESC)"
    )
    rows = with_columns(rows, {"_previous": prev_position})
    return rows.where(f"_previous IS DISTINCT FROM {spec.position}").drop("_previous")
