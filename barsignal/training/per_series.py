"""Train one model per series, for a large number of series with highly skewed row counts.

Series that fit in a task are hash-partitioned into groups of similar size, and each group's models are
trained as one vectorized batch. Larger series stay distributed and are trained in passes like any large table.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from barsignal.folders import new_scratch_path, write_and_reload
from barsignal.functions.sql import column_list, with_columns, project, aggregate_by
from barsignal.operators.examples import FEATURES, numbered_columns
from barsignal.operators.lookups import Lookup
from barsignal.small_tables import create_small_df
from barsignal.training.descent import GradientDescent
from barsignal.training.epochs import (
    DescentSettings,
    DescentState,
    raise_if_diverged,
    run_epoch,
)
from barsignal.training.passes import (
    MAX_TRAINERS_PER_PASS,
    PARTITION_COLUMN,
    Objective,
    compute_loss_and_derivatives,
    build_signed_design_matrix,
    train,
)

# A series is trained in a single task if its row count is at most total rows / cores, clamped to these bounds.
_MIN_TASK_ROWS = 50_000
_MAX_TASK_ROWS = 2_000_000

_ROWS_PER_GROUP = 20_000
_ROWS_PER_TILE = 128


def fit_per_series(
    examples: DataFrame,
    keys: Sequence[str] = ("symbol",),
    settings: DescentSettings = DescentSettings(),
    features: tuple[str, ...] = FEATURES,
    task_rows: int | None = None,
) -> DataFrame:
    """Fit a model to each series of materialized examples and return the keys, w1, w2, ... and ``bias``.

    Row count, learning rate and tie count are tracked per series. ``task_rows`` overrides the maximum size
    of a series trained in a single task. The job fails if training diverges for any series, small or large.
    """
    training_df = project(examples, *keys, "buy_label", *features)
    coefficient_columns = (*numbered_columns("w", len(features)), "bias")
    schema = StructType(
        [
            *(training_df.schema[key] for key in keys),
            *(StructField(c, DoubleType()) for c in coefficient_columns),
        ]
    )

    sizes_df = aggregate_by(training_df, keys, {"n_rows": "count(*)"})
    n_rows, max_series_rows = sizes_df.selectExpr(
        "coalesce(sum(n_rows), 0)", "coalesce(max(n_rows), 0)"
    ).first()
    n_cores = training_df.sparkSession.sparkContext.defaultParallelism
    task_rows = task_rows or min(max(n_rows // n_cores, _MIN_TASK_ROWS), _MAX_TASK_ROWS)

    def fit_small_series(small_series_df: DataFrame) -> DataFrame:
        n_groups = max(n_cores, n_rows // _ROWS_PER_GROUP)
        groups = with_columns(
            small_series_df,
            {"_group": f"pmod(xxhash64({column_list(keys)}), {n_groups})"},
        ).groupBy("_group")
        return groups.applyInArrow(
            _make_group_fitter(
                list(keys), settings, Objective(features), coefficient_columns
            ),
            schema,
        )

    if max_series_rows <= task_rows:
        return fit_small_series(training_df)

    large_sizes_df = sizes_df.where(f"n_rows > {task_rows}")
    n_batches = 1 + large_sizes_df.count() // MAX_TRAINERS_PER_PASS
    batches_df = project(
        large_sizes_df, *keys, wave=f"pmod(hash({column_list(keys)}), {n_batches})"
    )
    row_number_expr = (
        f"row_number() OVER (PARTITION BY wave ORDER BY {column_list(keys)})"
    )
    large_series = Lookup(
        with_columns(batches_df, {PARTITION_COLUMN: row_number_expr}), keys
    )
    large_series_models_df = _fit_in_passes(
        training_df, large_series, settings, features, schema
    )
    return fit_small_series(large_series.others(training_df)).unionByName(
        large_series_models_df
    )


def _fit_in_passes(
    rows: DataFrame,
    large_series: Lookup,
    settings: DescentSettings,
    features: tuple[str, ...],
    schema: StructType,
) -> DataFrame:
    """Train the large series in batches. Partitioning by ``wave`` lets each batch read only its own rows."""
    spark = rows.sparkSession
    scratch_dir = new_scratch_path(spark, "long-series")
    partitioned_df = write_and_reload(
        large_series.attach(rows).drop(*large_series.keys),
        f"{scratch_dir}/rows",
        partition_by=["wave"],
    )
    batches_df = aggregate_by(
        large_series.table,
        ["wave"],
        {
            "members": f"collect_list(struct({column_list([PARTITION_COLUMN, *large_series.keys])}))"
        },
    )
    for batch_id, members in batches_df.toLocalIterator():
        runs = {
            tuple(key): GradientDescent(
                settings,
                Objective(features, parts=range(partition_id, partition_id + 1)),
            )
            for partition_id, *key in members
        }
        train(partitioned_df.where(f"wave = {batch_id}"), runs.values())
        models_df = create_small_df(
            spark, [(*key, *run.state.point) for key, run in runs.items()], schema
        )
        models_df.coalesce(1).write.parquet(f"{scratch_dir}/models", mode="append")
    return spark.read.schema(schema).parquet(f"{scratch_dir}/models")


def _make_group_fitter(
    keys: list[str],
    settings: DescentSettings,
    objective: Objective,
    coefficient_columns: Sequence[str],
):
    def fit_group(rows: pa.Table) -> pa.Table:
        indexed_keys = rows.select(keys).append_column(
            "_place", pa.array(np.arange(len(rows)))
        )
        series = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("_place", "list")]
        )
        sizes = np.asarray(pc.list_value_length(series["_place_list"]))
        design = build_signed_design_matrix(rows, objective)[
            :, np.asarray(pc.list_flatten(series["_place_list"]))
        ]
        coefficients = _run_batched_descent(design, sizes, settings)
        return pa.table(
            {key: series[key] for key in keys}
            | dict(zip(coefficient_columns, coefficients))
        )

    return fit_group


def _run_batched_descent(
    design: np.ndarray, sizes: np.ndarray, settings: DescentSettings
) -> np.ndarray:
    """Return the fitted coefficients of each series. Each series' examples must be contiguous in ``design``.

    Series are zero-padded to a multiple of the tile size so that each epoch is vectorized across all series.
    """
    n_tiles = -(-sizes // _ROWS_PER_TILE)
    padding = n_tiles * _ROWS_PER_TILE - sizes
    padded = np.insert(design, np.repeat(sizes.cumsum(), padding), 0.0, axis=1)
    tiles = np.ascontiguousarray(
        padded.reshape(len(design), -1, _ROWS_PER_TILE).swapaxes(0, 1)
    )
    tile_series_ids = np.repeat(np.arange(len(sizes)), n_tiles)
    sum_by_series = partial(np.add.reduceat, indices=n_tiles.cumsum() - n_tiles)

    state = DescentState(
        np.full((len(design), len(sizes)), float(settings.init)), settings.learning_rate
    )
    coefficients = state.point
    active_mask = np.full(len(sizes), not state.is_finished(settings))
    while active_mask.any():
        losses, derivatives = compute_loss_and_derivatives(
            (state.point.T[tile_series_ids, None, :] @ tiles)[:, 0, :]
        )
        # Each padding row adds ln 2 to the loss and nothing to the gradient.
        loss = (sum_by_series(losses) - padding * np.log(2)) / sizes
        gradient = sum_by_series((tiles @ derivatives[:, :, None])[:, :, 0]).T / sizes
        state, epoch = run_epoch(state, settings, loss, gradient, sizes)
        raise_if_diverged(state, epoch, active_mask)
        coefficients = np.where(active_mask, state.point, coefficients)
        active_mask &= ~state.is_finished(settings)
    return coefficients
