"""Analyze model signals without comparing them to labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barsignal.folders import materialize
from barsignal.functions.calendar import day_of
from barsignal.functions.sql import column_list, with_columns, project, aggregate_by
from barsignal.operators.blocks import BLOCK_COL, SeriesSpec, split_into_blocks
from barsignal.operators.evaluation import current_calls
from barsignal.operators.examples import FEATURES
from barsignal.operators.quantiles import approximate_quantiles
from barsignal.operators.scoring import predict_with_saved_models
from barsignal.operators.versions import get_latest_versions

#: One series per model and symbol, deduplicated by keeping the highest ``signal_id`` for each bar.
SIGNAL_SERIES = SeriesSpec(
    keys=("model_name", "symbol"), order=("bar_time",), version="signal_id"
)


def find_signal_runs(signals: DataFrame, spec: SeriesSpec = SIGNAL_SERIES) -> DataFrame:
    """Return the start, end, prediction and length of each run of consecutive equal predictions per series.

    Predictions other than 0 and 1 are dropped and do not break a run. Long series are aggregated per
    block, and only the first and last run of each block are merged across blocks.
    """
    blocks = split_into_blocks(signals, spec)
    partition_by = (
        [*spec.keys, BLOCK_COL] if blocks.has_long_series else list(spec.keys)
    )
    predictions = project(
        blocks.rows.where("prediction IN (0, 1)"),
        *partition_by,
        "prediction",
        start_time=spec.position,
        end_time=spec.position,
        n_calls="1L",
    )
    runs = _merge_adjacent_runs(predictions, partition_by)
    if not blocks.has_long_series:
        return runs

    over = f"OVER (PARTITION BY {column_list(partition_by)} ORDER BY start_time)"
    boundary_flags = {
        "opens_block": f"{BLOCK_COL} IS NOT NULL AND lag(n_calls) {over} IS NULL",
        "closes_block": f"{BLOCK_COL} IS NOT NULL AND lead(n_calls) {over} IS NULL",
    }
    runs = materialize(with_columns(runs, boundary_flags, drop=[BLOCK_COL]), "spells")
    merged_runs = _merge_adjacent_runs(
        runs.where("opens_block OR closes_block"), spec.keys, adjoins="opens_block"
    )
    return merged_runs.unionByName(
        runs.where("NOT (opens_block OR closes_block)").drop(*boundary_flags)
    )


def estimate_buy_thresholds(
    signals: DataFrame, buy_percents: Sequence[int] = (1, 5, 10, 25, 50)
) -> DataFrame:
    """Estimate the probability threshold that selects the top ``buy_pct`` percent of each model's predictions."""
    predictions = current_calls(signals, join_on=()).where(
        "probability BETWEEN 0 AND 1"
    )
    quantiles = approximate_quantiles(
        predictions, ["model_name"], "probability", [100 - p for p in buy_percents]
    )
    return project(
        quantiles,
        "model_name",
        buy_pct="100 - quantile_pct",
        n_calls="n_values",
        cutoff="quantile_value",
    )


def daily_top_buys(
    rows: DataFrame,
    saved_models: DataFrame,
    top: int = 10,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Return each saved model's top buy signals per day, scoring each symbol on its last row of the day."""
    dated_rows = project(
        rows, "symbol", "bar_time", *features, bar_date=day_of("bar_time")
    )
    closing_rows = get_latest_versions(dated_rows, ["symbol", "bar_date"], "bar_time")
    buys = predict_with_saved_models(closing_rows, saved_models, features).where(
        "prediction = 1"
    )
    rank = "row_number() OVER (PARTITION BY model_id, bar_date ORDER BY log_odds DESC, symbol)"
    top_buys = with_columns(buys, {"buy_rank": rank}).where(f"buy_rank <= {top}")
    return project(top_buys, "model_id", "bar_date", "buy_rank", "symbol", "log_odds")


def _merge_adjacent_runs(
    runs: DataFrame, partition_by: Sequence[str], adjoins: str = "true"
) -> DataFrame:
    """Merge each run into the previous one if the ``adjoins`` predicate holds and their predictions match."""
    window = f"PARTITION BY {column_list(partition_by)} ORDER BY start_time"
    flagged = with_columns(
        runs,
        {
            "turns": f"NOT ({adjoins} AND prediction <=> lag(prediction) OVER ({window}))"
        },
    )
    numbered = with_columns(
        flagged,
        {"spell_no": f"count_if(turns) OVER ({window} ROWS UNBOUNDED PRECEDING)"},
    )
    run_aggs = {
        "start_time": "min(start_time)",
        "end_time": "max(end_time)",
        "prediction": "min(prediction)",
        "n_calls": "sum(n_calls)",
    }
    return aggregate_by(numbered, [*partition_by, "spell_no"], run_aggs).drop(
        "spell_no"
    )
