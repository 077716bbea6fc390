"""Parse the console output of training runs into tables.

The *logs* input has one row per run, with its ``run_id`` and full ``log_text``. Each log is
parsed within its own row, so no text is shuffled.

An epoch record spans whole lines and has the form ``Epoch N: w=[W], b=B, Cost=C, LearningRate=R``, where
the weights W may wrap across lines. Only complete records match: a truncated or interrupted record is
skipped, never picks up values from adjacent records and doesn't prevent the next one from matching.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from barsignal.functions.calendar import day_of
from barsignal.functions.numeric import finite_or_null, is_finite
from barsignal.functions.sql import with_columns, literal, project, aggregate_by
from barsignal.functions.text import (
    DECIMAL,
    LINE_BREAK,
    all_matches,
    first_match,
    split_lines,
    trim_whitespace,
)
from barsignal.operators.versions import get_latest_versions

# Message formats, used both to parse and to write training logs.
RECORD_FORMAT = (
    "Epoch {epoch}: w=[{weights}], b={bias}, Cost={cost}, LearningRate={rate}"
)
STOP_MESSAGE = "Cost stabilized, exit training."
RATE_FORMAT = "initial_learningRate={};"
L2_FORMAT = "lambda={};"
BOLD_DRIVER_FORMAT = "bold_drive={}"
SCORE_FORMATS = {
    "descent": ("Precision = {}", "Recall = {}", "F1 score: {}"),
    "max_likelihood": ("Precision = {}", "Recall = {}", "F1 Score = {}"),
}

_SPACE = r"[\s\x{85}\p{Z}]"
_PADDING = r"[ \t\x0B\f\x{85}\p{Z}]*+"
_NUMBER = f"(?:{DECIMAL}|nan|-?inf)"
_WEIGHTS = rf"{_SPACE}*+(?:{_NUMBER}(?:{_SPACE}++|(?=\])))*+"


def _full_lines_pattern(*patterns: str) -> str:
    """Build a regex that captures consecutive lines fully matching the patterns, ignoring surrounding whitespace."""
    body = f"{_PADDING}{LINE_BREAK}{_PADDING}".join(patterns)
    return rf"(?<![^\r\n]){_PADDING}({body}){_PADDING}(?![^\r\n])"


_RECORD_PATTERN = _full_lines_pattern(
    re.sub(r"[][]", r"\\\g<0>", RECORD_FORMAT).format(
        epoch="[0-9]{1,9}", weights=_WEIGHTS, bias=_NUMBER, cost=_NUMBER, rate=_NUMBER
    )
)
_RECORDS_EXPR = all_matches("log_text", _RECORD_PATTERN)


def _field_value_expr(name: str) -> str:
    """Build a SQL expression that extracts the number after ``name=`` from a well-formed ``record``."""
    return f"double(substring_index(substring_index(record, ' {name}=', -1), ',', 1))"


_FIELDS = {
    "epoch": "int(substring_index(substring_index(record, ':', 1), ' ', -1))",
    "weights": "CAST({} AS array<double>)".format(
        all_matches(
            "substring_index(substring_index(record, ']', 1), '[', -1)", "([!-~]++)"
        )
    ),
    "bias": _field_value_expr("b"),
    "cost": _field_value_expr("Cost"),
    "learning_rate": _field_value_expr("LearningRate"),
}


def split_log_lines(logs: DataFrame) -> DataFrame:
    """Split each log into trimmed lines, numbered from 1. Empty lines are kept."""
    lines_df = logs.selectExpr(
        "run_id", f"posexplode({split_lines('log_text')}) AS (place, line)"
    )
    return project(
        lines_df, "run_id", line_no="place + 1", line_text=trim_whitespace("line")
    )


def epoch_records(logs: DataFrame) -> DataFrame:
    """Parse each run's epoch records, numbered from 1 in log order. Duplicates, NaN and infinities are kept."""
    records_df = logs.selectExpr(
        "run_id", f"posexplode({_RECORDS_EXPR}) AS (place, record)"
    )
    return project(records_df, "run_id", record_no="place + 1", **_FIELDS)


def get_training_curves(records_df: DataFrame, skip: int = 1) -> DataFrame:
    """Return cost by epoch, excluding each run's first ``skip`` records, which reflect the untrained model."""
    return project(
        records_df.where(f"record_no > {skip}"), "run_id", "record_no", "epoch", "cost"
    )


def compute_cost_bands(curves_df: DataFrame) -> DataFrame:
    """Compute the min, mean and max finite cost across runs per epoch, using each run's last record of that epoch."""
    latest_df = get_latest_versions(curves_df, ["run_id", "epoch"], "record_no")
    aggregations = {
        "n_runs": "count(*)",
        "n_diverged": "count(*) - count(cost)",
        "min_cost": "min(cost)",
        "mean_cost": "avg(cost)",
        "max_cost": "max(cost)",
    }
    return aggregate_by(
        with_columns(latest_df, {"cost": finite_or_null("cost")}),
        ["epoch"],
        aggregations,
    )


def run_summaries(logs: DataFrame, keep: Sequence[str] = ("run_id",)) -> DataFrame:
    """Summarise each log in one row: last and best epoch and cost, restarts, divergence and early stopping."""
    point_expr = f"named_struct('epoch', {_FIELDS['epoch']}, 'cost', {_FIELDS['cost']})"
    stop_pattern = literal(_full_lines_pattern(re.escape(STOP_MESSAGE)))
    runs_df = project(
        logs,
        *keep,
        points=f"transform(coalesce({_RECORDS_EXPR}, array()), record -> {point_expr})",
        stopped_early=f"coalesce(contains(log_text, {literal(STOP_MESSAGE)}) AND log_text RLIKE {stop_pattern}, false)",
    )
    runs_df = with_columns(
        runs_df, {"best_cost": f"array_min(filter(points.cost, c -> {is_finite('c')}))"}
    )
    return project(
        runs_df,
        *keep,
        n_records="bigint(size(points))",
        n_restarts="bigint(size(filter(points, (point, i) -> point.epoch < get(points, i - 1).epoch)))",
        last_epoch="try_element_at(points, -1).epoch",
        last_cost="try_element_at(points, -1).cost",
        best_epoch="get(filter(points, point -> point.cost = best_cost), 0).epoch",
        best_cost="best_cost",
        diverged=f"exists(points, point -> NOT {is_finite('point.cost')})",
        stopped_early="stopped_early",
    )


def compute_daily_run_totals(logs: DataFrame) -> DataFrame:
    """Aggregate run counts, failure counts and the best cost by ``saved_at`` date."""
    runs_df = with_columns(
        run_summaries(logs, keep=["saved_at"]), {"saved_date": day_of("saved_at")}
    )
    aggregations = {
        "n_runs": "count(*)",
        "n_empty": "count_if(n_records = 0)",
        "n_diverged": "count_if(diverged)",
        "n_records": "sum(n_records)",
        "best_cost": "min(best_cost)",
    }
    return aggregate_by(runs_df, ["saved_date"], aggregations)


def logged_metrics(logs: DataFrame) -> DataFrame:
    """Extract the last logged test metrics per run and model, with the run's first logged hyperparameters."""
    number_pattern = f"({DECIMAL})"
    hyperparams = {
        "initial_rate": f"double({first_match('log_text', RATE_FORMAT.format(number_pattern))})",
        "l2_lambda": f"double({first_match('log_text', L2_FORMAT.format(number_pattern))})",
        "bold_driver": f"boolean({first_match('log_text', BOLD_DRIVER_FORMAT.format('(True|False)'))})",
    }
    scores_by_model = {}
    for model, formats in SCORE_FORMATS.items():
        matches = all_matches(
            "log_text", _full_lines_pattern(*(line.format(DECIMAL) for line in formats))
        )
        scores_by_model[model] = all_matches(
            f"try_element_at({matches}, -1)", f"[=:] {number_pattern}"
        )
    runs_df = project(logs, "run_id", **hyperparams, **scores_by_model)
    stack_args = ", ".join(f"{literal(model)}, {model}" for model in scores_by_model)
    scores_df = runs_df.selectExpr(
        "*", f"stack({len(scores_by_model)}, {stack_args}) AS (model_name, scores)"
    )
    metric_exprs = {
        name: f"double(scores[{i}])"
        for i, name in enumerate(["buy_precision", "buy_recall", "buy_f1"])
    }
    metrics_df = with_columns(scores_df.where("scores IS NOT NULL"), metric_exprs)
    return project(metrics_df, "run_id", "model_name", *metric_exprs, *hyperparams)
