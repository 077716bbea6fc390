"""Output artifacts of a gradient descent run: a summary, a history table and a text log."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from barsignal.operators import logs
from barsignal.operators.examples import numbered_columns
from barsignal.small_tables import double_columns_ddl, create_small_df
from barsignal.training.descent import GradientDescent


def build_run_summary(spark: SparkSession, run: GradientDescent) -> DataFrame:
    """Return one row with the final model and stop reason, or an empty DataFrame if no epoch ran.

    ``last_cost``, ``dw1``, ... and ``db`` are the cost and gradient at the start of the last epoch.
    """
    n_features = len(run.objective.features)
    doubles_ddl = double_columns_ddl(
        "pos_weight",
        "neg_weight",
        *numbered_columns("w", n_features),
        "bias",
        "last_cost",
        *numbered_columns("dw", n_features),
        "db",
        "next_rate",
    )
    state = run.state
    rows = [
        (
            run.n_rows,
            run.objective.pos_weight,
            run.objective.neg_weight,
            *state.point,
            last_epoch.cost,
            *last_epoch.gradient,
            state.next_rate,
            state.n_halvings,
            "stabilized" if state.is_stable(run.settings) else "max_epochs",
            state.epochs_run,
        )
        for last_epoch in run.history[-1:]
    ]
    return create_small_df(
        spark,
        rows,
        f"n_rows bigint, {doubles_ddl}, n_halvings int, stop_reason string, epochs_run int",
    )


def build_history_table(spark: SparkSession, run: GradientDescent) -> DataFrame:
    """Return one row per epoch: starting cost and learning rate, post-step coefficients and run settings."""
    settings = run.settings
    schema = (
        f"epoch int, {double_columns_ddl('cost', 'learning_rate', *numbered_columns('w', len(run.objective.features)), 'bias')}, "
        f"{double_columns_ddl('init_value', 'initial_rate', 'l2_lambda')}, max_epochs int, bold_driver boolean"
    )
    hyperparameters = (
        settings.init,
        settings.learning_rate,
        settings.l2,
        settings.max_epochs,
        settings.bold_driver,
    )
    rows = [
        (epoch.number, epoch.cost, epoch.rate, *epoch.stepped, *hyperparameters)
        for epoch in run.history
    ]
    return create_small_df(spark, rows, schema).coalesce(1)


def format_training_log(
    run: GradientDescent, scores: Mapping[str, Sequence[float]] | None = None
) -> str:
    """Format the run as a text log that ``operators.logs`` can parse losslessly.

    ``scores`` maps 'descent', 'max_likelihood' or both to their test precision, recall and F1.
    """
    settings = run.settings
    lines = [
        " ".join(
            [
                f"Settings: start={settings.init}; epochs={settings.max_epochs}; rows={run.n_rows};",
                f"buy_weight={run.objective.pos_weight}; sell_weight={run.objective.neg_weight};",
                logs.RATE_FORMAT.format(settings.learning_rate),
                logs.L2_FORMAT.format(settings.l2),
                logs.BOLD_DRIVER_FORMAT.format(settings.bold_driver),
            ]
        )
    ]
    for epoch in run.history:
        *weights, bias = map(str, epoch.stepped)
        lines.append(
            logs.RECORD_FORMAT.format(
                epoch=epoch.number,
                weights=" ".join(weights),
                bias=bias,
                cost=epoch.cost,
                rate=epoch.rate,
            )
        )
    if run.state.is_stable(settings):
        lines.append(logs.STOP_MESSAGE)
    for model, metrics in (scores or {}).items():
        lines += [
            template.format(value)
            for template, value in zip(logs.SCORE_FORMATS[model], metrics, strict=True)
        ]
    return "\n".join(lines)
