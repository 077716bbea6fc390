"""Generate buy and sell signals from price bars."""

from pyspark.sql import DataFrame

from barsignal.folders import scratch_scope, write_and_reload, storing_result
from barsignal.functions.sql import project
from barsignal.jobs.models import model_rows, record_run
from barsignal.operators.backtest import compute_equity_curves
from barsignal.operators.bars import BAR_KEY
from barsignal.operators.features import (
    DEFAULT_FEATURE_CONFIG,
    FeatureRecipe,
    get_latest_model_inputs,
)
from barsignal.operators.scoring import (
    find_invalid_models,
    predict,
    predict_with_saved_models,
)
from barsignal.operators.splits import IS_TEST, IS_TRAIN
from barsignal.training.descent import fit_descent
from barsignal.training.epochs import DescentSettings
from barsignal.training.likelihood import fit_max_likelihood
from barsignal.training.passes import Objective

#: Output columns for the latest signal per saved model and symbol.
SIGNAL_COLUMNS = ("model_id", *BAR_KEY, "probability", "prediction")


@scratch_scope()
def holdout_signals(
    bars: DataFrame,
    out: str,
    recipe: FeatureRecipe = DEFAULT_FEATURE_CONFIG,
    settings: DescentSettings = DescentSettings(),
) -> DataFrame:
    """Train one model across all symbols and score the test set. The result is empty without training data.

    Writes ``signals`` and the run's ``history`` and ``logs`` under ``out``, and returns the signals.
    """
    dataset_df = model_rows(bars, recipe)
    run = fit_descent(dataset_df.where(IS_TRAIN), settings, Objective(recipe.inputs))
    record_run(bars.sparkSession, run, out)
    signals_df = predict(
        dataset_df.where(IS_TEST if run.n_rows else "false"), run.model
    )
    return write_and_reload(
        project(signals_df, *BAR_KEY, "buy_label", "probability", "prediction"),
        f"{out}/signals",
    )


@storing_result
def best_fit_signals(
    bars: DataFrame, recipe: FeatureRecipe = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Fit a maximum likelihood model (no bias or regularization) on the training set and score both splits."""
    dataset_df = model_rows(bars, recipe)
    fit = fit_max_likelihood(dataset_df.where(IS_TRAIN), Objective(recipe.inputs))
    signals_df = predict(
        dataset_df if fit.n_rows else dataset_df.where("false"), fit.model
    )
    return project(
        signals_df, *BAR_KEY, "split_name", "buy_label", "probability", "prediction"
    )


@scratch_scope()
def backtest(
    bars: DataFrame,
    saved_models: DataFrame,
    out: str,
    recipe: FeatureRecipe = DEFAULT_FEATURE_CONFIG,
    settings: DescentSettings = DescentSettings(),
) -> DataFrame:
    """Run ``compute_equity_curves`` on each symbol's test rows with a positive price; write and return the result.

    Strategies are each valid saved model, named by its ID, and 'trained', fitted on all training rows if any exist.
    """
    dataset_df = model_rows(bars, recipe, also=["adj_close"])
    run = fit_descent(dataset_df.where(IS_TRAIN), settings, Objective(recipe.inputs))
    tradable_df = dataset_df.where(f"{IS_TEST} AND adj_close > 0")
    signal_cols = (*BAR_KEY, "adj_close", "prediction")
    signals_df = project(
        predict_with_saved_models(tradable_df, saved_models, recipe.inputs),
        *signal_cols,
        strategy="string(model_id)",
    )
    if run.n_rows:
        signals_df = signals_df.unionByName(
            project(predict(tradable_df, run.model), *signal_cols, strategy="'trained'")
        )
    return write_and_reload(compute_equity_curves(signals_df), out)


def generate_latest_signals(
    bars: DataFrame,
    saved_models: DataFrame,
    out: str,
    recipe: FeatureRecipe = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Score each symbol's latest bar with every valid saved model.

    Writes ``signals`` and ``unusable_models`` (with validation errors) under ``out``, and returns the signals.
    """
    write_and_reload(
        find_invalid_models(saved_models, len(recipe.inputs)), f"{out}/unusable_models"
    )
    signals_df = predict_with_saved_models(
        get_latest_model_inputs(bars, recipe).where("is_scorable"),
        saved_models,
        recipe.inputs,
    )
    return write_and_reload(project(signals_df, *SIGNAL_COLUMNS), f"{out}/signals")
