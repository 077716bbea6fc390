"""Train models on bars or precomputed examples and save them with their training history and metrics."""

import time
from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from barsignal.folders import (
    materialize,
    scratch_scope,
    write_and_reload,
    storing_result,
)
from barsignal.functions.metrics import BUY_METRICS, CONFUSION_CELLS
from barsignal.functions.sql import project
from barsignal.jobs.downloads import to_price_bars, load_csv_folder
from barsignal.operators.bars import BAR_KEY, BAR_SERIES
from barsignal.operators.blocks import SeriesSpec
from barsignal.operators.evaluation import compare_models, compute_holdout_metrics
from barsignal.operators.examples import FEATURES, assemble_features, numbered_columns
from barsignal.operators.features import (
    DEFAULT_FEATURE_CONFIG,
    FeatureRecipe,
    split_features,
    train_test_rows,
)
from barsignal.operators.lookups import Lookup
from barsignal.operators.scoring import (
    DEFAULT_THRESHOLD,
    LogisticModel,
    predict_with_row_model,
    filter_valid_models,
)
from barsignal.operators.splits import IS_TRAIN, mark_purged_rows
from barsignal.small_tables import create_small_df
from barsignal.sources.tables import SCHEMAS
from barsignal.sources.text_files import DEFAULT_SYMBOL_PATTERN, write_log
from barsignal.training.descent import GradientDescent
from barsignal.training.epochs import DescentSettings, DescentState
from barsignal.training.experiments import fit_all, build_default_trainers
from barsignal.training.likelihood import fit_lbfgs
from barsignal.training.passes import MAX_TRAINERS_PER_PASS, Objective, train
from barsignal.training.per_series import fit_per_series
from barsignal.training.records import build_history_table, format_training_log

#: Columns of the evaluation report.
REPORT_COLUMNS = (
    "model_name",
    "n_train",
    "n_test",
    "train_loss",
    *CONFUSION_CELLS,
    *BUY_METRICS,
)


def model_rows(
    bars: DataFrame,
    recipe: FeatureRecipe = DEFAULT_FEATURE_CONFIG,
    spec: SeriesSpec = BAR_SERIES,
    also: Sequence[str] = (),
) -> DataFrame:
    """Build the train/test dataset from bars and materialize it for reuse in later passes."""
    return materialize(_build_model_inputs(bars, recipe, spec, also), "model-rows")


@scratch_scope()
def store_train_test_sets(
    bars: DataFrame, out: str, recipe: FeatureRecipe = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Write labels and ``features`` vectors to ``out/split_name=train`` and ``out/split_name=test``."""
    return write_and_reload(
        assemble_features(_build_model_inputs(bars, recipe), recipe.inputs),
        out,
        partition_by=["split_name"],
    )


@scratch_scope()
def store_purged_sets(
    bars: DataFrame, out: str, recipe: FeatureRecipe = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Write features and labels to ``out/split_name=train`` and ``out/split_name=test`` without label leakage.

    Training rows whose labels depend on a test price go to ``out/split_name=purged`` instead.
    """
    features_df = materialize(
        split_features(bars, recipe, also=["label_time"]), "split-features"
    )
    return write_and_reload(
        mark_purged_rows(features_df, BAR_SERIES), out, partition_by=["split_name"]
    )


@scratch_scope()
def report_from_csv(
    spark: SparkSession,
    csv_folder: str,
    out: str,
    recipe: FeatureRecipe = DEFAULT_FEATURE_CONFIG,
    settings: DescentSettings = DescentSettings(),
    class_weights: tuple[float, float] = (1.0, 1.0),
    threshold: float = DEFAULT_THRESHOLD,
    symbol_pattern: str = DEFAULT_SYMBOL_PATTERN,
    with_lbfgs: bool = False,
) -> DataFrame:
    """Train both default models on a directory of CSV downloads and return their test metrics.

    Writes ``lines`` (bars and quarantined lines), ``models``, ``history``, ``logs`` and ``report`` under ``out``.
    ``with_lbfgs`` adds a third model, 'lbfgs', fitted on the same rows with Spark ML's solver.
    """
    dataset_df = model_rows(
        to_price_bars(
            load_csv_folder(spark, csv_folder, f"{out}/lines", symbol_pattern)
        ),
        recipe,
    )
    trainers = build_default_trainers(settings, recipe.inputs, class_weights)
    models = fit_all(dataset_df, trainers)
    if with_lbfgs and (
        lbfgs_model := fit_lbfgs(dataset_df.where(IS_TRAIN), recipe.inputs)
    ):
        models["lbfgs"] = lbfgs_model
    models = {
        name: replace(model, threshold=threshold) for name, model in models.items()
    }
    report_df = write_and_reload(
        project(compare_models(dataset_df, models), *REPORT_COLUMNS), f"{out}/report"
    )

    scores = {
        name: values
        for name, *values in project(report_df, "model_name", *BUY_METRICS).collect()
    }
    save_models(spark, models if scores else {}, f"{out}/models", recipe.model_features)
    scores_to_log = (
        {"descent": scores["bold_driver"], "max_likelihood": scores["max_likelihood"]}
        if scores
        else None
    )
    record_run(spark, trainers["bold_driver"], out, scores_to_log)
    return report_df


@storing_result
def per_symbol_models(
    bars: DataFrame,
    out: str,
    recipe: FeatureRecipe = DEFAULT_FEATURE_CONFIG,
    settings: DescentSettings = DescentSettings(),
) -> DataFrame:
    """Train one model per symbol, save the models to ``out`` and return them with their holdout metrics."""
    dataset_df = model_rows(bars, recipe)
    models_df = write_and_reload(
        fit_per_series(dataset_df.where(IS_TRAIN), ["symbol"], settings, recipe.inputs),
        out,
    )
    predictions_df = predict_with_row_model(
        Lookup(models_df, ["symbol"]).attach(dataset_df), recipe.inputs
    )
    return compute_holdout_metrics(
        predictions_df, ["symbol", *numbered_columns("w", len(recipe.inputs)), "bias"]
    )


def record_run(
    spark: SparkSession,
    run: GradientDescent,
    out: str,
    scores: Mapping[str, Sequence[float]] | None = None,
) -> DataFrame:
    """Write a run's settings and epochs to ``out/history`` and as text to ``out/logs``; return the history table."""
    write_log(
        spark,
        f"{out}/logs",
        run_id=time.time_ns() // 1000,
        text=format_training_log(run, scores),
    )
    return write_and_reload(build_history_table(spark, run), f"{out}/history")


def save_models(
    spark: SparkSession,
    models: Mapping[str, LogisticModel],
    out: str,
    feature_names: Sequence[str] | None = None,
) -> DataFrame:
    """Write named models in the format ``predict_with_saved_models`` expects, with IDs starting at 1.

    For models trained on bars, ``feature_names`` records the feature corresponding to each weight.
    """
    rows = [
        (model_id, name, model.weights, model.bias, model.threshold, feature_names)
        for model_id, (name, model) in enumerate(models.items(), start=1)
    ]
    return write_and_reload(
        create_small_df(
            spark, rows, f"{SCHEMAS['saved_models']}, feature_names array<string>"
        ).coalesce(1),
        out,
    )


def retrain_models(
    examples: DataFrame,
    saved_models: DataFrame,
    out: str,
    settings: DescentSettings = DescentSettings.fixed_rate(steps=20, rate=0.5, l2=0.1),
    features: tuple[str, ...] = FEATURES,
) -> DataFrame:
    """Resume training each valid saved model on stored examples, processing the models in bounded batches.

    Writes the updated models to ``out/models`` in saved-model format. Also writes and returns ``out/costs``,
    which contains the same rows plus each model's ``start_cost`` and ``end_cost``.
    """
    spark = examples.sparkSession
    schema = f"{SCHEMAS['saved_models']}, start_cost double, end_cost double"

    def retrain_batch(models: Sequence) -> DataFrame:
        initial_states = [
            DescentState(np.array([*model.weights, model.bias]), settings.learning_rate)
            for model in models
        ]
        runs = [
            GradientDescent(settings, Objective(features), state)
            for state in initial_states
        ]
        train(examples, runs)
        rows = [
            (
                m.model_id,
                m.model_name,
                run.model.weights,
                run.model.bias,
                m.threshold,
                run.history[0].cost,
                run.cost,
            )
            for m, run in zip(models, runs)
            if run.history
        ]
        return create_small_df(spark, rows, schema).coalesce(1)

    model_batches = batched(
        filter_valid_models(saved_models, len(features)).toLocalIterator(),
        MAX_TRAINERS_PER_PASS,
    )
    retrain_batch(next(model_batches, ())).write.parquet(
        f"{out}/costs", mode="errorifexists"
    )
    for batch in model_batches:
        retrain_batch(batch).write.parquet(f"{out}/costs", mode="append")
    retrained_df = spark.read.schema(schema).parquet(f"{out}/costs")
    write_and_reload(retrained_df.drop("start_cost", "end_cost"), f"{out}/models")
    return retrained_df


def _build_model_inputs(
    bars: DataFrame,
    recipe: FeatureRecipe,
    spec: SeriesSpec = BAR_SERIES,
    also: Sequence[str] = (),
) -> DataFrame:
    dataset_df = train_test_rows(bars, recipe, spec, also)
    return project(
        dataset_df, *BAR_KEY, "split_name", "buy_label", *recipe.inputs, *also
    )
