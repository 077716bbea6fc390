"""Daily job: merge updates, retrain and evaluate both models, and score each symbol's latest bar."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignal.folders import scratch_scope, write_and_reload
from barsignal.functions.sql import project
from barsignal.jobs.history import STORED_SERIES, PriceHistory
from barsignal.jobs.models import model_rows, save_models
from barsignal.operators.bars import BAR_KEY
from barsignal.operators.evaluation import compare_models
from barsignal.operators.features import (
    DEFAULT_FEATURE_CONFIG,
    FeatureRecipe,
    get_latest_model_inputs,
)
from barsignal.operators.scoring import predict_with_models
from barsignal.small_tables import create_small_df
from barsignal.training.epochs import DescentSettings
from barsignal.training.experiments import fit_all, build_default_trainers

_MODEL_SUMMARY_SCHEMA = "model_name string, weights array<double>, bias double, n_train bigint, train_loss double, test_f1 double"


@scratch_scope()
def retrain_and_signal(
    history: PriceHistory,
    delivery: int,
    updates: DataFrame,
    out: str,
    recipe: FeatureRecipe = DEFAULT_FEATURE_CONFIG,
    settings: DescentSettings = DescentSettings(),
) -> DataFrame:
    """Merge an update batch, fit both default models on the full history, and score each symbol's latest bar.

    Writes ``models`` (in saved-model format) and ``signals`` under ``out`` and returns the signals. Each includes its
    model's coefficients, training loss and test F1 to indicate reliability. Both tables are empty without training data.
    """
    spark = updates.sparkSession
    history.merge(delivery, updates)
    bars = history.bars.read()
    dataset_df = model_rows(bars, recipe, STORED_SERIES)
    models = fit_all(dataset_df, build_default_trainers(settings, recipe.inputs))
    scores = project(
        compare_models(dataset_df, models),
        "model_name",
        "n_train",
        "train_loss",
        "buy_f1",
    ).collect()
    save_models(spark, models if scores else {}, f"{out}/models", recipe.model_features)

    model_summaries = [
        (name, models[name].weights, models[name].bias, *metrics)
        for name, *metrics in scores
    ]
    predictions_df = predict_with_models(
        get_latest_model_inputs(bars, recipe, STORED_SERIES).where("is_scorable"),
        models,
    )
    predictions_df = project(
        predictions_df, "model_name", *BAR_KEY, "probability", "prediction"
    )
    return write_and_reload(
        predictions_df.join(
            F.broadcast(create_small_df(spark, model_summaries, _MODEL_SUMMARY_SCHEMA)),
            "model_name",
        ),
        f"{out}/signals",
    )
