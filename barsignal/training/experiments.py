"""Fit several models in shared passes over the data and evaluate each on held-out rows.

All functions expect a materialised table, since they scan it several times. If there are no
training rows, they return no rows.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import product, starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignal.functions.calendar import year_of
from barsignal.functions.sql import with_columns, project
from barsignal.operators.evaluation import compare_models, compute_holdout_metrics
from barsignal.operators.examples import FEATURES, numbered_columns
from barsignal.operators.scaling import scale_columns
from barsignal.operators.scoring import LogisticModel, predict_with_row_model
from barsignal.operators.splits import IS_TRAIN
from barsignal.small_tables import double_columns_ddl, create_small_df
from barsignal.training.descent import GradientDescent
from barsignal.training.epochs import DescentSettings
from barsignal.training.likelihood import MaxLikelihood
from barsignal.training.passes import PARTITION_COLUMN, Objective, train

ModelTrainer = GradientDescent | MaxLikelihood


def build_default_trainers(
    settings: DescentSettings = DescentSettings(),
    features: tuple[str, ...] = FEATURES,
    class_weights: tuple[float, float] = (1.0, 1.0),
) -> dict[str, ModelTrainer]:
    """Return the default trainers: adaptive gradient descent, and unregularised maximum likelihood without bias.

    ``class_weights``, given as (buy, sell), apply to gradient descent only.
    """
    return {
        "bold_driver": GradientDescent(settings, Objective(features, *class_weights)),
        "max_likelihood": MaxLikelihood(Objective(features)),
    }


def fit_all(
    rows: DataFrame, trainers: Mapping[str | int, ModelTrainer]
) -> dict[str | int, LogisticModel]:
    """Run the trainers on the training split and return their models under the same keys."""
    train(rows.where(IS_TRAIN), trainers.values())
    return {key: trainer.model for key, trainer in trainers.items()}


def train_and_test(
    rows: DataFrame,
    trainers: Mapping[str | int, ModelTrainer],
    name: str = "model_name",
) -> DataFrame:
    """Fit each trainer's model and return its holdout metrics, with its key in the column ``name``."""
    return compare_models(rows, fit_all(rows, trainers), name)


def run_grid_search(
    rows: DataFrame,
    init_values: Sequence[float] = (0.0, 0.1),
    rates: Sequence[float] = (0.01, 0.1, 1.0),
    l2_values: Sequence[float] = (0.0, 0.1, 10.0),
    steps: int = 20,
    features: tuple[str, ...] = FEATURES,
) -> DataFrame:
    """Return the model and holdout metrics for every combination of initial value, learning rate and L2 strength."""
    grid = list(product(init_values, rates, l2_values))
    trainers = [
        GradientDescent(
            DescentSettings.fixed_rate(steps, rate, l2, init), Objective(features)
        )
        for init, rate, l2 in grid
    ]
    metrics_df = train_and_test(rows, dict(enumerate(trainers)), "trial")
    params_ddl = double_columns_ddl(
        "init_value",
        "learning_rate",
        "l2_lambda",
        *numbered_columns("w", len(features)),
        "bias",
    )
    trials_df = create_small_df(
        rows.sparkSession,
        [
            (trial, *grid[trial], *trainer.state.point)
            for trial, trainer in enumerate(trainers)
        ],
        f"trial bigint, {params_ddl}",
    )
    return F.broadcast(trials_df).join(metrics_df, "trial").drop("trial")


def run_walk_forward_validation(
    examples: DataFrame,
    settings: DescentSettings = DescentSettings.fixed_rate(steps=20, rate=0.5),
    features: tuple[str, ...] = FEATURES,
) -> DataFrame:
    """For each ``test_year`` except the earliest, train a model on all earlier years and evaluate it on that year."""
    df = with_columns(examples, {PARTITION_COLUMN: year_of("bar_time")})
    years = sorted(
        year for (year,) in project(df, PARTITION_COLUMN).distinct().collect()
    )
    trainers = {
        year: GradientDescent(
            settings, Objective(features, parts=range(years[0], year))
        )
        for year in years[1:]
    }
    train(df, trainers.values())

    # One row per calendar year, so small enough to broadcast.
    models_df = create_small_df(
        df.sparkSession,
        [
            (year, trainer.n_rows, *trainer.state.point)
            for year, trainer in trainers.items()
        ],
        f"{PARTITION_COLUMN} int, n_earlier bigint, {double_columns_ddl(*numbered_columns('w', len(features)), 'bias')}",
    )
    # Predict from the sign of the log odds, since tiny positive log odds round to a probability of exactly 0.5.
    scored_df = predict_with_row_model(
        df.join(F.broadcast(models_df), PARTITION_COLUMN), features
    )
    test_df = with_columns(
        scored_df, {"prediction": "int(log_odds > 0)", "split_name": "'test'"}
    )
    metrics_df = compute_holdout_metrics(test_df, [PARTITION_COLUMN, "n_earlier"]).drop(
        "n_train", "train_loss"
    )
    return metrics_df.withColumnsRenamed(
        {PARTITION_COLUMN: "test_year", "n_earlier": "n_train"}
    )


def compare_feature_sets(
    rows: DataFrame, feature_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return holdout metrics of an unregularised maximum likelihood model without bias for each raw feature set.

    Each row is scaled across the features of the set; if they are all equal, they are set to zero.
    """
    trainers = {
        name: MaxLikelihood(Objective(tuple(columns), row_scaled=True))
        for name, columns in feature_sets.items()
    }
    models = fit_all(rows, trainers)

    def evaluate_feature_set(name: str, columns: Sequence[str]) -> DataFrame:
        scaled_df = scale_columns(rows, columns, into=columns).fillna(
            0.0, list(columns)
        )
        return compare_models(scaled_df, {name: models[name]}, "feature_set")

    return reduce(
        DataFrame.unionByName, starmap(evaluate_feature_set, feature_sets.items())
    )
