"""Queries that train models on precomputed examples or price bars."""

from pyspark.sql import DataFrame, SparkSession

from barsignal.folders import materialize, new_temp_path, scratch_scope, storing_result
from barsignal.functions.logistic import log_loss
from barsignal.functions.metrics import BUY_METRICS, CONFUSION_CELLS
from barsignal.functions.sql import literal, project, aggregate_by
from barsignal.jobs import daily, models, signals
from barsignal.jobs.history import PriceHistory
from barsignal.operators.examples import (
    FEATURES,
    numbered_columns,
    split_examples,
    expand_vector,
    filter_training_examples,
)
from barsignal.operators.features import (
    DEFAULT_FEATURE_CONFIG,
    get_indicator_names,
    train_test_rows,
)
from barsignal.operators.scoring import LogisticModel, predict
from barsignal.operators.splits import IS_TEST, IS_TRAIN
from barsignal.small_tables import double_columns_ddl, create_small_df
from barsignal.sources.tables import read_table
from barsignal.training import experiments, likelihood
from barsignal.training.descent import (
    GradientDescent,
    build_balanced_objective,
    fit_descent,
)
from barsignal.training.epochs import DescentSettings
from barsignal.training.records import build_run_summary
from barsignal.training.resumable import ResumableDescent

_WEIGHT_COLUMNS = numbered_columns("w")
_MODEL_COLUMNS = (*_WEIGHT_COLUMNS, "bias")


@scratch_scope()
def fit_gradient_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train for 50 steps at a fixed learning rate of 0.5 and return the model with the last cost and gradient."""
    run = fit_descent(
        _load_examples(spark, data_dir), DescentSettings.fixed_rate(steps=50, rate=0.5)
    )
    return project(
        build_run_summary(spark, run),
        "n_rows",
        *_MODEL_COLUMNS,
        "last_cost",
        *numbered_columns("dw"),
        "db",
    )


@scratch_scope()
def fit_bold_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train for 20 epochs, using the bold driver schedule to recover from an excessive initial learning rate of 20."""
    run = fit_descent(
        _load_examples(spark, data_dir),
        DescentSettings(max_epochs=20, learning_rate=20.0),
    )
    return project(
        build_run_summary(spark, run),
        *_MODEL_COLUMNS,
        "last_cost",
        "next_rate",
        "n_halvings",
    )


@scratch_scope()
def fit_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with early stopping on a cost plateau and return the model, stop reason and epoch count."""
    run = fit_descent(
        _load_examples(spark, data_dir), DescentSettings(learning_rate=1.0)
    )
    return project(
        build_run_summary(spark, run),
        *_MODEL_COLUMNS,
        "last_cost",
        "stop_reason",
        "epochs_run",
    )


@scratch_scope()
def fit_class_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train for 30 steps with balanced class weights; return no rows unless both classes are present."""
    examples_df = _load_examples(spark, data_dir)
    settings = DescentSettings.fixed_rate(steps=30, rate=0.5)
    objective = build_balanced_objective(examples_df)
    run = (
        fit_descent(examples_df, settings, objective)
        if objective
        else GradientDescent(settings)
    )
    return project(
        build_run_summary(spark, run),
        "pos_weight",
        "neg_weight",
        *_MODEL_COLUMNS,
        "last_cost",
    )


@scratch_scope()
def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-epoch history of the default training run, also writing it as a table and a text log."""
    history_df = models.record_run(
        spark,
        fit_descent(_load_examples(spark, data_dir)),
        new_temp_path(spark, "training"),
    )
    return project(history_df, "epoch", "cost", "learning_rate", *_MODEL_COLUMNS)


@scratch_scope()
def fit_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default run's checkpoint after stopping at 100 epochs and its final state after resuming."""
    examples_df = _load_examples(spark, data_dir)
    checkpoint_dir = new_temp_path(spark, "resumable-run")

    def run_stage(name: str, stop_after: int | None) -> DataFrame:
        trainer = ResumableDescent(spark, checkpoint_dir)
        trainer.run(examples_df, stop_after)
        state_df = expand_vector(trainer.states.read(), "weights", _WEIGHT_COLUMNS)
        return state_df.selectExpr(
            f"{literal(name)} AS stage",
            "epochs_run",
            *_MODEL_COLUMNS,
            "last_cost",
            "next_rate",
        )

    return run_stage("stopped", stop_after=100).unionByName(
        run_stage("finished", stop_after=None)
    )


@scratch_scope()
def fit_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start each valid saved model for 20 steps on the current examples and save it as a new version."""
    saved_models_df = read_table(spark, data_dir, "saved_models")
    retrained_df = models.retrain_models(
        _load_examples(spark, data_dir),
        saved_models_df,
        new_temp_path(spark, "retrained-models"),
    )
    return project(
        expand_vector(retrained_df, "weights", _WEIGHT_COLUMNS),
        "model_id",
        "start_cost",
        "end_cost",
        *_MODEL_COLUMNS,
    )


@scratch_scope()
def fit_max_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the model that minimizes mean log loss, without a bias term or regularization."""
    fit_result = likelihood.fit_max_likelihood(_load_examples(spark, data_dir))
    fitted_models = {"max_likelihood": fit_result.model} if fit_result.n_rows else {}
    models.save_models(spark, fitted_models, new_temp_path(spark, "best-model"))
    rows = [
        (fit_result.n_rows, fit_result.loss, *model.weights)
        for model in fitted_models.values()
    ]
    return create_small_df(
        spark, rows, f"n_rows bigint, {double_columns_ddl('cost', *_WEIGHT_COLUMNS)}"
    )


@storing_result
def fit_lbfgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights and mean log loss from Spark ML's L-BFGS solver, without a bias term or regularization."""
    examples_df = _load_examples(spark, data_dir)
    model = likelihood.fit_lbfgs(examples_df) or LogisticModel.untrained()
    metric_exprs = {
        "n_rows": "count(*)",
        "cost": f"avg({log_loss('log_odds', 'buy_label')})",
    }
    weight_exprs = dict(zip(_WEIGHT_COLUMNS, map(literal, model.weights)))
    return aggregate_by(
        predict(examples_df, model), [], metric_exprs | weight_exprs
    ).where("n_rows > 0")


@storing_result
def predict_lbfgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an L-BFGS model on the training set and return its predictions for the test set."""
    examples_df = _load_split_examples(spark, data_dir, "example_id")
    model = likelihood.fit_lbfgs(examples_df.where(IS_TRAIN))
    predictions_df = predict(
        examples_df.where(IS_TEST if model else "false"),
        model or LogisticModel.untrained(),
    )
    return project(
        predictions_df, "example_id", "buy_label", "probability", "prediction"
    )


@storing_result
def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both default trainers on the same chronological train/test split."""
    metrics_df = experiments.train_and_test(
        _load_split_examples(spark, data_dir), experiments.build_default_trainers()
    )
    return project(metrics_df, *models.REPORT_COLUMNS)


@storing_result
def settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search initial values, learning rates and L2 penalties; return each model with its train and test loss."""
    trials_df = experiments.run_grid_search(_load_split_examples(spark, data_dir))
    return project(
        trials_df,
        "init_value",
        "learning_rate",
        "l2_lambda",
        *_MODEL_COLUMNS,
        "train_loss",
        "test_loss",
    )


@storing_result
def walk_forward_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's test metrics using a model trained only on earlier years."""
    yearly_metrics_df = experiments.run_walk_forward_validation(
        _load_examples(spark, data_dir, "bar_time")
    )
    return project(
        yearly_metrics_df,
        "test_year",
        "n_train",
        "n_test",
        "test_loss",
        *CONFUSION_CELLS,
        "buy_f1",
    )


def buy_sell_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on price bars with the default settings and write a buy/sell signal for each held-out bar."""
    return signals.holdout_signals(
        read_table(spark, data_dir, "price_bars"), new_temp_path(spark, "signals")
    )


def max_likelihood_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a signal for each valid bar from a maximum-likelihood model without a bias term or regularization."""
    return signals.best_fit_signals(read_table(spark, data_dir, "price_bars"))


def daily_retrain_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job: upsert the updates, retrain and evaluate both models, and write their latest-bar signals."""
    output_dir = new_temp_path(spark, "daily-run")
    history = PriceHistory(spark, f"{output_dir}/history")
    history.load(read_table(spark, data_dir, "price_bars"))
    return daily.retrain_and_signal(
        history, 1, read_table(spark, data_dir, "bar_updates"), output_dir
    )


def per_symbol_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one model per symbol with the default settings, and return each with its test metrics."""
    results_df = models.per_symbol_models(
        read_table(spark, data_dir, "price_bars"), new_temp_path(spark, "symbol-models")
    )
    return project(
        results_df,
        "symbol",
        "n_train",
        "n_test",
        *_MODEL_COLUMNS,
        *CONFUSION_CELLS,
        *BUY_METRICS,
    )


@storing_result
def feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare metrics for each indicator period's five features and for the full set of fourteen."""
    feature_sets = {
        f"period_{n}": DEFAULT_FEATURE_CONFIG.primary_features + get_indicator_names(n)
        for n in DEFAULT_FEATURE_CONFIG.periods
    }
    features_df = train_test_rows(
        read_table(spark, data_dir, "price_bars"),
        also=DEFAULT_FEATURE_CONFIG.all_features,
    )
    features_df = materialize(
        project(
            features_df, "split_name", "buy_label", *DEFAULT_FEATURE_CONFIG.all_features
        ),
        "all-features",
    )
    metrics_df = experiments.compare_feature_sets(
        features_df, feature_sets | {"all": DEFAULT_FEATURE_CONFIG.all_features}
    )
    return project(
        metrics_df,
        "feature_set",
        "n_train",
        "n_test",
        "train_loss",
        "test_loss",
        *CONFUSION_CELLS,
        "buy_f1",
    )


def _load_examples(spark: SparkSession, data_dir: str, *also: str) -> DataFrame:
    examples_df = filter_training_examples(
        read_table(spark, data_dir, "labeled_examples")
    )
    return materialize(project(examples_df, *also, "buy_label", *FEATURES), "examples")


def _load_split_examples(spark: SparkSession, data_dir: str, *also: str) -> DataFrame:
    examples_df = split_examples(read_table(spark, data_dir, "labeled_examples"))
    return materialize(
        project(examples_df, *also, "split_name", "buy_label", *FEATURES), "examples"
    )
