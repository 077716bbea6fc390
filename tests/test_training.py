"""Test the trainers against in-memory reference implementations."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException, PythonException

from barsignal.jobs import models as model_jobs
from barsignal.operators import lookups
from barsignal.operators.examples import numbered_columns
from barsignal.operators.scoring import predict, predict_with_saved_models
from barsignal.small_tables import create_small_df
from barsignal.sources.tables import SCHEMAS
from barsignal.training import descent, passes, per_series
from barsignal.training.descent import (
    GradientDescent,
    build_balanced_objective,
    fit_descent,
)
from barsignal.training.epochs import DescentSettings
from barsignal.training.experiments import run_walk_forward_validation
from barsignal.training.likelihood import (
    MaxLikelihood,
    Prior,
    fit_lbfgs,
    fit_max_likelihood,
)
from barsignal.training.passes import Objective, train
from barsignal.training.per_series import fit_per_series
from barsignal.training.resumable import ResumableDescent
from tests.brute_force import run_gradient_descent, min_log_loss, mean_log_loss
from tests.support import assert_rows, day

FOUR_X = np.array([[1.0, 2], [2, 0], [-1, 1], [0, -1]])
FOUR_Y = np.array([1, 1, 0, 1])
TWO_FEATURE_OBJECTIVE = Objective(("x1", "x2"))
OUTLIERS = [1e3, 1e6, 1e9, 1e12, 1e15, 1e30, 1e160, 1e300]


def generate_noisy_sample(n_rows, seed=0):
    """Generate five correlated features and a noisy binary label that depends on them."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n_rows, 5)) + 0.5 * rng.normal(size=(n_rows, 1))
    return x, (x @ [1, -0.5, 0.2, 0, 0.3] + 0.4 + rng.logistic(size=n_rows) > 0).astype(
        int
    )


def create_examples_df(spark, x, y, **extra_columns):
    features = dict(zip(numbered_columns("x", x.shape[1]), x.T))
    return spark.createDataFrame(
        pa.table({**extra_columns, "buy_label": y.astype(np.int32), **features})
    )


def assert_same_run(run, expected):
    assert [epoch.cost for epoch in run.history] == pytest.approx(
        expected.costs, rel=1e-10
    )
    assert run.state.point == pytest.approx(expected.point, rel=1e-9, abs=1e-11)
    assert run.state.next_rate == pytest.approx(expected.rate, rel=1e-12)
    assert run.state.n_halvings == expected.n_halvings


def test_fixed_rate_descent_matches_hand_computed_values(spark):
    run = fit_descent(
        create_examples_df(spark, FOUR_X, FOUR_Y),
        DescentSettings.fixed_rate(3, 0.5),
        TWO_FEATURE_OBJECTIVE,
    )
    assert [epoch.cost for epoch in run.history] == pytest.approx(
        [0.693147, 0.554256, 0.467755], abs=1e-6
    )
    assert run.state.point == pytest.approx([0.606754, -0.038947, 0.293936], abs=1e-6)


def test_first_adaptive_epoch_counts_as_cost_increase(spark):
    run = fit_descent(
        create_examples_df(spark, FOUR_X, FOUR_Y),
        DescentSettings(4, learning_rate=1.0, l2=0.0),
        TWO_FEATURE_OBJECTIVE,
    )
    assert [epoch.cost for epoch in run.history] == pytest.approx(
        [0.693147, 0.693147, 0.554256, 0.467755], abs=1e-6
    )
    assert [epoch.rate for epoch in run.history] == pytest.approx([1, 0.5, 0.5, 0.525])
    assert run.history[0].stepped == pytest.approx([0.5, 0, 0.25])


def test_stops_early_after_four_consecutive_epochs_with_unchanged_cost(spark):
    run = fit_descent(
        create_examples_df(spark, FOUR_X, FOUR_Y),
        DescentSettings(learning_rate=0.0),
        TWO_FEATURE_OBJECTIVE,
    )
    assert len(run.history) == 5
    assert run.state.is_stable(run.settings)


@pytest.mark.parametrize(
    "settings",
    [
        DescentSettings(),
        DescentSettings(20, learning_rate=20.0),
        DescentSettings(30, learning_rate=5000.0, init=-1.0, l2=10.0),
        DescentSettings.fixed_rate(600, 0.05, l2=3.0, init=0.1),
        DescentSettings.fixed_rate(12, 30.0),
    ],
)
def test_lookahead_descent_matches_reference_implementation(spark, settings):
    x, y = generate_noisy_sample(3000)
    run = fit_descent(
        create_examples_df(spark, x, y),
        settings,
        Objective(pos_weight=0.7, neg_weight=1.5),
    )
    assert_same_run(
        run,
        run_gradient_descent(x, y, settings, row_weights=np.where(y == 1, 0.7, 1.5)),
    )


@pytest.mark.parametrize("outlier", [1e3, 1e9])
def test_lookahead_descent_matches_reference_with_outliers(spark, outlier):
    x, y = generate_noisy_sample(2000)
    x[:3] *= outlier
    settings = DescentSettings(max_epochs=40)
    assert_same_run(
        fit_descent(create_examples_df(spark, x, y), settings),
        run_gradient_descent(x, y, settings),
    )


def test_descent_and_max_likelihood_share_at_most_six_passes(spark):
    run = GradientDescent()
    assert (
        train(
            create_examples_df(spark, *generate_noisy_sample(3000)),
            [run, MaxLikelihood()],
        )
        <= 6
    )
    assert len(run.history) == 200


def test_task_trainer_and_lookahead_limits_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(passes, "MAX_TRAINERS_PER_PASS", 2)
    monkeypatch.setattr(descent, "LOOKAHEAD", 1)
    x, y = generate_noisy_sample(30)
    runs = [
        GradientDescent(DescentSettings.fixed_rate(steps, 0.3)) for steps in (1, 3, 2)
    ]
    train(create_examples_df(spark, x, y).repartition(40), runs)
    for run in runs:
        assert_same_run(run, run_gradient_descent(x, y, run.settings))


def test_descent_raises_on_divergence(spark):
    with pytest.raises(FloatingPointError, match="diverged"), np.errstate(all="ignore"):
        fit_descent(
            create_examples_df(spark, FOUR_X, FOUR_Y),
            DescentSettings.fixed_rate(50, 1e80, l2=1.0),
            TWO_FEATURE_OBJECTIVE,
        )


@pytest.mark.parametrize("task_rows", [100, 2], ids=["in-task", "in-passes"])
def test_per_series_fit_raises_on_divergence_in_both_code_paths(spark, task_rows):
    examples = create_examples_df(spark, FOUR_X, FOUR_Y, symbol=["A"] * 4)
    settings = DescentSettings.fixed_rate(50, 1e80, l2=1.0)
    with pytest.raises(
        (FloatingPointError, PythonException), match="diverged in epoch 3"
    ), np.errstate(all="ignore"):
        fit_per_series(
            examples,
            settings=settings,
            features=TWO_FEATURE_OBJECTIVE.features,
            task_rows=task_rows,
        ).collect()


def test_walk_forward_validation_predicts_buy_for_tiny_positive_log_odds(spark):
    x = np.array([[1e-10], [-1e-10], [1e-10]])
    bar_times = [day(0), day(1), day(400)]
    scores = run_walk_forward_validation(
        create_examples_df(spark, x, np.array([1, 0, 1]), bar_time=bar_times),
        features=("x1",),
    )
    assert_rows(scores.orderBy("test_year").select("tp", "fn").tail(1), [(1, 0)])


def test_balanced_objective_requires_both_classes(spark):
    objective = build_balanced_objective(create_examples_df(spark, FOUR_X, FOUR_Y))
    assert (objective.pos_weight, objective.neg_weight) == pytest.approx((2 / 3, 2))
    assert (
        build_balanced_objective(create_examples_df(spark, FOUR_X, np.ones(4))) is None
    )


def test_resumed_run_ignores_incomplete_checkpoint(spark, tmp_path):
    x, y = generate_noisy_sample(500)
    examples = create_examples_df(spark, x, y)
    settings = DescentSettings(30, learning_rate=20.0)
    assert (
        ResumableDescent(spark, str(tmp_path), settings, save_every=1)
        .run(examples, stop_after=3)
        .epochs_run
        == 3
    )
    (max(Path(tmp_path).iterdir()) / "_SUCCESS").unlink()

    resumed = ResumableDescent(spark, str(tmp_path), settings)
    assert resumed.states.last_commit() == 2
    assert resumed.run(examples).point == pytest.approx(
        run_gradient_descent(x, y, settings).point, rel=1e-9
    )
    # A completed run has no epochs left, so it never reads the examples.
    assert resumed.run(examples=None).epochs_run == resumed.states.last_commit()
    with pytest.raises(ValueError, match="other settings"):
        ResumableDescent(spark, str(tmp_path), DescentSettings()).run(examples)


@pytest.mark.parametrize(
    ("task_rows", "max_broadcast_rows"), [(None, 100), (128, 100), (128, 1)]
)
def test_per_series_models_match_independent_fits(
    spark, monkeypatch, task_rows, max_broadcast_rows
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    monkeypatch.setattr(per_series, "MAX_TRAINERS_PER_PASS", 1)
    samples = {
        f"s{n}": generate_noisy_sample(n, seed=n)
        for n in [*range(1, 20), 127, 128, 129, 256, 700]
    }
    # This series starts with a zero gradient, so it stops early while the others keep training.
    samples["flat"] = np.ones((2, 5)), np.array([0, 1])
    symbols = [symbol for symbol, (x, _) in samples.items() for _ in x]
    examples = create_examples_df(
        spark, *map(np.concatenate, zip(*samples.values())), symbol=symbols
    )
    settings = DescentSettings(25, learning_rate=3.0)
    assert_rows(
        fit_per_series(examples, settings=settings, task_rows=task_rows),
        [
            (symbol, *run_gradient_descent(x, y, settings).point.tolist())
            for symbol, (x, y) in samples.items()
        ],
    )


def row_scaled(x):
    return (x - x.mean(axis=1, keepdims=True)) / x.std(axis=1, keepdims=True)


@pytest.mark.parametrize(
    "distort",
    [
        pytest.param(lambda x: x, id="plain"),
        pytest.param(
            lambda x: row_scaled(x * [0.02, 0.5, 0.05, 3, 1] + [0, 0, 1, 50, 0]),
            id="row-scaled",
        ),
        pytest.param(
            lambda x: x * [1e-9, 1e9, 1, 0, 1] + [0, 0, 0, 0, 7], id="mixed-units"
        ),
        pytest.param(lambda x: x * [1e-200, 1e200, 1, 1, 1], id="extreme-units"),
        pytest.param(lambda x: x[:, [0, 0, 1, 1, 1]], id="repeated-features"),
    ],
)
def test_max_likelihood_reaches_minimum_loss(spark, distort):
    x, y = generate_noisy_sample(2000)
    x = distort(x)
    fit = fit_max_likelihood(create_examples_df(spark, x, y))
    assert fit.model.bias == 0
    assert fit.loss == pytest.approx(mean_log_loss(x @ fit.model.weights, y), abs=1e-12)
    assert fit.loss == pytest.approx(
        min_log_loss(x / (np.abs(x).max(axis=0) + 1e-300), y), abs=1e-9
    )


@pytest.mark.parametrize("n_rows", [1, 4, 300])
def test_separable_data_gives_finite_weights_and_near_zero_loss(spark, n_rows):
    x, _ = generate_noisy_sample(n_rows)
    fit = fit_max_likelihood(
        create_examples_df(spark, x, (x[:, 0] > x[:, 1]).astype(int))
    )
    assert fit.loss < 1e-8
    assert np.isfinite(fit.model.weights).all()


def fit_with_outliers(spark, x, y, outlier_sets):
    """Return the maximum-likelihood loss for each set of outliers appended with label 1, fitting in shared passes."""
    samples = [
        (np.vstack([x, rows]), np.append(y, [1] * len(rows))) for rows in outlier_sets
    ]
    part_ids = np.repeat(
        np.arange(len(samples)), [len(labels) for _, labels in samples]
    )
    fits = [
        MaxLikelihood(Objective(parts=range(part_id, part_id + 1)))
        for part_id in range(len(samples))
    ]
    train(
        create_examples_df(
            spark, *map(np.concatenate, zip(*samples)), part=part_ids
        ).coalesce(1),
        fits,
    )
    for fit, (rows, labels) in zip(fits, samples):
        assert (fit.n_rows, fit.loss) == pytest.approx(
            (len(rows), mean_log_loss(rows @ fit.model.weights, labels))
        )
        assert fit.n_iterations <= 100
    return [fit.loss for fit in fits]


def test_correctly_classified_outlier_does_not_prevent_convergence(spark):
    x, y = generate_noisy_sample(2000)
    outlier_sets = [
        [row]
        for scale in OUTLIERS
        for row in ([scale, -scale, 0, 0, scale], [scale, 1, 1, 1, 1])
    ]
    assert fit_with_outliers(spark, x, y, outlier_sets) == pytest.approx(
        [min_log_loss(x, y) * 2000 / 2001] * 16, abs=1e-8
    )


def test_misclassified_outlier_constrains_weights_only_along_its_direction(spark):
    x, y = generate_noisy_sample(2000)
    one_feature_losses = fit_with_outliers(
        spark, x, y, [[[-scale, 1, 1, 1, 1]] for scale in OUTLIERS[2:]]
    )
    assert one_feature_losses == pytest.approx(
        [min_log_loss(x[:, 1:], y) * 2000 / 2001] * 6, abs=2e-6
    )
    two_feature_losses = fit_with_outliers(
        spark, x, y, [[[-scale, scale, 0, 0, 0]] for scale in OUTLIERS[2:]]
    )
    tied_weights_x = np.column_stack([x[:, 0] + x[:, 1], x[:, 2:]])
    assert two_feature_losses == pytest.approx(
        [min_log_loss(tied_weights_x, y) * 2000 / 2001] * 6, abs=2e-6
    )


def test_opposing_outliers_constrain_only_one_weight(spark):
    x, y = generate_noisy_sample(2000)
    outlier_sets = [
        [[scale, 0, 0, 0, 0], [-scale, 0, 0, 0, 0], [0, -scale, 0, 0, 0]]
        for scale in OUTLIERS[2:]
    ]
    expected_loss = (2000 * min_log_loss(x[:, 1:], y) + 2 * np.log(2)) / 2003
    assert fit_with_outliers(spark, x, y, outlier_sets) == pytest.approx(
        [expected_loss] * 6, abs=2e-6
    )


def test_later_batches_converge_after_single_row_batches_with_extreme_values(spark):
    x, y = generate_noisy_sample(2000)
    single_row_batches = [
        (np.array([[-scale, scale, 0, 0, 0]]), np.ones(1)) for scale in (1e-300, 1e160)
    ]
    prior = Prior(np.zeros(6), np.eye(6))
    for batch in [(x[:100], y[:100]), *single_row_batches, (x[100:], y[100:])]:
        train(
            create_examples_df(spark, *batch).coalesce(1),
            [fit := MaxLikelihood(prior=prior)],
        )
        prior = fit.posterior
    tied_weights_x = np.column_stack([x[:, 0] + x[:, 1], x[:, 2:]])
    assert fit.loss == pytest.approx(
        min_log_loss(tied_weights_x[100:], y[100:]), abs=1e-3
    )


def test_all_three_solvers_agree_on_well_conditioned_data(spark):
    examples = create_examples_df(spark, *generate_noisy_sample(2000))
    assert fit_lbfgs(examples).weights == pytest.approx(
        fit_max_likelihood(examples).model.weights, abs=1e-4
    )
    descent_run = GradientDescent(DescentSettings(learning_rate=1.0, l2=0.0))
    mle_fit = MaxLikelihood(fit_bias=True)
    train(examples, [descent_run, mle_fit])
    assert descent_run.state.point == pytest.approx(mle_fit.posterior.point, abs=1e-4)


def test_saved_model_reproduces_original_predictions(spark, tmp_path):
    examples = create_examples_df(
        spark, *generate_noisy_sample(200), example_id=np.arange(200)
    )
    model = fit_max_likelihood(examples).model
    model_jobs.save_models(spark, {"best": model}, f"{tmp_path}/models")
    expected_df = predict(examples, model)
    assert_rows(
        predict_with_saved_models(
            examples, spark.read.parquet(f"{tmp_path}/models")
        ).select(expected_df.columns),
        expected_df,
        0,
        0,
    )


def test_retraining_covers_all_models_and_never_overwrites(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(model_jobs, "MAX_TRAINERS_PER_PASS", 2)
    x, y = generate_noisy_sample(100)
    settings = DescentSettings.fixed_rate(3, 0.5, l2=0.1)
    saved_models = create_small_df(
        spark,
        [(i, f"m{i}", [i / 10] * 5, -1.0, 0.4) for i in range(5)],
        SCHEMAS["saved_models"],
    )
    retrained_models = model_jobs.retrain_models(
        create_examples_df(spark, x, y), saved_models, f"{tmp_path}/new", settings
    )

    expected_params = [
        run_gradient_descent(x, y, settings, start=[i / 10] * 5 + [-1.0]).point.tolist()
        for i in range(5)
    ]
    output_df = spark.read.parquet(f"{tmp_path}/new/models")
    assert output_df.dtypes == saved_models.dtypes
    assert_rows(
        output_df,
        [
            (i, f"m{i}", params[:-1], params[-1], 0.4)
            for i, params in enumerate(expected_params)
        ],
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        model_jobs.retrain_models(
            create_examples_df(spark, x, y),
            retrained_models,
            f"{tmp_path}/new",
            settings,
        )
