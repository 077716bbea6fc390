"""Tests for model scoring: probabilities, predictions, losses and gradients."""

import math

import pytest

from barsignal.operators import scoring
from barsignal.operators.examples import filter_scorable_examples
from barsignal.operators.scoring import (
    LogisticModel,
    compute_loss_gradient,
    find_invalid_models,
    predict,
    predict_with_models,
    predict_with_saved_models,
)
from barsignal.plans import scoring_sql
from barsignal.small_tables import create_small_df
from barsignal.sources.tables import SCHEMAS, read_table
from tests.support import assert_matches_sql, assert_rows

FEATURE_COLUMNS = ("x1", "x2")


@pytest.fixture
def four_examples(spark):
    rows = [(1, 1.0, 2.0), (1, 2.0, 0.0), (0, -1.0, 1.0), (1, 0.0, -1.0)]
    return create_small_df(spark, rows, "buy_label int, x1 double, x2 double")


def gradients(examples_df, param_vectors, **loss_kwargs):
    """Return the ``compute_loss_gradient`` row for each ``[*weights, bias]`` vector, in input order."""
    rows = [
        (i, "m", params[:-1], params[-1], None)
        for i, params in enumerate(param_vectors)
    ]
    models_df = create_small_df(examples_df.sparkSession, rows, SCHEMAS["saved_models"])
    return (
        compute_loss_gradient(examples_df, models_df, FEATURE_COLUMNS, **loss_kwargs)
        .orderBy("model_id")
        .collect()
    )


def test_untrained_model_always_predicts_sell(four_examples):
    predictions_df = predict(four_examples, LogisticModel.untrained(FEATURE_COLUMNS))
    assert_rows(
        predictions_df.select("probability", "prediction").distinct(), [(0.5, 0)]
    )


def test_multi_model_scoring_matches_single_model_scoring(four_examples):
    models = {
        "it's": LogisticModel(FEATURE_COLUMNS, (0.1, -1e-300), 0.3, threshold=0.6),
        "b\\": LogisticModel(("x2",), (-2.0,)),
    }
    scores_df = predict_with_models(four_examples, models)
    for name, model in models.items():
        assert_rows(
            scores_df.where(scores_df.model_name == name).drop("model_name"),
            predict(four_examples, model),
        )


def test_cost_and_gradient_at_zero(four_examples):
    (unweighted,) = gradients(four_examples, [[0.0, 0.0, 0.0]])
    (weighted,) = gradients(
        four_examples, [[0.0, 0.0, 0.0]], pos_weight=2.0, neg_weight=3.0
    )
    assert unweighted[1:] == pytest.approx((4, 0, math.log(2), -0.5, 0, -0.25))
    assert weighted[1:] == pytest.approx(
        (4, 0, 9 / 4 * math.log(2), -1.125, 0.125, -0.375)
    )


def test_gradient_matches_finite_differences(four_examples):
    params, h = [0.3, -0.8, 0.2], 1e-6
    perturbed_params = [
        [v + sign * h * (i == j) for j, v in enumerate(params)]
        for i in range(3)
        for sign in (1, -1)
    ]
    base, *perturbed = gradients(
        four_examples,
        [params, *perturbed_params],
        pos_weight=2.0,
        neg_weight=3.0,
        l2=5.0,
    )
    numerical_gradient = [
        (plus.cost - minus.cost) / (2 * h)
        for plus, minus in zip(perturbed[::2], perturbed[1::2])
    ]
    assert [base.dw1, base.dw2, base.db] == pytest.approx(numerical_gradient, abs=1e-8)
    assert base.penalty == pytest.approx(5.0 * (0.3**2 + 0.8**2) / 8)


def test_cost_is_numerically_stable_when_probabilities_saturate(four_examples):
    (row,) = gradients(four_examples, [[0.0, 1e6, 0.0]])
    assert row.cost == pytest.approx((2e6 + math.log(2)) / 4, rel=1e-12)


def test_dot_product_overflow_yields_valid_probability(spark):
    df = create_small_df(
        spark,
        [(1, 1e308, 1e308), (2, 1e308, 1e307), (3, 1e307, 1e308)],
        "i int, x1 double, x2 double",
    )
    models_df = create_small_df(
        spark, [(1, "steep", [64.0, -64.0], 0.0, None)], SCHEMAS["saved_models"]
    )
    scores_df = predict_with_saved_models(df, models_df, FEATURE_COLUMNS).select(
        "i", "probability", "prediction"
    )
    assert_rows(scores_df, [(1, 0.5, 0), (2, 1.0, 1), (3, 0.0, 0)])


def test_invalid_models_are_reported_with_reason(spark, awkward_dir):
    invalid_df = find_invalid_models(read_table(spark, awkward_dir, "saved_models"))
    assert dict(invalid_df.select("model_name", "problem").collect()) == {
        "no weights": "no weights",
        "too few": "wrong number of weights",
        "a hole": "weight is not finite",
        "diverged": "weight is not finite",
        "no bias": "bias is not finite",
    }


def test_scoring_falls_back_to_join_above_inline_model_limit(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(scoring, "MAX_INLINE_MODELS", 2)
    examples_df = filter_scorable_examples(
        read_table(spark, awkward_dir, "labeled_examples")
    )
    scores_df = predict_with_saved_models(
        examples_df, read_table(spark, awkward_dir, "saved_models")
    )
    assert_matches_sql(
        scores_df.select("model_id", "example_id", "log_odds", "probability"),
        scoring_sql.EXAMPLE_SCORES,
        awkward_dir,
    )


def test_unregularized_cost_is_finite_for_large_weights(four_examples):
    (row,) = gradients(four_examples, [[1e160, 0.0, 0.0]])
    assert (row.penalty, row.cost) == pytest.approx((0, math.log(2) / 4))
