"""Property checks for queries that have no unique expected result."""

from collections import defaultdict

import numpy as np
import pyarrow.compute as pc
import pytest

from barsignal.cli import get_builtin_queries
from barsignal.operators.examples import numbered_columns
from barsignal.operators.features import DEFAULT_FEATURE_CONFIG, get_indicator_names
from barsignal.plans import (
    datasets_sql,
    evaluation,
    indicators,
    indicators_sql,
    streams,
    training,
    training_sql,
)
from barsignal.plans.shared_sql import (
    EXAMPLE_CTES,
    PREDICTION_LABEL_CTES,
    bar_pipeline_ctes,
)
from barsignal.training import experiments
from barsignal.training.epochs import DescentSettings
from tests.brute_force import (
    arrays_of,
    fit_optimal_weights,
    confusion_counts,
    run_gradient_descent,
    is_near_quantile,
    min_log_loss,
    mean_log_loss,
    sigmoid,
)
from tests.support import assert_matches_sql, assert_rows, collect_sorted_rows, run_sql
from tests.test_queries_against_sql import SQL_BY_QUERY

PROPERTY_TESTED_QUERIES = [
    training.fit_early_stop,
    training.fit_max_likelihood,
    training.fit_lbfgs,
    training.predict_lbfgs,
    training.model_comparison,
    training.max_likelihood_signals,
    training.feature_set_comparison,
    training.daily_retrain_signals,
    streams.stream_online_fit,
    indicators.indicator_quantiles,
    evaluation.buy_cutoffs,
]


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return f"{data_root}/sf0.01" if request.param == "sample" else awkward_dir


def load_examples(data_dir):
    return run_sql(
        f"WITH {EXAMPLE_CTES} SELECT * FROM split_examples ORDER BY example_id",
        data_dir,
    )


def split_train_test(table):
    return (table.filter(pc.field("split_name") == name) for name in ("train", "test"))


def get_weights(row):
    return np.array([row[name] for name in numbered_columns("w")])


def test_all_builtin_queries_are_covered():
    assert set(get_builtin_queries().values()) == {
        *SQL_BY_QUERY,
        *PROPERTY_TESTED_QUERIES,
    }


@pytest.mark.parametrize(
    "query", PROPERTY_TESTED_QUERIES, ids=lambda query: query.__name__
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_early_stopping_matches_reference_gradient_descent(spark, data_dir):
    expected = run_gradient_descent(
        *arrays_of(load_examples(data_dir)), DescentSettings(learning_rate=1.0)
    )
    (row,) = training.fit_early_stop(spark, data_dir).collect()
    assert expected.stabilized and row.stop_reason == "stabilized"
    # Floating-point rounding can change when costs tie, shifting the stopping point by an epoch or two.
    assert abs(row.epochs_run - len(expected.costs)) <= 2
    assert [*get_weights(row), row.bias] == pytest.approx(expected.point, abs=1e-6)
    assert row.last_cost == pytest.approx(expected.costs[-1], abs=1e-11)


@pytest.mark.parametrize(
    "query", [training.fit_max_likelihood, training.fit_lbfgs], ids=["newton", "lbfgs"]
)
def test_fitted_weights_minimize_log_loss(spark, data_dir, query):
    x, y = arrays_of(load_examples(data_dir))
    (row,) = query(spark, data_dir).collect()
    assert row.n_rows == len(x)
    assert row.cost == pytest.approx(mean_log_loss(x @ get_weights(row), y), abs=1e-12)
    assert row.cost == pytest.approx(min_log_loss(x, y), abs=1e-7)


def test_lbfgs_predictions_match_reference_fit(spark, data_dir):
    train, test = split_train_test(load_examples(data_dir))
    predictions = (
        training.predict_lbfgs(spark, data_dir).toArrow().sort_by("example_id")
    )
    assert_rows(
        predictions.select(["example_id", "buy_label"]),
        test.select(["example_id", "buy_label"]),
    )
    actual = np.asarray(predictions["probability"])
    expected = sigmoid(arrays_of(test)[0] @ fit_optimal_weights(*arrays_of(train)))
    assert actual == pytest.approx(expected, abs=1e-3)
    assert (
        predictions["prediction"].to_pylist() == (actual > 0.5).tolist()
        and 0.2 < np.mean(actual > 0.5) < 0.8
    )


def test_daily_retrain_scores_latest_bars_with_both_models(spark, data_dir):
    signals_df = training.daily_retrain_signals(spark, data_dir)
    assert_matches_sql(
        signals_df.where("model_name = 'bold_driver'"),
        training_sql.DAILY_DESCENT_SIGNALS,
        data_dir,
    )

    rows = run_sql(training_sql.DAILY_MODEL_ROWS, data_dir).sort_by("symbol")
    (x, y), (test_x, test_y) = map(arrays_of, split_train_test(rows))
    latest = rows.filter(pc.field("split_name") == "latest")
    mle_df = signals_df.where("model_name = 'max_likelihood'").drop(
        "model_name", "bar_time"
    )
    weights = mle_df.first().weights
    tp, fp, fn, _ = confusion_counts(test_x @ weights, test_y)
    summary = (
        weights,
        0.0,
        len(x),
        mean_log_loss(x @ weights, y),
        2 * tp / (2 * tp + fp + fn),
    )
    probs = sigmoid(arrays_of(latest)[0] @ weights).tolist()
    assert_rows(
        mle_df,
        [
            (symbol, p, int(p > 0.5), *summary)
            for symbol, p in zip(latest["symbol"].to_pylist(), probs)
        ],
    )
    assert mean_log_loss(x @ weights, y) <= min_log_loss(x, y) + 1e-7


def test_model_comparison_uses_same_split_for_both_trainers(spark, data_dir):
    (x, y), (test_x, test_y) = map(arrays_of, split_train_test(load_examples(data_dir)))
    bold_driver_row, mle_row = (
        training.model_comparison(spark, data_dir).orderBy("model_name").collect()
    )
    *weights, bias = run_gradient_descent(x, y, DescentSettings()).point
    tp, fp, fn, tn = confusion_counts(test_x @ weights + bias, test_y)
    metrics = (tp / (tp + fp), tp / (tp + fn), 2 * tp / (2 * tp + fp + fn))
    train_loss = mean_log_loss(x @ weights + bias, y)
    assert_rows(
        [bold_driver_row],
        [("bold_driver", len(x), len(test_x), train_loss, tp, fp, fn, tn, *metrics)],
    )
    assert mle_row[:3] == ("max_likelihood", len(x), len(test_x))
    assert mle_row.train_loss == pytest.approx(min_log_loss(x, y), abs=1e-7)
    assert (mle_row.tp + mle_row.fn, mle_row.fp + mle_row.tn) == (tp + fn, fp + tn)


def test_max_likelihood_signals_use_single_optimal_model(spark, data_dir):
    sort_keys = [("symbol", "ascending"), ("bar_time", "ascending")]
    rows = run_sql(datasets_sql.TRAIN_TEST_SETS, data_dir).sort_by(sort_keys)
    signals = (
        training.max_likelihood_signals(spark, data_dir).toArrow().sort_by(sort_keys)
    )
    assert_rows(signals.select(range(4)), rows.select(range(4)))

    (x, y), p = arrays_of(rows), np.asarray(signals["probability"])
    is_train = np.asarray(rows["split_name"]) == "train"
    unsaturated = np.abs(p - 0.5) < 0.499
    logits = np.log(p[unsaturated] / (1 - p[unsaturated]))
    weights = np.linalg.lstsq(x[unsaturated], logits, rcond=1e-10)[0]
    assert x[unsaturated] @ weights == pytest.approx(logits, abs=1e-8)
    assert (
        mean_log_loss(x[is_train] @ weights, y[is_train])
        <= min_log_loss(x[is_train], y[is_train]) + 1e-7
    )
    assert (np.asarray(signals["prediction"]) == (p > 0.5)).all()


def test_feature_set_comparison_fits_and_evaluates_optimal_model_per_set(
    spark, data_dir, monkeypatch
):
    models, original_fit_all = {}, experiments.fit_all
    monkeypatch.setattr(
        experiments,
        "fit_all",
        lambda *args: models.update(original_fit_all(*args)) or models,
    )
    train, test = split_train_test(
        run_sql(f"WITH {bar_pipeline_ctes()} SELECT * FROM scaled", data_dir)
    )
    feature_sets = {
        f"period_{n}": (
            *DEFAULT_FEATURE_CONFIG.primary_features,
            *get_indicator_names(n),
        )
        for n in (14, 30, 50, 200)
    }
    feature_sets["all"] = DEFAULT_FEATURE_CONFIG.all_features
    rows = training.feature_set_comparison(spark, data_dir).collect()
    assert sorted(row.feature_set for row in rows) == sorted(feature_sets)
    for row in rows:
        (x, y), (test_x, test_y) = (
            arrays_of(table, feature_sets[row.feature_set]) for table in (train, test)
        )
        x, test_x = (
            (v - v.mean(axis=1, keepdims=True)) / v.std(axis=1, keepdims=True)
            for v in (x, test_x)
        )
        min_loss = min_log_loss(x, y)
        assert min_loss - 1e-4 <= row.train_loss <= min_loss + 1e-7
        logits, test_logits = (
            values @ models[row.feature_set].weights for values in (x, test_x)
        )
        tp, fp, fn, tn = confusion_counts(test_logits, test_y)
        metrics = (
            mean_log_loss(logits, y),
            mean_log_loss(test_logits, test_y),
            tp,
            fp,
            fn,
            tn,
            2 * tp / (2 * tp + fp + fn),
        )
        assert_rows([row], [(row.feature_set, len(x), len(test_x), *metrics)])


def test_online_learning_converges_near_optimum(spark, data_dir):
    x, y = arrays_of(load_examples(data_dir))
    (row,) = streams.stream_online_fit(spark, data_dir).collect()
    assert row.n_examples == len(x)
    assert row.loss_after < row.loss_before
    assert (
        mean_log_loss(x @ get_weights(row) + row.bias, y)
        < min_log_loss(np.column_stack([x, np.ones(len(x))]), y) + 1e-4
    )


def test_feature_quantiles_are_within_rank_tolerance(spark, data_dir):
    values = defaultdict(list)
    for bar in run_sql(indicators_sql.PRIMARY_FEATURES, data_dir).to_pylist():
        for name in DEFAULT_FEATURE_CONFIG.primary_features:
            if bar[name] is not None:
                values[bar["bar_time"].year, name].append(bar[name])
    rows = collect_sorted_rows(indicators.indicator_quantiles(spark, data_dir))
    expected = [
        (*group, percent, len(samples))
        for group, samples in values.items()
        for percent in (1, 25, 50, 75, 99)
    ]
    assert_rows([row[:4] for row in rows], expected)
    assert all(
        is_near_quantile(values[year, name], value, percent)
        for year, name, percent, _, value in rows
    )


def test_buy_thresholds_are_within_rank_tolerance(spark, data_dir):
    values = defaultdict(list)
    for model, probability in collect_sorted_rows(
        run_sql(
            f"WITH {PREDICTION_LABEL_CTES} SELECT model_name, probability FROM calls",
            data_dir,
        )
    ):
        if probability is not None and 0 <= probability <= 1:
            values[model].append(probability)
    rows = collect_sorted_rows(evaluation.buy_cutoffs(spark, data_dir))
    expected = [
        (model, percent, len(samples))
        for model, samples in values.items()
        for percent in (1, 5, 10, 25, 50)
    ]
    assert_rows([row[:3] for row in rows], expected)
    assert all(
        is_near_quantile(values[model], threshold, 100 - percent)
        for model, percent, _, threshold in rows
    )
