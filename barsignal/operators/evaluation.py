"""Evaluate buy and sell predictions against the true labels.

Most functions take prediction-label *pairs*: rows with a ``prediction`` and a ``buy_label``, each 0 or 1.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from barsignal.folders import materialize, storing_result
from barsignal.functions.logistic import predict_label, log_loss
from barsignal.functions.metrics import (
    BUY_METRICS,
    CONFUSION_CELLS,
    confusion_count_exprs,
    confusion_conditions,
)
from barsignal.functions.numeric import ratio_or_zero
from barsignal.functions.sql import (
    column_list,
    with_columns,
    literal,
    project,
    aggregate_by,
)
from barsignal.operators.bars import BAR_KEY
from barsignal.operators.blocks import SeriesSpec
from barsignal.operators.frames import total_column, add_rolling_totals
from barsignal.operators.hot_keys import HOT_KEY_ROWS
from barsignal.operators.scoring import LogisticModel, predict_with_models
from barsignal.operators.series import (
    RunningAggregate,
    WindowStep,
    add_running_aggregates,
)
from barsignal.operators.splits import IS_TEST, IS_TRAIN
from barsignal.operators.versions import get_latest_versions

SIGNAL_KEY = ("model_name", *BAR_KEY)


def current_calls(signals: DataFrame, join_on: Sequence[str] = BAR_KEY) -> DataFrame:
    """Return the latest prediction per model and bar, valid or not, partitioned for a join on ``join_on`` if set."""
    return get_latest_versions(signals, SIGNAL_KEY, "signal_id", join_on)


def current_labels(examples: DataFrame) -> DataFrame:
    """Return the latest label for each bar, valid or not."""
    labels = project(examples, *BAR_KEY, "example_id", "buy_label")
    return get_latest_versions(labels, BAR_KEY, "example_id", join_on=BAR_KEY)


def align_predictions(
    predictions: DataFrame, labels: DataFrame, on: Sequence[str] = BAR_KEY
) -> DataFrame:
    """Join current predictions to current labels, keeping the pairs in which both are 0 or 1."""
    return predictions.where("prediction IN (0, 1)").join(
        labels.where("buy_label IN (0, 1)"), list(on)
    )


def confusion_counts(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_pairs`` and the confusion matrix counts for each group."""
    return aggregate_by(pairs, by, {"n_pairs": "count(*)"} | confusion_count_exprs())


def binary_metrics(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``confusion_counts`` plus precision, recall and F1 for the buy class, each 0 where undefined."""
    return with_columns(confusion_counts(pairs, by), BUY_METRICS)


def compute_class_metrics(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall and F1 for sell (``class_label`` 0) and buy (1), even if a class is absent."""
    class_counts = confusion_counts(pairs, by).selectExpr(
        "*",
        """stack(2, 0, tn + fp, tn + fn, tn,
                    1, tp + fn, tp + fp, tp) AS (class_label, n_actual, n_predicted, n_correct)""",
    )
    return project(
        class_counts,
        *by,
        "class_label",
        "n_actual",
        "n_predicted",
        "n_correct",
        label_precision=ratio_or_zero("n_correct", "n_predicted"),
        label_recall=ratio_or_zero("n_correct", "n_actual"),
        label_f1=ratio_or_zero("2 * n_correct", "n_actual + n_predicted"),
    )


def compare_to_always_buy_baseline(
    pairs: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compare accuracy and F1 against a baseline that always predicts buy on the same bars."""
    metrics = project(
        confusion_counts(pairs, by),
        *by,
        "n_pairs",
        accuracy=ratio_or_zero("tp + tn", "n_pairs"),
        buy_f1=BUY_METRICS["buy_f1"],
        baseline_accuracy=ratio_or_zero("tp + fn", "n_pairs"),
        baseline_f1=ratio_or_zero("2 * (tp + fn)", "n_pairs + tp + fn"),
    )
    return with_columns(metrics, {"beats_baseline": "buy_f1 > baseline_f1"})


def sweep_thresholds(
    pairs: DataFrame, by: Sequence[str] = (), percents: Sequence[int] = range(5, 100, 5)
) -> DataFrame:
    """Compute metrics at each ``threshold_pct``, using the pairs with a valid ``probability``.

    ``is_best`` flags the highest F1 in each group, with ties going to the lowest threshold.
    Pairs are pre-aggregated by the number of thresholds they exceed, so only those counts are exploded.
    """
    percents = sorted(set(percents))
    n_exceeded = " + ".join(
        predict_label("probability", literal(percent / 100)) for percent in percents
    )
    binned = with_columns(
        pairs.where("probability BETWEEN 0 AND 1"), {"n_exceeded": n_exceeded}
    )
    histogram = aggregate_by(
        binned, [*by, "n_exceeded", "buy_label"], {"n": "count(*)"}
    )
    exploded = histogram.selectExpr(
        "*",
        f"posexplode(array({', '.join(map(str, percents))})) AS (n_lower, threshold_pct)",
    )
    counts = aggregate_by(
        exploded,
        [*by, "threshold_pct"],
        confusion_count_exprs("int(n_exceeded > n_lower)", weight="n"),
    )
    partition_clause = f"PARTITION BY {column_list(by)}" if by else ""
    is_best = f"row_number() OVER ({partition_clause} ORDER BY buy_f1 DESC, threshold_pct) = 1"
    return with_columns(with_columns(counts, BUY_METRICS), {"is_best": is_best})


@storing_result
def ranking_scores(
    pairs: DataFrame, by: Sequence[str] = (), block_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Compute exact ``roc_auc`` and ``average_precision`` for pairs with a valid ``probability``; null if undefined.

    ROC AUC is the probability that a buy ranks above a sell, with ties counted as half. Average precision is
    the mean, over buys, of the precision among all pairs ranked at least as high. Pairs are pre-aggregated by
    probability and only those counts are ranked, in blocks if a group has more than ``block_rows`` of them.
    """
    valid_pairs = with_columns(
        pairs.where("probability BETWEEN 0 AND 1"), {"place": "0 - probability"}
    )
    counts = {"buys": "count_if(buy_label = 1)", "sells": "count_if(buy_label = 0)"}
    histogram = materialize(
        aggregate_by(valid_pairs, [*by, "place"], counts), "probabilities"
    )
    cumsums = [
        RunningAggregate("buys_so_far", "sum", "buys"),
        RunningAggregate("pairs_so_far", "sum", "buys + sells"),
    ]
    metric_aggs = {
        "n_buys": "sum(buys)",
        "n_sells": "sum(sells)",
        "roc_auc": "try_divide(sum(sells * (buys_so_far - buys / 2)), double(sum(buys)) * sum(sells))",
        "average_precision": "try_divide(sum(buys * (buys_so_far / pairs_so_far)), sum(buys))",
    }
    spec = SeriesSpec(keys=tuple(by), order=("place",), block_rows=block_rows)
    return aggregate_by(
        add_running_aggregates(histogram, spec, [], cumsums), by, metric_aggs
    )


def compute_model_agreement(pairs: DataFrame) -> DataFrame:
    """Compute pairwise model agreement and correctness counts on the bars that both models predicted.

    To avoid a self-join, each bar is reduced to a pattern: the list of its models and whether each was
    correct. Identical patterns are aggregated before they are exploded into model pairs.
    """
    outcome = "named_struct('model', model_name, 'correct', prediction = buy_label)"
    bar_outcomes = aggregate_by(
        pairs, BAR_KEY, {"verdicts": f"sort_array(collect_list({outcome}))"}
    )
    patterns = aggregate_by(bar_outcomes, ["verdicts"], {"n": "count(*)"})
    model_pairs = patterns.selectExpr(
        "n", "verdicts", "posexplode(verdicts) AS (place, a)"
    ).selectExpr("n", "a", "explode(slice(verdicts, place + 2, size(verdicts))) AS b")
    cases = {
        "both_right": "a.correct AND b.correct",
        "only_a_right": "a.correct AND NOT b.correct",
        "only_b_right": "NOT a.correct AND b.correct",
        "both_wrong": "NOT a.correct AND NOT b.correct",
    }
    counts = aggregate_by(
        with_columns(model_pairs, {"model_a": "a.model", "model_b": "b.model"}),
        ["model_a", "model_b"],
        {"n_shared": "sum(n)"}
        | {case: f"sum(if({condition}, n, 0))" for case, condition in cases.items()},
    )
    return with_columns(counts, {"agreement": "(both_right + both_wrong) / n_shared"})


def rolling_f1(period: int = 50) -> WindowStep:
    """Return a window step that adds ``n_pairs`` and ``buy_f1`` over a trailing window of ``period`` pairs."""

    def apply(pairs: DataFrame, window: str) -> DataFrame:
        totals = add_rolling_totals(
            pairs, window, [period], sums={}, counts=confusion_conditions()
        )
        counts = with_columns(
            totals, {cell: total_column(cell, period) for cell in CONFUSION_CELLS}
        )
        return project(
            counts,
            *pairs.columns,
            n_pairs="tp + fp + fn + tn",
            buy_f1=BUY_METRICS["buy_f1"],
        )

    return WindowStep(apply, before=period - 1)


def compute_holdout_metrics(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute row counts and mean log loss for the train and test sets, plus test set classification metrics."""
    rows = with_columns(predictions, {"loss": log_loss("log_odds", "buy_label")})
    aggs = {
        "n_train": f"count_if({IS_TRAIN})",
        "n_test": f"count_if({IS_TEST})",
        "train_loss": f"avg(loss) FILTER (WHERE {IS_TRAIN})",
        "test_loss": f"avg(loss) FILTER (WHERE {IS_TEST})",
    }
    return with_columns(
        aggregate_by(rows, by, aggs | confusion_count_exprs(weight=f"int({IS_TEST})")),
        BUY_METRICS,
    )


def compare_models(
    rows: DataFrame,
    models: Mapping[str | int, LogisticModel],
    model_col: str = "model_name",
) -> DataFrame:
    """Run ``compute_holdout_metrics`` for several models on the same split in one scan; empty without train rows."""
    return compute_holdout_metrics(
        predict_with_models(rows, models, model_col), [model_col]
    ).where("n_train > 0")
