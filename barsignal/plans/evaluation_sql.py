"""DuckDB reference SQL for the queries in ``evaluation``."""

from barsignal.plans.shared_sql import (
    BUY_F1,
    BUY_SCORES,
    CONFUSION,
    PREDICTION_LABEL_CTES,
)

PREDICTIONS_WITH_LABELS = f"""
WITH {PREDICTION_LABEL_CTES}
SELECT model_name, symbol, bar_time, signal_id, example_id, prediction, buy_label FROM pairs"""

CONFUSION_COUNTS = f"""
WITH {PREDICTION_LABEL_CTES}
SELECT model_name, symbol, count(*) AS n_pairs, {CONFUSION} FROM pairs GROUP BY ALL"""

MODEL_SCORES = f"""
WITH {PREDICTION_LABEL_CTES}
SELECT model_name, n_pairs, {BUY_SCORES}
FROM (SELECT model_name, count(*) AS n_pairs, {CONFUSION} FROM pairs GROUP BY ALL)"""

SCORES_PER_LABEL = f"""
WITH {PREDICTION_LABEL_CTES}
SELECT model_name, class_label,
    count(*) FILTER (buy_label = class_label) AS n_actual,
    count(*) FILTER (prediction = class_label) AS n_predicted,
    count(*) FILTER (buy_label = class_label AND prediction = class_label) AS n_correct,
    coalesce(n_correct / nullif(n_predicted, 0), 0) AS label_precision,
    coalesce(n_correct / nullif(n_actual, 0), 0) AS label_recall,
    coalesce(2 * n_correct / nullif(n_actual + n_predicted, 0), 0) AS label_f1
FROM (SELECT *, unnest([0, 1]) AS class_label FROM pairs) GROUP BY model_name, class_label"""

SCORES_PER_THRESHOLD = f"""
WITH {PREDICTION_LABEL_CTES},
recalled AS (
    SELECT model_name, threshold_pct, buy_label, (probability > threshold_pct / 100)::INTEGER AS prediction
    FROM (SELECT *, unnest(range(5, 100, 5))::INTEGER AS threshold_pct FROM pairs)
    WHERE isfinite(probability) AND probability BETWEEN 0 AND 1
)
SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY buy_f1 DESC, threshold_pct) = 1 AS is_best
FROM (SELECT model_name, threshold_pct, {CONFUSION}, {BUY_SCORES} FROM recalled GROUP BY model_name, threshold_pct)"""

MONTHLY_BASELINE = f"""
WITH {PREDICTION_LABEL_CTES}
SELECT model_name, month_start, n_pairs, (tp + tn) / n_pairs AS accuracy, {BUY_F1},
    (tp + fn) / n_pairs AS baseline_accuracy, 2 * (tp + fn) / (n_pairs + tp + fn) AS baseline_f1,
    buy_f1 > baseline_f1 AS beats_baseline
FROM (SELECT model_name, month_start, count(*) AS n_pairs, {CONFUSION} FROM pairs GROUP BY ALL)"""

MODEL_AGREEMENT = f"""
WITH {PREDICTION_LABEL_CTES}, verdicts AS (SELECT *, prediction = buy_label AS correct FROM pairs)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_shared,
    count(*) FILTER (a.correct AND b.correct) AS both_right,
    count(*) FILTER (a.correct AND NOT b.correct) AS only_a_right,
    count(*) FILTER (NOT a.correct AND b.correct) AS only_b_right,
    count(*) FILTER (NOT a.correct AND NOT b.correct) AS both_wrong,
    count(*) FILTER (a.prediction = b.prediction) / count(*) AS agreement
FROM verdicts AS a JOIN verdicts AS b USING (symbol, bar_time)
WHERE a.model_name < b.model_name GROUP BY ALL"""

ROLLING_F1 = f"""
WITH {PREDICTION_LABEL_CTES}
SELECT model_name, symbol, bar_time, n_pairs, {BUY_F1}
FROM (
    SELECT *, count(*) OVER recent AS n_pairs, sum(prediction * buy_label) OVER recent AS tp,
        sum(prediction * (1 - buy_label)) OVER recent AS fp, sum((1 - prediction) * buy_label) OVER recent AS fn
    FROM pairs WINDOW recent AS (PARTITION BY model_name, symbol ORDER BY bar_time ROWS 49 PRECEDING)
)"""

PREDICTION_STREAKS = f"""
WITH {PREDICTION_LABEL_CTES}
SELECT model_name, symbol, min(bar_time) AS start_time, max(bar_time) AS end_time, prediction, count(*) AS n_calls
FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name, symbol ORDER BY bar_time)
        - row_number() OVER (PARTITION BY model_name, symbol, prediction ORDER BY bar_time) AS spell
    FROM calls WHERE prediction IN (0, 1)
)
GROUP BY model_name, symbol, prediction, spell"""

RANKING_SCORES = f"""
WITH {PREDICTION_LABEL_CTES},
ranked AS (
    SELECT model_name, buy_label,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
        avg(buy_label) OVER (PARTITION BY model_name ORDER BY probability DESC) AS share_of_buys
    FROM pairs WHERE isfinite(probability) AND probability BETWEEN 0 AND 1
    WINDOW rising AS (PARTITION BY model_name ORDER BY probability)
)
SELECT model_name, count(*) FILTER (buy_label = 1) AS n_buys, count(*) FILTER (buy_label = 0) AS n_sells,
    (sum(mid_rank * buy_label) - n_buys * (n_buys + 1) / 2) / nullif(n_buys * n_sells, 0) AS roc_auc,
    avg(share_of_buys) FILTER (buy_label = 1) AS average_precision
FROM ranked GROUP BY model_name"""
