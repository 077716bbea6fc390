"""DuckDB statements for the queries in ``logs``."""

from barsignal.plans.shared_sql import DECIMAL, LOG_PARSING_CTES

EPOCH_RECORDS = f"WITH {LOG_PARSING_CTES} SELECT * FROM records"

RUN_SUMMARIES = f"""
WITH {LOG_PARSING_CTES},
steps AS (SELECT *, epoch < lag(epoch) OVER (PARTITION BY run_id ORDER BY record_no) AS restarts FROM records)
SELECT run_id, count(record_no) AS n_records, count(*) FILTER (restarts) AS n_restarts,
    arg_max(epoch, record_no) AS last_epoch, arg_max(cost, record_no) AS last_cost,
    first(epoch ORDER BY cost, record_no) FILTER (isfinite(cost)) AS best_epoch,
    min(cost) FILTER (isfinite(cost)) AS best_cost,
    count(*) FILTER (NOT isfinite(cost)) > 0 AS diverged, stopped_early
FROM (
    SELECT run_id, coalesce(list_contains(lines, 'Cost stabilized, exit training.'), false) AS stopped_early
    FROM logs
) LEFT JOIN steps USING (run_id)
GROUP BY run_id, stopped_early"""

LOGGED_SCORES = f"""
WITH {LOG_PARSING_CTES},
settings AS (
    SELECT run_id,
        try_cast(regexp_extract(log_text, 'initial_learningRate=({DECIMAL});', 1) AS DOUBLE) AS initial_rate,
        try_cast(regexp_extract(log_text, 'lambda=({DECIMAL});', 1) AS DOUBLE) AS l2_lambda,
        nullif(regexp_extract(log_text, 'bold_drive=(True|False)', 1), '') = 'True' AS bold_driver
    FROM logs
),
blocks AS (
    SELECT run_id, line_no, if(starts_with(line, 'F1 score'), 'descent', 'max_likelihood') AS model_name,
        try_cast(regexp_extract(lag(line, 2) OVER own, '^Precision = ({DECIMAL})$', 1) AS DOUBLE) AS buy_precision,
        try_cast(regexp_extract(lag(line) OVER own, '^Recall = ({DECIMAL})$', 1) AS DOUBLE) AS buy_recall,
        try_cast(regexp_extract(line, '^F1 (?:score:|Score =) ({DECIMAL})$', 1) AS DOUBLE) AS buy_f1
    FROM (SELECT run_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM logs)
    WINDOW own AS (PARTITION BY run_id ORDER BY line_no)
)
SELECT * EXCLUDE (line_no) FROM blocks JOIN settings USING (run_id)
WHERE buy_precision IS NOT NULL AND buy_recall IS NOT NULL AND buy_f1 IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY run_id, model_name)"""

COST_BANDS = f"""
WITH {LOG_PARSING_CTES}
SELECT epoch, count(*) AS n_runs, count(*) FILTER (NOT isfinite(cost)) AS n_diverged,
    min(cost) FILTER (isfinite(cost)) AS min_cost, avg(cost) FILTER (isfinite(cost)) AS mean_cost,
    max(cost) FILTER (isfinite(cost)) AS max_cost
FROM (
    SELECT * FROM records WHERE record_no > 1 QUALIFY record_no = max(record_no) OVER (PARTITION BY run_id, epoch)
)
GROUP BY epoch"""
