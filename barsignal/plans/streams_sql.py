"""DuckDB statements for the expected output of the queries in ``streams`` after all input is processed."""

from barsignal.plans.shared_sql import (
    BUY_SCORES,
    CONFUSION,
    CSV_PARSING_CTES,
    LOG_PARSING_CTES,
    MERGED_BARS,
    PREDICTION_LABEL_CTES,
    PRICES,
    UPDATED_BARS,
    bar_pipeline_ctes,
    expand_template,
    last_bar_signals_query,
)

INGESTED_LINES = f"""
WITH {CSV_PARSING_CTES}
SELECT symbol, count(csv_bars.line_id) AS n_bars, count(*) - n_bars AS n_dropped,
    min(bar_date) AS first_date, max(bar_date) AS last_date, max(volume) AS max_volume
FROM bar_csv_lines LEFT JOIN csv_bars USING (line_id, symbol) GROUP BY symbol"""

LATEST_UPDATES = f"SELECT symbol, bar_time, update_id, {expand_template('#', PRICES)}, volume, received_at FROM {UPDATED_BARS}"

CURRENT_INDICATORS = f"""
WITH {bar_pipeline_ctes()}
SELECT symbol, bar_time, adj_close, {expand_template("ma#_adj_close, rsi#_adj_close", [14, 200])}
FROM indicators WHERE row_no = series_rows"""

KNOWN_LABELS = f"""
WITH {bar_pipeline_ctes(UPDATED_BARS)}
SELECT symbol, bar_time, future_time, adj_close_fwd5, buy_label FROM changes WHERE buy_label IS NOT NULL"""

LIVE_SIGNALS = last_bar_signals_query(MERGED_BARS)

MONTHLY_SCORES = f"""
WITH {PREDICTION_LABEL_CTES}
SELECT model_name, month_start, {CONFUSION}, {BUY_SCORES} FROM pairs GROUP BY model_name, month_start"""

DAILY_RUN_TOTALS = f"""
WITH {LOG_PARSING_CTES}
SELECT saved_at::DATE AS saved_date, count(DISTINCT run_id) AS n_runs,
    count(*) FILTER (record_no IS NULL) AS n_empty,
    count(DISTINCT run_id) FILTER (NOT isfinite(cost)) AS n_diverged,
    count(record_no) AS n_records, min(cost) FILTER (isfinite(cost)) AS best_cost
FROM training_logs LEFT JOIN records USING (run_id) GROUP BY saved_date"""
