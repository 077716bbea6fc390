"""DuckDB statements for the queries in ``scoring``."""

from barsignal.plans.shared_sql import (
    EXAMPLE_CTES,
    LOG_ODDS,
    LOSS,
    PROBABILITY,
    STORED_BARS,
    bar_pipeline_ctes,
    expand_template,
    last_bar_signals_query,
    scoring_ctes,
    default_descent_ctes,
)

EXAMPLE_SCORES = f"""
WITH {EXAMPLE_CTES}, {scoring_ctes("vectors")}
SELECT model_id, example_id, z AS log_odds, probability FROM scored"""

EXAMPLE_PREDICTIONS = f"""
WITH {EXAMPLE_CTES}, {scoring_ctes("vectors")}
SELECT model_id, example_id, symbol, bar_time, buy_label, prediction FROM scored"""


def _gradient_query(class_weight: str) -> str:
    return f"""
WITH {EXAMPLE_CTES}, {scoring_ctes(f"(SELECT *, {class_weight} AS c FROM examples)")}
SELECT model_id, count(*) AS n_rows, avg(c * {LOSS}) AS cost,
    {expand_template("avg(c * (probability - buy_label) * x#) AS dw#")}, avg(c * (probability - buy_label)) AS db
FROM scored GROUP BY model_id"""


LOSS_GRADIENT = _gradient_query("1")

WEIGHTED_GRADIENT = _gradient_query("if(buy_label = 1, 2, 3)")

PENALISED_GRADIENT = f"""
WITH {EXAMPLE_CTES}, {scoring_ctes("examples")}
SELECT model_id, count(*) AS n_rows,
    0.1 * ({expand_template("w# * w#", separator=" + ")}) / (2 * n_rows) AS penalty, avg({LOSS}) + penalty AS cost,
    {expand_template("avg((probability - buy_label) * x#) + 0.1 * w# / n_rows AS dw#")}, avg(probability - buy_label) AS db
FROM scored GROUP BY model_id, {expand_template("w#")}"""

LAST_BAR_SIGNALS = last_bar_signals_query(STORED_BARS)

DAILY_TOP_BUYS = f"""
WITH {bar_pipeline_ctes()},
closing AS (
    SELECT *, bar_time::DATE AS bar_date FROM scaled
    QUALIFY bar_time = max(bar_time) OVER (PARTITION BY symbol, bar_date)
),
{scoring_ctes("closing")}
SELECT model_id, bar_date,
    row_number() OVER (PARTITION BY model_id, bar_date ORDER BY z DESC, symbol)::INTEGER AS buy_rank,
    symbol, z AS log_odds
FROM scored WHERE prediction = 1 QUALIFY buy_rank <= 10"""

RETURNS_AFTER_SIGNALS = f"""
WITH {bar_pipeline_ctes()}, {scoring_ctes("scaled")}
SELECT model_id, year(bar_time)::INTEGER AS bar_year, prediction, count(*) AS n_signals,
    count(*) FILTER (buy_label = 1) AS n_rises, avg(adj_close_fwd5) AS mean_return
FROM scored GROUP BY ALL"""

EQUITY_CURVES = f"""
WITH RECURSIVE {bar_pipeline_ctes()}, {default_descent_ctes("scaled WHERE split_name = 'train'")},
tradable AS (SELECT * FROM scaled WHERE split_name = 'test' AND adj_close > 0),
{scoring_ctes("tradable")},
calls AS (
    SELECT model_id::VARCHAR AS strategy, symbol, bar_time, adj_close, prediction FROM scored
    UNION ALL
    SELECT 'trained', symbol, bar_time, adj_close, ({PROBABILITY} > 0.5)::INTEGER
    FROM (SELECT *, {LOG_ODDS} AS z FROM tradable, final)
),
factors AS (
    SELECT *, if(lag(prediction) OVER own = 1, adj_close / lag(adj_close) OVER own, 1) AS factor
    FROM calls WINDOW own AS (PARTITION BY strategy, symbol ORDER BY bar_time)
),
curves AS (
    SELECT strategy, symbol, bar_time, prediction, product(factor) OVER so_far AS equity,
        adj_close / first(adj_close) OVER so_far AS hold_equity
    FROM factors WINDOW so_far AS (PARTITION BY strategy, symbol ORDER BY bar_time)
)
SELECT *, 1 - equity / max(equity) OVER (PARTITION BY strategy, symbol ORDER BY bar_time) AS drawdown FROM curves"""
