"""DuckDB SQL equivalents of the deterministic queries in ``training``."""

from barsignal.plans.shared_sql import (
    BUY_F1,
    BUY_SCORES,
    CONFUSION,
    EXAMPLE_CTES,
    LOG_ODDS,
    LOSS,
    MERGED_BARS,
    MODELS_CTE,
    PROBABILITY,
    bar_pipeline_ctes,
    descent_ctes,
    expand_template,
    zero_init_runs_query,
    row_scaled,
    default_descent_ctes,
)

_MODEL_COLUMNS = f"{expand_template('w#')}, bias"
_ALL_EXAMPLES = "SELECT *, 0 AS run, 1 AS c FROM examples"

FIXED_RATE_MODEL = f"""
WITH RECURSIVE {EXAMPLE_CTES}, {descent_ctes(zero_init_runs_query(0.5, 0), _ALL_EXAMPLES, 50, adaptive=False)}
SELECT n_rows, {_MODEL_COLUMNS}, last_cost, {expand_template("dw#")}, db FROM final"""

ADAPTIVE_RATE_MODEL = f"""
WITH RECURSIVE {EXAMPLE_CTES}, {descent_ctes(zero_init_runs_query(20, 0.1), _ALL_EXAMPLES, 20, adaptive=True)}
SELECT {_MODEL_COLUMNS}, last_cost, next_rate, n_halvings FROM final"""

_BALANCED_EXAMPLES = "SELECT *, 0 AS run, if(buy_label = 1, pos_weight, neg_weight) AS c FROM examples, balance"

CLASS_WEIGHTED_MODEL = f"""
WITH RECURSIVE {EXAMPLE_CTES},
balance AS (
    SELECT count(*) / (2 * sum(buy_label)) AS pos_weight, count(*) / (2 * sum(1 - buy_label)) AS neg_weight
    FROM examples HAVING count(DISTINCT buy_label) = 2
),
{descent_ctes(zero_init_runs_query(0.5, 0), _BALANCED_EXAMPLES, 30, adaptive=False)}
SELECT pos_weight, neg_weight, {_MODEL_COLUMNS}, last_cost FROM final, balance"""

EPOCH_HISTORY = f"""
WITH RECURSIVE {EXAMPLE_CTES}, {default_descent_ctes("examples")}
SELECT epochs_run - 1 AS epoch, last_cost AS cost, last_rate AS learning_rate,
    {expand_template("stepped# AS w#")}, stepped_bias AS bias
FROM states WHERE epochs_run > 0"""

STOPPED_AND_FINISHED_STATES = f"""
WITH RECURSIVE {EXAMPLE_CTES}, {default_descent_ctes("examples")}
SELECT 'stopped' AS stage, epochs_run, {_MODEL_COLUMNS}, last_cost, next_rate
FROM states WHERE epochs_run = (SELECT least(epochs_run, 100) FROM final)
UNION ALL
SELECT 'finished', epochs_run, {_MODEL_COLUMNS}, last_cost, next_rate FROM final"""

_SAVED_INITIAL_STATES = "SELECT *, model_id AS run, 0.5 AS rate, 0.1 AS l2 FROM models"
_EXAMPLES_PER_MODEL = "SELECT examples.*, model_id AS run, 1 AS c FROM examples, models"

RETRAINED_MODELS = f"""
WITH RECURSIVE {EXAMPLE_CTES}, {MODELS_CTE}, {descent_ctes(_SAVED_INITIAL_STATES, _EXAMPLES_PER_MODEL, 21, adaptive=False)}
SELECT run AS model_id, first(last_cost) OVER own AS start_cost, lead(last_cost) OVER own AS end_cost, {_MODEL_COLUMNS}
FROM states WHERE epochs_run > 0
WINDOW own AS (PARTITION BY run ORDER BY epochs_run) QUALIFY epochs_run = 20"""

_GRID_INITIAL_STATES = (
    f"SELECT *, {expand_template('init_value AS w#')}, init_value AS bias FROM grid"
)
_EXAMPLES_PER_TRIAL = (
    "SELECT *, 1 AS c FROM split_examples, grid WHERE split_name = 'train'"
)

SETTINGS_GRID = f"""
WITH RECURSIVE {EXAMPLE_CTES},
grid AS (
    SELECT *, row_number() OVER (ORDER BY init_value, rate, l2) AS run
    FROM unnest([0, 0.1e0]) AS a(init_value), unnest([0.01e0, 0.1e0, 1]) AS b(rate), unnest([0, 0.1e0, 10]) AS c(l2)
),
{descent_ctes(_GRID_INITIAL_STATES, _EXAMPLES_PER_TRIAL, 20, adaptive=False)}
SELECT init_value, rate AS learning_rate, l2 AS l2_lambda, {_MODEL_COLUMNS},
    {expand_template(f"avg({LOSS}) FILTER (split_name = '#') AS #_loss", ["train", "test"])}
FROM (SELECT *, {LOG_ODDS} AS z FROM final JOIN grid USING (run, l2), split_examples)
GROUP BY ALL"""

_WALK_FORWARD_EXAMPLES = (
    "SELECT *, 1 AS c FROM years JOIN examples ON year(bar_time) < run"
)

YEARLY_SCORES = f"""
WITH RECURSIVE {EXAMPLE_CTES},
years AS (SELECT DISTINCT year(bar_time)::INTEGER AS run FROM examples),
{descent_ctes(zero_init_runs_query(0.5, 0, "years"), _WALK_FORWARD_EXAMPLES, 20, adaptive=False)}
SELECT run AS test_year, n_rows AS n_train, count(*) AS n_test, avg({LOSS}) AS test_loss, {CONFUSION}, {BUY_F1}
FROM (
    SELECT *, {LOG_ODDS} AS z, (z > 0)::INTEGER AS prediction FROM final JOIN examples ON year(bar_time) = run
)
GROUP BY run, n_rows"""

HOLDOUT_SIGNALS = f"""
WITH RECURSIVE {bar_pipeline_ctes()}, {default_descent_ctes("scaled WHERE split_name = 'train'")}
SELECT symbol, bar_time, buy_label, {PROBABILITY} AS probability, (probability > 0.5)::INTEGER AS prediction
FROM (SELECT *, {LOG_ODDS} AS z FROM scaled, final WHERE split_name = 'test')"""

_SYMBOL_INITIAL_STATES = zero_init_runs_query(
    0.0001, 0.1, "(SELECT DISTINCT symbol AS run FROM scaled)"
)
_ROWS_PER_SYMBOL = (
    "SELECT *, symbol AS run, 1 AS c FROM scaled WHERE split_name = 'train'"
)

SYMBOL_MODELS = f"""
WITH RECURSIVE {bar_pipeline_ctes()}, {descent_ctes(_SYMBOL_INITIAL_STATES, _ROWS_PER_SYMBOL, 200, adaptive=True)}
SELECT symbol, n_rows AS n_train, count(*) AS n_test, {_MODEL_COLUMNS}, {CONFUSION}, {BUY_SCORES}
FROM (
    SELECT *, {LOG_ODDS} AS z, ({PROBABILITY} > 0.5)::INTEGER AS prediction
    FROM scaled JOIN final ON symbol = run WHERE split_name = 'test'
)
GROUP BY symbol, n_rows, {_MODEL_COLUMNS}"""

_MERGED_STAGES = f"""{bar_pipeline_ctes(MERGED_BARS)},
last_bars AS ({row_scaled("indicators WHERE row_no = series_rows AND row_no > 200")})"""

#: Training and inference rows for the daily run. Inference rows have ``split_name`` 'latest'.
DAILY_MODEL_ROWS = f"""
WITH {_MERGED_STAGES}
SELECT symbol, split_name, buy_label, {expand_template("x#")} FROM scaled
UNION ALL SELECT symbol, 'latest', 0, {expand_template("x#")} FROM last_bars"""

#: The daily run's 'bold_driver' signals. The other model is excluded because its weights are not unique.
DAILY_DESCENT_SIGNALS = f"""
WITH RECURSIVE {_MERGED_STAGES}, {default_descent_ctes("scaled WHERE split_name = 'train'")},
scores AS (
    SELECT avg({LOSS}) FILTER (split_name = 'train') AS train_loss, {CONFUSION}, {BUY_F1}
    FROM (
        SELECT *, {LOG_ODDS} AS z, if(split_name = 'test', ({PROBABILITY} > 0.5)::INTEGER, NULL) AS prediction
        FROM scaled, final
    )
)
SELECT 'bold_driver' AS model_name, symbol, bar_time, {PROBABILITY} AS probability,
    (probability > 0.5)::INTEGER AS prediction, [{expand_template("w#")}] AS weights, bias, n_rows AS n_train, train_loss,
    buy_f1 AS test_f1
FROM (SELECT *, {LOG_ODDS} AS z FROM last_bars, final, scores)"""
