"""DuckDB reference SQL for the queries in ``datasets``."""

from barsignal.plans.shared_sql import (
    EXAMPLE_CTES,
    MERGED_BARS,
    MODEL_FEATURES,
    PERIODS,
    PRICES,
    bar_pipeline_ctes,
    expand_template,
)

_FEATURES = expand_template("#", MODEL_FEATURES)

FEATURE_TABLE = f"WITH {bar_pipeline_ctes()} SELECT symbol, bar_time, {_FEATURES}, buy_label FROM usable"

REFRESHED_FEATURES = f"WITH {bar_pipeline_ctes(MERGED_BARS)} SELECT symbol, bar_time, {_FEATURES}, buy_label FROM usable"

ALL_FEATURES = f"""
WITH {bar_pipeline_ctes()}
SELECT symbol, bar_time, adj_close_pct5, volume_pct1,
    {expand_template("ma#_adj_close, rsi#_adj_close, ma#_volume_pct1", PERIODS)}, buy_label
FROM usable"""

FEATURE_VECTORS = f"WITH {bar_pipeline_ctes()} SELECT symbol, bar_time, buy_label, [{_FEATURES}] AS features FROM usable"

DROPPED_ROW_COUNTS = f"""
WITH {bar_pipeline_ctes()},
fates AS (
    SELECT symbol, CASE
        WHEN row_no <= 200 THEN 'warmup'
        WHEN volume IS NULL OR {expand_template("# IS NULL", PRICES, " OR ")} THEN 'missing_input'
        WHEN adj_close = 0 OR future_adj_close IS NULL THEN 'no_label'
        WHEN is_kept THEN 'kept'
        ELSE 'no_indicator' END AS fate
    FROM changes LEFT JOIN (SELECT symbol, bar_time, true AS is_kept FROM usable) USING (symbol, bar_time)
)
SELECT symbol, count(*) AS n_bars,
    {expand_template("count(*) FILTER (fate = '#') AS n_#", ["warmup", "missing_input", "no_label", "no_indicator", "kept"])}
FROM fates GROUP BY symbol"""

TRAIN_TEST_SETS = f"WITH {bar_pipeline_ctes()} SELECT symbol, bar_time, split_name, buy_label, {expand_template('x#')} FROM scaled"

SPLIT_EXAMPLES = f"WITH {EXAMPLE_CTES} SELECT example_id, symbol, bar_time, row_no, split_name FROM split_examples"

SPLIT_COUNTS = f"""
WITH {EXAMPLE_CTES}
SELECT symbol, count(*) AS n_rows,
    {expand_template("count(*) FILTER (split_name = '#') AS n_#", ["train", "test"])},
    {expand_template("count(*) FILTER (split_name = '#' AND buy_label = 1) AS #_buys", ["train", "test"])},
    min(bar_time) FILTER (split_name = 'test') AS first_test_time
FROM split_examples GROUP BY symbol"""

ROW_ZSCORES = """
WITH elements AS (
    SELECT example_id, generate_subscripts(features, 1)::INTEGER AS feature_no,
        unnest(list_transform(features, lambda v: CASE WHEN isfinite(v) THEN v END)) AS x
    FROM (SELECT DISTINCT ON (example_id) * FROM labeled_examples)
)
SELECT example_id, feature_no,
    CASE WHEN count(x) OVER own = count(*) OVER own AND min(x) OVER own < max(x) OVER own
        THEN (x - avg(x) OVER own) / stddev_pop(x) OVER own END AS scaled_value
FROM elements WINDOW own AS (PARTITION BY example_id)"""

PURGED_SETS = f"""
WITH {bar_pipeline_ctes()}
SELECT symbol, bar_time, buy_label, row_number() OVER (PARTITION BY symbol ORDER BY bar_time) AS row_no,
    future_time AS label_time,
    CASE WHEN split_name = 'train'
        AND future_time >= min(bar_time) FILTER (split_name = 'test') OVER (PARTITION BY symbol)
    THEN 'purged' ELSE split_name END AS split_name
FROM split"""
