"""DuckDB statements for the queries in ``indicators``."""

from barsignal.plans.shared_sql import (
    ROLLING_WINDOWS,
    INDICATORS,
    PERIODS,
    bar_pipeline_ctes,
    expand_template,
)


def _per_bar_query(select_list: str, where: str = "true") -> str:
    return f"WITH {bar_pipeline_ctes()}\nSELECT symbol, bar_time, {select_list} FROM indicators WHERE {where} WINDOW {ROLLING_WINDOWS}"


LAG_VALUES = _per_bar_query(
    "previous_close AS adj_close_lag1, past_adj_close AS adj_close_lag5, past_volume AS volume_lag1"
)
LEAD_VALUES = _per_bar_query("future_time, future_adj_close")
DIFFERENCES = _per_bar_query("price_diff AS adj_close_diff, volume_diff")
TRAILING_RETURNS = _per_bar_query(
    "price_diff / nullif(previous_close, 0) AS adj_close_pct1, adj_close_pct5"
)
VOLUME_CHANGES = _per_bar_query("volume_pct1")
FORWARD_RETURNS = _per_bar_query("adj_close_fwd5")
PRIMARY_FEATURES = _per_bar_query(
    "past_adj_close, past_volume, adj_close_pct5, volume_pct1"
)
DIRECTION_LABELS = _per_bar_query("future_adj_close, adj_close_fwd5, buy_label")
GAINS_AND_LOSSES = _per_bar_query(
    "price_diff, gain AS up_change, 0 - loss AS down_change"
)
ROLLING_MEANS = _per_bar_query(
    "avg(adj_close) OVER last30 AS mean30_adj_close, avg(volume) OVER last200 AS mean200_volume"
)
MOVING_AVERAGE_RATIOS = _per_bar_query("ma50_adj_close, ma50_volume_pct1")
RELATIVE_STRENGTH_INDEX = _per_bar_query(
    "avg(gain) OVER last14 AS mean_gain, avg(loss) OVER last14 AS mean_loss, rsi14_adj_close"
)
ALL_INDICATORS = _per_bar_query(expand_template("#", INDICATORS))
ROW_NUMBERS = _per_bar_query("row_no, series_rows")
BARS_AFTER_WARMUP = _per_bar_query("row_no, adj_close, volume", where="row_no > 200")

VOLUME_INDICATORS = _per_bar_query(
    expand_template(
        """avg(volume) OVER last# / nullif(volume, 0) AS ma#_volume,
        100 - 100 / (
            1 + sum(greatest(volume_diff, 0)) OVER last# / nullif(sum(greatest(-volume_diff, 0)) OVER last#, 0)
        ) AS rsi#_volume""",
        PERIODS,
    )
)

OUTCOMES_BY_BAND = f"""
WITH {bar_pipeline_ctes()}
SELECT least(floor(round(rsi14_adj_close, 6) / 10), 9)::INTEGER AS band, count(*) AS n_bars,
    count(*) FILTER (adj_close_fwd5 > 0) AS n_rises, n_rises / n_bars AS rise_share,
    avg(adj_close_fwd5) AS mean_return
FROM indicators WHERE row_no > 200 AND rsi14_adj_close IS NOT NULL AND adj_close_fwd5 IS NOT NULL
GROUP BY band"""

RETURN_CORRELATIONS = f"""
WITH {bar_pipeline_ctes()},
long_form AS (
    SELECT symbol, adj_close_fwd5 AS y,
        unnest([{expand_template("'#'", INDICATORS)}]) AS indicator_name, unnest([{expand_template("#", INDICATORS)}]) AS x
    FROM indicators WHERE row_no > 200
),
measured AS (
    SELECT symbol, indicator_name, count(*) AS n_bars,
        CASE WHEN max(x) - min(x) >= 1e-9 AND max(y) - min(y) >= 1e-9 THEN corr(x, y) END AS correlation
    FROM long_form WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL
)
SELECT symbol, indicator_name, coalesce(n_bars, 0) AS n_bars, correlation
FROM (SELECT DISTINCT symbol, indicator_name FROM long_form) LEFT JOIN measured USING (symbol, indicator_name)"""
