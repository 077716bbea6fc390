"""DuckDB reference SQL for the queries in ``bars``."""

from barsignal.plans.shared_sql import (
    CSV_PARSING_CTES,
    PRICES,
    STORED_BARS,
    UPDATED_BARS,
    bar_pipeline_ctes,
    expand_template,
)

_BAR_COLUMNS = f"symbol, bar_time, {expand_template('#', PRICES)}, volume"

EARLIEST_ROWS = f"""
SELECT row_number() OVER (ORDER BY bar_time, symbol, bar_id)::INTEGER AS row_no, bar_id, {_BAR_COLUMNS}
FROM price_bars WHERE bar_time IS NOT NULL QUALIFY row_no <= 20"""

COMPLETE_ROWS = f"""
SELECT bar_id, {_BAR_COLUMNS}, received_at FROM price_bars
WHERE bar_time IS NOT NULL AND volume IS NOT NULL AND {expand_template("NOT isnan(#)", PRICES, " AND ")}"""

BAR_QUALITY = f"""
WITH delivered AS (
    SELECT symbol, count(*) AS n_rows, count(*) - count(DISTINCT bar_id) AS n_repeats,
        count(DISTINCT bar_id) FILTER (bar_time IS NULL) AS n_no_time,
        count(DISTINCT bar_id) FILTER (bar_time IS NOT NULL) - count(DISTINCT bar_time) AS n_superseded
    FROM price_bars GROUP BY symbol
),
bars AS (
    SELECT *, coalesce(volume IS NOT NULL AND {expand_template("isfinite(#)", PRICES, " AND ")}, false) AS complete
    FROM {STORED_BARS}
)
SELECT delivered.*, count(bar_time) AS n_bars,
    count(*) FILTER (NOT complete) AS n_incomplete,
    count(*) FILTER (complete AND ({expand_template("# <= 0", PRICES, " OR ")} OR volume < 0 OR high_price < low_price))
        AS n_implausible,
    count(*) FILTER (received_at > bar_time + INTERVAL 24 HOUR) AS n_late,
    min(bar_time) AS first_time, max(bar_time) AS last_time
FROM delivered LEFT JOIN bars USING (symbol) GROUP BY ALL"""

DAILY_BARS = f"""
WITH {bar_pipeline_ctes()}
SELECT symbol, bar_time::DATE AS bar_date, count(*) AS n_bars,
    first(open_price ORDER BY bar_time) FILTER (open_price IS NOT NULL) AS open_price,
    max(high_price) AS high_price, min(low_price) AS low_price,
    last(close_price ORDER BY bar_time) FILTER (close_price IS NOT NULL) AS close_price,
    last(adj_close ORDER BY bar_time) FILTER (adj_close IS NOT NULL) AS adj_close,
    try_cast(sum(volume) AS BIGINT) AS volume
FROM series GROUP BY ALL"""

MERGED_HISTORY = f"""
WITH stored AS {STORED_BARS}, updated AS {UPDATED_BARS}
SELECT {_BAR_COLUMNS}, 'kept' AS change_kind FROM stored ANTI JOIN updated USING (symbol, bar_time)
UNION ALL SELECT {_BAR_COLUMNS}, 'inserted' FROM updated ANTI JOIN stored USING (symbol, bar_time)
UNION ALL SELECT {_BAR_COLUMNS}, 'replaced' FROM updated SEMI JOIN stored USING (symbol, bar_time)"""

LINES_BY_KIND = rf"""
WITH {CSV_PARSING_CTES},
kinds AS (
    SELECT file_name, line_no, CASE
        WHEN line_id IN (SELECT line_id FROM good_lines) THEN 'good'
        WHEN regexp_full_match(line_text, '[[:space:]]*') THEN 'blank'
        WHEN regexp_full_match(
            line_text, '\x{{FEFF}}?[[:space:]]*Date,Open,High,Low,Close,Adj_Close,Volume[[:space:]]*'
        ) THEN 'header'
        ELSE 'malformed' END AS kind
    FROM bar_csv_lines
)
SELECT file_name, count(*) AS n_lines,
    {expand_template("count(*) FILTER (kind = '#') AS n_#", ["good", "blank", "header", "malformed"])},
    min(line_no) FILTER (kind = 'malformed') AS first_bad_line
FROM kinds GROUP BY file_name"""

COLUMN_TYPES = f"""
WITH {CSV_PARSING_CTES}
SELECT file_name, column_no,
    CASE
        WHEN bool_and(is_int) FILTER (cell <> '') THEN 'int'
        WHEN bool_and(is_bigint) FILTER (cell <> '') THEN 'bigint'
        WHEN bool_and(is_double) FILTER (cell <> '') THEN 'double'
        WHEN bool_and(is_date) FILTER (cell <> '') THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(*) FILTER (cell <> '') AS n_values, count(*) FILTER (cell = '') AS n_empty
FROM cells WHERE line_no > 1 GROUP BY file_name, column_no"""
