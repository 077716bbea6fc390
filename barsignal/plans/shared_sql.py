"""Common table expressions (CTEs) shared by the DuckDB reference queries.

The queries use a straightforward implementation (one window per series, one pass per epoch) and
share no code with the Spark jobs, so the two can be validated against each other.
"""

PRICES = ("open_price", "high_price", "low_price", "close_price", "adj_close")
PERIODS = (14, 30, 50, 200)
FEATURE_INDICES = range(1, 6)
MODEL_FEATURES = (
    "adj_close_pct5",
    "volume_pct1",
    "ma200_adj_close",
    "rsi200_adj_close",
    "ma200_volume_pct1",
)
INDICATORS = tuple(
    name
    for n in PERIODS
    for name in (f"ma{n}_adj_close", f"ma{n}_volume_pct1", f"rsi{n}_adj_close")
)


def expand_template(
    template: str, values=FEATURE_INDICES, separator: str = ", "
) -> str:
    """Substitute each value for ``#`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("#", str(value)) for value in values)


TIME_ORDERED_WINDOW = "(PARTITION BY symbol ORDER BY bar_time)"
ROLLING_WINDOWS = ", ".join(
    f"last{n} AS (PARTITION BY symbol ORDER BY bar_time ROWS {n - 1} PRECEDING)"
    for n in PERIODS
)
LOG_ODDS = f"({expand_template('w# * x#', separator=' + ')} + bias)"
PROBABILITY = "(exp(least(z, 0)) / (1 + exp(-abs(z))))"
LOSS = "(greatest(z, 0) + ln(1 + exp(-abs(z))) - buy_label * z)"
CONFUSION = """
    count(*) FILTER (prediction = 1 AND buy_label = 1) AS tp,
    count(*) FILTER (prediction = 1 AND buy_label = 0) AS fp,
    count(*) FILTER (prediction = 0 AND buy_label = 1) AS fn,
    count(*) FILTER (prediction = 0 AND buy_label = 0) AS tn"""
BUY_F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS buy_f1"
BUY_SCORES = f"""
    coalesce(tp / nullif(tp + fp, 0), 0) AS buy_precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS buy_recall,
    {BUY_F1}"""


def newest_bars(table: str, version_column: str) -> str:
    """Build a subquery that deduplicates a table, keeping the latest version of each bar."""
    return f"""(
    SELECT * FROM {table} WHERE bar_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY {version_column} DESC) = 1
)"""


STORED_BARS = newest_bars("price_bars", "bar_id")
UPDATED_BARS = newest_bars("bar_updates", "update_id")
MERGED_BARS = f"""(
    SELECT symbol, bar_time, {expand_template("#", PRICES)}, volume
    FROM {STORED_BARS} AS stored ANTI JOIN {UPDATED_BARS} AS updated USING (symbol, bar_time)
    UNION ALL
    SELECT symbol, bar_time, {expand_template("#", PRICES)}, volume FROM {UPDATED_BARS}
)"""


def bar_pipeline_ctes(bars_relation: str = STORED_BARS) -> str:
    """Build CTEs over deduplicated bars: ``series``, ``changes``, ``indicators``, ``usable``, ``split``, ``scaled``."""
    required_columns = (
        *PRICES,
        "volume",
        "previous_close",
        "adj_close_pct5",
        "volume_pct1",
        "adj_close_fwd5",
        *INDICATORS,
    )
    indicator_template = """
        avg(adj_close) OVER last# / nullif(adj_close, 0) AS ma#_adj_close,
        avg(volume_pct1) OVER last# / nullif(volume_pct1, 0) AS ma#_volume_pct1,
        100 - 100 / (1 + sum(gain) OVER last# / nullif(sum(loss) OVER last#, 0)) AS rsi#_adj_close"""
    return f"""
series AS (
    SELECT symbol, bar_time, {expand_template("CASE WHEN isfinite(#) THEN # END AS #", PRICES)}, volume FROM {bars_relation}
),
offsets AS (
    SELECT *,
        row_number() OVER in_time AS row_no,
        count(*) OVER (PARTITION BY symbol) AS series_rows,
        lag(adj_close) OVER in_time AS previous_close,
        lag(adj_close, 5) OVER in_time AS past_adj_close,
        lag(volume) OVER in_time AS past_volume,
        lead(bar_time, 5) OVER in_time AS future_time,
        lead(adj_close, 5) OVER in_time AS future_adj_close
    FROM series WINDOW in_time AS {TIME_ORDERED_WINDOW}
),
changes AS (
    SELECT *,
        adj_close - previous_close AS price_diff,
        CASE WHEN price_diff > 0 THEN price_diff WHEN price_diff <= 0 THEN 0 END AS gain,
        CASE WHEN price_diff < 0 THEN -price_diff WHEN price_diff >= 0 THEN 0 END AS loss,
        (volume::HUGEINT - past_volume)::DOUBLE AS volume_diff,
        (adj_close - past_adj_close) / nullif(past_adj_close, 0) AS adj_close_pct5,
        volume_diff / nullif(past_volume, 0) AS volume_pct1,
        (future_adj_close - adj_close) / nullif(adj_close, 0) AS adj_close_fwd5,
        (adj_close_fwd5 > 0)::INTEGER AS buy_label
    FROM offsets
),
indicators AS (SELECT *, {expand_template(indicator_template, PERIODS)} FROM changes WINDOW {ROLLING_WINDOWS}),
usable AS (SELECT * FROM indicators WHERE row_no > 200 AND {expand_template("# IS NOT NULL", required_columns, " AND ")}),
split AS (
    SELECT *,
        if(row_number() OVER {TIME_ORDERED_WINDOW} < 0.8 * count(*) OVER (PARTITION BY symbol), 'train', 'test') AS split_name
    FROM usable
),
scaled AS ({row_scaled("split")})"""


def row_scaled(relation: str) -> str:
    """Build a query that adds row-wise z-scores x1 to x5, dropping rows with null or all-equal model features."""
    return f"""
    SELECT *, {expand_template("(raw[#] - list_avg(raw)) / list_stddev_pop(raw) AS x#")}
    FROM (SELECT *, [{expand_template("#", MODEL_FEATURES)}] AS raw FROM {relation})
    WHERE list_count(raw) = 5 AND list_min(raw) < list_max(raw)"""


MODELS_CTE = f"""
models AS (
    SELECT model_id, {expand_template("weights[#] AS w#")}, bias, if(NOT isnan(threshold), threshold, 0.5) AS threshold
    FROM saved_models
    WHERE len(weights) = 5 AND {expand_template("isfinite(weights[#])", separator=" AND ")} AND isfinite(bias)
)"""

EXAMPLE_CTES = f"""
vectors AS (
    SELECT DISTINCT example_id, symbol, bar_time, buy_label, {expand_template("features[#] AS x#")}
    FROM labeled_examples
    WHERE len(features) = 5 AND {expand_template("isfinite(features[#])", separator=" AND ")}
),
examples AS MATERIALIZED (SELECT * FROM vectors WHERE buy_label IN (0, 1)),
split_examples AS (
    SELECT *,
        row_number() OVER (PARTITION BY symbol ORDER BY bar_time, example_id) AS row_no,
        if(row_no < 0.8 * count(*) OVER (PARTITION BY symbol), 'train', 'test') AS split_name
    FROM examples
)"""

PREDICTION_LABEL_CTES = """
calls AS (
    SELECT * FROM issued_signals
    QUALIFY row_number() OVER (PARTITION BY model_name, symbol, bar_time ORDER BY signal_id DESC) = 1
),
newest_examples AS (
    SELECT * FROM labeled_examples
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY example_id DESC) = 1
),
pairs AS (
    SELECT *, date_trunc('month', bar_time)::DATE AS month_start
    FROM calls JOIN newest_examples USING (symbol, bar_time)
    WHERE prediction IN (0, 1) AND buy_label IN (0, 1)
)"""


def scoring_ctes(relation: str) -> str:
    """Build the ``models`` CTE and the ``scored`` CTE, which scores every input row with every model."""
    return f"""{MODELS_CTE},
scored AS (
    SELECT *, {LOG_ODDS} AS z, {PROBABILITY} AS probability, (probability > threshold)::INTEGER AS prediction
    FROM {relation}, models
)"""


def last_bar_signals_query(bars_relation: str) -> str:
    """Build a query for each saved model's signal on the latest bar of every series past its warm-up period."""
    return f"""
WITH {bar_pipeline_ctes(bars_relation)},
last_bars AS ({row_scaled("indicators WHERE row_no = series_rows AND row_no > 200")}),
{scoring_ctes("last_bars")}
SELECT model_id, symbol, bar_time, probability, prediction FROM scored"""


DECIMAL = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"

CSV_PARSING_CTES = rf"""
cells AS (
    SELECT * EXCLUDE (raw),
        regexp_replace(regexp_replace(raw, '^[[:space:]]+|[[:space:]]+$', '', 'g'), '^"(.*)"$', '\1', 's') AS cell,
        regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS INTEGER) IS NOT NULL AS is_int,
        regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL AS is_bigint,
        regexp_full_match(cell, '{DECIMAL}|NaN') AS is_double,
        regexp_full_match(cell, '\d{{4}}-\d\d?-\d\d?') AND coalesce(year(try_cast(cell AS DATE)), 0) > 0 AS is_date
    FROM (
        SELECT *, unnest(string_split(line_text, ',')) AS raw, unnest(range(1, 8))::INTEGER AS column_no
        FROM bar_csv_lines WHERE len(string_split(line_text, ',')) = 7
    )
),
good_lines AS (
    SELECT line_id, symbol, list(nullif(cell, '') ORDER BY column_no) AS texts
    FROM cells GROUP BY ALL
    HAVING bool_and(cell = '' OR CASE column_no WHEN 1 THEN is_date WHEN 7 THEN is_bigint ELSE is_double END)
),
csv_bars AS (
    SELECT line_id, symbol, texts[1]::DATE AS bar_date,
        {", ".join(f"texts[{i}]::DOUBLE AS {price}" for i, price in enumerate(PRICES, start=2))},
        texts[7]::BIGINT AS volume
    FROM good_lines
)"""

_NUMBER = f"(?:{DECIMAL}|nan|inf|-inf)"
_SPACE = r"[[:space:]\pZ\x{85}]"
_RECORD_PATTERN = (
    rf"(?m)^Epoch (\d{{1,9}}): w=\[({_SPACE}*(?:{_NUMBER}(?:{_SPACE}+{_NUMBER})*{_SPACE}*)?)\], "
    rf"b=({_NUMBER}), Cost=({_NUMBER}), LearningRate=({_NUMBER})$"
)

LOG_PARSING_CTES = rf"""
logs AS (
    SELECT *,
        list_transform(
            regexp_split_to_array(log_text, '\r\n|\r|\n'),
            lambda line: regexp_replace(line, '^{_SPACE}+|{_SPACE}+$', '', 'g')
        ) AS lines,
        array_to_string(lines, chr(10)) AS tidy_text
    FROM training_logs
),
matches AS (
    SELECT run_id, generate_subscripts(found, 1)::INTEGER AS record_no,
        regexp_extract(unnest(found), '{_RECORD_PATTERN}', ['n', 'w', 'b', 'c', 'r']) AS field
    FROM (SELECT run_id, regexp_extract_all(tidy_text, '{_RECORD_PATTERN}') AS found FROM logs)
),
records AS (
    SELECT run_id, record_no, field.n::INTEGER AS epoch,
        regexp_extract_all(field.w, '{_NUMBER}')::DOUBLE[] AS weights,
        field.b::DOUBLE AS bias, field.c::DOUBLE AS cost, field.r::DOUBLE AS learning_rate
    FROM matches
)"""


def descent_ctes(
    runs_query: str, training_query: str, max_epochs: int, adaptive: bool
) -> str:
    """Build recursive gradient descent CTEs: ``states`` (one iteration per epoch) and ``final`` (last state per run).

    ``runs_query`` selects each run's ``run``, ``rate``, ``l2``, w1 to w5 and ``bias``. ``training_query``
    selects each run's training rows, with ``run``, ``buy_label``, x1 to x5 and the class weight ``c``.
    """
    return f"""
training AS MATERIALIZED (SELECT run, c, buy_label, {expand_template("x#")} FROM ({training_query})),
states AS (
    SELECT run, l2::DOUBLE AS l2, 0 AS epochs_run, 0::BIGINT AS n_rows,
        {expand_template("w#::DOUBLE AS w#")}, bias::DOUBLE AS bias, rate::DOUBLE AS next_rate,
        0 AS n_ties, 0 AS n_halvings, 0e0 AS last_cost, 0e0 AS last_rate,
        {expand_template("0e0 AS dw#")}, 0e0 AS db, {expand_template("0e0 AS stepped#")}, 0e0 AS stepped_bias
    FROM ({runs_query})
    UNION ALL
    SELECT run, l2, epochs_run + 1, m,
        {expand_template("if(rose, w#, w# - next_rate * g#)")}, if(rose, bias, bias - next_rate * gb),
        next_rate * CASE WHEN rose THEN 0.5e0 WHEN fell THEN 1.05e0 ELSE 1 END,
        if({adaptive} AND NOT rose AND NOT fell, n_ties + 1, 0), n_halvings + rose::INTEGER, cost, next_rate,
        {expand_template("g#")}, gb, {expand_template("w# - next_rate * g#")}, bias - next_rate * gb
    FROM (
        SELECT *, {adaptive} AND cost - last_cost > 1e-12 AS rose, {adaptive} AND last_cost - cost > 1e-12 AS fell
        FROM (
            SELECT run, l2, epochs_run, {expand_template("w#")}, bias, next_rate, n_ties, n_halvings, last_cost,
                count(*) AS m,
                avg(c * {LOSS}) + l2 * ({expand_template("w# * w#", separator=" + ")}) / (2 * count(*)) AS cost,
                {expand_template(f"avg(c * ({PROBABILITY} - buy_label) * x#) + l2 * w# / count(*) AS g#")},
                avg(c * ({PROBABILITY} - buy_label)) AS gb
            FROM (
                SELECT *, {LOG_ODDS} AS z FROM states JOIN training USING (run)
                WHERE epochs_run < {max_epochs} AND n_ties < 4
            )
            GROUP BY run, l2, epochs_run, {expand_template("w#")}, bias, next_rate, n_ties, n_halvings, last_cost
        )
    )
),
final AS (
    SELECT * FROM states WHERE epochs_run > 0 QUALIFY epochs_run = max(epochs_run) OVER (PARTITION BY run)
)"""


def zero_init_runs_query(
    learning_rate: float, l2: float, runs_relation: str = "(SELECT 0 AS run)"
) -> str:
    """Build a runs query for ``descent_ctes`` with all coefficients initialized to zero."""
    return f"SELECT run, {learning_rate} AS rate, {l2} AS l2, {expand_template('0 AS w#')}, 0 AS bias FROM {runs_relation}"


def default_descent_ctes(relation: str) -> str:
    """Build gradient descent CTEs that fit a single model to all rows with the default hyperparameters."""
    return descent_ctes(
        zero_init_runs_query(0.0001, 0.1),
        f"SELECT *, 0 AS run, 1 AS c FROM {relation}",
        200,
        adaptive=True,
    )
