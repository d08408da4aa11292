"""Reference implementations of the serving jobs, in plain DuckDB SQL over views of the input tables.

The tests compare each job's output with its reference query.
"""

from barloom.features.sql import TREE_COLUMNS, tree_features_sql
from barloom.market.sql import (
    FILE_LINES,
    NYSE,
    STORED_BARS,
    expand_template,
    store_after_refill_sql,
    utc_day,
)

ENTRIES = """
WITH checked AS (
    SELECT * REPLACE (upper(symbol) AS symbol, coalesce(strategy, 'mean') AS strategy), CASE
        WHEN symbol IS NULL THEN 'bad_symbol'
        WHEN coalesce(len(base_models), 0) = 0
          OR len(list_filter(base_models, lambda m: m.tag IS NULL OR m.uri IS NULL)) > 0 THEN 'bad_models'
        WHEN strategy NOT IN ('single', 'mean', 'median', 'meta') THEN 'bad_strategy'
        WHEN strategy = 'meta' AND coalesce(meta_model, '') = '' THEN 'no_meta_model' END AS problem
    FROM asset_configs)
SELECT *, CASE WHEN problem IS NOT NULL THEN problem
    WHEN entry_id = max(entry_id) OVER (PARTITION BY symbol, problem) THEN 'active' ELSE 'superseded' END AS status
FROM checked"""

ROUTE_ASSETS = f"""
SELECT entry_id, symbol, strategy, CAST(coalesce(len(base_models), 0) AS INTEGER) AS n_models, status
FROM ({ENTRIES})"""

_ADDRESSES = """
WITH addresses AS (
    SELECT entry_id, CAST(generate_subscripts(base_models, 1) - 1 AS INTEGER) AS slot,
        unnest(base_models).tag AS tag, unnest(base_models).uri AS uri
    FROM asset_configs
    UNION ALL
    SELECT entry_id, -1, NULL, meta_model FROM asset_configs WHERE meta_model != ''),
parsed AS (
    SELECT entry_id, slot, tag, rtrim(replace(regexp_extract(uri, '^[^@]*'), 'models:/', ''), '/') AS model_name,
        coalesce(nullif(regexp_extract(uri, '(?s)@(.*)', 1), ''), 'Production') AS label
    FROM addresses)
SELECT * EXCLUDE (label), (
    SELECT max(model_version) FROM model_versions v
    WHERE v.model_name = parsed.model_name AND CASE WHEN regexp_full_match(label, '[0-9]+')
        THEN model_version = TRY_CAST(label AS BIGINT) ELSE list_contains(aliases, label) END) AS model_version
FROM parsed"""

RESOLVE_MODEL_VERSION = f"SELECT * EXCLUDE (tag) FROM ({_ADDRESSES})"

MEMBERS = f"""
SELECT symbol, strategy, slot, tag, model_name, model_version,
    bool_and(model_version IS NOT NULL) OVER (PARTITION BY symbol) AS is_resolved
FROM ({ENTRIES}) JOIN ({_ADDRESSES}) USING (entry_id) WHERE status = 'active'"""

SERVED_VERSIONS = f"SELECT symbol, slot, tag, model_name, model_version FROM ({MEMBERS}) WHERE is_resolved"

_ASSETS = f"SELECT symbol, is_resolved FROM ({MEMBERS}) WHERE slot = 0"


def _predict_sql(rows: str) -> str:
    """Build SQL that scores each row with the model it references, replacing the ``inputs`` map with ``prediction``."""
    return f"""
    WITH RECURSIVE numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM ({rows})),
    tree_nodes AS MATERIALIZED (
        SELECT model_name, model_version, unnest(nodes, recursive := true) FROM model_versions
        WHERE estimator = 'forest'),
    walk AS (
        SELECT row_id, n.* FROM numbered JOIN tree_nodes n USING (model_name, model_version) WHERE node = 0
        UNION ALL
        SELECT row_id, n.*
        FROM (
            SELECT row_id, walk.model_name, walk.model_version, tree,
                CASE WHEN inputs[feature] <= threshold THEN left_node ELSE right_node END AS node
            FROM walk JOIN numbered USING (row_id))
        JOIN tree_nodes n USING (model_name, model_version, tree, node)),
    models AS (
        SELECT model_name, model_version, estimator, intercept, weights,
            list_distinct(list_transform(nodes, lambda n: n.feature)) AS named
        FROM model_versions)
    SELECT numbered.* EXCLUDE (inputs, row_id), CASE
        WHEN inputs IS NULL THEN NULL
        WHEN estimator = 'linear' AND len(list_filter(weights, lambda w: inputs[w.feature] IS NULL)) = 0
            THEN intercept + coalesce(list_sum(list_transform(weights, lambda w: w.weight * inputs[w.feature])), 0)
        WHEN estimator = 'forest' AND len(list_filter(named, lambda name: inputs[name] IS NULL)) = 0 THEN mean_leaf
        END AS prediction
    FROM numbered LEFT JOIN models USING (model_name, model_version)
    LEFT JOIN (SELECT row_id, avg(leaf_value) AS mean_leaf FROM walk GROUP BY 1) USING (row_id)"""


def _base_scores_sql(
    bars: str, keys: str, predicate: str = "true", members: str = MEMBERS
) -> str:
    """Build SQL that scores bars matching ``predicate`` with each resolved base model. ``keys`` include ``symbol``."""
    raw_features = expand_template(
        "'#': CAST(coalesce(b.#, 0) AS DOUBLE)", TREE_COLUMNS[:5]
    )
    return _predict_sql(f"""
        WITH bars AS MATERIALIZED ({bars})
        SELECT {keys}, date_time, slot, tag, model_name, model_version, CASE
            WHEN feature_set = 'raw' THEN MAP {{{raw_features}}}
            WHEN feature_set != 'rf' THEN MAP {{}}
            WHEN f.close IS NOT NULL THEN MAP {{{expand_template("'#': f.#", TREE_COLUMNS)}}} END AS inputs
        FROM bars b LEFT JOIN ({tree_features_sql("FROM bars", keys)}) f USING ({keys}, date_time)
        JOIN ({members}) USING (symbol)
        JOIN (SELECT model_name, model_version, feature_set FROM model_versions) USING (model_name, model_version)
        WHERE slot >= 0 AND {predicate}""")


def ensemble_sql(scores: str, keys: str) -> str:
    """Build SQL that combines base model predictions by ``strategy``, per ``keys``, which must include ``symbol``."""
    stacked = _predict_sql(f"""
        SELECT * FROM (
            SELECT {keys}, map(list(tag), list(prediction)) AS inputs, avg(prediction) AS mean_score,
                median(prediction) AS median_score, max(prediction) FILTER (slot = 0) AS first_score
            FROM ({scores}) GROUP BY ALL)
        JOIN (
            SELECT symbol, strategy, max(model_name) FILTER (slot = -1) AS model_name,
                max(model_version) FILTER (slot = -1) AS model_version
            FROM ({MEMBERS}) GROUP BY ALL) USING (symbol)""")
    return f"""
    SELECT {keys}, strategy, CASE strategy WHEN 'mean' THEN mean_score WHEN 'median' THEN median_score
        WHEN 'single' THEN first_score ELSE prediction END AS prediction
    FROM ({stacked})"""


# Forecast requests

_REQUESTS = r"""
SELECT *, timezone('UTC', CAST(day - 100 AS TIMESTAMP)) AS range_start,
    timezone('UTC', CAST(day AS TIMESTAMP)) AS range_end
FROM (
    SELECT DISTINCT request_id, upper(ticker) AS symbol, upper(ticker) AS ticker, '1d' AS bar_interval,
        CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d?-\d\d?') THEN TRY_CAST(date_text AS DATE) END AS day
    FROM forecast_requests)"""


def _lookbacks_sql(stored_bars: str) -> str:
    return f"""
    SELECT request_id, symbol, date_time, open, high, low, close, volume,
        count(*) OVER (PARTITION BY request_id) AS n_bars,
            max(date_time) OVER (PARTITION BY request_id) AS last_bar_time
    FROM ({_REQUESTS}) JOIN ({stored_bars}) USING (ticker, bar_interval) WHERE date_time BETWEEN range_start AND range_end"""


def _forecasts_sql(stored_bars: str) -> str:
    scores = _base_scores_sql(
        "FROM lookbacks", "request_id, symbol", "date_time = last_bar_time"
    )
    return f"""
    WITH lookbacks AS MATERIALIZED (
        SELECT * FROM ({_lookbacks_sql(stored_bars)}) WHERE symbol IN (SELECT symbol FROM ({_ASSETS}) WHERE is_resolved))
    SELECT request_id, CASE WHEN day IS NULL THEN 'bad_date' WHEN is_resolved IS NULL THEN 'unknown_asset'
        WHEN NOT is_resolved THEN 'unknown_model' WHEN n_bars IS NULL THEN 'no_bars' ELSE 'ok' END AS status,
        n_bars, last_bar_time, prediction
    FROM ({_REQUESTS}) LEFT JOIN ({_ASSETS}) USING (symbol)
    LEFT JOIN (SELECT DISTINCT request_id, n_bars, last_bar_time FROM lookbacks) USING (request_id)
    LEFT JOIN (SELECT request_id, prediction FROM ({ensemble_sql(scores, "request_id, symbol")})) USING (request_id)"""


FORECAST = _forecasts_sql(STORED_BARS)

_LOOKBACK_BARS = f"""
SELECT DISTINCT instrument_id, symbol, day AS forecast_day, date_time, open, high, low, close, volume
FROM ({_REQUESTS}) r JOIN instruments USING (ticker)
JOIN price_data p ON id = instrument_id AND p.bar_interval = r.bar_interval AND date_time BETWEEN range_start
    AND range_end"""

LOOKBACK_JOIN = f"SELECT * EXCLUDE (symbol) FROM ({_LOOKBACK_BARS})"

FORECAST_PATH = f"""
SELECT symbol, forecast_day, date_time, CAST(close AS DOUBLE) AS close, prediction
FROM ({ensemble_sql(_base_scores_sql(_LOOKBACK_BARS, "symbol, forecast_day"), "symbol, forecast_day, date_time")})
JOIN ({_LOOKBACK_BARS}) USING (symbol, forecast_day, date_time) JOIN ({_ASSETS}) USING (symbol) WHERE is_resolved"""

_BACKFILL_RANGES = f"""
WITH present AS (SELECT request_id, {utc_day("date_time")} AS session_date FROM ({_lookbacks_sql(STORED_BARS)})),
expected AS (SELECT request_id, session_date FROM ({_REQUESTS}) JOIN ({NYSE}) ON session_date BETWEEN day - 100 AND day)
SELECT * FROM ({_REQUESTS})
WHERE day IS NOT NULL AND (request_id NOT IN (SELECT request_id FROM present)
    OR request_id IN (SELECT request_id FROM (FROM expected EXCEPT FROM present)))"""

FORECAST_WITH_BACKFILL = _forecasts_sql(store_after_refill_sql(_BACKFILL_RANGES))

PREDICTION_SINK = f"""
SELECT (SELECT greatest(max(id), 0) FROM predictions) + row_number() OVER (ORDER BY instrument_id, forecast_date) AS id,
    *
FROM (
    SELECT id AS instrument_id, CAST(day AS TIMESTAMP) AS forecast_date, max(prediction) AS predicted_value,
        strategy || '(' || array_to_string(list_transform(base_models, lambda m: m.tag), ', ') || ')' AS model_name,
        CAST(NULL AS DOUBLE) AS confidence
    FROM ({FORECAST}) JOIN ({_REQUESTS}) USING (request_id) JOIN instruments USING (ticker)
    JOIN (SELECT symbol, strategy, base_models FROM ({ENTRIES}) WHERE status = 'active') USING (symbol)
    WHERE prediction IS NOT NULL GROUP BY ALL)"""

# Full-history scoring

_HISTORY = """
SELECT p.*, ticker AS symbol FROM price_data p JOIN instruments ON id = instrument_id WHERE bar_interval = '1d'"""
_HISTORY_SCORES = _base_scores_sql(_HISTORY, "instrument_id, symbol")

SCORE_MODEL = (
    f"SELECT instrument_id, date_time, slot, tag, prediction FROM ({_HISTORY_SCORES})"
)

FORECAST_BACKTEST = f"""
SELECT instrument_id, count(*) AS n_scored,
    avg(abs(actual - prediction) / greatest(abs(actual), pow(2, -52))) AS mape,
        sqrt(avg(pow(actual - prediction, 2))) AS rmse,
    avg(abs(actual - close) / greatest(abs(actual), pow(2, -52))) AS naive_mape,
        sqrt(avg(pow(actual - close, 2))) AS naive_rmse
FROM (SELECT *, lead(close) OVER (PARTITION BY instrument_id ORDER BY date_time) AS actual FROM ({_HISTORY}))
JOIN ({ensemble_sql(_HISTORY_SCORES, "instrument_id, symbol, date_time")}) USING (instrument_id, symbol, date_time)
JOIN ({_ASSETS}) USING (symbol)
WHERE is_resolved AND actual IS NOT NULL AND prediction IS NOT NULL GROUP BY 1"""

_FILE_BARS = f"""
SELECT * FROM (
    SELECT file_id, ticker AS symbol, date_time, {expand_template("last_value(# IGNORE NULLS) OVER w AS #", TREE_COLUMNS[:4])},
        coalesce(volume, 0) AS volume
    FROM (FROM ({FILE_LINES}) QUALIFY row_number() OVER (PARTITION BY file_id, date_time ORDER BY line_number DESC) = 1)
    WHERE ticker IN (SELECT symbol FROM ({_ASSETS}) WHERE is_resolved)
    WINDOW w AS (PARTITION BY file_id ORDER BY date_time))
WHERE COLUMNS(*) IS NOT NULL"""

SCORE_CSV_FILES = f"""
SELECT file_id, date_time, prediction
FROM ({ensemble_sql(_base_scores_sql(_FILE_BARS, "file_id, symbol"), "file_id, symbol, date_time")})"""

# Model promotion

PROMOTE_MODELS = f"""
WITH rivals AS MATERIALIZED (
    SELECT model_name, max(model_version) FILTER (list_contains(aliases, 'Production')) AS production_version,
        max(model_version) FILTER (list_contains(aliases, 'Staging')) AS staging_version
    FROM model_versions GROUP BY 1 HAVING production_version != staging_version),
trials AS MATERIALIZED (
    SELECT symbol, unnest([0, 1]) AS slot, model_name AS tag, model_name,
        unnest([production_version, staging_version]) AS model_version
    FROM (SELECT DISTINCT symbol, model_name FROM ({MEMBERS}) WHERE slot >= 0) JOIN rivals USING (model_name)),
history AS MATERIALIZED (
    SELECT ticker AS symbol, date_time, open, high, low, close, volume,
        CAST(lag(close) OVER newest_first AS DOUBLE) AS actual, row_number() OVER newest_first - 1 AS n_later
    FROM ({STORED_BARS}) WHERE bar_interval = '1d' AND ticker IN (SELECT symbol FROM trials)
    WINDOW newest_first AS (PARTITION BY ticker ORDER BY date_time DESC)),
errors AS (
    SELECT tag AS model_name, symbol, date_time,
        max(error) FILTER (slot = 0) AS production, max(error) FILTER (slot = 1) AS staging
    FROM (
        SELECT *, abs(actual - prediction) / greatest(abs(actual), pow(2, -52)) AS error
        FROM ({_base_scores_sql("FROM history", "symbol", "n_later BETWEEN 1 AND 60", "FROM trials")})
        JOIN history USING (symbol, date_time))
    GROUP BY 1, 2, 3 HAVING count(error) = 2)
SELECT model_name, production_version, staging_version, count(symbol) AS n_scored,
    avg(production) AS mape_production, avg(staging) AS mape_staging,
    coalesce(avg(staging) < 0.999999 * avg(production), false) AS promoted
FROM rivals LEFT JOIN errors USING (model_name) GROUP BY 1, 2, 3"""
