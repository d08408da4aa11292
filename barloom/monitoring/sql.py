"""Reference DuckDB SQL for the prediction reports, defined over views of the input tables.

The tests compare each job's output with the result of its reference query.
"""

from barloom.features.sql import REGIME
from barloom.market.sql import expand_template, utc_day
from barloom.serving.sql import ENTRIES, MEMBERS, ensemble_sql

_CURRENT_PREDICTIONS = """
SELECT instrument_id, model_name, CAST(forecast_date AS DATE) AS forecast_day, id,
    CASE WHEN isfinite(predicted_value) THEN predicted_value END AS predicted_value, confidence
FROM predictions WHERE instrument_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY instrument_id, forecast_day, model_name ORDER BY id DESC) = 1"""

_DAILY_BARS = f"SELECT *, {utc_day('date_time')} AS forecast_day FROM price_data WHERE bar_interval = '1d'"
_ACTUALS = f"""
SELECT instrument_id, forecast_day, CAST(last(close ORDER BY date_time) AS DOUBLE) AS actual
FROM ({_DAILY_BARS}) GROUP BY ALL"""

SCORED_PREDICTIONS = f"""
SELECT *, abs(actual - predicted_value) / greatest(abs(actual), pow(2, -52)) AS error
FROM ({_CURRENT_PREDICTIONS}) LEFT JOIN ({_ACTUALS}) USING (instrument_id, forecast_day)"""

THRESHOLD = "CASE WHEN threshold_mape > 0 AND NOT isnan(threshold_mape) THEN threshold_mape ELSE 0.1 END"

LATEST_PREDICTION = f"""
SELECT * FROM ({_CURRENT_PREDICTIONS})
QUALIFY row_number() OVER (PARTITION BY instrument_id, model_name ORDER BY forecast_day DESC) = 1"""

ALIGN_PREDICTIONS = f"""
WITH by_model AS (
    SELECT instrument_id, forecast_day,
        {expand_template("max(predicted_value) FILTER (model_name = '#') AS #", ("lr", "rf", "xgb"))}
    FROM ({_CURRENT_PREDICTIONS}) GROUP BY ALL)
SELECT instrument_id, date_time, close, lr, rf, xgb
FROM ({_DAILY_BARS} AND instrument_id IN (SELECT instrument_id FROM predictions))
LEFT JOIN by_model USING (instrument_id, forecast_day)"""

ENSEMBLE_COMBINE = f"""
SELECT instrument_id, forecast_day, count(predicted_value) AS n_models, avg(predicted_value) AS mean_value,
    median(predicted_value) AS median_value
FROM ({_CURRENT_PREDICTIONS}) GROUP BY ALL"""

_COMBINED_BY_STRATEGY = ensemble_sql(
    f"""SELECT instrument_id, symbol, forecast_day, slot, tag, predicted_value AS prediction
    FROM ({_CURRENT_PREDICTIONS}) c JOIN instruments i ON i.id = instrument_id
    JOIN ({MEMBERS}) ON symbol = ticker AND tag = c.model_name""",
    "instrument_id, symbol, forecast_day",
)

ENSEMBLE_BY_STRATEGY = f"SELECT * EXCLUDE (symbol) FROM ({_COMBINED_BY_STRATEGY})"

PREDICTION_ERRORS = f"""
SELECT instrument_id, model_name, count(*) AS n_predictions, count(error) AS n_scored, avg(error) AS mape,
    sqrt(avg(pow(actual - predicted_value, 2))) AS rmse
FROM ({SCORED_PREDICTIONS}) GROUP BY ALL"""

MAPE_ALERT = f"""
WITH errors AS (
    SELECT symbol, abs(actual - prediction) / greatest(abs(actual), pow(2, -52)) AS error
    FROM ({_COMBINED_BY_STRATEGY}) JOIN ({_ACTUALS}) USING (instrument_id, forecast_day))
SELECT symbol, count(error) AS n_scored, avg(error) AS mape, max({THRESHOLD}) AS threshold,
    coalesce(mape > threshold, false) AS is_alert
FROM ({ENTRIES}) LEFT JOIN errors USING (symbol) WHERE status = 'active' GROUP BY symbol"""

ERRORS_BY_REGIME = f"""
SELECT model_name, CAST(coalesce(regime, 0) AS TINYINT) AS regime, count(*) AS n_scored, avg(error) AS mape,
    median(error) AS median_error
FROM (FROM ({SCORED_PREDICTIONS}) WHERE error IS NOT NULL) s
ASOF LEFT JOIN (FROM ({REGIME}) WHERE bar_interval = '1d') r
    ON s.instrument_id = r.instrument_id AND timezone('UTC', CAST(forecast_day AS TIMESTAMP)) > date_time
GROUP BY ALL"""
