"""Reference DuckDB queries that compute each streaming job's final table in batch over the full input.

The tests compare each job's output with its reference query.
"""

from barloom.features.sql import select_over_series
from barloom.market.sql import (
    VALID_FEED,
    NYSE,
    STEP_MICROS,
    LATEST_VALID_BARS,
    expand_template,
)
from barloom.monitoring.sql import SCORED_PREDICTIONS, THRESHOLD
from barloom.serving.sql import ENTRIES, FORECAST

STREAM_FORECAST = FORECAST

STREAM_LATEST_PRICE = f"""
SELECT ticker, bar_interval, date_time, fetched_at, close AS price FROM ({VALID_FEED})
QUALIFY row_number() OVER (PARTITION BY ticker, bar_interval
    ORDER BY date_time DESC, fetched_at DESC, feed_id DESC) = 1"""

_BARS = f"SELECT * REPLACE ({expand_template('CAST(# AS DOUBLE) AS #', ('high', 'low', 'close'))}) FROM ({LATEST_VALID_BARS})"
_STEPS = "close, volume, move, greatest(high - low, abs(high - previous), abs(low - previous)) AS span"
_WILDER = "lambda average, x: (13 * average + x) / 14"

STREAM_INDICATORS = f"""
WITH histories AS (
    SELECT ticker, bar_interval, count(*) AS n_bars, max(date_time) AS date_time,
        list(close ORDER BY date_time) AS closes, list(span ORDER BY date_time) AS spans,
        list_reduce(list(greatest(move, 0) ORDER BY date_time), {_WILDER}) AS gain,
        list_reduce(list(greatest(-move, 0) ORDER BY date_time), {_WILDER}) AS loss,
        sum(CASE WHEN move < 0 THEN -volume ELSE volume END) AS total, last(volume ORDER BY date_time) AS last_volume
    FROM ({select_over_series(_STEPS, _BARS, "ticker, bar_interval")}) GROUP BY ticker, bar_interval)
SELECT ticker, bar_interval, n_bars, date_time,
    CASE WHEN n_bars >= 20 THEN list_avg(closes[-20:]) END AS sma20,
    CASE WHEN n_bars >= 20 THEN list_reduce(closes, lambda average, x: (19 * average + 2 * x) / 21) END AS ema20,
    CASE WHEN n_bars < 14 THEN NULL WHEN loss = 0 THEN 100 ELSE 100 - 100 / (1 + gain / loss) END AS rsi14,
    CASE WHEN n_bars < 14 THEN 0 ELSE list_reduce(list_prepend(list_avg(spans[:14]), spans[15:]), {_WILDER}) END
        AS atr14,
    CASE WHEN last_volume IS NOT NULL THEN CAST(total AS BIGINT) END AS obv
FROM histories"""

STREAM_SESSION_GAPS = f"""
WITH instants AS (
    SELECT DISTINCT ticker, bar_interval, session_date, epoch_us(date_time) AS micros,
        range(epoch_us(market_open), epoch_us(market_close), {STEP_MICROS}) AS grid
    FROM ({VALID_FEED}) JOIN ({NYSE}) ON date_time >= market_open AND date_time < market_close
    WHERE {STEP_MICROS} IS NOT NULL)
SELECT ticker, bar_interval, session_date, len(grid) AS n_expected,
    len(grid) - count(*) FILTER (list_contains(grid, micros)) AS n_missing,
    count(*) FILTER (NOT list_contains(grid, micros)) AS n_off_grid
FROM instants GROUP BY ticker, bar_interval, session_date, grid"""

STREAM_MAPE_ALERT = f"""
SELECT instrument_id, model_name, count(error) AS n_scored, avg(error) AS mape, max({THRESHOLD}) AS threshold,
    coalesce(mape > threshold, false) AS is_alert
FROM ({SCORED_PREDICTIONS}) LEFT JOIN instruments i ON i.id = instrument_id
LEFT JOIN (FROM ({ENTRIES}) WHERE status = 'active') ON symbol = ticker
GROUP BY instrument_id, model_name"""
