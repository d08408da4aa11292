"""Reference queries for the price store jobs, written in plain DuckDB SQL over views of the input tables.

These queries favour clarity over performance. The tests compare each job's output with its reference query.
"""

_INTRADAY_INTERVALS = "('1m', '2m', '5m', '15m', '30m', '60m', '90m', '1h')"
_INTERVALS = "('1m', '2m', '5m', '15m', '30m', '60m', '90m', '1h', '1d', '5d', '1wk', '1mo', '3mo')"
_FIELDS = ("company_name", "sector", "industry", "currency", "country")
_PRICES = ("open", "high", "low", "close")

STEP_MICROS = "(60000000 * CASE WHEN bar_interval = '1h' THEN 60 ELSE TRY_CAST(rtrim(bar_interval, 'm') AS BIGINT) END)"


def expand_template(template: str, names: tuple[object, ...]) -> str:
    """Substitute each name for ``#`` in ``template`` and join the results with commas."""
    return ", ".join(template.replace("#", str(name)) for name in names)


def utc_day(timestamp_expr: str) -> str:
    return f"CAST(timezone('UTC', {timestamp_expr}) AS DATE)"


def _parse_timestamp_sql(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)?)?"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}')
        THEN TRY_CAST({text} || CASE length({text}) WHEN 10 THEN ' 00:00:00Z' WHEN 19 THEN 'Z' ELSE '' END
            AS TIMESTAMPTZ) END"""


# Instruments

_VALID_FIELDS = f"""NOT EXISTS (
    SELECT 1 FROM (SELECT unnest(field_values) AS f)
    WHERE f.field_name IS NULL OR f.field_name NOT IN {_FIELDS}
       OR length(f.field_value) > CASE f.field_name WHEN 'currency' THEN 8 WHEN 'country' THEN 64 ELSE 512 END)"""

INSTRUMENT_CREATE = f"""
WITH calls AS (
    SELECT upper(ticker) AS name, field_values FROM instrument_changes
    WHERE change_kind = 'create' AND length(upper(ticker)) BETWEEN 1 AND 16 AND {_VALID_FIELDS}
      AND upper(ticker) NOT IN (SELECT ticker FROM instruments)
    QUALIFY row_number() OVER (PARTITION BY upper(ticker) ORDER BY changed_at, change_id) = 1)
SELECT id, ticker, {expand_template("#", _FIELDS)}, false AS is_new FROM instruments
UNION ALL
SELECT (SELECT greatest(max(id), 0) FROM instruments) + row_number() OVER (ORDER BY name), name,
    {expand_template("list_filter(field_values, lambda f: f.field_name = '#')[1].field_value", _FIELDS)}, true
FROM calls"""

INSTRUMENT_UPDATE = f"""
WITH calls AS (SELECT * FROM instrument_changes WHERE change_kind = 'update' AND {_VALID_FIELDS}),
last_set AS (
    SELECT instrument_id, f.field_name, f.field_value FROM (SELECT *, unnest(field_values) AS f FROM calls)
    QUALIFY row_number() OVER (PARTITION BY instrument_id, f.field_name ORDER BY changed_at DESC, change_id DESC) = 1),
patches AS (SELECT instrument_id AS id, map(list(field_name), list(field_value)) AS patch FROM last_set GROUP BY 1)
SELECT id, ticker, {expand_template("CASE WHEN map_contains(patch, '#') THEN patch['#'] ELSE # END AS #", _FIELDS)},
    (SELECT count(*) FROM calls WHERE instrument_id = id) AS n_patches
FROM instruments LEFT JOIN patches USING (id)"""

INSTRUMENT_DELETE = """
SELECT instrument_id,
    (SELECT count(*) FROM instruments i WHERE i.id = d.instrument_id) AS n_instruments,
    (SELECT count(*) FROM price_data p WHERE p.instrument_id = d.instrument_id) AS n_bars,
    (SELECT count(*) FROM predictions p WHERE p.instrument_id = d.instrument_id) AS n_predictions_left
FROM (SELECT DISTINCT instrument_id FROM instrument_changes
    WHERE change_kind = 'delete' AND instrument_id IS NOT NULL) d"""

INSTRUMENT_LOOKUP = """
WITH mentions AS (
    SELECT ticker FROM feed_bars UNION ALL SELECT ticker FROM price_requests UNION ALL SELECT ticker
    FROM forecast_requests)
SELECT ticker, n_mentions, id AS instrument_id, company_name, currency
FROM (SELECT upper(ticker) AS ticker, count(*) AS n_mentions FROM mentions WHERE ticker IS NOT NULL GROUP BY 1)
LEFT JOIN instruments USING (ticker)"""

INSTRUMENT_LIST = (
    "SELECT row_number() OVER (ORDER BY id) AS list_position, * FROM instruments"
)

# Vendor feed and files

_VALIDATED_FEED = f"""
SELECT *, CASE
    WHEN ticker IS NULL OR length(ticker) NOT BETWEEN 1 AND 16 THEN 'bad_ticker'
    WHEN bar_interval IS NULL OR bar_interval NOT IN {_INTERVALS} THEN 'bad_interval'
    WHEN date_time IS NULL THEN 'bad_time'
    WHEN list_bool_or([{expand_template("# IS NULL OR isnan(#) OR abs(#) >= 1e14", _PRICES)}]) THEN 'bad_price'
    WHEN NOT isnan(volume) AND abs(volume) >= pow(2, 63) THEN 'bad_volume' END AS reason
FROM (SELECT DISTINCT * REPLACE (upper(ticker) AS ticker), {_parse_timestamp_sql("bar_time")} AS date_time FROM feed_bars)"""

_QUALIFY_LATEST_DELIVERY = """
QUALIFY row_number() OVER (PARTITION BY ticker, bar_interval, date_time ORDER BY fetched_at DESC, feed_id DESC) = 1"""

VALID_FEED = f"SELECT * FROM ({_VALIDATED_FEED}) WHERE reason IS NULL"

LATEST_VALID_BARS = f"""
SELECT ticker, bar_interval, date_time, {expand_template("CAST(CAST(# AS VARCHAR) AS DECIMAL(20, 6)) AS #", _PRICES)},
    CASE WHEN NOT isnan(volume) THEN CAST(trunc(volume) AS BIGINT) END AS volume
FROM ({VALID_FEED}) {_QUALIFY_LATEST_DELIVERY}"""

LATEST_DELIVERED_BARS = f"""
SELECT ticker, bar_interval, date_time, {expand_template("CASE WHEN isfinite(#) THEN # END AS #", (*_PRICES, "volume"))}
FROM ({_VALIDATED_FEED})
WHERE ticker IS NOT NULL AND bar_interval IS NOT NULL AND date_time IS NOT NULL {_QUALIFY_LATEST_DELIVERY}"""

VALIDATE_BARS = f"SELECT feed_id, date_time, reason FROM ({_VALIDATED_FEED})"

ADJUST_PRICES = f"""
SELECT feed_id, factor, {expand_template("CASE WHEN isfinite(# * factor) THEN # * factor END AS #", _PRICES)},
    CASE WHEN isfinite(volume) THEN volume END AS volume
FROM (
    SELECT DISTINCT *,
        CASE WHEN isfinite(close) AND close != 0 AND isfinite(adj_close / close) THEN adj_close / close END
        AS factor
    FROM feed_bars)"""

LATEST_PRICE = f"""
WITH minutes AS (SELECT * FROM ({VALID_FEED}) WHERE bar_interval = '1m'),
newest AS (
    SELECT * FROM minutes WHERE epoch_us(date_time) >= (SELECT epoch_us(max(date_time)) - 86400000000 FROM minutes)
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date_time DESC, fetched_at DESC, feed_id DESC) = 1)
SELECT id AS instrument_id, ticker, date_time, close AS price FROM instruments LEFT JOIN newest USING (ticker)"""

# Quoted fields that contain a comma or newline cannot be timestamps or numbers, so they are masked before splitting.
FILE_LINES = rf"""
WITH files AS (
    SELECT file_id, upper(ticker) AS ticker, string_split(replace(array_to_string(list_transform(
        string_split(csv_text, '"'),
        lambda part, i: CASE WHEN i % 2 = 0 AND regexp_matches(part, '[,\n]') THEN '?' ELSE part END), ''),
        chr(13), ''), chr(10)) AS lines
    FROM price_files),
lines AS (
    SELECT file_id, ticker, string_split(lower(lines[1]), ',') AS names, generate_subscripts(lines, 1) AS line_number,
        string_split(unnest(lines), ',') AS fields
    FROM files),
texts AS (
    SELECT file_id, ticker, line_number, {_parse_timestamp_sql("fields[1]")} AS date_time,
        {expand_template("trim(fields[list_position(names[2:], '#') + 1])  AS #", (*_PRICES, "volume"))}
    FROM lines WHERE line_number > 1)
SELECT file_id, ticker, line_number, date_time, {expand_template(
    r'''CASE WHEN regexp_full_match(#, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(# AS DOUBLE))
        THEN TRY_CAST(# AS DOUBLE) END AS #''', (*_PRICES, "volume"))}
FROM texts WHERE date_time IS NOT NULL"""

CSV_PRICE_LOAD = f"SELECT * EXCLUDE (line_number) FROM ({FILE_LINES})"

# Store updates

STORED_BARS = """
SELECT ticker, bar_interval, date_time, open, high, low, close, volume
FROM price_data JOIN instruments ON id = instrument_id"""


def store_after_upsert_sql(upserts_query: str) -> str:
    """Build a query for the stored bars, keyed by ticker, after upserting the rows of ``upserts_query``."""
    return f"""
    WITH upserts AS MATERIALIZED ({upserts_query})
    SELECT * FROM ({STORED_BARS}) ANTI JOIN upserts USING (ticker, bar_interval, date_time) UNION ALL SELECT * FROM upserts"""


PRICE_SYNC = f"""
WITH merged AS MATERIALIZED ({store_after_upsert_sql(LATEST_VALID_BARS)}),
ids AS (
    SELECT ticker, id FROM instruments
    UNION ALL
    SELECT ticker, (SELECT greatest(max(id), 0) FROM instruments) + row_number() OVER (ORDER BY ticker)
    FROM (SELECT ticker FROM merged EXCEPT SELECT ticker FROM instruments))
SELECT ticker, id AS instrument_id, merged.* EXCLUDE (ticker) FROM merged JOIN ids USING (ticker)"""

ADJUSTED_PRICE_SYNC = f"""
WITH adjusted AS MATERIALIZED (
    SELECT a.*, ticker, bar_interval, bar_time, fetched_at FROM ({ADJUST_PRICES}) a JOIN feed_bars USING (feed_id))
SELECT * FROM (WITH feed_bars AS (FROM adjusted) {LATEST_VALID_BARS})"""

COMPARED_BARS = f"""
SELECT ticker, bar_interval, date_time, s.close IS NULL AS is_new,
    list_bool_or([{expand_template("w.# IS DISTINCT FROM s.#", (*_PRICES, "volume"))}]) AS differs
FROM ({LATEST_VALID_BARS}) w LEFT JOIN ({STORED_BARS}) s USING (ticker, bar_interval, date_time)"""

PRICE_UPSERT_COUNTS = f"""
SELECT ticker, bar_interval, count(*) FILTER (is_new) AS n_inserted, count(*) FILTER (NOT is_new) AS n_replaced,
    count(*) FILTER (differs AND NOT is_new) AS n_changed, count(*) AS n_affected
FROM ({COMPARED_BARS}) GROUP BY ALL"""

PRICE_PURGE = """
SELECT instrument_id, bar_interval, count(*) FILTER (goes) AS n_deleted, count(*) FILTER (NOT goes) AS n_kept,
    min(date_time) FILTER (NOT goes) AS first_kept, max(date_time) FILTER (NOT goes) AS last_kept
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM purge_requests r
        WHERE r.instrument_id = p.instrument_id AND r.bar_interval = p.bar_interval
          AND p.date_time BETWEEN r.start_time AND r.end_time) AS goes
    FROM price_data p)
GROUP BY ALL"""

STORE_CHANGES = f"""
WITH before AS ({STORED_BARS}),
after AS (
    SELECT * FROM ({store_after_upsert_sql(LATEST_VALID_BARS)}) p
    WHERE NOT EXISTS (
        SELECT 1 FROM purge_requests r JOIN instruments i ON i.id = r.instrument_id
        WHERE i.ticker = p.ticker AND r.bar_interval = p.bar_interval
          AND p.date_time BETWEEN r.start_time AND r.end_time))
SELECT ticker, bar_interval, date_time,
    CASE WHEN b.close IS NULL THEN 'inserted' WHEN a.close IS NULL THEN 'deleted' ELSE 'revised' END AS change,
    {expand_template("b.# AS old_#, a.# AS new_#", (*_PRICES, "volume"))}
FROM before b FULL JOIN after a USING (ticker, bar_interval, date_time)
WHERE list_bool_or([{expand_template("b.# IS DISTINCT FROM a.#", (*_PRICES, "volume"))}])"""

# Price requests

_RESOLVED_REQUESTS = f"""
WITH defaulted AS (
    SELECT * REPLACE (upper(ticker) AS ticker, coalesce(bar_interval, '1d') AS bar_interval,
        coalesce(calendar_name, 'NYSE') AS calendar_name, coalesce(zone_name, 'UTC') AS zone_name,
        nullif(period_text, '') AS period_text),
        TRY_CAST(regexp_extract(period_text, '[0-9]+') AS INTEGER) AS n
    FROM price_requests),
judged AS (
    SELECT *, CASE
        WHEN period_text IS NOT NULL AND (start_time IS NOT NULL OR end_time IS NOT NULL) THEN 'conflict'
        WHEN NOT regexp_full_match(period_text, '[0-9]+(d|wk|mo|y)') OR n = 0 THEN 'bad_period'
        WHEN length(ticker) NOT BETWEEN 1 AND 16 THEN 'bad_ticker'
        WHEN bar_interval NOT IN {_INTERVALS} THEN 'bad_interval'
        WHEN zone_name NOT IN (SELECT name FROM pg_timezone_names()) THEN 'bad_zone'
        ELSE 'ok' END AS status
    FROM defaulted)
SELECT request_id, ticker, bar_interval, calendar_name, zone_name, status, requested_at,
    CASE WHEN status != 'ok' THEN NULL WHEN period_text IS NULL THEN start_time
        ELSE timezone('UTC', timezone('UTC', requested_at) - CASE regexp_extract(period_text, '[a-z]+')
            WHEN 'd' THEN to_days(n) WHEN 'wk' THEN to_weeks(n) WHEN 'mo' THEN to_months(n) ELSE to_years(n) END)
    END AS range_start,
    CASE WHEN status != 'ok' THEN NULL WHEN period_text IS NULL THEN end_time ELSE requested_at END AS range_end
FROM judged"""

_VALID_REQUESTS = f"SELECT * FROM ({_RESOLVED_REQUESTS}) WHERE status = 'ok'"
_IN_RANGE = "date_time BETWEEN coalesce(range_start, date_time) AND coalesce(range_end, date_time)"
_SESSION_IN_RANGE = (
    f"session_date BETWEEN {utc_day('range_start')} AND {utc_day('range_end')}"
)
_GRID = f"unnest(range(epoch_us(market_open), epoch_us(market_close), {STEP_MICROS}))"

REQUEST_RANGES = f"SELECT * EXCLUDE (requested_at) FROM ({_RESOLVED_REQUESTS})"

FEED_SCAN = f"""
SELECT request_id, date_time, open, high, low, close, volume
FROM (SELECT *, coalesce(range_end, requested_at) AS until FROM ({_VALID_REQUESTS}))
JOIN ({LATEST_DELIVERED_BARS}) USING (ticker, bar_interval)
WHERE date_time BETWEEN coalesce(range_start, timezone('UTC', timezone('UTC', until) - INTERVAL 1 YEAR)) AND until"""


def _range_scan_sql(store_query: str, extra_columns: str = "") -> str:
    return f"""
    SELECT request_id, date_time, timezone(zone_name, date_time) AS local_time, open, high, low, close, volume, {extra_columns}
    FROM ({_VALID_REQUESTS}) JOIN ({store_query}) USING (ticker, bar_interval) WHERE {_IN_RANGE}"""


def _period_slot_sql(date_expr: str) -> str:
    unit = "CASE bar_interval WHEN '1d' THEN 'day' WHEN '1mo' THEN 'month' WHEN '3mo' THEN 'quarter' ELSE 'week' END"
    return f"epoch_us(CAST(date_trunc({unit}, {date_expr}) AS TIMESTAMP))"


PRICE_RANGE_SCAN = _range_scan_sql(STORED_BARS)

RANGE_COVERED = f"""
WITH requests AS MATERIALIZED ({_VALID_REQUESTS}),
counted AS MATERIALIZED (
    SELECT request_id,
        CASE WHEN bar_interval IN {_INTRADAY_INTERVALS} THEN epoch_us(date_time)
            ELSE {_period_slot_sql(utc_day("date_time"))} END AS slot
    FROM requests JOIN ({STORED_BARS}) USING (ticker, bar_interval) WHERE {_IN_RANGE}),
sessions AS (SELECT * FROM requests JOIN market_sessions USING (calendar_name) WHERE {_SESSION_IN_RANGE}),
expected AS MATERIALIZED (
    SELECT request_id, {_GRID} AS slot FROM sessions WHERE bar_interval IN {_INTRADAY_INTERVALS}
    UNION
    SELECT request_id, {_period_slot_sql("session_date")} FROM sessions WHERE bar_interval NOT IN {_INTRADAY_INTERVALS}),
missing AS (SELECT * FROM expected EXCEPT SELECT * FROM counted),
totals AS (
    SELECT *,
        (SELECT count(*) FROM counted x WHERE x.request_id = r.request_id) AS n_bars,
        (SELECT count(*) FROM expected x WHERE x.request_id = r.request_id) AS n_expected,
        (SELECT count(*) FROM missing x WHERE x.request_id = r.request_id) AS n_missing
    FROM requests r)
SELECT request_id, n_bars, n_expected, n_missing,
    calendar_name IN (SELECT calendar_name FROM market_sessions) AND range_start IS NOT NULL AND range_end IS NOT NULL
        AND n_bars > 0 AND n_missing = 0 AS covered
FROM totals"""


def store_after_refill_sql(ranges_query: str) -> str:
    """Build a query for the stored bars after upserting the latest valid bars in the ranges from ``ranges_query``."""
    return store_after_upsert_sql(
        f"""
        SELECT DISTINCT w.* FROM ({LATEST_VALID_BARS}) w JOIN ({ranges_query}) USING (ticker, bar_interval) WHERE {_IN_RANGE}"""
    )


_UNCOVERED_REQUESTS = f"SELECT * FROM ({_VALID_REQUESTS}) JOIN ({RANGE_COVERED}) USING (request_id) WHERE NOT covered"

PRICE_READ_THROUGH = _range_scan_sql(store_after_refill_sql(_UNCOVERED_REQUESTS))

ADJUSTED_READ_THROUGH = _range_scan_sql(
    f"""
    WITH refills AS MATERIALIZED (
        SELECT DISTINCT w.* FROM ({ADJUSTED_PRICE_SYNC}) w JOIN ({_UNCOVERED_REQUESTS}) USING (ticker, bar_interval)
        WHERE {_IN_RANGE})
    SELECT *, false AS is_adjusted FROM ({STORED_BARS}) ANTI JOIN refills USING (ticker, bar_interval, date_time)
    UNION ALL SELECT *, true FROM refills""",
    "is_adjusted",
)

PRICE_RANGE_SYNC = f"""
WITH calls AS MATERIALIZED (SELECT *, coalesce(range_end, requested_at) AS until FROM ({_VALID_REQUESTS})),
asked AS MATERIALIZED (
    SELECT w.*, count(*) AS n_calls FROM ({LATEST_VALID_BARS}) w JOIN calls USING (ticker, bar_interval)
    WHERE date_time BETWEEN coalesce(range_start, timezone('UTC', timezone('UTC', until) - INTERVAL 1 YEAR)) AND until
    GROUP BY ALL),
merged AS (
    SELECT *, 0 AS n_calls FROM ({STORED_BARS}) ANTI JOIN asked USING (ticker, bar_interval, date_time)
    UNION ALL SELECT * FROM asked),
ids AS (
    SELECT ticker, id FROM instruments
    UNION ALL
    SELECT ticker, (SELECT greatest(max(id), 0) FROM instruments) + row_number() OVER (ORDER BY ticker)
    FROM (SELECT ticker FROM calls EXCEPT SELECT ticker FROM instruments))
SELECT ticker, id AS instrument_id, merged.* EXCLUDE (ticker) FROM merged JOIN ids USING (ticker)"""

RESAMPLE_BARS = f"""
WITH rollups(source_interval, target, width) AS (
    VALUES ('1m', '5m', '5 minutes'), ('1m', '15m', '15 minutes'), ('1m', '30m', '30 minutes'),
        ('1d', '1wk', '1 week'), ('1d', '1mo', '1 month'), ('1d', '3mo', '3 months')
    UNION ALL SELECT unnest(list_value{_INTRADAY_INTERVALS}), '1d', '1 day')
SELECT instrument_id, source_interval, target AS bar_interval,
    timezone('UTC', time_bucket(CAST(width AS INTERVAL), timezone('UTC', p.date_time))) AS date_time,
    arg_min(open, p.date_time) AS open, max(high) AS high, min(low) AS low, arg_max(close, p.date_time) AS close,
    TRY_CAST(sum(volume) AS BIGINT) AS volume, count(*) AS n_bars
FROM price_data p JOIN rollups ON p.bar_interval = source_interval GROUP BY 1, 2, 3, 4"""

TRADING_DAYS = f"""
WITH requests AS ({_VALID_REQUESTS})
SELECT request_id, session_date, market_open, market_close
FROM requests JOIN market_sessions USING (calendar_name) WHERE {_SESSION_IN_RANGE}
UNION ALL
SELECT request_id, CAST(day AS DATE), NULL, NULL
FROM (
    SELECT request_id, unnest(generate_series({utc_day("range_start")}, {utc_day("range_end")}, INTERVAL 1 DAY)) AS day
    FROM requests WHERE calendar_name NOT IN (SELECT calendar_name FROM market_sessions))
WHERE isodow(day) <= 5"""

# Audits

NYSE = "SELECT *, row_number() OVER (ORDER BY session_date) AS number FROM market_sessions WHERE calendar_name = 'NYSE'"

_SESSION_BARS = f"""
WITH daily AS (
    SELECT *, {utc_day("date_time")} AS session_date FROM price_data WHERE bar_interval = '1d'
    QUALIFY row_number() OVER (PARTITION BY instrument_id, session_date ORDER BY date_time DESC) = 1),
spans AS (SELECT instrument_id, min(session_date) AS first_day, max(session_date) AS last_day FROM daily GROUP BY 1)
SELECT * FROM spans JOIN ({NYSE}) ON session_date BETWEEN first_day AND last_day
LEFT JOIN daily USING (instrument_id, session_date)"""

PRESENT_SESSIONS = f"""
SELECT DISTINCT instrument_id, {utc_day("date_time")} AS session_date FROM price_data WHERE bar_interval = '1d'"""

MISSING_DAILY_BARS = (
    f"SELECT instrument_id, session_date FROM ({_SESSION_BARS}) WHERE date_time IS NULL"
)

CALENDAR_ALIGN = f"""
SELECT instrument_id, session_date, {expand_template("last_value(# IGNORE NULLS) OVER so_far AS #", _PRICES)},
    coalesce(volume, 0) AS volume, date_time IS NULL AS is_filled
FROM ({_SESSION_BARS}) WINDOW so_far AS (PARTITION BY instrument_id ORDER BY session_date)"""

BACKFILL_RANGES = f"""
WITH landed AS (
    SELECT DISTINCT id AS instrument_id, {utc_day("date_time")} AS session_date, true AS in_feed
    FROM ({VALID_FEED}) JOIN instruments USING (ticker) WHERE bar_interval = '1d')
SELECT instrument_id, min(session_date) AS first_session, max(session_date) AS last_session, count(*) AS n_sessions,
    count(in_feed) AS n_in_feed
FROM (
    SELECT *, number - row_number() OVER (PARTITION BY instrument_id ORDER BY number) AS run
    FROM ({_SESSION_BARS}) LEFT JOIN landed USING (instrument_id, session_date) WHERE date_time IS NULL)
GROUP BY instrument_id, run"""

INTRADAY_GRID = f"""
WITH spans AS (
    SELECT instrument_id, bar_interval, min(date_time) AS first_time, max(date_time) AS last_time
    FROM price_data WHERE bar_interval IN {_INTRADAY_INTERVALS} GROUP BY ALL),
grid AS (SELECT *, {_GRID} AS micros FROM spans JOIN ({NYSE}) ON market_close > first_time AND market_open <= last_time)
SELECT instrument_id, bar_interval, timezone('UTC', make_timestamp(micros)) AS date_time, session_date
FROM grid WHERE micros BETWEEN epoch_us(first_time) AND epoch_us(last_time)"""

MISSING_INTRADAY_BARS = f"""
SELECT * FROM ({INTRADAY_GRID}) ANTI JOIN price_data USING (instrument_id, bar_interval, date_time)"""
