"""Reference implementations of the feature jobs in plain DuckDB SQL, over views of the input tables.

Every window is evaluated over a whole series, and every recurrence is computed sequentially from the series' first row.
The tests compare each job's output with its reference query.
"""

from barloom.market.sql import (
    COMPARED_BARS,
    LATEST_DELIVERED_BARS,
    LATEST_VALID_BARS,
    expand_template,
    store_after_upsert_sql,
    utc_day,
)

_SERIES_KEY = "instrument_id, bar_interval"
_BAR_KEY = f"{_SERIES_KEY}, date_time"
_PRICE_COLUMNS = ("open", "high", "low", "close")
_OHLCV_COLUMNS = (*_PRICE_COLUMNS, "volume")
_WINDOWS = (5, 20, 60)

STORED_BARS = f"SELECT * REPLACE ({expand_template('CAST(# AS DOUBLE) AS #', _PRICE_COLUMNS)}) FROM price_data"

TREE_COLUMNS = (
    *_OHLCV_COLUMNS,
    *("sma14", "atr14", "obv", "hlc3", "bbu20", "bbm20", "bbl20", "rsi14"),
    *(
        f"close_{name}{window}"
        for window in _WINDOWS
        for name in ("mean", "std", "vol", "z")
    ),
    *("close_lag1", "close_lag5"),
)


def select_over_series(
    columns: str, bars: str = STORED_BARS, keys: str = _SERIES_KEY
) -> str:
    """Build a query that selects ``columns`` over the per-series window ``w``.

    Expressions can reference ``n`` (row number), ``previous`` (previous close) and ``move`` (change in close).
    """
    window = f"WINDOW w AS (PARTITION BY {keys} ORDER BY date_time)"
    return f"""
    SELECT {keys}, date_time, {columns}
    FROM (
        SELECT *, row_number() OVER w AS n, lag(close) OVER w AS previous,
            CASE WHEN abs(close - previous) >= 1e-8 THEN close - previous ELSE 0 END AS move
        FROM ({bars}) {window})
    {window}"""


def _last(count: int, agg_expr: str = "avg(close)") -> str:
    return f"CASE WHEN n >= {count} THEN {agg_expr} OVER (w ROWS {count - 1} PRECEDING) END"


def _is_flat(count: int) -> str:
    return f"{_last(count, 'max(close)')} - {_last(count, 'min(close)')} < 1e-8"


def _deviation(count: int, kind: str = "pop") -> str:
    return f"CASE WHEN {_is_flat(count)} THEN 0 ELSE list_stddev_{kind}({_last(count, 'list(close)')}) END"


def _exponential_smoothing(value: str, alpha: str) -> str:
    history = (
        f"list({value}) FILTER ({value} IS NOT NULL) OVER (w ROWS UNBOUNDED PRECEDING)"
    )
    return f"list_reduce({history}, lambda average, x: (1 - {alpha}) * average + {alpha} * x)"


def _ema(span: int) -> str:
    return f"CASE WHEN n >= {span} THEN {_exponential_smoothing('close', f'2 / {span + 1}')} END AS ema{span}"


def _roc(count: int) -> str:
    lagged = f"lag(close, {count}) OVER w"
    return f"CASE WHEN abs({lagged}) >= 1e-8 THEN 100 * (close - {lagged}) / {lagged} END AS roc{count}"


def _rolling_stats(count: int) -> str:
    mean, stddev = _last(count), _deviation(count)
    return f"""{mean} AS close_mean{count}, {stddev} AS close_std{count},
        {stddev} * sqrt(252) AS close_vol{count},
        (close - {mean}) / nullif({stddev}, 0) AS close_z{count}"""


def _drop_null_rows(query: str) -> str:
    return f"SELECT * FROM ({query}) WHERE COLUMNS(*) IS NOT NULL"


_GAINS = _exponential_smoothing("greatest(move, 0)", "1 / 14")
_LOSSES = _exponential_smoothing("greatest(-move, 0)", "1 / 14")
_RSI = f"""CASE WHEN n < 14 THEN NULL WHEN {_LOSSES} = 0 THEN 100
    ELSE 100 - 100 / (1 + {_GAINS} / {_LOSSES}) END AS rsi14"""
_TRUE_RANGES = "(list(greatest(high - low, abs(high - previous), abs(low - previous))) OVER (w ROWS UNBOUNDED PRECEDING))"
_ATR = f"""CASE WHEN n < 14 THEN 0 ELSE list_reduce(list_prepend(list_avg({_TRUE_RANGES}[:14]), {_TRUE_RANGES}[15:]),
    lambda average, x: (13 * average + x) / 14) END AS atr14"""
_OBV = "CASE WHEN volume IS NOT NULL THEN sum(CASE WHEN move < 0 THEN -volume ELSE volume END) OVER w END"
_BOLLINGER_BANDS = f"""{_last(20)} + 2 * {_deviation(20)} AS bbu20, {_last(20)} AS bbm20,
    {_last(20)} - 2 * {_deviation(20)} AS bbl20"""
_VOL_STD = f"{_deviation(60, 'samp')} / nullif(close, 0) AS vol_std60"
_RELATIVE_SMA_GAP = f"({_last(20)} - {_last(60)}) / nullif({_last(60)}, 0)"

REGIME_COLUMN = f"CAST(CASE WHEN abs({_RELATIVE_SMA_GAP}) > 0.01 + 1e-14 THEN sign({_RELATIVE_SMA_GAP}) ELSE 0 END AS TINYINT) AS regime"

# Cleaning


def _clean_bars_sql(
    bars: str = STORED_BARS,
    keys: str = _SERIES_KEY,
    factor: float = 1.5,
    count: int = 30,
) -> str:
    window = f"WINDOW w AS (PARTITION BY {keys} ORDER BY date_time)"
    quartiles = (
        f"quantile_cont(#, [0.25, 0.75]) OVER (w ROWS {count - 1} PRECEDING) AS q_#"
    )
    iqr_margin = f"{factor} * (q_#[2] - q_#[1])"
    return f"""
    SELECT {keys}, date_time,
        {expand_template(f"CASE WHEN # IS NOT NULL THEN least(greatest(#, q_#[1] - {iqr_margin}), q_#[2] + {iqr_margin}) END AS #", _OHLCV_COLUMNS)}
    FROM (
        SELECT *, {expand_template(quartiles, _OHLCV_COLUMNS)}
        FROM (
            SELECT {keys}, date_time, {expand_template("CAST(last_value(# IGNORE NULLS) OVER w AS DOUBLE) AS #", _PRICE_COLUMNS)},
                CAST(coalesce(volume, 0) AS DOUBLE) AS volume
            FROM ({bars}) {window})
        {window})
    WHERE coalesce(open, high, low, close) IS NOT NULL"""


CLEAN_BARS = _clean_bars_sql()

CLEAN_FEED_BARS = _clean_bars_sql(LATEST_DELIVERED_BARS, "ticker, bar_interval")

_IS_INCONSISTENT = "greatest(#.low - #.open, #.low - #.close, #.open - #.high, #.close - #.high) >= 1e-8"

OUTLIER_REPORT = f"""
SELECT {_SERIES_KEY}, count(*) AS n_bars, count(*) FILTER (s.volume IS NULL) AS n_null_volume,
    count(*) FILTER (greatest({expand_template("abs(s.# - c.#)", _PRICE_COLUMNS)}) >= 1e-8) AS n_price_clipped,
    count(*) FILTER (abs(coalesce(s.volume, 0) - c.volume) >= 1e-8) AS n_volume_clipped,
    count(*) FILTER ({expand_template(_IS_INCONSISTENT, ("s",))}) AS n_inconsistent_before,
    count(*) FILTER ({expand_template(_IS_INCONSISTENT, ("c",))}) AS n_inconsistent_after
FROM ({STORED_BARS}) s JOIN ({CLEAN_BARS}) c USING ({_BAR_KEY}) GROUP BY ALL"""

IMPUTE_VOLUME = select_over_series(f"""
    last_value(volume IGNORE NULLS) OVER w AS volume_ffill,
    first_value(volume IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS volume_bfill,
    coalesce(volume, avg(volume) OVER (PARTITION BY {_SERIES_KEY})) AS volume_mean""")

# Indicators

SMA = select_over_series(f"{_last(14)} AS sma14, {_last(20)} AS sma20")
EMA = select_over_series(_ema(20))
RSI = select_over_series(_RSI)
ATR = select_over_series(_ATR)
OBV = select_over_series(f"CAST({_OBV} AS BIGINT) AS obv")
ROC = select_over_series(_roc(10))
VOL_STD = select_over_series(_VOL_STD)
BOLLINGER = select_over_series(_BOLLINGER_BANDS)

_FAST = _exponential_smoothing("close", "2 / 13")
_SLOW = _exponential_smoothing("close", "2 / 27")
PPO = select_over_series(
    f"""ppo, CASE WHEN ppo IS NOT NULL AND count(ppo) OVER w >= 9 THEN {_exponential_smoothing("ppo", "2 / 10")} END AS ppo_sig,
    ppo - ppo_sig AS ppo_hist""",
    select_over_series(
        f"close, CASE WHEN n >= 26 THEN 100 * ({_FAST} - {_SLOW}) / nullif({_SLOW}, 0) END AS ppo"
    ),
)

_NINE_INDICATORS = select_over_series(f"""
    {_last(20)} AS sma20, {_ema(20)}, {_RSI}, {_ATR}, {_OBV} AS obv, (high + low + close) / 3 AS hlc3, {_roc(10)},
    {_VOL_STD}, {_BOLLINGER_BANDS}""")

ALL_INDICATORS = f"""
SELECT {_BAR_KEY}, CAST(COLUMNS(* EXCLUDE ({_BAR_KEY})) AS FLOAT)
FROM ({_drop_null_rows(f"SELECT * FROM ({_NINE_INDICATORS}) JOIN ({PPO}) USING ({_BAR_KEY})")})"""

# Rolling statistics, lags and regimes

ROLLING_STATS = select_over_series(", ".join(map(_rolling_stats, _WINDOWS)))

ROLLING_EXTREMES = select_over_series(
    ", ".join(
        f"{_last(w, f'{agg}(close)')} AS close_{agg}{w}"
        for w in _WINDOWS
        for agg in ("min", "max")
    )
)


def _skew_and_kurtosis(w: int) -> str:
    """Build skewness and kurtosis from exact decimal offsets to the current close, avoiding precision loss at high prices."""
    m2, m3, m4 = (
        f"list_avg(list_transform(d{w}, lambda x: pow(x - list_avg(d{w}), {power})))"
        for power in (2, 3, 4)
    )
    return f"""
        CASE WHEN {m2} = 0 THEN 0 ELSE {m3} / pow({m2}, 1.5) * sqrt({w * (w - 1)}) / {w - 2} END AS close_skew{w},
        CASE WHEN {m2} = 0 THEN -3 ELSE ({w + 1} * ({m4} / pow({m2}, 2) - 3) + 6) * {w - 1} / {(w - 2) * (w - 3)} END
            AS close_kurt{w}"""


_CLOSE_DELTAS = ", ".join(
    f"list_transform({_last(w, 'list(close)')}, lambda x: CAST(x - close AS DOUBLE)) AS d{w}"
    for w in _WINDOWS
)
ROLLING_SHAPE = f"SELECT {_BAR_KEY}, {', '.join(map(_skew_and_kurtosis, _WINDOWS))} FROM ({select_over_series(_CLOSE_DELTAS, 'FROM price_data')})"

LAG_FEATURES = select_over_series(
    expand_template(
        """CAST(lag(#, 1) OVER w AS DOUBLE) AS #_lag1, CAST(lag(#, 5) OVER w AS DOUBLE) AS #_lag5,
        # - #_lag1 AS #_diff1, # - #_lag5 AS #_diff5""",
        ("close", "volume"),
    )
)

LAG_RETURNS = select_over_series(
    ", ".join(
        f"{c} / nullif(lag({c}, {n}) OVER w, 0) - 1 AS {c}_ret{n}"
        for c in ("close", "volume")
        for n in (1, 5)
    ),
    select_over_series("close, last_value(volume IGNORE NULLS) OVER w AS volume"),
)

REGIME = f"""
SELECT *, CAST(regime = 1 AS TINYINT) AS is_bull, CAST(regime = -1 AS TINYINT) AS is_bear,
    CAST(regime = 0 AS TINYINT) AS is_side
FROM ({select_over_series(REGIME_COLUMN)})"""

MARKET_SNAPSHOT = f"""
SELECT {_BAR_KEY}, ticker, close, close_mean20 AS sma20, close_z20, rsi14, regime
FROM ({select_over_series(f"close, {_rolling_stats(20)}, {_RSI}, {REGIME_COLUMN}", CLEAN_BARS)})
LEFT JOIN instruments ON id = instrument_id
QUALIFY row_number() OVER (PARTITION BY {_SERIES_KEY} ORDER BY date_time DESC) = 1"""

# Model inputs


def _all_features_sql(bars: str = STORED_BARS, keys: str = _SERIES_KEY) -> str:
    columns = f"""open, high, low, close, volume, {_last(14)} AS sma14, {_ATR}, {_OBV} AS obv,
        (high + low + close) / 3 AS hlc3, {_BOLLINGER_BANDS}, {_RSI}, {", ".join(map(_rolling_stats, _WINDOWS))},
        previous AS close_lag1, lag(close, 5) OVER w AS close_lag5"""
    return select_over_series(columns, _clean_bars_sql(bars, keys), keys)


def tree_features_sql(bars: str, keys: str) -> str:
    """Build a query for the 27 tree-model features of each series in the ``bars`` query."""
    return _drop_null_rows(_all_features_sql(bars, keys))


TREE_FEATURES = tree_features_sql(STORED_BARS, _SERIES_KEY)

_VALUE_RANGE = "(max(#) OVER whole - min(#) OVER whole)"
_MINMAX = f"CAST((# - min(#) OVER whole) / CASE WHEN {_VALUE_RANGE} < 1e-8 THEN 1 ELSE {_VALUE_RANGE} END AS FLOAT)"
_SCALED_ROWS = f"""
SELECT {_BAR_KEY}, close, [{expand_template(_MINMAX, TREE_COLUMNS[:25])}] AS scaled
FROM ({_all_features_sql()}) WINDOW whole AS (PARTITION BY {_SERIES_KEY})"""

SEQUENCE_FEATURES = f"""
{select_over_series(f"lag(date_time, 59) OVER w AS first_time, {_last(60, 'list(scaled)')} AS sample_values", _SCALED_ROWS)}
QUALIFY {_last(60, "sum(list_count(scaled))")} = 60 * 25 AND lead(date_time) OVER w IS NOT NULL"""

STATIONARY_FEATURES = _drop_null_rows(
    select_over_series(
        "CASE WHEN least(close, previous) >= 1e-8 THEN ln(close) - ln(previous) END AS close_diff1",
        CLEAN_BARS,
    )
)

CONFIGURED_FEATURES = _drop_null_rows(
    select_over_series(
        f"""open, high, low, close, volume, {_ema(10)}, {_roc(5)},
        close - lag(close, 2) OVER w AS close_diff2, volume - lag(volume, 2) OVER w AS volume_diff2""",
        _clean_bars_sql(factor=3, count=20),
    )
)

FEATURE_REFRESH = f"""
SELECT f.* FROM ({tree_features_sql(store_after_upsert_sql(LATEST_VALID_BARS), "ticker, bar_interval")}) f
JOIN (SELECT ticker, bar_interval, min(date_time) AS changed_from FROM ({COMPARED_BARS}) WHERE differs GROUP BY ALL)
USING (ticker, bar_interval)
WHERE date_time >= changed_from"""

# Labels, splits and fitted transforms

_REVERSE_ROW_NUMBER = (
    f"row_number() OVER (PARTITION BY {_SERIES_KEY} ORDER BY date_time DESC)"
)
_LABELLED_ROWS = f"""
SELECT *, lead(close) OVER (PARTITION BY {_SERIES_KEY} ORDER BY date_time) AS target FROM price_data
QUALIFY target IS NOT NULL"""

LABELLED_HOLDOUT = f"""
SELECT {_BAR_KEY}, close, target,
    CASE WHEN {_REVERSE_ROW_NUMBER} <= 60 THEN 'holdout' WHEN {_REVERSE_ROW_NUMBER} <= 140 THEN 'validation' ELSE 'train' END AS split_name
FROM ({_LABELLED_ROWS})"""

DATASET_SUMMARY = f"""
SELECT {_SERIES_KEY}, count(*) AS n_rows, {utc_day("min(date_time)")} AS date_start,
    {utc_day("max(date_time)")} AS date_end,
    {expand_template("first(# ORDER BY date_time) AS #", (*_OHLCV_COLUMNS, "target"))}
FROM ({_LABELLED_ROWS}) GROUP BY ALL"""


def _scaled(offset: str, divisor: str) -> str:
    scaler_params = f"{offset} AS centre_#, CASE WHEN min(#) = max(#) THEN 1 ELSE {divisor} END AS spread_#"
    return f"""
    WITH marked AS (SELECT *, {_REVERSE_ROW_NUMBER} > 60 AS is_train FROM price_data)
    SELECT {_BAR_KEY}, is_train, {expand_template("CAST(# - centre_# AS DOUBLE) / spread_# AS #", _OHLCV_COLUMNS)}
    FROM marked JOIN (SELECT {_SERIES_KEY}, {expand_template(scaler_params, _OHLCV_COLUMNS)} FROM marked WHERE is_train GROUP BY ALL)
    USING ({_SERIES_KEY})"""


MINMAX_SCALE = _scaled("min(#)", "CAST(max(#) - min(#) AS DOUBLE)")
STANDARD_SCALE = _scaled("avg(#)", "stddev_pop(#)")
