"""Small synthetic input tables for the tests, in which nearly every row is an edge case."""

from datetime import date, datetime, timedelta
from itertools import count
from math import inf, nan
from zoneinfo import ZoneInfo

import numpy as np
import pyarrow.parquet as pq

from barloom import schemas
from tests.helpers import make_arrow_table, at, bars, make_feed_row, random_walk

DAYS = [date(2024, 4, 1) + timedelta(days=n) for n in range(365)]
HOLIDAYS = {
    date(2024, 7, 4),
    date(2025, 1, 20),
    *(date(2024, 12, 23) + timedelta(days=n) for n in range(5)),
}
TRADING_DAYS = [day for day in DAYS if day.weekday() < 5 and day not in HOLIDAYS]
TICKERS = {
    1: "HOT",
    2: "FLAT",
    3: "ÖL.X",
    5: "SHORT",
    8: "NOBARS",
    13: "ZERO",
    21: "STACK",
    34: "TREES",
}


def _make_timestamp(day, hours, zone="UTC"):
    return datetime(day.year, day.month, day.day, tzinfo=ZoneInfo(zone)) + timedelta(
        hours=hours
    )


def _sessions():
    new_york = "America/New_York"
    for day in TRADING_DAYS:
        yield "NYSE", day, _make_timestamp(day, 9.5, new_york), _make_timestamp(
            day, 13 if day == date(2025, 3, 6) else 16, new_york
        )
        yield "EAST", day, _make_timestamp(day, -1), _make_timestamp(day, 5)
    for day in DAYS:
        yield "ALLDAY", day, _make_timestamp(day, 0), _make_timestamp(day, 24)


def _daily_bars(instrument_id, closes, hours=5, skip=()):
    days = [day for day in TRADING_DAYS if day <= date(2025, 3, 14)][-len(closes) :]
    rows = bars(
        closes, instrument_id, times=[_make_timestamp(day, hours) for day in days]
    )
    return [row for i, row in enumerate(rows) if i not in skip]


def _prices():
    spiked_closes = random_walk(240, 1)
    spiked_closes[[70, 150]] *= 100
    hot_bars = _daily_bars(1, spiked_closes, skip={30, 31, 32, 200, 236})
    hot_bars += bars(
        [90, 91], 1, times=[at("2025-03-08 05:00"), at("2025-03-05 20:00")]
    )
    minute_times = [
        at("2025-03-06 12:00") + timedelta(minutes=n)
        for n in range(2100)
        if n % 97 and not 500 < n < 1300
    ]
    burst_times = [
        at("2025-03-10 14:00") + timedelta(microseconds=n) for n in range(150)
    ]
    volumes = [
        None if i % 7 == 0 or 300 < i < 700 else i
        for i in range(len(minute_times) + len(burst_times))
    ]
    hot_bars += bars(
        random_walk(len(volumes), 2), 1, "1m", minute_times + burst_times, volumes
    )
    hot_bars += bars(
        random_walk(100, 3),
        1,
        "90m",
        [at("2025-03-05 14:30") + timedelta(minutes=90 * n) for n in range(100)],
    )
    hot_bars += bars([1, 2, 3], 1, "4h")
    multi_day_bars = [
        row
        for interval, days in {"5d": 5, "1wk": 8, "1mo": 40, "3mo": 80}.items()
        for row in bars(
            random_walk(340 // days, 4),
            3,
            interval,
            [_make_timestamp(day, 22) for day in DAYS[::days]],
        )
    ]
    plateau_bars = _daily_bars(2, [0.1] * 160 + [0.7] * 3 + [0.3] * 40)
    flat_bars = [
        row | dict.fromkeys(("open", "high", "low"), row["close"])
        for row in plateau_bars
    ]
    zero_bars = [
        row | {"volume": None}
        for row in _daily_bars(13, [0] * 40 + [-1, 2, 0, 1] * 20, hours=0)
    ]
    high_price_bars = _daily_bars(3, random_walk(130, 5, 1e6), hours=-2)
    inverted_bars = [
        row | {"high": row["low"], "low": row["high"]} for row in high_price_bars
    ]
    regular_bars = (
        _daily_bars(5, [4])
        + _daily_bars(21, random_walk(90, 6))
        + _daily_bars(34, random_walk(90, 7))
    )
    return (
        hot_bars + multi_day_bars + flat_bars + zero_bars + inverted_bars + regular_bars
    )


def _feed():
    ids = count(1)
    for day in TRADING_DAYS[-45:]:
        yield make_feed_row(
            next(ids),
            "hot",
            f"{day} 00:00:00-05:00",
            95 + day.day / 128,
            "2025-03-20",
            volume=10.9,
        )
        yield make_feed_row(next(ids), "Hot", f"{day}T05:00:00Z", 1.0, "2025-03-19")
        yield make_feed_row(
            next(ids),
            "new",
            str(day),
            5 + day.day % 7,
            close=nan if day.day % 5 == 0 else 6 + day.day % 3,
        )
    for minute in range(0, 400, 3):
        time = at("2025-03-06 14:00") + timedelta(
            minutes=minute, seconds=minute % 2 * 30
        )
        yield make_feed_row(
            next(ids),
            "HOT",
            f"{time:%Y-%m-%d %H:%M:%S}",
            50 + minute % 11,
            bar_interval="1m",
            volume=nan,
        )
    yield make_feed_row(next(ids), "flat", "2025-03-05 20:39:30", bar_interval="1m")
    yield make_feed_row(next(ids), "zero", "2025-03-05 20:39:29", bar_interval="1m")
    yield make_feed_row(
        next(ids),
        "öl.x",
        "2025-03-07 00:00:00+02:00",
        -0.0000005,
        volume=-7.9,
        adj_close=inf,
    )
    yield make_feed_row(next(ids), "new", "2020-01-01", None, volume=None)
    yield from [make_feed_row(next(ids), "short", "2025-03-14 05:00:00", 0.0)] * 3
    for ticker in (None, "", " HOT", "X" * 17):
        yield make_feed_row(next(ids), ticker)
    for interval in (None, "", "1D", "4h"):
        yield make_feed_row(next(ids), "HOT", bar_interval=interval)
    malformed_times = (
        "2025-02-30",
        "2025-03-07 24:00:00",
        "2025-03-07 10:00",
        "2025-03-07\n",
        "2025-03-07Z",
    )
    for time in (None, "", "NaT", *malformed_times):
        yield make_feed_row(next(ids), "HOT", time)
    for fields in (
        {"low": -inf},
        {"high": 1e14},
        {"open": None},
        {"volume": 2.0**63},
        {"volume": -inf},
    ):
        yield make_feed_row(
            next(ids), "HOT", "2025-03-07T05:00:00Z", fetched="2025-04-01", **fields
        )


def _price_files():
    closes = random_walk(75, 8)
    long_csv = "Date,Close,Open,High,Low,close\r\n" + "".join(
        f"{day},{'n/a' if i in (0, 9) else f'{close:.3f}'},{close:.2f},{close + 1:.2f},{close - 1:.2f},0\r\n"
        for i, (day, close) in reversed(list(enumerate(zip(TRADING_DAYS, closes))))
    )
    quoted_csv = (
        'close,Note,"OPEN",High,Low,Close,Volume\n'
        '2025-03-07,"a, ""b""\nc",1e1,"2", 3 ,4,inf\n\n'
        "2025-03-07T00:00:00Z,,5,6,7,8,9\nclose,Note\ntotal,,1\n2025-03-10,,.5\n2025-03-10,,.5"
    )
    files = [
        ("hot", long_csv),
        ("Trees", long_csv),
        ("stack", long_csv),
        ("HOT", quoted_csv),
        ("nobody", quoted_csv),
    ]
    files += [
        ("HOT", ""),
        ("HOT", "day,close"),
        ("flat", "day,close\n2025-03-07,1"),
        ("short", quoted_csv),
    ]
    return [
        (file_id, ticker, text)
        for file_id, (ticker, text) in enumerate(files, start=-1)
    ]


def _price_requests():
    now, ids = at("2025-03-31 12:00"), count(1)
    bounds = [
        ("2025-03-06 14:30", "2025-03-06 17:59"),
        ("2025-03-06 15:00", "2025-03-10 14:00"),
        ("2025-03-06 23:30", "2025-03-07 23:30"),
        ("2024-03-01", "2026-01-01"),
        ("2024-12-22", "2024-12-29"),
        ("2024-06-08 10:00", "2025-02-02"),
        ("2025-03-07 18:00", "2025-03-07 15:00"),
        ("2025-03-09", "2025-03-01"),
        (None, "2025-03-07"),
        ("2025-03-07", None),
    ]
    series = [
        ("hot", "1m"),
        ("HOT", "90m"),
        ("HOT", None),
        ("STACK", "1d"),
        ("new", "1d"),
    ]
    for ticker, interval in series + [
        ("öl.x", interval) for interval in ("5d", "1wk", "1mo", "3mo")
    ]:
        for start, end in bounds:
            for calendar in (None, "EAST", "ALLDAY", "nyse"):
                start_time = start and at(start)
                end_time = end and at(end)
                yield next(
                    ids
                ), ticker, interval, start_time, end_time, "", calendar, "Asia/Kathmandu", now
    for period in ("30d", "1mo", "2wk", "1y", "007d", "0d", "-1d", "1 y", "1D", "d"):
        yield next(ids), "flat", None, None, None, period, None, "America/New_York", now
    yield next(ids), "HOT", None, None, now, "soon", None, None, now
    for ticker, interval, zone in [
        ("", None, None),
        ("X" * 17, None, None),
        ("HOT", "", None),
        ("HOT", None, "utc"),
    ]:
        yield next(ids), ticker, interval, None, None, None, None, zone, now
    yield next(ids), "hot ", None, None, None, None, None, None, now


def _purges():
    starts = [at("2025-03-06 12:00") + timedelta(minutes=5 * n) for n in range(60)]
    ranges = [(1, "1m", start, start + timedelta(minutes=30)) for start in starts]
    ranges += [(1, "1d", at("2025-03-03 05:00"), at("2025-03-05 05:00"))] * 2
    ranges += [
        (1, "1d", at("2025-02-01"), at("2025-01-01")),
        (2, "1D", at("2000-01-01"), at("2030-01-01")),
    ]
    ranges += [
        (5, "1d", at("1900-01-01"), at("2200-01-01")),
        (99, "1d", at("2000-01-01"), at("2030-01-01")),
    ]
    return [(purge_id, *fields) for purge_id, fields in enumerate(ranges)]


def _changes():
    early, late = at("2025-01-01"), at("2025-01-02")
    changes = [
        ("create", None, "fresh", [("sector", "second")], late),
        ("create", None, "Fresh", [("sector", "first"), ("country", None)], early),
        ("create", None, "FRESH", [("sector", "tied")], early),
        ("create", None, "hot", [("sector", "ignored")], early),
        ("create", None, "other", [("currency", "123456789")], early),
        ("create", None, "other", None, late),
        ("create", None, None, [], early),
        ("create", None, "third", [("Sector", "x")], early),
        ("Create", None, "fourth", [], early),
        ("update", 1, None, [("sector", None), ("country", " ")], late),
        ("update", 1, None, [("sector", "early"), ("industry", "i" * 512)], early),
        ("update", 1, None, [("sector", "rejected"), (None, "x")], late),
        ("update", 2, None, [("country", "c" * 65)], late),
        ("update", 3, None, None, late),
        ("update", None, None, [], late),
        ("update", 99, None, [], late),
        *[
            ("delete", instrument_id, None, None, late)
            for instrument_id in (1, 1, 8, 99, None)
        ],
    ]
    return [(change_id, *change) for change_id, change in enumerate(changes)]


def _forecast_requests():
    dates = ("2025-03-14", "2025-3-9", "2024-06-01", "1999-01-01")
    ticker_dates = [
        (ticker.lower(), day)
        for ticker in [*TICKERS.values(), "NEW", " HOT", ""]
        for day in dates
    ]
    malformed_dates = ("2025-02-30", "2025-03", "25-03-07", "2025-03-07 ", "")
    ticker_dates += [
        ("HOT", day)
        for day in ("2025-03-14", "0001-01-01", "9999-12-31", *malformed_dates)
    ]
    requests = [
        (request_id, *fields, at("2025-03-15"))
        for request_id, fields in enumerate(ticker_dates)
    ]
    return requests + requests[:3]


def _models():
    def make_linear(name, version, aliases, inputs, weights, estimator="linear"):
        return name, version, aliases, estimator, inputs, 0.5, list(weights.items()), []

    def make_forest(name, inputs, root_feature, child_feature):
        nodes = [
            (7, 30, None, None, None, None, 3.0),
            (7, 0, root_feature, 100.0, 20, 5, None),
            (7, 5, child_feature, 50.0, 30, 9, None),
            (7, 20, None, None, None, None, 1.0),
            (2, 0, None, None, None, None, 10.0),
            (7, 9, None, None, None, None, 4.0),
        ]
        return name, 1, ["Production"], "forest", inputs, 0.0, [], nodes

    return [
        make_linear("lr", 1, ["Production"], "raw", {"close": 1.0, "volume": 0.001}),
        make_linear("lr", 2, ["Staging", "1"], "raw", {"open": 1.0}),
        make_linear(
            "wide",
            1,
            ["Production"],
            "rf",
            {"sma14": 1.0, "rsi14": 0.01, "obv": 1e-6, "atr14": 0.1},
        ),
        make_linear("lacking", 1, ["Production"], "raw", {"rsi14": 1.0}),
        make_linear("constant", 1, ["Production"], "meta", {}),
        make_linear(
            "kernel", 1, ["Production"], "raw", {"close": 1.0}, estimator="svr"
        ),
        make_linear("blend", 3, [], "meta", {"lr": 0.25, "rf": 0.75}),
        make_forest("rf", "rf", "close_mean5", "rsi14"),
        make_forest("raw_trees", "raw", "close", "volume"),
        make_forest("lacking_trees", "raw", "close", "rsi14"),
        make_forest("meta_trees", "meta", "lr", "rf"),
    ]


def _configs():
    def model_uris(**model_refs):
        return [
            (tag, model_ref and f"models:/{model_ref}")
            for tag, model_ref in model_refs.items()
        ]

    entries = [
        ("hot", model_uris(lr="lr"), "single", None, 0.5),
        (
            "Hot",
            model_uris(
                lr="lr/@",
                rf="rf@1",
                wide="wide",
                a="lacking",
                b="kernel",
                c="raw_trees",
            ),
            "median",
            "",
            nan,
        ),
        ("HOT", model_uris(lr="lr"), "Mean", None, 0.5),
        ("flat", model_uris(rf="rf", lr="lr@Staging"), "single", None, -1.0),
        (
            "öl.x",
            model_uris(lr="lr@001", a="lacking_trees", b="constant", rf="wide"),
            None,
            "models:/blend@3",
            1e-9,
        ),
        ("short", model_uris(lr="lr", rf="rf@production"), "mean", None, None),
        ("zero", model_uris(lr="lr", rf="wide"), "mean", None, inf),
        ("stack", model_uris(lr="lr", rf="rf"), "meta", "models:/blend@3", 0.2),
        ("trees", model_uris(rf="wide", lr="lr"), "meta", "models:/meta_trees", 0.2),
        ("nobars", model_uris(lr="lr"), "mean", "models:/gone", 0.2),
        (
            "new",
            model_uris(
                lr="models:/lr//@2", far="lr@99999999999999999999", odd="lr@a@b"
            ),
            "median",
            None,
            0.2,
        ),
        ("new", model_uris(lr="lr"), "median", None, 0.2),
        (None, model_uris(lr="lr"), "mean", None, None),
        ("a", None, "mean", None, None),
        ("a", [], "mean", None, None),
        ("a", [None, *model_uris(lr=None)], "mean", None, None),
        ("a", model_uris(lr="lr"), "meta", "", None),
    ]
    return [(entry_id, *entry) for entry_id, entry in enumerate(entries)]


def _predictions():
    rng, ids = np.random.default_rng(9), count(1)
    for instrument_id in (1, 2, 13, 21, 34, 99, None):
        for day in DAYS[320:350]:
            for model in ("lr", "rf", "xgb", "LR", "lr"):
                if rng.random() < 0.8:
                    value = rng.choice(
                        [nan, inf, rng.normal(100, 5)], p=[0.05, 0.02, 0.93]
                    )
                    timestamp = _make_timestamp(day, rng.choice([0, 23.5])).replace(
                        tzinfo=None
                    )
                    yield next(ids), instrument_id, timestamp, value, model


def write_edge_case_tables(output_dir):
    tables = {
        schemas.INSTRUMENTS: [
            (instrument_id, ticker, f"{ticker} Ltd", "Tech")
            for instrument_id, ticker in TICKERS.items()
        ],
        schemas.MARKET_SESSIONS: _sessions(),
        schemas.PRICE_DATA: _prices(),
        schemas.FEED_BARS: _feed(),
        schemas.PRICE_FILES: _price_files(),
        schemas.PRICE_REQUESTS: _price_requests(),
        schemas.PURGE_REQUESTS: _purges(),
        schemas.INSTRUMENT_CHANGES: _changes(),
        schemas.FORECAST_REQUESTS: _forecast_requests(),
        schemas.MODEL_VERSIONS: _models(),
        schemas.ASSET_CONFIGS: _configs(),
        schemas.PREDICTIONS: _predictions(),
    }
    for spec, rows in tables.items():
        pq.write_table(
            make_arrow_table(spec, rows), output_dir / f"{spec.name}.parquet"
        )
