"""Tests for the price store jobs: output, input validation and idempotent reruns."""

from collections import Counter
from datetime import date, datetime, time
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from barloom.features.refresh import FeatureTable
from barloom.features.rolling import RollingStats
from barloom.functions.times import (
    local_time,
    parse_timestamp,
    subtract_period,
    zone_names,
)
from barloom.market import instruments, queries, store
from barloom.market.calendars import build_weekday_sessions
from barloom.market.coverage import check_coverage
from barloom.market.feed import download_to_feed
from barloom.market.requests import create_request
from barloom.market.resampling import resample
from barloom.plans.feature_plan import FeaturePlan
from barloom.schemas import (
    FEED_BARS,
    INSTRUMENT_CHANGES,
    INSTRUMENTS,
    MARKET_SESSIONS,
    PRICE_DATA,
    PRICE_REQUESTS,
    PURGE_REQUESTS,
    REJECTED_BARS,
    REJECTED_CHANGES,
    REJECTED_LINES,
    REJECTED_REQUESTS,
    SYNC_REPORTS,
)
from barloom.sources.csv_files import PriceFiles, load_price_files
from barloom.sources.warehouse import Warehouse
from tests.helpers import (
    assert_same_rows,
    assert_within_rank_error,
    at,
    bars,
    column,
    make_feed_row,
    make_df,
    seed_january_store,
    collect_as_dict,
    records,
    run_sql,
    stopping_before_write,
    table,
)


def test_timestamps_are_parsed_strictly_in_utc(spark):
    expected = {
        "2025-03-07": at("2025-03-07"),
        "2025-03-07 09:30:00-05:00": at("2025-03-07 14:30"),
        "2025-03-07T14:30:00": at("2025-03-07 14:30"),
        **dict.fromkeys(
            [
                "0000-01-01",
                "2025-3-7",
                "2025-03-07 23:59:60",
                "2025-03-07T10:00:00+25:00",
                " 2025-03-07",
            ]
        ),
    }
    parsed_df = make_df(spark, "text string", zip(expected)).selectExpr(
        "text", f"{parse_timestamp('text')} AS instant"
    )
    assert collect_as_dict(parsed_df, "text", "instant") == expected


def test_subtract_period_uses_calendar_months_and_does_not_overflow(spark):
    expected = {
        "1mo": at("2024-02-29 06:00"),
        "13mo": at("2023-02-28 06:00"),
        "2wk": at("2024-03-17 06:00"),
    }
    expected |= dict.fromkeys(
        ["9" * 30 + unit for unit in ("d", "wk", "mo", "y")], at("0001-01-02")
    )
    ends_df = make_df(
        spark,
        "period string, until timestamp",
        [(period, at("2024-03-31 06:00")) for period in expected],
    )
    starts_df = ends_df.selectExpr(
        "period", f"{subtract_period('until', 'period')} AS since"
    )
    assert collect_as_dict(starts_df, "period", "since") == expected


def test_local_time_supports_every_accepted_time_zone(spark):
    zones_df = make_df(
        spark,
        "zone string, instant timestamp",
        [(zone, at("2025-01-01")) for zone in zone_names(spark)],
    )
    local_times = collect_as_dict(
        zones_df.selectExpr("zone", f"{local_time('instant', 'zone')} AS clock"),
        "zone",
        "clock",
    )
    assert (local_times["Europe/Kyiv"], local_times["EST"]) == (
        datetime(2025, 1, 1, 2),
        datetime(2024, 12, 31, 19),
    )


def test_sync_feed_ingests_vendor_download(spark, warehouse):
    ddl = "Date timestamp, Open int, High int, Low int, Close int, Volume int, Dividends double"
    download_df = make_df(
        spark,
        ddl,
        [(at(f"2025-01-0{day}"), day, day, day, day, 10, 0.0) for day in (1, 2, 3)],
    )

    result = store.sync_feed(
        warehouse, download_to_feed(download_df, "acme", "1d", at("2025-01-04"))
    )

    assert result.n_affected == 3
    assert collect_as_dict(result.store, "date_time", "close") == {
        at(f"2025-01-0{day}"): day for day in (1, 2, 3)
    }
    assert collect_as_dict(warehouse.read(INSTRUMENTS), "ticker", "id") == {"ACME": 1}
    assert store.sync_feed(warehouse, make_df(spark, FEED_BARS, [])).n_affected == 0


def test_interrupted_sync_completes_on_rerun(spark, warehouse):
    feed_df = make_df(
        spark,
        FEED_BARS,
        [
            make_feed_row(1, "b"),
            make_feed_row(2, "a", price=1.0000005),
            *[make_feed_row(3, "")] * 2,
        ],
    )
    with stopping_before_write(PRICE_DATA):
        store.sync_feed(warehouse, feed_df)
    instrument_ids = collect_as_dict(warehouse.read(INSTRUMENTS), "ticker", "id")

    merged_df = store.sync_feed(warehouse, feed_df).store

    assert collect_as_dict(merged_df, "ticker", "instrument_id") == instrument_ids
    assert collect_as_dict(merged_df, "ticker", "close") == {
        "A": Decimal("1.000001"),
        "B": 10,
    }
    assert collect_as_dict(warehouse.read(REJECTED_BARS), "feed_id", "reason") == {
        3: "bad_ticker"
    }


def test_sync_prices_options_and_validation_errors(spark, warehouse, tmp_path):
    feed_df = make_df(spark, FEED_BARS, [make_feed_row(1, adj_close=5.0)])
    feed_df.write.parquet(str(tmp_path / "whole"))
    feed_df.drop("volume").write.parquet(str(tmp_path / "partial"))

    with pytest.raises(ValueError, match="volume"):
        store.sync_prices(warehouse, str(tmp_path / "partial"))
    with pytest.raises(ValueError, match="ACME"):
        store.sync_prices(warehouse, str(tmp_path / "whole"), create_unknown=False)
    assert column(
        store.sync_prices(warehouse, str(tmp_path / "whole"), adjusted=True).store,
        "open",
    ) == [5]


def test_sync_fails_before_writing_if_any_feed_file_is_missing_a_column(
    spark, warehouse, tmp_path
):
    feed_table = make_df(
        spark, FEED_BARS, [make_feed_row(1), make_feed_row(2, "B", volume=None)]
    ).toArrow()
    for name, file_table in {
        "a": feed_table,
        "b": feed_table.drop_columns("volume"),
        "c": feed_table,
    }.items():
        pq.write_table(file_table, tmp_path / f"{name}.parquet")

    with pytest.raises(ValueError, match="b.parquet lacks the columns volume"):
        store.sync_prices(warehouse, str(tmp_path))
    with pytest.raises(ValueError, match="volume"):
        store.sync_ranges(warehouse, create_request(spark, "acme"), str(tmp_path))
    assert not Path(warehouse.root).exists()
    assert store.sync_prices(warehouse, str(tmp_path / "a.parquet")).n_affected == 2


def test_sync_ranges_loads_only_requested_ranges_and_recovers_from_interruption(
    spark, warehouse, tmp_path
):
    feed_rows = [
        make_feed_row(9 * n + day, ticker, f"2025-03-0{day}")
        for n, ticker in enumerate("AB")
        for day in range(1, 8)
    ]
    make_df(spark, FEED_BARS, feed_rows).write.parquet(path := str(tmp_path / "feed"))
    ranges = [("a", 2, 4), ("A", 4, 5), ("a", 7, 1), ("new", 1, 7), ("", 1, 7)]
    rows = [
        (n, ticker, "1d", at(f"2025-03-0{a}"), at(f"2025-03-0{b}"))
        for n, (ticker, a, b) in enumerate(ranges)
    ]
    with stopping_before_write(SYNC_REPORTS):
        store.sync_ranges(warehouse, make_df(spark, PRICE_REQUESTS, rows), path)

    result = store.sync_ranges(warehouse, make_df(spark, PRICE_REQUESTS, rows), path)

    assert collect_as_dict(result.calls, "request_id", "n_affected") == {
        0: 3,
        1: 2,
        2: 0,
        3: 0,
    }
    assert column(result.store, "n_calls") == [1, 1, 2, 1]
    assert collect_as_dict(warehouse.read(INSTRUMENTS), "ticker", "id") == {
        "A": 1,
        "NEW": 2,
    }
    assert collect_as_dict(
        warehouse.read(REJECTED_REQUESTS), "request_id", "status"
    ) == {4: "bad_ticker"}
    period_request_df = create_request(spark, "b", period="2d", now=at("2025-03-07"))
    assert (
        store.sync_ranges(warehouse, period_request_df, path).calls.first().n_affected
        == 3
    )


def test_check_coverage_matches_hand_computed_values(spark, warehouse):
    seed_january_store(warehouse, days=[2, 3, 5, 6, 8])
    # January 4 is a trading session with no bar; January 6 has a bar but is a Saturday.
    expected = {
        (2, 3): (2, 2, 0, True),
        (2, 8): (5, 5, 1, False),
        (5, 8): (3, 2, 0, True),
        (7, 7): (0, 0, 0, False),
    }
    ddl = """n int, instrument_id bigint, bar_interval string, calendar_name string,
        range_start timestamp, range_end timestamp"""
    rows = [
        (n, 1, "1d", "NYSE", at(f"2024-01-0{a}"), at(f"2024-01-0{b}"))
        for n, (a, b) in enumerate(expected)
    ]
    coverage_df = check_coverage(
        make_df(spark, ddl, rows),
        *map(warehouse.read, (PRICE_DATA, MARKET_SESSIONS)),
        ["n"],
    )
    assert [tuple(row.values())[-4:] for row in records(coverage_df, "n")] == list(
        expected.values()
    )


@pytest.mark.parametrize("adjusted, refilled", [(False, 100), (True, 50)])
def test_read_through_backfills_only_ranges_with_gaps_and_is_idempotent(
    spark, warehouse, adjusted, refilled
):
    seed_january_store(warehouse, days=[2, 3, 5, 8])
    feed_df = make_df(
        spark,
        FEED_BARS,
        [
            make_feed_row(day, "a", f"2024-01-0{day}", 100.0, adj_close=50.0)
            for day in (2, 4, 5)
        ],
    )
    bounds = [(1, "2024-01-02", "2024-01-03"), (2, "2024-01-04", "2024-01-08")]
    requests_df = make_df(
        spark,
        PRICE_REQUESTS,
        [(n, "a", "1d", at(start), at(end)) for n, start, end in bounds],
    )
    with stopping_before_write(PRICE_DATA):
        store.read_through(warehouse, requests_df, feed_df, adjusted)

    for _ in range(2):
        result_rows = records(
            store.read_through(warehouse, requests_df, feed_df, adjusted), "date_time"
        )
        assert [row["close"] for row in result_rows] == [2, 3, refilled, refilled, 8]
        assert [row["is_adjusted"] for row in result_rows] == [
            False,
            False,
            adjusted,
            adjusted,
            False,
        ]


def test_resample_matches_hand_computed_values(spark):
    daily_bars = bars(range(1, 9), volumes=[None, 1, 2, 3, 4, 5, 2**62, 2**62])
    first, second = records(
        resample(make_df(spark, PRICE_DATA, daily_bars), {"1d": ["1wk"]}), "date_time"
    )
    assert (first["date_time"], first["close"], first["volume"], first["n_bars"]) == (
        at("2024-01-01"),
        6,
        15,
        6,
    )
    assert (float(second["open"]), float(second["high"]), second["volume"]) == (
        daily_bars[6]["open"],
        daily_bars[7]["high"],
        None,
    )


def test_purge_uses_inclusive_bounds_and_is_idempotent(spark, warehouse):
    warehouse.table(PRICE_DATA).replace(
        make_df(spark, PRICE_DATA, bars([1, 2, 3, 4, 5]))
    )
    purge_requests_df = make_df(
        spark, PURGE_REQUESTS, [(1, 1, "1d", at("2024-01-02"), at("2024-01-05"))]
    )
    assert [
        store.purge_prices(warehouse, purge_requests_df).first().n_deleted
        for _ in range(2)
    ] == [4, 0]
    assert column(warehouse.read(PRICE_DATA), "close") == [5]


def test_instrument_lifecycle(spark, odd_dir):
    warehouse = Warehouse.working_copy(spark, odd_dir)
    changes_df = warehouse.read(INSTRUMENT_CHANGES)
    created = table(
        instruments.create_instruments(warehouse, changes_df).drop("is_new")
    )

    assert_same_rows(
        instruments.create_instruments(warehouse, changes_df)
        .filter("NOT is_new")
        .drop("is_new"),
        created,
    )
    reason_counts = Counter(
        column(warehouse.read(REJECTED_CHANGES), "reason", order="change_id")
    )
    assert reason_counts == {"bad_ticker": 1, "unknown_field": 1, "value_too_long": 1}
    new_instrument = instruments.find_instrument(warehouse.read(INSTRUMENTS), "fresh")
    assert (
        instruments.find_instrument(
            warehouse.read(INSTRUMENTS), new_instrument.id
        ).sector
        == "first"
    )
    first_page_df = instruments.list_instruments(warehouse.read(INSTRUMENTS), limit=4)
    assert column(first_page_df, "id", order="list_position") == [1, 2, 3, 5]

    with stopping_before_write(INSTRUMENTS):
        instruments.delete_instruments(warehouse, changes_df)
    assert warehouse.read(PRICE_DATA).filter("instrument_id = 1").count() == 0
    instruments.delete_instruments(warehouse, changes_df)
    assert warehouse.read(INSTRUMENTS).count() == created.num_rows - 2


def test_rerun_of_interrupted_feature_refresh_matches_full_rebuild(spark, warehouse):
    def make_feed(first_id, ticker, closes):
        rows = (
            make_feed_row(first_id + day, ticker, f"2025-03-{day:02}", close)
            for day, close in closes.items()
        )
        return make_df(spark, FEED_BARS, rows)

    store.sync_feed(
        warehouse,
        make_feed(0, "A", {1: 1, 2: 2, 4: 3, 5: 4, 6: 5}).union(
            make_feed(50, "B", {1: 1, 2: 2})
        ),
    )
    features = FeatureTable(
        warehouse, "scores", FeaturePlan((RollingStats([2], ["zscore"], drop_na=True),))
    )
    features.rebuild()
    # A late-arriving bar, plus a correction that causes the feature row for day 6 to be dropped.
    changes_df = make_feed(100, "A", {3: 9, 5: 5})

    with stopping_before_write(PRICE_DATA):
        features.sync(changes_df)
    rewritten_df = features.sync(changes_df)

    assert [timestamp.day for timestamp in column(rewritten_df, "date_time")] == [
        3,
        4,
        5,
    ]
    assert_same_rows(features.read(), features.rebuild())


def test_incremental_refresh_rejects_features_that_depend_on_later_bars(warehouse):
    with pytest.raises(ValueError, match="rebuilt"):
        FeatureTable(warehouse, "sequences", FeaturePlan.load("lstm")).apply(None)


def test_sessions_handle_daylight_saving_holidays_and_early_closes(spark):
    holiday = (date(2025, 3, 6), None)
    early_close = (date(2025, 3, 7), "13:00:00")
    exceptions_df = make_df(
        spark, "session_date date, early_close string", [holiday, early_close]
    )
    date_range = date(2025, 3, 6), date(2025, 3, 10)
    sessions_df = build_weekday_sessions(
        "X", "America/New_York", (time(9, 30), time(16)), date_range, exceptions_df
    )
    assert collect_as_dict(sessions_df, "market_open", "market_close") == {
        at("2025-03-07 14:30"): at("2025-03-07 18:00"),
        at("2025-03-10 13:30"): at("2025-03-10 20:00"),
    }


def test_csv_load_derives_ticker_from_file_name_and_quarantines_malformed_lines(
    spark, warehouse, tmp_path
):
    (tmp_path / "^acme.x.csv").write_text(
        "Date,Volume,CLOSE\n2025-03-07,1,2\n\ntotal,1,2\n2025-03-06,0x1,1d\n"
    )
    (tmp_path / "notes.txt").write_text("not prices")

    loaded_rows = records(
        load_price_files(warehouse, PriceFiles.in_folder(spark, str(tmp_path)))
    )

    assert {row["ticker"] for row in loaded_rows} == {"^ACME.X"}
    assert [(row["close"], row["volume"]) for row in loaded_rows] == [
        (None, None),
        (2, 1),
    ]
    assert collect_as_dict(warehouse.read(REJECTED_LINES), "line_number", "line") == {
        4: "total,1,2"
    }


def test_volume_fences_use_approximate_quartiles_and_exact_outlier_counts(
    spark, data_dir
):
    volumes_sql = "SELECT list(coalesce(volume, 0)) AS volumes FROM price_data GROUP BY instrument_id, bar_interval"
    expected = run_sql(data_dir, f"{volumes_sql} ORDER BY instrument_id, bar_interval")[
        "volumes"
    ].to_pylist()
    fences = records(
        queries.approx_outlier_fences(spark, data_dir), "instrument_id", "bar_interval"
    )
    for row, volumes in zip(fences, map(np.array, expected), strict=True):
        assert_within_rank_error(row["q1"], volumes, 0.25, 0.01)
        assert_within_rank_error(row["q3"], volumes, 0.75, 0.01)
        assert row["upper_fence"] == row["q3"] + 1.5 * (row["q3"] - row["q1"])
        assert row["n_outside"] == np.sum(
            (volumes < row["lower_fence"]) | (volumes > row["upper_fence"])
        )


def test_store_coverage_is_estimated_within_five_percent(spark, data_dir):
    exact_sql = """
        SELECT bar_interval, year(day) AS bar_year, count(*) AS n_bars, count(DISTINCT instrument_id) AS n_instruments,
            count(DISTINCT (instrument_id, day)) AS n_instrument_days
        FROM (SELECT *, CAST(timezone('UTC', date_time) AS DATE) AS day FROM price_data) GROUP BY ALL ORDER BY 1, 2"""
    estimates = records(
        queries.approx_store_coverage(spark, data_dir), "bar_interval", "bar_year"
    )
    for estimate, expected in zip(
        estimates, records(run_sql(data_dir, exact_sql)), strict=True
    ):
        approx_counts = {
            name: pytest.approx(expected[name], rel=0.05)
            for name in ("n_instruments", "n_instrument_days")
        }
        assert estimate == expected | approx_counts
