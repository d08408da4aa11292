"""Tests that jobs read and rewrite only the partitions they need, and that the audit reports their changes."""

from pathlib import Path

import pytest

from barloom.cli import main
from barloom.market import store
from barloom.market.changes import get_changes_since
from barloom.market.instruments import delete_instruments
from barloom.market.requests import create_request, get_valid_requests
from barloom.schemas import (
    BAR_KEY,
    FEED_BARS,
    INSTRUMENT_CHANGES,
    INSTRUMENTS,
    PRICE_DATA,
    PURGE_REQUESTS,
)
from barloom.sources.warehouse import Table
from tests.helpers import at, column, make_feed_row, make_df, collect_as_dict, records

RANGES_SCHEMA = "instrument_id bigint, bar_interval string, range_start timestamp, range_end timestamp"


@pytest.fixture
def prices(spark, warehouse):
    """Four-bucket price table for instruments 0-19 (ticker = id), with a daily bar priced at 1 each June 1, 2020-2024."""
    bars_df = spark.range(20 * 5).selectExpr(
        "id % 20 AS instrument_id",
        "'1d' AS bar_interval",
        "make_timestamp(2020 + id DIV 20, 6, 1, 0, 0, 0, 'UTC') AS date_time",
        *(f"1 AS {price_col}" for price_col in ("open", "high", "low", "close")),
        "100 AS volume",
    )
    warehouse.table(INSTRUMENTS).replace(
        spark.range(20).selectExpr("id", "string(id) AS ticker")
    )
    warehouse.table(PRICE_DATA).replace(bars_df, n_buckets=4)
    return warehouse.table(PRICE_DATA)


@pytest.fixture
def opened(prices, monkeypatch):
    """Record the (period, bucket) of every price table partition passed to Spark after fixture setup."""
    partitions, original_read = set(), Table._read

    def spy_read(table, layout):
        if table.spec is PRICE_DATA:
            partitions.update(tuple(folder.split("/")[1:]) for folder in layout.folders)
        return original_read(table, layout)

    monkeypatch.setattr(Table, "_read", spy_read)
    return partitions


def test_read_for_prunes_partitions_per_instrument_without_dropping_bars(spark, prices):
    def get_scanned_periods(ranges):
        return sorted(
            folder.parent.name[5:]
            for folder in {Path(f).parent for f in prices.read_for(ranges).inputFiles()}
        )

    prices.merge(
        make_df(
            spark,
            PRICE_DATA,
            [(3, interval, at("2021-06-01")) for interval in ("1m", "1mo", "odd")],
        )
    )
    range_rows = [
        (3, "1d", None, at("2020-12-31")),
        (4, "1d", at("2023-06-01"), None),
        (3, "odd"),
        (None, "1d"),
        (3, "5m"),
    ]
    ranges = make_df(spark, RANGES_SCHEMA, range_rows * 2)

    assert get_scanned_periods(ranges) == ["1d-2020", "1d-2023", "1d-2024", "other-202"]
    actual_keys = {
        tuple(row[name] for name in BAR_KEY) for row in records(prices.read_for(ranges))
    }
    expected = [(3, "1d", 2020), (4, "1d", 2023), (4, "1d", 2024), (3, "odd", 2021)]
    assert actual_keys >= {
        (instrument_id, interval, at(f"{year}-06-01"))
        for instrument_id, interval, year in expected
    }
    assert (
        get_scanned_periods(
            make_df(spark, RANGES_SCHEMA, range_rows[:1]).drop("instrument_id")
        )
        == ["1d-2020"] * 4
    )
    assert (
        len(get_scanned_periods(make_df(spark, "instrument_id bigint", [(3,)])))
        == 5 + 3
    )
    assert prices.read_for(make_df(spark, RANGES_SCHEMA, [])).count() == 0


def test_jobs_for_one_ticker_and_year_read_one_partition(
    spark, warehouse, prices, opened
):
    start_version = prices.version()
    request = create_request(spark, "7", start=at("2022-05-01"), end=at("2022-07-01"))
    store.sync_feed(
        warehouse, make_df(spark, FEED_BARS, [make_feed_row(1, "7", "2022-06-02", 2.0)])
    )
    requested_bars = store.read_requested_bars(warehouse, get_valid_requests(request))
    purge_requests = make_df(
        spark, PURGE_REQUESTS, [(1, 7, "1d", at("2022-01-01"), at("2022-06-01"))]
    )

    assert collect_as_dict(
        store.delete_ranges(warehouse, purge_requests), "instrument_id", "n_deleted"
    ) == {7: 1}
    assert column(requested_bars, "close") == [1, 2]
    assert column(get_changes_since(warehouse, start_version), "change") == [
        "deleted",
        "inserted",
    ]
    assert [period for period, _ in opened] == ["part=1d-2022"]


def test_read_interval_scans_only_matching_partitions(spark, prices, opened):
    prices.merge(
        make_df(
            spark,
            PRICE_DATA,
            [
                (3, interval, at("2021-06-01"))
                for interval in ("1m", "1mo", "odd", "odder")
            ],
        )
    )
    assert [
        prices.read_interval(interval).count() for interval in ("1m", "odd", "5m")
    ] == [1, 1, 0]
    assert sorted(period for period, _ in opened) == [
        "part=1m-2021-06",
        "part=other-202",
    ]


def test_compaction_can_derive_bucket_count_from_largest_period(warehouse, prices):
    assert [prices.buckets_for(n_rows) for n_rows in (20, 19, 5, 4)] == [1, 2, 4, 8]
    main(["--warehouse", warehouse.root, "compact", "--folder-rows", "10"])
    assert (len(prices.live_folders()), prices.read().count()) == (5 * 2, 100)
    with pytest.raises(ValueError, match="table of bars"):
        warehouse.table(INSTRUMENTS).buckets_for(10)


def test_sync_feed_rewrites_only_partitions_with_new_rows(spark, warehouse, prices):
    def sync(rows):
        return store.sync_feed(warehouse, make_df(spark, FEED_BARS, rows)).n_affected

    initial_rows = [
        make_feed_row(n, str(n), f"{2020 + n % 5}-06-02", volume=None)
        for n in range(20)
    ]
    assert sync(initial_rows) == 20
    version = prices.version()
    folders = set(prices.live_folders())
    assert (sync(initial_rows), prices.version()) == (20, version)
    assert sync([*initial_rows, make_feed_row(20, "3", "2023-06-02", volume=5.0)]) == 20
    assert len(set(prices.live_folders()) - folders) == 1
    assert collect_as_dict(
        prices.read().groupBy("volume").count(), "volume", "count"
    ) == {100: 100, None: 19, 5: 1}


def test_audit_reports_net_changes_since_version(spark, warehouse, prices, tmp_path):
    start_version = prices.version()
    feed = [
        make_feed_row(1, "1", "2020-06-01", 1.0),
        make_feed_row(2, "2", "2021-06-01", 1.0, volume=None),
        make_feed_row(3, "3", "2022-06-02"),
        make_feed_row(4, "new", "2025-01-02", 4.0),
    ]
    store.sync_feed(warehouse, make_df(spark, FEED_BARS, feed))
    delete_instruments(
        warehouse, make_df(spark, INSTRUMENT_CHANGES, [(1, "delete", 3)])
    )
    pre_compaction_version = prices.version()
    prices.compact(2)

    main(
        [
            "--warehouse",
            warehouse.root,
            "--output",
            str(tmp_path / "audit"),
            "changes",
            str(start_version),
        ]
    )
    audit = spark.read.parquet(str(tmp_path / "audit")).select(
        "ticker", "change", "old_volume", "new_volume"
    )
    expected = [
        *[(None, "deleted", 100, None)] * 5,
        ("NEW", "inserted", None, 100),
        ("2", "revised", 100, None),
    ]
    assert [tuple(row.values()) for row in records(audit, "change")] == expected
    assert get_changes_since(warehouse, pre_compaction_version).count() == 0
    with pytest.raises(ValueError, match="versions 0 to"):
        get_changes_since(warehouse, prices.version() + 1)
