"""Tests for versioned tables and the shared checkpoint directory."""

from contextlib import contextmanager
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from barloom.market.instruments import delete_instruments
from barloom.market.requests import create_request
from barloom.market.store import purge_prices, read_through, sync_feed
from barloom.operators import pruning
from barloom.operators.pruning import KeyFilter
from barloom.schemas import (
    FEED_BARS,
    INSTRUMENT_CHANGES,
    INSTRUMENTS,
    PRICE_DATA,
    PURGE_REQUESTS,
    TableSpec,
)
from barloom.session import (
    BUCKETS,
    new_work_folder,
    run_concurrently,
    get_shared_folder,
)
from tests.helpers import at, bars, make_feed_row, make_df, collect_as_dict, records

NOTES = TableSpec("notes", "id bigint, note string", ("id",))


def read_notes(table):
    return collect_as_dict(table.read(), "id", "note")


def live_files(table):
    return [
        file
        for folder in table.live_folders()
        for file in (Path(table.path) / folder).glob("*.parquet")
    ]


def test_merge_and_append_affect_only_given_keys(spark, warehouse):
    table = warehouse.table(NOTES)
    table.append(make_df(spark, NOTES, [(1, "a"), (2, "b")]))
    table.append(make_df(spark, NOTES, [(3, "c")]))
    table.merge(
        make_df(spark, NOTES, [(1, None), (4, "d")]),
        deletes=make_df(spark, NOTES, [(2,), (4,), (9,)]),
    )
    assert read_notes(table) == {1: None, 3: "c", 4: "d"}


def test_purge_rewrites_only_affected_partitions_and_removes_bars_from_live_files(
    spark, warehouse
):
    table = warehouse.table(PRICE_DATA)
    timestamps = [at(f"{year}-06-01") for year in (2021, 2022, 2023, 2024)]
    nonstandard_bars = [
        *bars([7], 2, "", timestamps),
        *bars([8], 2, "a/b=c", timestamps),
    ]
    table.replace(
        make_df(
            spark,
            PRICE_DATA,
            [
                *bars([1, 2, 3, 4], times=timestamps),
                *bars([5], 2, times=timestamps[2:]),
                *nonstandard_bars,
            ],
        )
    )
    folders_before = set(table.live_folders())

    purge_prices(
        warehouse,
        make_df(spark, PURGE_REQUESTS, [(1, 1, "1d", timestamps[1], timestamps[2])]),
    )

    replaced_partitions = sorted(
        folder.split("/")[1] for folder in folders_before - set(table.live_folders())
    )
    assert replaced_partitions == ["part=1d-2022", "part=1d-2023"]
    stored_rows = [
        row
        for file in live_files(table)
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert {row["close"]: row["bar_interval"] for row in stored_rows} == {
        1: "1d",
        4: "1d",
        5: "1d",
        7: "",
        8: "a/b=c",
    }
    table.compact()
    assert (
        len({folder.split("/")[0] for folder in table.live_folders()}) == 1
        and table.read().count() == 5
    )


@pytest.fixture
def market(spark, warehouse):
    """Price table for instruments 0-199 (ticker = id), each with 100 daily bars in 2023 and 100 in 2024."""
    bars_df = spark.range(200 * 200).selectExpr(
        "id % 200 AS instrument_id",
        "'1d' AS bar_interval",
        "timestamp_seconds(unix_seconds(TIMESTAMP '2024-01-01 00:00:00Z') + (id DIV 200 - 100) * 86400) AS date_time",
    )
    warehouse.table(INSTRUMENTS).replace(
        spark.range(200).selectExpr("id", "string(id) AS ticker")
    )
    warehouse.table(PRICE_DATA).replace(bars_df)
    return warehouse.table(PRICE_DATA)


@contextmanager
def rewriting_one_bucket(table, n_periods, n_rows_gained):
    """Assert that the block rewrites a single bucket in `n_periods` periods, adding a net `n_rows_gained` rows."""
    files_before = set(live_files(table))
    yield
    written = set(live_files(table)) - files_before
    replaced = files_before - set(live_files(table))
    n_written, n_replaced = (
        sum(pq.read_metadata(file).num_rows for file in files)
        for files in (written, replaced)
    )
    assert len({file.parent.name for file in written | replaced}) == 1
    assert len({file.parent for file in written}) == n_periods
    assert (
        n_written == n_replaced + n_rows_gained
        and n_written < n_periods * 200 * 100 / 8
    )


def test_single_instrument_changes_rewrite_one_bucket(spark, warehouse, market):
    with rewriting_one_bucket(market, n_periods=1, n_rows_gained=1):
        sync_feed(
            warehouse,
            make_df(
                spark,
                FEED_BARS,
                [
                    make_feed_row(1, "7", "2024-01-05"),
                    make_feed_row(2, "7", "2024-12-05"),
                ],
            ),
        )
    with rewriting_one_bucket(market, n_periods=1, n_rows_gained=-3):
        purge_prices(
            warehouse,
            make_df(
                spark,
                PURGE_REQUESTS,
                [(1, 8, "1d", at("2023-12-01"), at("2023-12-03"))],
            ),
        )
    with rewriting_one_bucket(market, n_periods=1, n_rows_gained=1):
        feed = make_df(
            spark,
            FEED_BARS,
            [make_feed_row(n, str(n), "2024-11-01") for n in range(200)],
        )
        read_through(
            warehouse,
            create_request(spark, "9", start=at("2024-10-01"), end=at("2024-12-01")),
            feed,
        )
    with rewriting_one_bucket(market, n_periods=2, n_rows_gained=-200):
        delete_instruments(
            warehouse, make_df(spark, INSTRUMENT_CHANGES, [(1, "delete", 10)])
        )
    assert market.read().count() == 200 * 200 + 1 - 3 + 1 - 200


def test_bucket_count_changes_only_on_compaction(spark, market, tune):
    def get_bucket_ids():
        return {folder.split("=")[-1] for folder in market.live_folders()}

    tune(BUCKETS, 2)
    market.merge(
        make_df(spark, PRICE_DATA, [row for n in range(200) for row in bars([1], n)])
    )
    assert (len(get_bucket_ids()), market.read().count()) == (16, 200 * 200)
    with pytest.raises(ValueError, match="power of two"):
        market.compact(3)
    market.compact(4)
    market.merge(
        make_df(spark, PRICE_DATA, [row for n in range(200) for row in bars([2], n)])
    )
    assert (get_bucket_ids(), market.read().count()) == (set("0123"), 200 * 200)


@pytest.mark.parametrize("n_asked", [0, 3, 40])
def test_key_filter_keeps_all_matching_rows_when_pruning_by_id_or_bucket(
    spark, market, monkeypatch, n_asked
):
    monkeypatch.setattr(pruning, "MAX_NAMED", 10)
    market.compact(128)
    keys_df = make_df(spark, "instrument_id int", zip([*range(n_asked), None]))
    counts = records(
        KeyFilter.of(keys_df, "instrument_id")
        .narrow(market.read())
        .groupBy("instrument_id")
        .count()
    )
    assert {row["instrument_id"] for row in counts if row["count"] == 200} >= set(
        range(n_asked)
    )
    assert len(counts) == n_asked if n_asked <= 10 else len(counts) < 120


def test_append_is_thread_safe_within_a_job(spark, warehouse):
    table = warehouse.table(NOTES)
    run_concurrently(
        spark,
        *(partial(table.append, make_df(spark, NOTES, [(n, "x")])) for n in range(4)),
    )
    assert set(read_notes(table)) == {0, 1, 2, 3}


def test_long_series_write_is_split_across_tasks(spark, warehouse):
    minute_bars = spark.range(20_000).selectExpr(
        "1 instrument_id", "'1m' bar_interval", "timestamp(60 * id) date_time"
    )
    warehouse.table(PRICE_DATA).merge(minute_bars)
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in live_files(warehouse.table(PRICE_DATA))
        )
        < 5000
    )


def test_sparse_partition_is_not_split_into_small_files(spark, warehouse):
    # Two weeks of minute bars in January, and one bar per day in February.
    seconds_expr = "IF(id < 28, 86400 * (31 + id), 60 * id)"
    minute_bars = spark.range(20_000).selectExpr(
        "1 instrument_id", "'1m' bar_interval", f"timestamp({seconds_expr}) date_time"
    )
    warehouse.table(PRICE_DATA).merge(minute_bars)
    row_counts = {
        str(file): pq.read_metadata(file).num_rows
        for file in live_files(warehouse.table(PRICE_DATA))
    }
    assert [
        n_rows for file, n_rows in row_counts.items() if "part=1m-1970-02" in file
    ] == [28]
    assert sum(row_counts.values()) == 20_000 and max(row_counts.values()) < 5000


def test_writes_are_atomic_and_reads_are_snapshot_isolated(spark, warehouse):
    table = warehouse.table(NOTES)
    assert read_notes(table) == {}
    table.merge(make_df(spark, NOTES, [(1, "old")]))
    snapshot_df = table.read()

    with pytest.raises(PySparkException):
        table.replace(
            spark.range(8).selectExpr(
                "id", "IF(id = 7, raise_error('lost'), 'half') AS note"
            )
        )
    assert read_notes(table) == {1: "old"}

    table.merge(make_df(spark, NOTES, [(1, "new")]))
    assert read_notes(table) == {1: "new"}
    assert collect_as_dict(snapshot_df, "id", "note") == {1: "old"}


def test_work_folders_are_under_configured_checkpoint_dir(spark):
    assert new_work_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
