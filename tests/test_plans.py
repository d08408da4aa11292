"""Tests for the physical plan properties that determine how the jobs scale."""

import re
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from barloom.catalog import get_all_queries
from barloom.market.instruments import with_instrument_id, with_ticker
from barloom.market.requests import scan_store, get_valid_requests
from barloom.operators.pruning import MAX_SPANS, PruningFilter
from barloom.schemas import FORECAST_REQUESTS, INSTRUMENTS, PRICE_DATA
from barloom.session import BROADCAST_ROWS, GROUP_ROWS
from tests.helpers import at, bars, column, make_df, physical_plan, run_sql


def get_query_plan(spark, data_dir, name):
    return physical_plan(get_all_queries()[name](spark, data_dir))


def parse_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name", ["tree_features", "all_indicators", "sequence_features", "labelled_holdout"]
)
def test_feature_queries_use_one_scan_one_shuffle_and_no_python_udfs(
    spark, data_dir, name
):
    operators = parse_plan_operators(get_query_plan(spark, data_dir, name))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 1)
    assert not [
        operator for operator in operators if re.search("Python|Arrow|Pandas", operator)
    ]


@pytest.mark.parametrize("name", ["rolling_stats", "lag_returns", "minmax_scale"])
def test_windows_over_long_series_are_partitioned_by_segment(
    spark, data_dir, tune, name
):
    tune(GROUP_ROWS, 300)
    partition_specs = re.findall(
        r"windowspecdefinition\(([^()]*)date_time#\d+ (?:ASC|DESC)",
        get_query_plan(spark, data_dir, name),
    )
    assert partition_specs and all("_segment" in spec for spec in partition_specs)


@pytest.mark.parametrize("name", ["sma", "stationary_features", "market_snapshot"])
def test_close_only_queries_prune_unused_columns(spark, data_dir, name):
    read_schemas = re.findall(
        r"ReadSchema: (.*date_time.*)", get_query_plan(spark, data_dir, name)
    )
    assert read_schemas == [
        "struct<instrument_id:bigint,bar_interval:string,date_time:timestamp,close:decimal(20,6)>"
    ]


@pytest.mark.parametrize("name", ["missing_daily_bars", "prediction_errors"])
def test_interval_filter_is_pushed_down_to_scan(spark, data_dir, name):
    assert "EqualTo(bar_interval,1d)" in get_query_plan(spark, data_dir, name)


@pytest.mark.parametrize(
    "name",
    [
        "price_range_scan",
        "range_covered",
        "trading_days",
        "missing_intraday_bars",
        "latest_price",
    ],
)
def test_range_joins_are_equi_joins(spark, data_dir, name):
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        parse_plan_operators(get_query_plan(spark, data_dir, name))
    )


def test_prediction_reruns_are_deduplicated_before_shuffle(spark, data_dir):
    operators = parse_plan_operators(
        get_query_plan(spark, data_dir, "latest_prediction")
    )
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.fixture(scope="module")
def skewed_dir(small_data_dir, tmp_path_factory):
    """Return a directory with the sample tables plus a long synthetic series, its feed rows and a price request.

    The series is long enough to be split into segments even with the largest overlaps.
    """
    output_dir = tmp_path_factory.mktemp("skewed")
    minute_expr = "to_timestamp(epoch(DATE '2025-02-01') + 60 * range + 7)"
    bar_exprs = "'1m' AS bar_interval, 1 AS open, 9 AS high, 1 AS low, 1 + range % 7 AS close, nullif(range % 9, 0) volume"
    first_instrument = "(FROM instruments ORDER BY id LIMIT 1)"
    feed_exprs = f"-1 - range AS feed_id, {minute_expr} AS fetched_at"
    bar_time_expr = f"CAST(timezone('UTC', {minute_expr}) + INTERVAL 1 MINUTE AS VARCHAR) AS bar_time"
    extra_sql_by_table = {
        "price_data": f"SELECT id AS instrument_id, {minute_expr} AS date_time, {bar_exprs} FROM range(60000), {first_instrument}",
        "feed_bars": f"SELECT ticker, {bar_time_expr}, {feed_exprs}, {bar_exprs} FROM range(5000), {first_instrument}",
        "price_requests": f"SELECT -1 AS request_id, ticker, '1m' AS bar_interval, now() AS requested_at FROM {first_instrument}",
    }
    for file in Path(small_data_dir).glob("*.parquet"):
        if extra_sql := extra_sql_by_table.get(file.stem):
            combined = run_sql(
                small_data_dir, f"FROM {file.stem} UNION ALL BY NAME {extra_sql}"
            )
            pq.write_table(combined.cast(pq.read_schema(file)), output_dir / file.name)
        else:
            shutil.copy(file, output_dir)
    return str(output_dir)


@pytest.mark.parametrize(
    "name", ["impute_volume", "obv", "clean_feed_bars", "tree_features"]
)
def test_carrying_state_across_segments_does_not_duplicate_scans_or_shuffles(
    spark, skewed_dir, tune, name
):
    tune(GROUP_ROWS, 2000)
    plan = get_query_plan(spark, skewed_dir, name)
    assert "_segment" in plan
    assert len(re.findall(r"ReadSchema: .*date_time|\) Scan ExistingRDD", plan)) == 1
    assert len(re.findall(r"\) Exchange\nInput .*date_time", plan)) == 1


def test_partition_pruning_skips_widest_gaps_between_ranges(spark, warehouse):
    times = [at(f"{year}-06-15") for year in range(1995, 2026)]
    warehouse.table(PRICE_DATA).replace(
        make_df(spark, PRICE_DATA, bars(range(len(times)), times=times))
    )
    closed_ranges = [
        ("1d", at(f"{year}-06-01"), at(f"{year}-06-15")) for year in (2004, 2006, 2015)
    ]
    edge_cases = [
        ("1d", None, times[1]),
        ("1d", times[-1], None),
        ("1h", times[3], times[2]),
        ("7m", None, None),
    ]
    pruning_filter = PruningFilter.by(
        make_df(
            spark,
            "bar_interval string, range_start timestamp, range_end timestamp",
            closed_ranges + edge_cases,
        )
    )

    pruned_df = pruning_filter.in_spans(warehouse.read(PRICE_DATA))

    assert [interval for interval, _ in pruning_filter.spans].count(
        "1d"
    ) == MAX_SPANS and pruning_filter.n_series == 3
    assert [time.year for time in column(pruned_df, "date_time")] == [
        1995,
        1996,
        2004,
        2005,
        2006,
        2015,
        2025,
    ]
    assert re.search(
        r"PartitionFilters: .*>= 1d-2015.*<= 1d-2015", physical_plan(pruned_df)
    )


@pytest.fixture
def shuffling(spark):
    """Return a session that simulates very large data: no broadcast of growing tables and no partition coalescing."""
    session = spark.newSession()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    for name, value in (
        settings | {GROUP_ROWS.name: 200, BROADCAST_ROWS.name: 0}
    ).items():
        session.conf.set(name, str(value))
    return session


def test_instrument_lookup_joins_spread_skewed_series_across_tasks(shuffling):
    instruments_df = shuffling.range(100).selectExpr("id", "string(id) AS ticker")
    bars_df = shuffling.range(30_000).selectExpr(
        "IF(id % 3 = 0, 0, id % 100) instrument_id", "timestamp(id) date_time"
    )
    ticker_bars_df = bars_df.selectExpr("string(instrument_id) AS ticker", "date_time")
    for joined_df in (
        with_ticker(bars_df, instruments_df),
        with_instrument_id(ticker_bars_df, instruments_df),
    ):
        tasks_pdf = joined_df.selectExpr(
            "instrument_id", "spark_partition_id() AS task"
        ).toPandas()
        assert (
            len(tasks_pdf) == 30_000
            and tasks_pdf.query("instrument_id == 0")["task"].value_counts().max()
            < 4000
        )


@pytest.mark.parametrize(
    "name", ["price_sync", "price_upsert_counts", "range_covered", "feature_refresh"]
)
def test_bars_are_never_shuffled_by_series_key_alone(shuffling, skewed_dir, name):
    # Keep the broadcast limit low enough that only the short list of long series can be broadcast.
    shuffling.conf.set(GROUP_ROWS.name, "2000")
    shuffling.conf.set(BROADCAST_ROWS.name, "2")
    plan = get_query_plan(shuffling, skewed_dir, name)
    shuffle_keys = re.findall(
        r"Input .*date_time.*\nArguments: hashpartitioning\((.*?)\)", plan
    )
    assert shuffle_keys and all(
        re.search("_salt|date_time|bucket|bar_day|period", key) for key in shuffle_keys
    )
