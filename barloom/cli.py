"""The command line: ``barloom --warehouse ROOT [--seed FOLDER] COMMAND ...``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barloom import schemas
from barloom.catalog import get_all_queries
from barloom.features.refresh import FeatureTable
from barloom.features.steps import series_from_prices
from barloom.functions.columns import aggregate, string_literals
from barloom.functions.intervals import DAILY
from barloom.market import instruments, store
from barloom.market.changes import get_changes_since
from barloom.market.landing import ingest_feed_files
from barloom.market.requests import (
    get_feed_ranges,
    create_request,
    scan_feed,
    get_valid_requests,
)
from barloom.market.resampling import resample
from barloom.models import configured, file_models, lstm, shared, training, tuning
from barloom.models.registry import Registry, set_alias
from barloom.plans.feature_plan import BRANCHES, FeaturePlan
from barloom.plans.training_plan import TrainingPlan
from barloom.plans.tuning_plan import TuningPlan
from barloom.schemas import (
    ASSET_CONFIGS,
    FORECAST_REQUESTS,
    INSTRUMENT_CHANGES,
    MODEL_VERSIONS,
    PRICE_DATA,
    PRICE_REQUESTS,
    PURGE_REQUESTS,
)
from barloom.serving import forecasts, history, promotion
from barloom.serving.ensembles import Ensembles
from barloom.session import build_session, materialize
from barloom.sources.configs import read_serving_config, bundled_config_path
from barloom.sources.csv_files import PriceFiles, load_price_files
from barloom.sources.tables import read_feed, read_parquet
from barloom.sources.warehouse import Warehouse
from barloom.streaming import forecasts as forecast_streams
from barloom.streaming import prices as price_streams
from barloom.streaming.runner import Landing

INSTRUMENT_JOBS = {
    "create": instruments.create_instruments,
    "update": instruments.update_instruments,
    "delete": instruments.delete_instruments,
}
TABLES = {
    spec.name: spec
    for spec in vars(schemas).values()
    if isinstance(spec, schemas.TableSpec)
}
SHARED_ESTIMATORS = {"rf": shared.random_forest, "xgb": shared.boosted_trees}
STREAMS = {
    "price-sync": price_streams.start_price_sync,
    "price-board": price_streams.start_price_board,
    "indicators": price_streams.start_indicators,
    "session-gaps": price_streams.start_session_gaps,
    "forecasts": forecast_streams.start_forecasts,
    "error-watch": forecast_streams.start_error_watch,
}

Options = argparse.Namespace


def _sync(warehouse: Warehouse, options: Options) -> None:
    """Validate landed vendor bars and upsert them into the price store."""
    result = store.sync_prices(
        warehouse, options.feed, options.adjusted, not options.known_only
    )
    print(
        f"Inserted or replaced {result.n_affected} bars (store version {warehouse.table(PRICE_DATA).version()})"
    )


def _sync_ranges(warehouse: Warehouse, options: Options) -> DataFrame:
    """Sync only what a table of price requests asks for, and report the bars of each."""
    calls = read_parquet(warehouse.spark, options.requests, PRICE_REQUESTS)
    return store.sync_ranges(warehouse, calls, options.feed, options.adjusted).calls


def _sync_ticker(warehouse: Warehouse, options: Options) -> DataFrame:
    """Sync one ticker and interval, between two times or over a period up to now."""
    call = create_request(
        warehouse.spark,
        options.ticker,
        options.interval,
        options.start,
        options.end,
        options.period,
    )
    return store.sync_ranges(warehouse, call, options.feed, options.adjusted).calls


def _vendor_prices(warehouse: Warehouse, options: Options) -> DataFrame:
    """Answer price requests from the vendor's bars, taking in the files that are new."""
    requests = get_valid_requests(
        read_parquet(warehouse.spark, options.requests, PRICE_REQUESTS)
    )
    return scan_feed(
        requests,
        ingest_feed_files(warehouse, options.feed).read_for(get_feed_ranges(requests)),
    )


def _resample(warehouse: Warehouse, _: Options) -> DataFrame:
    """Roll the stored bars up into coarser intervals."""
    return resample(warehouse.read(PRICE_DATA))


def _prices(warehouse: Warehouse, options: Options) -> DataFrame:
    """Answer price requests, refilling their gaps first if a feed is given."""
    requests = read_parquet(warehouse.spark, options.requests, PRICE_REQUESTS)
    if options.feed:
        feed = ingest_feed_files(warehouse, options.feed).read_for(
            get_valid_requests(requests)
        )
        return store.read_through(warehouse, requests, feed, options.adjusted)
    return store.read_requested_bars(warehouse, get_valid_requests(requests))


def _purge(warehouse: Warehouse, options: Options) -> DataFrame:
    """Delete time ranges from the price store."""
    purge = store.delete_ranges if options.brief else store.purge_prices
    return purge(
        warehouse, read_parquet(warehouse.spark, options.requests, PURGE_REQUESTS)
    )


def _changes(warehouse: Warehouse, options: Options) -> DataFrame:
    """List the bars that were inserted, revised or deleted since a version of the price store."""
    return get_changes_since(warehouse, options.version)


def _compact(warehouse: Warehouse, options: Options) -> None:
    """Rewrite a table, by default the price store, into one version, so that all older ones can be expired."""
    if options.buckets and options.folder_rows:
        raise ValueError("Give either --buckets or --folder-rows, not both")
    table = warehouse.table(TABLES[options.table])
    table.compact(
        options.buckets
        if options.folder_rows is None
        else table.buckets_for(options.folder_rows)
    )


def _instruments(warehouse: Warehouse, options: Options) -> DataFrame:
    """Apply the calls of one kind to the instrument table."""
    return INSTRUMENT_JOBS[options.kind](
        warehouse, read_parquet(warehouse.spark, options.changes, INSTRUMENT_CHANGES)
    )


def _load_files(warehouse: Warehouse, options: Options) -> DataFrame:
    """Read a folder of TICKER.csv files into typed bars."""
    return load_price_files(
        warehouse, PriceFiles.in_folder(warehouse.spark, options.folder)
    )


def _features(warehouse: Warehouse, options: Options) -> DataFrame:
    """Build the feature table of a model tag or, given a feed, sync it and refresh only what it changes."""
    table = FeatureTable(
        warehouse,
        f"{options.tag}_features",
        FeaturePlan.load(options.tag, options.config),
    )
    return (
        table.sync(read_feed(warehouse.spark, options.feed), options.adjusted)
        if options.feed
        else table.rebuild()
    )


def _set_alias_if_requested(
    warehouse: Warehouse, options: Options, versions: DataFrame | None
) -> None:
    if options.alias and versions is not None:
        set_alias(warehouse, versions, options.alias)


def _train(warehouse: Warehouse, options: Options) -> DataFrame:
    """Train, register and evaluate models for every instrument."""
    run = training.train_on_store(warehouse, TrainingPlan.load(options.config))
    training.evaluate(warehouse, run)
    _set_alias_if_requested(warehouse, options, run.versions)
    return run.records


def _tune(warehouse: Warehouse, options: Options) -> DataFrame:
    """Search feature sets and parameters for every instrument, and register the winners."""
    run = tuning.tune_on_store(warehouse, TuningPlan.load(options.config))
    _set_alias_if_requested(warehouse, options, run.versions)
    return run.trials


def _train_files(warehouse: Warehouse, options: Options) -> DataFrame:
    """Train and register a model for each CSV file in a folder, on all its numeric columns."""
    plan = file_models.FilePlan.load(options.config)
    run = file_models.train_on_files(
        warehouse, PriceFiles.in_folder(warehouse.spark, options.folder), plan
    )
    _set_alias_if_requested(warehouse, options, run.versions)
    return run.records


def _train_lstm(warehouse: Warehouse, options: Options) -> DataFrame:
    """Train and register one recurrent network on all series, named lstm_shared."""
    run = lstm.train_lstm(
        warehouse,
        series_from_prices(warehouse.read(PRICE_DATA)),
        "lstm_shared",
        FeaturePlan.load("lstm"),
    )
    _set_alias_if_requested(warehouse, options, run.version)
    return run.predictions


def _train_pooled(warehouse: Warehouse, options: Options) -> DataFrame:
    """Train and register configured MLlib regressors on features of all daily bars, so that they can be served."""
    plan = configured.ConfiguredModels.load(options.config)
    features = FeaturePlan.load(options.tag, options.features)
    predictions = configured.train_on_bars(
        warehouse, warehouse.table(PRICE_DATA).read_interval(DAILY), features, plan
    )
    own = warehouse.read(MODEL_VERSIONS).filter(
        f"model_name IN ({string_literals(plan.models)})"
    )
    _set_alias_if_requested(
        warehouse,
        options,
        aggregate(own, ["model_name"], model_version="max(model_version)"),
    )
    return predictions


def _train_shared(warehouse: Warehouse, options: Options) -> DataFrame:
    """Train and register one tree model on all instruments' daily bars, named TAG_shared."""
    bars = warehouse.table(PRICE_DATA).read_interval(DAILY)
    estimator = SHARED_ESTIMATORS[options.tag]()
    run = shared.train_shared(
        warehouse,
        bars,
        f"{options.tag}_shared",
        estimator,
        FeaturePlan.load(options.tag),
    )
    _set_alias_if_requested(warehouse, options, run.version)
    return run.predictions


def _train_table(warehouse: Warehouse, options: Options) -> DataFrame:
    """Train and register configured MLlib regressors on a Parquet table of keys, date_time, close and other numbers."""
    plan = configured.ConfiguredModels.load(options.config)
    return configured.train_on_table(
        warehouse, warehouse.spark.read.parquet(options.table), options.keys, plan
    )


def _promote(warehouse: Warehouse, _: Options) -> DataFrame:
    """Move the Production alias to the staged versions that do better on their assets' latest bars."""
    return promotion.promote(warehouse)


def _load_ensembles(warehouse: Warehouse, options: Options) -> Ensembles:
    configs = (
        read_serving_config(warehouse.spark, options.config)
        if options.config
        else warehouse.read(ASSET_CONFIGS)
    )
    return Ensembles.load(configs, Registry.open(warehouse))


def _forecast(warehouse: Warehouse, options: Options) -> DataFrame:
    """Answer forecast requests, refilling their look-backs first if a feed is given."""
    requests = read_parquet(warehouse.spark, options.requests, FORECAST_REQUESTS)
    ensembles = _load_ensembles(warehouse, options)
    lookback = forecasts.Lookback(options.days, options.interval)
    if options.feed:
        feed = ingest_feed_files(warehouse, options.feed).read_for(
            lookback.ranges(requests)
        )
        forecasts.backfill_lookbacks(
            warehouse, requests, feed, lookback, adjusted=options.adjusted
        )
    answers = forecasts.serve(warehouse, requests, ensembles, lookback)
    if options.store:
        answers = materialize(answers)
        forecasts.store_forecasts(warehouse, answers, ensembles)
    return answers.select(*forecasts.ANSWER_COLUMNS, "reason")


def _score_files(warehouse: Warehouse, options: Options) -> DataFrame:
    """Predict every bar of a folder of TICKER.csv files."""
    files = PriceFiles.in_folder(warehouse.spark, options.folder)
    return history.score_files(warehouse, _load_ensembles(warehouse, options), files)


def _stream(warehouse: Warehouse, options: Options) -> None:
    """Start or resume a streaming job on a folder in which Parquet files arrive."""
    start = STREAMS[options.job]
    if start is price_streams.start_price_sync:
        start = partial(start, adjusted=options.adjusted)
    start(
        warehouse, Landing(options.landing, options.files_per_batch, options.every)
    ).awaitTermination()


def _query(warehouse: Warehouse, options: Options) -> DataFrame:
    """Run a ready-made job on a folder of input tables. It needs no warehouse."""
    return get_all_queries()[options.name](warehouse.spark, options.folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barloom",
        description="A market price store and forecast service on Spark.",
    )
    parser.add_argument(
        "--warehouse", help="the root of the tables that the command reads and writes"
    )
    parser.add_argument(
        "--seed",
        help="a folder of NAME.parquet tables that unwritten warehouse tables start from",
    )
    parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[[Warehouse, Options], DataFrame | None], *arguments: str
    ) -> Callable[..., object]:
        subparser = commands.add_parser(
            run.__name__.strip("_").replace("_", "-"), help=inspect.getdoc(run)
        )
        subparser.set_defaults(run=run)
        for argument in arguments:
            subparser.add_argument(argument)
        if (
            {"feed", "--feed"} & set(arguments) and run is not _vendor_prices
        ) or run is _stream:
            subparser.add_argument(
                "--adjusted",
                action="store_true",
                help="adjust prices for splits and dividends",
            )
        return subparser.add_argument

    command(_sync, "feed")(
        "--known-only", action="store_true", help="refuse a feed with unknown tickers"
    )
    command(_sync_ranges, "feed", "requests")
    option = command(_sync_ticker, "feed", "ticker", "--period")
    option("--interval", default=DAILY)
    option("--start", type=datetime.fromisoformat)
    option("--end", type=datetime.fromisoformat)
    command(_vendor_prices, "feed", "requests")
    command(_resample)
    command(_prices, "requests", "--feed")
    command(_purge, "requests")(
        "--brief",
        action="store_true",
        help="count what went, without reading what stayed",
    )
    command(_changes)(
        "version", type=int, help="a version as printed by sync; 0 is the seed"
    )
    option = command(_compact)
    option("--table", choices=TABLES, default=PRICE_DATA.name)
    option(
        "--buckets",
        type=int,
        help="give a table of bars this many buckets per period, a power of two",
    )
    option(
        "--folder-rows",
        type=int,
        help="or as many as leave at most about this many bars in a folder",
    )
    command(_instruments, "changes")("--kind", choices=INSTRUMENT_JOBS, required=True)
    command(_load_files, "folder")
    command(_features, "--config", "--feed")("tag", choices=BRANCHES)
    command(_train, "--alias")("--config", default=bundled_config_path("train_multi"))
    command(_tune, "--alias")("--config", default=bundled_config_path("tune_models"))
    command(_train_files, "folder", "--alias")(
        "--config", default=bundled_config_path("train_csv_files")
    )
    command(_train_lstm, "--alias")
    option = command(_train_pooled, "--alias")
    option("--config", default=bundled_config_path("train_configured"))
    option("--features", default=bundled_config_path("market_features"))
    option("--tag", choices=BRANCHES, default="tree")
    command(_train_shared, "--alias")("tag", choices=SHARED_ESTIMATORS)
    option = command(_train_table, "table")
    option("--keys", nargs="+", default=["instrument_id"])
    option("--config", default=bundled_config_path("train_configured"))
    command(_promote)
    option = command(_forecast, "requests", "--config", "--feed")
    option("--days", type=int, default=forecasts.Lookback.days)
    option(
        "--whole-history",
        dest="days",
        action="store_const",
        const=None,
        help="look back without limit",
    )
    option("--interval", default=forecasts.Lookback.interval)
    option(
        "--store",
        action="store_true",
        help="also append the answers to the predictions table",
    )
    command(_score_files, "folder", "--config")
    option = command(_stream, "--every")
    option("job", choices=STREAMS)
    option("landing")
    option("--files-per-batch", type=int, default=Landing.files_per_batch)
    option = command(_query)
    option("name", choices=get_all_queries(), metavar="NAME")
    option("folder")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if not options.warehouse and options.run is not _query:
        parser.error("this command needs --warehouse")
    spark = SparkSession.getActiveSession() or build_session()
    warehouse = (
        Warehouse(spark, options.warehouse, options.seed)
        if options.warehouse
        else Warehouse.empty(spark)
    )
    result = options.run(warehouse, options)
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()
