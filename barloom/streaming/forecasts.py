"""Streaming jobs that consume forecast requests and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barloom.functions.columns import add_columns, aggregate
from barloom.market.instruments import with_instrument_id
from barloom.monitoring.errors import with_alert
from barloom.monitoring.predictions import (
    INSTRUMENT_MODEL,
    get_actual_closes,
    get_current_predictions,
    with_errors,
)
from barloom.operators.pruning import filter_to_matching_partitions
from barloom.operators.ranking import drop_superseded
from barloom.schemas import (
    ASSET_CONFIGS,
    DAILY_ERRORS,
    FORECAST_REQUESTS,
    FORECASTS,
    INSTRUMENTS,
    MODEL_ALERTS,
    MONTHLY_ERRORS,
    PREDICTIONS,
    PRICE_DATA,
)
from barloom.serving.ensembles import Ensembles
from barloom.serving.forecasts import answer_from_warehouse
from barloom.serving.routing import active_entries
from barloom.session import materialize, materialize_with_metrics, run_concurrently
from barloom.sources.warehouse import Warehouse
from barloom.streaming.runner import Landing, start


def start_forecasts(warehouse: Warehouse, landing: Landing) -> StreamingQuery:
    """Write one response per request to ``forecasts``, using the models configured at job start.

    Retries are deduplicated against the table, however late they arrive, so the stream is stateless.
    """
    ensembles = Ensembles.of(warehouse)
    forecasts_table = warehouse.table(FORECASTS)
    ensembles.record(warehouse)

    def process_batch(batch_df: DataFrame) -> None:
        new_requests_df = materialize(forecasts_table.unseen(batch_df))
        forecasts_table.append(
            answer_from_warehouse(warehouse, new_requests_df, ensembles)
        )

    return start(
        warehouse,
        "forecasts",
        landing,
        landing.stream(warehouse.spark, FORECAST_REQUESTS.ddl),
        process_batch,
    )


def start_error_watch(warehouse: Warehouse, landing: Landing) -> StreamingQuery:
    """Maintain each model's MAPE per instrument in ``model_alerts``, scored against the closes known at job start.

    ``daily_errors`` stores the error of every current prediction. A rerun overwrites its row, so an alert can clear.
    Each batch reads only the affected months and takes the totals for other months from ``monthly_errors``.
    """
    daily_table, monthly_table, alerts_table = (
        warehouse.table(spec) for spec in (DAILY_ERRORS, MONTHLY_ERRORS, MODEL_ALERTS)
    )
    configs_df = active_entries(warehouse.read(ASSET_CONFIGS)).selectExpr(
        "symbol AS ticker", "threshold_mape"
    )
    actuals_df, thresholds_df = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            get_actual_closes(warehouse.read(PRICE_DATA)).orderBy("forecast_day")
        ),
        lambda: materialize(
            with_instrument_id(configs_df, warehouse.read(INSTRUMENTS))
        ),
    )

    def process_batch(batch_df: DataFrame) -> None:
        day_bounds = (
            f"coalesce({agg_fn}(unix_date(forecast_day)), 0)"
            for agg_fn in ("min", "max")
        )
        incoming_df, min_day, max_day = materialize_with_metrics(
            get_current_predictions(batch_df), *day_bounds
        )
        existing_df = filter_to_matching_partitions(
            daily_table.read(), DAILY_ERRORS, incoming_df
        )
        latest_df = drop_superseded(incoming_df, existing_df, DAILY_ERRORS.key, ["id"])
        closes_df = actuals_df.filter(
            f"forecast_day BETWEEN date_from_unix_date({min_day}) AND date_from_unix_date({max_day})"
        )
        daily_table.merge(with_errors(latest_df, closes_df))

        models_df = incoming_df.select(*INSTRUMENT_MODEL).distinct()
        affected_df = filter_to_matching_partitions(
            daily_table.read(), DAILY_ERRORS, incoming_df
        ).join(models_df, INSTRUMENT_MODEL, "left_semi")
        with_month_df = add_columns(affected_df, month="trunc(forecast_day, 'month')")
        monthly_table.merge(
            aggregate(
                with_month_df,
                MONTHLY_ERRORS.key,
                n_scored="count(error)",
                total_error="sum(error)",
            )
        )
        agg_exprs = {
            "n_scored": "sum(n_scored)",
            "mape": "try_divide(sum(total_error), sum(n_scored))",
        }
        totals_df = aggregate(
            monthly_table.read().join(models_df, INSTRUMENT_MODEL, "left_semi"),
            INSTRUMENT_MODEL,
            **agg_exprs,
        )
        alerts_table.merge(
            with_alert(totals_df.join(thresholds_df, "instrument_id", "left"))
        )

    return start(
        warehouse,
        "error_watch",
        landing,
        landing.stream(warehouse.spark, PREDICTIONS.ddl),
        process_batch,
    )
