"""Validation of the serving configuration, and routing of each symbol to its entry, models and strategy."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barloom.functions.columns import add_columns, aggregate, string_literals
from barloom.functions.numbers import double
from barloom.operators.ranking import last_per_key

STRATEGIES = ("single", "mean", "median", "meta")
DEFAULT_STRATEGY = "mean"
DEFAULT_THRESHOLD = 0.1
# Slot reserved for the meta model. Base models use slots 0, 1, ... in their listed order.
META_SLOT = -1

# The MAPE above which an asset's forecasts raise an alert.
THRESHOLD = f"IF(threshold_mape > 0 AND NOT isnan(threshold_mape), threshold_mape, {double(DEFAULT_THRESHOLD)})"


def _validate_entries(configs: DataFrame) -> DataFrame:
    entries = add_columns(
        configs,
        symbol="upper(symbol)",
        strategy=f"coalesce(strategy, '{DEFAULT_STRATEGY}')",
        n_models="coalesce(array_size(base_models), 0)",
    )
    return add_columns(
        entries,
        problem=f"""CASE
            WHEN symbol IS NULL THEN 'bad_symbol'
            WHEN n_models = 0 OR exists(base_models, model -> model.tag IS NULL OR model.uri IS NULL) THEN 'bad_models'
            WHEN strategy NOT IN ({string_literals(STRATEGIES)}) THEN 'bad_strategy'
            WHEN strategy = 'meta' AND coalesce(meta_model, '') = '' THEN 'no_meta_model'
        END""",
    )


def active_entries(configs: DataFrame) -> DataFrame:
    """Return the last valid entry for each upper-cased symbol, with a null strategy set to the default."""
    return last_per_key(
        _validate_entries(configs).filter("problem IS NULL"), ["symbol"], ["entry_id"]
    ).drop("problem")


def invalid_entries(configs: DataFrame) -> DataFrame:
    """Return the entries that fail validation, with the reason in ``problem``."""
    return _validate_entries(configs).filter("problem IS NOT NULL")


def entry_statuses(configs: DataFrame) -> DataFrame:
    """Return each entry's ``status``: ``active``, ``superseded`` by a later valid entry, or its validation error."""
    entries = _validate_entries(configs)
    active_ids = aggregate(
        entries.filter("problem IS NULL"), ["symbol"], entry_id="max(entry_id)"
    )
    flagged = entries.join(
        active_ids.selectExpr("entry_id", "'active' AS status"), "entry_id", "left"
    )
    status = "coalesce(problem, status, 'superseded') AS status"
    return flagged.selectExpr("entry_id", "symbol", "strategy", "n_models", status)


def model_addresses(entries: DataFrame) -> DataFrame:
    """Explode entries into one row per referenced model, adding the model's ``slot``, ``tag`` and ``uri``."""
    base = "transform(base_models, (model, place) -> struct(place AS slot, model.tag AS tag, model.uri AS uri))"
    meta = f"array(struct({META_SLOT} AS slot, string(NULL) AS tag, meta_model AS uri))"
    return entries.selectExpr(
        "*",
        f"inline(concat(coalesce({base}, array()), IF(meta_model != '', {meta}, array())))",
    )
