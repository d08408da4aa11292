"""Promotion of staged model versions that outperform production on their assets' latest bars."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barloom.features.labels import HOLDOUT_ROWS, NextCloseLabel
from barloom.features.steps import run_steps
from barloom.functions.columns import add_columns, aggregate, comma_join
from barloom.functions.intervals import DAILY, IS_DAILY
from barloom.functions.numbers import double, mape
from barloom.models.registry import MODEL_URI_PREFIX, DEFAULT_ALIAS, Registry, set_alias
from barloom.models.scoring import raise_on_scoring_error
from barloom.operators.pruning import with_time_range
from barloom.operators.skew import salted_join
from barloom.schemas import ASSET_CONFIGS, INSTRUMENTS
from barloom.serving.ensembles import Ensembles
from barloom.serving.history import daily_history
from barloom.serving.routing import META_SLOT, active_entries, model_addresses
from barloom.session import materialize
from barloom.sources.warehouse import Warehouse

STAGING_ALIAS = "Staging"
# The staging-to-production error ratio must be below this, so that rounding noise cannot trigger a promotion.
MAX_ERROR_RATIO = 0.999999

_ROLES = ("production", "staging")


def promote(
    warehouse: Warehouse, n_bars: int = HOLDOUT_ROWS, max_ratio: float = MAX_ERROR_RATIO
) -> DataFrame:
    """Promote the staged model versions that have a lower MAPE than their production versions.

    Both versions are evaluated on the last ``n_bars`` labelled daily bars of every asset that the model serves, and
    all production aliases are updated in a single step. Returns one row per model whose two aliases point to
    different versions, with both versions, ``n_scored``, both errors and a ``promoted`` flag.
    """
    registry = Registry.open(warehouse)
    production = registry.aliased(DEFAULT_ALIAS).toDF(
        "model_name", "production_version"
    )
    staging = registry.aliased(STAGING_ALIAS).toDF("model_name", "staging_version")
    candidates = materialize(
        production.join(staging, "model_name").filter(
            "production_version != staging_version"
        )
    )
    comparison = add_columns(
        candidates.join(
            _compute_model_errors(
                warehouse,
                _build_comparison_ensembles(warehouse, registry, candidates),
                n_bars,
            ),
            "model_name",
            "left",
        ),
        n_scored="coalesce(n_scored, 0)",
        promoted=f"coalesce(mape_staging < {double(max_ratio)} * mape_production, false)",
    )
    report = materialize(comparison)
    set_alias(
        warehouse,
        report.filter("promoted").selectExpr(
            "model_name", "staging_version AS model_version"
        ),
    )
    return report


def _build_comparison_ensembles(
    warehouse: Warehouse, registry: Registry, candidates: DataFrame
) -> Ensembles:
    """Build one ensemble per asset with both versions of each candidate model that the asset uses.

    Production versions take the even slots and staging versions the odd ones. The tag is the model name.
    """
    addresses = model_addresses(active_entries(warehouse.read(ASSET_CONFIGS))).filter(
        f"slot != {META_SLOT}"
    )
    asset_models = materialize(
        registry.resolve(addresses).select("symbol", "model_name").distinct()
    )
    version_pair = comma_join(
        f"struct(model_name AS tag, concat('{MODEL_URI_PREFIX}', model_name, '@', {role}_version) AS uri)"
        for role in _ROLES
    )
    asset_candidates = salted_join(asset_models, candidates, ["model_name"], ["symbol"])
    entries = aggregate(
        asset_candidates,
        ["symbol"],
        base_models=f"flatten(sort_array(collect_list(array({version_pair}))))",
    )
    configs = add_columns(
        entries, entry_id="0L", strategy="string(NULL)", meta_model="string(NULL)"
    )
    return Ensembles.load(configs, registry)


def _compute_model_errors(
    warehouse: Warehouse, ensembles: Ensembles, n_bars: int
) -> DataFrame:
    assets = materialize(ensembles.assets_of(warehouse.read(INSTRUMENTS)))
    bar_keys = ["instrument_id", "date_time"]
    market = ensembles.open_store(warehouse, with_time_range(assets, DAILY)).filter(
        IS_DAILY
    )
    history = daily_history(
        salted_join(
            market, assets.select("instrument_id"), ["instrument_id"], ["date_time"]
        )
    )
    scores = aggregate(
        raise_on_scoring_error(
            ensembles.score(history, assets, market, wanted=f"n_later <= {n_bars}")
        ),
        [*bar_keys, "tag"],
        **{
            role: f"max(IF(slot % 2 = {parity}, prediction, NULL))"
            for parity, role in enumerate(_ROLES)
        },
    )
    actuals = (
        run_steps(history, NextCloseLabel("actual"))
        .numbered()
        .keep(f"_remaining <= {n_bars}")
    )
    scored = (
        scores.join(actuals.feature_rows(["actual"]), bar_keys)
        .dropna()
        .withColumnRenamed("tag", "model_name")
    )
    error_exprs = {f"mape_{role}": mape("actual", role) for role in _ROLES}
    return aggregate(scored, ["model_name"], n_scored="count(*)", **error_exprs)
