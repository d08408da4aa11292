"""The model registry: a table of numbered model versions, and aliases that point at them.

There is one model per instrument and tag, so models are stored as rows that are joined and written in bulk, never
loaded individually as objects. A model URI has the form ``models:/NAME``, optionally with ``@ALIAS`` or ``@VERSION``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from barloom.functions.columns import add_columns, aggregate, literal
from barloom.operators.ranking import last_per_key
from barloom.schemas import FEATURE_FITS, MODEL_ALIASES, MODEL_VERSIONS
from barloom.sources.warehouse import Warehouse

MODEL_URI_PREFIX = "models:/"
DEFAULT_ALIAS = "Production"
MODEL_KEY = ("model_name", "model_version")


def model_uri_expr(name_expr: str, alias: str = DEFAULT_ALIAS) -> str:
    """Return a SQL expression that builds the model URI for a name and alias."""
    return f"concat('{MODEL_URI_PREFIX}', {name_expr}, '@', {literal(alias)})"


@dataclass(frozen=True)
class Registry:
    """A read-only view of the registry.

    ``moved_aliases`` overrides the aliases stored with each version. ``fits`` holds the fitted feature step parameters.
    """

    versions: DataFrame
    moved_aliases: DataFrame | None = None
    fits: DataFrame | None = None

    @classmethod
    def open(cls, warehouse: Warehouse) -> Registry:
        # Read aliases, then versions, then fits. Each only references rows that were committed before it.
        moved_aliases = warehouse.read(MODEL_ALIASES)
        return cls(
            warehouse.read(MODEL_VERSIONS), moved_aliases, warehouse.read(FEATURE_FITS)
        )

    def resolve(self, uris_df: DataFrame) -> DataFrame:
        """Resolve each ``uri`` to a ``model_name`` and ``model_version``. The version is null if there is no match."""
        split_df = add_columns(uris_df, _parts="split(uri, '@', 2)")
        alias = f"coalesce(nullif(get(_parts, 1), ''), '{DEFAULT_ALIAS}')"
        parsed_df = add_columns(
            split_df,
            model_name=f"rtrim('/', replace(_parts[0], '{MODEL_URI_PREFIX}', ''))",
            _selector=rf"""IF({alias} RLIKE r'^[0-9]+\z',
                concat('#', try_cast({alias} AS BIGINT)), concat('@', {alias}))""",
        )
        return parsed_df.join(
            self._selectors(), ["model_name", "_selector"], "left"
        ).drop("_parts", "_selector")

    def aliased(self, alias: str) -> DataFrame:
        """Return the ``model_name`` and ``model_version`` of every version that ``alias`` points at."""
        return (
            self._selectors()
            .filter(f"_selector = {literal('@' + alias)}")
            .select(*MODEL_KEY)
        )

    def _selectors(self) -> DataFrame:
        """Build a lookup table from each model's ``#number`` and ``@alias`` selectors to their versions."""
        selectors_expr = "array_append(transform(aliases, alias -> concat('@', alias)), concat('#', model_version))"
        selectors = self.versions.selectExpr(
            *MODEL_KEY, f"explode({selectors_expr}) AS _selector", "false AS _moved"
        )
        if self.moved_aliases is not None:
            selectors = selectors.union(
                self.moved_aliases.selectExpr(*MODEL_KEY, "concat('@', alias)", "true")
            )
        return last_per_key(
            selectors, ["model_name", "_selector"], ["_moved", "model_version"]
        ).drop("_moved")


def register_models(
    warehouse: Warehouse, models: DataFrame, fits: Sequence[DataFrame] = ()
) -> DataFrame:
    """Register each model as the next version of its ``model_name`` in a single write, and return the stored rows.

    The feature step ``fits`` are written first, so a version never references missing fits.
    """
    if fits:
        warehouse.table(FEATURE_FITS).append(reduce(DataFrame.unionByName, fits))
    table = warehouse.table(MODEL_VERSIONS)
    with table.lock:
        existing_versions = table.read()
        latest_versions = aggregate(
            existing_versions, ["model_name"], model_version="max(model_version)"
        )
        table.append(
            add_columns(
                table.conform(models)
                .drop("model_version")
                .join(latest_versions, "model_name", "left"),
                model_version="coalesce(model_version, 0) + 1",
                aliases="array()",
                intercept="coalesce(intercept, 0)",
                weights="coalesce(weights, array())",
                nodes="coalesce(nodes, array())",
                params="coalesce(params, '{}')",
            )
        )
        return table.read().join(existing_versions, list(MODEL_KEY), "left_anti")


def set_alias(
    warehouse: Warehouse, versions: DataFrame, alias: str = DEFAULT_ALIAS
) -> None:
    """Point an alias at the given versions, one per model name. Unregistered versions are ignored."""
    registered = versions.select(*MODEL_KEY).join(
        warehouse.read(MODEL_VERSIONS), list(MODEL_KEY), "left_semi"
    )
    warehouse.table(MODEL_ALIASES).merge(add_columns(registered, alias=literal(alias)))
