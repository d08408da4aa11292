"""Loaders for YAML configuration files, including those bundled with the package."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from pathlib import Path
from typing import Any

import yaml
from pyspark.sql import DataFrame, SparkSession

from barloom.schemas import ASSET_CONFIGS


def bundled_config_path(name: str) -> Path:
    """Return the path of a configuration file in ``barloom/config``."""
    return Path(__file__).parent.parent / "config" / f"{name}.yaml"


def read_config(path: str | Path) -> dict[str, Any]:
    document = yaml.safe_load(Path(path).read_text(encoding="utf-8"))
    if not isinstance(document, dict):
        raise ValueError(f"{path} must hold a mapping")
    return document


def read_config_list(path: str | Path, key: str) -> list[dict[str, Any]]:
    """The list of mappings that a file keeps under ``key``."""
    entries = read_config(path).get(key)
    if not isinstance(entries, list) or not all(
        isinstance(entry, dict) for entry in entries
    ):
        raise ValueError(f"{path} must hold a list of mappings under '{key}'")
    return entries


def build_from_config[T](
    factory: Callable[..., T], params: Mapping[str, Any] | None, description: str
) -> T:
    """Call ``factory`` with the configured parameters, raising ``ValueError`` for unknown or mistyped ones."""
    try:
        return factory(**(params or {}))
    except TypeError as error:
        raise ValueError(f"Bad parameters for {description}: {error}") from error


def read_serving_config(spark: SparkSession, path: str | Path) -> DataFrame:
    """Read the ``assets`` list of a YAML file as rows of the asset configuration table, numbered in file order."""
    entries = [
        (
            entry_id,
            asset.get("symbol"),
            list((asset.get("base_models") or {}).items()),
            asset.get("strategy"),
            asset.get("meta_model"),
            (
                None
                if asset.get("threshold_mape") is None
                else float(asset["threshold_mape"])
            ),
        )
        for entry_id, asset in enumerate(read_config_list(path, "assets"), start=1)
    ]
    return spark.createDataFrame(entries, ASSET_CONFIGS.ddl)
