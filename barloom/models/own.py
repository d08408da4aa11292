"""Custom in-memory regressors: any class with ``fit(inputs, targets)`` and ``predict(inputs)`` on numpy arrays.

Fitted models are stored as pickles, which can execute arbitrary code when loaded, so only serve a trusted registry.
"""

from __future__ import annotations

import pickle
import sys
import sysconfig
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pkgutil import resolve_name
from typing import Any

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from barloom.features.steps import validate_counts
from barloom.models.regressor import PICKLED, Regressor, fit_in_shards
from barloom.sources.configs import build_from_config


def load_class(path: str) -> type:
    """Import the class at ``package.module.Name``.

    If its module is not installed, it is pickled by value so that its code ships with tasks and stored models.
    """
    try:
        cls = resolve_name(path)
    except (ImportError, AttributeError, ValueError) as error:
        raise ValueError(f"Unknown estimator {path!r}: {error}") from error
    if not isinstance(cls, type):
        raise ValueError(f"Unknown estimator {path!r}: it is not a class")
    module = sys.modules[cls.__module__]
    lib_dirs = tuple(map(sysconfig.get_path, ("stdlib", "purelib", "platlib")))
    if (
        module_file := getattr(module, "__file__", None)
    ) and not module_file.startswith(lib_dirs):
        cloudpickle.register_pickle_by_value(module)
    return cls


@dataclass(frozen=True)
class CustomRegressor(Regressor):
    """Wraps the estimator class at ``path``, instantiated with ``params``.

    Each fit receives at most about ``rows_per_fit`` examples, which bounds task memory. Larger keys are split into
    random shards with one model each, and their predictions are averaged (Breiman 1999, "pasting").
    """

    path: str
    params: Mapping[str, Any] = field(default_factory=dict)
    rows_per_fit: int = 500_000
    form = PICKLED

    def __post_init__(self) -> None:
        validate_counts([self.rows_per_fit], "rows_per_fit")
        estimator_cls = load_class(self.path)
        if not all(
            callable(getattr(estimator_cls, method, None))
            for method in ("fit", "predict")
        ):
            raise ValueError(
                f"Unknown estimator {self.path!r}: it cannot both fit and predict"
            )
        build_from_config(estimator_cls, self.params, self.path)

    def fit(self, examples: DataFrame, keys: Sequence[str]) -> DataFrame:
        estimator_cls = load_class(self.path)
        params = self.params

        def fit_and_serialize(inputs: np.ndarray, targets: np.ndarray) -> bytes:
            model = estimator_cls(**params)
            model.fit(inputs.copy(), targets.copy())
            return cloudpickle.dumps(model)

        return fit_in_shards(examples, keys, self.rows_per_fit, fit_and_serialize)


def predict_pickled(parts: Sequence[bytes], inputs: np.ndarray) -> np.ndarray:
    return np.mean(
        [
            np.reshape(pickle.loads(part).predict(inputs.copy()), len(inputs))
            for part in parts
        ],
        axis=0,
    )
