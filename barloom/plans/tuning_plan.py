"""The search space for per-instrument model tuning, loaded from a file like ``config/tune_models.yaml``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product
from pathlib import Path
from typing import Any

from barloom.features.labels import HOLDOUT_ROWS, VALIDATION_ROWS, Split
from barloom.features.steps import validate_counts
from barloom.models.estimators import make_regressor
from barloom.models.regressor import Regressor
from barloom.plans.feature_plan import FeaturePlan
from barloom.plans.training_plan import DataRange, check_tag
from barloom.sources.configs import build_from_config, read_config


@dataclass(frozen=True)
class TuningPlan:
    """A grid search over the cross product of ``feature_sets`` and ``regressors``, numbered from 1 in that order.

    All candidates start from the output of the ``common`` steps, so they are evaluated on the same days and targets.
    """

    tag: str
    regressors: tuple[Regressor, ...]
    feature_sets: Mapping[str, FeaturePlan]
    common: FeaturePlan = FeaturePlan()
    data: DataRange = field(default_factory=DataRange)
    split: Split = Split(HOLDOUT_ROWS, VALIDATION_ROWS)

    def __post_init__(self) -> None:
        check_tag(self.tag)
        validate_counts([self.split.validation_rows], "The number of validation rows")
        if not self.feature_sets or len(set(map(type, self.regressors))) != 1:
            raise ValueError(
                "A search needs a feature set, and one estimator with at least one choice of parameters"
            )
        for feature_plan in self.feature_sets.values():
            self.common.extended_by(feature_plan)

    @classmethod
    def load(cls, config: str | Path) -> TuningPlan:
        return build_from_config(
            cls._from_config,
            {**read_config(config), "folder": Path(config).parent},
            "tuning",
        )

    @classmethod
    def _from_config(
        cls,
        folder: Path,
        tag: str,
        estimator: str,
        grid: Mapping[str, Sequence[Any]] | None = None,
        feature_sets: Mapping[str, Sequence[Mapping[str, Any]]] | None = None,
        features: str | None = None,
        feature_tag: str | None = None,
        data: Mapping[str, Any] | None = None,
        holdout_rows: int = HOLDOUT_ROWS,
        validation_rows: int = VALIDATION_ROWS,
    ) -> TuningPlan:
        grid = grid or {}
        if not all(isinstance(values, list) for values in grid.values()):
            raise ValueError("The grid must give each parameter a list of values")
        return cls(
            tag,
            tuple(
                make_regressor(estimator, dict(zip(grid, values)))
                for values in product(*grid.values())
            ),
            {
                name: FeaturePlan.from_config(steps or ())
                for name, steps in (feature_sets or {"all": ()}).items()
            },
            (
                FeaturePlan.load(feature_tag or tag, folder / features)
                if features
                else FeaturePlan()
            ),
            build_from_config(DataRange, data, "data"),
            Split(holdout_rows, validation_rows),
        )

    def candidates(self, feature_set: str) -> dict[int, Regressor]:
        """Return a feature set's regressors, keyed by candidate number."""
        return dict(
            enumerate(
                self.regressors,
                1 + list(self.feature_sets).index(feature_set) * len(self.regressors),
            )
        )
