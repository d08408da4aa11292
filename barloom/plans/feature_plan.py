"""The ordered feature engineering steps for one model type, loaded from a configuration file.

The file lists ``steps``, each with a ``name``, optional ``params`` and an optional ``when`` list of the model tags
it applies to. The name ``branch`` is an alias for the tag's model-specific final step. See ``config/features.yaml``.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import takewhile
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from barloom.features.cleaning import CleanBars
from barloom.features.indicators import Indicators
from barloom.features.labels import HoldoutSplit
from barloom.features.market import MarketContext
from barloom.features.rolling import Lags, Regime, RollingStats
from barloom.features.scaling import FittedStep, PrincipalComponents, Scale
from barloom.features.shaping import (
    PriceAnchor,
    HandleNulls,
    Difference,
    DowncastFeatures,
    ServingSequences,
    RelativeToClose,
    SelectFeatures,
    TrainingSequences,
)
from barloom.features.steps import (
    Step,
    series_from_table,
    validate_choices,
    input_vector_expr,
    run_steps,
)
from barloom.functions.columns import add_columns, literal
from barloom.operators.series import SeriesFrame
from barloom.schemas import SERIES_KEY
from barloom.sources.configs import (
    build_from_config,
    read_config_list,
    bundled_config_path,
)

STEP_TYPES: dict[str, type[Step]] = {
    "core": CleanBars,
    "tech_indicators": Indicators,
    "rolling_stats": RollingStats,
    "lag_features": Lags,
    "regime": Regime,
    "market": MarketContext,
    "select": SelectFeatures,
    "holdout": HoldoutSplit,
    "scaler": Scale,
    "pca": PrincipalComponents,
    "relative": RelativeToClose,
    "downcast": DowncastFeatures,
    "anchor": PriceAnchor,
    "recent_rows": ServingSequences,
    "arima_branch": Difference,
    "tree_branch": HandleNulls,
    "lstm_branch": TrainingSequences,
}
# Maps each model tag to the step that the ``branch`` alias resolves to.
BRANCHES = {
    "arima": "arima_branch",
    "rf": "tree_branch",
    "tree": "tree_branch",
    "xgb": "tree_branch",
    "lstm": "lstm_branch",
}

_STEP_NAMES = {step_type: name for name, step_type in STEP_TYPES.items()}


@dataclass(frozen=True)
class FeaturePlan:
    """A validated sequence of feature steps. An empty plan yields the raw bar values."""

    steps: tuple[Step, ...] = ()

    @classmethod
    def load(cls, tag: str, config: str | Path | None = None) -> FeaturePlan:
        """Load the plan for a model tag from a config file, defaulting to the bundled one."""
        return cls.from_config(
            read_config_list(config or bundled_config_path("features"), "steps"), tag
        )

    @classmethod
    def from_config(
        cls, entries: Sequence[Mapping[str, Any]], tag: str = "tree"
    ) -> FeaturePlan:
        """Build the plan for a model tag from a list of step entries in the config file format."""
        validate_choices([tag], BRANCHES, "model tag")
        aliases = {"branch": BRANCHES[tag]} | {
            f"{model_tag}_branch": branch for model_tag, branch in BRANCHES.items()
        }
        selected = []
        for entry in entries:
            validate_choices(entry, ("name", "params", "when"), "step settings")
            name = aliases.get(entry.get("name"), entry.get("name"))
            validate_choices([name], STEP_TYPES, "steps")
            if not isinstance(tags := entry.get("when", [tag]), list):
                raise ValueError(f"'when' of step {name} must be a list of model tags")
            if tag in tags:
                selected.append((name, entry.get("params")))
        return cls._from_entries(selected)

    @classmethod
    def from_json(cls, text: str) -> FeaturePlan:
        return cls._from_entries(json.loads(text))

    @classmethod
    def _from_entries(
        cls, entries: Sequence[tuple[str, Mapping[str, Any] | None]]
    ) -> FeaturePlan:
        validate_choices((name for name, _ in entries), STEP_TYPES, "steps")
        if duplicates := [
            name
            for name, count in Counter(name for name, _ in entries).items()
            if count > 1
        ]:
            raise ValueError(f"Repeated steps {duplicates}")
        return cls(
            tuple(
                build_from_config(STEP_TYPES[name], params, f"step {name}")
                for name, params in entries
            )
        )

    def to_json(self) -> str:
        """Serialize all steps and parameters, so a saved model is unaffected by later default or config changes."""
        return json.dumps(
            [(_STEP_NAMES[type(step)], asdict(step)) for step in self.steps]
        )

    @property
    def back(self) -> int:
        """The total lookback of all steps, in rows."""
        return sum(step.back for step in self.steps)

    @property
    def needs_market(self) -> bool:
        return any(isinstance(step, MarketContext) for step in self.steps)

    def split_at_fits(self) -> tuple[FeaturePlan, FeaturePlan]:
        """Split before the first fitted step. The first part produces the same rows for all models using this plan."""
        head = tuple(
            takewhile(lambda step: not isinstance(step, FittedStep), self.steps)
        )
        return FeaturePlan(head), FeaturePlan(self.steps[len(head) :])

    def then(self, *steps: Step) -> FeaturePlan:
        return FeaturePlan((*self.steps, *steps))

    def extended_by(self, other: FeaturePlan) -> FeaturePlan:
        """Concatenate two plans, raising ``ValueError`` on duplicate steps."""
        return FeaturePlan.from_json(self.then(*other.steps).to_json())

    def apply(self, series: SeriesFrame) -> SeriesFrame:
        return run_steps(series, *self.steps)

    def fit(
        self, series: SeriesFrame, fit_id: str
    ) -> tuple[SeriesFrame, list[DataFrame]]:
        """Like :meth:`apply`, but also return each fitted step's learned parameters as ``feature_fits`` rows."""
        head, tail = self.split_at_fits()
        series = head.apply(series)
        if not tail.steps:
            return series, []
        step, *remaining_steps = tail.steps
        series, params_df = step.fit(series)
        series, fit_dfs = FeaturePlan(tuple(remaining_steps)).fit(series, fit_id)
        return series, [
            add_columns(
                params_df, fit_id=literal(fit_id), step=literal(_STEP_NAMES[type(step)])
            ),
            *fit_dfs,
        ]

    def reapply(
        self, series: SeriesFrame, fit_refs_df: DataFrame, fits_df: DataFrame
    ) -> SeriesFrame:
        """Like :meth:`apply`, but use saved parameters instead of refitting.

        ``fit_refs_df`` maps each series' keys to the ``fit_id`` and ``fit_series`` of its rows in ``fits_df``. Series
        with no matching rows are dropped.
        """
        head, tail = self.split_at_fits()
        series = head.apply(series)
        if not tail.steps:
            return series
        step, *remaining_steps = tail.steps
        series_expr = "''" if step.is_pooled else "fit_series"
        fit_keys_df = fit_refs_df.selectExpr(
            *series.keys, "fit_id", f"{series_expr} AS series"
        )
        params_df = fit_keys_df.join(
            fits_df.filter(f"step = {literal(_STEP_NAMES[type(step)])}"),
            ["fit_id", "series"],
        )
        series = step.use(
            series.attach(params_df.selectExpr(*series.keys, "learned AS _learned"))
        ).drop("_learned")
        return FeaturePlan(tuple(remaining_steps)).reapply(series, fit_refs_df, fits_df)

    def inputs(self, series: SeriesFrame) -> str:
        """Return SQL for the model input array of a row after all steps have been applied."""
        return (
            self.steps[-1].inputs(series)
            if self.steps
            else input_vector_expr(series.features)
        )

    def transform(
        self, bars_df: DataFrame, keys: Sequence[str] = SERIES_KEY
    ) -> DataFrame:
        """Run the plan on any table of bars. Numeric columns are features, and all others pass through."""
        time_zone = next(
            (step.tz for step in self.steps if isinstance(step, CleanBars)), None
        )
        return self.apply(series_from_table(bars_df, keys, time_zone or "UTC")).result()
