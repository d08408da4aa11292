"""Feature set and hyperparameter search across all instruments at once.

Each candidate is fitted on an instrument's training rows and evaluated on its validation rows. The best candidate,
including its fitted feature steps, is then refitted on both, registered, and tested on the holdout set, which is used
for nothing else. Common steps run once and each feature set's own steps twice, regardless of the number of candidates.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame

from barloom.features.labels import NextCloseLabel
from barloom.features.steps import run_steps
from barloom.functions.columns import add_columns, aggregate, comma_join, literal
from barloom.functions.numbers import rmse
from barloom.models.registry import register_models
from barloom.models.regressor import LINEAR
from barloom.models.scoring import predict, predict_linear
from barloom.models.training import (
    MODEL_OWNER,
    Examples,
    load_series,
    open_range,
    predict_with,
)
from barloom.operators.series import SeriesFrame
from barloom.plans.tuning_plan import TuningPlan
from barloom.schemas import TUNING_RUNS
from barloom.session import materialize, run_concurrently
from barloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class TuningRun:
    """Tuning results: the best models' new registry rows (``versions``) and this run's ``tuning_runs`` rows (``trials``)."""

    versions: DataFrame
    trials: DataFrame


def tune(warehouse: Warehouse, prices: DataFrame, plan: TuningPlan) -> TuningRun:
    """Select, refit and register a model for each instrument with training data. Aliases are not updated.

    The candidate with the lowest validation error is selected; ties go to the first candidate.
    """
    spark, run_id = warehouse.spark, uuid.uuid4().hex
    loaded = load_series(
        warehouse, prices, plan.data, plan.common, *plan.feature_sets.values()
    )
    series = plan.common.split_at_fits()[0].apply(loaded)
    search = _HyperparameterSearch(
        plan, run_steps(series, NextCloseLabel(), plan.split).checkpointed()
    )

    trial_dfs = run_concurrently(
        spark, *(partial(search.judge, name) for name in plan.feature_sets)
    )
    rank = "row_number() OVER (PARTITION BY instrument_id ORDER BY rmse_val NULLS LAST, candidate)"
    trials = materialize(
        add_columns(reduce(DataFrame.union, trial_dfs), is_best=f"{rank} = 1")
    )

    refit_tasks = (
        partial(search.refit, name, trials.filter("is_best"))
        for name in plan.feature_sets
    )
    example_sets, best_models = zip(*run_concurrently(spark, *refit_tasks))
    fits = [fit for examples in example_sets for fit in examples.fits]
    versions = register_models(
        warehouse, reduce(DataFrame.unionByName, best_models), fits
    )

    holdout = reduce(
        DataFrame.union, (examples.rows for examples in example_sets)
    ).filter("split_name = 'holdout'")
    scored = predict_with(plan.regressors[0], holdout, versions, ["model_name"])
    errors = aggregate(
        scored,
        ["instrument_id"],
        is_best="true",
        rmse_holdout=rmse("target", "prediction"),
    )
    runs_table = warehouse.table(TUNING_RUNS)
    runs_table.append(
        add_columns(
            trials.join(errors, ["instrument_id", "is_best"], "left"),
            run_id=literal(run_id),
        )
    )
    return TuningRun(versions, runs_table.read().filter(f"run_id = {literal(run_id)}"))


def tune_on_store(warehouse: Warehouse, plan: TuningPlan) -> TuningRun:
    """Run :func:`tune` on the warehouse's bars, reading only the partitions for the plan's instruments and time range."""
    prices, data = open_range(
        warehouse, plan.data, plan.common, *plan.feature_sets.values()
    )
    return tune(warehouse, prices, replace(plan, data=data))


@dataclass(frozen=True)
class _HyperparameterSearch:
    """Evaluates and refits a plan's candidates. ``labelled`` has the common steps that need no fitting already applied."""

    plan: TuningPlan
    labelled: SeriesFrame

    def judge(self, feature_set: str) -> DataFrame:
        """Fit a feature set's candidates for every instrument and return their validation errors."""
        examples = self._examples(
            feature_set, self.labelled.keep("split_name != 'holdout'")
        )
        explode_candidates = (
            f"explode(array({comma_join(map(str, self.plan.candidates(feature_set)))}))"
        )
        trials = add_columns(
            aggregate(examples.training_rows, MODEL_OWNER, n_train="count(*)"),
            candidate=explode_candidates,
        )
        models = materialize(self._fit(feature_set, examples, trials))
        trial_key = [*MODEL_OWNER, "candidate"]
        validation_rows = examples.rows.filter("split_name = 'validation'")
        if self.plan.regressors[0].form == LINEAR:
            # Rows are already partitioned by instrument, so they join to its candidates without an explode or shuffle.
            scored = predict_linear(
                validation_rows, models, ["instrument_id"], ["date_time"], "candidate"
            )
        else:
            scored = predict(
                add_columns(validation_rows, candidate=explode_candidates),
                models,
                trial_key,
                ["date_time"],
            )
        errors = aggregate(scored, trial_key, rmse_val=rmse("target", "prediction"))
        trial_metadata = models.selectExpr(
            *trial_key, "params", "size(input_names) AS n_inputs"
        ).join(trials, trial_key)
        return add_columns(
            trial_metadata.join(errors, trial_key, "left"),
            feature_set=literal(feature_set),
        )

    def refit(
        self, feature_set: str, best_trials: DataFrame
    ) -> tuple[Examples, DataFrame]:
        """The examples and models of the instruments that a feature set won, trained on their validation rows too."""
        trials = best_trials.filter(f"feature_set = {literal(feature_set)}")
        is_train_or_val = "split_name IN ('train', 'validation')"
        refit_series = self.labelled.add(
            is_train=is_train_or_val,
            split_name=f"IF({is_train_or_val}, 'train', split_name)",
        )
        examples = self._examples(
            feature_set, refit_series.attach(trials.select("instrument_id"))
        )
        return examples, self._fit(feature_set, examples, trials)

    def _examples(self, feature_set: str, series: SeriesFrame) -> Examples:
        applied_steps, remaining_steps = self.plan.common.split_at_fits()
        return Examples.of(
            series,
            self.plan.tag,
            applied_steps,
            remaining_steps.extended_by(self.plan.feature_sets[feature_set]),
        )

    def _fit(
        self, feature_set: str, examples: Examples, trials: DataFrame
    ) -> DataFrame:
        candidates = self.plan.candidates(feature_set)
        regressor = self.plan.regressors[0]
        fitted = regressor.fit_each(
            candidates, trials, examples.training_rows, MODEL_OWNER
        )
        params = comma_join(
            f"{candidate_id}, {literal(candidate.describe())}"
            for candidate_id, candidate in candidates.items()
        )
        return add_columns(
            examples.as_versions(regressor, fitted, feature_set),
            params=f"map({params})[candidate]",
        )
