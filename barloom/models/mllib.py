"""An MLlib pipeline stage that wraps a feature plan, for use with any other estimator."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from barloom.plans.feature_plan import FeaturePlan
from barloom.schemas import SERIES_KEY


class FeatureStage(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Transformer that applies a feature plan to raw bars. It is saved and loaded with its ``PipelineModel``."""

    steps = Param(
        Params._dummy(), "steps", "the feature plan as JSON", TypeConverters.toString
    )
    keys = Param(
        Params._dummy(),
        "keys",
        "the columns that name a series",
        TypeConverters.toListString,
    )

    def __init__(
        self, plan: FeaturePlan = FeaturePlan(), keys: Sequence[str] = SERIES_KEY
    ) -> None:
        super().__init__()
        self._set(steps=plan.to_json(), keys=list(keys))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return FeaturePlan.from_json(self.getOrDefault(self.steps)).transform(
            dataset, self.getOrDefault(self.keys)
        )
