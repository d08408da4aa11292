"""The estimator interface for training one model per key across a large number of keys.

Estimators only implement fitting. They return each model in a format that the registry stores and
:mod:`barloom.models.scoring` can score, so adding an estimator requires no changes to training, tuning or serving.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, replace
from functools import reduce
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barloom.functions.columns import add_columns, aggregate, literal
from barloom.operators.skew import GroupSizes, salted_join

# Model storage formats, as recorded in the registry's ``estimator`` column.
LINEAR = "linear"
FOREST = "forest"
RELATIVE_FOREST = "relative_forest"
NEIGHBOURS = "knn"
PICKLED = "pickled"
RECURRENT = "lstm"
MLLIB = "mllib"


class Regressor(ABC):
    """Base class for estimators. Subclasses are frozen dataclasses of hyperparameters, validated on construction."""

    form: ClassVar[str]

    @abstractmethod
    def fit(self, examples: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Fit one model per key. Return ``intercept`` and ``coefficients`` if it is linear, else ``packed`` parts.

        Each example has a ``date_time`` that is unique within its key, an ``inputs`` array and a ``target``, all
        without nulls. The number of inputs may vary by key. The result must not depend on row order.
        """

    def fit_in_place(self, examples: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Like :meth:`fit`, for examples already partitioned by a subset of the keys. Override to avoid a shuffle."""
        return self.fit(examples, keys)

    @classmethod
    def fit_each(
        cls,
        candidates: Mapping[int, Self],
        trials: DataFrame,
        examples: DataFrame,
        keys: Sequence[str],
    ) -> DataFrame:
        """Fit a model for each key and ``candidate`` ID in ``trials``. Override to share work across candidates."""

        def fit_candidate(candidate_id: int) -> DataFrame:
            df = salted_join(
                examples,
                trials.filter(f"candidate = {candidate_id}").select(*keys),
                keys,
                ["date_time"],
            )
            return add_columns(
                candidates[candidate_id].fit(df, keys), candidate=str(candidate_id)
            )

        return reduce(DataFrame.unionByName, map(fit_candidate, candidates))

    def describe(self) -> str:
        """Return the estimator's class name and hyperparameters as JSON."""
        return json.dumps({"estimator": type(self).__name__, **asdict(self)})

    def as_versions(self, fitted: DataFrame, names_expr: str) -> DataFrame:
        """Add the registry columns to fitted models. ``names_expr`` is SQL for the array of input names."""
        df = add_columns(
            fitted,
            estimator=literal(self.form),
            params=literal(self.describe()),
            input_names=names_expr,
        )
        if self.form != LINEAR:
            return df
        weights_expr = "zip_with(input_names, coefficients, (feature, weight) -> struct(feature, weight))"
        return add_columns(df, weights=weights_expr).drop("coefficients")


def as_matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a 2D array. Null elements become NaN."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def pack_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    keys: Sequence[str],
    serialize_fn: Callable[[pa.Table], bytes],
) -> DataFrame:
    """Return each group's ``keys`` and the model ``part`` built by ``serialize_fn``. Each group must fit in memory."""

    def serialize_group(table: pa.Table) -> pa.Table:
        return table.select(keys)[:1].append_column(
            "part", pa.array([serialize_fn(table)], pa.binary())
        )

    return df.groupBy(*group_cols).applyInArrow(
        serialize_group, df.select(*keys).schema.toNullable().add("part", "binary")
    )


def fit_in_shards(
    examples: DataFrame,
    keys: Sequence[str],
    shard_rows: int,
    fit_fn: Callable[[np.ndarray, np.ndarray], bytes],
) -> DataFrame:
    """Split each key into shards of about ``shard_rows`` examples, and collect their serialized models in ``packed``.

    ``fit_fn`` receives each shard's inputs and targets in time order. Shard assignment depends only on the timestamps.
    """

    def fit_shard(table: pa.Table) -> bytes:
        table = table.sort_by("date_time")
        return fit_fn(as_matrix(table["inputs"]), table["target"].to_numpy())

    group_sizes = replace(GroupSizes.measure(examples, keys), limit=shard_rows)
    shard_keys = [*keys, "_salt"]
    salted_df = group_sizes.salt(examples, ["date_time"]).select(
        *shard_keys, "date_time", "inputs", "target"
    )
    parts = pack_groups(
        group_sizes.repartition(salted_df, *shard_keys),
        shard_keys,
        shard_keys,
        fit_shard,
    )
    return aggregate(
        parts, keys, packed="sort_array(collect_list(struct(_salt, part))).part"
    )
