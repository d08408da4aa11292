"""Batch inference with many stored models.

Each row has an ``inputs`` array. Its model has the registry columns plus ``offered``, the feature names of that array,
which defaults to the model's ``input_names``. The registry's ``estimator`` column determines the model type:

``linear``
    The intercept plus the weighted sum of the inputs.
``forest``
    The mean leaf value across trees. Traversal starts at node 0 and goes left when an input is at most the threshold.
``relative_forest``
    ``close + price_unit * forest``: a forest that predicts the price change, so it applies to any instrument.
``knn``, ``pickled``, ``lstm``
    Scored from the model's ``packed`` parts by the matching function in :data:`PREDICTORS`.
``mllib``
    A saved ``PipelineModel`` that matches none of the types above; see :mod:`barloom.models.export`.

The prediction is null if the row has no model or no inputs, or if an input that the model uses is null. If a locally
registered version cannot be loaded or scored, its rows get a ``refusal`` error struct with the ``version`` and
``reason``. Versions imported from another registry, which have no ``params``, are scored on a best-effort basis: an
unknown estimator or an unavailable input yields a null prediction instead of an error.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr
from pyspark.sql.types import StructType

from barloom.functions.columns import (
    add_columns,
    aggregate,
    comma_join,
    literal,
    string_literals,
)
from barloom.models.neighbours import mean_of_nearest
from barloom.models.network import predict_sequences
from barloom.models.own import predict_pickled
from barloom.models.regressor import (
    FOREST,
    LINEAR,
    MLLIB,
    NEIGHBOURS,
    PICKLED,
    RECURRENT,
    RELATIVE_FOREST,
    as_matrix,
)
from barloom.models.trees import predict_forest, walk_packed
from barloom.operators.skew import GroupSizes
from barloom.schemas import MODEL_VERSIONS
from barloom.session import BROADCAST_ROWS

# Prediction function for each estimator scored in Python. Each takes a model's packed parts and its feature matrix.
PREDICTORS = {
    FOREST: walk_packed,
    RELATIVE_FOREST: walk_packed,
    NEIGHBOURS: mean_of_nearest,
    PICKLED: predict_pickled,
    RECURRENT: predict_sequences,
}
IS_REGISTERED = "params IS NOT NULL"
IS_KNOWN_ESTIMATOR = f"estimator IN ({string_literals([LINEAR, MLLIB, *PREDICTORS])})"
SAVED_PATH = "get_json_object(params, '$.path')"
PIPELINE_PATH = f"IF(estimator = '{MLLIB}', {SAVED_PATH}, NULL)"

# Approximate number of rows per scoring batch. Each batch belongs to one model.
BATCH_ROWS = 8192
# A wide row, such as a sequence, counts as one row per this many inputs, which keeps a batch within about 2 MB.
_INPUTS_PER_ROW = 16

_PYTHON_ROUTE = "python"
_MISSING_INPUTS = "array_except(input_names, offered)"
_ERROR_REASON = f"""CASE WHEN NOT {IS_REGISTERED} THEN NULL
    WHEN ({IS_KNOWN_ESTIMATOR}) IS NOT TRUE THEN concat_ws(' ', 'unknown estimator', estimator)
    WHEN reason IS NOT NULL THEN reason
    WHEN array_size({_MISSING_INPUTS}) > 0 THEN 'nothing supplies its inputs ' || array_join({_MISSING_INPUTS}, ', ') END"""


def linear_terms_expr(offered: str) -> str:
    """Build SQL for a model's intercept and weights, indexed by position in ``offered``; null for non-linear models."""
    index_expr = f"IF(get({offered}, own) = named.feature, own, int(array_position({offered}, named.feature)) - 1)"
    terms = f"transform(weights, (named, own) -> struct({index_expr} AS place, named.weight AS weight))"
    return f"IF(estimator = '{LINEAR}', struct(intercept, {terms} AS terms), NULL)"


def linear_prediction_expr(model: str, inputs: str) -> str:
    """Build SQL that applies a :func:`linear_terms_expr` struct to an array of inputs."""
    add_term = f"(total, term) -> total + term.weight * get({inputs}, term.place)"
    total = f"aggregate({model}.terms, {model}.intercept, {add_term})"
    return f"IF({inputs} IS NULL, NULL, {total})"


def raise_on_scoring_error(scored: DataFrame) -> DataFrame:
    """Drop the ``refusal`` column. Evaluating ``prediction`` fails, naming the model version, if a row has an error."""
    raise_expr = "raise_error(concat('The model version ', refusal.version, ' is refused: ', refusal.reason))"
    return add_columns(
        scored, prediction=f"IF(refusal IS NULL, prediction, {raise_expr})"
    ).drop("refusal")


def predict_linear(
    rows: DataFrame,
    models: DataFrame,
    on: Sequence[str],
    row_id: Sequence[str],
    *model_id_cols: str,
) -> DataFrame:
    """Score rows like :func:`predict`, assuming that all models are linear.

    A join key may match several models, identified by ``model_id_cols``. Each model then scores every row of that key.
    """
    return raise_on_scoring_error(
        _apply_linear(
            rows,
            route_models(models),
            GroupSizes.measure(rows, on),
            row_id,
            *model_id_cols,
        )
    )


def predict(
    rows: DataFrame,
    models: DataFrame,
    on: Sequence[str],
    row_id: Sequence[str],
    in_place: bool = False,
) -> DataFrame:
    """Score rows like :func:`predict_with_error_capture`, but fail the job on a scoring error."""
    return raise_on_scoring_error(
        predict_with_error_capture(
            rows, route_models(models), on, row_id, in_place=in_place
        )
    )


def predict_with_error_capture(
    rows: DataFrame,
    models: DataFrame,
    on: Sequence[str],
    row_id: Sequence[str],
    pipeline_paths: Sequence[str] = (),
    in_place: bool = False,
) -> DataFrame:
    """Join rows to their models by ``on`` and replace ``inputs`` with ``prediction`` and ``refusal``.

    Linear models are evaluated in SQL. Rows scored in Python are batched per model, across series, so a model is
    transferred and deserialized once per batch. If a model's rows exceed one batch, they are salted by a hash of
    ``row_id`` and spread across tasks. ``rows`` is scanned several times.

    ``models`` must come from :func:`route_models`, and each of its ``pipeline_paths`` is loaded once. If ``rows`` is
    already partitioned by ``on``, ``in_place`` skips the repartition, provided each model's rows fit in one batch.
    """
    load_per_key = aggregate(
        rows, on, _load=f"sum(greatest(array_size(inputs) DIV {_INPUTS_PER_ROW}, 1))"
    )
    groups = GroupSizes.of(load_per_key, on, "_load", BATCH_ROWS)
    sql_rows, python_rows = _split_by_keys(
        rows, models.where(f"_route = '{_PYTHON_ROUTE}'").select(*on)
    )
    scored_dfs = [
        _apply_linear(sql_rows, models, groups, row_id),
        _apply_in_python(python_rows, models, groups, row_id, in_place),
    ]
    return reduce(
        DataFrame.unionByName,
        scored_dfs
        + [_apply_mllib(rows, models, groups, row_id, path) for path in pipeline_paths],
    )


def route_models(models: DataFrame, pipeline_paths: Sequence[str] = ()) -> DataFrame:
    """Add each model's ``_route`` (null for SQL) and ``_places`` (its input indices, null if already in order).

    ``pipeline_paths`` lists the MLlib models in use. Callers can flag a model that is already known to be unscorable
    by setting its ``reason`` column.
    """
    existing_cols = set(models.columns)
    expected_schema = StructType.fromDDL(f"{MODEL_VERSIONS.ddl}, reason string")
    missing_cols = {
        field.name: f"CAST(NULL AS {field.dataType.simpleString()})"
        for field in expected_schema
        if field.name not in existing_cols
    }
    models = add_columns(
        models,
        **missing_cols,
        **({} if "offered" in existing_cols else {"offered": "input_names"}),
    )
    is_loaded = f"{PIPELINE_PATH} IN ({string_literals(pipeline_paths) or 'NULL'})"
    pipeline_error = f"IF(estimator = '{MLLIB}' AND {IS_REGISTERED} AND ({is_loaded}) IS NOT TRUE, 'no saved pipeline', NULL)"
    uses_python = f"estimator IN ({string_literals(PREDICTORS)})"
    return add_columns(
        add_columns(models, reason=f"coalesce({_ERROR_REASON}, {pipeline_error})"),
        _version="concat_ws('@', model_name, model_version)",
        _route=f"IF(reason IS NULL, IF({uses_python}, '{_PYTHON_ROUTE}', {PIPELINE_PATH}), NULL)",
        _places="IF(input_names = offered, NULL, transform(input_names, n -> int(array_position(offered, n)) - 1))",
    )


def transform_inputs(pipeline: PipelineModel, rows: DataFrame) -> DataFrame:
    """Replace ``inputs`` with an MLlib model's ``prediction``, which is null if any input is null."""
    feature_vector = array_to_vector(
        expr("transform(inputs, value -> coalesce(value, 0))")
    )
    scored = pipeline.transform(rows.withColumn("features", feature_vector))
    has_null_input = "exists(inputs, value -> value IS NULL)"
    return add_columns(
        scored, prediction=f"IF({has_null_input}, NULL, prediction)"
    ).drop("inputs", "features")


def _split_by_keys(rows: DataFrame, keys: DataFrame) -> list[DataFrame]:
    """Split into unmatched and matched rows without a shuffle; return all rows twice if ``keys`` is too big to broadcast."""
    if keys.count() > BROADCAST_ROWS.of(rows.sparkSession):
        return [rows, rows]
    return [
        rows.join(broadcast(keys), keys.columns, how)
        for how in ("left_anti", "left_semi")
    ]


def _scoring_error_expr(reason: str) -> str:
    return f"IF({reason} IS NULL, NULL, struct(_version AS version, string({reason}) AS reason))"


def _apply_linear(
    rows: DataFrame,
    models: DataFrame,
    groups: GroupSizes,
    row_id: Sequence[str],
    *model_id_cols: str,
) -> DataFrame:
    """Score rows with a linear model. Rows with a missing or unscorable model get a null prediction."""
    terms = models.selectExpr(
        *groups.keys,
        *model_id_cols,
        "_route",
        f"{_scoring_error_expr('reason')} AS refusal",
        f"{linear_terms_expr('offered')} AS _linear",
    )
    joined = groups.join(rows, terms, row_id, "left").where("_route IS NULL")
    prediction = (
        f"IF(refusal IS NULL, {linear_prediction_expr('_linear', 'inputs')}, NULL)"
    )
    return add_columns(joined, prediction=prediction).drop(
        "inputs", "_route", "_linear"
    )


def _apply_mllib(
    rows: DataFrame,
    models: DataFrame,
    groups: GroupSizes,
    row_id: Sequence[str],
    path: str,
) -> DataFrame:
    pipeline_models = models.where(f"_route = {literal(path)}").select(
        *groups.keys, "_version", "_places"
    )
    joined = groups.join(rows, pipeline_models, row_id)
    try:
        pipeline = PipelineModel.load(path)
    except (PySparkException, Py4JJavaError) as error:
        reason = literal(f"its pipeline cannot be loaded: {str(error).splitlines()[0]}")
        scored = add_columns(
            joined, prediction="double(NULL)", refusal=_scoring_error_expr(reason)
        )
    else:
        selected_inputs = "coalesce(transform(_places, place -> inputs[place]), inputs)"
        scored = transform_inputs(
            pipeline,
            add_columns(
                joined, inputs=selected_inputs, refusal=_scoring_error_expr("NULL")
            ),
        )
    return scored.drop("inputs", "_version", "_places")


def _apply_in_python(
    rows: DataFrame,
    models: DataFrame,
    groups: GroupSizes,
    row_id: Sequence[str],
    in_place: bool,
) -> DataFrame:
    on = groups.keys
    model_cols = ("estimator", "packed", "nodes", "offered", "_places")
    non_key_cols = [name for name in rows.columns if name not in on]
    python_models = models.where(f"_route = '{_PYTHON_ROUTE}'")
    batch_models = python_models.selectExpr(
        *on, *model_cols, "_version", f"{IS_REGISTERED} AS _is_ours"
    )
    batch_key = list(on)
    if groups.is_skewed or not in_place:
        batch_models = groups.replicate(batch_models).drop("_salts")
        batch_key = [*on, "_salt"]
        rows = groups.repartition(groups.salt(rows, row_id), *batch_key, cost=8)
    batches = aggregate(
        rows, batch_key, _rows=f"collect_list(struct({comma_join(non_key_cols)}))"
    ).join(batch_models, batch_key)
    score_udf = arrow_udf(_score_batches, "results array<double>, reason string")
    scored_batches = batches.withColumn(
        "_scored", score_udf(*model_cols, "_rows.inputs")
    ).selectExpr(
        *on,
        "estimator",
        f"{_scoring_error_expr('IF(_is_ours, _scored.reason, NULL)')} AS refusal",
        *(
            f"int(array_position(offered, '{name}')) - 1 AS _{name}"
            for name in ("close", "price_unit")
        ),
        "arrays_zip(_rows, _scored.results) AS _pairs",
    )
    absolute_price = (
        "get(_row.inputs, _close) + get(_row.inputs, _price_unit) * _result"
    )
    # Batches are never empty. Plain inline would add an emptiness filter that runs the UDF twice per batch.
    return scored_batches.selectExpr(
        "*", "inline_outer(_pairs) AS (_row, _result)"
    ).selectExpr(
        *on,
        *(f"_row.{name}" for name in non_key_cols if name != "inputs"),
        f"IF(estimator = '{RELATIVE_FOREST}', {absolute_price}, _result) AS prediction",
        "refusal",
    )


def _score_batches(
    forms: pa.Array,
    packs: pa.Array,
    nodes: pa.Array,
    offered: pa.Array,
    places: pa.Array,
    batches: pa.Array,
) -> pa.Array:
    """Return each batch's predictions or error reason. Models can run arbitrary code, so any exception is captured."""
    results, reasons = [], []
    for *model_fields, batch in zip(forms, packs, nodes, offered, places, batches):
        result, reason = np.full(len(batch), np.nan), None
        has_inputs = batch.values.is_valid().to_numpy(zero_copy_only=False)
        try:
            if has_inputs.any():
                result[has_inputs] = _score_batch(
                    *model_fields, as_matrix(batch.values.drop_null())
                )
        except Exception as error:
            reason = f"{type(error).__name__}: {error}"
        results.append(result)
        reasons.append(reason)
    columns = [
        pa.array(results, pa.list_(pa.float64()), from_pandas=True),
        pa.array(reasons, pa.string()),
    ]
    return pa.StructArray.from_arrays(columns, ["results", "reason"])


def _score_batch(
    estimator: pa.Scalar,
    packed: pa.Scalar,
    nodes: pa.Scalar,
    offered: pa.Scalar,
    places: pa.Scalar,
    inputs: np.ndarray,
) -> np.ndarray:
    """Score one batch with one model. NaN represents null."""
    if not packed.is_valid:
        if estimator.as_py() not in (FOREST, RELATIVE_FOREST) or not len(nodes):
            raise ValueError("the model has no content")
        return _predict_named_forest(nodes.values, offered.values, inputs)
    inputs = inputs[:, places.as_py()] if places.is_valid else inputs
    result = np.full(len(inputs), np.nan)
    is_complete = ~np.isnan(inputs).any(axis=1)
    if is_complete.any():
        result[is_complete] = PREDICTORS[estimator.as_py()](
            packed.as_py(), inputs[is_complete]
        )
    if not np.isfinite(result[is_complete]).all():
        raise ValueError("a prediction is not finite")
    return result


def _predict_named_forest(
    nodes: pa.StructArray, offered: pa.Array, inputs: np.ndarray
) -> np.ndarray:
    """Predict with a forest whose nodes reference features by name."""
    feature_idx = pc.index_in(nodes.field("feature"), offered).fill_null(-1).to_numpy()
    used_features = np.unique(
        feature_idx[nodes.field("leaf_value").is_null().to_numpy(zero_copy_only=False)]
    )
    if (used_features < 0).any():
        raise ValueError("a node names an input that nothing supplies")
    return np.where(
        np.isnan(inputs[:, used_features]).any(axis=1),
        np.nan,
        predict_forest(nodes, feature_idx, inputs),
    )
