"""Parse online prediction requests and build their responses.

All transformations are row-wise, so they work on both batch and streaming DataFrames. ``headers`` maps each feature
column to its key in named instances.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelframes.functions import payloads
from modelframes.functions.text import parse_number, split_fields
from modelframes.operators.relational import with_columns_computed_once

# Endpoints for a single JSON instance, a JSON list of instances, and a comma-separated line.
SINGLE = "/predict"
BATCH = "/predict/batch"
LINE = "line"

RESPONSE_SCHEMA = """
    request_id bigint, status_code int,
    body struct<
        prediction bigint, predictions array<bigint>, count int,
        model_info struct<model_name string, version int, stage string>, error string>"""


def bind_features(df: DataFrame, values: Column, features: Sequence[str]) -> DataFrame:
    """Unpack an array into feature columns by position. All features are null if the array has the wrong length."""
    validated = df.withColumn(
        "_values", F.when(F.size(values) == len(features), values)
    )
    return validated.withColumns(
        {name: F.get("_values", i) for i, name in enumerate(features)}
    ).drop("_values")


def bind_positional_requests(requests: DataFrame, features: Sequence[str]) -> DataFrame:
    """Keep requests with a ``features`` array and unpack it into columns, setting ``error`` on a length mismatch."""
    values = payloads.parse_positional_instance(
        payloads.get_member(F.col("_members"), "features")
    )
    parsed = with_columns_computed_once(
        with_columns_computed_once(
            requests, _members=payloads.parse_json_object(F.col("payload"))
        ),
        _listed=values,
    )
    n_values = F.size("_listed")
    error = F.when(
        n_values != len(features),
        F.format_string(f"Expected {len(features)} features, got %d", n_values),
    )
    with_features = bind_features(
        parsed.where(F.col("_listed").isNotNull()), F.col("_listed"), features
    )
    return with_features.withColumn("error", error).drop("_members", "_listed")


def parse_json_requests(requests: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Add ``status``, ``shape`` (single requests only), ``is_empty`` and ``instances`` (``ok`` requests only).

    ``is_empty`` flags well-formed payloads that are an empty object, or batch requests without an ``instances`` key.
    """
    feature_keys = list(headers.values())
    members = F.col("_members")
    is_single = F.col("endpoint") == SINGLE
    raw_instances = payloads.get_member(members, "instances")
    is_positional = payloads.has_member(members, "features")
    instances = (
        F.when(~is_single, payloads.parse_instance_list(raw_instances, feature_keys))
        .when(
            is_positional,
            F.array(
                payloads.parse_positional_instance(
                    payloads.get_member(members, "features")
                )
            ),
        )
        .otherwise(F.array(payloads.parse_named_instance(members, feature_keys)))
    )
    parsed = with_columns_computed_once(
        with_columns_computed_once(
            requests, _members=payloads.parse_json_object(F.col("payload"))
        ),
        instances=instances,
    )

    status = (
        F.when(members.isNull(), "malformed")
        .when(is_single & (F.size(members) == 0), "no_data")
        .when(~is_single & ~payloads.is_non_empty_array(raw_instances), "no_instances")
        .when(
            payloads.all_instances_complete(F.col("instances"), len(feature_keys)), "ok"
        )
        .when(is_single, "bad_features")
        .otherwise("bad_instance")
    )
    is_missing_instances = ~is_single & ~payloads.has_member(members, "instances")
    validated = with_columns_computed_once(
        parsed,
        status=status,
        shape=F.when(
            is_single & (F.size(members) > 0),
            F.when(is_positional, "positional").otherwise("named"),
        ),
        is_empty=members.isNotNull() & ((F.size(members) == 0) | is_missing_instances),
    )
    return validated.withColumn(
        "instances", F.when(F.col("status") == "ok", F.col("instances"))
    ).drop("_members")


def explode_instances(parsed: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one feature row per instance, numbered from 1. A request without instances keeps one row, numbered 0."""
    exploded = parsed.select(
        "*", F.posexplode_outer("instances").alias("instance_no", "_instance")
    )
    numbered = exploded.withColumn(
        "instance_no", F.coalesce(F.col("instance_no") + 1, F.lit(0))
    )
    return bind_features(numbered, F.col("_instance"), features).drop(
        "instances", "_instance"
    )


def parse_feature_lines(requests: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``status`` (``not_numeric``, ``wrong_arity`` or ``ok``), ``n_fields`` and, for ``ok`` rows, the features."""
    numbers = F.col("_numbers")
    all_numeric = F.coalesce(
        F.forall(numbers, lambda number: number.isNotNull()), F.lit(False)
    )
    status = (
        F.when(~all_numeric, "not_numeric")
        .when(F.size(numbers) != len(features), "wrong_arity")
        .otherwise("ok")
    )
    parsed = with_columns_computed_once(
        requests, _numbers=F.transform(split_fields(F.col("payload")), parse_number)
    )
    validated = parsed.withColumns(
        {"status": status, "n_fields": F.array_size(numbers)}
    )
    return bind_features(
        validated, F.when(F.col("status") == "ok", numbers), features
    ).drop("_numbers")


def build_responses(scored_requests: DataFrame) -> DataFrame:
    """Build ``RESPONSE_SCHEMA`` rows from parsed and resolved requests with their ``predictions``.

    The status code is 503 if there is no model, 400 if there is no data, 500 for any other invalid payload and 200
    otherwise.
    """
    status_code = (
        F.when(F.col("model").isNull(), 503)
        .when(F.col("is_empty"), 400)
        .when(F.col("status") != "ok", 500)
        .otherwise(200)
    )
    is_success = F.col("status_code") == 200
    is_single = F.col("endpoint") == SINGLE
    model_info = F.struct(
        "model_name",
        F.col("resolved_version").alias("version"),
        F.col("resolved_stage").alias("stage"),
    )
    body = F.struct(
        F.when(is_success & is_single, F.get("predictions", 0)).alias("prediction"),
        F.when(is_success & ~is_single, F.col("predictions")).alias("predictions"),
        F.when(is_success & ~is_single, F.array_size("predictions")).alias("count"),
        F.when(is_success, model_info).alias("model_info"),
        F.when(F.col("status_code") == 503, "no_model")
        .when(~is_success, F.col("status"))
        .alias("error"),
    )
    return scored_requests.withColumn("status_code", status_code).select(
        "request_id", "status_code", body.alias("body")
    )


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Flatten responses into top-level columns, wrapping a single request's prediction in a one-element array."""
    single_prediction = F.when(
        F.col("body.prediction").isNotNull(), F.array("body.prediction")
    )
    predictions = F.coalesce("body.predictions", single_prediction)
    return responses.select(
        "request_id",
        "status_code",
        predictions.alias("predictions"),
        F.array_size(predictions).alias("n_predictions"),
        "body.model_info.model_name",
        F.col("body.model_info.version").alias("model_version"),
        "body.model_info.stage",
    )
