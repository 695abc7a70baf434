"""Online serving queries: request parsing, model version resolution and response generation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelframes.operators import registry, requests
from modelframes.operators.relational import lookup_join, with_class_names
from modelframes.operators.requests import BATCH, LINE, SINGLE
from modelframes.plans.serving import serve_feature_lines, serve_json_requests
from modelframes.queries.shared import (
    LATEST_STAGE_VERSIONS_CTE,
    parse_double_sql,
    per_feature,
    prediction_sql,
    read_registry_tables,
    resolve_version_sql,
)
from modelframes.session import new_scratch_path
from modelframes.sources.tables import (
    FEATURE_HEADERS,
    FEATURES,
    read_table,
    stream_table,
)
from modelframes.streaming.serving import (
    read_line_predictions,
    read_responses,
    serve_lines,
    serve_requests,
)

_RESOLVED_REQUESTS_CTE = f"""{LATEST_STAGE_VERSIONS_CTE},
    addressed AS (
        SELECT r.*, scorer FROM ({resolve_version_sql("(SELECT DISTINCT * FROM serving_requests)")}) r
        LEFT JOIN runs ON runs.run_id = resolved_run_id)"""

_FEATURE_LINES_CTE = f"""{_RESOLVED_REQUESTS_CTE},
    split_lines AS (
        SELECT *, [{parse_double_sql("trim(x, ' ')")} FOR x IN string_split(payload, ',')] AS numbers,
            len(numbers)::INT AS n_fields,
            CASE WHEN payload IS NULL OR list_count(numbers) < n_fields THEN 'not_numeric'
                 WHEN n_fields <> 4 THEN 'wrong_arity' ELSE 'ok' END AS parsed,
            CASE WHEN scorer IS NULL THEN 'no_model' ELSE parsed END AS status
        FROM addressed WHERE endpoint = 'line'),
    predicted_lines AS (
        SELECT *, CASE WHEN status = 'ok' THEN {prediction_sql("scorer")} END AS prediction
        FROM (SELECT *, {per_feature("CASE WHEN status = 'ok' THEN numbers[{i}] END AS {f}")} FROM split_lines))"""


def _read_requests(spark: SparkSession, data_dir: str, *endpoints: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "serving_requests")
        .where(F.col("endpoint").isin(*endpoints))
        .distinct()
    )


def resolve_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's model version by version number if given, otherwise by stage (default Production)."""
    versions = read_table(spark, data_dir, "model_versions")
    serving_requests = (
        read_table(spark, data_dir, "serving_requests")
        .select("request_id", "model_name", "model_version", "stage")
        .distinct()
    )
    resolved = registry.resolve_versions(
        serving_requests, registry.build_version_lookup(versions)
    ).withColumnRenamed("resolved_run_id", "run_id")
    return lookup_join(
        resolved, registry.latest_versions(versions), "model_name"
    ).select(
        "request_id",
        "resolved_by",
        "resolved_version",
        "resolved_stage",
        "run_id",
        "latest_version",
    )


RESOLVED_VERSIONS_SQL = f"""
    WITH {_RESOLVED_REQUESTS_CTE}
    SELECT request_id,
        CASE WHEN model_version IS NOT NULL THEN 'version' WHEN stage IS NOT NULL THEN 'stage'
            ELSE 'default' END AS resolved_by,
        resolved_version, resolved_stage, resolved_run_id AS run_id,
        (SELECT max(model_version) FROM model_versions v WHERE v.model_name = addressed.model_name) AS latest_version
    FROM addressed"""


def parse_single_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse single-instance JSON requests, positional or named, into typed feature rows with a status."""
    parsed = requests.parse_json_requests(
        _read_requests(spark, data_dir, SINGLE), FEATURE_HEADERS
    )
    return requests.explode_instances(parsed, FEATURES).select(
        "request_id", "status", "shape", *FEATURES
    )


def parse_batch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse batch JSON requests into one typed feature row per instance, or one error row per invalid request."""
    parsed = requests.parse_json_requests(
        _read_requests(spark, data_dir, BATCH), FEATURE_HEADERS
    )
    return requests.explode_instances(parsed, FEATURES).select(
        "request_id", "instance_no", "status", *FEATURES
    )


def bind_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map positional request values to the model's feature names, reporting an error if the counts differ."""
    bound_requests = requests.bind_positional_requests(
        _read_requests(spark, data_dir, SINGLE), FEATURES
    )
    return bound_requests.select("request_id", *FEATURES, "error")


def parse_feature_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse comma-separated requests into typed feature rows with a status, regardless of the requested model."""
    parsed = requests.parse_feature_lines(
        _read_requests(spark, data_dir, LINE), FEATURES
    )
    return parsed.select("request_id", "status", "n_fields", *FEATURES)


PARSED_LINES_SQL = f"""
    WITH {_FEATURE_LINES_CTE}
    SELECT request_id, parsed AS status, n_fields, {per_feature("CASE WHEN parsed = 'ok' THEN numbers[{i}] END AS {f}")}
    FROM split_lines"""


def predict_feature_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the class label and name for each comma-separated request using the registered model it specifies."""
    resolved = registry.with_registered_model(
        _read_requests(spark, data_dir, LINE), *read_registry_tables(spark, data_dir)
    )
    predictions = with_class_names(
        serve_feature_lines(resolved, FEATURES),
        read_table(spark, data_dir, "species"),
        "prediction",
    )
    return predictions.select(
        "request_id", "status", *FEATURES, "prediction", "class_name"
    )


LINE_CLASSES_SQL = f"""
    WITH {_FEATURE_LINES_CTE}
    SELECT request_id, status, {per_feature("{f}")}, prediction, class_name
    FROM predicted_lines LEFT JOIN species ON class_label = prediction"""


def build_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the response status code and JSON body for each JSON request."""
    resolved = registry.with_registered_model(
        _read_requests(spark, data_dir, SINGLE, BATCH),
        *read_registry_tables(spark, data_dir),
    )
    return serve_json_requests(resolved, FEATURE_HEADERS).withColumn(
        "body", F.to_json("body")
    )


def stream_serve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the JSON request stream to completion and return the responses it wrote."""
    output_path = new_scratch_path(spark, "responses")
    serve_requests(
        stream_table(spark, data_dir, "serving_requests"),
        *read_registry_tables(spark, data_dir),
        output_path,
    ).awaitTermination()
    return requests.flatten_responses(read_responses(spark, output_path))


def stream_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the comma-separated request stream to completion and return the predictions it wrote."""
    output_path = new_scratch_path(spark, "line-predictions")
    serve_lines(
        stream_table(spark, data_dir, "serving_requests"),
        *read_registry_tables(spark, data_dir),
        output_path,
    ).awaitTermination()
    return read_line_predictions(spark, output_path)


STREAMED_LINES_SQL = f"WITH {_FEATURE_LINES_CTE} SELECT request_id, model_name, resolved_version, status, prediction FROM predicted_lines"
