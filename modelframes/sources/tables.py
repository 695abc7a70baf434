"""Schemas of the platform tables, with batch and streaming readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelframes.roles import Roles

# Maps each feature column, in model order, to its name in CSV headers and JSON requests.
FEATURE_HEADERS = {
    "sepal_length": "sepal length (cm)",
    "sepal_width": "sepal width (cm)",
    "petal_length": "petal length (cm)",
    "petal_width": "petal width (cm)",
}
FEATURES = tuple(FEATURE_HEADERS)
SPECIMEN_ROLES = Roles(id="specimen_id", features=FEATURES, label="class_label")
# Default limit on the number of new files per micro-batch.
MAX_FILES_PER_TRIGGER = 10_000

SCHEMAS = {
    "species": "class_label bigint, class_name string",
    "specimens": """
        specimen_id bigint, source_set string, sepal_length double, sepal_width double, petal_length double,
        petal_width double, class_label bigint, variety string""",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "runs": """
        run_id string, experiment string, run_name string, model_type string, run_status string, start_time timestamp,
        params array<struct<param_name string, param_value string>>,
        scorer array<struct<class_label bigint, intercept double, weights array<double>>>""",
    "run_metrics": "run_id string, metric_name string, metric_value double, logged_at timestamp",
    "fold_scores": """
        run_id string, run_kind string, candidate_no int, candidate_params string, fold int, metric_name string,
        train_score double, test_score double""",
    "model_versions": """
        model_name string, model_version int, stage string, run_id string, version_status string,
        creation_timestamp bigint, last_updated_timestamp bigint, description string""",
    "registry_events": """
        event_id bigint, issued_at timestamp, model_name string, event_kind string, model_version int, stage string,
        archive_existing boolean, run_id string, entry_key string, entry_value string""",
    "batch_files": """
        batch_id bigint, file_path string, received_at timestamp, task string, model_name string, model_version int,
        stage string, run_id string, experiment string, data_csv string, label_csv string""",
    "serving_requests": """
        request_id bigint, received_at timestamp, model_name string, model_version int, stage string, endpoint string,
        payload string""",
    "prediction_log": """
        sample_id bigint, arm string, batch_id bigint, model_name string, model_version int, scored_at timestamp,
        prediction bigint, probabilities array<double>""",
    "ground_truth": "sample_id bigint, class_label bigint, labeled_at timestamp",
    "performance_log": """
        batch_id bigint, logged_at timestamp, model_name string, version_text string, batch_size bigint,
        has_labels boolean, accuracy double, precision_score double, recall_score double, f1_score double,
        data_source string""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_files(
    spark: SparkSession,
    path: str,
    name: str,
    files_per_delivery: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Stream Parquet files from ``path`` using the schema of table ``name``."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_delivery)
        .parquet(path)
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_delivery: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream."""
    # The file source requires a directory or a glob. This glob matches only the table, whether file or directory.
    return stream_files(
        spark, f"{data_dir}/{{{name}.parquet}}", name, files_per_delivery
    )
