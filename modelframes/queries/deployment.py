"""Queries that train or import a model, save it, and run inference using only the saved artifacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelframes.models.catalog import LOGISTIC_REGRESSION, RANDOM_FOREST
from modelframes.models.external import Predictor
from modelframes.operators import evaluation, requests
from modelframes.operators.registry import PRODUCTION
from modelframes.operators.relational import lookup_join, with_class_names
from modelframes.plans.batch_scoring import predict_uploads
from modelframes.plans.registration import register_runs
from modelframes.plans.training import (
    fit_and_save,
    fit_with_preprocessing,
    save_external_model,
)
from modelframes.queries.classifiers import PetalRule
from modelframes.queries.registry import SPECIMEN_MODEL
from modelframes.queries.shared import read_task_uploads, read_usable_specimens
from modelframes.session import run_concurrently, new_scratch_path, union_all
from modelframes.sources.labeled import LabeledTable
from modelframes.sources.model_store import load_model
from modelframes.sources.output import OutputFolder
from modelframes.sources.tables import (
    FEATURE_HEADERS,
    FEATURES,
    SPECIMEN_ROLES,
    read_table,
    stream_table,
)
from modelframes.sources.uploads import Address, Uploads
from modelframes.streaming import serving
from modelframes.workspace import REGISTRY, Workspace

_PREDICTION_KEY = ("source", "source_id", "row_no")


def train_with_preprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save imputation, scaling and logistic regression as one model, then predict class names for raw test rows."""
    specimens = read_table(spark, data_dir, "specimens")
    species = read_table(spark, data_dir, "species")
    enriched = with_class_names(specimens, species, "class_label")
    output_path = new_scratch_path(spark, "training")
    train_table = LabeledTable.of(
        enriched.where("source_set = 'train'"), "class_name", FEATURES, "specimen_id"
    )
    run = fit_with_preprocessing(train_table, LOGISTIC_REGRESSION, output_path)

    model = load_model(OutputFolder(spark, output_path), run.run_id)
    return model.transform(enriched.where("source_set = 'test'")).select(
        "specimen_id",
        "class_name",
        "n_imputed",
        model.name_of(F.col("prediction")).alias("predicted_class"),
        evaluation.confidence().alias("confidence"),
        "probabilities",
    )


def predict_with_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest, deploy it to Production, and score all uploaded files and requests via the registry."""
    workspace = Workspace(spark, new_scratch_path(spark, "workspace"), data_dir)
    roles = SPECIMEN_ROLES.named_by(workspace.table("species"))
    train_df = read_usable_specimens(spark, data_dir, "train")
    run = fit_and_save(train_df, roles, RANDOM_FOREST, workspace.output("training"))
    _deploy_to_production(workspace, SPECIMEN_MODEL, run.run_id)

    selector = Address(SPECIMEN_MODEL)
    predictions = _answers(
        workspace, read_task_uploads(spark, data_dir).addressed_to(selector), selector
    )
    saved_model = load_model(
        OutputFolder(spark, workspace.output("training")), run.run_id
    )
    predicted_class = saved_model.name_of(F.col("prediction")).alias("predicted_class")
    return predictions.select(
        *_PREDICTION_KEY, "model_version", *FEATURES, "prediction", predicted_class
    )


def deploy_outside_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy a rule-based model to Production, then score files and requests with it and the other registry models."""
    return predict_with_external_model(
        Workspace(spark, new_scratch_path(spark, "workspace"), data_dir), PetalRule()
    )


def predict_with_external_model(
    workspace: Workspace, model: Predictor, model_name: str = SPECIMEN_MODEL
) -> DataFrame:
    """Save and register an external model, then score each prediction file and request with the model it specifies."""
    run = save_external_model(
        workspace.spark, model, FEATURES, workspace.output("outside-models")
    )
    version = _deploy_to_production(workspace, model_name, run.run_id)

    predictions = _answers(
        workspace, read_task_uploads(workspace.spark, workspace.tables, "predict")
    )
    is_external = F.col("model_name").eqNullSafe(model_name) & F.col(
        "model_version"
    ).eqNullSafe(version)
    return predictions.select(
        *_PREDICTION_KEY, "model_version", is_external.alias("is_outside"), "prediction"
    )


def _deploy_to_production(workspace: Workspace, model_name: str, run_id: str) -> int:
    """Register the run as a new Production version and return its version number."""
    run_df = workspace.spark.range(1).select(
        F.lit(model_name).alias("model_name"), F.lit(run_id).alias("run_id")
    )
    registry = register_runs(
        workspace.versions(), run_df, workspace.output(REGISTRY), PRODUCTION
    )
    return registry.where("is_new").first().model_version


def _answers(
    workspace: Workspace, uploads: Uploads, selector: Address | None = None
) -> DataFrame:
    """Run the batch scoring job and both request streams, and return their predictions with the input features."""
    spark = workspace.spark
    registry_tables = (workspace.versions(), workspace.runs())
    request_stream = stream_table(spark, workspace.tables, "serving_requests")
    batch_path, json_path, lines_path = map(
        workspace.output, ("predictions", "responses", "line-predictions")
    )
    batch_predictions, *_ = run_concurrently(
        spark,
        [
            lambda: predict_uploads(uploads, *registry_tables, batch_path),
            lambda: serving.serve_requests(
                request_stream, *registry_tables, json_path, address=selector
            ).awaitTermination(),
            lambda: serving.serve_lines(
                request_stream, *registry_tables, lines_path, address=selector
            ).awaitTermination(),
        ],
    )

    model_cols = "model_name", F.col("resolved_version").alias("model_version")
    files = (
        OutputFolder(spark, batch_path)
        .appended("files")
        .select("batch_id", *model_cols)
    )
    requests_df = (
        workspace.table("serving_requests")
        .select("request_id", "endpoint", "payload")
        .distinct()
    )
    is_line = requests_df.endpoint == requests.LINE
    responses = serving.read_responses(spark, json_path)
    parsed = requests.parse_json_requests(requests_df.where(~is_line), FEATURE_HEADERS)
    instances = requests.explode_instances(
        parsed.join(requests.flatten_responses(responses), "request_id"), FEATURES
    )
    instance_cols = {
        "row_no": F.col("instance_no"),
        "prediction": F.get("predictions", F.col("instance_no") - 1),
    }
    line_predictions = serving.read_line_predictions(spark, lines_path).select(
        "request_id", *model_cols, "prediction"
    )
    feature_lines = requests.parse_feature_lines(
        requests_df.where(is_line), FEATURES
    ).join(line_predictions, "request_id")
    prediction_sources = (
        ("file", "batch_id", lookup_join(batch_predictions, files, "batch_id")),
        ("request", "request_id", instances.withColumns(instance_cols)),
        ("request", "request_id", feature_lines.withColumn("row_no", F.lit(1))),
    )
    return union_all(
        df.where(F.col("prediction").isNotNull())
        .withColumns({"source": F.lit(source), "source_id": F.col(id_col)})
        .select(
            *_PREDICTION_KEY, "model_name", "model_version", *FEATURES, "prediction"
        )
        for source, id_col, df in prediction_sources
    )
