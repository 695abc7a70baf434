"""Commands for reading and scoring CSV files and serving requests."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame

from modelframes.cli import arguments
from modelframes.cli.arguments import (
    CSV_INPUT,
    CommandRegistry,
    model_selector_from_args,
    parse_feature_headers,
    option,
    load_uploads,
)
from modelframes.operators.csv_lines import infer_column_types
from modelframes.plans import batch_scoring, ingestion, validation
from modelframes.sources.tables import stream_files
from modelframes.streaming import serving
from modelframes.workspace import REGISTRY, Workspace

commands = CommandRegistry()


@commands.taking(*arguments.CSV_FILES)
def infer_schema(workspace: Workspace, args: Namespace) -> DataFrame:
    """Show the column names and inferred types of each file."""
    uploads = load_uploads(workspace, args)
    column_types = infer_column_types(uploads.files, uploads.lines, uploads.dialect)
    return (
        uploads.files.select("batch_id", "file_path")
        .join(column_types, "batch_id")
        .orderBy("file_path", "column_no")
    )


@commands.taking(*CSV_INPUT)
def ingest(workspace: Workspace, args: Namespace) -> DataFrame:
    """Load files whose last column is the label into a typed table, and quarantine invalid rows."""
    return ingestion.ingest_uploads(
        load_uploads(workspace, args),
        workspace.output("ingestion"),
        parse_feature_headers(args),
    )


@commands.taking(
    *CSV_INPUT,
    *arguments.MODEL_SELECTOR_OPTIONS,
    option("--output", "where the predictions go; else into the workspace"),
)
def predict(workspace: Workspace, args: Namespace) -> DataFrame:
    """Score files with a registered model or a run's model, and write the predictions as CSV."""
    uploads = load_uploads(workspace, args)
    output = args.output or workspace.output("predictions")
    scored_df = batch_scoring.predict_uploads(
        uploads,
        workspace.versions(),
        workspace.runs(),
        output,
        parse_feature_headers(args),
    )
    return (
        scored_df.join(uploads.files, "batch_id", "semi")
        .drop("header", "line", "actual")
        .orderBy("batch_id", "row_no")
    )


@commands.taking(
    *CSV_INPUT,
    option("--run-id", "the run whose model is tested"),
    option(
        "--experiment", "else the newest model of this experiment", default="training"
    ),
)
def test(workspace: Workspace, args: Namespace) -> DataFrame:
    """Score files with a run's model, and show class names, confidence and all class probabilities."""
    tables = workspace.runs(), workspace.table("species")
    scored_df = batch_scoring.evaluate_model_on_uploads(
        load_uploads(workspace, args),
        *tables,
        workspace.output("trials"),
        parse_feature_headers(args),
    )
    return scored_df.drop(
        "header", "line", "actual", "problem", "status", "class_names"
    ).orderBy("batch_id", "row_no")


@commands.taking(*CSV_INPUT, arguments.MODEL_NAME, *arguments.COMPARISON_OPTIONS)
def validate(workspace: Workspace, args: Namespace) -> DataFrame:
    """Test a challenger against the champion on files whose last column is the label."""
    return validation.validate_uploads(
        load_uploads(workspace, args),
        workspace.versions(),
        workspace.runs(),
        workspace.output(REGISTRY),
        args.champion,
        args.challenger,
        args.confidence,
        args.promote,
        parse_feature_headers(args),
    )


@commands.taking(
    option(
        "--input",
        "folder where Parquet files with the columns of serving_requests arrive",
        required=True,
    ),
    option(
        "--lines",
        "answer the comma-separated requests instead of the JSON ones",
        action="store_true",
    ),
    arguments.FEATURE_NAMES,
    arguments.INTERVAL,
    *arguments.MODEL_SELECTOR_OPTIONS,
)
def serve(workspace: Workspace, args: Namespace) -> DataFrame:
    """Score each incoming request with the registered model it names, unless overridden on the command line."""
    spark = workspace.spark
    headers = parse_feature_headers(args)
    selector = (
        model_selector_from_args(args) if args.model_name or args.run_id else None
    )
    inputs = (
        stream_files(spark, args.input, "serving_requests"),
        workspace.versions(),
        workspace.runs(),
    )
    if args.lines:
        output = workspace.output("line-predictions")
        serving.serve_lines(
            *inputs, output, args.interval, selector, list(headers)
        ).awaitTermination()
        return serving.read_line_predictions(spark, output)
    output = workspace.output("responses")
    serving.serve_requests(
        *inputs, output, args.interval, selector, headers
    ).awaitTermination()
    return serving.read_responses(spark, output)
