"""Commands for querying and updating the model registry."""

from __future__ import annotations

import pickle
from argparse import BooleanOptionalAction, Namespace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelframes.cli.arguments import (
    MODEL_NAME,
    MODEL_FILTER,
    CommandRegistry,
    key_and_value,
    option,
    version_or_stage,
)
from modelframes.operators import registry
from modelframes.operators.registry import PRODUCTION, STAGES, STAGING
from modelframes.operators.registry_commands import get_current_metadata
from modelframes.plans.training import save_external_model
from modelframes.sources.files import read_bytes
from modelframes.sources.tables import FEATURES, SCHEMAS
from modelframes.workspace import REGISTRY, Workspace

commands = CommandRegistry()

MODEL_VERSION = option(
    "--model-version", "the version's number", type=int, required=True
)
METADATA_OPTIONS = (
    option("--tags", "tags as KEY=VALUE", nargs="+", type=key_and_value, default=()),
    option("--description", "what the version is"),
)


def _filter_by_model(df: DataFrame, args: Namespace) -> DataFrame:
    return (
        df
        if args.model_name is None
        else df.where(F.col("model_name") == args.model_name)
    )


@commands.taking(
    option(
        "--pickle",
        "file of an object with a method predict; reading it runs its code",
        required=True,
    ),
    option(
        "--features",
        "the columns of the blocks that it takes",
        nargs="+",
        default=FEATURES,
    ),
    option(
        "--classes",
        "its classes as LABEL=NAME, if known",
        nargs="+",
        type=key_and_value,
        default=(),
    ),
    option(
        "--metrics",
        "what it achieved elsewhere, as NAME=VALUE",
        nargs="+",
        type=key_and_value,
        default=(),
    ),
)
def import_model(workspace: Workspace, args: Namespace) -> DataFrame:
    """Import a trusted external model as a new run, ready to be registered."""
    model = pickle.loads(read_bytes(workspace.spark, args.pickle))
    output = workspace.output("outside-models")
    classes = {int(label): name for label, name in args.classes}
    metrics = {name: float(value) for name, value in args.metrics}
    run = save_external_model(
        workspace.spark, model, args.features, output, classes, metrics
    )
    return (
        workspace.runs()
        .where(F.col("run_id") == run.run_id)
        .select("run_id", "run_name", "model_path")
    )


@commands.taking()
def models(workspace: Workspace, args: Namespace) -> DataFrame:
    """List registered models, most recently updated first."""
    return registry.registry_summary(workspace.versions(), workspace.commands())


@commands.taking(
    MODEL_FILTER,
    option(
        "--metrics",
        "logged metrics to show",
        nargs="+",
        default=("accuracy", "f1_score"),
    ),
)
def versions(workspace: Workspace, args: Namespace) -> DataFrame:
    """List model versions with their stage and run metrics, newest first."""
    details = registry.version_details(
        _filter_by_model(workspace.versions(), args),
        workspace.run_metrics(),
        args.metrics,
    )
    return details.orderBy("model_name", "recency")


@commands.taking(MODEL_FILTER)
def notes(workspace: Workspace, args: Namespace) -> DataFrame:
    """List the current aliases, tags and descriptions."""
    return get_current_metadata(_filter_by_model(workspace.commands(), args))


@commands.taking(
    MODEL_FILTER,
    option(
        "--first",
        "a version number or a stage",
        type=version_or_stage,
        default=PRODUCTION,
    ),
    option(
        "--second",
        "a version number or a stage",
        type=version_or_stage,
        default=STAGING,
    ),
    option("--metrics", "only these metrics", nargs="+"),
)
def compare_versions(workspace: Workspace, args: Namespace) -> DataFrame:
    """Show the logged metrics of two versions side by side."""
    tables = _filter_by_model(workspace.versions(), args), workspace.run_metrics()
    return registry.compare_versions(
        *tables, args.first, args.second, args.metrics
    ).orderBy("model_name", "metric_name")
