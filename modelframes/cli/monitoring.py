"""Commands for writing to the performance log, querying it and responding to model degradation."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame

from modelframes.cli import arguments
from modelframes.cli.arguments import (
    CSV_INPUT,
    DEGRADATION_RULE,
    LOOKBACK_OPTIONS,
    CommandRegistry,
    degradation_rule_from_args,
    parse_feature_headers,
    key_and_value,
    lookback_from_args,
    option,
    load_uploads,
)
from modelframes.operators import monitoring
from modelframes.plans import tracking, validation
from modelframes.session import create_local_df
from modelframes.sources.output import OutputFolder
from modelframes.sources.tables import SCHEMAS, stream_files
from modelframes.streaming import monitoring as streams
from modelframes.workspace import MONITORING, REGISTRY, Workspace

commands = CommandRegistry()

TRACKED_FILES = (
    *CSV_INPUT,
    option(
        "--labels",
        "a CSV of true classes, or a folder of them named like their data files",
    ),
    *arguments.MODEL_SELECTOR_OPTIONS,
)
GROUND_TRUTH_OPTION = option(
    "--truth", "Parquet with the columns of ground_truth", required=True
)


def _empty_stream_result(workspace: Workspace) -> DataFrame:
    """Return an empty DataFrame for a stream that has not received any data yet."""
    return create_local_df(workspace.spark, [], "model_name string")


@commands.taking(
    *TRACKED_FILES,
    option(
        "--metadata",
        "further columns as NAME=VALUE",
        nargs="+",
        type=key_and_value,
        default=(),
    ),
)
def track(workspace: Workspace, args: Namespace) -> DataFrame:
    """Score files against their label files and append one entry per file to the performance log."""
    tables = workspace.versions(), workspace.runs(), workspace.performance_log()
    output = workspace.output(MONITORING)
    return tracking.track_uploads(
        load_uploads(workspace, args),
        *tables,
        output,
        dict(args.metadata),
        parse_feature_headers(args),
    )


@commands.taking(*TRACKED_FILES, arguments.AS_OF, arguments.DAYS, *DEGRADATION_RULE)
def score_track_and_check(workspace: Workspace, args: Namespace) -> DataFrame:
    """Score files, write the predictions, log their metrics and check for degradation."""
    tables = workspace.versions(), workspace.runs(), workspace.performance_log()
    check_args = lookback_from_args(args), degradation_rule_from_args(args)
    output = workspace.output(MONITORING)
    return tracking.score_track_and_check(
        load_uploads(workspace, args),
        *tables,
        output,
        *check_args,
        parse_feature_headers(args),
    )


@commands.taking(
    option("--input", "Parquet with the columns of prediction_log", required=True),
    GROUND_TRUTH_OPTION,
)
def log_batches(workspace: Workspace, args: Namespace) -> DataFrame:
    """Append one entry per batch of logged predictions to the performance log."""
    predictions = workspace.spark.read.schema(SCHEMAS["prediction_log"]).parquet(
        args.input
    )
    ground_truth = workspace.spark.read.schema(SCHEMAS["ground_truth"]).parquet(
        args.truth
    )
    return tracking.log_prediction_batches(
        predictions,
        ground_truth,
        workspace.performance_log(),
        workspace.output(MONITORING),
    )


@commands.taking(*LOOKBACK_OPTIONS)
def history(workspace: Workspace, args: Namespace) -> DataFrame:
    """List performance log entries, oldest first."""
    return monitoring.with_entry_numbers(
        lookback_from_args(args).entries(workspace.performance_log())
    ).orderBy("model_name", "entry_no")


@commands.taking(
    *LOOKBACK_OPTIONS,
    option("--metrics", "the metrics to follow", nargs="+", default=monitoring.METRICS),
)
def trend(workspace: Workspace, args: Namespace) -> DataFrame:
    """List each model's metrics per batch, with least-squares trend lines."""
    series = monitoring.metric_series(
        lookback_from_args(args).entries(workspace.performance_log()), args.metrics
    )
    return monitoring.with_trend(series).orderBy("model_name", "metric", "batch_index")


@commands.taking(*LOOKBACK_OPTIONS, *DEGRADATION_RULE)
def report(workspace: Workspace, args: Namespace) -> DataFrame:
    """Report each model's prediction volume, metric statistics and degradation status."""
    tables = workspace.performance_log(), workspace.versions()
    return monitoring.monitoring_report(
        *tables, lookback_from_args(args), degradation_rule_from_args(args)
    )


@commands.taking(*LOOKBACK_OPTIONS, *DEGRADATION_RULE)
def check(workspace: Workspace, args: Namespace) -> DataFrame:
    """Flag models that need retraining because the monitored metric has degraded."""
    status_df = monitoring.check_degradation(
        workspace.performance_log(),
        lookback_from_args(args),
        degradation_rule_from_args(args),
    )
    return status_df.orderBy(status_df["degradation"].desc(), "model_name")


@commands.taking(
    *CSV_INPUT,
    arguments.MODEL_NAME,
    arguments.AS_OF,
    arguments.DAYS,
    *DEGRADATION_RULE,
    arguments.CONFIDENCE,
)
def roll_back(workspace: Workspace, args: Namespace) -> DataFrame:
    """Roll back a degraded model if its previous version performs significantly better on labeled files."""
    return validation.roll_back_degraded(
        workspace.performance_log(),
        load_uploads(workspace, args),
        workspace.versions(),
        workspace.runs(),
        workspace.output(REGISTRY),
        lookback_from_args(args),
        degradation_rule_from_args(args),
        args.confidence,
        parse_feature_headers(args),
    )


@commands.taking(
    option(
        "--input",
        "folder where Parquet files with the columns of prediction_log arrive",
        required=True,
    ),
    option(
        "--truth",
        "folder where Parquet files with the columns of ground_truth arrive",
        required=True,
    ),
    arguments.INTERVAL,
)
def watch_predictions(workspace: Workspace, args: Namespace) -> DataFrame:
    """Update daily performance metrics as predictions and ground truth labels arrive."""
    spark = workspace.spark
    output = workspace.output("daily-metrics")
    predictions = stream_files(spark, args.input, "prediction_log")
    ground_truth = stream_files(spark, args.truth, "ground_truth")
    streams.track_daily_metrics(
        predictions, ground_truth, output, args.interval
    ).awaitTermination()
    return streams.get_daily_log_table(OutputFolder(spark, output)).read(
        _empty_stream_result(workspace)
    )


@commands.taking(
    option(
        "--input",
        "folder where Parquet files with the columns of performance_log arrive",
        required=True,
    ),
    arguments.DAYS,
    *DEGRADATION_RULE,
    arguments.INTERVAL,
)
def watch_log(workspace: Workspace, args: Namespace) -> DataFrame:
    """Recheck a model for degradation whenever new log entries for it arrive."""
    spark = workspace.spark
    output = workspace.output("degradation")
    entries = stream_files(spark, args.input, "performance_log")
    streams.watch_degradation(
        entries, output, degradation_rule_from_args(args), args.days, args.interval
    ).awaitTermination()
    return streams.get_verdicts_table(OutputFolder(spark, output)).read(
        _empty_stream_result(workspace)
    )
