"""Serve a stream of prediction requests using a snapshot of the model registry taken at stream start.

Saved classifiers are loaded on first use and cached for later micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from modelframes.operators.registry import (
    registered_models,
    resolve_versions,
    with_resolved_model,
)
from modelframes.operators.relational import lookup_join
from modelframes.operators.requests import BATCH, LINE, RESPONSE_SCHEMA, SINGLE
from modelframes.plans.run_models import make_cached_loader
from modelframes.plans.serving import serve_feature_lines, serve_json_requests
from modelframes.session import materialize
from modelframes.sources.files import read_json
from modelframes.sources.output import Commit, OutputFolder
from modelframes.sources.tables import FEATURE_HEADERS, FEATURES
from modelframes.sources.uploads import Address
from modelframes.streaming.deliveries import (
    deduplicate_across_batches,
    start_micro_batches,
)

LINE_PREDICTION_SCHEMA = "request_id bigint, model_name string, resolved_version int, status string, prediction bigint"


def serve_requests(
    requests: DataFrame,
    versions: DataFrame,
    runs: DataFrame,
    output: str,
    interval: str | None = None,
    address: Address | None = None,
    headers: Mapping[str, str] = FEATURE_HEADERS,
) -> StreamingQuery:
    """Commit one JSON record to ``responses`` per request. Bad requests get an error response; the stream continues.

    Each request is served by the model it specifies, unless ``address`` overrides the model for all requests.
    ``address`` may refer to an unregistered run.
    """
    load_model = make_cached_loader(requests.sparkSession)

    def write_responses(resolved_requests: DataFrame, commit: Commit) -> None:
        commit.json(
            "responses", serve_json_requests(resolved_requests, headers, load_model)
        )

    json_requests = requests.where(F.col("endpoint").isin(SINGLE, BATCH))
    return _start_serving(
        json_requests,
        _build_model_resolver(versions, runs, address),
        write_responses,
        output,
        interval,
    )


def serve_lines(
    requests: DataFrame,
    versions: DataFrame,
    runs: DataFrame,
    output: str,
    interval: str | None = None,
    address: Address | None = None,
    features: Sequence[str] = FEATURES,
) -> StreamingQuery:
    """Commit one JSON record to ``line_predictions`` per comma-separated request, with its status and model version."""
    load_model = make_cached_loader(requests.sparkSession)

    def write_responses(resolved_requests: DataFrame, commit: Commit) -> None:
        predictions = serve_feature_lines(resolved_requests, features, load_model)
        commit.json(
            "line_predictions",
            predictions.to(StructType.fromDDL(LINE_PREDICTION_SCHEMA)),
        )

    line_requests = requests.where(F.col("endpoint") == LINE)
    return _start_serving(
        line_requests,
        _build_model_resolver(versions, runs, address),
        write_responses,
        output,
        interval,
    )


def read_responses(spark: SparkSession, output: str) -> DataFrame:
    """Read all committed responses."""
    return read_json(
        spark, OutputFolder(spark, output).paths("responses"), RESPONSE_SCHEMA
    )


def read_line_predictions(spark: SparkSession, output: str) -> DataFrame:
    """Read all committed predictions for comma-separated requests."""
    return read_json(
        spark,
        OutputFolder(spark, output).paths("line_predictions"),
        LINE_PREDICTION_SCHEMA,
    )


def _build_model_resolver(
    versions: DataFrame, runs: DataFrame, address: Address | None
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins requests to their ``model`` and version from the current registry snapshot."""
    if address is None:
        return partial(
            resolve_versions, addresses=materialize(registered_models(versions, runs))
        )
    selector_df = versions.sparkSession.range(1).withColumns(address.columns())
    resolved = with_resolved_model(selector_df, versions, runs)
    model_df = materialize(
        resolved.select("model_name", "resolved_version", "resolved_stage", "model")
    )
    return lambda requests: lookup_join(
        requests.withColumns(address.columns()), F.broadcast(model_df), "model_name"
    )


def _start_serving(
    requests: DataFrame,
    resolve_models: Callable[[DataFrame], DataFrame],
    write_responses: Callable[[DataFrame, Commit], None],
    output: str,
    interval: str | None,
) -> StreamingQuery:
    folder = OutputFolder(requests.sparkSession, output)

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        write_responses(
            resolve_models(
                deduplicate_across_batches(
                    batch, "request_id", "received_at", folder, commit
                )
            ),
            commit,
        )

    return start_micro_batches(requests, folder, process_batch, interval)
