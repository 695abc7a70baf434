"""Serve online requests already resolved to a version and its ``model``. Requests must be deduplicated first."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelframes.functions.columns import column
from modelframes.functions.scoring import linear_prediction
from modelframes.operators import requests
from modelframes.operators.relational import with_columns_computed_once
from modelframes.plans.run_models import ModelLoader, RequiredScorers, with_predictions
from modelframes.session import materialize


def serve_json_requests(
    requests_df: DataFrame,
    headers: Mapping[str, str],
    loader: ModelLoader | None = None,
) -> DataFrame:
    """Score JSON requests and return one response per request, with schema ``requests.RESPONSE_SCHEMA``."""
    parsed = requests.parse_json_requests(requests_df, headers).drop("payload")
    if (scorers := RequiredScorers.of(requests_df, load=loader)).are_linear:
        # Apply linear scorers directly to each request's instance array to avoid a shuffle.
        def predict(instance: Column) -> Column:
            return linear_prediction(
                F.col("model.linear"), [instance[i] for i in range(len(headers))]
            )

        return requests.build_responses(
            with_columns_computed_once(
                parsed, predictions=F.transform("instances", predict)
            )
        )

    parsed = materialize(parsed)
    features = list(headers)
    instances = requests.explode_instances(
        parsed.select("request_id", "model", "instances"), features
    )
    ordered_predictions = F.sort_array(
        F.collect_list(F.struct("instance_no", "prediction"))
    )["prediction"]
    scored = with_predictions(instances, features, scorers)
    request_predictions = scored.groupBy("request_id").agg(
        ordered_predictions.alias("predictions")
    )
    return requests.build_responses(parsed.join(request_predictions, "request_id"))


def serve_feature_lines(
    requests_df: DataFrame, features: Sequence[str], loader: ModelLoader | None = None
) -> DataFrame:
    """Parse comma-separated requests and add a ``prediction``. Requests with no model get ``status`` ``no_model``."""
    has_model = F.col("model").isNotNull()
    validated = requests.parse_feature_lines(requests_df, features).withColumns(
        {
            "status": F.when(has_model, F.col("status")).otherwise("no_model"),
            **{name: F.when(has_model, column(name)) for name in features},
        }
    )
    return with_predictions(
        validated, features, RequiredScorers.of(requests_df, load=loader)
    )
