"""Tests for request parsing and responses, using Python's JSON parser as the reference."""

from __future__ import annotations

import json
import math
import random

import pytest
from pyspark.sql import functions as F

from modelframes.operators import requests
from modelframes.operators.registry import with_registered_model
from modelframes.operators.requests import BATCH, LINE, SINGLE
from modelframes.plans.serving import serve_json_requests
from modelframes.queries import serving
from modelframes.sources.tables import FEATURE_HEADERS, FEATURES, read_table
from tests.made_up import make_registry_with_scorers
from tests.support import records, table, collect_tuples

NAMED_FEATURES_JSON = json.dumps(dict(zip(FEATURE_HEADERS.values(), [1, 2.5, 3e0, -4])))
# Synthetic payloads, most of them intentionally invalid.
INSTANCES = [
    "[1, 2.5, 3e0, -4]",
    "[1E+2,0.1e-3,123456789012345678901234567890,0.30000000000000004]",
    "[1, 2, 3]",
    "[1, 2, 3, 4, 5]",
    "[]",
    '"[1, 2, 3, 4]"',
    *[
        f"[{invalid_value}, 2, 3, 4]"
        for invalid_value in (
            '"1"',
            '"NaN"',
            "null",
            "true",
            "[1]",
            "{}",
            "1e999",
            "NaN",
            "Infinity",
            "01",
            "1.",
            "+1",
            ".5",
        )
    ],
    "[1, 2, 3, 4,]",
    "null",
    "4",
    "{}",
    NAMED_FEATURES_JSON,
    NAMED_FEATURES_JSON.replace("2.5", '"2.5"'),
    NAMED_FEATURES_JSON.replace("2.5", "null"),
    NAMED_FEATURES_JSON.replace("sepal width", "Sepal width"),
    NAMED_FEATURES_JSON.replace("sepal width", "sepal\\u0020width"),
    NAMED_FEATURES_JSON[:-1]
    + ', "sepal width (cm)": 9, "note": {"a": 1, "a": ["\\"]}", "\\\\"]}}',
    NAMED_FEATURES_JSON[:-1] + ', "sepal width (cm)": "later and wrong"}',
    json.dumps(NAMED_FEATURES_JSON),
]
PAYLOADS = [
    None,
    "",
    " \n",
    "{ }",
    '{"rows": []}',
    "{'features': [1, 2, 3, 4]}",
    "{features: [1, 2, 3, 4]}",
    '{"Features": [1, 2, 3, 4]}',
    '{"~features": [1, 2, 3, 4]}',
    '{"features": [1, 2, 3, 4], "note": "raw\ttab"}',
    '{"features": [1, 2, 3, 4], "note": "' + 'a\\"' * 20_000 + '"}',
    '{"features": 1, "features": [1, 2, 3, 4], "instances": 1, "instances": [[1, 2, 3, 4]]}',
    '{"features": [1, 2, 3, 4], "features": null, "instances": [[1, 2, 3, 4]], "instances": null}',
    NAMED_FEATURES_JSON[:-1] + ', "features": null}',
    *[
        ' \r\n{"features": [1, 2, 3, 4], "instances": [ [1, 2, 3, 4] ]}' + suffix
        for suffix in ("\t\n", " x", "]", ",{}", "{}", ',{"end":0}]', ' "', " // note")
    ],
    *INSTANCES,
    *[f'{{"features": {instance}, "instances": {instance}}}' for instance in INSTANCES],
    *[
        f'{{"instances": [{first}, {second}]}}'
        for first in (INSTANCES[0], NAMED_FEATURES_JSON, "null", "4")
        for second in INSTANCES
    ],
]


def generate_mutated_payloads(n_payloads):
    """Fuzz valid payloads by deleting, replacing or inserting at most one character."""
    rng = random.Random(8)
    valid_payloads = [
        NAMED_FEATURES_JSON,
        '{"features": [1, 2.5, 3e0, -4], "a": "b\\"c"}',
        f'{{"instances": [{NAMED_FEATURES_JSON}]}}',
        '{"instances": [[1,2,3,4],[5,6,7,8]]}',
    ]
    for _ in range(n_payloads):
        payload = rng.choice(valid_payloads)
        pos = rng.randrange(len(payload))
        yield payload[:pos] + rng.choice(["", *'"\\[]{},:0e- ']) + payload[
            pos + rng.randrange(2) :
        ]


def parse_in_python(endpoint, payload):
    """Parse a request with Python's JSON parser and return the expected (status, instances)."""

    def reject_constant(constant):
        raise ValueError(constant)

    def parse_features(instance, expected_type):
        if not isinstance(instance, expected_type):
            return None
        values = (
            instance
            if expected_type is list
            else [instance.get(name) for name in FEATURE_HEADERS.values()]
        )
        is_valid = len(values) == 4 and all(
            type(value) in (int, float) and math.isfinite(value) for value in values
        )
        return [float(value) for value in values] if is_valid else None

    try:
        body = json.loads(payload, parse_constant=reject_constant)
    except (TypeError, ValueError):
        body = None
    if not isinstance(body, dict):
        return "malformed", None
    if endpoint == SINGLE:
        instance = (
            parse_features(body["features"], list)
            if "features" in body
            else parse_features(body, dict)
        )
        return (
            ("ok", [instance])
            if instance
            else ("bad_features" if body else "no_data", None)
        )
    raw_instances = body.get("instances")
    if not isinstance(raw_instances, list) or not raw_instances:
        return "no_instances", None
    instances = [
        parse_features(instance, list if isinstance(raw_instances[0], list) else dict)
        for instance in raw_instances
    ]
    return ("ok", instances) if all(instances) else ("bad_instance", None)


def make_request_table(spark, endpoint, payloads, **selector):
    rows = [
        {"request_id": i, "endpoint": endpoint, "payload": payload, **selector}
        for i, payload in enumerate(payloads)
    ]
    return table(spark, "serving_requests", rows)


@pytest.mark.parametrize("endpoint", [SINGLE, BATCH])
def test_payload_parsing_matches_python_json_parser(spark, endpoint):
    parsed_df = requests.parse_json_requests(
        make_request_table(
            spark, endpoint, [*PAYLOADS, *generate_mutated_payloads(4_000)]
        ),
        FEATURE_HEADERS,
    )
    for row in records(parsed_df):
        assert (row["status"], row["instances"]) == parse_in_python(
            endpoint, row["payload"]
        ), row["payload"]


def test_stored_requests_explode_to_one_row_per_instance(spark, data_dir):
    expected = {SINGLE: [], BATCH: []}
    for request_id, endpoint, payload in set(
        collect_tuples(
            read_table(spark, data_dir, "serving_requests"),
            "request_id",
            "endpoint",
            "payload",
        )
    ):
        if endpoint in expected:
            status, instances = parse_in_python(endpoint, payload)
            numbered_instances = (
                enumerate(instances, 1) if instances else [(0, [None] * 4)]
            )
            expected[endpoint] += [
                (request_id, instance_no, status, *values)
                for instance_no, values in numbered_instances
            ]
    assert collect_tuples(serving.parse_batch_requests(spark, data_dir)) == sorted(
        expected[BATCH]
    )
    single_requests_df = serving.parse_single_requests(spark, data_dir)
    assert collect_tuples(single_requests_df.drop("shape")) == sorted(
        (row[0], *row[2:]) for row in expected[SINGLE]
    )
    assert single_requests_df.where(
        F.col("shape").isNull() != F.col("status").isin("malformed", "no_data")
    ).isEmpty()


def test_positional_values_are_bound_to_feature_names_or_rejected(spark):
    requests_df = make_request_table(
        spark,
        SINGLE,
        ['{"features": [1, 2, 3, 4]}', '{"features": [1]}', NAMED_FEATURES_JSON],
    )
    bound_rows = collect_tuples(
        requests.bind_positional_requests(requests_df, FEATURES),
        "request_id",
        "petal_length",
        "error",
    )
    assert bound_rows == [(0, 3.0, None), (1, None, "Expected 4 features, got 1")]


def test_feature_lines_accept_only_finite_decimals(spark):
    expected_statuses = {
        " 1, +2.,.3 ,-4e-1": "ok",
        "1,2,3": "wrong_arity",
        "1,2,3,4,5": "wrong_arity",
        None: "not_numeric",
        "": "not_numeric",
        **{
            f"1,2,3,{invalid_value}": "not_numeric"
            for invalid_value in (
                "",
                "NaN",
                "inf",
                "4d",
                "0x1p3",
                "1e999",
                "4\n",
                "\t4",
                "٤",
                "4,x",
            )
        },
    }
    parsed_df = requests.parse_feature_lines(
        make_request_table(spark, LINE, list(expected_statuses)), FEATURES
    )
    assert dict(collect_tuples(parsed_df, "payload", "status")) == expected_statuses
    assert collect_tuples(
        parsed_df.dropna(how="all", subset=list(FEATURES)), *FEATURES
    ) == [(1.0, 2.0, 0.3, -0.4)]


def test_responses_contain_predictions_or_an_error(spark):
    request_dfs = [
        make_request_table(
            spark,
            SINGLE,
            ['{"features": [9, 0, 0, 0]}', "{}", "[1]"],
            model_name="sorter",
        ),
        make_request_table(
            spark,
            BATCH,
            [
                '{"instances": [[9,0,0,0], [1,0,0,0], [1e308,0,0,0]]}',
                '{"rows": 1}',
                '{"instances": []}',
            ],
            model_name="sorter",
            stage="Staging",
        ),
        make_request_table(spark, SINGLE, ["{}"], model_name="Sorter"),
    ]
    actual = []
    for requests_df in request_dfs:
        responses = serve_json_requests(
            with_registered_model(requests_df, *make_registry_with_scorers(spark)),
            FEATURE_HEADERS,
        )
        actual += [
            (status_code, json.loads(body))
            for _, status_code, body in collect_tuples(
                responses.withColumn("body", F.to_json("body"))
            )
        ]
    assert actual == [
        (
            200,
            {
                "prediction": 0,
                "model_info": {
                    "model_name": "sorter",
                    "version": 9,
                    "stage": "Production",
                },
            },
        ),
        (400, {"error": "no_data"}),
        (500, {"error": "malformed"}),
        (
            200,
            {
                "predictions": [1, 0, 1],
                "count": 3,
                "model_info": {
                    "model_name": "sorter",
                    "version": 10,
                    "stage": "Staging",
                },
            },
        ),
        (400, {"error": "no_instances"}),
        (500, {"error": "no_instances"}),
        (503, {"error": "no_model"}),
    ]
