"""Tests for saving, registering and serving an external model alongside built-in models."""

from __future__ import annotations

import os
import shutil
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from modelframes.models.external import OutsideClassifier
from modelframes.operators.requests import BATCH, flatten_responses
from modelframes.plans.batch_scoring import predict_uploads
from modelframes.plans.training import save_external_model
from modelframes.queries import deployment, serving
from modelframes.queries.shared import CSV_LINES_CTE
from modelframes.session import union_all
from modelframes.sources.model_store import load_model
from modelframes.sources.output import OutputFolder
from modelframes.sources.run_records import read_recorded_runs
from modelframes.sources.tables import FEATURES, stream_files
from modelframes.sources.uploads import Address
from modelframes.streaming.serving import read_responses, serve_requests
from tests.made_up import make_registry_with_scorers, make_uploads, version
from tests.support import (
    HEADER,
    timestamp_at_hour,
    records,
    run_sql,
    table,
    collect_tuples,
)


def make_external_model(load_log_path: Path):
    """Build a classifier that predicts 7 if the first feature is at most 5, and 8 otherwise.

    Each time the model is unpickled, it appends the process ID to `load_log_path`.
    """

    class ThresholdClassifier:
        def __init__(self):
            self.limit = 5

        def __setstate__(self, state):
            vars(self).update(state)
            with load_log_path.open("a") as file:
                print(os.getpid(), file=file)

        def predict(self, features):
            assert tuple(features.columns) == FEATURES and features.notna().all(
                axis=None
            )
            return 7 + (features[FEATURES[0]] > self.limit)

        def predict_proba(self, features):
            return np.where(
                self.predict(features).to_numpy()[:, None] == [7, 8], 0.75, 0.25
            )

    return ThresholdClassifier()


@pytest.fixture
def saved(spark, tmp_path):
    folder = OutputFolder(spark, str(tmp_path / "models"))
    model = make_external_model(tmp_path / "diary")
    return (
        folder,
        save_external_model(
            spark, model, FEATURES, folder.root, {8: "large", 7: "small"}
        ).run_id,
    )


def test_uploads_resolve_external_model_by_version_stage_and_run_alongside_linear_scorers(
    spark, saved, output
):
    (folder, run_id), (versions, runs) = saved, make_registry_with_scorers(spark)
    versions = versions.union(
        table(spark, "model_versions", [version("sorter", 11, "Staging", run_id)])
    )
    selectors = [{"model_version": 11}, {"stage": "Staging"}, {"run_id": run_id}]
    selectors += [{"model_version": 10}, {"stage": "None"}]
    uploads = make_uploads(
        spark,
        *[
            {"data_csv": f"{HEADER}\n1,0,0,0\n9,0,0,0\n9,,0,0", **selector}
            for selector in selectors
        ],
    )
    scored_df = predict_uploads(
        uploads, versions, union_all([runs, read_recorded_runs(folder)]), output
    )
    predictions = [
        prediction
        for *_, prediction in collect_tuples(
            scored_df, "batch_id", "row_no", "prediction"
        )
    ]
    assert predictions == [*[7, 8, None] * 3, 0, 1, None, None, None, None]


def test_stream_needs_model_files_only_for_first_micro_batch(
    spark, saved, tmp_path, output
):
    def send_request(request_id: int) -> None:
        request = {
            "endpoint": BATCH,
            "payload": '{"instances": [[9, 0, 0, 0], [1, 0, 0, 0]]}',
            "received_at": timestamp_at_hour(0),
        }
        table(
            spark, "serving_requests", [{"request_id": request_id, **request}]
        ).write.parquet(input_dir, mode="append")

    (folder, run_id), input_dir = saved, str(tmp_path / "inbox")
    registry_tables = table(spark, "model_versions", []), read_recorded_runs(folder)
    send_request(0)
    request_stream = stream_files(spark, input_dir, "serving_requests")
    query = serve_requests(
        request_stream, *registry_tables, output, "0 seconds", Address(run_id=run_id)
    )
    try:
        query.processAllAvailable()
        shutil.rmtree(tmp_path / "models")
        send_request(1)
        query.processAllAvailable()
    finally:
        query.stop()
    assert (
        collect_tuples(flatten_responses(read_responses(spark, output)), "predictions")
        == [([8, 7],)] * 2
    )


def test_model_is_unpickled_once_per_worker_across_tasks_and_jobs(
    spark, saved, tmp_path
):
    model = load_model(*saved)
    features_df = spark.range(96, numPartitions=24).withColumns(
        dict.fromkeys(FEATURES, F.col("id"))
    )
    for _ in range(3):
        scored_df = model.transform(features_df).select(
            model.name_of(F.col("prediction")), "probabilities"
        )
        assert collect_tuples(scored_df.distinct()) == [
            ("large", [0.25, 0.75]),
            ("small", [0.75, 0.25]),
        ]
        assert spark.sparkContext.range(24, numSlices=24).count() == 24
    loads_by_pid = Counter((tmp_path / "diary").read_text().split())
    assert set(loads_by_pid.values()) == {1} and str(os.getpid()) not in loads_by_pid


def test_rejects_modified_artifact_and_object_without_predict(saved, tmp_path):
    (artifact,) = (tmp_path / "models").glob("commit-*/models/*/artifact")
    artifact.write_bytes(b"spoilt for the test")
    (artifact.parent / ".artifact.crc").unlink()
    with pytest.raises(OSError, match="has changed"):
        load_model(*saved)
    with pytest.raises(TypeError, match="no method predict"):
        OutsideClassifier.of(object(), FEATURES)


def test_deploying_external_model_preserves_scorers_for_other_selectors(
    spark, data_dir
):
    def fetch_rows(sql: str) -> list[dict]:
        return run_sql(sql, data_dir).to_pylist()

    scorers = {row["run_id"]: row["scorer"] for row in fetch_rows("FROM runs")}
    registry = fetch_rows("FROM model_versions ORDER BY model_version DESC")
    max_version = next(
        row["model_version"] for row in registry if row["model_name"] == "bloom-sorter"
    )
    registry.insert(
        0, version("bloom-sorter", max_version + 1, "Production", "outside")
    )

    def reference_predict(selector: dict, vector: list[float]) -> tuple | None:
        lookup_col = "stage" if selector["model_version"] is None else "model_version"
        lookup_key = selector["model_name"], (
            "Production" if selector[lookup_col] is None else selector[lookup_col]
        )
        resolved = next(
            (
                row
                for row in registry
                if (row["model_name"], row[lookup_col]) == lookup_key
            ),
            {},
        )
        resolved = (
            {"run_id": selector["run_id"]} if selector.get("run_id") else resolved
        )
        if resolved.get("run_id") == "outside":
            return (
                resolved["model_version"],
                True,
                0 if vector[2] < 4.0 else 1 if vector[3] < 2.1 else 2,
            )
        if scorer := scorers.get(resolved.get("run_id")):
            negated_scores = [
                (
                    -coefs["intercept"] - np.dot(coefs["weights"], vector),
                    coefs["class_label"],
                )
                for coefs in scorer
            ]
            return resolved.get("model_version"), False, min(negated_scores)[1]
        return None

    lines = fetch_rows(
        f"WITH {CSV_LINES_CTE} FROM csv_lines JOIN batch_files USING (batch_id, task) WHERE good"
    )
    cases = [
        ("file", line["batch_id"], line["row_no"], line, line)
        for line in lines
        if line["task"] == "predict"
    ]
    requests_by_id = {
        row["request_id"]: row for row in fetch_rows("FROM serving_requests")
    }
    parsers = (
        serving.parse_single_requests,
        serving.parse_batch_requests,
        serving.parse_feature_lines,
    )
    for instance in records(
        union_all(parse(spark, data_dir) for parse in parsers).where("status = 'ok'")
    ):
        cases.append(
            (
                "request",
                instance["request_id"],
                instance["instance_no"] or 1,
                requests_by_id[instance["request_id"]],
                instance,
            )
        )
    predictions = [
        (key, reference_predict(selector, [values[name] for name in FEATURES]))
        for *key, selector, values in cases
    ]
    expected = sorted(
        (*key, *prediction) for key, prediction in predictions if prediction
    )
    assert collect_tuples(deployment.deploy_outside_model(spark, data_dir)) == expected
    assert {row[0] for row in expected} == {"file", "request"} and {
        row[4] for row in expected
    } == {False, True}
