"""Tests for the model training, comparison, cross-validation, tuning and release jobs and their output artifacts."""

from __future__ import annotations

import json
import math
import time
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from modelframes.models import catalog
from modelframes.operators import runs
from modelframes.operators.splitting import stratified_kfold
from modelframes.plans.training import fit_with_preprocessing, train_and_log
from modelframes.queries.shared import read_usable_specimens
from modelframes.sources.files import read_csv, read_json_document
from modelframes.sources.labeled import LabeledTable
from modelframes.sources.model_store import load_model
from modelframes.sources.output import OutputFolder
from modelframes.sources.run_records import read_recorded_metrics
from modelframes.sources.tables import FEATURES, SPECIMEN_ROLES, read_table
from tests.support import records, table, collect_tuples

BROKEN_FAMILY = replace(
    catalog.SVM_LINEAR, name="Broken", defaults={"kernel": "linear", "C": -1}
)


@pytest.fixture
def specimens(spark, data_dir):
    return read_usable_specimens(spark, data_dir)


@pytest.fixture
def folder(spark, output):
    return OutputFolder(spark, output)


def document(folder, name):
    return read_json_document(folder.spark, folder.latest_path(name))


def read_latest_csv(folder, name):
    return read_csv(folder.spark, folder.latest_path(name))


def compute_accuracy(model, df):
    return (
        model.transform(df)
        .agg(F.avg(F.expr("int(prediction = class_label)")))
        .first()[0]
    )


def test_training_logs_run_and_saves_evaluated_model(specimens, folder):
    result = train_and_log(
        specimens, SPECIMEN_ROLES, folder.root, n_trees=20, max_depth=6, seed=7
    )
    run_id = result.run.run_id
    n_rows = specimens.count()
    metrics = dict(
        collect_tuples(read_recorded_metrics(folder), "metric_name", "metric_value")
    )
    assert (metrics["total_samples"], metrics["test_samples"]) == (
        n_rows,
        math.ceil(n_rows / 5),
    )

    split_df = specimens.join(result.rows.select("specimen_id", "split"), "specimen_id")
    assert (
        compute_accuracy(load_model(folder, run_id), split_df.where("split = 'test'"))
        == metrics["accuracy"]
        > 0.85
    )
    expected_example_df = (
        split_df.where("split = 'train'")
        .orderBy("specimen_id")
        .limit(5)
        .select(*FEATURES)
    )
    assert document(folder, f"models/{run_id}/input_example.json") == records(
        expected_example_df
    )
    assert list(document(folder, f"models/{run_id}/signature.json")["inputs"]) == list(
        FEATURES
    )
    assert (
        dict(
            collect_tuples(
                read_latest_csv(folder, "class_counts")
                .groupBy("split")
                .sum("n_samples")
            )
        )["all"]
        == n_rows
    )


def test_saved_model_imputes_scales_and_decodes_labels(spark, folder):
    rows = [
        (1, 1.0, None, "Émile "),
        (2, 3.0, None, "Émile "),
        (3, 20.0, None, "zoe"),
        (4, None, None, "Mid"),
    ]
    raw_df = spark.createDataFrame(
        [*rows, (5, 1e6, None, None)], "id int, size double, empty double, kind string"
    )
    run = fit_with_preprocessing(
        LabeledTable.of(raw_df, row_id="id"),
        catalog.DECISION_TREE,
        folder.root,
        scale="minmax",
    )
    model = load_model(folder, run.run_id)
    assert (model.fills, model.class_names) == (
        {"size": 8.0, "empty": 0.0},
        ("Mid", "zoe", "Émile "),
    )
    predictions_df = model.transform(raw_df.where("id < 5")).withColumn(
        "answer", model.name_of(F.col("prediction"))
    )
    assert collect_tuples(predictions_df, "id", "size", "empty", "answer") == rows
    assert collect_tuples(predictions_df, "id", "n_imputed") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 2),
    ]
