"""Model persistence. Each model is stored by run id with its signature, class names, parameters and input example."""

from __future__ import annotations

import base64
import hashlib
import io
from dataclasses import fields

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from modelframes.functions.columns import column
from modelframes.models.base import Classifier
from modelframes.models.boosting import BoostedTrees
from modelframes.models.external import OutsideClassifier
from modelframes.models.forest import Forest
from modelframes.models.logistic import SoftmaxClassifier
from modelframes.models.naive_bayes import NaiveBayes
from modelframes.models.nearest import NeighborClassifier
from modelframes.models.prepared import PreparedClassifier
from modelframes.models.svm import SupportVectorClassifier
from modelframes.operators.splitting import head_rows
from modelframes.roles import Roles
from modelframes.sources.files import read_bytes, read_json_document, write_bytes
from modelframes.sources.output import Commit, OutputFolder

_MODEL_CLASSES = {
    model_class.__name__: model_class
    for model_class in (
        BoostedTrees,
        Forest,
        NaiveBayes,
        NeighborClassifier,
        OutsideClassifier,
        PreparedClassifier,
        SoftmaxClassifier,
        SupportVectorClassifier,
    )
}


def get_input_example(
    train: DataFrame, roles: Roles, n_rows: int = 5
) -> list[dict[str, float]]:
    """Return the feature values of the first ``n_rows`` valid training rows, ordered by id."""
    example_df = head_rows(
        roles.clean(train.where(roles.is_usable())), [roles.id], n_rows
    )
    return [
        row.asDict()
        for row in example_df.select(*map(column, roles.features)).collect()
    ]


def save_model(
    commit: Commit,
    run_id: str,
    model: Classifier,
    input_example: list[dict[str, float]],
) -> None:
    """Save a model to ``models/<run_id>``. Fields that scale with the training data are written as Parquet.

    Only external models are pickled; their artifact is written to a separate file with a recorded checksum.
    """
    values = {}
    arrays = {}
    checksums = {}
    table_fields = []
    model_fields = []
    for field in fields(model):
        value = getattr(model, field.name)
        if isinstance(value, DataFrame):
            commit.table(f"models/{run_id}/{field.name}", value)
            table_fields.append(field.name)
        elif isinstance(value, Classifier):
            save_model(commit, f"{run_id}/{field.name}", value, [])
            model_fields.append(field.name)
        elif isinstance(value, bytes):
            write_bytes(
                commit.spark, value, commit.path(f"models/{run_id}/{field.name}")
            )
            checksums[field.name] = hashlib.sha256(value).hexdigest()
        elif isinstance(value, np.ndarray):
            buffer = io.BytesIO()
            np.save(buffer, value, allow_pickle=False)
            arrays[field.name] = base64.b64encode(buffer.getvalue()).decode()
        else:
            values[field.name] = value
    signature = {
        "inputs": dict.fromkeys(model.features, "double"),
        "outputs": {"prediction": "bigint", "probabilities": "array<double>"},
        "class_names": dict(zip(model.classes, model.class_names)),
    }
    commit.document(f"models/{run_id}/signature.json", signature)
    commit.document(f"models/{run_id}/input_example.json", input_example)
    manifest = {
        "values": values,
        "arrays": arrays,
        "files": checksums,
        "tables": table_fields,
        "models": model_fields,
    }
    commit.document(
        f"models/{run_id}/model.json", {"kind": type(model).__name__, **manifest}
    )


def load_model(folder: OutputFolder, run_id: str) -> Classifier:
    """Load the model saved by a run. Its ``transform`` rejects input that is missing a column from the signature."""
    return load_model_at(folder.spark, folder.latest_path(f"models/{run_id}"))


def load_model_at(spark: SparkSession, path: str) -> Classifier:
    """Load a model from the ``model_path`` in its run record."""
    manifest = read_json_document(spark, f"{path}/model.json")
    return _MODEL_CLASSES[manifest["kind"]](
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in manifest["values"].items()
        },
        **{
            name: np.load(io.BytesIO(base64.b64decode(encoded)))
            for name, encoded in manifest["arrays"].items()
        },
        **{
            name: _read_verified_bytes(spark, f"{path}/{name}", checksum)
            for name, checksum in manifest.get("files", {}).items()
        },
        **{name: spark.read.parquet(f"{path}/{name}") for name in manifest["tables"]},
        **{
            name: load_model_at(spark, f"{path}/{name}")
            for name in manifest.get("models", ())
        },
    )


def _read_verified_bytes(spark: SparkSession, path: str, checksum: str) -> bytes:
    content = read_bytes(spark, path)
    if hashlib.sha256(content).hexdigest() != checksum:
        raise OSError(f"{path} has changed since it was saved.")
    return content
