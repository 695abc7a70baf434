"""Save and load text classifiers as JSON, so a model can be trained once and used to score many corpora."""

from __future__ import annotations

from dataclasses import fields

import numpy as np
from pyspark.sql import SparkSession

from modelframes.llm.quality import Gaussian, QualityModel
from modelframes.llm.toxicity import ToxicityModel
from modelframes.sources.files import read_json_document, write_json_document


def save_text_model(
    spark: SparkSession, model: QualityModel | ToxicityModel, path: str
) -> None:
    """Write a model to a new file. The reloaded model produces identical scores."""
    params = {field.name: getattr(model, field.name) for field in fields(model)}
    if isinstance(model, QualityModel):
        serialized = {
            name: _arrays_to_lists(gaussian._asdict())
            for name, gaussian in params.items()
        }
    else:
        serialized = _arrays_to_lists(params)
    write_json_document(
        spark, {"kind": type(model).__name__, "parts": serialized}, path
    )


def load_text_model(spark: SparkSession, path: str) -> QualityModel | ToxicityModel:
    payload = read_json_document(spark, path)
    if payload["kind"] == QualityModel.__name__:
        return QualityModel(
            **{
                name: Gaussian(**_lists_to_arrays(gaussian_params))
                for name, gaussian_params in payload["parts"].items()
            }
        )
    if payload["kind"] != ToxicityModel.__name__:
        raise ValueError(f"{path} holds no text classifier.")
    # A model without subwords is serialized with empty lists, so restore the dtype and shape explicitly.
    params = _lists_to_arrays(payload["parts"])
    embeddings = params["embeddings"].reshape(-1, len(params["weights"]))
    return ToxicityModel(
        params["buckets"].astype(np.int64),
        embeddings,
        params["weights"],
        params["bias"],
    )


def _arrays_to_lists(arrays: dict[str, np.ndarray | float]) -> dict[str, list | float]:
    return {name: np.asarray(values).tolist() for name, values in arrays.items()}


def _lists_to_arrays(lists: dict[str, list | float]) -> dict[str, np.ndarray]:
    return {name: np.array(values) for name, values in lists.items()}
