"""Adapters for externally trained models, which only need to implement ``predict``."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any, Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from modelframes.functions.arrays import VECTOR_COL, to_lists
from modelframes.functions.columns import measured
from modelframes.models.base import Classifier
from modelframes.shipping import Shipped

# Every worker loads the full external model into memory, so larger artifacts are rejected.
MAX_ARTIFACT_BYTES = 512 << 20


class Predictor(Protocol):
    def predict(self, batch: pd.DataFrame) -> Sequence[Any]:
        """Return one class label per row of a feature batch."""


@dataclass(frozen=True)
class OutsideClassifier(Classifier):
    """A pickled ``Predictor`` with integer labels that can be saved, registered and served like any fitted model.

    The ``artifact`` is broadcast as is and unpickled once per worker. Unpickling can execute arbitrary code, so only
    use trusted models. The model's dependencies must be installed on the executors. ``probabilities`` is null unless
    ``has_probabilities`` is set.
    """

    artifact: bytes = field(repr=False)
    has_probabilities: bool = False

    def __post_init__(self) -> None:
        if len(self.artifact) > MAX_ARTIFACT_BYTES:
            raise ValueError(
                f"The model takes {len(self.artifact)} bytes, more than the {MAX_ARTIFACT_BYTES} allowed."
            )

    @classmethod
    def of(
        cls,
        model: Predictor,
        features: Sequence[str],
        classes: Mapping[int, str | None] | None = None,
    ) -> OutsideClassifier:
        """Wrap a model as a classifier.

        If ``classes`` (label to name) is given and the model has ``predict_proba``, that method is used too. It must
        return one column per class, in ascending label order.
        """
        if not callable(getattr(model, "predict", None)):
            raise TypeError(f"{type(model).__name__} has no method predict.")
        labels = tuple(sorted(classes or ()))
        names = tuple(classes[label] for label in labels)
        has_proba = bool(labels) and hasattr(model, "predict_proba")
        return cls(
            tuple(features),
            labels,
            cloudpickle.dumps(model),
            has_proba,
            class_names=names if any(names) else (),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``probabilities``. Rows with a missing feature are not passed to the model."""
        self.require_features(df)
        return df.withColumns(self._answers(list(map(measured, self.features))))

    def score_vectors(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            self._answers([F.col(VECTOR_COL)[i] for i in range(len(self.features))])
        )

    @cached_property
    def _shipped(self) -> Shipped[Predictor]:
        return Shipped(
            SparkSession.active(), self.artifact, pickle.loads, len(self.artifact)
        )

    def _answers(self, feature_cols: Sequence[Column]) -> dict[str, Column]:
        broadcast_model = self._shipped
        n_classes = len(self.classes)

        def predict_proba(batch: pd.DataFrame) -> pa.Array:
            return to_lists(
                np.asarray(broadcast_model.get().predict_proba(batch), float).reshape(
                    len(batch), n_classes
                )
            )

        predict_udf = _complete_rows_udf(
            lambda batch: broadcast_model.get().predict(batch), self.features, "bigint"
        )
        probabilities = F.lit(None).cast("array<double>")
        if self.has_probabilities:
            probabilities = _complete_rows_udf(
                predict_proba, self.features, "array<double>"
            )(*feature_cols)
        return {
            "prediction": predict_udf(*feature_cols),
            "probabilities": probabilities,
        }


def predict_with_model(
    df: DataFrame, model: Predictor, features: Sequence[str], class_type: str = "bigint"
) -> DataFrame:
    """Add ``prediction``, or null where a feature is missing.

    Only the feature columns are sent to Python, and incomplete rows are not passed to the model.
    """
    return df.withColumn(
        "prediction",
        _complete_rows_udf(model.predict, features, class_type)(
            *map(measured, features)
        ),
    )


def _complete_rows_udf(
    predict_fn: Callable[[pd.DataFrame], Sequence[Any]],
    features: Sequence[str],
    result_type: str,
) -> Callable[..., Column]:
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def predict_batch(*columns: pa.Array) -> pa.Array:
        batch = pa.table(list(columns), names=list(features)).to_pandas()
        is_complete = batch.notna().all(axis=1).to_numpy()
        predictions = (
            predict_fn(batch[is_complete].reset_index(drop=True))
            if is_complete.any()
            else []
        )
        if len(predictions) != is_complete.sum():
            raise ValueError(
                f"The model gave {len(predictions)} predictions for {is_complete.sum()} rows."
            )
        return pa.array(predictions, arrow_type).take(
            pa.array(np.cumsum(is_complete) - 1, mask=~is_complete)
        )

    # Catalyst never duplicates a nondeterministic UDF, so filtering on the result cannot score rows twice.
    return predict_batch.asNondeterministic()
