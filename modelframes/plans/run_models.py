"""Scoring with a per-row ``model`` column, as added by ``registry.with_saved_model``.

Linear scorers are embedded in the row, so any number of them can be applied in one scan. Each saved classifier scores
only the rows that reference it. With a few classifiers the input is filtered once per model; with more, it is first
written to scratch storage partitioned by model.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from functools import lru_cache, partial
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from modelframes.functions.columns import all_present, column
from modelframes.functions.scoring import linear_prediction, linear_probabilities
from modelframes.models.base import Classifier
from modelframes.models.logistic import SoftmaxClassifier
from modelframes.models.training_set import class_labels_literal
from modelframes.operators.relational import with_columns_computed_once
from modelframes.session import new_scratch_path, union_all
from modelframes.sources.model_store import load_model_at

# Above this many models, writing the input partitioned by model is cheaper than filtering it once per model.
_MAX_FILTER_BRANCHES = 3
# Maximum number of saved classifiers per query plan, and maximum number cached by a stream.
_MODELS_PER_WAVE, KEPT_MODELS = 25, 256

ModelLoader = Callable[[str], Classifier]


def make_cached_loader(spark: SparkSession, capacity: int = KEPT_MODELS) -> ModelLoader:
    """Return a model loader backed by an LRU cache of up to ``capacity`` classifiers, keyed by path."""
    return lru_cache(capacity)(partial(load_model_at, spark))


def resolve_classifier(
    spark: SparkSession, model: Row, features: Sequence[str]
) -> Classifier:
    """Load the saved classifier referenced by a ``model`` struct, or build one from its linear scorer."""
    if path := model.asDict().get("path"):
        return load_model_at(spark, path)
    scorer = sorted(
        (entry.asDict() for entry in model.linear),
        key=lambda entry: entry["class_label"],
    )
    return SoftmaxClassifier(
        tuple(features), tuple(entry["class_label"] for entry in scorer), scorer
    )


class RequiredScorers(NamedTuple):
    """The models referenced by a DataFrame's ``model`` column. None in ``paths`` represents rows with no model path.

    For linear scorers, classes within ``tie_tolerance`` of the highest score are tied, and the lowest label is chosen.
    """

    model: str
    paths: list[str | None]
    load: ModelLoader
    tie_tolerance: float

    @classmethod
    def of(
        cls,
        df: DataFrame,
        model: str = "model",
        load: ModelLoader | None = None,
        tie_tolerance: float = 0.0,
    ) -> RequiredScorers:
        paths = []
        if "path" in df.schema[model].dataType.names:
            paths = [
                path for (path,) in df.select(F.col(model)["path"]).distinct().collect()
            ]
        return cls(
            model,
            paths or [None],
            load or partial(load_model_at, df.sparkSession),
            tie_tolerance,
        )

    @property
    def are_linear(self) -> bool:
        return self.paths == [None]


def with_predictions(
    rows: DataFrame,
    features: Sequence[str],
    scorers: RequiredScorers,
    with_probabilities: bool = False,
) -> DataFrame:
    """Add ``prediction``, null if the model or any feature is missing. Rows must only reference models in ``scorers``.

    With ``with_probabilities``, also add the model's ``classes``, ``class_names`` (if any) and ``probabilities``.
    """
    scorer = F.col(scorers.model)["linear"]
    feature_cols = list(map(column, features))
    has_all_features = all_present(features)
    output_exprs = {
        "prediction": linear_prediction(scorer, feature_cols, scorers.tie_tolerance)
    }
    if with_probabilities:
        output_exprs.update(
            classes=scorer["class_label"],
            class_names=F.lit(None).cast("array<string>"),
            probabilities=linear_probabilities(scorer, feature_cols),
        )

    def apply_model(model_rows: DataFrame, path: str | None) -> DataFrame:
        if path is None:
            linear_cols = {
                name: F.when(has_all_features, expr)
                for name, expr in output_exprs.items()
            }
            return (
                with_columns_computed_once(model_rows, **linear_cols)
                if with_probabilities
                else model_rows.withColumns(linear_cols)
            )
        classifier = scorers.load(path)
        class_metadata = {
            "classes": class_labels_literal(classifier.classes),
            "class_names": classifier.names(),
        }
        output_cols = [
            F.when(has_all_features, F.col(name)).alias(name) for name in output_exprs
        ]
        return (
            classifier.transform(model_rows)
            .withColumns(class_metadata)
            .select(*map(column, rows.columns), *output_cols)
        )

    if len(scorers.paths) == 1:
        return apply_model(rows, *scorers.paths)
    spark = rows.sparkSession
    model_path = F.col(scorers.model)["path"]
    if len(scorers.paths) <= _MAX_FILTER_BRANCHES:
        return union_all(
            apply_model(rows.where(model_path.eqNullSafe(path)), path)
            for path in scorers.paths
        )

    staging_path = new_scratch_path(spark, "rows-by-model")
    output_path = new_scratch_path(spark, "scored-rows")
    keyed = rows.withColumn("model_key", F.md5(F.coalesce(model_path, F.lit(""))))
    keyed.write.partitionBy("model_key").parquet(staging_path)
    staged = spark.read.schema(keyed.schema).parquet(staging_path)

    def apply_model_batch(paths: Sequence[str | None]) -> DataFrame:
        partition_keys = {
            path: hashlib.md5((path or "").encode()).hexdigest() for path in paths
        }
        return union_all(
            apply_model(
                staged.where(staged.model_key == partition_keys[path]).drop(
                    "model_key"
                ),
                path,
            )
            for path in paths
        )

    if len(scorers.paths) <= _MODELS_PER_WAVE:
        return apply_model_batch(scorers.paths)
    for paths in batched(scorers.paths, _MODELS_PER_WAVE):
        apply_model_batch(paths).write.parquet(output_path, mode="append")
    return spark.read.parquet(output_path)
