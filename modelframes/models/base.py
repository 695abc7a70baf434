"""Base classes and shared helpers for model families and fitted classifiers."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelframes.functions.arrays import VECTOR_COL, to_lists, to_matrix
from modelframes.functions.columns import all_present, measured, nested_literal
from modelframes.models.training_set import ALL_ROWS, TrainingSet, class_labels_literal
from modelframes.operators.evaluation import confusion_cells
from modelframes.operators.left_out import LeaveOneOutEffects

Params = Mapping[str, Any]
Setting = TypeVar("Setting", bound=Hashable)


@dataclass(frozen=True)
class Classifier(ABC):
    """A fitted model over named features. ``classes`` is sorted ascending; ``class_names``, if set, aligns with it."""

    features: tuple[str, ...]
    classes: tuple[int, ...]
    class_names: tuple[str | None, ...] = field(default=(), kw_only=True)

    def names(self) -> Column:
        """Return the class names as an array literal, or null if the model has none."""
        return F.lit(list(self.class_names) or None).cast("array<string>")

    def name_of(self, label: Column) -> Column:
        return F.get(
            self.names(),
            F.array_position(class_labels_literal(self.classes), label).cast("int") - 1,
        )

    def require_features(self, df: DataFrame) -> None:
        missing = [name for name in self.features if name not in df.columns]
        if missing:
            raise ValueError(f"The input lacks columns that the model needs: {missing}")

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``probabilities`` (one per class). Both are null where a feature is missing."""
        self.require_features(df)
        vector = F.array(
            *[F.coalesce(measured(name), F.lit(0.0)) for name in self.features]
        )
        scored_df = self.score_vectors(df.withColumn(VECTOR_COL, vector)).drop(
            VECTOR_COL
        )
        is_complete = all_present(self.features)
        return scored_df.withColumns(
            {
                name: F.when(is_complete, F.col(name))
                for name in ("prediction", "probabilities")
            }
        )

    @abstractmethod
    def score_vectors(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``probabilities`` to rows whose ``feature_vector`` has no missing values."""


@dataclass(frozen=True)
class ModelFamily(ABC, Generic[Setting]):
    """A classification algorithm with its default parameters and hyperparameter search grid."""

    name: str
    defaults: Params
    grid: Mapping[str, Sequence[Any]] = field(default_factory=dict)

    def fit(
        self, data: TrainingSet, params: Params | None = None, fold: int = ALL_ROWS
    ) -> Classifier:
        """Fit a model on all rows, or on the training split of ``fold``."""
        model = self._fit(data, self._checked_setting(params or {}, data), fold)
        return replace(
            model,
            class_names=(
                tuple(map(data.class_names.get, model.classes))
                if data.class_names
                else ()
            ),
        )

    def cross_validate(
        self,
        data: TrainingSet,
        candidates: Sequence[Params] = ({},),
        with_train: bool = False,
    ) -> DataFrame:
        """Return confusion matrix counts by ``candidate_no`` (1-based), ``fold`` and ``split``.

        Equivalent candidates are deduplicated and fitted once. Each family shares scans across fits where its
        algorithm allows.
        """
        candidate_nos_by_setting: dict[Setting, list[int]] = {}
        for candidate_no, params in enumerate(candidates, 1):
            candidate_nos_by_setting.setdefault(
                self._checked_setting(params, data), []
            ).append(candidate_no)
        confusion_df = self._cross_validate(
            data, list(candidate_nos_by_setting), with_train
        )
        candidate_nos = nested_literal(
            list(candidate_nos_by_setting.values()), "array<array<int>>"
        )
        return confusion_df.withColumn(
            "candidate_no", F.explode(candidate_nos[F.col("setting_no")])
        ).drop("setting_no")

    def leave_one_out(
        self, data: TrainingSet, params: Params | None = None
    ) -> DataFrame:
        """Return leave-one-out predictions as ``id``, ``actual`` and ``prediction``, without refitting."""
        raise NotImplementedError(
            f"{self.name} needs one fit for each of {data.n_rows} rows: ask for refits."
        )

    def left_out_effects(
        self, data: TrainingSet, params: Params | None = None
    ) -> LeaveOneOutEffects:
        """Return leave-one-out predictions, plus the training predictions that change in each fold."""
        raise NotImplementedError(
            f"{self.name} needs one fit for each of {data.n_rows} rows: ask for refits."
        )

    def _checked_setting(self, params: Params, data: TrainingSet) -> Setting:
        unknown = sorted(set(params) - set(self.defaults))
        if unknown:
            raise ValueError(f"{self.name} has no parameters {unknown}")
        return self._setting({**self.defaults, **params}, len(data.features))

    @abstractmethod
    def _setting(self, params: Params, n_features: int) -> Setting:
        """Normalize a full parameter set so that settings producing the same model compare equal."""

    @abstractmethod
    def _fit(self, data: TrainingSet, setting: Setting, fold: int) -> Classifier:
        """Fit one model."""

    @abstractmethod
    def _cross_validate(
        self, data: TrainingSet, settings: Sequence[Setting], with_train: bool
    ) -> DataFrame:
        """Return confusion matrix counts by ``setting_no`` (0-based), ``fold`` and ``split``."""


def argmax_class(classes: Sequence[int], scores: Column | str) -> Column:
    """Return the class with the highest score. Ties go to the lowest class label."""
    return F.get(
        class_labels_literal(classes),
        F.array_position(scores, F.array_max(scores)).cast("int") - 1,
    )


def map_vectors(
    func: Callable[[np.ndarray], np.ndarray], result_type: str = "array<double>"
) -> Column:
    """Apply a matrix-to-matrix function to ``feature_vector``, one Arrow batch at a time."""

    @F.arrow_udf(result_type)
    def map_batch(vectors: pa.Array) -> pa.Array:
        return to_lists(func(to_matrix(vectors)))

    # Catalyst never duplicates a nondeterministic UDF, so filtering on the result cannot score rows twice.
    return map_batch.asNondeterministic()(VECTOR_COL)


def fold_confusion(predictions_df: DataFrame) -> DataFrame:
    return confusion_cells(predictions_df, ["setting_no", "fold", "split"])


def evaluate_cases(
    eval_df: DataFrame,
    classes: Sequence[int],
    n_settings: int,
    predict: Callable[[int, np.ndarray], np.ndarray],
) -> DataFrame:
    """Return confusion counts for in-memory models. ``predict(fold, vectors)`` returns a class index per setting."""

    @F.arrow_udf("array<int>")
    def predict_indices(folds: pa.Array, vectors: pa.Array) -> pa.Array:
        fold_ids = folds.to_numpy()
        matrix = to_matrix(vectors)
        result = np.empty((len(matrix), n_settings), np.int32)
        for fold in np.unique(fold_ids):
            result[fold_ids == fold] = predict(int(fold), matrix[fold_ids == fold])
        return to_lists(result)

    scored_df = eval_df.select(
        "*",
        F.posexplode(predict_indices("fold", VECTOR_COL)).alias(
            "setting_no", "class_no"
        ),
    )
    return fold_confusion(
        scored_df.withColumn(
            "prediction", F.get(class_labels_literal(classes), "class_no")
        )
    )
