"""k-nearest-neighbour classifier. The model is the table of training rows, and scoring is a join against it."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cache, cached_property, partial
from itertools import batched, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelframes.functions.arrays import VECTOR_COL, to_lists
from modelframes.models.base import Classifier, ModelFamily, Params
from modelframes.models.training_set import ALL_ROWS, TrainingSet
from modelframes.operators.inverted_file import IndexConfig, InvertedFileIndex
from modelframes.operators.left_out import LeaveOneOutEffects
from modelframes.operators.neighbors import (
    QUERY_KEY,
    PartitionedPoints,
    broadcast_size,
    make_neighbor_join,
    with_neighbors,
)
from modelframes.session import materialize, persisted, release_shuffles, union_all

# Minkowski exponent of each named metric; "minkowski" reads it from the parameter p.
METRIC_POWERS = {"manhattan": 1, "euclidean": 2}
VOTE_TOLERANCE = 1e-9
# Cross-validation searches folds in batches of up to this many queries, with at least one fold per batch.
_QUERIES_PER_WAVE = 2_000_000


class NeighborSetting(NamedTuple):
    k: int
    by_distance: bool
    power: int
    recall: float = 1.0


@dataclass(frozen=True)
class NeighborClassifier(Classifier):
    """Fitted k-NN model. Scoring also adds a ``neighbors`` array column.

    The search is exact by default. For an approximate search, set ``reach`` below 1 on low-dimensional data or
    ``recall`` below 1 on high-dimensional data.
    """

    points: DataFrame
    k: int
    by_distance: bool
    power: int
    recall: float = 1.0
    reach: float = 1.0

    def score_vectors(self, df: DataFrame) -> DataFrame:
        return self.vote(self.with_neighbors(df, self.k))

    def with_neighbors(self, df: DataFrame, k: int) -> DataFrame:
        return self._searches(k)(df)

    @cached_property
    def _searches(self) -> Callable[[int], Callable[[DataFrame], DataFrame]]:
        """Cache the search for each k so that repeated scoring does not re-index or re-broadcast the points."""
        return cache(self._search_for)

    def _search_for(self, k: int) -> Callable[[DataFrame], DataFrame]:
        if self.recall < 1:
            return InvertedFileIndex.of(
                self.points, k, IndexConfig(self.recall)
            ).with_neighbors
        points_df = self.points.withColumn("held_out", F.array().cast("array<int>"))
        return partial(
            make_neighbor_join(points_df, k, self.reach),
            fold=F.lit(ALL_ROWS),
            power=F.lit(self.power),
        )

    def vote(self, df: DataFrame) -> DataFrame:
        classes = self.classes
        setting = NeighborSetting(self.k, self.by_distance, self.power)

        @F.arrow_udf("struct<prediction bigint, probabilities array<double>>")
        def vote_udf(distances: pa.Array, labels: pa.Array) -> pa.Array:
            votes = _compute_votes(distances, labels, classes, setting)
            totals = votes.sum(axis=1)
            fields = [
                np.array(classes)[_select_winning_classes(votes)],
                to_lists(votes / np.where(totals > 0, totals, 1)[:, None]),
            ]
            return pa.StructArray.from_arrays(
                fields, ["prediction", "probabilities"], mask=pa.array(totals == 0)
            )

        scored_df = df.withColumn(
            "_outcome", vote_udf("neighbors.distance", "neighbors.label")
        )
        output_cols = {
            name: F.col("_outcome")[name] for name in ("prediction", "probabilities")
        }
        return scored_df.withColumns(output_cols).drop("_outcome")


class NeighborFamily(ModelFamily[NeighborSetting]):
    """k-NN models. A ``search_recall`` below 1 uses an inverted-file index with about that recall (Euclidean only)."""

    def leave_one_out(
        self, data: TrainingSet, params: Params | None = None
    ) -> DataFrame:
        """Search for k + 1 neighbours and drop the self-match. The result includes ``neighbors``."""
        model = self.fit(data, params)
        knn_df = model.with_neighbors(
            data.rows.select("id", VECTOR_COL, F.col("label").alias("actual")),
            model.k + 1,
        )
        other_neighbors = F.slice(
            F.filter("neighbors", lambda neighbor: neighbor["id"] != F.col("id")),
            1,
            model.k,
        )
        return model.vote(knn_df.withColumn("neighbors", other_neighbors)).drop(
            VECTOR_COL
        )

    def left_out_effects(
        self, data: TrainingSet, params: Params | None = None
    ) -> LeaveOneOutEffects:
        """Compute the effect of leaving out each row on the predictions.

        A row's vote changes only in folds that leave out one of its neighbours, which the next nearest then replaces.
        """
        model = self.fit(data, params)
        knn_df = model.with_neighbors(
            data.rows.select("id", VECTOR_COL, F.col("label").alias("actual")),
            model.k + 1,
        )
        fitted_df = model.vote(knn_df).select(
            "id", "actual", "neighbors", F.col("prediction").alias("fitted")
        )
        left_out_id = F.explode(
            F.array_union(F.array("id"), F.slice("neighbors.id", 1, model.k))
        )
        other_neighbors = F.filter(
            "neighbors", lambda neighbor: neighbor["id"] != F.col("left_out")
        )
        scored_df = model.vote(
            fitted_df.withColumn("left_out", left_out_id).withColumn(
                "neighbors", other_neighbors
            )
        )
        outcomes_df = materialize(
            scored_df.where("id = left_out OR prediction != fitted").selectExpr(
                "id = left_out AS is_tested",
                "left_out AS id",
                "actual",
                "fitted",
                "prediction",
                "1L AS n",
            )
        )
        return LeaveOneOutEffects(
            outcomes_df.where("is_tested"), outcomes_df.where("NOT is_tested")
        )

    def _setting(self, params: Params, n_features: int) -> NeighborSetting:
        power = {**METRIC_POWERS, "minkowski": params["p"]}.get(params["metric"])
        recall = params["search_recall"]
        if (
            power not in (1, 2)
            or params["weights"] not in ("uniform", "distance")
            or params["n_neighbors"] < 1
        ):
            raise ValueError(
                f"Unsupported metric, weights or number of neighbours: {params}"
            )
        if not 0 < recall <= 1 or (recall < 1 and power != 2):
            raise ValueError(
                f"search_recall must be a share, and 1 unless distances are Euclidean: {params}"
            )
        return NeighborSetting(
            params["n_neighbors"], params["weights"] == "distance", power, float(recall)
        )

    def _fit(
        self, data: TrainingSet, setting: NeighborSetting, fold: int
    ) -> NeighborClassifier:
        points_df = data.training_rows(fold).select("id", "label", VECTOR_COL)
        return NeighborClassifier(data.features, data.classes, points_df, *setting)

    def _cross_validate(
        self, data: TrainingSet, settings: Sequence[NeighborSetting], with_train: bool
    ) -> DataFrame:
        """Share one exact search at the largest k across folds and settings. Approximate search indexes each fold."""
        max_k = max(s.k for s in settings)
        count_fn = partial(_confusion_from_neighbors, data.classes, settings)
        confusion_dfs = []
        if powers := sorted(
            {setting.power for setting in settings if setting.recall == 1}
        ):
            confusion_dfs += _exact_confusion_counts(
                data, with_train, powers, max_k, count_fn
            )
        for recall, fold in product(
            {setting.recall for setting in settings} - {1}, data.folds
        ):
            index = InvertedFileIndex.of(
                data.training_rows(fold), max_k, IndexConfig(recall)
            )
            knn_df = index.with_neighbors(
                data.cases(with_train).where(F.col("fold") == fold)
            )
            confusion_dfs.append(
                count_fn(knn_df.withColumns({"power": F.lit(2), "n": F.lit(1)}), recall)
            )
        return union_all(confusion_dfs)


def _exact_confusion_counts(
    data: TrainingSet,
    with_train: bool,
    powers: list[int],
    k: int,
    count_fn: Callable[[DataFrame], DataFrame],
) -> list[DataFrame]:
    """Compute confusion counts with an exact neighbour search.

    Points too large to broadcast are partitioned once and searched in batches of folds, retaining only the counts.
    """
    queries_df = data.cases(with_train).withColumn("power", F.explode(F.lit(powers)))
    if broadcast_size(data.rows):
        return [
            count_fn(
                with_neighbors(
                    queries_df, F.col("fold"), F.col("power"), data.rows, k
                ).withColumn("n", F.lit(1))
            )
        ]

    n_cases = data.n_rows - (
        0
        if with_train
        else min(int(data.moments[fold].counts.sum()) for fold in data.folds)
    )
    points = PartitionedPoints.of(data.rows, k)
    confusion_dfs = []
    for folds in batched(
        data.folds, max(_QUERIES_PER_WAVE // max(n_cases * len(powers), 1), 1)
    ):
        batch_df = (
            queries_df.where(F.col("fold").isin(*folds))
            .groupBy(*QUERY_KEY, "split", "actual")
            .agg(F.count("*").alias("n"))
        )
        with ExitStack() as stack:
            counts_df = count_fn(
                points.nearest(
                    batch_df, store=lambda df: stack.enter_context(persisted(df))
                )
            )
            confusion_dfs.append(materialize(counts_df))
        # Spark retains a DataFrame's upstream shuffle files for as long as it is cached.
        release_shuffles(counts_df)
    return confusion_dfs


def _confusion_from_neighbors(
    classes: Sequence[int],
    settings: Sequence[NeighborSetting],
    found: DataFrame,
    recall: float = 1.0,
) -> DataFrame:
    """Aggregate confusion matrix counts for the settings with the given recall.

    Each row of ``found`` holds a case, its ``neighbors`` and its occurrence count ``n``.
    """

    @F.arrow_udf("array<bigint>")
    def predict_udf(distances: pa.Array, labels: pa.Array) -> pa.Array:
        class_nos = [
            _select_winning_classes(_compute_votes(distances, labels, classes, setting))
            for setting in settings
        ]
        return to_lists(np.array(classes)[np.column_stack(class_nos)])

    exploded = F.posexplode(predict_udf("neighbors.distance", "neighbors.label")).alias(
        "setting_no", "prediction"
    )
    power_col, recall_col = (
        F.lit(list(values))[F.col("setting_no")]
        for values in zip(*(s[2:] for s in settings))
    )
    predictions_df = found.select("*", exploded).where(
        (F.col("power") == power_col) & (recall_col == recall)
    )
    grouped = predictions_df.groupBy(
        "setting_no", "fold", "split", "actual", "prediction"
    )
    return grouped.agg(F.sum("n").alias("n"))


def _compute_votes(
    distances: pa.ListArray,
    labels: pa.ListArray,
    classes: Sequence[int],
    setting: NeighborSetting,
) -> np.ndarray:
    """Sum the votes of the first k neighbours by row and class.

    Each vote has weight 1, or 1 / distance. With distance weighting, only exact matches vote if a row has any.
    """
    lengths = distances.value_lengths().to_numpy()
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    offsets = np.repeat(lengths.cumsum() - lengths, lengths)
    weights = (np.arange(len(row_indices)) - offsets < setting.k).astype(float)
    if setting.by_distance:
        flat_distances = distances.flatten().to_numpy() ** (1 / setting.power)
        weights *= np.where(
            flat_distances[offsets] == 0,
            flat_distances == 0,
            1 / flat_distances.clip(1e-300, 1e300),
        )
    bins = row_indices * len(classes) + np.searchsorted(
        classes, labels.flatten().to_numpy()
    )
    return (
        np.bincount(bins, weights, len(lengths) * len(classes))
        .reshape(-1, len(classes))
        .astype(float)
    )


def _select_winning_classes(votes: np.ndarray) -> np.ndarray:
    """Return the index of each row's top-voted class. Ties go to the lowest class that received votes."""
    return (
        (votes > 0) & (votes >= votes.max(axis=1, keepdims=True) - VOTE_TOLERANCE)
    ).argmax(axis=1)
