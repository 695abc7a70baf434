"""Multiclass gradient boosting with logistic loss. Each stage is one tree whose leaves hold a value per class.

MLlib supports only binary boosting and needs one scan per tree level. Here all classes, folds and candidates share a
scan, which reads cells (row counts aggregated by feature bins) instead of raw rows and grows up to two levels.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelframes.models.base import (
    Classifier,
    ModelFamily,
    Params,
    argmax_class,
    map_vectors,
)
from modelframes.models.training_set import TrainingSet
from modelframes.models.trees.bins import (
    DEFAULT_BINS,
    CellCounts,
    CellBatch,
    bin_vectors,
)
from modelframes.models.trees.margins import fit_boosters_distributed
from modelframes.models.trees.splits import Histogram, compute_slot_indices
from modelframes.models.trees.stages import (
    Booster,
    BoostingSetting,
    Stage,
    softmax,
    compute_histogram_targets,
)
from modelframes.session import materialize, union_all

MAX_DEPTH = 12
# Maximum number of histogram values aggregated per scan. Candidates that do not fit are deferred to a later batch.
_VALUES_PER_SCAN = 8_000_000
_OUTCOME_SCHEMA = "setting_no bigint, fold int, class_no int, prediction bigint, n_train bigint, n_test bigint"


@dataclass(frozen=True)
class BoostedTrees(Classifier):
    """A fitted boosting model. ``split_features``, ``cuts`` and ``leaf_values`` have one row per ``Stage``."""

    edges: np.ndarray
    log_priors: np.ndarray
    split_features: np.ndarray
    cuts: np.ndarray
    leaf_values: np.ndarray

    def score_vectors(self, rows: DataFrame) -> DataFrame:
        edges, log_priors = self.edges, self.log_priors
        stages = list(map(Stage, self.split_features, self.cuts, self.leaf_values))

        def predict_proba(vectors: np.ndarray) -> np.ndarray:
            bins = bin_vectors(vectors, edges)
            return softmax(
                sum((stage.values(bins) for stage in stages), log_priors[:, None])
            ).T

        scored_df = rows.withColumn("probabilities", map_vectors(predict_proba))
        return scored_df.withColumn(
            "prediction", argmax_class(self.classes, "probabilities")
        )


@dataclass(frozen=True)
class BoostingFamily(ModelFamily[BoostingSetting]):
    """Data-parallel gradient boosting: tasks aggregate their cells into histograms used to grow the next tree levels.

    Each feature is discretized into up to ``max_bins`` bins (at most 256), whose edges are the candidate splits. A scan
    grows two levels if their joint histograms have at most ``joint_values`` values, which by default covers about ten
    features. Beyond that, the pairwise feature histograms would cost more than the scan they save.

    A hyperparameter search trains hundreds of models, and on a small table their histograms are larger than the cells.
    If no fold exceeds ``small_fold_values`` values (cells * features * classes), training is parallelized over
    candidates instead. Both limits affect only the execution strategy, not the fitted models.
    """

    max_bins: int = DEFAULT_BINS
    joint_values: int = 1_000_000
    small_fold_values: int = 8_000_000

    def _setting(self, params: Params, n_features: int) -> BoostingSetting:
        n_stages = params["n_estimators"]
        learning_rate = params["learning_rate"]
        min_leaf = params["min_samples_leaf"]
        if (
            not 1 <= params["max_depth"] <= MAX_DEPTH
            or min(n_stages, learning_rate, min_leaf) <= 0
        ):
            raise ValueError(
                f"max_depth must be 1 to {MAX_DEPTH}, and the other parameters positive: {params}"
            )
        min_split = max(params["min_samples_split"], 2 * min_leaf)
        return BoostingSetting(
            n_stages, learning_rate, params["max_depth"], min_split, min_leaf
        )

    def _fit(
        self, data: TrainingSet, setting: BoostingSetting, fold: int
    ) -> BoostedTrees:
        counts = CellCounts.of(data, [fold], self.max_bins)
        booster = self._new_booster(data, setting, fold)
        fit_boosters_distributed(counts, {fold: [booster]}, self.joint_values)
        stage_arrays = map(np.array, zip(*booster.stages))
        return BoostedTrees(
            data.features,
            data.classes,
            counts.edges[fold],
            booster.log_priors,
            *stage_arrays,
        )

    def _cross_validate(
        self, data: TrainingSet, settings: Sequence[BoostingSetting], with_train: bool
    ) -> DataFrame:
        # Among settings that differ only in stage count, train just the longest: the others are prefixes of it.
        longest = {
            setting._replace(n_stages=0): setting for setting in sorted(settings)
        }.values()
        to_train = sorted(longest, key=lambda setting: setting.max_depth)
        boosters = {
            fold: [self._new_booster(data, setting, fold) for setting in to_train]
            for fold in data.folds
        }
        counts = CellCounts.of(data, data.folds, self.max_bins)
        evaluator = _StagedEvaluator(settings, data.classes)
        max_fold_values = (
            max(counts.cells_per_fold.values()) * len(data.features) * len(data.classes)
        )
        if len(to_train) > 1 and max_fold_values <= self.small_fold_values:
            return counts.confusion(
                _distribute_candidates(counts, boosters, evaluator, with_train),
                with_train,
            )

        outcome_dfs = []
        for batch in _batch_boosters(boosters):
            fit_boosters_distributed(counts, batch, self.joint_values)
            outcome_dfs.append(
                materialize(
                    counts.cases(with_train).mapInArrow(
                        partial(evaluator.count_batches, batch), _OUTCOME_SCHEMA
                    )
                )
            )
        return counts.confusion(union_all(outcome_dfs), with_train)

    def _new_booster(
        self, data: TrainingSet, setting: BoostingSetting, fold: int
    ) -> Booster:
        counts = data.moments[fold].counts
        log_priors = np.log(np.maximum(counts / counts.sum(), 1e-30))
        return Booster(fold, setting, len(data.features), self.max_bins, log_priors)


@dataclass(frozen=True)
class _StagedEvaluator:
    """Computes confusion counts for every setting whose stages are a prefix of a trained booster."""

    settings: Sequence[BoostingSetting]
    classes: tuple[int, ...]

    def count(self, booster: Booster, cells: CellBatch) -> Iterator[pa.RecordBatch]:
        margins = booster.log_priors[:, None]
        n_classes = len(self.classes)
        setting_nos = {
            setting: setting_no for setting_no, setting in enumerate(self.settings)
        }
        for n_stages, stage in enumerate(booster.stages, 1):
            margins = margins + stage.values(cells.bins)
            if (
                setting_no := setting_nos.get(
                    booster.setting._replace(n_stages=n_stages)
                )
            ) is not None:
                outcomes, inverse = np.unique(
                    cells.class_nos * n_classes + margins.argmax(axis=0),
                    return_inverse=True,
                )
                yield pa.record_batch(
                    {
                        "setting_no": np.full(len(outcomes), setting_no),
                        "fold": np.full(len(outcomes), booster.fold, np.int32),
                        "class_no": (outcomes // n_classes).astype(np.int32),
                        "prediction": np.array(self.classes)[outcomes % n_classes],
                        "n_train": np.bincount(inverse, cells.n_train).astype(np.int64),
                        "n_test": np.bincount(inverse, cells.n_test).astype(np.int64),
                    }
                )

    def count_batches(
        self,
        boosters: Mapping[int, Sequence[Booster]],
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for fold, cells in CellBatch.by_fold(batch).items():
                for booster in boosters[fold]:
                    yield from self.count(booster, cells)


def _batch_boosters(
    boosters: Mapping[int, Sequence[Booster]],
) -> Iterator[dict[int, list[Booster]]]:
    """Yield booster copies in batches sized to the per-scan histogram limit, keeping a candidate's folds together."""
    batch = {fold: [] for fold in boosters}
    batch_size = 0
    for candidate_boosters in zip(*boosters.values()):
        size = sum(
            2 * math.prod(b.sums_shape(b.setting.max_depth - 1, 1))
            for b in candidate_boosters
        )
        if batch_size and batch_size + size > _VALUES_PER_SCAN:
            yield batch
            batch = {fold: [] for fold in boosters}
            batch_size = 0
        for booster in candidate_boosters:
            batch[booster.fold].append(replace(booster))
        batch_size += size
    yield batch


def _distribute_candidates(
    counts: CellCounts,
    boosters: Mapping[int, Sequence[Booster]],
    evaluator: _StagedEvaluator,
    with_train: bool,
) -> DataFrame:
    """Replicate each fold's cells to tasks that each train and evaluate a subset of its boosters. Assumes small folds."""
    parallelism = counts.cells.sparkSession.sparkContext.defaultParallelism
    tasks_per_fold = min(parallelism, max(map(len, boosters.values())))

    def train_and_evaluate(table: pa.Table) -> pa.Table:
        ((fold, cells),) = CellBatch.by_fold(table).items()
        train_cells = cells.where(cells.n_train > 0)
        eval_cells = cells if with_train else cells.where(cells.n_test > 0)
        outcome_batches = []
        for booster in boosters[fold][
            table["task"][0].as_py() % tasks_per_fold :: tasks_per_fold
        ]:
            outcome_batches.extend(
                evaluator.count(
                    _train_booster(replace(booster), train_cells), eval_cells
                )
            )
        return pa.Table.from_batches(outcome_batches)

    first_task = F.col("fold") * tasks_per_fold
    return (
        counts.cells.withColumn(
            "task", F.explode(F.sequence(first_task, first_task + tasks_per_fold - 1))
        )
        .repartitionById(tasks_per_fold * len(boosters), "task")
        .groupBy("task")
        .applyInArrow(train_and_evaluate, _OUTCOME_SCHEMA)
    )


def _train_booster(booster: Booster, cells: CellBatch) -> Booster:
    """Train a booster in memory. Histograms are sparse because deep nodes of a small fold occupy few bins."""
    margins = booster.log_priors[:, None].repeat(len(cells.keys), axis=1)
    depth = booster.setting.max_depth
    bins_by_feature = cells.bins.T.astype(np.intp, order="C")
    while not booster.is_finished:
        stage, nodes = booster.growing, 1
        weights = np.tile(
            compute_histogram_targets(
                cells.class_nos, cells.n_train, margins, with_curvatures=True
            ),
            booster.n_features,
        )
        for level in range(depth):
            slots = compute_slot_indices(
                nodes - 2**level, bins_by_feature, booster.n_bins
            )
            booster.extend(
                Histogram.of_values(
                    slots,
                    weights if level == depth - 1 else weights[: len(margins) + 1],
                )
            )
            nodes = stage.descend(cells.bins, nodes, 1)
        margins += stage.leaf_values.take(nodes - 2**depth, axis=1)
    return booster
