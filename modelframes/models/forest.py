"""Parameter handling and scoring for decision trees and random forests.

Using fewer trees, a lower depth limit or a higher minimum split size only prunes a forest. A hyperparameter search
therefore trains the largest forest once and evaluates such candidates as pruned subsets of it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelframes.functions.arrays import VECTOR_COL, to_lists, to_matrix
from modelframes.models.base import (
    Classifier,
    ModelFamily,
    Params,
    fold_confusion,
    argmax_class,
)
from modelframes.models.training_set import TrainingSet
from modelframes.models.trees.bins import DEFAULT_BINS, CellCounts
from modelframes.models.trees.groves import grow_ensembles
from modelframes.models.trees.nodes import (
    CODEC,
    EnsembleSpec,
    decompress_bytes,
    attach_subtrees,
)
from modelframes.models.trees.shards import (
    Regions,
    ShardedForest,
    compute_sharded_votes,
)
from modelframes.models.trees.splits import CRITERIA
from modelframes.models.trees.votes import (
    MAX_TREE_DEPTH,
    VoteAggregator,
    TreeSelection,
    mean_votes,
)
from modelframes.operators.relational import lookup_join
from modelframes.session import run_concurrently, materialize_and_release, union_all
from modelframes.shipping import Shipped

# Forests up to this size are broadcast. Larger ones are sharded and joined to the rows by feature-space region.
# Every Python worker caches a broadcast forest, which takes about three times this size in memory.
BROADCAST_BYTES = 24 << 20
_SHARD_BYTES = 8 << 20
# Maximum number of per-fold forests that cross-validation broadcasts or shuffles concurrently.
_MAX_CONCURRENT_FORESTS = 2


@dataclass(frozen=True)
class Forest(Classifier):
    """A fitted forest, with the top tree levels in arrays (``crown``) and their subtrees in a DataFrame (``branches``).

    The subtrees are compressed if ``codec`` is set. Byte sizes refer to the uncompressed, in-memory form.
    """

    crown: np.ndarray
    roots: np.ndarray
    bundles: np.ndarray
    branches: DataFrame
    branch_bytes: int = 0
    largest_bundle_bytes: int = 0
    broadcast_bytes: int = BROADCAST_BYTES
    codec: str | None = None

    def score_vectors(self, rows: DataFrame) -> DataFrame:
        return self.score_selections(
            rows, [TreeSelection(range(len(self.roots)))]
        ).drop("setting_no")

    def score_selections(
        self, rows: DataFrame, selections: Sequence[TreeSelection]
    ) -> DataFrame:
        """Score each row once per selection (``setting_no``) by averaging the class probabilities of its leaves."""
        vote_fn = self._vote_by_broadcast if self.is_small else self._vote_by_shuffle
        return self._predicted(vote_fn(rows, tuple(selections)))

    def score_regions(
        self, regions: Regions, selections: Sequence[TreeSelection]
    ) -> DataFrame:
        """Like ``score_selections``, but for rows already assigned to regions."""
        return self._predicted(self._vote_in_regions(regions, selections))

    @property
    def is_small(self) -> bool:
        return (
            self.crown.nbytes + self.branch_bytes <= self.broadcast_bytes
            or not self.branch_bytes
        )

    @cached_property
    def _ballots(self) -> dict[tuple[TreeSelection, ...], Shipped[VoteAggregator]]:
        """Cache of broadcast vote aggregators, so repeated scoring does not collect and broadcast the forest again."""
        return {}

    def _vote_by_broadcast(
        self, rows: DataFrame, selections: tuple[TreeSelection, ...]
    ) -> DataFrame:
        if selections not in self._ballots:
            subtree_rows = self.branches.select("bundle", "nodes").collect()
            nodes = attach_subtrees(
                self.crown,
                self.bundles,
                (
                    (bundle_id, decompress_bytes(blob, self.codec))
                    for bundle_id, blob in subtree_rows
                ),
            )
            build_aggregator = partial(
                VoteAggregator, roots=self.roots, selections=selections
            )
            self._ballots[selections] = Shipped(
                rows.sparkSession, nodes, build_aggregator, 2 * nodes.nbytes
            )
        aggregator = self._ballots[selections]
        n_trees = len(self.roots)

        @F.arrow_udf("array<array<double>>")
        def compute_votes(vectors: pa.Array) -> pa.Array:
            return to_lists(
                mean_votes(
                    aggregator.get().tally(to_matrix(vectors), np.arange(n_trees)),
                    selections,
                )
            )

        return rows.withColumn("_votes", compute_votes.asNondeterministic()(VECTOR_COL))

    def _vote_by_shuffle(
        self, rows: DataFrame, selections: tuple[TreeSelection, ...]
    ) -> DataFrame:
        regions = Regions.of(
            rows.select(VECTOR_COL).distinct(),
            len(self.features),
            len(selections) * len(self.classes),
        )
        return lookup_join(rows, self._vote_in_regions(regions, selections), VECTOR_COL)

    def _vote_in_regions(
        self, regions: Regions, selections: Sequence[TreeSelection]
    ) -> DataFrame:
        shard_bytes = max(
            min(self.broadcast_bytes, _SHARD_BYTES), self.largest_bundle_bytes
        )
        sharded_forest = ShardedForest(
            self.crown, self.roots, self.bundles, shard_bytes, selections, self.codec
        )
        return compute_sharded_votes(
            sharded_forest, regions, self.branches
        ).withColumnRenamed("votes", "_votes")

    def _predicted(self, votes_df: DataFrame) -> DataFrame:
        exploded_df = votes_df.select(
            "*", F.posexplode("_votes").alias("setting_no", "probabilities")
        ).drop("_votes")
        return exploded_df.withColumn(
            "prediction", argmax_class(self.classes, "probabilities")
        )


@dataclass(frozen=True)
class TreeFamily(ModelFamily[EnsembleSpec]):
    """A single tree on all rows and features or, if the family has ``n_estimators``, a forest on bootstrap samples.

    Each feature is discretized into up to ``max_bins`` bins (at most 256), and trees first split on the bin edges.
    Leaves that are still impure are then re-binned on their raw values, so any threshold is possible. If
    ``refine_leaves`` is false they stay impure, and with few features the training cost stops growing with table size.

    ``branch_values`` limits the data held per task (cells * classes * features per split), and ``wave_cells`` limits
    the data moved per shuffle (cells * trees). Both affect only the execution strategy, not the fitted trees.
    """

    max_bins: int = DEFAULT_BINS
    refine_leaves: bool = True
    branch_values: int = 8_000_000
    wave_cells: int = 200_000_000

    def _setting(self, params: Params, n_features: int) -> EnsembleSpec:
        criterion = params.get("criterion", "gini")
        min_leaf = params["min_samples_leaf"]
        n_trees = params.get("n_estimators", 1)
        depth = MAX_TREE_DEPTH if params["max_depth"] is None else params["max_depth"]
        if criterion not in CRITERIA or min(n_trees, depth, min_leaf) < 1:
            raise ValueError(
                f"criterion must be one of {CRITERIA}, and counts must be positive: {params}"
            )
        if depth > MAX_TREE_DEPTH:
            raise ValueError(f"max_depth must not exceed {MAX_TREE_DEPTH}: {params}")
        return EnsembleSpec(
            bootstrap="n_estimators" in params,
            features_per_split=_resolve_max_features(
                params.get("max_features"), n_features
            ),
            criterion=criterion,
            min_samples_leaf=min_leaf,
            n_trees=n_trees,
            max_depth=depth,
            min_samples_split=max(params["min_samples_split"], 2 * min_leaf),
            n_bins=self.max_bins,
        )

    def _fit(self, data: TrainingSet, setting: EnsembleSpec, fold: int) -> Forest:
        return self._grow(data, [fold], [setting])[fold]

    def _cross_validate(
        self, data: TrainingSet, settings: Sequence[EnsembleSpec], with_train: bool
    ) -> DataFrame:
        ensembles, selections = _plan_ensembles(settings)
        forests = self._grow(data, data.folds, ensembles)
        if not all(forest.is_small for forest in forests.values()):
            return _confusion_by_regions(data, forests, selections, with_train)
        scoring_jobs = [
            partial(
                forest.score_selections,
                data.cases(with_train).where(F.col("fold") == fold),
                selections,
            )
            for fold, forest in forests.items()
        ]
        return fold_confusion(
            union_all(
                run_concurrently(data.spark, scoring_jobs, _MAX_CONCURRENT_FORESTS)
            )
        )

    def _grow(
        self, data: TrainingSet, folds: Sequence[int], ensembles: Sequence[EnsembleSpec]
    ) -> dict[int, Forest]:
        counts = CellCounts.of(
            data, folds, self.max_bins, with_values=self.refine_leaves
        )
        top_levels, subtrees_df = grow_ensembles(
            counts, ensembles, data.seed, self.branch_values, self.wave_cells
        )
        size_rows = (
            subtrees_df.groupBy("fold").agg(F.sum("size"), F.max("size")).collect()
        )
        sizes_by_fold = {fold: fold_sizes for fold, *fold_sizes in size_rows}
        # A worker would hold the forests of all folds at once, so split the broadcast budget between them.
        bytes_per_fold = BROADCAST_BYTES // len(folds)

        def build_forest(fold: int) -> Forest:
            fold_subtrees_df = subtrees_df.where(F.col("fold") == fold).select(
                "bundle", "nodes"
            )
            forest_args = (
                *top_levels[fold],
                fold_subtrees_df,
                *sizes_by_fold.get(fold, ()),
            )
            return Forest(
                data.features,
                data.classes,
                *forest_args,
                broadcast_bytes=bytes_per_fold,
                codec=CODEC,
            )

        return {fold: build_forest(fold) for fold in top_levels}


def _confusion_by_regions(
    data: TrainingSet,
    forests: dict[int, Forest],
    selections: Sequence[TreeSelection],
    with_train: bool,
) -> DataFrame:
    """Compute confusion counts using one set of regions for all folds.

    Labels are shuffled with their rows, so only the aggregated counts need to be kept after each fold's shuffle.
    """
    eval_fraction = (
        1
        if with_train
        else 1 - min(data.moments[fold].counts.sum() for fold in forests) / data.n_rows
    )
    counts_df = data.rows.groupBy(
        VECTOR_COL, F.col("label").alias("actual"), "held_out"
    ).agg(F.count("*").alias("n"))
    regions = Regions.of(
        counts_df,
        len(data.features),
        eval_fraction * len(selections) * len(data.classes),
    )

    def evaluate_fold(fold: int) -> DataFrame:
        split = F.when(F.array_contains("held_out", fold), "test").otherwise("train")
        eval_df = regions.rows.withColumn("split", split).drop("held_out")
        eval_regions = regions._replace(
            rows=eval_df if with_train else eval_df.where("split = 'test'")
        )
        scored_df = (
            forests[fold]
            .score_regions(eval_regions, selections)
            .withColumn("fold", F.lit(fold))
        )
        confusion_df = scored_df.groupBy(
            "setting_no", "fold", "split", "actual", "prediction"
        ).agg(F.sum("n").alias("n"))
        return materialize_and_release(confusion_df)

    return union_all(
        run_concurrently(
            data.spark,
            [partial(evaluate_fold, fold) for fold in forests],
            _MAX_CONCURRENT_FORESTS,
        )
    )


def _resolve_max_features(max_features: int | str | None, n_features: int) -> int:
    sqrt_features = math.isqrt(n_features)
    presets = {
        None: n_features,
        "auto": sqrt_features,
        "sqrt": sqrt_features,
        "log2": int(math.log2(n_features)),
    }
    return min(max(presets.get(max_features, max_features), 1), n_features)


def _plan_ensembles(
    settings: Sequence[EnsembleSpec],
) -> tuple[list[EnsembleSpec], list[TreeSelection]]:
    """Return the minimal set of ensembles that covers all settings, and the tree selection for each setting."""

    def ensemble_key(setting: EnsembleSpec) -> EnsembleSpec:
        return setting._replace(n_trees=0, max_depth=0, min_samples_split=0)

    ensembles: dict[EnsembleSpec, EnsembleSpec] = {}
    for setting in settings:
        existing = ensembles.get(ensemble_key(setting), setting)
        ensembles[ensemble_key(setting)] = setting._replace(
            n_trees=max(existing.n_trees, setting.n_trees),
            max_depth=max(existing.max_depth, setting.max_depth),
            min_samples_split=min(
                existing.min_samples_split, setting.min_samples_split
            ),
        )
    tree_offsets = dict(
        zip(
            ensembles,
            accumulate(
                (ensemble.n_trees for ensemble in ensembles.values()), initial=0
            ),
        )
    )
    selections = []
    for setting in settings:
        offset = tree_offsets[ensemble_key(setting)]
        selections.append(
            TreeSelection(
                range(offset, offset + setting.n_trees),
                setting.max_depth,
                setting.min_samples_split,
            )
        )
    return list(ensembles.values()), selections
