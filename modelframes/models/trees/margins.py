"""Distributed gradient boosting over cells that are cached together with their margins.

A fit runs hundreds of scans, so the cells are stored in an RDD of NumPy blocks to avoid query planning and conversion
on each scan. Completed trees are periodically added to the cached margins, and the lineage of these updates is
truncated by checkpointing to shared storage. Losing an executor therefore only requires replaying a few updates on its
own blocks.
"""

from __future__ import annotations

import itertools
import math
import pickle
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import functions as F

from modelframes.models.training_set import merged
from modelframes.models.trees.bins import CellCounts, CellBatch
from modelframes.models.trees.stages import Booster, HistogramRequest, Stage

# Rewriting the margins costs about as much as traversing this many tree levels, so defer it until that many accumulate.
_LEVELS_PER_UPDATE = 12
_UPDATES_PER_CHECKPOINT = 6
# Margins per partition: the minimum justifies the task overhead and the maximum caps the partition size.
_MIN_PARTITION_MARGINS = 100_000
_MAX_PARTITION_MARGINS = 8_000_000
_MARGINS_PER_BLOCK = 1_000_000

# A block of one fold's cells: (fold, bins, class indices, row counts, margins indexed by booster, class and cell).
Block = tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]
# (fold, booster index within that fold)
HistogramKey = tuple[int, int]


def fit_boosters_distributed(
    counts: CellCounts, boosters: Mapping[int, Sequence[Booster]], joint_values: int
) -> None:
    """Fit each fold's boosters in place. They share all scans and a budget of ``joint_values`` for joint histograms."""
    boosters_by_key = {
        (fold, index): booster
        for fold, fold_boosters in boosters.items()
        for index, booster in enumerate(fold_boosters)
    }
    blocks, stale_blocks, n_applied = (
        _init_blocks(counts, boosters),
        None,
        dict.fromkeys(boosters_by_key, 0),
    )
    blocks.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
    update_counter = itertools.count(1)
    try:
        while active := {
            key: booster
            for key, booster in boosters_by_key.items()
            if not booster.is_finished
        }:
            recent = {
                key: booster.stages[n_applied[key] :] for key, booster in active.items()
            }
            if (
                max(
                    len(recent[key]) * booster.setting.max_depth
                    for key, booster in active.items()
                )
                >= _LEVELS_PER_UPDATE
            ):
                stale_blocks, blocks = blocks, blocks.map(
                    partial(_update_margins, recent)
                ).persist(StorageLevel.MEMORY_AND_DISK)
                if next(update_counter) % _UPDATES_PER_CHECKPOINT == 0:
                    blocks.checkpoint()
                recent, n_applied = {}, {
                    key: len(booster.stages) for key, booster in active.items()
                }

            requests = {
                key: booster.question(joint_values // len(active))
                for key, booster in active.items()
            }
            for key, sums in _scan(blocks, recent, requests).items():
                active[key].learn(requests[key], sums)
            if stale_blocks:
                stale_blocks.unpersist()
                stale_blocks = None
    finally:
        for rdd in filter(None, (blocks, stale_blocks)):
            rdd.unpersist()


def _init_blocks(
    counts: CellCounts, boosters: Mapping[int, Sequence[Booster]]
) -> RDD[Block]:
    """Partition the training cells into blocks, with margins initialized to the log priors.

    Each fold is sharded across tasks. A task gets few shards because it emits histograms for every fold it holds.
    """
    priors = {
        fold: np.array([booster.log_priors for booster in fold_boosters])
        for fold, fold_boosters in boosters.items()
    }
    n_margins = sum(
        counts.cells_per_fold[fold] * fold_priors.size
        for fold, fold_priors in priors.items()
    )
    n_cores = counts.cells.sparkSession.sparkContext.defaultParallelism
    target_partitions = max(
        2,
        min(n_margins // _MIN_PARTITION_MARGINS, n_cores),
        math.ceil(n_margins / _MAX_PARTITION_MARGINS),
    )
    shards_per_fold = max(2, math.ceil(target_partitions / len(priors)))
    n_shards = shards_per_fold * len(priors)
    n_tasks = (
        n_shards
        if target_partitions > n_cores
        else math.ceil(n_shards / math.ceil(n_shards / target_partitions))
    )

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fold, cells in (
            item
            for batch in filter(len, batches)
            for item in CellBatch.by_fold(batch).items()
        ):
            block_size = max(_MARGINS_PER_BLOCK // priors[fold].size, 1)
            for block_slice in (
                slice(start, start + block_size)
                for start in range(0, len(cells.keys), block_size)
            ):
                n_rows = cells.n_train[block_slice].astype(float)
                margins = priors[fold][..., None].repeat(len(n_rows), axis=-1)
                block = (
                    fold,
                    cells.bins[block_slice],
                    cells.class_nos[block_slice],
                    n_rows,
                    margins,
                )
                yield pa.record_batch({"block": [pickle.dumps(block)]})

    shard_id = F.array_position(
        F.lit(list(priors)), F.col("fold")
    ) * shards_per_fold + F.pmod("key", F.lit(shards_per_fold))
    partitioned_df = counts.training_cells().repartitionById(
        n_tasks, (shard_id % n_tasks).cast("int")
    )
    serialized_df = partitioned_df.sortWithinPartitions("fold", "bins").mapInArrow(
        serialize_blocks, "block binary"
    )
    return serialized_df.rdd.map(lambda row: pickle.loads(row.block))


def _update_margins(
    recent: Mapping[HistogramKey, Sequence[Stage]], block: Block
) -> Block:
    """Add the ``recent`` stages to the margins in place. This is safe as each task gets a copy of the cached block."""
    fold, bins, *_, margins = block
    for index, booster_margins in enumerate(margins):
        for stage in recent.get((fold, index), ()):
            booster_margins += stage.values(bins)
    return block


def _scan(
    blocks: RDD[Block],
    recent: Mapping[HistogramKey, Sequence[Stage]],
    questions: Mapping[HistogramKey, HistogramRequest],
) -> dict[HistogramKey, np.ndarray]:
    def compute_histograms(
        partition: Iterable[Block],
    ) -> Iterator[dict[HistogramKey, np.ndarray]]:
        histograms = {}
        for fold, *cells, margins in map(partial(_update_margins, recent), partition):
            for index, booster_margins in enumerate(margins):
                if request := questions.get((fold, index)):
                    _merge_sums(
                        histograms,
                        {(fold, index): request.sums(*cells, booster_margins)},
                    )
        yield histograms

    n_values = sum(math.prod(request.shape) for request in questions.values())
    return merged(
        blocks.mapPartitions(compute_histograms),
        _merge_sums,
        n_values,
        n_shares=len({fold for fold, _ in questions}),
    )


def _merge_sums(
    total: dict[HistogramKey, np.ndarray], more: Mapping[HistogramKey, np.ndarray]
) -> dict[HistogramKey, np.ndarray]:
    for key, sums in more.items():
        total[key] = np.add(total[key], sums, out=total[key]) if key in total else sums
    return total
