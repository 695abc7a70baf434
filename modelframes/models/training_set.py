"""Labeled training data in the common schema used by all model families, with cross-validation fold assignments."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from modelframes.functions.arrays import VECTOR_COL
from modelframes.functions.columns import column, measured
from modelframes.roles import Roles, collect_per_class
from modelframes.session import materialize, persisted

T = TypeVar("T")
R = TypeVar("R")

# Fold number for the fit on the full dataset. Cross-validation folds are numbered from 1.
ALL_ROWS = 0

_MIN_PARTITION_ROWS = 10_000
_MAX_PARTITION_ROWS = 2_000_000
# Limits on the total bytes and the number of partial sums merged by a single process.
_MERGE_BYTES, _MERGE_FAN_IN = 256 << 20, 64
# Merging on executors costs an extra stage, which pays off once it avoids collecting this many bytes per scan.
_SPARED_BYTES = 2 << 20


class Moments(NamedTuple):
    """Per-class row counts, feature means and feature population variances."""

    counts: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def pooled(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean and population variance of each feature across all classes."""
        class_weights = self.counts / self.counts.sum()
        mean = class_weights @ self.means
        return mean, class_weights @ (self.variances + (self.means - mean) ** 2)


@dataclass(frozen=True)
class TrainingSet:
    """Labeled rows with their fold assignments and per-fold feature statistics.

    ``rows`` has columns ``id``, ``feature_vector``, ``label``, ``class_no`` (the label's index in ``classes``) and
    ``held_out``, which lists the folds that use the row for testing; all other folds train on it. Storing membership
    in a column lets one scan serve the fits of every fold. ``moments[fold]`` summarizes a fold's training rows.
    """

    rows: DataFrame
    features: tuple[str, ...]
    classes: tuple[int, ...]
    moments: tuple[Moments, ...]
    seed: int
    class_names: Mapping[int, str]
    is_cached: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        roles: Roles,
        seed: int = 42,
        n_folds: int = 0,
        held_out: Column | None = None,
    ) -> TrainingSet:
        """Build a training set from the usable rows of ``df``.

        The label must be an integer. ``held_out`` defaults to the ``fold`` column when ``n_folds`` is nonzero.
        """
        if held_out is None:
            held_out = F.array("fold") if n_folds else F.array()
        has_integer_id = isinstance(df.schema[roles.id].dataType, IntegralType)
        rows = df.where(roles.is_usable()).select(
            (
                column(roles.id).cast("bigint")
                if has_integer_id
                else F.xxhash64(column(roles.id))
            ).alias("id"),
            F.array(*map(measured, roles.features)).alias(VECTOR_COL),
            column(roles.label).cast("bigint").alias("label"),
            held_out.cast("array<int>").alias("held_out"),
        )
        return cls._measure(rows, roles.features, n_folds, seed, roles.class_names)

    def with_folds(self, n_folds: int, held_out: Column) -> TrainingSet:
        """Return a training set with the same rows and new fold assignments."""
        rows = self.rows.withColumn("held_out", held_out.cast("array<int>"))
        return self._measure(rows, self.features, n_folds, self.seed, self.class_names)

    @classmethod
    def _measure(
        cls,
        rows: DataFrame,
        features: tuple[str, ...],
        n_folds: int,
        seed: int,
        names: Mapping[int, str],
    ) -> TrainingSet:
        feature_cols = [F.col(VECTOR_COL)[index] for index in range(len(features))]
        stats_df = (
            rows.withColumn(
                "fold",
                F.explode(
                    F.array_except(
                        F.sequence(F.lit(ALL_ROWS), F.lit(n_folds)), "held_out"
                    )
                ),
            )
            .groupBy("fold", "label")
            .agg(
                F.count("*"),
                F.array(*map(F.avg, feature_cols)),
                F.array(*map(F.var_pop, feature_cols)),
            )
        )
        stats_rows = collect_per_class(stats_df, rows_per_class=n_folds + 1)
        if len({row.fold for row in stats_rows}) <= n_folds:
            raise ValueError(
                "Every fit needs at least one row with a label and all features."
            )
        classes = sorted({row.label for row in stats_rows})
        shape = (len(classes), len(features))
        moments = [
            Moments(np.zeros(len(classes), np.int64), np.zeros(shape), np.zeros(shape))
            for _ in range(n_folds + 1)
        ]
        for fold, label, *stats in stats_rows:
            for array, value in zip(moments[fold], stats):
                array[classes.index(label)] = value
        class_no = (
            F.array_position(class_labels_literal(classes), F.col("label")).cast("int")
            - 1
        )
        return cls(
            rows.withColumn("class_no", class_no),
            tuple(features),
            tuple(classes),
            tuple(moments),
            seed,
            names,
        )

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def n_rows(self) -> int:
        return int(self.moments[ALL_ROWS].counts.sum())

    @property
    def folds(self) -> range:
        return range(1, len(self.moments))

    @property
    def n_partitions(self) -> int:
        return partitions_for(self.spark, self.n_rows)

    @contextmanager
    def cached(self) -> Iterator[TrainingSet]:
        """Cache the rows in balanced partitions for iterative fits. Lost partitions are recovered from a checkpoint."""
        if self.is_cached:
            yield self
            return
        with persisted(
            materialize(
                self.rows.repartition(self.n_partitions, "id").sortWithinPartitions(
                    "id"
                )
            )
        ) as rows:
            yield replace(self, rows=rows, is_cached=True)

    def training_rows(self, fold: int) -> DataFrame:
        return self.rows.where(~F.array_contains("held_out", fold))

    def cases(self, with_train: bool = False) -> DataFrame:
        """Return each row once per ``fold`` that tests on it, or once per fold if ``with_train`` is set.

        The ``split`` column marks each result as ``test`` or ``train``.
        """
        folds = F.lit(list(self.folds)) if with_train else F.col("held_out")
        split = F.when(F.array_contains("held_out", F.col("fold")), "test").otherwise(
            "train"
        )
        return self.rows.withColumn("fold", F.explode(folds)).select(
            "id",
            VECTOR_COL,
            F.col("label").alias("actual"),
            "fold",
            split.alias("split"),
        )


def class_labels_literal(classes: tuple[int, ...] | list[int]) -> Column:
    return F.lit(list(classes)).cast("array<bigint>")


def partitions_for(spark: SparkSession, n_rows: int, at_least: int = 2) -> int:
    """Return a partition count that caps partition size and uses all cores if the rows justify the task overhead."""
    parallelism = min(
        n_rows // _MIN_PARTITION_ROWS, spark.sparkContext.defaultParallelism
    )
    return max(at_least, parallelism, math.ceil(n_rows / _MAX_PARTITION_ROWS))


@contextmanager
def cached_batches(rows: DataFrame) -> Iterator[RDD[pa.RecordBatch]]:
    """Cache a materialized DataFrame as Arrow batches for fits that scan it dozens or hundreds of times.

    As in MLlib, the scans run on an RDD. DataFrame queries would repeat planning and row conversion on every scan,
    which more than doubles the cost.
    """

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"batch": [pickle.dumps(batch)]})
            for batch in filter(len, batches)
        )

    batch_rdd = rows.mapInArrow(serialize_batches, "batch binary").rdd.map(
        lambda row: pickle.loads(row.batch)
    )
    try:
        yield batch_rdd.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        batch_rdd.unpersist()


def sum_over_batches(
    batches: RDD[pa.RecordBatch],
    shapes: Sequence[int | tuple[int, ...]],
    compute_stats: Callable[[pa.RecordBatch], Iterable[np.ndarray | float]],
    conclude: Callable[[list[np.ndarray]], R] | None = None,
) -> list[np.ndarray] | R:
    """Sum the arrays of the given ``shapes`` that ``compute_stats`` returns for each batch, in a single scan.

    Each partition emits one partial sum. If these are numerous or large, they are merged in additional stages and only
    the total is collected. If given, ``conclude`` is applied to the total on an executor and only its result is
    collected.
    """
    end_offsets = np.cumsum([np.prod(shape) for shape in shapes])

    def unflatten(flat: np.ndarray) -> list[np.ndarray]:
        return [
            part.reshape(shape)
            for part, shape in zip(np.split(flat, end_offsets), shapes)
        ]

    def sum_partition(partition: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        flat = np.zeros(end_offsets[-1])
        for batch in partition:
            for acc, stat in zip(unflatten(flat), compute_stats(batch), strict=True):
                acc += stat
        yield flat

    partials = batches.mapPartitions(sum_partition)
    if conclude:
        return merged(
            partials,
            np.add,
            end_offsets[-1],
            conclude=lambda total: conclude(unflatten(total)),
        )
    return unflatten(merged(partials, np.add, end_offsets[-1]))


def merged(
    partials: RDD[T],
    merge: Callable[[T, T], T],
    n_values: int,
    n_shares: int = 1,
    conclude: Callable[[T], R] | None = None,
) -> T | R:
    """Tree-reduce per-partition results into one result of ``n_values`` doubles.

    Each partial result holds about ``1 / n_shares`` of the values. ``treeReduce`` runs its last level on the driver,
    which would receive gigabytes over the scans of a fit. Here executors reduce to a single result, unless the partial
    results are few and small. With ``conclude`` they always do, and the final task applies that function and returns
    only its output.
    """
    fan_in = min(max(_MERGE_BYTES // (8 * n_values), 2), _MERGE_FAN_IN)

    def key_by_target_partition(
        index: int, partition: Iterable[T]
    ) -> Iterator[tuple[int, T]]:
        return ((index // fan_in, result) for result in partition)

    def merge_partition(partition: Iterable[tuple[int, T]]) -> Iterator[T]:
        yield reduce(merge, (result for _, result in partition))

    reduced = partials
    while (n_results := reduced.getNumPartitions()) > 1 and (
        conclude
        or n_results > fan_in
        or 8 * n_values * (n_results / n_shares - 1) > _SPARED_BYTES
    ):
        shuffled = reduced.mapPartitionsWithIndex(key_by_target_partition).partitionBy(
            math.ceil(n_results / fan_in), int
        )
        reduced = shuffled.mapPartitions(merge_partition)
        n_shares = 1
    total = reduce(merge, (reduced.map(conclude) if conclude else reduced).collect())
    if reduced is not partials:
        reduced.cleanShuffleDependencies()
    return total
