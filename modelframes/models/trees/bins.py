"""Feature binning and aggregation of training rows into per-cell counts, the sufficient statistics for tree training.

Each feature is discretized into bins, and a cell is a distinct combination of bins and class. Spark counts the rows
per cell once, and all later scans read the cells. Duplicate rows collapse into a single cell, and with few features
the number of cells stops growing with the table size.

Classes that share a combination of bins cannot be separated by a split on bin edges. For trees grown until their
leaves are pure, raw feature values are retained for the rows of those cells only.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelframes.functions.arrays import (
    VECTOR_COL,
    lists_missing_value,
    to_binary,
    to_byte_matrix,
    to_lists,
    to_matrix,
)
from modelframes.models.training_set import (
    TrainingSet,
    class_labels_literal,
    partitions_for,
)
from modelframes.operators.relational import lookup_join
from modelframes.session import materialize, union_all

DEFAULT_BINS = 64
# Bin indices are stored in one byte.
MAX_BINS = 256
# Number of quantiles per bin used to summarize each feature within a class.
_QUANTILES_PER_BIN = 8
_BIN_KEY = ("fold", "bins")


class CellBatch(NamedTuple):
    """A batch of one fold's cells as NumPy arrays. ``keys`` holds cell hashes; raw ``values`` are NaN if absent."""

    bins: np.ndarray
    class_nos: np.ndarray
    n_train: np.ndarray
    n_test: np.ndarray
    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def by_fold(cls, batch: pa.RecordBatch | pa.Table) -> dict[int, CellBatch]:
        bins = to_byte_matrix(batch["bins"])
        folds = batch["fold"].to_numpy()
        values = np.full(bins.shape, np.nan)
        if VECTOR_COL in batch.column_names and len(
            non_null_vectors := batch[VECTOR_COL].drop_null()
        ):
            values[np.asarray(batch[VECTOR_COL].is_valid())] = to_matrix(
                non_null_vectors
            )
        cells = cls(
            bins,
            *(
                batch[name].to_numpy()
                for name in ("class_no", "n_train", "n_test", "key")
            ),
            values,
        )
        return {int(fold): cells.where(folds == fold) for fold in np.unique(folds)}

    def where(self, mask: np.ndarray) -> CellBatch:
        return CellBatch(*(array.compress(mask, axis=0) for array in self))


@dataclass(frozen=True)
class CellCounts:
    """Training and test row counts for each fold and cell.

    ``cells`` has columns ``fold``, ``bins``, ``class_no``, ``key``, ``n_train`` and ``n_test``. ``cells_per_fold`` is
    exact unless the rows with raw values contain duplicates, in which case it is an upper bound.
    """

    cells: DataFrame
    edges: dict[int, np.ndarray]
    classes: tuple[int, ...]
    cells_per_fold: dict[int, int]

    @classmethod
    def of(
        cls,
        data: TrainingSet,
        folds: Sequence[int],
        n_bins: int = DEFAULT_BINS,
        with_values: bool = False,
    ) -> CellCounts:
        """Bin and count the rows. Bin edges are computed per fold so that test rows do not leak into the thresholds.

        With ``with_values``, bin combinations that contain training rows from multiple classes get a separate cell for
        each distinct ``feature_vector``.
        """
        if not 2 <= n_bins <= MAX_BINS:
            raise ValueError(f"max_bins must be 2 to {MAX_BINS}, not {n_bins}")
        edges = _compute_bin_edges(data, folds, n_bins)
        max_cells = len(folds) * min(
            data.n_rows, len(data.classes) * n_bins ** len(data.features)
        )
        counts_df = _aggregate_cells(_bin_rows_per_fold(data, edges)).repartition(
            partitions_for(data.spark, max_cells), *_BIN_KEY
        )
        has_multiple_classes = (
            F.count_if(F.col("n_train") > 0).over(Window.partitionBy(*_BIN_KEY)) > 1
        )
        cells = materialize(
            counts_df.withColumn(
                "needs_values", has_multiple_classes & F.lit(with_values)
            )
        )

        needs_values = F.col("needs_values")
        raw_row_count = F.sum(
            F.when(needs_values, F.col("n_train") + F.col("n_test")).otherwise(0)
        )
        fold_sizes = (
            cells.groupBy("fold")
            .agg(F.count_if(~needs_values), raw_row_count)
            .collect()
        )
        if total_raw_rows := sum(n_raw for _, _, n_raw in fold_sizes):
            raw_rows = lookup_join(
                _bin_rows_per_fold(data, edges, VECTOR_COL),
                cells.where(needs_values),
                _BIN_KEY,
                "semi",
            )
            raw_cells = materialize(
                _aggregate_cells(raw_rows).coalesce(
                    partitions_for(data.spark, total_raw_rows, at_least=1)
                )
            )
            cells = union_all([cells.where(~needs_values), raw_cells])
        return cls(
            cells,
            edges,
            data.classes,
            {fold: n_binned + n_raw for fold, n_binned, n_raw in fold_sizes},
        )

    def training_cells(self) -> DataFrame:
        return self.cells.where("n_train > 0")

    def cases(self, with_train: bool) -> DataFrame:
        """Return the cells that contain test rows, or all cells if ``with_train`` is set."""
        return self.cells if with_train else self.cells.where("n_test > 0")

    def confusion(self, predictions: DataFrame, with_train: bool) -> DataFrame:
        """Aggregate per-setting cell predictions into confusion counts by ``setting_no``, ``fold`` and ``split``."""
        actual = F.get(class_labels_literal(self.classes), "class_no").alias("actual")
        splits = ["test", "train"] if with_train else ["test"]
        return (
            predictions.groupBy("setting_no", "fold", actual, "prediction")
            .agg(*[F.sum(f"n_{split}").alias(split) for split in splits])
            .unpivot(
                ["setting_no", "fold", "actual", "prediction"], splits, "split", "n"
            )
            .where("n > 0")
        )


def bin_vectors(vectors: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return the bin index of each value as a ``uint8``."""
    bins = np.empty(vectors.shape, np.uint8)
    for feature, feature_edges in enumerate(edges):
        bins[:, feature] = np.searchsorted(feature_edges, vectors[:, feature])
    return bins


def _aggregate_cells(rows: DataFrame) -> DataFrame:
    cell_cols = rows.drop("fold", "trains").columns
    count_exprs = F.count_if("trains").alias("n_train"), F.count_if(
        ~F.col("trains")
    ).alias("n_test")
    return (
        rows.groupBy("fold", *cell_cols)
        .agg(*count_exprs)
        .withColumn("key", F.xxhash64(*cell_cols))
    )


def _bin_rows_per_fold(
    data: TrainingSet, edges: dict[int, np.ndarray], *extra_cols: str
) -> DataFrame:
    """Return each row once per fold with ``bins``, ``class_no``, ``extra_cols`` and a ``trains`` flag."""

    def bin_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            vectors = to_matrix(batch[VECTOR_COL])
            for fold, fold_edges in edges.items():
                yield pa.record_batch(
                    {
                        "fold": np.full(len(batch), fold, np.int32),
                        "bins": to_binary(bin_vectors(vectors, fold_edges)),
                        "trains": lists_missing_value(batch["held_out"], fold),
                        **{name: batch[name] for name in ("class_no", *extra_cols)},
                    }
                )

    schema = f"fold int, bins binary, trains boolean, {data.rows.select('class_no', *extra_cols).schema.toDDL()}"
    return data.rows.select(VECTOR_COL, "class_no", "held_out").mapInArrow(
        bin_rows, schema
    )


def _compute_bin_edges(
    data: TrainingSet, folds: Sequence[int], n_bins: int
) -> dict[int, np.ndarray]:
    """Compute candidate thresholds per fold and feature from approximate quantiles of all the fold's training rows."""

    def compute_feature_edges(class_quantiles: pa.Table) -> pa.Table:
        class_quantiles = class_quantiles.sort_by("class_no")
        edges = _edges_from_quantiles(
            to_matrix(class_quantiles["quantiles"]),
            class_quantiles["n"].to_numpy(),
            n_bins,
        )
        return (
            class_quantiles.select(["fold", "feature"])
            .slice(0, 1)
            .append_column("edges", to_lists(edges[None]))
        )

    levels = np.linspace(0, 1, _QUANTILES_PER_BIN * n_bins + 1).tolist()
    quantiles = F.percentile_approx(
        "value", F.expr(f"array({', '.join(f'{level}d' for level in levels)})")
    )
    edges_df = (
        data.rows.withColumn(
            "fold", F.explode(F.array_except(F.lit(list(folds)), "held_out"))
        )
        .select("fold", "class_no", F.posexplode(VECTOR_COL).alias("feature", "value"))
        .groupBy("fold", "feature", "class_no")
        .agg(quantiles.alias("quantiles"), F.count("*").alias("n"))
        .groupBy("fold", "feature")
        .applyInArrow(
            compute_feature_edges, "fold int, feature int, edges array<double>"
        )
    )
    edges_by_key = {
        (fold, feature): edges for fold, feature, edges in edges_df.collect()
    }
    return {
        fold: np.array(
            [edges_by_key[fold, feature] for feature in range(len(data.features))]
        )
        for fold in folds
    }


def _edges_from_quantiles(
    quantiles: np.ndarray, class_sizes: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return thresholds at the midpoints of adjacent values, padding with the last threshold if there are too few.

    Up to a quarter of the thresholds lie at the boundaries of a class's value range. The rest form equal-weight bins,
    with half of the weight proportional to class size and half uniform across classes, so that rare classes get their
    own thresholds.
    """
    values, ranks = np.unique(quantiles, return_inverse=True)
    cut_indices = np.arange(max(len(values) - 1, 1))
    if len(cut_indices) >= n_bins:
        boundary_cuts = (ranks[:, [0, -1]] - [1, 0])[
            class_sizes.argsort(kind="stable")
        ].ravel()
        boundary_cuts = boundary_cuts[np.isin(boundary_cuts, cut_indices)][
            : n_bins // 4
        ]
        weights = class_sizes / class_sizes.sum() + 1 / len(class_sizes)
        cum_weights = np.bincount(
            ranks.ravel(), weights.repeat(ranks.shape[1])
        ).cumsum()
        quantile_cuts = np.searchsorted(
            cum_weights,
            np.linspace(0, cum_weights[-1], n_bins - len(boundary_cuts) + 1)[1:-1],
        )
        cut_indices = np.union1d(boundary_cuts, quantile_cuts.clip(max=cut_indices[-1]))
    midpoints = values[cut_indices] / 2 + values.take(cut_indices + 1, mode="clip") / 2
    return np.pad(midpoints, (0, n_bins - 1 - len(cut_indices)), mode="edge")
