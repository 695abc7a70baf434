"""Deterministic, exact-size samples, holdouts and folds that depend only on row ids and a seed.

Rows are ordered by a seeded hash of their id, and a split divides that order into contiguous blocks. Only the hash
values at the block boundaries are searched for. Each row is then assigned by comparison, so the table needs no sort or
shuffle, and results are stable across task retries and repartitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelframes.functions.columns import column, nested_literal, total
from modelframes.operators.quantiles import RankSearch, find_keys_at_ranks
from modelframes.operators.relational import with_row_numbers
from modelframes.roles import collect_per_class

# Placeholder stratum for unstratified splits.
_SINGLE_STRATUM = 0


def shuffle_key(row_id: str, seed: int, salt: str, *extra_cols: Column) -> Column:
    """Hash each row id to a pseudorandom bigint. Collision-free for integer ids; each salt gives an independent order."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *extra_cols, column(row_id))


def sample_rows(df: DataFrame, row_id: str, n: int, seed: int = 42) -> DataFrame:
    """Sample exactly ``min(n, rows)`` rows without replacement and add a 1-based ``sample_no``."""
    sort_keys = [shuffle_key(row_id, seed, "sample"), column(row_id)]
    # The limit leaves the sample in one partition, so the window needs no shuffle.
    return (
        df.orderBy(*sort_keys)
        .limit(n)
        .withColumn("sample_no", F.row_number().over(Window.orderBy(*sort_keys)))
    )


def head_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in sort order, for previews and input examples. Each task keeps only its top ``n``."""
    return df.orderBy(*map(column, order_by)).limit(n)


def holdout_size(n_rows: int, test_size: float) -> int:
    """Return ``ceil(test_size * n_rows)``, using exact arithmetic so that floating-point error cannot add a row."""
    if not 0 < test_size < 1:
        raise ValueError(
            f"test_size must lie strictly between 0 and 1, not {test_size}"
        )
    return math.ceil(Fraction(str(test_size)) * n_rows)


def allocate_proportionally(sizes: Mapping[Any, int], n_samples: int) -> dict[Any, int]:
    """Allocate ``n_samples`` in proportion to ``sizes`` by the largest remainder method. Ties go to the lowest key."""
    n_rows = sum(sizes.values())
    quotas = {key: n_samples * size // n_rows for key, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda key: (-(n_samples * sizes[key] % n_rows), key)
    )
    for key in by_remainder[: n_samples - sum(quotas.values())]:
        quotas[key] += 1
    return quotas


def round_robin_sizes(n_rows: int, n_folds: int, offset: int = 0) -> list[int]:
    """Return the fold sizes from assigning ``n_rows`` round-robin, continuing after ``offset`` rows already assigned."""
    if n_folds < 2:
        raise ValueError(f"n_folds must be at least 2, not {n_folds}")
    return [
        n_rows // n_folds + ((fold - offset) % n_folds < n_rows % n_folds)
        for fold in range(n_folds)
    ]


def random_split(
    df: DataFrame, row_id: str, test_size: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add ``split`` (``train`` or ``test``) and the row counts ``n_train`` and ``n_test``."""
    strata = _Strata.measure(df, _SINGLE_STRATUM, shuffle_key(row_id, seed, "holdout"))
    n_test = holdout_size(strata.n_rows, test_size)
    block = strata.block_numbers({_SINGLE_STRATUM: [n_test, strata.n_rows - n_test]})
    return df.withColumns(
        {
            "split": _split_label(block == 1),
            "n_train": _bigint_literal(strata.n_rows - n_test),
            "n_test": _bigint_literal(n_test),
        }
    )


def stratified_split(
    df: DataFrame, row_id: str, label: str, test_size: float = 0.2, seed: int = 42
) -> DataFrame:
    """Return labeled rows with ``split``, ``class_size`` and ``class_test_size``, preserving class proportions."""
    labeled = df.where(column(label).isNotNull())
    strata = _Strata.measure(
        labeled, column(label), shuffle_key(row_id, seed, "holdout")
    )
    test_counts = allocate_proportionally(
        strata.sizes, holdout_size(strata.n_rows, test_size)
    )
    block = strata.block_numbers(
        {
            key: [test_counts[key], size - test_counts[key]]
            for key, size in strata.sizes.items()
        }
    )
    return labeled.withColumns(
        {
            "split": _split_label(block == 1),
            "class_size": strata.per_stratum(strata.sizes, "bigint"),
            "class_test_size": strata.per_stratum(test_counts, "bigint"),
        }
    )


def kfold(df: DataFrame, row_id: str, n_folds: int = 5, seed: int = 42) -> DataFrame:
    """Add a random 1-based ``fold`` and the ``fold_sizes`` array. Remainder rows go to the first folds."""
    strata = _Strata.measure(df, _SINGLE_STRATUM, shuffle_key(row_id, seed, "folds"))
    fold_sizes = round_robin_sizes(strata.n_rows, n_folds)
    return df.withColumns(
        {
            "fold": strata.block_numbers({_SINGLE_STRATUM: fold_sizes}),
            "fold_sizes": F.lit(fold_sizes).cast("array<bigint>"),
        }
    )


def stratified_kfold(
    df: DataFrame,
    row_id: str,
    label: str,
    n_folds: int = 5,
    seed: int | None = 42,
    name: str = "fold",
) -> DataFrame:
    """Return labeled rows with a 1-based fold number, balanced both overall and within each class.

    With ``seed=None``, each class is split into contiguous folds in row id order. The ids must then be integers.
    """
    labeled = df.where(column(label).isNotNull())
    sort_key = (
        column(row_id).cast("bigint")
        if seed is None
        else shuffle_key(row_id, seed, "folds")
    )
    strata = _Strata.measure(labeled, column(label), sort_key)
    offsets = accumulate(strata.sizes.values(), initial=0)
    fold_sizes = {
        key: round_robin_sizes(size, n_folds, offset)
        for (key, size), offset in zip(strata.sizes.items(), offsets)
    }
    return labeled.withColumn(name, strata.block_numbers(fold_sizes))


def round_robin_folds(
    df: DataFrame, row_id: str, label: str, n_folds: int = 5
) -> DataFrame:
    """Assign labeled rows to stratified folds without randomness: round-robin, in order of class and row id."""
    numbered = with_row_numbers(
        df.where(column(label).isNotNull()), [], [column(label), column(row_id)], "fold"
    )
    return numbered.withColumn("fold", ((F.col("fold") - 1) % n_folds + 1).cast("int"))


def repeated_holdouts(
    df: DataFrame,
    row_id: str,
    n_splits: int = 5,
    test_size: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Sample independent test sets of ``n_test`` rows each. ``held_out`` lists the 1-based test sets a row is in."""
    exploded = df.withColumn(
        "_split_no", F.explode(F.sequence(F.lit(1), F.lit(n_splits)))
    )
    strata = _Strata.measure(
        exploded,
        F.col("_split_no"),
        shuffle_key(row_id, seed, "repeats", F.col("_split_no")),
    )
    n_rows = strata.n_rows // n_splits
    n_test = holdout_size(n_rows, test_size)
    boundaries = strata.cuts(
        {split_no: [n_test, n_rows - n_test] for split_no in strata.sizes}
    )

    def split_no_if_held_out(split_no: Column) -> Column:
        split_strata = replace(
            strata, stratum=split_no, key=shuffle_key(row_id, seed, "repeats", split_no)
        )
        return F.when(split_strata.block(boundaries) == 1, split_no).otherwise(0)

    held_out = F.array_remove(
        F.array(*[split_no_if_held_out(F.lit(i)) for i in range(1, n_splits + 1)]), 0
    )
    return df.withColumns({"held_out": held_out, "n_test": _bigint_literal(n_test)})


def shuffle_split(
    df: DataFrame,
    row_id: str,
    n_splits: int = 5,
    test_size: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Explode ``repeated_holdouts`` into one row per input row and ``split_no``, with its train/test ``split``."""
    holdouts = repeated_holdouts(df, row_id, n_splits, test_size, seed)
    exploded = holdouts.withColumn(
        "split_no", F.explode(F.sequence(F.lit(1), F.lit(n_splits)))
    )
    is_test = F.array_contains("held_out", F.col("split_no"))
    return exploded.withColumn("split", _split_label(is_test)).drop("held_out")


@dataclass(frozen=True)
class _Strata:
    """Rows grouped into a bounded number of strata, each ordered by a unique bigint key."""

    stratum: Column
    key: Column
    keys: DataFrame
    sizes: dict[Any, int]
    key_ranges: dict[Any, tuple[int, int]]

    @classmethod
    def measure(cls, df: DataFrame, stratum: Column | int, key: Column) -> _Strata:
        stratum = F.lit(stratum)
        keys = df.select(stratum.alias("stratum"), key.alias("key"))
        stats = sorted(
            collect_per_class(
                keys.groupBy("stratum").agg(F.count("*"), F.min("key"), F.max("key"))
            )
        )
        return cls(
            stratum,
            key,
            keys,
            {row[0]: row[1] for row in stats},
            {row[0]: row[2:] for row in stats},
        )

    @property
    def n_rows(self) -> int:
        return sum(self.sizes.values())

    def per_stratum(self, values: Mapping[Any, Any], data_type: str) -> Column:
        """Look up each row's stratum in ``values``."""
        position = F.array_position(F.lit(list(self.sizes)), self.stratum).cast("int")
        return F.get(
            nested_literal(
                [values[stratum] for stratum in self.sizes], f"array<{data_type}>"
            ),
            position - 1,
        )

    def block_numbers(self, block_sizes: Mapping[Any, Sequence[int]]) -> Column:
        """Split each stratum into contiguous blocks of the given sizes and return each row's 1-based block number."""
        return self.block(self.cuts(block_sizes))

    def cuts(self, block_sizes: Mapping[Any, Sequence[int]]) -> dict[Any, list[int]]:
        """Find the block boundaries of each stratum: the starting key of every block after the first."""
        searches = [
            RankSearch(stratum, offset + 1, *self.key_ranges[stratum])
            for stratum, size in self.sizes.items()
            for offset in accumulate(block_sizes[stratum])
            if offset < size
        ]
        boundaries = {stratum: [] for stratum in self.sizes}
        for search, boundary in zip(searches, find_keys_at_ranks(self.keys, searches)):
            boundaries[search.stratum].append(boundary)
        return boundaries

    def block(self, boundaries: Mapping[Any, Sequence[int]]) -> Column:
        stratum_boundaries = self.per_stratum(boundaries, "array<bigint>")
        n_boundaries = max(map(len, boundaries.values()), default=0)
        return total(
            [
                F.lit(1),
                *[
                    F.when(self.key >= F.get(stratum_boundaries, i), 1).otherwise(0)
                    for i in range(n_boundaries)
                ],
            ]
        )


def _split_label(is_test: Column) -> Column:
    return F.when(is_test, "test").otherwise("train")


def _bigint_literal(value: int) -> Column:
    return F.lit(value).cast("bigint")
