"""Exact order statistics. Spark's ``percentile`` would hold all distinct values of a group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelframes.functions.columns import nested_literal
from modelframes.operators.relational import RunningSum, lookup_join, with_running_sums

# Each selection pass splits the remaining key range into at most 2 ** _BUCKET_BITS + 1 buckets.
_BUCKET_BITS = 13


def cumulative_value_counts(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Return each group's distinct non-null values with their count ``n`` and inclusive running count ``n_up_to``."""
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*by, value)
        .agg(F.count("*").alias("n"))
    )
    return with_running_sums(counts, by, [value], RunningSum("n_up_to", F.col("n")))


def exact_quantiles(
    value_counts: DataFrame, by: Sequence[str], value: str, levels: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles per group from the output of ``cumulative_value_counts``.

    Returns one column per level q, holding the linearly interpolated value at position q(n - 1).
    """
    group_sizes = value_counts.groupBy(*by).agg(F.sum("n").alias("_size"))

    def quantile(level: float) -> Column:
        position = (F.col("_size") - 1) * level
        lower = F.min(F.when(F.col("n_up_to") > F.floor(position), F.col(value)))
        upper = F.min(F.when(F.col("n_up_to") > F.ceil(position), F.col(value)))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    with_sizes = lookup_join(value_counts, group_sizes, by, "inner")
    return with_sizes.groupBy(*by).agg(
        *[quantile(level).alias(name) for name, level in levels.items()]
    )


class RankSearch(NamedTuple):
    """A search for the ``rank``-th smallest key (1-based) of a stratum within the range [``low``, ``high``]."""

    stratum: Any
    rank: int
    low: int
    high: int


def find_keys_at_ranks(keys: DataFrame, searches: Sequence[RankSearch]) -> list[int]:
    """Find the key for each of a small number of searches over ``(stratum, key bigint)`` rows, without sorting.

    Each pass counts the keys per bucket and narrows every search to the bucket that contains its rank. Only bucket
    counts are shuffled, and 64-bit keys need at most five passes regardless of their distribution.
    """
    narrowed = list(searches)
    while pending := {
        search_no: search
        for search_no, search in enumerate(narrowed)
        if search.low < search.high
    }:
        for bucket in _find_buckets_at_ranks(keys, pending).collect():
            low = bucket.high if bucket.rank == bucket.n else bucket.low
            high = bucket.low if bucket.rank == 1 else bucket.high
            narrowed[bucket.search_no] = narrowed[bucket.search_no]._replace(
                rank=bucket.rank, low=low, high=high
            )
    return [search.low for search in narrowed]


def _find_buckets_at_ranks(
    keys: DataFrame, searches: Mapping[int, RankSearch]
) -> DataFrame:
    """Return one row per search with the bucket that contains its rank and the rank within that bucket."""
    by_stratum: dict[Any, list[dict[str, int]]] = {}
    for search_no, (stratum, rank, low, high) in searches.items():
        shift = max((high - low).bit_length() - _BUCKET_BITS, 0)
        by_stratum.setdefault(stratum, []).append(
            dict(search_no=search_no, rank=rank, low=low, high=high, shift=shift)
        )
    all_searches = nested_literal(
        list(by_stratum.values()),
        "array<array<struct<search_no int, rank bigint, low bigint, high bigint, shift int>>>",
    )
    stratum_searches = F.get(
        all_searches,
        F.array_position(F.lit(list(by_stratum)), F.col("stratum")).cast("int") - 1,
    )
    n_preceding = F.sum("n").over(
        Window.partitionBy("search_no").orderBy("low")
    ) - F.col("n")
    return (
        keys.select("key", F.inline(stratum_searches))
        .where(F.col("key").between(F.col("low"), F.col("high")))
        .groupBy("search_no", "rank", F.expr("shiftright(key, shift)"))
        .agg(
            F.count("*").alias("n"),
            F.min("key").alias("low"),
            F.max("key").alias("high"),
        )
        .withColumn("rank", F.col("rank") - n_preceding)
        .where(F.col("rank").between(1, F.col("n")))
    )
