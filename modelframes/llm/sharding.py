"""Size-balanced sharding that keeps groups together, using the Karmarkar-Karp largest differencing method."""

from __future__ import annotations

import heapq
from bisect import insort

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelframes.functions.columns import column
from modelframes.llm.frames import unique_column_name
from modelframes.llm.texts import text_digest, text_or_empty
from modelframes.operators.relational import lookup_join
from modelframes.session import materialize

# Storage overhead per record, excluding its text.
RECORD_OVERHEAD_BYTES = 16
_MIN_BUCKET_ITEMS = 8192


def largest_differencing(sizes: list[int], n_parts: int) -> np.ndarray:
    """Split items into ``n_parts`` subsets of near-equal sums and return each item's subset representative.

    Every item starts as its own partial partition. The two partial partitions with the largest spread are repeatedly
    merged, pairing the largest subset of one with the smallest of the other, until only one remains. A partial
    partition is stored as a list of its non-empty subsets in ascending order of their sums.
    """
    parents = np.arange(len(sizes))
    heap = [(-size, item, [(size, item)]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        shorter, merged = sorted((first, second), key=len)
        n_paired = max(len(merged) + len(shorter) - n_parts, 0)
        smallest_subsets = merged[:n_paired]
        del merged[:n_paired]
        for total, item in shorter:
            if smallest_subsets:
                other_total, other_item = smallest_subsets.pop()
                total, parents[other_item] = total + other_total, item
            insort(merged, (total, item))
        spread = merged[-1][0] - (merged[0][0] if len(merged) == n_parts else 0)
        heapq.heappush(heap, (-spread, tiebreaker, merged))
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return parents


def assign_shards(
    df: DataFrame, group: Column, size: Column, n_shards: int, lot_items: int = 0
) -> DataFrame:
    """Add a zero-based ``shard`` column that balances total ``size`` and keeps each ``group`` in a single shard.

    Groups are hashed into buckets of about ``lot_items`` items (by default 128 per shard, at least 8,192). Largest
    differencing splits each bucket into subsets, which become the items of the next level. This repeats until one
    bucket remains, whose subsets are the shards. A group larger than the average shard size gets a dedicated shard,
    and the remaining groups are balanced across the other shards.

    Null is treated as a regular group, and a null size counts as 0. With fewer groups than shards, the last shards are
    empty. Empty input returns no rows, and an existing ``shard`` column is replaced.
    """
    lot_items = lot_items or max(128 * n_shards, _MIN_BUCKET_ITEMS)
    if not 1 <= n_shards <= lot_items // 16:
        raise ValueError(
            "There must be at least one shard, and a lot must have at least 16 items per shard."
        )
    # A hash collision is harmless: the two groups just end up in the same shard.
    key_col = unique_column_name(df, "item")
    keyed_df = df.withColumn(key_col, F.xxhash64(group))
    items_df = keyed_df.groupBy(F.col(key_col).alias("item")).agg(
        F.coalesce(F.sum(size), F.lit(0)).cast("bigint").alias("size")
    )
    assignments_df = _compute_shard_assignments(
        materialize(items_df), n_shards, lot_items
    )
    return lookup_join(
        keyed_df.drop("shard"),
        assignments_df.withColumnRenamed("item", key_col),
        key_col,
        "inner",
    ).drop(key_col)


def record_size(text_col: str) -> Column:
    return (
        F.octet_length(text_or_empty(text_col)).cast("bigint") + RECORD_OVERHEAD_BYTES
    )


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write documents to new ``path/shard=N`` partitions, sorted by id, with duplicate texts in the same shard."""
    sharded_df = assign_shards(
        docs, text_digest(text_or_empty(text_col)), record_size(text_col), n_shards
    )
    sort_keys = (
        F.col("shard"),
        column(id_col).asc_nulls_last(),
        F.xxhash64(column(text_col)),
    )
    sharded_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    ).write.partitionBy("shard").parquet(path)


def _compute_shard_assignments(
    items_df: DataFrame, n_shards: int, lot_items: int
) -> DataFrame:
    """Return ``(item, shard)`` assignments for a materialized DataFrame of ``(item, size)``."""

    def assign_bundles(bucket: pa.Table) -> pa.Table:
        bucket = bucket.select(["item", "size"]).sort_by("item")
        return bucket.append_column(
            "bundle",
            bucket["item"].take(
                largest_differencing(bucket["size"].to_pylist(), n_shards)
            ),
        )

    def assign_shard_ids(bucket: pa.Table) -> pa.Table:
        bucket = assign_bundles(bucket)
        shard_ids = np.unique(bucket["bundle"].to_numpy(), return_inverse=True)[1]
        return pa.table({"item": bucket["item"], "shard": shard_ids.astype(np.int32)})

    n_items, total_size = items_df.agg(F.count("*"), F.sum("size")).first()
    if n_items <= lot_items:
        return items_df.groupBy().applyInArrow(
            assign_shard_ids, "item bigint, shard int"
        )

    # The final bucket needs items of every order of magnitude to even out the shards. The first buckets therefore hold
    # 1/8, 1/4 and 1/2 of the usual item count, and another 1/8 passes through to the next level unbundled. Oversized
    # items also pass through; there are at most lot_items / 8 of them.
    n_passthrough = lot_items // 8
    hash_rank = F.pmod(F.xxhash64("item", F.lit(n_items)), F.lit(n_items))
    is_passthrough = (hash_rank < n_passthrough) | (
        F.col("size") > total_size / n_passthrough
    )
    bucket_id = F.floor(
        F.when(hash_rank < lot_items, F.log2(hash_rank / lot_items)).otherwise(
            hash_rank / lot_items
        )
    )
    buckets = (
        items_df.where(~is_passthrough).withColumn("lot", bucket_id).groupBy("lot")
    )
    passthrough_df = items_df.where(is_passthrough).withColumn("bundle", F.col("item"))
    bundled_df = materialize(
        buckets.applyInArrow(
            assign_bundles, "item bigint, size bigint, bundle bigint"
        ).union(passthrough_df)
    )

    next_items_df = materialize(
        bundled_df.groupBy("bundle").agg(F.sum("size")).toDF("item", "size")
    )
    bundle_shards_df = _compute_shard_assignments(
        next_items_df, n_shards, lot_items
    ).toDF("bundle", "shard")
    return bundled_df.join(bundle_shards_df, "bundle").select("item", "shard")
