"""A size-bounded Bloom filter for pruning rows that cannot match before a shuffle or search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelframes.functions.columns import column
from modelframes.llm.vectors import mix64
from modelframes.operators.relational import lookup_join
from modelframes.session import union_all

# Each slot is 64 bits, so this caps the filter at 32 MB.
MAX_SLOTS = 2**22
_SLOTS_PER_KEY, _BITS_PER_SLOT = 2, 5


class BloomFilter:
    """A broadcast Bloom filter over ``keys_df``, a single column of about ``n_keys`` 64-bit hashes.

    The false positive rate is about one in a million for up to 4 million keys. Beyond that the filter stops growing and
    the rate rises, to one in a thousand at 16 million keys. This only costs time, as there are no false negatives.
    """

    def __init__(self, keys_df: DataFrame, n_keys: int) -> None:
        n_slots = min(1 + n_keys, MAX_SLOTS)

        def generate_slot_masks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for salt in range(_SLOTS_PER_KEY):
                    slots, masks = _compute_slots_and_masks(
                        batch[0].to_numpy().view(np.uint64), salt, n_slots
                    )
                    yield pa.record_batch({"slot": slots, "bits": masks})

        slot_masks = (
            keys_df.mapInArrow(generate_slot_masks, "slot int, bits bigint")
            .groupBy("slot")
            .agg(F.bit_or("bits"))
            .toArrow()
        )
        bitset = np.zeros(n_slots, np.int64)
        bitset[slot_masks[0].to_numpy()] = slot_masks[1].to_numpy()
        self._table = keys_df.sparkSession.sparkContext.broadcast(bitset)

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        bitset = self._table.value
        is_candidate = np.ones(len(hashes), bool)
        for salt in range(_SLOTS_PER_KEY):
            candidates = np.flatnonzero(is_candidate)
            slots, masks = _compute_slots_and_masks(
                hashes[candidates].view(np.uint64), salt, len(bitset)
            )
            is_candidate[candidates] = (bitset[slots] & masks) == masks
        return is_candidate


def bloom_filtered_join(
    rows: DataFrame, lookup_df: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join ``rows`` to a materialized ``lookup_df``, shuffling only rows that pass a Bloom filter.

    The join key must have the same type on both sides. A left join scans ``rows`` twice.
    """
    key_hash = F.xxhash64(column(on))
    bloom_filter = BloomFilter(lookup_df.select(key_hash), lookup_df.count())

    @F.arrow_udf("boolean")
    def might_contain(hashes: pa.Array) -> pa.Array:
        return pa.array(bloom_filter.admits(hashes.to_numpy()))

    joined_df = lookup_join(rows.where(might_contain(key_hash)), lookup_df, on, how)
    return (
        joined_df
        if how == "inner"
        else union_all([joined_df, rows.where(~might_contain(key_hash))])
    )


def _compute_slots_and_masks(
    hashes: np.ndarray, salt: int, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Mix each hash and derive its slot index from the upper 32 bits and its bit mask from the lower 32 bits."""
    mixed = mix64(hashes, salt)
    masks = np.bitwise_or.reduce(
        [np.uint64(1) << (mixed >> 6 * i & 63) for i in range(_BITS_PER_SLOT)]
    )
    return ((mixed >> 32) * n_slots >> 32).astype(np.int32), masks.view(np.int64)
