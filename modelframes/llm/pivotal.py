"""Dependent rounding using the pivotal method (Deville and Tillé, 1998), with item sizes as in Srinivasan (2001).

Each step randomly transfers mass between two items with fractional probabilities until one of them reaches 0 or 1. A
step preserves the pair's total mass and each item's inclusion probability. The item that is still fractional enters the
next step, so each node of the reduction tree passes at most one item to its parent, and only the last item of a group
is rounded independently.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelframes.llm.frames import default_num_partitions
from modelframes.llm.vectors import mix64, run_bounds
from modelframes.session import materialize, union_all

# Target number of items per bucket. Each bucket contains whole tree nodes and is rounded by one task.
_ITEMS_PER_BUCKET = 500_000


def apply_dependent_rounding(
    items: DataFrame, n_items: int, max_group_size: int, fan_in: int, seed: int
) -> DataFrame:
    """Round each item's ``expected`` count down or up without bias, and add the result as ``copies``.

    ``items`` must also have the columns ``size``, ``item_key`` (item hash), ``group_key`` (group hash) and
    ``group_items`` (number of items in the group). Each group's sum of ``copies * size`` differs from its expected
    value by less than one item's size. Items of size 0 are rounded down.

    Items are hash-partitioned into tree nodes of about ``fan_in`` items, so a large group is spread across many tasks,
    and the result depends on the seed but not on the input partitioning.
    """
    if fan_in < 2:
        raise ValueError(f"fan_in must be at least 2, not {fan_in}")
    integer_part = F.floor("expected")
    n_nodes = F.ceil(F.col("group_items") / fan_in)
    mass = (F.col("expected") - integer_part) * F.col("size")
    pending = items.withColumns(
        {"mass": mass, "n_nodes": n_nodes, "node": F.pmod("item_key", n_nodes)}
    )
    is_fractional = (F.col("mass") > 0) & (F.col("mass") < F.col("size"))
    finalized = []

    for level in itertools.count():
        n_buckets = max(
            math.ceil(n_items / _ITEMS_PER_BUCKET),
            min(default_num_partitions(items.sparkSession), n_items // fan_in),
            1,
        )
        keyed = pending.withColumn(
            "node_key", F.xxhash64("group_key", "node", F.lit(level), F.lit(seed))
        )
        bucketed = keyed.withColumn(
            "lot", F.pmod("node_key", F.lit(n_buckets)).cast("int")
        )
        rounded = (
            bucketed.repartitionById(n_buckets, "lot")
            .groupBy("lot")
            .applyInArrow(_round_nodes, bucketed.schema)
        )
        if max_group_size <= fan_in ** (level + 1):
            break
        rounded = materialize(rounded)
        finalized.append(rounded.where(~is_fractional))
        parent_columns = {
            "node": F.floor(F.col("node") / fan_in),
            "n_nodes": F.ceil(F.col("n_nodes") / fan_in),
        }
        pending = rounded.where(is_fractional).withColumns(parent_columns)
        n_items = 2 * n_items // fan_in

    copies = integer_part + (F.col("mass") > 0).cast("bigint")
    return union_all([*finalized, rounded]).select(
        *items.columns, copies.alias("copies")
    )


def _round_nodes(items: pa.Table) -> pa.Table:
    """Run pivotal sampling within each tree node, largest items first.

    Smaller items can then offset the rounding error of larger ones, so the remaining fractional item is usually small.
    """
    items = items.sort_by(
        [("node_key", "ascending"), ("size", "descending"), ("item_key", "ascending")]
    )
    node_keys, sizes, masses, n_nodes = (
        items[name].to_numpy() for name in ("node_key", "size", "mass", "n_nodes")
    )
    masses = run_pivotal_sampling(
        node_keys.view(np.uint64), sizes.astype(float), masses, is_root=n_nodes == 1
    )
    return items.set_column(
        items.schema.get_field_index("mass"), "mass", pa.array(masses)
    )


def run_pivotal_sampling(
    node_keys: np.ndarray, sizes: np.ndarray, masses: np.ndarray, is_root: np.ndarray
) -> np.ndarray:
    """Return masses rounded to 0 or the item's size, leaving at most one fractional item per node and none per root.

    A node's items must be contiguous. Each is paired in turn with the pivot, the node's current fractional item.
    ``node_keys`` seeds the random draws. Each step is vectorized across all nodes.
    """

    def is_fractional(items: np.ndarray) -> np.ndarray:
        return (masses[items] > 0) & (masses[items] < sizes[items])

    def draw_uniform(items: np.ndarray, step: int) -> np.ndarray:
        return (mix64(node_keys[items], step) >> 11) / 2.0**53

    masses = masses.copy()
    fractional_items = np.flatnonzero(is_fractional(np.arange(len(node_keys))))
    bounds = run_bounds(node_keys[fractional_items])
    pivots = fractional_items[bounds[:-1]]
    n_fractional = np.diff(bounds)
    for step in range(1, n_fractional.max(initial=0)):
        active_nodes = np.flatnonzero(n_fractional > step)
        first = pivots[active_nodes]
        second = fractional_items[bounds[active_nodes] + step]
        total_mass = masses[first] + masses[second]
        max_first = np.minimum(sizes[first], total_mass)
        max_second = np.minimum(sizes[second], total_mass)
        gain = max_first - masses[first]
        loss = max_second - masses[second]
        increase_first = draw_uniform(first, step) * (gain + loss) < loss
        masses[first] = np.where(increase_first, max_first, total_mass - max_second)
        masses[second] = np.where(increase_first, total_mass - max_first, max_second)
        pivots[active_nodes] = np.where(is_fractional(first), first, second)

    root_pivots = pivots[is_root[pivots]]
    masses[root_pivots] = sizes[root_pivots] * (
        draw_uniform(root_pivots, 0) * sizes[root_pivots] < masses[root_pivots]
    )
    return masses
