"""Compute what each filter in a pipeline removes under every filter order, without running the pipelines.

The outcome for a document depends only on the bitmask of filters it fails, so Spark counts documents per mask. A mask
is removed at the earliest position of any of its filters in a given order. Across all masks and orders, this is the
min-plus product of a mask matrix (0 where a filter fails, infinity elsewhere) and a position matrix.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelframes.functions.columns import nested_literal, total

# Bound task memory per corpus part: 65,536 masks and 40,320 orders (all permutations of eight filters).
MAX_FILTERS, MAX_ORDERS = 16, 40_320
_RANKS_PER_BATCH = 2_000_000
_COUNT_COLUMNS = ("kept", "removed", "redundant", "unique_fails")


def audit_filters(
    rows: DataFrame,
    failures: Mapping[str, Column],
    part: Column | None = None,
    tallies: Mapping[str, Column] | None = None,
    orders: Sequence[Sequence[str]] | None = None,
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` (a list of names) and 1-based ``step``, including zero counts.

    ``failures`` maps each filter name to its failure condition; null counts as a pass. ``orders`` defaults to all
    permutations. Each output row has the step's ``filter`` name and these metrics for the part:

    - ``kept`` counts the rows remaining after the step, and ``removed`` the rows it drops.
    - ``redundant`` counts rows that fail the filter but were removed earlier, and ``unique_fails`` rows that fail only
      this filter.
    - Each entry in ``tallies`` sums an integer or boolean, such as a word count or a label, over the removed rows.
    - ``shapley`` is the filter's removal count summed over the orders. When all permutations are used, dividing it by
      the number of orders gives the filter's Shapley value: its fair share of all removals.

    A null part is treated as the empty string and a null tally as 0. Duplicate rows are all counted. Empty input has no
    parts and returns no rows. Input columns are not passed through, so their names cannot collide.
    """
    filter_names, tallies = list(failures), dict(tallies or {})
    if not 1 <= len(filter_names) <= MAX_FILTERS:
        raise ValueError(
            f"An audit takes 1 to {MAX_FILTERS} filters, not {len(filter_names)}."
        )
    orders = list(
        itertools.islice(
            itertools.permutations(filter_names) if orders is None else orders,
            MAX_ORDERS + 1,
        )
    )
    if not 1 <= len(orders) <= MAX_ORDERS or any(
        sorted(order) != sorted(filter_names) for order in orders
    ):
        raise ValueError(
            f"An audit takes 1 to {MAX_ORDERS} orders, each with every filter once."
        )
    if conflicts := {
        "part",
        "filter_order",
        "step",
        "filter",
        *_COUNT_COLUMNS,
        "shapley",
    } & set(tallies):
        raise ValueError(f"These names of tallies are taken: {sorted(conflicts)}")

    mask = total(
        F.when(fails, 1 << bit).otherwise(0)
        for bit, fails in enumerate(failures.values())
    )
    tally_exprs = {
        f"tally_{i}": value.cast("bigint") for i, value in enumerate(tallies.values())
    }
    masks_df = rows.select(
        F.coalesce(F.lit(part).cast("string"), F.lit("")).alias("part"),
        mask.alias("mask"),
        *[
            F.coalesce(value, F.lit(0)).alias(name)
            for name, value in tally_exprs.items()
        ],
    )
    mask_counts_df = masks_df.groupBy("part", "mask").agg(
        F.count("*").alias("n"), *[F.sum(name).alias(name) for name in tally_exprs]
    )

    filter_indices = np.array(
        [[filter_names.index(name) for name in order] for order in orders]
    )
    metrics_ddl = ", ".join(
        f"{name} bigint" for name in (*_COUNT_COLUMNS, *tally_exprs, "shapley")
    )
    audit_df = mask_counts_df.groupBy("part").applyInArrow(
        lambda masks: _audit_corpus_part(masks, filter_indices),
        f"part string, order_no int, step int, {metrics_ddl}",
    )
    order = nested_literal(orders, "array<array<string>>")[F.col("order_no")]
    return audit_df.withColumn("filter_order", order).select(
        "part",
        "filter_order",
        "step",
        F.element_at("filter_order", F.col("step")).alias("filter"),
        *_COUNT_COLUMNS,
        *[
            F.col(internal_name).alias(name)
            for internal_name, name in zip(tally_exprs, tallies)
        ],
        "shapley",
    )


def compute_removal_steps(fails: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the 0-based step that removes each mask in each order, or the number of filters if none does.

    ``fails`` has shape (masks, filters), ``positions`` (orders, filters), and the result (orders, masks).
    """
    not_removed = fails.shape[1]
    costs = np.where(fails, 0, not_removed).astype(np.uint8)
    steps = np.full((len(positions), len(fails)), not_removed, np.uint8)
    for filter_positions, filter_costs in zip(positions.astype(np.uint8).T, costs.T):
        np.minimum(steps, filter_positions[:, None] + filter_costs, out=steps)
    return steps


def _audit_corpus_part(masks: pa.Table, filter_indices: np.ndarray) -> pa.Table:
    """Audit one part. ``filter_indices`` has shape (orders, steps). Counts stay integers to avoid precision loss."""
    (n_orders, n_filters), tallies = (
        filter_indices.shape,
        masks.drop_columns(["part", "mask", "n"]).column_names,
    )
    fails = (masks["mask"].to_numpy()[:, None] >> np.arange(n_filters) & 1).astype(bool)
    weights = [masks[name].to_numpy() for name in ("n", *tallies)]
    positions = filter_indices.argsort(axis=1)

    step_totals = np.zeros((len(weights), n_orders, n_filters + 1), np.int64)
    for order_batch in np.array_split(
        np.arange(n_orders), 1 + n_orders * len(masks) // _RANKS_PER_BATCH
    ):
        flat_indices = order_batch[:, None] * (n_filters + 1) + compute_removal_steps(
            fails, positions[order_batch]
        )
        for sums, weight in zip(step_totals, weights):
            np.add.at(
                sums.reshape(-1),
                flat_indices.ravel(),
                np.tile(weight, len(order_batch)),
            )
    n_rows, (removed, *removed_tallies) = weights[0], step_totals[:, :, :-1]

    metrics = {
        "kept": n_rows.sum() - removed.cumsum(axis=1),
        "removed": removed,
        "redundant": (n_rows @ fails)[filter_indices] - removed,
        "unique_fails": ((n_rows * (fails.sum(axis=1) == 1)) @ fails)[filter_indices],
        **dict(zip(tallies, removed_tallies)),
        "shapley": np.take_along_axis(removed, positions, axis=1).sum(axis=0)[
            filter_indices
        ],
    }
    order_indices, steps = np.indices(filter_indices.shape, np.int32).reshape(2, -1)
    key_columns = {
        "part": pa.repeat(masks["part"][0], len(steps)),
        "order_no": order_indices,
        "step": steps + 1,
    }
    return pa.table(
        key_columns | {name: values.ravel() for name, values in metrics.items()}
    )
