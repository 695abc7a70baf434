"""Skew-resistant joins, row numbering and top-k operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelframes.functions.columns import column
from modelframes.session import materialize, create_local_df, union_all


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the columns of ``lookup`` to ``df`` with a null-safe join that tolerates skewed keys in ``df``.

    Spark broadcasts ``lookup`` if it is small enough. Otherwise adaptive execution splits a hot key's partition across
    tasks, but only when both sides come directly from a shuffle, which is not true of a table just grouped by the key.
    Joining on a struct of the key forces a separate shuffle on each side, so the skew join optimization always applies.
    """
    key_cols = [on] if isinstance(on, str) else list(on)
    join_key = F.struct(*[column(name) for name in key_cols])
    keyed = lookup.select(
        join_key.alias("_lookup_key"),
        *[column(name) for name in lookup.columns if name not in key_cols],
    )
    return df.join(keyed, join_key == F.col("_lookup_key"), how).drop("_lookup_key")


def with_class_names(
    df: DataFrame, classes: DataFrame, label: str, name: str = "class_name"
) -> DataFrame:
    """Add each label's name from the ``(class_label, class_name)`` lookup table, or null if there is no match."""
    join_key = F.col("class_label").cast(df.schema[label].dataType).alias(label)
    return lookup_join(
        df, classes.select(join_key, F.col("class_name").alias(name)), label
    )


def with_columns_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that they are evaluated only once per row.

    With a plain projection, Catalyst would inline their expressions into every filter that references them.
    """
    passthrough_cols = [column(name) for name in df.columns if name not in columns]
    return df.withColumns(columns).select(
        *passthrough_cols, F.inline(F.array(F.struct(*map(column, columns))))
    )


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    name: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows per group, numbered from 1. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(name, row_number).where(F.col(name) <= k)


class RunningSum(NamedTuple):
    """A running sum of ``weight`` (1 if None), additionally partitioned by the ``within`` columns."""

    name: str
    weight: Column | None = None
    within: tuple[str, ...] = ()


def with_running_sums(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], *sums: RunningSum
) -> DataFrame:
    """Add inclusive running sums per group. ``order`` must be unique within a group.

    A plain window would send each group to one task. Instead, the table is range-partitioned on the sort order, each
    partition is summed independently, and a group that spans partitions is offset by the total of its earlier ones.
    At most one group crosses each boundary, so there are fewer offsets than partitions and they can be broadcast,
    unless ``within`` multiplies them. The partitions are materialized because their boundaries come from a sample.
    """
    weighted = df.withColumns(
        {spec.name: F.lit(1) if spec.weight is None else spec.weight for spec in sums}
    )
    partitioned = materialize(
        weighted.repartitionByRange(*by, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )

    result = partitioned
    for spec in sums:
        window = Window.partitionBy(*by, "_range", *spec.within).orderBy(*order)
        result = result.withColumn(
            spec.name,
            F.sum(spec.name).over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
    for spec in sums:
        group_cols = [*by, *spec.within]
        offset_window = (
            Window.partitionBy(*group_cols)
            .orderBy("_range")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = (
            partitioned.groupBy(*group_cols, "_range")
            .agg(F.sum(spec.name).alias("_carried"))
            .withColumn("_carried", F.sum("_carried").over(offset_window))
            .where(F.col("_carried").isNotNull())
        )
        result = lookup_join(
            result,
            offsets if spec.within else F.broadcast(offsets),
            [*group_cols, "_range"],
        )
        result = result.withColumn(
            spec.name, F.col(spec.name) + F.coalesce("_carried", F.lit(0))
        ).drop("_carried")
    return result.drop("_range")


def with_row_numbers(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based bigint row number per group without shuffling an entire group to one task."""
    return with_running_sums(df, by, order, RunningSum(name))


def cogroup_in_chunks(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    n_keys: int,
    piece_rows: int = 1_000_000,
    right_piece_rows: int | None = None,
) -> DataFrame:
    """Cogroup both tables and apply ``func`` for each integer key in ``left``, of which there are at most ``n_keys``.

    If a key has more than ``piece_rows`` distinct rows on one side, that side is split into chunks and ``func`` is
    called once per pair of left and right chunks. The caller must merge the partial results. ``right_piece_rows``
    overrides the chunk size for ``right``.
    """
    sides, n_tasks = _pair_chunks(
        left, right, key, n_keys, piece_rows, right_piece_rows or piece_rows
    )
    left_groups, right_groups = (
        side.repartitionById(n_tasks, "_task").groupBy("_task", key, "_pairing")
        for side in sides
    )
    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()
    return left_groups.cogroup(right_groups).applyInArrow(
        lambda lhs, rhs: func(lhs, rhs) if len(lhs) else empty_result, schema
    )


def probe_in_chunks(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[Iterator[pa.RecordBatch], pa.Table], Iterator[pa.RecordBatch]],
    schema: str,
    n_keys: int,
    piece_rows: int,
    right_weight: Column,
) -> DataFrame:
    """Streaming variant of ``cogroup_in_chunks`` for a function that can process ``left`` one batch at a time.

    A task buffers only the ``right`` chunk (the build side), where each row counts as ``right_weight`` rows toward the
    chunk size. Rows from ``left`` (the probe side) are streamed and their results are emitted immediately.
    """
    left_columns = left.columns
    right_columns = right.columns
    sort_columns = [key, "_pairing", "_is_left"]

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sort_keys = np.stack([batch[name] for name in sort_columns])
            for start, stop in pairwise(
                [0, *np.flatnonzero(np.diff(sort_keys).any(axis=0)) + 1, len(batch)]
            ):
                yield batch.slice(start, stop - start)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(
            split_batches(batches),
            lambda batch: (batch[key][0].as_py(), batch["_pairing"][0].as_py()),
        ):
            right_batches = []
            for segment in group:
                if segment["_is_left"][0].as_py():
                    left_batches = (
                        batch.select(left_columns) for batch in chain([segment], group)
                    )
                    yield from func(
                        left_batches,
                        pa.Table.from_batches(right_batches, segment.schema).select(
                            right_columns
                        ),
                    )
                    break
                right_batches.append(segment)

    sides, n_tasks = _pair_chunks(
        left, right, key, n_keys, piece_rows, piece_rows, right_weight
    )
    return (
        union_all(
            side.withColumn("_is_left", F.lit(is_left))
            for side, is_left in zip(sides, (True, False))
        )
        .repartitionById(n_tasks, "_task")
        .select(
            *map(column, dict.fromkeys([*sort_columns, *left_columns, *right_columns]))
        )
        .sortWithinPartitions(*sort_columns)
        .mapInArrow(probe, schema)
    )


def _pair_chunks(
    left: DataFrame,
    right: DataFrame,
    key: str,
    n_keys: int,
    piece_rows: int,
    right_piece_rows: int,
    right_weight: Column | int = 1,
) -> tuple[list[DataFrame], int]:
    """Replicate each row once per chunk pair (``_pairing``) it belongs to and assign it a ``_task``.

    Returns both sides and the number of tasks.
    """
    spark = left.sparkSession
    row_weights = left.select(
        key, F.lit(1).alias("n_left"), F.lit(0).alias("n_right")
    ).union(right.select(key, F.lit(0), F.lit(right_weight)))
    skewed_keys = (
        row_weights.groupBy(key)
        .agg(
            F.ceil(F.sum("n_left") / piece_rows).alias("_left_pieces"),
            F.greatest(F.ceil(F.sum("n_right") / right_piece_rows), F.lit(1)).alias(
                "_right_pieces"
            ),
        )
        .where(F.col("_left_pieces") * F.col("_right_pieces") > 1)
    )
    chunk_counts = [row.asDict() for row in skewed_keys.limit(n_keys).collect()]
    n_calls = n_keys + sum(
        row["_left_pieces"] * row["_right_pieces"] for row in chunk_counts
    )
    # The UDF is expensive relative to its input size, so assign calls to tasks round-robin instead of coalescing by size.
    default_n_tasks = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    n_tasks = min(n_calls, default_n_tasks)

    def assign_chunk_pairs(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        pair_id = F.lit(0)
        if chunk_counts:
            n_chunks = {
                name: F.coalesce(f"_{name}_pieces", F.lit(1))
                for name in (this_side, other_side)
            }
            df = (
                df.join(
                    F.broadcast(
                        create_local_df(spark, chunk_counts, skewed_keys.schema)
                    ),
                    key,
                    "left",
                )
                .withColumn(
                    f"_{this_side}_piece",
                    F.pmod(F.xxhash64(*df.columns), n_chunks[this_side]),
                )
                .withColumn(
                    f"_{other_side}_piece",
                    F.explode(F.sequence(F.lit(0), n_chunks[other_side] - 1)),
                )
            )
            pair_id = F.col("_left_piece") * n_chunks["right"] + F.col("_right_piece")
        assigned = df.withColumns(
            {
                "_pairing": pair_id,
                "_task": F.pmod(F.col(key) + pair_id, n_tasks).cast("int"),
            }
        )
        # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
        return assigned.toDF(*assigned.columns)

    return [
        assign_chunk_pairs(left, "left", "right"),
        assign_chunk_pairs(right, "right", "left"),
    ], n_tasks
