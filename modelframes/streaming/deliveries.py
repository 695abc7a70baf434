"""Run streaming queries that commit each micro-batch to an output folder exactly once.

The queries keep no state on the executors. State from earlier micro-batches is stored in sorted tables, and each
micro-batch reads only the key ranges it touches. As a result, late rows are never dropped and state is never evicted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from modelframes.session import materialize
from modelframes.sources import files
from modelframes.sources.output import Commit, OutputFolder

# Maximum number of bucket directories per state store.
_NUM_BUCKETS = 256
# Approximate limit on the key intervals that summarize a micro-batch, and on the scan ranges they are merged into.
_MOST_STRETCHES, _MOST_RANGES = 8_192, 64
# Maximum segments written per micro-batch. Segments keep late rows from widening the min/max range of other pages.
_MAX_SEGMENTS = 8
# 2**36 microseconds is about 19 hours.
_TIME_BUCKET_BITS = 36


def start_micro_batches(
    stream: DataFrame,
    folder: OutputFolder,
    handler: Callable[[DataFrame, Commit], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``handler`` on each micro-batch, triggering every ``interval`` or, if unset, with ``availableNow``.

    The stream must be the folder's only writer: batch n maps to commit n + 1, so replays after a restart are detected.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not folder.has_commit(batch_id + 1):
            with folder.commit(batch_id + 1) as commit:
                handler(batch, commit)

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{folder.root}/checkpoint"
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()


@dataclass(frozen=True)
class StateStore:
    """Stores rows from earlier micro-batches, sorted by ``key``: an integer that grows over time, such as a serial ID.

    Keys that differ only in their lowest ``part_bits`` share a bucket. A micro-batch reads only its own buckets and
    pushes its key ranges down into the scan, so a few late rows cost only a few Parquet pages. Read volume therefore
    does not grow with history, unless keys are assigned randomly.

    A micro-batch that is interrupted and replayed appends its rows twice, but never reads its own writes.
    """

    folder: OutputFolder
    name: str
    key: Column
    part_bits: int

    def exchange(self, rows: DataFrame, commit: Commit) -> DataFrame | None:
        """Append materialized ``rows`` and return earlier micro-batches' rows with the same or nearby keys, if any."""
        spark = self.folder.spark
        root = f"{self.folder.root}/{self.name}"
        keyed = rows.withColumns(
            {
                "sort_key": F.coalesce(self.key, F.lit(0)),
                "commit_no": F.lit(commit.number),
            }
        )
        bucketed = keyed.withColumn(
            "part",
            F.pmod(F.shiftright("sort_key", self.part_bits), F.lit(_NUM_BUCKETS)),
        )
        intervals = _stretches(bucketed) if commit.number > 1 else []
        buckets = sorted(
            {bucket for interval in intervals for bucket in interval.parts}
        )
        paths = [
            path
            for bucket in buckets
            if files.exists(spark, path := f"{root}/part={bucket}")
        ]
        state = (
            spark.read.schema(keyed.schema).parquet(*paths, recursiveFileLookup=True)
            if paths
            else None
        )

        segment = sum(
            (
                (F.col("sort_key") >= start).cast("int")
                for start in _find_segment_starts(intervals)
            ),
            F.lit(0),
        )
        rebalanced = bucketed.withColumn("piece", segment).hint(
            "rebalance", "part", "piece"
        )
        writer = rebalanced.sortWithinPartitions(
            "part", "piece", "sort_key"
        ).write.partitionBy("part", "piece")
        writer.options(**files.SMALL_PAGE_OPTIONS).parquet(root, "append")
        if state is None:
            return None
        predicate = _in_key_ranges(F.col("sort_key"), _merge_key_ranges(intervals)) & (
            F.col("commit_no") < commit.number
        )
        return state.where(predicate).drop("sort_key", "commit_no")


def deduplicate_across_batches(
    batch: DataFrame, key: str, time_col: str, folder: OutputFolder, commit: Commit
) -> DataFrame:
    """Return one row per previously unseen key. State is looked up by ``time_col``, which duplicates must share."""
    distinct = materialize(batch.dropDuplicates([key]))
    seen = StateStore(
        folder, "seen", F.unix_micros(time_col), _TIME_BUCKET_BITS
    ).exchange(distinct.select(key, time_col), commit)
    return (
        distinct
        if seen is None
        else materialize(distinct.join(seen.select(key), key, "anti"))
    )


def _stretches(bucketed: DataFrame) -> list[Row]:
    """Return the ``first`` key, ``last`` key and ``parts`` of each non-empty interval, at the finest allowed width."""
    aggs = (
        F.min("sort_key").alias("first"),
        F.max("sort_key").alias("last"),
        F.collect_set("part").alias("parts"),
    )
    shifts = [*range(0, 63, 6), 63]
    counts = bucketed.agg(
        *[
            F.approx_count_distinct(F.shiftright("sort_key", bits), 0.2)
            for bits in shifts
        ]
    ).first()
    bits = next(
        shift for shift, count in zip(shifts, counts) if count <= _MOST_STRETCHES
    )
    return sorted(bucketed.groupBy(F.shiftright("sort_key", bits)).agg(*aggs).collect())


def _find_widest_gaps(
    intervals: Sequence[Row], n_gaps: int, wider_than: int
) -> list[int]:
    gaps = {
        i: intervals[i].first - intervals[i - 1].last for i in range(1, len(intervals))
    }
    return sorted(i for i in nlargest(n_gaps, gaps, gaps.get) if gaps[i] > wider_than)


def _merge_key_ranges(intervals: Sequence[Row]) -> list[tuple[int, int]]:
    """Merge the intervals into covering ranges that exclude the widest gaps."""
    boundaries = (
        0,
        *_find_widest_gaps(intervals, _MOST_RANGES - 1, wider_than=files.ROWS_PER_PAGE),
        len(intervals),
    )
    return [
        (intervals[start].first, intervals[end - 1].last)
        for start, end in pairwise(boundaries)
    ]


def _find_segment_starts(intervals: Sequence[Row]) -> list[int]:
    """Return segment start keys. A segment starts after a gap wider than the middle half of the intervals."""
    middle = intervals[len(intervals) // 4 : len(intervals) - len(intervals) // 4]
    middle_span = middle[-1].last - middle[0].first if middle else 0
    return [
        intervals[i].first
        for i in _find_widest_gaps(intervals, _MAX_SEGMENTS - 1, wider_than=middle_span)
    ]


def _in_key_ranges(key: Column, ranges: Sequence[tuple[int, int]]) -> Column:
    mid = len(ranges) // 2
    return (
        _in_key_ranges(key, ranges[:mid]) | _in_key_ranges(key, ranges[mid:])
        if mid
        else key.between(*ranges[0])
    )
