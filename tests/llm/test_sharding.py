from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelframes.llm.sharding import assign_shards, largest_differencing, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples


def subset_sums(sizes: list[int], n_parts: int) -> list[int]:
    totals = np.bincount(largest_differencing(sizes, n_parts), sizes)
    return sorted([0] * n_parts + totals.astype(int).tolist())[-n_parts:]


def test_differencing_matches_textbook_results():
    assert subset_sums([8, 7, 6, 5, 4], 2) == [14, 16]
    assert subset_sums([8, 7, 6, 5, 4], 3) == [8, 11, 11]


@pytest.mark.parametrize(
    "n_items, n_parts", [(1, 3), (3, 5), (40, 1), (60, 4), (200, 13)]
)
def test_differencing_matches_dense_reference_implementation(n_items, n_parts):
    sizes = random.Random(n_items).sample(range(1, 10**9), n_items)
    partials = [[0] * (n_parts - 1) + [size] for size in sizes]
    while len(partials) > 1:
        partials.sort(key=lambda sums: sums[-1] - sums[0])
        partials.append(sorted(map(sum, zip(partials.pop(), reversed(partials.pop())))))
    assert subset_sums(sizes, n_parts) == partials[0]


def test_multilevel_sharding_isolates_hot_key_and_balances_other_shards(spark):
    skewed_df = spark.range(6000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("group"),
        (F.pmod(F.xxhash64("id"), 1000) + 16).alias("size"),
    )
    sharded_df = assign_shards(
        skewed_df, F.col("group"), F.col("size"), n_shards=8, lot_items=256
    )
    *other_shards, hot_shard = collect_tuples(
        sharded_df.groupBy("shard")
        .agg(F.sum("size"), F.count("*"), F.count("group"))
        .drop("shard")
    )
    assert hot_shard[1:] == (2000, 0)
    assert (
        len(other_shards) == 7 and sum(n_rows for _, n_rows, _ in other_shards) == 4000
    )
    assert other_shards[-1][0] - other_shards[0][0] < 0.002 * other_shards[0][0]


def test_write_shards_preserves_rows_and_colocates_duplicate_texts(spark, output):
    rng = random.Random(4)
    texts = [generate_prose(rng, rng.randint(1, 60)) for _ in range(80)] + [
        generate_prose(rng, 30_000)
    ]
    rows = [*enumerate(texts + texts[:20]), *EDGE_CASE_ROWS]
    write_shards(add_conflicting_columns(make_documents_df(spark, rows)), output, 5)
    written_df = spark.read.parquet(output)
    assert_same_rows(
        collect_tuples(written_df, "doc_id", "text", "item"),
        [(*row, "own item") for row in rows],
    )
    assignments = set(collect_tuples(written_df, "text", "shard"))
    assert len(assignments) == len(dict(assignments)) and {
        shard for _, shard in assignments
    } == set(range(5))


def test_handles_few_or_no_groups(spark):
    docs_df = make_documents_df(spark, [(1, "a"), (2, None)])
    assert collect_tuples(
        assign_shards(docs_df, F.col("text"), F.length("text"), 40), "shard"
    ) == [(0,), (1,)]
    assert (
        assign_shards(
            make_documents_df(spark, []), F.col("text"), F.length("text"), 40
        ).count()
        == 0
    )
