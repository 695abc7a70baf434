"""Tests for joins, running sums and order statistics on skewed data, where one key holds a third of the rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from modelframes.operators.quantiles import (
    RankSearch,
    exact_quantiles,
    find_keys_at_ranks,
    cumulative_value_counts,
)
from modelframes.operators.relational import (
    RunningSum,
    cogroup_in_chunks,
    lookup_join,
    with_row_numbers,
    top_k_per_group,
    with_running_sums,
)
from modelframes.session import create_local_df
from tests.support import assert_same_rows, get_executed_plan, settings, collect_tuples


@pytest.fixture
def skewed(spark):
    key = F.when(F.col("id") % 3 == 0, "hot").when(
        F.col("id") % 50 != 1, (F.col("id") % 500).cast("string")
    )
    return spark.range(30_000, numPartitions=8).select(
        "id", key.alias("key"), (F.col("id") % 7).alias("tied")
    )


def test_running_sums_match_window_functions(skewed, as_on_a_cluster):
    df = skewed.withColumn("side", F.col("id") % 2)
    order_by = [F.desc("tied"), "id"]
    actual = with_running_sums(
        df,
        ["key"],
        order_by,
        RunningSum("total", F.col("tied")),
        RunningSum("no", within=("side",)),
    )
    expected = df.withColumn(
        "total", F.sum("tied").over(Window.partitionBy("key").orderBy(*order_by))
    ).withColumn(
        "no", F.row_number().over(Window.partitionBy("key", "side").orderBy(*order_by))
    )
    assert collect_tuples(actual) == collect_tuples(expected)


def test_row_numbers_handle_no_partition_keys_and_empty_input(skewed, as_on_a_cluster):
    assert with_row_numbers(skewed, [], ["id"], "no").where("no != id + 1").count() == 0
    assert with_row_numbers(skewed.where("id < 0"), ["key"], ["id"], "no").count() == 0


def test_lookup_join_uses_skew_join_against_an_aggregate(spark, skewed):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    }
    with settings(spark, skew_join_conf):
        joined = lookup_join(
            skewed, skewed.groupBy("key").agg(F.max("id").alias("last")), "key"
        )
        assert "skew=true" in get_executed_plan(
            joined.groupBy("key").agg(F.sum(F.col("last") - F.col("id")))
        )


def test_lookup_join_preserves_row_count_and_matches_null_keys(skewed):
    joined = lookup_join(skewed, skewed.groupBy("key").count(), "key")
    assert joined.columns == ["id", "key", "tied", "count"]
    assert joined.where("count IS NOT NULL").count() == 30_000


def test_top_k_applies_limit_before_shuffle(skewed):
    top_k = top_k_per_group(skewed, ["key"], [F.desc("id")], 2)
    assert "row_number(), 2, Partial" in get_executed_plan(top_k)
    assert collect_tuples(top_k.where("key = 'hot'"), "place", "id") == [
        (1, 29_997),
        (2, 29_994),
    ]


def test_skewed_cogroups_are_split_into_chunks_covering_each_pair_once(spark):
    left = spark.range(900).withColumn(
        "cell",
        F.when(F.col("id") < 800, 0).otherwise(F.col("id") % 3 + 1).cast("bigint"),
    )
    right = spark.range(500).withColumn(
        "cell",
        F.when(F.col("id") < 450, 0).otherwise(F.col("id") % 2 * 3 + 1).cast("bigint"),
    )

    def count_chunk_rows(left_chunk, right_chunk):
        return pa.table(
            {
                "cell": left_chunk["cell"][:1],
                "n_left": [len(left_chunk)],
                "n_right": [len(right_chunk)],
            }
        )

    chunk_sizes = cogroup_in_chunks(
        left,
        right,
        "cell",
        count_chunk_rows,
        "cell bigint, n_left bigint, n_right bigint",
        5,
        piece_rows=100,
    )
    assert chunk_sizes.agg(F.max(F.greatest("n_left", "n_right"))).first()[0] < 150
    pair_counts = chunk_sizes.groupBy("cell").agg(
        F.sum(F.col("n_left") * F.col("n_right"))
    )
    assert collect_tuples(pair_counts) == [(0, 800 * 450), (1, 33 * 25), (2, 0), (3, 0)]


def test_exact_quantiles_match_numpy(spark, as_on_a_cluster):
    rng = random.Random(3)
    groups = {
        "one": [2.5],
        "even": [1.0, 2.0, 3.0, 4.0],
        "tied": [rng.choice([0.0, 0.0, 1.0, 7.5]) for _ in range(301)],
        "large": [rng.gauss(0, 1e6) for _ in range(2_000)],
    }
    rows = [
        {"name": name, "x": x}
        for name, values in groups.items()
        for x in [*values, None]
    ]
    levels = {"low": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "high": 1.0}
    cumulative_counts = cumulative_value_counts(
        create_local_df(spark, rows, "name string, x double"), ["name"], "x"
    )
    expected = [
        (name, *np.quantile(values, list(levels.values())).tolist())
        for name, values in groups.items()
    ]
    assert_same_rows(
        collect_tuples(exact_quantiles(cumulative_counts, ["name"], "x", levels)),
        expected,
    )


def test_find_keys_at_ranks_handles_clustered_keys(spark):
    keys = sorted(
        {-(2**63), 2**63 - 1, *range(-50, 3_000), *range(2**40, 2**40 + 9_000, 3)}
    )
    keys_df = create_local_df(
        spark,
        [{"stratum": name, "key": key} for key in keys for name in "ab"],
        "stratum string, key bigint",
    )
    ranks = [1, 2, 1_500, 3_052, 5_000, len(keys)]
    searches = [RankSearch("a", rank, keys[0], keys[-1]) for rank in ranks]
    assert find_keys_at_ranks(keys_df, searches) == [keys[rank - 1] for rank in ranks]
