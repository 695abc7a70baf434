from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelframes.llm import pivotal, queries
from modelframes.llm.mixing import MixConfig, apply_mix_plan, plan_mix
from modelframes.session import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, add_conflicting_columns
from tests.support import records, collect_tuples


def make_corpus_df(spark, rows, n_partitions=3):
    row_dicts = [dict(zip(("doc_id", "text", "source"), row)) for row in rows]
    return create_local_df(
        spark, row_dicts, "doc_id bigint, text string, source string"
    ).repartition(n_partitions)


def make_weights_df(spark, pairs):
    return create_local_df(
        spark,
        [{"source": name, "weight": weight} for name, weight in pairs],
        "source string, weight double",
    )


def reference_targets(
    sizes: dict, weights: dict, volume: Fraction, max_epochs: int
) -> dict:
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        per_weight = (volume * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        shares = {source: per_weight * weights[source] for source in uncapped}
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if shares[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped
    return capped


def assert_valid_plan(
    plan: list[dict], weights: dict, volume: Fraction, max_epochs: int
) -> None:
    by_source = defaultdict(list)
    for row in plan:
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows) for source, rows in by_source.items()
    }
    for source, target in reference_targets(sizes, weights, volume, max_epochs).items():
        rows, epochs = by_source[source], target / (sizes[source] or 1)
        assert abs(sum(row["taken"] for row in rows) - target) < max(
            1, *(row["size"] for row in rows)
        )
        for row in rows:
            assert (row["source_size"], row["target"]) == (
                sizes[source],
                pytest.approx(float(target)),
            )
            assert math.floor(epochs) <= row["copies"] <= math.ceil(epochs)
            assert row["taken"] == row["copies"] * row["size"]


def test_pivotal_sampling_preserves_mass_and_inclusion_probabilities():
    sizes = np.array([900.0, 70, 70, 12, 5, 1, 0])
    probabilities = np.array([0.3, 0.9, 0.5, 0, 0.2, 0.65, 0])
    n_nodes = 40_000
    nodes = np.arange(n_nodes, dtype=np.uint64).repeat(len(sizes))
    for is_root in (False, True):
        tiled = (np.tile(values, n_nodes) for values in (sizes, sizes * probabilities))
        masses = pivotal.run_pivotal_sampling(
            nodes, *tiled, np.full(len(nodes), is_root)
        ).reshape(n_nodes, -1)
        assert ((masses > 0) & (masses < sizes)).sum(axis=1).max() == (
            0 if is_root else 1
        )
        assert masses.mean(axis=0)[:-1] / sizes[:-1] == pytest.approx(
            probabilities[:-1], abs=0.01
        )
        assert is_root or masses.sum(axis=1) == pytest.approx(sizes @ probabilities)


def test_pivotal_sampling_residual_item_is_usually_small():
    sizes = np.tile(np.arange(200.0, 0, -1), 500)
    nodes = np.arange(500, dtype=np.uint64).repeat(200)
    masses = pivotal.run_pivotal_sampling(
        nodes, sizes, 0.37 * sizes, is_root=np.ones(len(nodes), bool)
    )
    assert np.abs((masses - 0.37 * sizes).reshape(500, -1).sum(axis=1)).mean() < 5


def test_deep_tree_handles_skewed_source_and_is_independent_of_partitioning(
    spark, as_on_a_cluster
):
    rng = random.Random(3)
    sources = rng.choices(["hot", "mid", "rare", None], [70, 20, 1, 9], k=1_500)
    rows = [
        (doc_id, "word " * int(rng.paretovariate(1.2)), source)
        for doc_id, source in enumerate(sources)
    ]
    weights = {"hot": 2, "mid": 1, "rare": 5, None: Fraction(1, 8)}
    weights_df = make_weights_df(
        spark, [(name, float(weight)) for name, weight in weights.items()]
    )

    plan = records(
        plan_mix(make_corpus_df(spark, rows), weights_df, MixConfig(0.75, 3, fan_in=6)),
        "doc_id",
    )
    assert_valid_plan(plan, weights, Fraction(3, 4), 3)
    assert (
        records(
            plan_mix(
                make_corpus_df(spark, rows[::-1], 7),
                weights_df,
                MixConfig(0.75, 3, fan_in=6),
            ),
            "doc_id",
        )
        == plan
    )
    assert (
        records(
            plan_mix(
                make_corpus_df(spark, rows),
                weights_df,
                MixConfig(0.75, 3, seed=1, fan_in=6),
            ),
            "doc_id",
        )
        != plan
    )


def test_inclusion_probability_is_independent_of_document_length(spark):
    size = F.lit([1, 1, 1, 4, 4, 30, 200])[(F.col("id") % 7).cast("int")]
    docs = spark.range(14_000).withColumns(
        {"text": F.repeat(F.lit("w "), size), "source": F.floor(F.col("id") / 14)}
    )
    plan_df = plan_mix(
        docs, docs.withColumn("weight", F.lit(1)), MixConfig(0.3, fan_in=4), id_col="id"
    )
    assert [
        mean for _, mean in collect_tuples(plan_df.groupBy("size").avg("copies"))
    ] == pytest.approx([0.3] * 4, abs=0.03)


def test_plan_and_apply_handle_edge_case_rows_and_invalid_weights(spark):
    rows = (
        [(*row, "odd") for row in EDGE_CASE_ROWS]
        + [(7, "same row", "odd")] * 101
        + [(8, "long " * 300_000, "long")]
    )
    rows += [
        (9, None, "empty"),
        (10, "no weight", "unknown"),
        (11, "bad weights", "bad"),
    ]
    invalid_weights = [("bad", weight) for weight in (None, -1.0, math.nan, math.inf)]
    weights_df = make_weights_df(
        spark,
        [
            ("odd", 1.0),
            ("odd", 0.5),
            ("long", 999.0),
            ("empty", 5.0),
            ("absent", 9.0),
            *invalid_weights,
        ],
    )
    docs = add_conflicting_columns(make_corpus_df(spark, rows)).withColumn(
        "copy_no", F.lit("own")
    )

    plan_df = plan_mix(docs, weights_df).checkpoint()
    assert Counter(collect_tuples(plan_df, "doc_id", "source")) == Counter(
        (row[0], row[2]) for row in rows
    )
    assert_valid_plan(
        records(plan_df),
        {"odd": 1, "long": 999, "empty": 5, "unknown": 0, "bad": 0},
        Fraction(1),
        2,
    )
    mixed_df = apply_mix_plan(docs, plan_df)
    assert mixed_df.columns == docs.columns and collect_tuples(
        mixed_df.select("key", "size").distinct()
    ) == [("own key", "own size")]
    assert collect_tuples(mixed_df.groupBy("doc_id").count()) == collect_tuples(
        plan_df.where("copies > 0").groupBy("doc_id").sum("copies")
    )
    copy_numbers = collect_tuples(mixed_df.where("doc_id = 7"), "copy_no")
    assert (
        copy_numbers == [(i,) for i in range(len(copy_numbers))]
        and len(copy_numbers) > 101
    )
    assert plan_mix(docs.limit(0), weights_df).isEmpty()


def test_excess_volume_caps_every_document_at_max_epochs(spark):
    docs = make_corpus_df(spark, [(1, "a b c", "x"), (2, "d", "y")])
    plan_df = plan_mix(
        docs,
        make_weights_df(spark, [("x", 1.0), ("y", 2.0)]),
        MixConfig(volume=1e6, max_epochs=70_000),
    )
    counts_df = (
        apply_mix_plan(docs, plan_df)
        .groupBy("doc_id")
        .agg(F.count("*"), F.count_distinct("copy_no"))
    )
    assert collect_tuples(counts_df) == [(1, 70_000, 70_000), (2, 70_000, 70_000)]


def test_source_mix_assigns_weights_round_robin(spark, data_dir):
    docs = records(queries.read_corpus_table(spark, data_dir, "documents"), "doc_id")
    plan = records(queries.source_mix(spark, data_dir), "doc_id")
    assert [row["size"] for row in plan] == [
        len(doc["text"].encode().split()) for doc in docs
    ]
    source_names = sorted({doc["source"] for doc in docs})
    assert_valid_plan(
        plan,
        {name: (3, 1, 2)[i % 3] for i, name in enumerate(source_names)},
        Fraction(3, 2),
        2,
    )
