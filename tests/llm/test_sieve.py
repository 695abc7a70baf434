from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelframes.llm import sieve
from modelframes.llm.sieve import BloomFilter, bloom_filtered_join
from modelframes.operators.relational import lookup_join
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, add_conflicting_columns
from tests.support import collect_tuples


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    matches = BloomFilter(spark.range(50_000), 50_000).admits(np.arange(1_000_000))
    assert matches[:50_000].all() and matches[50_000:].sum() < 10


def test_empty_bloom_filter_matches_nothing(spark):
    assert not BloomFilter(spark.range(0), 0).admits(np.arange(100)).any()


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("max_slots", [sieve.MAX_SLOTS, 4], ids=["roomy", "overfull"])
def test_bloom_filtered_join_matches_lookup_join(
    spark, as_on_a_cluster, monkeypatch, how, max_slots
):
    monkeypatch.setattr(sieve, "MAX_SLOTS", max_slots)
    rows = [
        *EDGE_CASE_ROWS,
        *((i, f"text {i}") for i in range(200)),
        *[(4, "a hot key")] * 100,
    ]
    docs_df = add_conflicting_columns(make_documents_df(spark, rows))
    lookup_df = spark.range(-2, 250, 3).select(
        F.col("id").alias("doc_id"), (F.col("id") * 2).alias("mark")
    )
    assert collect_tuples(
        bloom_filtered_join(docs_df, lookup_df, "doc_id", how)
    ) == collect_tuples(lookup_join(docs_df, lookup_df, "doc_id", how))
