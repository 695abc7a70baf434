"""Tests for holdout validation and model promotion against a synthetic registry."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from modelframes.operators import registry
from modelframes.operators.linear_contests import count_linear_paired_cells
from modelframes.operators.registry_commands import get_current_metadata
from modelframes.plans.validation import validate_on_holdout
from modelframes.sources.output import OutputFolder
from modelframes.sources.tables import FEATURES, SPECIMEN_ROLES
from tests.made_up import make_registry_with_scorers, version
from tests.support import NAN, table, collect_tuples


@pytest.fixture
def holdout(spark):
    """Ten small and eight large specimens, plus two invalid rows (NaN feature, null label)."""
    cases = [*[(1.0, 0)] * 10, *[(9.0, 1)] * 8, (NAN, 1), (9.0, None)]
    rows = [
        {
            **dict.fromkeys(FEATURES, 0.0),
            "specimen_id": i,
            "sepal_length": length,
            "class_label": label,
        }
        for i, (length, label) in enumerate(cases)
    ]
    return table(spark, "specimens", rows)


def test_holdout_validation_promotes_when_enabled_and_records_rejection_reasons(
    spark, holdout, output
):
    folder = OutputFolder(spark, output)
    validations = validate_on_holdout(
        holdout,
        SPECIMEN_ROLES,
        *make_registry_with_scorers(spark),
        output,
        promote=True,
    )
    columns = (
        "champion_version",
        "challenger_version",
        "n_samples",
        "challenger_only",
        "recommendation",
    )
    assert collect_tuples(validations, *columns) == [(9, 10, 18, 8, "promote")]
    assert collect_tuples(folder.latest("rejected_models"), "model_name", "reason") == [
        ("unsaved", "no_champion")
    ]
    assert (
        folder.latest("comparisons").count(),
        folder.latest("confusion_matrices").count(),
    ) == (4, 2 * 4)
    assert collect_tuples(
        folder.latest("model_versions").where("stage = 'Production'"), "model_version"
    ) == [(1,), (10,)]

    assert validate_on_holdout(
        holdout.limit(0), SPECIMEN_ROLES, *make_registry_with_scorers(spark), output
    ).isEmpty()
    assert (
        dict(collect_tuples(folder.latest("rejected_models"), "model_name", "reason"))[
            "sorter"
        ]
        == "no_labeled_rows"
    )


def test_each_model_pair_scores_each_row_once_with_small_blocks(spark, holdout):
    replicated_runs = (
        make_registry_with_scorers(spark)[1]
        .dropna(subset="scorer")
        .withColumn("copy", F.explode(F.lit(list("abcd"))))
    )
    model_pairs = replicated_runs.select(F.concat("run_id", "copy"), "scorer", "scorer")
    actual = collect_tuples(
        count_linear_paired_cells(
            holdout.where(SPECIMEN_ROLES.is_usable()),
            SPECIMEN_ROLES,
            model_pairs,
            block_rows=3,
        )
    )
    expected_cells = {
        "blind": [(0, 0, 0, 10), (1, 0, 0, 8)],
        "sound": [(0, 0, 0, 10), (1, 1, 1, 8)],
    }
    assert actual == [
        (run_id + suffix, *cell)
        for run_id in expected_cells
        for suffix in "abcd"
        for cell in expected_cells[run_id]
    ]


def test_promotion_spreads_skewed_model_across_partitions(spark, as_on_a_cluster):
    versions = spark.range(9_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS model_name",
        "int(id) AS model_version",
        "if(id < 9, 'Production', 'Archived') AS stage",
        "0L AS last_updated_timestamp",
    )
    targets = spark.range(1).selectExpr("'hot' AS model_name", "300 AS live_version")
    updated_versions = (
        registry.promote_to_production(versions, targets)
        .withColumn("task", F.spark_partition_id())
        .checkpoint()
    )
    assert collect_tuples(
        updated_versions.where("model_name = 'hot' AND stage = 'Production'"),
        "model_version",
    ) == [(300,)]
    assert (
        updated_versions.groupBy("task").count().agg(F.max("count")).first()[0]
        < 0.2 * 9_000
    )
