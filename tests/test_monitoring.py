from __future__ import annotations

import pytest

from modelframes.operators import monitoring
from modelframes.operators.monitoring import DegradationRule, LookBack
from modelframes.sources.tables import read_table
from tests.made_up import make_log_entries, version
from tests.support import (
    MARCH_1,
    NAN,
    assert_same_rows,
    get_executed_plan,
    timestamp_at_hour,
    table,
    collect_tuples,
)

MONITORING_CASES = {
    "nine entries": ([0.9] * 4 + [0.1] * 5, "insufficient_data", None),
    "nine labeled": ([0.9] * 4 + [None] + [0.1] * 5, "insufficient_labeled_data", None),
    "no early values": ([NAN] * 5 + [0.1] * 5, "insufficient_labeled_data", None),
    "drop at threshold": ([0.9] * 5 + [0.85] * 5, "stable", 100 * 0.05 / 0.9),
    "drop above threshold": (
        [NAN] + [0.9] * 4 + [0.0] * 3 + [0.8] * 5,
        "retrain",
        100 * 0.1 / 0.9,
    ),
    "zero baseline": ([0.0] * 5 + [0.5] * 5, "stable", 0.0),
}


@pytest.fixture
def log(spark):
    """Return a performance log in which every entry is duplicated."""
    entries = [
        entry
        for i, (name, case) in enumerate(MONITORING_CASES.items())
        for entry in make_log_entries(name, case[0], 100 * i)
    ]
    return table(spark, "performance_log", entries * 2)


def test_degradation_verdicts_for_boundary_cases(log):
    verdicts = collect_tuples(
        monitoring.check_degradation(log, LookBack(MARCH_1)),
        "model_name",
        "verdict",
        "degradation_pct",
    )
    assert_same_rows(
        verdicts, [(name, *case[1:]) for name, case in MONITORING_CASES.items()]
    )


def test_degradation_rule_and_lookback_window_are_configurable(log):
    lookback = LookBack(MARCH_1, model_name="nine entries", version=9)
    assert collect_tuples(
        monitoring.check_degradation(log, lookback, DegradationRule(window_size=2)),
        "verdict",
    ) == [("retrain",)]
    assert collect_tuples(
        monitoring.check_degradation(
            log, lookback, DegradationRule("accuracy", 0.8, 2)
        ),
        "verdict",
    ) == [("stable",)]
    assert LookBack(MARCH_1, version="Production").entries(log).isEmpty()


def test_lookback_bounds_are_inclusive_and_ties_break_by_batch_id(
    spark, as_on_a_cluster
):
    hour_by_batch_id = {7: -720.001, 6: -720, 5: -1, 4: -1, 3: 0, 2: 0.001}
    entries = [
        {
            **make_log_entries("model", [0.5], batch_id)[0],
            "logged_at": timestamp_at_hour(hour),
            "version_text": str(batch_id % 2),
        }
        for batch_id, hour in hour_by_batch_id.items()
    ]
    history_df = monitoring.with_entry_numbers(
        LookBack(MARCH_1).entries(table(spark, "performance_log", entries))
    )
    assert collect_tuples(history_df, "entry_no", "batch_id", "version_entry_no") == [
        (1, 6, 1),
        (2, 4, 2),
        (3, 5, 1),
        (4, 3, 2),
    ]


def test_lookback_filter_is_pushed_down_to_scan(spark, data_dir):
    plan = get_executed_plan(
        LookBack(MARCH_1)
        .entries(read_table(spark, data_dir, "performance_log"))
        .select("batch_id")
    )
    assert "PushedFilters: [IsNotNull(logged_at), GreaterThanOrEqual(logged_at" in plan
    assert "data_source" not in plan


def test_report_lists_registered_models_without_entries(spark, log):
    versions_df = table(
        spark,
        "model_versions",
        [version("silent", 1, "Production"), version("silent", 2, "None")],
    )
    report_df = monitoring.monitoring_report(log, versions_df, LookBack(MARCH_1)).where(
        "model_name IN ('silent', 'nine labeled')"
    )
    columns = (
        "status",
        "total_batches",
        "total_predictions",
        "labeled_predictions",
        "accuracy_max",
        "degradation_detected",
    )
    assert collect_tuples(report_df, *columns) == [
        ("No data available", 0, 0, 0, None, False),
        ("ok", 10, 100, 90, 0.9, False),
    ]


def test_trend_preserves_gaps_in_batch_index(spark):
    entries = [
        *make_log_entries("falling", [0.9, None, NAN, 0.7, 0.6]),
        *make_log_entries("lone", [0.5], first_id=1),
    ]
    trend_df = monitoring.with_trend(
        monitoring.metric_series(
            LookBack(MARCH_1).entries(table(spark, "performance_log", entries))
        )
    )
    expected = [
        ("falling", 0, -0.1, 0.9),
        ("falling", 2, -0.1, 0.7),
        ("falling", 3, -0.1, 0.6),
        ("lone", 0, None, None),
    ]
    assert_same_rows(
        collect_tuples(trend_df, "model_name", "batch_index", "slope", "trend_value"),
        expected,
    )


def test_prediction_log_is_shuffled_once_for_ground_truth_join(
    spark, data_dir, as_on_a_cluster
):
    tables = [
        read_table(spark, data_dir, name) for name in ("prediction_log", "ground_truth")
    ]
    final_plan = get_executed_plan(monitoring.entries_from_predictions(*tables)).split(
        "== Initial Plan =="
    )[0]
    assert final_plan.count("Exchange hashpartitioning(sample_id") == len(tables)
    assert "probabilities" not in final_plan
