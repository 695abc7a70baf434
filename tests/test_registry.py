"""Tests for registry commands (checked against a sequential replay) and promotion rules."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from modelframes.operators import registry
from modelframes.operators.registry import STAGES, PromotionRule
from modelframes.operators.registry_commands import apply_commands, get_current_metadata
from modelframes.queries import registry as registry_queries
from modelframes.sources.output import OutputFolder
from modelframes.sources.tables import read_table
from tests.made_up import version
from tests.support import (
    NAN,
    timestamp_at_hour,
    records,
    crash_before_commit,
    table,
    collect_tuples,
)

STATE_COLUMNS = ("model_name", "model_version", "stage", "run_id")


def deduplicate_and_sort_commands(commands):
    return sorted(
        {command["event_id"]: command for command in commands}.values(),
        key=lambda command: (command["issued_at"], command["event_id"]),
    )


def replay_commands(versions, commands):
    """Apply commands sequentially as a reference implementation.

    Return the remaining versions and the event IDs of rejected transitions, rollbacks and version deletions.
    """
    models = {}
    max_versions = Counter()
    rejected_ids = set()
    for row in versions:
        models.setdefault(row["model_name"], {})[row["model_version"]] = [
            row["stage"],
            row["run_id"],
            False,
        ]
        max_versions[row["model_name"]] = max(
            max_versions[row["model_name"]], row["model_version"]
        )
    for command in deduplicate_and_sort_commands(commands):
        name, kind, version_no, stage = (
            command[key]
            for key in ("model_name", "event_kind", "model_version", "stage")
        )
        model = models.setdefault(name, {})
        if kind == "register":
            max_versions[name] += 1
            model[max_versions[name]] = ["None", command["run_id"], True]
        elif kind == "delete_model":
            models[name], max_versions[name] = {}, 0
        elif kind == "delete_version" and version_no in model:
            del model[version_no]
        elif (
            kind in ("transition", "rollback")
            and version_no in model
            and stage in STAGES
        ):
            for state in model.values():
                if state[0] == stage and (
                    kind == "rollback" or command["archive_existing"]
                ):
                    state[0] = "Archived"
            model[version_no][0] = stage
        elif kind in ("transition", "rollback", "delete_version"):
            rejected_ids.add(command["event_id"])
    return (
        sorted(
            (name, version_no, *state)
            for name, model in models.items()
            for version_no, state in model.items()
        ),
        rejected_ids,
    )


@pytest.fixture(scope="module")
def history():
    """Initial versions and random commands with duplicates and tied timestamps.

    The data is skewed: one model receives a third of the commands.
    """
    rng = random.Random(11)
    names = [f"model {i}" for i in range(60)]
    versions = [
        version(name, version_no, rng.choice(STAGES), f"run {version_no}")
        for name in names[:40]
        for version_no in rng.sample(range(1, 6), 3)
    ]
    kind_weights = {
        "register": 8,
        "transition": 16,
        "rollback": 4,
        "delete_version": 4,
        "delete_model": 0.5,
        "create": 1,
        "alias": 4,
        "tag": 4,
        "describe": 2,
    }
    commands = [
        {
            "event_id": event_id,
            "issued_at": timestamp_at_hour(rng.randrange(40)),
            "model_name": names[0] if event_id % 3 == 0 else rng.choice(names),
            "event_kind": rng.choices(list(kind_weights), list(kind_weights.values()))[
                0
            ],
            "model_version": rng.choice([None, *range(1, 10)]),
            "stage": rng.choice([*STAGES, *STAGES, "production", None]),
            "archive_existing": rng.choice([True, False, None]),
            "run_id": rng.choice([None, f"new {event_id}"]),
            "entry_key": rng.choice([None, "a", "A"]),
            "entry_value": rng.choice([None, "", "text"]),
        }
        for event_id in range(2_400)
    ]
    return versions, commands + rng.sample(commands, 200)


def test_apply_commands_matches_sequential_replay(spark, history, as_on_a_cluster):
    versions, commands = history
    update = apply_commands(
        table(spark, "model_versions", versions),
        table(spark, "registry_events", commands),
    )
    expected_versions, rejected_ids = replay_commands(versions, commands)
    assert (
        collect_tuples(update.versions, *STATE_COLUMNS, "is_new") == expected_versions
    )
    assert {
        event_id
        for event_id, in collect_tuples(
            update.commands.where("rejection IS NOT NULL"), "event_id"
        )
    } == rejected_ids


def test_current_metadata_matches_sequential_replay(spark, history):
    entries = {}
    for command in deduplicate_and_sort_commands(history[1]):
        name, kind, version_no, key = (
            command[column]
            for column in ("model_name", "event_kind", "model_version", "entry_key")
        )
        if kind == "delete_model" or kind == "delete_version":
            entries = {
                entry_id: entry
                for entry_id, entry in entries.items()
                if entry_id[0] != name
                or (kind == "delete_version" and entry[0] != version_no)
            }
        elif version_no is not None and (
            kind == "describe" or (kind in ("alias", "tag") and key is not None)
        ):
            upsert_key = {
                "alias": key,
                "tag": (version_no, key),
                "describe": version_no,
            }[kind]
            entries[name, kind, upsert_key] = version_no, command["event_id"]
    metadata_df = get_current_metadata(table(spark, "registry_events", history[1]))
    assert collect_tuples(metadata_df, "model_version", "event_id") == sorted(
        entries.values()
    )


@pytest.fixture
def contenders(spark):
    """Version and metric tables with each model's Production and Staging accuracy."""
    accuracies = {
        "at threshold": (0.9, 0.95),
        "tied": (0.97, 0.97),
        "low": (0.1, 0.9),
        "first": (None, 0.99),
        "unrated": (0.9, NAN),
    }
    versions, metrics = [], []
    for name, values in accuracies.items():
        for version_no, stage, value in zip((9, 10), ("Production", "Staging"), values):
            if value is not None:
                versions += [
                    version(name, version_no, stage, f"{name} {stage}"),
                    version(name, version_no - 5, stage),
                ]
                metrics.append(
                    {
                        "run_id": f"{name} {stage}",
                        "metric_name": "accuracy",
                        "metric_value": value,
                        "logged_at": timestamp_at_hour(0),
                    }
                )
    return table(spark, "model_versions", versions), table(
        spark, "run_metrics", metrics
    )


@pytest.mark.parametrize(
    ("rule", "promoted"),
    [
        (PromotionRule(threshold=0.96, compare_to_production=False), ["first", "tied"]),
        (PromotionRule(higher_is_better=False), ["first"]),
        (
            PromotionRule(
                threshold=0.9, higher_is_better=False, compare_to_production=False
            ),
            ["low"],
        ),
    ],
)
def test_evaluate_promotions_applies_rule(contenders, rule, promoted):
    promoted_df = registry.evaluate_promotions(*contenders, rule).where(
        "decision = 'promoted'"
    )
    assert [name for name, in collect_tuples(promoted_df, "model_name")] == promoted


def test_compares_any_two_versions(contenders):
    comparison_df = registry.compare_versions(
        *contenders, first=10, second=4, metrics=["accuracy"]
    ).where("model_name = 'low'")
    assert collect_tuples(comparison_df) == [
        ("low", "accuracy", 10, 4, 0.9, None, None, None)
    ]
    assert registry.compare_versions(*contenders, metrics=["f1_score"]).isEmpty()
    with pytest.raises(ValueError, match="version number"):
        registry.compare_versions(*contenders, first="production")
