"""Compute registry state from a command log without replaying it sequentially.

A replay would need all of a model's commands in one task. Instead, state is derived from min/max aggregations over the
event order (issue time, then event id): when a version was created and deleted, its last stage transition, and when
a stage's existing versions were last archived. Only the numbering of new versions needs a running count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelframes.operators.registry import ARCHIVED, STAGES, UNSTAGED, latest_versions
from modelframes.operators.relational import (
    RunningSum,
    lookup_join,
    with_row_numbers,
    with_running_sums,
)
from modelframes.session import materialize, union_all

STAGE_COMMANDS = ("transition", "rollback")
METADATA_COMMANDS = ("alias", "tag", "describe")
MODEL_COMMANDS = ("create", "register", "delete_model")

# Deleting a model starts a new generation, in which version numbers restart at 1.
_MODEL_KEY = ("model_name", "generation")
_VERSION_KEY = (*_MODEL_KEY, "model_version")


@dataclass(frozen=True)
class RegistryUpdate:
    """The result of applying a batch of commands to the registry.

    ``versions`` is the updated registry with an ``is_new`` flag. ``commands`` has a ``rejection`` reason for each
    rejected command. ``numbering`` holds each model's highest assigned number as ``latest_version``, which may belong
    to a deleted version.
    """

    versions: DataFrame
    numbering: DataFrame
    commands: DataFrame


def apply_commands(
    versions: DataFrame, commands: DataFrame, numbering: DataFrame | None = None
) -> RegistryUpdate:
    """Apply registrations, transitions and deletions in order. ``numbering`` comes from the previous update, if any."""
    existing_numbers = versions.select("model_name", "model_version")
    numbering = latest_versions(
        existing_numbers if numbering is None else existing_numbers.union(numbering)
    )
    commands = with_generations(commands)
    lifetimes = materialize(_version_lifetimes(versions, commands, numbering))
    validated = materialize(_with_rejection_reasons(commands, lifetimes))

    last_generations = commands.groupBy("model_name").agg(
        F.max("generation").alias("last_generation")
    )

    def filter_last_generation(df: DataFrame) -> DataFrame:
        joined = lookup_join(df, last_generations, "model_name")
        return joined.where(
            F.col("generation") == F.coalesce("last_generation", F.lit(0))
        )

    active_versions = filter_last_generation(lifetimes).where(F.col("deleted").isNull())
    final_versions = _with_final_stages(
        active_versions,
        validated.where(
            F.col("event_kind").isin(*STAGE_COMMANDS) & F.col("rejection").isNull()
        ),
    )
    assigned_numbers = lifetimes.select(*_VERSION_KEY).union(
        numbering.select("model_name", F.lit(0), "latest_version")
    )
    return RegistryUpdate(
        versions=final_versions.select(
            *versions.columns, F.col("born").isNotNull().alias("is_new")
        ),
        numbering=latest_versions(filter_last_generation(assigned_numbers)),
        commands=validated.drop("generation"),
    )


def with_generations(commands: DataFrame) -> DataFrame:
    """Deduplicate commands and add ``generation``, the inclusive running count of each model's deletions."""
    deletion_count = RunningSum(
        "generation", (F.col("event_kind") == "delete_model").cast("int")
    )
    return materialize(
        with_running_sums(
            commands.distinct(),
            ["model_name"],
            ["issued_at", "event_id"],
            deletion_count,
        )
    )


def assign_version_numbers(commands: DataFrame, numbering: DataFrame) -> DataFrame:
    """Return the ``register`` commands from ``with_generations``, each with the ``model_version`` it creates."""
    registrations = commands.where(F.col("event_kind") == "register").select(
        *_MODEL_KEY, "issued_at", "event_id", "run_id"
    )
    numbered = lookup_join(
        with_row_numbers(registrations, _MODEL_KEY, ["issued_at", "event_id"], "count"),
        numbering,
        "model_name",
    )
    offset = F.coalesce(
        F.when(F.col("generation") == 0, F.col("latest_version")), F.lit(0)
    )
    return numbered.withColumn(
        "model_version", (offset + F.col("count")).cast("int")
    ).drop("count", "latest_version")


def get_current_metadata(commands: DataFrame) -> DataFrame:
    """Return the latest write of each alias, tag and description, unless its version or model was later deleted."""
    kind = F.col("event_kind")
    version = F.col("model_version")
    writes = commands.where(
        kind.isin(*METADATA_COMMANDS) & version.isNotNull()
    ).withColumns(
        {
            "entry_key": F.when(kind != "describe", F.col("entry_key")),
            "entry_value": F.when(kind != "alias", F.col("entry_value")),
        }
    )
    # An alias is scoped to the model and can be reassigned between versions, so its grouping key excludes the version.
    latest_writes = (
        writes.where((kind == "describe") | F.col("entry_key").isNotNull())
        .groupBy(
            "model_name", "event_kind", "entry_key", F.when(kind != "alias", version)
        )
        .agg(
            F.max(
                F.struct("issued_at", "event_id", "model_version", "entry_value")
            ).alias("last")
        )
        .select(
            "last.event_id",
            "model_name",
            "event_kind",
            "last.model_version",
            "entry_key",
            "last.entry_value",
            "last.issued_at",
        )
    )
    for delete_kind, join_keys in (
        ("delete_model", ["model_name"]),
        ("delete_version", ["model_name", "model_version"]),
    ):
        deletions = (
            commands.where(kind == delete_kind)
            .groupBy(*join_keys)
            .agg(F.max(_event_order()).alias("deleted"))
        )
        latest_writes = (
            lookup_join(latest_writes, deletions, join_keys)
            .where(_is_after(_event_order(), F.col("deleted")))
            .drop("deleted")
        )
    return latest_writes


def with_descriptions(versions: DataFrame, commands: DataFrame) -> DataFrame:
    """Update each version's description from its latest ``describe`` command, if any."""
    descriptions = get_current_metadata(commands).where(
        F.col("event_kind") == "describe"
    )
    join_keys = ["model_name", "model_version"]
    joined = lookup_join(
        versions, descriptions.select(*join_keys, "entry_value"), join_keys
    )
    return joined.withColumn(
        "description", F.coalesce("entry_value", "description")
    ).drop("entry_value")


def _version_lifetimes(
    versions: DataFrame, commands: DataFrame, numbering: DataFrame
) -> DataFrame:
    """Return all existing and new versions with their creation (``born``) and deletion (``deleted``) events.

    ``born`` is null for versions that predate the log.
    """
    issued_at_ms = F.unix_millis("issued_at")
    new_versions = assign_version_numbers(commands, numbering).select(
        *_VERSION_KEY,
        "run_id",
        _event_order().alias("born"),
        F.lit(UNSTAGED).alias("stage"),
        F.lit("READY").alias("version_status"),
        issued_at_ms.alias("creation_timestamp"),
        issued_at_ms.alias("last_updated_timestamp"),
    )
    all_versions = union_all(
        [versions.withColumn("generation", F.lit(0).cast("bigint")), new_versions]
    )
    delete_commands = commands.where(F.col("event_kind") == "delete_version")
    deletions = (
        lookup_join(
            delete_commands,
            all_versions.select(*_VERSION_KEY, "born"),
            _VERSION_KEY,
            "inner",
        )
        .where(_is_after(_event_order(), F.col("born")))
        .groupBy(*_VERSION_KEY)
        .agg(F.min(_event_order()).alias("deleted"))
    )
    return all_versions.join(deletions, list(_VERSION_KEY), "left")


def _with_rejection_reasons(commands: DataFrame, lifetimes: DataFrame) -> DataFrame:
    kind = F.col("event_kind")
    rejection = (
        F.when(kind.isin(*MODEL_COMMANDS, *METADATA_COMMANDS), None)
        .when(~kind.isin(*STAGE_COMMANDS, "delete_version"), "unknown_kind")
        .when(F.col("model_version").isNull(), "no_version_given")
        .when(
            F.col("known").isNull() | ~_is_after(_event_order(), F.col("born")),
            "unknown_version",
        )
        .when(_event_order() > F.col("deleted"), "deleted_version")
        .when(
            kind.isin(*STAGE_COMMANDS)
            & ~F.coalesce(F.col("stage").isin(*STAGES), F.lit(False)),
            "invalid_stage",
        )
    )
    joined = lookup_join(
        commands,
        lifetimes.select(*_VERSION_KEY, "born", "deleted", F.lit(True).alias("known")),
        _VERSION_KEY,
    )
    return joined.withColumn("rejection", rejection).drop("born", "deleted", "known")


def _with_final_stages(active_versions: DataFrame, transitions: DataFrame) -> DataFrame:
    """Set each version's stage from its last transition, unless another version's later transition archived it."""
    last_transitions = transitions.groupBy(*_VERSION_KEY).agg(
        F.max(F.struct(_event_order().alias("moment"), "stage")).alias("move")
    )
    archive_events = (
        transitions.where(
            (F.col("event_kind") == "rollback") | F.col("archive_existing")
        )
        .where(F.col("stage") != ARCHIVED)
        .groupBy(*_MODEL_KEY, "stage")
        .agg(F.max(_event_order()).alias("cleared"))
    )
    transitioned = active_versions.join(
        last_transitions, list(_VERSION_KEY), "left"
    ).withColumns(
        {
            "stage": F.coalesce("move.stage", "stage"),
            "arrived": F.coalesce("move.moment", "born"),
        }
    )
    is_superseded = F.col("cleared").isNotNull() & _is_after(
        F.col("cleared"), F.col("arrived")
    )
    changed_at = F.when(is_superseded, F.col("cleared.issued_at")).otherwise(
        F.col("arrived.issued_at")
    )
    return lookup_join(
        transitioned, archive_events, [*_MODEL_KEY, "stage"]
    ).withColumns(
        {
            "stage": F.when(is_superseded, ARCHIVED).otherwise(F.col("stage")),
            "last_updated_timestamp": F.coalesce(
                F.unix_millis(changed_at), "last_updated_timestamp"
            ),
        }
    )


def _event_order() -> Column:
    return F.struct("issued_at", "event_id")


def _is_after(event: Column, other: Column) -> Column:
    """Check whether ``event`` comes after ``other``. A null ``other`` sorts before all commands."""
    return other.isNull() | (event > other)
