"""Bulk queries over the model registry, a table with one row per model and version."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelframes.functions.columns import column
from modelframes.operators.relational import lookup_join, with_row_numbers
from modelframes.operators.runs import (
    final_metrics,
    has_model,
    pivot_metrics,
    saved_model_struct,
)

# Model version stages. "None" is a literal stage name, not a null.
STAGES = ("None", "Staging", "Production", "Archived")
UNSTAGED, STAGING, PRODUCTION, ARCHIVED = STAGES


def latest_versions_by_stage(versions: DataFrame) -> DataFrame:
    """Return the latest version per model and stage, with its ``run_id`` and the stage's ``n_versions``."""
    latest = versions.groupBy("model_name", "stage").agg(
        F.max(F.struct("model_version", "run_id")).alias("head"),
        F.count("*").cast("int").alias("n_versions"),
    )
    return latest.select("model_name", "stage", "head.*", "n_versions")


def select_versions(
    versions: DataFrame, version_or_stage: int | str, prefix: str
) -> DataFrame:
    """Select each model's version by number, or its latest version in a stage.

    The selected columns are named ``<prefix>_version`` and ``<prefix>_run_id``.
    """
    if isinstance(version_or_stage, int):
        selected = versions.where(F.col("model_version") == version_or_stage)
    elif version_or_stage in STAGES:
        selected = latest_versions_by_stage(
            versions.where(F.col("stage") == version_or_stage)
        )
    else:
        raise ValueError(
            f"Expected a version number or one of {STAGES}, not {version_or_stage!r}"
        )
    return selected.select(
        "model_name",
        F.col("model_version").alias(f"{prefix}_version"),
        F.col("run_id").alias(f"{prefix}_run_id"),
    )


def with_saved_model(
    df: DataFrame, runs: DataFrame, run_id_col: str = "run_id", name: str = "model"
) -> DataFrame:
    """Add the ``saved_model_struct`` of each row's run, or null if the run is null, unknown or has no saved model."""
    models = runs.where(has_model(runs)).select(
        F.col("run_id").alias(run_id_col), saved_model_struct(runs).alias(name)
    )
    return lookup_join(df, models, run_id_col)


def build_version_lookup(versions: DataFrame) -> DataFrame:
    """Build a lookup table that maps each model's version numbers and stages to the versions they resolve to."""
    resolved_cols = [
        F.col("model_version").alias("resolved_version"),
        F.col("stage").alias("resolved_stage"),
        F.col("run_id").alias("resolved_run_id"),
    ]
    by_number = versions.select(
        "model_name",
        "model_version",
        F.lit(None).cast("string").alias("_stage"),
        *resolved_cols,
    )
    by_stage = latest_versions_by_stage(versions).select(
        "model_name",
        F.lit(None).cast("int").alias("model_version"),
        F.col("stage").alias("_stage"),
        *resolved_cols,
    )
    return by_number.unionByName(by_stage)


def resolve_versions(requests: DataFrame, addresses: DataFrame) -> DataFrame:
    """Resolve rows with ``model_name``, ``model_version`` and ``stage`` against a ``build_version_lookup`` table.

    The version takes precedence if set, then the stage, then Production; ``resolved_by`` records which was used.
    There is no fallback if that lookup finds no match.
    """
    has_version = F.col("model_version").isNotNull()
    keyed_requests = requests.withColumns(
        {
            "resolved_by": F.when(has_version, "version")
            .when(F.col("stage").isNotNull(), "stage")
            .otherwise("default"),
            "_stage": F.when(~has_version, F.coalesce("stage", F.lit(PRODUCTION))),
        }
    )
    return lookup_join(
        keyed_requests, addresses, ["model_name", "model_version", "_stage"]
    ).drop("_stage")


def registered_models(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the version lookup table with each entry's ``model``, so that requests need only one join."""
    return with_saved_model(build_version_lookup(versions), runs, "resolved_run_id")


def with_registered_model(
    requests: DataFrame, versions: DataFrame, runs: DataFrame
) -> DataFrame:
    """Resolve the requests and add their ``model``."""
    return resolve_versions(requests, registered_models(versions, runs))


def with_resolved_model(
    files: DataFrame, versions: DataFrame, runs: DataFrame
) -> DataFrame:
    """Add each row's ``model``. An explicit ``run_id`` overrides the registry; a null one is filled in from it."""
    resolved = resolve_versions(files, build_version_lookup(versions)).withColumns(
        {
            **{
                name: F.when(F.col("run_id").isNull(), F.col(name))
                for name in ("resolved_version", "resolved_stage")
            },
            "run_id": F.coalesce("run_id", "resolved_run_id"),
        }
    )
    return with_saved_model(resolved.drop("resolved_run_id", "resolved_by"), runs)


def latest_versions(versions: DataFrame) -> DataFrame:
    return versions.groupBy("model_name").agg(
        F.max("model_version").alias("latest_version")
    )


def best_unregistered_runs(
    versions: DataFrame, runs: DataFrame, run_metrics: DataFrame
) -> DataFrame:
    """Return ``(model_name, run_id)`` for each model's best run, unless it is already registered for that model.

    Candidates are finished runs with a saved model and an accuracy, from the experiments that produced the model's
    versions. The highest accuracy wins, with ties broken by earliest start time. Runs are pre-aggregated to the best
    per experiment, so a large experiment is not duplicated for every model that references it.
    """
    finished = runs.where((F.col("run_status") == "FINISHED") & has_model(runs))
    sort_key = F.struct((-F.col("accuracy")).alias("error"), "start_time", "run_id")
    candidates = finished.join(pivot_metrics(run_metrics, ["accuracy"]), "run_id")
    best_per_experiment = candidates.groupBy("experiment").agg(
        F.min(sort_key).alias("best")
    )
    registered = versions.select("model_name", "run_id")
    model_experiments = lookup_join(
        registered, runs.select("run_id", "experiment"), "run_id", "inner"
    ).drop("run_id")
    per_model = lookup_join(
        model_experiments, best_per_experiment, "experiment", "inner"
    ).groupBy("model_name")
    return per_model.agg(F.min("best")["run_id"].alias("run_id")).join(
        registered, registered.columns, "anti"
    )


def version_details(
    versions: DataFrame,
    run_metrics: DataFrame,
    metrics: Sequence[str] = ("accuracy", "f1_score"),
) -> DataFrame:
    """List all versions with their run metrics. ``recency`` is 1 for a model's latest version."""
    numbered = with_row_numbers(
        versions, ["model_name"], [F.desc("model_version")], "recency"
    )
    return lookup_join(numbered, pivot_metrics(run_metrics, metrics), "run_id").select(
        "model_name",
        "model_version",
        F.col("recency").cast("int"),
        "stage",
        "version_status",
        F.concat(F.substring("run_id", 1, 8), F.lit("...")).alias("short_run_id"),
        F.timestamp_millis("creation_timestamp").alias("created"),
        *map(column, metrics),
        F.coalesce(F.substring("description", 1, 50), F.lit("")).alias(
            "short_description"
        ),
    )


def compare_versions(
    versions: DataFrame,
    run_metrics: DataFrame,
    first: int | str = PRODUCTION,
    second: int | str = STAGING,
    metrics: Sequence[str] | None = None,
) -> DataFrame:
    """Compare the metrics of two versions, given by number or stage, for every model that has both."""
    pairs = select_versions(versions, first, "first").join(
        select_versions(versions, second, "second"), "model_name"
    )
    exploded_runs = pairs.select(
        "model_name",
        F.col("first_version").alias("version1"),
        F.col("second_version").alias("version2"),
        F.posexplode(F.array("first_run_id", "second_run_id")).alias("side", "run_id"),
    )
    selected_metrics = (
        run_metrics
        if metrics is None
        else run_metrics.where(F.col("metric_name").isin(*metrics))
    )
    return (
        lookup_join(exploded_runs, final_metrics(selected_metrics), "run_id", "inner")
        .groupBy("model_name", "metric_name", "version1", "version2")
        .agg(
            *[
                F.max(F.when(F.col("side") == side, F.col("metric_value"))).alias(
                    f"value{side + 1}"
                )
                for side in (0, 1)
            ]
        )
        .withColumn("difference", F.col("value2") - F.col("value1"))
        .withColumn(
            "pct_change", F.try_divide(100 * F.col("difference"), F.col("value1"))
        )
    )


@dataclass(frozen=True)
class PromotionRule:
    """Promotion criteria: a Staging version must have ``metric``, meet any ``threshold`` and strictly beat Production."""

    metric: str = "accuracy"
    threshold: float | None = None
    higher_is_better: bool = True
    compare_to_production: bool = True


def evaluate_promotions(
    versions: DataFrame, run_metrics: DataFrame, rule: PromotionRule
) -> DataFrame:
    """Return the promotion ``decision`` for each model's latest Staging version and the resulting ``live_version``."""
    metric_values = pivot_metrics(run_metrics, [rule.metric]).withColumnRenamed(
        rule.metric, "value"
    )
    latest = lookup_join(
        latest_versions_by_stage(
            versions.where(F.col("stage").isin(STAGING, PRODUCTION))
        ),
        metric_values,
        "run_id",
    )
    in_staging = F.col("stage") == STAGING
    models = latest.groupBy("model_name").agg(
        F.max(F.when(in_staging, F.col("model_version"))).alias("staging_version"),
        F.max(F.when(~in_staging, F.col("model_version"))).alias("production_version"),
        F.max(F.when(in_staging, F.col("value"))).alias("staging_metric"),
        F.max(F.when(~in_staging, F.col("value"))).alias("production_metric"),
        F.max(F.when(in_staging, 0).otherwise(F.col("n_versions"))).alias(
            "in_production"
        ),
    )

    sign = 1 if rule.higher_is_better else -1
    staging_score = sign * F.col("staging_metric")
    decision = F.when(staging_score.isNull(), "no_metric")
    if rule.threshold is not None:
        decision = decision.when(
            staging_score < sign * rule.threshold, "below_threshold"
        )
    if rule.compare_to_production:
        decision = decision.when(
            staging_score <= sign * F.col("production_metric"), "not_better"
        )
    is_promoted = F.col("decision") == "promoted"
    return (
        models.where(F.col("staging_version").isNotNull())
        .withColumn("decision", decision.otherwise("promoted"))
        .withColumn(
            "live_version",
            F.when(is_promoted, F.col("staging_version")).otherwise(
                F.col("production_version")
            ),
        )
        .withColumn(
            "archived_versions",
            F.when(is_promoted, F.col("in_production")).otherwise(0),
        )
        .drop("in_production")
    )


def promote_to_production(versions: DataFrame, targets: DataFrame) -> DataFrame:
    """Move each ``(model_name, live_version)`` target to Production and archive the versions it replaces.

    Only Production versions join on the model name alone. The rest also join on their version number to avoid skew.
    """
    target = F.col("live_version")
    stage = F.col("stage")
    new_stage = (
        F.when(F.col("model_version") == target, PRODUCTION)
        .when(target.isNotNull() & (stage == PRODUCTION), ARCHIVED)
        .otherwise(stage)
    )
    now = F.unix_millis(F.current_timestamp())
    updated_at = F.when(new_stage != stage, now).otherwise(
        F.col("last_updated_timestamp")
    )
    keyed_versions = versions.withColumn(
        "_number", F.when(stage != PRODUCTION, F.col("model_version"))
    )
    keyed_targets = targets.select(
        "model_name", target, F.explode(F.array(target, F.lit(None))).alias("_number")
    )
    joined = lookup_join(keyed_versions, keyed_targets, ["model_name", "_number"])
    return joined.withColumns(
        {"stage": new_stage, "last_updated_timestamp": updated_at}
    ).drop("live_version", "_number")


def registry_summary(versions: DataFrame, commands: DataFrame) -> DataFrame:
    """Summarize all models, most recently updated first, including created models that have no versions yet."""
    version_stats = versions.groupBy("model_name").agg(
        F.count("*").alias("total_versions"),
        F.max("model_version").alias("latest_version"),
        F.timestamp_millis(F.min("creation_timestamp")).alias("creation_time"),
        F.timestamp_millis(F.max("last_updated_timestamp")).alias("last_updated"),
    )
    create_events = (
        commands.where(F.col("event_kind") == "create")
        .groupBy("model_name")
        .agg(F.min(F.struct("issued_at", "event_id", "entry_value")).alias("created"))
    )
    model_description = F.when(
        F.col("total_versions").isNull(), F.nullif("created.entry_value", F.lit(""))
    )
    return (
        version_stats.join(create_events, "model_name", "full")
        .select(
            "model_name",
            F.coalesce("total_versions", F.lit(0)).alias("total_versions"),
            "latest_version",
            F.coalesce("creation_time", "created.issued_at").alias("creation_time"),
            F.coalesce("last_updated", "created.issued_at").alias("last_updated"),
            F.coalesce(model_description, F.lit("N/A")).alias("description"),
        )
        .orderBy(F.desc("last_updated"), "model_name")
    )
