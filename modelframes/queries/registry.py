"""Model registry queries: listings, state after applying commands, promotions and releases."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from modelframes.operators import registry, registry_commands
from modelframes.operators.registry import PromotionRule
from modelframes.operators.relational import lookup_join
from modelframes.operators.runs import TRAINING_TIME, pivot_metrics
from modelframes.plans import validation
from modelframes.queries.shared import (
    CLEAN_SPECIMENS_CTE,
    FINAL_METRICS_CTE,
    LAST_30_DAYS,
    LATEST_STAGE_VERSIONS_CTE,
    model_comparison_sql,
    read_registry_tables,
    score_sql,
    read_usable_specimens,
)
from modelframes.session import new_scratch_path
from modelframes.sources.tables import SPECIMEN_ROLES, read_table

# The registered model that classifies the specimens.
SPECIMEN_MODEL = "bloom-sorter"

_RELEASE_COLUMNS = (
    "model_name",
    "test_samples",
    "best_model",
    "challenger_version",
    "challenger_accuracy",
    "champion_version",
    "champion_accuracy",
    "champion_only",
    "challenger_only",
    "final_stage",
)
_VALIDATION_COLUMNS = (
    "model_name",
    "champion_version",
    "challenger_version",
    "n_samples",
    "champion_accuracy",
    "challenger_accuracy",
    "champion_only",
    "challenger_only",
    "p_value",
    "challenger_wins",
    "recommendation",
)


def _read_versions_and_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "model_versions"), read_table(
        spark, data_dir, table_name
    )


def registry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all models with their version counts, timestamps and descriptions, most recently updated first."""
    return registry.registry_summary(
        *_read_versions_and_table(spark, data_dir, "registry_events")
    )


REGISTRY_SUMMARY_SQL = """
    SELECT model_name, count(*) AS total_versions, max(model_version) AS latest_version,
        epoch_ms(min(creation_timestamp))::TIMESTAMPTZ AS creation_time,
        epoch_ms(max(last_updated_timestamp))::TIMESTAMPTZ AS last_updated, 'N/A' AS description
    FROM model_versions GROUP BY model_name
    UNION ALL
    SELECT model_name, 0, NULL, issued_at, issued_at, coalesce(nullif(entry_value, ''), 'N/A')
    FROM registry_events ANTI JOIN model_versions USING (model_name) WHERE event_kind = 'create'
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY issued_at, event_id) = 1"""


def version_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each model version with its stage and its run's accuracy and F1 score, ranked newest first."""
    return registry.version_details(
        *_read_versions_and_table(spark, data_dir, "run_metrics")
    )


VERSION_DETAILS_SQL = f"""
    WITH {FINAL_METRICS_CTE}
    SELECT model_name, model_version,
        (row_number() OVER (PARTITION BY model_name ORDER BY model_version DESC))::INT AS recency,
        stage, version_status, left(v.run_id, 8) || '...' AS short_run_id,
            epoch_ms(creation_timestamp)::TIMESTAMPTZ AS created,
        a.metric_value AS accuracy, f.metric_value AS f1_score, coalesce(left(description, 50), '') AS short_description
    FROM model_versions v
    LEFT JOIN final_metrics a ON a.run_id = v.run_id AND a.metric_name = 'accuracy'
    LEFT JOIN final_metrics f ON f.run_id = v.run_id AND f.metric_name = 'f1_score'"""


def compare_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all logged metrics between each model's Production and Staging versions."""
    return registry.compare_versions(
        *_read_versions_and_table(spark, data_dir, "run_metrics")
    )


VERSION_COMPARISON_SQL = f"""
    WITH {FINAL_METRICS_CTE}, {LATEST_STAGE_VERSIONS_CTE}, rated AS (FROM heads JOIN final_metrics USING (run_id))
    SELECT model_name, metric_name, p.model_version AS version1, s.model_version AS version2, value1, value2,
        value2 - value1 AS difference, 100 * difference / nullif(value1, 0) AS pct_change
    FROM (SELECT model_name, metric_name, metric_value AS value1 FROM rated WHERE stage = 'Production')
    FULL JOIN (SELECT model_name, metric_name, metric_value AS value2 FROM rated WHERE stage = 'Staging')
        USING (model_name, metric_name)
    JOIN (FROM heads WHERE stage = 'Production') p USING (model_name)
    JOIN (FROM heads WHERE stage = 'Staging') s USING (model_name)"""


def _promotion_gate_sql(
    metric: str, below_threshold_sql: str, not_better_sql: str
) -> str:
    return f"""
    WITH {FINAL_METRICS_CTE}, {LATEST_STAGE_VERSIONS_CTE},
    rated AS (FROM heads LEFT JOIN (FROM final_metrics WHERE metric_name = '{metric}') USING (run_id))
    SELECT model_name, s.model_version AS staging_version, p.model_version AS production_version,
        s.metric_value AS staging_metric, p.metric_value AS production_metric,
        CASE WHEN staging_metric IS NULL THEN 'no_metric' WHEN {below_threshold_sql} THEN 'below_threshold'
             WHEN {not_better_sql} THEN 'not_better' ELSE 'promoted' END AS decision,
        CASE WHEN decision = 'promoted' THEN staging_version ELSE production_version END AS live_version,
        CASE WHEN decision = 'promoted' THEN coalesce(n_live, 0) ELSE 0 END::INT AS archived_versions
    FROM (FROM rated WHERE stage = 'Staging') s
    LEFT JOIN (FROM rated WHERE stage = 'Production') p USING (model_name)
    LEFT JOIN (SELECT model_name, count(*) AS n_live FROM model_versions WHERE stage = 'Production' GROUP BY ALL)
        USING (model_name)"""


ACCURACY_GATE_SQL = _promotion_gate_sql(
    "accuracy", "staging_metric < 0.95", "staging_metric <= production_metric"
)


def promotion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the promotion gate on training time (lower is better) to find Staging versions that train faster."""
    rule = PromotionRule(TRAINING_TIME, higher_is_better=False)
    return registry.evaluate_promotions(
        *_read_versions_and_table(spark, data_dir, "run_metrics"), rule
    )


TRAINING_TIME_GATE_SQL = _promotion_gate_sql(
    TRAINING_TIME, "false", "staging_metric >= production_metric"
)


def current_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version and version count per model and stage after applying the registry commands."""
    return registry.latest_versions_by_stage(
        registry_commands.apply_commands(
            *_read_versions_and_table(spark, data_dir, "registry_events")
        ).versions
    )


def number_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The version number that each registration gets, whether or not the version survives."""
    versions, commands = _read_versions_and_table(spark, data_dir, "registry_events")
    registrations = registry_commands.assign_version_numbers(
        registry_commands.with_generations(commands), registry.latest_versions(versions)
    )
    return registrations.select(
        "event_id", "model_name", "model_version", "run_id", "issued_at"
    )


VERSION_NUMBERS_SQL = """
    SELECT event_id, model_name,
        (row_number() OVER (PARTITION BY model_name, deletions ORDER BY issued_at, event_id)
            + CASE WHEN deletions = 0 THEN coalesce(highest, 0) ELSE 0 END)::INT AS model_version, run_id, issued_at
    FROM (SELECT *, count(*) FILTER (event_kind = 'delete_model') OVER (PARTITION BY model_name ORDER BY issued_at,
        event_id) AS deletions
          FROM (SELECT DISTINCT * FROM registry_events))
    LEFT JOIN (SELECT model_name, max(model_version) AS highest FROM model_versions GROUP BY ALL) USING (model_name)
    WHERE event_kind = 'register'"""


def current_aliases_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current aliases, tags and descriptions after applying the registry commands."""
    return registry_commands.get_current_metadata(
        read_table(spark, data_dir, "registry_events")
    )


CURRENT_ENTRIES_SQL = """
    WITH writes AS (
        SELECT event_id, model_name, event_kind, model_version,
            CASE WHEN event_kind <> 'describe' THEN entry_key END AS entry_key,
            CASE WHEN event_kind <> 'alias' THEN entry_value END AS entry_value, issued_at
        FROM registry_events e
        WHERE model_version IS NOT NULL
            AND (event_kind = 'describe' OR event_kind IN ('alias', 'tag') AND e.entry_key IS NOT NULL)),
    winners AS (
        FROM writes QUALIFY row_number() OVER (
            PARTITION BY model_name, event_kind, entry_key, CASE WHEN event_kind <> 'alias' THEN model_version END
            ORDER BY issued_at DESC, event_id DESC) = 1)
    FROM winners w WHERE NOT EXISTS (
        FROM registry_events d
        WHERE d.model_name = w.model_name AND (d.issued_at, d.event_id) > (w.issued_at, w.event_id)
            AND (d.event_kind = 'delete_model' OR d.event_kind = 'delete_version'
                AND d.model_version = w.model_version))"""


REGISTRY_WITH_BEST_RUNS_SQL = f"""
    WITH {FINAL_METRICS_CTE},
    accuracies AS (SELECT run_id, metric_value AS accuracy FROM final_metrics WHERE metric_name = 'accuracy'),
    best AS (
        SELECT model_name, run_id
        FROM (SELECT DISTINCT model_name, experiment FROM model_versions JOIN runs USING (run_id))
        JOIN runs USING (experiment) JOIN accuracies USING (run_id)
        WHERE run_status = 'FINISHED' AND scorer IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY accuracy DESC, start_time, run_id) = 1),
    merged AS (
        SELECT model_name, model_version, stage, run_id, description, false AS is_new FROM model_versions
        UNION ALL
        SELECT model_name, highest + 1, 'Staging', run_id, 'Initial production candidate', true
        FROM best JOIN (SELECT model_name, max(model_version) AS highest FROM model_versions GROUP BY ALL)
            USING (model_name)
        ANTI JOIN model_versions USING (model_name, run_id))
    SELECT model_name, model_version, stage, run_id, description, accuracy, is_new
    FROM merged LEFT JOIN accuracies USING (run_id)"""


def validate_on_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model's Staging version against Production on the holdout set and return a recommendation."""
    holdout_df = read_usable_specimens(spark, data_dir, "test")
    output_path = new_scratch_path(spark, "validation")
    results_df = validation.validate_on_holdout(
        holdout_df, SPECIMEN_ROLES, *read_registry_tables(spark, data_dir), output_path
    )
    return results_df.select(*_VALIDATION_COLUMNS)


def _argmax_class_sql(scorer_col: str) -> str:
    max_score_sql = f"list_max([{score_sql('other')} FOR other IN {scorer_col}])"
    return f"list_min([own.class_label FOR own IN {scorer_col} IF {score_sql('own')} >= {max_score_sql} - 1e-9])"


HOLDOUT_VALIDATIONS_SQL = f"""
    WITH {CLEAN_SPECIMENS_CTE}, {LATEST_STAGE_VERSIONS_CTE},
    scorers AS (SELECT model_name, stage, model_version, scorer FROM heads JOIN runs USING (run_id)),
    pairs AS MATERIALIZED (
        SELECT model_name, p.model_version AS champion_version, s.model_version AS challenger_version,
            class_label AS actual, {_argmax_class_sql("p.scorer")} AS champion,
            {_argmax_class_sql("s.scorer")} AS challenger
        FROM scorers p JOIN scorers s USING (model_name), usable
        WHERE p.stage = 'Production' AND s.stage = 'Staging' AND p.scorer IS NOT NULL AND s.scorer IS NOT NULL
            AND source_set = 'test')
    SELECT {", ".join(_VALIDATION_COLUMNS)}
    FROM ({model_comparison_sql("pairs", "model_name, champion_version, challenger_version")})"""
