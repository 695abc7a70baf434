"""DataFrame readers, SQL builders and common table expressions (CTEs) shared by the query modules."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelframes.operators.monitoring import METRICS, LookBack
from modelframes.session import repartition_small_scan
from modelframes.sources.tables import FEATURE_HEADERS, SPECIMEN_ROLES, read_table
from modelframes.sources.uploads import Uploads

# The registry snapshot was taken at this time, so the monitoring lookback window ends at the same timestamp.
LAST_30_DAYS = LookBack(as_of=datetime(2025, 3, 1, tzinfo=timezone.utc), days=30)


def read_usable_specimens(
    spark: SparkSession, data_dir: str, source_set: str | None = None
) -> DataFrame:
    """Read labeled specimens with no missing features, optionally filtered by source set."""
    usable = read_table(spark, data_dir, "specimens").where(SPECIMEN_ROLES.is_usable())
    return (
        usable
        if source_set is None
        else usable.where(F.col("source_set") == source_set)
    )


def read_task_uploads(
    spark: SparkSession, data_dir: str, task: str | None = None
) -> Uploads:
    """Read the uploaded files, optionally filtered by task."""
    files = read_table(spark, data_dir, "batch_files")
    return Uploads.from_table(
        repartition_small_scan(
            files if task is None else files.where(F.col("task") == task), "batch_id"
        )
    )


def read_registry_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the model versions table and the runs table, which stores each version's scorer."""
    return read_table(spark, data_dir, "model_versions"), read_table(
        spark, data_dir, "runs"
    )


def per_feature(template: str, separator: str = ", ") -> str:
    """Render a SQL template once per feature and join the results with ``separator``.

    In the template, ``{f}`` is the column name, ``{h}`` the header and ``{i}`` the 1-based position.
    """
    return separator.join(
        template.format(f=f, h=h, i=i)
        for i, (f, h) in enumerate(FEATURE_HEADERS.items(), 1)
    )


def nan_to_null_sql(expr: str) -> str:
    """Build a SQL expression that converts NaN to null.

    NaN is detected by casting to a string because DuckDB evaluates ``isnan`` against Parquet statistics,
    which exclude NaN.
    """
    return f"CASE WHEN {expr}::VARCHAR NOT LIKE '%nan' THEN {expr} END"


def replace_nans_sql(*columns: str) -> str:
    return f"* REPLACE ({', '.join(f'{nan_to_null_sql(name)} AS {name}' for name in columns)})"


def parse_double_sql(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"""


def parse_integer_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]{{1,18}}') THEN TRY_CAST({expr} AS BIGINT) END"


def score_sql(coefficients: str) -> str:
    return f"{coefficients}.intercept + ({per_feature(coefficients + '.weights[{i}] * {f}', ' + ')})"


def prediction_sql(scorer: str) -> str:
    return f"list_min(list_transform({scorer}, lambda e: {{'cost': -({score_sql('e')}), 'label': e.class_label}})).label"


def class_scores_sql(relation: str, group_cols: str) -> str:
    """Build SQL for per-class precision, recall and F1 over a relation with ``actual`` and ``prediction`` columns."""
    return f"""
    SELECT *, coalesce(n_right / nullif(n_predicted, 0), 0) AS precision_score,
        coalesce(n_right / nullif(support, 0), 0) AS recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score
    FROM (
        SELECT {group_cols}, class_label, count(*) FILTER (actual = class_label) AS support,
            count(*) FILTER (prediction = class_label) AS n_predicted, count(*) FILTER (actual = prediction) AS n_right
        FROM (SELECT *, unnest(list_distinct([actual, prediction])) AS class_label FROM {relation}
              WHERE actual IS NOT NULL AND prediction IS NOT NULL)
        GROUP BY ALL)"""


def overall_scores_sql(relation: str, group_cols: str) -> str:
    """Build SQL for accuracy, macro averages (``*_macro``) and support-weighted averages (``*_score``)."""
    return f"""
    SELECT {group_cols}, sum(support)::BIGINT AS n_samples, sum(n_right) / sum(support) AS accuracy,
        avg(c.precision_score) AS precision_macro, avg(c.recall_score) AS recall_macro, avg(c.f1_score) AS f1_macro,
        sum(c.precision_score * support) / sum(support) AS precision_score,
        sum(c.recall_score * support) / sum(support) AS recall_score,
        sum(c.f1_score * support) / sum(support) AS f1_score
    FROM ({class_scores_sql(relation, group_cols)}) c GROUP BY ALL"""


def model_comparison_sql(relation: str, group_cols: str) -> str:
    """Build SQL for the contingency counts, McNemar's test and promotion recommendation of a model comparison.

    ``relation`` must have ``actual``, ``champion`` and ``challenger`` columns. DuckDB has no ``erfc``, so the
    p-value uses a series expansion for small arguments and a continued fraction for larger ones.
    """
    champion_sql, challenger_sql = (
        overall_scores_sql(
            f"(SELECT *, {arm} AS prediction FROM {relation})", group_cols
        )
        for arm in ("champion", "challenger")
    )
    return f"""
    SELECT o.*, a.n_samples, a.accuracy AS champion_accuracy, b.accuracy AS challenger_accuracy,
        [a.accuracy, a.precision_score, a.recall_score, a.f1_score] AS champion_metrics,
        [b.accuracy, b.precision_score, b.recall_score, b.f1_score] AS challenger_metrics,
        ((b.accuracy - a.accuracy > 1e-12)::INT + (b.precision_score - a.precision_score > 1e-12)::INT
            + (b.recall_score - a.recall_score > 1e-12)::INT + (b.f1_score - a.f1_score > 1e-12)::INT)
                AS challenger_wins,
        CASE WHEN p_value >= 0.05 THEN 'insufficient_evidence'
             WHEN challenger_wins >= 3 AND challenger_only > champion_only THEN 'promote'
             WHEN challenger_wins >= 2 THEN 'conditional' ELSE 'keep_champion' END AS recommendation
    FROM (
        SELECT *, CASE WHEN tail < 1e-12 THEN 0 ELSE tail END AS p_value FROM (
            SELECT *, CASE WHEN z < 2
                THEN 1 - 2 / sqrt(pi()) * list_sum([pow(-1, k) * pow(z, 2 * k + 1) / gamma(k + 1)
                    / (2 * k + 1) FOR k IN range(60)])
                ELSE exp(-z * z) / sqrt(pi()) / list_reduce([k / 2 FOR k IN range(200, 0, -1)], lambda t, k: z + k / t,
                    z)
                END AS tail
            FROM (
                SELECT {group_cols}, count(*) FILTER (champion = actual AND challenger = actual) AS both_correct,
                    count(*) FILTER (champion <> actual AND challenger <> actual) AS both_wrong,
                    count(*) FILTER (champion = actual AND challenger <> actual) AS champion_only,
                    count(*) FILTER (champion <> actual AND challenger = actual) AS challenger_only,
                    coalesce(pow(abs(champion_only - challenger_only) - 1, 2) / nullif(champion_only + challenger_only,
                        0), 0) AS chi2,
                    sqrt(chi2 / 2) AS z
                FROM {relation} GROUP BY {group_cols}))) o
    JOIN ({champion_sql}) a USING ({group_cols}) JOIN ({challenger_sql}) b USING ({group_cols})"""


def degradation_sql(
    relation: str, group_cols: str = "model_name", metric: str = "accuracy"
) -> str:
    """Build SQL that counts batches per group and compares the mean metric of the first and last five labeled ones."""
    return f"""
    SELECT {group_cols}, count(*) AS n_batches, count(*) FILTER (has_labels) AS labeled_batches,
        CASE WHEN labeled_batches >= 10
             THEN list_avg((list({metric} ORDER BY logged_at, batch_id) FILTER (has_labels))[:5]) END
                 AS baseline_performance,
        CASE WHEN labeled_batches >= 10
             THEN list_avg((list({metric} ORDER BY logged_at, batch_id) FILTER (has_labels))[-5:]) END
                 AS current_performance,
        round(baseline_performance - current_performance, 12) AS degradation,
        coalesce(degradation > 0.05::DOUBLE, false) AS degraded
    FROM {relation} GROUP BY {group_cols}"""


CLEAN_SPECIMENS_CTE = f"""
    clean AS (SELECT {replace_nans_sql(*FEATURE_HEADERS)} FROM specimens),
    cells AS (SELECT specimen_id, source_set, class_label, unnest([{per_feature("'{f}'")}]) AS feature,
                  unnest([{per_feature("{i}")}]) AS feature_no, unnest([{per_feature("{f}")}]) AS x FROM clean),
    usable AS (SELECT * FROM clean WHERE class_label IS NOT NULL AND {per_feature("{f} IS NOT NULL", " AND ")})"""

FINAL_METRICS_CTE = f"""
    final_metrics AS (
        SELECT * FROM run_metrics WHERE {nan_to_null_sql("metric_value")} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY run_id, metric_name ORDER BY logged_at DESC, metric_value DESC) = 1)"""

LABELED_PREDICTIONS_CTE = """
    truth AS (
        SELECT sample_id, class_label AS actual, labeled_at FROM ground_truth WHERE class_label IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY labeled_at DESC, class_label) = 1),
    labeled AS (SELECT * FROM (SELECT DISTINCT * FROM prediction_log) LEFT JOIN truth USING (sample_id))"""

IN_LAST_30_DAYS = "logged_at BETWEEN TIMESTAMPTZ '2025-01-30 00:00:00+00' AND TIMESTAMPTZ '2025-03-01 00:00:00+00'"

LOG_ENTRIES_CTE = f"""
    entries AS (SELECT DISTINCT {replace_nans_sql(*METRICS)} FROM performance_log),
    recent AS (SELECT * FROM entries WHERE {IN_LAST_30_DAYS})"""

LATEST_STAGE_VERSIONS_CTE = """
    heads AS (
        SELECT * FROM model_versions
        QUALIFY row_number() OVER (PARTITION BY model_name, stage ORDER BY model_version DESC) = 1)"""


def resolve_version_sql(relation: str) -> str:
    """Build SQL that resolves each row's model reference to a version. Requires ``LATEST_STAGE_VERSIONS_CTE``."""
    return f"""
    SELECT r.*, v.model_version AS resolved_version, v.stage AS resolved_stage, v.run_id AS resolved_run_id
    FROM {relation} r
    LEFT JOIN heads h ON h.model_name = r.model_name AND h.stage = coalesce(r.stage, 'Production')
    LEFT JOIN model_versions v
        ON v.model_name = r.model_name AND v.model_version = coalesce(r.model_version, h.model_version)"""


CSV_LINES_CTE = f"""
    texts AS (
        SELECT batch_id, task,
            [[trim(x, ' ') FOR x IN string_split(l, ',')] FOR l IN regexp_split_to_array(data_csv, '\\r?\\n')
                IF trim(l, ' ') <> ''] AS data,
            [trim(split_part(l, ',', 1), ' ') FOR l IN regexp_split_to_array(label_csv, '\\r?\\n')
                IF trim(l, ' ') <> ''] AS labels
        FROM batch_files),
    raw_lines AS (
        SELECT batch_id, task, data[1] AS header, unnest(data[2:]) AS fields,
            unnest(range(1, len(data)))::INT AS row_no,
            unnest(CASE WHEN len(labels) = len(data) THEN labels[2:] END) AS label_field
        FROM texts),
    csv_lines AS (
        SELECT *, {per_feature(parse_double_sql("fields[list_position(header, '{h}')]") + " AS {f}")},
            len(fields) = len(header) AND {per_feature("{f} IS NOT NULL", " AND ")} AS good,
            CASE WHEN task = 'validate' THEN {parse_integer_sql("fields[-1]")} ELSE {parse_integer_sql("label_field")} END AS actual
        FROM raw_lines)"""


def naive_bayes_sql(train_relation: str, eval_relation: str, key_cols: str) -> str:
    """Build SQL for the Gaussian naive Bayes prediction and posteriors of each row in ``eval_relation``.

    Rows are identified by ``key_cols`` and scored by a model fitted on the training rows with the same ``fit`` value.
    """
    deviance_sql = per_feature(
        "ln({f}_var + smoothing) + pow({f} - {f}_mean, 2) / ({f}_var + smoothing)",
        " + ",
    )
    return f"""
    SELECT fit, {key_cols}, first(label ORDER BY score DESC, label) AS prediction, max(chance) AS confidence,
        list(CASE WHEN chance < 1e-12 THEN 0 ELSE chance END ORDER BY label) AS probabilities
    FROM (SELECT *, odds / sum(odds) OVER (PARTITION BY fit, {key_cols}) AS chance FROM (
        SELECT *, exp(score - max(score) OVER (PARTITION BY fit, {key_cols})) AS odds FROM (
            SELECT fit, {key_cols}, label, ln(n) - ({deviance_sql}) / 2 AS score
            FROM {eval_relation}
            JOIN (SELECT fit, class_label AS label, count(*) AS n,
                      {per_feature("avg({f}) AS {f}_mean, var_pop({f}) AS {f}_var")} FROM {train_relation} GROUP BY ALL)
                          USING (fit)
            JOIN (SELECT fit, 1e-9 * greatest({per_feature("var_pop({f})")}) AS smoothing FROM {train_relation} GROUP BY ALL)
                USING (fit))))
    GROUP BY ALL"""
