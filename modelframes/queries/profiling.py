"""Data profiling queries for the labeled table and the high-dimensional embeddings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelframes.operators import profiling, splitting
from modelframes.operators.relational import with_class_names
from modelframes.plans.preparation import profile_dataset
from modelframes.queries.shared import CLEAN_SPECIMENS_CTE, nan_to_null_sql, per_feature
from modelframes.session import new_scratch_path
from modelframes.sources.tables import FEATURES, SPECIMEN_ROLES, read_table


def load_labeled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each specimen's features and class label, with all missing values normalized to null."""
    return SPECIMEN_ROLES.clean(read_table(spark, data_dir, "specimens")).select(
        "specimen_id", *FEATURES, "class_label"
    )


LABELED_TABLE_SQL = f"WITH {CLEAN_SPECIMENS_CTE} SELECT specimen_id, {per_feature('{f}')}, class_label FROM clean"


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five specimens with the lowest IDs as a preview."""
    return splitting.head_rows(load_labeled_table(spark, data_dir), ["specimen_id"], 5)


FIRST_SPECIMENS_SQL = f"{LABELED_TABLE_SQL} ORDER BY specimen_id LIMIT 5"


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the class name for each specimen's label."""
    labels = read_table(spark, data_dir, "specimens").select(
        "specimen_id", "class_label"
    )
    return with_class_names(
        labels, read_table(spark, data_dir, "species"), "class_label"
    )


CLASS_NAMES_SQL = "SELECT specimen_id, class_label, class_name FROM specimens LEFT JOIN species USING (class_label)"


def explore_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample count and each feature's mean, min and max per class."""
    specimens = read_table(spark, data_dir, "specimens")
    species = read_table(spark, data_dir, "species")
    profile = profile_dataset(
        specimens,
        FEATURES,
        "class_label",
        new_scratch_path(spark, "exploration"),
        species,
    )
    return profile.select(
        "class_label",
        "feature",
        "class_name",
        "n_samples",
        "n_values",
        "mean_value",
        "min_value",
        "max_value",
    )


CLASS_PROFILE_SQL = f"""
    WITH {CLEAN_SPECIMENS_CTE}
    SELECT class_label, feature, class_name, count(*) AS n_samples, count(x) AS n_values, avg(x) AS mean_value,
        min(x) AS min_value, max(x) AS max_value
    FROM cells LEFT JOIN species USING (class_label) WHERE class_label IS NOT NULL GROUP BY ALL"""


def class_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature statistics by the finer-grained ``variety`` label, rounded to one decimal place."""
    return profiling.round_stats(
        profiling.class_feature_stats(
            read_table(spark, data_dir, "specimens"), FEATURES, "variety"
        )
    )


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, features, classes and rows usable for training, per source set and overall."""
    return profiling.overview(
        read_table(spark, data_dir, "specimens"), SPECIMEN_ROLES, "source_set"
    )


DATASET_OVERVIEW_SQL = f"""
    WITH {CLEAN_SPECIMENS_CTE}
    SELECT coalesce(source_set, 'all') AS source_set, count(*) AS n_samples, 4 AS n_features,
        count(DISTINCT class_label) AS n_classes, count(class_label) AS n_labeled,
        count(class_label + {per_feature("{f}", " + ")}) AS n_complete
    FROM clean GROUP BY ROLLUP (source_set)"""


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts and percentages per source set and overall, to show class imbalance."""
    counts = profiling.class_distribution(
        read_table(spark, data_dir, "specimens"), "class_label", "source_set"
    )
    counts_with_names = with_class_names(
        counts, read_table(spark, data_dir, "species"), "class_label"
    )
    return counts_with_names.select(
        "source_set", "class_label", "class_name", "n_samples", "pct"
    )


CLASS_DISTRIBUTION_SQL = """
    SELECT source_set, class_label, class_name, count(*) AS n_samples,
        100 * count(*) / sum(count(*)) OVER (PARTITION BY source_set) AS pct
    FROM (SELECT unnest([source_set, 'all']) AS source_set, class_label FROM specimens WHERE class_label IS NOT NULL)
    LEFT JOIN species USING (class_label) GROUP BY source_set, class_label, class_name"""


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and NaN values per feature and in total."""
    return profiling.missing_counts(read_table(spark, data_dir, "specimens"), FEATURES)


MISSING_COUNTS_SQL = f"""
    SELECT coalesce(feature, 'total') AS feature, count(*) AS n_cells, count(*) FILTER (x IS NULL) AS n_null,
        count(x) - count({nan_to_null_sql("x")}) AS n_nan, n_null + n_nan AS n_missing
    FROM (SELECT unnest([{per_feature("'{f}'")}]) AS feature, unnest([{per_feature("{f}")}]) AS x FROM specimens)
    GROUP BY ROLLUP (feature)"""


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each feature."""
    return profiling.describe(read_table(spark, data_dir, "specimens"), FEATURES)


FEATURE_DESCRIPTION_SQL = f"""
    WITH {CLEAN_SPECIMENS_CTE}
    SELECT feature, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
        quantile_cont(x, 0.25) AS q1, median(x) AS median_value, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM cells GROUP BY feature"""


def describe_features_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each embedding dimension in a single pass, using approximate quartiles."""
    exploded_df = profiling.explode_vectors(
        read_table(spark, data_dir, "embeddings"), "embedding"
    )
    return profiling.describe_approximately(exploded_df).withColumnRenamed(
        "feature", "feature_no"
    )


def anova_f_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ANOVA F-score of each embedding dimension against the label."""
    exploded_df = profiling.explode_vectors(
        read_table(spark, data_dir, "embeddings"), "embedding", keep=["label"]
    )
    return profiling.anova_f_scores(exploded_df, "label").withColumnRenamed(
        "feature", "feature_no"
    )


ANOVA_F_SCORES_SQL = """
    WITH cells AS (SELECT label, unnest(embedding)::DOUBLE AS x, generate_subscripts(embedding, 1)::INT AS feature_no
        FROM embeddings),
    centered AS (
        SELECT *, avg(x) OVER (PARTITION BY feature_no) AS overall, avg(x) OVER (PARTITION BY feature_no, label) AS own
        FROM cells WHERE label IS NOT NULL AND isfinite(x))
    SELECT feature_no, count(*) AS n_values, count(DISTINCT label) AS n_classes,
        CASE WHEN n_classes > 1 AND count(DISTINCT (label, x)) > n_classes
             THEN (sum(pow(own - overall, 2)) / (n_classes - 1))
                 / (sum(pow(x - own, 2)) / (n_values - n_classes)) END AS f_score
    FROM centered GROUP BY feature_no"""
