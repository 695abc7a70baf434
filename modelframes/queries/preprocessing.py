"""Preprocessing queries: imputation, scaling, polynomial expansion, feature selection and label encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelframes.functions.columns import column, measured
from modelframes.operators import preprocessing
from modelframes.operators.preprocessing import (
    FeatureSelector,
    Imputer,
    PolynomialTerms,
    Scaler,
)
from modelframes.plans.preparation import prepare_features
from modelframes.queries.shared import (
    CLEAN_SPECIMENS_CTE,
    per_feature,
    read_usable_specimens,
)
from modelframes.session import new_scratch_path
from modelframes.sources.output import OutputFolder
from modelframes.sources.tables import FEATURES, SPECIMEN_ROLES, read_table


def _impute_specimens(spark: SparkSession, data_dir: str, strategy: str) -> DataFrame:
    specimens = read_table(spark, data_dir, "specimens").select(
        "specimen_id", *FEATURES
    )
    return Imputer.fit(specimens, FEATURES, strategy).transform(
        specimens, count_as="n_imputed"
    )


def _imputation_sql(fill_value_sql: str) -> str:
    return f"""
    WITH {CLEAN_SPECIMENS_CTE}
    SELECT specimen_id, {per_feature("coalesce({f}, (" + fill_value_sql + ")) AS {f}")},
        {per_feature("(c.{f} IS NULL AND (" + fill_value_sql + ") IS NOT NULL)::INT", " + ")} AS n_imputed
    FROM clean c"""


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values with each feature's mean."""
    return _impute_specimens(spark, data_dir, "mean")


MEAN_IMPUTATION_SQL = _imputation_sql("SELECT avg({f}) FROM clean")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values with each feature's exact median, which is robust to outliers."""
    return _impute_specimens(spark, data_dir, "median")


MEDIAN_IMPUTATION_SQL = _imputation_sql("SELECT median({f}) FROM clean")


def impute_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values with each feature's approximate median, computed in a single pass without sorting."""
    return _impute_specimens(spark, data_dir, "approximate_median")


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values with each feature's most frequent value."""
    return _impute_specimens(spark, data_dir, "mode")


MODE_IMPUTATION_SQL = _imputation_sql(
    "SELECT {f} FROM clean GROUP BY {f} ORDER BY count({f}) DESC, {f} LIMIT 1"
)


def _scale_specimens(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    specimens = read_table(spark, data_dir, "specimens").select(
        "specimen_id", "source_set", *FEATURES
    )
    return Scaler.fit(
        specimens.where("source_set = 'train'"), FEATURES, method
    ).transform(specimens)


def _scaling_sql(offset_sql: str, scale_sql: str) -> str:
    stats_template = f"{offset_sql} AS {{f}}_origin, CASE WHEN min({{f}}) = max({{f}}) THEN 1 ELSE {scale_sql} END AS {{f}}_unit"
    return f"""
    WITH {CLEAN_SPECIMENS_CTE}, fitted AS (SELECT {per_feature(stats_template)} FROM clean WHERE source_set = 'train')
    SELECT specimen_id, source_set,
        {per_feature("({f} - (SELECT {f}_origin FROM fitted)) / (SELECT {f}_unit FROM fitted) AS {f}")}
    FROM clean"""


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize all specimens using the training set's mean and standard deviation."""
    return _scale_specimens(spark, data_dir, "standard")


STANDARD_SCALING_SQL = _scaling_sql("avg({f})", "stddev_pop({f})")


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale all specimens using the training set's range. Test values may fall outside [0, 1]."""
    return _scale_specimens(spark, data_dir, "minmax")


MINMAX_SCALING_SQL = _scaling_sql("min({f})", "max({f}) - min({f})")


def _top_three_features_sql(relation: str) -> str:
    """Build SQL that selects the top three features by ANOVA F from ``(feature, feature_no, class_label, x)`` rows."""
    return f"""
    SELECT feature, feature_no, avg(x) AS mean, stddev_pop(x) AS deviation,
        (sum(pow(own - overall, 2)) / nullif(count(DISTINCT class_label) - 1, 0))
            / nullif(sum(pow(x - own, 2)) / nullif(count(*) - count(DISTINCT class_label), 0), 0) AS f_score
    FROM (SELECT *, avg(x) OVER (PARTITION BY feature) AS overall,
        avg(x) OVER (PARTITION BY feature, class_label) AS own
          FROM {relation} WHERE source_set = 'train')
    GROUP BY feature, feature_no ORDER BY f_score DESC NULLS LAST, feature_no DESC LIMIT 3"""


def select_k_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each specimen to the three features with the highest ANOVA F-scores on the training set."""
    selector = FeatureSelector.fit(
        read_usable_specimens(spark, data_dir, "train"), FEATURES, "class_label", k=3
    )
    return read_table(spark, data_dir, "specimens").select(
        "specimen_id",
        "source_set",
        F.lit(selector.kept).alias("feature_names"),
        F.lit([selector.scores[name] for name in selector.kept])
        .cast("array<double>")
        .alias("f_scores"),
        F.array(*map(measured, selector.kept)).alias("feature_values"),
    )


BEST_FEATURES_SQL = f"""
    WITH {CLEAN_SPECIMENS_CTE}, best AS ({_top_three_features_sql("cells SEMI JOIN usable USING (specimen_id)")})
    SELECT specimen_id, source_set, list(feature ORDER BY feature_no) AS feature_names,
        list(f_score ORDER BY feature_no) AS f_scores, list(x ORDER BY feature_no) AS feature_values
    FROM cells JOIN best USING (feature, feature_no) GROUP BY ALL"""


def polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each specimen's features into the 14 polynomial terms of degree 1 and 2, with their names."""
    terms = PolynomialTerms.of(FEATURES, degree=2)
    return terms.transform(read_table(spark, data_dir, "specimens")).select(
        "specimen_id",
        F.array(*map(column, terms.names)).alias("terms"),
        F.lit(terms.names).alias("term_names"),
    )


def _polynomial_expansion_sql(relation: str) -> str:
    return f"""
    SELECT specimen_id, source_set, class_label, feature, feature_no, x FROM {relation}
    UNION ALL
    SELECT specimen_id, a.source_set, a.class_label,
        CASE WHEN a.feature = b.feature THEN a.feature || '^2' ELSE a.feature || ' ' || b.feature END,
        10 * a.feature_no + b.feature_no, a.x * b.x
    FROM {relation} a JOIN {relation} b USING (specimen_id) WHERE a.feature_no <= b.feature_no"""


POLYNOMIAL_TERMS_SQL = f"""
    WITH {CLEAN_SPECIMENS_CTE}
    SELECT specimen_id, list(x ORDER BY feature_no) AS terms, list(feature ORDER BY feature_no) AS term_names
    FROM ({_polynomial_expansion_sql("cells")}) GROUP BY ALL"""


def preprocess_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, expand, standardize and select three terms, fitting on the training set. One row per specimen and term."""
    labeled_df = (
        read_table(spark, data_dir, "specimens")
        .where(SPECIMEN_ROLES.is_labeled())
        .drop("variety")
    )
    output_folder = OutputFolder(spark, new_scratch_path(spark, "features"))
    preprocessor = prepare_features(
        labeled_df.where("source_set = 'train'"),
        labeled_df.where("source_set != 'train'"),
        SPECIMEN_ROLES,
        output_folder.root,
    )
    term_structs = [
        F.struct(
            F.lit(name).alias("term"),
            column(name).alias("term_value"),
            F.lit(preprocessor.selector.scores[name]).cast("double").alias("f_score"),
        )
        for name in preprocessor.selector.kept
    ]
    long_df = (
        output_folder.latest("train")
        .unionByName(output_folder.latest("test"))
        .select("*", F.inline(F.array(*term_structs)))
    )
    return long_df.select(
        "specimen_id", "term", "source_set", "class_label", "term_value", "f_score"
    )


PREPROCESSED_TERMS_SQL = f"""
    WITH {CLEAN_SPECIMENS_CTE},
    filled AS (
        SELECT * REPLACE (coalesce(x, avg(x) FILTER (source_set = 'train') OVER (PARTITION BY feature)) AS x)
        FROM cells WHERE class_label IS NOT NULL),
    terms AS ({_polynomial_expansion_sql("filled")}), best AS ({_top_three_features_sql("terms")})
    SELECT specimen_id, feature AS term, source_set, class_label,
        (x - mean) / coalesce(nullif(deviation, 0), 1) AS term_value, f_score
    FROM terms JOIN best USING (feature)"""


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each specimen's variety as a zero-based index into the sorted distinct varieties."""
    varieties = read_table(spark, data_dir, "specimens").select(
        "specimen_id", "variety"
    )
    return preprocessing.encode_labels(varieties, "variety", "variety_code")


VARIETY_CODES_SQL = """
    SELECT specimen_id, variety,
        CASE WHEN variety IS NOT NULL THEN dense_rank() OVER (ORDER BY variety NULLS LAST) - 1 END::INT AS variety_code
    FROM specimens"""
