"""Data profiling for feature tables: row counts, missing values, distributions and class separability."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelframes.functions.columns import column, finite_or_null, measured, total
from modelframes.operators.quantiles import exact_quantiles, cumulative_value_counts
from modelframes.roles import Roles

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}


def unpivot_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``features`` to ``(feature, value)`` rows, dropping missing values and retaining the ``keep`` columns."""
    feature_structs = F.array(
        *[
            F.struct(F.lit(name).alias("feature"), measured(name).alias("value"))
            for name in features
        ]
    )
    return df.select(*map(column, keep), F.inline(feature_structs)).where(
        F.col("value").isNotNull()
    )


def explode_vectors(
    df: DataFrame, vector_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode an array column to one ``(feature, value)`` row per finite element; ``feature`` is the 1-based position."""
    return (
        df.select(*keep, F.posexplode(vector_col).alias("feature", "value"))
        .withColumns(
            {
                "feature": F.col("feature") + 1,
                "value": finite_or_null(F.col("value").cast("double")),
            }
        )
        .where(F.col("value").isNotNull())
    )


def overview(df: DataFrame, roles: Roles, subset_col: str) -> DataFrame:
    """Count rows, features and classes per value of ``subset_col``, plus an ``all`` row for the whole table."""
    counts = df.groupBy(subset_col, column(roles.label)).agg(
        F.count("*").alias("n"), F.count_if(roles.is_usable()).alias("usable")
    )
    aggregates = [
        F.sum("n").alias("n_samples"),
        F.lit(len(roles.features)).alias("n_features"),
        F.count_distinct(column(roles.label)).alias("n_classes"),
        F.sum(F.when(roles.is_labeled(), F.col("n"))).alias("n_labeled"),
        F.sum("usable").alias("n_complete"),
    ]
    overall = counts.agg(*aggregates).withColumn(subset_col, F.lit("all"))
    return (
        counts.groupBy(subset_col)
        .agg(*aggregates)
        .unionByName(overall)
        .fillna(0, ["n_samples", "n_labeled", "n_complete"])
    )


def class_distribution(df: DataFrame, label: str, subset_col: str) -> DataFrame:
    """Compute each class's count and percentage per value of ``subset_col``, plus ``all`` rows for the whole table."""
    counts = (
        df.where(column(label).isNotNull())
        .groupBy(subset_col, column(label))
        .count()
        .groupingSets(
            [[subset_col, column(label)], [column(label)]], subset_col, column(label)
        )
        .agg(F.sum("count").alias("n_samples"), F.grouping(subset_col).alias("_whole"))
    )
    pct = (
        100
        * F.col("n_samples")
        / F.sum("n_samples").over(Window.partitionBy("_whole", subset_col))
    )
    subset_name = F.when(F.col("_whole") == 1, "all").otherwise(F.col(subset_col))
    return counts.select(
        subset_name.alias(subset_col), column(label), "n_samples", pct.alias("pct")
    )


def class_feature_stats(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Compute the row count of each class and the per-class count, mean, min and max of each feature."""
    stats = [
        F.struct(
            F.lit(name).alias("feature"),
            F.count("*").alias("n_samples"),
            F.count(measured(name)).alias("n_values"),
            F.avg(measured(name)).alias("mean_value"),
            F.min(measured(name)).alias("min_value"),
            F.max(measured(name)).alias("max_value"),
        )
        for name in features
    ]
    per_class = (
        df.where(column(label).isNotNull())
        .groupBy(column(label))
        .agg(F.array(*stats).alias("_stats"))
    )
    return per_class.select(column(label), F.inline("_stats"))


def round_stats(stats: DataFrame, digits: int = 1) -> DataFrame:
    """Round the output of ``class_feature_stats`` for display, using half-to-even rounding."""
    return stats.withColumns(
        {
            name: F.bround(name, digits)
            for name in ("mean_value", "min_value", "max_value")
        }
    )


def missing_counts(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count null and NaN values per feature, plus a ``total`` row across all features."""
    counts = [
        (
            name,
            F.count("*"),
            F.count_if(column(name).isNull()),
            F.count_if(F.isnan(column(name))),
        )
        for name in features
    ]
    _, *counts_by_type = zip(*counts)
    rows = [
        F.struct(
            F.lit(name).alias("feature"),
            n_cells.alias("n_cells"),
            n_null.alias("n_null"),
            n_nan.alias("n_nan"),
        )
        for name, n_cells, n_null, n_nan in [
            *counts,
            ("total", *map(total, counts_by_type)),
        ]
    ]
    long_df = df.agg(F.array(*rows).alias("_rows")).select(F.inline("_rows"))
    return long_df.withColumn("n_missing", F.col("n_null") + F.col("n_nan"))


def describe(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each feature."""
    moments = [
        F.struct(F.lit(name).alias("feature"), *_summary_aggregates(measured(name)))
        for name in features
    ]
    cumulative_counts = cumulative_value_counts(
        unpivot_features(df, features), ["feature"], "value"
    )
    return (
        df.agg(F.array(*moments).alias("_moments"))
        .select(F.inline("_moments"))
        .join(
            exact_quantiles(cumulative_counts, ["feature"], "value", QUARTILES),
            "feature",
            "left",
        )
        .select(*_SUMMARY_COLUMNS)
    )


def describe_approximately(long_df: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Compute the ``describe`` summary of ``(feature, value)`` rows in one pass, with quartiles within ``rank_error``."""
    quartiles = F.percentile_approx(
        "value", list(QUARTILES.values()), round(1 / rank_error)
    )
    quartile_cols = [
        quartiles[position].alias(name) for position, name in enumerate(QUARTILES)
    ]
    return (
        long_df.groupBy("feature")
        .agg(*_summary_aggregates(F.col("value")), *quartile_cols)
        .select(*_SUMMARY_COLUMNS)
    )


def anova_f_scores(long_df: DataFrame, label: str) -> DataFrame:
    """Compute the one-way ANOVA F-score of each feature from ``(feature, value, label)`` rows.

    The score is null if there are fewer than two classes or no within-class variance. Everything after the first
    aggregation operates on one row per feature and class.
    """
    per_class = (
        long_df.where(column(label).isNotNull())
        .groupBy("feature", column(label))
        .agg(
            F.count("*").alias("n"),
            F.avg("value").alias("mean"),
            F.var_pop("value").alias("variance"),
            (F.min("value") < F.max("value")).alias("varies"),
        )
    )
    n = F.col("n")
    mean = F.col("mean")
    feature_window = Window.partitionBy("feature")
    centered = per_class.withColumn(
        "offset",
        mean - F.sum(n * mean).over(feature_window) / F.sum(n).over(feature_window),
    )
    mean_square_between = F.try_divide(
        F.sum(n * F.col("offset") ** 2), F.count("*") - 1
    )
    mean_square_within = F.try_divide(
        F.sum(n * F.col("variance")), F.sum(n) - F.count("*")
    )
    return centered.groupBy("feature").agg(
        F.sum(n).alias("n_values"),
        F.count("*").alias("n_classes"),
        F.when(
            F.bool_or("varies"), F.try_divide(mean_square_between, mean_square_within)
        ).alias("f_score"),
    )


_SUMMARY_COLUMNS = (
    "feature",
    "n_values",
    "mean_value",
    "std_value",
    "min_value",
    *QUARTILES,
    "max_value",
)


def _summary_aggregates(value: Column) -> list[Column]:
    return [
        F.count(value).alias("n_values"),
        F.avg(value).alias("mean_value"),
        F.stddev_samp(value).alias("std_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    ]
