"""Classification metrics for any number of models, folds or batches at once.

Predictions are scanned once, into confusion cells ``(*by, actual, prediction, n)``. Every metric derives from those.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelframes.functions.columns import column, invert_order, measured, ratio_or_zero
from modelframes.operators.relational import with_class_names

CLASS_SCORES = ("precision_score", "recall_score", "f1_score")
MACRO_SCORES = ("precision_macro", "recall_macro", "f1_macro")
WEIGHTED_SCORES = ("precision_weighted", "recall_weighted", "f1_weighted")


def deduplicate_predictions(prediction_log: DataFrame) -> DataFrame:
    """One row per sample and arm. Copies agree in the model name too, and as a key it keeps the aggregate hashed."""
    return prediction_log.dropDuplicates(["sample_id", "arm", "model_name"])


def get_latest_labels(ground_truth: DataFrame) -> DataFrame:
    """Each sample's ``actual`` class and its ``labeled_at``: the latest non-null label, the lowest on ties."""
    report = F.struct("labeled_at", invert_order(F.col("class_label")).alias("label"))
    latest = (
        ground_truth.where(F.col("class_label").isNotNull())
        .groupBy("sample_id")
        .agg(F.max(report).alias("last"))
    )
    return latest.select(
        "sample_id",
        invert_order(F.col("last.label")).alias("actual"),
        "last.labeled_at",
    )


def attach_labels(predictions: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Add ``actual`` and ``labeled_at`` to predictions that are free of copies, keeping those without a label."""
    return predictions.join(get_latest_labels(ground_truth), "sample_id", "left")


def labeled_predictions(
    prediction_log: DataFrame, ground_truth: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """One row per sample and arm, with these columns of the log and the sample's ``actual`` class if it has one.

    Copies are dropped by grouping on the sample alone, whose set holds one row per arm. The join then finds the log
    partitioned by its key already, so the log is shuffled once instead of twice.
    """
    per_sample = prediction_log.groupBy("sample_id").agg(
        F.collect_set(F.struct("arm", *columns)).alias("_arms")
    )
    return attach_labels(per_sample, ground_truth).select(
        "sample_id", F.inline("_arms"), "actual", "labeled_at"
    )


def confusion_cells(
    df: DataFrame, by: Sequence[str] = (), actual: str = "actual"
) -> DataFrame:
    """Count the rows that have both a true class and a ``prediction``."""
    checked = df.where(column(actual).isNotNull() & F.col("prediction").isNotNull())
    return checked.groupBy(*by, column(actual).alias("actual"), "prediction").agg(
        F.count("*").alias("n")
    )


def confusion_matrix(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The square matrix over the classes that a group has as truth or prediction, empty cells included."""
    seen = cells.groupBy(*by).agg(
        F.array_union(F.collect_set("actual"), F.collect_set("prediction")).alias(
            "classes"
        )
    )
    empty = (
        seen.withColumn("actual", F.explode("classes"))
        .select(*by, "actual", F.explode("classes").alias("prediction"))
        .withColumn("n", F.lit(0))
    )
    return (
        cells.unionByName(empty)
        .groupBy(*by, "actual", F.col("prediction").alias("predicted"))
        .agg(F.sum("n").alias("n_samples"))
    )


def accuracy(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per group: ``n_samples``, ``n_right`` and their ratio. For when no other score is needed."""
    right = F.when(F.col("actual") == F.col("prediction"), F.col("n")).otherwise(0)
    counts = cells.groupBy(*by).agg(
        F.sum("n").alias("n_samples"), F.sum(right).alias("n_right")
    )
    return counts.withColumn("accuracy", F.try_divide("n_right", "n_samples"))


def class_scores(
    cells: DataFrame,
    by: Sequence[str] = (),
    carry: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Per ``class_label``: ``support``, ``n_predicted``, ``n_right``, precision, recall and F1, where 0/0 is 0.

    ``carry`` maps further columns of the cells to an aggregate, such as ``F.sum``, that is taken by true class.
    Cells that lack a truth or a prediction count for these only.
    """
    as_truth = F.col("as_truth")
    n = F.when(
        F.col("actual").isNotNull() & F.col("prediction").isNotNull(), F.col("n")
    )

    def count(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, n)), F.lit(0))

    counts = (
        cells.withColumn("as_truth", F.explode(F.lit([True, False])))
        .groupBy(
            *by,
            F.when(as_truth, F.col("actual"))
            .otherwise(F.col("prediction"))
            .alias("class_label"),
        )
        .agg(
            count(as_truth).alias("support"),
            count(~as_truth).alias("n_predicted"),
            count(as_truth & (F.col("actual") == F.col("prediction"))).alias("n_right"),
            *[
                merge(F.when(as_truth, F.col(name))).alias(name)
                for name, merge in (carry or {}).items()
            ],
        )
    )
    right = F.col("n_right")
    support = F.col("support")
    predicted = F.col("n_predicted")
    return counts.withColumns(
        {
            "precision_score": ratio_or_zero(right, predicted),
            "recall_score": ratio_or_zero(right, support),
            "f1_score": ratio_or_zero(2 * right, support + predicted),
        }
    )


def overall_scores(
    cells: DataFrame,
    by: Sequence[str] = (),
    carry: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Per group: ``n_samples``, ``accuracy``, and the macro and support-weighted means of the class scores."""
    support = F.col("support")
    occurs = support + F.col("n_predicted") > 0
    return (
        class_scores(cells, by, carry)
        .groupBy(*by)
        .agg(
            F.sum(support).alias("n_samples"),
            F.try_divide(F.sum("n_right"), F.sum(support)).alias("accuracy"),
            *[
                F.avg(F.when(occurs, F.col(score))).alias(name)
                for score, name in zip(CLASS_SCORES, MACRO_SCORES)
            ],
            *[
                F.try_divide(F.sum(F.col(score) * support), F.sum(support)).alias(name)
                for score, name in zip(CLASS_SCORES, WEIGHTED_SCORES)
            ],
            *[merge(F.col(name)).alias(name) for name, merge in (carry or {}).items()],
        )
    )


def weighted_scores(
    cells: DataFrame,
    by: Sequence[str] = (),
    carry: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Accuracy and the support-weighted scores, under the names that the monitoring log uses."""
    scores = overall_scores(cells, by, carry).drop(*MACRO_SCORES)
    return scores.withColumnsRenamed(dict(zip(WEIGHTED_SCORES, CLASS_SCORES)))


def classification_report(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One ``entry`` per class, then ``accuracy`` (in ``f1_score``), ``macro avg`` and ``weighted avg``."""

    def entry(name: str, scores: Sequence[str | None]) -> Column:
        values = [
            F.lit(None).cast("double") if score is None else F.col(score)
            for score in scores
        ]
        named = [value.alias(score) for value, score in zip(values, CLASS_SCORES)]
        return F.struct(
            F.lit(name).alias("entry"), *named, F.col("n_samples").alias("support")
        )

    summaries = F.array(
        entry("accuracy", [None, None, "accuracy"]),
        entry("macro avg", MACRO_SCORES),
        entry("weighted avg", WEIGHTED_SCORES),
    )
    classes = class_scores(cells, by).withColumn(
        "entry", F.col("class_label").cast("string")
    )
    return classes.select(*by, "entry", *CLASS_SCORES, "support").unionByName(
        overall_scores(cells, by).select(*by, F.inline(summaries))
    )


def with_report_class_names(report: DataFrame, classes: DataFrame) -> DataFrame:
    """Add ``class_name`` to the class rows of a classification report."""
    labeled = report.withColumn("_label", F.col("entry").try_cast("bigint"))
    return with_class_names(labeled, classes, "_label").drop("_label")


def prediction_distribution(
    predictions: DataFrame, by: Sequence[str], *also: Column
) -> DataFrame:
    """Count, percent and further aggregates of each predicted class per group. The window sees one row per class."""
    return (
        predictions.where(F.col("prediction").isNotNull())
        .groupBy(*by, "prediction")
        .agg(F.count("*").alias("n_predictions"), *also)
        .withColumn("batch_size", F.sum("n_predictions").over(Window.partitionBy(*by)))
        .withColumn("pct", 100 * F.col("n_predictions") / F.col("batch_size"))
    )


def confidence(probabilities: str = "probabilities") -> Column:
    """The largest probability that is neither null nor NaN."""
    return F.array_max(F.array_remove(probabilities, float("nan")))


def average_confidence(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group: the rows, those with a ``confidence``, and its mean."""
    return predictions.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.count("confidence").alias("n_with_confidence"),
        F.avg("confidence").alias("average_confidence"),
    )


def explode_probabilities(predictions: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per element of ``probabilities``, whose position from 0 is the ``class_label``."""
    long = predictions.select(
        *keep, F.posexplode("probabilities").alias("class_label", "probability")
    )
    return long.withColumns(
        {
            "class_label": F.col("class_label").cast("bigint"),
            "probability": measured("probability"),
        }
    )
