"""Reproducible sampling, train/test split and fold assignment queries on the specimens table, all with seed 42."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelframes.operators import splitting
from modelframes.plans.exports import export_sample
from modelframes.session import new_scratch_path
from modelframes.sources.tables import (
    FEATURE_HEADERS,
    FEATURES,
    SPECIMEN_ROLES,
    read_table,
)


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five random specimens with their class labels as a data preview."""
    sample = splitting.sample_rows(
        SPECIMEN_ROLES.clean(read_table(spark, data_dir, "specimens")), "specimen_id", 5
    )
    return sample.select("sample_no", "specimen_id", *FEATURES, "class_label")


def export_sample_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ten random specimens to a CSV file for model testing and read the file back."""
    specimens = read_table(spark, data_dir, "specimens")
    sample = export_sample(
        specimens,
        "specimen_id",
        FEATURE_HEADERS,
        new_scratch_path(spark, "sample"),
        n_rows=10,
    )
    return sample.withColumn("population", F.lit(specimens.count()).cast("bigint"))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign exactly 20% of the specimens, rounded up, to the test set."""
    split = splitting.random_split(
        read_table(spark, data_dir, "specimens"), "specimen_id"
    )
    return split.select("specimen_id", "class_label", "split", "n_train", "n_test")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign 20% of the labeled specimens to the test set, preserving class proportions."""
    split = splitting.stratified_split(
        read_table(spark, data_dir, "specimens"), "specimen_id", "class_label"
    )
    return split.select(
        "specimen_id", "class_label", "split", "class_size", "class_test_size"
    )


def kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each specimen to one of five shuffled folds of equal size."""
    return splitting.kfold(
        read_table(spark, data_dir, "specimens").select("specimen_id"), "specimen_id"
    )


def stratified_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labeled specimen to one of five stratified folds, once in ID order and once shuffled."""
    labels = read_table(spark, data_dir, "specimens").select(
        "specimen_id", "class_label"
    )
    ordered_folds = splitting.stratified_kfold(
        labels, "specimen_id", "class_label", seed=None, name="ordered_fold"
    )
    return splitting.stratified_kfold(
        ordered_folds, "specimen_id", "class_label", name="shuffled_fold"
    )


def shuffle_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate five independent 80/20 train/test splits. Test sets may overlap."""
    splits = splitting.shuffle_split(
        read_table(spark, data_dir, "specimens"), "specimen_id"
    )
    return splits.select("split_no", "specimen_id", "split", "n_test")
