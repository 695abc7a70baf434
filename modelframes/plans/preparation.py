"""Data profiling and feature preprocessing for labeled tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from modelframes.operators.preprocessing import Preprocessor
from modelframes.operators.profiling import class_feature_stats, round_stats
from modelframes.operators.relational import with_class_names
from modelframes.roles import Roles
from modelframes.session import run_concurrently
from modelframes.sources.files import read_json_document
from modelframes.sources.output import OutputFolder


def profile_dataset(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    output: str,
    classes: DataFrame | None = None,
) -> DataFrame:
    """Compute statistics per class and feature. Commits ``profile`` and a CSV ``summary`` rounded to one decimal."""
    folder = OutputFolder(df.sparkSession, output)
    stats = class_feature_stats(df, features, label)
    with folder.commit() as commit:
        profile = commit.table(
            "profile",
            stats if classes is None else with_class_names(stats, classes, label),
        )
        commit.csv("summary", round_stats(profile, digits=1))
    return folder.latest("profile")


def prepare_features(
    train: DataFrame, test: DataFrame, roles: Roles, output: str, **options: str | int
) -> Preprocessor:
    """Fit a preprocessor on ``train`` only and apply it to both sets. ``options`` are passed to ``Preprocessor.fit``.

    Commits ``train``, ``test`` and ``preprocessor.json``.
    """
    preprocessor = Preprocessor.fit(train, roles.features, roles.label, **options)
    with OutputFolder(train.sparkSession, output).commit() as commit:
        commit.document("preprocessor.json", preprocessor.to_document())
        run_concurrently(
            commit.spark,
            [
                lambda: commit.table("train", preprocessor.transform(train)),
                lambda: commit.table("test", preprocessor.transform(test)),
            ],
        )
    return preprocessor


def load_preprocessor(spark: SparkSession, output: str) -> Preprocessor:
    """Load the latest fitted preprocessor from an output folder, to apply the same transformation to new data."""
    return Preprocessor.from_document(
        read_json_document(
            spark, OutputFolder(spark, output).latest_path("preprocessor.json")
        )
    )
