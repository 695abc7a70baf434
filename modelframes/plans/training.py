"""Train or import a model, record the run and save the model under the run ID."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelframes.functions.columns import column
from modelframes.models.base import ModelFamily, Params
from modelframes.models.catalog import RANDOM_FOREST
from modelframes.models.external import OutsideClassifier, Predictor
from modelframes.models.prepared import PreparedClassifier
from modelframes.models.training_set import TrainingSet
from modelframes.operators.profiling import class_distribution
from modelframes.operators.splitting import random_split
from modelframes.roles import Roles
from modelframes.session import run_concurrently, union_all
from modelframes.sources.labeled import LabeledTable
from modelframes.sources.model_store import get_input_example, save_model
from modelframes.sources.output import OutputFolder
from modelframes.sources.run_records import Run, record_runs


@dataclass(frozen=True)
class TrainingResult:
    """The recorded run and the ID, label and ``split`` of each row used. Test rows also have a ``prediction``."""

    run: Run
    rows: DataFrame


def fit_and_save(
    train_df: DataFrame,
    roles: Roles,
    family: ModelFamily,
    output_path: str,
    params: Params | None = None,
    experiment: str = "training",
) -> Run:
    """Fit a model of the given family on all usable rows, with no holdout. Commits ``runs`` and ``models/<run_id>``."""
    training_set = TrainingSet.of(train_df, roles)
    run = Run(
        experiment,
        family.name,
        {**family.defaults, **(params or {})},
        {"training_samples": training_set.n_rows},
        family.name,
    )
    with OutputFolder(train_df.sparkSession, output_path).commit() as commit:
        save_model(
            commit,
            run.run_id,
            family.fit(training_set, params),
            get_input_example(train_df, roles),
        )
        record_runs(commit, [run])
    return run


def save_external_model(
    spark: SparkSession,
    model: Predictor,
    features: Sequence[str],
    output_path: str,
    classes: Mapping[int, str | None] | None = None,
    metrics: Mapping[str, float] | None = None,
    experiment: str = "outside-models",
) -> Run:
    """Save an externally trained model under a new run, so it can be registered or referenced by run ID.

    The model receives batches with the ``features`` columns. Externally computed ``metrics`` are logged so that the
    promotion gate can evaluate the model. Commits ``runs`` and ``models/<run_id>``.
    """
    classifier = OutsideClassifier.of(model, features, classes)
    run = Run(
        experiment,
        type(model).__name__,
        {"artifact_bytes": len(classifier.artifact)},
        metrics or {},
        "Outside",
    )
    with OutputFolder(spark, output_path).commit() as commit:
        save_model(commit, run.run_id, classifier, [])
        record_runs(commit, [run])
    return run


def fit_with_preprocessing(
    table: LabeledTable,
    family: ModelFamily,
    output_path: str,
    impute: str = "mean",
    scale: str = "standard",
    params: Params | None = None,
    experiment: str = "training",
) -> Run:
    """Fit an imputer, scaler and classifier on all labeled rows of a raw table, including those with missing values.

    Commits ``runs`` and ``models/<run_id>``, a single model containing all three stages and the class names.
    """
    df, roles = table.rows, table.named_roles()
    model = PreparedClassifier.fit(df, roles, family, params, impute, scale)
    run_params = {**family.defaults, **(params or {}), "impute": impute, "scale": scale}
    metrics = {"training_samples": df.where(roles.is_labeled()).count()}
    run = Run(experiment, family.name, run_params, metrics, family.name)
    with OutputFolder(df.sparkSession, output_path).commit() as commit:
        save_model(commit, run.run_id, model, get_input_example(df, roles))
        record_runs(commit, [run])
    return run


def train_and_log(
    df: DataFrame,
    roles: Roles,
    output_path: str,
    n_trees: int = 100,
    max_depth: int | None = None,
    seed: int = 42,
    test_size: float = 0.2,
    experiment: str = "training",
) -> TrainingResult:
    """Fit a random forest on a random train/test split and measure its accuracy on the holdout.

    Commits ``class_counts`` (CSV), ``holdout_predictions``, ``runs`` and ``models/<run_id>``.
    """
    folder = OutputFolder(df.sparkSession, output_path)
    split_df = random_split(df.where(roles.is_usable()), roles.id, test_size, seed)
    train_df = split_df.where("split = 'train'")
    test_df = split_df.where("split = 'test'")
    output_cols = [column(roles.id), column(roles.label), "split"]

    params = {"n_estimators": n_trees, "max_depth": max_depth}
    training_set = TrainingSet.of(train_df, roles, seed)
    model = RANDOM_FOREST.fit(training_set, params)

    with folder.commit() as commit:
        predictions = commit.table(
            "holdout_predictions",
            model.transform(test_df).select(*output_cols, "prediction"),
        )
        n_test, n_correct = predictions.agg(
            F.count("*"), F.count_if(F.col("prediction") == column(roles.label))
        ).first()
        metrics = {
            "accuracy": n_correct / n_test,
            "total_samples": training_set.n_rows + n_test,
            "training_samples": training_set.n_rows,
            "test_samples": n_test,
        }
        run = Run(
            experiment,
            RANDOM_FOREST.name,
            {**params, "seed": seed, "test_size": test_size},
            metrics,
            RANDOM_FOREST.name,
        )
        run_concurrently(
            folder.spark,
            [
                lambda: commit.csv(
                    "class_counts", class_distribution(split_df, roles.label, "split")
                ),
                lambda: record_runs(commit, [run]),
                lambda: save_model(
                    commit, run.run_id, model, get_input_example(train_df, roles)
                ),
            ],
        )
    return TrainingResult(
        run,
        union_all(
            [folder.latest("holdout_predictions"), train_df.select(*output_cols)]
        ),
    )
