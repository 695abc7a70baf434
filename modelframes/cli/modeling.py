"""Commands for exploring labeled tables, training and releasing models, and inspecting the logged runs."""

from __future__ import annotations

from argparse import Namespace
from dataclasses import replace

from pyspark.sql import DataFrame

from modelframes.cli import arguments
from modelframes.cli.arguments import (
    AS_OF,
    CONFIDENCE,
    DAYS,
    MODEL_NAME,
    CommandRegistry,
    lookback_from_args,
    option,
)
from modelframes.models.catalog import FAMILIES
from modelframes.operators import profiling, runs
from modelframes.operators.preprocessing import IMPUTE_STRATEGIES, SCALING_METHODS
from modelframes.operators.splitting import stratified_split
from modelframes.plans import (
    comparison,
    cross_validation,
    exports,
    preparation,
    training,
    tuning,
    validation,
)
from modelframes.plans.release import (
    RELEASE_FAMILIES,
    Release,
    release_best_model,
    release_tuned_model,
)
from modelframes.session import create_local_df
from modelframes.sources.files import read_csv
from modelframes.sources.labeled import LabeledTable
from modelframes.sources.output import OutputFolder
from modelframes.sources.tables import FEATURE_HEADERS, SPECIMEN_ROLES
from modelframes.workspace import MONITORING, REGISTRY, Workspace

commands = CommandRegistry()

LABELED_INPUT = (
    option(
        "--input",
        "a labeled table: headered CSV if the path ends in .csv, else Parquet",
        required=True,
    ),
    option("--label", "the class column; else the last one"),
    option(
        "--id", "a unique column, which makes splits independent of the files' layout"
    ),
    option("--features", "the feature columns; else all other numeric ones", nargs="+"),
)
SEED = option("--seed", "seed of all random choices", type=int, default=42)
HOLDOUT = (
    option("--test-size", "share of the rows held out", type=float, default=0.2),
    SEED,
)
FOLDS = option("--folds", "number of folds", type=int, default=5)
MODELS = option("--models", f"some of {', '.join(FAMILIES)}", nargs="+")
RELEASE = (
    *LABELED_INPUT,
    *HOLDOUT,
    MODEL_NAME,
    option(
        "--name", "name of the release; repeating it resumes the release", required=True
    ),
    CONFIDENCE,
)


def _load_labeled_table(workspace: Workspace, args: Namespace) -> LabeledTable:
    spark = workspace.spark
    df = (
        read_csv(spark, args.input)
        if args.input.endswith(".csv")
        else spark.read.parquet(args.input)
    )
    if not args.features:
        df = df.withColumnsRenamed(
            {header: feature for feature, header in FEATURE_HEADERS.items()}
        )
    table = LabeledTable.of(df, args.label, args.features, args.id)
    species = workspace.table("species")
    return (
        table
        if table.roles.label != "class_label" or species.isEmpty()
        else replace(table, classes=species)
    )


def _split_train_test(
    rows: DataFrame, table: LabeledTable, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    split_df = stratified_split(
        rows, table.roles.id, table.roles.label, args.test_size, args.seed
    )
    train_df, test_df = (
        split_df.where(split_df["split"] == name) for name in ("train", "test")
    )
    helper_cols = ("split", "class_size", "class_test_size")
    return train_df.drop(*helper_cols), test_df.drop(*helper_cols)


def _build_release(workspace: Workspace, args: Namespace) -> Release:
    table = _load_labeled_table(workspace, args)
    train_df, test_df = _split_train_test(
        table.rows.where(table.roles.is_usable()), table, args
    )
    metadata = table.named_roles(), workspace.versions(), workspace.runs()
    return Release(
        args.name,
        args.model_name,
        train_df,
        test_df,
        *metadata,
        workspace.output(REGISTRY),
        args.confidence,
    )


@commands.taking(*LABELED_INPUT)
def explore(workspace: Workspace, args: Namespace) -> DataFrame:
    """Show the row count and each feature's mean and range per class."""
    table = _load_labeled_table(workspace, args)
    output = workspace.output("exploration")
    profile = preparation.profile_dataset(
        table.rows, table.roles.features, table.roles.label, output, table.classes
    )
    return profiling.round_stats(profile).orderBy("class_name", "feature")


@commands.taking(
    *LABELED_INPUT,
    option("--approximate", "take the quartiles in one pass", action="store_true"),
)
def describe(workspace: Workspace, args: Namespace) -> DataFrame:
    """Show summary statistics and the missing value count for each feature."""
    table = _load_labeled_table(workspace, args)
    df, features = table.rows, table.roles.features
    if args.approximate:
        summary = profiling.describe_approximately(
            profiling.unpivot_features(df, features)
        )
    else:
        summary = profiling.describe(df, features)
    return summary.join(
        profiling.missing_counts(df, features).select("feature", "n_missing"), "feature"
    )


@commands.taking(
    *LABELED_INPUT, option("--rows", "size of the sample", type=int, default=10), SEED
)
def sample(workspace: Workspace, args: Namespace) -> DataFrame:
    """Write a random sample of feature rows as CSV for testing models."""
    table = _load_labeled_table(workspace, args)
    headers = {name: FEATURE_HEADERS.get(name, name) for name in table.roles.features}
    return exports.export_sample(
        table.rows,
        table.roles.id,
        headers,
        workspace.output("samples"),
        args.rows,
        args.seed,
    )


@commands.taking(
    *LABELED_INPUT,
    *HOLDOUT,
    option(
        "--impute",
        "what fills missing values",
        choices=IMPUTE_STRATEGIES,
        default="mean",
    ),
    option("--degree", "highest degree of the polynomial terms", type=int, default=2),
    option(
        "--scale", "how terms are scaled", choices=SCALING_METHODS, default="standard"
    ),
    option("--keep", "number of terms kept", type=int, default=3),
)
def prepare(workspace: Workspace, args: Namespace) -> DataFrame:
    """Impute, expand, scale and select features, all fitted on the training rows only."""
    table = _load_labeled_table(workspace, args)
    output = workspace.output("features")
    params = {
        "strategy": args.impute,
        "degree": args.degree,
        "method": args.scale,
        "k": args.keep,
    }
    preparation.prepare_features(
        *_split_train_test(table.rows, table, args), table.roles, output, **params
    )
    return OutputFolder(workspace.spark, output).latest("train")


@commands.taking(
    *LABELED_INPUT,
    *HOLDOUT,
    option("--trees", "number of trees", type=int, default=100),
    option("--max-depth", "depth limit of the trees", type=int),
)
def train(workspace: Workspace, args: Namespace) -> DataFrame:
    """Train a random forest, evaluate it on a holdout set, log the run and save the model."""
    table = _load_labeled_table(workspace, args)
    output = workspace.output("training")
    run = training.train_and_log(
        table.rows,
        table.named_roles(),
        output,
        args.trees,
        args.max_depth,
        args.seed,
        args.test_size,
    ).run
    schema = (
        "run_id string, training_samples bigint, test_samples bigint, accuracy double"
    )
    return create_local_df(
        workspace.spark, [{"run_id": run.run_id, **run.metrics}], schema
    )


@commands.taking(
    *LABELED_INPUT,
    option(
        "--model",
        "the classifier family",
        choices=FAMILIES,
        default="LogisticRegression",
    ),
    option(
        "--impute",
        "what fills missing values",
        choices=IMPUTE_STRATEGIES,
        default="mean",
    ),
    option(
        "--scale",
        "how features are scaled",
        choices=SCALING_METHODS,
        default="standard",
    ),
)
def train_raw(workspace: Workspace, args: Namespace) -> DataFrame:
    """Train on data with missing values and string labels; bundle the imputer, scaler, classifier and class names."""
    table = _load_labeled_table(workspace, args)
    output = workspace.output("training")
    run = training.fit_with_preprocessing(
        table, FAMILIES[args.model], output, args.impute, args.scale
    )
    return create_local_df(
        workspace.spark,
        [{"run_id": run.run_id, **run.metrics}],
        "run_id string, training_samples long",
    )


@commands.taking(
    option(
        "--input", "a labeled table, CSV or Parquet; else the test set of the specimens"
    ),
    *LABELED_INPUT[1:],
    arguments.MODEL_FILTER,
    *arguments.COMPARISON_OPTIONS,
)
def validate_holdout(workspace: Workspace, args: Namespace) -> DataFrame:
    """Test each model's challenger against its champion on a stored holdout set instead of an uploaded file."""
    if args.input:
        table = _load_labeled_table(workspace, args)
        holdout = table.rows, table.roles
    else:
        holdout = (
            workspace.table("specimens").where("source_set = 'test'"),
            SPECIMEN_ROLES,
        )
    registry_args = workspace.versions(), workspace.runs(), workspace.output(REGISTRY)
    comparison_args = (
        args.champion,
        args.challenger,
        args.confidence,
        args.promote,
        args.model_name,
    )
    return validation.validate_on_holdout(*holdout, *registry_args, *comparison_args)


@commands.taking(*LABELED_INPUT, *HOLDOUT, MODELS, FOLDS)
def compare(workspace: Workspace, args: Namespace) -> DataFrame:
    """Fit classifier families on the same stratified split and report the best."""
    table = _load_labeled_table(workspace, args)
    output = workspace.output("comparison")
    return comparison.compare_models(
        table.rows,
        table.named_roles(),
        table.classes,
        output,
        args.models,
        args.test_size,
        args.seed,
        args.folds,
    )


@commands.taking(
    *LABELED_INPUT,
    MODELS,
    option(
        "--strategies",
        "ways of forming the folds",
        nargs="+",
        choices=cross_validation.STRATEGIES,
        default=cross_validation.DEFAULT_STRATEGIES,
    ),
    FOLDS,
    SEED,
    option(
        "--refit-each-row",
        "leave one out by one fit per row, which every family can",
        action="store_true",
    ),
)
def cross_validate(workspace: Workspace, args: Namespace) -> DataFrame:
    """Cross-validate classifier families under several fold strategies, and measure their overfitting."""
    table = _load_labeled_table(workspace, args)
    output = workspace.output("cross-validation")
    cv_args = args.models, args.strategies, args.folds, args.seed
    return cross_validation.cross_validate_models(
        table.rows,
        table.named_roles(),
        output,
        *cv_args,
        refit_each_row=args.refit_each_row,
    )


@commands.taking(
    *LABELED_INPUT,
    *HOLDOUT,
    MODELS,
    FOLDS,
    option(
        "--search-type",
        "whole grid, random draws from it, or both",
        choices=tuning.SEARCH_TYPES,
        default="both",
    ),
    option("--draws", "candidates of a random search", type=int, default=50),
)
def tune(workspace: Workspace, args: Namespace) -> DataFrame:
    """Tune hyperparameters with cross-validation, then refit the best candidates and compare them on a holdout set."""
    table = _load_labeled_table(workspace, args)
    plan = tuning.SearchPlan(
        args.models, args.search_type, args.draws, args.folds, args.seed
    )
    result = tuning.tune_models(
        table.rows,
        table.named_roles(),
        workspace.output("tuning"),
        plan,
        args.test_size,
    )
    return result.winners.drop("candidate_scores")


@commands.taking(*RELEASE, MODELS)
def release(workspace: Workspace, args: Namespace) -> DataFrame:
    """Register the best of several families in Staging, and promote it if it significantly outperforms Production."""
    return release_best_model(
        _build_release(workspace, args), args.models or RELEASE_FAMILIES, args.seed
    )


@commands.taking(*RELEASE, MODELS, FOLDS, AS_OF, DAYS)
def retune(workspace: Workspace, args: Namespace) -> DataFrame:
    """Run a grid search (random forest by default), release the best model like 'release', and check model health."""
    plan = tuning.SearchPlan(
        args.models or ["RandomForest"], "grid", n_folds=args.folds, seed=args.seed
    )
    log_df = workspace.performance_log()
    log_output = workspace.output(MONITORING)
    return release_tuned_model(
        _build_release(workspace, args),
        log_df,
        lookback_from_args(args),
        plan,
        log_output,
    )


_LEADERBOARD_VIEWS = {
    "top": runs.top_models,
    "winners": runs.experiment_winners,
    "stats": runs.leaderboard_stats,
}


@commands.taking(
    option(
        "--view",
        "the best three, the awards, or statistics",
        choices=_LEADERBOARD_VIEWS,
        default="top",
    )
)
def leaderboard(workspace: Workspace, args: Namespace) -> DataFrame:
    """Compare the finished runs of each experiment."""
    return _LEADERBOARD_VIEWS[args.view](
        runs.leaderboard(workspace.runs(), workspace.run_metrics())
    )


@commands.taking(
    option("--facts", "merge into the long fact table instead", action="store_true")
)
def export_runs(workspace: Workspace, args: Namespace) -> DataFrame:
    """Write every run's parameters and final metrics as nested JSON."""
    run_tables = (workspace.runs(), workspace.run_metrics())
    output = workspace.output("exports")
    if args.facts:
        return exports.load_run_facts(*run_tables, output)
    return exports.export_run_results(*run_tables, output, source=workspace.root)
