"""Model selection queries: comparison, cross-validation and hyperparameter tuning on the specimens table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelframes.models.catalog import (
    DECISION_TREE,
    KNN,
    LOGISTIC_REGRESSION,
    NAIVE_BAYES,
)
from modelframes.models.training_set import TrainingSet
from modelframes.operators import evaluation, fold_scores
from modelframes.operators.splitting import round_robin_folds, stratified_kfold
from modelframes.plans import comparison, cross_validation, tuning
from modelframes.plans.tuning import SearchPlan
from modelframes.queries.shared import (
    CLEAN_SPECIMENS_CTE,
    naive_bayes_sql,
    overall_scores_sql,
    read_usable_specimens,
)
from modelframes.session import (
    new_scratch_path,
    create_local_df,
    repartition_small_scan,
    union_all,
)
from modelframes.sources.output import OutputFolder
from modelframes.sources.tables import FEATURES, SPECIMEN_ROLES, read_table

_OVERFITTING_SCHEMA = """model_name string, specimen_id bigint,
    train_accuracy double, train_f1_macro double, test_accuracy double, gap double"""


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all eight model families on one stratified split.

    Returns holdout metrics and cross-validated accuracy, and identifies the best model.
    """
    specimens = read_table(spark, data_dir, "specimens")
    species = read_table(spark, data_dir, "species")
    return comparison.compare_models(
        specimens, SPECIMEN_ROLES, species, new_scratch_path(spark, "comparison")
    ).drop("run_id")


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return k-fold and stratified k-fold scores and overfitting gaps for random forest, linear SVM and KNN."""
    specimens = read_table(spark, data_dir, "specimens")
    output_path = new_scratch_path(spark, "cross-validation")
    models = "RandomForest", "SVM_Linear", "KNN"
    summary = cross_validation.cross_validate_models(
        specimens, SPECIMEN_ROLES, output_path, models
    )
    return summary.drop("run_id", "cv_time")


def cv_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate naive Bayes with all four strategies to show how the choice affects the estimate."""
    specimens = read_table(spark, data_dir, "specimens")
    output_path = new_scratch_path(spark, "cross-validation")
    summary = cross_validation.cross_validate_models(
        specimens,
        SPECIMEN_ROLES,
        output_path,
        [NAIVE_BAYES],
        cross_validation.STRATEGIES,
    )
    return summary.select(
        "model_name",
        "cv_strategy",
        "accuracy_mean",
        "accuracy_std",
        "f1_mean",
        "f1_std",
        "overfitting_gap",
        "cv_time",
    )


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decision tree train and test scores for each of five shuffled stratified folds."""
    training_set = cross_validation.in_folds(
        read_table(spark, data_dir, "specimens"), SPECIMEN_ROLES, "StratifiedKFold"
    )
    return fold_scores.from_confusion(
        DECISION_TREE.cross_validate(training_set, with_train=True)
    ).drop("candidate_no")


def _assign_round_robin_folds(specimens: DataFrame) -> DataFrame:
    return round_robin_folds(
        specimens.select("specimen_id", *FEATURES, "class_label"),
        "specimen_id",
        "class_label",
    )


def cross_validate_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return naive Bayes train and test scores for each of five folds, assigned round-robin by class and ID."""
    training_set = TrainingSet.of(
        _assign_round_robin_folds(read_usable_specimens(spark, data_dir)),
        SPECIMEN_ROLES,
        n_folds=5,
    )
    scores = evaluation.overall_scores(
        NAIVE_BAYES.cross_validate(training_set, with_train=True), ["fold", "split"]
    )
    return scores.drop(*evaluation.WEIGHTED_SCORES)


NAIVE_BAYES_FOLD_SCORES_SQL = f"""
    WITH {CLEAN_SPECIMENS_CTE},
    cases AS (
        SELECT *, CASE WHEN fit = own_fold THEN 'test' ELSE 'train' END AS split
        FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS fit
              FROM (SELECT *, (row_number() OVER (ORDER BY class_label, specimen_id) - 1) % 5 + 1 AS own_fold
                  FROM usable))),
    scored AS (
        SELECT fit AS fold, split, class_label AS actual, prediction
        FROM ({naive_bayes_sql("(FROM cases WHERE split = 'train')", "cases", "specimen_id, class_label, split")}))
    SELECT fold, split, n_samples, accuracy, precision_macro, recall_macro, f1_macro
    FROM ({overall_scores_sql("scored", "fold, split")})"""


def _load_full_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    return TrainingSet.of(
        repartition_small_scan(read_usable_specimens(spark, data_dir), "specimen_id"),
        SPECIMEN_ROLES,
    )


def _add_correct_flag(predictions: DataFrame) -> DataFrame:
    renamed = predictions.withColumnsRenamed(
        {"id": "specimen_id", "actual": "class_label"}
    )
    return renamed.withColumn(
        "correct", F.col("prediction").eqNullSafe(F.col("class_label"))
    )


def leave_one_out_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leave-one-out naive Bayes prediction for each specimen, without refitting per row."""
    predictions = _add_correct_flag(
        NAIVE_BAYES.leave_one_out(_load_full_training_set(spark, data_dir))
    )
    return predictions.select(
        "specimen_id",
        "class_label",
        "prediction",
        evaluation.confidence().alias("confidence"),
        "correct",
    )


def leave_one_out_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each specimen's class from its five nearest neighbours, excluding the specimen itself."""
    predictions = _add_correct_flag(
        KNN.leave_one_out(_load_full_training_set(spark, data_dir))
    )
    return predictions.select(
        "specimen_id",
        "class_label",
        F.col("neighbors.id").alias("neighbor_ids"),
        "prediction",
        "correct",
    )


def leave_one_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leave-one-out scores for naive Bayes and KNN, the two families that support it at any table size."""
    training_set = _load_full_training_set(spark, data_dir)
    predictions = union_all(
        family.leave_one_out(training_set).select(
            F.lit(family.name).alias("model_name"), "actual", "prediction"
        )
        for family in (NAIVE_BAYES, KNN)
    )
    return evaluation.overall_scores(
        evaluation.confusion_cells(predictions, ["model_name"]), ["model_name"]
    )


def leave_one_out_overfitting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test scores and the accuracy gap per leave-one-out fold for KNN and naive Bayes."""
    specimens = read_usable_specimens(spark, data_dir)
    output_folder = OutputFolder(spark, new_scratch_path(spark, "cross-validation"))
    if len(specimens.take(2)) < 2:
        return create_local_df(spark, [], _OVERFITTING_SCHEMA)
    models = KNN, NAIVE_BAYES
    summary = cross_validation.cross_validate_models(
        specimens, SPECIMEN_ROLES, output_folder.root, models, ["LeaveOneOut"]
    )

    def pivot_score(split: str, metric: str) -> Column:
        return F.max(
            F.when(F.col("metric_name") == metric, F.col(f"{split}_score"))
        ).alias(f"{split}_{metric}")

    return (
        output_folder.latest("fold_scores")
        .join(summary.select("run_id", "model_name"), "run_id")
        .groupBy("model_name", F.col("left_out_id").alias("specimen_id"))
        .agg(
            pivot_score("train", "accuracy"),
            pivot_score("train", "f1_macro"),
            pivot_score("test", "accuracy"),
        )
        .withColumn("gap", F.col("train_accuracy") - F.col("test_accuracy"))
    )


def _run_tuning(spark: SparkSession, data_dir: str, plan: SearchPlan) -> tuning.Tuning:
    return tuning.tune_models(
        read_table(spark, data_dir, "specimens"),
        SPECIMEN_ROLES,
        new_scratch_path(spark, "tuning"),
        plan,
    )


def tune_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a decision tree and KNN by random search (20 draws each) and score the best of each on a holdout set."""
    plan = SearchPlan(["DecisionTree", "KNN"], "random", n_draws=20, n_folds=3)
    return _run_tuning(spark, data_dir, plan).winners.drop("run_id", "tuning_time")


def tune_all_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full grid search and a 50-draw random search for all seven tunable model families.

    Returns the best model from each of the 14 searches, scored on a holdout set.
    """
    return _run_tuning(spark, data_dir, SearchPlan()).winners.drop(
        "run_id", "candidate_scores", "tuning_time"
    )


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank all 192 decision tree grid candidates using five-fold cross-validation."""
    return _run_tuning(
        spark, data_dir, SearchPlan(["DecisionTree"], "grid")
    ).candidates.drop("run_id")


def random_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank ten random draws of the RBF SVM's cost and kernel width using five-fold cross-validation."""
    return _run_tuning(
        spark, data_dir, SearchPlan(["SVM_RBF"], "random", n_draws=10)
    ).candidates.drop("run_id")


def evaluate_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the best grid search and random search models on cross-validation and holdout scores.

    Shows whether a full grid search is worth the extra cost.
    """
    best_models = _run_tuning(
        spark, data_dir, SearchPlan(["SVM_Linear", "DecisionTree"], "both")
    ).winners
    return best_models.select(
        "model_name",
        "search_type",
        "best_params",
        "cv_score",
        "test_accuracy",
        "test_f1_macro",
        "is_best",
    )


def grid_search_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the 24 distinct KNN parameter combinations on five round-robin folds of the training set.

    All candidates share a single neighbour search.
    """
    grid = {
        "n_neighbors": KNN.grid["n_neighbors"],
        "weights": KNN.grid["weights"],
        "metric": ("euclidean", "manhattan"),
    }
    train = _assign_round_robin_folds(read_usable_specimens(spark, data_dir, "train"))
    test = read_usable_specimens(spark, data_dir, "test")
    plan = SearchPlan([replace(KNN, grid=grid)], "grid")
    candidates = tuning.tune_on_split(
        train, test, SPECIMEN_ROLES, new_scratch_path(spark, "tuning"), plan
    ).candidates
    parsed = candidates.withColumn(
        "params",
        F.from_json("params", "n_neighbors int, weights string, metric string"),
    )
    return parsed.select("params.*", "mean_score", "std_score", "score_rank")


def grid_search_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search regularization for linear SVM and logistic regression, with test scores for the best of each."""
    train = stratified_kfold(
        read_usable_specimens(spark, data_dir, "train"), "specimen_id", "class_label"
    )
    logistic = replace(
        LOGISTIC_REGRESSION,
        grid={name: LOGISTIC_REGRESSION.grid[name] for name in ("C", "penalty")},
    )
    test = read_usable_specimens(spark, data_dir, "test")
    plan = SearchPlan(["SVM_Linear", logistic], "grid")
    result = tuning.tune_on_split(
        train, test, SPECIMEN_ROLES, new_scratch_path(spark, "tuning"), plan
    )
    params = F.from_json("params", "penalty string, C double")
    return result.candidates.join(
        result.winners.select("run_id", "test_accuracy", "test_f1_macro"), "run_id"
    ).select(
        "model_name",
        F.coalesce(params["penalty"], F.lit("l2")).alias("penalty"),
        params["C"].alias("c"),
        "fold_accuracies",
        "mean_score",
        "std_score",
        "score_rank",
        "is_best",
        *[
            F.when(F.col("is_best"), F.col(name)).alias(name)
            for name in ("test_accuracy", "test_f1_macro")
        ],
    )
