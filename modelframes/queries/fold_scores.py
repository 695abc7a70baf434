"""Queries over the stored fold scores of cross-validation and hyperparameter search runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelframes.operators import fold_scores
from modelframes.queries.shared import replace_nans_sql
from modelframes.session import materialize
from modelframes.sources.tables import read_table

_SCORES_CTE = f"""
    scores AS (SELECT {replace_nans_sql("train_score", "test_score")} FROM fold_scores),
    candidates AS (
        SELECT run_id, candidate_no, count(*) AS n_folds,
            CASE WHEN count(test_score) = count(*) THEN round(avg(test_score), 12) END AS mean_score,
            CASE WHEN count(test_score) = count(*) THEN round(stddev_pop(test_score), 12) END AS std_score
        FROM scores WHERE run_kind = 'search' AND metric_name = 'accuracy' GROUP BY run_id, candidate_no)"""


def _read_fold_scores(spark: SparkSession, data_dir: str, run_kind: str) -> DataFrame:
    return read_table(spark, data_dir, "fold_scores").where(
        F.col("run_kind") == run_kind
    )


def _materialize_candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize candidate scores, since the means are compared and recomputing them could round differently."""
    return materialize(
        fold_scores.candidate_scores(_read_fold_scores(spark, data_dir, "search"))
    )


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and range of scores per cross-validation run and metric."""
    return fold_scores.summarize(_read_fold_scores(spark, data_dir, "cv"))


CV_SUMMARY_SQL = f"""
    WITH {_SCORES_CTE}
    SELECT run_id, metric_name, count(*) AS n_folds, count(test_score) AS n_scored, avg(test_score) AS test_mean,
        round(stddev_pop(test_score), 12) AS test_std, min(test_score) AS test_min, max(test_score) AS test_max,
        avg(train_score) AS train_mean, round(stddev_pop(train_score), 12) AS train_std
    FROM scores WHERE run_kind = 'cv' GROUP BY ALL"""


def overfitting_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the train-test accuracy gap per fold and run, classify its severity and flag each run's best fold."""
    return fold_scores.overfitting(
        fold_scores.fold_accuracies(_read_fold_scores(spark, data_dir, "cv"))
    )


OVERFITTING_GAP_SQL = f"""
    WITH {_SCORES_CTE}
    SELECT run_id, candidate_no, fold, train_score AS train_accuracy, test_score AS test_accuracy,
        round(train_score - test_score, 12) AS gap,
        round(avg(train_score) OVER candidate - avg(test_score) OVER candidate, 12) AS overfitting_gap,
        CASE WHEN overfitting_gap < 0.05 THEN 'good' WHEN overfitting_gap < 0.10 THEN 'mild'
            ELSE 'significant' END AS verdict,
        row_number() OVER (candidate ORDER BY test_score DESC, fold) = 1 AS is_best_fold
    FROM scores WHERE run_kind = 'cv' AND metric_name = 'accuracy' AND train_score + test_score IS NOT NULL
    WINDOW candidate AS (PARTITION BY run_id, candidate_no)"""


def best_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cross-validation run's best fold by test accuracy, with the run's overfitting severity."""
    return fold_scores.best_folds(
        fold_scores.fold_accuracies(_read_fold_scores(spark, data_dir, "cv"))
    )


BEST_FOLDS_SQL = f"""
    SELECT run_id, candidate_no, fold AS best_fold, test_accuracy AS best_accuracy, overfitting_gap, verdict
    FROM ({OVERFITTING_GAP_SQL}) WHERE is_best_fold"""


def fold_score_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the fold scores of each cross-validation run and metric."""
    return fold_scores.score_boxes(_read_fold_scores(spark, data_dir, "cv"))


FOLD_SCORE_BOXPLOT_SQL = f"""
    WITH {_SCORES_CTE},
    boxes AS (
        SELECT run_id, metric_name, count(*) AS n_scores, quantile_cont(test_score, 0.25) AS q1,
            median(test_score) AS median_score, quantile_cont(test_score, 0.75) AS q3,
            q1 - 1.5 * (q3 - q1) - 1e-12 AS low, q3 + 1.5 * (q3 - q1) + 1e-12 AS high,
                list(test_score ORDER BY test_score) AS sorted
        FROM scores WHERE run_kind = 'cv' AND test_score IS NOT NULL GROUP BY run_id, metric_name)
    SELECT run_id, metric_name, n_scores, q1, median_score, q3,
        least(list_min([s FOR s IN sorted IF s BETWEEN low AND high]), q1) AS whisker_low,
        greatest(list_max([s FOR s IN sorted IF s BETWEEN low AND high]), q3) AS whisker_high,
        [s FOR s IN sorted IF s NOT BETWEEN low AND high] AS outliers
    FROM boxes"""


def rank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidates of each search run by mean score, with failed candidates last."""
    return fold_scores.rank_candidates(_materialize_candidate_scores(spark, data_dir))


CANDIDATE_RANKS_SQL = f"""
    WITH {_SCORES_CTE}
    SELECT *, (rank() OVER (PARTITION BY run_id ORDER BY mean_score DESC NULLS LAST))::INT AS score_rank,
        mean_score IS NOT NULL
            AND row_number() OVER (PARTITION BY run_id ORDER BY mean_score DESC NULLS LAST, candidate_no) = 1 AS is_best
    FROM candidates"""


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin histogram of candidate mean scores for each search run."""
    return fold_scores.score_histogram(_materialize_candidate_scores(spark, data_dir))


SCORE_HISTOGRAM_SQL = f"""
    WITH {_SCORES_CTE},
    ranges AS (
        SELECT run_id, list(mean_score) AS listed,
            CASE WHEN count(DISTINCT mean_score) = 1 THEN 0.5 ELSE 0 END AS padding,
            min(mean_score) - padding AS low, max(mean_score) + padding AS high
        FROM candidates WHERE mean_score IS NOT NULL GROUP BY run_id)
    SELECT run_id, bin_no, low + (high - low) * (bin_no - 1) / 20 AS bin_low,
        low + (high - low) * bin_no / 20 AS bin_high,
        len([s FOR s IN listed
            IF least(1 + floor(round(20 * (s - low) / (high - low), 6)), 20) = bin_no]) AS n_candidates
    FROM (SELECT *, unnest(range(1, 21))::INT AS bin_no FROM ranges)"""
