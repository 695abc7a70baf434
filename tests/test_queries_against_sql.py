"""Check that each SQL-expressible query matches its DuckDB reference in rows, column names and types."""

from __future__ import annotations

import pytest

from modelframes.queries import (
    classifiers,
    evaluation,
    exports,
    fold_scores,
    monitoring,
    preprocessing,
    profiling,
    registry,
    runs,
    selection,
    serving,
    uploads,
)
from tests.support import assert_matches_sql

REFERENCE_SQL_BY_QUERY = {
    profiling.load_labeled_table: profiling.LABELED_TABLE_SQL,
    profiling.head_rows: profiling.FIRST_SPECIMENS_SQL,
    profiling.decode_labels: profiling.CLASS_NAMES_SQL,
    profiling.explore_dataset: profiling.CLASS_PROFILE_SQL,
    profiling.dataset_overview: profiling.DATASET_OVERVIEW_SQL,
    profiling.class_distribution: profiling.CLASS_DISTRIBUTION_SQL,
    profiling.missing_counts: profiling.MISSING_COUNTS_SQL,
    profiling.describe_features: profiling.FEATURE_DESCRIPTION_SQL,
    profiling.anova_f_scores: profiling.ANOVA_F_SCORES_SQL,
    preprocessing.impute_mean: preprocessing.MEAN_IMPUTATION_SQL,
    preprocessing.impute_median: preprocessing.MEDIAN_IMPUTATION_SQL,
    preprocessing.impute_mode: preprocessing.MODE_IMPUTATION_SQL,
    preprocessing.standard_scale: preprocessing.STANDARD_SCALING_SQL,
    preprocessing.minmax_scale: preprocessing.MINMAX_SCALING_SQL,
    preprocessing.select_k_best: preprocessing.BEST_FEATURES_SQL,
    preprocessing.polynomial_features: preprocessing.POLYNOMIAL_TERMS_SQL,
    preprocessing.preprocess_features: preprocessing.PREPROCESSED_TERMS_SQL,
    preprocessing.encode_labels: preprocessing.VARIETY_CODES_SQL,
    classifiers.gaussian_nb: classifiers.NAIVE_BAYES_PREDICTIONS_SQL,
    classifiers.predict_confidence: classifiers.PREDICTION_CONFIDENCE_SQL,
    classifiers.save_load_model: classifiers.UPLOAD_POSTERIORS_SQL,
    classifiers.predict_with_function: classifiers.PETAL_RULE_SQL,
    selection.cross_validate_naive_bayes: selection.NAIVE_BAYES_FOLD_SCORES_SQL,
    evaluation.attach_labels: evaluation.LABELED_PREDICTIONS_SQL,
    evaluation.confusion_matrix: evaluation.CONFUSION_MATRIX_SQL,
    evaluation.accuracy: evaluation.ACCURACY_SQL,
    evaluation.per_class_metrics: evaluation.PER_CLASS_METRICS_SQL,
    evaluation.macro_metrics: evaluation.MACRO_METRICS_SQL,
    evaluation.weighted_metrics: evaluation.WEIGHTED_METRICS_SQL,
    evaluation.classification_report: evaluation.CLASSIFICATION_REPORT_SQL,
    evaluation.prediction_distribution: evaluation.PREDICTION_DISTRIBUTION_SQL,
    evaluation.average_confidence: evaluation.AVERAGE_CONFIDENCE_SQL,
    evaluation.probabilities_long: evaluation.CLASS_PROBABILITIES_SQL,
    evaluation.pair_predictions: evaluation.PREDICTION_PAIRS_SQL,
    evaluation.paired_outcomes: evaluation.PAIRED_OUTCOMES_SQL,
    evaluation.mcnemar_test: evaluation.MCNEMAR_TEST_SQL,
    evaluation.champion_challenger: evaluation.METRIC_COMPARISON_SQL,
    evaluation.promotion_recommendation: evaluation.PROMOTION_RECOMMENDATION_SQL,
    monitoring.batch_metrics: monitoring.BATCH_METRICS_SQL,
    monitoring.append_log: monitoring.APPENDED_LOG_SQL,
    monitoring.upsert_performance_log: monitoring.MERGED_LOG_SQL,
    monitoring.performance_history: monitoring.PERFORMANCE_HISTORY_SQL,
    monitoring.labeled_metric_series: monitoring.METRIC_SERIES_SQL,
    monitoring.metric_trend: monitoring.METRIC_TREND_SQL,
    monitoring.check_degradation: monitoring.DEGRADATION_VERDICTS_SQL,
    monitoring.detect_degradation: monitoring.VERSION_DEGRADATION_SQL,
    monitoring.monitoring_report: monitoring.MONITORING_REPORT_SQL,
    monitoring.stream_batch_metrics: monitoring.DAILY_METRICS_SQL,
    monitoring.stream_degradation: monitoring.LATEST_VERDICTS_SQL,
    fold_scores.cv_summary: fold_scores.CV_SUMMARY_SQL,
    fold_scores.overfitting_gap: fold_scores.OVERFITTING_GAP_SQL,
    fold_scores.best_fold: fold_scores.BEST_FOLDS_SQL,
    fold_scores.fold_score_boxes: fold_scores.FOLD_SCORE_BOXPLOT_SQL,
    fold_scores.rank_candidates: fold_scores.CANDIDATE_RANKS_SQL,
    fold_scores.score_histogram: fold_scores.SCORE_HISTOGRAM_SQL,
    runs.leaderboard_stats: runs.LEADERBOARD_STATS_SQL,
    runs.top_models: runs.TOP_MODELS_SQL,
    runs.experiment_winners: runs.EXPERIMENT_WINNERS_SQL,
    runs.fast_and_accurate: runs.FAST_AND_ACCURATE_SQL,
    runs.best_by_metric: runs.METRIC_EXTREMES_SQL,
    runs.latest_run: runs.LATEST_SAVED_RUNS_SQL,
    runs.export_run_results: runs.RUN_RESULTS_SQL,
    runs.log_run_facts: runs.RUN_FACTS_SQL,
    registry.registry_summary: registry.REGISTRY_SUMMARY_SQL,
    registry.version_details: registry.VERSION_DETAILS_SQL,
    registry.compare_versions: registry.VERSION_COMPARISON_SQL,
    registry.promotion_gate: registry.TRAINING_TIME_GATE_SQL,
    registry.number_versions: registry.VERSION_NUMBERS_SQL,
    registry.current_aliases_tags: registry.CURRENT_ENTRIES_SQL,
    registry.validate_on_holdout: registry.HOLDOUT_VALIDATIONS_SQL,
    uploads.infer_csv_schemas: uploads.CSV_COLUMN_TYPES_SQL,
    uploads.ingest_labeled_csv: uploads.INGESTED_LINES_SQL,
    uploads.try_latest_model: uploads.LATEST_MODEL_TRIALS_SQL,
    uploads.track_predictions: uploads.TRACKED_ENTRIES_SQL,
    uploads.score_track_and_check: uploads.VERDICTS_AFTER_TRACKING_SQL,
    uploads.validate_challenger: uploads.CHALLENGER_VALIDATIONS_SQL,
    uploads.rollback_on_degradation: uploads.ROLLBACK_DECISIONS_SQL,
    serving.resolve_version: serving.RESOLVED_VERSIONS_SQL,
    serving.parse_feature_lines: serving.PARSED_LINES_SQL,
    serving.predict_feature_lines: serving.LINE_CLASSES_SQL,
    serving.stream_predict: serving.STREAMED_LINES_SQL,
    exports.write_csv: profiling.LABELED_TABLE_SQL,
    exports.write_json: exports.EXPORTED_PREDICTIONS_SQL,
}


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL_BY_QUERY[query], data_dir)


def test_batch_predictions_match_reference_sql_and_share_one_timestamp(spark, data_dir):
    predictions = uploads.batch_predict(spark, data_dir)
    assert_matches_sql(
        predictions.drop("prediction_timestamp"), uploads.LINE_PREDICTIONS_SQL, data_dir
    )
    assert predictions.select("prediction_timestamp").dropna().distinct().count() == 1
