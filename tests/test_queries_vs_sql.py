"""Named queries against SQL statements of the same results, on the small and the odd tables."""

import os

import pytest

from sightscore.plans import export_jobs as J
from sightscore.plans import forest_jobs as FJ
from sightscore.plans import grid_jobs as G
from sightscore.plans import model_jobs as M
from sightscore.plans import review_jobs as R
from sightscore.plans import sampling_jobs as S
from sightscore.plans import species_jobs as SP
from sightscore.streaming import export_streams as ES
from sightscore.streaming import feature_streams as FS
from tests.oracle import compare, duck_connection

PAIRS = {
    "check_required_columns": (J.check_required_columns, J.CHECK_REQUIRED_COLUMNS_SQL),
    "parse_export_values": (J.parse_export_values, J.PARSE_EXPORT_VALUES_SQL),
    "cleaning_funnel": (J.cleaning_funnel_job, J.CLEANING_FUNNEL_SQL),
    "rejected_export_lines": (J.rejected_export_lines, J.REJECTED_EXPORT_LINES_SQL),
    "season_encoding": (J.season_encoding, J.SEASON_ENCODING_SQL),
    "nearest_same_species": (SP.nearest_same_species, SP.NEAREST_SAME_SPECIES_SQL),
    "local_species_frequency": (SP.local_species_frequency, SP.LOCAL_SPECIES_FREQUENCY_SQL),
    "species_counts": (J.species_counts, J.SPECIES_COUNTS_SQL),
    "species_frequency": (J.species_frequency, J.SPECIES_FREQUENCY_SQL),
    "export_quality_report": (J.export_quality, J.EXPORT_QUALITY_REPORT_SQL),
    "duplicate_export_lines": (J.duplicate_export_lines, J.DUPLICATE_EXPORT_LINES_SQL),
    "unmatched_taxon_ids": (J.unmatched_taxon_ids, J.UNMATCHED_TAXON_IDS_SQL),
    "frequency_encode_join": (J.frequency_encode_join, J.FREQUENCY_ENCODE_JOIN_SQL),
    "tsv_export_round_trip": (J.tsv_export_round_trip, J.TSV_EXPORT_ROUND_TRIP_SQL),
    "prepare_observations": (J.prepare_observations_job, J.PREPARE_OBSERVATIONS_SQL),
    "latest_record_versions": (J.latest_record_versions, J.LATEST_RECORD_VERSIONS_SQL),
    "complete_feature_rows": (S.complete_feature_rows, M.COMPLETE_FEATURE_ROWS_SQL),
    "validate_features": (S.validate_features, S.VALIDATE_FEATURES_SQL),
    "validate_labels": (S.validate_labels, S.VALIDATE_LABELS_SQL),
    "exact_frequency_boundaries": (S.exact_frequency_boundaries, S.EXACT_FREQUENCY_BOUNDARIES_SQL),
    "leaf_path_lengths": (M.leaf_path_lengths, M.LEAF_PATH_LENGTHS_SQL),
    "mean_path_length": (M.mean_path_length, M.MEAN_PATH_LENGTH_SQL),
    "saved_forest_scores": (M.saved_forest_scores, M.SAVED_FOREST_SCORES_SQL),
    "flag_anomalies": (M.flag_anomalies, M.FLAG_ANOMALIES_SQL),
    "anomaly_rank": (M.anomaly_rank, M.ANOMALY_RANK_SQL),
    "score_summary": (M.score_summary_job, M.SCORE_SUMMARY_SQL),
    "score_histogram": (M.score_histogram, M.SCORE_HISTOGRAM_SQL),
    "roc_auc": (M.roc_auc_job, M.ROC_AUC_SQL),
    "auc_per_model": (M.auc_per_model, M.AUC_PER_MODEL_SQL),
    "score_summary_per_model": (M.score_summary_per_model, M.SCORE_SUMMARY_PER_MODEL_SQL),
    "threshold_sweep": (M.threshold_sweep_job, M.THRESHOLD_SWEEP_SQL),
    "top_anomalies": (M.top_anomalies, M.TOP_ANOMALIES_SQL),
    "top_anomaly_locations": (M.top_anomaly_locations, M.TOP_ANOMALY_LOCATIONS_SQL),
    "top_ten_preview": (M.top_ten_preview, M.TOP_TEN_PREVIEW_SQL),
    "named_top_anomalies": (M.named_top_anomalies, M.NAMED_TOP_ANOMALIES_SQL),
    "write_ranked_scores": (M.write_ranked_scores, M.WRITE_RANKED_SCORES_SQL),
    "reviewed_in_top_k": (M.reviewed_in_top_k, M.REVIEWED_IN_TOP_K_SQL),
    "score_by_species": (M.score_by_species, M.SCORE_BY_SPECIES_SQL),
    "reviewed_share_by_bin": (M.reviewed_share_by_bin, M.REVIEWED_SHARE_BY_BIN_SQL),
    "forest_structure_summary": (M.forest_structure_summary, M.FOREST_STRUCTURE_SUMMARY_SQL),
    "auc_by_sample_size": (G.auc_by_sample_size, G.AUC_BY_SAMPLE_SIZE_SQL),
    "time_by_sample_size": (G.time_by_sample_size, G.TIME_BY_SAMPLE_SIZE_SQL),
    "auc_by_n_trees": (G.auc_by_n_trees, G.AUC_BY_N_TREES_SQL),
    "time_by_n_trees": (G.time_by_n_trees, G.TIME_BY_N_TREES_SQL),
    "grid_point_summary": (G.grid_point_summary, G.GRID_POINT_SUMMARY_SQL),
    "best_grid_points": (G.best_grid_points, G.BEST_GRID_POINTS_SQL),
    "forest_parameters": (FJ.forest_parameters, FJ.FOREST_PARAMETERS_SQL),
    "stream_clean_export": (ES.stream_clean_export, ES.STREAM_CLEAN_EXPORT_SQL),
    "stream_quarantine_export": (ES.stream_quarantine_export, ES.STREAM_QUARANTINE_EXPORT_SQL),
    "stream_species_counts": (ES.stream_species_counts, ES.STREAM_SPECIES_COUNTS_SQL),
    "stream_latest_versions": (ES.stream_latest_versions, ES.STREAM_LATEST_VERSIONS_SQL),
    "upsert_prepared_observations": (ES.upsert_prepared_observations, ES.UPSERT_PREPARED_OBSERVATIONS_SQL),
    "stream_flag_features": (FS.stream_flag_features, FS.STREAM_FLAG_FEATURES_SQL),
    "checklist_consistency": (R.checklist_consistency, R.CHECKLIST_CONSISTENCY_SQL),
    "late_edit_report": (R.late_edit_report, R.LATE_EDIT_REPORT_SQL),
    "species_count_outliers": (R.species_count_outliers, R.SPECIES_COUNT_OUTLIERS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck_connection(folder)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_sql(spark, folder, con, name):
    job, sql = PAIRS[name]
    problems = compare(job(spark, folder), con, sql)
    assert not problems, problems


def test_observer_rates_cover_every_kept_line(spark, folder):
    rates = R.observer_anomaly_rate(spark, folder).collect()
    kept = J.prepare_observations_job(spark, folder).count()
    assert sum(r["lines"] for r in rates) == kept
    assert all(0 <= r["flagged_lines"] <= r["lines"] for r in rates)
    assert all(r["flagged_share"] == r["flagged_lines"] / r["lines"] for r in rates)


def test_month_report_covers_every_kept_line(spark, folder):
    months = R.scored_export_by_month(spark, folder).collect()
    assert {r["month"] for r in months} <= set(range(1, 13))
    assert sum(r["lines"] for r in months) == J.prepare_observations_job(spark, folder).count()
