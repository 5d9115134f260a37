"""Compare every query expressible in SQL against DuckDB on the sample, edge-case and empty datasets."""

import pytest

from rollbook.queries import (
    documents,
    edits,
    extracts,
    intake,
    integration,
    loading,
    quality,
    repairs,
    reports,
    summaries,
)
from tests.support import DATASET_NAMES

REFERENCE_SQL = {
    intake.csv_intake_load: intake.LOADED_LINES_SQL,
    intake.csv_intake_rejects: intake.REJECTED_LINES_SQL,
    intake.csv_schema_inference: intake.INFERRED_COLUMNS_SQL,
    intake.json_documents_load: intake.MESSAGE_STATUS_SQL,
    intake.keyed_store_import: intake.IMPORTED_DOCUMENTS_SQL,
    loading.gender_dimension_extend: loading.EXTENDED_GENDERS_SQL,
    loading.activities_append: loading.ACTIVITIES_AFTER_APPEND_SQL,
    loading.incremental_relational_load: loading.STUDENTS_AFTER_BATCH_SQL,
    edits.student_crud_sequence: edits.CRUD_STEPS_SQL,
    edits.students_insert_new: edits.STUDENTS_AFTER_INSERTS_SQL,
    edits.students_update_stress: edits.STUDENTS_AFTER_UPDATES_SQL,
    edits.students_delete_by_key: edits.DELETED_STUDENTS_SQL,
    edits.students_upsert: edits.STUDENTS_AFTER_UPSERTS_SQL,
    edits.student_changes_apply: edits.STUDENTS_AFTER_CHANGES_SQL,
    edits.student_change_trail: edits.CHANGE_TRAIL_SQL,
    edits.student_history: edits.STUDENT_VERSIONS_SQL,
    edits.stress_level_trend: edits.STRESS_TREND_SQL,
    summaries.adhoc_sql_query: summaries.GRADES_BY_GENDER_AND_STRESS_SQL,
    summaries.heavy_study_scan: summaries.HEAVY_STUDY_DAYS_SQL,
    summaries.heavy_study_clustered: summaries.HEAVY_STUDY_DAYS_SQL,
    summaries.indexed_store_run: summaries.INDEXED_STEPS_SQL,
    summaries.catalog_publish: summaries.TABLE_SIZES_SQL,
    summaries.study_stress_join: summaries.STUDY_AND_STRESS_SQL,
    summaries.student_facts: summaries.STUDENT_FACTS_SQL,
    summaries.student_summary: summaries.STUDENT_SUMMARY_SQL,
    summaries.student_summary_top20: summaries.MOST_STUDIOUS_SQL,
    summaries.student_summary_refresh: summaries.REFRESHED_SUMMARY_SQL,
    summaries.student_profiles: summaries.STUDENT_PROFILES_SQL,
    summaries.student_grade_ranks: summaries.GRADE_RANKS_SQL,
    documents.document_store_reload: documents.RELOADED_SETS_SQL,
    documents.document_append_and_prune: documents.STAGE_COUNTS_SQL,
    documents.documents_remove_low_grades: documents.PRUNED_DOCUMENTS_SQL,
    documents.document_store_sync: documents.SYNCED_DOCUMENTS_SQL,
    documents.documents_upsert: documents.MERGED_DOCUMENTS_SQL,
    documents.scholarship_cohort: documents.SCHOLARSHIP_SQL,
    documents.counseling_cohort: documents.COUNSELING_SQL,
    documents.sports_cohort: documents.SPORTS_SQL,
    documents.cohort_report_lines: documents.REPORT_LINES_SQL,
    documents.cohort_overlap: documents.COHORT_OVERLAP_SQL,
    documents.removal_threshold_review: documents.REMOVAL_IMPACT_SQL,
    extracts.cleaned_csv_export: extracts.CLEANED_RECORDS_SQL,
    extracts.text_extracts_headerless: extracts.TEXT_EXTRACTS_SQL,
    extracts.extracts_stacked: extracts.STACKED_EXTRACTS_SQL,
    extracts.grade_preview_top20: extracts.BEST_RECORDS_SQL,
    integration.combined_dataset: integration.COMBINED_SQL,
    integration.mean_grade_by_stress: integration.MEAN_GRADE_BY_STRESS_SQL,
    integration.document_mean_by_stress: integration.STRESS_CHART_SQL,
    integration.dashboard_datasets: integration.DASHBOARD_OVERVIEW_SQL,
    integration.student_erasure: integration.ERASURE_COUNTS_SQL,
    integration.store_reconciliation: integration.STORE_COMPARISON_SQL,
    integration.document_reload_diff: integration.RELOAD_DIFFERENCES_SQL,
    quality.duplicate_key_report: quality.DUPLICATE_STUDENTS_SQL,
    quality.orphan_report: quality.ORPHANS_SQL,
    quality.store_row_counts: quality.STUDENT_COUNTS_SQL,
    quality.category_values: quality.CATEGORIES_SQL,
    quality.record_quality_profile: quality.MEASURE_PROFILE_SQL,
    quality.label_variants: quality.LABEL_VARIANTS_SQL,
    quality.repeated_child_rows: quality.REPEATED_ROWS_SQL,
    quality.batch_drift_report: quality.DRIFT_SQL,
    repairs.records_repair: repairs.REPAIRED_RECORDS_SQL,
    repairs.orphans_purge: repairs.PURGE_COUNTS_SQL,
    reports.top_performer_share: reports.TOP_PERFORMER_SHARE_SQL,
    reports.hours_by_gender_and_stress: reports.HOURS_BY_GENDER_AND_STRESS_SQL,
    reports.grade_by_daily_hours: reports.GRADE_BY_DAILY_HOURS_SQL,
    reports.hours_grade_correlation: reports.CORRELATIONS_SQL,
}


@pytest.mark.parametrize("folder", DATASET_NAMES)
@pytest.mark.parametrize(
    "query, statement",
    REFERENCE_SQL.items(),
    ids=[query.__name__ for query in REFERENCE_SQL],
)
def test_query_matches_reference_sql(sql_comparisons, query, statement, folder):
    sql_comparisons[query, folder].result()
