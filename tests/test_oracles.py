"""Each job against its reference SQL, run on DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from panelyze.plans import bucket, checks, county, series, uploads
from tests.oracle import compare

CASES = {
    "build_state_panel": (series.build_state_panel, series.BUILD_STATE_PANEL_SQL),
    "build_county_panel": (series.build_county_panel, series.BUILD_COUNTY_PANEL_SQL),
    "write_panel_csv": (series.write_panel_csv, series.BUILD_COUNTY_PANEL_SQL),
    "fill_panel_gaps": (series.fill_panel_gaps, series.FILL_PANEL_GAPS_SQL),
    "value_history": (series.value_history, series.VALUE_HISTORY_SQL),
    "merge_metrics_by_name": (series.merge_metrics_by_name, series.MERGE_METRICS_BY_NAME_SQL),
    "series_wide": (series.series_wide, series.SERIES_WIDE_SQL),
    "incomplete_places": (series.incomplete_places, series.INCOMPLETE_PLACES_SQL),
    "rollup_children_vs_parent": (series.rollup_children_vs_parent, series.ROLLUP_CHILDREN_VS_PARENT_SQL),
    "resolve_observations": (series.resolve_observations, series.RESOLVE_OBSERVATIONS_SQL),
    "revised_observations": (series.revised_observations, series.REVISED_OBSERVATIONS_SQL),
    "series_coverage": (series.series_coverage, series.SERIES_COVERAGE_SQL),
    "series_scan": (series.series_scan, series.SERIES_SCAN_SQL),
    "batch_summary": (series.batch_summary, series.BATCH_SUMMARY_SQL),
    "observation_null_counts": (series.observation_null_counts, series.OBSERVATION_NULL_COUNTS_SQL),
    "variable_value_summary": (series.variable_value_summary, series.VARIABLE_VALUE_SUMMARY_SQL),
    "places_in": (series.places_in, series.PLACES_IN_SQL),
    "places_in_any_depth": (series.places_in_any_depth, series.PLACES_IN_ANY_DEPTH_SQL),
    "observed_place_names": (series.observed_place_names, series.OBSERVED_PLACE_NAMES_SQL),
    "shared_place_names": (series.shared_place_names, series.SHARED_PLACE_NAMES_SQL),
    "unmatched_codes": (series.unmatched_codes, series.UNMATCHED_CODES_SQL),
    "validate_observations": (checks.validate_observations, checks.VALIDATE_OBSERVATIONS_SQL),
    "validate_places": (checks.validate_places, checks.VALIDATE_PLACES_SQL),
    "validate_panel_uploads": (uploads.validate_panel_uploads, uploads.VALIDATE_PANEL_UPLOADS_SQL),
    "label_panel": (uploads.label_panel, uploads.LABEL_PANEL_SQL),
    "label_stability_by_entity": (uploads.label_stability_by_entity, uploads.LABEL_STABILITY_BY_ENTITY_SQL),
    "apply_panel_corrections": (uploads.apply_panel_corrections, uploads.APPLY_PANEL_CORRECTIONS_SQL),
    "report_trend": (uploads.report_trend, uploads.REPORT_TREND_SQL),
    "report_trend_change": (uploads.report_trend_change, uploads.REPORT_TREND_CHANGE_SQL),
    "report_label_map": (uploads.report_label_map, uploads.REPORT_LABEL_MAP_SQL),
    "report_gap_map": (uploads.report_gap_map, uploads.REPORT_GAP_MAP_SQL),
    "label_balance_by_period": (uploads.label_balance_by_period, uploads.LABEL_BALANCE_BY_PERIOD_SQL),
    "label_share_by_entity": (uploads.label_share_by_entity, uploads.LABEL_SHARE_BY_ENTITY_SQL),
    "panel_key_conflicts": (uploads.panel_key_conflicts, uploads.PANEL_KEY_CONFLICTS_SQL),
    "panel_overview": (uploads.panel_overview, uploads.PANEL_OVERVIEW_SQL),
    "panel_null_counts": (uploads.panel_null_counts, uploads.PANEL_NULL_COUNTS_SQL),
    "panel_rows_with_missing": (uploads.panel_rows_with_missing, uploads.PANEL_ROWS_WITH_MISSING_SQL),
    "panel_describe_numeric": (uploads.panel_describe_numeric, uploads.PANEL_DESCRIBE_NUMERIC_SQL),
    "panel_describe_categorical": (uploads.panel_describe_categorical, uploads.PANEL_DESCRIBE_CATEGORICAL_SQL),
    "label_county_panel": (county.label_county_panel, county.LABEL_COUNTY_PANEL_SQL),
    "national_rate_check": (county.national_rate_check, county.NATIONAL_RATE_CHECK_SQL),
    "rate_correlations": (county.rate_correlations, county.RATE_CORRELATIONS_SQL),
    "label_counties_with_gaps": (county.label_counties_with_gaps, county.LABEL_COUNTIES_WITH_GAPS_SQL),
    "compare_with_peers": (county.compare_with_peers, county.COMPARE_WITH_PEERS_SQL),
    "entity_rate_change": (county.entity_rate_change, county.ENTITY_RATE_CHANGE_SQL),
    "top_rate_entities": (county.top_rate_entities, county.TOP_RATE_ENTITIES_SQL),
    "state_label_map": (county.state_label_map, county.STATE_LABEL_MAP_SQL),
    "state_baseline_trend": (county.state_baseline_trend, county.STATE_BASELINE_TREND_SQL),
    "confusion_matrix": (county.confusion_matrix, county.CONFUSION_MATRIX_SQL),
    "classification_metrics": (county.classification_metrics, county.CLASSIFICATION_METRICS_SQL),
    "roc_auc": (county.roc_auc, county.ROC_AUC_SQL),
    "roc_curve": (county.roc_curve, county.ROC_CURVE_SQL),
    "label_transitions": (county.label_transitions, county.LABEL_TRANSITIONS_SQL),
    "csv_discover": (bucket.csv_discover, bucket.CSV_DISCOVER_SQL),
    "object_rows_with_missing": (bucket.object_rows_with_missing, bucket.OBJECT_ROWS_WITH_MISSING_SQL),
    "object_overview": (bucket.object_overview, bucket.OBJECT_OVERVIEW_SQL),
    "malformed_csv_lines": (bucket.malformed_csv_lines, bucket.MALFORMED_CSV_LINES_SQL),
    "scan_panel_csv": (bucket.scan_panel_csv, bucket.SCAN_PANEL_CSV_SQL),
    "import_bucket_tables": (bucket.import_bucket_tables, bucket.IMPORT_BUCKET_TABLES_SQL),
    "profile_bucket": (bucket.profile_bucket, bucket.PROFILE_BUCKET_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, tables, name):
    job, sql = CASES[name]
    folder = os.path.join(data_dir, tables)
    diff = compare(job(spark, folder), sql, folder)
    assert diff is None, diff
