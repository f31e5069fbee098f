"""Row keys of each report, used to match rows when comparing results."""

R = ["result_id"]
G = ["study_id", "compound", "level"]
KEYS = {
    "coerce_measurements": R, "coerce_levels": R, "valid_measurements": R, "select_compounds": R, "level_slice": R,
    "distinct_levels": ["study_id", "level"], "data_coverage": G, "summary_by_level": G,
    "summary_by_analyst": [*G, "analyst"], "summary_by_sample": [*G, "sample_type"], "rsd_pct": G,
    "mean_recovery_pct": G, "relative_uncertainty_pct": G, "expanded_uncertainty": G, "infinity_to_null": G,
    "limit_change_impact": [*G, "check_name"], "misspelt_limits": [*G, "criterion"], "detection_limits": G[:2],
    "summary_by_every_key": [*G, "group_by", "group_value"], "uncertainty_report": [*G, "group_value"], "ordered_summary": G, "formatted_summary": G,
    "resolve_criteria": [*G, "criterion"], "join_criteria_matrix": G, "join_global_criteria": G,
    "check_rsd": G, "check_recovery_max": G, "check_recovery_min": G, "check_uncertainty": G, "overall_status": G,
    "validation_report": G, "incremental_study_reports": G,
    "validate_lims_studies": G, "validation_report_global": [*G, "group_value"],
    "validate_lims_studies_global": [*G, "group_value"], "criteria_without_data": [*G, "criterion"],
    "criteria_conflicts": [*G, "criterion"], "recovery_points": R, "recovery_box_stats": G, "recovery_outliers": R,
    "analyst_precision_comparison": [*G, "analyst"], "level_linearity_check": G[:2], "recovery_trend_by_date": [*G[:2], "analysis_day"],
    "outliers_by_analyst": ["study_id", "compound", "analyst"], "unparsed_result_profile": ["study_id", "raw_text"],
    "units_mixing_audit": G, "repeated_results_audit": ["study_id"], "corrected_results_history": R,
    "compound_pass_rates": ["compound"], "study_status_rollup": ["study_id"], "lab_method_scorecard": ["lab_code", "method_code"],
    "failed_check_breakdown": ["study_id", "check_name"],
    "normalize_headers": ["study_id", "required_name"], "missing_columns": ["study_id"],
    "discover_compounds": ["study_id", "col_no"], "drop_blank_rows": ["study_id", "sheet", "row_no"],
    "project_info": ["study_id", "row_no"], "ingest_measurements": ["study_id", "row_no", "col_no"],
    "unpivot_measurements": ["study_id", "row_no", "compound_pos"], "applied_criteria": ["study_id", "row_no", "col_no"],
    "unpivot_criteria": ["study_id", "row_no", "col_no"], "ingest_criteria_matrix": [*G, "criterion"],
    "ingest_global_criteria": ["study_id", "criterion"], "combined_summary": G, "ingest_issues": ["study_id", "code"],
    "issue_code_counts": ["code"], "validate_workbook_folder": G, "validate_workbook_folder_global": [*G, "group_value"],
    "decode_workbook_cells": ["study_id", "sheet", "row_no", "col_no"], "ingest_workbook_stream": G,
    "report_bundle": ["study_id", "table_name"], "approx_recovery_box_stats": G, "report_workbooks": ["study_id"],
    "validated_ranges": [*G[:2], "from_level"], "intermediate_precision": G, "validate_wide_table": G,
    "interlab_comparison": ["method_code", *G[1:], "lab_code"], "validate_xlsx_folder": ["file_name", *G[1:]],
    "validate_xlsx_stream": ["file_name", *G[1:]],
    "reupload_changes": G, "lab_method_scope": ["lab_code", "method_code", "compound", "from_level"],
}
