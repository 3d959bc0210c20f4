"""Reference DuckDB queries used to validate the output of each built-in job."""

from crewledger.plans import (
    anomalies_sql,
    bronze_sql,
    current_state_sql,
    enrichment_sql,
    gold_sql,
    governance_sql,
    intake_sql,
    models_sql,
    organisation_sql,
    pay_audits_sql,
    pay_history_sql,
    pay_refresh_sql,
    payroll_sql,
    profiles_sql,
    quality_sql,
    snapshots_sql,
    title_history_sql,
    workforce_sql,
)
from crewledger.streaming import (
    employees_sql,
    evolution_sql,
    ingest_sql,
    live_payroll_sql,
    pairing_sql,
    salaries_sql,
)
from crewledger.workflows import (
    drills_sql,
    erasure_sql,
    maintenance_sql,
    refreshes_sql,
    serving_sql,
)

# Queries that cover every column of a job's result.
FULL_RESULT_QUERIES = {
    "constrained_file_append": bronze_sql.DELIVERY_VALIDATION_RESULTS,
    "latest_salary": enrichment_sql.LATEST_SALARIES,
    "silver_employees_enriched": enrichment_sql.ENRICHED_EMPLOYEES,
    "enrichment_gaps": enrichment_sql.ENRICHMENT_GAPS,
    "gold_dept_payroll_summary": gold_sql.PAYROLL_SUMMARY,
    "gold_headcount_vs_budget": gold_sql.HEADCOUNT_VS_BUDGET,
    "workflow_full_run": gold_sql.PAYROLL_SUMMARY_FROM_CSV,
    "workflow_resume": gold_sql.HEADCOUNT_VS_BUDGET_OF_VALID_TYPES,
    "history_merge_recovery": drills_sql.RECOVERED_HISTORY,
    "salary_stream_restart": drills_sql.ROWS_AFTER_EACH_RUN,
    "silver_employee_history": title_history_sql.MERGED_HISTORY,
    "update_classification": title_history_sql.UPDATE_CLASSIFICATIONS,
    "history_daily_backfill": title_history_sql.DAILY_HISTORY,
    "roster_as_of": title_history_sql.ROSTERS,
    "title_transitions": title_history_sql.TITLE_TRANSITIONS,
    "salary_title_as_of": title_history_sql.TITLES_OF_SALARY_UPDATES,
    "employee_upsert": current_state_sql.UPSERTED_EMPLOYEES,
    "snapshot_reconciliation": current_state_sql.RECONCILIATION_FINDINGS,
    "snapshot_as_of": snapshots_sql.TIME_TRAVEL_STATES,
    "load_history": snapshots_sql.LOAD_HISTORY,
    "employee_change_feed": snapshots_sql.EMPLOYEE_CHANGE_FEED,
    "change_feed_replica": snapshots_sql.REPLICA,
    "history_from_snapshots": snapshots_sql.SNAPSHOT_HISTORY,
    "enriched_change_feed": pay_refresh_sql.PAY_CHANGE_FEED,
    "payroll_incremental_refresh": pay_refresh_sql.QUARTERLY_PAYROLL,
    "pii_column_mask": governance_sql.MASKED_EMPLOYEES,
    "department_row_filter": governance_sql.FILTERED_ROWS,
    "governed_payroll_summary": governance_sql.PAYROLL_PER_USER,
    "governed_headcount_vs_budget": governance_sql.BUDGETS_PER_USER,
    "access_exposure_audit": governance_sql.ACCESS_EXPOSURE,
    "csv_schema_inference": intake_sql.INFERRED_TYPES,
    "csv_employee_intake": intake_sql.EMPLOYEE_LINES,
    "csv_schema_drift": intake_sql.HEADER_DRIFT,
    "redelivered_files": intake_sql.REDELIVERED_FILES,
    "employment_type_check": quality_sql.EMPLOYMENT_TYPE_CHECKS,
    "salary_cast_quarantine": quality_sql.QUARANTINED_SALARY_UPDATES,
    "layer_key_audit": quality_sql.KEY_STATISTICS,
    "orphan_reference_audit": quality_sql.ORPHANED_IDS,
    "payroll_rollup": payroll_sql.PAYROLL_ROLLUP,
    "payroll_by_currency": payroll_sql.PAYROLL_BY_CURRENCY,
    "top_earners": payroll_sql.TOP_EARNERS,
    "tenure_summary": payroll_sql.TENURE_SUMMARY,
    "pay_position": payroll_sql.PAY_POSITIONS,
    "salary_periods": pay_history_sql.SALARY_PERIODS,
    "salary_raise_summary": pay_history_sql.RAISE_SUMMARY,
    "monthly_payroll_trend": pay_history_sql.MONTHLY_PAYROLL,
    "payroll_restatement": pay_audits_sql.RESTATED_PAYROLL,
    "pay_after_leaving": pay_audits_sql.POST_TERMINATION_PAY,
    "headcount_movement": workforce_sql.HEADCOUNT_MOVEMENT,
    "budget_trend": workforce_sql.BUDGET_TREND,
    "cohort_retention": workforce_sql.COHORT_RETENTION,
    "org_levels": organisation_sql.HIERARCHY_LEVELS,
    "org_reporting_closure": organisation_sql.REPORTING_CLOSURE,
    "org_payroll_rollup": organisation_sql.TEAM_TOTALS,
    "org_cycles": organisation_sql.REPORTING_CYCLES,
    "duplicate_person_clusters": organisation_sql.PERSON_CLUSTERS,
    "gold_live_salary_updates": ingest_sql.LIVE_SALARY_UPDATES,
    "stream_csv_rescue": ingest_sql.RESCUED_SALARY_LINES,
    "stream_salary_dedup": salaries_sql.DEDUPLICATED_SALARY_UPDATES,
    "stream_salary_daily_totals": salaries_sql.DAILY_TOTALS,
    "stream_late_salary_split": salaries_sql.LATENESS_CLASSIFICATIONS,
    "stream_latest_salary": salaries_sql.LATEST_STREAMED_SALARIES,
    "stream_salary_enrichment": salaries_sql.ENRICHED_SALARY_UPDATES,
    "stream_pay_jump_alerts": salaries_sql.PAY_JUMP_ALERTS,
    "stream_history_merge": employees_sql.STREAMED_HISTORY,
    "stream_headcount_vs_budget": employees_sql.LIVE_HEADCOUNT,
    "stream_update_salary_join": pairing_sql.UPDATE_SALARY_PAIRS,
    "workflow_secure_views": serving_sql.REPRESENTATIVE_USER_ROWS,
    "workflow_change_capture": refreshes_sql.ENRICHED_CHANGES,
    "workflow_run_history": refreshes_sql.RUN_HISTORY,
    "leaver_data_erasure": erasure_sql.ROWS_AFTER_ERASURE,
    "stream_live_payroll": live_payroll_sql.LIVE_PAYROLL,
    "stream_schema_evolution": evolution_sql.EVOLVED_COLUMNS,
}

# Queries that cover every row of a result but omit load timestamps, file names, estimates and scores.
PARTIAL_RESULT_QUERIES = {
    "bronze_employees_load": bronze_sql.LOADED_EMPLOYEES,
    "bronze_salaries_load": bronze_sql.LOADED_SALARIES,
    "bronze_departments_load": bronze_sql.LOADED_DEPARTMENTS,
    "export_type_inference": bronze_sql.EXPORT_COLUMN_COMPLETENESS,
    "bronze_employee_updates_stream": ingest_sql.INGESTED_EMPLOYEE_UPDATES,
    "stream_sink_compaction": ingest_sql.APPENDED_SALARY_UPDATES,
    "enriched_zorder_rewrite": maintenance_sql.CLUSTERED_EMPLOYEES,
    "approx_salary_percentiles": profiles_sql.SORTED_SALARIES_PER_YEAR,
    "approx_employees_with_pay_records": profiles_sql.EXACT_EMPLOYEES_PER_PERIOD,
    "approx_column_profile": profiles_sql.EXACT_COLUMN_PROFILE,
    "pay_model": models_sql.ACTUAL_SALARIES,
    "attrition_model": models_sql.ACTUAL_LEAVERS,
    "payroll_forecast": models_sql.ACTUAL_LOCATION_PAYROLL,
    "salary_anomaly_scores": anomalies_sql.SCORED_RECORDS,
}
