"""Registry of jobs that can be run by name. Each takes a SparkSession and a source, and returns a DataFrame."""

from __future__ import annotations

from wardstar.analytics import code_patterns, networks, sketches
from wardstar.models import forecast, outcomes, segments
from wardstar.plans import (
    backfill,
    full_load,
    housekeeping,
    incremental,
    ingest,
    late_billing,
    provider_changes,
    refresh,
    report_suite,
    table_loads,
)
from wardstar.quality import audits, checks, reconcile
from wardstar.reports import code_pairs, people, readmissions, revenue, stays, volume
from wardstar.sources import generate
from wardstar.streaming import claims, encounters, loads

_JOBS = (
    generate.generate_parent_tables,
    generate.generate_encounter_tables,
    backfill.quarantine_replay,
    backfill.late_children_backfill,
    full_load.warehouse_full_load,
    full_load.warehouse_strict_load,
    full_load.warehouse_length_enforcement,
    full_load.warehouse_load_restart,
    housekeeping.age_group_refresh,
    housekeeping.encounter_cascade_delete,
    housekeeping.warehouse_storage_reclaim,
    incremental.incremental_load,
    incremental.daily_loads_resume,
    ingest.source_tables_load,
    late_billing.late_billing_upsert,
    late_billing.revenue_summary_refresh,
    provider_changes.provider_scd_type1,
    provider_changes.provider_scd_type2,
    provider_changes.unknown_member_repair,
    refresh.warehouse_production_refresh,
    refresh.warehouse_sql_namespace,
    report_suite.report_suite_run,
    report_suite.report_timing_comparison,
    table_loads.date_bounds,
    table_loads.dim_date,
    table_loads.dim_patient,
    table_loads.dim_provider,
    table_loads.dim_encounter_type,
    table_loads.dim_claim_status,
    table_loads.dim_specialty,
    table_loads.dim_department,
    table_loads.dim_diagnosis,
    table_loads.dim_procedure,
    table_loads.dim_lookup_tables,
    table_loads.encounter_rollups,
    table_loads.fact_encounters,
    table_loads.fact_with_unknown_members,
    table_loads.fact_claims,
    table_loads.bridge_encounter_diagnoses,
    table_loads.bridge_encounter_procedures,
    code_pairs.top_pairs_source,
    code_pairs.top_pairs_star,
    code_pairs.top_pairs_by_specialty,
    people.provider_scorecard,
    people.patient_summary,
    people.encounter_provider_as_of,
    readmissions.readmission_rate_source,
    readmissions.readmission_rate_star,
    readmissions.readmission_rate_by_diagnosis,
    readmissions.readmission_observed_expected,
    readmissions.readmission_stay_flags,
    readmissions.readmission_chains,
    revenue.monthly_revenue_source,
    revenue.monthly_revenue_star,
    revenue.monthly_revenue_by_claim_date,
    revenue.revenue_calendar_rollup,
    revenue.monthly_revenue_trend,
    revenue.claim_status_summary,
    revenue.claim_lag_triangle,
    revenue.revenue_by_diagnosis,
    stays.length_of_stay_summary,
    stays.department_daily_census,
    stays.care_episodes,
    volume.monthly_encounters_source,
    volume.monthly_encounters_star,
    volume.encounters_per_month,
    volume.department_slice,
    volume.weekly_procedure_volume,
    volume.utilization_by_age_group,
    audits.warehouse_row_counts,
    audits.quarantine_summary,
    audits.dropped_encounters_audit,
    audits.duplicate_claims,
    audits.overlapping_stays,
    checks.check_primary_keys,
    checks.check_unique_values,
    checks.check_required_columns,
    checks.check_foreign_keys,
    checks.check_type_bounds,
    checks.check_dates_and_amounts,
    checks.table_profile,
    reconcile.reconcile_monthly_encounters,
    reconcile.reconcile_code_pairs,
    reconcile.reconcile_readmissions,
    reconcile.reconcile_monthly_revenue,
    code_patterns.diagnosis_pair_lift,
    code_patterns.frequent_code_sets,
    code_patterns.approx_frequent_pairs,
    networks.duplicate_patient_clusters,
    networks.provider_handoff_rank,
    sketches.approx_unique_patients,
    sketches.approx_active_patients,
    sketches.approx_claim_quantiles,
    forecast.encounter_volume_forecast,
    outcomes.readmission_risk_model,
    outcomes.length_of_stay_model,
    outcomes.claim_denial_model,
    segments.patient_segments,
    claims.stream_claim_intake,
    claims.stream_unbilled_encounters,
    encounters.stream_monthly_encounters,
    encounters.stream_readmission_alerts,
    loads.stream_fact_append,
    loads.stream_late_billing_upsert,
    loads.stream_encounters_and_claims,
    loads.stream_provider_history,
)

JOBS = {job.__name__: job for job in _JOBS}
