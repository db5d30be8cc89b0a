"""Each job equals its independent DuckDB statement on the sf0.01 extracts."""

from __future__ import annotations

import pytest

from clinicore.plans import jobs
from clinicore.plans.reference_sql import REFERENCE_SQL
from tests.conftest import assert_same_rows

JOB_OF = {
    "raw_na_normalization": jobs.raw_na_normalization,
    "clean_appointments": jobs.clean_appointments,
    "clean_bills": jobs.clean_bills,
    "clean_doctors": jobs.clean_doctors,
    "clean_patients": jobs.clean_patients,
    "clean_treatments": jobs.clean_treatments,
    "extract_datasets": jobs.extract_datasets_job,
    "clean_datasets": jobs.clean_datasets_job,
    "analysis_view": jobs.analysis_view,
    "revenue_trend": jobs.revenue_trend,
    "top_doctors_by_revenue": jobs.top_doctors_by_revenue,
    "appointments_by_specialization": jobs.appointments_by_specialization,
    "age_vs_billing": jobs.age_vs_billing,
    "age_by_gender_patients": jobs.age_by_gender_patients,
    "monthly_billed_revenue": jobs.monthly_billed_revenue,
    "new_patients_trend": jobs.new_patients_trend,
    "payment_status_by_method": jobs.payment_status_by_method,
    "billing_distribution": jobs.billing_distribution,
    "null_profile_raw": jobs.null_profile_raw,
    "null_profile_clean": jobs.null_profile_clean,
    "sparse_row_report": jobs.sparse_row_report,
    "doctor_workload_monthly": jobs.doctor_workload_monthly,
    "appointment_status_by_month": jobs.appointment_status_by_month,
    "patient_visit_frequency": jobs.patient_visit_frequency,
    "outstanding_balance_by_patient": jobs.outstanding_balance_by_patient,
    "revenue_by_treatment_type": jobs.revenue_by_treatment_type,
    "bills_appointments_fanout": jobs.bills_appointments_fanout,
    "exact_duplicate_rows": jobs.exact_duplicate_rows,
    "analysis_view_by_treatment": jobs.analysis_view_by_treatment,
    "top_doctors_by_id": jobs.top_doctors_by_id,
    "payment_collection_by_month": jobs.payment_collection_by_month,
    "treatment_cost_vs_bill": jobs.treatment_cost_vs_bill,
    "revenue_by_specialization": jobs.revenue_by_specialization,
    "no_show_rate_by_slot": jobs.no_show_rate_by_slot,
    "appointment_heatmap": jobs.appointment_heatmap,
    "specialization_monthly_appointments": jobs.specialization_monthly_appointments,
    "days_to_bill": jobs.days_to_bill,
    "patient_age_bands": jobs.patient_age_bands,
    "bill_amount_outliers": jobs.bill_amount_outliers,
    "insurance_provider_mix": jobs.insurance_provider_mix,
    "branch_appointments": jobs.branch_appointments,
    "referential_integrity_report": jobs.referential_integrity_report,
    "care_episodes": jobs.care_episodes,
    "specialization_spellings": jobs.specialization_spellings,
    "coercion_failure_report": jobs.coercion_failure_report,
    "residual_null_summary": jobs.residual_null_summary,
    "duplicate_key_report": jobs.duplicate_key_report,
}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(name, spark, sf_dir, duck):
    result = JOB_OF[name](spark, sf_dir)
    rel = duck.sql(REFERENCE_SQL[name])
    assert [c.lower() for c in rel.columns] == [c.lower() for c in result.columns]
    assert_same_rows(result, rel.fetchall())


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql_on_odd_rows(name, spark, odd_dir, duck_odd):
    result = JOB_OF[name](spark, odd_dir)
    assert_same_rows(result, duck_odd.sql(REFERENCE_SQL[name]).fetchall())
