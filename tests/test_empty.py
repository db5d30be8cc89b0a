"""Every job runs on five extracts with no rows at all."""

from __future__ import annotations

import tempfile

import pytest

from clinicore.plans import jobs
from clinicore.plans.specs import SPECS
from clinicore.sources.extracts import text_schema

JOBS = [
    jobs.clean_datasets_job,
    jobs.clinic_full_refresh,
    jobs.analysis_view,
    jobs.revenue_trend,
    jobs.top_doctors_by_revenue,
    jobs.payment_status_by_method,
    jobs.appointment_heatmap,
    jobs.billing_distribution,
    jobs.age_by_gender,
    jobs.fill_statistics,
    jobs.late_appointment_rows,
    jobs.patient_duplicate_clusters,
    jobs.approx_top_patients_by_visits,
    jobs.no_show_risk,
    jobs.amount_imputation_model,
    jobs.streaming_daily_bill_totals,
    jobs.appointment_demand_forecast,
]


@pytest.fixture(scope="module")
def empty_dir(spark):
    folder = tempfile.mkdtemp(prefix="empty-", dir="/tmp")
    for name, spec in SPECS.items():
        spark.createDataFrame([], text_schema(spec.columns)).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_job_on_empty_extracts(spark, empty_dir, job):
    out = job(spark, empty_dir)
    assert out.count() >= 0
