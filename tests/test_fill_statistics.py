"""Jobs compute the fill statistics of the columns they read, and no others."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from clinicore.plans import clean, jobs
from clinicore.plans.specs import SPECS
from clinicore.sources.extracts import text_schema
from tests.golden import write_golden


@pytest.mark.parametrize(
    "job, medians",
    [(jobs.revenue_trend, ["amount"]), (jobs.row_count_audit, []), (jobs.appointments_by_specialization, []), (jobs.age_by_gender, [])],
    ids=lambda v: getattr(v, "__name__", ""),
)
def test_only_needed_medians(spark, monkeypatch, job, medians):
    asked, compute = [], clean.exact_medians
    monkeypatch.setattr(clean, "exact_medians", lambda df, cols: asked.extend(cols) or compute(df, cols))
    job(spark, write_golden(spark, tempfile.mkdtemp(prefix="golden-", dir="/tmp"))).collect()
    assert asked == medians


def test_statistics_by_hand(spark):
    found = jobs.fill_statistics(spark, write_golden(spark, tempfile.mkdtemp(prefix="golden-", dir="/tmp")))
    rows = {(r["table_name"], r["column_name"]): (r["median_value"], r["mode_value"], r["n_filled"]) for r in found.collect()}
    assert rows == {
        ("bills", "amount"): (400.0, None, 1), ("treatments", "cost"): (250.0, None, 1), ("treatments", "treatment_date"): (None, dt.date(2023, 8, 7), 1),
        ("doctors", "phone_number"): (200.5, None, 1), ("doctors", "years_experience"): (15.5, None, 1), ("patients", "contact_number"): (20.0, None, 1),
        ("patients", "date_of_birth"): (None, dt.date(1850, 1, 1), 1), ("patients", "registration_date"): (None, dt.date(2022, 2, 10), 1),
    }


def test_rows_without_any_amount_stay_incomplete(spark):
    raw = spark.createDataFrame([("B", "P", "T", "2024-01-01", "ERROR", "Cash", "Paid")], text_schema(SPECS["bills"].columns))
    assert clean.clean_table(SPECS["bills"], raw, columns=["bill_id"]).table.count() == 0
