"""End to end on a tiny made-up extract whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from clinicore.plans import jobs
from clinicore.plans.clean import clean_tables
from clinicore.plans.pipeline import load_datasets, run_reports, verify_load_preview
from clinicore.plans.reports import box_stats
from clinicore.sources.warehouse import Warehouse
from tests.golden import ROWS, write_golden

D = dt.date


@pytest.fixture(scope="module")
def golden(spark):
    return write_golden(spark, tempfile.mkdtemp(prefix="golden-", dir="/tmp"))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_clean_appointments(spark, golden):
    out = jobs.clean_appointments(spark, golden)
    got = {r["appointment_id"]: r for r in out.collect()}
    assert sorted(got) == ["A1", "A2", "A3", "A4"]
    assert got["A2"]["appointment_time"] == "09:45:00"
    assert got["A2"]["status"] == "Unknown" and got["A2"]["reason_for_visit"] == "Not Specified"
    assert got["A3"]["appointment_time"] == "15:15:00"
    assert got["A4"]["doctor_id"] == "Unknown"


def test_clean_bills_median_includes_later_dropped_rows(spark, golden):
    out = {r["bill_id"]: r for r in jobs.clean_bills(spark, golden).collect()}
    assert sorted(out) == ["B1", "B2", "B3", "B4"]
    assert out["B2"]["amount"] == 400.0


def test_clean_doctors(spark, golden):
    out = {r["doctor_id"]: r for r in jobs.clean_doctors(spark, golden).collect()}
    assert sorted(out) == ["D1", "D2", "D3"]
    assert out["D2"]["phone_number"] == 200.5 and out["D2"]["years_experience"] == 15.5
    assert out["D2"]["hospital_branch"] == " South " and out["D2"]["email"] == "Not Provided"
    assert out["D1"]["specialization"] == "Cardiology" and out["D3"]["specialization"] == "Ear-Nose"


def test_clean_patients(spark, golden):
    out = {r["patient_id"]: r for r in jobs.clean_patients(spark, golden).collect()}
    assert out["P3"]["date_of_birth"] == D(1850, 1, 1)
    assert out["P3"]["registration_date"] == D(2022, 2, 10)
    assert out["P3"]["gender"] == "Unknown"
    assert out["P2"]["contact_number"] == 20.0
    assert out["P4"]["gender"] == "MALE" and out["P1"]["gender"] == "F"


def test_clean_treatments(spark, golden):
    out = {r["treatment_id"]: r for r in jobs.clean_treatments(spark, golden).collect()}
    assert out["T2"]["cost"] == 250.0 and out["T2"]["treatment_type"] == "Unknown"
    assert out["T3"]["treatment_date"] == D(2023, 8, 7)


def test_analysis_view(spark, golden):
    view = jobs.analysis_view(spark, golden)
    assert view.count() == 5
    assert view.where("bill_id = 'B1'").count() == 2
    ages = dict(rows(view.select("patient_id", "age").distinct(), "patient_id", "age"))
    assert ages == {"P1": 36.0, "P2": 46.0, "P3": None, "P4": None}


def test_revenue_trend(spark, golden):
    assert rows(jobs.revenue_trend(spark, golden), "month", "revenue") == [("2023-08", 600.0), ("2023-09", 800.0)]


def test_revenue_by_treatment_link(spark, golden):
    from clinicore.plans import reports as rep

    view = jobs.analysis_view_by_treatment(spark, golden)
    assert rows(rep.revenue_trend(view), "month", "revenue") == [("2023-08", 500.0), ("2023-09", 800.0)]


def test_new_patients_trend(spark, golden):
    assert rows(jobs.new_patients_trend(spark, golden), "month", "new_patients") == [("2022-01", 1), ("2022-02", 3)]


def test_top_doctors(spark, golden):
    assert rows(jobs.top_doctors_by_revenue(spark, golden), "doctor_name", "revenue") == [("Ana Reyes", 200.0), ("Bo Kim", 400.0)]


def test_appointments_by_specialization(spark, golden):
    got = rows(jobs.appointments_by_specialization(spark, golden), "specialization", "num_appointments")
    assert got == [("Cardiology", 1), ("Ear-Nose", 1), ("Neurology", 1)]


def test_payment_status_by_method(spark, golden):
    got = rows(jobs.payment_status_by_method(spark, golden), "payment_method", "payment_status", "n")
    assert got == [("Card", "Paid", 1), ("Card", "Pending", 1), ("Cash", "Paid", 2), ("Cash", "Pending", 0)]


def test_appointment_heatmap(spark, golden):
    out = jobs.appointment_heatmap(spark, golden).collect()
    cells = {(r["day_of_week"], r["hour"]): r["n"] for r in out}
    assert cells[("Monday", 9)] == 2 and cells[("Monday", 15)] == 0
    assert cells[("Wednesday", 9)] == 1 and cells[("Wednesday", 15)] == 1
    assert cells[("Sunday", 9)] is None
    assert len(out) == 14


def test_billing_distribution(spark, golden):
    out = jobs.billing_distribution(spark, golden).collect()
    assert len(out) == 40
    filled = {r["bin"]: r["n"] for r in out if r["n"]}
    assert filled == {0: 1, 20: 1, 30: 1, 39: 1}
    assert out[0]["mean"] == 325.0 and out[0]["median"] == 350.0
    assert out[0]["bin_lo"] == 100.0 and out[0]["bin_hi"] == 110.0


def test_age_vs_billing(spark, golden):
    got = rows(jobs.age_vs_billing(spark, golden), "specialization", "age", "amount")
    assert got == [("Cardiology", 36.0, 100.0), ("Ear-Nose", 46.0, 400.0), ("Neurology", 36.0, 100.0)]


def test_age_by_gender(spark, golden):
    got = {r["gender"]: r for r in jobs.age_by_gender(spark, golden).collect()}
    assert got["Female"]["n"] == 1 and got["Female"]["median"] == 36.0
    assert got["Male"]["n"] == 1 and got["Male"]["median"] == 46.0


def test_row_count_audit(spark, golden):
    got = rows(jobs.row_count_audit(spark, golden), "table_name", "step", "rows_before", "rows_after", "rows_dropped")
    assert ("appointments", "sparse", 6, 5, 1) in got
    assert ("appointments", "incomplete", 5, 4, 1) in got
    assert ("bills", "incomplete", 5, 4, 1) in got
    assert ("doctors", "sparse", 4, 3, 1) in got
    assert len(got) == 7


def test_full_refresh(spark, golden):
    got = rows(jobs.clinic_full_refresh(spark, golden), "table_name", "rows_read", "rows_written", "status")
    assert got == [
        ("appointments", 6, 4, "ok"),
        ("bills", 5, 4, "ok"),
        ("doctors", 4, 3, "ok"),
        ("patients", 4, 4, "ok"),
        ("treatments", 4, 4, "ok"),
    ]


def test_stored_reports(spark, golden):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="reports-", dir="/tmp"))
    load_datasets(spark, warehouse, clean_tables(spark, golden))
    counts = dict(rows(run_reports(spark, warehouse, as_of=D(2026, 1, 1)), "report_name", "n_rows"))
    stored = lambda name, *cols: rows(warehouse.read(name), *cols)
    want = {
        "revenue_trend": [("2023-08", 600.0), ("2023-09", 800.0)],
        "new_patients_trend": [("2022-01", 1), ("2022-02", 3)],
        "top_doctors_by_revenue": [("Ana Reyes", 200.0), ("Bo Kim", 400.0)],
        "appointments_by_specialization": [("Cardiology", 1), ("Ear-Nose", 1), ("Neurology", 1)],
        "payment_status_by_method": [("Card", "Paid", 1), ("Card", "Pending", 1), ("Cash", "Paid", 2), ("Cash", "Pending", 0)],
        "age_vs_billing": [("Cardiology", 36.0, 100.0), ("Ear-Nose", 46.0, 400.0), ("Neurology", 36.0, 100.0)],
        "age_by_gender": [("Female", 1, *[36.0] * 5, 0), ("Male", 1, *[46.0] * 5, 0)],
    }
    assert {name: stored(name, *warehouse.read(name).columns) for name in want} == want
    assert {name: counts[name] for name in want} == {name: len(found) for name, found in want.items()}
    assert (counts["appointment_heatmap"], counts["billing_distribution"]) == (14, 40)
    busy = warehouse.read("appointment_heatmap").where("n > 0")
    assert rows(busy, "day_position", "hour", "n") == [(1, 9, 2), (3, 9, 1), (3, 15, 1)]
    assert rows(warehouse.read("billing_distribution").where("n > 0"), "bin", "n", "mean", "median") == [(b, 1, 325.0, 350.0) for b in (0, 20, 30, 39)]


def test_box_whiskers_and_outliers(spark):
    ages = {"Female": [10, 20, 30, 40, 100, None], "Male": [120, 56, 1, 54, 50, 52], "Other": [7, 7]}
    points = spark.createDataFrame([(g, a and float(a)) for g, own in ages.items() for a in own], "gender string, age double")
    assert [tuple(r) for r in box_stats(points, "gender", "age").collect()] == [
        ("Female", 5, 20.0, 30.0, 40.0, 10.0, 40.0, 1), ("Male", 6, 50.5, 53.0, 55.5, 50.0, 56.0, 2), ("Other", 2, 7.0, 7.0, 7.0, 7.0, 7.0, 0),
    ]


def test_preview_of_stored_tables(spark):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="preview-", dir="/tmp"))
    keys = {"long": ["b", "é", "a", "B", "a", None, "c"], "short": ["2", None, "10"], "empty": []}
    for name, own in keys.items():
        warehouse.write(name, spark.createDataFrame([(k, 1) for k in own], "id string, x int"))
    found = [tuple(r) for r in verify_load_preview(warehouse, tuple(keys)).collect()]
    want = {"long": ["B", "a", "a", "b", "c"], "short": ["10", "2", None]}
    assert sorted(found, key=lambda r: r[:2]) == [(name, i, k) for name, own in want.items() for i, k in enumerate(own, 1)]


def test_rejected_rows(spark, golden):
    found = sorted((r.table_name, r.reasons, r.raw_row) for r in jobs.rejected_rows(spark, golden).collect())
    dropped = [("appointments", 4, ["appointment_date"]), ("appointments", 5, ["sparse"]), ("bills", 4, ["payment_method"]), ("doctors", 3, ["sparse"])]
    assert found == sorted((t, why, list(ROWS[t][i])) for t, i, why in dropped)
