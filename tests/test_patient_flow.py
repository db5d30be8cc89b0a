"""Patient-flow reports on small made-up tables with hand-computed results."""

from __future__ import annotations

import datetime as dt

import pytest

from clinicore.plans import jobs
from clinicore.plans import patient_flow as flow

D = lambda text: dt.date.fromisoformat(text)
T = lambda text: dt.datetime.fromisoformat(text)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def visits(spark, data):
    return spark.createDataFrame([(a, p, d, D(day), s) for a, p, d, day, s in data], "appointment_id string, patient_id string, doctor_id string, appointment_date date, status string")


def test_journeys_and_lead_time(spark):
    events = [
        (1, "A1", " Booked", T("2024-01-01 10:00"), None), (2, "A1", "booked", T("2024-01-02 10:00"), None), (1, "A1", " Booked", T("2024-01-01 10:00"), None),
        (3, "A1", "RESCHEDULED", T("2024-01-03 10:00"), None), (4, "A1", "rescheduled", T("2024-01-03 10:00"), None),
        (5, "A1", "checked_in", T("2024-01-20 09:00"), None), (6, "A1", "seen", T("2024-01-20 09:30:30"), None),
        (7, "A1", "survey", T("2024-01-21 09:00"), 9), (8, "A1", "survey", T("2024-01-20 12:00"), 4), (9, "A1", "survey", T("2024-01-20 12:00"), 2),
        (10, "A2", "checked_in", T("2024-01-20 09:00"), None), (11, "A2", "seen", T("2024-01-20 08:00"), None), (12, None, "seen", T("2024-01-20 08:00"), None), (13, "A3", None, T("2024-01-20 08:00"), None),
    ]
    log = spark.createDataFrame(events, "event_id long, appointment_id string, event_type string, event_at timestamp_ntz, score long")
    found = flow.appointment_journeys(log)
    assert rows(found) == [
        ("A1", T("2024-01-01 10:00"), 1, None, T("2024-01-20 09:00"), T("2024-01-20 09:30:30"), 30.5, 2),
        ("A2", None, 0, None, T("2024-01-20 09:00"), T("2024-01-20 08:00"), None, None),
    ]
    made = visits(spark, [("A1", "P1", "D1", "2024-01-20", "No-Show")] * 2 + [("A1", "P1", "D1", "2023-12-20", "Completed"), ("A2", "P1", "D1", "2024-01-20", "Completed")])
    assert rows(flow.no_show_by_lead_time(made, found)) == [(2, 1, 1, 1.0)]


def test_readmission(spark):
    made = visits(spark, [
        ("A1", "P1", "D1", "2024-01-01", "Completed"), ("A1", "P1", "D1", "2024-01-01", "Completed"), ("A2", "P1", "D1", "2024-01-01", "Completed"),
        ("A3", "P1", "D9", "2024-01-31", "Completed"), ("A4", "P1", "D1", "2024-03-10", "Completed"), ("A5", "P2", "D1", "2024-01-05", "Completed"), ("A6", "P2", "D1", "2024-01-06", "No-Show"),
    ])
    doctors = spark.createDataFrame([("D1", "Heart"), ("D1", "Heart"), ("D1", "Lung"), ("D9", None)], "doctor_id string, specialization string")
    heart = [("2024-01", "Heart", 3, 2, 2 / 3), ("2024-03", "Heart", 1, 0, 0.0)]
    assert rows(flow.readmission_within(made, doctors)) == sorted(heart + [(m, "Lung", *r) for m, _, *r in heart], key=str)


def test_lifetime_value(spark):
    bills = spark.createDataFrame([("P1", 10.5, "Paid"), ("P1", 10.5, "Paid"), ("P1", -1.0, "Failed"), ("P1", 2.0, "odd"), ("P3", 1e40, "Pending")], "patient_id string, amount double, payment_status string")
    made = visits(spark, [("A1", "P1", "D", "2024-01-01", "Completed"), ("A2", "P1", "D", "2024-02-01", "Completed"), ("A3", "P2", "D", "2024-02-01", "Completed"), ("A4", "P1", "D", "2025-02-01", "No-Show")])
    assert rows(flow.patient_lifetime_value(bills, made)) == [
        ("P1", 4, 22.0, 21.0, -1.0, D("2024-01-01"), D("2024-02-01")), ("P2", 0, 0.0, 0.0, 0.0, D("2024-02-01"), D("2024-02-01")), ("P3", 1, 1e40, 0.0, 1e40, None, None),
    ]


def test_utilization(spark):
    made = visits(spark, [("A1", "P", "D1", "2024-01-03", "Completed"), ("A1", "P", "D1", "2024-01-03", "Scheduled"), ("A2", "P", "D1", "2024-01-07", "No-Show"), ("A3", "P", "D2", "2024-01-08", "Completed"), ("A4", "P", "Unknown", "2024-01-15", "Completed")])
    plan = spark.createDataFrame([("D1", D("2023-12-25"), 4), ("D1", D("2024-01-02"), 0), ("D1", D("2024-01-02"), None)], "doctor_id string, valid_from date, weekly_slots long")
    assert rows(flow.doctor_utilization(made, plan)) == [
        ("D1", D("2024-01-01"), 4, 2, 1, 0.5, 0.25), ("D1", D("2024-01-08"), 0, 0, 0, None, None), ("D2", D("2024-01-08"), None, 1, 1, None, None),
    ]


def test_retention(spark):
    made = visits(spark, [
        ("A1", "P1", "D", "2023-12-31", "Completed"), ("A1", "P1", "D", "2023-12-31", "Completed"), ("A2", "P1", "D", "2024-02-01", "Completed"), ("A3", "P1", "D", "2024-02-09", "Completed"),
        ("A4", "P2", "D", "2023-12-01", "Completed"), ("A5", "P2", "D", "2024-01-01", "No-Show"), ("A6", "P3", "D", "2024-02-29", "Completed"),
    ])
    assert rows(flow.retention_cohorts(made)) == [("2023-12", 0, 2, 2, 1.0), ("2023-12", 2, 2, 1, 0.5), ("2024-02", 0, 1, 1, 1.0)]


BEDS = "bed_id long, hospital_branch string, reading_at timestamp_ntz, occupied boolean"


def test_bed_occupancy(spark):
    readings = [
        (1, "N", T("2024-01-01 18:00"), True), (1, "N", T("2024-01-02 06:00"), False), (1, "N", T("2024-01-03 00:00"), True), (1, "N", T("2024-01-01 18:00"), True),
        # at one time, occupied comes before free and branch N before S
        (2, "N", T("2024-01-01 00:00"), False), (2, "S", T("2024-01-01 00:00"), True), (2, "T", T("2024-01-01 00:00"), True), (2, "S", T("2024-01-01 01:30"), False),
        (3, "N", T("2024-01-01 00:00"), True), (3, None, T("2024-01-01 09:00"), True), (None, "N", T("2024-01-01 09:00"), True),
    ]
    found = flow.bed_occupancy_by_day(spark.createDataFrame(readings, BEDS))
    assert rows(found) == [
        ("N", D("2024-01-01"), 1, 6.0, 6.0, 1.0, True), ("N", D("2024-01-02"), 1, 24.0, 6.0, 0.25, False), ("S", D("2024-01-01"), 1, 1.5, 1.5, 1.0, True),
    ]


def test_scorecard(spark):
    seen = [("A1", T("2024-01-05 09:00"), 20.0, 3), ("A2", T("2024-01-06 09:00"), 50.0, None), ("A3", T("2024-02-06 09:00"), None, 4), ("A4", None, 1.0, 1)]
    journeys = spark.createDataFrame(seen, "appointment_id string, checked_in_at timestamp_ntz, wait_minutes double, score long")
    beds = spark.createDataFrame([(D("2024-01-01"), 24.0, 24.0), (D("2024-01-02"), 8.0, 0.0)], "day date, observed_hours double, occupied_hours double")
    made = visits(spark, [("A1", "P1", "D9", "2024-01-05", "Completed"), ("A2", "P1", "D9", "2024-01-06", "Completed")])
    assert rows(flow.kpi_scorecard(journeys, beds, flow.returned_visits(made))) == [
        ("2024-01", "average_wait_minutes", 35.0, 30.0, False), ("2024-01", "bed_occupancy_rate", 0.75, 0.85, True),
        ("2024-01", "patient_satisfaction", 3.0, 4.0, False), ("2024-01", "readmission_rate", 0.5, 0.1, False), ("2024-02", "patient_satisfaction", 4.0, 4.0, True),
    ]


def test_return_curve(spark):
    days = {"P1": ["2024-01-01", "2024-01-03", "2024-01-08"], "P2": ["2024-01-02", "2024-01-04"], "P3": ["2024-01-11"], "P4": ["2024-01-05"]}
    made = visits(spark, [("A", p, "D", d, "Completed") for p, ds in days.items() for d in ds] * 2 + [("A", "P1", "D", "2024-01-02", "No-Show")])
    # gaps 2, 2 and 5; watched until January 11: 3, 7, 0 and 6 days
    assert rows(flow.return_curve(made)) == [(2, 6, 2, pytest.approx(1 / 3)), (5, 3, 1, pytest.approx(5 / 9))]
    assert rows(flow.return_curve(made.limit(0))) == []


def test_kpi_drift(spark):
    # 56 usual days between 9 and 11, a quiet one, three high ones, then a level without spread
    waits = [10.0 + (-1) ** i for i in range(56)] + [10.0, 13.0, 13.0, 13.0] + [20.0] * 60
    day = lambda i: T("2024-01-01 09:00") + dt.timedelta(days=i)
    journeys = spark.createDataFrame([(day(i), w, None) for i, w in enumerate(waits)] * 2, "checked_in_at timestamp_ntz, wait_minutes double, score long")
    beds = spark.createDataFrame([], "day date, observed_hours double, occupied_hours double")
    seen = spark.createDataFrame([], "appointment_date date, returned boolean")
    assert rows(flow.kpi_drift(journeys, beds, seen)) == [("average_wait_minutes", day(59).date(), "up", day(57).date(), 10.0)]


def test_jobs_run_on_odd_tables(spark, odd_dir):
    for job in (jobs.appointment_journeys, jobs.no_show_by_lead_time, jobs.readmission_within_30_days, jobs.patient_lifetime_value, jobs.doctor_utilization,
                jobs.patient_retention_cohorts, jobs.bed_occupancy_by_day, jobs.monthly_kpi_scorecard,
                jobs.bed_peak_load, jobs.occupancy_at_check_in, jobs.return_curve, jobs.kpi_drift, jobs.patient_history):
        assert job(spark, odd_dir).count() > 0


def test_parts_of_bed_readings_hold_a_given_number(spark, monkeypatch):
    monkeypatch.setattr(flow, "READINGS_PER_PART", 10)
    readings = [(bed, "North", T("2024-01-01 10:00") + dt.timedelta(hours=h), True) for bed in range(40) for h in range(2)]
    days = flow.bed_days(spark.createDataFrame(readings, "bed_id int, hospital_branch string, reading_at timestamp_ntz, occupied boolean"))
    assert days.rdd.getNumPartitions() == 9 and days.count() == 40
