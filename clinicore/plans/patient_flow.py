"""How patients move through the clinics: journeys, lead times, returns, value, use of slots and beds.

All reports are grouped aggregates and joins on one row per key; nothing here
compares a patient's visits pair by pair.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicore.functions.parsing import month_label, sum_money
from clinicore.functions.text import strip_unicode

UNKNOWN = "Unknown"

MOST_BEDS_IN_USE = 0.85
MICROS_PER_HOUR = 3600e6
READINGS_PER_PART = 200_000


def known_events(events: DataFrame) -> DataFrame:
    """Events with an appointment, a time and a ``kind``, whatever its case and padding."""
    kind = F.lower(strip_unicode("event_type"))
    return events.withColumn("kind", kind).where("appointment_id is not null and kind is not null and event_at is not null")


def first_event(kind: str) -> Column:
    """Aggregate: the earliest time of an event kind."""
    return F.min(F.when(F.col("kind") == kind, F.col("event_at")))


def wait_minutes() -> Column:
    """Minutes from check-in to the start of care; null if either is missing or they are out of order."""
    wait = F.expr("timestampdiff(MICROSECOND, checked_in_at, seen_at)") / 60e6
    return F.when(wait >= 0, wait)


def appointment_journeys(events: DataFrame) -> DataFrame:
    """One row per appointment of the front desk's event log; the earliest event of each kind counts.

    The score is that of the latest survey with 1 to 5 points, the lowest of several at that time.
    """
    known = known_events(events)
    surveyed = F.when((F.col("kind") == "survey") & F.col("score").between(1, 5), F.struct("event_at", (-F.col("score")).alias("score")))
    rows = known.groupBy("appointment_id").agg(
        first_event("booked").alias("booked_at"),
        F.count_distinct(F.when(F.col("kind") == "rescheduled", F.col("event_at"))).alias("n_rescheduled"),
        first_event("cancelled").alias("cancelled_at"),
        first_event("checked_in").alias("checked_in_at"),
        first_event("seen").alias("seen_at"),
        F.max(surveyed).alias("survey"),
    )
    return rows.select(
        "appointment_id", "booked_at", "n_rescheduled", "cancelled_at", "checked_in_at", "seen_at",
        wait_minutes().alias("wait_minutes"), (-F.col("survey.score")).alias("score"),
    )


def no_show_by_lead_time(appointments: DataFrame, journeys: DataFrame) -> DataFrame:
    """No-show rate by whole weeks between booking and visit, among visits with a known outcome."""
    visits = appointments.where(F.col("status").isin("Completed", "No-Show")).select("appointment_id", "appointment_date", "status").distinct()
    booked = journeys.where("booked_at is not null").select("appointment_id", F.to_date("booked_at").alias("booked_on"))
    ahead = visits.join(booked, "appointment_id").withColumn("lead_days", F.datediff("appointment_date", "booked_on")).where("lead_days >= 0")
    counts = ahead.groupBy(F.expr("cast(lead_days div 7 as int)").alias("lead_weeks")).agg(
        F.count(F.lit(1)).alias("n_visits"), F.count_if(F.col("status") == "No-Show").alias("n_no_show")
    )
    return counts.withColumn("no_show_rate", F.col("n_no_show") / F.col("n_visits"))


def returned_visits(appointments: DataFrame, days: int = 30) -> DataFrame:
    """Completed visits, each with ``returned``: whether its patient came again within ``days`` days.

    Whether a patient returned depends on the next day with a visit only, so each patient's
    days are looked at once, in order.
    """
    visits = appointments.where("status = 'Completed'").select("appointment_id", "patient_id", "doctor_id", "appointment_date").distinct()
    by_patient = Window.partitionBy("patient_id").orderBy("appointment_date")
    returned = visits.select("patient_id", "appointment_date").distinct().withColumn(
        "returned", F.coalesce(F.datediff(F.lead("appointment_date").over(by_patient), "appointment_date") <= days, F.lit(False))
    )
    return visits.join(returned, ["patient_id", "appointment_date"])


def readmission_within(appointments: DataFrame, doctors: DataFrame, days: int = 30) -> DataFrame:
    """Per month and specialization, completed visits whose patient returned within ``days`` days."""
    fields = doctors.where("specialization is not null").select("doctor_id", "specialization").distinct()
    rows = returned_visits(appointments, days).join(fields, "doctor_id")
    counts = rows.groupBy(month_label("appointment_date").alias("month"), "specialization").agg(
        F.count(F.lit(1)).alias("n_visits"), F.count_if("returned").alias("n_readmitted")
    )
    return counts.withColumn("readmission_rate", F.col("n_readmitted") / F.col("n_visits"))


def patient_lifetime_value(bills: DataFrame, appointments: DataFrame) -> DataFrame:
    """Amounts over a patient's whole history, with the first and last completed visit."""
    part = lambda *labels: sum_money(F.when(F.col("payment_status").isin(*labels), F.col("amount")))
    money = bills.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("n_bills"), sum_money("amount").alias("billed"), part("Paid").alias("paid"), part("Pending", "Failed").alias("outstanding")
    )
    visits = appointments.where("status = 'Completed'").groupBy("patient_id").agg(
        F.min("appointment_date").alias("first_visit"), F.max("appointment_date").alias("last_visit")
    )
    return money.join(visits, "patient_id", "full").na.fill(0, ["n_bills", "billed", "paid", "outstanding"])


def doctor_utilization(appointments: DataFrame, schedules: DataFrame) -> DataFrame:
    """Booked and completed slots per doctor and week against the capacity valid on its Monday."""
    week = F.date_trunc("week", "appointment_date").cast("date").alias("week")
    own = appointments.where(F.col("doctor_id") != UNKNOWN).select("doctor_id", week, "appointment_id", "status")
    done = F.when(F.col("status") == "Completed", F.col("appointment_id"))
    used = own.groupBy("doctor_id", "week").agg(F.count_distinct("appointment_id").alias("booked"), F.count_distinct(done).alias("completed"))
    entries = schedules.na.drop().groupBy("doctor_id", "valid_from").agg(F.max("weekly_slots").alias("capacity"))
    until = F.lead("valid_from").over(Window.partitionBy("doctor_id").orderBy("valid_from"))
    # The calendar is one row: a list of weeks, however many appointments there are.
    calendar = own.agg(F.collect_set("week").alias("weeks"))
    valid = F.expr("filter(weeks, w -> w >= valid_from and (until is null or w < until))")
    offered = entries.withColumn("until", until).crossJoin(calendar).select("doctor_id", F.explode(valid).alias("week"), "capacity")
    rows = offered.join(used, ["doctor_id", "week"], "full").na.fill(0, ["booked", "completed"])
    share = lambda c: F.when(F.col("capacity") > 0, F.col(c) / F.col("capacity"))
    return rows.select("doctor_id", "week", "capacity", "booked", "completed", share("booked").alias("booked_share"), share("completed").alias("completed_share"))


def retention_cohorts(appointments: DataFrame) -> DataFrame:
    """Per month of first completed visits, the patients who come back in each later month."""
    month = F.trunc("appointment_date", "month").alias("month")
    active = appointments.where("status = 'Completed'").select("patient_id", month).distinct()
    since = active.withColumn("cohort", F.min("month").over(Window.partitionBy("patient_id")))
    months = F.months_between("month", "cohort").cast("int").alias("months_since")
    counts = since.groupBy("cohort", months).agg(F.count(F.lit(1)).alias("n_patients"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_patients"))).over(Window.partitionBy("cohort"))
    return counts.select(
        month_label("cohort").alias("cohort_month"), "months_since", size.alias("cohort_size"), "n_patients", (F.col("n_patients") / size).alias("retention")
    )


def bed_days(events: DataFrame) -> DataFrame:
    """Observed bed time, cut at midnight: bed_id, hospital_branch, free, day, starts_at, ends_at.

    A reading holds until the bed's next one; a bed is not observed before its first and after
    its last. Of several readings at one time, occupied wins, then the first branch by name.
    """
    chosen = F.min(F.struct((~F.col("occupied")).alias("free"), "hospital_branch")).alias("r")
    # Readings pack so well that parts of equal stored size would hold many millions of them; parts are made by their number.
    parts = 1 + events.count() // READINGS_PER_PART
    dealt = events.na.drop().repartition(parts, "bed_id")
    readings = dealt.groupBy("bed_id", "reading_at").agg(chosen).select("bed_id", "reading_at", "r.*")
    until = F.lead("reading_at").over(Window.partitionBy("bed_id").orderBy("reading_at"))
    spans = readings.withColumn("until", until).where("until is not null")
    days = spans.withColumn("day", F.explode(F.expr("sequence(to_date(reading_at), to_date(until))")))
    starts, ends = F.expr("greatest(reading_at, cast(day as timestamp_ntz))"), F.expr("least(until, cast(date_add(day, 1) as timestamp_ntz))")
    parts = days.select("bed_id", "hospital_branch", "free", "day", starts.alias("starts_at"), ends.alias("ends_at"))
    # A span that ends at midnight has no time on the next day.
    return parts.where("starts_at < ends_at")


def bed_occupancy_by_day(events: DataFrame) -> DataFrame:
    """Observed and occupied bed hours per branch and day."""
    parts = bed_days(events).withColumn("micros", F.expr("timestampdiff(MICROSECOND, starts_at, ends_at)"))
    hours = lambda c: F.coalesce(F.sum(c), F.lit(0)) / MICROS_PER_HOUR
    rows = parts.groupBy("hospital_branch", "day").agg(
        F.count_distinct("bed_id").alias("n_beds"),
        hours(F.col("micros")).alias("observed_hours"),
        hours(F.when(~F.col("free"), F.col("micros"))).alias("occupied_hours"),
    )
    rate = F.col("occupied_hours") / F.col("observed_hours")
    return rows.withColumn("occupancy_rate", rate).withColumn("over_target", F.col("occupancy_rate") > MOST_BEDS_IN_USE)


def return_curve(appointments: DataFrame) -> DataFrame:
    """Chance that a patient is back within so many days of a visit (Kaplan-Meier estimate).

    A visit is a patient's day with a completed appointment. One without a next visit counts as at risk
    for as long as it could be watched, until the latest visit of all.
    """
    visits = appointments.where("status = 'Completed'").select("patient_id", "appointment_date").distinct()
    gap = F.datediff(F.lead("appointment_date").over(Window.partitionBy("patient_id").orderBy("appointment_date")), "appointment_date")
    # From here on there is one row per gap, and one per date of visits without a next one.
    counts = visits.withColumn("gap", gap).groupBy("gap", F.expr("if(gap is null, appointment_date, null)").alias("last_seen")).agg(F.count(F.lit(1)).alias("n"))
    every = Window.partitionBy()
    watched = F.datediff(F.max("last_seen").over(every), "last_seen")
    days = counts.select(F.coalesce("gap", watched).alias("days"), "n", F.expr("if(gap is null, 0, n)").alias("back"))
    totals = days.groupBy("days").agg(F.sum("n").alias("n"), F.sum("back").alias("n_returned"))
    at_risk = totals.withColumn("n_at_risk", F.sum("n").over(every.orderBy(F.desc("days")))).where("n_returned > 0")
    stayed = F.product(1 - F.col("n_returned") / F.col("n_at_risk")).over(every.orderBy("days"))
    return at_risk.select("days", "n_at_risk", "n_returned", (1 - stayed).alias("p_returned"))


# Each KPI with its target; satisfaction should reach it, the others stay within it.
SATISFACTION = "patient_satisfaction"
KPI_TARGETS = {"average_wait_minutes": 30.0, SATISFACTION: 4.0, "bed_occupancy_rate": MOST_BEDS_IN_USE, "readmission_rate": 0.10}


def kpi_values(journeys: DataFrame, occupancy: DataFrame, visits: DataFrame, name: str, period: Callable[[str], Column]) -> DataFrame:
    """Waiting time, satisfaction, bed occupancy and readmission per period: columns ``name``, kpi, value.

    ``journeys``, ``occupancy`` and ``visits`` come from :func:`appointment_journeys`,
    :func:`bed_occupancy_by_day` and :func:`returned_visits`; ``period`` makes the period from a date column.
    """

    def values(df: DataFrame, date: str, kpi: str, value: Column) -> DataFrame:
        rows = df.where(F.col(date).isNotNull()).groupBy(period(date).alias(name)).agg(value.alias("value")).where("value is not null")
        return rows.select(name, F.lit(kpi).alias("kpi"), "value")

    parts = [
        values(journeys, "checked_in_at", "average_wait_minutes", F.avg("wait_minutes")),
        values(journeys, "checked_in_at", SATISFACTION, F.avg("score")),
        values(occupancy, "day", "bed_occupancy_rate", F.sum("occupied_hours") / F.sum("observed_hours")),
        values(visits, "appointment_date", "readmission_rate", F.avg(F.col("returned").cast("int"))),
    ]
    return reduce(DataFrame.unionByName, parts)


def kpi_scorecard(journeys: DataFrame, occupancy: DataFrame, visits: DataFrame) -> DataFrame:
    """The four KPIs per month against their targets (see :func:`kpi_values`)."""
    target = F.coalesce(*(F.when(F.col("kpi") == kpi, F.lit(t)) for kpi, t in KPI_TARGETS.items()))
    scored = kpi_values(journeys, occupancy, visits, "month", month_label).withColumn("target", target)
    met = F.when(F.col("kpi") == SATISFACTION, F.col("value") >= F.col("target")).otherwise(F.col("value") <= F.col("target"))
    return scored.select("month", "kpi", "value", "target", met.alias("met"))


BASELINE_DAYS = 56
DRIFT_SLACK, DRIFT_LIMIT = 0.5, 5.0


def drifts(days: pd.DataFrame) -> pd.DataFrame:
    """Shifts of one KPI by cumulative sums (CUSUM) over its days in order; see :func:`kpi_drift`."""
    days = days.sort_values("day", ignore_index=True)
    found, start = [], 0
    while start + BASELINE_DAYS < len(days):
        usual = days["value"][start : start + BASELINE_DAYS]
        mean, spread = usual.mean(), 0.0 if usual.min() == usual.max() else usual.std()
        sums = {"up": 0.0, "down": 0.0}
        since = dict.fromkeys(sums, start + BASELINE_DAYS)
        start = len(days)
        for i in range(since["up"], len(days)):
            z = (days["value"][i] - mean) / spread if spread else 0.0
            for direction, shift in (("up", z), ("down", -z)):
                sums[direction] = max(0.0, sums[direction] + shift - DRIFT_SLACK)
                if not sums[direction]:
                    since[direction] = i + 1
            drifted = [d for d in sums if sums[d] > DRIFT_LIMIT]
            if drifted:
                found.append((days["kpi"][0], days["day"][i], drifted[0], days["day"][since[drifted[0]]], mean))
                start = i + 1
                break
    return pd.DataFrame(found, columns=["kpi", "detected_on", "direction", "drift_start", "baseline_mean"])


def kpi_drift(journeys: DataFrame, occupancy: DataFrame, visits: DataFrame) -> DataFrame:
    """Days on which one of the four KPIs has shifted from its usual level.

    The first 56 days with a value set the level and its spread. Later deviations, in standard deviations less
    0.5, are added up, upwards and downwards, never below 0; above 5 the KPI has drifted since the sum was last 0, and
    the next 56 days set a new level. Each KPI is one group with one row per day.
    """
    daily = kpi_values(journeys, occupancy, visits, "day", lambda date: F.to_date(date))
    return daily.groupBy("kpi").applyInPandas(drifts, "kpi string, detected_on date, direction string, drift_start date, baseline_mean double")
