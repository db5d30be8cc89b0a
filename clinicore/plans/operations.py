"""Operational reports over the clean tables: revenue, collections, workload,
visit patterns and reconciliation.

Where a report joins a large table to a per-key attribute, the large side is
first aggregated to one row per join key (map-side partial aggregation), so the
join moves per-key totals instead of detail rows and a hot key (one doctor with
a tenth of all visits, one patient with hundreds) costs one row, not a skewed
partition.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicore.functions.parsing import (
    age_years,
    hour_of_time,
    month_label,
    sum_money,
    weekday_name,
)
from clinicore.operators.relational import first_per_key
from clinicore.operators.stats import grouped_percentiles


def monthly_billed_revenue(bills: DataFrame) -> DataFrame:
    """Every clean bill once, in the month of its bill date."""
    return (
        bills.select(month_label("bill_date").alias("month"), "amount")
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("n_bills"), sum_money("amount").alias("revenue"))
        .orderBy("month")
    )


def payment_collection_by_month(bills: DataFrame) -> DataFrame:
    """Per bill month: bills, amounts billed, paid, pending and failed."""

    def status_sum(label: str) -> Column:
        return F.coalesce(sum_money(F.when(F.col("payment_status") == label, F.col("amount"))), F.lit(0.0))

    return (
        bills.withColumn("month", month_label("bill_date"))
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("n_bills"),
            F.coalesce(sum_money("amount"), F.lit(0.0)).alias("billed"),
            status_sum("Paid").alias("paid"),
            status_sum("Pending").alias("pending"),
            status_sum("Failed").alias("failed"),
        )
        .orderBy("month")
    )


def outstanding_balance_by_patient(bills: DataFrame) -> DataFrame:
    """Per patient, the amount of bills still pending or failed and the oldest such bill."""
    return (
        bills.where(F.col("payment_status").isin("Pending", "Failed"))
        .groupBy("patient_id")
        .agg(
            F.count(F.lit(1)).alias("n_bills"),
            sum_money("amount").alias("outstanding"),
            F.min("bill_date").alias("oldest_bill_date"),
        )
    )


def _bill_totals_by(bills: DataFrame, key: str) -> DataFrame:
    return bills.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), sum_money("amount").alias("_sum"))


def treatment_cost_vs_bill(treatments: DataFrame, bills: DataFrame) -> DataFrame:
    """Per treatment id: its (smallest) cost, the bills for it, their total and the difference."""
    costs = treatments.where(F.col("treatment_id").isNotNull()).groupBy("treatment_id").agg(F.min("cost").alias("cost"))
    billed = _bill_totals_by(bills.where(F.col("treatment_id").isNotNull()), "treatment_id")
    j = costs.join(billed, "treatment_id", "left")
    total = F.coalesce(F.col("_sum"), F.lit(0.0))
    return j.select(
        "treatment_id",
        "cost",
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n_bills"),
        total.alias("billed"),
        F.round(total - F.col("cost"), 3).alias("difference"),
    )


def revenue_by_treatment_type(bills: DataFrame, treatments: DataFrame) -> DataFrame:
    """Joined rows and revenue per treatment type; bills without a treatment under null.

    Bills are summed per treatment id before the join, then each treatment row
    of that id takes the totals, which equals joining every bill to every
    matching treatment row.
    """
    per_id = _bill_totals_by(bills, "treatment_id")
    types = treatments.where(F.col("treatment_id").isNotNull()).select(F.col("treatment_id").alias("_t_id"), "treatment_type")
    j = per_id.join(types, per_id["treatment_id"] == types["_t_id"], "left")
    return j.groupBy("treatment_type").agg(
        F.sum("_n").cast("long").alias("n_rows"), sum_money("_sum").alias("revenue")
    )


def revenue_by_specialization(tables: dict[str, DataFrame]) -> DataFrame:
    """Revenue per specialization, each bill once, reached through treatment, visit and doctor.

    A bill that reaches exactly one specialization belongs to it; none or several
    go to the null row. Specializations are resolved per treatment id first (a
    small, distinct mapping), so bills never fan out.
    """
    t = tables["treatments"].where(F.col("treatment_id").isNotNull() & F.col("appointment_id").isNotNull())
    t = t.select("treatment_id", "appointment_id").distinct()
    a = tables["appointments"].select("appointment_id", "doctor_id").distinct()
    d = tables["doctors"].where(F.col("specialization").isNotNull()).select("doctor_id", "specialization").distinct()
    visit_spec = a.join(d, "doctor_id").select("appointment_id", "specialization").distinct()
    treat_spec = (
        t.join(visit_spec, "appointment_id")
        .select("treatment_id", "specialization")
        .distinct()
        .groupBy("treatment_id")
        .agg(F.count(F.lit(1)).alias("_k"), F.min("specialization").alias("_spec"))
        .select(F.col("treatment_id").alias("_t_id"), F.when(F.col("_k") == 1, F.col("_spec")).alias("_one"))
    )
    per_id = _bill_totals_by(tables["bills"], "treatment_id")
    j = per_id.join(treat_spec, per_id["treatment_id"] == treat_spec["_t_id"], "left")
    return (
        j.groupBy(F.col("_one").alias("specialization"))
        .agg(F.sum("_n").cast("long").alias("n_bills"), sum_money("_sum").alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_last(), "specialization")
    )


def doctor_workload_monthly(appointments: DataFrame) -> DataFrame:
    """Appointments per doctor and month with completed and no-show counts."""
    return (
        appointments.withColumn("month", month_label("appointment_date"))
        .groupBy("doctor_id", "month")
        .agg(
            F.count(F.lit(1)).alias("n_appointments"),
            F.count_if(F.col("status") == "Completed").alias("n_completed"),
            F.count_if(F.col("status") == "No-Show").alias("n_no_show"),
        )
        .orderBy(F.col("n_appointments").desc(), "doctor_id", "month")
    )


def no_show_rate_by_slot(appointments: DataFrame) -> DataFrame:
    """No-show rate by weekday and hour among visits whose outcome is known."""
    known = appointments.where(F.col("status").isin("Completed", "No-Show"))
    return (
        known.select(
            weekday_name("appointment_date").alias("day_of_week"),
            hour_of_time("appointment_time").alias("hour"),
            (F.col("status") == "No-Show").alias("_ns"),
        )
        .groupBy("day_of_week", "hour")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("_ns").alias("n_no_show"))
        .withColumn("rate", F.col("n_no_show") / F.col("n"))
    )


def appointment_status_by_month(appointments: DataFrame) -> DataFrame:
    """Appointments per month and status label as cleaned."""
    return (
        appointments.withColumn("month", month_label("appointment_date"))
        .groupBy("month", "status")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("month", "status")
    )


def patient_visit_frequency(appointments: DataFrame) -> DataFrame:
    """How many patients have each number of appointments."""
    per_patient = appointments.groupBy("patient_id").agg(F.count(F.lit(1)).alias("visits"))
    return per_patient.groupBy("visits").agg(F.count(F.lit(1)).alias("n_patients")).orderBy("visits")


def care_episodes(appointments: DataFrame, gap_days: int = 14) -> DataFrame:
    """Completed visits grouped per patient into episodes split by gaps over ``gap_days``.

    Visits are first reduced to distinct (patient, date) pairs, so a patient's
    window partition holds at most one row per calendar day.
    """
    visits = appointments.where(F.col("status") == "Completed").select("patient_id", "appointment_date").distinct()
    w = Window.partitionBy("patient_id").orderBy("appointment_date")
    starts = visits.withColumn(
        "_new",
        F.when(
            F.lag("appointment_date").over(w).isNull()
            | (F.datediff("appointment_date", F.lag("appointment_date").over(w)) > gap_days),
            1,
        ).otherwise(0),
    )
    numbered = starts.withColumn("episode_no", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    return numbered.groupBy("patient_id", "episode_no").agg(
        F.min("appointment_date").alias("start_date"),
        F.max("appointment_date").alias("end_date"),
        F.count(F.lit(1)).alias("n_visits"),
    )


def specialization_monthly_appointments(appointments: DataFrame, doctors: DataFrame) -> DataFrame:
    """Distinct appointments per month and specialization over all visits."""
    d = doctors.where(F.col("specialization").isNotNull()).select("doctor_id", "specialization").distinct()
    a = appointments.select("appointment_id", "doctor_id", month_label("appointment_date").alias("month"))
    return (
        a.join(d, "doctor_id")
        .select("month", "specialization", "appointment_id")
        .distinct()
        .groupBy("month", "specialization")
        .agg(F.count(F.lit(1)).alias("num_appointments"))
        .orderBy("month", "specialization")
    )


def days_to_bill(bills: DataFrame, treatments: DataFrame) -> DataFrame:
    """Days from treatment to bill per payment method: count, mean, exact median, max.

    Lags are whole days with a small range, so the exact median comes from
    per-(method, lag) counts rather than from every row.
    """
    t = treatments.where(F.col("treatment_id").isNotNull()).select("treatment_id", "treatment_date")
    lags = bills.join(t, "treatment_id").select(
        "payment_method", F.datediff("bill_date", "treatment_date").alias("lag")
    ).where(F.col("lag").isNotNull())
    med = grouped_percentiles(lags, ["payment_method"], "lag", {"median_lag": 0.5}).drop("n")
    basic = lags.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("n"), F.avg("lag").alias("mean_lag"), F.max("lag").alias("max_lag")
    )
    return basic.join(med, "payment_method").select("payment_method", "n", "mean_lag", "median_lag", "max_lag")


def patient_age_bands(patients: DataFrame, as_of: _dt.date | None = None) -> DataFrame:
    """Patients (one row per id) per ten-year age band and gender."""
    one = first_per_key(
        patients.where(F.col("patient_id").isNotNull()).select("patient_id", "date_of_birth", "gender"),
        ["patient_id"],
        ["date_of_birth", "gender"],
    )
    aged = one.withColumn("age", age_years("date_of_birth", as_of)).where(F.col("age").isNotNull())
    return (
        aged.withColumn("band", (F.floor(F.col("age") / 10) * 10).cast("int"))
        .groupBy("band", "gender")
        .agg(F.count(F.lit(1)).alias("n_patients"))
        .orderBy("band", "gender")
    )


def bill_amount_outliers(bills: DataFrame, treatments: DataFrame) -> DataFrame:
    """Bills far outside the interquartile range of their treatment type."""
    t = treatments.where(F.col("treatment_id").isNotNull()).select("treatment_id", "treatment_type")
    joined = bills.select("bill_id", "treatment_id", "amount").join(t, "treatment_id")
    q = grouped_percentiles(joined, ["treatment_type"], "amount", {"q1": 0.25, "q3": 0.75})
    # One row per treatment type; adaptive execution broadcasts it once its size is measured.
    fences = q.select(F.col("treatment_type").alias("_type"), "q1", "q3")
    iqr = F.col("q3") - F.col("q1")
    return (
        joined.join(fences, joined["treatment_type"].eqNullSafe(fences["_type"]))
        .where((F.col("amount") < F.col("q1") - 1.5 * iqr) | (F.col("amount") > F.col("q3") + 1.5 * iqr))
        .select("bill_id", "treatment_type", "amount", "q1", "q3")
    )


def insurance_provider_mix(patients: DataFrame, bills: DataFrame) -> DataFrame:
    """Per insurance provider: distinct patients, their bills and those paid through insurance."""
    members = patients.where(F.col("patient_id").isNotNull()).select("insurance_provider", "patient_id").distinct()
    per_patient = bills.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("payment_method") == "Insurance").alias("_ins")
    )
    j = members.join(per_patient, "patient_id", "left")
    return j.groupBy("insurance_provider").agg(
        F.count(F.lit(1)).alias("n_patients"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_bills"),
        F.coalesce(F.sum("_ins"), F.lit(0)).cast("long").alias("n_insurance_bills"),
    )


def branch_appointments(appointments: DataFrame, doctors: DataFrame) -> DataFrame:
    """Appointments and completed visits per hospital branch of the treating doctor."""
    per_doctor = appointments.groupBy("doctor_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("status") == "Completed").alias("_c")
    )
    d = doctors.where(F.col("doctor_id").isNotNull()).select("doctor_id", "hospital_branch")
    j = per_doctor.join(d, "doctor_id")
    return j.groupBy("hospital_branch").agg(
        F.sum("_n").cast("long").alias("n_appointments"), F.sum("_c").cast("long").alias("n_completed")
    )


def bills_appointments_fanout(bills: DataFrame, appointments: DataFrame) -> DataFrame:
    """Per billed patient: bills, appointments and the view rows their join produces."""
    b = bills.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n_bills"))
    a = appointments.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n_appointments"))
    j = b.join(a, "patient_id", "left").withColumn("n_appointments", F.coalesce("n_appointments", F.lit(0)).cast("long"))
    return j.withColumn("view_rows", F.col("n_bills") * F.greatest(F.col("n_appointments"), F.lit(1)))


LINKS = (
    ("appointments", "patient_id", "patients", "patient_id"),
    ("appointments", "doctor_id", "doctors", "doctor_id"),
    ("treatments", "appointment_id", "appointments", "appointment_id"),
    ("bills", "patient_id", "patients", "patient_id"),
    ("bills", "treatment_id", "treatments", "treatment_id"),
)


def referential_integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """References that point to nothing, per link between clean tables.

    Referencing values are counted per distinct value first, then anti-joined to
    the target's distinct keys.
    """
    frames = []
    for src, col, dst, dcol in LINKS:
        refs = tables[src].where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
        targets = tables[dst].where(F.col(dcol).isNotNull()).select(F.col(dcol).alias("_v")).distinct()
        orphans = refs.join(targets, "_v", "left_anti").agg(F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("n_orphans"))
        total = refs.agg(F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("n_refs"))
        link = f"{src}.{col}->{dst}.{dcol}"
        frames.append(_two_scalars(total, orphans, link))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _two_scalars(total: DataFrame, orphans: DataFrame, link: str) -> DataFrame:
    """Combine two one-row aggregates into one row without a join."""
    a = total.select(F.lit(link).alias("link"), "n_refs", F.lit(0).cast("long").alias("n_orphans"))
    b = orphans.select(F.lit(link).alias("link"), F.lit(0).cast("long").alias("n_refs"), "n_orphans")
    return a.unionByName(b).groupBy("link").agg(F.sum("n_refs").cast("long").alias("n_refs"), F.sum("n_orphans").cast("long").alias("n_orphans"))
