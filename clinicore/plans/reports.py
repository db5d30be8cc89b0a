"""The nine report tables behind the clinic dashboards.

Each function returns the table behind one chart. Those that read the analysis
view count a bill once per appointment of its patient (see
:mod:`clinicore.plans.view`); the others read a clean table directly.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicore.functions.parsing import (
    WEEKDAYS,
    age_years,
    hour_of_time,
    month_label,
    sum_money,
    weekday_name,
)
from clinicore.functions.text import full_name, normalize_upper, recode
from clinicore.operators.relational import count_matrix_long, first_per_key, group_sum_money, keep_top_groups, observed_values, top_k
from clinicore.operators.stats import medians_of_counts, percentiles_from_counts, value_counts
from clinicore.operators.lineage import checkpoint_small, store
from clinicore.plans.concurrent import run_all

REPORT_NAMES = (
    "revenue_trend",
    "new_patients_trend",
    "top_doctors_by_revenue",
    "appointments_by_specialization",
    "payment_status_by_method",
    "appointment_heatmap",
    "billing_distribution",
    "age_vs_billing",
    "age_by_gender",
)

# The analysis view's columns that the reports read.
REPORT_COLUMNS = (
    "month", "amount", "patient_id", "age", "gender", "appointment_id", "doctor_first_name", "doctor_last_name", "specialization"
)


def revenue_trend(view: DataFrame) -> DataFrame:
    """Revenue per bill month over the analysis view, bill repeats included."""
    return (
        view.where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(sum_money("amount").alias("revenue"))
        .where(F.col("revenue").isNotNull())
        .orderBy("month")
    )


def new_patients_trend(patients: DataFrame) -> DataFrame:
    """Clean patient rows per registration month."""
    return (
        patients.select(month_label("registration_date").alias("month"))
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("new_patients"))
        .orderBy("month")
    )


def top_doctors_by_revenue(view: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` doctor name pairs with the most view revenue; namesakes merge."""
    sums = (
        view.where(F.col("doctor_first_name").isNotNull() & F.col("doctor_last_name").isNotNull())
        .groupBy("doctor_first_name", "doctor_last_name")
        .agg(sum_money("amount").alias("revenue"))
    )
    top = top_k(sums, k, "revenue", ["doctor_first_name", "doctor_last_name"])
    return top.select(full_name("doctor_first_name", "doctor_last_name").alias("doctor_name"), "revenue")


def top_doctors_by_id(view: DataFrame, doctors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` doctor ids with the most view revenue, keeping namesakes apart.

    Only ids present in the clean roster count; the roster's distinct ids are a
    semi-join filter, so duplicated roster rows do not multiply anything here.
    """
    known = doctors.where(F.col("doctor_id").isNotNull()).select("doctor_id")
    sums = (
        view.join(known, "doctor_id", "left_semi")
        .groupBy("doctor_id")
        .agg(sum_money("amount").alias("revenue"))
    )
    return top_k(sums, k, "revenue", ["doctor_id"])


def appointments_by_specialization(view: DataFrame) -> DataFrame:
    """Distinct appointments per specialization among billed patients' visits."""
    return (
        view.where(F.col("specialization").isNotNull() & F.col("appointment_id").isNotNull())
        .select("specialization", "appointment_id")
        .distinct()
        .groupBy("specialization")
        .agg(F.count(F.lit(1)).alias("num_appointments"))
        .orderBy(F.col("num_appointments").desc(), "specialization")
    )


def appointments_by_specialization_direct(tables: dict[str, DataFrame]) -> DataFrame:
    """Same result as :func:`appointments_by_specialization` without building the view.

    A visit counts when its patient has a bill: a semi-join against the billed
    patient ids replaces the bill-by-visit fan-out.
    """
    billed = tables["bills"].select("patient_id")
    visits = tables["appointments"].join(billed, "patient_id", "left_semi").select("appointment_id", "doctor_id")
    docs = tables["doctors"].select(F.col("doctor_id").alias("_d_id"), "specialization")
    joined = visits.join(docs, visits["doctor_id"].eqNullSafe(docs["_d_id"]), "inner")
    return appointments_by_specialization(joined.select("specialization", "appointment_id"))


def payment_status_by_method(bills: DataFrame) -> DataFrame:
    """Bill counts for every occurring (method, status) pair, 0 where none."""
    counts = count_matrix_long(bills, "payment_method", "payment_status", "n")
    return counts.orderBy("payment_method", "payment_status")


def appointment_heatmap(appointments: DataFrame) -> DataFrame:
    """Appointments by weekday and hour; all seven weekdays, Monday first.

    Hours are those that occur anywhere. A weekday without appointments has null
    counts; other empty cells are 0. Appointments are counted per (weekday,
    hour) in one pass; the small count table is checkpointed and everything
    else reads it.
    """
    spark = appointments.sparkSession
    slots = appointments.na.drop(subset=["appointment_date", "appointment_time"]).select(
        weekday_name("appointment_date").alias("day_of_week"), hour_of_time("appointment_time").alias("hour")
    )
    counts = checkpoint_small(slots.groupBy("day_of_week", "hour").agg(F.count(F.lit(1)).alias("_n")))
    hours = observed_values(counts, "hour", 24)
    day_table = spark.createDataFrame(
        [(i + 1, d) for i, d in enumerate(WEEKDAYS)],
        T.StructType([T.StructField("day_position", T.IntegerType(), False), T.StructField("day_of_week", T.StringType(), False)]),
    )
    if not hours:
        return day_table.select("day_position", "day_of_week", F.lit(None).cast("int").alias("hour"), F.lit(None).cast("long").alias("n")).limit(0)
    names = [f"h{h:02d}" for h in hours]
    wide = counts.groupBy("day_of_week").pivot("hour", hours).agg(F.sum("_n")).toDF("day_of_week", *names).na.fill(0, subset=names)
    full = day_table.join(F.broadcast(wide), "day_of_week", "left")
    cells = F.explode(F.array(*[F.struct(F.lit(h).alias("hour"), F.col(n).cast("long").alias("n")) for h, n in zip(hours, names)]))
    return (
        full.select("day_position", "day_of_week", cells.alias("_c"))
        .select("day_position", "day_of_week", "_c.hour", "_c.n")
        .orderBy("day_position", "hour")
    )


def billing_distribution(bills: DataFrame, bins: int = 40) -> DataFrame:
    """Equal-width histogram of bill amounts with the overall mean and exact median."""
    return amount_distribution(value_counts(bills, {"amount": F.col("amount")}), bins)


def amount_distribution(counts: DataFrame, bins: int = 40) -> DataFrame:
    """:func:`billing_distribution` from stored counts of the amounts (columns ``name``, ``v``, ``n``).

    Bin ``b`` covers ``[lo + b*w, lo + (b+1)*w)``; the last bin also holds the
    maximum. A constant column uses ``lo - 0.5`` to ``hi + 0.5``. Empty bins are
    present.
    """
    spark = counts.sparkSession
    s = counts.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.sum("n").alias("n"), sum_money(F.col("v") * F.col("n")).alias("total")).first()
    if not s["n"]:
        return spark.createDataFrame([], "bin int, bin_lo double, bin_hi double, n bigint, mean double, median double")
    lo, hi = float(s["lo"]), float(s["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    median = medians_of_counts(counts, ["amount"])["amount"]
    raw_bin = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(w)).cast("int"), F.lit(bins - 1))
    edge_lo = F.lit(lo) + raw_bin * F.lit(w)
    edge_hi = F.lit(lo) + (raw_bin + 1) * F.lit(w)
    fixed = (
        F.when(F.col("v") < edge_lo, raw_bin - 1)
        .when((F.col("v") >= edge_hi) & (raw_bin < bins - 1), raw_bin + 1)
        .otherwise(raw_bin)
    )
    held = counts.groupBy(F.greatest(F.least(fixed, F.lit(bins - 1)), F.lit(0)).alias("bin")).agg(F.sum("n").alias("n"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        grid.join(held, "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + F.col("bin") * F.lit(w)).alias("bin_lo"),
            (F.lit(lo) + (F.col("bin") + 1) * F.lit(w)).alias("bin_hi"),
            F.coalesce("n", F.lit(0)).cast("long").alias("n"),
            F.lit(float(s["total"]) / s["n"]).alias("mean"),
            F.lit(median).cast("double").alias("median"),
        )
        .orderBy("bin")
    )


def age_vs_billing(view: DataFrame, k: int = 6) -> DataFrame:
    """(specialization, age, amount) points of the ``k`` specializations with the largest sums.

    Reads a stored view twice: to rank specializations, then to keep their rows.
    """
    points = view.na.drop(subset=["age", "amount", "specialization"]).select("specialization", "age", "amount")
    return keep_top_groups(points, "specialization", "amount", k)


def age_by_gender_patients(view: DataFrame) -> DataFrame:
    """One (gender, age) point per billed patient: Female/Male only, first by label then age."""
    g = normalize_upper("gender")
    # The view repeats a patient; the repeats go before labels are normalized.
    people = view.na.drop(subset=["age", "gender"]).groupBy("patient_id", "gender").agg(F.min("age").alias("age"))
    labelled = people.where(g.isin("M", "F")).select("patient_id", recode(g, {"M": "Male", "F": "Female"}).alias("gender"), "age")
    return first_per_key(labelled, ["patient_id"], ["gender", "age"]).select("patient_id", "gender", "age")


def box_stats(points: DataFrame, group: str, value: str) -> DataFrame:
    """Quartiles, whiskers (1.5 IQR, never inside the box) and outlier counts per group.

    Everything is derived from the (group, value, count) histogram, built in one
    pass with partial aggregation and then checkpointed: for values with few
    distinct levels (ages to one decimal) it is tiny whatever the row count, and
    the quartiles, whiskers and outlier counts all read it instead of the points.
    """
    hist = checkpoint_small(points.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_c")))
    q = percentiles_from_counts(hist, [group], value, "_c", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    fences = q.select(
        F.col(group).alias("_g"),
        "q1",
        "q3",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    v = F.col(value)
    w = (
        hist.join(fences, hist[group] == fences["_g"])
        .groupBy(group)
        .agg(
            F.min(F.when(v >= F.col("_lo"), v)).alias("_wlo"),
            F.max(F.when(v <= F.col("_hi"), v)).alias("_whi"),
            F.first("q1").alias("q1"),
            F.first("q3").alias("q3"),
        )
        .select(F.col(group).alias("_g"), F.least("_wlo", "q1").alias("whisker_lo"), F.greatest("_whi", "q3").alias("whisker_hi"))
    )
    outliers = (
        hist.join(w, hist[group] == w["_g"])
        .groupBy(group)
        .agg(F.sum(F.when((v < F.col("whisker_lo")) | (v > F.col("whisker_hi")), F.col("_c")).otherwise(0)).alias("n_outliers"))
    )
    return (
        q.join(w, q[group] == w["_g"])
        .join(outliers, group)
        .select(group, "n", "q1", "median", "q3", "whisker_lo", "whisker_hi", F.col("n_outliers").cast("long"))
        .orderBy(group)
    )


def age_by_gender(view: DataFrame) -> DataFrame:
    """Box-plot statistics of patient age for Female and Male, one value per patient."""
    return box_stats(age_by_gender_patients(view), "gender", "age")


def report_builders(spark: SparkSession, tables: dict[str, DataFrame], view: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """One zero-argument builder per report, so each report's own statistics jobs
    run only when (and where) the report is built."""
    return {
        "revenue_trend": lambda: revenue_trend(view),
        "new_patients_trend": lambda: new_patients_trend(tables["patients"]),
        "top_doctors_by_revenue": lambda: top_doctors_by_revenue(view),
        "appointments_by_specialization": lambda: appointments_by_specialization(view),
        "payment_status_by_method": lambda: payment_status_by_method(tables["bills"]),
        "appointment_heatmap": lambda: appointment_heatmap(tables["appointments"]),
        "billing_distribution": lambda: billing_distribution(tables["bills"]),
        "age_vs_billing": lambda: age_vs_billing(view),
        "age_by_gender": lambda: age_by_gender(view),
    }


# -- the same reports without materializing the bill-by-visit fan-out -------------------
#
# In the analysis view a bill of patient p for treatment t appears
#   V(b) = A(p) * P(p) * T(t)
# times, where T(t) = max(1, treatment rows with id t), P(p) = max(1, patient
# rows with id p) and A(p) = the visit-side rows of p: the sum over p's
# appointments of max(1, doctor rows with that doctor id), or max(1, doctor
# rows without id) when p has no appointment. Revenue over the view is then the
# sum of amount * V(b). Every join below is against a table with one row per
# key, so nothing fans out and a hot patient or doctor is a single row.


def _row_counts(df: DataFrame, key: str, alias: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(alias))


def _visit_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Appointments per patient and doctor id."""
    return tables["appointments"].groupBy("patient_id", "doctor_id").agg(F.count(F.lit(1)).alias("_visits"))


def _visit_side(tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Per (patient, doctor id) visit-side row counts, and the doctor rows without id."""
    docs_per_id = _row_counts(tables["doctors"], "doctor_id", "_docs")
    visits = _visit_counts(tables)
    per_doctor = visits.join(docs_per_id, "doctor_id", "left").select(
        "patient_id", "doctor_id", "_visits", F.coalesce("_docs", F.lit(0)).alias("_docs")
    )
    idless = tables["doctors"].where(F.col("doctor_id").isNull())
    return per_doctor, idless


def _times(column: str) -> Column:
    """How often a left join repeats a row: once without a match."""
    return F.greatest(F.coalesce(column, F.lit(0)), F.lit(1))


def weighted_bills(tables: dict[str, DataFrame]) -> DataFrame:
    """Clean bills with ``_amt`` = amount * P(p) * T(t)."""
    p = _row_counts(tables["patients"], "patient_id", "_p")
    t = _row_counts(tables["treatments"], "treatment_id", "_t")
    b = tables["bills"].join(t, "treatment_id", "left").join(p, "patient_id", "left")
    return b.select("patient_id", "bill_date", (F.col("amount") * _times("_p") * _times("_t")).alias("_amt"))


def revenue_trend_direct(tables: dict[str, DataFrame]) -> DataFrame:
    """:func:`revenue_trend` of the analysis view, computed from per-key counts."""
    per_doctor, idless = _visit_side(tables)
    n_idless = idless.count()
    visit_rows = per_doctor.groupBy("patient_id").agg(
        F.sum(F.col("_visits") * F.greatest("_docs", F.lit(1))).alias("_a")
    )
    b = weighted_bills(tables).join(visit_rows, "patient_id", "left")
    b = b.withColumn("_a", F.coalesce("_a", F.lit(max(n_idless, 1)).cast("long")))
    return (
        b.withColumn("month", month_label("bill_date"))
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(sum_money(F.col("_amt") * F.col("_a")).alias("revenue"))
        .where(F.col("revenue").isNotNull())
        .orderBy("month")
    )


def _bill_totals_per_patient(tables: dict[str, DataFrame]) -> DataFrame:
    """Per billed patient: sum of amount * P(p) * T(t) over the patient's bills."""
    return weighted_bills(tables).groupBy("patient_id").agg(sum_money("_amt").alias("_bsum"))


def _doctor_weights(doctors: DataFrame, visits: DataFrame, labels: list[str]) -> tuple[DataFrame, DataFrame]:
    """How often the view repeats a bill with each value of doctor columns ``labels``.

    Per patient with appointments, once for each appointment and doctor row that has the value (``_w``); and for
    any other patient, whose bills meet the doctors without id.
    """
    labelled = doctors.where(F.col("doctor_id").isNotNull()).select("doctor_id", *labels)
    weights = visits.join(labelled, "doctor_id").groupBy("patient_id", *labels).agg(F.sum("_visits").alias("_w"))
    others = doctors.where(F.col("doctor_id").isNull()).groupBy(*labels).agg(F.count(F.lit(1)).alias("_w"))
    return weights, others


def _stored_with_visits(tables: dict[str, DataFrame], billed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``billed`` and the appointments per patient and doctor, stored side by side as both are read twice."""
    stored = run_all({"billed": lambda: store(billed), "visits": lambda: store(_visit_counts(tables))})
    return stored["billed"], stored["visits"]


def _revenue_by_doctor_label(tables: dict[str, DataFrame], labels: list[str]) -> DataFrame:
    """View revenue per value of doctor columns ``labels``, from bill totals per patient."""
    totals, visits = _stored_with_visits(tables, _bill_totals_per_patient(tables))
    weights, others = _doctor_weights(tables["doctors"], visits, labels)
    parts = totals.join(weights, "patient_id").select(*labels, (F.col("_bsum") * F.col("_w")).alias("_r"))
    no_visit_total = totals.join(visits, "patient_id", "left_anti").agg(sum_money("_bsum").alias("r")).first()["r"]
    if no_visit_total is not None:
        parts = parts.unionByName(others.select(*labels, (F.lit(no_visit_total) * F.col("_w")).alias("_r")))
    return group_sum_money(parts, labels, "_r")


def top_doctors_by_revenue_direct(tables: dict[str, DataFrame], k: int = 10) -> DataFrame:
    """:func:`top_doctors_by_revenue` of the analysis view, from per-key counts."""
    names = ["first_name", "last_name"]
    top = top_k(_revenue_by_doctor_label(tables, names), k, "revenue", names)
    return top.select(full_name(*names).alias("doctor_name"), "revenue")


def age_vs_billing_direct(tables: dict[str, DataFrame], as_of: _dt.date | None = None, k: int = 6) -> DataFrame:
    """:func:`age_vs_billing` of the analysis view, from per-key counts.

    Every clean table is read once. Amounts with an age are stored with the number of their
    treatment's rows; ranking and result join them to the doctors' specializations, and
    only the points of the top specializations are repeated as the view repeats them.
    """
    aged = tables["patients"].select("patient_id", age_years("date_of_birth", as_of).alias("age")).where("age is not null")
    rows = _row_counts(tables["treatments"], "treatment_id", "_t")
    amounts = tables["bills"].join(aged, "patient_id").join(rows, "treatment_id", "left").select("patient_id", "age", "amount", _times("_t").alias("_t"))
    amounts, visits = _stored_with_visits(tables, amounts)
    weights, others = _doctor_weights(tables["doctors"], visits, ["specialization"])
    # One row: the specializations of doctors without id.
    listed = others.agg(F.collect_list(F.struct("specialization", "_w")).alias("_others"))
    no_visit = amounts.join(visits, "patient_id", "left_anti").crossJoin(listed).select("age", "amount", "_t", F.inline("_others"))
    points = amounts.join(weights, "patient_id").select("age", "amount", "_t", "specialization", "_w").unionByName(no_visit)
    points = points.where("specialization is not null").select("specialization", "age", "amount", (F.col("_t") * F.col("_w")).alias("_n"))
    sums = points.groupBy("specialization").agg(sum_money(F.col("amount") * F.col("_n")).alias("revenue"))
    top = [r["specialization"] for r in top_k(sums, k, "revenue", ["specialization"]).collect()]
    repeated = points.where(F.col("specialization").isin(top)).withColumn("_n", F.explode(F.sequence(F.lit(1).cast("long"), "_n")))
    return repeated.select("specialization", "age", "amount")


def top_doctors_by_id_direct(tables: dict[str, DataFrame], k: int = 10) -> DataFrame:
    """:func:`top_doctors_by_id` of the analysis view, from per-key counts."""
    per_doctor, _ = _visit_side(tables)
    weights = per_doctor.where(F.col("_docs") > 0).select("patient_id", "doctor_id", (F.col("_visits") * F.col("_docs")).alias("_w"))
    sums = (
        _bill_totals_per_patient(tables)
        .join(weights, "patient_id")
        .groupBy("doctor_id")
        .agg(sum_money(F.col("_bsum") * F.col("_w")).alias("revenue"))
    )
    return top_k(sums, k, "revenue", ["doctor_id"])


def age_by_gender_patients_direct(tables: dict[str, DataFrame], as_of=None) -> DataFrame:
    """:func:`age_by_gender_patients` without the view: billed patient ids joined to patient rows.

    In the view a patient's age and gender come only from the patient rows; the
    visit fan-out repeats them and the per-patient choice removes the repeats.
    """
    billed = tables["bills"].select("patient_id").distinct()
    people = tables["patients"].join(billed, "patient_id").select("patient_id", "gender", age_years("date_of_birth", as_of).alias("age"))
    g = normalize_upper("gender")
    labelled = (
        people.na.drop(subset=["age", "gender"])
        .where(g.isin("M", "F"))
        .select("patient_id", recode(g, {"M": "Male", "F": "Female"}).alias("gender"), "age")
    )
    return first_per_key(labelled, ["patient_id"], ["gender", "age"]).select("patient_id", "gender", "age")
