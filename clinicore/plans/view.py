"""The wide analysis view: bills with their patient's appointments, doctors,
patient and treatment, plus bill month and patient age.

Two ways to attach appointments:

- ``link="patient"`` (default, the reporting convention): a bill joins every
  appointment of its patient, so a bill repeats once per appointment and its
  amount is credited to each of those visits' doctors. Revenue reports over
  this view are inflated on purpose.
- ``link="treatment"``: a bill reaches its own appointment through its
  treatment, so it is not repeated across the patient's other visits.

Join order is chosen for scale, not the order of the definition: the small
per-key joins (treatments, patients, doctors) happen before the one-to-many
fan-out, and doctors attach to appointments before the fan-out so the fanned-
out rows are never shuffled again. Outer joins on unique-or-duplicated keys
commute here, so the rows are the same multiset.

A missing doctor id matches the doctors without id, as null matches null. So that
such rows neither need a join of their own nor meet in one task, each takes one of
``SPREAD`` stand-in keys, and the doctors without id are listed under all of them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicore.functions.parsing import age_years, month_label

VIEW_COLUMNS = (
    "bill_id",
    "patient_id",
    "treatment_id",
    "bill_date",
    "amount",
    "payment_method",
    "payment_status",
    "appointment_id",
    "doctor_id",
    "appointment_date",
    "status",
    "reason_for_visit",
    "doctor_first_name",
    "doctor_last_name",
    "specialization",
    "patient_first_name",
    "patient_last_name",
    "date_of_birth",
    "gender",
    "treatment_date",
    "treatment_type",
    "month",
    "age",
)

SPREAD = 16


def _id_key(column: str) -> Column:
    """An id as a join key that differs from every stand-in key; null for null."""
    return F.concat(F.lit("="), F.col(column))


def _stand_in(spread_by: str) -> Column:
    """One of the ``SPREAD`` keys for rows without an id."""
    return F.pmod(F.xxhash64(spread_by), F.lit(SPREAD)).cast("string")


def _doctor_side(doctors: DataFrame) -> DataFrame:
    """Doctors by join key; those without id once under each stand-in key."""
    keys = F.when(F.col("doctor_id").isNull(), F.array(*[F.lit(str(i)) for i in range(SPREAD)])).otherwise(F.array(_id_key("doctor_id")))
    return doctors.select(
        F.explode(keys).alias("_key"),
        F.col("first_name").alias("doctor_first_name"),
        F.col("last_name").alias("doctor_last_name"),
        "specialization",
    )


def attach_doctors(df: DataFrame, doctors: DataFrame, spread_by: str) -> DataFrame:
    """Left-join doctors on ``doctor_id`` where null matches null; ``spread_by`` varies among null rows."""
    keyed = df.withColumn("_key", F.coalesce(_id_key("doctor_id"), _stand_in(spread_by)))
    return keyed.join(_doctor_side(doctors), "_key", "left").drop("_key")


def _patient_side(patients: DataFrame) -> DataFrame:
    return patients.select(
        "patient_id",
        F.col("first_name").alias("patient_first_name"),
        F.col("last_name").alias("patient_last_name"),
        "date_of_birth",
        "gender",
    )


def _month_and_age(df: DataFrame, as_of: _dt.date | None) -> DataFrame:
    return df.withColumns({"month": month_label("bill_date"), "age": age_years("date_of_birth", as_of)})


def analysis_view(tables: dict[str, DataFrame], as_of: _dt.date | None = None, link: str = "patient") -> DataFrame:
    """The wide analysis table over the five clean tables (see the module notes)."""
    if link == "treatment":
        return analysis_view_by_treatment(tables, as_of)
    if link != "patient":
        raise ValueError("link must be 'patient' or 'treatment'")
    bills = tables["bills"].select("bill_id", "patient_id", "treatment_id", "bill_date", "amount", "payment_method", "payment_status")
    treatments = tables["treatments"].select("treatment_id", "treatment_date", "treatment_type")
    visits = tables["appointments"].select(
        "patient_id", "appointment_id", "doctor_id", "appointment_date", "status", "reason_for_visit"
    )
    seen = visits.select("patient_id", F.lit(True).alias("_seen")).distinct()
    billed = bills.join(treatments, "treatment_id", "left").join(_patient_side(tables["patients"]), "patient_id", "left")
    # The fan-out has a join key, and so a shuffle, of its own: a hot patient can be split there.
    billed = _month_and_age(billed, as_of).join(seen, "patient_id", "left").withColumn(
        "_key", F.when(F.col("_seen"), _id_key("patient_id")).otherwise(_stand_in("bill_id"))
    )
    visit_side = attach_doctors(visits, tables["doctors"], "appointment_id").withColumn("_key", _id_key("patient_id")).drop("patient_id")
    without_visit = _doctor_side(tables["doctors"].where(F.col("doctor_id").isNull()))
    return billed.join(visit_side.unionByName(without_visit, allowMissingColumns=True), "_key", "left").select(*VIEW_COLUMNS)


def analysis_view_by_treatment(tables: dict[str, DataFrame], as_of: _dt.date | None = None) -> DataFrame:
    """The analysis view with each bill reaching its appointment through its treatment."""
    bills = tables["bills"].select("bill_id", "patient_id", "treatment_id", "bill_date", "amount", "payment_method", "payment_status")
    treatments = tables["treatments"].select("treatment_id", "appointment_id", "treatment_date", "treatment_type")
    visits = tables["appointments"].select(
        F.col("appointment_id").alias("_a_id"), "doctor_id", "appointment_date", "status", "reason_for_visit"
    )
    billed = bills.join(treatments, "treatment_id", "left")
    # A bill whose treatment names no appointment, or an unknown one, has a null
    # doctor id; it matches doctors without id like any other null doctor id.
    linked = billed.join(visits, billed["appointment_id"] == visits["_a_id"], "left")
    with_doctor = attach_doctors(linked, tables["doctors"], "bill_id")
    return _month_and_age(with_doctor.join(_patient_side(tables["patients"]), "patient_id", "left"), as_of).select(*VIEW_COLUMNS)
