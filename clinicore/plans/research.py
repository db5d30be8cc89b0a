"""Treatment data for researchers: pseudonyms, coarse personal details, no rare combination of these."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicore.operators.lineage import store


def pseudonym(patient_id: Column, secret: str) -> Column:
    """One name per patient, which cannot be computed from the id without the secret."""
    keyed = lambda text: F.sha2(F.concat(F.lit(secret), text), 256)
    return keyed(keyed(patient_id))


def research_extract(treatments: DataFrame, appointments: DataFrame, patients: DataFrame, secret: str, min_patients: int = 10) -> DataFrame:
    """One row per treatment record: pseudonym, birth_decade, gender, treatment_type, treatment_month, cost.

    ``patients`` holds one row per id. Records are withheld where fewer than ``min_patients`` patients share
    decade of birth and gender. Extracts made with one secret can be linked with each other; use a new
    one for each recipient, and keep it: whoever has it can look patients up by their id.
    """
    visits = appointments.select("appointment_id", "patient_id").distinct()
    records = treatments.select("appointment_id", "treatment_id", "treatment_type", "treatment_date", "cost").join(visits, "appointment_id").drop("appointment_id").distinct()
    decade = (F.floor(F.year("date_of_birth") / 10) * 10).cast("int").alias("birth_decade")
    records = store(records.join(patients.select("patient_id", decade, "gender"), "patient_id"))
    group = F.struct("birth_decade", "gender").alias("details")
    # Patients are made distinct before they are counted, so a large group is counted in many tasks.
    common = records.select(group, "patient_id").distinct().groupBy("details").count().where(F.col("count") >= min_patients)
    shared = records.withColumn("own", group).join(common, F.col("own").eqNullSafe(F.col("details")), "left_semi")
    month = F.date_format("treatment_date", "yyyy-MM").alias("treatment_month")
    return shared.select(pseudonym(F.col("patient_id"), secret).alias("pseudonym"), "birth_decade", "gender", "treatment_type", month, "cost")
