"""Every version of a patient's details, with the dates between which it held.

A stored version keeps the dates on which its details were stated. So a further load, also one
with earlier dates, can be applied to the stored versions: those of its patients are taken apart into
dated statements, joined by the new ones and put together again. Loads in any order give the same history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicore.plans.specs import SPECS
from clinicore.sources.warehouse import Warehouse, new_token

DETAILS = [c for c in SPECS["patients"].columns if c not in ("patient_id", "registration_date")]
HISTORY_COLUMNS = ["patient_id", "valid_from", "valid_to", *DETAILS]


def statements(patients: DataFrame, date: str) -> DataFrame:
    """(patient_id, stated_on, details) of clean patient rows that say from which ``date`` on they hold."""
    rows = patients.where(F.col("patient_id").isNotNull() & F.col(date).isNotNull())
    return rows.select("patient_id", F.col(date).alias("stated_on"), F.struct(*DETAILS).alias("details"))


def versions(stated: DataFrame) -> DataFrame:
    """Versions from dated statements; of several on one date the largest holds, compared column by column, nulls first."""
    daily = stated.groupBy("patient_id", "stated_on").agg(F.max("details").alias("details"))
    by_date = Window.partitionBy("patient_id").orderBy("stated_on")
    changed = ~F.col("details").eqNullSafe(F.lag("details").over(by_date))
    numbered = daily.withColumn("changed", changed).withColumn("version", F.sum(F.col("changed").cast("int")).over(by_date))
    rows = numbered.groupBy("patient_id", "version").agg(F.array_sort(F.collect_list("stated_on")).alias("stated_on"), F.first("details").alias("details"))
    rows = rows.withColumn("valid_from", F.col("stated_on")[0])
    until = F.lead("valid_from").over(Window.partitionBy("patient_id").orderBy("version"))
    return rows.select("patient_id", "valid_from", until.alias("valid_to"), "details.*", "stated_on")


def apply_load(history: DataFrame | None, stated: DataFrame) -> DataFrame:
    """The history after a further load; versions of patients without new statements pass unchanged."""
    if history is None:
        return versions(stated)
    ids = stated.select("patient_id").distinct()
    known = history.join(ids, "patient_id", "left_semi").select("patient_id", F.explode("stated_on").alias("stated_on"), F.struct(*DETAILS).alias("details"))
    return history.join(ids, "patient_id", "left_anti").unionByName(versions(known.unionByName(stated)))


def update_history(warehouse: Warehouse, name: str, stated: DataFrame, token: str | None = None) -> DataFrame:
    """Apply a load to the stored history ``name``, replace it atomically and return it."""
    history = warehouse.read(name) if warehouse.exists(name) else None
    warehouse.write(name, apply_load(history, stated), token or new_token())
    return warehouse.read(name)
