"""Beds in use at given moments, from the bed sensors' readings.

A bed's time between two readings is cut at midnight, so that every branch and day can be swept on its
own: beds enter and leave in the order of time, and running sums say how many are observed and
how many in use. No task holds more than one day of one branch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicore.functions.text import strip_unicode
from clinicore.plans.patient_flow import bed_days


def bed_changes(parts: DataFrame) -> DataFrame:
    """(hospital_branch, day, at, beds, in_use): how the beds observed and in use change at each moment."""
    used = F.when(F.col("free"), 0).otherwise(1)
    step = lambda at, sign: F.struct(F.col(at).alias("at"), F.lit(sign).alias("beds"), (used * sign).alias("in_use"))
    steps = parts.select("hospital_branch", "day", F.explode(F.array(step("starts_at", 1), step("ends_at", -1))).alias("s"))
    return steps.groupBy("hospital_branch", "day", "s.at").agg(F.sum("s.beds").alias("beds"), F.sum("s.in_use").alias("in_use"))


def bed_peak_load(events: DataFrame) -> DataFrame:
    """The most beds in use at one moment per branch and day, and the first such moment.

    A bed freed when another one fills is not counted together with it.
    """
    so_far = Window.partitionBy("hospital_branch", "day").orderBy("at")
    loads = bed_changes(bed_days(events)).select("hospital_branch", "day", "at", F.sum("in_use").over(so_far).alias("n"))
    # The smallest pair has the highest load and, among equal ones, the earliest time.
    peaks = loads.groupBy("hospital_branch", "day").agg(F.min(F.struct((-F.col("n")).alias("less"), "at")).alias("peak"))
    beds = -F.col("peak.less")
    return peaks.select("hospital_branch", "day", beds.alias("peak_beds"), F.when(beds > 0, F.col("peak.at")).alias("peak_at"))


def occupancy_at_check_in(journeys: DataFrame, appointments: DataFrame, doctors: DataFrame, events: DataFrame) -> DataFrame:
    """Beds observed and in use in the branch at the moment of each check-in, next to the waiting time.

    An appointment belongs to all branches listed for its doctors; branches in which no bed is
    observed at that moment are left out. White space around branch names does not matter.
    """
    branch = strip_unicode("hospital_branch").alias("hospital_branch")
    listed = doctors.where("hospital_branch is not null").select("doctor_id", branch).distinct()
    places = appointments.select("appointment_id", "doctor_id").distinct().join(listed, "doctor_id").select("appointment_id", "hospital_branch").distinct()
    arrivals = journeys.where("checked_in_at is not null").select("appointment_id", "checked_in_at", "wait_minutes").join(places, "appointment_id")
    arrivals = arrivals.withColumns({"day": F.to_date("checked_in_at"), "at": F.col("checked_in_at")})
    moments = bed_changes(bed_days(events).withColumn("hospital_branch", strip_unicode("hospital_branch"))).unionByName(arrivals, allowMissingColumns=True)
    # All changes at the moment itself have taken effect: the frame reaches to the last row of the same time.
    so_far = Window.partitionBy("hospital_branch", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = moments.withColumns({"n_beds": F.sum("beds").over(so_far), "n_occupied": F.sum("in_use").over(so_far)})
    found = counted.where("appointment_id is not null and n_beds > 0")
    rate = F.col("n_occupied") / F.col("n_beds")
    return found.select("appointment_id", "hospital_branch", "checked_in_at", "n_beds", "n_occupied", rate.alias("occupancy_rate"), "wait_minutes")
