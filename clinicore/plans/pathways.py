"""Care pathways: sequences of treatments that a given share of patients goes through.

Pathways grow by one treatment at a time. For every patient and pathway only the earliest day on which the
patient can have completed it is kept: whatever may follow a later completion may follow this one.
A pathway is followed by no more patients than its beginning, so those too rare are not extended, and
no frequent one is lost. Each row carries all treatment days of its patient, so that a step needs no other
rows than its own; only the counts of patients per pathway are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicore.operators.lineage import store


def dated_treatments(treatments: DataFrame, appointments: DataFrame) -> DataFrame:
    """(patient_id, kind, day) of treatments with a known kind and date, for each patient of their appointment."""
    known = treatments.where("appointment_id is not null and treatment_type <> 'Unknown' and treatment_date is not null")
    known = known.select("appointment_id", F.col("treatment_type").alias("kind"), F.col("treatment_date").alias("day"))
    # Dealt by appointment first, both sides are made distinct and joined where they are.
    once = lambda rows: rows.repartition("appointment_id").distinct()
    return once(known).join(once(appointments.select("appointment_id", "patient_id")), "appointment_id").select("patient_id", "kind", "day")


def continuations(frequent: DataFrame, length: int) -> DataFrame:
    """(begun, following): the kinds that may follow each frequent path of ``length`` in a frequent one.

    Without its first treatment, or without the one before the last, a frequent pathway is frequent too.
    """
    last, start = F.element_at("path", -1).alias("kind"), F.slice("path", 1, length - 1)
    begun = frequent.select(F.col("path").alias("begun"), F.slice("path", 2, length - 1).alias("middle"), start.alias("start"))
    longer = begun.join(frequent.select(start.alias("middle"), last), "middle")
    kept = longer.join(frequent.select(start.alias("start"), last), ["start", "kind"], "left_semi")
    return store(kept.groupBy("begun").agg(F.collect_set("kind").alias("following")))


def next_steps(reached: DataFrame, may_follow: Callable[[Column], Column]) -> DataFrame:
    """Rows of (path, day, kinds) extended by each kind that the patient had on a later day, at its first such day.

    ``kinds`` keeps only what can still come: a kind that may not follow a path may not follow its extensions.
    """
    later = lambda k: F.struct(k["kind"].alias("kind"), F.filter(k["days"], lambda day: day > F.col("day")).alias("days"))
    rest = F.filter(F.transform(F.filter("kinds", lambda k: may_follow(k["kind"])), later), lambda k: F.size(k["days"]) > 0)
    ahead = reached.select("path", rest.alias("kinds"))
    steps = ahead.select("path", "kinds", F.explode(F.transform("kinds", lambda k: F.struct(k["kind"].alias("kind"), F.array_min(k["days"]).alias("day")))).alias("step"))
    return steps.select(F.concat("path", F.array("step.kind")).alias("path"), "step.day", "kinds")


def care_pathways(events: DataFrame, min_share: str = "0.02") -> DataFrame:
    """Pathways of two or more treatments, each on a later day than the one before: pathway, length, n_patients, share.

    ``events`` are rows of (patient_id, kind, day); repeated ones change nothing. The share is given as text and compared exactly.
    """
    days = events.repartition("patient_id").groupBy("patient_id", "kind").agg(F.collect_set("day").alias("days"))
    patients = store(days.groupBy("patient_id").agg(F.collect_list(F.struct("kind", "days")).alias("kinds")))
    n_all = patients.count()
    needed = max(1, math.ceil(Fraction(min_share) * n_all))
    # A treatment that is rare by itself is in no frequent pathway. At most a patient's mean number of kinds, over the share, are frequent.
    kinds = patients.select(F.explode("kinds.kind").alias("kind")).groupBy("kind").count().where(F.col("count") >= needed)
    often = [r["kind"] for r in kinds.collect()]
    begins = patients.select(F.filter("kinds", lambda k: k["kind"].isin(often)).alias("kinds"))
    first = F.explode(F.transform("kinds", lambda k: F.struct(k["kind"].alias("kind"), F.array_min(k["days"]).alias("day")))).alias("step")
    reached = begins.select("kinds", first).select(F.array("step.kind").alias("path"), "step.day", "kinds")
    steps = next_steps(reached, lambda kind: F.lit(True))
    levels: list[DataFrame] = []
    while True:
        reached = store(steps)
        frequent = store(reached.groupBy("path").agg(F.count(F.lit(1)).alias("n_patients")).where(F.col("n_patients") >= needed))
        levels.append(frequent)
        following = continuations(frequent, len(levels) + 1)
        if following.isEmpty():
            break
        steps = next_steps(reached.join(following, F.col("path") == F.col("begun")), lambda kind: F.array_contains("following", kind))
    found = levels[0]
    for level in levels[1:]:
        found = found.unionByName(level)
    return found.select(F.array_join("path", " > ").alias("pathway"), F.size("path").alias("length"), "n_patients", (F.col("n_patients") / F.lit(n_all)).alias("share"))
