"""Pathways against an enumeration of every patient's sequences; the research extract by hand."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

from pyspark.sql import functions as F

from clinicore.plans.pathways import care_pathways, dated_treatments, next_steps
from clinicore.plans.research import research_extract

DAY = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)


def sequences(events):
    """All kinds in order that one patient had on ever later days."""
    found = {()}
    for day in sorted({d for _, d in events}):
        found |= {(*path, kind) for path in found for kind, d in events if d == day}
    return {path for path in found if len(path) > 1}


def test_pathways_equal_an_enumeration(spark):
    pick = random.Random(2)
    rows = {(f"P{p}", pick.choice("AABBCD"), DAY(pick.randint(0, 6))) for p in range(30) for _ in range(pick.randint(1, 8))}
    counts = Counter(path for p in {r[0] for r in rows} for path in sequences([r[1:] for r in rows if r[0] == p]))
    needed = math.ceil(30 / 10)
    want = {(" > ".join(path), len(path), n, n / 30) for path, n in counts.items() if n >= needed}
    got = care_pathways(spark.createDataFrame(sorted(rows), "patient_id string, kind string, day date"), "0.1").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want and max(r.length for r in got) > 2


def test_a_step_moves_no_rows(spark):
    kinds = [("MRI", [DAY(1), DAY(3)]), ("ECG", [DAY(2)]), ("X-Ray", [DAY(1)])]
    reached = spark.createDataFrame([(["MRI"], DAY(1), kinds)], "path array<string>, day date, kinds array<struct<kind string, days array<date>>>")
    steps = next_steps(reached, lambda kind: F.lit(True))
    assert sorted((r.path, r.day) for r in steps.collect()) == [(["MRI", "ECG"], DAY(2)), (["MRI", "MRI"], DAY(3))]
    assert "Exchange" not in steps._jdf.queryExecution().executedPlan().toString()


def test_only_known_kinds_and_dates_count(spark):
    treatments = [("A1", "X-Ray", DAY(1)), ("A1", "X-Ray", DAY(1)), ("A1", None, DAY(2)), ("A1", "Unknown", DAY(2)), ("A1", "MRI", None), (None, "MRI", DAY(3))]
    treatments = spark.createDataFrame(treatments, "appointment_id string, treatment_type string, treatment_date date")
    visits = spark.createDataFrame([("A1", "P1"), ("A1", "P2"), ("A1", "P2")], "appointment_id string, patient_id string")
    events = dated_treatments(treatments, visits)
    assert sorted(map(tuple, events.collect())) == [("P1", "X-Ray", DAY(1)), ("P2", "X-Ray", DAY(1))]
    assert care_pathways(events).isEmpty() and care_pathways(events.limit(0)).isEmpty()


def test_research_extract_withholds_rare_details(spark):
    born = [("P1", 1980, "F"), ("P2", 1989, "F"), ("P3", 1990, "F"), ("P4", None, "M"), ("P5", None, "M"), ("P6", 1985, "M")]
    patients = spark.createDataFrame([(p, y and dt.date(y, 5, 5), g) for p, y, g in born], "patient_id string, date_of_birth date, gender string")
    visits = spark.createDataFrame([(f"A{p}", p) for p, *_ in born] + [("AP1", "P1"), ("A9", "P9")], "appointment_id string, patient_id string")
    treatments = [(f"T{n}", f"A{p}", "MRI", 9.5, DAY(40)) for n, (p, *_) in enumerate(born)]
    treatments += [treatments[0], ("T8", "AP1", "MRI", 9.5, DAY(41)), ("T9", "A9", "MRI", 1.0, DAY(1))]
    treatments = spark.createDataFrame(treatments, "treatment_id string, appointment_id string, treatment_type string, cost double, treatment_date date")
    rows = [research_extract(treatments, visits, patients, secret, 2).collect() for secret in ("made up", "another")]
    want = [(1980, "F")] * 3 + [(None, "M")] * 2
    assert sorted(((r.birth_decade, r.gender) for r in rows[0]), key=str) == sorted(want, key=str)
    assert {tuple(r)[3:] for r in rows[0]} == {("MRI", "2024-02", 9.5)}
    names = [{r.pseudonym for r in part} for part in rows]
    assert len(names[0]) == len(names[1]) == 4 and not names[0] & names[1]
