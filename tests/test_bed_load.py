"""Bed loads against a minute-by-minute count over made-up readings."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from clinicore.plans.bed_load import bed_peak_load, occupancy_at_check_in

START = dt.datetime(2024, 1, 1, 21)
AT = lambda minute: START + dt.timedelta(minutes=minute)


@pytest.fixture(scope="module")
def readings():
    pick = random.Random(4)
    rows = [(bed, pick.choice(["N", "S"]), AT(pick.randrange(0, 400, 5)), pick.random() < 0.6) for bed in range(9) for _ in range(6)]
    rows += [(99, "T", AT(0), False), (99, "T", AT(30), True), (98, None, AT(0), True), (None, "N", AT(0), True)]
    return rows + rows[:10]


@pytest.fixture(scope="module")
def beds(spark, readings):
    return spark.createDataFrame(readings, "bed_id long, hospital_branch string, reading_at timestamp_ntz, occupied boolean")


def state_by_minute(readings):
    """(branch, minute) -> (beds observed, beds in use)."""
    own = defaultdict(dict)
    for row in sorted(set(r for r in readings if None not in r), key=lambda r: (r[3], [-ord(c) for c in r[1]])):
        own[row[0]][row[2]] = (row[1], row[3])  # the last one written holds: occupied, then the first branch
    found = defaultdict(lambda: [0, 0])
    for held in own.values():
        times = sorted(held)
        for at, until in zip(times, times[1:]):
            branch, used = held[at]
            while at < until:
                found[branch, at][0] += 1
                found[branch, at][1] += used
                at += dt.timedelta(minutes=1)
    return found


def test_peak_load(beds, readings):
    want = {}
    for (branch, at), (_, used) in sorted(state_by_minute(readings).items(), key=lambda x: x[0][1]):
        if used > want.get((branch, at.date()), (-1, None))[0]:
            want[branch, at.date()] = used, at if used else None
    assert {(r.hospital_branch, r.day): (r.peak_beds, r.peak_at) for r in bed_peak_load(beds).collect()} == want
    assert want["T", dt.date(2024, 1, 1)] == (0, None)


def test_occupancy_at_check_in(spark, beds, readings):
    arrivals = [(f"A{m}", AT(m), float(m)) for m in range(0, 420, 7)] + [("A none", None, 1.0)]
    journeys = spark.createDataFrame(arrivals, "appointment_id string, checked_in_at timestamp_ntz, wait_minutes double")
    visits = spark.createDataFrame([(a, "D1") for a, *_ in arrivals] * 2 + [("A7", "D2"), ("A14", "D3")], "appointment_id string, doctor_id string")
    doctors = spark.createDataFrame([("D1", " N "), ("D1", "N"), ("D2", "S"), ("D3", None)], "doctor_id string, hospital_branch string")
    state = state_by_minute(readings)
    want = set()
    for name, at, wait in arrivals[:-1]:
        for branch in ("N", "S") if name == "A7" else ("N",):
            n, used = state.get((branch, at), (0, 0))
            if n:
                want.add((name, branch, at, n, used, used / n, wait))
    found = occupancy_at_check_in(journeys, visits, doctors, beds).collect()
    assert len(found) == len(want) > 20 and {tuple(r) for r in found} == want
