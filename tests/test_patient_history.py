"""Patient versions against a plain walk over the dates, in any number and order of loads."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from clinicore.plans.patient_history import DETAILS, HISTORY_COLUMNS, statements, update_history
from clinicore.sources.warehouse import Warehouse

DAY = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
TYPES = {"date_of_birth": "date", "contact_number": "double"}


def test_loads_in_any_order_give_one_history(spark):
    pick = random.Random(9)
    made = lambda patient, day, first, phone: (patient, day, *({"first_name": first, "contact_number": phone}.get(c) for c in DETAILS))
    rows = [made(pick.choice(["P1", "P2", "P3"]), DAY(pick.randint(0, 15)), pick.choice(["Ann", "Bo", None]), pick.choice([1.0, 2.0])) for _ in range(40)]
    rows += [made(None, DAY(1), "Ann", 1.0), made("P4", None, "Ann", 1.0), made("P5", DAY(3), None, None)]
    stated = {}
    for patient, day, *details in rows:
        if patient and day:
            order = [(d is not None, d) for d in details]
            if (patient, day) not in stated or order > [(d is not None, d) for d in stated[patient, day]]:
                stated[patient, day] = details
    want = []
    for (patient, day), details in sorted(stated.items()):
        if want and want[-1][0] == patient:
            if want[-1][3:] == details:
                continue
            want[-1][2] = day
        want.append([patient, day, None, *details])
    schema = "patient_id string, dated date, " + ", ".join(f"{c} {TYPES.get(c, 'string')}" for c in DETAILS)
    for loads in ([rows], [rows[25:], rows[:10], rows[8:26]]):
        warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="history-", dir="/tmp"))
        for load in loads:
            history = update_history(warehouse, "history", statements(spark.createDataFrame(load, schema), "dated"))
        assert [list(r) for r in history.select(*HISTORY_COLUMNS).orderBy("patient_id", "valid_from").collect()] == want
