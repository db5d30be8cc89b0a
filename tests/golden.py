"""A 23-row made-up clinic extract with hand-computed results (as of 2026-01-01)."""

from __future__ import annotations

from pyspark.sql import SparkSession

from clinicore.plans.specs import SPECS
from clinicore.sources.extracts import text_schema

# Made-up rows for the test, with the kinds of dirt the real extracts carry.
APPOINTMENTS = [
    ("A1", "P1", "D1", "2023-08-07", "09:15:00", "Checkup", "Completed"),
    ("A2", "P1", "D2", "2023-08-07", " 9:45 AM ", "", ""),
    ("A3", "P2", "D3", "2023-08-09", "3:15 PM", "Therapy", "No-Show"),
    ("A4", "P3", "", "2023-08-09", "09:00:00", "Therapy", "Scheduled"),
    ("A5", "P2", "D1", "2023-02-30", "10:00:00", "Checkup", "Completed"),
    ("A6", "P2", "", "", "", "", ""),
]
BILLS = [
    ("B1", "P1", "T1", "2023-08-07", "100", "Cash", "Paid"),
    ("B2", "P2", "T3", "2023-08-09", "ERROR", "Card", "Pending"),
    ("B3", "P3", "T4", "2023-09-01", "300", "Cash", "Paid"),
    ("B4", "P4", "T9", "2023-09-02", "500", "Card", "Paid"),
    ("B5", "P1", "T2", "2023-09-03", "900", "", "Paid"),
]
DOCTORS = [
    ("D1", "Ana", "Reyes", " cardiology ", "100", "10", "North", "a@example.test"),
    ("D2", "Ana", "Reyes", "NEUROLOGY", "", "ERROR", " South ", ""),
    ("D3", "Bo", "Kim", "ear-nose", "301", "21", "North", "b@example.test"),
    ("D4", "", "", "", "", "", "", "d@example.test"),
]
PATIENTS = [
    ("P1", "Cy", "Ng", " f ", "1990-01-01", "10", "1 Elm", "2022-01-15", "Acme", "I1", "c@example.test"),
    ("P2", "Di", "Ott", "M", "1980-01-01", "", "", "2022-02-10", "", "", ""),
    ("P3", "Ed", "Poe", "", "bad", "30", "3 Elm", "", "Acme", "I3", "e@example.test"),
    ("P4", "Flo", "Qi", "male", "1850-01-01", "20", "4 Elm", "2022-02-10", "Acme", "I4", "f@example.test"),
]
TREATMENTS = [
    ("T1", "A1", "MRI", "Basic", "100", "2023-08-07"),
    ("T2", "A2", "", "", "N/A", "2023-08-07"),
    ("T3", "A3", "ECG", "Basic", "250", ""),
    ("T4", "A4", "ECG", "Basic", "300", "2023-09-01"),
]

ROWS = {
    "appointments": APPOINTMENTS,
    "bills": BILLS,
    "doctors": DOCTORS,
    "patients": PATIENTS,
    "treatments": TREATMENTS,
}


def write_golden(spark: SparkSession, folder: str) -> str:
    """Write the five made-up extracts as Parquet files into ``folder``."""
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, text_schema(SPECS[name].columns)).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
