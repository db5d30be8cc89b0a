"""Streaming jobs stopped and restarted over a landing folder equal their batch results."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clinicore.plans.clean import clean_table, read_raw
from clinicore.plans.specs import APPOINTMENTS, BILLS
from clinicore.sources.extracts import text_schema
from clinicore.streaming import jobs as stream
from tests.conftest import assert_same_rows


def land_in_parts(spark, source_dir, table, columns, parts, landing):
    """Split one extract into ``parts`` files, written one by one as separate arrivals."""
    raw = spark.read.schema(text_schema(columns)).parquet(f"{source_dir}/{table}.parquet")
    tagged = raw.withColumn("_part", F.abs(F.xxhash64(*columns)) % parts)
    for p in range(parts):
        tagged.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{landing}/part={p}")
        yield f"{landing}/part={p}"


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="stream-", dir="/tmp")


def test_ingest_resumes_without_loss_or_duplicates(spark, small_dir, work):
    landing = os.path.join(work, "landing")
    paths = stream.StreamPaths(os.path.join(work, "job"))
    arrivals = land_in_parts(spark, small_dir, "appointments", APPOINTMENTS.columns, 3, landing)
    next(arrivals)
    stream.ingest_appointments(spark, f"{landing}/part=*", paths)
    for _ in arrivals:
        stream.ingest_appointments(spark, f"{landing}/part=*", paths)
    stream.ingest_appointments(spark, f"{landing}/part=*", paths)
    got = spark.read.schema(APPOINTMENTS.clean_schema_ddl()).parquet(paths.output)
    want = clean_table(APPOINTMENTS, read_raw(spark, small_dir, "appointments")).table
    assert_same_rows(got, want.collect())


def test_dedupe_keeps_first_copies_across_restarts(spark, small_dir, work):
    landing = os.path.join(work, "landing")
    paths = stream.StreamPaths(os.path.join(work, "job"))
    for _ in land_in_parts(spark, small_dir, "bills", BILLS.columns, 2, landing):
        stream.dedupe_bills(spark, f"{landing}/part=*", paths)
    # the whole extract lands again later: every row is a late copy
    spark.read.schema(text_schema(BILLS.columns)).parquet(f"{small_dir}/bills.parquet").write.parquet(f"{landing}/part=again")
    stream.dedupe_bills(spark, f"{landing}/part=*", paths)
    got = spark.read.schema(text_schema(BILLS.columns)).parquet(paths.output)
    want = spark.read.schema(text_schema(BILLS.columns)).parquet(f"{small_dir}/bills.parquet").distinct()
    assert_same_rows(got, want.collect())


def test_daily_totals_resume_and_count_late_rows(spark, small_dir, work):
    landing = os.path.join(work, "landing")
    paths = stream.StreamPaths(os.path.join(work, "job"))
    for _ in land_in_parts(spark, small_dir, "bills", BILLS.columns, 3, landing):
        stream.daily_bill_totals(spark, f"{landing}/part=*", paths)
    got = stream.read_daily_bill_totals(spark, paths)
    rows = stream.billable_rows(read_raw(spark, small_dir, "bills"))
    want = rows.groupBy("bill_date").agg(F.count(F.lit(1)).alias("n_bills"), F.sum(F.col("amount").cast("decimal(38,3)")).cast("double").alias("total"))
    assert_same_rows(got, want.collect())


def test_null_profile_matches_batch_profile(spark, small_dir, work):
    landing = os.path.join(work, "landing")
    paths = stream.StreamPaths(os.path.join(work, "job"))
    for _ in land_in_parts(spark, small_dir, "appointments", APPOINTMENTS.columns, 2, landing):
        stream.appointment_null_profile(spark, f"{landing}/part=*", paths)
    got = {r["column_name"]: (r["n_rows"], r["n_missing"]) for r in stream.read_appointment_null_profile(spark, paths).collect()}
    raw = read_raw(spark, small_dir, "appointments")
    n = raw.count()
    for c in APPOINTMENTS.columns:
        assert got[c] == (n, raw.where(F.col(c).isNull()).count())


def test_wait_alerts_are_corrected_by_late_events(spark, work):
    landing, paths = os.path.join(work, "landing"), stream.StreamPaths(os.path.join(work, "job"))
    at = lambda text: dt.datetime.fromisoformat(f"2024-01-01 {text}")

    def land(*events):
        rows = [(i, a, kind, at(time), None) for i, (a, kind, time) in enumerate(events)]
        spark.createDataFrame(rows, stream.VISIT_EVENTS).write.mode("append").parquet(landing)
        stream.watch_waits(spark, landing, paths)
        return sorted(tuple(r) for r in stream.read_long_waits(spark, paths).collect())

    first = land(("A", "checked_in", "09:00"), ("B", " Checked_In", "09:00"), ("C", "checked_in", "09:00"), ("D", "checked_in", "09:00"), ("D", "seen", "08:00"))
    assert first == [(a, at("09:00"), None, None) for a in "ABC"]
    second = land(("A", "seen", "09:30"), ("B", "seen", "09:45"), ("B", "seen", "09:45"))
    assert second == [("B", at("09:00"), at("09:45"), 45.0), ("C", at("09:00"), None, None)]
    assert land(("B", "seen", "09:10"), ("A", "checked_in", "08:59")) == [("A", at("08:59"), at("09:30"), 31.0), ("C", at("09:00"), None, None)]


def test_a_batch_stores_only_the_days_it_changes(spark, work):
    landing, paths = os.path.join(work, "landing"), stream.StreamPaths(os.path.join(work, "job"))
    for day in ("2024-01-01", "2024-01-02"):
        spark.createDataFrame([("B", "P", "T", day, "1e40", "Cash", "Paid")], text_schema(BILLS.columns)).write.mode("append").parquet(landing)
        stream.daily_bill_totals(spark, landing, paths)
    assert spark.read.parquet(f"{paths.tables}/daily_bill_totals").count() == 2
    assert {r["total"] for r in stream.read_daily_bill_totals(spark, paths).collect()} == {1e40}
