"""Atomic replacement, resume by token, and a failed write leaving the old table."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from clinicore.plans.pipeline import load_datasets
from clinicore.sources.warehouse import Warehouse


@pytest.fixture()
def warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))


def test_replace_whole(spark, warehouse):
    assert warehouse.write("t", spark.range(10), "run1") == 10
    assert warehouse.write("t", spark.range(3).withColumn("x", F.lit("a")), "run2") == 3
    stored = warehouse.read("t")
    assert stored.count() == 3 and stored.columns == ["id", "x"]


def test_same_token_is_not_written_twice(spark, warehouse):
    warehouse.write("t", spark.range(10), "run1")
    assert warehouse.write("t", spark.range(99), "run1") == 10
    assert warehouse.read("t").count() == 10


def test_failed_write_keeps_previous_content(spark, warehouse):
    warehouse.write("t", spark.range(4), "run1")
    broken = spark.range(5).select(F.when(F.col("id") == 3, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        warehouse.write("t", broken, "run2")
    assert warehouse.current_token("t") == "run1"
    assert sorted(r.id for r in warehouse.read("t").collect()) == [0, 1, 2, 3]


def test_load_reports_each_write_and_refuses_unknown_names(spark, warehouse):
    ok = spark.createDataFrame([("A1",)], "appointment_id string")
    broken = spark.range(2).select(F.raise_error(F.lit("boom")).alias("bill_id"))
    out = {r["table_name"]: r for r in load_datasets(spark, warehouse, {"appointments": ok, "bills": broken}).collect()}
    assert out["appointments"]["status"] == "ok" and out["appointments"]["n_rows"] == 1
    assert out["bills"]["status"] == "failed" and "boom" in out["bills"]["error"]
    with pytest.raises(ValueError):
        load_datasets(spark, warehouse, {"invoices": ok})
