"""Stored tables after each load against a full cleaning of that extract alone."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clinicore.plans.clean import clean_table, read_raw_tables
from clinicore.plans.incremental import REVENUE, count_changes, load_extract, read_clean, refresh_changed, update_revenue
from clinicore.plans.operations import monthly_billed_revenue
from clinicore.plans.specs import SPECS
from clinicore.sources.warehouse import Warehouse
from tests.conftest import norm_rows


@pytest.fixture
def warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="incremental-", dir="/tmp"))


def same(a, b) -> bool:
    return norm_rows(map(tuple, a.select(*b.columns).collect())) == norm_rows(map(tuple, b.collect()))


def folders(warehouse, name):
    return {os.path.join(d, f) for d, _, files in os.walk(f"{warehouse.table_dir(name)}/parts") for f in files if f.endswith(".parquet")}


def test_each_load_equals_a_full_refresh(spark, warehouse, odd_dir):
    raws = read_raw_tables(spark, odd_dir)
    # An earlier extract: some rows are absent, some occur twice.
    earlier = {n: r.where(~F.coalesce(F.col(r.columns[0]).endswith("3"), F.lit(False))) for n, r in raws.items()}
    earlier["bills"] = earlier["bills"].unionByName(earlier["bills"].where("bill_id like '%5'"))
    for extract, buckets in ((earlier, 2), (raws, 2), (raws, 2)):
        stored = {r["table_name"]: r for r in refresh_changed(warehouse, extract, buckets).collect()}
        for name in SPECS:
            want = clean_table(SPECS[name], extract[name]).table
            assert same(read_clean(warehouse, name), want), name
            assert stored[name]["n_after"] == want.count()
        assert same(warehouse.read(REVENUE), monthly_billed_revenue(clean_table(SPECS["bills"], extract["bills"]).table))
        assert all(r["n_before"] - r["n_removed"] + r["n_added"] == r["n_after"] for r in stored.values())
    assert {(r["n_removed"], r["n_added"]) for r in stored.values()} == {(0, 0)}


def bill(n, date, amount, status="Paid"):
    return (f"B{n}", "P1", "T1", date, amount, "Cash", status)


def bills(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in SPECS["bills"].columns))


def test_only_changed_months_are_written_and_a_new_median_fills_old_gaps(spark, warehouse):
    first = [bill(1, "2024-01-05", "10"), bill(2, "2024-01-06", None), bill(3, "2024-02-01", "30"), bill(4, "2024-02-02", "1e21")]
    assert load_extract(warehouse, "bills", bills(spark, first)) == ["part_2024-01_0", "part_2024-02_0"]
    update_revenue(warehouse)
    assert sorted(map(tuple, warehouse.read(REVENUE).collect())) == [("2024-01", 2, 40.0), ("2024-02", 2, 1e21)]
    files = folders(warehouse, "bills")

    second = [*first[:2], first[2], bill(5, "2024-02-03", "20")]
    assert load_extract(warehouse, "bills", bills(spark, second)) == ["part_2024-02_0"]
    # Stopped before the revenue was updated; the next load catches up.
    third = [*second, bill(6, "2024-03-01", "20.5")]
    assert load_extract(warehouse, "bills", bills(spark, third)) == ["part_2024-03_0"]
    update_revenue(warehouse)
    assert sorted(map(tuple, warehouse.read(REVENUE).collect())) == [("2024-01", 2, 30.25), ("2024-02", 2, 50.0), ("2024-03", 1, 20.5)]
    assert files < folders(warehouse, "bills")
    assert load_extract(warehouse, "bills", bills(spark, third)) == []


def test_a_table_can_lose_all_rows(spark, warehouse):
    load_extract(warehouse, "bills", bills(spark, [bill(1, "2024-01-05", "10")]))
    update_revenue(warehouse)
    load_extract(warehouse, "bills", bills(spark, []))
    update_revenue(warehouse)
    assert read_clean(warehouse, "bills").isEmpty() and warehouse.read(REVENUE).isEmpty()


def test_changes_are_counted_with_copies_and_gaps(spark):
    paid, open_ = ("B1", "P1", "T1", None, 0.0, "Cash", None), ("B1", "P1", "T1", None, 0.0, None, "Cash")
    rows = [(*paid, -1), (*paid, 1), (*paid, 1), (*paid, 1), (*open_, -1), (*paid[:4], -0.0, *paid[5:], -1)]
    schema = f"{SPECS['bills'].clean_schema_ddl()}, copies int"
    assert count_changes(SPECS["bills"], spark.createDataFrame(rows, schema)) == (1, 1)
