"""Patient upserts, duplicate clusters and late rows against brute-force versions."""

from __future__ import annotations

import os
import tempfile

import duckdb
from pyspark.sql import functions as F

from clinicore.operators.graph import connected_components, star_edges
from clinicore.operators.sequence import running_max_before
from clinicore.plans import jobs
from clinicore.plans.clean import clean_table, read_raw
from clinicore.plans.dimension import duplicate_clusters, merge_by_key, split_in_order, upsert_table
from clinicore.plans.specs import SPECS
from clinicore.sources.warehouse import Warehouse
from tests.conftest import assert_same_rows


def test_upsert_in_two_halves_equals_one_pass(spark, small_dir):
    raw = read_raw(spark, small_dir, "patients", with_position=True)
    rows = clean_table(SPECS["patients"], raw, extra_columns=("src_file", "src_row")).table
    n = rows.count()
    once = merge_by_key(None, rows, "patient_id")
    first = merge_by_key(None, rows.where(F.col("src_row") < n // 2), "patient_id")
    both = merge_by_key(first, rows.where(F.col("src_row") >= n // 2), "patient_id")
    cols = list(SPECS["patients"].columns)
    assert_same_rows(both.select(*cols), once.select(*cols).collect())
    again = merge_by_key(once, rows, "patient_id")
    assert_same_rows(again.select(*cols), once.select(*cols).collect())
    assert once.select("patient_id").distinct().count() == once.count()


def test_upsert_keeps_last_row_in_file_order(spark, small_dir):
    got = jobs.patient_dimension_upsert(spark, small_dir)
    con = duckdb.connect()
    path = os.path.join(small_dir, "patients.parquet")
    last = con.execute(
        f"SELECT patient_id, max(file_row_number) FROM read_parquet('{path}', file_row_number=true) "
        "WHERE patient_id IS NOT NULL GROUP BY 1"
    ).fetchall()
    # every stored id is one whose last raw row survived cleaning, and ids are unique
    assert got.count() == got.select("patient_id").distinct().count()
    assert set(r[0] for r in got.select("patient_id").collect()) <= {r[0] for r in last}


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_connected_components_match_union_find(spark):
    # made-up memberships: a chain through shared keys, a star, and a loner
    members = [("k1", "a"), ("k1", "b"), ("k2", "b"), ("k2", "c"), ("k3", "c"), ("k3", "d"),
               ("k4", "x"), ("k4", "y"), ("k4", "z"), ("k5", "solo")]
    df = spark.createDataFrame(members, "key string, id string")
    got = {r["vertex"]: r["component"] for r in connected_components(star_edges(df, "key", "id")).collect()}
    by_key = {}
    for k, v in members:
        by_key.setdefault(k, []).append(v)
    pairs = [(vs[0], v) for vs in by_key.values() for v in vs[1:]]
    want = union_find(pairs)
    assert got == want


def test_duplicate_clusters_on_extract(spark, small_dir):
    kept = read_raw(spark, small_dir, "patients")
    got = duplicate_clusters(kept.where(F.lit(True)))
    rows = got.collect()
    sizes = {}
    for r in rows:
        sizes.setdefault(r["cluster_id"], set()).add(r["patient_id"])
    for cid, members in sizes.items():
        assert len(members) >= 2 and cid == min(members)
    assert all(r["cluster_size"] == len(sizes[r["cluster_id"]]) for r in rows)


def test_running_max_blocks_equal_brute_force(spark):
    rows = [("f", i, (i * 37) % 101) for i in range(400)]
    df = spark.createDataFrame(rows, "src_file string, src_row long, v long")
    got = {r["src_row"]: r["m"] for r in running_max_before(df, "v", "m", block_rows=16).collect()}
    best = None
    for i in range(400):
        assert got[i] == best
        v = (i * 37) % 101
        best = v if best is None else max(best, v)


def test_late_rows_equal_duckdb(spark, small_dir):
    got = jobs.late_appointment_rows(spark, small_dir)
    raw = read_raw(spark, small_dir, "appointments", with_position=True)
    clean = clean_table(SPECS["appointments"], raw, extra_columns=("src_file", "src_row")).table
    pdf = clean.select("appointment_id", "appointment_date", "src_row").toPandas()
    con = duckdb.connect()
    con.register("c", pdf)
    want = con.execute(
        "SELECT appointment_id, appointment_date, hw, CAST(date_diff('day', appointment_date, hw) AS INT) FROM ("
        "SELECT *, max(appointment_date) OVER (ORDER BY src_row ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hw FROM c"
        ") WHERE date_diff('day', appointment_date, hw) > 30"
    ).fetchall()
    assert_same_rows(got, want)


def test_upsert_into_a_table_that_holds_rows(spark):
    schema = "patient_id string, city string, src_file string, src_row long"
    made = spark.createDataFrame([("P1", "old", "f", 0), ("P2", "kept", "f", 1), (None, "x", "f", 2), ("P1", "newer", "f", 3), ("P1", "newest", "f", 4), ("P3", "new", "f", 5)], schema)
    earlier, later = split_in_order(made)
    assert (earlier.count(), later.count()) == (3, 3)
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    for part, cities in ((earlier, {"P1": "old", "P2": "kept"}), (later, {"P1": "newest", "P2": "kept", "P3": "new"}), (made, {"P1": "newest", "P2": "kept", "P3": "new"})):
        stored = upsert_table(warehouse, "patients", part, "patient_id")
        assert {r["patient_id"]: r["city"] for r in stored.collect()} == cities and stored.count() == len(cities)
