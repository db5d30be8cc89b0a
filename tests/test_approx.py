"""Approximate jobs stay within their stated error bounds on the sf0.01 extracts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from clinicore.functions.parsing import month_label
from clinicore.plans import jobs
from clinicore.plans.clean import clean_one


def test_distinct_patients_within_five_percent(spark, sf_dir):
    got = {r["month"]: r["n_patients"] for r in jobs.approx_distinct_patients_by_month(spark, sf_dir).collect()}
    appts = clean_one(spark, sf_dir, "appointments").withColumn("month", month_label("appointment_date"))
    exact = {r["month"]: r["n"] for r in appts.groupBy("month").agg(F.count_distinct("patient_id").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_billing_quantiles_rank_window(spark, sf_dir):
    amounts = np.sort(np.array([r[0] for r in clean_one(spark, sf_dir, "bills").select("amount").collect()]))
    n = len(amounts)
    for r in jobs.approx_billing_quantiles(spark, sf_dir).collect():
        lo = np.searchsorted(amounts, r["amount"], side="left") + 1
        hi = np.searchsorted(amounts, r["amount"], side="right")
        target = r["p"] * n / 100
        assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n or lo <= target <= hi


def test_top_patients_bounds(spark, sf_dir):
    appts = clean_one(spark, sf_dir, "appointments")
    n = appts.count()
    counts = {r["patient_id"]: r["c"] for r in appts.groupBy("patient_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    ranked = sorted(counts.values(), reverse=True)
    c20 = ranked[19]
    got = {r["patient_id"]: r["visits"] for r in jobs.approx_top_patients_by_visits(spark, sf_dir).collect()}
    assert len(got) == 20
    assert all(abs(v - counts[p]) <= 0.001 * n for p, v in got.items())
    assert all(counts[p] >= c20 - 0.002 * n for p in got)
    assert all(p in got for p, c in counts.items() if c > c20 + 0.002 * n)


def test_fill_medians_rank_window(spark, sf_dir):
    from clinicore.plans.clean import drop_sparse, parse_columns, read_raw
    from clinicore.plans.specs import SPECS

    for r in jobs.approx_fill_statistics(spark, sf_dir).collect():
        spec = SPECS[r["table_name"]]
        parsed = parse_columns(spec, drop_sparse(spec, read_raw(spark, sf_dir, r["table_name"])))
        values = np.sort(np.array([x[0] for x in parsed.where(F.col(r["column_name"]).isNotNull()).select(r["column_name"]).collect()]))
        n = len(values)
        lo = np.searchsorted(values, r["median_value"], side="left") + 1
        hi = np.searchsorted(values, r["median_value"], side="right")
        assert lo <= hi, "the estimate is a value from the data"
        best = min(abs(k - n / 2) for k in (lo, hi)) if not lo <= n / 2 <= hi else 0
        assert best <= 0.001 * n + 1
