"""Times, amounts, keys, CSV headers, forecasts and error messages at their edges."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from clinicore.functions.parsing import parse_time, sum_money
from clinicore.plans.clean import clean_table
from clinicore.plans.forecast import demand_forecast
from clinicore.plans.pipeline import load_datasets
from clinicore.plans.specs import SPECS
from clinicore.sources.extracts import read_text_table
from clinicore.sources.warehouse import Warehouse


def test_times_have_one_or_two_digit_hours(spark):
    texts = ["9:45", "009:45", "010:15 AM", "10:15 pm", "09:45:10", "9:5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_time("t"))
    assert [r[0] for r in df.collect()] == ["09:45:00", None, None, "22:15:00", "09:45:10", None]


def test_very_large_amounts_are_summed(spark):
    df = spark.createDataFrame([(1, 1e40), (1, 0.1), (2, 0.1), (2, 0.2), (3, None)], "k int, x double")
    assert dict(map(tuple, df.groupBy("k").agg(sum_money("x")).collect())) == {1: 1e40, 2: 0.3, 3: None}


def test_csv_follows_the_header(spark):
    path = tempfile.mkdtemp(prefix="csv-", dir="/tmp") + "/t.csv"
    with open(path, "w") as f:
        f.write('b,a\n1,"two\nlines"\n')
    assert [tuple(r) for r in read_text_table(spark, path, ["a", "b"], fmt="csv").collect()] == [("two\nlines", "1")]
    with pytest.raises(ValueError, match="no column c"):
        read_text_table(spark, path, ["a", "c"], fmt="csv")


def test_weeks_without_appointments_count_as_zero(spark):
    weekly = spark.createDataFrame([(dt.date(2024, 1, 1), "Heart", 4), (dt.date(2024, 1, 22), "Lung", 2)], "week_start date, specialization string, appointments long")
    got = {r.specialization: r for r in demand_forecast(weekly, horizon=1, fit_weeks=4).collect()}
    assert got["Heart"].recent_mean == 1.0 and got["Heart"].weekly_trend == pytest.approx(-1.2)
    assert got["Lung"].recent_mean == 0.5 and got["Lung"].weekly_trend == pytest.approx(0.6)


def test_fills_the_median_of_many_values(spark):
    columns = SPECS["bills"].columns
    texts = [str(x) for x in [1e-9, 1, 2, 3, 1e12]]
    filled = {c: "x" for c in columns} | {"bill_date": "2024-01-01"}
    raw = spark.createDataFrame([tuple((filled | {"amount": t})[c] for c in columns) for t in [*texts, None]], ", ".join(f"{c} string" for c in columns))
    assert clean_table(SPECS["bills"], raw).medians == {"amount": 2.0}


def test_the_whole_error_message_is_reported(spark):
    note = "x" * 3000
    broken = spark.range(1).select(F.raise_error(F.lit(note)).cast("string").alias("patient_id"))
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    (row,) = load_datasets(spark, warehouse, {"patients": broken}).collect()
    assert row.status == "failed" and note in row.error
