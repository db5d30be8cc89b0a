"""Column expressions on made-up values, including odd spellings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clinicore.functions import (
    age_years,
    na_to_null,
    normalize_title,
    normalize_upper,
    parse_date,
    parse_number,
    parse_time,
)


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_na_tokens_exact(spark):
    got = one_column(spark, ["NA", " NA", "na", "", "NULL", "null", "N/A", "ERROR", "#N/A", None, "nan"], na_to_null)
    assert got == [None, " NA", "na", None, None, None, None, "ERROR", None, None, None]


def test_parse_date(spark):
    values = ["2023-08-09", " 2023-8-9\t", "2023-02-30", "2023-13-01", "09/08/2023", "2023/08/09", "2023-08-09 00:00:00", "ERROR", "Aug 09 2023", None]
    got = one_column(spark, values, parse_date)
    assert got == [dt.date(2023, 8, 9), dt.date(2023, 8, 9), None, None, None, None, None, None, None, None]


def test_parse_time(spark):
    values = ["09:15:00", "9:45", " 3:15 PM ", "12:00 AM", "12:30 pm", "25:00", "noon", "9.30", "13:45:59", "0:30 AM", "9:45AM", "9:45  PM", "23:59"]
    got = one_column(spark, values, parse_time)
    assert got == ["09:15:00", "09:45:00", "15:15:00", "00:00:00", "12:30:00", None, None, None, "13:45:59", None, None, None, "23:59:00"]


def test_parse_number(spark):
    values = ["1234.50", " 12 ", "-3.5", "1234e0", "1e2", ".5", "12.", "$12.00", "1,234.50", "12.50 USD", "inf", "TBD", "12..5", "unknown", "12 yrs", "+1-555"]
    got = one_column(spark, values, parse_number)
    assert got == [1234.5, 12.0, -3.5, 1234.0, 100.0, 0.5, 12.0, None, None, None, None, None, None, None, None, None]


def test_title_case_unicode(spark):
    values = ["ear-nose-THROAT", " OB/GYN ", " cardiology\t", "general medicine", None]
    got = one_column(spark, values, normalize_title)
    assert got == ["Ear-Nose-Throat", "Ob/Gyn", "Cardiology", "General Medicine", None]


def test_upper_strip(spark):
    got = one_column(spark, [" f ", "male", " m", None], normalize_upper)
    assert got == ["F", "MALE", "M", None]


def test_age_years_masks_range(spark):
    df = spark.createDataFrame([(dt.date(1990, 1, 1),), (dt.date(1850, 1, 1),), (dt.date(2030, 1, 1),)], "d date")
    got = [r[0] for r in df.select(age_years("d", dt.date(2026, 1, 1))).collect()]
    assert got == [36.0, None, None]
