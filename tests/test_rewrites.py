"""Reports computed from per-key counts equal the same reports over the materialized view.

Run on the small table copy with nulls, repeated rows and repeated keys, where
the multiplicities of the view matter most.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clinicore.plans import reports as rep
from clinicore.plans.clean import clean_tables
from clinicore.plans.jobs import AS_OF
from clinicore.plans.view import analysis_view
from tests.conftest import assert_same_rows, data_root


@pytest.fixture(scope="module")
def odd_tables(spark):
    return clean_tables(spark, os.path.join(data_root(), "odd"))


@pytest.fixture(scope="module")
def odd_view(odd_tables):
    return analysis_view(odd_tables, AS_OF)


def test_revenue_trend_without_fanout(odd_tables, odd_view):
    assert_same_rows(rep.revenue_trend_direct(odd_tables), rep.revenue_trend(odd_view).collect())


def test_top_doctors_by_name_without_fanout(odd_tables, odd_view):
    assert_same_rows(rep.top_doctors_by_revenue_direct(odd_tables), rep.top_doctors_by_revenue(odd_view).collect())


def test_top_doctors_by_id_without_fanout(odd_tables, odd_view):
    assert_same_rows(rep.top_doctors_by_id_direct(odd_tables), rep.top_doctors_by_id(odd_view, odd_tables["doctors"]).collect())


def test_age_points_without_fanout(odd_tables, odd_view):
    assert_same_rows(rep.age_by_gender_patients_direct(odd_tables, AS_OF), rep.age_by_gender_patients(odd_view).collect())


def test_specializations_without_fanout(odd_tables, odd_view):
    assert_same_rows(rep.appointments_by_specialization_direct(odd_tables), rep.appointments_by_specialization(odd_view).collect())


def test_age_points_of_top_specializations_without_fanout(odd_tables, odd_view):
    assert_same_rows(rep.age_vs_billing_direct(odd_tables, AS_OF), rep.age_vs_billing(odd_view).collect())
    assert_same_rows(rep.age_vs_billing_direct(odd_tables, AS_OF, 2), rep.age_vs_billing(odd_view, 2).collect())


def test_one_very_large_amount_stops_no_revenue_report(odd_tables):
    bills = odd_tables["bills"].withColumn("amount", F.lit(1e40))
    for report in (rep.revenue_trend_direct, rep.top_doctors_by_revenue_direct, rep.top_doctors_by_id_direct):
        assert report({**odd_tables, "bills": bills}).agg(F.max("revenue")).first()[0] >= 1e40
