"""Plan shape: no row-at-a-time Python, filters and column pruning reach the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from clinicore.plans import jobs


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "job",
    [jobs.clean_bills, jobs.revenue_trend, jobs.analysis_view, jobs.doctor_workload_monthly, jobs.revenue_by_specialization],
    ids=lambda j: j.__name__,
)
def test_no_python_evaluation_in_plan(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_raw_scan_reads_only_needed_columns(spark, small_dir):
    from pyspark.sql import functions as F

    from clinicore.plans.clean import read_raw

    text = plan_text(read_raw(spark, small_dir, "bills").where(F.col("payment_status") == "Paid").select("bill_id"))
    assert "ReadSchema: struct<bill_id:string,payment_status:string>" in text


def test_stored_tables_take_pushed_filters(spark, small_dir):
    import tempfile

    from pyspark.sql import functions as F

    from clinicore.plans.clean import clean_tables
    from clinicore.plans.pipeline import load_datasets
    from clinicore.sources.warehouse import Warehouse

    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    load_datasets(spark, warehouse, clean_tables(spark, small_dir))
    query = warehouse.read("bills").where(F.col("bill_date") >= F.lit("2025-01-01").cast("date")).select("bill_id", "amount")
    text = plan_text(query)
    assert "PushedFilters: [IsNotNull(bill_date), GreaterThanOrEqual(bill_date,2025-01-01)]" in text
    assert "ReadSchema: struct<bill_id:string,bill_date:date,amount:double>" in text


def test_views_join_without_nested_loops_and_read_bills_once(spark, small_dir):
    for job in (jobs.analysis_view, jobs.analysis_view_by_treatment):
        text = plan_text(job(spark, small_dir))
        assert "NestedLoop" not in text and "Cartesian" not in text
        assert text.count("ReadSchema: struct<bill_id:") == 1


def test_view_works_out_months_and_ages_before_bills_are_repeated(spark, small_dir):
    plan = jobs.analysis_view(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "date_format" in plan and "date_format" not in plan[: plan.index("Join")]


def test_dates_are_parsed_without_a_pattern(spark):
    from clinicore.functions.parsing import parse_date

    dates = spark.createDataFrame([("2024-2-9",), ("2023-02-30",), ("2024-02-09 ",)], "day string").select(parse_date("day").alias("day"))
    assert [str(r.day) for r in dates.collect()] == ["2024-02-09", "None", "2024-02-09"]
    assert "yyyy" not in dates._jdf.queryExecution().analyzed().toString()
