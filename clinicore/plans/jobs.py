"""Runnable jobs: each reads the raw clinic extracts of one source folder and
returns a result DataFrame.

A job takes ``(spark, source_dir)``; ``source_dir`` holds the five extracts
(``appointments``, ``bills``, ``doctors``, ``patients``, ``treatments``) as
Parquet. Jobs that store tables or stream write below the shared work folder
named by the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as _dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicore.plans import operations as ops
from clinicore.plans import quality
from clinicore.plans import reports as rep
from clinicore.functions.parsing import month_label, parse_date
from clinicore.operators import sketches
from clinicore.operators.stats import percentiles_of_counts
from clinicore.plans import bed_load, forecast, models, pathways, research
from clinicore.plans import patient_flow as flow
from clinicore.plans.clean import clean_all, clean_one, clean_table, clean_tables, clean_value_counts, drop_sparse, parse_columns, read_raw, read_raw_tables
from clinicore.plans.dimension import duplicate_clusters, golden_records, split_in_order, upsert_table
from clinicore.plans.patient_history import HISTORY_COLUMNS, statements, update_history
from clinicore.plans.pipeline import (
    clean_datasets,
    extract_datasets,
    load_datasets,
    run_full_refresh,
    run_reports,
    verify_load_preview,
)
from clinicore.plans.specs import SPECS, TABLE_NAMES
from clinicore.plans.view import analysis_view as build_view
from clinicore.plans.view import analysis_view_by_treatment as build_view_by_treatment
from clinicore.session import work_root
from clinicore.operators.lineage import store
from clinicore.operators.sequence import late_rows
from clinicore.sources.extracts import landing_glob, table_path, text_schema
from clinicore.streaming import jobs as stream
from clinicore.streaming.jobs import StreamPaths
from clinicore.sources.warehouse import Warehouse, new_token

AS_OF = _dt.date(2026, 1, 1)


# The columns that jobs over several tables read; fill statistics of others are not computed.
BILLING_KEYS = {
    "appointments": ("appointment_id", "patient_id", "doctor_id"),
    "bills": ("patient_id", "treatment_id", "bill_date", "amount"),
    "doctors": ("doctor_id", "first_name", "last_name", "specialization"),
    "patients": ("patient_id",),
    "treatments": ("treatment_id", "appointment_id"),
}
VIEW_INPUTS = {
    "doctors": BILLING_KEYS["doctors"],
    "patients": ("patient_id", "first_name", "last_name", "gender", "date_of_birth"),
    "treatments": ("treatment_id", "appointment_id", "treatment_type", "treatment_date"),
}


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one job run below the shared work folder."""
    return f"{work_root(spark)}/clinicore/{job}/{new_token()}"


# -- sources and cleaning ---------------------------------------------------------


def extract_datasets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return extract_datasets(spark, source_dir)[1]


def raw_na_normalization(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "appointments")


def clean_appointments(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_one(spark, source_dir, "appointments")


def clean_bills(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_one(spark, source_dir, "bills")


def clean_doctors(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_one(spark, source_dir, "doctors")


def clean_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_one(spark, source_dir, "patients")


def clean_treatments(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_one(spark, source_dir, "treatments")


def clean_datasets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_datasets(read_raw_tables(spark, source_dir))[1]


# -- warehouse ---------------------------------------------------------------------


def load_datasets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, job_folder(spark, "load_datasets"))
    return load_datasets(spark, wh, clean_tables(spark, source_dir))


def verify_load_preview_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, job_folder(spark, "verify_load_preview"))
    load_datasets(spark, wh, clean_tables(spark, source_dir))
    return verify_load_preview(wh)


def run_reports_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, job_folder(spark, "run_reports"))
    load_datasets(spark, wh, clean_tables(spark, source_dir))
    return run_reports(spark, wh, as_of=AS_OF)


def clinic_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_full_refresh(spark, source_dir, Warehouse(spark, job_folder(spark, "clinic_full_refresh")), as_of=AS_OF)


def patient_dimension_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_raw(spark, source_dir, "patients", with_position=True)
    rows = clean_table(SPECS["patients"], raw, extra_columns=("src_file", "src_row")).table
    wh = Warehouse(spark, job_folder(spark, "patient_dimension_upsert"))
    earlier, later = split_in_order(rows)
    upsert_table(wh, "patients", earlier, "patient_id")
    stored = upsert_table(wh, "patients", later, "patient_id")
    return stored.select(*SPECS["patients"].columns)


def patient_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The history after two loads: the earlier half of the extract, then the later one."""
    raw = read_raw(spark, source_dir, "patients", with_position=True).withColumn("dated", parse_date("registration_date"))
    rows = store(clean_table(SPECS["patients"], raw, extra_columns=("dated", "src_file", "src_row")).table)
    wh = Warehouse(spark, job_folder(spark, "patient_history"))
    for load in split_in_order(rows):
        history = update_history(wh, "patient_history", statements(load, "dated"))
    return history.select(*HISTORY_COLUMNS)


def rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, job_folder(spark, "rejected_rows"))
    wh.write("rejected_rows", quality.all_rejected_rows({n: quality.read_untouched(spark, source_dir, n) for n in TABLE_NAMES}))
    return wh.read("rejected_rows")


# -- analysis view and reports -------------------------------------------------------


def analysis_view(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_view(clean_tables(spark, source_dir, columns=VIEW_INPUTS), AS_OF)


def analysis_view_by_treatment(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_view_by_treatment(clean_tables(spark, source_dir, columns=VIEW_INPUTS), AS_OF)


def revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.revenue_trend_direct(clean_tables(spark, source_dir, columns=BILLING_KEYS))


def new_patients_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.new_patients_trend(clean_one(spark, source_dir, "patients", "registration_date"))


def top_doctors_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.top_doctors_by_revenue_direct(clean_tables(spark, source_dir, columns=BILLING_KEYS))


def top_doctors_by_id(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.top_doctors_by_id_direct(clean_tables(spark, source_dir, columns=BILLING_KEYS))


def appointments_by_specialization(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.appointments_by_specialization_direct(clean_tables(spark, source_dir, columns={**BILLING_KEYS, "bills": ("patient_id",)}))


def payment_status_by_method(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.payment_status_by_method(clean_one(spark, source_dir, "bills", "payment_method", "payment_status"))


def appointment_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.appointment_heatmap(clean_one(spark, source_dir, "appointments"))


def billing_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.amount_distribution(clean_value_counts(SPECS["bills"], read_raw(spark, source_dir, "bills"), "amount"))


def age_vs_billing(spark: SparkSession, source_dir: str) -> DataFrame:
    columns = {**BILLING_KEYS, "patients": ("patient_id", "date_of_birth")}
    return rep.age_vs_billing_direct(clean_tables(spark, source_dir, columns=columns), AS_OF)


def age_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.box_stats(age_by_gender_patients(spark, source_dir), "gender", "age")


def age_by_gender_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = {
        "bills": clean_one(spark, source_dir, "bills", "patient_id"),
        "patients": clean_one(spark, source_dir, "patients", *VIEW_INPUTS["patients"]),
    }
    return rep.age_by_gender_patients_direct(tables, AS_OF)


# -- quality profiles --------------------------------------------------------------


def null_profile_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.null_profile(read_raw_tables(spark, source_dir), "n_missing")


def null_profile_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.null_profile(clean_tables(spark, source_dir), "n_null")


def sparse_row_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.sparse_row_report(read_raw_tables(spark, source_dir))


def row_count_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.row_count_audit(clean_all(spark, source_dir, columns={n: () for n in TABLE_NAMES}))


def residual_null_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.residual_null_summary(clean_tables(spark, source_dir))


def coercion_failure_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.coercion_failure_report(read_raw_tables(spark, source_dir))


def fill_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.fill_statistics(clean_all(spark, source_dir))


def specialization_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.specialization_spellings(read_raw(spark, source_dir, "doctors"))


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_key_report({n: quality.read_untouched(spark, source_dir, n) for n in TABLE_NAMES})


def exact_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.exact_duplicate_rows({n: quality.read_untouched(spark, source_dir, n) for n in TABLE_NAMES})


def bills_appointments_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.bills_appointments_fanout(clean_one(spark, source_dir, "bills", "patient_id"), clean_one(spark, source_dir, "appointments"))


def referential_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.referential_integrity_report(clean_tables(spark, source_dir, columns={**BILLING_KEYS, "bills": ("patient_id", "treatment_id")}))


# -- operational reports -------------------------------------------------------------


def monthly_billed_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.monthly_billed_revenue(clean_one(spark, source_dir, "bills"))


def doctor_workload_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.doctor_workload_monthly(clean_one(spark, source_dir, "appointments"))


def no_show_rate_by_slot(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.no_show_rate_by_slot(clean_one(spark, source_dir, "appointments"))


def revenue_by_specialization(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.revenue_by_specialization(clean_tables(spark, source_dir, columns=BILLING_KEYS))


def payment_collection_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.payment_collection_by_month(clean_one(spark, source_dir, "bills"))


def outstanding_balance_by_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.outstanding_balance_by_patient(clean_one(spark, source_dir, "bills"))


def treatment_cost_vs_bill(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.treatment_cost_vs_bill(clean_one(spark, source_dir, "treatments"), clean_one(spark, source_dir, "bills"))


def revenue_by_treatment_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.revenue_by_treatment_type(clean_one(spark, source_dir, "bills"), clean_one(spark, source_dir, "treatments"))


def patient_visit_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.patient_visit_frequency(clean_one(spark, source_dir, "appointments"))


def care_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.care_episodes(clean_one(spark, source_dir, "appointments"))


def appointment_status_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.appointment_status_by_month(clean_one(spark, source_dir, "appointments"))


def specialization_monthly_appointments(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.specialization_monthly_appointments(
        clean_one(spark, source_dir, "appointments"), clean_one(spark, source_dir, "doctors", "doctor_id", "specialization")
    )


def days_to_bill(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.days_to_bill(clean_one(spark, source_dir, "bills"), clean_one(spark, source_dir, "treatments"))


def patient_age_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.patient_age_bands(clean_one(spark, source_dir, "patients", *VIEW_INPUTS["patients"]), AS_OF)


def bill_amount_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.bill_amount_outliers(clean_one(spark, source_dir, "bills"), clean_one(spark, source_dir, "treatments"))


def insurance_provider_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.insurance_provider_mix(clean_one(spark, source_dir, "patients"), clean_one(spark, source_dir, "bills"))


def branch_appointments(spark: SparkSession, source_dir: str) -> DataFrame:
    doctors = clean_one(spark, source_dir, "doctors", "doctor_id", "hospital_branch")
    return ops.branch_appointments(clean_one(spark, source_dir, "appointments"), doctors)


def late_appointment_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_raw(spark, source_dir, "appointments", with_position=True)
    rows = clean_table(SPECS["appointments"], raw, extra_columns=("src_file", "src_row")).table
    return late_rows(rows, "appointment_date", 30).select("appointment_id", "appointment_date", "high_water", "days_late")


# -- streaming -------------------------------------------------------------------------


def _landing(source_dir: str, table: str) -> str:
    return landing_glob(table_path(source_dir, table))


def streaming_appointment_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = StreamPaths(job_folder(spark, "streaming_appointment_ingest"))
    stream.ingest_appointments(spark, _landing(source_dir, "appointments"), paths)
    return spark.read.schema(SPECS["appointments"].clean_schema_ddl()).parquet(paths.output)


def streaming_bill_dedupe(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = StreamPaths(job_folder(spark, "streaming_bill_dedupe"))
    stream.dedupe_bills(spark, _landing(source_dir, "bills"), paths)
    return spark.read.schema(text_schema(SPECS["bills"].columns)).parquet(paths.output)


def streaming_daily_bill_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = StreamPaths(job_folder(spark, "streaming_daily_bill_totals"))
    stream.daily_bill_totals(spark, _landing(source_dir, "bills"), paths)
    return stream.read_daily_bill_totals(spark, paths)


def streaming_doctor_daily_load(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = StreamPaths(job_folder(spark, "streaming_doctor_daily_load"))
    stream.doctor_daily_load(spark, _landing(source_dir, "appointments"), paths)
    return stream.read_doctor_daily_load(spark, paths)


def streaming_long_wait_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = StreamPaths(job_folder(spark, "streaming_long_wait_alerts"))
    stream.watch_waits(spark, _landing(source_dir, "visit_events"), paths)
    return stream.read_long_waits(spark, paths)


def streaming_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = StreamPaths(job_folder(spark, "streaming_null_profile"))
    stream.appointment_null_profile(spark, _landing(source_dir, "appointments"), paths)
    return stream.read_appointment_null_profile(spark, paths)


# -- predictive models -------------------------------------------------------------------


def _bills_unfilled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bills under the clean rules except the median fill: unreadable amounts stay null."""
    spec = SPECS["bills"]
    parsed = parse_columns(spec, drop_sparse(spec, read_raw(spark, source_dir, "bills")))
    return parsed.na.drop(subset=[c for c in spec.columns if c != "amount"])


def no_show_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    trained = models.train_no_show(clean_one(spark, source_dir, "appointments"))
    models.save_model(spark, trained, job_folder(spark, "no_show_risk"))
    return trained.scores


def payment_failure_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    trained = models.train_payment_failure(clean_one(spark, source_dir, "bills"), clean_one(spark, source_dir, "treatments"))
    models.save_model(spark, trained, job_folder(spark, "payment_failure_risk"))
    return trained.scores


def amount_imputation_model(spark: SparkSession, source_dir: str) -> DataFrame:
    trained = models.train_amount_model(_bills_unfilled(spark, source_dir), clean_one(spark, source_dir, "treatments"))
    models.save_model(spark, trained, job_folder(spark, "amount_imputation_model"))
    return trained.scores


# -- duplicate patients -----------------------------------------------------------------


def _patients_kept(spark: SparkSession, source_dir: str, parsed: bool = False) -> DataFrame:
    spec = SPECS["patients"]
    kept = drop_sparse(spec, read_raw(spark, source_dir, "patients", with_position=True))
    return parse_columns(spec, kept) if parsed else kept


def patient_duplicate_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_clusters(_patients_kept(spark, source_dir))


def patient_golden_record(spark: SparkSession, source_dir: str) -> DataFrame:
    kept = _patients_kept(spark, source_dir)
    return golden_records(_patients_kept(spark, source_dir, parsed=True), duplicate_clusters(kept))


# -- approximate aggregates and forecasts -------------------------------------------------

BILLING_PERCENTILES = (1, 5, 10, 25, 50, 75, 90, 95, 99)


def approx_distinct_patients_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    appts = clean_one(spark, source_dir, "appointments").withColumn("month", month_label("appointment_date"))
    return sketches.approx_distinct_by(appts, "month", "patient_id").select("month", F.col("n").alias("n_patients"))


def approx_billing_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    counts = clean_value_counts(SPECS["bills"], read_raw(spark, source_dir, "bills"), "amount")
    qs = percentiles_of_counts(counts, "amount", BILLING_PERCENTILES)
    return spark.createDataFrame(list(zip(BILLING_PERCENTILES, qs)), "p int, amount double")


def approx_top_patients_by_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    hits = sketches.heavy_hitters(clean_one(spark, source_dir, "appointments"), "patient_id", k=20)
    return hits.select("patient_id", F.col("n").alias("visits"))


def approx_fill_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = []
    for name in TABLE_NAMES:
        spec = SPECS[name]
        if not spec.median_fill:
            continue
        parsed = parse_columns(spec, drop_sparse(spec, read_raw(spark, source_dir, name)))
        qs = parsed.agg(*[F.percentile_approx(c, 0.5, 10_000).alias(c) for c in spec.median_fill]).first()
        rows += [(name, c, None if qs[c] is None else float(qs[c])) for c in spec.median_fill]
    return spark.createDataFrame(rows, "table_name string, column_name string, median_value double")


def appointment_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    weekly = forecast.weekly_demand(clean_one(spark, source_dir, "appointments"), clean_one(spark, source_dir, "doctors", "doctor_id", "specialization"))
    return forecast.demand_forecast(weekly)


# -- patient flow ------------------------------------------------------------------------


def _log(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One of the typed logs, which need no cleaning."""
    return spark.read.parquet(table_path(source_dir, table))


def appointment_journeys(spark: SparkSession, source_dir: str) -> DataFrame:
    return flow.appointment_journeys(_log(spark, source_dir, "visit_events"))


def no_show_by_lead_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return flow.no_show_by_lead_time(clean_one(spark, source_dir, "appointments"), appointment_journeys(spark, source_dir))


def readmission_within_30_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return flow.readmission_within(clean_one(spark, source_dir, "appointments"), clean_one(spark, source_dir, "doctors", "doctor_id", "specialization"))


def patient_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return flow.patient_lifetime_value(clean_one(spark, source_dir, "bills"), clean_one(spark, source_dir, "appointments"))


def doctor_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    return flow.doctor_utilization(clean_one(spark, source_dir, "appointments"), _log(spark, source_dir, "doctor_schedules"))


def patient_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return flow.retention_cohorts(clean_one(spark, source_dir, "appointments"))


def bed_occupancy_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return flow.bed_occupancy_by_day(_log(spark, source_dir, "bed_events"))


def monthly_kpi_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return flow.kpi_scorecard(
        appointment_journeys(spark, source_dir),
        bed_occupancy_by_day(spark, source_dir),
        flow.returned_visits(clean_one(spark, source_dir, "appointments")),
    )


def bed_peak_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return bed_load.bed_peak_load(_log(spark, source_dir, "bed_events"))


def occupancy_at_check_in(spark: SparkSession, source_dir: str) -> DataFrame:
    return bed_load.occupancy_at_check_in(
        appointment_journeys(spark, source_dir),
        clean_one(spark, source_dir, "appointments"),
        clean_one(spark, source_dir, "doctors", "doctor_id", "hospital_branch"),
        _log(spark, source_dir, "bed_events"),
    )


def return_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return flow.return_curve(clean_one(spark, source_dir, "appointments"))


def kpi_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    return flow.kpi_drift(
        appointment_journeys(spark, source_dir),
        bed_occupancy_by_day(spark, source_dir),
        flow.returned_visits(clean_one(spark, source_dir, "appointments")),
    )


def care_pathways(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pathways over treatments whose own date is readable; filled dates say nothing about an order."""
    spec = SPECS["treatments"]
    treatments = parse_columns(spec, drop_sparse(spec, read_raw(spark, source_dir, "treatments")))
    return pathways.care_pathways(pathways.dated_treatments(treatments, clean_one(spark, source_dir, "appointments", "appointment_id", "patient_id")))


def research_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The extract under a secret of its own, so that it cannot be linked with any other."""
    return research.research_extract(
        clean_one(spark, source_dir, "treatments"),
        clean_one(spark, source_dir, "appointments", "appointment_id", "patient_id"),
        patient_dimension_upsert(spark, source_dir),
        secrets.token_hex(32),
    )
