"""Structured Streaming jobs over a landing area of raw extract files.

Sources are Spark's file stream source over a folder (or glob) of Parquet
extracts, read with the declared all-text schema. Progress lives in each
query's checkpoint folder, so a stopped job resumes where it left off.

Two kinds of sink:

- Row-by-row outputs (cleaned rows, first copies of bills) go to Spark's
  Parquet file sink, which commits each micro-batch exactly once through its
  own metadata log.
- Running aggregates keep their totals in the streaming state store (RocksDB
  when configured) with no watermark, so rows arriving however late still count
  in their own key. Each micro-batch appends only the keys it changed, marked with
  the batch id, and readers take the latest row of each key. A batch replayed after
  a restart appends the same rows again, so totals are never doubled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicore.functions.parsing import parse_date, parse_number, sum_money
from clinicore.functions.text import na_to_null
from clinicore.operators.cleaning import drop_sparse_rows
from clinicore.plans.clean import clean_stream_rows
from clinicore.plans.patient_flow import first_event, known_events, wait_minutes
from clinicore.plans.specs import APPOINTMENTS, BILLS, TableSpec
from clinicore.sources.extracts import text_schema

VISIT_EVENTS = "event_id bigint, appointment_id string, event_type string, event_at timestamp_ntz, score bigint"


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its output and its progress."""

    root: str

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def tables(self) -> str:
        return f"{self.root}/tables"


def read_landing(
    spark: SparkSession, source: str, spec: TableSpec, normalize_na: bool = True, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of raw rows from the extract files landing at ``source`` (folder or glob)."""
    reader = spark.readStream.schema(text_schema(spec.columns))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(source)
    if normalize_na:
        df = df.select(*[na_to_null(c).alias(c) for c in spec.columns])
    return df


def _run(query_builder, available_now: bool = True, processing_time: str | None = None):
    writer = query_builder
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def ingest_appointments(spark: SparkSession, source: str, paths: StreamPaths, available_now: bool = True):
    """Clean appointment rows as they land and append them to the clean table."""
    cleaned = clean_stream_rows(APPOINTMENTS, read_landing(spark, source, APPOINTMENTS))
    writer = (
        cleaned.writeStream.format("parquet")
        .option("path", paths.output)
        .option("checkpointLocation", paths.checkpoint)
        .outputMode("append")
    )
    return _run(writer, available_now)


def dedupe_bills(spark: SparkSession, source: str, paths: StreamPaths, available_now: bool = True):
    """Emit every distinct raw bill row once, the first time it arrives.

    Seen rows are kept in the state store with no expiry, so a copy arriving
    any time later is still dropped. Raw text is compared exactly; nulls equal
    nulls.
    """
    raw = read_landing(spark, source, BILLS, normalize_na=False)
    firsts = raw.dropDuplicates(list(BILLS.columns))
    writer = (
        firsts.writeStream.format("parquet")
        .option("path", paths.output)
        .option("checkpointLocation", paths.checkpoint)
        .outputMode("append")
    )
    return _run(writer, available_now)


def _aggregate_query(agg: DataFrame, paths: StreamPaths, table: str, available_now: bool):
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(f"{paths.tables}/{table}")

    writer = agg.writeStream.outputMode("update").option("checkpointLocation", paths.checkpoint).foreachBatch(publish)
    return _run(writer, available_now)


def _latest(spark: SparkSession, paths: StreamPaths, table: str, *keys: str) -> DataFrame:
    """The current row of each key of a running aggregate."""
    log = spark.read.parquet(f"{paths.tables}/{table}")
    values = F.struct(*[c for c in log.columns if c not in (*keys, "_batch")])
    return log.groupBy(*keys).agg(F.max_by(values, "_batch").alias("_row")).select(*keys, "_row.*")


def billable_rows(raw_bills: DataFrame) -> DataFrame:
    """Bill rows that count without table statistics: not sparse, date and amount parse, labels present."""
    kept = drop_sparse_rows(raw_bills, BILLS.columns, BILLS.sparse_threshold)
    parsed = kept.withColumns({"bill_date": parse_date("bill_date"), "amount": parse_number("amount")})
    return parsed.na.drop(subset=list(BILLS.columns))


def daily_bill_totals(spark: SparkSession, source: str, paths: StreamPaths, available_now: bool = True):
    """Running bill count and exact total per bill date."""
    rows = billable_rows(read_landing(spark, source, BILLS))
    agg = rows.groupBy("bill_date").agg(
        F.count(F.lit(1)).alias("n_bills"), sum_money("amount").alias("total")
    )
    return _aggregate_query(agg, paths, "daily_bill_totals", available_now)


def doctor_daily_load(spark: SparkSession, source: str, paths: StreamPaths, available_now: bool = True):
    """Running appointment and no-show counts per doctor and appointment date."""
    cleaned = clean_stream_rows(APPOINTMENTS, read_landing(spark, source, APPOINTMENTS))
    agg = cleaned.groupBy("doctor_id", "appointment_date").agg(
        F.count(F.lit(1)).alias("n_appointments"), F.count_if(F.col("status") == "No-Show").alias("n_no_show")
    )
    return _aggregate_query(agg, paths, "doctor_daily_load", available_now)


def appointment_null_profile(spark: SparkSession, source: str, paths: StreamPaths, available_now: bool = True):
    """Running rows read and missing cells per appointment column."""
    raw = read_landing(spark, source, APPOINTMENTS)
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [F.count_if(F.col(c).isNull()).alias(c) for c in APPOINTMENTS.columns]
    agg = raw.agg(*aggs)
    return _aggregate_query(agg, paths, "appointment_null_profile", available_now)


def watch_waits(spark: SparkSession, source: str, paths: StreamPaths, available_now: bool = True):
    """Earliest check-in and start of care per appointment, from the front desk's events."""
    events = spark.readStream.schema(VISIT_EVENTS).parquet(source)
    timed = known_events(events).where(F.col("kind").isin("checked_in", "seen"))
    agg = timed.groupBy("appointment_id").agg(first_event("checked_in").alias("checked_in_at"), first_event("seen").alias("seen_at"))
    return _aggregate_query(agg, paths, "waits", available_now)


def read_long_waits(spark: SparkSession, paths: StreamPaths, minutes: float = 30) -> DataFrame:
    """Patients who waited longer than ``minutes`` after check-in or were never seen.

    A late event corrects or withdraws an alert, because each read judges the latest times.
    """
    waits = _latest(spark, paths, "waits", "appointment_id").withColumn("wait_minutes", wait_minutes())
    return waits.where(F.col("checked_in_at").isNotNull() & (F.col("seen_at").isNull() | (F.col("wait_minutes") > minutes)))


def read_daily_bill_totals(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _latest(spark, paths, "daily_bill_totals", "bill_date")


def read_doctor_daily_load(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _latest(spark, paths, "doctor_daily_load", "doctor_id", "appointment_date")


def read_appointment_null_profile(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    t = _latest(spark, paths, "appointment_null_profile")
    cols = list(APPOINTMENTS.columns)
    return t.unpivot(["n_rows"], cols, "column_name", "n_missing").select(
        "column_name", "n_rows", F.col("n_missing").cast("long")
    )
