"""Weekly appointment demand per specialization, with a trend forecast for staffing.

History: distinct appointments per (ISO week start, specialization), reached
through the appointment's doctor. Forecast: per specialization, a least-squares
line (``regr_slope``/``regr_intercept``) over the last ``fit_weeks`` weeks, those
without appointments counted as 0, extended ``horizon`` weeks past the last observed week and floored at 0.
Everything is grouped aggregation; no per-series Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def weekly_demand(appointments: DataFrame, doctors: DataFrame) -> DataFrame:
    """Distinct appointments per week (Monday start) and specialization."""
    d = doctors.where(F.col("specialization").isNotNull()).select("doctor_id", "specialization").distinct()
    a = appointments.select("appointment_id", "doctor_id", F.date_trunc("week", "appointment_date").cast("date").alias("week_start"))
    return (
        a.join(d, "doctor_id")
        .select("week_start", "specialization", "appointment_id")
        .distinct()
        .groupBy("week_start", "specialization")
        .agg(F.count(F.lit(1)).alias("appointments"))
    )


def demand_forecast(weekly: DataFrame, horizon: int = 8, fit_weeks: int = 26) -> DataFrame:
    """Forecast rows: specialization, week_start, forecast_appointments, fitted slope and recent mean."""
    last_week = weekly.agg(F.max("week_start").alias("last")).first()["last"]
    if last_week is None:
        return weekly.sparkSession.createDataFrame(
            [], "specialization string, week_start date, horizon_week int, forecast_appointments double, weekly_trend double, recent_mean double"
        )
    t = (F.datediff("week_start", F.lit(last_week)) / 7).cast("int")
    weeks = F.explode(F.sequence(F.lit(1 - fit_weeks), F.lit(0))).alias("t")
    seen = weekly.withColumn("t", t).where(F.col("t") > -fit_weeks).select("specialization", "t", "appointments")
    recent = weekly.select("specialization").distinct().select("specialization", weeks).join(seen, ["specialization", "t"], "left").na.fill(0, ["appointments"])
    fit = recent.groupBy("specialization").agg(
        F.regr_slope("appointments", "t").alias("slope"),
        F.regr_intercept("appointments", "t").alias("intercept"),
        F.avg("appointments").alias("recent_mean"),
    )
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon_week"))
    value = F.coalesce(F.col("intercept") + F.col("slope") * F.col("horizon_week"), F.col("recent_mean"))
    return ahead.select(
        "specialization",
        F.date_add(F.lit(last_week), F.col("horizon_week") * 7).alias("week_start"),
        F.col("horizon_week").cast("int"),
        F.greatest(value, F.lit(0.0)).alias("forecast_appointments"),
        F.coalesce("slope", F.lit(0.0)).alias("weekly_trend"),
        "recent_mean",
    ).orderBy("specialization", "week_start")

