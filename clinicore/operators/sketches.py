"""Approximate aggregates for the largest tables: bounded memory per task.

- distinct counts: HyperLogLog++ (``approx_count_distinct``);
- heavy hitters: counts per key with partial aggregation, of which each task keeps its
  ``k`` largest; the counts are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, group: str, value: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null ``value`` per ``group`` (relative standard deviation ``rsd``)."""
    return df.groupBy(group).agg(F.approx_count_distinct(value, rsd).alias("n"))


def heavy_hitters(df: DataFrame, key: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-null keys with their counts; ties go to the smaller key."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col(key).asc()).limit(k)
