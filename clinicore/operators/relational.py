"""Grouping, top-k, cross-count and category operators.

Everything is expressed with DataFrame operations so Catalyst plans partial
(map-side) aggregation before each shuffle and a ``TakeOrderedAndProject`` for
top-k. Small side inputs are bounded by construction (a top-k result, a fixed
category list) before they are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicore.functions.parsing import sum_money


def group_sum_money(df: DataFrame, keys: Sequence[str], value: str, alias: str = "revenue") -> DataFrame:
    """Exact per-group sum of a money column, null keys left out."""
    keyed = df.na.drop(subset=list(keys))
    return keyed.groupBy(*keys).agg(sum_money(value).alias(alias))


def top_k(df: DataFrame, k: int, measure: str, keys: Sequence[str]) -> DataFrame:
    """The ``k`` rows with the largest ``measure``; ties go to the smaller keys."""
    return df.orderBy(F.col(measure).desc(), *[F.col(c).asc() for c in keys]).limit(k)


def keep_top_groups(df: DataFrame, key: str, value: str, k: int) -> DataFrame:
    """Rows of the ``k`` groups with the largest exact sums of ``value``.

    The top-k key list has at most ``k`` rows, so it is broadcast to a semi-join.
    """
    totals = group_sum_money(df, [key], value, "_total")
    top = top_k(totals, k, "_total", [key]).select(key)
    return df.join(F.broadcast(top), key, "left_semi")


def observed_values(df: DataFrame, column: str, limit: int) -> list:
    """Sorted distinct non-null values of a label column, bounded by ``limit``."""
    vals = [r[0] for r in df.where(F.col(column).isNotNull()).select(column).distinct().limit(limit + 1).collect()]
    if len(vals) > limit:
        raise ValueError(f"{column} has more than {limit} distinct values")
    return sorted(vals)


def count_matrix_long(df: DataFrame, row: str, col: str, count_name: str = "n") -> DataFrame:
    """Counts for every pair of an occurring ``row`` value and an occurring ``col`` value.

    Missing pairs get 0: every row label is paired with the list of column labels, which is
    one row.
    """
    labelled = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    counts = labelled.groupBy(row, col).agg(F.count(F.lit(1)).alias(count_name))
    labels = df.agg(F.collect_set(col).alias("_labels"))
    grid = df.where(F.col(row).isNotNull()).select(row).distinct().crossJoin(labels).select(row, F.explode("_labels").alias(col))
    return grid.join(counts, [row, col], "left").na.fill(0, [count_name])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the first by ``order`` (ascending), via a ``min`` over a struct.

    A hash aggregate with partial aggregation; no window sort per key. Ties on
    every ordering column keep an arbitrary one of the tied rows, all equal on
    the ordered columns.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)], *[F.col(c) for c in others])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in others])
