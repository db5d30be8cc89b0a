"""Operators over the input order of an extract.

Input order is the pair (source file, row index in the file), read from
Parquet metadata at scan time, so no global sort or single-partition window is
needed to know which rows came earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows per block of the running-maximum computation. A block is the unit of
# one window partition; block maxima form a small table of (rows / BLOCK_ROWS).
BLOCK_ROWS = 1 << 20


def running_max_before(
    df: DataFrame, value: str, out: str, file_col: str = "src_file", row_col: str = "src_row", block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add ``out``: the largest ``value`` among all rows earlier in input order.

    Two levels: rows are grouped into blocks of consecutive positions; each
    block's maximum is prefix-maximized over the (few) blocks, and within a block
    a window partitioned by the block gives the running maximum of earlier rows.
    Null when no earlier row has a value.
    """
    blocked = df.withColumn("_blk", F.floor(F.col(row_col) / block_rows))
    block_max = blocked.groupBy(file_col, "_blk").agg(F.max(value).alias("_bmax"))
    # One row per block: the ordering window below runs over rows / block_rows entries.
    order = Window.orderBy(file_col, "_blk").rowsBetween(Window.unboundedPreceding, -1)
    prior = block_max.select(file_col, "_blk", F.max("_bmax").over(order).alias("_prior"))
    inside = Window.partitionBy(file_col, "_blk").orderBy(row_col).rowsBetween(Window.unboundedPreceding, -1)
    with_inside = blocked.withColumn("_inside", F.max(value).over(inside))
    joined = with_inside.join(prior, [file_col, "_blk"], "left")
    return joined.withColumn(out, F.greatest("_prior", "_inside")).drop("_blk", "_prior", "_inside")


def late_rows(df: DataFrame, date_col: str, tolerance_days: int = 30) -> DataFrame:
    """Rows dated more than ``tolerance_days`` before the latest date of all earlier rows."""
    marked = running_max_before(df, date_col, "high_water")
    return marked.where(F.datediff("high_water", date_col) > tolerance_days).withColumn(
        "days_late", F.datediff("high_water", date_col).cast("int")
    )


def last_per_key(df: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """The last row per key in the given order (a ``max`` over a struct; hash aggregate)."""
    others = [c for c in df.columns if c != key]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)], *[F.col(c) for c in others])
    best = df.groupBy(key).agg(F.max(packed).alias("_last"))
    return best.select(key, *[F.col(f"_last.{c}").alias(c) for c in others])
