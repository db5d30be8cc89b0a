"""Exact statistics that stay distributed: order statistics, medians and grouped percentiles.

Spark's exact ``median``/``percentile`` aggregate keeps every distinct value of a
group in one task's memory. That suits small columns, not a phone-number column with
billions of rows. Here the values are counted once per distinct value, and each wanted
rank is narrowed down by histograms over a shrinking range of values: the bin that holds
the rank gives the next range, until its smallest and largest value are the same. Every
input size takes this path, and no task or driver ever holds more than ``bins`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicore.operators.lineage import checkpoint

BINS = 4096


def value_counts(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    """(name, v, n): how often each non-null value of each named numeric column occurs."""
    cells = F.explode(F.array(*[F.struct(F.lit(k).alias("name"), c.cast("double").alias("v")) for k, c in cols.items()]))
    pairs = df.select(cells.alias("cell")).select("cell.name", "cell.v").where("v is not null")
    return checkpoint(pairs.groupBy("name", "v").agg(F.count(F.lit(1)).alias("n")))


def values_at_ranks(counts: DataFrame, ranks: dict[str, Sequence[int]], ends: dict[str, tuple[float, float]], bins: int = BINS) -> dict[tuple[str, int], float]:
    """The value at each 0-based rank of each column; ``ends`` holds its smallest and largest value."""
    found: dict[tuple[str, int], float] = {}
    wanted = {(name, r): (*ends[name], 0) for name, rs in ranks.items() for r in rs}
    while wanted:
        found |= {k: lo for k, (lo, hi, _) in wanted.items() if lo == hi}
        wanted = {k: w for k, w in wanted.items() if k not in found}
        ranges = sorted({(name, *w) for (name, _), w in wanted.items()})
        if not ranges:
            break
        parts = []
        for i, (name, lo, hi, _) in enumerate(ranges):
            # Halves keep the width finite; the smallest value always falls in the first bin, the largest in the last.
            half = (hi / 2 - lo / 2) / bins
            place = F.floor(F.try_divide(F.col("v") / 2 - F.lit(lo / 2), F.lit(half)))
            place = F.when(F.col("v") == lo, 0).when(F.col("v") == hi, bins - 1).otherwise(F.greatest(F.lit(0), F.least(F.coalesce(place, F.lit(0)), F.lit(bins - 1))))
            inside = counts.where((F.col("name") == name) & F.col("v").between(lo, hi)).select(F.lit(i).alias("i"), place.cast("int").alias("bin"), "v", "n")
            parts.append(inside.groupBy("i", "bin").agg(F.sum("n").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")))
        rows = sorted(reduce(DataFrame.unionByName, parts).collect(), key=lambda r: (r["i"], r["bin"]))
        for (name, rank), window in list(wanted.items()):
            i, below = ranges.index((name, *window)), window[2]
            for r in rows:
                if r["i"] == i:
                    if rank < below + r["n"]:
                        wanted[name, rank] = (r["lo"], r["hi"], below)
                        break
                    below += r["n"]
    return found


def column_ranges(counts: DataFrame) -> dict[str, tuple[int, float, float]]:
    """Values, smallest and largest value per column name."""
    rows = counts.groupBy("name").agg(F.sum("n").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).collect()
    return {r["name"]: (r["n"], r["lo"], r["hi"]) for r in rows}


def exact_order_statistics(df: DataFrame, col: str | Column, ranks: Sequence[int], bins: int = BINS) -> list[float]:
    """Values at the given 0-based ranks of the non-null values of ``col``, ascending. Repeats count."""
    counts = value_counts(df, {"x": F.col(col) if isinstance(col, str) else col})
    n, lo, hi = column_ranges(counts).get("x", (0, 0.0, 0.0))
    if ranks and (min(ranks) < 0 or max(ranks) >= n):
        raise ValueError("rank out of range")
    found = values_at_ranks(counts, {"x": ranks}, {"x": (lo, hi)}, bins)
    return [found["x", r] for r in ranks]


def exact_medians(df: DataFrame, cols: Sequence[str], bins: int = BINS) -> dict[str, float | None]:
    """Exact median of each column: the middle value, or the mean of the two middle values. None when empty."""
    return medians_of_counts(value_counts(df, {c: F.col(c) for c in cols}), cols, bins) if cols else {}


def medians_of_counts(counts: DataFrame, names: Sequence[str], bins: int = BINS) -> dict[str, float | None]:
    """Exact median per column name from stored counts (see :func:`value_counts`)."""
    ranges = column_ranges(counts)
    middle = {c: ((n - 1) // 2, n // 2) for c, (n, _, _) in ranges.items()}
    found = values_at_ranks(counts, middle, {c: r[1:] for c, r in ranges.items()}, bins)
    return {c: (found[c, middle[c][0]] + found[c, middle[c][1]]) / 2.0 if c in middle else None for c in names}


def percentiles_of_counts(counts: DataFrame, name: str, percents: Sequence[int]) -> list[float | None]:
    """For each percentage, the smallest value with that share of all values at or below it, from stored counts."""
    n, lo, hi = column_ranges(counts).get(name, (0, 0.0, 0.0))
    ranks = [max(0, -(-p * n // 100) - 1) for p in percents]
    found = values_at_ranks(counts, {name: ranks}, {name: (lo, hi)}) if n else {}
    return [found.get((name, r)) for r in ranks]


def exact_median(df: DataFrame, col: str, bins: int = BINS) -> float | None:
    """Exact median of one column."""
    return exact_medians(df, [col], bins)[col]


def grouped_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: dict[str, float],
    blocks: int = 256,
) -> DataFrame:
    """Exact percentiles per group with linear interpolation (position ``p*(n-1)`` from 0).

    Values are first counted per (group, value) with partial aggregation. A group's
    distinct values are then cut into ``blocks`` of about equal size, which are ranked by
    separate tasks and offset by the sizes of the blocks before them. Returns the group
    columns, ``n`` and one column per entry of ``probs``.
    """
    g = list(group_cols)
    counts = checkpoint(df.where(F.col(value_col).isNotNull()).groupBy(*g, value_col).agg(F.count(F.lit(1)).alias("_c")))
    cuts = counts.groupBy(*g).agg(F.percentile_approx(value_col, [i / blocks for i in range(1, blocks)], 10_000).alias("_cuts"))
    placed = join_groups(counts, cuts, g).withColumn("_block", F.size(F.filter("_cuts", lambda cut: cut < F.col(value_col)))).drop("_cuts")
    w = Window.partitionBy(*g)
    offsets = (
        placed.groupBy(*g, "_block")
        .agg(F.sum("_c").alias("_size"))
        .withColumn("_before", F.sum("_size").over(w.orderBy("_block")) - F.col("_size"))
        .withColumn("_n", F.sum("_size").over(w))
        .drop("_size")
    )
    so_far = Window.partitionBy(*g, "_block").orderBy(value_col)
    ranked = join_groups(placed, offsets, [*g, "_block"]).withColumn("_upto", F.col("_before") + F.sum("_c").over(so_far))
    return interpolated(ranked.withColumn("_from", F.col("_upto") - F.col("_c")), g, value_col, probs)


def join_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Attach one row per group to its members; a null key is a group like any other."""
    named = groups.withColumnsRenamed({k: f"_key_{k}" for k in keys})
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys])
    return rows.join(named, same).drop(*[f"_key_{k}" for k in keys])


def percentiles_from_counts(
    counts: DataFrame, group_cols: Sequence[str], value_col: str, count_col: str, probs: dict[str, float]
) -> DataFrame:
    """Exact interpolated percentiles per group from a (group, value, count) histogram.

    Same definition as :func:`grouped_percentiles`; the histogram is typically
    small (ages, day counts), so this is cheap at any row count.
    """
    g = list(group_cols)
    w = Window.partitionBy(*g)
    ranked = (
        counts.withColumn("_upto", F.sum(count_col).over(w.orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_n", F.sum(count_col).over(w))
        .withColumn("_from", F.col("_upto") - F.col(count_col))
    )
    return interpolated(ranked, g, value_col, probs)


def interpolated(ranked: DataFrame, g: list[str], value_col: str, probs: dict[str, float]) -> DataFrame:
    """Percentiles from values that know the ranks they take, ``_from`` up to ``_upto`` of ``_n``."""
    aggs = [F.first("_n").alias("n")]
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("_n") - 1)
        lo_rank, hi_rank = F.floor(pos), F.ceil(pos)
        aggs += [
            F.max(F.when((F.col("_from") <= lo_rank) & (lo_rank < F.col("_upto")), F.col(value_col))).alias(f"_{name}_lo"),
            F.max(F.when((F.col("_from") <= hi_rank) & (hi_rank < F.col("_upto")), F.col(value_col))).alias(f"_{name}_hi"),
            F.first(pos - lo_rank).alias(f"_{name}_frac"),
        ]
    agg = ranked.groupBy(*g).agg(*aggs)
    out = [*[F.col(c) for c in g], F.col("n").cast("long").alias("n")]
    for name in probs:
        lo_v, hi_v, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        out.append((lo_v + frac * (hi_v - lo_v)).cast("double").alias(name))
    return agg.select(*out)
