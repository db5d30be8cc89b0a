"""Mixing sources to target weights by repeating documents.

Each source gets a share of the mix by its weight, but never more than
``max_repeats`` times its own size; what a capped source leaves over is shared by the
others. A document is emitted ``floor(rate)`` times, plus one copy with probability
equal to the fraction of the rate, decided by a seeded hash of its id.

Sizes count words. Null texts have size 0, null is a source of its own, rows with the
same id get the same decision, an empty table gives an empty result, and columns
other than ``doc_id``, ``text`` and ``source`` are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicore.operators.lineage import checkpoint, store

WORD = r"[^\x20\x09-\x0D]+"
HASH_STEPS = float(2**53)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """(source, source_size, target) from (source, source_size), one row per source.

    The fair level ``λ`` is found by filling the sources in order of their cap per unit of
    weight: target = min(cap, λ · weight), and the targets add up to all sizes.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("cap_per_weight", "position").rowsBetween(Window.unboundedPreceding, -1)
    turn = F.array(*[F.lit(w) for w in weights])
    ranked = (
        totals.withColumn("position", F.row_number().over(by_name))
        .withColumn("weight", F.get(turn, (F.col("position") - 1) % len(weights)))
        .withColumn("cap", F.col("source_size") * max_repeats)
        .withColumn("cap_per_weight", F.col("cap") / F.col("weight"))
    )
    everything = Window.partitionBy()
    levels = (
        ranked.withColumn("all_size", F.sum("source_size").over(everything))
        .withColumn("all_weight", F.sum("weight").over(everything))
        .withColumn("capped_size", F.coalesce(F.sum("cap").over(by_cap), F.lit(0)))
        .withColumn("capped_weight", F.coalesce(F.sum("weight").over(by_cap), F.lit(0)))
        .withColumn("level", (F.col("all_size") - F.col("capped_size")) / (F.col("all_weight") - F.col("capped_weight")))
    )
    level = F.min(F.when(F.col("level") <= F.col("cap_per_weight"), F.struct("cap_per_weight", "position", "level"))).over(everything)
    return levels.withColumn("fair", level["level"]).select(
        "source", "source_size", F.least(F.col("cap").cast("double"), F.col("fair") * F.col("weight")).alias("target")
    )


def copies(rate: Column, seed: Column | int) -> Column:
    """How often a document is emitted: floor(rate), plus one by a hash-seeded draw."""
    draw = F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.lit(seed) if isinstance(seed, int) else seed), 11) / F.lit(HASH_STEPS)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def mix_plan(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3, seeds: int = 32) -> DataFrame:
    """(source, source_size, target, rate, seed) from (doc_id, source, size), one row per source.

    The draws of a source with a few very long documents can miss its target by much, so
    ``seeds`` seeds are tried in one aggregate and the closest one is used.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, max_repeats)
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_repeats)))).otherwise(0.0)
    # Stored tables have a known size, so that Spark joins them without moving the documents.
    targets = store(targets.withColumn("rate", rate))
    drawn = with_plan(sized, targets.select("source", "rate"))
    tried = drawn.groupBy("source").agg(*[F.sum(F.col("size") * copies(F.col("rate"), s)).alias(f"s{s}") for s in range(seeds)])
    joined = targets.join(tried.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
    misses = F.array(*[F.struct(F.abs(F.col(f"s{s}") - F.col("target")).alias("miss"), F.lit(s).alias("seed")) for s in range(seeds)])
    return store(joined.select("source", "source_size", "target", "rate", F.array_min(misses)["seed"].alias("seed")))


def with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Attach each row's source plan; null is a source too. Spark broadcasts the plan when it is small."""
    return rows.join(plan.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s")


def mix_decisions(docs: DataFrame, **options) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken (words emitted), copies."""
    sized = checkpoint(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    planned = with_plan(sized, mix_plan(sized, **options)).withColumn("copies", copies(F.col("rate"), F.col("seed")))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every column of ``docs``, each row repeated as often as its source's rate asks."""
    sized = checkpoint(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    plan = mix_plan(sized, **options).select("source", "rate", "seed")
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "source")
    times = with_plan(packed, plan).withColumn("copies", copies(F.col("rate"), F.col("seed")))
    return times.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
