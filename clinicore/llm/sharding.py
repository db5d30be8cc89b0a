"""Shards of nearly equal bytes by a k-d tree over document metadata.

A shard is a leaf of a binary tree. Each node that stands for several shards is cut along the
metadata dimension in which its documents spread widest, at the weighted median of their bytes
(or at another share, where the number of shards is odd), until a leaf is one shard. So a shard
holds few languages, few sources and texts of similar length, and equal texts of one
source lie together unless a cut or their number divides them.

Every dimension is a number from 0 to 65535: hashes of language and source, and the logarithm of
the size. Documents that agree in a dimension follow in the order of a hash of their text, then of
their id, so that a source or text with a third of all rows is cut like any other. Medians
come from sums of bytes in 4,096 intervals, three times, each time inside the interval before.
The tree has one node fewer than there are shards and becomes an expression that Spark evaluates per row.

Null texts count as empty; null languages and sources are values of their own; a null or repeated id is
an id like any other, but rows equal in id, text and metadata share a shard. A table with fewer
documents than shards leaves shards empty, an empty one gives no rows. Only ``doc_id``, ``text``,
``lang`` and ``source`` are read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicore.operators.lineage import store

DIMENSIONS = ("lang_at", "source_at", "size_at")
TIE_BITS = 20
ROUNDS = (24, 12, 0)  # 36 bits of a place in one dimension, 12 in each round
ROWS_PER_LOT = 100_000


@dataclass
class Node:
    """A range of shards; once cut, ``left`` holds the documents whose place is at most ``cut``."""

    first: int
    shards: int
    dimension: str | None = None
    cut: int = 0
    left: Node | None = None
    right: Node | None = None

    def leaves(self) -> list[Node]:
        return self.left.leaves() + self.right.leaves() if self.left else [self]

    def first_shard(self) -> Column:
        """The first shard of the leaf that a row belongs to."""
        if not self.left:
            return F.lit(self.first)
        return F.when(place(self.dimension) <= self.cut, self.left.first_shard()).otherwise(self.right.first_shard())


def place(dimension: str) -> Column:
    """Where a row stands in a dimension, ties ordered."""
    return F.shiftleft(F.col(dimension).cast("long"), TIE_BITS) + F.col("tie")


def metadata(docs: DataFrame) -> DataFrame:
    """doc_id, size and checksum of each document, and its place in every dimension."""
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + 1
    category = lambda c: F.pmod(F.xxhash64(c), F.lit(65536)).cast("int")
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        size.alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        category("lang").alias("lang_at"),
        category("source").alias("source_at"),
        F.floor(F.log2(size) * 2048).cast("int").alias("size_at"),
        (F.pmod(F.xxhash64(text), F.lit(1024)) * 1024 + F.pmod(F.xxhash64("doc_id"), F.lit(1024))).cast("int").alias("tie"),
    )


def chosen(nodes: list[Node], value) -> Column:
    """``value(node)`` for the node that a row lies in."""
    return F.coalesce(*(F.when(F.col("node") == n.first, value(n)) for n in nodes))


def cut_nodes(cells: DataFrame, nodes: list[Node]) -> None:
    """Cut every node at the median, weighted by bytes, of its widest dimension."""
    spread = [(F.max(d) - F.min(d)).alias(d) for d in DIMENSIONS]
    found = {r.node: r for r in cells.groupBy("node").agg(F.sum("bytes").alias("bytes"), *spread).collect()}
    goal, start, under = {}, {}, {}
    for n in nodes:
        widths = found.get(n.first)
        n.dimension = max(DIMENSIONS, key=lambda d: widths[d]) if widths else DIMENSIONS[0]
        goal[n.first] = (widths.bytes if widths else 0) * (n.shards // 2) / n.shards
        start[n.first] = under[n.first] = 0
    placed = cells.select("node", "bytes", chosen(nodes, lambda n: place(n.dimension)).alias("place"))
    for shift in ROUNDS:
        step = F.shiftright(F.col("place") - chosen(nodes, lambda n: F.lit(start[n.first])), shift)
        sums = placed.select("node", "bytes", step.alias("step")).where("step between 0 and 4095").groupBy("node", "step").agg(F.sum("bytes").alias("bytes"))
        total = F.sum("bytes").over(Window.partitionBy("node").orderBy("step"))
        reached = sums.withColumn("total", total).where(F.col("total") >= chosen(nodes, lambda n: F.lit(goal[n.first] - under[n.first])))
        for r in reached.groupBy("node").agg(F.min_by(F.struct("step", "bytes", "total"), "step").alias("at")).collect():
            start[r.node] += r["at"].step << shift
            under[r.node] += r["at"].total - r["at"].bytes
            if not shift and goal[r.node] - under[r.node] < r["at"].bytes / 2:
                start[r.node] -= 1  # the documents at the median go right
    for n in nodes:
        n.cut, half = start[n.first], n.shards // 2
        n.left, n.right = Node(n.first, half), Node(n.first + half, n.shards - half)


def grow_tree(cells: DataFrame, shards: int) -> Node:
    """The k-d tree over cells (places in all dimensions, and the bytes there)."""
    root = Node(0, shards)
    while nodes := [n for n in root.leaves() if n.shards > 1]:
        inside = cells.withColumn("node", root.first_shard())
        cut_nodes(inside.where(F.col("node").isin([n.first for n in nodes])), nodes)
    return root


def shard_documents(docs: DataFrame, shards: int = 16, target_bytes: int | None = None) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    ``target_bytes`` sets the number of shards by their size instead. ``slot`` numbers the documents of a
    shard from 0. The law is ``bytes``; ``grown_shard`` is null, as another number of shards cuts anew.
    """
    rows = store(metadata(docs))
    cells = store(rows.groupBy(*DIMENSIONS, "tie").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")))
    total = cells.agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")).first()
    if target_bytes:
        shards = max(1, -(-(total.bytes or 0) // target_bytes))
    # Numbered in lots, so that no task holds a whole shard.
    lots = 16 + (total.rows or 0) // (shards * ROWS_PER_LOT)
    placed = rows.select("doc_id", "size", "text_crc32", grow_tree(cells, shards).first_shard().alias("shard"), F.pmod("tie", F.lit(lots)).alias("lot"))
    counts = placed.groupBy("shard", "lot").agg(F.count(F.lit(1)).alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("lot")) - F.col("rows")
    number = F.row_number().over(Window.partitionBy("shard", "lot").orderBy("doc_id", "text_crc32", "size"))
    return placed.join(counts.select("shard", "lot", before.alias("before")), ["shard", "lot"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("before") + number - 1).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
