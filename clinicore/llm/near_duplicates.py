"""Near-duplicate documents: an n-gram Jaccard join over banded MinHash signatures.

Two texts are linked when their sets of five-word shingles have a Jaccard similarity of
0.8 or more. Links are found in four steps:

1. Every text gets a key (a hash of its shingle set), so that copies are one vertex, and
   a MinHash signature, cut into ``trees`` bands. All bands have the greatest length with
   which a pair at the threshold agrees in some band with the target recall
   (``prefix_length``); by default about 1 in 1,000 such pairs is missed.
2. Texts that agree in a band (a node) are linked to the node's smallest key; connected
   components of these links hold all candidates for each other.
3. The texts of a component are brought together, in pairs of parts when they are many,
   and compared: a sketch of the signature separates what is far apart, and the exact
   Jaccard similarity decides on the rest.
4. Connected components of the exact links are the classes.

Large groups are never expanded into rows of pairs: a task returns one row per text, with
its number of links. Null and empty texts have no shingles and form a class of their own
without links; texts under five words count as one shingle; rows without id are judged like
others but have a null class id when nothing in their class has one; rows with repeated ids
are separate rows; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicore.llm.shingles import mixed, seeded, shingles
from clinicore.operators.graph import connected_components
from clinicore.operators.lineage import checkpoint

SKETCH = 256
#: Sketches of texts at the threshold agree in this share less, at the very least (six standard deviations).
SKETCH_SLACK = 0.15
PART_TEXTS = 2048
PART_BYTES = 24_000_000
COLUMNS = 4096


def prefix_length(threshold: float, recall: float, trees: int, longest: int = 16) -> int:
    """The longest prefix with which pairs at the threshold still meet with the target recall."""
    length = longest
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def signature(found: np.ndarray, count: int) -> np.ndarray:
    """The smallest value of the set under each of ``count`` hash functions."""
    scale = seeded(2 * count, 4).astype(np.uint32).reshape(2, count, 1)
    low, least = (found >> np.uint64(32)).astype(np.uint32), np.full(count, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(low), 2048):
        least = np.minimum(least, (low[i : i + 2048] * (scale[0] | np.uint32(1)) + scale[1]).min(axis=1))
    return least


def set_key(found: np.ndarray) -> int:
    """One value for the whole set; equal sets have equal keys."""
    return int(mixed(np.array([mixed(found).sum(dtype=np.uint64) + np.uint64(len(found))]))[0].astype(np.int64)) if len(found) else 0


def row_name() -> Column:
    """A hash of id and text, by which a row's text is found again whatever its id."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("binary"))


def signatures(docs: DataFrame, width: int, trees: int, length: int) -> DataFrame:
    """(doc_id, row, key, n_bytes, nodes, sketch) per row; nodes are hashes of the text's bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, tree = seeded(length, 5), seeded(trees, 6)
        for batch in batches:
            keys, sizes, nodes, sketches = [], [], [], []
            for text in batch["text"].to_pylist():
                found = shingles(text, width)
                keys.append(set_key(found))
                sizes.append(len(text or b""))
                if len(found):
                    least = signature(found, max(trees * length, SKETCH))
                    labels = mixed(least[: trees * length].astype(np.uint64).reshape(trees, length))
                    nodes.append(mixed((labels * place).sum(axis=1, dtype=np.uint64) + tree).astype(np.int64))
                    sketches.append(least[:SKETCH].astype(np.uint8).tobytes())
                else:
                    nodes.append([])
                    sketches.append(b"")
            columns = [batch["doc_id"], batch["row"], pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), pa.array(nodes, pa.list_(pa.int64())), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "key", "n_bytes", "nodes", "sketch"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_name().alias("row"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, row long, key long, n_bytes long, nodes array<long>, sketch binary")


def candidate_links(texts: DataFrame) -> DataFrame:
    """(src, dst): every text of a node linked to the node's smallest key."""
    nodes = texts.select("key", F.explode("nodes").alias("node"))
    shared = nodes.groupBy("node").agg(F.min("key").alias("root"), F.max("key").alias("last")).where("root < last").drop("last")
    return nodes.join(shared, "node").where("key <> root").select(F.col("key").alias("src"), F.col("root").alias("dst")).distinct()


def separate(sketches: np.ndarray, least: float) -> Iterator[np.ndarray]:
    """Groups of texts connected by sketches that agree in at least ``least`` of their places."""
    left = np.arange(len(sketches))
    while len(left):
        group, left = [left[0]], left[1:]
        for member in group:
            if not len(left):
                break
            near = (sketches[left] == sketches[member]).mean(axis=1) >= least
            group.extend(left[near])
            left = left[~near]
        yield np.array(group)


def linked(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of sets reach the threshold, by exact intersection sizes."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held[column] > 1
    numbers = np.cumsum(held > 1) - 1
    owner, column = owner[shared], numbers[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), np.float32)
    for start in range(0, int(numbers[-1]) + 1, COLUMNS):
        a, b = np.searchsorted(column, (start, start + COLUMNS))
        part = np.zeros((n, min(COLUMNS, int(numbers[-1]) + 1 - start)), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        common += part @ part.T
    found = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-4
    np.fill_diagonal(found, False)
    return found


def roots(found: np.ndarray) -> np.ndarray:
    """The first member of each member's connected component."""
    root, left = np.arange(len(found)), np.ones(len(found), bool)
    for start in range(len(found)):
        if left[start]:
            left[start], front = False, [start]
            while front:
                new = np.flatnonzero(found[front.pop()] & left)
                left[new], root[new] = False, start
                front.extend(new.tolist())
    return root


def compare(rows: list[dict], width: int, threshold: float) -> Iterator[tuple[int, int, int]]:
    """(key, root, links) for the texts of one pair of parts that have links."""
    if len(rows) < 2:
        return
    found = [shingles(r["text"], width) for r in rows]
    sketches = np.frombuffer(b"".join(r["sketch"] for r in rows), np.uint8).reshape(len(rows), SKETCH)
    across = rows[0]["low"] != rows[0]["high"]
    for group in separate(sketches, threshold - SKETCH_SLACK):
        if len(group) > 1:
            pairs = linked([found[i] for i in group], threshold)
            if across:
                part = np.array([rows[i]["part"] for i in group])
                pairs &= part[:, None] != part[None, :]
            links = pairs @ np.array([rows[i]["copies"] for i in group])
            for i, root, n in zip(group, roots(pairs), links):
                if n:
                    yield rows[i]["key"], rows[group[root]]["key"], int(n)


def exact_links(docs: DataFrame, texts: DataFrame, components: DataFrame, width: int, threshold: float) -> DataFrame:
    """(key, root, links): the verified links of each text, counted, and a text it is connected to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def groups() -> Iterator[list[dict]]:
            name, rows = None, []
            for batch in batches:
                for row in batch.to_pylist():
                    if (row["component"], row["low"], row["high"]) != name:
                        if rows:
                            yield rows
                        name, rows = (row["component"], row["low"], row["high"]), []
                    rows.append(row)
            if rows:
                yield rows

        out: list[tuple[int, int, int]] = []
        for rows in groups():
            out.extend(compare(rows, width, threshold))
            if len(out) > 10_000:
                yield as_batch(out)
                out = []
        yield as_batch(out)

    def as_batch(out: list[tuple[int, int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([o[i] for o in out], pa.int64()) for i in range(3)], ["key", "root", "links"])

    members = components.join(texts.drop("nodes"), F.col("vertex") == F.col("key"))
    parts = members.groupBy("component").agg(
        F.ceil(F.greatest(F.sum("n_bytes") / PART_BYTES, F.count(F.lit(1)) / PART_TEXTS)).cast("int").alias("parts")
    )
    members = members.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int"))
    body = docs.select(row_name().alias("row"), F.col("text").cast("binary").alias("text"))
    members = body.join(members, "row").dropDuplicates(["row"])  # rows that repeat id and text bring it once
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    paired = members.select("component", "parts", "part", "key", "copies", "sketch", "text", other)
    placed = paired.select(
        "component", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "key", "copies", "sketch", "text"
    )
    together = placed.repartition("component", "low", "high").sortWithinPartitions("component", "low", "high")
    return together.mapInArrow(run, "key long, root long, links long")


def near_duplicates(docs: DataFrame, width: int = 5, threshold: float = 0.8, trees: int = 48, recall: float = 0.999) -> DataFrame:
    """One row per document: doc_id, class_id, n_links, class_size.

    ``class_id`` is the smallest id of the class; ``n_links`` counts the other rows whose
    text reaches the threshold, copies included; ``class_size`` counts rows.
    """
    rows = checkpoint(signatures(docs, width, trees, prefix_length(threshold, recall, trees)))
    texts = checkpoint(
        rows.groupBy("key").agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("doc_id").alias("first_id"),
            F.min("row").alias("row"),
            F.first("n_bytes").alias("n_bytes"),
            F.first("nodes").alias("nodes"),
            F.first("sketch").alias("sketch"),
        )
    )
    components = connected_components(candidate_links(texts))
    links = checkpoint(exact_links(docs, texts, components, width, threshold))
    classes = connected_components(links.select(F.col("key").alias("src"), F.col("root").alias("dst")))
    counted = links.groupBy("key").agg(F.sum("links").alias("links"))
    placed = (
        texts.select("key", "copies", "first_id")
        .join(classes.withColumnRenamed("vertex", "key"), "key", "left")
        .join(counted, "key", "left")
        .withColumn("class", F.coalesce("component", "key"))
    )
    named = placed.groupBy("class").agg(F.min("first_id").alias("class_id"), F.sum("copies").alias("class_size"))
    own_copies = F.when(F.col("key") == 0, 0).otherwise(F.col("copies") - 1)
    placed = placed.join(named, "class").select("key", "class_id", "class_size", (F.coalesce("links", F.lit(0)) + own_copies).alias("n_links"))
    return rows.select("doc_id", "key").join(placed, "key").select("doc_id", "class_id", "n_links", "class_size")
