"""How far the sources of a language differ in their words, and by which words.

The words of each (language, source) group, a row, and the words kept for the language, the columns,
form a matrix of counts that is mostly zero. Smoothed shares stand in for counts, in parts per
billion and exact integers: ``p = 1 + floor(10^9 (count + 2) / (N + 2 V))``; two shares of a word differ by
``floor((p - q)^2 / (p + q))``, and two groups by the sum of that over all V kept words.

Tasks hold a block of columns for two blocks of rows as k2-trees: a level halves rows and columns,
and says of each quadrant whether anything in it is nonzero. Both trees are walked
together for all pairs of their rows at once. Where both quadrants are zero the walk ends; nonzero ones are followed down to leaves
of 8 by 8 counts. The walk returns per pair the sum over columns it visited and their number, and as a
word that two groups lack always costs the same, all others are priced by one product.

Null texts, languages and sources count as empty. A word is a run of letters and non-ASCII characters,
A to Z in lower case. A group without words still is compared; a language without kept words
gives distance 0. Rows may repeat, and each counts; an empty table gives no rows.
Only ``text``, ``lang`` and ``source`` are read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicore.operators.lineage import store

LETTERS = bytes(b if 97 <= b <= 122 or b > 127 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
PIECE = 1 << 24
TABLE_WORDS = 300_000
LEAF = 8
ROW_BLOCK = 64
COLUMN_BLOCK = 8192


def words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, in lists of bounded size."""
    folded, start = text.translate(LETTERS), 0
    while start < len(folded):
        end = folded.find(b" ", start + PIECE)
        end = len(folded) if end < 0 else end
        yield folded[start:end].split()
        start = end


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, word, count, docs) of every group; one row of a null word for the group itself."""
    kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]

    def emit(groups: dict) -> pa.RecordBatch:
        out: list[list] = [[], [], [], [], []]
        for (lang, source), (counts, seen) in groups.items():
            n = len(counts) + 1
            columns = [lang] * n, [source] * n, chain([None], counts), chain([0], counts.values()), chain([0], map(seen.__getitem__, counts))
            for column, values in zip(out, columns):
                column.extend(values)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out, kinds)], ["lang", "source", "word", "count", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        size = 0
        for batch in batches:
            for text, *group in zip(*(batch[c] for c in ("text", "lang", "source"))):
                counts, seen = groups.setdefault(tuple(g.as_py() for g in group), (Counter(), Counter()))
                size -= len(counts)
                own: set[bytes] = set()
                for part in words(text.as_py()):
                    counts.update(part)
                    own.update(part)
                seen.update(own)
                size += len(counts)
                if size > TABLE_WORDS:
                    yield emit(groups)
                    groups, size = {}, 0
        yield emit(groups)

    filled = [F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")]
    found = docs.select(filled[0].cast("binary").alias("text"), *filled[1:]).mapInArrow(run, "lang string, source string, word binary, count long, docs long")
    return found.groupBy("lang", "source", "word").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def share(count: str, total: str) -> Column:
    """Smoothed parts per billion; decimals, as counts times 10^9 outgrow a long."""
    wide = lambda x: f"cast({x} as decimal(19, 0))"
    return F.expr(f"1 + (cast(1000000000 as decimal(10, 0)) * {wide(f'{count} + 2')}) div {wide(f'{total} + 2 * kept')}")


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def occupied(filled: np.ndarray) -> list[np.ndarray]:
    """Levels of a k2-tree, leaves first: whether each quadrant has a nonzero value."""
    rows, columns = (n // LEAF for n in filled.shape)
    levels = [filled.reshape(rows, LEAF, columns, LEAF).any(axis=(1, 3))]
    while max(levels[-1].shape) > 1:
        level = np.pad(levels[-1], [(0, n % 2) for n in levels[-1].shape])
        levels.append(level.reshape(level.shape[0] // 2, 2, level.shape[1] // 2, 2).any(axis=(1, 3)))
    return levels


def nonzero_leaves(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """(row of left, row of right, column) of all leaves where either tree has a nonzero value."""
    halves = np.array([[a, b, c] for a in (0, 1) for b in (0, 1) for c in (0, 1)])
    at = np.zeros((1, 3), np.int64)
    for depth in range(len(left) - 1, -1, -1):
        if depth < len(left) - 1:
            at = (at[:, None, :] * 2 + halves).reshape(-1, 3)
            at = at[(at < (len(left[depth]), len(right[depth]), left[depth].shape[1])).all(axis=1)]
        a, b, c = at.T
        at = at[left[depth][a, c] | right[depth][b, c]]
    return at


def pair_sums(left: np.ndarray, right: np.ndarray, left_zero: np.ndarray, right_zero: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per pair of rows, the difference summed over columns where either share is set, and their number.

    Shares are 0 where the word does not occur; ``_zero`` holds each row's share of such a word.
    """
    padded = lambda m: np.pad(m, [(0, -n % size) for n, size in zip(m.shape, (ROW_BLOCK, LEAF))])
    left, right = padded(left), padded(right)
    sums, visited = (np.zeros((ROW_BLOCK // LEAF, ROW_BLOCK // LEAF, LEAF, LEAF), np.int64) for _ in range(2))
    leaves = lambda m: m.reshape(len(m) // LEAF, LEAF, -1, LEAF).transpose(0, 2, 1, 3)
    zeros = lambda z: np.pad(z, (0, ROW_BLOCK - len(z)), constant_values=1).reshape(-1, LEAF)
    at = nonzero_leaves(occupied(left > 0), occupied(right > 0))
    left, right, left_zero, right_zero = leaves(left), leaves(right), zeros(left_zero), zeros(right_zero)
    for start in range(0, len(at), 1000):
        a, b, c = at[start : start + 1000].T
        p, q = left[a, c][:, :, None, :], right[b, c][:, None, :, :]
        either = (p > 0) | (q > 0)
        p, q = np.where(p > 0, p, left_zero[a][:, :, None, None]), np.where(q > 0, q, right_zero[b][:, None, :, None])
        np.add.at(sums, (a, b), (difference(p, q) * either).sum(axis=3))
        np.add.at(visited, (a, b), either.sum(axis=3))
    return tuple(m.transpose(0, 2, 1, 3).reshape(ROW_BLOCK, ROW_BLOCK) for m in (sums, visited))


def compare_block(table: pa.Table) -> pa.Table:
    """All pairs of two row blocks over one block of columns; rows of a null word hold the share of absent words."""
    low, high = (table[c][0].as_py() for c in ("low", "high"))
    row, p = table["row"].to_numpy(), table["p"].to_numpy()
    absent = pc.is_null(table["word"]).to_numpy()
    coded = table["word"].combine_chunks().dictionary_encode()
    column = coded.indices.fill_null(0).to_numpy()
    # Words that many groups share come first, so that zeros lie together.
    place = np.argsort(np.argsort(-np.bincount(column[~absent], minlength=max(1, len(coded.dictionary))), kind="stable"))
    sides = []
    for block in (low, high):
        own = row // ROW_BLOCK == block
        zero = np.ones(ROW_BLOCK, np.int64)
        zero[row[own & absent] % ROW_BLOCK] = p[own & absent]
        shares = np.zeros((ROW_BLOCK, len(place)), np.int64)
        shares[row[own & ~absent] % ROW_BLOCK, place[column[own & ~absent]]] = p[own & ~absent]
        sides.append((shares, zero, np.unique(row[own])))
    (left, left_zero, left_rows), (right, right_zero, right_rows) = sides
    sums, visited = pair_sums(left, right, left_zero, right_zero)
    a, b = (x.ravel() for x in np.meshgrid(left_rows, right_rows, indexing="ij"))
    a, b = a[a < b], b[a < b]
    at = a % ROW_BLOCK, b % ROW_BLOCK
    lang = pa.array([table["lang"][0].as_py()] * len(a), pa.string())
    return pa.table({"lang": lang, "a": pa.array(a, pa.int32()), "b": pa.array(b, pa.int32()), "value": sums[at], "visited": visited[at]})


def group_distances(entries: DataFrame, groups: DataFrame, columns: int) -> DataFrame:
    """(lang, source, item, value) for every two groups of a language, in both directions."""
    block = F.pmod(F.xxhash64("word"), F.lit(columns)).cast("int").alias("column")
    absent = groups.select("lang", "row", "rows", F.lit(None).cast("binary").alias("word"), F.col("zero_p").alias("p"), F.explode(F.sequence(F.lit(0), F.lit(columns - 1))).alias("column"))
    cells = entries.select("lang", "row", "rows", "word", "p", block).unionByName(absent)
    own = F.floor(F.col("row") / ROW_BLOCK).cast("int")
    # Every row block meets each other one once.
    blocks = F.sequence(F.lit(0), F.floor((F.col("rows") - 1) / ROW_BLOCK).cast("int"))
    met = cells.select("lang", "row", "word", "p", "column", own.alias("own"), F.explode(blocks).alias("other"))
    met = met.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("own", "other")
    found = met.groupBy("lang", "low", "high", "column").applyInArrow(compare_block, "lang string, a int, b int, value long, visited long")
    sums = found.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"), F.sum("visited").alias("visited"))
    side = lambda row, name: groups.select("lang", F.col("row").alias(row), F.col("source").alias(name), F.col("zero_p").alias(f"{name}_p"), *(["kept"] if row == "a" else []))
    price = F.expr("(source_p - item_p) * (source_p - item_p) div (source_p + item_p)")
    pairs = sums.join(side("a", "source"), ["lang", "a"]).join(side("b", "item"), ["lang", "b"])
    pairs = pairs.select("lang", F.array("source", "item").alias("two"), (F.col("value") + (F.col("kept") - F.col("visited")) * price).alias("value"))
    return pairs.select("lang", F.explode(F.array("two", F.reverse("two"))).alias("two"), "value").select(
        "lang", F.col("two")[0].alias("source"), F.col("two")[1].alias("item"), "value"
    )


def source_divergence(docs: DataFrame, least_docs: int = 10, top_words: int = 10) -> DataFrame:
    """lang, source, part, item, value, rank.

    Part ``pair`` ranks the other sources of the language by distance; part ``term`` the words that the source uses
    more than its language does, up to ``top_words``. Words in fewer than ``least_docs`` texts of a language are left out.
    """
    counts = store(word_counts(docs))
    language = counts.where("word is not null").groupBy("lang", "word").agg(F.sum("count").alias("lang_count"), F.sum("docs").alias("docs"))
    kept = store(language.where(F.col("docs") >= least_docs).drop("docs"))
    entries = store(counts.drop("docs").join(kept, ["lang", "word"]))
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("lang_count").alias("lang_total"))
    totals = entries.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = counts.where("word is null").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.fillna(0, ["total", "kept", "lang_total"]).withColumns(
        {
            "row": F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1,
            "rows": F.count(F.lit(1)).over(Window.partitionBy("lang")),
            "zero_p": F.when(F.col("kept") > 0, share("0", "total")).otherwise(1),
        }
    )
    groups = store(groups)
    columns = 1 + (groups.agg(F.max("kept")).first()[0] or 0) // COLUMN_BLOCK
    entries = entries.join(groups, ["lang", "source"]).withColumn("p", share("count", "total"))
    ranked = lambda df, part: df.select(
        "lang",
        "source",
        F.lit(part).alias("part"),
        "item",
        "value",
        F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank"),
    )
    more = entries.withColumn("q", share("lang_count", "lang_total")).where("p > q")
    terms = more.select("lang", "source", F.col("word").cast("string").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    return ranked(group_distances(entries, groups, columns), "pair").unionByName(ranked(terms, "term").where(F.col("rank") <= top_words))
