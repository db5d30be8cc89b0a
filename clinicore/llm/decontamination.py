"""Benchmark passages inside documents, found by a prefix-filtered set join.

A benchmark item is cut into windows of ``width`` consecutive words (a shorter item is
one window). A window lies in a document only if all its words do, so one word is enough
as its join token: words are ordered by how often the documents use them, and a window's
token is its rarest. Where a token stands in a document, the runs around it that fit into
the text and have the length of a window are candidates; they are joined to the windows
on their exact words.

The documents are read twice, once to count words and once to find candidates, whatever
the size of the benchmark. Tasks know words, tokens and windows only as bitmaps of a fixed
size. A bitmap can let a wrong candidate through, which the join then drops, but never
loses one, so a very large benchmark means more rows to join, not other results.

Words are runs of ASCII digits, ASCII letters (case ignored) and non-ASCII characters.
Null texts have no words, items without words never match and repeated item ids count
once. Items without an id count as hits, not as items. An empty benchmark leaves every
document clean. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicore.llm.shingles import FOLD, placed_words, run_hashes, word_hashes
from clinicore.llm.word_runs import neighbours
from clinicore.operators.lineage import store

#: Bits of a bitmap of hashes (4 MB), a power of two.
BITS = 1 << 25
#: Bytes in each of the parts that Spark builds a bitmap from.
PART = 4096


def words(text: bytes | None) -> list[bytes]:
    return text.translate(FOLD).split() if text else []


def item_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """(item_id, window, hash, words): the distinct windows of every item, and hashes of them and their words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch["item_id"], batch["text"].to_pylist()):
                w, own = words(text), word_hashes(text)
                if w:
                    length = min(width, len(w))
                    count = len(w) - length + 1
                    columns = [
                        pa.array([item.as_py()] * count, pa.string()),
                        pa.array([b" ".join(w[i : i + length]) for i in range(count)], pa.binary()),
                        pa.array(run_hashes(own, length).view(np.int64)),
                        pa.array(list(np.lib.stride_tricks.sliding_window_view(own.view(np.int64), length)), pa.list_(pa.int64())),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["item_id", "window", "hash", "words"])

    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(cut, "item_id string, window binary, hash long, words array<long>").distinct()


def bitmap(hashes: DataFrame, bits: int) -> np.ndarray:
    """Bitmap of the hashes in the only column, taken modulo its size."""
    place = F.pmod(F.col(hashes.columns[0]), F.lit(bits)) + 1
    parts = hashes.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    held = np.zeros(max(bits // 8, PART), np.uint8)
    for r in parts.collect():
        held[(r["part"] - 1) * PART : r["part"] * PART] = np.frombuffer(r["bits"], np.uint8)
    return held


def marked(held: np.ndarray, hashes: np.ndarray, bits: int) -> np.ndarray:
    """Which of the hashes may be in the bitmap."""
    place = hashes & np.uint64(bits - 1)
    return (held[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def joined_words(texts: list[bytes | None]) -> Iterator[np.ndarray]:
    """The word hashes of all texts, of short neighbours together."""
    for part in neighbours(texts):
        yield word_hashes(b" ".join(t or b"" for t in texts[part]))


def words_of_each(texts: list[bytes | None]) -> Iterator[np.ndarray]:
    """The word hashes of each text; short neighbours are hashed together and cut apart."""
    for part in neighbours(texts):
        near = [t or b"" for t in texts[part]]
        byte, own = placed_words(b" ".join(near))
        yield from np.split(own, np.searchsorted(byte, np.cumsum([len(t) + 1 for t in near[:-1]], dtype=np.int64)))


def word_counts(docs: DataFrame, vocabulary: np.ndarray, bits: int) -> DataFrame:
    """(word, n): how often the documents use the words that the bitmap marks."""
    held = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [w[marked(held.value, w, bits)] for w in joined_words(batch["text"].to_pylist())]
            word, n = np.unique(np.concatenate([np.empty(0, np.uint64), *own]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n, pa.int64())], ["word", "n"])

    counted = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "word long, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def join_tokens(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """The rarest word of each window; words that no document uses come first."""
    held = windows.select("hash", F.explode("words").alias("word")).distinct().join(counts, "word", "left")
    rarest = held.groupBy("hash").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word")).alias("token"))
    return rarest.select("token.word").distinct()


def candidate_starts(own: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """Starts of the runs of ``length`` words that hold one of the places and fit into the text."""
    starts = np.unique(places[:, None] - np.arange(length))
    return starts[(starts >= 0) & (starts + length <= len(own))]


def candidates(docs: DataFrame, tokens: np.ndarray, windows: np.ndarray, lengths: list[int], bits: int) -> DataFrame:
    """(doc_id, text_hash, n_words, found): every document with its runs of words that may be windows."""
    held = docs.sparkSession.sparkContext.broadcast((tokens, windows))
    run = pa.struct([("window", pa.binary()), ("first", pa.int64()), ("last", pa.int64())])

    def find(text: bytes | None, own: np.ndarray) -> list[dict]:
        places = np.flatnonzero(marked(held.value[0], own, bits))
        found = []
        for length in lengths if len(places) else ():
            starts = candidate_starts(own, places, length)
            total = run_hashes(own, length)[starts] if len(starts) else np.empty(0, np.uint64)
            found += [(s, s + length) for s in starts[marked(held.value[1], total, bits)].tolist()]
        w = words(text) if found else []
        return [{"window": b" ".join(w[a:b]), "first": a, "last": b} for a, b in found]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            n_words, found = [], []
            for text, own in zip(texts, words_of_each(texts)):
                n_words.append(len(own))
                found.append(find(text, own))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], pa.array(n_words, pa.int64()), pa.array(found, pa.list_(run))], ["doc_id", "text_hash", "n_words", "found"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(search, "doc_id long, text_hash long, n_words long, found array<struct<window: binary, first: long, last: long>>")


#: Words under any of the sorted spans: each adds what lies beyond the reach of those before it.
COVERED = """aggregate(array_sort(spans), struct(0L as total, 0L as reach),
    (a, s) -> struct(a.total + greatest(0L, s.last - greatest(s.first, a.reach)) as total, greatest(a.reach, s.last) as reach), a -> a.total)"""


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, width: int = 10, bits: int = BITS) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated."""
    windows = store(item_windows(benchmark, width))
    counts = word_counts(docs, bitmap(windows.select(F.explode("words")), bits), bits)
    tokens = bitmap(join_tokens(windows, counts), bits)
    lengths = sorted(r[0] for r in windows.select(F.size("words")).distinct().collect())
    rows = store(candidates(docs, tokens, bitmap(windows.select("hash"), bits), lengths, bits))
    # Rows with equal ids and texts share one key and one result.
    key = F.struct("doc_id", "text_hash").alias("key")
    runs = rows.where("size(found) > 0").select(key, F.explode("found").alias("run")).select("key", "run.*").distinct()
    hits = (
        runs.join(windows.select("window", "item_id"), "window")
        .groupBy("key")
        .agg(F.collect_set(F.struct("first", "last")).alias("spans"), F.array_sort(F.collect_set("item_id")).alias("items"))
        .select("key", F.expr(COVERED).alias("n_hit"), "items")
    )
    items = F.coalesce("items", F.expr("cast(array() as array<string>)"))
    return rows.select(key, "n_words").join(hits, "key", "left").select(
        "key.doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )
