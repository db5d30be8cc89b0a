"""Language identification by rank-order profiles of character n-grams.

A language's profile is its most frequent n-grams (one to three characters, words
padded with spaces) in order of frequency. A text gets the language whose profile is
closest by out-of-place distance: the summed differences of rank, with the profile's
length as the penalty for an n-gram that it lacks.

Null texts and texts without a letter get ``und`` and score 0, as does every text when
there is nothing to learn from. Ties go to the language that sorts first. Rows are
judged one by one, so repeated rows agree; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
SPACE = 32
FLUSH_GRAMS = 4_000_000


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngrams(text: str) -> np.ndarray:
    """Every n-gram of the text as one integer each; empty without letters."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    codes = np.where(letters()[codes], codes, SPACE)
    gap = codes == SPACE
    codes = codes[~(gap & np.concatenate(([False], gap[:-1])))]
    if len(codes) < 3:
        return codes[:0]
    pairs = codes[:-1] << 21 | codes[1:]
    return np.concatenate((codes[codes != SPACE], pairs, pairs[:-1] << 21 | codes[2:]))


def most_frequent(grams: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams in order; ties by value."""
    found, counts = np.unique(grams, return_counts=True)
    return found[np.argsort(-counts, kind="stable")[:size]]


def training_rows(docs: DataFrame, parts: int = 3, held_out: int = 1) -> DataFrame:
    """Rows that may be learned from: a known language, and not in the held-out part of the ids."""
    return docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~in_part(parts, held_out)).select("text", "lang")


def in_part(parts: int, part: int):
    """Whether the row's id falls in one of ``parts`` equal parts; rows without an id are in none."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the n-grams of a task's rows per language before they are shuffled."""

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, where = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        return keys, np.bincount(where, np.concatenate([n for _, n in parts])).astype(np.int64)

    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def add(lang: str, grams: list[np.ndarray]) -> None:
        new = np.unique(np.concatenate(grams), return_counts=True)
        totals[lang] = merged([totals[lang], new]) if lang in totals else new

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, (keys, n) in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys), pa.array(n, pa.int64())], ["lang", "gram", "n"])
        totals.clear()

    for batch in batches:
        waiting: dict[str, list[np.ndarray]] = {}
        for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
            own = waiting.setdefault(lang, [])
            own.append(ngrams(text))
            if sum(map(len, own[-1:])) > FLUSH_GRAMS or len(own) >= 256:
                add(lang, waiting.pop(lang))
        for lang, grams in waiting.items():
            add(lang, grams)
        if sum(len(k) for k, _ in totals.values()) > FLUSH_GRAMS:
            yield from flush()
    yield from flush()


def fit_profiles(rows: DataFrame, size: int = 300) -> dict[str, list[int]]:
    """Language to its ``size`` most frequent n-grams, counted over all rows of (text, lang)."""
    counts = rows.mapInArrow(count_ngrams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.col("n").desc(), "gram"))
    profiles: dict[str, list[int]] = {}
    for row in counts.withColumn("place", place).where(F.col("place") <= size).orderBy("lang", "place").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


class Classifier:
    """Out-of-place distances of a text to all profiles at once."""

    def __init__(self, profiles: dict[str, list[int]], size: int) -> None:
        self.langs, self.size = sorted(profiles), size
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p], np.int64))
        self.places = np.full((len(self.langs), len(self.grams) + 1), -1, np.int64)
        for row, lang in enumerate(self.langs):
            self.places[row, np.searchsorted(self.grams, np.array(profiles[lang], np.int64))] = np.arange(len(profiles[lang]))

    def __call__(self, text: str | None) -> tuple[str, float]:
        grams = ngrams(text or "")
        if not len(grams) or not self.langs:
            return UNDETERMINED, 0.0
        top = most_frequent(grams, self.size)
        at = np.searchsorted(self.grams, top)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != top] = len(self.grams)
        places = self.places[:, at]
        distance = np.where(places < 0, self.size, np.abs(places - np.arange(len(top)))).sum(axis=1)
        best = int(np.argmin(distance))
        return self.langs[best], float(1 - distance[best] / (self.size * len(top)))


def language_of(profiles: dict[str, list[int]], size: int = 300):
    """A function from a text column to its struct of lang_pred and score."""

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classify = Classifier(profiles, size)
        for batch in texts:
            found = [classify(text) for text in batch.to_pylist()]
            columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    return predict


def predict_language(docs: DataFrame, profiles: dict[str, list[int]], size: int = 300, parts: int = 3, held_out: int = 1) -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred, score (1: the same ranks as the profile)."""
    found = language_of(profiles, size)(F.col("text")).alias("found")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), in_part(parts, held_out).alias("held_out"), found)
    return rows.select("doc_id", "held_out", "found.lang_pred", "found.score")
