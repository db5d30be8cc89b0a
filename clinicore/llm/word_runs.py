"""Runs of words that occur more than once in a corpus, whatever lies between the words.

Of the parts that a run of ``words`` words holds, half as long, the one with the smallest hash is its
anchor, and equal runs have equal anchors. Neighbouring runs that share one form a unit. Where an anchor
occurs once, no run of its unit repeats; where all its units hold the same runs, all of them do.
Single runs are compared for the other anchors only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicore.llm.shingles import WORD_VALUE, mixed, placed_words, run_hashes
from clinicore.operators.lineage import store


PLACE = np.uint64(32)
#: Short texts are hashed together, up to so many bytes at once.
TOGETHER = 1 << 18


def neighbours(texts: list[bytes | None], size: int = TOGETHER) -> Iterator[slice]:
    """Cut a list of texts into slices of about ``size`` bytes; a longer text is alone or the last of its slice."""
    first = held = 0
    for i, text in enumerate(texts):
        held += len(text or b"")
        if held >= size or i == len(texts) - 1:
            yield slice(first, i + 1)
            first, held = i + 1, 0


def anchored_runs(texts: list[bytes | None], words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(index of the text, anchor, its place, hash) of every run of ``words`` words, an even number up to 128."""
    half = words // 2
    byte, own = placed_words(b" ".join(t or b"" for t in texts))
    count = len(own) - words + 1
    if count < 1:
        return (np.empty(0, np.int64),) * 4
    text = np.searchsorted(np.cumsum([len(t or b"") + 1 for t in texts]), byte, "right")
    parts = run_hashes(own, half)
    # The place in the low bits makes the first of equal hashes the smallest.
    least, reach = (parts >> PLACE << PLACE) | np.arange(len(parts), dtype=np.uint64), 1
    while reach < half + 1:
        step = min(reach, half + 1 - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    # A run that reaches into the next text is none.
    inside = np.flatnonzero(text[:count] == text[words - 1 :])
    place = (least[inside] & np.uint64(2**32 - 1)).astype(np.int64)
    run = mixed(parts[inside] * WORD_VALUE[0] + parts[inside + half])
    return text[inside], parts[place].view(np.int64), place, run.view(np.int64)


def units(texts: list[bytes | None], words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(index of the text, anchor, content, runs) of each unit: a hash of its runs, and their number."""
    text, anchor, place, run = anchored_runs(texts, words)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    content = np.add.reduceat(run, first) if len(first) else run
    return text[first], anchor[first], content, np.diff(np.append(first, len(run)))


def counted(text: np.ndarray, run: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, run, n): how often each run occurs in each text."""
    order = np.lexsort((run, text))
    text, run = text[order], run[order]
    first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (run[1:] != run[:-1]))[: len(run)])
    return text[first], run[first], np.diff(np.append(first, len(run)))


def repeated_runs(rows: DataFrame, words: int = 50) -> DataFrame:
    """(row, n_repeated_runs) of texts with runs of ``words`` words that start anywhere else too.

    ``rows`` has a ``row`` key, equal for equal rows only, and the text as bytes.
    """

    def all_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["row", "anchor", "content", "runs"]
        for batch in batches:
            row, texts = batch["row"].to_numpy(), batch["text"].to_pylist()
            for part in neighbours(texts):
                text, *found = units(texts[part], words)
                yield pa.RecordBatch.from_arrays([pa.array(row[part][text]), *map(pa.array, found)], names)
            # One row for each text tells how often equal rows occur.
            yield pa.RecordBatch.from_arrays([batch["row"], *[pa.nulls(len(texts), pa.int64())] * 3], names)

    def open_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, texts = batch["row"].to_numpy(), batch["text"].to_pylist()
            for part in neighbours(texts):
                # An anchor is open in all texts or in none, so texts can share their lists.
                anchors = batch["open"].slice(part.start, part.stop - part.start).flatten().to_numpy()
                text, anchor, _, run = anchored_runs(texts[part], words)
                is_open = np.isin(anchor, anchors)
                text, run, n = counted(text[is_open], run[is_open])
                yield pa.RecordBatch.from_arrays([pa.array(row[part][text]), pa.array(run), pa.array(n)], ["row", "run", "n"])

    found = store(rows.mapInArrow(all_units, "row long, anchor long, content long, runs long"))
    anchors = found.where("anchor is not null").groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), (F.min("content") == F.max("content")).alias("uniform"))
    # Stored first, so that Spark sees a plain join and can split an anchor that many texts share.
    shared = found.join(store(anchors.where("n > 1").drop("n")), "anchor")
    per_row = store(shared.groupBy("row").agg(F.sum(F.when(F.col("uniform"), F.col("runs"))).alias("whole"), F.collect_set(F.when(~F.col("uniform"), F.col("anchor"))).alias("open")))
    runs = store(rows.join(per_row.where("size(open) > 0").select("row", "open"), "row").mapInArrow(open_runs, "row long, run long, n long"))
    repeated = runs.groupBy("run").agg(F.sum("n").alias("n")).where("n > 1").select("run")
    # Equal rows have counted for each other; from here on they are one.
    single = runs.distinct().join(repeated, "run").groupBy("row").agg(F.sum("n").alias("single"))
    copies = found.where("anchor is null").groupBy("row").agg(F.count(F.lit(1)).alias("copies"))
    total = F.expr("coalesce(whole, 0) div copies + coalesce(single, 0)")
    return per_row.join(copies, "row").join(single, "row", "left").select("row", total.alias("n_repeated_runs"))
