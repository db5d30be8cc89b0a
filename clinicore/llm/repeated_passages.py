"""Passages that occur more than once in a corpus, found by a distributed suffix merge sort.

Every byte covered by a string of ``length`` bytes that also starts anywhere else is
removed, in the same document or another; matches never cross documents.

Sorting all suffixes would move many times the corpus, so only those that can decide are
sorted. Of the first ``window`` places of each string, the one with the smallest hash is its
anchor. Equal strings have equal anchors and equal contexts (the bytes after the anchor that
all strings with this anchor contain), so:

1. runs of neighbouring strings with the same anchor form a unit; a unit whose context occurs
   only once holds nothing repeated, and one whose context always occurs in the same
   surroundings is repeated as a whole;
2. only for the other units, tasks sort the suffixes that start at the anchors, drop copies,
   and front-code them: what a suffix shares with the one before it is sent as a number;
3. the sorted runs are exchanged by context and merged by a loser tree that keeps the known
   common prefix of each suffix and never compares those bytes again. Suffixes that share
   the context come out side by side, and the bytes around it tell which strings repeat.

Texts are taken as UTF-8 bytes and null texts as empty; rows without id or with a repeated id
are documents of their own, and repeated rows repeat each other; an empty table gives an
empty result; columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicore.llm.shingles import BYTE_VALUE, mixed, seeded
from clinicore.llm.word_runs import repeated_runs
from clinicore.operators.lineage import store

SEGMENT = 1 << 20
PLACE_BITS = np.uint64(21)
RUN_ENTRIES = 200_000


class Powers:
    """Powers of an odd base and of its inverse modulo 2**64, for hashes of any substring."""

    def __init__(self, size: int) -> None:
        base = int(seeded(1, 9)[0])
        steps = [np.full(size, b, np.uint64) for b in (base, pow(base, -1, 2**64))]
        for s in steps:
            s[0] = 1
        self.up, self.down = (np.multiply.accumulate(s) for s in steps)


@cache
def powers() -> Powers:
    """The table of this process, filled on first use."""
    return Powers(SEGMENT + 4096)


def units(data: bytes, length: int, window: int) -> tuple[np.ndarray, ...]:
    """(context, content, first, last, anchor) of each unit: first and last are the starts of its strings."""
    found = [part_units(data[s : s + SEGMENT + length - 1], s, length, window) for s in range(0, max(0, len(data) - length + 1), SEGMENT)]
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 5


def part_units(data: bytes, offset: int, length: int, window: int) -> tuple[np.ndarray, ...]:
    up, down, n = powers().up, powers().down, len(data)
    padded, grams = data + bytes(16), np.empty(n, np.uint64)
    for k in range(min(8, n)):
        grams[k::8] = np.frombuffer(padded, "<u8", (n - k + 7) // 8, k)
    # The place in the low bits makes the first of equal hashes the smallest.
    least = (mixed(grams) >> PLACE_BITS << PLACE_BITS) | np.arange(n, dtype=np.uint64)
    step = 1
    while step < window:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    anchor = (least[: n - length + 1] & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
    turns = np.flatnonzero(np.diff(anchor)) + 1
    first, last = np.concatenate(([0], turns)), np.concatenate((turns, [len(anchor)])) - 1
    anchor = anchor[first]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_VALUE[np.frombuffer(data, np.uint8)] * up[:n])))
    digest = lambda i, j: mixed((sums[j] - sums[i]) * down[i])
    context = digest(anchor, anchor + length - window + 1)
    shape = (anchor - first).astype(np.uint64) << np.uint64(32) | (last - first).astype(np.uint64)
    content = mixed(digest(first, last + length) + mixed(shape))
    return context.view(np.int64), content.view(np.int64), first + offset, last + offset, anchor + offset


def unit_rows(rows: DataFrame, length: int, window: int) -> DataFrame:
    """(row, context, content) of every unit of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for start in range(0, len(texts), 1000):
                found = [units(text, length, window) for text in texts[start : start + 1000]]
                owner = np.repeat(batch["row"].to_numpy()[start : start + 1000], [len(f[0]) for f in found])
                columns = [owner, *(np.concatenate([f[i] for f in found]) for i in (0, 1))]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["row", "context", "content"])

    return rows.mapInArrow(run, "row long, context long, content long")


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which ``known`` bytes need no comparison."""
    end = min(len(a), len(b))
    if a[known:end] == b[known:end]:
        return end
    step = 1
    while a[known : known + step] == b[known : known + step]:
        known += step
        step *= 2
    while step > 1:
        step //= 2
        if a[known : known + step] == b[known : known + step]:
            known += step
    return known


def sorted_runs(work: DataFrame, parts: int, length: int, window: int) -> DataFrame:
    """Each task's undecided suffixes, sorted, without copies and front-coded.

    Columns: part, run, place (in the run), shared (bytes in common with the entry before),
    tail (the rest of the suffix), left (the bytes before the anchor), context, content, copies.
    """
    names = ["part", "run", "place", "shared", "tail", "left", "context", "content", "copies"]
    kinds = [pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def coded(entries: dict, number: int) -> Iterator[pa.RecordBatch]:
        ordered = sorted((context % parts, suffix, left, context, content, n) for (context, content), (suffix, left, n) in entries.items())
        run, out, before = TaskContext.get().partitionId() << 32 | number, [], (None, b"")
        for place, (part, suffix, left, context, content, n) in enumerate(ordered):
            shared = common_prefix(before[1], suffix) if before[0] == part else 0
            out.append((part, run, place, shared, suffix[shared:], left, context, content, n))
            before = (part, suffix)
        yield pa.RecordBatch.from_arrays([pa.array([o[i] for o in out], k) for i, k in enumerate(kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries: dict[tuple[int, int], tuple[bytes, bytes, int]] = {}
        number = 0
        for batch in batches:
            for text, open_contexts in zip(batch["text"].to_pylist(), batch["open"].to_pylist()):
                found = units(text, length, window)
                chosen = np.isin(found[0], np.array(open_contexts, np.int64))
                for context, content, first, last, anchor in zip(*(x[chosen].tolist() for x in found)):
                    old = entries.get((context, content))
                    entries[context, content] = (*old[:2], old[2] + 1) if old else (text[anchor : last + length], text[first:anchor], 1)
                if len(entries) > RUN_ENTRIES:
                    yield from coded(entries, number)
                    entries, number = {}, number + 1
        if entries:
            yield from coded(entries, number)

    return work.where("size(open) > 0").mapInArrow(
        run, "part int, run long, place int, shared int, tail binary, left binary, context long, content long, copies long"
    )


def merged_runs(runs: list[list[tuple]]) -> Iterator[tuple[int, bytes, tuple]]:
    """(shared, suffix, entry) over all runs in order; shared is the common prefix with the suffix before.

    A loser tree. ``known[r]`` is what run r's suffix has in common with the last one that came
    out. Of two suffixes the one with the longer known prefix is the smaller; only on a tie are
    bytes compared, and only those after it.
    """
    size = len(runs)
    at, heads, known = [0] * size, [b""] * size, [0] * size

    def advance(r: int) -> None:
        if at[r] == len(runs[r]):
            heads[r] = None
            return
        shared, tail = runs[r][at[r]][:2]
        heads[r] = heads[r][:shared] + tail
        known[r] = shared
        at[r] += 1

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser); the loser's known prefix becomes the one it shares with the winner."""
        if heads[a] is None or heads[b] is None:
            return (b, a) if heads[a] is None else (a, b)
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        shared = common_prefix(heads[a], heads[b], known[a])
        winner, loser = (a, b) if heads[a][shared : shared + 1] <= heads[b][shared : shared + 1] else (b, a)
        known[loser] = shared
        return winner, loser

    for r in range(size):
        advance(r)
    losers, champions = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        champions[node], losers[node] = play(champions[2 * node], champions[2 * node + 1])
    best = champions[1] if size > 1 else 0
    while heads[best] is not None:
        yield known[best], heads[best], runs[best][at[best] - 1]
        advance(best)
        node = (best + size) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def repeated_starts(group: list[tuple[bytes, bytes, int]], length: int, window: int, cells: int = 1_000_000) -> list[np.ndarray]:
    """For each (suffix, left, copies) of one context, which of its strings repeat, first to last.

    A string that starts d bytes before the anchor is fixed by the last d bytes of ``left``
    and the first ``window - 1 - d`` bytes after the context. Both hashes are running sums,
    carried from one block of places to the next, and equal pairs are counted; a block has
    about ``cells`` hashes, so that a context with many surroundings needs little more than
    their bytes.
    """
    size, core = len(group), length - window + 1
    up = powers().up[:window]
    before, after = np.zeros((size, window), np.uint8), np.zeros((size, window), np.uint8)
    reach = np.zeros((size, 2), np.int64)
    for i, (suffix, left, _) in enumerate(group):
        reach[i] = window - 1 - (len(suffix) - core), len(left)
        before[i, 1 : len(left) + 1] = np.frombuffer(left, np.uint8)[::-1]
        after[i, 1 : len(suffix) - core + 1] = np.frombuffer(suffix, np.uint8)[core:]
    copies = np.array([n for _, _, n in group])
    found = np.zeros((size, window), bool)
    step = max(1, cells // size)
    blocks = [np.arange(d, min(window, d + step)) for d in range(0, window, step)]
    terms = lambda table, columns: BYTE_VALUE[table[:, columns]] * up[columns]
    left_sum = np.zeros((size, 1), np.uint64)
    right_sum = sum(terms(after, b).sum(axis=1, keepdims=True) for b in blocks)
    for places in blocks:
        left_sums = left_sum + np.cumsum(terms(before, places), axis=1)
        shed = np.cumsum(terms(after, window - 1 - places), axis=1)
        right_sums = right_sum - np.concatenate((np.zeros((size, 1), np.uint64), shed[:, :-1]), axis=1)
        left_sum, right_sum = left_sums[:, -1:], right_sum - shed[:, -1:]
        row, column = np.nonzero((places >= reach[:, :1]) & (places <= reach[:, 1:]))
        keys = mixed(mixed(left_sums[row, column]) + right_sums[row, column] + places[column].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        _, same = np.unique(keys, return_inverse=True)
        found[row, places[column]] = np.bincount(same, copies[row])[same] > 1
    return [found[i, low : high + 1][::-1] for i, (low, high) in enumerate(reach)]


def resolve(runs: DataFrame, length: int, window: int) -> DataFrame:
    """(context, content, repeats): one byte per string of each undecided unit, 1 where it repeats."""
    core = length - window + 1

    def merge(table: pa.Table) -> pa.Table:
        by_run: dict[int, list[tuple]] = {}
        for r in zip(*(table[c].to_pylist() for c in ("run", "place", "shared", "tail", "left", "context", "content", "copies"))):
            by_run.setdefault(r[0], []).append(r[1:])
        ordered = [[e[1:] for e in sorted(run)] for run in by_run.values()]
        out: list[tuple[int, int, bytes]] = []
        group: dict[int, tuple[bytes, bytes, int]] = {}

        def close() -> None:
            marks = repeated_starts(list(group.values()), length, window)
            out.extend((context, content, m.tobytes()) for content, m in zip(group, marks) if m.any())
            group.clear()

        context = None
        for shared, suffix, (_, _, left, own_context, content, copies) in merged_runs(ordered):
            if group and shared < core:
                close()
            context = own_context
            old = group.get(content)
            group[content] = (suffix, left, copies + (old[2] if old else 0))
        if group:
            close()
        return pa.table({"context": pa.array([o[0] for o in out], pa.int64()), "content": pa.array([o[1] for o in out], pa.int64()), "repeats": pa.array([o[2] for o in out], pa.binary())})

    return runs.groupBy("part").applyInArrow(merge, "context long, content long, repeats binary")


def removed_bytes(text: bytes, whole: set[int], marks: dict, length: int, window: int) -> np.ndarray:
    """Which bytes of the text are covered by a repeated string."""
    change = np.zeros(len(text) + 1, np.int64)
    for context, content, first, last, _ in zip(*(x.tolist() for x in units(text, length, window))):
        if context in whole:
            starts = np.arange(first, last + 1)
        elif (context, content) in marks:
            starts = first + np.flatnonzero(np.frombuffer(marks[context, content], bool))
        else:
            continue
        change[starts] += 1
        change[starts + length] -= 1
    return np.cumsum(change[:-1]) > 0


def cut_texts(work: DataFrame, length: int, window: int) -> DataFrame:
    """(row, n_removed, n_spans, kept_sha256, kept) of every text with shared contexts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, whole, marks in zip(*(batch[c].to_pylist() for c in ("text", "whole", "marks"))):
                gone = removed_bytes(text, set(whole), {(m["context"], m["content"]): m["repeats"] for m in marks or []}, length, window)
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                out.append((int(gone.sum()), int((np.diff(gone.view(np.int8), prepend=np.int8(0)) == 1).sum()), sha256(kept).hexdigest()))
            columns = [pa.array([o[i] for o in out], k) for i, k in enumerate((pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch["row"], *columns], ["row", "n_removed", "n_spans", "kept_sha256"])

    return work.mapInArrow(run, "row long, n_removed long, n_spans long, kept_sha256 string")


def repeated_passages(docs: DataFrame, length: int = 400, window: int = 256) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256, n_repeated_runs.

    The last one also tells of passages shorter than ``length`` bytes, or with other white space or
    punctuation: runs of 50 words that start anywhere else too. They are counted, not removed.
    """
    if window & (window - 1) or window + 8 > length:
        raise ValueError("window must be a power of two, at least 8 below length")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", text).alias("row"), text.cast("binary").alias("text"))
    found = store(unit_rows(rows.select("row", "text"), length, window))
    contexts = found.groupBy("context").agg(F.count(F.lit(1)).alias("n"), (F.min("content") == F.max("content")).alias("uniform"))
    # Stored first, so that Spark sees a plain join and can split a context that many texts share.
    contexts = store(contexts.where("n > 1").drop("n"))
    shared = store(found.join(contexts, "context"))
    uniform = F.col("uniform")
    lists = shared.groupBy("row").agg(
        F.collect_set(F.when(uniform, F.col("context"))).alias("whole"), F.collect_set(F.when(~uniform, F.col("context"))).alias("open")
    )
    work = store(rows.select("row", "text").join(lists, "row"))
    entries = shared.where(~uniform).count()
    parts = max(1, -(-entries // RUN_ENTRIES))
    repeats = resolve(sorted_runs(work, parts, length, window), length, window)
    marks = (
        shared.where(~uniform)
        .select("row", "context", "content")
        .distinct()
        .join(repeats, ["context", "content"])
        .groupBy("row")
        .agg(F.collect_list(F.struct("context", "content", "repeats")).alias("marks"))
    )
    cut = cut_texts(work.drop("open").join(marks, "row", "left"), length, window).dropDuplicates(["row"])
    runs = repeated_runs(rows.select("row", "text"))
    whole = rows.select("doc_id", "row", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("all_sha256"))
    return whole.join(cut, "row", "left").join(runs, "row", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept_sha256", "all_sha256").alias("kept_sha256"),
        F.coalesce("n_repeated_runs", F.lit(0)).alias("n_repeated_runs"),
    )
