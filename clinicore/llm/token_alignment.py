"""Which tokens of two tokenizers stand for the same text, from inverted bitmaps of token pairs.

A text is encoded by a byte-level tokenizer (A, on the text after a space) and by a piece tokenizer (B,
which adds that space itself). Where an A and a B token end at the same byte, the two are linked, and
these places cut both sequences into groups of the same text.

1. Tasks encode blocks of documents once. For each linked pair of ids they keep a bitmap of the block's
   documents that contain it, and further planes for the binary digits of how often beyond once.
   A bitmap holds its nonzero bytes only, each with its place.
2. Popcounts, each times the weight of its plane, add up to the links and documents of a pair in the corpus.
3. Counts are joined back to the bitmaps, and a task for each block returns them to its documents.

Texts that are null, empty or not restored by the bytes of both token sequences have no tokens. Special tokens'
strings are ordinary text. Repeated rows and repeated or null ids are documents of their own; an empty table gives no rows.
Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clinicore.llm.token_counts import SPLIT
from clinicore.operators.lineage import store

BLOCK_BYTES = 24 << 20
PART_BYTES = 1 << 20
SLOT_BITS = 19  # documents in a block; a place is the number of a byte in the bitmap and has 16 bits
#: Longer texts are left to the slower encoder, as the faster one runs out of stack on white space of this length.
LONG_TEXT = 1_000_000

DOCUMENT = "block long, slot int, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string"
POSTING = "a int, b int, plane int, docs long, places binary, bits binary"


def byte_level(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Entries of a byte-level vocabulary as bytes: printable Latin-1 stands for itself, U+0100 on for the rest."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    value = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(own)))}
    return {bytes(map(value.__getitem__, entry)): i for entry, i in vocabulary.items()}


class Encoders:
    """Both tokenizers, with the bytes of each id, and ids as text followed by each separator."""

    def __init__(self, json_file: bytes, model_file: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.exact = Tokenizer.from_str(json_file.decode())
        self.exact.encode_special_tokens = True
        described = json.loads(json_file)
        special = {t["content"] for t in described["added_tokens"]}
        ranks = byte_level({t: i for t, i in described["model"]["vocab"].items() if t not in special})
        # Ids in merge order are ranks, so that the faster encoder gives the same ids.
        self.fast = tiktoken.Encoding("aligned", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model_file)
        self.a_bytes = [b""] * (1 + max(ranks.values()))
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.b_bytes = [self.piece_bytes(i) for i in range(self.pieces.get_piece_size())]
        self.a_size, self.b_size = (np.array([len(t) for t in table]) for table in (self.a_bytes, self.b_bytes))
        self.labels = [b"%d%c" % (i, mark) for table, marks in ((self.a_bytes, b",|"), (self.b_bytes, b",;")) for i in range(len(table)) for mark in marks]

    def piece_bytes(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[bytes]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of every text by both; none where either does not restore the text."""
        read = [t.decode("utf-8", "replace") for t in texts]
        spaced = [" " + t for t in read]
        a = [self.fast.encode_ordinary(t) if len(t) < LONG_TEXT else self.exact.encode(t, add_special_tokens=False).ids for t in spaced]
        b = self.pieces.encode(read, num_threads=1)
        for i, text in enumerate(texts):
            restored = (b"".join(map(table.__getitem__, ids[i])) == b" " + text for table, ids in ((self.a_bytes, a), (self.b_bytes, b)))
            if not text or not all(restored):
                a[i], b[i] = [], []
        return a, b


@lru_cache(maxsize=1)
def encoders(json_file: bytes, model_file: bytes) -> Encoders:
    return Encoders(json_file, model_file)


def align(texts: list[bytes], both: Encoders) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Per text (tokens of A, of B, groups) and digest of its groups; per link its text, A id and B id."""
    a_lists, b_lists = both.encode(texts)
    sizes = np.array([[len(a), len(b)] for a, b in zip(a_lists, b_lists)], np.int64).reshape(-1, 2)
    a, b = (np.fromiter(chain.from_iterable(x), np.int64, n) for x, n in zip((a_lists, b_lists), sizes.sum(axis=0)))
    a_ends, b_ends = np.cumsum(both.a_size[a]), np.cumsum(both.b_size[b])
    # Both sequences restore each text, so one row of bytes serves all texts.
    reached = np.zeros((2, int(a_ends[-1]) + 1 if len(a) else 1), bool)
    reached[0, a_ends] = reached[1, b_ends] = True
    a_last, b_last = reached[1, a_ends], reached[0, b_ends]
    a_at, b_at = np.flatnonzero(a_last), np.flatnonzero(b_last)
    owner = np.repeat(np.arange(len(texts)), sizes[:, 0])[a_at]
    groups = np.bincount(owner, minlength=len(texts))
    # Tokens in the order of the description: a group's A tokens, then its B tokens.
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + np.append(0, b_at + 1)[np.cumsum(a_last) - a_last]] = a * 2 + a_last
    order[np.arange(len(b)) + a_at[np.cumsum(b_last) - b_last] + 1] = (b + len(both.a_bytes)) * 2 + b_last
    digests, start = [], 0
    for n in sizes.sum(axis=1).tolist():
        described = b"".join(map(both.labels.__getitem__, order[start : start + n].tolist()))[:-1]
        digests.append(sha256(described).hexdigest() if n else "")
        start += n
    return np.column_stack((sizes, groups)), digests, owner, a[a_at], b[b_at]


def bitmaps(keys: np.ndarray, b_count: int) -> Iterator[dict[str, pa.Array]]:
    """Postings of a block, from one key (pair, then document in the lowest bits) for each link."""
    keys, times = np.unique(keys, return_counts=True)
    planes = [(0, keys)]
    more = times - 1
    while more.any():
        planes.append((len(planes), keys[more & 1 == 1]))
        more >>= 1
    for plane, held in planes:
        if not len(held):
            continue
        starts = np.flatnonzero(np.diff(held >> 3, prepend=-1))
        bits = np.bitwise_or.reduceat(np.left_shift(1, held & 7), starts).astype(np.uint8)
        byte = held[starts] >> 3
        pair, places = byte >> (SLOT_BITS - 3), (byte & ((1 << (SLOT_BITS - 3)) - 1)).astype("<u2")
        first = np.flatnonzero(np.diff(pair, prepend=-1))
        ends = np.append(first, len(pair))
        binary = lambda values: pa.Array.from_buffers(
            pa.binary(), len(first), [None, pa.py_buffer((ends * values.itemsize).astype(np.int32)), pa.py_buffer(values)]
        )
        yield {
            "a": pa.array(pair[first] // b_count, pa.int32()),
            "b": pa.array(pair[first] % b_count, pa.int32()),
            "plane": pa.array(np.full(len(first), plane), pa.int32()),
            "docs": pa.array(np.add.reduceat(np.bitwise_count(bits).astype(np.int64), first)),
            "places": binary(places),
            "bits": binary(bits),
        }


def parts(texts: list[bytes], part_bytes: int) -> Iterator[slice]:
    """Runs of texts of about ``part_bytes``."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= part_bytes:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def inverted_blocks(docs: DataFrame, json_path: str, model_path: str) -> DataFrame:
    """Rows of documents and, with ``a`` set, of postings; blocks number their documents by ``slot``."""
    files = []
    for path in (json_path, model_path):
        with open(path, "rb") as f:
            files.append(f.read())
    held = docs.sparkSession.sparkContext.broadcast(files)
    kinds = {"block": pa.int64(), "slot": pa.int32(), "doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "groups_sha256": pa.string()}
    kinds |= {"a": pa.int32(), "b": pa.int32(), "plane": pa.int32(), "docs": pa.int64(), "places": pa.binary(), "bits": pa.binary()}

    def rows(columns: dict) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([columns[c] if c in columns else pa.nulls(n, k) for c, k in kinds.items()], list(kinds))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = encoders(*held.value)
        block, slots, size, links = TaskContext.get().partitionId() << 32, 0, 0, []

        def postings() -> Iterator[pa.RecordBatch]:
            for columns in bitmaps(np.concatenate(links), len(both.b_bytes)):
                yield rows({"block": pa.array(np.full(len(columns["a"]), block)), **columns})

        for batch in batches:
            ids, texts = batch["doc_id"], [t or b"" for t in batch["text"].to_pylist()]
            for part in parts(texts, PART_BYTES):
                counts, digests, owner, a, b = align(texts[part], both)
                n = len(counts)
                if slots + n > 1 << SLOT_BITS or size > BLOCK_BYTES:
                    yield from postings()
                    block, slots, size, links = block + 1, 0, 0, []
                links.append((a * len(both.b_bytes) + b) << SLOT_BITS | owner + slots)
                document = {"block": pa.array(np.full(n, block)), "slot": pa.array(np.arange(slots, slots + n), pa.int32()), "doc_id": ids[part.start : part.stop]}
                yield rows(document | {c: pa.array(v) for c, v in zip(("n_a", "n_b", "n_groups"), counts.T)} | {"groups_sha256": pa.array(digests, pa.string())})
                slots, size = slots + n, size + sum(map(len, texts[part]))
        if links:
            yield from postings()

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, f"{DOCUMENT}, {POSTING}")


def pair_counts(blocks: DataFrame) -> DataFrame:
    """(a, b, links, docs, best): how often and in how many documents two ids are linked; best if no A id is linked to b more often."""
    links = F.sum(F.expr("docs * shiftleft(1L, greatest(plane - 1, 0))"))
    counts = blocks.where("a is not null").groupBy("a", "b").agg(links.alias("links"), F.sum(F.when(F.col("plane") == 0, F.col("docs"))).alias("docs"))
    return counts.withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy("b")))


def block_scores(table: pa.Table) -> pa.Table:
    """(block, slot, n_best, count_sum) of a block's documents, from its bitmaps and the counts of their pairs."""
    table = table.combine_chunks()
    flat = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
    bits, places = flat("bits", np.uint8), flat("places", "<u2").astype(np.int64)
    lengths = np.fromiter(map(len, table["bits"].to_pylist()), np.int64, len(table))
    byte, bit = np.nonzero(np.unpackbits(bits[:, None], axis=1, bitorder="little"))
    slot, row = places[byte] * 8 + bit, np.repeat(np.arange(len(table)), lengths)[byte]
    times = np.left_shift(1, np.maximum(table["plane"].to_numpy().astype(np.int64) - 1, 0))
    best, total = (np.zeros(int(slot.max()) + 1, np.int64) for _ in range(2))
    np.add.at(total, slot, (times * table["links"].to_numpy())[row])
    np.add.at(best, slot, (times * table["best"].to_numpy())[row])
    slots = np.flatnonzero(total)
    block = np.full(len(slots), table["block"][0].as_py())
    return pa.table({"block": block, "slot": pa.array(slots, pa.int32()), "n_best": best[slots], "count_sum": total[slots]})


def default_paths() -> tuple[str, str]:
    """The two tokenizers' files in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def token_alignment(docs: DataFrame, json_path: str, model_path: str) -> DataFrame:
    """One row per document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    ``count_sum`` adds the corpus-wide count of the pair over all links of the document, and ``n_best`` counts
    links whose A id is the one most often linked to their B id.
    """
    blocks = store(inverted_blocks(docs, json_path, model_path))
    pairs = store(pair_counts(blocks))
    postings = blocks.where("a is not null").select("block", "a", "b", "plane", "places", "bits").join(pairs.drop("docs"), ["a", "b"])
    scores = postings.groupBy("block").applyInArrow(block_scores, "block long, slot int, n_best long, count_sum long")
    documents = blocks.where("a is null").join(scores, ["block", "slot"], "left")
    # Two tokens of one tokenizer never end at the same byte, so a group ends in one link.
    return documents.select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")), "groups_sha256"
    )
