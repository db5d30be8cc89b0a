from __future__ import annotations

import hashlib
import re

import pytest

from clinicore.llm.decontamination import benchmark_overlap, item_windows, join_tokens
from clinicore.llm.shingles import word_hashes
from tests.llm.conftest import documents

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(docs, items):
    cut = lambda t: WORD.findall((t or "").translate(LOWER))
    windows = set()
    for item, text in items:
        w = cut(text)
        windows |= {(item, tuple(w[i : i + 10])) for i in range(max(1, len(w) - 9)) if w}
    out = []
    for doc_id, text in docs:
        w, hit, names = cut(text), set(), set()
        for item, window in windows:
            for i in range(len(w) - len(window) + 1):
                if w[i] == window[0] and tuple(w[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    names |= {str(item)} - {"None"}
        out.append((doc_id, len(w), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit)))
    return sorted(out, key=str)


LONG = "One two three four five six seven eight nine ten eleven É twelve"
ITEMS = [(1, LONG), (10, "Short item"), (2, "short ITEM"), (3, None), (4, "..."), (None, "free text"), (5, "a a a a a a a a a a a a")]
DOCS = [
    (1, "x " + LONG.upper() + " y", "en", "s"), (2, "one two three four five six seven eight nine TEN.", "en", "s"),
    (3, "two three four", "en", "s"), (4, "a short, item! a short item", "en", "s"), (5, None, "en", "s"), (6, "", "en", "s"),
    (7, "a " * 40, "en", "s"), (8, "free text", "en", "s"), (9, "short", "en", "s"), (None, "short item", "en", "s"),
]


@pytest.mark.parametrize("bits", [1 << 25, 8])
def test_matches_brute_force(spark, bits):
    """Also with bitmaps so small that they let nearly everything through."""
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = benchmark_overlap(documents(spark, DOCS), items, bits=bits).collect()
    assert sorted((tuple(r) for r in got), key=str) == expected([d[:2] for d in DOCS], ITEMS)


def test_repeated_rows_and_shared_ids(spark):
    docs = [(1, "short item", "en", "s"), (1, "short item", "en", "s"), (1, "another text", "en", "s"), (None, "free text", "en", "s"), (None, None, "en", "s")]
    items = spark.createDataFrame(ITEMS + ITEMS, "item_id long, text string")
    got = benchmark_overlap(documents(spark, docs), items).collect()
    assert sorted((tuple(r) for r in got), key=str) == expected([d[:2] for d in docs], ITEMS)


def test_join_token_is_the_rarest_word(spark):
    windows = item_windows(spark.createDataFrame([("a", "the old mill"), ("b", "the mill")], "item_id string, text string"), 10)
    the, old, mill = word_hashes(b"the old mill").view("int64").tolist()
    counts = spark.createDataFrame([(the, 9), (mill, 5), (old, 2)], "word long, n long")
    assert {r.word for r in join_tokens(windows, counts).collect()} == {old, mill}


def test_odd_tables(spark, odd_documents, odd_dir):
    items = spark.read.parquet(f"{odd_dir}/benchmark.parquet")
    want = expected([(r.doc_id, r.text) for r in odd_documents.collect()], [(r.item_id, r.text) for r in items.collect()])
    got = sorted((tuple(r) for r in benchmark_overlap(odd_documents, items).collect()), key=str)
    assert got == want and any(r[-1] for r in got)


def test_empty_tables(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    docs = documents(spark, DOCS)
    assert benchmark_overlap(docs.limit(0), items).count() == 0
    assert not any(r.contaminated for r in benchmark_overlap(docs, items.limit(0)).collect())
