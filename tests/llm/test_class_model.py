from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from clinicore.llm.class_model import exchange_classes, language_model_scores
from tests.llm.conftest import documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_plain_scores_are_exact_and_the_model_beats_them(spark, odd_documents):
    rows = [(r.doc_id, re.findall("[^\x20\x09-\x0d]+", (r.text or "").translate(LOWER)) + [None]) for r in odd_documents.collect()]
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in rows}
    seen = Counter(t for i, ts in rows if not held[i] for t in ts)
    total = sum(seen.values())
    got = {r.doc_id: r for r in language_model_scores(odd_documents).collect()}
    for i, ts in rows:
        want = sum(math.log10((seen[t] + 1) / (total + len(seen) + 1)) for t in ts)
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(ts), sum(seen[t] > 0 for t in ts), total)
        assert r.base_score == pytest.approx(want)
    apart = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in apart) > 0.95 * sum(r.base_score for r in apart)


def test_odd_rows(spark):
    df = documents(spark, [(1, None, "en", "s"), (None, "a b", "en", "s"), (3, "a " * 100_000, "en", "s"), (3, "b", "en", "s")])
    got = language_model_scores(df).collect()
    assert sorted(r.n_tokens for r in got) == [1, 2, 3, 100_001] and all(math.isfinite(r.score) for r in got)
    assert language_model_scores(df.limit(0)).count() == 0


def test_exchange_finds_alternating_classes():
    bigrams = np.zeros((9, 9))
    for a in range(8):
        for b in range(8):
            bigrams[a, b] = 50 if a % 2 != b % 2 else 1
    of = exchange_classes(bigrams, 2)
    assert len(set(of[::2])) == len(set(of[1::2])) == 1 and of[0] != of[1]
