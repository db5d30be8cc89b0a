from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from clinicore.llm.repeated_passages import repeated_passages
from clinicore.llm.word_runs import anchored_runs, neighbours, repeated_runs
from tests.llm.conftest import documents


def expected(texts, words):
    """Repeated runs of every text, by brute force."""
    own = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    runs = [[tuple(w[i : i + words]) for i in range(len(w) - words + 1)] for w in own]
    seen = Counter(r for one in runs for r in one)
    return [sum(seen[r] > 1 for r in one) for one in runs]


@pytest.mark.parametrize("words", [2, 6, 10])
def test_runs_against_brute_force(spark, words):
    pick = random.Random(words)
    pool = [" ".join(pick.choices("abcd", k=pick.randint(3, 14))) for _ in range(60)]
    texts = [", ".join(pick.choice([*pool, "é", "x Y", "z"]) for _ in range(pick.randint(0, 5))) for _ in range(80)]
    texts += ["a " * 30, "q r " * 20, "only here " + " ".join(map(str, range(40))), ""]
    rows = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "row long, text binary")
    found = {r.row: r.n_repeated_runs for r in repeated_runs(rows, words).collect()}
    assert [found.get(i, 0) for i in range(len(texts))] == expected(texts, words)


def test_texts_hashed_together_keep_their_runs():
    """Neighbouring texts give the runs that each gives alone."""
    texts = [b"a b c d e f", None, b"", b"a b c", b"d e f g h", b"x " * 9]
    together = anchored_runs(texts, 4)
    alone = [anchored_runs([t], 4) for t in texts]
    assert together[0].tolist() == [0] * 3 + [4] * 2 + [5] * 6
    assert all(together[k].tolist() == [x for one in alone for x in one[k].tolist()] for k in (1, 3))
    assert [(s.start, s.stop) for s in neighbours(texts, 12)] == [(0, 4), (4, 6)]


def test_odd_table(spark, odd_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    want = sorted(zip([i for i, _ in rows], expected([t for _, t in rows], 50)), key=str)
    assert sum(n > 0 for _, n in want) > 50
    assert sorted(((r.doc_id, r.n_repeated_runs) for r in repeated_passages(odd_documents).collect()), key=str) == want


def test_short_passage_in_other_surroundings(spark):
    passage = " ".join(f"w{i}" for i in range(50))  # under 400 bytes
    df = documents(spark, [(1, f"one {passage}. two", "en", "s"), (2, f"three\n{passage.upper()}!", "en", "s"), (3, passage[4:], "en", "s"), (4, None, "en", "s")])
    assert sorted((r.doc_id, r.n_removed, r.n_repeated_runs) for r in repeated_passages(df).collect()) == [(1, 0, 1), (2, 0, 1), (3, 0, 0), (4, 0, 0)]
