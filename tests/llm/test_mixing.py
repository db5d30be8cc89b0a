from __future__ import annotations

import re
from collections import Counter

import pytest

from clinicore.llm.mixing import mix_decisions, mixed_documents
from tests.llm.conftest import documents


def targets(sizes: dict) -> dict:
    """Shares by weight, capped and reshared until none is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    capped: dict = {}
    while True:
        rest = [s for s in names if s not in capped]
        left = sum(sizes.values()) - sum(capped.values())
        share = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        above = {s: 3 * sizes[s] for s in rest if share[s] > 3 * sizes[s]}
        if not above:
            return capped | share
        capped |= above


def words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def test_targets_and_copies(spark):
    rows = [(i, "w " * (i % 50 + 1), "en", "big" if i % 3 else "mid") for i in range(600)]
    rows += [(1000, "tiny one", "en", "a"), (1001, None, "en", "nothing"), (1002, "x y z", "en", None)]
    df = documents(spark, rows)
    out = mix_decisions(df).collect()
    sizes = Counter()
    for r in rows:
        sizes[r[3]] += words(r[1])
    want, taken = targets(dict(sizes)), Counter()
    source = {r[0]: r[3] for r in rows}
    for r in out:
        s = source[r.doc_id]
        assert r.source_size == sizes[s] and r.target == pytest.approx(want[s])
        assert r.taken <= 3 * r.size and r.taken == r.size * r.copies
        taken[s] += r.taken
    assert len(out) == len(rows)
    for s in ("big", "mid"):
        assert taken[s] == pytest.approx(want[s], rel=0.03)
    assert sorted(map(tuple, mix_decisions(df.repartition(7)).collect())) == sorted(map(tuple, out))
    emitted = Counter(r.doc_id for r in mixed_documents(df).collect())
    assert emitted == Counter({r.doc_id: r.copies for r in out if r.copies})
    assert mixed_documents(df).columns == df.columns


def test_odd_table_and_empty_table(spark, odd_documents):
    sizes = Counter()
    for r in odd_documents.collect():
        sizes[r.source] += words(r.text)
    want = targets(dict(sizes))
    got = mix_decisions(odd_documents).collect()
    assert len(got) == odd_documents.count()
    assert {round(r.target, 3) for r in got} == {round(t, 3) for t in want.values()}
    assert mix_decisions(odd_documents.limit(0)).count() == 0
