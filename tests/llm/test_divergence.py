from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from clinicore.llm import divergence
from clinicore.llm.divergence import pair_sums, source_divergence
from tests.llm.conftest import documents


def expected(rows, least=10, top=10):
    counts, seen, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ((a or "" for a in r) for r in rows):
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        groups[lang].add(source)
        counts[lang, source].update(found)
        counts[lang, None].update(found)
        seen[lang].update(set(found))
    out = []
    rank = lambda lang, source, part, found: [(lang, source, part, i, -v, k) for k, (v, i) in enumerate(sorted(found, key=lambda x: (x[0], x[1].encode())), 1)]
    for lang, sources in groups.items():
        kept = [w for w, n in seen[lang].items() if n >= least]
        share = {}
        for source in [*sources, None]:
            c = counts[lang, source]
            total = sum(c[w] for w in kept)
            share[source] = {w: 1 + 10**9 * (c[w] + 2) // (total + 2 * len(kept)) for w in kept}
        f = lambda p, q: (p - q) ** 2 // (p + q)
        for a in sources:
            out += rank(lang, a, "pair", [(-sum(f(share[a][w], share[b][w]) for w in kept), b) for b in sources if b != a])
            more = [(-f(share[a][w], share[None][w]), w) for w in kept if counts[lang, a][w] and share[a][w] > share[None][w]]
            out += rank(lang, a, "term", more)[:top]
    return sorted(out, key=str)


def found(df, **options):
    return sorted((tuple(r) for r in source_divergence(df, **options).collect()), key=str)


@pytest.mark.parametrize("column_block", [divergence.COLUMN_BLOCK, 50])
def test_many_sources_against_brute_force(spark, monkeypatch, column_block):
    monkeypatch.setattr(divergence, "COLUMN_BLOCK", column_block)
    pick = random.Random(2)
    vocabulary = [f"{a}{b}" for a in ("Wört", "a", "BC", "ñ", "xy") for b in ("", "e", "fé", "Gh", "ij", "kkl", "mn", "o", "pp", "q")]
    text = lambda: " ".join(pick.choices(vocabulary, [1 / (i + 1) for i in range(50)], k=pick.randint(0, 30)))
    rows = [(i, text(), "en", "hot" if i % 3 else f"s{i % 80}") for i in range(400)]
    rows += [(i, text(), "de", f"s{i % 3}") for i in range(40)]
    rows += [(1, None, "en", "silent"), (2, "once only 42", "fr", "a"), (3, "", "fr", "b"), (None, text(), None, None), (None, text(), None, "x"), (5, "ab " * 70, "", "x")]
    assert found(documents(spark, rows), least_docs=4) == expected([r[1:] for r in rows], 4)


def test_odd_and_empty_table(spark, odd_documents):
    assert found(odd_documents) == expected([(r.text, r.lang, r.source) for r in odd_documents.collect()])
    assert found(odd_documents.limit(0)) == []


def test_walk_over_sparse_trees_visits_only_set_columns():
    dice = np.random.default_rng(4)
    left, right = (np.where(dice.random((n, 300)) < 0.02, dice.integers(1, 10**9, (n, 300)), 0) for n in (64, 20))
    left_zero, right_zero = dice.integers(1, 1000, 64), dice.integers(1, 1000, 20)
    sums, visited = pair_sums(left, right, left_zero, right_zero)
    for a, b in ((0, 0), (63, 19), (17, 8)):
        either = (left[a] > 0) | (right[b] > 0)
        pairs = [(int(p or left_zero[a]), int(q or right_zero[b])) for p, q in zip(left[a][either], right[b][either])]
        assert (sums[a, b], visited[a, b]) == (sum((p - q) ** 2 // (p + q) for p, q in pairs), either.sum())
