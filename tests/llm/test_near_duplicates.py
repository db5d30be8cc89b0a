from __future__ import annotations

import random
import re

from clinicore.llm.near_duplicates import near_duplicates, prefix_length
from tests.llm.conftest import documents

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def expected(rows):
    """Links and classes by comparing all pairs."""
    sets = []
    for _, text in rows:
        w = WORD.findall((text or "").lower())
        k = min(5, len(w))
        sets.append({tuple(w[i : i + k]) for i in range(len(w) - k + 1)} if w else set())
    near = lambda a, b: bool(a) and len(a & b) >= 0.8 * len(a | b)
    links = [[j for j in range(len(rows)) if j != i and near(sets[i], sets[j])] for i in range(len(rows))]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        front = [i]
        while front:
            for j in links[front.pop()]:
                if group[j] > group[i]:
                    group[j] = group[i]
                    front.append(j)
    return [len(x) for x in links], group


def test_links_and_classes(spark):
    pick = random.Random(3)
    vocabulary = [f"w{i}" for i in range(900)]
    rows = []
    for base in range(12):
        words = pick.choices(vocabulary, k=pick.choice([6, 80, 300]))
        for _ in range(pick.choice([1, 2, 9])):
            changed = list(words)
            for _ in range(pick.randint(0, 3)):
                changed[pick.randrange(len(words))] = pick.choice(vocabulary)
            rows.append(" ".join(changed))
    # One group larger than a part, whose texts all differ.
    body = pick.choices(vocabulary, k=200)
    rows += [" ".join([*body[:i % 190], f"own{i}", *body[i % 190 :]]) for i in range(60)]
    rows += ["Two words", "two, WORDS", "A b c d e", "a b c d e f"]
    rows = [(i, t) for i, t in enumerate(rows)]
    links, group = expected(rows)
    odd = [(1000, None), (1001, ""), (1002, "...")]
    got = {r.doc_id: r for r in near_duplicates(documents(spark, [(*r, "en", "s") for r in rows + odd])).collect()}
    assert [got[i].n_links for i, _ in rows] == links
    assert [got[i].class_id for i, _ in rows] == group
    assert {got[i].n_links for i, _ in odd} == {0}


def test_parts_give_the_same_result(spark, monkeypatch):
    from clinicore.llm import near_duplicates as module

    words = [f"w{i}" for i in range(120)]
    df = documents(spark, [(i, " ".join([*words[:i], f"own{i}", *words[i:]]), "en", "s") for i in range(40)])
    whole = sorted(map(tuple, near_duplicates(df).collect()))
    monkeypatch.setattr(module, "PART_TEXTS", 7)
    assert sorted(map(tuple, near_duplicates(df).collect())) == whole
    assert {r[3] for r in whole} == {40}


def test_null_ids_and_empty_table(spark):
    df = documents(spark, [(None, "a b c d e f g", "en", "s"), (5, "a b c d e f g", "en", "s"), (5, "x y z x y", "en", "s")])
    assert sorted(((r.doc_id or 0, r.class_id, r.n_links) for r in near_duplicates(df).collect())) == [(0, 5, 1), (5, 5, 0), (5, 5, 1)]
    assert near_duplicates(df.limit(0)).count() == 0


def test_near_copies_with_null_and_repeated_ids(spark):
    words = [f"w{i}" for i in range(120)]
    near = [" ".join([*words[:i], f"own{i}", *words[i:]]) for i in range(12)]
    other = [" ".join([*words[:i:-1], f"own{i}", *words[i::-1]]) for i in range(3)]
    ids = [None] * 6 + [3, 3, 3, 4, 5, 6] + [3, None, 7]
    df = documents(spark, [(i, t, "en", "s") for i, t in zip(ids + [None], [*near, *other, near[0]])])
    got = sorted(((r.doc_id or 0, r.class_id, r.n_links, r.class_size) for r in near_duplicates(df).collect()))
    first = [(i or 0, 3, 12, 13) for i in [*ids[:12], None]]
    assert got == sorted(first + [(i or 0, 3, 2, 3) for i in ids[12:]])


def test_prefixes_shorten_until_the_recall_is_reached():
    assert prefix_length(0.8, 0.999, 48) == 9 and prefix_length(0.8, 0.99999, 48) < 9
