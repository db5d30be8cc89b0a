from __future__ import annotations

import random
from collections import Counter, defaultdict
from zlib import crc32

from clinicore.llm.sharding import DIMENSIONS, Node, cut_nodes, shard_documents
from tests.llm.conftest import documents


def check(df, **options):
    """Rows by shard, after comparing all that has one right value."""
    rows = df.select("doc_id", "text").collect()
    found = shard_documents(df, **options).collect()
    encoded = [(r.doc_id, (r.text or "").encode()) for r in rows]
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter((i, len(t) + 1, crc32(t)) for i, t in encoded)
    assert {(r.law, r.grown_shard) for r in found} <= {("bytes", None)}
    shards = defaultdict(list)
    for r in found:
        shards[r.shard].append(r)
    for own in shards.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
    return shards


def test_equal_bytes_with_a_hot_source_copies_and_odd_rows(spark):
    pick = random.Random(3)
    rows = [(i, "wörd " * int(pick.paretovariate(1.2)), pick.choice(["en", "de", None]), "hot" if i % 3 else f"s{i % 7}") for i in range(900)]
    rows += [(i, "the same text " * 3, "en", "hot") for i in range(1000, 1500)]
    rows += [(2000, None, None, None), (2001, "", "en", "hot"), (None, "no id", "en", "x"), (None, "no id", "en", "x"), (7, "again", "en", "x")]
    df = documents(spark, [(i, t and t[:2000], a, b) for i, t, a, b in rows])
    shards = check(df, shards=5)
    sizes = [sum(r.size for r in shards[s]) for s in range(5)]
    largest = max(r.size for own in shards.values() for r in own)
    assert len(shards) == 5 and max(sizes) - min(sizes) <= largest
    total = sum(r.size for own in shards.values() for r in own)
    assert len(check(df, target_bytes=total // 3 + 1)) == 3


def test_few_and_no_documents(spark, odd_documents):
    df = documents(spark, [(1, "a", "en", "s"), (2, "b", "en", "s")])
    assert sum(len(own) for own in check(df).values()) == 2
    assert not check(df.limit(0))
    check(odd_documents)


def test_cut_is_the_weighted_median_of_the_widest_dimension(spark):
    pick = random.Random(8)
    ranges = {0: (900, 50, 70), 4: (10, 3, 60000)}
    cells = [(node, *(pick.randint(0, w) for w in widths), pick.randint(0, 3), pick.randint(1, 40)) for node, widths in ranges.items() for _ in range(300)]
    nodes = [Node(0, 4), Node(4, 3)]
    cut_nodes(spark.createDataFrame(cells, ["node", *DIMENSIONS, "tie", "bytes"]), nodes)
    assert [n.dimension for n in nodes] == ["lang_at", "size_at"]
    assert [[(m.first, m.shards) for m in n.leaves()] for n in nodes] == [[(0, 2), (2, 2)], [(4, 1), (5, 2)]]
    for n in nodes:
        weights = Counter()
        for c in cells:
            if c[0] == n.first:
                weights[(c[1 + DIMENSIONS.index(n.dimension)] << 20) + c[4]] += c[5]
        goal = sum(weights.values()) * (n.shards // 2) / n.shards
        off = lambda cut: abs(sum(w for p, w in weights.items() if p <= cut) - goal)
        assert off(n.cut) == min(off(p) for p in weights)
