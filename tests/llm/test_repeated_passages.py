from __future__ import annotations

import random
import subprocess
import sys
from collections import Counter
from hashlib import sha256

import pytest

from clinicore.llm.repeated_passages import common_prefix, merged_runs, repeated_passages, repeated_starts
from tests.llm.conftest import documents


def expected(rows, length):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[p : p + length] for _, t in texts for p in range(len(t) - length + 1))
    out = []
    for doc_id, t in texts:
        gone = bytearray(len(t))
        for p in range(len(t) - length + 1):
            if seen[t[p : p + length]] > 1:
                gone[p : p + length] = b"\1" * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc_id, len(t), sum(gone), spans, sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest()))
    return sorted(out, key=str)


def found(df, **options):
    return sorted((tuple(r) for r in repeated_passages(df, **options).drop("n_repeated_runs").collect()), key=str)


def test_short_strings_against_brute_force(spark):
    pick = random.Random(5)
    passages = ["".join(pick.choices("abcé", k=pick.randint(10, 90))) for _ in range(12)]
    texts = ["".join(pick.choice(passages)[pick.randint(0, 9) :] + "".join(pick.choices("xyz", k=pick.randint(0, 9))) for _ in range(6)) for _ in range(120)]
    rows = [(i, t, "en", "s") for i, t in enumerate(texts)]
    rows += [(500, None, "en", "s"), (501, "", "en", "s"), (502, "a" * 300, "en", "s"), (None, texts[0], "en", "s"), (503, texts[3], "en", "s"), (503, texts[3], "en", "s")]
    df = documents(spark, rows)
    assert found(df, length=24, window=16) == expected([r[:2] for r in rows], 24)
    assert found(df.limit(0), length=24, window=16) == []


def test_odd_table(spark, odd_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    want = expected(rows, 400)
    assert sum(r[2] > 0 for r in want) > 50
    assert found(odd_documents) == want


@pytest.mark.parametrize("cells", [1, 100, 1_000_000])
def test_one_context_in_many_surroundings_in_blocks_of_any_size(cells):
    length, window = 24, 16
    core = length - window + 1
    pick = random.Random(7)
    sides = lambda: "".join(pick.choices("ab", k=pick.randint(0, 4))).encode()
    group = []
    while len(group) < 60:
        left, right = b"c" * pick.randint(0, 8) + sides(), sides() + b"d" * pick.randint(0, 12)
        left, right = left[-(window - 1) :], right[: window - 1]
        if len(left) + len(right) >= window - 1:
            group.append((b"k" * core + right, left, pick.choice([1, 1, 1, 2])))
    strings = [[(left + suffix)[p : p + length] for p in range(len(left + suffix) - length + 1)] for suffix, left, _ in group]
    # The same string may only start at the same distance from the context.
    starts = [[(len(left) - p, s) for p, s in enumerate(own)] for (_, left, _), own in zip(group, strings)]
    seen = Counter(s for own, (_, _, n) in zip(starts, group) for s in own for _ in range(n))
    found = repeated_starts(group, length, window, cells)
    assert [f.tolist() for f in found] == [[seen[s] > 1 for s in own] for own in starts]


@pytest.mark.parametrize("runs", [1, 2, 5, 8])
def test_merge_gives_order_and_common_prefixes(runs):
    pick = random.Random(runs)
    every, coded = [], []
    for _ in range(runs):
        words, before, run = sorted("".join(pick.choices("ab", k=pick.randint(0, 8))).encode() for _ in range(30)), b"", []
        for w in words:
            shared = common_prefix(before, w)
            run.append((shared, w[shared:]))
            before = w
        every += words
        coded.append(run)
    out = [(shared, suffix) for shared, suffix, _ in merged_runs(coded)]
    assert [s for _, s in out] == sorted(every)
    assert all(shared == common_prefix(a, b) for (_, a), (shared, b) in zip(out, out[1:]))


FRESH_WORKERS = """
import sys
from clinicore.llm.repeated_passages import repeated_passages
from clinicore.session import build_session

work = {"spark.checkpoint.dir": sys.argv[1], "spark.python.worker.reuse": "false"}
spark = build_session(master="local[2]", shuffle_partitions=2, extra=work, driver_memory="1g")
rows = [(i, end * 3 + "0123456789" * 4 + end) for i, end in enumerate("abcdef")]
found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), length=24, window=16).collect()
print(sorted((r.doc_id, r.n_removed, r.n_spans) for r in found))
"""


def test_every_task_in_a_new_python_worker(tmp_path):
    run = subprocess.run([sys.executable, "-c", FRESH_WORKERS, str(tmp_path)], capture_output=True, text=True, timeout=300)
    assert run.stdout.strip() == str([(i, 40, 1) for i in range(6)]), run.stderr[-2000:]
