from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from clinicore.llm.exact_dedup import bucket_directory, distinct_documents, exact_duplicates
from tests.llm.conftest import documents


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        text = text or ""
        groups[re.sub(r"[\x20\x09-\x0D]", "", text)].append((-len(text), doc_id is None, doc_id))
    out = []
    for plain, members in groups.items():
        keep = min(members)
        digest = hashlib.sha256(plain.encode()).hexdigest()
        out += [(m[2], keep[2], len(members), m == keep, digest) for m in members]
    return sorted(out, key=str)


def found(df, **options):
    return sorted((tuple(r) for r in exact_duplicates(df, **options).collect()), key=str)


ROWS = [
    (5, "a b c", "en", "s"), (3, "abc", "en", "s"), (9, " a bc", None, None), (4, "abc ", "en", "s"),
    (1, None, "en", "s"), (2, " \n", "en", "s"), (8, "\U0001f600 x", "en", "s"), (7, "\U0001f600\tx", "en", "s"),
    (None, "abc", "en", "s"), (-6, "q" * 50_000, "en", "s"), (6, "q" * 50_000, "en", "s"),
]


def test_groups_ties_and_odd_rows(spark):
    assert found(documents(spark, ROWS)) == expected([r[:2] for r in ROWS])


def test_directory_splits_do_not_change_the_result(spark, odd_documents):
    rows = [tuple(r) for r in odd_documents.select("doc_id", "text").collect()]
    want = expected(rows)
    assert found(odd_documents) == want
    assert found(odd_documents, bucket_keys=3, max_depth=6) == want


def test_empty_table(spark):
    assert found(documents(spark, ROWS).limit(0)) == []


def test_overfull_buckets_split(spark):
    """Of eight prefixes the first half is crowded: it splits until two keys are left, the other half stays whole."""
    keys = spark.createDataFrame([(p << 61,) for p in (0, 0, 1, 2, 3)] + [((p << 61) - (1 << 64),) for p in (4, 7)], "slot long")
    assert sorted(map(tuple, bucket_directory(keys, 2, 3).collect())) == [(0, 0), (1, 1), (2, 2), (3, 2), (4, 4), (7, 4)]


def test_one_row_of_each_group_stays_with_its_columns(spark):
    rows = [*ROWS, ROWS[-1]]
    kept = distinct_documents(documents(spark, rows))
    assert kept.columns == documents(spark, rows).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({keep for _, keep, *_ in expected([r[:2] for r in rows])})
