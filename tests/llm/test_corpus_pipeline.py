from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.conftest import documents


def test_unlabelled_documents_stay(spark, tmp_path):
    texts = ["the river runs past an old mill", "a fish sleeps near the stone bridge", "日本語", "12 34 ...", "", None]
    documents(spark, [(i, t, None, "s") for i, t in enumerate(texts)]).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = corpus_pipeline.known_language(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2]
    items = [("b0", "what is the name of the tallest mountain in the world")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {0, 1, 2}


def test_each_stage_drops_its_own_rows_only(spark, tmp_path):
    pick = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    text = lambda n: " ".join(pick.choices(words, k=n))
    body, passage = text(120), text(12)
    spark.createDataFrame([("b0", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [(i, text(60), "en", "s") for i in range(5)]
    ids = lambda stage, rows: sorted(r.doc_id for r in stage(spark, documents(spark, rows), str(tmp_path)).collect())

    copies = [(10, body, "en", "s"), (11, body.replace(" ", "  "), "en", "s"), (12, body, None, None)]
    assert ids(corpus_pipeline.exact_copies, clean + copies) == [0, 1, 2, 3, 4, 11]
    near = [(20, body, "en", "s"), (21, f"{body} end", "en", "s"), (22, f"start {body}", None, "t")]
    kept = ids(corpus_pipeline.near_copies, clean + near)
    assert kept[:5] == [0, 1, 2, 3, 4] and len(kept) == 6
    held = [(30, f"{text(9)} {passage} {text(9)}", "en", "s"), (31, f"{text(9)} {' '.join(passage.split()[:9])}", "en", "s")]
    assert ids(corpus_pipeline.benchmark_passages, clean + held) == [0, 1, 2, 3, 4, 31]
    # Two sources of one size: the second weighs twice as much, so it is repeated and the first thinned out.
    mixed = ids(corpus_pipeline.source_weights, [(i, text(50), "en", "ab"[i % 2]) for i in range(60)])
    assert set(range(1, 60, 2)) <= set(mixed) and sum(i % 2 == 0 for i in mixed) < 30 < sum(i % 2 for i in mixed)


def test_empty_table(spark, tmp_path):
    documents(spark, [(1, "a", "en", "s")]).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
