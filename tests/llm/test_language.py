from __future__ import annotations

from clinicore.llm.language import fit_profiles, predict_language, training_rows
from tests.llm.conftest import documents


def test_held_out_accuracy(spark, odd_documents):
    found = predict_language(odd_documents, fit_profiles(training_rows(odd_documents)))
    truth = odd_documents.select("doc_id", "lang").where("lang is not null and text is not null")
    rows = found.where("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 200
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    rows = [(i, t, "aa" if i % 2 else "bb", "s") for i, t in enumerate(["lorem ipsum dolor", "zwei drei vier"] * 20)]
    odd = [(100, None, "aa", "s"), (101, "", None, "s"), (102, "12 \U0001f600 %", "aa", "s"), (103, "IPSUM DOLOR", None, "s"), (None, "drei zwei", None, "s"), (104, "drei vier " * 20_000, None, "s")]
    df = documents(spark, rows + odd)
    profiles = fit_profiles(training_rows(df))
    got = {r.doc_id: r for r in predict_language(df, profiles).collect()}
    assert [got[i].lang_pred for i in (100, 101, 102, 103, None, 104)] == ["und", "und", "und", "bb", "aa", "aa"]
    assert got[None].held_out is False
    assert predict_language(df.limit(0), profiles).count() == 0
    assert {r.lang_pred for r in predict_language(df, fit_profiles(df.limit(0).select("text", "lang"))).collect()} == {"und"}
