"""Connected components of chains, stars and loops."""

from __future__ import annotations

from clinicore.operators.graph import connected_components


def test_long_chain_star_and_loop(spark):
    chain = [(i + 1, i) for i in range(1000, 1400)]
    star = [(5, i) for i in range(2000, 2300)] + [(2000, 2001)]
    edges = chain + star + [(9, 9), (7, 8), (8, 7), (8, 7)]
    found = {r.vertex: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    want = {i: 1000 for i in range(1000, 1401)} | {i: 5 for i in [5, *range(2000, 2300)]} | {9: 9, 7: 7, 8: 7}
    assert found == want


def test_text_ids_and_no_edges(spark):
    edges = spark.createDataFrame([("P2", "P1"), ("P3", "P2")], "src string, dst string")
    assert {tuple(r) for r in connected_components(edges).collect()} == {("P1", "P1"), ("P2", "P1"), ("P3", "P1")}
    assert connected_components(edges.limit(0)).count() == 0
