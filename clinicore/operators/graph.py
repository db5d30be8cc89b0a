"""Connected components over identifier links, as iterated DataFrame joins.

Links come from shared attribute values (a phone number, an email). Instead of
emitting every pair of ids that share a value, each value links its ids to the
smallest id holding it (a star), which needs one grouped ``min`` and gives the
same components with at most one edge per (value, id).

Components are found by alternating two steps until nothing changes. The large-star
step links every larger neighbour of a vertex to the smallest vertex around it, the
small-star step does the same for the smaller neighbours. Paths shrink at every step,
so the rounds grow with the logarithm of the longest chain, and no vertex ever needs
its neighbours in one task: both steps are a grouped ``min`` and a join. Lineage is cut
with reliable checkpoints in the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicore.operators.lineage import checkpoint


def star_edges(memberships: DataFrame, group_col: str, member_col: str) -> DataFrame:
    """Edges (src, dst) linking each member of a group to the group's smallest member.

    ``memberships`` holds (group, member) rows; duplicates are harmless. The
    grouped ``min`` is a hash aggregate with partial aggregation, so a group
    holding a third of all members costs no more than any other.
    """
    pairs = memberships.where(F.col(group_col).isNotNull() & F.col(member_col).isNotNull()).select(
        F.col(group_col).alias("_g"), F.col(member_col).alias("_m")
    )
    roots = pairs.groupBy("_g").agg(F.min("_m").alias("_root"))
    return (
        pairs.join(roots, "_g")
        .where(F.col("_m") != F.col("_root"))
        .select(F.col("_m").alias("src"), F.col("_root").alias("dst"))
        .distinct()
    )


def large_star(edges: DataFrame) -> DataFrame:
    """Link each vertex's larger neighbours to the smallest of the vertex and its neighbours."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    smallest = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("root"))
    return both.where("dst > src").join(smallest, "src").select(F.col("dst").alias("src"), F.col("root").alias("dst"))


def small_star(edges: DataFrame) -> DataFrame:
    """Link each vertex and its smaller neighbours to the smallest of them; edges point to smaller ids."""
    smallest = edges.groupBy("src").agg(F.min("dst").alias("root"))
    moved = edges.join(smallest, "src").where("dst > root").select(F.col("dst").alias("src"), F.col("root").alias("dst"))
    return moved.unionByName(smallest.select("src", F.col("root").alias("dst"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(vertex, component) for every vertex that appears in ``edges`` (src, dst).

    The component id is the smallest vertex id of the component.
    """
    own = edges.where("src = dst").select(F.col("src").alias("vertex"))
    links = edges.where("src <> dst")
    stars = checkpoint(links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    state = None
    while True:
        mark = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if mark == state:
            break
        state = mark
        stars = checkpoint(small_star(large_star(stars)))
    roots = stars.select(F.col("dst").alias("vertex")).unionByName(own).distinct().join(stars, F.col("vertex") == F.col("src"), "left_anti")
    return stars.select(F.col("src").alias("vertex"), F.col("dst").alias("component")).unionByName(
        roots.select("vertex", F.col("vertex").alias("component"))
    )
