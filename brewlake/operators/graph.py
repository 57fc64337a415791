"""Connected components on DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.session import ensure_checkpoint_dir


def star_edges(members: DataFrame, key_col: str, id_col: str = "id") -> DataFrame:
    """Link every member of a key group to the group's smallest id (``n - 1`` edges, not all pairs)."""
    mins = members.groupBy(key_col).agg(F.min(id_col).alias("root"))
    return members.join(mins, key_col).filter(F.col(id_col) != F.col("root")).select(
        F.col(id_col).alias("src"), F.col("root").alias("dst")
    )


def _hang_from_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Re-hang each vertex's neighbours from the smallest vertex among them and itself.

    ``edges`` run from a larger ``src`` to a smaller ``dst``. With ``both_ways`` every
    neighbour is considered and the larger ones move; otherwise only the smaller ones do.
    """
    near = edges.select(F.col("src").alias("v"), F.col("dst").alias("n"))
    if both_ways:
        near = near.union(edges.select(F.col("dst").alias("v"), F.col("src").alias("n")))
    smallest = near.groupBy("v").agg(F.min("n").alias("least")).select("v", F.least("v", "least").alias("root"))
    moved = near.join(smallest, "v")
    if both_ways:
        moved = moved.filter(F.col("n") > F.col("v")).select(F.col("n").alias("src"), F.col("root").alias("dst"))
    else:
        moved = moved.select(F.col("n").alias("src"), F.col("root").alias("dst")).union(
            smallest.select(F.col("v").alias("src"), F.col("root").alias("dst"))
        )
    return moved.filter(F.col("src") != F.col("dst")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every vertex on an edge; the component is its smallest id.

    Alternates two steps, which hang larger and then smaller neighbours from the smallest
    vertex in reach, until the edges no longer change: each component is then a star around
    its smallest id. The number of rounds grows with the logarithm of the longest path, and
    there is no limit on it, so a result is never partial. Edges with a NULL end are ignored.
    Every round is checkpointed, which keeps plans short and survives lost executors.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    given = edges.select("src", "dst").filter("src IS NOT NULL AND dst IS NOT NULL")
    vertices = given.select(F.col("src").alias("id")).union(given.select("dst")).distinct()
    stars = given.filter("src <> dst").select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).distinct().checkpoint()
    before = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst")), F.bit_xor(F.xxhash64("dst", "src"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        stars = _hang_from_smallest(_hang_from_smallest(stars, True), False).checkpoint()
    return vertices.join(stars, F.col("id") == F.col("src"), "left").select(
        "id", F.coalesce("dst", "id").alias("component")
    )
