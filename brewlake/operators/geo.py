"""Exact nearest neighbours on the sphere with a multi-resolution grid.

Points become unit vectors; the straight-line (chord) distance between unit vectors orders
pairs exactly as the great-circle distance does. Space is cut into cubes of side ``s``. A
point's candidates are the points in its own and the 26 surrounding cubes; any point
outside that block is at least ``s`` away, so when the best candidate is closer than ``s``
the answer is exact. Points not settled that way move on to a grid four times as coarse, until
the cube side exceeds the sphere's diameter and every point is a candidate. Candidate
pairs are produced by an equi-join on cube keys, so the work stays local to dense areas.

Points sharing exact coordinates are settled first by aggregation (their nearest is the
smallest other id at distance 0), and only each location's smallest id takes part in the
search, so a pile of identical coordinates never produces pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewlake.session import ensure_checkpoint_dir

EARTH_RADIUS_KM = 6371.0088


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def _cube(axis: Column, side: float) -> Column:
    return F.floor(axis / F.lit(side)).cast("long")


def starting_side(points: DataFrame, finer: int = 16) -> float:
    """A first cube side ``finer`` times below the points' average spacing (a power of two).

    One aggregate over the points' extent estimates the area they cover; starting below the
    average spacing lets dense clusters settle on fine cubes, while typical points settle
    within a round or two instead of climbing from a fixed tiny size.
    """
    r = points.agg(
        F.count(F.lit(1)).alias("n"), F.min("lat").alias("a"), F.max("lat").alias("b"),
        F.min("lon").alias("c"), F.max("lon").alias("d"),
    ).collect()[0]
    if not r["n"]:
        return 2.0 ** -12
    dlat = math.radians(max(r["b"] - r["a"], 1e-6))
    dlon = math.radians(max(r["d"] - r["c"], 1e-6))
    mid = math.radians((r["a"] + r["b"]) / 2)
    area = max(dlat * dlon * max(math.cos(mid), 0.01), 1e-12)
    spacing = math.sqrt(area / r["n"]) / finer
    return 2.0 ** max(-20, min(0, round(math.log2(spacing))))


def nearest_neighbours(points: DataFrame, first_side: float | None = None, id_col: str = "id") -> DataFrame:
    """``(id, nearest, distance_km)`` for every point that has another point.

    ``points`` has ``id``, ``lat`` and ``lon`` (degrees). Ties in distance go to the
    smallest id.
    """
    ensure_checkpoint_dir(points.sparkSession)
    p = points.select(
        F.col(id_col).alias("id"), "lat", "lon",
        (F.cos(F.radians("lat")) * F.cos(F.radians("lon"))).alias("x"),
        (F.cos(F.radians("lat")) * F.sin(F.radians("lon"))).alias("y"),
        F.sin(F.radians("lat")).alias("z"),
    )
    # Points at identical coordinates: the nearest is the smallest other id there.
    loc = p.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"))
    second = p.join(loc.select("lat", "lon", "first", "n"), ["lat", "lon"]).filter(F.col("id") != F.col("first")).groupBy(
        "lat", "lon").agg(F.min("id").alias("second"))
    shared = p.join(loc.filter("n > 1").select("lat", "lon", "first"), ["lat", "lon"]).join(second, ["lat", "lon"]).select(
        "id", F.when(F.col("id") == F.col("first"), F.col("second")).otherwise(F.col("first")).alias("nearest"),
        F.lit(0.0).alias("distance_km"),
    )
    # One row per distinct location, materialised once: every round reads it as candidates.
    reps = p.join(loc.select("lat", "lon", "first", "n"), ["lat", "lon"]).filter(F.col("id") == F.col("first")).drop("first")
    reps = reps.checkpoint()
    # The search: every distinct location's representative against all representatives.
    pending = reps.filter("n = 1").select("id", "lat", "lon", "x", "y", "z")
    cands = reps.select("id", "lat", "lon", "x", "y", "z")
    settled = []
    side = first_side if first_side is not None else starting_side(p)
    offsets = [(a, b, c) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)]
    pending = pending.checkpoint()
    while True:
        last = side > 2.0
        keyed = cands.select(
            F.col("id").alias("cid"), F.col("lat").alias("clat"), F.col("lon").alias("clon"),
            _cube(F.col("x"), side).alias("cx"), _cube(F.col("y"), side).alias("cy"), _cube(F.col("z"), side).alias("cz"),
        )
        around = pending.select(
            "id", "lat", "lon",
            F.explode(F.array(*[F.struct(
                (_cube(F.col("x"), side) + a).alias("cx"), (_cube(F.col("y"), side) + b).alias("cy"),
                (_cube(F.col("z"), side) + c).alias("cz")) for a, b, c in offsets])).alias("cell"),
        ).select("id", "lat", "lon", "cell.*")
        pairs = around.join(keyed, ["cx", "cy", "cz"]).filter(F.col("id") != F.col("cid"))
        pairs = pairs.withColumn("d", haversine_km(F.col("lat"), F.col("lon"), F.col("clat"), F.col("clon")))
        best = pairs.groupBy("id").agg(F.min_by(F.struct("cid", "d"), F.struct("d", "cid")).alias("b")).select(
            "id", F.col("b.cid").alias("nearest"), F.col("b.d").alias("distance_km"))
        # Anything outside the 27 cubes is at least `side` away along the chord.
        bound_km = 2 * EARTH_RADIUS_KM * math.asin(min(1.0, side / 2))
        done = best if last else best.filter(F.col("distance_km") < F.lit(bound_km))
        settled.append(done)
        if last:
            break
        # Only the still-open points are materialised; settled rows are recomputed from them
        # once at the end, which is cheaper than writing every round's result.
        pending = pending.join(done.select("id"), "id", "left_anti").checkpoint()
        if pending.isEmpty():
            break
        side *= 4
    out = shared
    for d in settled:
        out = out.unionByName(d)
    return out
