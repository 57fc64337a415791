"""Entity resolution and sketches against brute-force versions."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import numpy as np

from brewlake.plans import entities, history, models, sketches
from tests.compare import assert_same, duck


def test_near_duplicates_match_sql(spark, odd):
    assert_same(entities.near_duplicate_breweries_job(spark, odd), duck(odd), entities.NEAR_DUPLICATE_BREWERIES_SQL)


def _norm(s):
    return re.sub(r"[^\w]+|_+", " ", s.lower()).strip() if s is not None else ""


def _host(u):
    if u is None or not u.strip():
        return ""
    t = u.strip()
    rest = t[t.index("://") + 3:] if "://" in t else t
    h = re.match(r"^([^/?#:]*)", rest).group(1).lower()
    return h[4:] if h.startswith("www.") else h


def test_clusters_match_union_find(spark, odd):
    con = duck(odd)
    rows = con.execute(f"SELECT id, name, city, phone, website_url FROM ({history.LATEST_PER_BREWERY_SQL}) WHERE id IS NOT NULL").fetchall()
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = defaultdict(list)
    for i, name, city, phone, web in rows:
        digits = re.sub(r"[^0-9]", "", phone or "")
        if len(digits) >= 7:
            groups["p" + digits].append(i)
        if _host(web):
            groups["w" + _host(web)].append(i)
        if _norm(name) and _norm(city):
            groups["n" + _norm(name) + "|" + _norm(city)].append(i)
    for ids in groups.values():
        for j in ids[1:]:
            a, b = find(ids[0]), find(j)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = defaultdict(list)
    for i in parent:
        comp[find(i)].append(i)
    want = {i: (min(m), len(m)) for m in comp.values() if len(m) > 1 for i in m}
    got = {r.id: (r.entity_id, r.entity_size) for r in entities.brewery_entity_clusters_job(spark, odd).collect()}
    assert got == want


def test_nearest_matches_brute_force(spark, odd):
    con = duck(odd)
    pts = con.execute(f"SELECT brewery_id, latitude, longitude FROM ({models.CLEANED_SQL}) WHERE brewery_id IS NOT NULL "
                      "AND has_coordinates AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180").fetchall()
    ids = [p[0] for p in pts]
    lat = np.radians([p[1] for p in pts])
    lon = np.radians([p[2] for p in pts])
    got = {r.brewery_id: (r.nearest_id, r.distance_km) for r in entities.nearest_brewery_distance_job(spark, odd).collect()}
    assert len(got) == (len(ids) if len(ids) > 1 else 0)
    for k in range(len(ids)):
        h = np.sin((lat - lat[k]) / 2) ** 2 + np.cos(lat[k]) * np.cos(lat) * np.sin((lon - lon[k]) / 2) ** 2
        d = 2 * 6371.0088 * np.arcsin(np.minimum(1.0, np.sqrt(h)))
        d[k] = np.inf
        best = d.min()
        cands = sorted(ids[j] for j in np.where(np.abs(d - best) <= 1e-9)[0])
        g = got[ids[k]]
        assert math.isclose(g[1], best, rel_tol=1e-9, abs_tol=1e-9)
        assert g[0] == cands[0]


def test_sketch_bounds(spark, odd):
    con = duck(odd)
    exact = dict(con.execute("SELECT state_province, count(DISTINCT id) FROM raw_breweries WHERE state_province IS NOT NULL GROUP BY 1").fetchall())
    for r in sketches.approx_distinct_ids_per_state_job(spark, odd).collect():
        assert abs(r.approx_ids - exact[r.state_province]) <= 0.05 * exact[r.state_province]
    n = con.execute("SELECT count(*) FROM raw_breweries").fetchone()[0]
    counts = {(a, b): c for a, b, c in con.execute("SELECT state_province, city, count(*) FROM raw_breweries GROUP BY ALL").fetchall()}
    got = {(r.state_province, r.city): r.est_rows for r in sketches.approx_top_cities_job(spark, odd).collect()}
    for k, c in counts.items():
        if c >= 0.005 * n:
            assert k in got
        if c < 0.0025 * n:
            assert k not in got
    for k, e in got.items():
        assert abs(e - counts[k]) <= 0.0025 * n


def test_nearest_independent_of_starting_grid(spark, odd):
    from pyspark.sql import functions as F

    from brewlake.operators.geo import nearest_neighbours

    cleaned = models.cleaned_model(models.staging_model(spark.read.parquet(f"{odd}/raw_breweries.parquet")))
    pts = cleaned.filter(
        F.col("brewery_id").isNotNull() & F.col("has_coordinates")
        & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    ).select(F.col("brewery_id").alias("id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    coarse = {r.id: (r.nearest, round(r.distance_km, 9)) for r in nearest_neighbours(pts, first_side=0.5).collect()}
    default = {r.id: (r.nearest, round(r.distance_km, 9)) for r in nearest_neighbours(pts).collect()}
    assert coarse == default and len(default) > 1
