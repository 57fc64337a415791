"""A plain-Python statement of the feed-run rules, used to test the Spark plans."""

from __future__ import annotations

import json
from collections import defaultdict

import pyarrow.parquet as pq

KNOWN = ["id", "name", "brewery_type", "address_1", "address_2", "address_3", "city", "state_province",
         "postal_code", "country", "longitude", "latitude", "phone", "website_url", "state", "street"]


def load(folder):
    return pq.read_table(f"{folder}/feed_pages.parquet").to_pylist()


def parse(body):
    if body is None:
        return None, False
    try:
        return json.loads(body), True
    except ValueError:
        return None, False


def classify(p):
    doc, ok = parse(p["body"])
    n = len(doc) if ok and isinstance(doc, list) else None
    if p["http_status"] != 200:
        reason = "http_error"
    elif p["body"] is None:
        reason = "null_body"
    elif not ok:
        reason = "not_json"
    elif not isinstance(doc, list):
        reason = "not_array"
    elif not all(isinstance(e, dict) for e in doc):
        reason = "bad_element"
    else:
        reason = None
    return dict(p, doc=doc if n is not None else None, n=n, reason=reason)


def runs(pages):
    by_run = defaultdict(list)
    for p in pages:
        by_run[(p["feed_id"], p["run_date"])].append(p)
    out = {}
    for key, rows in by_run.items():
        eff = {}
        for p in sorted(rows, key=lambda r: (r["fetched_at"], r["page_id"])):
            eff[p["page"]] = classify(p)
        end = min((pg for pg, p in eff.items() if p["n"] == 0), default=None)
        below = {pg: p for pg, p in eff.items() if end is None or pg < end}
        good = end is not None and all(pg in eff and eff[pg]["reason"] is None for pg in range(1, end))
        out[key] = dict(rows=rows, eff=eff, end=end, below=below, good=good)
    return out


def records(pages):
    out = []
    for (feed, rd), r in runs(pages).items():
        if not r["good"]:
            continue
        for pg in range(1, r["end"]):
            for pos, e in enumerate(r["eff"][pg]["doc"]):
                rid = e.get("id")
                rid = None if rid is None else (rid if isinstance(rid, str) else json.dumps(rid))
                out.append((feed, rd, pg, pos, e, rid))
    return out
