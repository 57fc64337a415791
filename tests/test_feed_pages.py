"""Feed-run rules in Spark against the plain-Python statement of them."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict

import pytest

from brewlake.sources import feed_pages as fp
from tests import feed_reference as ref
from tests.test_jsontext import parses


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "odd"])
def folder(request):
    from tests.conftest import data_root

    return os.path.join(data_root(), request.param)


def test_records_match(spark, folder):
    pages = fp.read_pages(spark, folder)
    got = Counter((r.feed_id, r.run_date, r.page, r.pos, json.dumps(json.loads(r.record), sort_keys=True), r.id)
                  for r in fp.records(pages).collect())
    want = Counter((f, d, p, pos, json.dumps(e, sort_keys=True), i) for f, d, p, pos, e, i in ref.records(ref.load(folder)))
    assert got == want


def test_quarantine_match(spark, folder):
    got = Counter(tuple(r) for r in fp.quarantine(fp.read_pages(spark, folder)).collect())
    want = Counter()
    for (feed, rd), r in ref.runs(ref.load(folder)).items():
        for pg, p in r["below"].items():
            if p["reason"]:
                want[(p["page_id"], feed, rd, pg, p["http_status"], p["reason"])] += 1
        if r["end"] is None:
            want[(None, feed, rd, None, None, "no_end")] += 1
        top = r["end"] - 1 if r["end"] is not None else max(r["eff"])
        for pg in range(1, top + 1):
            if pg not in r["eff"]:
                want[(None, feed, rd, pg, None, "missing_page")] += 1
    assert got == want


def test_run_stats_match(spark, folder):
    feeds = {r.feed_id: r.per_page for r in spark.read.parquet(f"{folder}/feeds.parquet").collect()}
    got = {(r.feed_id, r.run_date): r for r in fp.run_page_stats(fp.read_pages(spark, folder), spark.read.parquet(f"{folder}/feeds.parquet")).collect()}
    runs = ref.runs(ref.load(folder))
    assert set(got) == set(runs)
    for key, r in runs.items():
        g = got[key]
        counts = Counter(p["page"] for p in r["rows"])
        last = r["end"] - 1 if r["end"] is not None else max(r["eff"])
        assert g.requests == len(r["rows"])
        assert g.retried_pages == sum(1 for v in counts.values() if v > 1)
        assert g.end_page == r["end"]
        assert g.records == sum(p["n"] or 0 for p in r["below"].values())
        assert g.short_pages == sum(1 for pg, p in r["below"].items() if p["n"] is not None and p["n"] < feeds[key[0]] and pg != last)
        assert g.good == r["good"]


def test_after_empty_and_retries(spark, folder):
    pages = ref.load(folder)
    runs = ref.runs(pages)
    want = Counter()
    for p in pages:
        end = runs[(p["feed_id"], p["run_date"])]["end"]
        if end is not None and p["page"] > end:
            c = ref.classify(p)
            want[(p["page_id"], p["feed_id"], p["run_date"], p["page"], p["http_status"], c["n"])] += 1
    got = Counter(tuple(r) for r in fp.pages_after_empty(fp.read_pages(spark, folder)).collect())
    assert got == want
    groups = defaultdict(list)
    for p in pages:
        groups[(p["feed_id"], p["run_date"], p["page"])].append(p)
    want_r = {}
    for k, rows in groups.items():
        if len(rows) > 1:
            last = max(rows, key=lambda r: r["fetched_at"])
            want_r[k] = (len(rows), sum(r["http_status"] != 200 for r in rows), last["http_status"], ref.classify(last)["n"] is not None)
    got_r = {(r.feed_id, r.run_date, r.page): (r.attempts, r.failed_attempts, r.final_status, r.final_is_array)
             for r in fp.retried_pages(fp.read_pages(spark, folder)).collect()}
    assert got_r == want_r


def _all_records(pages):
    for p in pages:
        doc, ok = ref.parse(p["body"])
        if ok and isinstance(doc, list):
            for e in doc:
                if isinstance(e, dict):
                    yield p, e


def test_key_reports(spark, folder):
    pages = ref.load(folder)
    unk = defaultdict(lambda: [0, 0, set()])
    kinds = defaultdict(lambda: [0, set()])
    case = defaultdict(lambda: [0, 0])
    for p, e in _all_records(pages):
        rid = e.get("id")
        rid = None if rid is None else (rid if isinstance(rid, str) else json.dumps(rid))
        for k, v in e.items():
            if k not in ref.KNOWN:
                u = unk[(k, p["run_date"])]
                u[0] += 1
                u[1] += v is None
                u[2].add(p["feed_id"])
                if k.lower() in ref.KNOWN:
                    c = case[(k, k.lower())]
                    c[0] += 1
                    c[1] += v is not None and e.get(k.lower()) is None
            else:
                kind = ("boolean" if isinstance(v, bool) else "number" if isinstance(v, (int, float))
                        else "array" if isinstance(v, list) else "object" if isinstance(v, dict) else None)
                if kind:
                    kinds[(k, kind)][0] += 1
                    if rid is not None:
                        kinds[(k, kind)][1].add(rid)
    spages = fp.read_pages(spark, folder)
    assert {(r.key_name, r.run_date): (r.records, r.null_values, r.feeds) for r in fp.unknown_keys(spages).collect()} == {
        k: (v[0], v[1], len(v[2])) for k, v in unk.items()}
    assert {(r.key_name, r.kind): (r.records, r.distinct_ids) for r in fp.non_string_values(spages).collect()} == {
        k: (v[0], len(v[1])) for k, v in kinds.items()}
    assert {(r.key_name, r.known_key): (r.records, r.lost_values) for r in fp.case_variant_keys(spages).collect()} == {
        k: tuple(v) for k, v in case.items()}


def test_snapshot_reports(spark, folder):
    recs = ref.records(ref.load(folder))
    by_date = defaultdict(list)
    for r in recs:
        by_date[r[1]].append(r)
    spages = fp.read_pages(spark, folder)
    got = {r.run_date: tuple(r)[1:] for r in fp.snapshot_counts(fp.records(spages)).collect()}
    want = {}
    for d, rows in by_date.items():
        ids = Counter(r[5] for r in rows if r[5] is not None)
        want[d] = (len({r[0] for r in rows}), len(rows), len(ids), sum(r[5] is None for r in rows),
                   sum(1 for v in ids.values() if v > 1))
    assert got == want
    cov = {(r.run_date, r.key_name): (r.records, r.present, r.non_null) for r in fp.key_coverage(fp.records(spages)).collect()}
    want_c = {}
    for d, rows in by_date.items():
        for k in ref.KNOWN:
            want_c[(d, k)] = (len(rows), sum(k in r[4] for r in rows), sum(r[4].get(k) is not None for r in rows))
    assert cov == want_c


def test_coverage_drift_parses_each_record_once(spark, sf0001):
    assert parses(fp.coverage_drift(fp.read_pages(spark, sf0001))) == 1


def test_key_coverage_parses_each_record_once(spark, sf0001):
    assert parses(fp.key_coverage(fp.records(fp.read_pages(spark, sf0001)))) == 1


def test_case_variants_parse_each_record_once(spark, sf0001):
    assert parses(fp.case_variant_keys(fp.read_pages(spark, sf0001))) == 1


@pytest.mark.parametrize("report", [fp.coverage_drift, fp.records, lambda pages: fp.key_coverage(fp.records(pages))])
def test_each_page_body_is_parsed_once(spark, sf0001, report):
    plan = report(fp.read_pages(spark, sf0001))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(ArrayType") == 1
