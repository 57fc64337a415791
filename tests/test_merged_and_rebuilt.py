"""Merged records and the rebuilt history, on hand-worked rows."""

from __future__ import annotations

import datetime as dt
import json

from brewlake.plans import entities, ingest
from brewlake.schema import RAW_COLUMNS, RAW_PAYLOAD_COLUMNS
from brewlake.sources import feed_pages as fp
from brewlake.sources.store import VersionedTable

DAY = [dt.date(2024, 1, d) for d in range(1, 8)]


def brewery(id, name, load, **fields):
    row = dict.fromkeys(RAW_PAYLOAD_COLUMNS) | {"id": id, "name": name, "city": "Troy", "state_province": "Ohio"} | fields
    return tuple(row.values()) + (dt.datetime(2024, 1, load),)


def test_members_fill_the_first_ones_gaps(spark):
    rows = [
        brewery("b", "Old  Mill", 3, phone=" \t", website_url="http://b.test", longitude="n/a", latitude="40.1"),
        brewery("c", "old-mill", 3, phone="", website_url=None, longitude="-84.20", latitude="1e"),
        brewery("a", "OLD MILL!", 2, phone="555", website_url="http://a.test", longitude="-84.10", latitude="40"),
        brewery("d", "Old Mill", 1, phone="444", city="troy ", longitude="1", latitude="2"),
        brewery("e", "Old Mill", 9, city=None), brewery("f", "Old Mill", 9, city="--"), brewery("g", None, 9), brewery(None, "Old Mill", 9),
        brewery("h", "Ünder 9", 1, phone=" "), brewery("i", "ünder-9", 1, longitude="x"),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_PAYLOAD_COLUMNS) + ", ingestion_timestamp timestamp")
    got = {r.id: r for r in entities.merged_directory(df).collect()}
    assert {k: r.merged_ids for k, r in got.items()} == {
        "b": ["a", "b", "c", "d"], "e": ["e"], "f": ["f"], "g": ["g"], "h": ["h", "i"],
    }
    b = got["b"]
    assert (b.name, b.phone, b.website_url, b.longitude, b.latitude) == ("Old  Mill", "555", "http://b.test", "-84.10", "40")
    assert (got["h"].phone, got["h"].longitude) == (" ", None)
    assert entities.merged_directory(df.limit(0)).count() == 0


def test_every_id_is_in_one_record(spark, odd):
    ids = [x for r in entities.merged_directory_job(spark, odd).select("merged_ids").collect() for x in r[0]]
    want = {r.id for r in spark.read.parquet(f"{odd}/raw_breweries.parquet").select("id").distinct().collect()} - {None}
    assert len(ids) == len(set(ids)) and set(ids) == want


def test_last_good_records_stay_in_force(spark, tmp_path):
    record = lambda x: json.dumps([{"id": x, "latitude": "LAT"}]).replace('"LAT"', "1.50")
    runs = {  # (feed, day): bodies of the pages; a made-up feed history
        (1, 0): [record("a"), "[]"], (1, 1): ["<html>", "[]"], (1, 2): ["[]"], (1, 3): [record("b")],
        (2, 1): [record("x"), record("x"), " [ ] "], (2, 4): [record("y"), "[]"],
    }
    pages = [
        (10 * f + 100 * d + n, f, DAY[d], n + 1, dt.datetime(2024, 1, 1), 200, body)
        for (f, d), bodies in runs.items() for n, body in enumerate(bodies)
    ]
    table = VersionedTable(spark, str(tmp_path / "history"))
    for _ in range(2):
        got = ingest.rebuild_history(spark.createDataFrame(pages, fp.PAGE_SCHEMA), table)
        assert sorted((r.run_date, r.feed_id, r.source_run_date, r.page, r.id, r.latitude) for r in got.collect()) == [
            (DAY[0], 1, DAY[0], 1, "a", "1.50"), (DAY[1], 1, DAY[0], 1, "a", "1.50"),
            (DAY[1], 2, DAY[1], 1, "x", "1.50"), (DAY[1], 2, DAY[1], 2, "x", "1.50"),
            (DAY[2], 2, DAY[1], 1, "x", "1.50"), (DAY[2], 2, DAY[1], 2, "x", "1.50"),
            (DAY[3], 2, DAY[1], 1, "x", "1.50"), (DAY[3], 2, DAY[1], 2, "x", "1.50"),
            (DAY[4], 2, DAY[4], 1, "y", "1.50"),
        ]
    assert got.columns == ["run_date", "feed_id", "source_run_date", "page", "pos", *RAW_COLUMNS]
