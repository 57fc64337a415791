"""Page bodies and records cut into values without changing how anything is written."""

from __future__ import annotations

import json

from brewlake.functions import jsontext as J
from brewlake.schema import RAW_PAYLOAD_COLUMNS


def parses(df) -> int:
    """How often the plan of ``df`` parses a record."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("from_json(StructField")


def test_numbers_keep_their_spelling(spark):
    body = r"""[ {"id": 7, "latitude": -82.9100, "longitude":0.00001,"phone":1e3, "postal_code" : 01234567890123456789012, "name": "x"} ]"""
    good = body.replace(" 0123", " 123")
    record = r"""{"id":"a \"1\", 2: 3","latitude":-82.9100,"phone":12E+2,"name":"5, 6.00","city":null,"state":true,
        "street":[1.50,{"k":-0.0,"t":"1.0"}],"meta":{"v":2.0},"longitude":123456789012345678901234567890.10}"""
    df = spark.createDataFrame([(body,), (good,), (f"[{record}, 1.0, \"2.0\"]",)], "body string")
    bad, first, second = (r[0] for r in df.select(J.elements("body")).collect())
    assert bad is None  # a leading zero is not valid JSON
    assert json.loads(first[0], parse_float=str, parse_int=str) == json.loads(good, parse_float=str, parse_int=str)[0]
    assert json.loads(second[0], parse_float=str) == json.loads(record, parse_float=str) and second[1:] == ["1.0", "2.0"]
    for text in (record, second[0]):
        row = spark.createDataFrame([(text,)], "r string").select(J.record_fields("r").alias("f"), J.record_id("r").alias("id")).first()
        want = dict.fromkeys(RAW_PAYLOAD_COLUMNS) | {
            "id": 'a "1", 2: 3', "latitude": "-82.9100", "phone": "12E+2", "name": "5, 6.00", "state": "true",
            "street": '[1.50,{"k":-0.0,"t":"1.0"}]', "longitude": "123456789012345678901234567890.10",
        }
        assert row.f.asDict() == want and row.id == want["id"]


def test_invalid_texts_stay_invalid(spark):
    texts = [
        "[01]", "[1.]", "[.5]", "[+1]", "[--1]", "[1 2]", "[1e]", "[{1:2}]", "[-]", "[1a]", '["a 1', '[{"a":"b, 5, c', "[\u0001\u00021]",
        '["\u0001"]', "{}", "[1", "", "[NaN]", "[0x1]",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(J.elements("t")).collect()] == [None] * len(texts)
    assert df.limit(0).select(J.elements("t")).count() == 0
