"""Payload decoding against Python's JSON parser, on made-up payloads and the tables."""

from __future__ import annotations

import datetime as dt
import json

import duckdb
import pytest
from pyspark.sql import functions as F
from logtide.sources.payloads import decode_user

NATS = {"FR", "DE", "ES", "IT", "GB", "US", "BE"}
INT64 = (-(2**63), 2**63 - 1)


def _reject(_):
    raise ValueError("not JSON")


def _object(raw):
    if raw is None:
        return None
    try:
        obj = json.loads(bytes(raw).decode("utf-8"), parse_constant=_reject)
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def _is_int(x):
    return isinstance(x, int) and not isinstance(x, bool) and INT64[0] <= x <= INT64[1]


def model_decode(raw):
    """(status, fields) of one payload, by the decoding rules."""
    if raw is None:
        return "tombstone", (None,) * 5
    o = _object(raw)
    if o is None:
        return "corrupt", (None,) * 5
    ok = (
        (o.get("id") is None or _is_int(o["id"]))
        and (o.get("birthDate") is None or _is_int(o["birthDate"]))
        and all(o.get(f) is None or isinstance(o[f], str) for f in ("firstName", "lastName"))
        and (o.get("nationality") is None or o["nationality"] in NATS)
    )
    if not ok:
        return "corrupt", (None,) * 5
    bd = o.get("birthDate")
    bd = None if bd is None else dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=bd)
    return "ok", (o.get("id"), o.get("firstName"), o.get("lastName"), o.get("nationality"), bd)


def model_text(o, field):
    x = o.get(field)
    if x is None or isinstance(x, str):
        return x
    return json.dumps(x, separators=(",", ":"), ensure_ascii=False)


# Made-up payloads covering the decoding rules' edge cases.
ODD = [
    b'{"id": 1, "firstName": "Ann", "lastName": " Lee ", "nationality": "FR", "birthDate": -86400000}',
    b'  {\n "id" : 2 ,\n "firstName" : "\\u00c9va" }\n',
    b'{"id": "3"}',
    b'{"id": 4.0}',
    b'{"id": 99999999999999999999}',
    b'{"id": 9223372036854775807, "birthDate": null}',
    b'{"nationality": "NL"}',
    b'{"nationality": "fr"}',
    b'{"firstName": 7}',
    b'{"birthDate": "1990-01-01"}',
    b'{"extra": {"z": [1, 2]}, "id": 5}',
    b'[{"id": 6}]',
    b'{"id": 7',
    b"",
    b"invalid",
    b'{"id": 8, "firstName": "\xff"}',
    b'{"id": true}',
    b"null",
    None,
]


def test_decode_rules_on_made_up_payloads(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(ODD)], "i int, value binary")
    got = {
        r["i"]: r
        for r in df.select("i", "value", decode_user(F.col("value")).alias("d")).collect()
    }
    for i, raw in enumerate(ODD):
        status, fields = model_decode(raw)
        d = got[i]["d"]
        if raw is None:
            continue
        assert d["ok"] == (status == "ok"), raw
        if status == "ok":
            assert tuple(d["user"]) == fields, raw


def _payload_rows(folder):
    con = duckdb.connect()
    return con.execute(f"""SELECT topic, "partition", "offset", key, value
        FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM '{folder}/user_payloads.parquet')""").fetchall()


def test_text_after_the_first_object_makes_a_payload_corrupt(spark):
    """Made-up payloads around one valid object."""
    from logtide.sources.payloads import json_object

    good = ['{"id": 1}', ' {"id": 1}\n', '{"end": 2}', "{}"]
    bad = ['{"id": 1}{"id": 2}', '{"id": 1} junk }', '{"id": 1},{"id": 2}', '{"id": 1}]', '{"id": 1},"end":1}', "[1]", '{"id": 1', "", "1"]
    rows = spark.createDataFrame([(x.encode(),) for x in good + bad], "raw binary")
    assert [r[0] for r in rows.select(json_object(rows["raw"]).isNotNull()).collect()] == [True] * len(good) + [False] * len(bad)
