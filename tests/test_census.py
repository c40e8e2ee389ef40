"""The census of payload forms, against one record at a time."""

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from ledgerline.operators.census import field_types, payload_schema_census
from ledgerline.plans import queries as Q
from ledgerline.sources.topics import ENVELOPE_SCHEMA

TRADE = {"": "object", "/ticker": "string", "/qty": "object", "/qty/value": "integer"}
BAD = {"": "unreadable"}

# Payloads made up for the test.
CASES = [
    (b'{"ticker":"A","qty":{"value":7}}', TRADE), (b'{"ticker":"A","qty":{"value":-7}} more', TRADE),
    (b' \r\n{"qty" : {"value": 123456789012345678901234567890}, "ticker": "\\u0041"}}', TRADE),
    (b'{"ticker":"A"}', {"": "object", "/ticker": "string"}), (b"{}", {"": "object"}), (b"[{\"a\":1}]", {"": "array"}),
    (b'{"qty":7.0,"a":1e3,"b":null,"c":true,"d":[]}', {"": "object", "/qty": "number", "/a": "number", "/b": "null", "/c": "boolean", "/d": "array"}),
    (b'{"a":{"b":1},"a":2}', {"": "object", "/a": "integer"}), (b'{"a/b":{"~":1},"":0}', {"": "object", "/a~1b": "object", "/a~1b/~0": "integer", "/": "integer"}),
    (b'"XQZV"tail', {"": "string"}), (b"7 tail", {"": "integer"}), (b"-0.5", {"": "number"}), (b"null\n", {"": "null"}), (b"true", {"": "boolean"}),
    (b'{"\\ud800":1}', {"": "object", "/�": "integer"}), (b"9" * 5000, {"": "integer"}),
    *[(bad, BAD) for bad in (None, b"", b"  ", b"7x", b"07", b"1.", b"-", b"nullx", b"true,", b"{'a':1}", b'{"a":1', b'{"a":01}', b'{"a":NaN}', b"Infinity",
                             b'"a\nb"', b'"\\x"', b'{"a":1,}', b"\xff", b'{"ticker":"A"}\xff', b"\x0b7", b"\xc2\xa07", b'{"a":' * 200_000)],
]


@pytest.mark.parametrize("payload, types", CASES, ids=range(len(CASES)))
def test_types_of_a_payload(payload, types):
    assert field_types(payload) == types


def envelope(spark, payloads):
    at = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(None, p, "t", 0, i, at + dt.timedelta(seconds=i), 0) for i, p in enumerate(payloads)], ENVELOPE_SCHEMA)


def counted(df):
    rows = df.selectExpr("topic", "path", "type", "records", "double(first_ts) AS f", "double(last_ts) AS l").collect()
    found = {tuple(r[:3]): tuple(r[3:]) for r in rows}
    assert len(found) == len(rows)
    return found


def tally(records):
    """Count records one by one: (topic, seconds, types at each path)."""
    out = defaultdict(lambda: [0, float("inf"), float("-inf")])
    for topic, at, types in records:
        for path, kind in types.items():
            entry = out[(topic, path, kind)]
            entry[:] = entry[0] + 1, min(entry[1], at), max(entry[2], at)
    return {key: tuple(entry) for key, entry in out.items()}


def test_payloads_through_spark(spark):
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc).timestamp()
    df = envelope(spark, [p for p, _ in CASES])
    expected = tally(("t", start + i, types) for i, (_, types) in enumerate(CASES))
    assert counted(payload_schema_census(df.union(df))) == expected
    assert payload_schema_census(df.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_census_of_the_topics(spark, data_root, name):
    rows = {}
    for log in ("bought_log", "sold_log", "command_log"):
        for r in pq.read_table(f"{data_root}/{name}/{log}.parquet").to_pylist():
            rows[(r["topic"], r["partition"], r["offset"])] = (r["topic"], r["timestamp"].timestamp(), field_types(r["value"]))
    got = counted(Q.payload_schema_census(spark, f"{data_root}/{name}"))
    assert got == tally(rows.values())
    assert sum(n for (_, path, _), (n, _, _) in got.items() if path == "") == len(rows)
