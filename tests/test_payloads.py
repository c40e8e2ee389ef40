"""Payload decoding: Spark expressions against the plain-Python rules."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import payloads as P
from tests import payload_model as M

# Hand-made payloads covering each rule, including broken ones made up for the test.
TRADE_CASES = [
    (b'{"ticker":"a","qty":{"value":10}}', (True, "a", True, 10)),
    (b'{"ticker":"A{B","qty":{"value":7.9}}', (True, "A{B", True, 7)),
    (b'{"qty":{"value":1e3},"ticker":"}\\"{"}', (True, '}"{', True, 1000)),
    (None, (False, None, False, None)),
    (b"", (False, None, False, None)),
    (b"nope", (False, None, False, None)),
    (b"null", (False, None, False, None)),
    (b"{}", (True, None, False, None)),
    (b'{"ticker":"a"}', (True, "a", False, None)),
    (b'{"ticker":"a","qty":{}}', (True, "a", True, None)),
    (b'{"ticker":"a","qty":null}', (True, "a", False, None)),
    (b'{"ticker":"a","qty":{"value":null}}', (True, "a", True, None)),
    (b'{"qty":{"value":3}}', (True, None, True, 3)),
    (b'{"ticker":"a","qty":{"value":1},"x":1}', (False, None, False, None)),
    (b'{"ticker":"a","qty":{"value":1,"x":1}}', (False, None, False, None)),
    (b'{"ticker":"a","qty":{"value":"7"}}', (True, "a", True, 7)),
    (b'{"ticker":"a","qty":{"value":"-7"}}', (True, "a", True, -7)),
    (b'{"ticker":"a","qty":{"value":"7.9"}}', (False, None, False, None)),
    (b'{"ticker":"a","qty":{"value":7.9}}', (True, "a", True, 7)),
    (b'{"ticker":"a","qty":{"value":-7.9}}', (True, "a", True, -7)),
    (b'{"ticker":"a","qty":{"value":1e3}}', (True, "a", True, 1000)),
    (b'{"ticker":"a","qty":{"value":true}}', (False, None, False, None)),
    (b'{"ticker":"a","qty":{"value":9223372036854775808}}', (False, None, False, None)),
    (b'{"ticker":"a","qty":{"value":-9223372036854775808}}', (True, "a", True, -9223372036854775808)),
    (b'{"ticker":"a","qty":{"value":9007199254740993}}', (True, "a", True, 9007199254740993)),
    (b'{"ticker":"a","qty":7}', (True, "a", True, 7)),
    (b'{"ticker":"a","qty":"7"}', (False, None, False, None)),
    (b'{"ticker":"a","qty":[1]}', (False, None, False, None)),
    (b'{"ticker":5,"qty":{"value":1}}', (True, "5", True, 1)),
    (b'{"ticker":true,"qty":{"value":1}}', (True, "true", True, 1)),
    (b'{"ticker":{"z":1},"qty":{"value":1}}', (False, None, False, None)),
    (b'{"ticker":["a"],"qty":{"value":1}}', (False, None, False, None)),
    (b"{'ticker':'a','qty':{'value':1}}", (False, None, False, None)),
    (b'[{"ticker":"a","qty":{"value":1}}]', (False, None, False, None)),
    (b'{"ticker":"a","qty":{"value":1}} junk', (True, "a", True, 1)),
    (b'{"ticker":"a","qty":{"value":1}}\n#retry=3', (True, "a", True, 1)),
    (b'{"ticker":"a","ticker":"b","qty":{"value":1}}', (True, "b", True, 1)),
    (b'{"ticker":"\\u00e9\\"x","qty":{"value":1}}', (True, 'é"x', True, 1)),
    (b'{"ticker":"AB\xff\xfe","qty":{"value":1}}', (False, None, False, None)),
    (b'{"ticker":"a","qty":{"value":01}}', (False, None, False, None)),
    (b'{"tick', (False, None, False, None)),
    (b' {"ticker": "a", "qty": {"value": 2}}', (True, "a", True, 2)),
]

COMMAND_CASES = [
    (b'{"ticker":"XQZV"}', (True, "XQZV")),
    (b'"XQZV"', (True, "XQZV")),
    (b"{}", (True, None)),
    (b'{"ticker":null}', (True, None)),
    (b'{"ticker":10044}', (True, "10044")),
    (b'{"ticker":"a","client":"c-1"}', (False, None)),
    (b'{"ticker":"a"} ;', (True, "a")),
    (b'{"ticker":["a"]}', (False, None)),
    (b"{'ticker':'a'}", (False, None)),
    (b"[]", (False, None)),
    (b"null", (False, None)),
    (b"12", (False, None)),
    (b"", (False, None)),
    (None, (False, None)),
    (b'{"ticker":"JWKQ\xc3"}', (False, None)),
    (b'{ "ticker" : " XQZV" }', (True, " XQZV")),
]


def _decode_trades(spark, payloads):
    df = spark.createDataFrame([(p,) for p in payloads], "value binary")
    rows = P.with_decoded_trade(df, "value", "d").collect()
    return {r.value if r.value is None else bytes(r.value):
            (r.d.readable, r.d.ticker, r.d.has_qty, r.d.qty) for r in rows}


def _decode_commands(spark, payloads):
    df = spark.createDataFrame([(p,) for p in payloads], "value binary")
    rows = P.with_decoded_command(df, "value", "d").collect()
    return {r.value if r.value is None else bytes(r.value): (r.d.readable, r.d.ticker) for r in rows}


def test_model_matches_hand_cases():
    for payload, expected in TRADE_CASES:
        assert M.decode_trade(payload) == expected, payload
    for payload, expected in COMMAND_CASES:
        assert M.decode_command(payload) == expected, payload


def test_trade_hand_cases(spark):
    got = _decode_trades(spark, [p for p, _ in TRADE_CASES])
    for payload, expected in TRADE_CASES:
        assert got[payload] == expected, payload


def test_command_hand_cases(spark):
    got = _decode_commands(spark, [p for p, _ in COMMAND_CASES])
    for payload, expected in COMMAND_CASES:
        assert got[payload] == expected, payload


def _distinct_values(spark, folders, table):
    df = None
    for folder in folders:
        part = spark.read.parquet(os.path.join(folder, f"{table}.parquet")).select("value")
        df = part if df is None else df.unionByName(part)
    return [r.value if r.value is None else bytes(r.value) for r in df.distinct().collect()]


@pytest.mark.parametrize("table", ["bought_log", "sold_log"])
def test_trade_payloads_in_data(spark, odd_dir, sf_mid, table):
    payloads = _distinct_values(spark, [odd_dir, sf_mid], table)
    got = _decode_trades(spark, payloads)
    bad = [(p, got[p], M.decode_trade(p)) for p in payloads if got[p] != M.decode_trade(p)]
    assert not bad, bad[:5]


def test_command_payloads_in_data(spark, odd_dir, sf_mid):
    payloads = _distinct_values(spark, [odd_dir, sf_mid], "command_log")
    got = _decode_commands(spark, payloads)
    bad = [(p, got[p], M.decode_command(p)) for p in payloads if got[p] != M.decode_command(p)]
    assert not bad, bad[:5]


def test_encoders_round_trip(spark):
    tickers = ["a", None, 'q"uote\\back', "tab\there", "é中", " XQZV", ""]
    df = spark.createDataFrame([(t,) for t in tickers], "ticker string")
    keyed = df.select("ticker", P.encode_key(F.col("ticker")).alias("k"))
    rows = P.with_decoded_command(keyed.withColumn("kb", F.col("k").cast("binary")), "kb", "back").collect()
    for r in rows:
        assert r.back.readable and r.back.ticker == r.ticker
        if r.ticker is None:
            assert r.k == '{"ticker":null}'
    assert df.select(P.encode_key(F.lit("é"))).first()[0] == '{"ticker":"é"}'
    vals = spark.createDataFrame([(5,), (None,), (-9223372036854775808,)], "v bigint")
    assert [r[0] for r in vals.select(P.encode_quantity(F.col("v"))).collect()] == [
        '{"value":5}', '{"value":null}', '{"value":-9223372036854775808}']


def test_canonical_trade_encoding(spark):
    df = spark.createDataFrame([("a", True, 7), (None, False, None), ("b", True, None)],
                               "ticker string, has_qty boolean, qty bigint")
    out = [r[0] for r in df.select(P.encode_trade(F.col("ticker"), F.col("has_qty"), F.col("qty"))).collect()]
    assert out == ['{"ticker":"a","qty":{"value":7}}', '{"ticker":null,"qty":null}',
                   '{"ticker":"b","qty":{"value":null}}']


def test_utf8_text_replaces_maximal_subparts(spark):
    samples = [b"ok", b"", None, b"AB\xff\xfe", b"JWKQ\xc3", b"\xe2\x82", b"\xf0\x9f\x98", b"a\xed\xa0\x80b",
               b"\xc0\xaf", b"\xf4\x90\x80\x80z"]
    df = spark.createDataFrame([(s,) for s in samples], "b binary")
    got = [r[0] for r in df.select(P.utf8_text(F.col("b"))).collect()]
    want = [None if s is None else s.decode("utf-8", "replace") for s in samples]
    assert got == want


@pytest.mark.parametrize("value, qty", [
    ('""', None), ('"null"', None), ('" null "', None), ('"  "', None), ("7.9999999999999999999", 7), ("-7.9999999999999999999", -7),
    ("79999999999999999999e-19", 7), ("0.00012345e5", 12), ("0e99999", 0), ("1e-5", 0), ("-9.223372036854775808e18", -2**63)])
def test_odd_quantities(spark, value, qty):
    payload = '{"ticker":"a","qty":{"value":%s}}' % value
    got = P.with_decoded_trade(spark.createDataFrame([(payload.encode(),)], "value binary")).first().decoded
    assert tuple(got) == (True, "a", True, qty) == M.decode_trade(payload.encode())


def test_blanks_between_parts_need_no_parser(spark):
    # Payloads made up for the test.
    spaced = [b'{"ticker": "A B", "qty": {"value": -12}}', b' { "ticker" : "A" ,\t"qty":{"value":3} }\n', b'{ "ticker" : "A" }']
    frame = spark.createDataFrame([(bytearray(x),) for x in spaced], "value binary")
    forms = {bytes(r[0]) for r in frame.select(P.usual_form(F.col("value"))).collect()}
    assert forms == {b'{"ticker":"","qty":{"value":0}}', b'{"ticker":""}'}
    trades = P.with_decoded_trade(frame, "value", "d").select("d.*").collect()
    assert [tuple(r) for r in trades] == [(True, "A B", True, -12), (True, "A", True, 3), (True, "A", False, None)]
    assert P.with_decoded_command(frame, "value", "d").select("d.*").collect()[2] == (True, "A")
