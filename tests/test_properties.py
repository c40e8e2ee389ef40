"""Properties of the balance scan on random logs, against a brute-force walk."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.operators import positions as POS
from ledgerline.operators import trades as T

EPOCH = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

events = st.lists(
    st.tuples(st.sampled_from(["a", "b", None, "A"]),      # ticker
              st.integers(0, 400),                          # seconds: many ties
              st.sampled_from([0, 1, 2]),                   # kind
              st.integers(0, 2),                            # partition
              st.one_of(st.none(), st.integers(-50, 50))),  # quantity
    min_size=1, max_size=60)


def _walk(log):
    """Changelog balances and answers by walking the log in event order."""
    balance, changelog, answers = {}, {}, {}
    for i, (ticker, sec, kind, part, qty) in sorted(
            enumerate(log), key=lambda e: (e[1][1], e[1][2], e[1][3], e[0])):
        if kind == 2:
            if ticker in balance:
                answers[i] = balance[ticker]
        elif qty is not None:
            balance[ticker] = balance.get(ticker, 0) + qty
            changelog[i] = balance[ticker]
    return changelog, answers, balance


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(log=events, bucket_seconds=st.sampled_from([1, 7, 60, 3600]))
def test_scan_matches_walk(spark, log, bucket_seconds):
    rows = [("t", part, i, EPOCH + dt.timedelta(seconds=sec), kind, ticker, qty is not None, qty)
            for i, (ticker, sec, kind, part, qty) in enumerate(log)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, ts timestamp, "
                                     "kind int, ticker string, has_qty boolean, qty bigint")
    deltas = T.countable_deltas(df.where(F.col("kind") < 2))
    requests = df.where(F.col("kind") == 2).select(*T.POSITION, "ticker")
    changelog, answers, balance = _walk(log)
    got_changelog = {r.offset: r.balance for r in
                     POS.wallet_changelog(deltas, bucket_seconds=bucket_seconds).collect()}
    got_answers = {r.offset: r.balance for r in
                   POS.portfolio_lookup(deltas, requests, bucket_seconds=bucket_seconds).collect()}
    assert got_changelog == changelog
    assert got_answers == answers
    # The last changelog row per instrument carries its balance.
    assert {r.ticker: r.balance for r in POS.wallet_balances(deltas).collect()} == balance


def test_invalid_records_can_stop_the_job(spark):
    rows = [("topic-sold", 0, 1, EPOCH, 1, True, "a", True, 5),
            ("topic-sold", 0, 2, EPOCH, 1, True, "a", False, None)]
    sales = spark.createDataFrame(rows, "topic string, partition int, offset bigint, ts timestamp, "
                                        "kind int, readable boolean, ticker string, has_qty boolean, qty bigint")
    assert T.sold_deltas(sales).count() == 1
    with pytest.raises(Exception, match="invalid sale at topic-sold/0@2"):
        T.sold_deltas(sales, on_invalid="fail").collect()
