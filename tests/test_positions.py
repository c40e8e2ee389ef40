"""Balance operators on a small hand-made log with the awkward cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import positions as POS
from ledgerline.operators import trades as T
from ledgerline.operators.scan import BUCKET

BIG = 9007199254740993  # 2^53 + 1: would come back wrong through a float


def _t(seconds):
    return dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)


# (offset, seconds, kind, ticker, qty); kind 0 buy, 1 sell, 2 request; qty None: no quantity.
LOG = [
    (1, 1, 2, "ala", None),      # request before any trade: no answer
    (2, 2, 0, "ala", 10),
    (3, 3, 2, "ala", None),      # sees 10, not the final balance
    (4, 4, 1, "ala", 3),         # a positive sale adds
    (5, 5, 2, "ala", None),      # sees the sale stamped at the same time
    (6, 5, 1, "ala", -13),       # a negative sale subtracts; balance 0
    (7, 6, 1, "bob", -4),        # negative balance
    (8, 7, 0, "bob", None),      # no quantity: changes nothing
    (9, 8, 2, "bob", None),
    (10, 9, 0, None, 7),         # the null ticker is an instrument
    (11, 10, 2, None, None),
    (12, 11, 2, "ALA", None),    # tickers are case-sensitive
    (13, 12, 0, "ala", 0),       # unchanged balance is still published
    (14, 13, 0, "ala", 10),
    (15, 13, 0, "ala", 10),      # same time, duplicate content: both count
    (16, 14, 0, "big", BIG),
    (17, 15, 2, "big", None),
]


@pytest.fixture()
def frames(spark):
    rows = [("t", 0, off, _t(sec), kind, ticker, qty is not None, qty)
            for off, sec, kind, ticker, qty in LOG]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, ts timestamp, "
                                     "kind int, ticker string, has_qty boolean, qty bigint")
    deltas = T.countable_deltas(df.where(F.col("kind") < 2))
    requests = df.where(F.col("kind") == 2).select(*T.POSITION, "ticker")
    return deltas, requests


@pytest.mark.parametrize("bucket_seconds", [1, 2, 60])
def test_changelog_and_answers(frames, bucket_seconds):
    deltas, requests = frames
    changelog = {r.offset: r.balance for r in
                 POS.wallet_changelog(deltas, bucket_seconds=bucket_seconds).collect()}
    assert changelog == {2: 10, 4: 13, 6: 0, 7: -4, 10: 7, 13: 0, 14: 10, 15: 20, 16: BIG}
    answers = {r.offset: r.balance for r in
               POS.portfolio_lookup(deltas, requests, bucket_seconds=bucket_seconds).collect()}
    assert answers == {3: 10, 5: 0, 9: -4, 11: 7, 17: BIG}
    unanswered = {r.offset: r.never_traded for r in
                  POS.unanswered_requests(deltas, requests, bucket_seconds=bucket_seconds).collect()}
    assert unanswered == {1: False, 12: True}


def test_wallet_and_opening(spark, frames):
    deltas, requests = frames
    assert {r.ticker: r.balance for r in POS.wallet_balances(deltas).collect()} == {
        "ala": 20, "bob": -4, None: 7, "big": BIG}
    opening = spark.createDataFrame([("ALA", 5), ("ala", 1), (None, None)], "ticker string, balance bigint")
    answers = {r.offset: r.balance for r in POS.portfolio_lookup(deltas, requests, opening=opening).collect()}
    assert answers == {1: 1, 3: 11, 5: 1, 9: -4, 11: 7, 12: 5, 17: BIG}
    changelog = {r.offset: r.balance for r in POS.wallet_changelog(deltas, opening=opening).collect()}
    assert changelog[2] == 11 and changelog[15] == 21 and changelog[10] == 7


def test_overflow_is_an_error(spark):
    rows = [("t", 0, i, _t(i), 0, "x", True, (1 << 62)) for i in range(3)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, ts timestamp, "
                                     "kind int, ticker string, has_qty boolean, qty bigint")
    with pytest.raises(Exception, match="(?i)overflow"):
        POS.wallet_balances(T.countable_deltas(df)).collect()


def test_end_of_day(frames):
    deltas, _ = frames
    rows = {(r.ticker, r.day): (r.deltas, r.day_change, r.closing)
            for r in POS.end_of_day_wallet(deltas).collect()}
    day = dt.date(2026, 3, 2)
    assert rows == {("ala", day): (6, 20, 20), ("bob", day): (1, -4, -4), (None, day): (1, 7, 7),
                    ("big", day): (1, BIG, BIG)}


def test_a_quiet_instrument_has_few_buckets(spark):
    """An instrument that trades once a minute is not cut into a bucket per trade."""
    rows = [("t", 0, i, _t(60 * i), 0, "ala", 1) for i in range(120)]
    deltas = spark.createDataFrame(rows, "topic string, partition int, offset bigint, ts timestamp, kind int, ticker string, qty bigint")
    log = POS.wallet_changelog(deltas, keep_buckets=True)
    assert log.select(BUCKET).distinct().count() == 2
    assert [r.balance for r in log.orderBy("offset").collect()] == list(range(1, 121))


def test_buckets_are_summed_before_they_are_shuffled(frames, capsys):
    """Only the rows themselves are dealt out; with copies to drop, the sums have to follow there."""
    POS.wallet_changelog(frames[0]).explain()
    assert capsys.readouterr().out.count("REPARTITION_BY_COL") == 1
