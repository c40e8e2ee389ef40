"""Topics on disk: appending, reading streams completely, exact numbers and sums."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.payloads import with_decoded_trade
from ledgerline.operators.positions import wallet_balances, wallet_changelog
from ledgerline.plans import queries as Q
from ledgerline.plans.tables import output_folder
from ledgerline.sources import topics as TP
from ledgerline.sources.versions import newest_version, version_folder
from ledgerline.streaming import service as S

AT = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def records(spark, payloads, topic=TP.TOPIC_BOUGHT, partition=0, first=0):
    rows = [(None, p.encode(), topic, partition, first + i, AT + dt.timedelta(seconds=first + i), 0)
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, TP.ENVELOPE_SCHEMA)


def positions(df):
    return sorted((r.partition, r.offset) for r in df.collect())


def test_a_topic_keeps_every_export_and_adds_nothing_twice(spark, scratch_dir):
    out = os.path.join(scratch_dir, "topic")
    first, second = records(spark, ["a", "b"]), records(spark, ["c"], first=5)
    for df in (first, second, first, second):
        TP.write_topic(df, out)
    assert positions(TP.read_written_topic(spark, out)) == [(0, 0), (0, 1), (0, 5)]


def test_a_new_version_stands_for_the_whole_topic(spark, scratch_dir):
    TP.write_topic_version(records(spark, ["a"], partition=1), scratch_dir)
    version = TP.write_topic_version(records(spark, ["b"]), scratch_dir)
    assert positions(TP.read_written_topic(spark, version)) == [(0, 0)]


def test_streams_read_files_of_any_age(spark, scratch_dir):
    folder, out, checkpoint = (os.path.join(scratch_dir, x) for x in ("in", "out", "checkpoint"))
    for name in ("bought_log", "sold_log", "command_log"):
        records(spark, [], name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    trade = '{"ticker":"a","qty":{"value":%d}}'
    log = os.path.join(folder, "bought_log.parquet")
    records(spark, [trade % 1]).write.mode("append").parquet(log)
    S.run_delta_topic(spark, folder, out, checkpoint)
    known = set(os.listdir(log))
    records(spark, [trade % 2], first=1).write.mode("append").parquet(log)
    for name in set(os.listdir(log)) - known:
        path = os.path.join(log, name)
        os.utime(path, (os.stat(path).st_mtime - 10 * 86400,) * 2)
    S.run_delta_topic(spark, folder, out, checkpoint)
    assert sorted(r.qty for r in spark.read.parquet(out).collect()) == [1, 2]


def test_kafka_reads_start_at_the_first_offset():
    assert TP.kafka_options(None, stream=True) == {"startingOffsets": "earliest"}
    assert TP.kafka_options({"startingOffsets": "latest"}, stream=False) == {
        "startingOffsets": "latest", "endingOffsets": "latest"}


@pytest.mark.parametrize("number", ["1.50", "1e3", "10.0", "-0", "1234567890123456789012345678901234567890"])
def test_numeric_tickers_keep_their_text(spark, number):
    df = records(spark, ['{"ticker": %s, "qty": {"value": 1}} {"ticker": 9}' % number])
    got = with_decoded_trade(df).select("decoded.*").first()
    assert (got.readable, got.ticker, got.qty) == (True, number, 1)


@pytest.mark.parametrize("text, qty", [("9007199254740993e0", 9007199254740993), ("7.9", 7), ("-7.9", -7), ("1e3", 1000)])
def test_quantities_are_exact(spark, text, qty):
    for shape in ('{"value": %s}', "%s"):
        df = records(spark, ['{"ticker": "a", "qty": %s}' % (shape % text)])
        assert with_decoded_trade(df).first().decoded.qty == qty


def deltas(spark, quantities):
    rows = [("t", 0, i, AT + dt.timedelta(minutes=i), 0, "a", q) for i, q in enumerate(quantities)]
    return spark.createDataFrame(
        rows, "topic string, partition int, offset long, ts timestamp, kind int, ticker string, qty long")


@pytest.mark.parametrize("tasks", [1, 4])
def test_only_a_balance_beyond_64_bits_is_an_error(spark, tasks):
    top = 2**63 - 1
    df = deltas(spark, [top, -10, 5, -3]).repartition(tasks)
    assert wallet_balances(df).first().balance == top - 8
    assert [r.balance for r in wallet_changelog(df).orderBy("offset").collect()] == [top, top - 10, top - 5, top - 8]
    with pytest.raises(Exception, match="OVERFLOW|out of range"):
        wallet_balances(deltas(spark, [top, 1]).repartition(tasks)).collect()


def test_stored_wallet_keeps_instruments_of_earlier_runs(spark, sf_small, scratch_dir):
    first = Q.merge_wallet_into_store(spark, sf_small, scratch_dir)
    old = first.withColumn("updated", F.lit(True)).limit(1).withColumn("ticker", F.lit("only in the table"))
    old.write.parquet(os.path.join(scratch_dir, "v=000000000007"))
    again = Q.merge_wallet_into_store(spark, sf_small, scratch_dir)
    assert again.count() == first.count()
    table = spark.read.parquet(newest_version(spark, scratch_dir))
    assert table.where("ticker = 'only in the table'").count() == 1


def test_ingest_of_empty_topics(spark, scratch_dir):
    for name in ("bought_log", "sold_log", "command_log"):
        records(spark, [], name).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    assert Q.ingest_trade_topics(spark, scratch_dir, os.path.join(scratch_dir, "out")).count() == 0


def test_a_remote_source_has_one_home(spark, scratch_dir, monkeypatch):
    home = output_folder(spark, "service", "s3a://bucket/topics")
    monkeypatch.chdir(scratch_dir)
    assert output_folder(spark, "service", "s3a://bucket/topics") == home
