"""Streaming jobs: equal to batch, safe across restarts, repeated deliveries and replays."""

import os
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ledgerline.operators import trades as T
from ledgerline.plans import queries as Q
from ledgerline.plans import streams as ST
from ledgerline.plans.tables import Inputs
from ledgerline.streaming import service as S

EXPORTS = ["bought_log", "sold_log", "command_log", "wallet_store"]


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def _slices(src_folder, dst, cuts, upto, duplicate_first=False):
    """Copy each export into a folder of files cut at the given times.

    File i holds records stamped before cuts[i]; files get rising
    modification times so a stream reads them in order.
    """
    for name in EXPORTS:
        table = pq.read_table(os.path.join(src_folder, f"{name}.parquet"))
        folder = os.path.join(dst, f"{name}.parquet")
        os.makedirs(folder, exist_ok=True)
        if name == "wallet_store":
            pq.write_table(table, os.path.join(folder, "part-00000.parquet"))
            continue
        bounds = [None] + cuts + [None]
        for i in range(min(upto, len(bounds) - 1)):
            lo, hi = bounds[i], bounds[i + 1]
            keep = [True] * table.num_rows
            if lo is not None:
                keep = pc.and_(keep, pc.greater_equal(table["timestamp"], pa.scalar(lo, table["timestamp"].type)))
            if hi is not None:
                keep = pc.and_(keep, pc.less(table["timestamp"], pa.scalar(hi, table["timestamp"].type)))
            part = table.filter(keep)
            path = os.path.join(folder, f"part-{i:05d}.parquet")
            pq.write_table(part, path)
            os.utime(path, (1_000_000 + i * 10, 1_000_000 + i * 10))
            if duplicate_first and i == 0:
                copy = os.path.join(folder, f"part-{i:05d}-again.parquet")
                pq.write_table(part, copy)
                os.utime(copy, (1_000_001, 1_000_001))


@pytest.fixture(scope="module")
def cuts():
    import datetime as dt
    utc = dt.timezone.utc
    return [dt.datetime(2026, 3, 10, tzinfo=utc), dt.datetime(2026, 3, 19, tzinfo=utc)]


def test_stream_equals_batch(spark, sf_small, scratch_dir):
    got = ST.position_keeping_stream(spark, sf_small, os.path.join(scratch_dir, "s"))
    want = Q.position_keeping_job(spark, sf_small, os.path.join(scratch_dir, "b"))
    assert rows(got) == rows(want)


@pytest.mark.parametrize("engine", ["tables", "state_store"])
def test_restart_in_slices_equals_batch(spark, sf_small, scratch_dir, cuts, engine):
    src = os.path.join(scratch_dir, "src")
    _slices(sf_small, src, cuts, upto=2)
    out, chk = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "chk")
    opts = {"maxFilesPerTrigger": "1"}
    S.run_service(spark, src, out, chk, options=opts, engine=engine).awaitTermination()
    first = S.read_outputs(spark, out).count()
    _slices(sf_small, src, cuts, upto=3)
    S.run_service(spark, src, out, chk, options=opts, engine=engine).awaitTermination()
    got = rows(S.read_outputs(spark, out))
    want = rows(Q.position_keeping_job(spark, sf_small, os.path.join(scratch_dir, "b")))
    assert first < sum(want.values())
    assert got == want
    # Running again with nothing new changes nothing.
    S.run_service(spark, src, out, chk, options=opts, engine=engine).awaitTermination()
    assert rows(S.read_outputs(spark, out)) == want


def test_repeated_delivery_counts_once(spark, sf_small, scratch_dir, cuts):
    src = os.path.join(scratch_dir, "dup")
    _slices(sf_small, src, cuts, upto=3, duplicate_first=True)
    got = ST.stream_delta_topic(spark, src, os.path.join(scratch_dir, "d"))
    assert rows(got) == rows(Q.merge_deltas(spark, sf_small))
    table = ST.stream_wallet_table(spark, src, os.path.join(scratch_dir, "t"))
    assert rows(table) == rows(Q.wallet_balances(spark, sf_small))


@pytest.mark.parametrize("engine", ["tables", "state_store"])
def test_balance_laws_for_any_arrival(spark, sf_small, scratch_dir, cuts, engine):
    """The latest slice arrives first: the laws of the service still hold."""
    src = os.path.join(scratch_dir, "late")
    _slices(sf_small, src, cuts, upto=3)
    for name in EXPORTS[:3]:
        folder = os.path.join(src, f"{name}.parquet")
        os.utime(os.path.join(folder, "part-00002.parquet"), (999_000, 999_000))
    out = os.path.join(scratch_dir, "w")
    S.run_balances(spark, src, os.path.join(out, "out"), os.path.join(out, "checkpoint"),
                   max_files_per_trigger=1, engine=engine)
    got = S.read_balance_rows(spark, os.path.join(out, "out"))
    wallet = got.where("output = 'wallet'")
    assert wallet.count() == Q.wallet_changelog(spark, sf_small).count()
    # The last wallet row per instrument, in batch and then event order, holds its balance.
    written = spark.read.parquet(os.path.join(out, "out")).where("output = 'wallet'").collect()
    kinds = {"topic-bought": 0, "topic-sold": 1}
    last = {}
    for r in written:
        key = (r.batch, r.ts, kinds[r.topic], r.partition, r.offset)
        if r.ticker not in last or key > last[r.ticker][0]:
            last[r.ticker] = (key, r.balance)
    balances = {r.ticker: r.balance for r in Q.wallet_balances(spark, sf_small).collect()}
    assert {t: b for t, (_, b) in last.items()} == balances
    answered = got.where("output = 'portfolio'")
    assert answered.count() == answered.select("partition", "offset").distinct().count()


def test_replayed_batch_writes_once(spark, sf_small, scratch_dir):
    ins = Q.Inputs(spark, sf_small)
    emitted = Q.POS.portfolio_lookup(ins.deltas(), ins.valid_requests())
    batch = emitted.selectExpr("'portfolio' AS output", "topic", "partition", "offset", "ts",
                               "2 AS kind", "ticker", "CAST(NULL AS BOOLEAN) AS has_qty",
                               "CAST(NULL AS BIGINT) AS qty", "balance")
    out = os.path.join(scratch_dir, "replay")
    write = S._publisher(out)
    write(batch, 7)
    write(batch, 7)
    assert S.read_outputs(spark, out).count() == emitted.count()


@pytest.mark.parametrize("engine", ["tables", "state_store"])
def test_resume_from_store_equals_batch(spark, sf_small, scratch_dir, engine):
    from ledgerline.operators.store import restore_wallet_state
    opening = restore_wallet_state(Q.Inputs(spark, sf_small).export("store"))
    out = os.path.join(scratch_dir, "r")
    S.run_balances(spark, sf_small, os.path.join(out, "out"), os.path.join(out, "checkpoint"),
                   opening=opening, engine=engine)
    got = S.read_balance_rows(spark, os.path.join(out, "out"))
    wallet = {(r.topic, r.partition, r.offset): r.balance for r in got.where("output = 'wallet'").collect()}
    want = {(r.topic, r.partition, r.offset): r.balance
            for r in Q.resume_wallet_changelog(spark, sf_small).collect()}
    assert wallet == want
    answers = {(r.partition, r.offset): r.balance for r in got.where("output = 'portfolio'").collect()}
    assert answers == {(r.partition, r.offset): r.balance
                       for r in Q.resume_portfolio_answers(spark, sf_small).collect()}


def test_command_line_service_drains_and_resumes(spark, sf_small, scratch_dir):
    from ledgerline.__main__ import main
    from ledgerline.plans.tables import output_folder

    topics = os.path.join(output_folder(spark, "service", sf_small), "topics")
    spark.conf.set("spark.ledgerline.availableNow", "true")
    try:
        assert main([sf_small]) == 0
        first = S.read_outputs(spark, topics).count()
        assert main([sf_small]) == 0
        again = S.read_outputs(spark, topics).count()
    finally:
        spark.conf.unset("spark.ledgerline.availableNow")
    assert first == again == Q.position_keeping_job(spark, sf_small, os.path.join(scratch_dir, "b")).count()
    assert main([]) == 2


def test_micro_batch_is_read_once(spark, sf_small, capsys):
    ins = Inputs(spark, sf_small)
    records = ins.purchases.unionByName(ins.sales).unionByName(ins.requests, allowMissingColumns=True).persist()
    events = T.service_events(records)
    events.explain()
    assert capsys.readouterr().out.count("InMemoryTableScan") == 1
    want = ins.merged_deltas().unionByName(ins.valid_requests(), allowMissingColumns=True)
    assert rows(events) == rows(want)
    records.unpersist()
