"""What streams remember, versions on disk, alerts, dead letters and records for a broker."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import publish as PUB
from ledgerline.operators.store import restore_wallet_state
from ledgerline.plans import queries as Q
from ledgerline.plans import streams as ST
from ledgerline.sources import topics as TP
from ledgerline.sources.versions import newest_version
from ledgerline.streaming import service as S
from ledgerline.streaming import state as STATE

from tests.service_model import Service


def ranges(df):
    return sorted((r.partition, r.start, r.end) for r in df.collect())


def records(spark, offsets, partition=0):
    return spark.createDataFrame([("t", partition, o, f"v{o}") for o in offsets], "topic string, partition int, offset long, value string")


def test_seen_records_are_kept_as_ranges(spark, monkeypatch):
    monkeypatch.setattr(STATE, "OFFSETS_PER_BUCKET", 4)
    first = STATE.offset_ranges(records(spark, [*range(0, 11), *range(13, 20), 30]))
    assert ranges(first) == [(0, 0, 10), (0, 13, 19), (0, 30, 30)]
    both = STATE.joined_ranges(first.unionByName(STATE.offset_ranges(records(spark, [11, 12, 29, 40]))))
    assert ranges(both) == [(0, 0, 19), (0, 29, 30), (0, 40, 40)]
    batch = records(spark, [5, 19, 20, 20, 28, 30, 31, 40, 41]).union(records(spark, [5], partition=1))
    fresh = STATE.new_records(batch, both)
    assert sorted((r.partition, r.offset, r.value) for r in fresh.collect()) == [
        (0, 20, "v20"), (0, 28, "v28"), (0, 31, "v31"), (0, 41, "v41"), (1, 5, "v5")]


def test_ranges_are_made_of_few_rows(spark, monkeypatch):
    """Runs across the 64 offsets that share a number, at both of its ends and alone; no row per record is put in order."""
    given, join = [], STATE.joined_ranges
    monkeypatch.setattr(STATE, "joined_ranges", lambda rows: given.append(rows.count()) or join(rows))
    offsets = [*range(0, 1000), 1002, *range(1087, 1089), 1151, 1216]
    assert ranges(STATE.offset_ranges(records(spark, offsets))) == [
        (0, 0, 999), (0, 1002, 1002), (0, 1087, 1088), (0, 1151, 1151), (0, 1216, 1216)]
    assert given[0] <= 22


def test_neighbouring_records_stay_in_one_task(spark):
    batch = records(spark, range(0, 3000)).unionByName(records(spark, range(100, 200))).repartition(4)
    fresh = STATE.new_records(batch, None).withColumn("task", F.spark_partition_id())
    assert fresh.count() == 3000
    assert fresh.select("task").distinct().count() == 1


def test_state_holds_the_latest_balances_in_few_parts(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(STATE, "FULL_EVERY", 3)
    state = STATE.BatchState(scratch_dir, STATE.latest_balances)
    for batch in range(12):
        state.add(spark.createDataFrame([(f"t{batch % 5}", batch), (None, batch)], "ticker string, balance long"), batch)
        if batch == 7:  # replaying a batch gives the state it had before
            assert {r.ticker: r.balance for r in state.before(spark, 7).collect()} == {None: 6, "t0": 5, "t1": 6, "t2": 2, "t3": 3, "t4": 4}
    assert {r.ticker: r.balance for r in state.before(spark).collect()} == {None: 11, "t0": 10, "t1": 11, "t2": 7, "t3": 8, "t4": 9}
    assert len([name for name in os.listdir(scratch_dir) if "=" in name]) <= 6


def test_requests_are_answered_or_reported(spark, data_root, scratch_dir):
    for folder in ("sf0.001", "odd"):
        source = f"{data_root}/{folder}"
        got = ST.stream_unanswered_requests(spark, source, f"{scratch_dir}/{folder}")
        assert {(r.partition, r.offset, r.ticker) for r in got.collect()} == {
            (r["partition"], r["offset"], r["ticker"]) for r in Service(source).replay()[2]}


def test_bad_records_are_diverted_or_stop_the_stream(spark, data_root, scratch_dir):
    source, model = f"{data_root}/odd", Service(f"{data_root}/odd")
    with pytest.raises(Exception, match="invalid record at topic-"):
        S.run_service(spark, source, f"{scratch_dir}/strict", f"{scratch_dir}/ck", on_invalid="fail").awaitTermination()
    assert not os.path.exists(f"{scratch_dir}/strict")
    S.run_service(spark, source, f"{scratch_dir}/strict", f"{scratch_dir}/ck").awaitTermination()
    assert S.read_outputs(spark, f"{scratch_dir}/strict").where("output = 'delta'").count() == len(model.merged)
    got = ST.stream_bad_records(spark, source, f"{scratch_dir}/bad").collect()
    keys = {(r["topic"], r["partition"], r["offset"]): r["key"] for r in model.purchases + model.sales + model.requests}
    want = {place: (reason, not (place[0] == TP.TOPIC_BOUGHT and reason in ("unreadable", "no_qty")), value, keys[place])
            for place, (reason, value) in model.bad().items()}
    assert {(r.topic, r.partition, r.offset): (r.reason, r.fatal, r.value and bytes(r.value), r.key and bytes(r.key)) for r in got} == want
    assert len(got) == len(want)


def test_saved_state_reads_back_after_several_runs(spark, sf_small, scratch_dir):
    want = {r.ticker: r.balance for r in Q.wallet_balances(spark, sf_small).collect()}
    for _ in range(2):
        Q.save_wallet_state(spark, sf_small, f"{scratch_dir}/state")
        restored = restore_wallet_state(TP.read_topic(spark, f"{scratch_dir}/state"))
        assert {r.ticker: r.balance for r in restored.collect()} == want
        compacted = Q.dedupe_topic_files(spark, sf_small, f"{scratch_dir}/compact").count()
        assert TP.read_topic(spark, f"{scratch_dir}/compact").count() == compacted


def test_an_unfinished_version_is_no_obstacle(spark, sf_small, scratch_dir):
    first = Q.merge_wallet_into_store(spark, sf_small, scratch_dir).count()
    os.makedirs(f"{scratch_dir}/v=000000000001")  # as a run leaves it that died while writing
    assert Q.merge_wallet_into_store(spark, sf_small, scratch_dir).count() == first
    assert newest_version(spark, scratch_dir).endswith("v=000000000002")


def test_a_broker_gets_each_key_in_event_order(spark, sf_small):
    ins = Q.Inputs(spark, sf_small, distinct=False)
    rows = PUB.broker_rows(PUB.service_rows(ins.merged_deltas(), ins.valid_requests(), dedupe=True))
    sent = rows.where(F.col("topic") == TP.TOPIC_WALLET).withColumn("task", F.spark_partition_id()).collect()
    tasks, last = {}, {}
    for r in sent:  # rows of one task come in the order in which it sends them
        assert tasks.setdefault(bytes(r.key), r.task) == r.task
        last[bytes(r.key)] = bytes(r.value).decode()
    assert last == {r.key_json.encode(): r.value_json for r in Q.encode_wallet_records(spark, sf_small).collect()}
