"""Batch jobs over topic exports, checked against the brute-force service model."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import queries as Q
from tests.service_model import Service

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def micros(t: dt.datetime) -> int:
    return (t - EPOCH) // dt.timedelta(microseconds=1)


def with_micros(df, *cols):
    return df.select(*[F.unix_micros(c).alias(c) if c in cols else F.col(c) for c in df.columns])


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def model(folder):
    return Service(folder)


def test_wallet_balances(spark, folder, model):
    got = {r.ticker: r.balance for r in Q.wallet_balances(spark, folder).collect()}
    assert got == model.wallet()
    assert None in got or None not in model.wallet()


def test_wallet_balances_negated_sales(spark, folder):
    got = {r.ticker: r.balance for r in Q.wallet_balances_negated_sales(spark, folder).collect()}
    assert got == Service(folder, negate_sales=True).wallet()


def test_wallet_changelog(spark, folder, model):
    changelog, _, _ = model.replay()
    want = {(c["topic"], c["partition"], c["offset"]): (c["ticker"], c["qty"], c["balance"])
            for c in changelog}
    rows = Q.wallet_changelog(spark, folder).collect()
    got = {(r.topic, r.partition, r.offset): (r.ticker, r.qty, r.balance) for r in rows}
    assert len(rows) == len(want)
    assert got == want


def test_portfolio_and_unanswered(spark, folder, model):
    _, answers, unanswered = model.replay()
    got = {(r.partition, r.offset): (r.ticker, r.balance) for r in Q.portfolio_lookup(spark, folder).collect()}
    assert got == {(a["partition"], a["offset"]): (a["ticker"], a["balance"]) for a in answers}
    got_u = {(r.partition, r.offset): r.never_traded for r in Q.unanswered_requests(spark, folder).collect()}
    assert got_u == {(u["partition"], u["offset"]): u["never_traded"] for u in unanswered}


def test_restore_and_resume(spark, folder, model):
    restored = model.restore()
    got = {r.ticker: (r.balance, r.ts) for r in with_micros(Q.restore_wallet_state(spark, folder), "ts").collect()}
    assert got == {t: (b, micros(ts)) for t, (b, ts) in restored.items()}
    opening = {t: b for t, (b, _) in restored.items()}
    changelog, answers, _ = model.replay(opening)
    rows = Q.resume_wallet_changelog(spark, folder).collect()
    assert {(r.topic, r.partition, r.offset): r.balance for r in rows} == {
        (c["topic"], c["partition"], c["offset"]): c["balance"] for c in changelog}
    rows = Q.resume_portfolio_answers(spark, folder).collect()
    assert {(r.partition, r.offset): r.balance for r in rows} == {
        (a["partition"], a["offset"]): a["balance"] for a in answers}


def test_merge_wallet_into_store(spark, folder, model, scratch_dir):
    opening = {t: (b or 0) for t, (b, _) in model.restore().items()}
    wallet = model.wallet()
    want = {t: (t in opening, opening.get(t, 0) + wallet.get(t, 0)) for t in set(opening) | set(wallet)}
    got = {r.ticker: (r.opened, r.balance)
           for r in Q.merge_wallet_into_store(spark, folder, os.path.join(scratch_dir, "m")).collect()}
    assert got == want


def test_wallet_as_of(spark, folder, model):
    moment = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)
    got = {r.ticker: r.balance for r in Q.wallet_as_of(spark, folder).collect()}
    assert got == model.as_of(moment)


def test_end_of_day_wallet(spark, folder, model):
    got = {(r.ticker, r.day): (r.deltas, r.day_change, r.closing)
           for r in Q.end_of_day_wallet(spark, folder).collect()}
    assert got == model.end_of_day()


def test_hot_tickers(spark, folder, model):
    counts = model.counts()
    total = sum(counts.values())
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is not None, (kv[0] or "").encode()))
    rows = Q.hot_tickers(spark, folder).orderBy("rank").collect()
    assert [(r.rank, r.ticker, r.deltas) for r in rows] == [
        (i + 1, t, c) for i, (t, c) in enumerate(ranked[:10])]
    assert all(abs(r.share - r.deltas / total) < 1e-12 for r in rows)


def test_approx_hot_tickers_bounds(spark, folder, model):
    counts = model.counts()
    n = sum(counts.values())
    got = {r.ticker: r.est for r in Q.approx_hot_tickers(spark, folder).collect()}
    for t, c in counts.items():
        if c >= 0.01 * n:
            assert t in got
    for t, est in got.items():
        assert counts[t] >= 0.005 * n
        assert abs(est - counts[t]) <= 0.001 * n


def test_late_records(spark, folder, model):
    rows = with_micros(Q.late_records(spark, folder), "ts", "prior_max").collect()
    got = {(r.topic, r.partition, r.offset): (r.prior_max, r.lag_ms) for r in rows}
    assert got == {k: (micros(p), lag) for k, (p, lag) in model.late().items()}


def test_quarantine_and_report(spark, folder, model, scratch_dir):
    bad = model.bad()
    rows = Q.quarantine_bad_records(spark, folder, os.path.join(scratch_dir, "q")).collect()
    got = {(r.topic, r.partition, r.offset): (r.reason, None if r.value is None else bytes(r.value))
           for r in rows}
    assert got == bad
    report = {(r.topic, r.reason): r.records for r in Q.topic_validation_report(spark, folder).collect()}
    want = {}
    for (topic, _, _), (reason, _) in bad.items():
        want[(topic, reason)] = want.get((topic, reason), 0) + 1
    assert report == want
    with pytest.raises(Exception, match="bad records in topic"):
        Q.topic_validation_report(spark, folder, strict=True)


def test_ingest_trade_topics(spark, folder, model, scratch_dir):
    rows = Q.ingest_trade_topics(spark, folder, os.path.join(scratch_dir, "i")).collect()
    got = {(r.topic, r.partition, r.offset): r.status for r in rows}
    want = {}
    for r in model.purchases:
        want[(r["topic"], r["partition"], r["offset"])] = "ok" if r["readable"] else "unreadable"
    for r in model.sales:
        want[(r["topic"], r["partition"], r["offset"])] = (
            "unreadable" if not r["readable"] else "ok" if r["has_qty"] else "no_qty")
    for r in model.requests:
        want[(r["topic"], r["partition"], r["offset"])] = "ok" if r["readable"] else "unreadable"
    assert got == want
    typed = spark.read.parquet(os.path.join(scratch_dir, "i", "typed"))
    assert typed.where("kind = 1").count() == sum(1 for r in model.sales if r["readable"] and r["has_qty"])


def _decode_key(text):
    return json.loads(text)["ticker"]


def test_position_keeping_job(spark, folder, model, scratch_dir):
    out = os.path.join(scratch_dir, "job")
    first = Q.position_keeping_job(spark, folder, out)
    rows = first.collect()
    changelog, answers, _ = model.replay()
    by_output = {}
    for r in rows:
        by_output.setdefault(r.output, {})[(r.src_topic, r.src_partition, r.src_offset)] = r
    assert len(rows) == len(model.merged) + len(changelog) + len(answers)
    for d in model.merged:
        r = by_output["delta"][(d["topic"], d["partition"], d["offset"])]
        assert _decode_key(r.key_json) == d["ticker"]
        want = None if not d["has_qty"] else json.dumps({"value": d["qty"]}, separators=(",", ":"))
        assert r.value_json == want
    for c in changelog:
        r = by_output["wallet"][(c["topic"], c["partition"], c["offset"])]
        assert json.loads(r.value_json) == {"value": c["balance"]}
    for a in answers:
        r = by_output["portfolio"][(a["topic"], a["partition"], a["offset"])]
        assert json.loads(r.value_json) == {"value": a["balance"]}
        assert _decode_key(r.key_json) == a["ticker"]
    again = Q.position_keeping_job(spark, folder, out)
    assert again.count() == len(rows)


def test_save_then_restore_round_trip(spark, folder, model, scratch_dir):
    out = os.path.join(scratch_dir, "state")
    saved = Q.save_wallet_state(spark, folder, out).collect()
    assert len(saved) == len(model.wallet())
    from ledgerline.operators.store import restore_wallet_state
    from ledgerline.sources.topics import read_written_topic
    back = {r.ticker: r.balance for r in restore_wallet_state(read_written_topic(spark, out)).collect()}
    assert back == model.wallet()


def test_sources_and_trades(spark, folder, model):
    assert Q.source_bought(spark, folder).count() == len(model.purchases)
    assert Q.source_sold(spark, folder).count() == len(model.sales)
    assert Q.source_commands(spark, folder).count() == len(model.requests)
    assert Q.drop_null_records(spark, folder).count() == sum(p["readable"] for p in model.purchases)
    assert Q.sold_deltas(spark, folder).count() == sum(s["readable"] and s["has_qty"] for s in model.sales)
    assert Q.key_commands(spark, folder).count() == len(model.valid_requests)
    merged = {(r.topic, r.partition, r.offset): (r.kind, r.ticker, r.has_qty, r.qty)
              for r in Q.merge_deltas(spark, folder).collect()}
    assert merged == {(d["topic"], d["partition"], d["offset"]): (d["kind"], d["ticker"], d["has_qty"], d["qty"])
                      for d in model.merged}


def test_topic_text_and_compaction(spark, folder, model, scratch_dir):
    rows = Q.replay_topic_text(spark, folder).collect()
    assert len(rows) == len(model.purchases)
    values = {(p["partition"], p["offset"]): p["value"] for p in model.purchases}
    for r in rows:
        v = values[(r.partition, r.offset)]
        assert r.value_text == (None if v is None else v.decode("utf-8", "replace"))
    compact = Q.dedupe_topic_files(spark, folder, os.path.join(scratch_dir, "c"))
    assert compact.count() == len(model.purchases)
    assert compact.select("partition", "offset").distinct().count() == len(model.purchases)


def test_publish_canonical_purchases(spark, folder, model, scratch_dir):
    from tests import payload_model as M
    rows = Q.publish_canonical_purchases(spark, folder, os.path.join(scratch_dir, "p")).collect()
    readable = {(p["partition"], p["offset"]): p for p in model.purchases if p["readable"]}
    assert len(rows) == len(readable)
    for r in rows:
        p = readable[(r.src_partition, r.src_offset)]
        assert M.decode_trade(r.value_json.encode("utf-8")) == (True, p["ticker"], p["has_qty"], p["qty"])


@pytest.mark.parametrize("sink", ["sink_delta", "sink_wallet", "sink_portfolio"])
def test_sink_rerun_adds_nothing(spark, folder, model, scratch_dir, sink):
    out = os.path.join(scratch_dir, sink)
    first = getattr(Q, sink)(spark, folder, out).count()
    again = getattr(Q, sink)(spark, folder, out).count()
    changelog, answers, _ = model.replay()
    expected = {"sink_delta": len(model.merged), "sink_wallet": len(changelog),
                "sink_portfolio": len(answers)}[sink]
    assert first == again == expected


def test_producer_retries(spark, folder, model):
    rows = Q.producer_retries(spark, folder).collect()
    got = {(r.topic, r.partition, r.offset): r.first_offset for r in rows}
    want = model.retries()
    assert got == want
    assert want, "the tables hold producer retries"
