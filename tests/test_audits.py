"""Reports over the positions, the daily run and state on disk, against the brute-force service."""

import datetime as dt
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import audits as A
from ledgerline.plans import daily
from ledgerline.plans import queries as Q

from tests.service_model import Service

AT = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def model(folder):
    return Service(folder)


def keyed(df, *key):
    rows = df.withColumns({c: F.col(c).cast("double") for c, t in df.dtypes if t == "timestamp"}).collect()
    out = {tuple(r[k] for k in key): tuple(r[c] for c in df.columns if c not in key) for r in rows}
    assert len(out) == len(rows)
    return out


def seconds(values):
    return tuple(v.timestamp() if isinstance(v, dt.datetime) else v for v in values)


def test_restated_answers(spark, folder, model):
    got = keyed(Q.restated_answers(spark, folder), "partition", "offset")
    assert got == {k: seconds(v) for k, v in model.restated().items()} and got


def test_oversold_periods(spark, folder, model):
    got = keyed(Q.oversold_periods(spark, folder), "topic", "partition", "offset")
    assert got == {k: seconds(v) for k, v in model.oversold().items()} and got


def trades(spark, rows):
    return spark.createDataFrame([(AT + dt.timedelta(seconds=s), i, ticker, qty, kind) for i, (s, ticker, qty, kind) in enumerate(rows)],
                                 "ts timestamp, offset long, ticker string, qty long, kind int").selectExpr(
        "'t' AS topic", "0 AS partition", "offset", "ts", "kind", "ticker", "qty")


def test_periods_across_buckets(spark):
    """One period over many buckets, some within one bucket, one that ends with the first trade of a bucket."""
    quantities = [-5, -1, -1, 2, 9, -9, 7, -3, -4, 4, -1, 1, -6]
    df = trades(spark, [(40 * i, "a", q, 0) for i, q in enumerate(quantities)])
    for size in (1, 60, 100, 10_000):
        got = sorted((r.offset, r.deltas, r.lowest, r.end_ts is None) for r in A.oversold_periods(df, bucket_seconds=size).collect())
        assert got == periods(quantities)


def periods(quantities):
    """First delta, number of deltas, lowest balance and whether it is open, of each run below zero."""
    out, balance, run = [], 0, None
    for i, q in enumerate(quantities):
        balance += q
        if balance < 0:
            run = run or [i, 0, 0]
            run[1], run[2] = run[1] + 1, min(run[2], balance)
        elif run:
            out.append((*run, False))
            run = None
    return out + ([(*run, True)] if run else [])


def test_sale_sign_audit(spark, folder, model):
    sales = defaultdict(list)
    for d in model.deltas:
        if d["kind"] == 1:
            sales[d["ticker"]].append(d["qty"])
    balances = model.wallet()
    expected = {(t,): (len(q), sum(x > 0 for x in q), raised := sum(x for x in q if x > 0), balances[t], balances[t] - 2 * raised)
                for t, q in sales.items() if any(x > 0 for x in q)}
    assert keyed(Q.sale_sign_audit(spark, folder), "ticker") == expected


def test_instrument_code_variants(spark, folder, model):
    spelled = defaultdict(list)
    counts, balances = model.counts(), model.wallet()
    for ticker in balances:
        if ticker is not None:
            spelled[unicodedata.normalize("NFKC", ticker).casefold().strip()].append(ticker)
    expected = {(t,): (form, counts[t], balances[t], sum(balances[x] for x in own))
                for form, own in spelled.items() if len(own) > 1 for t in own}
    assert keyed(Q.instrument_code_variants(spark, folder), "ticker") == expected


def test_blank_and_wide_codes_are_variants(spark):
    codes = ["", " ", "　", "ab", "AB ", "ＡＢ", "аb", "straße", "STRASSE", "x", None, None]
    got = A.instrument_code_variants(trades(spark, [(i, code, 1, 0) for i, code in enumerate(codes)])).collect()
    assert Counter(r.form for r in got) == {"": 3, "ab": 3, "strasse": 2}


def test_backfill_of_rejected_records(spark, folder, model, scratch_dir):
    old, new = model, Service(folder, known_keys=False)
    expected = {}
    for output, before, after in (("wallet", *(m.replay()[0] for m in (old, new))), ("portfolio", *(m.replay()[1] for m in (old, new)))):
        had = {(r["topic"], r["partition"], r["offset"]): r["balance"] for r in before}
        for r in after:
            key = (r["topic"], r["partition"], r["offset"])
            if had.get(key) != r["balance"]:
                expected[key] = seconds((output, r["ts"], r["ticker"], had.get(key), r["balance"]))
    for _ in range(2):
        assert keyed(Q.backfill_rejected_records(spark, folder, scratch_dir), "topic", "partition", "offset") == expected
    assert expected


def test_days_hand_their_balances_on(spark, folder, model, scratch_dir):
    got = daily.daily_position_run(spark, folder, scratch_dir)
    rows = Counter((r.run_day, r.output, r.src_topic, r.src_partition, r.src_offset, r.value_json) for r in got.collect())
    log, answers, _ = model.replay({t: b for t, (b, _) in model.restore().items()})
    value = '{"value":%d}'.__mod__
    expected = [("wallet", r, value(r["balance"])) for r in log] + [("portfolio", r, value(r["balance"])) for r in answers]
    expected += [("delta", r, None if not r["has_qty"] else '{"value":null}' if r["qty"] is None else value(r["qty"])) for r in model.merged]
    assert rows == Counter((r["ts"].astimezone(dt.timezone.utc).date(), output, r["topic"], r["partition"], r["offset"], text)
                           for output, r, text in expected)
    balances = {r.ticker: r.balance for r in Q.merge_wallet_into_store(spark, folder, f"{scratch_dir}/store").collect()}
    assert {r.ticker: r.balance for r in daily.last_balances(spark, scratch_dir).collect()} == balances
    # Repeating a day adds no record and changes no balance.
    ins, day = Q.Inputs(spark, folder, distinct=False), max(r[0] for r in rows)
    daily.run_day(ins.merged_deltas(), ins.valid_requests(), Q.S.restore_wallet_state(ins.export("store")), day, scratch_dir)
    assert Q.PUB.read_published(spark, f"{scratch_dir}/topics").count() == sum(rows.values())
    assert {r.ticker: r.balance for r in daily.last_balances(spark, scratch_dir).collect()} == balances


def test_a_small_day_is_written_to_few_files(spark, sf_small, scratch_dir):
    ins = Q.Inputs(spark, sf_small, distinct=False)
    saved = Q.S.restore_wallet_state(ins.export("store"))
    daily.run_day(ins.merged_deltas(), ins.valid_requests(), saved, dt.date(2026, 3, 3), scratch_dir)
    files = Q.PUB.read_envelopes(spark, f"{scratch_dir}/topics", run_day="2026-03-03").inputFiles()
    # Three topics, with as many files each as tasks run at once.
    assert 3 <= len(files) <= 3 * spark.sparkContext.defaultParallelism
