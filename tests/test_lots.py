"""Lots matched first in, first out, against queues of single deltas."""

from collections import defaultdict, deque

import pytest

from ledgerline.operators.lots import match_lots
from ledgerline.plans import queries as Q

from tests.service_model import Service
from tests.test_audits import trades


def fifo(deltas):
    """Walk the deltas in event order; each first meets the oldest open deltas of the other sign."""
    waiting, rows = defaultdict(deque), []
    for ticker, record, qty in deltas:
        queue, left = waiting[ticker], abs(qty)
        while left and queue and (queue[0][1] > 0) != (qty > 0):
            other, open_qty = queue.popleft()
            used = min(left, abs(open_qty))
            rows.append((ticker, *((record, other) if qty > 0 else (other, record)), used))
            left -= used
            if used < abs(open_qty):
                queue.appendleft((other, open_qty - used if open_qty > 0 else open_qty + used))
        if left:
            queue.append((record, left if qty > 0 else -left))
    return rows + [(ticker, *((record, None) if qty > 0 else (None, record)), abs(qty))
                   for ticker, queue in waiting.items() for record, qty in queue]


def found(df):
    def record(row, side):
        return None if row[f"{side}_topic"] is None else (row[f"{side}_topic"], row[f"{side}_partition"], row[f"{side}_offset"])
    return sorted(((r.ticker, record(r, "in"), record(r, "out"), r.qty) for r in df.collect()), key=repr)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_lots_of_the_service(spark, data_root, name):
    folder = f"{data_root}/{name}"
    model = Service(folder)
    ordered = [(d["ticker"], (d["topic"], d["partition"], d["offset"]), d["qty"]) for d in sorted(model.deltas, key=model.order)]
    rows = Q.match_position_lots(spark, folder)
    assert found(rows) == sorted(fifo(ordered), key=repr)
    times = {(d["topic"], d["partition"], d["offset"]): d["ts"].timestamp() for d in model.deltas}
    for r in rows.selectExpr("in_topic", "in_partition", "in_offset", "double(in_ts) AS i",
                             "out_topic", "out_partition", "out_offset", "double(out_ts) AS o").collect():
        assert r.i == times.get(tuple(r[:3])) and r.o == times.get(tuple(r[4:7]))


BIG = 2 ** 62


@pytest.mark.parametrize("bucket_seconds", [1, 60, 10_000])
def test_lots_across_buckets(spark, bucket_seconds):
    """Ties, sales before purchases, one delta used up by many, unit numbers beyond 64 bits, a null ticker."""
    rows = [(0, "a", 5, 0), (0, "a", -2, 1), (50, "a", -9, 1), (70, "a", 0, 0), (90, "a", 6, 0), (300, "a", 40, 0)]
    rows += [(301 + 20 * i, "a", -3, 1) for i in range(9)]
    rows += [(i * 40, "b", q, 0) for i, q in enumerate([BIG, BIG, BIG, -BIG, BIG, -1, -BIG, -BIG, 7])]
    rows += [(5, None, 1, 0), (6, None, 1, 0), (7, None, -2, 1), (8, "", -4, 1), (9, " ", 4, 0)]
    # Rows numbered along event order, so that the model reads them as they are.
    rows.sort(key=lambda r: (r[0], r[3]))
    expected = fifo([(ticker, ("t", 0, i), qty) for i, (_, ticker, qty, _) in enumerate(rows)])
    df = trades(spark, rows)
    assert found(match_lots(df, bucket_seconds=bucket_seconds)) == sorted(expected, key=repr)
    assert found(match_lots(df.union(df), bucket_seconds=bucket_seconds, dedupe=True)) == sorted(expected, key=repr)


def test_no_deltas(spark):
    assert match_lots(trades(spark, [(0, "a", 0, 0)])).count() == 0


def test_too_large_a_lot_is_an_error(spark):
    with pytest.raises(Exception, match="CAST_OVERFLOW|NUMERIC_VALUE_OUT_OF_RANGE"):
        match_lots(trades(spark, [(0, "a", -2 ** 63, 1)])).collect()
