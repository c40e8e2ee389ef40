"""A brute-force, single-process statement of the service, used only by tests.

It reads the exports with pyarrow, walks the records in event order one by one
and keeps balances in a dict, exactly as the service's definition reads.  It
is slow and holds everything in memory, which is fine for the small tables.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from tests import payload_model as M


def _records(folder: str, export: str):
    rows = pq.read_table(os.path.join(folder, f"{export}.parquet")).to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


class Service:
    def __init__(self, folder: str, negate_sales: bool = False, known_keys: bool = True):
        self.folder = folder
        M.KNOWN_KEYS = known_keys
        self.purchases = []
        for r in _records(folder, "bought_log"):
            readable, ticker, has_qty, qty = M.decode_trade(r["value"])
            self.purchases.append(dict(topic=r["topic"], partition=r["partition"], offset=r["offset"],
                                       ts=r["timestamp"], kind=0, readable=readable, ticker=ticker,
                                       has_qty=has_qty, qty=qty, value=r["value"], key=r["key"]))
        self.sales = []
        for r in _records(folder, "sold_log"):
            readable, ticker, has_qty, qty = M.decode_trade(r["value"])
            self.sales.append(dict(topic=r["topic"], partition=r["partition"], offset=r["offset"],
                                   ts=r["timestamp"], kind=1, readable=readable, ticker=ticker,
                                   has_qty=has_qty, qty=qty, value=r["value"], key=r["key"]))
        self.requests = []
        for r in _records(folder, "command_log"):
            readable, ticker = M.decode_command(r["value"])
            self.requests.append(dict(topic=r["topic"], partition=r["partition"], offset=r["offset"],
                                      ts=r["timestamp"], kind=2, readable=readable, ticker=ticker,
                                      value=r["value"], key=r["key"]))
        M.KNOWN_KEYS = True
        self.merged = [p for p in self.purchases if p["readable"]] + \
            [s for s in self.sales if s["readable"] and s["has_qty"]]
        sign = {0: 1, 1: -1 if negate_sales else 1}
        self.deltas = [dict(d, qty=d["qty"] * sign[d["kind"]]) for d in self.merged
                       if d["qty"] is not None]
        self.valid_requests = [q for q in self.requests if q["readable"]]

    @staticmethod
    def order(r):
        return (r["ts"], r["kind"], r["partition"], r["offset"])

    def wallet(self):
        out = defaultdict(int)
        for d in self.deltas:
            out[d["ticker"]] += d["qty"]
        return dict(out)

    def restore(self):
        best = {}
        for r in _records(self.folder, "wallet_store"):
            ok, ticker = M.decode_command(r["key"])
            if not ok:
                continue
            if r["value"] is None:
                entry = (True, None)
            else:
                readable, qty = M.decode_quantity(r["value"])
                if not readable:
                    continue
                entry = (False, qty)
            rank = (r["offset"], r["timestamp"], r["partition"])
            if ticker not in best or rank > best[ticker][0]:
                best[ticker] = (rank, entry, r["timestamp"])
        return {t: (e[1], ts) for t, (rank, e, ts) in best.items() if not e[0]}

    def replay(self, opening=None):
        """(changelog rows, answers, unanswered) walking all records in event order."""
        opening = opening or {}
        balance = {t: (b or 0) for t, b in opening.items()}
        seen = set(opening)
        traded = {d["ticker"] for d in self.deltas}
        changelog, answers, unanswered = [], [], []
        events = sorted(self.deltas + self.valid_requests, key=self.order)
        for e in events:
            t = e["ticker"]
            if e["kind"] == 2:
                if t in seen:
                    answers.append(dict(e, balance=balance[t]))
                else:
                    unanswered.append(dict(e, never_traded=t not in traded))
            else:
                balance[t] = balance.get(t, 0) + e["qty"]
                seen.add(t)
                changelog.append(dict(e, balance=balance[t]))
        return changelog, answers, unanswered

    def as_of(self, moment: dt.datetime):
        out = defaultdict(int)
        for d in self.deltas:
            if d["ts"] <= moment:
                out[d["ticker"]] += d["qty"]
        return dict(out)

    def end_of_day(self):
        per = defaultdict(lambda: [0, 0])
        for d in self.deltas:
            key = (d["ticker"], d["ts"].astimezone(dt.timezone.utc).date())
            per[key][0] += 1
            per[key][1] += d["qty"]
        out = {}
        running = defaultdict(int)
        for (t, day) in sorted(per, key=lambda k: (str(k[0]), k[0] is None, k[1])):
            running[t] += per[(t, day)][1]
            out[(t, day)] = (per[(t, day)][0], per[(t, day)][1], running[t])
        return out

    def counts(self):
        return Counter(d["ticker"] for d in self.deltas)

    def bad(self):
        out = {}
        for r in self.purchases + self.sales:
            reason = None
            if not r["readable"]:
                reason = "unreadable"
            elif not r["has_qty"]:
                reason = "no_qty"
            elif r["qty"] is None:
                reason = "null_qty"
            if reason:
                out[(r["topic"], r["partition"], r["offset"])] = (reason, r["value"])
        for r in self.requests:
            if not r["readable"]:
                out[(r["topic"], r["partition"], r["offset"])] = ("unreadable", r["value"])
        return out

    def late(self):
        out = {}
        by_part = defaultdict(list)
        for r in self.purchases + self.sales + self.requests:
            by_part[(r["topic"], r["partition"])].append(r)
        for rows in by_part.values():
            rows.sort(key=lambda r: r["offset"])
            prior = None
            for r in rows:
                if prior is not None and r["ts"] < prior:
                    lag = (prior - r["ts"]) // dt.timedelta(milliseconds=1)
                    out[(r["topic"], r["partition"], r["offset"])] = (prior, lag)
                prior = r["ts"] if prior is None else max(prior, r["ts"])
        return out


    def arrivals(self):
        """When each trade record had arrived: the latest timestamp up to it in its topic partition."""
        out, reached = {}, {}
        for r in sorted(self.purchases + self.sales, key=lambda r: r["offset"]):
            source = (r["topic"], r["partition"])
            reached[source] = max(r["ts"], reached.get(source, r["ts"]))
            out[(*source, r["offset"])] = reached[source]
        return out

    def restated(self):
        arrivals, out = self.arrivals(), {}
        trades = defaultdict(list)
        for d in self.deltas:
            trades[d["ticker"]].append((d["ts"], arrivals[(d["topic"], d["partition"], d["offset"])], d["qty"]))
        for q in self.valid_requests:
            past = [(arrival, qty) for ts, arrival, qty in trades[q["ticker"]] if ts <= q["ts"]]
            known = [qty for arrival, qty in past if arrival <= q["ts"]]
            if len(known) < len(past):
                out[(q["partition"], q["offset"])] = (q["ts"], q["ticker"], sum(known) if known else None,
                                                      sum(qty for _, qty in past), len(past) - len(known))
        return out

    def oversold(self):
        """Periods below zero, walking each instrument's balances one by one."""
        running, out = {}, {}
        for row in self.replay()[0]:
            if row["balance"] < 0:
                period = running.setdefault(row["ticker"], [row["topic"], row["partition"], row["offset"], row["ts"], None, 0, 0])
                period[5] += 1
                period[6] = min(period[6], row["balance"])
            elif row["ticker"] in running:
                period = running.pop(row["ticker"])
                period[4] = row["ts"]
                out[tuple(period[:3])] = (row["ticker"], *period[3:])
        return out | {tuple(period[:3]): (ticker, *period[3:]) for ticker, period in running.items()}

    def retries(self):
        first = {}
        for r in sorted(self.purchases + self.sales + self.requests, key=lambda r: r["offset"]):
            group = (r["topic"], r["partition"], r["key"], r["value"], r["ts"])
            first.setdefault(group, r["offset"])
        out = {}
        for r in self.purchases + self.sales + self.requests:
            group = (r["topic"], r["partition"], r["key"], r["value"], r["ts"])
            if r["offset"] > first[group]:
                out[(r["topic"], r["partition"], r["offset"])] = first[group]
        return out
