"""The per-instrument balance keeper run by the streaming service.

This module depends on pandas, numpy and PySpark only: Spark sends it to its
Python workers by value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import (BooleanType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

KIND_REQUEST = 2

# What the processor emits per row.
EMITTED = StructType([
    StructField("output", StringType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("ts", TimestampType()),
    StructField("kind", IntegerType()),
    StructField("ticker", StringType()),
    StructField("has_qty", BooleanType()),
    StructField("qty", LongType()),
    StructField("balance", LongType()),
])
_STATE = StructType([StructField("balance", LongType()), StructField("opened", BooleanType())])
_INT64_MAX = (1 << 63) - 1


def _running(base: int, amounts: np.ndarray) -> np.ndarray:
    """Running sums of ``amounts`` after ``base``, exact in 64 bits or an error."""
    bound = abs(base) + float(np.abs(amounts.astype(np.float64)).sum())
    if bound < 2.0 ** 62:
        return base + np.cumsum(amounts, dtype=np.int64)
    out, total = np.empty(len(amounts), dtype=np.int64), base
    for i, a in enumerate(amounts.tolist()):
        total += a
        if not -_INT64_MAX - 1 <= total <= _INT64_MAX:
            raise ArithmeticError("balance beyond signed 64 bits")
        out[i] = total
    return out


def advance(ticker, balance: int, opened: bool, batch: pd.DataFrame):
    """Apply one micro-batch of an instrument's rows to its position.

    Rows are sorted in event order; counted deltas move the balance; each
    request is answered once the instrument has a balance.  Returns the rows
    to emit (``delta`` for every merged delta, ``wallet`` for every counted
    delta, ``portfolio`` for every answered request, ``unanswered`` for every
    other one) and the new position.
    Quantities arrive as ``amount`` (what moves the balance) and ``sent``
    (the quantity as the producer sent it), both 0 where nothing counts, with
    ``counts`` telling which rows carry one, so no nullable integer passes
    through a float.
    """
    ts = batch["ts"].to_numpy()
    kind = batch["kind"].to_numpy()
    order = np.lexsort((batch["offset"].to_numpy(), batch["partition"].to_numpy(), kind, ts))
    counts = batch["counts"].to_numpy(dtype=bool)[order]
    amount = batch["amount"].to_numpy(dtype=np.int64)[order]
    sent = batch["sent"].to_numpy(dtype=np.int64)[order]
    after = _running(balance, np.where(counts, amount, 0))
    seen = opened | (np.cumsum(counts) > 0)
    is_request = kind[order] == KIND_REQUEST
    deltas, wallets, answers, open_requests = (np.flatnonzero(~is_request), np.flatnonzero(counts),
                                               np.flatnonzero(is_request & seen), np.flatnonzero(is_request & ~seen))
    rows = np.concatenate([deltas, wallets, answers, open_requests])
    pick = order[rows]
    n_delta, n_wallet, n_answer = len(deltas), len(wallets), len(answers)
    qty_mask = ~counts[rows]
    qty_mask[n_delta + n_wallet:] = True
    balance_mask = np.ones(len(rows), dtype=bool)
    balance_mask[n_delta:n_delta + n_wallet + n_answer] = False
    out = pd.DataFrame({
        "output": np.array(["delta"] * n_delta + ["wallet"] * n_wallet + ["portfolio"] * n_answer
                           + ["unanswered"] * len(open_requests), dtype=object),
        "topic": batch["topic"].to_numpy()[pick],
        "partition": batch["partition"].to_numpy()[pick],
        "offset": batch["offset"].to_numpy()[pick],
        "ts": ts[pick],
        "kind": kind[pick],
        "ticker": np.array([ticker] * len(rows), dtype=object),
        "has_qty": batch["has_qty"].to_numpy()[pick],
        "qty": pd.arrays.IntegerArray(sent[rows], qty_mask),
        "balance": pd.arrays.IntegerArray(after[rows], balance_mask),
    })
    if len(batch):
        return out, int(after[-1]), bool(seen[-1])
    return out, balance, opened


class BalanceKeeper(StatefulProcessor):
    """Keeps one instrument's balance, seeded from saved balances when given.

    Used when the stream starts from saved balances (initial state).
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("position", _STATE)

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        value = initialState["balance"].iloc[-1]
        self.state.update((0 if pd.isna(value) else int(value), True))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        balance, opened = (0, False)
        if self.state.exists():
            stored_balance, stored_opened = self.state.get()
            balance, opened = int(stored_balance), bool(stored_opened)
        out, balance, opened = advance(key[0], balance, opened, pd.concat(list(rows), ignore_index=True))
        self.state.update((balance, opened))
        yield out

    def close(self) -> None:
        pass


def keep_position(key, rows: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """``applyInPandasWithState`` function: the same keeper, state as one (balance, opened) row."""
    balance, opened = (0, False)
    if state.exists:
        stored_balance, stored_opened = state.get
        balance, opened = int(stored_balance), bool(stored_opened)
    out, balance, opened = advance(key[0], balance, opened, pd.concat(list(rows), ignore_index=True))
    state.update((balance, opened))
    yield out
