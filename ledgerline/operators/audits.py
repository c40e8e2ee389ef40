"""Questions about positions that the service itself never asks.

Inputs are the frames of :mod:`ledgerline.operators.trades`.  A hot instrument
or topic partition is cut into buckets as in :mod:`ledgerline.operators.scan`,
so no report gathers one instrument's history in a task.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerline.operators.positions import DEFAULT_BUCKET_SECONDS, event_order, wallet_changelog, wide
from ledgerline.operators.scan import BUCKET, KEY, Measure, running, time_bucket
from ledgerline.operators.trades import KIND_REQUEST, KIND_SALE

OFFSETS_PER_BUCKET = 1 << 16


def arrival_times(records: DataFrame, *, dedupe: bool = False) -> DataFrame:
    """Add ``arrival``: the latest timestamp up to each record in its topic partition.

    ``records`` must hold every record of the topics, unreadable ones too.  A
    record stamped earlier than one before it was late, and arrived when the
    partition had already come so far.
    """
    return running(records, ["topic", "partition"], [F.col("offset")], F.floor(F.col("offset") / OFFSETS_PER_BUCKET),
                   [Measure("arrival", F.col("ts"), op="max")], dedupe=dedupe)


def restated_answers(deltas: DataFrame, requests: DataFrame, *, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                     dedupe: bool = False) -> DataFrame:
    """Requests made before some of their instrument's earlier trades had arrived.

    ``deltas`` are countable deltas with their ``arrival``.  Columns: partition,
    offset, ts, ticker, ``known`` (the balance from trades that had arrived, null
    if none had), ``balance`` (with late ones too) and ``late_trades`` (how many
    were missing).  A late trade enters twice, when it was stamped and when it
    arrived, so both balances come from one running scan.
    """
    late = F.col("arrival") > F.col("ts")
    amount, one, nothing = wide(F.col("qty")), F.lit(1), F.lit(0)

    def event(at: str, stamped: Column, arrived: Column) -> Column:
        return F.struct(F.col(at).alias("at"), F.when(stamped, amount).alias("stamped"), F.when(stamped, one).otherwise(nothing).alias("n"),
                        F.when(arrived, amount).alias("arrived"), F.when(arrived, one).otherwise(nothing).alias("n_arrived"))

    yes, no = F.lit(True), F.lit(False)
    events = deltas.select("kind", "partition", "offset", "ticker", F.explode(
        F.when(late, F.array(event("ts", yes, no), event("arrival", no, yes))).otherwise(F.array(event("ts", yes, yes)))).alias("e"))
    events = events.select("kind", "partition", "offset", "ticker", "e.*")
    asks = requests.select("kind", "partition", "offset", "ticker", F.col("ts").alias("at"))
    both = events.unionByName(asks, allowMissingColumns=True)
    order = [F.col("at"), F.col("kind"), F.col("partition"), F.col("offset"), F.col("n")]
    scanned = running(both, ["ticker"], order, time_bucket(F.col("at"), bucket_seconds),
                      [Measure("balance", F.col("stamped")), Measure("trades", F.col("n")),
                       Measure("known", F.col("arrived")), Measure("arrivals", F.col("n_arrived"))], dedupe=dedupe)
    missing = F.coalesce("trades", F.lit(0)) - F.coalesce("arrivals", F.lit(0))
    return scanned.where((F.col("kind") == KIND_REQUEST) & (missing > 0)).select(
        "partition", "offset", F.col("at").alias("ts"), "ticker",
        F.when(F.col("arrivals") > 0, F.col("known")).cast("bigint").alias("known"), F.col("balance").cast("bigint").alias("balance"),
        missing.cast("bigint").alias("late_trades"))


def oversold_periods(deltas: DataFrame, *, bucket_seconds: int = DEFAULT_BUCKET_SECONDS, dedupe: bool = False) -> DataFrame:
    """Every unbroken run of an instrument's deltas that leave its balance below zero.

    Columns: topic, partition, offset and ``start_ts`` of the delta that began
    the run, ticker, ``end_ts`` (when a delta brought the balance back, null if
    none has), ``deltas`` in the run and the ``lowest`` balance.

    A run begins where the balance before a delta was not below zero, so single
    rows show where runs begin and end.  Runs that begin and end within a time
    bucket are complete there.  Of the others each bucket gives at most two
    pieces, one that goes on from before and one that is left open, and only
    these are put together per instrument.
    """
    log = wallet_changelog(deltas, bucket_seconds=bucket_seconds, dedupe=dedupe, keep_buckets=True)
    below, was_below = F.col("balance") < 0, F.col("balance") - F.col("qty") < 0
    log = log.withColumns({"begins": below & ~was_below, "ends": ~below & was_below})
    inside = Window.partitionBy(KEY, BUCKET).orderBy(*event_order())
    first = F.when(F.col("begins"), F.struct("ts", "topic", "partition", "offset"))
    pieces = (log.withColumn("nth", F.sum(F.col("begins").cast("int")).over(inside.rowsBetween(Window.unboundedPreceding, 0)))
              .where(below | F.col("ends")).groupBy(KEY, BUCKET, "nth")
              .agg(F.max(first).alias("first"), F.max(F.when(F.col("ends"), F.col("ts"))).alias("end_ts"),
                   F.sum(below.cast("bigint")).alias("deltas"), F.min(F.when(below, F.col("balance"))).alias("lowest")))
    complete = F.col("first").isNotNull() & F.col("end_ts").isNotNull()
    across = Window.partitionBy(KEY).orderBy(BUCKET, "nth").rowsBetween(Window.unboundedPreceding, 0)
    joined = (pieces.where(~complete).withColumn("run", F.count("first").over(across))
              .groupBy(KEY, "run").agg(F.max("first").alias("first"), F.max("end_ts").alias("end_ts"),
                                         F.sum("deltas").alias("deltas"), F.min("lowest").alias("lowest")))
    runs = pieces.where(complete).select(KEY, "first", "end_ts", "deltas", "lowest").unionByName(joined.drop("run"))
    return runs.select("first.topic", "first.partition", "first.offset", f"{KEY}.ticker", F.col("first.ts").alias("start_ts"),
                       "end_ts", "deltas", "lowest")


def sale_sign_audit(deltas: DataFrame) -> DataFrame:
    """Instruments whose balance sales with a positive quantity raised, and the balance had they lowered it.

    Columns: ticker, ``sales``, ``raising_sales``, ``raised_qty`` (their sum),
    ``balance`` and ``lowered_balance``.  One aggregation, partial in each task.
    """
    sale = F.col("kind") == KIND_SALE
    raising = sale & (F.col("qty") > 0)
    sums = deltas.groupBy("ticker").agg(
        F.count_if(sale).alias("sales"), F.count_if(raising).alias("raising_sales"),
        F.sum(F.when(raising, wide(F.col("qty")))).alias("raised"), F.sum(wide(F.col("qty"))).alias("total"))
    return sums.where("raising_sales > 0").select(
        "ticker", "sales", "raising_sales", F.col("raised").cast("bigint").alias("raised_qty"),
        F.col("total").cast("bigint").alias("balance"), (F.col("total") - 2 * F.col("raised")).cast("bigint").alias("lowered_balance"))


@F.pandas_udf(StringType())
def code_form(codes: pd.Series) -> pd.Series:
    """Instrument codes without differences of case, character width and outer white space."""
    return codes.map(lambda code: unicodedata.normalize("NFKC", code).casefold().strip())


def instrument_code_variants(deltas: DataFrame) -> DataFrame:
    """Instruments whose codes differ only in spelling, and the balance that is split between them.

    Columns: ``form`` (the code without case, width and outer white space),
    ticker, ``deltas``, ``balance`` and ``form_balance`` (of all spellings).  The
    null instrument has no spelling.  Only distinct codes pass through Python.
    """
    totals = deltas.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(
        F.count("*").alias("deltas"), F.sum(wide(F.col("qty"))).alias("total")).withColumn("form", code_form("ticker"))
    forms = totals.groupBy("form").agg(F.count("*").alias("spellings"), F.sum("total").alias("form_total")).where("spellings > 1")
    return totals.join(forms, "form").select("form", "ticker", "deltas", F.col("total").cast("bigint").alias("balance"),
                                             F.col("form_total").cast("bigint").alias("form_balance"))


def corrected_balances(deltas: DataFrame, requests: DataFrame, *, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                       dedupe: bool = False) -> DataFrame:
    """Published balances and answers that records recovered later correct.

    Deltas and requests carry ``recovered``: whether the service had dropped the
    record.  Columns: output (``wallet`` or ``portfolio``), topic, partition,
    offset, ts, ticker, ``old_balance`` (null if there was no such row) and
    ``new_balance``.  Both balances come from one running scan; rows that stay
    as they were are left out.
    """
    both = deltas.unionByName(requests, allowMissingColumns=True)
    trade, had = F.col("kind") != KIND_REQUEST, ~F.col("recovered")
    scanned = running(both, ["ticker"], event_order(), time_bucket(F.col("ts"), bucket_seconds),
                      [Measure("old", F.when(had, wide(F.col("qty")))), Measure("new", wide(F.col("qty"))),
                       Measure("old_trades", (trade & had).cast("int")), Measure("new_trades", trade.cast("int"))], dedupe=dedupe)
    old = F.when(had & (trade | (F.col("old_trades") > 0)), F.col("old")).cast("bigint")
    return (scanned.where(trade | (F.col("new_trades") > 0))
            .select(F.when(trade, "wallet").otherwise("portfolio").alias("output"), "topic", "partition", "offset", "ts", "ticker",
                    old.alias("old_balance"), F.col("new").cast("bigint").alias("new_balance"))
            .where(~F.col("old_balance").eqNullSafe(F.col("new_balance"))))
