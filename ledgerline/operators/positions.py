"""Balances: the wallet table, its changelog and point-in-time answers.

Inputs are the frames of :mod:`ledgerline.operators.trades`: countable deltas
(``topic, partition, offset, ts, kind, ticker, qty`` with ``qty`` not null)
and valid requests (``topic, partition, offset, ts, kind, ticker``).

Tickers compare exactly and a null ticker is one instrument: grouping and the
keyed scans treat null as an ordinary key.  Balances are 64-bit integers, but
quantities are added in a wider type: only a balance that is itself beyond 64
bits stops the job (under ANSI mode, Spark's default, set by the session
helpers), not a partial sum that depends on how the rows are spread.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.scan import Measure, running, time_bucket
from ledgerline.operators.trades import KIND_REQUEST

# Default span of the buckets that split an instrument's history across tasks.
# Most instruments trade less than once a minute: shorter spans give a table of
# buckets about as long as the trades.
DEFAULT_BUCKET_SECONDS = 3600


def wide(quantity: Column) -> Column:
    """A quantity in a type whose sums do not overflow."""
    return quantity.cast("decimal(38,0)")


def event_order() -> list[Column]:
    """Event order: timestamp, then kind, then partition, then offset."""
    return [F.col("ts").asc_nulls_last(), F.col("kind").asc(), F.col("partition").asc(),
            F.col("offset").asc()]


def wallet_balances(deltas: DataFrame) -> DataFrame:
    """Current balance per instrument: the sum of its countable deltas.

    Zero and negative balances stay.  Partial aggregation runs map-side, so a
    hot instrument costs one row per map task in the shuffle.
    """
    return balance_changes(deltas).withColumn("balance", F.col("balance").cast("bigint"))


def balance_changes(deltas: DataFrame) -> DataFrame:
    """The sum of each instrument's countable deltas, in a type that holds it even where 64 bits do not."""
    return deltas.groupBy("ticker").agg(F.sum(wide(F.col("qty"))).alias("balance"))


def wallet_changelog(deltas: DataFrame, *, opening: DataFrame | None = None,
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                     order: list[Column] | None = None, dedupe: bool = False, keep_buckets: bool = False) -> DataFrame:
    """The new balance after every countable delta, zero changes included.

    ``opening`` (optional, columns ``ticker, balance``) seeds each instrument
    with a saved balance.  Adds column ``balance`` to ``deltas``.  With
    ``dedupe``, repeated copies of a delta row count once; ``keep_buckets`` is
    that of :func:`ledgerline.operators.scan.running`.
    """
    measures = [Measure("balance", wide(F.col("qty")), initial="opening" if opening is not None else None)]
    seeds = opening.select("ticker", F.coalesce("balance", F.lit(0)).alias("opening")) \
        if opening is not None else None
    out = running(deltas, ["ticker"], order or event_order(), time_bucket(F.col("ts"), bucket_seconds),
                  measures, initial=seeds, dedupe=dedupe, keep_buckets=keep_buckets)
    return out.withColumn("balance", F.col("balance").cast("bigint"))


def positions_in_order(deltas: DataFrame, requests: DataFrame, opening: DataFrame | None = None,
                       bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                       order: list[Column] | None = None, dedupe: bool = False) -> DataFrame:
    """Deltas and requests together in event order, each with the position it sees.

    Every row gets ``balance`` (opening plus the deltas up to it, the row
    included), ``seen`` (deltas up to it), ``opened`` (the instrument had an
    opening balance) and ``traded`` (the instrument has a delta anywhere).
    Requests carry a null ``qty``.
    """
    trades = deltas.select("topic", "partition", "offset", "ts", "kind", "ticker",
                           F.col("qty"), F.lit(1).alias("_is_delta"))
    asks = requests.select("topic", "partition", "offset", "ts", "kind", "ticker",
                           F.lit(None).cast("bigint").alias("qty"), F.lit(0).alias("_is_delta"))
    both = trades.unionByName(asks)
    measures = [Measure("balance", wide(F.coalesce(F.col("qty"), F.lit(0))),
                        initial="opening" if opening is not None else None),
                Measure("seen", F.col("_is_delta")),
                Measure("opened", F.lit(0), op="max",
                        initial="opened" if opening is not None else None)]
    seeds = None
    if opening is not None:
        seeds = opening.select("ticker", F.coalesce("balance", F.lit(0)).alias("opening"),
                               F.lit(1).alias("opened"))
    out = running(both, ["ticker"], order or event_order(), time_bucket(F.col("ts"), bucket_seconds),
                  measures, initial=seeds, totals=[Measure("traded", F.col("_is_delta"))],
                  dedupe=dedupe)
    return out.select(
        "topic", "partition", "offset", "ts", "kind", "ticker", "qty",
        F.col("balance").cast("bigint").alias("balance"),
        F.coalesce("seen", F.lit(0)).alias("seen"),
        (F.coalesce("opened", F.lit(0)) > 0).alias("opened"),
        (F.coalesce("traded", F.lit(0)) > 0).alias("traded"))


def _positions_at_requests(deltas: DataFrame, requests: DataFrame, opening: DataFrame | None,
                           bucket_seconds: int, order: list[Column] | None,
                           dedupe: bool = False) -> DataFrame:
    """Requests with their position (see :func:`positions_in_order`)."""
    scanned = positions_in_order(deltas, requests, opening, bucket_seconds, order, dedupe)
    return scanned.where(F.col("kind") == KIND_REQUEST).drop("kind", "qty")


def portfolio_lookup(deltas: DataFrame, requests: DataFrame, *, opening: DataFrame | None = None,
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                     order: list[Column] | None = None, dedupe: bool = False) -> DataFrame:
    """Answer each request with its instrument's balance at that moment.

    A request sees every countable delta before it in event order, so trades
    with the request's own timestamp count.  A request for an instrument with
    nothing yet (no delta, no opening balance) gives no row; later trades
    never revise an answer.  Columns: topic, partition, offset, ts, ticker,
    balance.
    """
    at = _positions_at_requests(deltas, requests, opening, bucket_seconds, order, dedupe)
    answered = (F.col("seen") > 0) | F.col("opened")
    return at.where(answered).select("topic", "partition", "offset", "ts", "ticker", "balance")


def unanswered_requests(deltas: DataFrame, requests: DataFrame, *,
                        bucket_seconds: int = DEFAULT_BUCKET_SECONDS, dedupe: bool = False) -> DataFrame:
    """Requests that get no answer because their instrument has no delta yet.

    ``never_traded`` tells that the instrument has no delta anywhere.
    """
    at = _positions_at_requests(deltas, requests, None, bucket_seconds, None, dedupe)
    return at.where(F.col("seen") == 0).select(
        "topic", "partition", "offset", "ts", "ticker", (~F.col("traded")).alias("never_traded"))


def wallet_as_of(deltas: DataFrame, moment: dt.datetime | str) -> DataFrame:
    """Balance of every instrument from the deltas stamped at or before ``moment``.

    Late records count by their timestamp, not by arrival.  The filter is on
    the scan column, so it prunes row groups of the source files.  Give
    ``moment`` with a time zone (a naive datetime is read in the Python
    process's local zone) or as text in the session's zone.
    """
    return wallet_balances(deltas.where(F.col("ts") <= F.lit(moment).cast("timestamp")))


def end_of_day_wallet(deltas: DataFrame) -> DataFrame:
    """Closing balance and net change per instrument and UTC day with deltas.

    Deltas are first summed per instrument and day (map-side partial
    aggregation); the running total then runs over that small table only.
    """
    daily = deltas.groupBy("ticker", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("deltas"), F.sum(wide(F.col("qty"))).alias("day_change"))
    upto = Window.partitionBy("ticker").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("ticker", "day", "deltas", F.col("day_change").cast("bigint"),
                        F.sum("day_change").over(upto).cast("bigint").alias("closing"))


def last_delta_time(deltas: DataFrame) -> DataFrame:
    """Per instrument: balance and the timestamp of its last delta in event order."""
    return deltas.groupBy("ticker").agg(F.sum(wide(F.col("qty"))).cast("bigint").alias("balance"),
                                        F.max("ts").alias("ts"))
