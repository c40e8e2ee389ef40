"""Matching decreases of a position to the oldest increases they use up (first in, first out).

The units of an instrument's increases are numbered in event order, and so are
those of its decreases; units of equal number match.  Each delta then covers a
range of unit numbers, and matching means laying the ranges of the increases
over those of the decreases.

One window per instrument would do that, in one task for a hot instrument.  So
whole time buckets are laid over each other first: a short table, which cuts the
unit numbers into parts.  No part holds more than the increases of one bucket and
the decreases of one bucket, and the deltas are matched within their parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.positions import DEFAULT_BUCKET_SECONDS, event_order, wide
from ledgerline.operators.scan import BUCKET, Measure, running, time_bucket


def overlay(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Cut two series of adjoining ranges at each other's ends.

    ``ranges`` holds ``keys``, ``lo`` and ``hi`` (a range excludes ``lo`` and includes
    ``hi``) and the structs ``left`` and ``right``, of which the one tells what the
    range is and the other is null.  Within a key both series begin at the same ``lo``
    and have no gaps.  Gives one row per piece with both structs; one of them is null
    where the other series reaches further.  There are no more pieces than ranges.
    """
    # From the far end on, the last range seen of each side is the one that covers a piece.
    # Where two ranges end together, the first of them gives an empty piece.
    down = Window.partitionBy(*keys).orderBy(F.col("hi").desc())
    seen = down.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = ranges.select(*keys, F.coalesce(F.lead("hi").over(down), F.col("lo")).alias("lo"), "hi",
                           *[F.last(side, ignorenulls=True).over(seen).alias(side) for side in ("left", "right")])
    return pieces.where("hi > lo")


def match_lots(deltas: DataFrame, *, bucket_seconds: int = DEFAULT_BUCKET_SECONDS, dedupe: bool = False) -> DataFrame:
    """Match every decrease of an instrument's position to the oldest increases it uses up.

    ``deltas`` are countable deltas; zero changes match nothing.  Columns: ticker,
    ``in_topic, in_partition, in_offset, in_ts`` of the increase, the same with
    ``out_`` of the decrease, and ``qty``, the number of units they share.  A
    decrease may come before the increase that covers it.  Units without a partner
    form a row of their own, with nulls on the other side.  The null ticker is one
    instrument.  With ``dedupe``, repeated copies of a delta row count once.
    """
    sized = deltas.where("qty != 0").withColumn("side", F.when(F.col("qty") > 0, "in").otherwise("out"))
    units = F.abs(wide(F.col("qty")))
    numbered = running(sized, ["ticker", "side"], event_order(), time_bucket(F.col("ts"), bucket_seconds),
                       [Measure("hi", units)], dedupe=dedupe, keep_buckets=True)
    numbered = numbered.select("ticker", "side", F.col(BUCKET).alias("bucket"), (F.col("hi") - units).alias("lo"), "hi",
                               F.struct("topic", "partition", "offset", "ts").alias("left"))

    buckets = numbered.groupBy("ticker", "side", "bucket").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    parts = overlay(buckets.select("ticker", "lo", "hi", *_sides(F.struct("bucket"))), ["ticker"])
    part = F.struct(F.col("lo").alias("part"))
    of_buckets = parts.select("ticker", "lo", "hi", part.alias("right"), F.explode(F.array(
        F.struct(F.lit("in").alias("side"), F.col("left.bucket").alias("bucket")),
        F.struct(F.lit("out").alias("side"), F.col("right.bucket").alias("bucket")))).alias("of")).where("of.bucket IS NOT NULL")
    both = numbered.unionByName(of_buckets.select("ticker", "of.*", "lo", "hi", "right"), allowMissingColumns=True)
    cut = overlay(both, ["ticker", "side", "bucket"])

    dealt = cut.select("ticker", F.col("right.part").alias("part"), "lo", "hi", *_sides(F.col("left")))
    matched = overlay(dealt, ["ticker", "part"])
    return matched.select("ticker", *_record("left", "in"), *_record("right", "out"), (F.col("hi") - F.col("lo")).cast("bigint").alias("qty"))


def _sides(what: Column) -> list[Column]:
    """``what`` as ``left`` for increases and as ``right`` for decreases."""
    return [F.when(F.col("side") == "in", what).alias("left"), F.when(F.col("side") == "out", what).alias("right")]


def _record(side: str, prefix: str) -> list[Column]:
    return [F.col(f"{side}.{name}").alias(f"{prefix}_{name}") for name in ("topic", "partition", "offset", "ts")]
