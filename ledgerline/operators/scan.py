"""Running aggregates along an order, split so that no key lands in one task.

A running balance is a window ``sum(...) OVER (PARTITION BY ticker ORDER BY
event order)``.  Written that way, every row of an instrument goes to one
task, and one instrument may carry a third of all trades.  This module
computes the same values in two levels:

1. Rows are cut into buckets that are contiguous in the order (by default
   fixed spans of the leading time column).  Each ``(key, bucket)`` is
   summed with map-side partial aggregation: a small table.
2. A window over that small table gives each bucket the total of the
   earlier buckets of its key (its *base*).
3. The bases are joined back on ``(key, bucket)`` and a window partitioned by
   ``(key, bucket)`` adds the running value inside the bucket.

A hot key is thus spread over as many tasks as it has buckets.  The rows are
hash-partitioned on ``(key, bucket)`` once; the join and the inner window reuse
that partitioning, so the big side is shuffled once.
Repeated copies of a row land in the same partition, so ``dedupe`` drops
them there without a shuffle of its own, and the bucket sums follow there.  The bucket table is shuffled twice
but holds one row per key and bucket.  Keys are wrapped in a struct so that a
null key is one ordinary group, in the join as in the windows.

Supported measures are associative: ``sum`` and ``max``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Columns by which the scanned rows are dealt to tasks.
KEY = "_scan_key"
BUCKET = "_scan_bucket"
# Buckets of rows whose order column is null sort after every real bucket.
_LAST_BUCKET = (1 << 63) - 1


@dataclass(frozen=True)
class Measure:
    """A running aggregate: ``op`` ("sum" or "max") of ``expr``, named ``name``.

    ``inclusive`` counts the row itself; otherwise only rows before it.
    ``initial`` names a column of the ``initial`` table that seeds every key.
    """

    name: str
    expr: Column
    op: str = "sum"
    inclusive: bool = True
    initial: str | None = None


def _agg(op: str, col: Column) -> Column:
    if op == "sum":
        return F.sum(col)
    if op == "max":
        return F.max(col)
    raise ValueError(f"unsupported running aggregate {op!r}")


def _combine(op: str, a: Column, b: Column) -> Column:
    if op == "sum":
        return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    return F.greatest(a, b)


def time_bucket(ts: Column, seconds: int) -> Column:
    """Bucket id of a timestamp: whole spans of ``seconds`` since the epoch."""
    return F.floor(F.unix_micros(ts.cast("timestamp")) / F.lit(seconds * 1_000_000)).cast("bigint")


def running(df: DataFrame, keys: list[str], order: list[Column], bucket: Column,
            measures: list[Measure], initial: DataFrame | None = None,
            totals: list[Measure] | None = None, dedupe: bool = False, keep_buckets: bool = False) -> DataFrame:
    """Add running ``measures`` per ``keys`` along ``order`` to ``df``.

    ``bucket`` must not decrease along ``order`` within a key (for instance a
    time bucket of the leading order column).  ``order`` must be total within
    a key for the values to be deterministic.

    ``initial`` (optional) holds one row per key with seed values named by
    ``Measure.initial``; keys absent from it start from nothing.  ``totals``
    (optional) adds per-key totals over all rows, as columns named after them.
    ``dedupe`` drops rows equal in every column first (repeated deliveries).
    ``keep_buckets`` leaves the columns ``KEY`` and ``BUCKET`` in place, so that
    further steps within a bucket need no shuffle.
    """
    totals = totals or []
    key = F.struct(*[F.col(k) for k in keys])
    rows = df.withColumn(KEY, key).withColumn(
        BUCKET, F.coalesce(bucket.cast("bigint"), F.lit(_LAST_BUCKET)))
    inputs = {f"_x_{m.name}": m.expr for m in measures + totals}
    dealt = rows.repartition(KEY, BUCKET)
    if dedupe:
        dealt = dealt.distinct()
    # Without copies to drop, buckets are summed where their rows lie, and only sums are shuffled.
    summed = (dealt if dedupe else rows).withColumns(inputs)
    rows = dealt.withColumns(inputs)

    per_bucket = summed.groupBy(KEY, BUCKET).agg(
        *[_agg(m.op, F.col(f"_x_{m.name}")).alias(f"_b_{m.name}") for m in measures + totals])
    earlier = Window.partitionBy(KEY).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(KEY)
    base_cols = [_agg(m.op, F.col(f"_b_{m.name}")).over(earlier).alias(f"_base_{m.name}")
                 for m in measures]
    base_cols += [_agg(m.op, F.col(f"_b_{m.name}")).over(whole).alias(f"_tot_{m.name}")
                  for m in totals]
    bases = per_bucket.select(F.col(KEY).alias("_bk"), F.col(BUCKET).alias("_bb"), *base_cols)

    if initial is not None:
        seeds = initial.select(key.alias("_ik"), *[F.col(m.initial).alias(f"_init_{m.name}")
                                                   for m in measures if m.initial])
        bases = bases.join(seeds, F.col("_bk") == F.col("_ik"), "left")
        for m in measures:
            if m.initial:
                bases = bases.withColumn(
                    f"_base_{m.name}",
                    _combine(m.op, F.col(f"_init_{m.name}"), F.col(f"_base_{m.name}"))
                    if m.op == "max" else
                    F.when(F.col(f"_init_{m.name}").isNull() & F.col(f"_base_{m.name}").isNull(),
                           F.lit(None)).otherwise(
                        _combine(m.op, F.col(f"_init_{m.name}"), F.col(f"_base_{m.name}"))))
        bases = bases.drop("_ik")

    # The bases hold one row per bucket: hash them per partition instead of
    # sorting the rows for a merge join (the window sorts them anyway).
    joined = rows.join(bases.hint("shuffle_hash"),
                       (F.col(KEY) == F.col("_bk")) & (F.col(BUCKET) == F.col("_bb")))
    inside = Window.partitionBy(KEY, BUCKET).orderBy(*order)
    out = joined
    for m in measures:
        frame = inside.rowsBetween(Window.unboundedPreceding,
                                   Window.currentRow if m.inclusive else -1)
        within = _agg(m.op, F.col(f"_x_{m.name}")).over(frame)
        base = F.col(f"_base_{m.name}")
        if m.op == "sum":
            value = F.when(base.isNull() & within.isNull(), F.lit(None)).otherwise(
                F.coalesce(base, F.lit(0)) + F.coalesce(within, F.lit(0)))
        else:
            value = F.greatest(base, within)
        out = out.withColumn(m.name, value)
    for m in totals:
        out = out.withColumn(m.name, F.col(f"_tot_{m.name}"))
    helper = [c for c in out.columns if c.startswith(("_x_", "_base_", "_tot_", "_init_"))]
    return out.drop("_bk", "_bb", *helper, *([] if keep_buckets else [KEY, BUCKET]))
