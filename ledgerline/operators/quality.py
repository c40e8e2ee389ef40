"""Data-quality views of the topics: bad records, late records and key skew."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.scan import Measure, running


def quarantine(records: DataFrame) -> DataFrame:
    """Bad records with their raw bytes: ``topic, partition, offset, ts, reason, value``.

    ``records`` are typed records with a ``reason`` column
    (:func:`ledgerline.operators.trades.bad_record_reason`) and the raw value.
    """
    return records.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "ts", "reason", "value")


def validation_report(bad: DataFrame) -> DataFrame:
    """Number of bad records per topic and reason."""
    return bad.groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("records"))


class BadRecordsError(RuntimeError):
    """Raised under the strict setting when a topic holds bad records."""


def fail_on_bad_records(report: DataFrame) -> None:
    """Raise :class:`BadRecordsError` naming a topic with bad records, if any.

    Only the first row of the (small) report reaches the driver.
    """
    first = report.orderBy(F.col("records").desc(), "topic", "reason").first()
    if first is not None:
        raise BadRecordsError(
            f"bad records in topic {first['topic']}: {first['records']} {first['reason']}")


# DuckDB SQL stating the expected late records over the three raw exports (used by tests).
LATE_RECORDS_SQL = """
WITH records AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts FROM (
    SELECT * FROM bought_log UNION ALL SELECT * FROM sold_log UNION ALL SELECT * FROM command_log)),
scanned AS (
  SELECT *, max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM records)
SELECT topic, "partition", "offset", ts, prior_max,
       CAST((epoch_us(prior_max) - epoch_us(ts)) // 1000 AS BIGINT) AS lag_ms
FROM scanned WHERE ts < prior_max
"""


def late_records(records: DataFrame, *, offsets_per_bucket: int = 1 << 16) -> DataFrame:
    """Records stamped earlier than a record already appended to their partition.

    ``prior_max`` is the largest timestamp among lower offsets of the same
    topic partition and ``lag_ms`` how far the record is behind it.  A topic
    partition can be huge, so the running maximum is split by offset ranges
    (see :mod:`ledgerline.operators.scan`).
    """
    bucket = F.floor(F.col("offset") / F.lit(offsets_per_bucket))
    scanned = running(records, ["topic", "partition"], [F.col("offset")], bucket,
                      [Measure("prior_max", F.col("ts"), op="max", inclusive=False)])
    late = scanned.where(F.col("ts") < F.col("prior_max"))
    lag = F.floor((F.unix_micros("prior_max") - F.unix_micros("ts")) / F.lit(1000)).cast("bigint")
    return late.select("topic", "partition", "offset", "ts", "prior_max", lag.alias("lag_ms"))


# DuckDB SQL stating the expected producer retries over the three raw exports (used by tests).
PRODUCER_RETRIES_SQL = """
WITH records AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", "key", "value" FROM (
    SELECT * FROM bought_log UNION ALL SELECT * FROM sold_log UNION ALL SELECT * FROM command_log)),
firsts AS (
  SELECT topic, "partition", "key", "value", "timestamp", min("offset") AS first_offset,
         count(*) AS copies
  FROM records GROUP BY topic, "partition", "key", "value", "timestamp")
SELECT r.topic, r."partition", r."offset", r."timestamp" AS ts, f.first_offset
FROM records r JOIN firsts f
  ON r.topic = f.topic AND r."partition" = f."partition" AND r."timestamp" = f."timestamp"
 AND r."key" IS NOT DISTINCT FROM f."key" AND r."value" IS NOT DISTINCT FROM f."value"
WHERE f.copies > 1 AND r."offset" > f.first_offset
"""


def producer_retries(records: DataFrame) -> DataFrame:
    """Records that repeat an earlier record of their partition: a producer retry.

    A retry carries the same key, payload, partition and timestamp as an
    earlier record at a lower offset.  The service counts every retry, so
    this shows how much retries inflate balances.  ``records`` holds distinct
    records (``topic, partition, offset, timestamp, key, value``); one row per
    retry with ``first_offset``, the offset of the first copy.  Copies are
    grouped with a hash aggregation (null key and null payload compare
    equal), so no group is sorted in one task.
    """
    group = ["topic", "partition", "key", "value", "timestamp"]
    firsts = records.groupBy(*group).agg(F.min("offset").alias("first_offset"),
                                         F.count(F.lit(1)).alias("_copies"))
    repeated = firsts.where(F.col("_copies") > 1).select(
        F.struct(*group).alias("_g"), "first_offset")
    keyed = records.withColumn("_g", F.struct(*group))
    return keyed.join(repeated, "_g").where(F.col("offset") > F.col("first_offset")).select(
        "topic", "partition", "offset", F.col("timestamp").alias("ts"), "first_offset")


def hot_tickers(deltas: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` instruments with the most deltas, and their share of all deltas.

    Ranked by count descending, then ticker ascending in UTF-8 byte order
    with the null ticker first.  Counting uses partial aggregation; the
    ranking is a top-k (each task keeps its best ``top``), and the total is a
    one-row aggregate joined on a constant, so nothing grows with the data.
    """
    counts = deltas.groupBy("ticker").agg(F.count(F.lit(1)).alias("deltas"))
    best = counts.orderBy(F.col("deltas").desc(), F.col("ticker").asc_nulls_first()).limit(top)
    total = deltas.agg(F.count(F.lit(1)).alias("_n")).withColumn("_j", F.lit(1))
    ranked = best.withColumn("_j", F.lit(1)).join(F.broadcast(total), "_j")
    order = Window.partitionBy("_j").orderBy(F.col("deltas").desc(), F.col("ticker").asc_nulls_first())
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"), "ticker", "deltas",
                         (F.col("deltas") / F.col("_n")).alias("share"))


def _misra_gries(counters: int):
    """Per-partition frequent-items summary with at most ``counters`` entries.

    Each Arrow batch is counted exactly, then merged into the running summary
    by the mergeable Misra-Gries rule: add counts, subtract the
    ``counters + 1``-th largest, keep what stays positive.  A summary
    undercounts any item by at most n / (counters + 1) for n rows seen.
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            seen += len(batch)
            # Tag values so that the null ticker is a key like any other.
            tagged = ("1" + batch["ticker"]).fillna("0")
            counts = tagged.value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        tickers = [None if t == "0" else t[1:] for t in summary.index.to_list()]
        items = pd.DataFrame({"ticker": pd.Series(tickers, dtype="object"),
                              "count": summary.to_numpy(dtype="int64"), "is_total": False})
        total = pd.DataFrame({"ticker": [None], "count": [seen], "is_total": [True]})
        yield pd.concat([items, total], ignore_index=True)

    return summarize


def approx_hot_tickers(deltas: DataFrame, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Every instrument with at least ``share`` of all deltas, with bounded error.

    Each task keeps a Misra-Gries summary of at most ``ceil(1/error)``
    counters; summaries are summed per ticker in a normal (distributed)
    aggregation, and the exact total is summed alongside.  Estimates
    undercount by at most ``error * N``, so reporting estimates of at least
    ``(share - error) * N`` finds every instrument at ``share`` and none below
    ``share - 2 * error``.  Only summaries are shuffled, never all keys.
    """
    counters = math.ceil(1 / error)
    summaries = deltas.select("ticker").mapInPandas(
        _misra_gries(counters), "ticker string, count bigint, is_total boolean")
    merged = summaries.groupBy("is_total", "ticker").agg(F.sum("count").alias("est"))
    total = merged.where(F.col("is_total")).select(F.col("est").alias("_n"), F.lit(1).alias("_j"))
    items = merged.where(~F.col("is_total")).withColumn("_j", F.lit(1))
    joined = items.join(F.broadcast(total), "_j")
    return joined.where(F.col("est") >= F.lit(share - error) * F.col("_n")).select(
        "ticker", F.col("est").cast("bigint").alias("est"))
