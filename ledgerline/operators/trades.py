"""Typed trade and request records, and the quantity changes they make.

Every frame here carries the record's log position so that later steps can
follow event order:

    topic, partition, offset   the record (distinct per row)
    ts                         the producer timestamp from the envelope
    kind                       0 purchase, 1 sale, 2 request

Event order is ``(ts, kind, partition, offset)``; it is total, because a
record's kind fixes its topic.

Rules the service follows for each kind of record:

* a purchase that does not read is dropped; one that reads feeds the delta
  topic even without a quantity (its delta carries no value);
* a sale must read and carry ``qty``; other sales are invalid;
* a request must read; other requests are invalid;
* a quantity change counts toward a balance only when its ``qty`` holds a
  value.  Sales keep the producer's sign unless ``negate_sales`` is set.

Invalid records never stop a job by default (``on_invalid="drop"``);
``on_invalid="fail"`` raises instead, naming the first bad record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.payloads import with_decoded_command, with_decoded_trade
from ledgerline.sources.topics import distinct_records

KIND_PURCHASE = 0
KIND_SALE = 1
KIND_REQUEST = 2

POSITION = ["topic", "partition", "offset", "ts", "kind"]


def _typed(envelope: DataFrame, kind: int, decoder, keep_value: bool, distinct: bool) -> DataFrame:
    base = envelope.select("topic", "partition", "offset", F.col("timestamp").alias("ts"),
                           F.lit(kind).alias("kind"), "value")
    typed = decoder(base, "value", "_d")
    if not keep_value:
        typed = typed.drop("value")
    once = distinct_records(typed) if distinct else typed
    fields = [F.col(f"_d.{f}").alias(f) for f in typed.schema["_d"].dataType.fieldNames()]
    return once.select(*POSITION, *fields, *(["value"] if keep_value else []))


def trade_records(envelope: DataFrame, kind: int, *, keep_value: bool = False,
                  distinct: bool = True) -> DataFrame:
    """One row per distinct purchase or sale record, readable or not.

    Columns: topic, partition, offset, ts, kind, readable, ticker, has_qty, qty
    (plus the raw ``value`` when ``keep_value``).  With ``distinct`` false,
    repeated rows of a record are kept (for sources known not to repeat).
    """
    return _typed(envelope, kind, with_decoded_trade, keep_value, distinct)


def request_records(envelope: DataFrame, *, keep_value: bool = False,
                    distinct: bool = True) -> DataFrame:
    """One row per distinct position-request record, readable or not.

    Columns: topic, partition, offset, ts, kind, readable, ticker.
    """
    return _typed(envelope, KIND_REQUEST, with_decoded_command, keep_value, distinct)


def _enforce(df: DataFrame, bad: Column, what: str, on_invalid: str) -> DataFrame:
    """Drop rows where ``bad`` holds, or stop the job on the first one."""
    if on_invalid == "drop":
        return df.where(~bad)
    if on_invalid == "fail":
        message = F.concat(F.lit(f"invalid {what} at "), F.col("topic"), F.lit("/"),
                           F.col("partition").cast("string"), F.lit("@"),
                           F.col("offset").cast("string"))
        return df.where(F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))
    raise ValueError(f"on_invalid must be 'drop' or 'fail', not {on_invalid!r}")


def drop_null_records(purchases: DataFrame) -> DataFrame:
    """Purchases whose payload decoded to a record; only unreadable ones go."""
    return purchases.where(F.col("readable")).drop("readable")


def bought_deltas(purchases: DataFrame) -> DataFrame:
    """Quantity changes of readable purchases, quantity as sent (possibly absent)."""
    return drop_null_records(purchases).select(*POSITION, "ticker", "has_qty", "qty")


def sold_deltas(sales: DataFrame, *, on_invalid: str = "drop") -> DataFrame:
    """Quantity changes of valid sales, the quantity's sign unchanged.

    A sale that does not read, or carries no ``qty``, is invalid.
    """
    valid = _enforce(sales, ~(F.col("readable") & F.col("has_qty")), "sale", on_invalid)
    return valid.select(*POSITION, "ticker", "has_qty", "qty")


def key_commands(requests: DataFrame, *, on_invalid: str = "drop") -> DataFrame:
    """Valid position requests keyed by the instrument they ask about."""
    valid = _enforce(requests, ~F.col("readable"), "request", on_invalid)
    return valid.select(*POSITION, "ticker")


def merge_deltas(bought: DataFrame, sold: DataFrame) -> DataFrame:
    """Both delta streams as one, duplicates kept (UNION ALL)."""
    return bought.unionByName(sold)


def service_events(records: DataFrame) -> DataFrame:
    """Deltas and valid requests of typed records of all kinds, in one pass over them.

    The same rows as :func:`merge_deltas` of both topics' deltas and
    :func:`key_commands`; requests have a null ``has_qty`` and ``qty``.
    """
    feeds = F.col("readable") & ((F.col("kind") != KIND_SALE) | F.col("has_qty"))
    return records.where(feeds).select(*POSITION, "ticker", "has_qty", "qty")


def countable_deltas(deltas: DataFrame, *, negate_sales: bool = False) -> DataFrame:
    """Merged deltas whose quantity holds a value: the ones that move a balance.

    With ``negate_sales`` sale quantities are subtracted instead of added.
    """
    qty = F.col("qty")
    if negate_sales:
        # The lowest quantity has no opposite in 64 bits.
        qty = qty.cast("decimal(20,0)")
        qty = F.when(F.col("kind") == KIND_SALE, -qty).otherwise(qty)
    return deltas.where(F.col("qty").isNotNull()).select(*POSITION, "ticker", qty.alias("qty"))


def valid_deltas(purchases: DataFrame, sales: DataFrame, *, negate_sales: bool = False,
                 on_invalid: str = "drop") -> DataFrame:
    """Quantity changes that count toward balances, from typed purchases and sales."""
    merged = merge_deltas(bought_deltas(purchases), sold_deltas(sales, on_invalid=on_invalid))
    return countable_deltas(merged, negate_sales=negate_sales)


def ingest_status(records: DataFrame) -> DataFrame:
    """Tag each typed record with its ingest status.

    ``ok``: feeds the service (a readable purchase, a readable sale with
    ``qty``, a readable request); ``unreadable``: the payload decodes to
    nothing; ``no_qty``: a readable sale without ``qty``.  Decoded fields of
    unreadable records are null.
    """
    status = (F.when(~F.col("readable"), F.lit("unreadable"))
              .when((F.col("kind") == KIND_SALE) & ~F.col("has_qty"), F.lit("no_qty"))
              .otherwise(F.lit("ok")))
    return records.withColumn("status", status).withColumn(
        "has_qty", F.when(F.col("readable"), F.col("has_qty")))


def bad_record_reason(records: DataFrame) -> DataFrame:
    """Tag records that can neither change a balance nor be answered.

    ``unreadable`` when the payload decodes to nothing; for trades, ``no_qty``
    without ``qty`` and ``null_qty`` when ``qty`` holds null.  Other records
    get a null reason; an odd or null ticker alone is not bad.
    """
    trade = F.col("kind") != KIND_REQUEST
    reason = (F.when(~F.col("readable"), F.lit("unreadable"))
              .when(trade & ~F.col("has_qty"), F.lit("no_qty"))
              .when(trade & F.col("qty").isNull(), F.lit("null_qty")))
    return records.withColumn("reason", reason)


def is_fatal() -> Column:
    """Whether a bad record (one with a ``reason``) is more than the service tolerates.

    It skips purchases that do not read or lack ``qty``; any other bad record is
    an error to it.  False for records that are not bad.
    """
    tolerated = (F.col("kind") == KIND_PURCHASE) & F.col("reason").isin("unreadable", "no_qty")
    return F.col("reason").isNotNull() & ~F.coalesce(tolerated, F.lit(False))
