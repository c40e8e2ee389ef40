"""Records the service publishes: deltas, balance updates and answers.

Each published record keeps the position of the input record that caused it.
In a topic folder the record's partition is ``source partition * 3 + kind``
and its offset is the source offset, so records caused by different input
topics never collide and a replay writes each record at the same place.

Published folders hold one topic per subfolder (``output=delta``,
``output=wallet`` and ``output=portfolio``), so one write fills all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerline.functions.payloads import encode_key, encode_quantity
from ledgerline.operators.positions import DEFAULT_BUCKET_SECONDS, event_order, wide
from ledgerline.operators.scan import Measure, running, time_bucket
from ledgerline.operators.trades import KIND_PURCHASE, KIND_REQUEST, KIND_SALE, POSITION
from ledgerline.sources import topics as TP

PUBLISHED = ["src_topic", "src_partition", "src_offset", "ts", "key_json", "value_json"]
OUTPUT_TOPICS = {"delta": TP.TOPIC_DELTA, "wallet": TP.TOPIC_WALLET, "portfolio": TP.TOPIC_PORTFOLIO}


def service_rows(merged: DataFrame, requests: DataFrame, *, opening: DataFrame | None = None, negate_sales: bool = False,
                 dedupe: bool = False) -> DataFrame:
    """Everything the service says about merged deltas and valid requests, in one running scan.

    Columns: output, topic, partition, offset, ts, kind, ticker, has_qty, qty,
    balance.  Each delta gives a ``delta`` row and, if its quantity holds a
    value, a ``wallet`` row with the new balance; each request gives a
    ``portfolio`` row with the balance at that moment, or an ``unanswered`` row
    if its instrument has none yet.  ``opening`` (``ticker, balance``) holds
    saved balances.  With ``dedupe`` repeated copies of a record count once.
    """
    trades = merged.select(*POSITION, "ticker", "has_qty", "qty")
    asks = requests.select(*POSITION, "ticker", F.lit(None).cast("boolean").alias("has_qty"),
                           F.lit(None).cast("bigint").alias("qty"))
    return event_rows(trades.unionByName(asks), opening=opening, negate_sales=negate_sales, dedupe=dedupe)


def event_rows(events: DataFrame, *, opening: DataFrame | None = None, negate_sales: bool = False, dedupe: bool = False) -> DataFrame:
    """The rows of :func:`service_rows` for merged deltas and valid requests that stand in one frame.

    Requests have a null ``has_qty`` and ``qty``.
    """
    amount = wide(F.coalesce("qty", F.lit(0)))
    if negate_sales:
        amount = F.when(F.col("kind") == KIND_SALE, -amount).otherwise(amount)
    saved = opening is not None
    seeds = opening.select("ticker", F.coalesce("balance", F.lit(0)).alias("opening"), F.lit(1).alias("opened")) if saved else None
    scanned = running(
        events, ["ticker"], event_order(), time_bucket(F.col("ts"), DEFAULT_BUCKET_SECONDS),
        [Measure("balance", amount, initial="opening" if saved else None),
         Measure("held", F.col("qty").isNotNull().cast("int"), initial="opened" if saved else None)], initial=seeds, dedupe=dedupe)
    outputs = (F.when(F.col("kind") == KIND_REQUEST, F.array(F.when(F.col("held") > 0, F.lit("portfolio")).otherwise(F.lit("unanswered"))))
               .when(F.col("qty").isNotNull(), F.array(F.lit("delta"), F.lit("wallet"))).otherwise(F.array(F.lit("delta"))))
    rows = scanned.select(F.explode(outputs).alias("output"), *POSITION, "ticker", "has_qty", "qty", "balance")
    known = F.col("output").isin("wallet", "portfolio")
    return rows.withColumn("balance", F.when(known, F.col("balance").cast("bigint")))


def _published(df: DataFrame, value_json: Column, *extra: str) -> DataFrame:
    return df.select(*extra, F.col("topic").alias("src_topic"), F.col("partition").alias("src_partition"),
                     F.col("offset").alias("src_offset"), "ts", "kind",
                     encode_key(F.col("ticker")).alias("key_json"), value_json.alias("value_json"))


def delta_records(deltas: DataFrame) -> DataFrame:
    """Delta topic records of merged deltas.

    The value is ``{"value":N}``, ``{"value":null}`` when the quantity holds
    null, and no payload at all for a purchase without a quantity.
    """
    value = F.when(F.col("has_qty"), encode_quantity(F.col("qty")))
    return _published(deltas, value)


def wallet_records(changelog: DataFrame) -> DataFrame:
    """Wallet topic records: the balance after each countable delta."""
    return _published(changelog, encode_quantity(F.col("balance")))


def portfolio_records(answers: DataFrame) -> DataFrame:
    """Portfolio topic records: each answered request with its balance."""
    return _published(answers.withColumn("kind", F.lit(KIND_REQUEST)),
                      encode_quantity(F.col("balance")))


def _envelope(published: DataFrame, topic: Column) -> list[Column]:
    part = F.col("src_partition") * 3 + F.col("kind")
    return TP.envelope(F.col("key_json"), F.col("value_json"), topic, part, F.col("src_offset"), F.col("ts"))


def to_envelope(published: DataFrame, topic: str) -> DataFrame:
    """Envelope rows for writing published records to a topic folder."""
    return published.select(*_envelope(published, F.lit(topic)))


def service_envelopes(rows: DataFrame) -> DataFrame:
    """Envelope rows, and the ``output`` each belongs to, of the published rows of :func:`service_rows`."""
    value = F.when(F.col("output") != "delta", encode_quantity(F.col("balance"))).when(F.col("has_qty"), encode_quantity(F.col("qty")))
    published = _published(rows.where(F.col("output").isin(*OUTPUT_TOPICS)), value, "output")
    topic = F.element_at(F.create_map(*[F.lit(x) for pair in OUTPUT_TOPICS.items() for x in pair]), F.col("output"))
    return published.select("output", *_envelope(published, topic))


def write_published(rows: DataFrame, out: str, **part: str) -> None:
    """Append the published rows of :func:`service_rows` to the topic folders below ``out``.

    ``part`` names one part of the output, such as a day or a micro-batch, that
    is written as a subfolder of its own.  Records that the part already holds
    are left out, so writing a part again adds none.
    """
    spark = rows.sparkSession
    new = service_envelopes(rows)
    written = read_envelopes(spark, out, **part)
    if written is not None:
        new = new.join(written.select("output", "partition", "offset"), ["output", "partition", "offset"], "left_anti")
    (new.withColumns({name: F.lit(value) for name, value in part.items()})
     .write.partitionBy("output", *part).mode("append").parquet(out))


def read_envelopes(spark: SparkSession, out: str, **part: str) -> DataFrame | None:
    """Envelope rows of the topic folders below ``out``, or of one part of them; None if nothing is written yet."""
    folders = "/".join([out.rstrip("/"), "output=*", *[f"{name}={value}" for name, value in part.items()]])
    if not TP.exists(spark, folders):
        return None
    schema = StructType([*TP.ENVELOPE_SCHEMA.fields, StructField("output", StringType())])
    return spark.read.schema(schema).option("basePath", out).parquet(folders)


def publish_to_kafka(rows: DataFrame, options: dict[str, str]) -> None:
    """Send the published rows of :func:`service_rows` to the broker's delta, wallet and portfolio topics, at least once."""
    broker_rows(rows).write.format("kafka").options(**options).save()


def broker_rows(rows: DataFrame) -> DataFrame:
    """Rows (topic, key, value) to hand to a broker; those of one key stand in event order."""
    kind = F.pmod(F.col("partition"), F.lit(3))
    return TP.in_key_order(service_envelopes(rows), [F.col("timestamp"), kind, F.col("partition"), F.col("offset")]).select(
        "topic", "key", "value")


def from_envelope(records: DataFrame, output: str | None = None, *extra: str) -> DataFrame:
    """Published records read back from a topic folder; ``output`` names the topic unless the rows do."""
    kind = F.pmod(F.col("partition"), F.lit(3))
    src_topic = (F.when(kind == KIND_PURCHASE, F.lit(TP.TOPIC_BOUGHT))
                 .when(kind == KIND_SALE, F.lit(TP.TOPIC_SOLD)).otherwise(F.lit(TP.TOPIC_COMMAND)))
    return records.select(*extra, F.lit(output).alias("output") if output else F.col("output"), src_topic.alias("src_topic"),
                          F.floor(F.col("partition") / 3).cast("int").alias("src_partition"),
                          F.col("offset").alias("src_offset"), F.col("timestamp").alias("ts"),
                          F.col("key").cast("string").alias("key_json"),
                          F.col("value").cast("string").alias("value_json"))


def read_published(spark: SparkSession, out: str) -> DataFrame:
    """Every record of the topic folders below ``out``: ``output`` and the source position, key and value."""
    rows = read_envelopes(spark, out)
    if rows is None:
        schema = StructType([*TP.ENVELOPE_SCHEMA.fields, StructField("output", StringType())])
        rows = spark.createDataFrame([], schema)
    return from_envelope(rows)
