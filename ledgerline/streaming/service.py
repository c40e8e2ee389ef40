"""The service as checkpointed Structured Streaming jobs.

Spark cannot join a stream to a streaming aggregate, and an update-mode sum
emits one row per key and micro-batch rather than one per trade.  So trades
and requests are unioned into one stream and each micro-batch is applied to
per-instrument balances in event order, so that a request sees the trades
before it; across micro-batches, rows are applied in arrival order, as the
service does.  State never expires and no watermark drops late records.

Two engines keep the balances:

* ``"tables"`` (default): ``foreachBatch`` runs the batch scan of
  :mod:`ledgerline.operators.publish` over the micro-batch, seeded with the
  balances after the previous batch.  Balances are a table below the
  checkpoint (:mod:`ledgerline.streaming.state`).  Everything runs in the JVM
  and a hot instrument is split across tasks as in batch jobs.  Records that
  the source delivers again are recognised by ranges of seen offsets, so this
  state grows with the gaps of a topic and not with its records.
* ``"state_store"``: a keyed stateful operator
  (``applyInPandasWithState``, or ``transformWithStateInPandas`` when seeded
  with saved balances) holds one balance per instrument in Spark's state
  store and applies each instrument's rows in pandas.  Python runs once per
  instrument and micro-batch, and an instrument's rows in one micro-batch go to
  one task, so bound micro-batch sizes (``maxFilesPerTrigger``,
  ``maxOffsetsPerTrigger``).  Repeated records are dropped by Spark's
  streaming deduplication, which remembers every record id.

Pass ``dedupe=False`` for sources that never repeat a record.  With
``on_invalid="fail"`` a stream stops at the first record that the service
cannot survive (see :func:`ledgerline.operators.trades.is_fatal`), and nothing
of its micro-batch is published; started again with the default, it goes on.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.payloads import with_decoded_command, with_decoded_trade
from ledgerline.operators import positions as POS
from ledgerline.operators import publish as PUB
from ledgerline.operators import trades as T
from ledgerline.operators.quality import BadRecordsError
from ledgerline.plans.tables import EXPORTS
from ledgerline.session import apply_required_conf
from ledgerline.sources import topics as TP
from ledgerline.streaming import keeper
from ledgerline.streaming.keeper import EMITTED, BalanceKeeper, keep_position
from ledgerline.streaming.state import BatchState, joined_ranges, latest_balances, new_records, offset_ranges

# The processor is sent to Python workers by value, so they need not import this package.
cloudpickle.register_pickle_by_value(keeper)

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_SOURCES = {"bought": (TP.TOPIC_BOUGHT, T.KIND_PURCHASE), "sold": (TP.TOPIC_SOLD, T.KIND_SALE),
            "command": (TP.TOPIC_COMMAND, T.KIND_REQUEST)}
Writer = Callable[[DataFrame, int], None]


def _raw_stream(spark: SparkSession, location: str, fmt: str, options: dict, name: str) -> DataFrame:
    """The records of one input topic as they arrive."""
    topic, kind = _SOURCES[name]
    path = topic if fmt == "kafka" else os.path.join(location, f"{EXPORTS[name]}.{fmt}")
    return TP.read_topic(spark, path, stream=True, fmt=fmt, options=options).select(
        *TP.RECORD_ID, F.col("timestamp").alias("ts"), F.lit(kind).alias("kind"), "key", "value")


def decode_records(raw: DataFrame) -> DataFrame:
    """Typed records of all kinds, with the ``reason`` why a record is bad; only bad ones keep their ``key`` and ``value``."""
    trade = F.col("kind") != T.KIND_REQUEST
    split = raw.withColumns({"_trade": F.when(trade, F.col("value")), "_request": F.when(~trade, F.col("value"))})
    decoded = with_decoded_command(with_decoded_trade(split, "_trade", "_t"), "_request", "_r")
    typed = T.bad_record_reason(decoded.select(
        *T.POSITION, "key", "value", F.when(trade, F.col("_t.readable")).otherwise(F.col("_r.readable")).alias("readable"),
        F.when(trade, F.col("_t.ticker")).otherwise(F.col("_r.ticker")).alias("ticker"),
        F.when(trade, F.col("_t.has_qty")).alias("has_qty"), F.col("_t.qty").alias("qty")))
    bad = F.col("reason").isNotNull()
    return typed.withColumns({name: F.when(bad, F.col(name)) for name in ("key", "value")})


def _stop_at_fatal(records: DataFrame) -> None:
    """Raise :class:`BadRecordsError` naming the first record that the service cannot survive, if there is one."""
    first = records.where(T.is_fatal()).orderBy("ts", "kind", "partition", "offset").first()
    if first is not None:
        raise BadRecordsError(f"invalid record at {first.topic}/{first.partition}@{first.offset}: {first.reason}")


def _run(spark: SparkSession, location: str, checkpoint: str, process: Callable[[DataFrame, int], None], *, fmt: str,
         options: dict | None, dedupe: bool, on_invalid: str, sources: tuple[str, ...] = tuple(_SOURCES)):
    """A stream writer that hands the typed, new records of each micro-batch to ``process``."""
    apply_required_conf(spark)
    if on_invalid not in ("drop", "fail"):
        raise ValueError(f"on_invalid must be 'drop' or 'fail', not {on_invalid!r}")
    opts = _source_options(location, fmt, options)
    raw = _raw_stream(spark, location, fmt, opts, sources[0])
    for name in sources[1:]:
        raw = raw.unionByName(_raw_stream(spark, location, fmt, opts, name))
    seen = BatchState(os.path.join(checkpoint, "seen"), joined_ranges)

    def apply(batch: DataFrame, batch_id: int) -> None:
        fresh = new_records(batch, seen.before(batch.sparkSession, batch_id)) if dedupe else batch
        records = decode_records(fresh).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if on_invalid == "fail":
                _stop_at_fatal(records)
            process(records, batch_id)
            if dedupe:
                seen.add(offset_ranges(records), batch_id)
        finally:
            records.unpersist()

    return raw.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)


def _source_options(location: str, fmt: str, options: dict | None) -> dict:
    return ({"kafka.bootstrap.servers": location} if fmt == "kafka" else {}) | dict(options or {})


def _merged(events: DataFrame) -> DataFrame:
    return events.where(F.col("kind") != T.KIND_REQUEST)


def balance_processor(root: str, write: Writer | None, opening: DataFrame | None = None, negate_sales: bool = False) -> Writer:
    """Processor of typed records that keeps balances below ``root`` and hands the service's rows to ``write``."""
    state = BatchState(root, latest_balances)
    saved = opening.select("ticker", F.coalesce("balance", F.lit(0)).cast("bigint").alias("balance")) if opening is not None else None

    def process(records: DataFrame, batch_id: int) -> None:
        spark = records.sparkSession
        balances = state.before(spark, batch_id)
        if saved is not None:
            # Balances of earlier micro-batches replace the saved ones.
            first = saved.withColumn("batch", F.lit(-1))
            balances = latest_balances(first.unionByName(balances.withColumn("batch", F.lit(0)))) if balances is not None else saved
        events = T.service_events(records)
        if write:
            write(PUB.event_rows(events, opening=balances, negate_sales=negate_sales), batch_id)
        moved = POS.balance_changes(T.countable_deltas(_merged(events), negate_sales=negate_sales))
        if balances is not None:
            before = balances.select(F.struct("ticker").alias("_k"), F.col("balance").alias("_before"))
            moved = moved.withColumn("_k", F.struct("ticker")).join(before, "_k", "left").select(
                "ticker", (F.col("balance") + F.coalesce("_before", F.lit(0))).alias("balance"))
        state.add(moved.select("ticker", F.col("balance").cast("bigint").alias("balance")), batch_id)

    return process


def _publisher(out_dir: str) -> Writer:
    """Writer of the three topic folders; a replayed micro-batch adds nothing twice."""
    return lambda rows, batch_id: PUB.write_published(rows, out_dir, batch=str(batch_id))


def _broker_publisher(options: dict) -> Writer:
    """Writer of the three broker topics."""
    return lambda rows, _: PUB.publish_to_kafka(rows, options)


def _row_writer(out_dir: str, outputs: tuple[str, ...], columns: list[str]) -> Writer:
    """Writer of chosen outputs as typed rows, one folder per micro-batch, replaced on replay."""

    def write(rows: DataFrame, batch_id: int) -> None:
        chosen = rows.where(F.col("output").isin(*outputs)).select(*columns)
        chosen.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={batch_id}"))

    return write


def _finish(writer):
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _with_files(options: dict | None, max_files_per_trigger: int | None) -> dict:
    return dict(options or {}) | ({"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {})


def _service_stream(spark: SparkSession, location: str, checkpoint: str, write: Writer, *, fmt: str, options: dict | None,
                    opening: DataFrame | None, dedupe: bool, engine: str, negate_sales: bool = False, on_invalid: str = "drop"):
    """A stream writer applying the service to the three inputs with ``engine``."""
    if engine == "tables":
        process = balance_processor(os.path.join(checkpoint, "balances"), write, opening, negate_sales)
        return _run(spark, location, checkpoint, process, fmt=fmt, options=options, dedupe=dedupe, on_invalid=on_invalid)
    if engine == "state_store":
        apply_required_conf(spark)
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
        streams = _typed_streams(spark, location, fmt, _source_options(location, fmt, options), dedupe)
        emitted = keep_balances(service_input(*streams, negate_sales=negate_sales, on_invalid=on_invalid), opening)
        return emitted.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    raise ValueError(f"engine must be 'tables' or 'state_store', not {engine!r}")


def run_service(spark: SparkSession, location: str, out_dir: str | None, checkpoint: str, *,
                fmt: str = "parquet", options: dict | None = None, opening: DataFrame | None = None,
                dedupe: bool = True, available_now: bool = True, trigger: str = "10 seconds",
                engine: str = "tables", negate_sales: bool = False, on_invalid: str = "drop", broker: dict | None = None):
    """Start the streaming service from the three input topics to the three output topics.

    ``location`` names the source: a folder of topic exports, or for
    ``fmt="kafka"`` the comma-separated bootstrap servers.  Output goes to topic
    folders below ``out_dir``, or, with the client options ``broker``, to the
    topics of a Kafka cluster.  Returns the started query; with
    ``available_now`` it stops once the input is drained.
    """
    writer = _service_stream(spark, location, checkpoint, _broker_publisher(broker) if broker else _publisher(out_dir), fmt=fmt,
                             options=options, opening=opening, dedupe=dedupe, engine=engine, negate_sales=negate_sales,
                             on_invalid=on_invalid)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=trigger)
    return writer.start()


def read_outputs(spark: SparkSession, out_dir: str) -> DataFrame:
    """Everything the streaming service wrote, as published records."""
    return PUB.read_published(spark, out_dir)


_BALANCE_ROW = ["output", *TP.RECORD_ID, "ts", "ticker", "balance"]


def run_balances(spark: SparkSession, location: str, out_dir: str, checkpoint: str, *,
                 opening: DataFrame | None = None, fmt: str = "parquet", options: dict | None = None,
                 dedupe: bool = True, max_files_per_trigger: int | None = None,
                 engine: str = "tables", on_invalid: str = "drop", outputs: tuple[str, ...] = ("wallet", "portfolio")):
    """Keep balances over the three streams, writing the rows of ``outputs``.

    ``wallet`` rows hold new balances, ``portfolio`` rows answers, and
    ``unanswered`` rows requests for instruments without any balance yet.
    Drains the available input and returns the finished query.
    """
    return _finish(_service_stream(
        spark, location, checkpoint, _row_writer(out_dir, outputs, _BALANCE_ROW), fmt=fmt,
        options=_with_files(options, max_files_per_trigger), opening=opening, dedupe=dedupe, engine=engine, on_invalid=on_invalid))


def read_balance_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows written by :func:`run_balances`."""
    schema = "output string, topic string, partition int, offset bigint, ts timestamp, " \
             "ticker string, balance bigint"
    return spark.read.schema(schema).option("basePath", out_dir).parquet(out_dir).select(*_BALANCE_ROW)


def run_delta_topic(spark: SparkSession, location: str, out_dir: str, checkpoint: str, *,
                    fmt: str = "parquet", options: dict | None = None, dedupe: bool = True,
                    max_files_per_trigger: int | None = None, on_invalid: str = "drop"):
    """Turn the purchase and sale streams into delta rows, each written exactly once and as soon as its record arrives."""
    columns = [*T.POSITION, "ticker", "has_qty", "qty"]
    write = _row_writer(out_dir, ("delta",), columns)
    return _finish(_run(spark, location, checkpoint, lambda records, batch: write(_merged(T.service_events(records)).withColumn("output", F.lit("delta")), batch),
                        fmt=fmt, options=_with_files(options, max_files_per_trigger), dedupe=dedupe, on_invalid=on_invalid,
                        sources=("bought", "sold")))


def run_wallet_table(spark: SparkSession, location: str, out_dir: str, checkpoint: str, *,
                     fmt: str = "parquet", options: dict | None = None, dedupe: bool = True,
                     max_files_per_trigger: int | None = None, on_invalid: str = "drop"):
    """Keep the per-instrument balance table below ``out_dir`` current over the purchase and sale streams.

    Each micro-batch adds the balances it changed; :func:`read_wallet_table`
    gives the table as it stands.
    """
    return _finish(_run(spark, location, checkpoint, balance_processor(out_dir, None), fmt=fmt,
                        options=_with_files(options, max_files_per_trigger), dedupe=dedupe, on_invalid=on_invalid,
                        sources=("bought", "sold")))


def read_wallet_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The balance table written by :func:`run_wallet_table`: ``ticker, balance``."""
    table = BatchState(out_dir, latest_balances).before(spark)
    return table if table is not None else spark.createDataFrame([], "ticker string, balance bigint")


_BAD_RECORD = "topic string, partition int, offset bigint, ts timestamp, reason string, fatal boolean, key binary, value binary"


def run_bad_records(spark: SparkSession, location: str, out_dir: str, checkpoint: str, *, fmt: str = "parquet",
                    options: dict | None = None, dedupe: bool = True, max_files_per_trigger: int | None = None,
                    on_invalid: str = "drop"):
    """Divert records that can neither change a balance nor be answered to the dead-letter folder ``out_dir``."""

    def process(records: DataFrame, batch_id: int) -> None:
        bad = records.where(F.col("reason").isNotNull()).withColumn("fatal", T.is_fatal())
        bad.select(*TP.RECORD_ID, "ts", "reason", "fatal", "key", "value").write.mode("overwrite").parquet(
            os.path.join(out_dir, f"batch={batch_id}"))

    return _finish(_run(spark, location, checkpoint, process, fmt=fmt, options=_with_files(options, max_files_per_trigger),
                        dedupe=dedupe, on_invalid=on_invalid))


def read_bad_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """The dead letters that :func:`run_bad_records` wrote."""
    return spark.read.schema(_BAD_RECORD).option("basePath", out_dir).parquet(out_dir).drop("batch")


# -- the keyed stateful operator ---------------------------------------------

def _typed_streams(spark: SparkSession, location: str, fmt: str, options: dict, dedupe: bool):
    """Typed purchase, sale and request streams.

    With ``dedupe`` repeated deliveries are dropped from the raw records
    before decoding; the deduplication's shuffle also spreads the rows, so
    the costly decoding runs in parallel after it.
    """
    def read(name):
        raw = _raw_stream(spark, location, fmt, options, name).select(*TP.RECORD_ID, F.col("ts").alias("timestamp"), "value")
        return raw.dropDuplicates(TP.RECORD_ID) if dedupe else raw

    purchases = T.trade_records(read("bought"), T.KIND_PURCHASE, distinct=False)
    sales = T.trade_records(read("sold"), T.KIND_SALE, distinct=False)
    requests = T.request_records(read("command"), distinct=False)
    return purchases, sales, requests


def service_input(purchases: DataFrame, sales: DataFrame, requests: DataFrame,
                  *, negate_sales: bool = False, on_invalid: str = "drop") -> DataFrame:
    """One stream of merged deltas and valid requests, ready for the processor."""
    merged = T.merge_deltas(T.bought_deltas(purchases), T.sold_deltas(sales, on_invalid=on_invalid))
    amount = F.col("qty")
    if negate_sales:
        amount = F.when(F.col("kind") == T.KIND_SALE, -amount).otherwise(amount)
    trades = merged.select(*T.POSITION, "ticker", "has_qty",
                           F.col("qty").isNotNull().alias("counts"),
                           F.coalesce(amount, F.lit(0)).cast("bigint").alias("amount"),
                           F.coalesce("qty", F.lit(0)).cast("bigint").alias("sent"))
    asks = T.key_commands(requests, on_invalid=on_invalid).select(
        *T.POSITION, "ticker", F.lit(None).cast("boolean").alias("has_qty"),
        F.lit(False).alias("counts"), F.lit(0).cast("bigint").alias("amount"),
        F.lit(0).cast("bigint").alias("sent"))
    return trades.unionByName(asks)


def keep_balances(events: DataFrame, opening: DataFrame | None = None) -> DataFrame:
    """Pass the service stream through the per-instrument balance keeper.

    ``opening`` (optional, a batch frame ``ticker, balance``) seeds the state
    before the first micro-batch.
    """
    spark = events.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    grouped = events.groupBy("ticker")
    if opening is None:
        # State travels with the data in Arrow batches: no round trip per instrument.
        return grouped.applyInPandasWithState(
            keep_position, outputStructType=EMITTED, stateStructType="balance long, opened boolean",
            outputMode="append", timeoutConf="NoTimeout")
    initial = opening.select("ticker", "balance").groupBy("ticker")
    return grouped.transformWithStateInPandas(
        statefulProcessor=BalanceKeeper(), outputStructType=EMITTED, outputMode="Append",
        timeMode="None", initialState=initial)
