"""Batch jobs over a folder of topic exports, one per published query.

Every function takes the session and the folder of exports (see
:mod:`ledgerline.plans.tables`) and returns a DataFrame.  Jobs that publish
records or tables also write them, below ``out_dir`` or, by default, below
the shared work folder (``spark.checkpoint.dir``); they return what they
wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.payloads import encode_key, encode_quantity, encode_trade, utf8_text, \
    with_decoded_command, with_decoded_trade
from ledgerline.operators import audits as A
from ledgerline.operators import census
from ledgerline.operators import positions as POS
from ledgerline.operators import publish as PUB
from ledgerline.operators import quality as Q
from ledgerline.operators import store as S
from ledgerline.operators import trades as T
from ledgerline.operators.lots import match_lots
from ledgerline.plans.tables import Inputs, output_folder
from ledgerline.sources import topics as TP
from ledgerline.sources.versions import newest_version, next_version

# Moment of the point-in-time wallet report: midnight UTC starting 2026-03-16.
WALLET_AS_OF_MOMENT = dt.datetime(2026, 3, 16, 0, 0, 0, tzinfo=dt.timezone.utc)

_TRADE = ["partition", "offset", "ts", "readable", "ticker", "has_qty", "qty"]


# -- sources ---------------------------------------------------------------

def source_bought(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases as typed records with their log positions, unreadable ones included."""
    return Inputs(spark, folder).purchases.select(*_TRADE)


def source_sold(spark: SparkSession, folder: str) -> DataFrame:
    """Sales as typed records with their log positions; quantities keep their sign."""
    return Inputs(spark, folder).sales.select(*_TRADE)


def source_commands(spark: SparkSession, folder: str) -> DataFrame:
    """Position requests as typed records with their log positions."""
    return Inputs(spark, folder).requests.select("partition", "offset", "ts", "readable", "ticker")


def decode_trade_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct purchase or sale payload and what it decodes to."""
    ins = Inputs(spark, folder)
    payloads = ins.export("bought").select("value").unionByName(ins.export("sold").select("value"))
    decoded = with_decoded_trade(payloads.distinct(), "value", "d")
    return decoded.select(F.col("value").alias("payload"), "d.*")


def decode_command_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct request payload and what it decodes to."""
    payloads = Inputs(spark, folder).export("command").select("value").distinct()
    decoded = with_decoded_command(payloads, "value", "d")
    return decoded.select(F.col("value").alias("payload"), "d.*")


def replay_topic_text(spark: SparkSession, folder: str, export: str = "bought") -> DataFrame:
    """A whole topic from its first offset as readable key and value text."""
    records = TP.distinct_records(Inputs(spark, folder).export(export).select(
        "topic", "partition", "offset", "timestamp", "key", "value"))
    return records.select("partition", "offset", "timestamp", utf8_text(F.col("key")).alias("key_text"),
                          utf8_text(F.col("value")).alias("value_text"))


def dedupe_topic_files(spark: SparkSession, folder: str, out_dir: str | None = None,
                       export: str = "bought") -> DataFrame:
    """Compact a topic export so each record appears once; writes the compacted folder."""
    out = out_dir or output_folder(spark, "dedupe_topic_files", folder)
    version = TP.write_topic_version(TP.compact_topic(Inputs(spark, folder).export(export)), out)
    return TP.read_written_topic(spark, version)


# -- trades ----------------------------------------------------------------

def drop_null_records(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases whose payload decoded to a record."""
    return T.drop_null_records(Inputs(spark, folder).purchases).select(
        "partition", "offset", "ts", "ticker", "has_qty", "qty")


def bought_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Readable purchases as quantity changes keyed by instrument."""
    return T.bought_deltas(Inputs(spark, folder).purchases).select(
        "partition", "offset", "ts", "kind", "ticker", "has_qty", "qty")


def sold_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Valid sales as quantity changes, sign unchanged."""
    return T.sold_deltas(Inputs(spark, folder).sales).select(
        "partition", "offset", "ts", "kind", "ticker", "qty")


def key_commands(spark: SparkSession, folder: str) -> DataFrame:
    """Valid requests keyed by instrument."""
    return Inputs(spark, folder).valid_requests().select("partition", "offset", "ts", "kind", "ticker")


def merge_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase and sale deltas as one stream, duplicates kept."""
    return Inputs(spark, folder).merged_deltas().select(
        "topic", "partition", "offset", "ts", "kind", "ticker", "has_qty", "qty")


# -- balances --------------------------------------------------------------

def wallet_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Current balance per instrument over all countable deltas."""
    return POS.wallet_balances(Inputs(spark, folder).deltas())


def wallet_balances_negated_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Current balance per instrument with sale quantities subtracted."""
    return POS.wallet_balances(Inputs(spark, folder, negate_sales=True).deltas())


def wallet_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """The balance after every countable delta, in event order."""
    deltas = Inputs(spark, folder, distinct=False).deltas()
    return POS.wallet_changelog(deltas, dedupe=True).select(
        "topic", "partition", "offset", "ts", "ticker", "qty", "balance")


def portfolio_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid request answered with its instrument's balance at that moment."""
    ins = Inputs(spark, folder, distinct=False)
    return POS.portfolio_lookup(ins.deltas(), ins.valid_requests(), dedupe=True).select(
        "partition", "offset", "ts", "ticker", "balance")


def unanswered_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Valid requests that get no answer, and whether their instrument ever trades."""
    ins = Inputs(spark, folder, distinct=False)
    return POS.unanswered_requests(ins.deltas(), ins.valid_requests(), dedupe=True).select(
        "partition", "offset", "ts", "ticker", "never_traded")


def wallet_as_of(spark: SparkSession, folder: str,
                 moment: dt.datetime = WALLET_AS_OF_MOMENT) -> DataFrame:
    """Balance of every instrument at ``moment`` (UTC)."""
    return POS.wallet_as_of(Inputs(spark, folder).deltas(), moment)


def end_of_day_wallet(spark: SparkSession, folder: str) -> DataFrame:
    """Closing balance and net change per instrument and UTC trading day."""
    return POS.end_of_day_wallet(Inputs(spark, folder).deltas())


def hot_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten instruments with the most countable deltas."""
    return Q.hot_tickers(Inputs(spark, folder).deltas())


def approx_hot_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Instruments with at least 1% of countable deltas, estimated within 0.1%."""
    return Q.approx_hot_tickers(Inputs(spark, folder).deltas())


# -- saved balances --------------------------------------------------------

def restore_wallet_state(spark: SparkSession, folder: str) -> DataFrame:
    """Saved balance per instrument from the compacted wallet changelog."""
    return S.restore_wallet_state(Inputs(spark, folder).export("store"))


def merge_wallet_into_store(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Saved balances plus the window's deltas, upserted into the stored wallet table.

    The table is written as a new version beside the last complete one, so a
    failure loses nothing; instruments that only the table knows are kept.
    Returns the balances of this run.
    """
    ins = Inputs(spark, folder)
    merged = S.merge_wallet_into_store(S.restore_wallet_state(ins.export("store")), POS.balance_changes(ins.deltas()))
    out = out_dir or output_folder(spark, "merge_wallet_into_store", folder)
    table, last = merged.withColumn("updated", F.lit(True)), newest_version(spark, out)
    if last:
        old = spark.read.schema(merged.schema).parquet(last)
        kept = old.withColumn("_k", F.struct("ticker")).join(
            merged.select(F.struct("ticker").alias("_k")), "_k", "left_anti").select(*merged.columns)
        table = table.unionByName(kept.withColumn("updated", F.lit(False)))
    version = next_version(spark, out)
    table.write.parquet(version)
    return spark.read.schema(table.schema).parquet(version).where("updated").select(*merged.columns)


def resume_wallet_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Balance after every countable delta when starting from saved balances."""
    ins = Inputs(spark, folder, distinct=False)
    opening = S.restore_wallet_state(ins.export("store"))
    return POS.wallet_changelog(ins.deltas(), opening=opening, dedupe=True).select(
        "topic", "partition", "offset", "ts", "ticker", "qty", "balance")


def resume_portfolio_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Requests answered from saved balances and new trades."""
    ins = Inputs(spark, folder, distinct=False)
    opening = S.restore_wallet_state(ins.export("store"))
    return POS.portfolio_lookup(ins.deltas(), ins.valid_requests(), opening=opening, dedupe=True).select(
        "partition", "offset", "ts", "ticker", "balance")


def save_wallet_state(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write final balances as a compacted changelog a restart can restore."""
    state = POS.last_delta_time(Inputs(spark, folder).deltas())
    out = out_dir or output_folder(spark, "save_wallet_state", folder)
    written = TP.read_written_topic(spark, TP.write_topic_version(S.wallet_state_records(state), out))
    return written.select(F.col("key").cast("string").alias("key_json"),
                          F.col("value").cast("string").alias("value_json"),
                          F.col("timestamp").alias("ts"))


# -- publishing ------------------------------------------------------------

def encode_wallet_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each instrument's current balance as JSON key and value text."""
    balances = POS.wallet_balances(Inputs(spark, folder).deltas())
    return balances.select("ticker", encode_key(F.col("ticker")).alias("key_json"),
                           encode_quantity(F.col("balance")).alias("value_json"))


def _sink(spark: SparkSession, published: DataFrame, topic: str, out: str, output: str) -> DataFrame:
    TP.write_topic(PUB.to_envelope(published, topic), out)
    return PUB.from_envelope(TP.read_written_topic(spark, out), output)


def sink_delta(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write every merged delta to the delta topic folder."""
    out = out_dir or output_folder(spark, "sink_delta", folder)
    published = PUB.delta_records(Inputs(spark, folder).merged_deltas())
    return _sink(spark, published, TP.TOPIC_DELTA, out, "delta").select(*PUB.PUBLISHED)


def sink_wallet(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write every balance update to the wallet topic folder."""
    out = out_dir or output_folder(spark, "sink_wallet", folder)
    deltas = Inputs(spark, folder, distinct=False).deltas()
    published = PUB.wallet_records(POS.wallet_changelog(deltas, dedupe=True))
    return _sink(spark, published, TP.TOPIC_WALLET, out, "wallet").select(*PUB.PUBLISHED)


def sink_portfolio(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write every answered request to the portfolio topic folder."""
    ins = Inputs(spark, folder, distinct=False)
    out = out_dir or output_folder(spark, "sink_portfolio", folder)
    published = PUB.portfolio_records(POS.portfolio_lookup(ins.deltas(), ins.valid_requests(), dedupe=True))
    return _sink(spark, published, TP.TOPIC_PORTFOLIO, out, "portfolio").select(
        "src_partition", "src_offset", "ts", "key_json", "value_json")


def publish_trades(trades: DataFrame, location: str, topic: str, *, time_col: str, seq_col: str,
                   partition_col: str) -> None:
    """Bulk-load typed trades into a topic folder as keyless canonical JSON.

    The caller names the columns that give each record its time, its
    sequence number (the offset) and its partition.
    """
    value = encode_trade(F.col("ticker"), F.col("has_qty"), F.col("qty"))
    TP.write_topic(trades.select(*TP.envelope(F.lit(None), value, topic, F.col(partition_col),
                                              F.col(seq_col), F.col(time_col))), location)


def publish_canonical_purchases(spark: SparkSession, folder: str,
                                out_dir: str | None = None) -> DataFrame:
    """Readable purchases re-published as keyless canonical JSON."""
    out = out_dir or output_folder(spark, "publish_canonical_purchases", folder)
    readable = T.drop_null_records(Inputs(spark, folder).purchases)
    publish_trades(readable, out, TP.TOPIC_BOUGHT, time_col="ts", seq_col="offset",
                   partition_col="partition")
    written = TP.read_written_topic(spark, out)
    return written.select(F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
                          F.col("timestamp").alias("ts"), F.col("value").cast("string").alias("value_json"))


def position_keeping_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Replay the three input topics and publish the delta, wallet and portfolio topics.

    One running scan says everything there is to publish, and one write fills
    the three topic folders.  Running it again adds no record.  Returns every
    published record.
    """
    ins = Inputs(spark, folder, distinct=False)
    out = out_dir or output_folder(spark, "position_keeping_job", folder)
    PUB.write_published(PUB.service_rows(ins.merged_deltas(), ins.valid_requests(), dedupe=True), out)
    return PUB.read_published(spark, out)


# -- ingest and data quality ----------------------------------------------

def _all_records(ins: Inputs) -> DataFrame:
    """Typed records of the three inputs with their raw payloads."""
    purchases = T.trade_records(ins.export("bought"), T.KIND_PURCHASE, keep_value=True)
    sales = T.trade_records(ins.export("sold"), T.KIND_SALE, keep_value=True)
    requests = T.request_records(ins.export("command"), keep_value=True).select(
        *T.POSITION, "readable", "ticker", F.lit(None).cast("boolean").alias("has_qty"),
        F.lit(None).cast("bigint").alias("qty"), "value")
    return purchases.unionByName(sales).unionByName(requests)


def ingest_trade_topics(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load the three inputs into typed tables and set bad records aside.

    Writes ``typed/`` (records that feed the service, by ``kind``) and
    ``quarantine/`` (the others, with raw payloads).  Returns every record
    with its status.
    """
    out = out_dir or output_folder(spark, "ingest_trade_topics", folder)
    records = T.ingest_status(_all_records(Inputs(spark, folder))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ok = records.where(F.col("status") == "ok").drop("value", "status")
        ok.write.mode("overwrite").partitionBy("kind").parquet(os.path.join(out, "typed"))
        bad = records.where(F.col("status") != "ok")
        bad.write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    finally:
        records.unpersist()
    # With the schema given, a run without valid (or bad) records reads back as an empty table.
    typed = spark.read.schema(ok.schema).parquet(os.path.join(out, "typed")).withColumn("status", F.lit("ok"))
    quarantined = spark.read.schema(bad.schema).parquet(os.path.join(out, "quarantine")).drop("value")
    cols = ["topic", "partition", "offset", "ts", "kind", "status", "ticker", "has_qty", "qty"]
    return typed.select(*cols).unionByName(quarantined.select(*cols))


def bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records that can neither change a balance nor be answered, with a reason."""
    return Q.quarantine(T.bad_record_reason(_all_records(Inputs(spark, folder))))


def quarantine_bad_records(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write bad records with their raw bytes to a quarantine folder."""
    out = out_dir or output_folder(spark, "quarantine_bad_records", folder)
    bad_records(spark, folder).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def topic_validation_report(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Bad records per topic and reason; with ``strict`` raise when there are any."""
    report = Q.validation_report(bad_records(spark, folder))
    if strict:
        Q.fail_on_bad_records(report)
    return report


def payload_schema_census(spark: SparkSession, folder: str) -> DataFrame:
    """Fields and JSON types that the payloads of the three input topics hold, and since when."""
    ins = Inputs(spark, folder)
    return census.payload_schema_census(ins.export("bought").unionByName(ins.export("sold")).unionByName(ins.export("command")))


def producer_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Producer retries in the three input topics: later copies of a record."""
    ins = Inputs(spark, folder)
    frames = [TP.distinct_records(ins.export(name).select(
        "topic", "partition", "offset", "timestamp", "key", "value"))
        for name in ("bought", "sold", "command")]
    return Q.producer_retries(frames[0].unionByName(frames[1]).unionByName(frames[2]))


def late_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records stamped earlier than one already appended to their topic partition."""
    ins = Inputs(spark, folder)
    frames = [TP.distinct_records(ins.export(name).select(
        "topic", "partition", "offset", F.col("timestamp").alias("ts")))
        for name in ("bought", "sold", "command")]
    return Q.late_records(frames[0].unionByName(frames[1]).unionByName(frames[2]))


# -- audits ------------------------------------------------------------------

def restated_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Requests made before some of their instrument's earlier trades had arrived, with both balances."""
    ins = Inputs(spark, folder, distinct=False)
    arrived = A.arrival_times(ins.purchases.unionByName(ins.sales), dedupe=True)
    return A.restated_answers(arrived.where(F.col("qty").isNotNull()), ins.valid_requests(), dedupe=True)


def oversold_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Every period in which an instrument's balance was below zero."""
    return A.oversold_periods(Inputs(spark, folder, distinct=False).deltas(), dedupe=True)


def match_position_lots(spark: SparkSession, folder: str) -> DataFrame:
    """Every decrease of a position with the oldest increases it uses up, and what is still open."""
    return match_lots(Inputs(spark, folder, distinct=False).deltas(), dedupe=True)


def sale_sign_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Instruments whose balance is inflated by sales sent as positive quantities."""
    return A.sale_sign_audit(Inputs(spark, folder).deltas())


def instrument_code_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Instruments that differ only in the spelling of their code, and the balance split between them."""
    return A.instrument_code_variants(Inputs(spark, folder).deltas())


def backfill_rejected_records(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Balances and answers corrected by records that were dropped for unknown fields; writes the corrections.

    The corrections are a new version below the output folder each time, so a
    rerun adds none to those of the last run.
    """
    ins = Inputs(spark, folder)

    def decoded(name: str, kind: int, decode) -> DataFrame:
        raw = ins.export(name).select("topic", "partition", "offset", F.col("timestamp").alias("ts"), F.lit(kind).alias("kind"), "value")
        both = decode(decode(raw, "value", "_strict"), "value", "_lenient", known_keys=False)
        return both.where("_lenient.readable").select(*T.POSITION, "_lenient.*", (~F.col("_strict.readable")).alias("recovered"))

    trades = decoded("bought", T.KIND_PURCHASE, with_decoded_trade).unionByName(decoded("sold", T.KIND_SALE, with_decoded_trade))
    deltas = trades.where(F.col("qty").isNotNull()).select(*T.POSITION, "ticker", "qty", "recovered")
    requests = decoded("command", T.KIND_REQUEST, with_decoded_command).select(*T.POSITION, "ticker", "recovered")
    out = out_dir or output_folder(spark, "backfill_rejected_records", folder)
    version = next_version(spark, out)
    corrections = A.corrected_balances(deltas, requests, dedupe=True)
    corrections.write.parquet(version)
    return spark.read.schema(corrections.schema).parquet(version)
