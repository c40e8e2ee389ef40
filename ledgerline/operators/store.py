"""Saved balances: restoring them from a compacted changelog, merging and saving.

The wallet store is a changelog topic: key ``{"ticker": T}``, value
``{"value": N}``, a null value deleting the instrument.  Compaction keeps the
latest record per key, but may be incomplete, so restoring takes the record
with the highest offset per instrument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.payloads import encode_key, encode_quantity, with_decoded_command, with_decoded_quantity
from ledgerline.sources.topics import TOPIC_WALLET_STORE, distinct_records, envelope


def restore_wallet_state(store: DataFrame) -> DataFrame:
    """Each instrument's saved balance: ``ticker, balance, ts``.

    Keys decode as request objects and values as quantity objects; records
    whose key, or non-null value, does not decode are ignored.  The latest
    record per instrument wins (highest offset); when it is a deletion the
    instrument gives no row.  One aggregation with partial aggregation,
    keyed by instrument.
    """
    base = store.select("topic", "partition", "offset", F.col("timestamp").alias("ts"), "key", "value",
                        F.col("value").isNull().alias("deleted"))
    decoded = with_decoded_quantity(with_decoded_command(base, "key", "k"), "value", "v")
    records = distinct_records(decoded.select(
        "topic", "partition", "offset", "ts", "deleted", F.col("k.readable").alias("key_ok"),
        F.col("k.ticker").alias("ticker"), F.col("v.readable").alias("value_ok"),
        F.col("v.value").alias("balance")))
    usable = records.where(F.col("key_ok") & (F.col("deleted") | F.col("value_ok")))
    latest = usable.groupBy("ticker").agg(
        F.max_by(F.struct("deleted", "balance", "ts"), F.struct("offset", "ts", "partition")).alias("w"))
    return latest.where(~F.col("w.deleted")).select(
        "ticker", F.col("w.balance").cast("bigint").alias("balance"), F.col("w.ts").alias("ts"))


def merge_wallet_into_store(opening: DataFrame, balances: DataFrame) -> DataFrame:
    """Upsert the window's balance changes into saved balances.

    ``opening`` is :func:`restore_wallet_state`'s output, ``balances`` the
    window's per-instrument sums (``ticker, balance``), in a wide type where
    the sum alone could exceed 64 bits.  One row per
    instrument with either; ``opened`` tells it had a saved balance.  Both
    sides hold one row per instrument, so the outer join is not skewed.
    """
    saved = opening.select(F.struct("ticker").alias("_k"), F.col("ticker").alias("_t1"),
                           F.coalesce("balance", F.lit(0)).alias("_open"))
    moved = balances.select(F.struct("ticker").alias("_k2"), F.col("ticker").alias("_t2"),
                            F.col("balance").alias("_moved"))
    both = saved.join(moved, F.col("_k") == F.col("_k2"), "full_outer")
    return both.select(
        F.when(F.col("_k").isNotNull(), F.col("_t1")).otherwise(F.col("_t2")).alias("ticker"),
        F.col("_k").isNotNull().alias("opened"),
        (F.coalesce("_open", F.lit(0)).cast("decimal(38,0)") + F.coalesce("_moved", F.lit(0))).cast("bigint").alias("balance"))


def wallet_state_records(state: DataFrame, *, partitions: int = 12) -> DataFrame:
    """Envelope rows of a compacted wallet changelog, one record per instrument.

    ``state`` holds ``ticker, balance, ts``.  A key always lands in the same
    partition (a hash of its key text); offsets count up within a partition
    in key order, so a restore reads exactly one record per instrument.
    """
    keyed = state.select(encode_key(F.col("ticker")).alias("key_json"),
                         encode_quantity(F.col("balance")).alias("value_json"), "ts")
    keyed = keyed.withColumn("_p", F.pmod(F.xxhash64("key_json"), F.lit(partitions)).cast("int"))
    numbered = keyed.withColumn(
        "_o", F.row_number().over(Window.partitionBy("_p").orderBy("key_json")) - 1)
    return numbered.select(*envelope(F.col("key_json"), F.col("value_json"), TOPIC_WALLET_STORE,
                                     F.col("_p"), F.col("_o"), F.col("ts")))
