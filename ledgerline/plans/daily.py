"""The service as a daily batch: one run per day, handing balances on to the next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import publish as PUB
from ledgerline.operators.positions import balance_changes
from ledgerline.operators.store import merge_wallet_into_store, restore_wallet_state
from ledgerline.operators.trades import KIND_REQUEST, POSITION, countable_deltas
from ledgerline.plans.tables import Inputs, output_folder
from ledgerline.sources.versions import latest_subfolder, newest_version, next_version

_BALANCES = "ticker string, balance bigint"


def opening_balances(spark: SparkSession, out: str, day: dt.date, saved: DataFrame) -> DataFrame:
    """The closing balances of the last day before ``day`` that was run, else the ``saved`` ones."""
    last = latest_subfolder(spark, f"{out}/balances", f"run_day={day}")
    return spark.read.schema(_BALANCES).parquet(newest_version(spark, last)) if last else saved.select("ticker", "balance")


def run_day(merged: DataFrame, requests: DataFrame, saved: DataFrame, day: dt.date, out: str) -> None:
    """Process the records stamped on ``day`` (UTC): publish what they cause and save every instrument's closing balance.

    ``merged`` deltas and ``requests`` may cover any period and hold repeated
    copies; only rows stamped on ``day`` are used.  Below ``out``, published records go to the topic folders and balances to a
    new version of the day's own.  Repeating a day adds no record and gives the
    same balances; repeat the days after it too if its input has changed.
    """
    spark = merged.sparkSession
    today = (F.col("ts") >= F.lit(f"{day} 00:00:00").cast("timestamp")) & (
        F.col("ts") < F.lit(f"{day + dt.timedelta(days=1)} 00:00:00").cast("timestamp"))
    opening = opening_balances(spark, out, day, saved)
    merged = merged.where(today)
    PUB.write_published(PUB.service_rows(merged, requests.where(today), opening=opening, dedupe=True), f"{out}/topics", run_day=str(day))
    # Summed from the day's deltas: keeping the published rows for it would fix their number of tasks, and so of files.
    moved = balance_changes(countable_deltas(merged.select(*POSITION, "ticker", "has_qty", "qty").distinct()))
    closing = merge_wallet_into_store(opening, moved).select("ticker", "balance")
    closing.write.parquet(next_version(spark, f"{out}/balances/run_day={day}"))


def daily_position_run(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Run every day on which the inputs hold records, in order, starting from the wallet store.

    The inputs are decoded once and kept by day, so each run reads its own day
    only.  Returns every published record with its ``run_day``.
    """
    ins = Inputs(spark, folder, distinct=False)
    out = (out_dir or output_folder(spark, "daily_position_run", folder)).rstrip("/")
    events = ins.merged_deltas().unionByName(ins.valid_requests(), allowMissingColumns=True).withColumn("day", F.to_date("ts"))
    typed = next_version(spark, f"{out}/typed")
    events.hint("rebalance", "day").write.partitionBy("day").parquet(typed)
    saved = next_version(spark, f"{out}/saved")
    restore_wallet_state(ins.export("store")).select("ticker", "balance").write.parquet(saved)
    events, saved = spark.read.schema(events.schema).parquet(typed), spark.read.schema(_BALANCES).parquet(saved)
    is_request = F.col("kind") == KIND_REQUEST
    for row in events.select("day").distinct().orderBy("day").collect():
        today = events.where(F.col("day") == row.day)
        run_day(today.where(~is_request), today.where(is_request), saved, row.day, out)
    written = PUB.read_envelopes(spark, f"{out}/topics")
    if written is None:
        return PUB.read_published(spark, f"{out}/topics").select(F.lit(None).cast("date").alias("run_day"), "*")
    return PUB.from_envelope(written, None, "run_day")


def last_balances(spark: SparkSession, out: str) -> DataFrame:
    """The balances that the last day run below ``out`` saved."""
    return spark.read.schema(_BALANCES).parquet(newest_version(spark, latest_subfolder(spark, f"{out.rstrip('/')}/balances", "s")))
