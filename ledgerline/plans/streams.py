"""Streaming jobs over a folder of topic exports, one per published query.

Each function drains the available input of its streams (``availableNow``)
with a checkpoint below the shared work folder, and returns what the query
wrote.  Running it again resumes from the checkpoint: input already
processed is neither lost nor repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.store import restore_wallet_state
from ledgerline.plans.tables import Inputs, output_folder
from ledgerline.streaming import service as S


def _dirs(spark: SparkSession, job: str, folder: str, out_dir: str | None) -> tuple[str, str]:
    base = out_dir or output_folder(spark, job, folder)
    return os.path.join(base, "out"), os.path.join(base, "checkpoint")


def position_keeping_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The whole service as one streaming query: three inputs, three topic folders."""
    out, checkpoint = _dirs(spark, "position_keeping_stream", folder, out_dir)
    S.run_service(spark, folder, out, checkpoint).awaitTermination()
    return S.read_outputs(spark, out)


def stream_wallet(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Balance updates and answers from the streaming balance keeper."""
    out, checkpoint = _dirs(spark, "stream_wallet", folder, out_dir)
    S.run_balances(spark, folder, out, checkpoint)
    return S.read_balance_rows(spark, out)


def stream_resume_from_store(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The balance keeper started from the saved balances of the wallet store."""
    out, checkpoint = _dirs(spark, "stream_resume_from_store", folder, out_dir)
    opening = restore_wallet_state(Inputs(spark, folder).export("store"))
    S.run_balances(spark, folder, out, checkpoint, opening=opening)
    return S.read_balance_rows(spark, out)


def stream_delta_topic(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Delta rows written exactly once by a streaming file sink."""
    out, checkpoint = _dirs(spark, "stream_delta_topic", folder, out_dir)
    S.run_delta_topic(spark, folder, out, checkpoint)
    return spark.read.parquet(out).select("topic", "partition", "offset", "ts", "kind", "ticker",
                                          "has_qty", "qty")


def stream_wallet_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The balance table kept current by a streaming aggregation."""
    out, checkpoint = _dirs(spark, "stream_wallet_table", folder, out_dir)
    S.run_wallet_table(spark, folder, out, checkpoint)
    return S.read_wallet_table(spark, out)


def stream_unanswered_requests(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Alerts on requests for instruments that have no balance when the request arrives."""
    out, checkpoint = _dirs(spark, "stream_unanswered_requests", folder, out_dir)
    S.run_balances(spark, folder, out, checkpoint, outputs=("unanswered",))
    return S.read_balance_rows(spark, out).select("partition", "offset", "ts", "ticker")


def stream_bad_records(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Records that the service cannot use, diverted to a dead-letter folder as they arrive."""
    out, checkpoint = _dirs(spark, "stream_bad_records", folder, out_dir)
    S.run_bad_records(spark, folder, out, checkpoint)
    return S.read_bad_records(spark, out)
