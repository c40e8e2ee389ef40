"""The service's inputs, read from a folder of topic exports.

A folder holds one export per topic, named after its log:

    bought_log.parquet    purchases   (topic-bought)
    sold_log.parquet      sales       (topic-sold)
    command_log.parquet   requests    (topic-command)
    wallet_store.parquet  saved balances (wallet-store-changelog)

Each export is a file or folder of envelope rows.  ``Inputs`` reads them
lazily with the fixed envelope schema and builds the typed frames every job
starts from.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import trades as T
from ledgerline.session import apply_required_conf, work_path
from ledgerline.sources.topics import read_topic

EXPORTS = {"bought": "bought_log", "sold": "sold_log", "command": "command_log",
           "store": "wallet_store"}


@dataclass
class Inputs:
    """Typed views over a folder of topic exports."""

    spark: SparkSession
    folder: str
    fmt: str = "parquet"
    on_invalid: str = "drop"
    negate_sales: bool = False
    # False leaves repeated copies of a record in place, for steps that drop
    # them inside a shuffle of their own (see ledgerline.operators.scan).
    distinct: bool = True

    def __post_init__(self):
        apply_required_conf(self.spark)

    def export(self, name: str) -> DataFrame:
        path = os.path.join(self.folder, f"{EXPORTS[name]}.{self.fmt}")
        return read_topic(self.spark, path, fmt=self.fmt)

    @cached_property
    def purchases(self) -> DataFrame:
        return T.trade_records(self.export("bought"), T.KIND_PURCHASE, distinct=self.distinct)

    @cached_property
    def sales(self) -> DataFrame:
        return T.trade_records(self.export("sold"), T.KIND_SALE, distinct=self.distinct)

    @cached_property
    def requests(self) -> DataFrame:
        return T.request_records(self.export("command"), distinct=self.distinct)

    def merged_deltas(self) -> DataFrame:
        return T.merge_deltas(T.bought_deltas(self.purchases),
                              T.sold_deltas(self.sales, on_invalid=self.on_invalid))

    def deltas(self) -> DataFrame:
        """Countable deltas: the quantity changes that move balances."""
        return T.countable_deltas(self.merged_deltas(), negate_sales=self.negate_sales)

    def valid_requests(self) -> DataFrame:
        return T.key_commands(self.requests, on_invalid=self.on_invalid)


def output_folder(spark: SparkSession, job: str, source: str) -> str:
    """Default output folder of ``job`` run on ``source``, below the shared work folder.

    The same source always maps to the same folder, so a rerun finds what it
    has written and adds only what is new.
    """
    name = source if "://" in source else os.path.abspath(source)
    tag = hashlib.sha1(name.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return work_path(spark, job, tag)
