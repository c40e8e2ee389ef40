"""Intermediate tables and bounded samples of the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import ship_package, work_root


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new table in the shared work folder and read it back.

    This cuts the lineage: what follows reads files that every executor sees,
    so losing an executor repeats no earlier step.  Each call gets a folder of
    its own below ``spark.checkpoint.dir``.
    """
    spark = df.sparkSession
    ship_package(spark)
    path = f"{work_root(spark).rstrip('/')}/ledgerline/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def learning_fold(key: Column, folds: int = 5) -> Column:
    """True where a row may be learned from: the checksum of its key is no multiple of ``folds``."""
    return F.crc32(key.cast("string")) % folds != 0


def bounded_sample(df: DataFrame, key: str, rows: int, seed: int = 7) -> DataFrame:
    """About ``rows`` rows of ``df``, chosen by a hash of ``key``; all rows if there are fewer.

    For fitting classifiers only.  The choice depends on the keys alone, not
    on how the rows are spread over files or tasks.
    """
    total = df.count()
    if total <= rows:
        return df
    buckets = 1 << 20
    return df.where(F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(buckets)) < rows * buckets // total)
