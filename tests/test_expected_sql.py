"""Queries that need no payload decoding, against DuckDB SQL stating their results."""

import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerline.operators.quality import LATE_RECORDS_SQL, PRODUCER_RETRIES_SQL
from ledgerline.plans import queries as Q
from ledgerline.sources.topics import COMPACT_BOUGHT_LOG_SQL


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("bought_log", "sold_log", "command_log"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_late_records(spark, data_root, name):
    folder = os.path.join(data_root, name)
    got = Q.late_records(spark, folder).select(
        "topic", "partition", "offset", F.unix_micros("ts"), F.unix_micros("prior_max"), "lag_ms").collect()
    want = [(t, p, o, int(ts.timestamp() * 1_000_000), int(pm.timestamp() * 1_000_000), lag)
            for t, p, o, ts, pm, lag in _duck(folder, LATE_RECORDS_SQL)]
    assert Counter(map(tuple, got)) == Counter(want)


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_compaction(spark, data_root, name, scratch_dir):
    folder = os.path.join(data_root, name)
    got = Q.dedupe_topic_files(spark, folder, os.path.join(scratch_dir, "c")).select(
        "key", "value", "topic", "partition", "offset", F.unix_micros("timestamp"), "timestampType").collect()
    want = [(k, v, t, p, o, int(ts.timestamp() * 1_000_000), tt)
            for k, v, t, p, o, ts, tt in _duck(folder, COMPACT_BOUGHT_LOG_SQL)]
    norm = lambda r: tuple(bytes(x) if isinstance(x, (bytes, bytearray)) else x for x in r)
    assert Counter(map(norm, got)) == Counter(map(norm, want))


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_producer_retries(spark, data_root, name):
    folder = os.path.join(data_root, name)
    got = Q.producer_retries(spark, folder).select(
        "topic", "partition", "offset", F.unix_micros("ts"), "first_offset").collect()
    want = [(t, p, o, int(ts.timestamp() * 1_000_000), first)
            for t, p, o, ts, first in _duck(folder, PRODUCER_RETRIES_SQL)]
    assert Counter(map(tuple, got)) == Counter(want)
    assert want
