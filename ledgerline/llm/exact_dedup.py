"""Exact deduplication by exchange of compressed fingerprints.

Texts are equal when they are identical after each run of white space has been
replaced by one blank.  Instead of shuffling texts to find copies:

1. every document gets a short fingerprint of its normalised text; a source
   (one partition of the scan) sorts its fingerprints and sends each owner of
   a fingerprint range a Golomb-coded list of the distinct ones;
2. an owner sees which fingerprints came from more than one source and
   answers each source with a bitmap;
3. only the suspects (fingerprint met again here or elsewhere) have their
   texts shuffled and compared byte by byte, so a fingerprint collision never
   merges different texts.

A group of copies of any size is counted by partial aggregation, so it never
gathers in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.staging import stage

# Fingerprints one owner handles at most, on average.
OWNER_FINGERPRINTS = 1 << 22


def normalised(text: Column) -> Column:
    """The text with each run of white space as one blank; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def golomb_encode(values: np.ndarray) -> bytes:
    """Sorted non-negative integers as Golomb-Rice coded gaps.

    The first 9 bytes hold the count and the number of remainder bits.
    """
    gaps = np.diff(values, prepend=0)
    bits = max(0, int(np.log2(max(1.0, gaps.mean() * 0.69)))) if len(gaps) else 0
    quotients = gaps >> bits
    # Each gap is its quotient in ones, a zero, then the remainder in ``bits`` bits.
    ends = np.cumsum(quotients + 1 + bits)
    out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    if len(gaps):
        stops = ends - bits - 1
        marks = np.zeros(len(out) + 1, np.int8)
        np.add.at(marks, stops - quotients, 1)
        np.add.at(marks, stops, -1)
        out[:] = np.cumsum(marks[:-1])
        for bit in range(bits):
            out[stops + 1 + bit] = (gaps >> (bits - 1 - bit)) & 1
    return len(gaps).to_bytes(8, "little") + bytes([bits]) + np.packbits(out).tobytes()


def golomb_decode(code: bytes) -> np.ndarray:
    """The integers that :func:`golomb_encode` was given."""
    count, bits = int.from_bytes(code[:8], "little"), code[8]
    stream = np.unpackbits(np.frombuffer(code, np.uint8, offset=9))
    if not count:
        return np.zeros(0, np.int64)
    zeros = np.flatnonzero(stream == 0)
    stops = np.empty(count, np.int64)
    if bits == 0:
        stops[:] = zeros[:count]
    else:
        # The next stop is the first zero after this gap's remainder.
        following = np.searchsorted(zeros, zeros + bits + 1)
        at, order = 0, following.tolist()
        for i in range(count):
            stops[i] = at
            at = order[at] if at < len(order) else at
        stops = zeros[stops]
    starts = np.concatenate([[0], stops[:-1] + bits + 1])
    gaps = (stops - starts).astype(np.int64)
    for bit in range(bits):
        gaps = (gaps << 1) | stream[stops + 1 + bit]
    return np.cumsum(gaps)


def suspects(prints: DataFrame, owners: int, bits: int) -> DataFrame:
    """Ids of documents whose fingerprint occurs again, from rows (doc_id, fingerprint, source)."""

    def send(rows: pd.DataFrame) -> pd.DataFrame:
        keys = np.unique(rows["fingerprint"].to_numpy())
        owner = (keys.astype(np.float64) * (owners / 2.0**bits)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(owner)) + 1
        return pd.DataFrame([(int(rows["source"].iloc[0]), int(own[0]), golomb_encode(part))
                             for own, part in zip(np.split(owner, cuts), np.split(keys, cuts))],
                            columns=["source", "owner", "code"])

    def answer(messages: pd.DataFrame) -> pd.DataFrame:
        lists = [golomb_decode(code) for code in messages["code"]]
        keys, counts = np.unique(np.concatenate(lists), return_counts=True)
        repeated = keys[counts > 1]
        marks = [np.packbits(np.isin(x, repeated, assume_unique=True)).tobytes() for x in lists]
        return pd.DataFrame({"source": messages["source"], "owner": messages["owner"], "bitmap": marks})

    def pick(rows: pd.DataFrame, bitmaps: pd.DataFrame) -> pd.DataFrame:
        prints_here = rows["fingerprint"].to_numpy()
        keys, inverse, counts = np.unique(prints_here, return_inverse=True, return_counts=True)
        owner = (keys.astype(np.float64) * (owners / 2.0**bits)).astype(np.int64)
        repeated = counts > 1
        for own, bitmap in zip(bitmaps["owner"], bitmaps["bitmap"]):
            first, last = np.searchsorted(owner, [own, own + 1])
            repeated[first:last] |= np.unpackbits(np.frombuffer(bitmap, np.uint8), count=last - first).astype(bool)
        return rows.loc[repeated[inverse], ["doc_id"]]

    sent = prints.groupBy("source").applyInPandas(send, "source int, owner long, code binary")
    answers = sent.groupBy("owner").applyInPandas(answer, "source int, owner long, bitmap binary")
    return (prints.groupBy("source").cogroup(answers.groupBy("source"))
            .applyInPandas(pick, prints.select("doc_id").schema))


def find_copies(documents: DataFrame) -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  The smallest
    id of a group stays.  Null and empty texts are equal to each other; an
    empty table gives no rows; other columns are ignored.
    """
    spark = documents.sparkSession
    docs = documents.select("doc_id", "text")
    text = normalised(F.col("text"))
    prints = stage(
        docs.select("doc_id", text.alias("text"))
        .select("doc_id", F.sha2("text", 256).alias("text_sha256"), F.xxhash64("text").alias("h"),
                F.spark_partition_id().alias("source")), "fingerprints")
    total = prints.count()
    # Enough bits that about one document in a thousand is a false suspect.
    bits = min(52, max(16, total.bit_length() + 10))
    owners = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), total >> 12), total // OWNER_FINGERPRINTS)
    short = prints.select("doc_id", "source", F.shiftrightunsigned("h", 64 - bits).alias("fingerprint"))
    again = suspects(short, owners, bits)
    groups = (docs.join(again, "doc_id", "left_semi").select("doc_id", text.alias("text"))
              .groupBy("text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1")
              .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    keep = F.coalesce("keep_id", "doc_id")
    return (prints.join(groups, "text_sha256", "left")
            .select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    (keep == F.col("doc_id")).alias("kept"), "text_sha256"))
