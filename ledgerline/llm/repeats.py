"""Removal of long passages that repeat anywhere in the corpus.

A passage counts as repeated if ``length`` bytes of it also start somewhere
else.  Every window of that many bytes is assigned to an anchor, the least of
the hashes of its short substrings, so equal windows have equal anchors
wherever they stand, and neighbouring windows mostly share one.  Runs of
windows with one anchor are compared by hash first.  Where an anchor has
several different runs, their texts meet in a suffix array, and the longest
previous factor of each suffix - the better of its matches with the nearest
smaller positions before and after it in suffix order - tells which windows
have occurred before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.staging import stage
from ledgerline.llm.text_blocks import SubstringHash, text_blocks
from ledgerline.session import ship_package

# Bytes of the substrings that can be anchors, and bytes hashed at once.
ANCHOR = 64
SEGMENT = 1 << 20
# Texts that share a suffix array, in bytes; an anchor with more runs than fit is compared window by window.
ARRAY_BYTES = 2_000_000
# A key that holds more than one row in this many is frequent; there are fewer such keys than this.
FREQUENT = 1000


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    size = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:size], ahead[width - 1:width - 1 + size])


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: row, first window's start in its row, windows, anchor hash, run hash."""
    parts = []
    for begin in range(0, max(1, len(data) - length + 1), SEGMENT):
        part = data[begin:begin + SEGMENT + length - 1]
        if len(part) < length:
            continue
        hashes = SubstringHash(part)
        grams = hashes.of_length(ANCHOR)
        low = np.uint64((1 << 21) - 1)
        packed = grams & ~low | np.arange(len(grams), dtype=np.uint64)
        anchor = (sliding_min(packed, length - ANCHOR + 1) & low).astype(np.int64)
        row = np.searchsorted(offsets, begin + np.arange(len(anchor)), side="right") - 1
        inside = begin + np.arange(len(anchor)) + length <= offsets[row + 1]
        new = np.append(True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]))
        starts = np.flatnonzero(inside & new)
        stop = np.append(np.flatnonzero(~inside | new), len(anchor))
        ends = stop[np.searchsorted(stop, starts, side="right")]
        parts.append((row[starts], begin + starts - offsets[row[starts]], ends - starts, grams[anchor[starts]],
                      hashes.of(starts, ends + length - 1)))
    return tuple(np.concatenate(x) for x in zip(*parts)) if parts else tuple(np.zeros(0, np.int64) for _ in range(5))


def suffix_order(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes at ``starts`` in order of their first ``length`` bytes, equal ones by position, and their ranks.

    Each step joins as many ranks, of neighbouring parts, as fit one number; ``starts`` ascend.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(len(data), np.uint64)
    for i in range(8):
        key = key << np.uint64(8) | padded[i:i + len(data)]
    known = 8
    while known < length:
        _, rank = np.unique(key, return_inverse=True)
        bits = max(1, int(rank.max()).bit_length())
        reach = min(known * (63 // bits), length)
        key = rank.astype(np.int64)
        for end in [*range(2 * known, reach, known), reach]:
            key <<= bits
            key[:len(key) - end + known] |= rank[end - known:]
        known = reach
    _, rank = np.unique(key[starts], return_inverse=True)
    return np.argsort(rank, kind="stable"), rank


def previous_factors(order: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each suffix matches an earlier, and a later, position in full compared length.

    The longest previous factor of a suffix lies at the nearest smaller
    position before or after it in suffix order.  Equal suffixes stand
    together in that order, by position, so a full-length match exists
    exactly if the neighbour before is equal; likewise after it for later ones.
    """
    ranks = rank[order]
    same = ranks[1:] == ranks[:-1]
    earlier, later = np.zeros(len(order), bool), np.zeros(len(order), bool)
    earlier[order[1:]], later[order[:-1]] = same, same
    return earlier, later


def _window_runs(starts: np.ndarray, marked: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Byte ranges covered by the marked windows, which begin at the ascending ``starts``."""
    hits = starts[marked]
    if not len(hits):
        return []
    cut = np.flatnonzero(np.diff(hits) > length)
    return list(zip(hits[np.append(0, cut + 1)].tolist(), (hits[np.append(cut, len(hits) - 1)] + length).tolist()))


def _join_spread(rows: DataFrame, found: DataFrame, keys: list[str], number: str, total: int) -> DataFrame:
    """``rows`` joined with ``found``, which has one row per key with the ``number`` of its rows out of ``total``.

    The few frequent keys are sent to all tasks, since a shuffle would gather
    all rows of such a key in one task.
    """
    many = F.col(number) > total // FREQUENT
    frequent = found.where(many)
    others = rows.join(F.broadcast(frequent.select(*keys)), keys, "left_anti").join(found.where(~many), keys)
    return rows.join(F.broadcast(frequent), keys).unionByName(others)


def repeated_ranges(documents: DataFrame, length: int = 400, keep_first: bool = True) -> DataFrame:
    """Byte ranges of repeated passages: rows (doc_id, start, end), which may overlap.

    With ``keep_first`` the first occurrence of a passage, by document id and
    position, is left out; otherwise every occurrence is listed.
    """
    ship_package(documents.sparkSession)
    key = documents.schema["doc_id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in text_blocks(batch.column(1)):
                row, start, windows, anchor, run = anchored_runs(data, offsets, length)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(first + row, pa.int64())), pa.array(start, pa.int64()),
                    pa.array(windows, pa.int32()), pa.array(anchor.astype(np.uint64).view(np.int64)),
                    pa.array(run.astype(np.uint64).view(np.int64))], ["doc_id", "start", "windows", "anchor", "run"])

    runs = stage(documents.select("doc_id", "text").mapInArrow(
        find, f"doc_id {key}, start long, windows int, anchor long, run long"), "anchored-runs")
    variants = stage(runs.groupBy("anchor", "run").agg(
        F.min(F.struct("doc_id", "start", "windows")).alias("first"), F.count("*").alias("copies")), "run-variants")
    crowded = variants.groupBy("anchor").agg(F.count("*").alias("variants")).where("variants > 1")

    # Runs that occur again as a whole.
    again = variants.where("copies > 1").select(
        "anchor", "run", "copies", F.col("first.doc_id").alias("d"), F.col("first.start").alias("s"))
    whole = _join_spread(runs, again, ["anchor", "run"], "copies", runs.count())
    if keep_first:
        whole = whole.where(~(F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("start") == F.col("s"))))
    whole = whole.select("doc_id", "start", (F.col("start") + F.col("windows") + length - 1).alias("end"))

    # One occurrence of each run whose anchor has others: its text goes to the anchor.
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, wanted = batch.column("text"), batch.column("wanted").to_pylist()
            rows, found = [], []
            for i, own in enumerate(wanted):
                text = texts[i].as_py().encode("utf-8")
                rows += [i] * len(own)
                found += [(x["start"], x["anchor"], x["variants"], text[x["start"]:x["start"] + x["windows"] + length - 1])
                          for x in own]
            start, anchor, number, text = zip(*found) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(start, pa.int64()),
                 pa.array(anchor, pa.int64()), pa.array(number, pa.int64()), pa.array(text, pa.binary())],
                ["doc_id", "start", "anchor", "variants", "text"])

    wanted = (_join_spread(variants, crowded, ["anchor"], "variants", variants.count())
              .select("first.*", "anchor", "variants")
              .groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "anchor", "variants")).alias("wanted")))
    texts = stage(documents.select("doc_id", "text").join(wanted, "doc_id").select("doc_id", "text", "wanted")
                  .mapInArrow(cut, f"doc_id {key}, start long, anchor long, variants long, text binary"), "run-texts")
    most = ARRAY_BYTES // (2 * length)
    total = texts.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "start"])
        data = np.frombuffer(b"".join(rows["text"]), np.uint8)
        sizes = rows["text"].map(len).to_numpy()
        windows, begins = sizes - length + 1, np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(rows)), windows)
        shift = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        order, rank = suffix_order(data, begins[owner] + shift, length)
        earlier, later = previous_factors(order, rank)
        marked = earlier if keep_first else earlier | later
        starts = rows["start"].to_numpy()[owner] + shift
        out, cuts = [], np.cumsum(windows)[:-1]
        for doc, own, hits in zip(rows["doc_id"], np.split(starts, cuts), np.split(marked, cuts)):
            out += [(doc, start, end) for start, end in _window_runs(own, hits, length)]
        return pd.DataFrame(out, columns=["doc_id", "start", "end"])

    groups = max(1, -(-total // ARRAY_BYTES))
    compared = (texts.where(F.col("variants") <= most).groupBy(F.pmod("anchor", F.lit(groups)).alias("bucket"))
                .applyInPandas(compare, f"doc_id {key}, start long, end long"))

    # Too many texts around one anchor: each window is looked up by its own hash.
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, hashes = [], [], []
            for i, (start, text) in enumerate(zip(batch.column("start").to_pylist(), batch.column("text").to_pylist())):
                own = SubstringHash(np.frombuffer(text, np.uint8)).of_length(length)
                rows.append(np.full(len(own), i))
                starts.append(start + np.arange(len(own)))
                hashes.append(own)
            rows = np.concatenate([np.zeros(0, np.int64), *rows])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows)), batch.column("anchor").take(pa.array(rows)),
                 pa.array(np.concatenate([np.zeros(0, np.int64), *starts])),
                 pa.array(np.concatenate([np.zeros(0, np.uint64), *hashes]).view(np.int64))],
                ["doc_id", "anchor", "start", "hash"])

    single = (texts.where(F.col("variants") > most)
              .mapInArrow(spread, f"doc_id {key}, anchor long, start long, hash long"))
    met = (single.groupBy("anchor", "hash").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start")).alias("first"))
           .where("n > 1"))
    alone = single.join(met, ["anchor", "hash"])
    if keep_first:
        alone = alone.where(F.struct("doc_id", "start") != F.col("first"))
    alone = alone.select("doc_id", "start", (F.col("start") + length).alias("end"))
    return whole.unionByName(compared).unionByName(alone)


def remove_repeats(documents: DataFrame, length: int = 400, keep_first: bool = True) -> DataFrame:
    """Every document without its repeated passages.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept`` with the remaining
    bytes in ``kept`` (a cut can fall within a character) and their digest in
    ``kept_sha256``.  Matches never cross documents and may overlap; all are
    judged on the input.  Null and empty texts have no bytes; texts shorter
    than ``length`` bytes stay whole.  Document ids must be unique.
    """
    key = documents.schema["doc_id"].dataType.simpleString()
    ranges = (repeated_ranges(documents, length, keep_first).groupBy("doc_id")
              .agg(F.collect_list(F.struct("start", "end")).alias("ranges")))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, ranges in zip(batch.column("text"), batch.column("ranges")):
                data = (text.as_py() or "").encode("utf-8")
                merged: list[list[int]] = []
                if ranges.is_valid:
                    fields = ranges.values
                    for start, end in sorted(zip(fields.field(0).to_pylist(), fields.field(1).to_pylist())):
                        if merged and start <= merged[-1][1]:
                            merged[-1][1] = max(merged[-1][1], end)
                        else:
                            merged.append([start, end])
                edges = [0, *(x for pair in merged for x in pair), len(data)]
                kept = b"".join([data[a:b] for a, b in zip(edges[::2], edges[1::2])])
                out.append((len(data), len(data) - len(kept), len(merged), kept, hashlib.sha256(kept).hexdigest()))
            columns = [list(x) for x in zip(*out)] or [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, kind) for x, kind in zip(columns, kinds))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    return (documents.select("doc_id", "text").join(ranges, "doc_id", "left").select("doc_id", "text", "ranges")
            .mapInArrow(strip, f"doc_id {key}, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"))
