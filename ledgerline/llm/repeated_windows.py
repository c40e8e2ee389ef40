"""Removal of word passages that an earlier document already holds.

Every run of ``length`` words is a window.  Counting all windows exactly would
shuffle a row per word of the corpus, so a count-min sketch goes first:

1. documents are dealt into blocks of a few megabytes; each block counts its
   windows in a sketch of its own and sends the touched counters, compressed,
   to the owners of the counter ranges;
2. an owner adds up the sketches.  Two windows may share a counter, so sums can
   be too high but never too low.  Each block learns which of its counters
   reached two;
3. only windows whose counters all did are grouped exactly, by 128-bit hashes:
   a block sends each distinct one once, with the first document that holds it,
   and learns whether an earlier document of another block holds it too.

The sketch has more counters than the corpus has windows, at every size, and
is never held in one place.  A window that a third of all documents share costs
one entry per block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.staging import stage
from ledgerline.llm.text_blocks import SPACE, SubstringHash, mix, text_blocks
from ledgerline.session import ship_package

# Text of a block, counters of an owner (as a power of two), and exact hashes of an owner on average.
BLOCK_BYTES = 8 << 20
OWNER_BITS = 22
OWNER_HASHES = 1 << 20
_LEAST = np.iinfo(np.int64).min
_REPLY = "block long, kind int, owner long, marks binary"


def pack(values: np.ndarray) -> bytes:
    """Whole numbers, compressed: their bytes of equal weight stand together."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(code: bytes) -> np.ndarray:
    """The numbers that :func:`pack` was given."""
    size = int.from_bytes(code[:8], "little")
    planes = np.frombuffer(pa.decompress(code[8:], 8 * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<u8").ravel()


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row of each word of a column of texts, and its hash."""
    rows, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for first, _, data, offsets in text_blocks(texts, end=b" "):
        starts, ends = word_edges(data)
        rows.append(first + np.searchsorted(offsets, starts, side="right") - 1)
        hashes.append(SubstringHash(data).of(starts, ends))
    return np.concatenate(rows), np.concatenate(hashes)


def word_edges(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a block begin and end."""
    edges = np.diff((~SPACE[data]).astype(np.int8), prepend=0, append=0)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def window_hashes(words: np.ndarray, length: int, seed: int) -> np.ndarray:
    """A hash of each run of ``length`` words, put together from runs of 1, 2, 4 and so on."""
    size = max(0, len(words) - length + 1)
    odd = np.uint64(0x9E3779B97F4A7C15)
    part, span, at, total = mix(words ^ np.uint64(seed)), 1, 0, np.zeros(size, np.uint64)
    while size and span <= length:
        if length & span:
            total = mix(total * odd + part[at:at + size])
            at += span
        part = mix(part[:-span] * odd + part[span:])
        span *= 2
    return total


def run_sizes(values: np.ndarray) -> np.ndarray:
    """The sizes of the runs of equal neighbours."""
    return np.diff(np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))) if len(values) else values


def unpack_marks(replies: list[bytes], owners: np.ndarray) -> np.ndarray:
    """The owners' answers as one flag per question; ``owners`` tells whom each question went to."""
    marks = [np.unpackbits(np.frombuffer(reply, np.uint8), count=size).astype(bool)
             for reply, size in zip(replies, run_sizes(owners), strict=True)]
    return np.concatenate([np.zeros(0, bool), *marks])


class Windows:
    """The windows of a block of documents: where they start, and two independent 64-bit hashes of each."""

    def __init__(self, documents: pa.Table, length: int):
        texts = documents.column("text").combine_chunks()
        self.word_row, words = word_hashes(texts)
        same = self.word_row[:max(0, len(words) - length + 1)] == self.word_row[length - 1:]
        self.starts = np.flatnonzero(same)
        ids = documents.column("doc_id").cast(pa.int64()).fill_null(_LEAST).to_numpy()
        self.document = ids[self.word_row[self.starts]]
        self.first, self.second = (window_hashes(words, length, seed)[self.starts] for seed in (0, 0x5851F42D4C957F2D))

    def counters(self, bits: int) -> np.ndarray:
        """The counter of each window in either row of the sketch, one row after the other."""
        return np.concatenate([self.first >> np.uint64(64 - bits), (self.second >> np.uint64(64 - bits)) + np.uint64(1 << bits)])

    def suspects(self, bits: int, replies: list[bytes]) -> np.ndarray:
        """The windows whose counters all reached two, given the owners' answers in order."""
        counters, place = np.unique(self.counters(bits), return_inverse=True)
        reached = unpack_marks(replies, counters >> np.uint64(OWNER_BITS))
        return np.flatnonzero(reached[place].reshape(2, -1).all(axis=0))

    def groups(self, suspects: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Suspects ordered by hashes, then document; where each group of equal ones begins; the group of each."""
        order = suspects[np.lexsort((self.document[suspects], self.second[suspects], self.first[suspects]))]
        a, b = self.first[order], self.second[order]
        new = np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))[:len(order)]
        return order, np.flatnonzero(new), np.cumsum(new) - 1


def _messages(block: int, owners: np.ndarray, *columns: np.ndarray) -> pa.Table:
    """One row per owner, with its part of each column packed; ``owners`` ascend."""
    cuts = np.flatnonzero(owners[1:] != owners[:-1]) + 1
    owner = owners[np.append(0, cuts)] if len(owners) else owners
    packed = [[pack(part) for part in np.split(column, cuts)] if len(owners) else [] for column in columns]
    return pa.table({"block": pa.array([block] * len(owner), pa.int64()), "owner": pa.array(owner.astype(np.int64)),
                     **{f"c{i}": pa.array(parts, pa.binary()) for i, parts in enumerate(packed)}})


def _answers(messages: pa.Table, kind: int, marks: list[np.ndarray]) -> pa.Table:
    return pa.table({"block": messages.column("block"), "kind": pa.array([kind] * len(messages), pa.int32()),
                     "owner": messages.column("owner"),
                     "marks": pa.array([np.packbits(mark).tobytes() for mark in marks], pa.binary())})


def _replies(answers: pa.Table, kind: int) -> list[bytes]:
    rows = zip(answers.column("kind").to_pylist(), answers.column("owner").to_pylist(), answers.column("marks").to_pylist())
    return [marks for own, _, marks in sorted(rows) if own == kind]


def _add_sketches(messages: pa.Table) -> pa.Table:
    """Owner of a counter range: which counters of each block reached two in all blocks together."""
    total, parts = np.zeros(1 << OWNER_BITS, np.uint8), []
    for cells, counts in zip(messages.column("c0").to_pylist(), messages.column("c1").to_pylist()):
        parts.append(unpack(cells) & np.uint64((1 << OWNER_BITS) - 1))
        total[parts[-1]] = np.minimum(total[parts[-1]] + unpack(counts), 2)
    return _answers(messages, 0, [total[cells] == 2 for cells in parts])


def _find_earlier(messages: pa.Table) -> pa.Table:
    """Owner of a hash range: which windows of each block an earlier document of another block holds."""
    first, second, document = ([unpack(code) for code in messages.column(c).to_pylist()] for c in ("c0", "c1", "c2"))
    sizes = [len(part) for part in first]
    a, b, ids = np.concatenate(first), np.concatenate(second), np.concatenate(document).view(np.int64)
    order = np.lexsort((ids, b, a))
    new = np.append(True, (a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1]))
    least = ids[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    earlier = np.zeros(len(order), bool)
    earlier[order] = least < ids[order]
    return _answers(messages, 1, np.split(earlier, np.cumsum(sizes)[:-1]))


def _without(texts: pa.Array, removed: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """The number of words of each text, and its words that are not ``removed``, joined by one blank."""
    counts, parts, at = [], [], 0
    for first, last, data, offsets in text_blocks(texts, end=b" "):
        starts, ends = word_edges(data)
        row = np.searchsorted(offsets, starts, side="right") - 1
        kept = ~removed[at:at + len(starts)]
        at += len(starts)
        counts.append(np.bincount(row, minlength=last - first))
        starts, ends, row = starts[kept], ends[kept], row[kept]
        # Each word takes the blank after it along, but for the last of its text.
        closing = np.append(row[1:] != row[:-1], True)[:len(row)]
        stops = ends + ~closing
        inside = np.zeros(len(data) + 1, np.int8)
        inside[starts] += 1
        inside[stops] -= 1
        data = data.copy()
        data[ends] = 32
        sizes = np.bincount(row, stops - starts, last - first).astype(np.int64)
        where = np.append(0, np.cumsum(sizes))
        parts.append(pa.Array.from_buffers(pa.large_string(), last - first, [
            None, pa.py_buffer(where), pa.py_buffer(data[np.cumsum(inside[:-1]) > 0])]))
    return (pa.array(np.concatenate([np.zeros(0, np.int64), *counts])),
            pa.concat_arrays(parts).cast(pa.string()) if parts else pa.array([], pa.string()))


def remove_earlier_windows(documents: DataFrame, length: int = 13) -> DataFrame:
    """Every document without the words of passages that a document with a smaller id holds as well.

    A word goes if some window of ``length`` consecutive words around it also
    stands in a document with a smaller ``doc_id``; all windows are judged on
    the input.  Words are what white space separates, compared as they are.
    Returns ``doc_id, n_words, n_removed, kept``: the remaining words joined by
    one blank.  A null, empty or blank text has no words; texts shorter than a
    window stay whole; repeats within one document stay, and so do those in
    rows that share an id.  Ids are whole numbers; a null id is the least.
    Other columns are ignored, and an empty table gives no rows.
    """
    ship_package(documents.sparkSession)
    size = documents.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    # At least one counter per byte in each row: several times the number of windows.
    bits = max(OWNER_BITS, int(size).bit_length())
    docs = documents.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(-(-size // BLOCK_BYTES) + 1)).alias("block"))
    key = documents.schema["doc_id"].dataType.simpleString()

    def sketch(block: tuple, rows: pa.Table) -> pa.Table:
        cells, counts = np.unique(Windows(rows, length).counters(bits), return_counts=True)
        return _messages(block[0].as_py(), cells >> np.uint64(OWNER_BITS), cells, counts)

    sketches = docs.groupBy("block").applyInArrow(sketch, "block long, owner long, c0 binary, c1 binary")
    counted = stage(sketches.groupBy("owner").applyInArrow(_add_sketches, _REPLY), "window-counts")

    hash_bits = max(0, (size // (8 * OWNER_HASHES)).bit_length())

    def ask(block: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        windows = Windows(rows, length)
        order, heads, _ = windows.groups(windows.suspects(bits, _replies(answers, 0)))
        order = order[heads]
        first = windows.first[order]
        owner = (first >> np.uint64(1)) >> np.uint64(63 - hash_bits)
        return _messages(block[0].as_py(), owner, first, windows.second[order], windows.document[order].view(np.uint64))

    asked = (docs.groupBy("block").cogroup(counted.groupBy("block"))
             .applyInArrow(ask, "block long, owner long, c0 binary, c1 binary, c2 binary"))
    earlier = stage(asked.groupBy("owner").applyInArrow(_find_earlier, _REPLY), "earlier-windows")
    answers = counted.unionByName(earlier)

    def strip(block: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        windows = Windows(rows, length)
        order, heads, group = windows.groups(windows.suspects(bits, _replies(answers, 0)))
        first = windows.first[order[heads]]
        owner = (first >> np.uint64(1)) >> np.uint64(63 - hash_bits)
        elsewhere = unpack_marks(_replies(answers, 1), owner)
        document = windows.document[order]
        again = windows.starts[order[elsewhere[group] | (document > document[heads][group])]]
        cover = np.zeros(len(windows.word_row) + 1, np.int64)
        np.add.at(cover, again, 1)
        np.subtract.at(cover, again + length, 1)
        removed = np.cumsum(cover[:-1]) > 0
        counts, kept = _without(rows.column("text").combine_chunks(), removed)
        gone = np.bincount(windows.word_row, removed, len(rows)).astype(np.int64)
        return pa.table({"doc_id": rows.column("doc_id"), "n_words": counts, "n_removed": pa.array(gone), "kept": kept})

    return (docs.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(strip, f"doc_id {key}, n_words long, n_removed long, kept string"))
