"""Packing tokenized documents into as few fixed-length sequences as possible.

Only the number of pieces per length matters for the plan, and there are no
more lengths than tokens in a sequence, so the plan is made from a histogram:

1. large lengths are split into groups of equal cardinality and rounded up to
   the longest of their group, which leaves few sizes;
2. for these sizes the best mix of configurations (how many pieces of each size
   share a sequence) is found by linear programming with generated columns;
3. the actual pieces take the places of their rounded sizes;
4. what is left over, and all small pieces, go where they fit best.

The plan assigns ranges of pieces of one length to ranges of sequences; every
piece finds its place from its number among the pieces of its length.
"""

from __future__ import annotations

import re
import unicodedata
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.staging import stage
from ledgerline.llm.text_blocks import text_blocks
from ledgerline.session import ship_package

# Runs of characters that are no Unicode white space; the tokenizer never looks across white space.
WORD = re.compile(r"[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
GROUP_BYTES = 8_000_000
KEPT_WORDS = 200_000


# Words of the code points below 0x180 (but two), which are composed already and have simple lower cases:
# contractions, runs of letters, single digits and runs of signs are encoded apart.
EARLY_WORD = re.compile(r"[!-~\x80-\u012f\u0131-\u017f]+")
_LETTERS, _DIGITS = ("".join(re.escape(chr(code)) for code in range(0x180) if unicodedata.category(chr(code))[0] == kind)
                     for kind in "LN")
EARLY_PARTS = re.compile(f"'(?:s|t|re|ve|m|ll|d)|[{_LETTERS}]+|[{_DIGITS}]|[^{_LETTERS}{_DIGITS}]+")


def byte_letters() -> list[str]:
    """The visible character that byte-level vocabularies write for each byte."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in visible else next(others)) for byte in range(256)]


class WordTokenizer:
    """Token ids of texts, each distinct word encoded once.

    The library spends most of its time on normalising and splitting; for
    words of early code points both are done here, and only its model runs.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def encode_part(self, part: str) -> bytes:
        """Ids of a lower-case part of a word."""
        ids = self.parts.get(part)
        if ids is None:
            written = part if part.isascii() else "".join([self.letters[byte] for byte in part.encode("utf-8")])
            ids = b"".join([token.id.to_bytes(4, "little") for token in self.model.tokenize(written)])
            self.parts[part] = ids
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.words) > KEPT_WORDS:
            self.words, self.parts = {}, {}
        known, rest = self.words, []
        split = [WORD.findall(text) for text in texts]
        for word in set().union(*split) - known.keys():
            if EARLY_WORD.fullmatch(word):
                parts = EARLY_PARTS.findall(word.lower())
                known[word] = b"".join([self.encode_part(part) for part in parts])
            else:
                rest.append(word)
        for word, encoding in zip(rest, self.tokenizer.encode_batch(rest, add_special_tokens=False)):
            known[word] = np.array(encoding.ids, "<u4").tobytes()
        return [b"".join([known[word] for word in words]) for words in split]


@cache
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenize every whole text, append ``end_id`` and cut what is longer than ``capacity``.

    Returns ``doc_id, piece, start, length, ids_crc32`` and, for packing,
    ``source`` and ``nth``: the piece is the ``nth`` of its length in its
    source.  A null or empty text is one piece of one token.
    """
    spark = documents.sparkSession
    ship_package(spark)
    definition = spark.sparkContext.broadcast(
        "\n".join(row.value for row in spark.read.text(tokenizer_file, wholetext=True).collect()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, source = _tokenizer(definition.value), TaskContext.get().partitionId()
        end, seen = end_id.to_bytes(4, "little"), np.zeros(capacity + 1, np.int64)
        for whole in batches:
            for first, last, _, _ in text_blocks(whole.column(1), GROUP_BYTES):
                batch = whole.slice(first, last - first)
                ids = [x + end for x in tokenizer.encode([text or "" for text in batch.column(1).to_pylist()])]
                row, piece, length, crc, nth = [], [], [], [], []
                for i, x in enumerate(ids):
                    for k, at in enumerate(range(0, len(x), 4 * capacity)):
                        part = x[at:at + 4 * capacity]
                        size = len(part) // 4
                        row.append(i)
                        piece.append(k)
                        length.append(size)
                        crc.append(zlib.crc32(part))
                        nth.append(seen[size])
                        seen[size] += 1
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                    pa.array([k * capacity for k in piece], pa.int64()), pa.array(length, pa.int64()),
                    pa.array(crc, pa.int64()), pa.array([source] * len(row), pa.int32()), pa.array(nth, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "source", "nth"])

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {key}, piece int, start long, length long, ids_crc32 long, source int, nth long")


def best_configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """How often to use which configuration (pieces of each size per sequence), rounded down to whole sequences."""
    m = len(sizes)
    basis = np.diag(capacity // sizes).astype(float)
    for _ in range(40 * m):
        inverse = np.linalg.inv(basis)
        worth = inverse.sum(axis=0)
        # The most valuable configuration: a knapsack over the tokens of a sequence.
        value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(int(sizes.min()), capacity + 1):
            fits = np.flatnonzero(sizes <= room)
            gain = worth[fits] + value[room - sizes[fits]]
            best = int(gain.argmax())
            value[room], choice[room] = value[room - 1], -1
            if gain[best] > value[room]:
                value[room], choice[room] = gain[best], fits[best]
        if value[capacity] <= 1 + 1e-7:
            break
        column, room = np.zeros(m), capacity
        while room > 0:
            if choice[room] >= 0:
                column[choice[room]] += 1
                room -= sizes[choice[room]]
            else:
                room -= 1
        amounts, change = inverse @ demand, inverse @ column
        ratio = np.where(change > 1e-9, np.maximum(amounts, 0) / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(ratio.argmin())] = column
    amounts = np.floor(np.linalg.solve(basis, demand) + 1e-6).astype(np.int64)
    return [(basis[:, j].astype(np.int64), int(amounts[j])) for j in range(m) if amounts[j] > 0]


def plan_packing(counts: np.ndarray, capacity: int, groups: int = 40, small: float = 1 / 3) -> np.ndarray:
    """Places for ``counts[length]`` pieces of every length.

    Returns rows (length, first piece, pieces, first sequence, offset): these
    consecutive pieces of the length go one each into consecutive sequences.
    """
    left = counts.copy()
    used = np.zeros_like(counts)  # pieces of each length that have their place
    places: list[tuple[int, int, int, int, int]] = []
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens to ranges (first sequence, sequences)
    sequences = 0

    def place(length: int, number: int, first: int, free: int) -> None:
        places.append((length, int(used[length]), number, first, capacity - free))
        used[length] += number
        left[length] -= number

    # Equal-cardinality groups of the large lengths, each as long as its longest.
    large = np.arange(int(capacity * small) + 1, capacity + 1)
    large = large[counts[large] > 0]
    if len(large):
        below = np.cumsum(counts[large])
        group = np.minimum((below - 1) * groups // below[-1], groups - 1)
        ends = np.append(np.flatnonzero(np.diff(group)), len(large) - 1)
        sizes, demand = large[ends], np.diff(below[ends], prepend=0)
        members = np.split(large, ends[:-1] + 1)
        for configuration, repeats in best_configurations(sizes, demand.astype(float), capacity):
            slots = [i for i in range(len(sizes)) for _ in range(configuration[i])]
            done = 0
            while done < repeats:
                # The longest pieces of each size; in the last place, the longest of all that still fits.
                # This lasts for as many sequences as there are pieces of exactly these lengths.
                chosen: list[int] = []
                for n, i in enumerate(slots, 1):
                    free_tokens = capacity - sum(chosen)
                    among = members[i] if n < len(slots) else large[large <= free_tokens]
                    free = [x for x in among[::-1].tolist() if left[x] > chosen.count(x) and x <= free_tokens]
                    if free:
                        chosen.append(free[0])
                if not chosen:
                    break
                number = min(repeats - done, *(int(left[x]) // chosen.count(x) for x in chosen))
                free_tokens = capacity
                for x in chosen:
                    place(x, number, sequences, free_tokens)
                    free_tokens -= x
                room.setdefault(free_tokens, []).append((sequences, number))
                sequences += number
                done += number

    for length in range(capacity, 0, -1):
        while left[length]:
            free = min((tokens for tokens in room if tokens >= length), default=0)
            if not free:
                number = -(-int(left[length]) // (capacity // length))
                free = capacity
                room[free] = [(sequences, number)]
                sequences += number
            first, available = room[free].pop()
            number = min(available, int(left[length]))
            if number < available:
                room[free].append((first + number, available - number))
            if not room[free]:
                del room[free]
            place(length, number, first, free)
            if free > length:
                room.setdefault(free - length, []).append((first, number))
    return np.array(sorted(places), np.int64).reshape(-1, 5)


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns a row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``.  Sequences are filled from offset 0 without gaps.
    Null and empty texts are packed as the end token alone; repeated rows are
    packed each; an empty table gives no rows.
    """
    spark = documents.sparkSession
    pieces = stage(token_pieces(documents, tokenizer_file, capacity, end_id), "token-pieces")
    per_source = pieces.groupBy("source", "length").count()
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # one row per length
        counts[row.length] = row["count"]
    plan = plan_packing(counts, capacity)
    shared = spark.sparkContext.broadcast(plan)
    earlier = Window.partitionBy("length").orderBy("source").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_source.select("source", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("base"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = shared.value
        keys = places[:, 0] << 48 | places[:, 1]
        for batch in batches:
            length, nth = (batch.column(name).to_numpy() for name in ("length", "nth"))
            at = np.searchsorted(keys, length << 48 | nth, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(places[at, 3] + nth - places[at, 1]), pa.array(places[at, 4])],
                [*batch.schema.names[:5], "sequence_id", "offset"])

    key = documents.schema["doc_id"].dataType.simpleString()
    return (pieces.join(bases, ["source", "length"])
            .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("nth") + F.col("base")).alias("nth"))
            .mapInArrow(run, f"doc_id {key}, piece int, start long, length long, ids_crc32 long, "
                             "sequence_id long, offset long"))
