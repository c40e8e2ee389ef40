"""Byte-level BPE encoding and decoding by replaying merges over a vocabulary.

A batch of documents is split into words, and the distinct words are encoded
together: their bytes stand in one long row of symbols, an inverted index
holds the positions at which each mergeable pair occurs, and the merges are
applied in rank order.  Merging a pair touches only its two neighbours, whose
new pairs enter the index.  Documents are then written as the ids of their
words, so the work of merging grows with the vocabulary, not with the text.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import re
import unicodedata
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.text_blocks import text_blocks
from ledgerline.session import ship_package

# Letters and digits that Unicode gained after the version the tokenizer libraries know:
# first and last code point of each range.
NEWER_LETTERS = (
    "558 58b-58c 88f c5c cdc 208f 209d-209f a7ce-a7cf a7d2 a7d4 a7dd a7e2 a7f1 ab6c-ab6d 107bb-107bf "
    "10940-10959 10ec5-10ec7 10ed9-10eee 11b0a 11db0-11ddb 11df1 16ea0-16eb8 16ebb-16ed3 16ff2-16ff3 "
    "187f8-187ff 18cd6-18cda 18d09-18d20 18d80-18df2 18e00-19191 191a0-191d2 1b123-1b128 1b168 1d6a6 "
    "1df1f-1df24 1df2b-1df81 1df90-1df96 1dfcd-1dfff 1e6c0-1e6de 1e6e0-1e6e2 1e6e4-1e6e5 1e6e7-1e6ed "
    "1e6f0-1e6f4 1e6fe-1e6ff 2b73a-2b73f 2b81e 2cea2-2cead 323b0-33479 3d000-3fc3f")
NEWER_DIGITS = "11de0-11de9 1246f 12475-1247f 12550-12686 16ff4-16ff6"


def _class(ranges: str) -> str:
    return "[" + "".join("-".join(rf"\U{int(end, 16):08x}" for end in part.split("-"))
                         for part in ranges.split()) + "]"


LETTER = rf"[\p{{L}}--{_class(NEWER_LETTERS)}]"
DIGIT = rf"[\p{{N}}--{_class(NEWER_DIGITS)}]"


EARLY = 0x500


def _early(category: str) -> str:
    """A character class of the letters (L) or digits (N) among the first ``EARLY`` code points."""
    return "".join(re.escape(chr(code)) for code in range(EARLY) if unicodedata.category(chr(code))[0] == category)


def _pattern(letter: str, digit: str, neither: str, space: str, other: str) -> str:
    """Contractions; words, numbers and signs with the blank before them; white space."""
    return (rf"'(?:s|t|re|ve|m|ll|d)| ?(?:{letter}+|{digit}+|{neither}+)|{space}+(?!{other})|{space}+")


SPLIT = regex.compile(_pattern(LETTER, DIGIT, rf"[^\s{LETTER}{DIGIT}]", r"\s", r"\S"), regex.V1)
# The same for texts whose code points are all below EARLY, several times as fast.
LATER = re.compile(f"[^\0-{chr(EARLY - 1)}]")
_L, _N, _S = _early("L"), _early("N"), r"\t-\r \x85\xa0"
SPLIT_EARLY = re.compile(_pattern(f"[{_L}]", f"[{_N}]", f"[^{_S}{_L}{_N}]", f"[{_S}]", f"[^{_S}]"))

# Words merged together, bytes of text split before their new words are merged, and
# words kept between such groups; all three bound memory only.
REPLAY_WORDS = 150_000
GROUP_BYTES = 12_000_000
KEPT_WORDS = 200_000


def split_words(text: str) -> list[str]:
    """The pieces of a text within which bytes may merge."""
    return (SPLIT_EARLY if text.isascii() or not LATER.search(text) else SPLIT).findall(text)


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes to ids from a rank file of lines ``base64 rank``, read through Spark's file systems."""
    lines = spark.read.text(path).where("length(value) > 0").collect()
    return {base64.b64decode(token): int(rank) for token, rank in (row.value.split() for row in lines)}


class MergeTable:
    """Which neighbouring tokens merge, and the id and rank of the result."""

    NONE = np.iinfo(np.int32).max

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [(ranks[token[:cut]] << 32 | ranks[token[cut:]], rank) for token, rank in ranks.items()
                 for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks]
        table = np.array(sorted(pairs) or [(-1, 0)], np.int64)
        self.keys, self.ranks = table[:, 0].copy(), table[:, 1].astype(np.int32)
        # Ranges of ranks, each a quarter wider than the one before it.
        top = max(ranks.values(), default=0) + 1
        self.ranges = [int(256 * 1.25**i) for i in range(64) if 256 * 1.25**i < top] + [top]
        self.bytes = np.array([ranks.get(bytes([i]), -1) for i in range(256)], np.int32)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, ``NONE`` where the two never merge (ids below 0 mark word ends)."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], self.NONE)


def replay_merges(words: list[bytes], merges: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words in one row, and how many belong to each word, once no pair merges any more.

    Within a word the lowest rank goes first and of equal ranks the leftmost,
    so one step merges at most one occurrence per word; further ones wait in
    the index behind any lower rank that has come up.
    """
    data = np.frombuffer(b"\0" + b"\0".join(words) + b"\0", np.uint8)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    borders = np.concatenate([[0], np.cumsum(lengths + 1)])
    tokens = merges.bytes[data]
    tokens[borders] = -1
    word = np.repeat(np.arange(len(words) + 1, dtype=np.int32), np.diff(borders, append=len(data)))
    following = np.arange(1, len(data) + 1, dtype=np.int32)
    previous = np.arange(-1, len(data) - 1, dtype=np.int32)
    rank_at = np.append(merges.of(tokens[:-1], tokens[1:]), np.int32(merges.NONE))

    # Positions by rank are indexed for one range of ranks at a time; pairs that
    # merge in a later range wait in whole arrays until it is their turn.
    waiting = [np.flatnonzero(rank_at != merges.NONE).astype(np.int32)]
    for high in merges.ranges:
        at = np.concatenate(waiting)
        ranks = rank_at[at]
        waiting = [at[(ranks >= high) & (ranks != merges.NONE)]]
        at = at[ranks < high]
        ranks = rank_at[at]
        order = np.argsort(ranks, kind="stable")
        here, starts = np.unique(ranks[order], return_index=True)
        index = {rank: [part] for rank, part in zip(here.tolist(), np.split(at[order], starts[1:]))}
        queue = list(index)  # sorted, hence a heap
        while queue:
            rank = heapq.heappop(queue)
            at = index.pop(rank)
            at = np.concatenate(at) if len(at) > 1 else at[0]
            at = at[rank_at[at] == rank]
            if len(at) > 1:
                at.sort()
                owner = word[at]
                again = np.flatnonzero(owner[1:] == owner[:-1]) + 1
                if len(again):
                    index[rank] = [at[again]]
                    heapq.heappush(queue, rank)
                    at = np.delete(at, again)
            gone = following[at]
            after, before = following[gone], previous[at]
            tokens[at] = rank
            rank_at[gone] = merges.NONE
            tokens[gone] = -2
            following[at] = after
            previous[after] = at
            touched = np.concatenate([before, at])
            new = merges.of(tokens[touched], tokens[following[touched]])
            rank_at[touched] = new
            waiting.append(touched[(new >= high) & (new != merges.NONE)])
            soon = np.flatnonzero(new < high)
            for position, own in zip(soon.tolist(), new[soon].tolist()):
                if own in index:
                    index[own].append(touched[position:position + 1])
                else:
                    index[own] = [touched[position:position + 1]]
                    heapq.heappush(queue, own)
    left = tokens >= 0
    return tokens[left], np.bincount(word[left], minlength=len(words) + 1)[:len(words)]


def gather(flat: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The concatenation of ``flat[start:start + count]`` over all pairs of start and count."""
    ends = np.cumsum(counts)
    return flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)]


class Vocabulary(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class ByteBpe:
    """Encodes texts to token ids, and ids back to bytes, for one table of ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.merges = MergeTable(ranks)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_sizes = np.array([len(token) for token in tokens])
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.forget()

    def forget(self) -> None:
        """Drop the encoded words."""
        self.numbers = Vocabulary()
        self.ids = np.zeros(0, "<u4")  # of all words, by number
        self.counts = np.zeros(0, np.int64)

    def learn(self, new: list[bytes]) -> None:
        """Encode words that have just been numbered."""
        # A word that is a token as it stands is never merged.
        whole = np.array([self.ranks.get(word, -1) for word in new], np.int64)
        rest = [word for word, rank in zip(new, whole.tolist()) if rank < 0]
        merged, counts = [np.zeros(0, np.int32)], np.ones(len(new), np.int64)
        parts = [replay_merges(rest[at:at + REPLAY_WORDS], self.merges) for at in range(0, len(rest), REPLAY_WORDS)]
        if parts:
            counts[whole < 0] = np.concatenate([count for _, count in parts])
            merged = [tokens for tokens, _ in parts]
        ids = np.empty(counts.sum(), "<u4")
        is_whole = np.repeat(whole >= 0, counts)
        ids[is_whole], ids[~is_whole] = whole[whole >= 0], np.concatenate(merged)
        self.ids, self.counts = np.concatenate([self.ids, ids]), np.concatenate([self.counts, counts])

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.numbers) > KEPT_WORDS:
            self.forget()
        number = self.numbers.__getitem__
        split = [np.array(list(map(number, split_words(text))), np.int32) for text in texts]
        self.learn([word.encode("utf-8") for word in islice(self.numbers, len(self.counts), None)])
        starts = np.cumsum(self.counts) - self.counts
        return [gather(self.ids, starts[words], self.counts[words]) for words in split]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids of :meth:`encode_batch` stand for."""
        return gather(self.token_bytes, self.token_starts[ids], self.token_sizes[ids]).tobytes()


# Coders of this worker by the path of their ranks.
_coders: dict[str, ByteBpe] = {}


def encode_documents(documents: DataFrame, rank_file: str) -> DataFrame:
    """Encode every text and decode it again.

    Returns ``doc_id, n_tokens, ids, decoded_sha256, ids_sha256``: ``ids`` holds
    the ids as little-endian unsigned 32-bit integers.  A null or empty text
    has no tokens.  Whole texts are encoded, whatever their length, and
    strings that look like special tokens are ordinary text.
    """
    spark = documents.sparkSession
    ship_package(spark)
    ranks = spark.sparkContext.broadcast(read_ranks(spark, rank_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coders.get(rank_file) or _coders.setdefault(rank_file, ByteBpe(ranks.value))
        for whole in batches:
            for first, last, _, _ in text_blocks(whole.column(1), GROUP_BYTES):
                batch = whole.slice(first, last - first)
                ids = coder.encode_batch([text or "" for text in batch.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array(map(len, ids), pa.int64()),
                    pa.array([x.tobytes() for x in ids], pa.binary()),
                    pa.array([hashlib.sha256(coder.decode(x)).hexdigest() for x in ids], pa.string()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string())],
                    ["doc_id", "n_tokens", "ids", "decoded_sha256", "ids_sha256"])

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {key}, n_tokens long, ids binary, decoded_sha256 string, ids_sha256 string")
