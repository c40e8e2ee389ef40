"""Alignment of two tokenizers: which tokens of one stand for which tokens of the other.

Both tokenizers cut the same bytes.  Offsets where tokens of both end cut a
document into groups, and every token of one side in a group links with every
token of the other.  How many documents hold a link tells how dependable it is.

Most groups hold one token of either side, which then spell the same bytes.
For those the partner is known from a table over the first vocabulary, so they
are counted in vectors as long as that vocabulary.  Only links from other
groups are counted by a shuffle of pairs.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.packing import byte_letters
from ledgerline.llm.staging import stage
from ledgerline.llm.text_blocks import text_blocks
from ledgerline.session import ship_package

# Pairs that are looked up in a broadcast table, at most; the others are joined.
FREQUENT_PAIRS = 500_000
# Distinct words that a worker remembers the tokens of.
KEPT_WORDS = 300_000
WORD_START = re.compile(r"(?<=\S)(?= )")


class TokenizerPair:
    """Both tokenizers, the bytes of their tokens, and for each token of the first its equal of the second."""

    def __init__(self, first: bytes, second: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first, self.second = Tokenizer.from_str(first.decode("utf-8")), SentencePieceProcessor(model_proto=second)
        self.first.encode_special_tokens = True  # their strings in a text are ordinary text
        letters = {letter: bytes([byte]) for byte, letter in enumerate(byte_letters())}
        self.first_bytes = [b"".join(letters.get(x, x.encode("utf-8")) for x in self.first.id_to_token(i) or "")
                            for i in range(self.first.get_vocab_size())]
        self.second_bytes = [self._piece_bytes(i) for i in range(self.second.get_piece_size())]
        self.first_sizes, self.second_sizes = (np.array([len(x) for x in own], np.int64)
                                               for own in (self.first_bytes, self.second_bytes))
        # Of two pieces with the same bytes, an ordinary one goes before a single byte written as a number.
        ids = sorted(range(len(self.second_bytes)), key=lambda i: (not self.second.is_byte(i), -i))
        equal = {self.second_bytes[i]: i for i in ids}
        self.equal = np.array([equal.get(x, -1) if x else -1 for x in self.first_bytes], np.int64)
        self.words_apart = not any(re.search("[^▁]▁", self.second.id_to_piece(i)) for i in range(len(self.second_bytes)))
        self.known: dict[str, tuple[bytes, bytes] | None] = {}
        # How a token is written in a list of groups: followed by one of the same side, or by another.
        self.written = [f"{i}{end}" for size, ends in ((len(self.first_bytes), ",|"), (len(self.second_bytes), ",;"))
                        for end in ends for i in range(size)]

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        if self.second.is_byte(i):
            return bytes([int(piece[1:-1], 16)])
        return b"" if self.second.is_control(i) else piece.replace("▁", " ").encode("utf-8")

    def encode(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """Ids of either side for each text, as 32-bit integers; none where a side does not spell a blank and the text.

        Neither side joins a word with a blank after it, so each distinct word
        is encoded once, together with the blanks before it.
        """
        if len(self.known) > KEPT_WORDS:
            self.known = {}
        known = self.known
        split = [WORD_START.split(" " + text) if text and self.words_apart else [] for text in texts]
        new = [*set().union(*split) - known.keys()]
        known.update(zip(new, self._encode_whole(new)))
        out = []
        for text, words in zip(texts, split):
            pairs = [known[word] for word in words]
            if None in pairs or text and not pairs:
                # A word can have another spelling alone than in its text, such as a last blank.
                pairs = self._encode_whole([" " + text])
            out.append((b"", b"") if None in pairs else (b"".join([a for a, _ in pairs]), b"".join([b for _, b in pairs])))
        return out

    def _encode_whole(self, texts: list[str]) -> list[tuple[bytes, bytes] | None]:
        """Ids of either side for texts that begin with a blank; None where a side does not spell the text."""
        firsts = self.first.encode_batch_fast(texts, add_special_tokens=False)
        seconds = self.second.encode([text[1:] for text in texts], num_threads=1)
        return [(array("i", first).tobytes(), array("i", second).tobytes())
                if self._spells(self.first_bytes, first, text) and self._spells(self.second_bytes, second, text) else None
                for text, first, second in zip(texts, [x.ids for x in firsts], seconds)]

    @staticmethod
    def _spells(table: list[bytes], ids: list[int], text: str) -> bool:
        return b"".join([table[i] for i in ids]) == text.encode("utf-8")


@cache
def _pair(first: bytes, second: bytes) -> TokenizerPair:
    return TokenizerPair(first, second)


def merged(*keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct rows of ``keys`` in order, and the sum of ``times`` over each."""
    order = np.lexsort(keys[::-1])
    keys = [key[order] for key in keys]
    new = np.append(True, np.any([key[1:] != key[:-1] for key in keys], axis=0))[:len(order)]
    heads = np.flatnonzero(new)
    return (*[key[heads] for key in keys], np.add.reduceat(times[order], heads) if len(heads) else times[:0])


@dataclass
class Groups:
    """The aligned groups of a block of documents, over the tokens of all of them one after the other."""

    a: np.ndarray
    b: np.ndarray
    group_a: np.ndarray  # the group of each token
    group_b: np.ndarray
    document: np.ndarray  # the document of each group

    @classmethod
    def of(cls, pair: TokenizerPair, coded: list[tuple[bytes, bytes]]) -> "Groups":
        a, b = (np.frombuffer(b"".join([ids[side] for ids in coded]), np.int32).astype(np.int64) for side in (0, 1))
        ends_a, ends_b = np.cumsum(pair.first_sizes[a]), np.cumsum(pair.second_sizes[b])
        both = np.intersect1d(ends_a, ends_b, assume_unique=True)
        owner = np.repeat(np.arange(len(coded)), [len(ids[0]) // 4 for ids in coded])
        group_a, group_b = np.searchsorted(both, ends_a), np.searchsorted(both, ends_b)
        document = np.zeros(len(both), np.int64)
        document[group_a] = owner
        return cls(a, b, group_a, group_b, document)

    def written(self, pair: TokenizerPair, documents: int) -> list[str]:
        """Each document's groups as text, such as ``1,2|3;4|5,6``."""
        size_a, size_b = (np.bincount(own, minlength=len(self.document)) for own in (self.group_a, self.group_b))
        before_b, upto_a = np.cumsum(size_b) - size_b, np.cumsum(size_a)
        words = np.zeros(len(self.a) + len(self.b), np.int64)
        last_a, last_b = (np.append(own[1:] != own[:-1], True)[:len(own)] for own in (self.group_a, self.group_b))
        n_a, n_b = len(pair.first_bytes), len(pair.second_bytes)
        words[np.arange(len(self.a)) + before_b[self.group_a]] = self.a + n_a * last_a
        words[np.arange(len(self.b)) + upto_a[self.group_b]] = self.b + 2 * n_a + n_b * last_b
        ends = np.cumsum(np.bincount(self.document, size_a + size_b, documents).astype(np.int64))
        table, words = pair.written, words.tolist()
        return ["".join([table[i] for i in words[start:end]])[:-1] for start, end in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def links(self, pair: TokenizerPair) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
        """How often each document holds each link: (document, a, times) of equal tokens, (document, a, b, times) of others."""
        size_a, size_b = (np.bincount(own, minlength=len(self.document)) for own in (self.group_a, self.group_b))
        single = (size_a == 1) & (size_b == 1)
        left, right, where = self.a[single[self.group_a]], self.b[single[self.group_b]], np.flatnonzero(single)
        same = pair.equal[left] == right
        equal = [(self.document[where[same]], left[same], np.ones(int(same.sum()), np.int64))]
        single[where[~same]] = False
        # Groups of another shape: each distinct token of one side meets each of the other.
        group_a, a, times_a = merged(self.group_a[~single[self.group_a]], self.a[~single[self.group_a]],
                                     times=np.ones(int((~single[self.group_a]).sum()), np.int64))
        group_b, b, times_b = merged(self.group_b[~single[self.group_b]], self.b[~single[self.group_b]],
                                     times=np.ones(int((~single[self.group_b]).sum()), np.int64))
        start, stop = np.searchsorted(group_b, group_a), np.searchsorted(group_b, group_a, side="right")
        partners = stop - start
        i = np.repeat(np.arange(len(a)), partners)
        j = np.arange(len(i)) - np.repeat(np.cumsum(partners) - partners, partners) + start[i]
        document, a, b, times = merged(self.document[group_a[i]], a[i], b[j], times=times_a[i] * times_b[j])
        same = pair.equal[a] == b
        equal.append((document[same], a[same], times[same]))
        document_e, a_e, times_e = (np.concatenate(x) for x in zip(*equal))
        return merged(document_e, a_e, times=times_e), (document[~same], a[~same], b[~same], times[~same])


def _lists(document: np.ndarray, values: np.ndarray, documents: int) -> pa.Array:
    """A list per document of the values that ``document``, which ascends, assigns to it."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(document, np.arange(documents + 1)), pa.int32()),
                                    pa.array(values, pa.int64()))


def read_file(spark: SparkSession, path: str) -> bytes:
    """A small file: from the machine of the driver if it is there, else from any store that Spark reads."""
    if os.path.exists(path):
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).first().content)


def align_tokens(documents: DataFrame, first: str, second: str) -> DataFrame:
    """Align the tokens of every whole text in two vocabularies, and weigh the links over all documents.

    ``first`` names a byte-level vocabulary of the tokenizers library, which
    encodes a blank and the text; ``second`` a sentencepiece model, which adds
    that blank itself.  Returns per document:

    * ``n_a, n_b, n_groups, n_links``: tokens of either side, groups, and pairs
      of tokens that share a group;
    * ``groups``: digest of the groups written as ``a1,a2|b1;a3|b2,b3``;
    * ``count_sum``: over its links, in how many documents the link's pair of
      ids is linked;
    * ``n_best``: its links whose count is the highest for their first id.

    Texts that are null, empty, or that either side does not spell byte by byte
    have no tokens: zeros and an empty digest.  Repeated rows count each.
    """
    spark = documents.sparkSession
    ship_package(spark)
    files = spark.sparkContext.broadcast((read_file(spark, first), read_file(spark, second)))
    key = documents.schema["doc_id"].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, row = _pair(*files.value), TaskContext.get().partitionId() << 36
        for whole in batches:
            for begin, end, _, _ in text_blocks(whole.column(1)):
                batch, n = whole.slice(begin, end - begin), end - begin
                coded = pair.encode(batch.column(1).to_pylist())
                groups = Groups.of(pair, coded)
                (doc, a, times), (doc_o, a_o, b_o, times_o) = groups.links(pair)
                links = np.bincount(doc, times, n) + np.bincount(doc_o, times_o, n)
                texts = groups.written(pair, n)
                columns = {
                    "row": pa.array(row + np.arange(n)), "doc_id": batch.column(0),
                    "n_a": pa.array([len(x) // 4 for x, _ in coded], pa.int64()), "n_b": pa.array([len(x) // 4 for _, x in coded], pa.int64()),
                    "n_groups": pa.array(np.bincount(groups.document, minlength=n)), "n_links": pa.array(links.astype(np.int64)),
                    "groups": pa.array([hashlib.sha256(x.encode()).hexdigest() if x else "" for x in texts], pa.string()),
                    "same": _lists(doc, a, n), "same_times": _lists(doc, times, n), "a": _lists(doc_o, a_o, n),
                    "b": _lists(doc_o, b_o, n), "times": _lists(doc_o, times_o, n)}
                row += n
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    lists = ", ".join(f"{name} array<long>" for name in ("same", "same_times", "a", "b", "times"))
    aligned = stage(documents.select("doc_id", "text").mapInArrow(
        align, f"row long, doc_id {key}, n_a long, n_b long, n_groups long, n_links long, groups string, {lists}"), "aligned-tokens")

    def count_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            ids = batch.column(0).flatten().to_numpy()
            size = max(len(counts), int(ids.max(initial=-1)) + 1)
            counts = np.bincount(ids, minlength=size) + np.append(counts, np.zeros(size - len(counts), np.int64))
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["a", "n"])

    # Both are as long as the first vocabulary at most.
    equal = aligned.select("same").mapInArrow(count_equal, "a long, n long").groupBy("a").agg(F.sum("n").alias("n")).toArrow()
    pairs = stage(aligned.select(F.explode(F.arrays_zip("a", "b")).alias("p")).groupBy("p.a", "p.b").agg(F.count("*").alias("n")),
                  "token-pairs")
    highest = pairs.groupBy("a").agg(F.max("n").alias("n")).toArrow()
    size = 1 + max([pc.max(x.column("a")).as_py() for x in (equal, highest) if len(x)], default=0)
    counts, best = np.zeros(size, np.int64), np.zeros(size, np.int64)
    counts[equal.column("a").to_numpy()] = equal.column("n").to_numpy()
    best[highest.column("a").to_numpy()] = highest.column("n").to_numpy()
    best = np.maximum(best, counts)

    # All counts add up to the total, so no more than FREQUENT_PAIRS pairs reach their share of it.
    total = pairs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = F.col("n") * FREQUENT_PAIRS >= total
    known = pairs.where(frequent).toArrow()
    codes = known.column("a").to_numpy() << 32 | known.column("b").to_numpy()
    order = np.argsort(codes)
    shared = spark.sparkContext.broadcast((counts, best, codes[order], known.column("n").to_numpy()[order]))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best, codes, frequency = shared.value
        for batch in batches:
            n = len(batch)
            same, same_times, a, b, times = (batch.column(name).flatten().to_numpy() for name in ("same", "same_times", "a", "b", "times"))
            doc, doc_o = (np.repeat(np.arange(n), pc.list_value_length(batch.column(name)).to_numpy()) for name in ("same", "a"))
            code = a << 32 | b
            place = np.minimum(np.searchsorted(codes, code), max(len(codes) - 1, 0))
            found = codes[place] == code if len(codes) else np.zeros(len(code), bool)
            count = np.where(found, frequency[place], 0) if len(codes) else np.zeros(len(code), np.int64)
            totals, bests = np.zeros(n, np.int64), np.zeros(n, np.int64)
            for row, number, ids, weight in ((doc, counts[same], same, same_times), (doc_o, count, a, times)):
                np.add.at(totals, row, number * weight)
                np.add.at(bests, row, weight * ((number == best[ids]) & (number > 0)))
            rest = ~found
            columns = [*batch.columns[:7], pa.array(totals), pa.array(bests), *(_lists(doc_o[rest], x[rest], n) for x in (a, b, times))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:7], "count_sum", "n_best", "a", "b", "times"])

    weighed = stage(aligned.mapInArrow(
        weigh, f"row long, doc_id {key}, n_a long, n_b long, n_groups long, n_links long, groups string, count_sum long, n_best long, "
               "a array<long>, b array<long>, times array<long>"), "weighed-tokens")
    tops = spark.createDataFrame(pa.table({"a": np.arange(size), "top": best}))
    rest = (weighed.select("row", F.explode(F.arrays_zip("a", "b", "times")).alias("p")).select("row", "p.*")
            .join(pairs.where(~frequent), ["a", "b"]).join(F.broadcast(tops), "a")
            .groupBy("row").agg(F.sum(F.col("times") * F.col("n")).alias("more"),
                                F.sum(F.when(F.col("n") == F.col("top"), F.col("times")).otherwise(0)).alias("more_best")))
    return weighed.join(rest, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups")
