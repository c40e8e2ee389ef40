"""Exact similarity join of documents on word n-grams, with adaptive prefixes.

Two documents link if the Jaccard similarity of their sets of n-word shingles
reaches a threshold.  Shingles are put in one global order, rare ones first.
Documents that link must then share at least ``k`` shingles among the first
few of each: the ``k``-prefix, one shingle longer for every further match
asked for.  Each document picks the ``k`` whose estimated cost of reading
postings and checking candidates is least.

How common a shingle is, blocks of documents ask the owners of ranges of
hashes.  Two shingles may count as one, so a count can be too high but never
too low: a shingle counted once stands in one document only and links nothing.
The ranges grow in number with the texts, so the counts stay as good.

A group of near copies would still meet as all its pairs.  So documents are
first compared with a few centres of each posting list only, which puts near
copies into groups.  Links within a group come from where its documents differ
(:mod:`ledgerline.llm.near_groups`); after that only pairs of different groups
are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.near_groups import links_within
from ledgerline.llm.repeated_windows import pack, unpack
from ledgerline.llm.staging import stage
from ledgerline.llm.text_blocks import SPACE, SubstringHash, mix, text_blocks
from ledgerline.session import ship_package

# Text of a block, hash values of an owner (as a power of two), and steps in which a doubled count is told apart.
BLOCK_BYTES = 8 << 20
OWNER_BITS = 24
STEPS = 4
# Most shared prefix shingles asked for, and the cost of checking a candidate against reading a posting.
MOST_MATCHES = 6
CHECK_COST = 20.0
CENTRES = 3
# Similarity, in percent, from which two documents belong to one group of near copies.
NEAR = 50


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of each text of a block (each text ends in a blank): owners and hashes, sorted.

    Letters A to Z count as a to z.  A text with fewer words is one shingle;
    one without words has none.
    """
    lower = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    inside = ~SPACE[lower]
    edges = np.diff(inside.astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = SubstringHash(lower).of(starts, ends)
    owner = np.searchsorted(offsets, starts, side="right") - 1
    counts = np.bincount(owner, minlength=len(offsets) - 1)
    # The words left in the text from each word on decide how many its shingle takes.
    rest = (np.cumsum(counts)[owner] - np.arange(len(owner)))
    size = np.minimum(words, counts[owner])
    shingle = np.zeros(len(owner), np.uint64)
    for i in range(words):
        at = np.minimum(np.arange(len(owner)) + i, len(owner) - 1)
        shingle = np.where(i < size, mix(shingle * np.uint64(0x9E3779B97F4A7C15) + hashes[at] + np.uint64(1)), shingle)
    whole = rest >= size
    owner, shingle = owner[whole], shingle[whole]
    order = np.lexsort((shingle, owner))
    owner, shingle = owner[order], shingle[order]
    new = np.append(True, (owner[1:] != owner[:-1]) | (shingle[1:] != shingle[:-1]))
    return owner[new], shingle[new]


def block_shingles(texts: pa.ChunkedArray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of each text of a column: rows and hashes, sorted."""
    rows, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for first, _, data, offsets in text_blocks(texts.combine_chunks(), end=b" "):
        owner, shingles = shingle_sets(data, offsets, words)
        rows.append(owner + first)
        hashes.append(shingles)
    return np.concatenate(rows), np.concatenate(hashes)


def ask_counts(block: int, shingles: np.ndarray, bits: int) -> pa.Table:
    """A block's questions to the owners of hash ranges: its distinct hashes, cut to ``bits``, and how often it has each."""
    cells, counts = np.unique(shingles >> np.uint64(64 - bits), return_counts=True)
    owner = cells >> np.uint64(OWNER_BITS)
    cuts = np.flatnonzero(owner[1:] != owner[:-1]) + 1
    asked = [] if not len(cells) else [
        (int(own[0]), pack(np.diff(part, prepend=own[:1] << np.uint64(OWNER_BITS))), pack(count))
        for own, part, count in zip(np.split(owner, cuts), np.split(cells, cuts), np.split(counts, cuts), strict=True)]
    owners, gaps, counts = zip(*asked, strict=True) if asked else ((), (), ())
    return pa.table({"block": pa.array([block] * len(asked), pa.int64()), "owner": pa.array(owners, pa.int64()),
                     "gaps": pa.array(gaps, pa.binary()), "counts": pa.array(counts, pa.binary())})


def answer_counts(questions: pa.Table) -> pa.Table:
    """An owner's answers: for each hash of each block, the logarithm of its count in all blocks, in ``STEPS`` per doubling."""
    parts = [np.cumsum(unpack(gaps)) for gaps in questions.column("gaps").to_pylist()]
    counts = np.concatenate([unpack(count) for count in questions.column("counts").to_pylist()])
    _, place = np.unique(np.concatenate(parts), return_inverse=True)
    levels = np.round(STEPS * np.log2(np.bincount(place, counts))).astype(np.int64)[place]
    answers = [pack(part) for part in np.split(levels, np.cumsum([len(part) for part in parts])[:-1])]
    return pa.table({"block": questions.column("block"), "owner": questions.column("owner"),
                     "levels": pa.array(answers, pa.binary())})


def read_levels(shingles: np.ndarray, bits: int, answers: pa.Table) -> np.ndarray:
    """The level of each shingle of a block, from the owners' answers."""
    _, place = np.unique(shingles >> np.uint64(64 - bits), return_inverse=True)
    rows = sorted(zip(answers.column("owner").to_pylist(), answers.column("levels").to_pylist(), strict=True))
    return np.concatenate([np.zeros(0, np.uint64), *(unpack(levels) for _, levels in rows)])[place].astype(np.int64)


def choose_prefix(common: np.ndarray, needed: int) -> tuple[int, int]:
    """Matches to ask for and length of the prefix, given how common a document's ordered shingles are."""
    sums = np.cumsum(common - 1)
    matches = np.arange(1, min(MOST_MATCHES, needed) + 1)
    lengths = len(common) - needed + matches
    cost = sums[lengths - 1] * (1 + CHECK_COST / matches)
    best = int(cost.argmin())
    return int(matches[best]), int(lengths[best])


def join_similar(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns a row per document: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (the smallest id that links reach, itself included).
    Sets of ``words``-word shingles; null texts and texts without words have an
    empty set and link with nothing.  Equal sets are compared once, and every
    link between different sets counts, whatever the size of their group.
    """
    ship_package(documents.sparkSession)
    docs = documents.select("text", "doc_id")
    key = documents.schema["doc_id"].dataType.simpleString()
    total = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    # Several hash values per shingle, so that few share one.
    bits = max(OWNER_BITS, int(total).bit_length() + 1)
    blocks = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(total // BLOCK_BYTES + 1)))

    def ask(block: tuple, rows: pa.Table) -> pa.Table:
        return ask_counts(block[0].as_py(), block_shingles(rows.column("text"), words)[1], bits)

    counted = stage(blocks.groupBy("block").applyInArrow(ask, "block long, owner long, gaps binary, counts binary")
                    .groupBy("owner").applyInArrow(answer_counts, "block long, owner long, levels binary"), "shingle-counts")

    def describe(block: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        owner, shingles = block_shingles(rows.column("text"), words)
        level = read_levels(shingles, bits, answers)
        rare_first = np.lexsort((shingles, level, owner))
        shingles, often = shingles[rare_first], 2.0 ** (level[rare_first] / STEPS)
        counts = np.bincount(owner, minlength=len(rows))
        signs, matches, prefixes, at = [], [], [], 0
        for n in counts.tolist():
            part, common = shingles[at:at + n], often[at:at + n]
            k, length = choose_prefix(common, -(-percent * n // 100)) if n else (0, 0)
            signs.append(int(part.sum()) ^ int(mix(part ^ np.uint64(n)).sum()) << 64)
            matches.append(k)
            # What no other document holds needs no posting.
            prefixes.append(part[:length][common[:length] > 1].view(np.int64))
            at += n
        return pa.table({"doc_id": rows.column("doc_id"), "size": pa.array(counts, pa.int64()),
                         "sign": pa.array([sign.to_bytes(16, "little") for sign in signs], pa.binary()),
                         "matches": pa.array(matches, pa.int32()), "prefix": pa.array(prefixes, pa.list_(pa.int64()))})

    described = stage(blocks.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(
        describe, f"doc_id {key}, size long, sign binary, matches int, prefix array<long>"), "shingle-prefixes")
    classes = described.where("size > 0").groupBy("size", "sign").agg(F.min("doc_id").alias("id"))
    classes = stage(classes, "shingle-classes")
    postings = (described.join(classes.select("id"), F.col("doc_id") == F.col("id"))
                .select("id", "size", "matches", F.explode("prefix").alias("shingle")))
    shared = postings.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").select("shingle")
    postings = stage(postings.join(shared, "shingle"), "postings")

    def candidates(pairs: DataFrame) -> DataFrame:
        """Pairs (a, b) that share enough prefix shingles, from one row per shared shingle."""
        return (pairs.where((F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent))
                .groupBy("a", "b").agg(F.count("*").alias("n"), F.min(F.least("matches_a", "matches_b")).alias("k"))
                .where("n >= k").select("a", "b"))

    side = {s: [F.col("id").alias(s), F.col("size").alias(f"size_{s}"), F.col("matches").alias(f"matches_{s}")]
            for s in "ab"}

    # The centres of a posting list are its least documents under a few random orders, so near copies share them.
    near = [F.min(F.struct(F.xxhash64(F.lit(i), F.col("id")), "id", "size", "matches")).alias(f"c{i}") for i in range(CENTRES)]
    centres = (postings.groupBy("shingle").agg(*near)
               .select("shingle", F.explode(F.array_distinct(F.array(*[
                   F.struct(f"c{i}.id", f"c{i}.size", f"c{i}.matches") for i in range(CENTRES)]))).alias("c"))
               .select("shingle", "c.*").select("shingle", *side["b"]))
    first = candidates(postings.select("shingle", *side["a"]).join(centres, "shingle").where("a != b"))
    first = stage(first.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "candidates")
    sets = shingle_table(docs, first, words)
    reached = stage(connected_components(verified(sets, first, min(NEAR, percent))), "near-groups")
    members = reached.select("id", F.col("component").alias("group")).join(sets, "id")
    links = stage(links_within(members, percent), "verified-links")

    grouped = stage(postings.join(reached, "id", "left").withColumn("component", F.coalesce("component", "id")), "postings")
    largest = (grouped.groupBy("shingle", "component").agg(F.count("*").alias("n"))
               .groupBy("shingle").agg(F.max_by("component", "n").alias("main"), F.count("*").alias("components"))
               .where("components > 1"))
    mixed = grouped.join(largest, "shingle")
    others = mixed.where("component != main").select("shingle", F.col("component").alias("component_a"), *side["a"])
    everyone = mixed.select("shingle", "component", "main", *side["b"])
    # Of two documents outside the main component, each pair is met once.
    across = others.join(everyone, "shingle").where(
        (F.col("component_a") != F.col("component")) & ((F.col("component") == F.col("main")) | (F.col("a") < F.col("b"))))
    # The main component differs from shingle to shingle, so pairs are put in one order before they are counted.
    across = across.withColumns({"a": F.least("a", "b"), "b": F.greatest("a", "b")})
    second = stage(candidates(across).join(first, ["a", "b"], "left_anti"), "candidates")
    links = links.union(verified(shingle_table(docs, second, words), second, percent))

    ids = connected_components(links)
    return (described.select("doc_id", F.col("size").alias("n_shingles"), "sign")
            .join(classes.withColumnRenamed("size", "n_shingles"), ["n_shingles", "sign"], "left")
            .join(ids, "id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "id", "doc_id").alias("component_id")))


def shingle_table(docs: DataFrame, pairs: DataFrame, words: int) -> DataFrame:
    """The whole shingle sets, as rows (id, shingles), of all documents in ``pairs`` (a, b)."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(0), end=b" "):
                owner, shingles = shingle_sets(data, offsets, words)
                cuts = np.searchsorted(owner, np.arange(last - first + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(first, last - first),
                     pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(shingles.view(np.int64)))], ["id", "shingles"])

    key = docs.schema["doc_id"].dataType.simpleString()
    # Written first, so that Spark knows how few ids there are and need not move all texts to join them.
    named = stage(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "compared-documents")
    return stage(docs.join(named, "doc_id", "left_semi").select("text", "doc_id")
                 .mapInArrow(sets, f"id {key}, shingles array<long>"), "shingle-sets")


def verified(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar enough."""
    both = F.size(F.array_intersect("x", "y"))
    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
            .where(both * (100 + percent) >= (F.size("x") + F.size("y")) * percent).select("a", "b"))
