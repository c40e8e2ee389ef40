"""Exact search for the vectors with the highest inner products, by KD-trees per shard.

The vectors are dealt into shards; each shard splits its vectors at medians
into a tree whose nodes know the tight box around their vectors.  No vector in
a box can score more than the best corner of the box does, so a query takes the most
promising nodes first and stops once no box can beat the scores it has.
Queries travel in blocks: each block first searches one shard, and the score
that its kth-best answer has there is passed on to the search of all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.staging import stage
from ledgerline.session import ship_package

SHARD_VECTORS = 8192
BLOCK_QUERIES = 512
LEAF_VECTORS = 256


@dataclass
class Node:
    """A part of a shard: its vectors' box, least id, and either two halves or the vectors themselves."""

    low: np.ndarray
    high: np.ndarray
    first_id: int
    halves: tuple[Node, Node] | None
    ids: np.ndarray
    vectors: np.ndarray

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """No vector in the box has a higher inner product with the query of each row."""
        return (inner_products(np.maximum(queries, 0), self.high[None])
                + inner_products(np.minimum(queries, 0), self.low[None]))[:, 0]


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two integer matrices, in floating point where that holds every sum."""
    if float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1] < 1 << 52:
        return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    return left @ right.T


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> Node:
    """Halve the vectors at the median of their widest dimension until few are left."""
    low, high = vectors.min(axis=0), vectors.max(axis=0)
    if len(ids) <= LEAF_VECTORS:
        return Node(low, high, int(ids.min()), None, ids, vectors)
    # Cut by position, so equal vectors are halved too.
    order = np.argpartition(vectors[:, int((high - low).argmax())], len(ids) // 2)
    halves = tuple(build_tree(ids[part], vectors[part]) for part in np.split(order, [len(ids) // 2]))
    return Node(low, high, int(ids.min()), halves, ids[:0], vectors[:0])


def search_tree(tree: Node, query_ids: np.ndarray, queries: np.ndarray, k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best vectors of a tree for each query, without itself and without scores below its ``least``.

    Returns query ids, vector ids and scores.  The queries go down the tree
    together, and each leaves where no box below can improve its answers.
    """
    # Answers so far, and the score and id that a further one has to beat.
    rows, ids, scores = (np.zeros(0, np.int64) for _ in range(3))
    floor, last = least.copy(), np.full(len(queries), np.iinfo(np.int64).max)
    waiting = [(tree, np.arange(len(queries)))]
    while waiting:
        node, active = waiting.pop()
        bound = node.bounds(queries[active])
        active = active[(bound > floor[active]) | (bound == floor[active]) & (node.first_id < last[active])]
        if not len(active):
            continue
        if node.halves:
            # The more promising half comes first, so the other is entered by fewer queries.
            promise = [half.bounds(queries[active]).astype(np.float64).sum() for half in node.halves]
            waiting += [(node.halves[i], active) for i in np.argsort(promise)]
            continue
        found = inner_products(queries[active], node.vectors)
        row, column = np.nonzero((found >= floor[active, None]) & (node.ids != query_ids[active, None]))
        rows, ids = np.append(rows, active[row]), np.append(ids, node.ids[column])
        scores = np.append(scores, found[row, column])
        order = np.lexsort((ids, ~scores, rows))
        rows, ids, scores = rows[order], ids[order], scores[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        worst = place == k - 1
        floor[rows[worst]], last[rows[worst]] = scores[worst], ids[worst]
        rows, ids, scores = (x[place < k] for x in (rows, ids, scores))
    return query_ids[rows], ids, scores


def _bundles(vectors: DataFrame, number: int, name: str) -> DataFrame:
    """Rows (vec_id, vector) dealt into ``number`` bundles of one row each: (name, ids, width, data)."""

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        width = max(map(len, rows["vector"]))
        data = np.zeros((len(rows), width), np.int64)
        for i, vector in enumerate(rows["vector"]):
            data[i, :len(vector)] = vector
        return pd.DataFrame({name: rows[name].iloc[:1], "ids": [rows["vec_id"].to_numpy(np.int64).tobytes()],
                             "width": [width], "data": [data.tobytes()]})

    return (vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(number)).cast("int").alias(name), "vec_id", "vector")
            .groupBy(name).applyInPandas(pack, f"{name} int, ids binary, width int, data binary"))


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the highest inner products for every query, exactly.

    ``vectors`` has rows (vec_id, vector) of integer arrays; ``is_query`` marks
    the rows that are queries too, which never answer themselves.  Returns
    ``query_id, rank, vec_id, score``, ties ranked by smaller id, all vectors
    if there are fewer than ``k``.  Null and empty vectors, and vectors with
    a null component, take no part; shorter vectors count as filled up with
    zeros.  Ids must be unique.
    """
    ship_package(vectors.sparkSession)
    usable = F.col("vector").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull())
    vectors = stage(vectors.where(usable).select("vec_id", "vector", is_query.alias("is_query")), "vectors")
    counts = vectors.agg(F.count("*"), F.count_if("is_query")).first()
    shards = max(1, -(-counts[0] // SHARD_VECTORS))
    blocks = max(1, -(-counts[1] // BLOCK_QUERIES))
    trees = stage(_bundles(vectors, shards, "shard"), "shards")
    queries = stage(_bundles(vectors.where("is_query"), blocks, "block"), "query-blocks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard: dict = {}
        tree: Node | None = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["query_ids"] is None:
                    shard, tree = row, None
                    continue
                width = max(shard["width"], row["query_width"])

                def matrix(ids: bytes, columns: int, data: bytes) -> tuple[np.ndarray, np.ndarray]:
                    rows = np.frombuffer(data, np.int64).reshape(-1, columns)
                    return np.frombuffer(ids, np.int64), np.pad(rows, ((0, 0), (0, width - columns)))

                if tree is None or tree.low.size != width:
                    tree = build_tree(*matrix(shard["ids"], shard["width"], shard["data"]))
                query_ids, queries = matrix(row["query_ids"], row["query_width"], row["query_data"])
                bounds = dict(zip(row["bounded"] or [], row["bounds"] or []))
                least = np.array([bounds.get(query_id, np.iinfo(np.int64).min) for query_id in query_ids.tolist()], np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in search_tree(tree, query_ids, queries, k, least)],
                                                 ["query_id", "vec_id", "score"])

    blocks_as = [F.col("ids").alias("query_ids"), F.col("width").alias("query_width"), F.col("data").alias("query_data")]
    home = F.pmod("block", F.lit(shards)).cast("int")

    def searched(visits: DataFrame) -> DataFrame:
        # Each shard's vectors come first and the blocks that visit it follow one by one, so neither side
        # is copied for the other nor held whole anywhere.
        return (trees.unionByName(visits, allowMissingColumns=True).repartition("shard")
                .sortWithinPartitions("shard", F.col("query_ids").isNotNull())
                .mapInArrow(search, "query_id long, vec_id long, score long"))

    none = F.lit(None).cast("array<long>")
    first = stage(searched(queries.select(home.alias("shard"), *blocks_as, none.alias("bounded"), none.alias("bounds"))),
                  "first-answers")
    # Only a query with k answers has a bound; its block takes it along.
    bounds = (first.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n")).where(F.col("n") == k)
              .groupBy(F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int").alias("block"))
              .agg(F.collect_list(F.struct("query_id", "least")).alias("b")))
    rest = (queries.join(bounds.hint("merge"), "block", "left")
            .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where(F.col("shard") != home)
            .select("shard", *blocks_as, F.col("b.query_id").alias("bounded"), F.col("b.least").alias("bounds")))
    # The k best of each query, kept in order by a bounded selection per task before and after the shuffle.
    answers = first.union(searched(rest)) if shards > 1 else first
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (answers.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))
