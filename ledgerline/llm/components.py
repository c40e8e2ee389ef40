"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: rows (id, component), from links (a, b).

    Alternates two steps until nothing changes: every id hands the smallest id
    it knows to its larger neighbours, then to its smaller ones.  Each step is
    an aggregation and a join, written to the shared folder, so no component
    ever gathers in one place.
    """
    def step(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.select("a", "b").union(edges.select("b", "a")) if larger else edges
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = both.join(least, "a")
        if larger:
            return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        return (moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
                .where("a != b"))

    edges = stage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                  "links")
    seen = None
    while True:
        edges = stage(step(step(edges, True).where("a != b").distinct(), False).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
