"""Exact links within groups of near copies, without comparing all pairs of a group.

Near copies share almost all of their shingles, so posting lists pair all of
them.  What tells them apart is where each differs from what the group has in
common.  With ``D(x)`` the shingles in which x differs from the common set, two
documents differ from each other in ``|D(x)| + |D(y)| - 2 |D(x) & D(y)|``
shingles.  Hence they are similar enough exactly if ``h(x) + h(y)`` is at most a
multiple of ``|D(x) & D(y)|``, for a number ``h`` that each document has alone:

* if the sum is not above 0, both also link with the document of least ``h``,
  so a star around that one stands for all such links;
* other pairs must share several differences.  Differences are rare, so posting
  lists of them are short, and rare ones go first in a prefix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.staging import stage


def links_within(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect whatever similar documents of a group connect.

    ``members`` are rows (id, group, shingles) with distinct sets of shingles.
    The grouping only decides how much work it takes, not what is found.
    """
    sizes = members.groupBy("group").agg(F.count("*").alias("members"))
    common = (members.select("group", F.explode("shingles").alias("s")).groupBy("group", "s").agg(F.count("*").alias("n")).where("n > 1")
              .join(sizes, "group").where("n * 2 > members").groupBy("group").agg(F.collect_list("s").alias("common")))
    centre = F.coalesce("common", F.array().cast("array<long>"))
    scale = 100 + percent
    apart = stage(
        members.join(common, "group", "left")
        .select("id", "group", F.size("shingles").alias("size"),
                F.concat(F.array_except("shingles", centre), F.array_except(centre, F.col("shingles"))).alias("differences"))
        .withColumn("h", F.size("differences") * F.lit(scale).cast("long") - F.col("size") * (100 - percent)), "group-differences")

    stars = apart.groupBy("group").agg(F.min(F.struct("h", "id")).alias("star"))
    placed = apart.join(stars, "group").withColumn("near", F.col("h") + F.col("star.h") <= 0)
    star = placed.where("near and id != star.id").select(F.col("id").alias("a"), F.col("star.id").alias("b"))

    # Of any other pair, one document is far from the star; the least far one bounds what a pair must share.
    far = placed.where("not near").groupBy("group").agg(F.min("h").alias("least"))
    needed = F.ceil((F.col("h") + F.col("least")) / (2 * scale))
    elements = placed.join(far, "group").select(
        "group", "id", "near", F.size("differences").alias("all"), (F.size("differences") - needed + 1).alias("prefix"),
        F.explode("differences").alias("s"))
    met = elements.groupBy("group", "s").agg(F.count("*").alias("n"), F.count_if(~F.col("near")).alias("far")).where("n > 1 and far > 0")
    own = Window.partitionBy("id")
    # Differences that no other document can share come first in everyone's order.
    ranked = stage(elements.join(met, ["group", "s"]).withColumn(
        "rank", F.col("all") - F.count("*").over(own) + F.row_number().over(own.orderBy("n", "s"))), "group-postings")
    pairs = (ranked.where("not near").select("group", "s", F.col("id").alias("a"))
             .join(ranked.where("rank <= prefix").select("group", "s", F.col("id").alias("b")), ["group", "s"]).where("a != b")
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    side = [apart.select(F.col("id").alias(s), F.col("h").alias(f"h_{s}"), F.col("differences").alias(f"d_{s}")) for s in "ab"]
    shared = F.size(F.array_intersect("d_a", "d_b"))
    found = stage(pairs, "group-pairs").join(side[0], "a").join(side[1], "b").where(F.col("h_a") + F.col("h_b") <= shared * 2 * scale)
    return star.union(found.select("a", "b"))
