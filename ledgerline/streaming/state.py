"""What a stream of micro-batches remembers: balances, and which records it has seen.

State is a table below the checkpoint.  Each micro-batch adds only what it
changed, under its own number, so a small batch writes a small file.  Every so
often a full copy is written, and the parts that it replaces are removed.  A
batch reads what earlier batches wrote and never its own part, so replaying a
batch gives the same result again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.scan import Measure, running

RECORD_SOURCE = ["topic", "partition"]
# Offsets of a topic partition that one task handles.
OFFSETS_PER_BUCKET = 1 << 16
# Neighbouring offsets that stay in one task while repeated records are dropped.
OFFSETS_PER_BLOCK = 1 << 12
# Batches between two full copies of a state.
FULL_EVERY = 16


class BatchState:
    """A table kept as one part per micro-batch; ``merge`` reduces the rows of several parts, later ``batch`` numbers last."""

    def __init__(self, root: str, merge: Callable[[DataFrame], DataFrame]):
        self.root, self.merge = root.rstrip("/"), merge
        self._written: dict[int, list[str]] = {}

    def _parts(self, spark: SparkSession) -> dict[str, dict[int, str]]:
        """Complete parts by kind (``full`` or ``changed``) and batch."""
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        fs = path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        parts: dict[str, dict[int, str]] = {"full": {}, "changed": {}}
        for status in fs.listStatus(path(self.root)) if fs.exists(path(self.root)) else []:
            kind, _, batch = status.getPath().getName().partition("=")
            if kind in parts and fs.exists(path(status.getPath(), "_SUCCESS")):
                parts[kind][int(batch)] = f"{self.root}/{status.getPath().getName()}"
        return parts

    def before(self, spark: SparkSession, batch: int | None = None) -> DataFrame | None:
        """The state before ``batch``, or after all of them; None if there is none."""
        parts = self._parts(spark)
        past = {kind: {b: path for b, path in own.items() if batch is None or b < batch} for kind, own in parts.items()}
        base = max(past["full"], default=-1)
        # A full copy of a batch includes what the batch changed.
        chosen = [(base, past["full"][base])] if past["full"] else []
        chosen += [(b, path) for b, path in sorted(past["changed"].items()) if b > base]
        if not chosen:
            return None
        frames = [spark.read.parquet(path).withColumn("batch", F.lit(b)) for b, path in chosen]
        rows = frames[0]
        for frame in frames[1:]:
            rows = rows.unionByName(frame)
        return self.merge(rows)

    def add(self, changed: DataFrame, batch: int) -> None:
        """Record what ``batch`` changed."""
        spark = changed.sparkSession
        self._write(changed, "changed", batch)
        if batch % FULL_EVERY == FULL_EVERY - 1:
            self._write(self.before(spark, batch + 1), "full", batch)
            self._remove_replaced(spark, batch)

    def _write(self, rows: DataFrame, kind: str, batch: int) -> None:
        path = f"{self.root}/{kind}={batch:012d}"
        rows.write.mode("overwrite").parquet(path)
        self._written.setdefault(batch, []).append(path)

    def _remove_replaced(self, spark: SparkSession, full: int) -> None:
        """Delete parts that this run wrote and that no replay can need: a replay of ``full`` reads what came before it."""
        needed = full - FULL_EVERY
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        for batch in [b for b in self._written if b < needed]:
            for folder in self._written.pop(batch):
                path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path(folder), True)


def latest_balances(rows: DataFrame) -> DataFrame:
    """Each instrument's balance in its latest part."""
    return rows.groupBy("ticker").agg(F.max_by("balance", "batch").alias("balance"))


def joined_ranges(rows: DataFrame) -> DataFrame:
    """Ranges of offsets (topic, partition, start, end) with neighbours made one.

    Joined within stretches of offsets first, so that a busy topic partition is
    spread over tasks; what is left is a row per gap and stretch.
    """
    ranges = rows.select(*RECORD_SOURCE, "start", "end", F.floor(F.col("start") / OFFSETS_PER_BUCKET).alias("stretch"))
    for keys in ([*RECORD_SOURCE, "stretch"], RECORD_SOURCE):
        inside = Window.partitionBy(*keys).orderBy("start", "end")
        reached = F.max("end").over(inside.rowsBetween(Window.unboundedPreceding, -1))
        ranges = (ranges.withColumn("apart", F.coalesce((F.col("start") > reached + 1).cast("int"), F.lit(1)))
                  .withColumn("nth", F.sum("apart").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
                  .groupBy(*keys, "nth").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    return ranges.select(*RECORD_SOURCE, "start", "end")


def offset_ranges(records: DataFrame) -> DataFrame:
    """The offsets of ``records`` as ranges: a row per gap, not per record.

    Every 64 neighbouring offsets first become the bits of one number, so no task
    holds or sorts a row per record.
    """
    words = records.groupBy(*RECORD_SOURCE, F.shiftright("offset", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(offset & 63 AS int))")).alias("bits"))

    def places(bits: str) -> Column:
        return F.expr(f"filter(sequence(0, 63), i -> getbit({bits}, i) = 1)")

    # A run of offsets starts at a bit without a lower neighbour and ends at one without a higher.
    runs = words.select(*RECORD_SOURCE, F.shiftleft("word", 6).alias("first"), F.explode(F.arrays_zip(
        places("bits & ~shiftleft(bits, 1)").alias("start"), places("bits & ~shiftrightunsigned(bits, 1)").alias("end"))).alias("run"))
    return joined_ranges(runs.select(*RECORD_SOURCE, *[(F.col("first") + F.col(f"run.{at}")).alias(at) for at in ("start", "end")]))


def new_records(records: DataFrame, seen: DataFrame | None) -> DataFrame:
    """Distinct records whose offset lies in none of the ranges ``seen``."""
    if seen is None:
        # Copies meet by their offsets: no reading task collects all its records to find some, and neighbours stay together.
        block = F.floor(F.col("offset") / OFFSETS_PER_BLOCK)
        return records.withColumn("_block", block).repartition(*RECORD_SOURCE, "_block").distinct().drop("_block")
    columns = records.columns
    marks = seen.select(*[F.col(c) if c in RECORD_SOURCE else F.col("start").alias(c) if c == "offset"
                          else F.lit(None).cast(records.schema[c].dataType).alias(c) for c in columns], F.col("end").alias("_end"))
    both = records.withColumn("_end", F.lit(None).cast("bigint")).unionByName(marks)
    scanned = running(both, RECORD_SOURCE, [F.col("offset"), F.col("_end").desc_nulls_last()],
                      F.floor(F.col("offset") / OFFSETS_PER_BUCKET), [Measure("_upto", F.col("_end"), op="max")], dedupe=True)
    fresh = F.col("_end").isNull() & (F.col("_upto").isNull() | (F.col("_upto") < F.col("offset")))
    return scanned.where(fresh).select(*columns)
