"""Topics as DataFrames in the broker's record envelope.

A topic is either a Kafka topic (``fmt="kafka"``) or a folder of Parquet files
holding the same envelope columns that Spark's Kafka source produces:

    key binary, value binary, topic string, partition int, offset bigint,
    timestamp timestamp, timestampType int

The schema is always given, never inferred, for batch and stream reads alike.
``(topic, partition, offset)`` names a record; a file export may hold the same
record twice (a batch delivered twice), so jobs work on distinct records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from ledgerline.session import apply_required_conf
from ledgerline.sources.versions import newest_version, next_version

ENVELOPE_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]
RECORD_ID = ["topic", "partition", "offset"]

# Topic names of the service.
TOPIC_BOUGHT = "topic-bought"
TOPIC_SOLD = "topic-sold"
TOPIC_COMMAND = "topic-command"
TOPIC_DELTA = "topic-delta"
TOPIC_WALLET = "topic-wallet"
TOPIC_PORTFOLIO = "topic-portfolio"
TOPIC_WALLET_STORE = "wallet-store-changelog"


def kafka_options(options: dict[str, str] | None, *, stream: bool) -> dict[str, str]:
    """Client options with the defaults a complete read needs: both kinds of read start at the first offset."""
    defaults = {"startingOffsets": "earliest"} if stream else {"startingOffsets": "earliest", "endingOffsets": "latest"}
    return defaults | dict(options or {})


def read_topic(spark: SparkSession, location: str, *, stream: bool = False, fmt: str = "parquet",
               options: dict[str, str] | None = None, partitions: int | None = None) -> DataFrame:
    """Read a topic as envelope rows, as a batch or as a stream.

    For ``fmt="kafka"`` ``location`` is the topic name and ``options`` carry
    ``kafka.bootstrap.servers`` and the like; reads start at the earliest
    offset.  Otherwise ``location`` is a file or folder of envelope rows in
    format ``fmt``; of a folder that holds versions of a whole topic, a batch
    read takes the newest.  ``partitions`` deals a batch read out to that many tasks
    before decoding, for exports of a few large row groups; by default the
    rows are decoded where they are read.
    """
    apply_required_conf(spark)
    if fmt == "kafka":
        reader = (spark.readStream if stream else spark.read).format("kafka").option("subscribe", location)
        df = reader.options(**kafka_options(options, stream=stream)).load().select(*ENVELOPE_COLUMNS)
        return df.repartition(partitions) if partitions and not stream else df
    reader = (spark.readStream if stream else spark.read).schema(ENVELOPE_SCHEMA)
    opts = dict(options or {})
    if stream:
        # A file counts whatever its age; Spark's default skips files older than a week.
        opts.setdefault("maxFileAge", "36500d")
        if not _is_dir(spark, location):
            # A file stream watches a folder; a single-file export is watched by its name.
            parent, name = location.rstrip("/").rsplit("/", 1)
            opts.setdefault("pathGlobFilter", name)
            location = parent
    else:
        location = newest_version(spark, location) or location
    df = reader.format(fmt).options(**opts).load(location).select(*ENVELOPE_COLUMNS)
    return df.repartition(partitions) if partitions and not stream else df


def exists(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder matches ``pattern``, asked of the Hadoop file system that holds it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return found is not None and len(found) > 0


def _is_dir(spark: SparkSession, location: str) -> bool:
    """Whether ``location`` is a folder, asked of the Hadoop file system that holds it."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path) and fs.getFileStatus(path).isDirectory()


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record: rows repeating ``(topic, partition, offset)`` are copies.

    A record delivered twice is the same row twice, equal in every column, so
    dropping whole-row duplicates keeps exactly one row per record; unlike
    keeping the first row per id, this plans as a hash aggregation with
    map-side pre-aggregation.  Select the columns you need (derived from the
    record only) before calling this, so that only they are shuffled.
    Producer retries sit at other offsets and all stay.
    """
    return df.distinct()


# DuckDB SQL stating the expected compacted purchases export (used by tests).
COMPACT_BOUGHT_LOG_SQL = "SELECT DISTINCT * FROM bought_log"


def compact_topic(envelope: DataFrame) -> DataFrame:
    """The topic export with each record once, all envelope columns unchanged."""
    return distinct_records(envelope.select(*ENVELOPE_COLUMNS))


def envelope(key: Column, value: Column, topic: Column | str, partition: Column, offset: Column,
             timestamp: Column) -> list[Column]:
    """Columns of an envelope row, for writing records to a topic folder."""
    return [key.cast("binary").alias("key"), value.cast("binary").alias("value"),
            (topic if isinstance(topic, Column) else F.lit(topic)).alias("topic"), partition.cast("int").alias("partition"),
            offset.cast("bigint").alias("offset"), timestamp.cast("timestamp").alias("timestamp"),
            F.lit(0).alias("timestampType")]


def in_key_order(records: DataFrame, order: list[Column]) -> DataFrame:
    """The records of each key in one task and in ``order``.

    A producer keeps the order in which one task hands it the records of a key,
    so readers of a broker's topic see the latest record of a key last.
    """
    return records.repartition(F.struct("key")).sortWithinPartitions("key", *order)


def write_topic(records: DataFrame, location: str, *, fmt: str = "parquet",
                options: dict[str, str] | None = None) -> None:
    """Append envelope rows to a topic.

    A Parquet folder keeps everything written to it.  Records whose partition
    and offset it already holds are left out, so writing the same records
    again adds none.  Rows are rebalanced on the topic partition first, so
    each partition gets a few files of the advisory size.  For ``fmt="kafka"``
    ``location`` is the topic name; the broker places each record by its key,
    the records of a key arrive in order, and delivery is at least once.
    """
    if fmt == "kafka":
        (in_key_order(records, [F.col("timestamp"), F.col("partition"), F.col("offset")]).select("key", "value").write.format("kafka")
         .option("topic", location).options(**(options or {})).save())
        return
    new = records.select(*ENVELOPE_COLUMNS)
    if _is_dir(records.sparkSession, location):
        written = read_written_topic(records.sparkSession, location, fmt).select("partition", "offset")
        new = new.join(written, ["partition", "offset"], "left_anti").select(*ENVELOPE_COLUMNS)
    (new.hint("rebalance", "partition").write.format(fmt).options(**(options or {}))
     .partitionBy("partition").mode("append").save(location))


def write_topic_version(records: DataFrame, location: str) -> str:
    """Write envelope rows as a new, complete version of a topic below ``location``; returns its folder.

    For results that stand for the whole topic, such as a compacted export.
    Earlier versions stay as they are; readers of ``location`` get the newest.
    """
    version = next_version(records.sparkSession, location)
    write_topic(records, version)
    return version


def read_written_topic(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Read back a topic folder written by :func:`write_topic` or :func:`write_topic_version`."""
    location = newest_version(spark, location) or location
    return (spark.read.schema(ENVELOPE_SCHEMA).format(fmt).option("basePath", location)
            .load(location).select(*ENVELOPE_COLUMNS))
