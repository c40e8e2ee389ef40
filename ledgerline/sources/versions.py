"""Complete versions of a table below one folder.

A result that stands for a whole table is written as a new folder beside the
earlier ones.  A version counts once Spark has marked it complete, so readers
never see a half-written table, and a run that died leaves nothing in the way.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

_PREFIX = "v="


def _versions(spark: SparkSession, root: str) -> dict[int, bool]:
    """The version numbers below ``root``, and whether each is complete."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path(root)):
        return {}
    folders = [status.getPath() for status in fs.listStatus(path(root)) if status.getPath().getName().startswith(_PREFIX)]
    return {int(folder.getName()[len(_PREFIX):]): fs.exists(path(folder, "_SUCCESS")) for folder in folders}


def version_folder(root: str, version: int) -> str:
    """The folder of a version of the table below ``root``."""
    return f"{root.rstrip('/')}/{_PREFIX}{version:012d}"


def newest_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete version, if there is one."""
    complete = [version for version, done in _versions(spark, root).items() if done]
    return version_folder(root, max(complete)) if complete else None


def next_version(spark: SparkSession, root: str) -> str:
    """Folder for a new version, numbered past all others, unfinished ones included."""
    return version_folder(root, max(_versions(spark, root), default=-1) + 1)


def latest_subfolder(spark: SparkSession, root: str, before: str) -> str | None:
    """The last folder below ``root``, by name, that comes before the name ``before`` and holds a complete version."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(path(root))] if fs.exists(path(root)) else []
    for name in sorted((name for name in names if name < before), reverse=True):
        if newest_version(spark, f"{root}/{name}"):
            return f"{root}/{name}"
    return None
