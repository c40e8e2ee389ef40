"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

# Settings every job needs for exact results, whatever the cluster defaults are.
REQUIRED_CONF = {
    # Times in the topics are UTC; days and text forms must not move with the host.
    "spark.sql.session.timeZone": "UTC",
    # A repeated JSON key keeps its last occurrence, as the producers' parser does.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Sums beyond 64 bits stop the job instead of wrapping (Spark's default).
    "spark.sql.ansi.enabled": "true",
}

# Settings that matter for speed at scale; applied only where the user has not chosen.
TUNING_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Python code that Spark runs on executors (the streaming state processor,
    the pandas steps) refers to this package by name.  Unless it is installed
    on every node, it is zipped once per application and sent with
    ``addPyFile``.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="ledgerline-pkg-"), "ledgerline.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith((".py", ".sql", ".txt")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def apply_required_conf(spark: SparkSession) -> SparkSession:
    """Set the settings in ``REQUIRED_CONF`` on ``spark`` and return it."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    ship_package(spark)
    return spark


def build_session(app_name: str = "ledgerline", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or return a session with the required and tuning settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**TUNING_CONF, **REQUIRED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return apply_required_conf(builder.getOrCreate())


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their topic folders, tables and streaming checkpoints below it,
    so that they survive the loss of any executor.  The folder must be set by
    the cluster (or by the caller, as tests do); no machine-local default is
    invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example an object store path) before running jobs that write")
        # A local session runs on one machine, so its own scratch folder is shared.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-"))
        root = spark.sparkContext.getCheckpointDir()
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below :func:`work_root` made of ``parts``."""
    return os.path.join(work_root(spark), "ledgerline", *parts)
