"""Run the position-keeping service continuously.

    python -m ledgerline SOURCE

SOURCE names where the three input topics are: a folder of topic exports, or
``kafka://host:port[,host:port...]`` for a Kafka cluster.  The delta, wallet
and portfolio topics are published to the same cluster, or for a folder to topic
folders below ``spark.checkpoint.dir``, where the streaming checkpoint is too;
stopping and starting again resumes from it.  Session settings ``spark.ledgerline.trigger`` (default
``10 seconds``) and ``spark.ledgerline.availableNow`` (``true`` drains the
available input and exits) tune the run.
"""

from __future__ import annotations

import os
import signal
import sys

from ledgerline.plans.tables import output_folder
from ledgerline.session import build_session
from ledgerline.streaming.service import run_service

_KAFKA = "kafka://"


def main(argv: list[str] | None = None) -> int:
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 1:
        print(__doc__, file=sys.stderr)
        return 2
    source = args[0]
    spark = build_session("ledgerline-service")
    fmt, location = ("kafka", source[len(_KAFKA):]) if source.startswith(_KAFKA) else ("parquet", source)
    trigger = spark.conf.get("spark.ledgerline.trigger", "10 seconds")
    drain = spark.conf.get("spark.ledgerline.availableNow", "false").lower() == "true"
    # Each source has its own outputs and checkpoint, wherever the command is started from.
    home = output_folder(spark, "service", source)
    broker = {"kafka.bootstrap.servers": location} if fmt == "kafka" else None
    query = run_service(spark, location, os.path.join(home, "topics"), os.path.join(home, "checkpoint"), fmt=fmt,
                        available_now=drain, trigger=trigger, broker=broker)
    try:
        signal.signal(signal.SIGTERM, lambda *_: query.stop())
    except ValueError:
        pass  # not the main thread: the caller stops the query
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
