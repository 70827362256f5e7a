"""The continuous topic-to-topic job, as one command:

    python -m auditflow.streaming.job SOURCE ALLOWLIST DESTINATION CHECKPOINT [--default-cluster NAME] [--once]

It reads raw audit records, stamps exec approval against the allowlist (folded in full at the start) and
publishes documents at least once. A stop and a new start with the same checkpoint go on where it ended.
SOURCE, ALLOWLIST and DESTINATION are Kafka topics (``kafka://host:port/topic``) or Parquet tables of the same
records. Shippers often name no cluster; without ``--default-cluster`` none of their execs can be approved.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from auditflow.operators import allowlist
from auditflow.session import build_session, snapshot
from auditflow.sources import kafka
from auditflow.sources.tables import ALLOWLIST_LOG, AUDIT_RAW, read_path, stream_path
from auditflow.streaming import flow


def parser() -> argparse.ArgumentParser:
    out = argparse.ArgumentParser(prog="python -m auditflow.streaming.job", description=__doc__.splitlines()[0])
    for name in ("source", "allowlist", "destination", "checkpoint"):
        out.add_argument(name)
    out.add_argument("--default-cluster", help="cluster of events that name none (default: they stay without one)")
    out.add_argument("--once", action="store_true", help="process what is there, then stop")
    return out


def kafka_topic(address: str) -> tuple[str, str] | None:
    """Servers and topic of a ``kafka://servers/topic`` address; None for a path."""
    if not address.startswith("kafka://"):
        return None
    servers, _, topic = address.removeprefix("kafka://").partition("/")
    return servers, topic


def start_job(spark: SparkSession, argv: list[str]) -> StreamingQuery:
    """Build the job from its arguments and start it."""
    args = parser().parse_args(argv)
    source, log = kafka_topic(args.source), kafka_topic(args.allowlist)
    slots = str(spark.sparkContext.defaultParallelism)
    if source:  # Kafka itself splits its partitions, so nothing is shuffled
        raw, tasks = kafka.as_raw_records(kafka.read_topic(spark, *source, extra={"minPartitions": slots})), None
    else:
        raw, tasks = stream_path(spark, args.source, AUDIT_RAW), flow.tasks_for(read_path(spark, args.source, AUDIT_RAW))
    changes: DataFrame = (kafka.as_changelog(kafka.read_topic(spark, *log, streaming=False)) if log
                          else read_path(spark, args.allowlist, ALLOWLIST_LOG))
    docs = flow.enriched_docs(raw, snapshot(allowlist.fold(changes)), tasks, args.default_cluster)
    trigger = {"availableNow": True} if args.once else {"processingTime": "5 seconds"}
    if target := kafka_topic(args.destination):
        return kafka.publish(docs, *target, args.checkpoint, trigger)
    return flow.publish_files(docs, args.destination, args.checkpoint, trigger)


def main(argv: list[str] | None = None) -> int:
    parser().parse_args(argv)
    start_job(build_session(None), sys.argv[1:] if argv is None else argv).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
