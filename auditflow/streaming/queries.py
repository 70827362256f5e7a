"""The streaming jobs as queries of ``(spark, data_dir)``: each runs its stream over the landed topic
tables with ``availableNow`` into a fresh folder under the session's checkpoint root, then returns what
the sink holds. On a cluster the same job functions run continuously against Kafka topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditflow.plans.batch import RETENTION_HOURS
from auditflow.session import run_dir
from auditflow.sources.tables import (ALLOWLIST_LOG, AUDIT_RAW, ECS_TOPIC, read_allowlist_log, read_audit_raw,
                                      stream_table, table_path)
from auditflow.streaming import flow, index, job, landing, monitor
from auditflow.streaming.common import run_to_end


def raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw topic in a date-partitioned table, one row per topic position."""
    out = run_dir(spark, "raw_landing")
    run_to_end(landing.land_raw_records(stream_table(spark, data_dir, AUDIT_RAW), f"{out}/table", f"{out}/checkpoint"))
    return landing.read_landed(spark, f"{out}/table")


def audit_normalize_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct documents the continuous normalisation job publishes."""
    out = run_dir(spark, "normalize_stream")
    run_to_end(flow.normalize_stream(stream_table(spark, data_dir, AUDIT_RAW), f"{out}/topic", f"{out}/checkpoint",
                                     partitions=flow.tasks_for(read_audit_raw(spark, data_dir))))
    return spark.read.parquet(f"{out}/topic").select("doc").distinct()


def audit_enrich_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct approval-stamped documents the continuous enrichment job publishes."""
    out = run_dir(spark, "enrich_stream")
    run_to_end(flow.enrich_stream(stream_table(spark, data_dir, AUDIT_RAW), read_allowlist_log(spark, data_dir),
                                  f"{out}/topic", f"{out}/checkpoint", partitions=flow.tasks_for(read_audit_raw(spark, data_dir))))
    return spark.read.parquet(f"{out}/topic").select("doc").distinct()


def audit_job_start(spark: SparkSession, data_dir: str, default_cluster: str | None = "kc-amber-prod") -> DataFrame:
    """The distinct documents that the continuous job publishes when it is started from its command line."""
    out = run_dir(spark, "audit_job")
    named = [] if default_cluster is None else ["--default-cluster", default_cluster]
    run_to_end(job.start_job(spark, [table_path(data_dir, AUDIT_RAW), table_path(data_dir, ALLOWLIST_LOG), f"{out}/topic",
                                     f"{out}/checkpoint", "--once", *named]))
    return spark.read.parquet(f"{out}/topic").select("doc").distinct()


def _synced_index(spark: SparkSession, data_dir: str) -> str:
    out = run_dir(spark, "index")
    run_to_end(index.sync_index(stream_table(spark, data_dir, ECS_TOPIC), f"{out}/entries", f"{out}/quarantine",
                                f"{out}/checkpoint"))
    return f"{out}/entries"


def ecs_index_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index the document topic converges to, one entry per row_id."""
    entries = _synced_index(spark, data_dir)
    return index.resolve_index(spark, entries).select("row_id", "doc", "topic_partition", "topic_offset")


def audit_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the retained raw records into the synced index; each entry says where it came from."""
    entries = _synced_index(spark, data_dir)
    raw = read_audit_raw(spark, data_dir)
    as_of = raw.agg(F.max("broker_ts")).scalar()
    index.replay(spark, raw, entries, as_of, RETENTION_HOURS)
    origin = F.when(index.is_replay(F.col("run")), F.lit("replay")).otherwise(F.lit("previous"))
    return index.resolve_index(spark, entries).select("row_id", "doc", origin.alias("origin"))


def unapproved_exec_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per unapproved exec row_id, raised as the raw stream arrives."""
    out = run_dir(spark, "alerts")
    run_to_end(flow.alert_stream(stream_table(spark, data_dir, AUDIT_RAW), read_allowlist_log(spark, data_dir),
                                 f"{out}/alerts", f"{out}/checkpoint"))
    return flow.read_alerts(spark, f"{out}/alerts")


def hop_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per hop and broker hour, counted continuously from both topics."""
    out = run_dir(spark, "hop_counts")
    for source in (AUDIT_RAW, ECS_TOPIC):
        run_to_end(monitor.hop_count_stream(stream_table(spark, data_dir, source), source, f"{out}/counts",
                                            f"{out}/checkpoint/{source}"))
    return monitor.read_hop_counts(spark, f"{out}/counts", (AUDIT_RAW, ECS_TOPIC))


def allowlist_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live allowlist maintained from the changelog stream."""
    out = run_dir(spark, "allowlist_state")
    for query in monitor.allowlist_state_stream(stream_table(spark, data_dir, ALLOWLIST_LOG), f"{out}/state",
                                                f"{out}/quarantine", f"{out}/checkpoint"):
        run_to_end(query)
    return monitor.read_allowlist_state(spark, f"{out}/state")


def stream_exec_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exec approval stamped on the raw stream against the changelog as it stands at each micro-batch."""
    out = run_dir(spark, "stream_approval")
    run_to_end(flow.approval_stream(stream_table(spark, data_dir, AUDIT_RAW),
                                    lambda: read_allowlist_log(spark, data_dir), f"{out}/stamps", f"{out}/checkpoint"))
    return flow.read_stamps(spark, f"{out}/stamps")
