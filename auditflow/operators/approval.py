"""Exec approval: an exec row is approved when, for one of its roles, ``<cluster>:<role>`` is a live grant.

The gate is ``subresource == 'exec'`` exactly; other rows get NULL (the member is absent from their
documents, not false). Only key presence counts, case-sensitively; namespace, user, outcome and the
grant body are ignored, so a refused exec can be approved. One row out per row in.

Two plans, chosen by a size check on the live allowlist:

* small allowlist (the usual case): the live keys are cut at every colon into (cluster, group) pairs and
  gathered into one row per cluster, which is broadcast; the audit rows are never shuffled;
* large allowlist: only the exec rows (a small share, computed once into the checkpoint folder) are
  expanded to one ``cluster:role`` key per role and joined to the live keys by a shuffle join, then put
  back beside the untouched non-exec rows, which are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditflow.functions.fields import event_time
from auditflow.operators.allowlist import grant_splits, valid_records
from auditflow.operators.scan import greatest_before, time_bucket
from auditflow.session import snapshot

#: Most (cluster, group) pairs that may be broadcast to every task.
BROADCAST_PAIRS_LIMIT = 1_000_000


def is_exec(subresource: Column) -> Column:
    return F.coalesce(subresource == "exec", F.lit(False))


def stamp(rows: DataFrame, live: DataFrame, key: list[str], out: str = "approved_exec",
          broadcast_limit: int | None = None) -> DataFrame:
    """Add ``out`` to ``rows`` (which carry cluster_name, user_roles and subresource, unique on ``key``)
    against the live grants ``live`` (a ``grant_key`` column). ``broadcast_limit`` defaults to
    :data:`BROADCAST_PAIRS_LIMIT`."""
    limit = BROADCAST_PAIRS_LIMIT if broadcast_limit is None else broadcast_limit
    pairs = grant_splits(live.select("grant_key"))
    small = pairs.count() <= limit
    if small or rows.isStreaming:
        # A stream cannot be split and put back together, so a large allowlist is joined to it with a
        # stream-static shuffle join on the cluster instead of a broadcast.
        by_cluster = pairs.groupBy("cluster").agg(F.collect_set("grp").alias("_groups"))
        # Rows that can't match keep keys of their own, so that a shuffle spreads them.
        alone = F.concat(F.lit("\0"), *(F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key))
        wanted = is_exec(F.col("subresource")) & F.col("cluster_name").isNotNull()
        gated = rows.withColumn("_join_cluster", F.when(wanted, F.col("cluster_name")).otherwise(alone))
        side = F.broadcast(by_cluster) if small else by_cluster
        joined = gated.join(side, F.col("_join_cluster") == F.col("cluster"), "left")
        hit = F.coalesce(F.exists("user_roles", lambda r: F.array_contains(F.col("_groups"), r)), F.lit(False))
        verdict = F.when(is_exec(F.col("subresource")), F.col("cluster_name").isNotNull() & hit)
        return joined.withColumn(out, verdict).select(*rows.columns, out)
    exec_rows = snapshot(rows.filter(is_exec(F.col("subresource"))))
    probes = (exec_rows.filter(F.col("cluster_name").isNotNull())
              .select(*key, F.explode(F.array_distinct("user_roles")).alias("_role"), "cluster_name")
              .select(*key, F.concat("cluster_name", F.lit(":"), "_role").alias("grant_key")))
    hits = probes.join(live.select("grant_key"), "grant_key", "left_semi").select(*key).distinct()
    stamped = (exec_rows.join(hits.withColumn("_hit", F.lit(True)), key, "left")
               .withColumn(out, F.coalesce(F.col("_hit"), F.lit(False))).select(*rows.columns, out))
    others = rows.filter(~is_exec(F.col("subresource"))).withColumn(out, F.lit(None).cast("boolean"))
    return others.unionByName(stamped)


def stamp_as_of(exec_rows: DataFrame, log: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Approval of each exec row against the allowlist as it stood at the row's event time.

    ``exec_rows`` is unique on row_id and carries stage_timestamp_raw, cluster_name, user_name and
    user_roles. The grants live at time t are the fold of the valid records created at or before t (the greatest offset decides). This
    is an as-of join between each (row, role) probe and its key's changelog, done as one ordered scan
    per key over probes and records together (records first on equal times), bucketed by time so that a
    busy key is spread over many tasks. A row with no event time, no cluster or no role is not approved.
    """
    # The exec rows feed three branches (probes, the per-bucket carry, the final join); they are a small
    # share of all rows, so they are computed once and read back rather than decoded three times.
    rows = snapshot(exec_rows.select("row_id", "stage_timestamp_raw", "cluster_name", "user_name", "user_roles")
                    .withColumn("event_time", event_time(F.col("stage_timestamp_raw"))))
    probes = (rows.filter(F.col("event_time").isNotNull() & F.col("cluster_name").isNotNull())
              .select("row_id", "event_time", "cluster_name", F.explode(F.array_distinct("user_roles")).alias("_role"))
              .filter(F.col("_role").isNotNull())
              .select("row_id", F.concat("cluster_name", F.lit(":"), "_role").alias("grant_key"),
                      F.col("event_time").alias("_t"), F.lit(1).alias("_side"),
                      F.lit(None).cast("struct<log_offset: bigint, live: boolean>").alias("_record")))
    records = valid_records(log).select(
        F.lit(None).cast("string").alias("row_id"), "grant_key", F.col("created_ts").alias("_t"),
        F.lit(0).alias("_side"), F.struct("log_offset", F.col("grant_body").isNotNull().alias("live")).alias("_record"))
    # Most roles never had a grant; their probes need no scan.
    probes = probes.join(records.select("grant_key").distinct(), "grant_key", "left_semi")
    scanned = greatest_before(probes.unionByName(records), ["grant_key"], time_bucket(F.col("_t"), bucket_seconds),
                              ["_t", "_side"], "_record", "_then")
    approved = (scanned.filter(F.col("_side") == 1)
                .groupBy("row_id").agg(F.max(F.coalesce(F.col("_then.live"), F.lit(False))).alias("_approved")))
    return (rows.join(approved, "row_id", "left")
            .withColumn("approved_exec", F.coalesce(F.col("_approved"), F.lit(False)))
            .select("row_id", "event_time", "cluster_name", "user_name", "approved_exec"))
