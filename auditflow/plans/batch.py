"""Batch queries over the landed topics. Each takes ``(spark, data_dir)``, where ``data_dir`` holds
``audit_raw.parquet``, ``allowlist_log.parquet`` and ``ecs_topic.parquet``, and returns a DataFrame.

"One row per audit event" means one per distinct raw record (topic position) whose line is a valid
audit event. Exact repeats of a record (a landing batch written twice) give identical output rows, so
they are collapsed with a hash ``distinct`` over the query's own, narrow output columns after the
projection, which shuffles a few columns instead of whole raw lines. Outputs holding a map (the decoded
annotations) cannot be compared that way, and wide outputs (whole ECS rows and documents) would shuffle
as much as the lines; these keep one physical copy per position before decoding, which shuffles
positions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditflow.functions import fields
from auditflow.functions.jsontext import has_json_type, is_absent, is_object, strict_json, typed
from auditflow.functions.once import compute_once, spread
from auditflow.operators import allowlist, approval, decode, normalize
from auditflow.operators.documents import index_entries, topic_documents
from auditflow.plans import pipeline
from auditflow.schemas import AUDIT_COLUMNS, ECS_COLUMNS, ECS_LAYOUT, ECS_OPTIONAL_LEAVES, ECS_SECTIONS, POSITION
from auditflow.operators.dedupe import latest_delivery, one_copy_per_position
from auditflow.session import run_dir, snapshot
from auditflow.sources.tables import read_allowlist_log, read_audit_raw, read_ecs_topic


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw records, spread over the cluster's cores for parsing when the table has few splits."""
    return spread(read_audit_raw(spark, data_dir))


def _topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_ecs_topic(spark, data_dir))


def _distinct_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """One physical copy per raw position, found by shuffling positions only."""
    scan = read_audit_raw(spark, data_dir)
    return spread(one_copy_per_position(scan), splits_of=scan)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.events(_distinct_raw(spark, data_dir))


def _ecs(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """ECS rows of every raw record, repeats included; callers collapse repeats after projecting."""
    return pipeline.ecs_rows(_raw(spark, data_dir), keep)


def _table(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.deduplicated(_raw(spark, data_dir))


# --- decoding -------------------------------------------------------------------------------------

def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed audit records of every raw record that is one strict JSON object with well-typed fields."""
    return decode.decoded_records(_distinct_raw(spark, data_dir)).select(*POSITION, "broker_ts", *AUDIT_COLUMNS)


def decode_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine: every raw record that is not an audit event, with the first reason it fails."""
    rejected = decode.rejects(_raw(spark, data_dir))
    return rejected.select(*POSITION, "broker_ts", "line", "reason").distinct()


def audit_event_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded records whose kind is exactly 'Event'."""
    return _events(spark, data_dir).select(*POSITION, "broker_ts", *AUDIT_COLUMNS)


# --- normalisation --------------------------------------------------------------------------------

def ecs_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirty-leaf ECS row of each audit event (wide rows: repeats are dropped before decoding)."""
    return pipeline.ecs_rows(_distinct_raw(spark, data_dir), keep=[]).select(*POSITION, *ECS_COLUMNS)


def ecs_serialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each audit event's ECS document as JSON text, NULLs written explicitly."""
    return normalize.serialized(pipeline.ecs_rows(_distinct_raw(spark, data_dir), keep=[]))


def _event_fields(spark: SparkSession, data_dir: str, *columns) -> DataFrame:
    return _ecs(spark, data_dir, keep=[]).select(*POSITION, *columns).distinct()


def timestamp_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    return _event_fields(spark, data_dir, "stage_timestamp_raw", "at_timestamp")


def event_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    return _event_fields(spark, data_dir, "status_code", "event_outcome")


def event_action(spark: SparkSession, data_dir: str) -> DataFrame:
    return _event_fields(spark, data_dir, "subresource", "verb", "event_action")


def event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return _event_fields(spark, data_dir, "stage", "event_type")


def source_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    return _event_fields(spark, data_dir, "source_ip")


def row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return _event_fields(spark, data_dir, "event_id", "stage", "row_id")


def exec_command(spark: SparkSession, data_dir: str) -> DataFrame:
    return _event_fields(spark, data_dir, "request_uri", "exec_command")


def authz_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    return _event_fields(spark, data_dir, "authz_decision")


def user_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _event_fields(spark, data_dir, "user_name", "user_id", "user_roles")


def event_time_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record time of each audit event, parsed from its stageTimestamp text, which is kept."""
    ev = pipeline.events(_raw(spark, data_dir))
    t = fields.event_time(F.col("stage_timestamp"))
    return ev.select(*POSITION, "stage_timestamp", t.alias("event_time"),
                     fields.epoch_seconds(t).alias("epoch_seconds")).distinct()


def event_ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opt-in ingest time of each audit event: the broker time of the record that carried it."""
    rows = _ecs(spark, data_dir)
    return rows.select(*POSITION, "row_id", F.col("broker_ts").alias("event_ingested")).distinct()


# --- deduplication and the document table ---------------------------------------------------------

def dedupe_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ECS row per row_id: the latest delivery (broker time, then partition, then offset)."""
    return _table(spark, data_dir)


def _decode_once(spark: SparkSession, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ECS rows, rejected records) of ``raw`` from a single decoding pass.

    Decoding is the costly step, and the table and the quarantine both need it, so the decoded records
    are written once to a staging table under the shared checkpoint folder, partitioned by outcome, and
    both outputs read their part of it.
    """
    staging = run_dir(spark, "decoded")
    decoded = decode.decode_lines(raw)
    accepted = F.col(decode.REASON).isNull()
    staged = decoded.select(
        *POSITION, "broker_ts", *normalize.ecs_columns(), F.when(~accepted, F.col("line")).alias("line"),
        F.col(decode.REASON).alias("reason"),
        F.when(accepted, F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"))
    staged.write.mode("overwrite").partitionBy("outcome").parquet(staging)
    stored = spark.read.parquet(staging)
    rows = stored.filter(F.col("outcome") == "accepted").select(*POSITION, "broker_ts", *ECS_COLUMNS)
    rejected = (stored.filter(F.col("outcome") == "rejected")
                .select(*POSITION, "broker_ts", "line", "reason").distinct())
    return rows, rejected


def build_ecs_table(spark: SparkSession, raw: DataFrame, table_path: str, quarantine_path: str) -> None:
    """The batch normalisation job: deduplicated ECS rows keyed on row_id to ``table_path``, rejected
    records with their reason to ``quarantine_path``. Both are overwritten, so a rerun replaces rows."""
    rows, rejected = _decode_once(spark, raw)
    latest_delivery(rows).select(*POSITION, "broker_ts", *ECS_COLUMNS).write.mode("overwrite").parquet(table_path)
    rejected.write.mode("overwrite").parquet(quarantine_path)


def ecs_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch normalisation job into a fresh work folder and return the written table."""
    out = run_dir(spark, "ecs_table")
    build_ecs_table(spark, _raw(spark, data_dir), f"{out}/table", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/table")


# --- allowlist ------------------------------------------------------------------------------------

def build_allowlist_state(log: DataFrame, state_path: str, quarantine_path: str) -> None:
    """The fold job: live grants to ``state_path``, records whose body is not JSON (with the reason) to
    ``quarantine_path``. Both are overwritten, so a rerun replaces them."""
    allowlist.fold(log).select(*allowlist.LOG_COLUMNS).write.mode("overwrite").parquet(state_path)
    allowlist.quarantine(log).write.mode("overwrite").parquet(quarantine_path)


def allowlist_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live grants of the whole changelog: run the fold job into a fresh work folder, return the state."""
    out = run_dir(spark, "allowlist_state")
    build_allowlist_state(read_allowlist_log(spark, data_dir), f"{out}/state", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/state").select(*allowlist.LOG_COLUMNS)


#: The as-of point used for repeatable runs in the registered query: the last record created before it.
AS_OF_CREATED_BEFORE = "2026-03-05T12:00:00Z"


def allowlist_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live grants as of the last changelog record created before ``AS_OF_CREATED_BEFORE``."""
    log = read_allowlist_log(spark, data_dir)
    max_offset = (log.filter(F.col("created_ts") < fields.event_time(F.lit(AS_OF_CREATED_BEFORE)))
                  .agg(F.max("log_offset")).scalar())
    return allowlist.fold_as_of(log, max_offset).select(*allowlist.LOG_COLUMNS)


def allowlist_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the changelog into a new location (the input is left unchanged) and return it."""
    out = run_dir(spark, "allowlist_compacted")
    allowlist.compact(read_allowlist_log(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*allowlist.LOG_COLUMNS)


def allowlist_key_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period during which an allowlist key was live."""
    return allowlist.key_history(read_allowlist_log(spark, data_dir))


# --- approval -------------------------------------------------------------------------------------

def exec_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval stamp of every ECS row (one per audit event) against the live grants."""
    rows = (_ecs(spark, data_dir, keep=[])
            .select(*POSITION, "row_id", "cluster_name", "user_roles", "subresource").distinct())
    stamped = pipeline.approved(rows, read_allowlist_log(spark, data_dir), POSITION)
    return stamped.select(*POSITION, "row_id", "cluster_name", "user_roles", "subresource", "approved_exec")


def build_approved_table(spark: SparkSession, raw: DataFrame, log: DataFrame, table_path: str,
                         quarantine_path: str) -> None:
    """The batch enrichment job: deduplicated, approval-stamped documents keyed on row_id. The whole
    changelog is folded before stamping. Outputs are overwritten, so a rerun replaces rows."""
    rows, rejected = _decode_once(spark, raw)
    table = latest_delivery(rows).select(*POSITION, *ECS_COLUMNS)
    pipeline.approved(table, log, ["row_id"]).write.mode("overwrite").parquet(table_path)
    rejected.write.mode("overwrite").parquet(quarantine_path)


def exec_approval_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch enrichment job into a fresh work folder and return the written table."""
    out = run_dir(spark, "approved_table")
    build_approved_table(spark, _raw(spark, data_dir), read_allowlist_log(spark, data_dir),
                         f"{out}/table", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/table")


def _approved_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.approved(_table(spark, data_dir).drop("broker_ts"), read_allowlist_log(spark, data_dir),
                             ["row_id"])


HUNT_COLUMNS = ["row_id", "event_id", "at_timestamp", "stage_timestamp_raw", "stage", "cluster_name", "namespace",
                "resource_name", "user_name", "user_roles", "exec_command", "event_outcome", "status_code"]


def unapproved_execs(table: DataFrame) -> DataFrame:
    """Exec rows of an approval-stamped table that are not approved (refused ones included)."""
    return table.filter(F.col("approved_exec") == F.lit(False)).select(*HUNT_COLUMNS)


def unapproved_exec_hunt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who ran which command in which pod on which cluster, without approval."""
    execs = pipeline.deduplicated_execs(_raw(spark, data_dir))
    return unapproved_execs(pipeline.approved(execs, read_allowlist_log(spark, data_dir), ["row_id"]))


def summarize_unapproved(hunt: DataFrame) -> DataFrame:
    t = fields.event_time(F.col("stage_timestamp_raw"))
    return hunt.groupBy("cluster_name", "user_name", "exec_command").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("event_id").alias("requests"),
        F.min(t).alias("first_seen"),
        F.max(t).alias("last_seen"))


def unapproved_exec_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unapproved exec activity per cluster, user and command line, for triage."""
    return summarize_unapproved(unapproved_exec_hunt(spark, data_dir))


def exec_approval_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval of each deduplicated exec row against the allowlist as it stood when the row happened."""
    execs = pipeline.deduplicated_execs(_raw(spark, data_dir))
    return approval.stamp_as_of(execs, read_allowlist_log(spark, data_dir))


def approval_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exec rows whose approval then (as of their time) differs from their approval now."""
    log = read_allowlist_log(spark, data_dir)
    execs = snapshot(pipeline.deduplicated_execs(_raw(spark, data_dir))
                     .select("row_id", "stage_timestamp_raw", "cluster_name", "user_name", "user_roles", "subresource"))
    then = approval.stamp_as_of(execs, log).select("row_id", "cluster_name", "user_name",
                                                   F.col("approved_exec").alias("approved_then"))
    now = pipeline.approved(execs, log, ["row_id"]).select("row_id", F.col("approved_exec").alias("approved_now"))
    return (then.join(now, "row_id")
            .filter(~F.col("approved_then").eqNullSafe(F.col("approved_now")))
            .select("row_id", "cluster_name", "user_name", "approved_then", "approved_now"))


def unused_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live grants that no exec row ever used."""
    used = (pipeline.deduplicated_execs(_raw(spark, data_dir))
            .filter(F.col("cluster_name").isNotNull())
            .select("cluster_name", F.explode(F.array_distinct("user_roles")).alias("role"))
            .select(F.concat("cluster_name", F.lit(":"), "role").alias("grant_key"))
            .distinct())
    live = allowlist.fold(read_allowlist_log(spark, data_dir))
    return live.join(used, "grant_key", "left_anti").select(*allowlist.LOG_COLUMNS)


def grant_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each live grant, the exec activity it approves today: exec rows, requests, users, and the
    first and last event time, so a review can see how much each grant is used and by whom.

    Each deduplicated exec row is expanded to one ``cluster:role`` key per distinct role and joined to
    the live keys; a row approved by two
    grants counts for both. Aggregation per key is partial, so a busy grant stays balanced.
    """
    live = allowlist.fold(read_allowlist_log(spark, data_dir))
    probes = (pipeline.deduplicated_execs(_raw(spark, data_dir))
              .filter(F.col("cluster_name").isNotNull())
              .select("row_id", "event_id", "user_name", fields.event_time(F.col("stage_timestamp_raw")).alias("t"),
                      "cluster_name", F.explode(F.array_distinct("user_roles")).alias("role"))
              .filter(F.col("role").isNotNull())
              .withColumn("grant_key", F.concat("cluster_name", F.lit(":"), "role")))
    used = probes.join(live.select("grant_key"), "grant_key")
    usage = used.groupBy("grant_key").agg(
        F.count(F.lit(1)).alias("exec_rows"),
        F.count_distinct("event_id").alias("requests"),
        F.count_distinct("user_name").alias("users"),
        F.min("t").alias("first_seen"),
        F.max("t").alias("last_seen"))
    return (live.join(usage, "grant_key", "left")
            .select("grant_key", "log_offset", F.coalesce("exec_rows", F.lit(0)).alias("exec_rows"),
                    F.coalesce("requests", F.lit(0)).alias("requests"), F.coalesce("users", F.lit(0)).alias("users"),
                    "first_seen", "last_seen"))


def exec_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per exec request (event_id) for incident review: where and by whom, which command, when
    its stream started and ended and for how long, its final outcome, and whether it was approved when
    it started and is approved under today's allowlist.

    Descriptive columns come from the request's final row: its ResponseComplete row when present, else
    its latest row by stage time (then row_id). approved_then is the as-of stamp of the request's
    earliest row with a stage time (any row when none has one); approved_now is true when any of its rows
    is approved today.
    """
    log = read_allowlist_log(spark, data_dir)
    execs = snapshot(pipeline.deduplicated_execs(_raw(spark, data_dir)).filter(F.col("event_id").isNotNull())
                     .select("row_id", "event_id", "stage", "stage_timestamp_raw", "cluster_name", "namespace",
                             "resource_name", "user_name", "user_roles", "exec_command", "event_outcome",
                             "status_code", "subresource"))
    now = pipeline.approved(execs, log, ["row_id"]).select("row_id", F.col("approved_exec").alias("_now"))
    then = approval.stamp_as_of(execs, log).select("row_id", F.col("approved_exec").alias("_then"))
    t = fields.event_time(F.col("stage_timestamp_raw"))
    rows = execs.join(now, "row_id").join(then, "row_id").withColumn("_t", t)
    final = F.struct("cluster_name", "namespace", "resource_name", "user_name", "exec_command", "event_outcome",
                     "status_code")
    final_order = F.struct((F.col("stage") == "ResponseComplete").alias("c"), F.col("_t"), F.col("row_id"))
    sessions = rows.groupBy("event_id").agg(
        F.max_by(final, final_order).alias("_final"),
        F.min(F.when(F.col("stage") == "ResponseStarted", F.col("_t"))).alias("started_at"),
        F.max(F.when(F.col("stage") == "ResponseComplete", F.col("_t"))).alias("ended_at"),
        F.min_by(F.col("_then"), F.struct(F.col("_t").isNull(), F.col("_t"), F.col("row_id"))).alias("approved_then"),
        F.max("_now").alias("approved_now"))
    return sessions.select(
        "event_id", "_final.cluster_name", "_final.namespace", "_final.resource_name", "_final.user_name",
        "_final.exec_command", "started_at", "ended_at",
        (F.unix_micros("ended_at") - F.unix_micros("started_at")).alias("duration_us"),
        F.col("_final.event_outcome").alias("final_outcome"), F.col("_final.status_code").alias("status_code"),
        "approved_then", "approved_now")


# --- analyst queries ------------------------------------------------------------------------------

def user_exec_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's exec activity, with refused and unapproved counts, to see who holds shell access."""
    execs = pipeline.deduplicated_execs(_raw(spark, data_dir))
    return pipeline.approved(execs, read_allowlist_log(spark, data_dir), ["row_id"]).groupBy("user_name").agg(
        F.count(F.lit(1)).alias("exec_rows"), F.count_distinct("event_id").alias("requests"),
        F.count_distinct("cluster_name").alias("clusters"),
        F.count_if(F.col("event_outcome") == "failure").alias("refused_rows"),
        F.count_if(~F.col("approved_exec")).alias("unapproved_rows"))


def denied_exec_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exec attempts that were refused or failed (status 400 or more)."""
    return (pipeline.deduplicated_execs(_raw(spark, data_dir))
            .filter(F.col("event_outcome") == "failure")
            .select("row_id", "at_timestamp", "cluster_name", "namespace", "resource_name", "user_name",
                    "status_code", "authz_decision", "exec_command"))


def exec_command_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each exec command line occurs, and by how many requests, users and clusters."""
    return (pipeline.deduplicated_execs(_raw(spark, data_dir))
            .groupBy("exec_command").agg(
                F.count(F.lit(1)).alias("exec_rows"),
                F.count_distinct("event_id").alias("requests"),
                F.count_distinct("user_name").alias("users"),
                F.count_distinct("cluster_name").alias("clusters")))


def exec_command_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each exec command line first appeared, and where and by whom, with how widely it has been
    used since, to spot commands that are new. Over deduplicated exec rows whose stage time parses;
    the first row is the earliest by event time, then row_id. Aggregation per command is partial
    (``min_by``), so a very common command stays balanced."""
    rows = (pipeline.deduplicated_execs(_raw(spark, data_dir))
            .withColumn("_t", fields.event_time(F.col("stage_timestamp_raw")))
            .filter(F.col("_t").isNotNull()))
    first = F.struct("user_name", "cluster_name", "namespace", "resource_name")
    return (rows.groupBy("exec_command").agg(
        F.min("_t").alias("first_seen"),
        F.min_by(first, F.struct("_t", "row_id")).alias("_first"),
        F.max("_t").alias("last_seen"),
        F.count(F.lit(1)).alias("exec_rows"),
        F.count_distinct("user_name").alias("users"))
        .select("exec_command", "first_seen", F.col("_first.user_name").alias("first_user"),
                F.col("_first.cluster_name").alias("first_cluster"), F.col("_first.namespace").alias("first_namespace"),
                F.col("_first.resource_name").alias("first_pod"), "last_seen", "exec_rows", "users"))


def request_stage_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stages of each audit request side by side, and how long the request lasted."""
    columns = ["event_id", "stage", "event_start", "event_end"]
    rows = pipeline.deduplicated(_raw(spark, data_dir), columns).filter(F.col("event_id").isNotNull())
    pairs = rows.groupBy("event_id").agg(
        F.array_sort(F.collect_set("stage")).alias("stages"),
        F.count(F.lit(1)).alias("rows"),
        F.min(fields.event_time(F.col("event_start"))).alias("received_time"),
        F.max(F.when(F.col("stage") == "ResponseComplete", fields.event_time(F.col("event_end"))))
        .alias("complete_time"))
    duration = F.unix_micros("complete_time") - F.unix_micros("received_time")
    return pairs.withColumn("duration_us", duration)


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row ids delivered more than once: how often, in how many partitions, with how many line texts.

    Distinct lines are counted on a SHA-256 digest of the line, so the shuffle carries 32 bytes per row
    instead of the whole line.
    """
    ev = pipeline.events(_raw(spark, data_dir))
    rows = ev.select(fields.row_id(F.col("audit_id"), F.col("stage")).alias("row_id"), *POSITION,
                     "broker_ts", F.unhex(F.sha2(F.col("line"), 256)).alias("_line_digest")).distinct()
    return (rows.groupBy("row_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("_line_digest").alias("distinct_lines"),
        F.count_distinct("topic_partition").alias("partitions"),
        F.min("broker_ts").alias("first_broker_ts"),
        F.max("broker_ts").alias("last_broker_ts"))
        .filter(F.col("deliveries") >= 2))


def shipping_lag_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 and exact max of shipping lag (stage time to broker time) per cluster and
    event hour. ``percentile_approx`` aggregates partially, so a hot cluster-hour stays balanced."""
    ev = pipeline.events(_raw(spark, data_dir)).withColumn("_t", fields.event_time(F.col("stage_timestamp")))
    lag = (F.unix_micros("broker_ts") - F.unix_micros("_t")) / F.lit(1_000_000.0)
    rows = ev.filter(F.col("_t").isNotNull()).select(
        *POSITION, F.col("cluster").alias("cluster_name"), fields.utc_hour(F.col("_t")).alias("event_hour"),
        lag.alias("lag")).distinct()
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    return (rows.groupBy("cluster_name", "event_hour")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"), F.max("lag").alias("max_lag_seconds"))
            .select("cluster_name", "event_hour", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99"), "max_lag_seconds"))


def millisecond_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of one request whose millisecond timestamps collide although their row ids differ."""
    rows = _table(spark, data_dir).filter(F.col("event_id").isNotNull() & F.col("at_timestamp").isNotNull())
    return (rows.groupBy("event_id", "at_timestamp").agg(
        F.array_sort(F.collect_set("row_id")).alias("row_ids"),
        F.array_sort(F.collect_set("stage_timestamp_raw")).alias("raw_timestamps"))
        .filter(F.size("row_ids") >= 2))


# --- retention ------------------------------------------------------------------------------------

#: How long raw records are kept before the cut-off time.
RETENTION_HOURS = 168


def retained(raw: DataFrame, as_of, hours: int = RETENTION_HOURS) -> DataFrame:
    """Raw records with broker time at or after ``as_of`` minus ``hours`` (inclusive), unchanged."""
    return raw.filter(F.col("broker_ts") >= as_of - F.make_interval(hours=F.lit(hours)))


def purge_raw_store(raw: DataFrame, as_of: Column, hours: int = RETENTION_HOURS) -> DataFrame:
    """Land ``raw`` in a store of its own, partitioned by broker date, delete what has expired and return the store.

    Expired dates are deleted as a whole. Only the date of the cut-off is rewritten, from a snapshot of what it
    keeps. Records without a broker time count as expired. ``as_of`` is explicit, never the wall clock.
    """
    spark, store = raw.sparkSession, run_dir(raw.sparkSession, "raw_store")
    undated = F.lit("0001-01-01").cast("date")
    dated = raw.withColumn("landing_date", F.coalesce(fields.utc_date(F.col("broker_ts")), undated))
    dated.write.partitionBy("landing_date").parquet(store)
    landed = spark.read.schema(dated.schema).parquet(store)
    oldest = as_of - F.make_interval(hours=F.lit(hours))
    cut_off = spark.range(1).select(fields.utc_date(oldest).cast("string")).first()[0]
    if cut_off is None:  # an empty topic has no latest time to count from
        return landed
    kept = snapshot(retained(landed.filter(F.col("landing_date") == F.lit(cut_off).cast("date")), as_of, hours))

    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(store)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for folder in files.listStatus(root):
        date = folder.getPath().getName().removeprefix("landing_date=")
        if folder.isDirectory() and date < cut_off:
            files.delete(folder.getPath(), True)
    kept.drop("landing_date").write.mode("overwrite").parquet(f"{store}/landing_date={cut_off}")
    return spark.read.schema(dated.schema).parquet(store)


def raw_retention_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep raw records for seven days before the latest broker time; older ones are deleted from the store."""
    raw = read_audit_raw(spark, data_dir)
    as_of = raw.agg(F.max("broker_ts")).scalar()
    return purge_raw_store(raw, as_of).select("topic_partition", "topic_offset", "broker_ts", "line")


# --- document topic -------------------------------------------------------------------------------

def _leaf_path(path: str) -> str:
    return "$" + "".join(f"['{p}']" for p in path.split("."))


def ecs_topic_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document on the topic against the declared ECS layout before it is indexed."""
    topic = _topic(spark, data_dir)
    parsed = compute_once(topic, strict_json(F.col("doc")).alias("_v"), keep=POSITION)
    v = F.col("_v")
    checks = []
    for section in ECS_SECTIONS:
        member = F.try_variant_get(v, _leaf_path(section), "variant")
        checks.append(is_absent(member) | is_object(member))
    for path, _, kind in ECS_LAYOUT + ECS_OPTIONAL_LEAVES:
        checks.append(has_json_type(F.try_variant_get(v, _leaf_path(path), "variant"), kind))
    types_ok = checks[0]
    for check in checks[1:]:
        types_ok = types_ok & check
    rid = F.try_variant_get(v, _leaf_path("k8s.audit.row_id"), "string")
    problem = (F.when(v.isNull(), F.lit("not_json"))
               .when(~is_object(v), F.lit("not_object"))
               .when(~types_ok, F.lit("wrong_type"))
               .when(F.coalesce(rid == "", F.lit(True)), F.lit("no_row_id")))
    checked = compute_once(parsed, problem.alias("problem"), keep=POSITION)
    return checked.select(*POSITION, F.col("problem").isNull().alias("valid"), "problem")


def raw_ecs_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each row_id's deduplicated raw document with the latest document on the topic."""
    raw_side = _table(spark, data_dir).select(*[F.col(c).alias(f"r_{c}") for c in ECS_COLUMNS])
    topic = index_entries(_topic(spark, data_dir))
    # Each section is looked up once and its leaves are taken from it, each with one check of its type.
    sections = {path.rpartition(".")[0] for path, _, _ in ECS_LAYOUT} - {""}
    found = compute_once(topic, *[F.try_variant_get("_doc", _leaf_path(x), "variant").alias(x.replace(".", "_"))
                                  for x in sorted(sections)], keep=["row_id", "_doc"])
    leaves = []
    for path, column, _ in ECS_LAYOUT:
        section, _, name = path.rpartition(".")
        leaves.append(F.try_variant_get(section.replace(".", "_") or "_doc", _leaf_path(name), "variant").alias(column))
    members = compute_once(found, *leaves, F.col("row_id").alias("t_key"), keep=[])
    checked = compute_once(members, *[(~has_json_type(F.col(c), kind)).alias(f"m_{c}") for _, c, kind in ECS_LAYOUT])
    topic_side = checked.select("t_key", *[f"m_{c}" for _, c, _ in ECS_LAYOUT], *[
        F.when(~F.col(f"m_{c}"), typed(F.col(c), kind)).alias(f"t_{c}") for _, c, kind in ECS_LAYOUT])
    joined = raw_side.join(topic_side, F.col("r_row_id") == F.col("t_key"), "full_outer")
    differs = [F.when(F.col(f"m_{c}") | ~F.col(f"r_{c}").eqNullSafe(F.col(f"t_{c}")), F.lit(p))
               for p, c, _ in ECS_LAYOUT]
    diff = F.array_sort(F.array_compact(F.array(*differs)))
    raw_missing = F.col("r_row_id").isNull()
    topic_missing = F.col("t_key").isNull()
    status = (F.when(topic_missing, F.lit("missing_in_ecs")).when(raw_missing, F.lit("missing_in_raw"))
              .when(F.size(diff) == 0, F.lit("same")).otherwise(F.lit("different")))
    return joined.select(F.coalesce("r_row_id", "t_key").alias("row_id"), status.alias("status"),
                         F.when(~raw_missing & ~topic_missing, diff).alias("differing_fields"))


def hop_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records at each hop of the flow: raw, normalized, rejected, deduplicated, ecs_topic, indexed."""
    decoded = (decode.decode_lines(_raw(spark, data_dir))
               .select(*POSITION, decode.REASON, "audit_id", "stage").distinct())
    ok = F.col(decode.REASON).isNull()
    raw_counts = decoded.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count(F.when(ok, True)).alias("normalized"),
        F.count(F.when(~ok, True)).alias("rejected"),
        F.count_distinct(F.when(ok, fields.row_id(F.col("audit_id"), F.col("stage")))).alias("deduplicated"))
    topic = read_ecs_topic(spark, data_dir).distinct()
    topic_counts = topic_documents(topic).agg(
        F.count(F.lit(1)).alias("ecs_topic"), F.count_distinct("row_id").alias("indexed"))
    raw_hops = raw_counts.select(F.expr(
        "stack(4, 'raw', raw, 'normalized', normalized, 'rejected', rejected, 'deduplicated', deduplicated)"
        " as (hop, records)"))
    topic_hops = topic_counts.select(F.expr("stack(2, 'ecs_topic', ecs_topic, 'indexed', indexed) as (hop, records)"))
    return raw_hops.unionByName(topic_hops)
