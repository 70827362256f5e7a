"""Analyst queries about activity over time: what fills the log, where it falls silent, and probing that worked.

Each takes ``(spark, data_dir)``, as in :mod:`auditflow.plans.batch`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditflow.functions.fields import event_time
from auditflow.functions.once import spread
from auditflow.operators.scan import last_before, time_bucket
from auditflow.plans import pipeline
from auditflow.schemas import POSITION
from auditflow.session import snapshot
from auditflow.sources.tables import read_audit_raw

#: A cluster that sends nothing for longer than this has fallen silent.
SILENCE_SECONDS = 15 * 60

#: How long after a refused exec a successful one counts as its follow-up.
FOLLOW_UP_HOURS = 24


def audit_noise_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which kinds of request fill the audit log, by records and bytes, to decide what to log less of.

    ``covered_share`` is the share of all bytes in kinds at least as large. It is a running sum over the
    distinct sizes, cut into steps of a sixteenth of a power of two. There are few such steps, and few sizes
    in each, as large kinds are rare.
    """
    kind = ["user_name", "verb", "resource_type", "subresource", "level"]
    rows = pipeline.ecs_rows(spread(read_audit_raw(spark, data_dir)), ["line"])
    kinds = snapshot(rows.select(*POSITION, *kind, F.octet_length("line").cast("bigint").alias("_bytes")).distinct()
                     .groupBy(*kind).agg(F.count(F.lit(1)).alias("records"), F.sum("_bytes").alias("bytes")))
    sizes = kinds.groupBy("bytes").agg(F.sum("bytes").alias("_sum")).withColumn("_step", F.floor(F.log2("bytes") * 16))
    larger = Window.orderBy(F.desc("_step")).rowsBetween(Window.unboundedPreceding, -1)
    steps = (sizes.groupBy("_step").agg(F.sum("_sum").alias("_sum"))
             .select("_step", F.coalesce(F.sum("_sum").over(larger), F.lit(0)).alias("_larger"),
                     F.sum("_sum").over(Window.partitionBy()).alias("_total")))
    within = Window.partitionBy("_step").orderBy(F.desc("bytes"))
    covered = sizes.join(F.broadcast(steps), "_step").select(
        "bytes", "_total", (F.col("_larger") + F.sum("_sum").over(within)).alias("_covered"))
    return kinds.join(covered, "bytes").select(
        *kind, "records", "bytes", (F.col("bytes") / F.col("_total")).alias("share"),
        (F.col("_covered") / F.col("_total")).alias("covered_share"))


def audit_silence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of over 15 minutes in which a cluster sent no audit events: a stopped shipper, or auditing
    switched off. A cluster that is silent at the end of the log has an open gap, without ``gap_end``.

    No such stretch fits into a quarter of an hour, so the first and last event of each quarter are enough.
    """
    events = pipeline.events(spread(read_audit_raw(spark, data_dir)))
    times = events.select(F.col("cluster").alias("cluster_name"), event_time(F.col("stage_timestamp")).alias("_t"))
    quarters = snapshot(times.filter(F.col("cluster_name").isNotNull() & F.col("_t").isNotNull())
                        .groupBy("cluster_name", time_bucket(F.col("_t"), SILENCE_SECONDS).alias("_quarter"))
                        .agg(F.min("_t").alias("_first"), F.max("_t").alias("gap_start")))
    latest = F.lit(quarters.agg(F.unix_micros(F.max("gap_start"))).first()[0]).cast("bigint")
    following = F.lead("_first").over(Window.partitionBy("cluster_name").orderBy("_quarter"))
    length = F.coalesce(F.unix_micros("gap_end"), latest) - F.unix_micros("gap_start")
    return (quarters.withColumn("gap_end", following).withColumn("gap_us", length)
            .filter(F.col("gap_us") > SILENCE_SECONDS * 1_000_000)
            .select("cluster_name", "gap_start", "gap_end", "gap_us"))


def exec_denied_then_allowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forbidden exec attempts that the same user followed with a successful exec on the same cluster within a
    day: probing that worked. Each comes with the earliest such exec.

    One scan back in time per user and cluster, in hours, so that a busy user is spread over many tasks.
    """
    who = ["user_name", "cluster_name"]
    execs = pipeline.deduplicated_execs(spread(read_audit_raw(spark, data_dir))).select(
        "row_id", *who, "status_code", "event_outcome", event_time(F.col("stage_timestamp_raw")).alias("_t"))
    denied, allowed = F.col("status_code") == 403, F.col("event_outcome") == "success"
    rows = snapshot(execs.filter((denied | allowed) & F.col("_t").isNotNull() & F.col("user_name").isNotNull()
                                 & F.col("cluster_name").isNotNull())
                    .withColumn("_back", -F.unix_micros("_t")))
    # Of successes at one time the least row_id counts. They come after refusals of that time, so those don't see them.
    successes = (rows.filter(allowed).groupBy(*who, "_t", "_back").agg(F.min("row_id").alias("_id"))
                 .select(F.lit(None).cast("string").alias("row_id"), *who, "_t", "_back", F.lit(1).alias("_side"),
                         F.struct(F.col("_id").alias("row_id"), "_t").alias("_success")))
    refusals = rows.filter(denied).select("row_id", *who, "_t", "_back", F.lit(0).alias("_side"))
    scanned = last_before(refusals.unionByName(successes, allowMissingColumns=True), who,
                          F.floor(F.col("_back") / 3_600_000_000), ["_back", "_side"], "_success", "_next")
    soon = F.unix_micros("_next._t") - F.unix_micros("_t") <= FOLLOW_UP_HOURS * 3_600_000_000
    return scanned.filter((F.col("_side") == 0) & soon).select(
        "row_id", *who, F.col("_t").alias("denied_time"), F.col("_next.row_id").alias("allowed_row_id"),
        F.col("_next._t").alias("allowed_time"))
