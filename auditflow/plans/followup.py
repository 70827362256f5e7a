"""What users did after an unapproved exec, to scope an incident.

Distinct requests in a sliding day are counted without pairing execs with requests. A row counts for every exec of up
to a day before it, but not for those before the previous row of the same request, which that row counts for. So each
row adds one at a first moment and takes it back at a second, and a running sum over time gives the count at any exec.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditflow.functions.fields import event_time
from auditflow.functions.once import spread
from auditflow.operators.scan import last_before, running_sums
from auditflow.plans import pipeline
from auditflow.session import stored
from auditflow.sources.tables import read_allowlist_log, read_audit_raw

DAY, HOUR = 86_400_000_000, 3_600_000_000
WHO = ["user_name", "cluster_name"]
COUNTS = ["requests", "exec_requests", "secret_requests", "namespaces"]


def exec_followup_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each unapproved exec, what the same user did on the same cluster in the 24 hours after it.

    Counts the other requests, those that ran commands in pods or read secrets, and the namespaces that they touched. Execs
    without a time or a follow-up have zeros.
    """
    table = stored(pipeline.deduplicated(spread(read_audit_raw(spark, data_dir)), [
        "event_id", "stage_timestamp_raw", *WHO, "user_roles", "namespace", "subresource", "resource_type"])
        .withColumn("at", F.unix_micros(event_time(F.col("stage_timestamp_raw")))), "followup_rows")
    stamped = pipeline.approved(pipeline.exec_rows(table), read_allowlist_log(spark, data_dir), ["row_id"])
    execs = stored(stamped.filter(~F.col("approved_exec")).select("row_id", "event_id", "at", *WHO), "followup_execs")
    known = execs.dropna(subset=["at", *WHO])
    rows = (table.dropna(subset=["event_id", "at", *WHO]).join(known.select(*WHO).distinct(), WHO, "left_semi")
            .select("row_id", "event_id", *WHO, "at", "namespace", (F.col("subresource") == "exec").alias("is_exec"),
                    (F.col("resource_type") == "secrets").alias("is_secret")))

    own = own_rows(known, rows)
    general = known.select(*WHO, "row_id", "at", F.lit("").alias("scope"))
    in_namespace = own.filter("namespace is not null").select(*WHO, "row_id", "exec_at", scope_of("namespace"), F.lit(1).alias("own")).groupBy(
        *WHO, "row_id", F.col("exec_at").alias("at"), "scope").agg(F.sum("own").alias("own"))
    probes = general.unionByName(in_namespace, allowMissingColumns=True).withColumn("side", F.lit(1))
    moments = changes(rows).withColumn("side", F.lit(0)).unionByName(probes, allowMissingColumns=True)
    found = running_sums(moments, [*WHO, "scope"], F.floor(F.col("at") / HOUR), ["at", "side"], [*COUNTS, "records"]).filter("side = 1")

    # The exec's own request doesn't count, nor does a namespace that only this request touched.
    only_own = (F.col("scope") != "") & (F.col("records") == F.col("own"))
    less = own.groupBy("row_id").agg(F.lit(1).alias("requests"), F.max(F.col("is_exec").cast("int")).alias("exec_requests"),
                                     F.max(F.col("is_secret").cast("int")).alias("secret_requests"))
    parts = (found.select("row_id", *(F.when(F.col("scope") == "", F.col(c)).alias(c) for c in COUNTS[:3]),
                          F.when(F.col("scope") == "", F.col("namespaces")).when(only_own, -1).alias("namespaces"))
             .unionByName(less.select("row_id", *((-F.col(c)).alias(c) for c in COUNTS[:3])), allowMissingColumns=True))
    counts = parts.groupBy("row_id").agg(*(F.sum(c).alias(c) for c in COUNTS))
    return execs.join(counts, "row_id", "left").select(
        "row_id", F.timestamp_micros("at").alias("event_time"), *WHO, *(F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS))


def scope_of(namespace: str) -> Column:
    return F.concat(F.lit("in "), namespace).alias("scope")


def own_rows(execs: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows of the execs' own requests in the day after them; a request has one row for each stage."""
    later = rows.withColumnRenamed("row_id", "_row")
    return (execs.withColumnRenamed("at", "exec_at").join(later, ["event_id", *WHO])
            .filter((F.col("at") > F.col("exec_at")) & (F.col("at") <= F.col("exec_at") + DAY)))


def changes(rows: DataFrame) -> DataFrame:
    """When each count goes up and down for an exec at that moment: for all rows of a user, and within a namespace."""
    same = Window.partitionBy(*WHO, "event_id").orderBy("at", "row_id").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda flag: F.max(F.when(flag, F.col("at"))).over(same)
    seen = rows.withColumns({"p_requests": before(F.lit(True)), "p_exec_requests": before(F.col("is_exec")), "p_secret_requests": before(F.col("is_secret"))})
    touched = last_before(rows.filter("namespace is not null").select(*WHO, "namespace", "row_id", "at"), [*WHO, "namespace"],
                          F.floor(F.col("at") / HOUR), ["at", "row_id"], "at", "p_namespaces")

    def steps(df: DataFrame, count: str, since: Column, scope: Column) -> DataFrame:
        first = F.greatest(since, F.col("at") - DAY)
        return df.select(*WHO, scope, F.inline(F.array(F.struct(first.alias("at"), F.lit(1).alias(count)), F.struct("at", F.lit(-1).alias(count)))))

    everywhere = F.lit("").alias("scope")
    parts = [steps(seen, "requests", F.col("p_requests"), everywhere),
             steps(seen.filter("is_exec"), "exec_requests", F.col("p_exec_requests"), everywhere),
             steps(seen.filter("is_secret"), "secret_requests", F.col("p_secret_requests"), everywhere),
             steps(touched, "namespaces", F.col("p_namespaces"), everywhere),
             steps(touched, "records", F.lit(None).cast("bigint"), scope_of("namespace"))]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out
