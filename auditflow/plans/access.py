"""Drafts for access reviews: the grants and roles that would allow what was done, and no more.

Each takes ``(spark, data_dir)``, as in :mod:`auditflow.plans.batch`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditflow.functions.fields import event_time
from auditflow.functions.once import spread
from auditflow.operators import approval, decode, dedupe, normalize
from auditflow.plans import pipeline
from auditflow.schemas import POSITION
from auditflow.session import stored
from auditflow.sources.tables import read_allowlist_log, read_audit_raw

#: The group that holds every user who has logged in. A grant to it would approve everybody.
EVERYBODY = "system:authenticated"

#: The response code of a request that the authoriser refused.
FORBIDDEN = 403


def grant_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The narrowest allowlist grants that would approve the execs that succeeded without approval.

    Each such exec proposes a grant to the one of its user's groups with the fewest members on that cluster. Execs
    whose users are in no group have a row without a grant. Execs of the same cluster and groups are counted together
    before anything is joined, so the joined tables grow with the combinations of groups, not with the log.
    """
    rows = stored(pipeline.ecs_rows(spread(read_audit_raw(spark, data_dir))).select(
        *POSITION, "broker_ts", "row_id", "cluster_name", "user_name", "user_roles", "subresource", "event_outcome"), "grant_rows")
    execs = dedupe.latest_delivery(rows, only=approval.is_exec(F.col("subresource")))
    stamped = pipeline.approved(execs, read_allowlist_log(spark, data_dir), ["row_id"])
    roles = F.array_sort(F.filter(F.array_distinct("user_roles"), lambda r: r.isNotNull() & (r != EVERYBODY))).alias("roles")
    unapproved = stored(stamped.filter(~F.col("approved_exec") & (F.col("event_outcome") == "success") & F.col("cluster_name").isNotNull())
                        .groupBy("cluster_name", roles, "user_name").agg(F.count("*").alias("n")), "unapproved_execs")

    key = F.concat("cluster_name", F.lit(":"), "role").alias("grant_key")
    groups = unapproved.select("cluster_name", "roles").distinct()
    candidates = groups.select("cluster_name", "roles", F.explode("roles").alias("role")).select("cluster_name", "roles", key)
    members = (rows.filter("cluster_name is not null").select("cluster_name", "user_name", roles).distinct()
               .select("cluster_name", "user_name", F.explode("roles").alias("role")).select(key, "user_name")
               .join(candidates.select("grant_key").distinct(), "grant_key", "left_semi")
               .groupBy("grant_key").agg(F.count_distinct("user_name").alias("members")))
    narrowest = (candidates.join(members, "grant_key").groupBy("cluster_name", "roles")
                 .agg(F.min(F.struct("members", "grant_key")).alias("grant")))
    return (unapproved.join(narrowest, ["cluster_name", "roles"], "left").groupBy("grant.grant_key", "grant.members")
            .agg(F.sum("n").alias("exec_rows"), F.count_distinct("user_name").alias("users"))
            .select("grant_key", "exec_rows", "users", "members"))


def least_privilege_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access rules for each user that allow exactly the requests that the authoriser let through.

    Resources of one API group and namespace that a user used with the same verbs share a rule. ``last_used`` shows which
    rules have fallen out of use. Records that were delivered again change nothing, so none are removed first.
    """
    events = decode.audit_events(spread(read_audit_raw(spark, data_dir)), more={"api_group": "$.objectRef.apiGroup"})
    rows = normalize.ecs_rows(events, keep=["api_group"])
    passed = F.col("status_code") != FORBIDDEN  # NULL, and so left out, without a code
    resource = F.when(F.col("subresource") != "", F.concat_ws("/", "resource_type", "subresource")).otherwise(F.col("resource_type"))
    scope = ["user_name", "cluster_name", "namespace", "api_group"]
    used = (rows.filter(passed).dropna(subset=["user_name", "verb", "resource_type"]).fillna("", "api_group")
            .groupBy(*scope, resource.alias("resource"), "verb").agg(F.max(event_time(F.col("stage_timestamp_raw"))).alias("last_used")))
    return (used.groupBy(*scope, "resource").agg(F.array_sort(F.collect_set("verb")).alias("verbs"), F.max("last_used").alias("last_used"))
            .groupBy(*scope, "verbs").agg(F.array_sort(F.collect_set("resource")).alias("resources"), F.max("last_used").alias("last_used"))
            .select(*scope, "verbs", "resources", "last_used"))
