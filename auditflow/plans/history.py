"""What became of cluster objects, and how users' habits change from day to day.

Each takes ``(spark, data_dir)``, as in :mod:`auditflow.plans.batch`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditflow.functions.fields import event_time, utc_date
from auditflow.functions.once import spread
from auditflow.operators.dedupe import earliest_per_key
from auditflow.operators.scan import greatest_before, last_before, time_bucket
from auditflow.plans import pipeline
from auditflow.session import stored
from auditflow.sources.tables import read_audit_raw

HOUR = 3600
CHANGES = ["update", "patch"]


def object_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lifetime of every cluster object: who created it, changed it last and deleted it, and when.

    A lifetime starts with a create, or with the first request after a delete or at the start of the log. The scans run
    in hours, so an object that is written all the time, such as a lease, is spread over many tasks.
    """
    rows = pipeline.deduplicated(spread(read_audit_raw(spark, data_dir)), [
        "event_id", "stage", "event_outcome", "verb", "subresource", "cluster_name", "namespace", "resource_type", "resource_name",
        "user_name", "stage_timestamp_raw"])
    writes = (rows.filter((F.col("stage") == "ResponseComplete") & (F.col("event_outcome") == "success")
                          & F.col("verb").isin("create", "delete", *CHANGES) & (F.coalesce("subresource", F.lit("")) == ""))
              .select("row_id", "event_id", "cluster_name", "namespace", "resource_type", "resource_name", "verb", "user_name",
                      event_time(F.col("stage_timestamp_raw")).alias("t"),
                      # Objects outside namespaces have none, and keys of joins must not be NULL.
                      F.coalesce(F.concat(F.lit("in "), "namespace"), F.lit("")).alias("place"))
              .dropna(subset=["event_id", "cluster_name", "resource_type", "resource_name", "t"]).drop("event_id"))
    thing, order, hour = ["cluster_name", "place", "resource_type", "resource_name"], ["t", "row_id"], time_bucket(F.col("t"), HOUR)
    before = last_before(stored(writes, "object_writes"), thing, hour, order, "verb", "before")
    starts = (F.col("verb") == "create") | F.col("before").isNull() | (F.col("before") == "delete")
    marked = stored(before.withColumn("start", F.when(starts, F.struct(*order))), "object_starts")
    # The latest start so far, the row's own included, is the first row of its lifetime.
    lives = greatest_before(marked, thing, hour, order, "start", "first")

    when = lambda *verbs: F.when(F.col("verb").isin(*verbs), F.struct(*order))
    at = lambda *verbs: F.max(when(*verbs))["t"]
    by = lambda *verbs: F.max_by("user_name", when(*verbs))
    return (lives.groupBy(F.col("first.row_id").alias("first_row_id"), "cluster_name", "namespace", "resource_type", "resource_name")
            .agg(at("create").alias("created_time"), by("create").alias("created_by"),
                 F.count(when(*CHANGES)).alias("changes"), at(*CHANGES).alias("changed_time"), by(*CHANGES).alias("changed_by"),
                 at("delete").alias("deleted_time"), by("delete").alias("deleted_by")))


def user_activity_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each user's day departs from all the user's earlier days, from 0 (the same mixture) to 1 (all new).

    The departure is half the sum of the differences between the shares of all kinds of request. As shares add up to one,
    that equals the sum of the gains alone, and only kinds that occur on the day can gain. So no day is paired with the
    kinds of earlier days. Gains are summed as whole numbers, and don't depend on the order of rows.
    """
    kind = ["cluster_name", "namespace", "resource_type", "event_action"]
    rows = (pipeline.deduplicated(spread(read_audit_raw(spark, data_dir)), ["event_id", "user_name", "stage_timestamp_raw", *kind])
            .withColumn("t", event_time(F.col("stage_timestamp_raw"))).dropna(subset=["event_id", "user_name", "t"]))
    requests = earliest_per_key(rows.select("event_id", "row_id", "t", "user_name", *kind), ["event_id"], ["t", "row_id"])
    earlier = lambda *keys: Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(requests.groupBy("user_name", utc_date(F.col("t")).alias("day"), *kind).agg(F.count("*").alias("n")), "daily_kinds")
    days = (counts.groupBy("user_name", "day").agg(F.sum("n").alias("requests"))
            .withColumn("earlier_requests", F.coalesce(F.sum("requests").over(earlier("user_name")), F.lit(0))))
    kinds = counts.withColumn("earlier_n", F.coalesce(F.sum("n").over(earlier("user_name", *kind)), F.lit(0)))

    whole = lambda c: F.col(c).cast("decimal(18,0)")
    gain = F.greatest(whole("n") * whole("earlier_requests") - whole("earlier_n") * whole("requests"), F.lit(0).cast("decimal(18,0)"))
    return (kinds.join(days, ["user_name", "day"]).groupBy("user_name", "day", "requests", "earlier_requests")
            .agg(F.count_if(F.col("earlier_n") == 0).alias("new_kinds"), F.sum(gain).cast("double").alias("gain"))
            .select("user_name", "day", "requests", "earlier_requests", "new_kinds",
                    F.when(F.col("earlier_requests") > 0, F.round(F.col("gain") / (F.col("requests").cast("double") * F.col("earlier_requests")), 9))
                    .alias("shift")))
