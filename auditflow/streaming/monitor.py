"""Continuous monitoring and state jobs.

* :func:`hop_count_stream` counts records per hop and broker hour. A record counts in the hour of its
  own broker time however late it is read, and once: the counts know which ranges of offsets are in them.
* :func:`allowlist_state_stream` keeps the live allowlist as changelog records stream in: a streaming
  aggregation per key with ``max_by`` on the offset, whose state Spark checkpoints, so a record with a
  greater offset wins even when it arrives first or in the same batch. Invalid bodies are quarantined
  by a second query over the same source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auditflow.functions.fields import utc_hour
from auditflow.functions.jsontext import is_strict_json
from auditflow.functions.once import spread
from auditflow.operators import decode, dedupe
from auditflow.operators.allowlist import LOG_COLUMNS
from auditflow.schemas import POSITION
from auditflow.streaming import offsets
from auditflow.streaming.common import append_batch, start

def hop_count_stream(stream: DataFrame, source: str, counts_path: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Count ``source`` records ('audit_raw' or 'ecs_topic') per hop and broker hour."""
    table, held = f"{counts_path}/{source}", f"{counts_path}/{source}/_offsets"

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        attempt = offsets.new_attempt()
        rows = offsets.unseen(spread(batch), held).withColumn("hour_start", utc_hour(F.col("broker_ts")))
        if source == "audit_raw":
            rows = decode.decode_lines(rows)
            hops = F.array(F.lit("raw"), F.when(F.col(decode.REASON).isNull(), F.lit("normalized")).otherwise(F.lit("rejected")))
        else:
            hops = F.array(F.lit("ecs_topic"))
        # Copies of a record are dropped once its line is no longer needed.
        counts = (rows.select(*POSITION, "hour_start", hops.alias("hops")).dropDuplicates(POSITION)
                  .select(F.explode("hops").alias("hop"), "hour_start").groupBy("hop", "hour_start").agg(F.count("*").alias("records")))
        counts.withColumn(offsets.ATTEMPT, F.lit(attempt)).write.mode("append").partitionBy(offsets.ATTEMPT).parquet(table)
        offsets.commit(batch, held, attempt)

    return start(stream.writeStream.foreachBatch(count_batch), checkpoint, trigger)


def read_hop_counts(spark: SparkSession, counts_path: str, sources: tuple[str, ...] = ("audit_raw",)) -> DataFrame:
    """Records per (hop, hour_start) of the ``sources`` that were counted."""
    counts = None
    for source in sources:
        table = f"{counts_path}/{source}"
        own = (spark.read.schema(f"hop string, hour_start timestamp, records bigint, {offsets.ATTEMPT} string").parquet(table)
               .filter(F.col(offsets.ATTEMPT).isin(offsets.attempts(spark, f"{table}/_offsets"))))
        counts = own if counts is None else counts.unionByName(own)
    return counts.groupBy("hop", "hour_start").agg(F.sum("records").alias("records"))


def allowlist_state_stream(log_stream: DataFrame, state_path: str, quarantine_path: str, checkpoint: str,
                           trigger: dict | None = None) -> list[StreamingQuery]:
    """Maintain the folded allowlist from a changelog stream; returns the state and quarantine queries."""
    valid = F.col("grant_body").isNull() | is_strict_json(F.col("grant_body"))
    latest = (log_stream.filter(valid).groupBy("grant_key")
              .agg(F.max_by(F.struct(*LOG_COLUMNS[1:]), F.col("log_offset")).alias("_latest"))
              .select("grant_key", "_latest.*"))

    def keep(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, batch_id, state_path)

    state_query = start(latest.writeStream.outputMode("update").foreachBatch(keep), f"{checkpoint}/state", trigger)
    rejects = log_stream.filter(~valid).withColumn("reason", F.lit("not_json"))
    quarantine_query = start(rejects.writeStream.format("parquet").outputMode("append")
                             .option("path", quarantine_path), f"{checkpoint}/quarantine", trigger)
    return [state_query, quarantine_query]


def read_allowlist_state(spark: SparkSession, state_path: str) -> DataFrame:
    """Live grants: per key the record with the greatest offset over all updates, if it is not a tombstone."""
    updates = spark.read.parquet(state_path).select(*LOG_COLUMNS)
    latest = dedupe.latest_per_key(updates, ["grant_key"], ["log_offset"])
    return latest.filter(F.col("grant_body").isNotNull())
