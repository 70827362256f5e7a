"""The continuous normalisation jobs over the raw audit stream.

* :func:`normalize_stream`: decode, keep audit events, normalise, encode, publish; stateless and
  narrow, so each micro-batch is one stage with no shuffle.
* :func:`enrich_stream`: the same, plus the exec approval stamp against an allowlist folded once before
  the stream starts (a stream-static broadcast join).
* :func:`alert_stream`: one alert per unapproved exec row_id, the first time it is seen.
* :func:`approval_stream`: exec approval while the allowlist keeps changing; every micro-batch folds in what is new
  in the changelog, and the offset that it reached is recorded beside each stamp.

No watermark is set anywhere on this path: a late or replayed audit event is never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auditflow.operators import allowlist, approval, dedupe, normalize
from auditflow.plans import pipeline
from auditflow.schemas import POSITION
from auditflow.session import snapshot
from auditflow.streaming.common import BATCH, append_batch, committed, earlier_batches, start


def spread_stream(stream: DataFrame, partitions: int | None) -> DataFrame:
    """Spread each micro-batch over ``partitions`` tasks before the CPU-heavy parse. This shuffles all lines, so it is for
    sources that can't be split, such as a table of one row group (see :func:`tasks_for`)."""
    return stream.repartition(partitions) if partitions else stream


def tasks_for(table: DataFrame) -> int | None:
    """How many tasks to spread a stream of this table over: None if its splits occupy all cores anyway."""
    slots = table.sparkSession.sparkContext.defaultParallelism
    return None if table.rdd.getNumPartitions() >= slots else slots


def _counted(df: DataFrame, name: str) -> DataFrame:
    """``df`` with its per-micro-batch record count published as observed metric ``name`` (read it from
    the query's ``lastProgress['observedMetrics']``), to watch each hop of the flow."""
    return df.observe(name, F.count(F.lit(1)).alias("records"))


def normalized_docs(raw_stream: DataFrame, partitions: int | None = None) -> DataFrame:
    """Position, broker time and ECS document of every audit event of a raw stream."""
    rows = pipeline.ecs_rows(spread_stream(_counted(raw_stream, "raw"), partitions))
    return _counted(rows.select(*POSITION, "broker_ts", normalize.serialize().alias("doc")), "published")


def enriched_docs(raw_stream: DataFrame, live: DataFrame, partitions: int | None = None,
                  default_cluster: str | None = None) -> DataFrame:
    """Documents with ``k8s.audit.approved_exec`` on exec rows (absent elsewhere), against ``live``.

    Events without a cluster get ``default_cluster``, if one is given."""
    rows = pipeline.ecs_rows(spread_stream(_counted(raw_stream, "raw"), partitions))
    if default_cluster is not None:
        rows = rows.withColumn("cluster_name", F.coalesce("cluster_name", F.lit(default_cluster)))
    rows = approval.stamp(rows, live, POSITION)
    docs = rows.select(*POSITION, "broker_ts", normalize.serialize(F.col("approved_exec")).alias("doc"))
    return _counted(docs, "published")


def publish_files(docs: DataFrame, topic_path: str, checkpoint: str, trigger: dict | None = None
                  ) -> StreamingQuery:
    """Publish documents to a file-backed topic (Parquet, one ``doc`` per record); on a cluster use
    :func:`auditflow.sources.kafka.publish` for a Kafka topic instead."""
    writer = docs.select("doc").writeStream.format("parquet").outputMode("append").option("path", topic_path)
    return start(writer, checkpoint, trigger)


def normalize_stream(raw_stream: DataFrame, topic_path: str, checkpoint: str, trigger: dict | None = None,
                     partitions: int | None = None) -> StreamingQuery:
    return publish_files(normalized_docs(raw_stream, partitions), topic_path, checkpoint, trigger)


def enrich_stream(raw_stream: DataFrame, log: DataFrame, topic_path: str, checkpoint: str,
                  trigger: dict | None = None, partitions: int | None = None) -> StreamingQuery:
    """The allowlist changelog ``log`` is folded in full before the first batch and held fixed."""
    live = snapshot(allowlist.fold(log))
    return publish_files(enriched_docs(raw_stream, live, partitions), topic_path, checkpoint, trigger)


GRANTS = "grant_key string, log_offset bigint, grant_body string, created_ts timestamp"
ALERT_COLUMNS = ["row_id", "event_id", "at_timestamp", "cluster_name", "namespace", "resource_name", "user_name",
                 "exec_command"]
_ALERT_ORDER = ["broker_ts", "topic_partition", "topic_offset"]


def alert_stream(raw_stream: DataFrame, log: DataFrame, alerts_path: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Raise one alert per unapproved exec row_id, the first time it is seen.

    Each micro-batch keeps its earliest delivery per row_id and drops those that earlier batches alerted
    from an earlier delivery (the alert table holds unapproved exec rows only and stays small). The rest is
    appended, tagged with the batch id: new alerts, and corrections by earlier deliveries that came late.
    :func:`read_alerts` gives each row_id once, with the values of its earliest delivery.
    """
    live = snapshot(allowlist.fold(log))
    stamped = approval.stamp(pipeline.ecs_rows(raw_stream), live, POSITION)
    unapproved = stamped.filter(F.col("approved_exec") == F.lit(False))

    def raise_alerts(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = dedupe.earliest_per_key(batch, ["row_id"], _ALERT_ORDER)
        seen = earlier_batches(spark, alerts_path, batch_id, "row_id string, broker_ts timestamp, topic_partition int, topic_offset bigint")
        known = seen.groupBy("row_id").agg(F.min(F.struct(*_ALERT_ORDER)).alias("_known"))
        new = (first.join(known, "row_id", "left")
               .filter(F.col("_known").isNull() | (F.struct(*_ALERT_ORDER) < F.col("_known"))).drop("_known"))
        append_batch(new.select(*ALERT_COLUMNS, *_ALERT_ORDER), batch_id, alerts_path)

    writer = unapproved.select(*ALERT_COLUMNS, *_ALERT_ORDER).writeStream.foreachBatch(raise_alerts)
    return start(writer, checkpoint, trigger)


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """One alert per row_id, from its earliest delivery (a retried batch repeats identical rows)."""
    table = spark.read.parquet(alerts_path)
    return dedupe.earliest_per_key(table, ["row_id"], _ALERT_ORDER).select(*ALERT_COLUMNS)


def approval_stream(raw_stream: DataFrame, read_log, stamps_path: str, checkpoint: str,
                    trigger: dict | None = None, max_offset: int | None = None) -> StreamingQuery:
    """Stamp exec approval on a raw stream while grants and revocations keep arriving.

    ``read_log`` returns the changelog as it stands now, so a stamp reflects the allowlist at processing time. The
    live grants are kept beside the stamps; each micro-batch reads only changelog records after those that they hold. The
    greatest offset in them is written with each stamp; passing that as ``max_offset`` repeats a run exactly, whatever
    has arrived since.
    """
    rows = pipeline.ecs_rows(raw_stream).filter(approval.is_exec(F.col("subresource")))

    def stamp_batch(batch: DataFrame, batch_id: int) -> None:
        live, upto = updated_allowlist(batch.sparkSession, read_log(), f"{stamps_path}/_allowlist", max_offset)
        stamped = approval.stamp(batch, live, POSITION).withColumn("allowlist_offset", F.lit(upto).cast("bigint"))
        append_batch(stamped.select(*POSITION, "broker_ts", "row_id", "cluster_name", "user_name", "approved_exec",
                                    "allowlist_offset"), batch_id, stamps_path)

    writer = rows.writeStream.foreachBatch(stamp_batch)
    return start(writer, checkpoint, trigger)


def updated_allowlist(spark: SparkSession, log: DataFrame, path: str, max_offset: int | None = None) -> tuple[DataFrame, int | None]:
    """The live grants with all changelog records so far, and the greatest offset in them (None if there are none).

    ``path`` keeps the grants by that offset. Only later records are read and folded in."""
    kept = committed(spark, path)
    last = int(kept[-1]) if kept else None
    live = spark.read.schema(GRANTS).parquet(f"{path}/{kept[-1]}") if kept else spark.createDataFrame([], GRANTS)
    newer = log.select(*allowlist.LOG_COLUMNS).filter(F.lit(True) if last is None else F.col("log_offset") > last)
    if max_offset is not None:
        newer = newer.filter(F.col("log_offset") <= max_offset)
    upto = newer.agg(F.max("log_offset")).first()[0]
    if upto is None:
        return live, last
    # Records that come in while this runs are for the next batch.
    state = f"{path}/{upto:020d}"
    allowlist.fold_as_of(live.unionByName(newer), upto).coalesce(1).write.parquet(state)
    return spark.read.schema(GRANTS).parquet(state), upto


def read_stamps(spark: SparkSession, stamps_path: str) -> DataFrame:
    """The latest stamp per raw position."""
    table = spark.read.parquet(stamps_path)
    return dedupe.latest_per_key(table, POSITION, [BATCH]).drop(BATCH)

