"""Landing raw audit records for replay.

* :func:`land_raw_records` lands the raw topic in a table partitioned by the broker's UTC date. Records
  are copied unchanged (NULL lines included), one row per topic position: the table knows which ranges of offsets
  it holds, so neither a retried micro-batch nor a topic that is read again writes anything twice.
* :func:`ship_log_files` lands rotated audit-log files line by line, with event time assigned from the
  line's ``stageTimestamp`` and the original text kept, partitioned by event date. The checkpoint records which files
  were read and the table which batches are whole, so a restart neither re-lands nor skips a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auditflow.functions.fields import event_time, utc_date
from auditflow.functions.jsontext import strict_json
from auditflow.schemas import POSITION
from auditflow.streaming import offsets
from auditflow.streaming.common import commit_batch, committed, start

LANDED = "topic_partition int, topic_offset bigint, broker_ts timestamp, line string, landing_date date"
SHIPPED = "source_file string, line_number bigint, line string, event_time timestamp, event_date date"


def land_raw_records(raw_stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None,
                     deduplicate: bool = True) -> StreamingQuery:
    """Start landing raw records in ``table_path``, partitioned by landing date; read it with :func:`read_landed`.

    A topic never repeats a position, but a table that a landing batch was written to twice does. For a Kafka source
    ``deduplicate`` can be off, which saves the shuffle of each batch. Records that were landed before stay out either way.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        attempt, held = offsets.new_attempt(), _held_path(table_path)
        rows = offsets.unseen(batch, held)
        # Dealt out first, or each task would also sort the lines of its whole split.
        rows = rows.repartition(*POSITION).dropDuplicates(POSITION) if deduplicate else rows
        (rows.withColumn("landing_date", utc_date(F.col("broker_ts"))).withColumn(offsets.ATTEMPT, F.lit(attempt))
         .write.mode("append").partitionBy("landing_date", offsets.ATTEMPT).parquet(table_path))
        offsets.commit(batch, held, attempt)

    return start(raw_stream.writeStream.foreachBatch(land), checkpoint, trigger)


def _held_path(table_path: str) -> str:
    return f"{table_path.rstrip('/')}/_offsets"  # readers of the table pass over names like this


def read_landed(spark: SparkSession, table_path: str) -> DataFrame:
    """The landed raw table, without the rows of batches that were stopped halfway."""
    rows = spark.read.schema(f"{LANDED}, {offsets.ATTEMPT} string").parquet(table_path)
    return rows.filter(F.col(offsets.ATTEMPT).isin(offsets.attempts(spark, _held_path(table_path)))).drop(offsets.ATTEMPT)


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Lines with their 1-based number in their file: ``source_file``, ``line_number``, ``line``.

    ``lines`` has ``file``, ``split`` (where in the file the task's share begins) and ``line``, each split's lines one after
    another in one partition. Lines are counted for each split, and the counts of the splits before are added, so a
    large file is read by many tasks and no line is shuffled.
    """
    row = lines.withColumn("_row", F.monotonically_increasing_id())
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (row.groupBy("file", "split").agg(F.min("_row").alias("_first"), F.count("*").alias("_lines"))
              .withColumn("_before", F.coalesce(F.sum("_lines").over(before), F.lit(0))).drop("_lines"))
    number = F.col("_row") - F.col("_first") + F.col("_before") + 1
    # One row for each split of the batch's files.
    return row.join(F.broadcast(splits), ["file", "split"]).select(F.regexp_extract("file", r"([^/]*)$", 1).alias("source_file"),
                                                                   number.alias("line_number"), "line")


def with_event_time(lines: DataFrame) -> DataFrame:
    """Event time from the ``stageTimestamp`` member of lines that are one JSON object, else NULL."""
    member = F.try_variant_get(strict_json(F.col("line")), "$.stageTimestamp", "variant")
    text = F.when(F.schema_of_variant(member) == "STRING", F.try_variant_get(member, "$", "string"))
    t = event_time(text)
    return lines.select("source_file", "line_number", "line", t.alias("event_time"),
                        utc_date(t).alias("event_date"))


def ship_log_files(spark: SparkSession, log_dir: str, table_path: str, checkpoint: str,
                   trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start shipping the rotated ``*.log`` files of ``log_dir`` into ``table_path``, partitioned by event date; read
    it with :func:`read_shipped`. A file must be complete when it appears. Lines end with a newline character."""
    reader = spark.readStream.format("text").option("lineSep", "\n").option("pathGlobFilter", "*.log")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(log_dir).select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                                        F.col("value").alias("line"))

    def ship(batch: DataFrame, batch_id: int) -> None:
        name, done = f"{batch_id:012d}", f"{table_path}/_batches"
        if any(x.startswith(name) for x in committed(spark, done)):
            return  # all was written before the stream stopped
        attempt = offsets.new_attempt()
        (with_event_time(numbered_lines(batch)).withColumn(offsets.ATTEMPT, F.lit(attempt))
         .write.mode("append").partitionBy("event_date", offsets.ATTEMPT).parquet(table_path))
        commit_batch(spark, f"{done}/{name}-{attempt}")

    return start(lines.writeStream.foreachBatch(ship), checkpoint, trigger)


def read_shipped(spark: SparkSession, table_path: str) -> DataFrame:
    """The shipped lines, without those of batches that were stopped halfway."""
    rows = spark.read.schema(f"{SHIPPED}, {offsets.ATTEMPT} string").parquet(table_path)
    return rows.filter(F.col(offsets.ATTEMPT).isin(offsets.attempts(spark, f"{table_path}/_batches"))).drop(offsets.ATTEMPT)
