"""Kafka readers and writers for the live topics, as option builders over Spark's Kafka connector.

They need the ``spark-sql-kafka`` package on the cluster's classpath; everything downstream of them is
the same code that runs on the landed Parquet tables, because :func:`as_raw_records` and
:func:`as_doc_records` give the landed record shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic(spark: SparkSession, bootstrap: str, topic: str, streaming: bool = True,
               max_offsets_per_trigger: int | None = None, extra: dict[str, str] | None = None) -> DataFrame:
    """A topic from its earliest retained offset, in Spark's Kafka row shape.

    A stream fails when records expired before it read them, as a gap in an audit trail must not pass
    unseen; ``extra={"failOnDataLoss": "false"}`` lets it go on.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap).option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    if streaming:
        reader = reader.option("failOnDataLoss", "true")
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in (extra or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def as_raw_records(kafka_rows: DataFrame) -> DataFrame:
    """Kafka rows of the raw audit topic as landed raw records (position, broker time, line)."""
    return kafka_rows.select(F.col("partition").alias("topic_partition"), F.col("offset").alias("topic_offset"),
                             F.col("timestamp").alias("broker_ts"), F.col("value").cast("string").alias("line"))


def as_doc_records(kafka_rows: DataFrame) -> DataFrame:
    """Kafka rows of the document topic as landed document records."""
    return kafka_rows.select(F.col("partition").alias("topic_partition"), F.col("offset").alias("topic_offset"),
                             F.col("timestamp").alias("broker_ts"), F.col("value").cast("string").alias("doc"))


def as_changelog(kafka_rows: DataFrame) -> DataFrame:
    """Kafka rows of the compacted allowlist topic as changelog records; a NULL value is a tombstone."""
    return kafka_rows.select(F.col("offset").alias("log_offset"), F.col("key").cast("string").alias("grant_key"),
                             F.col("value").cast("string").alias("grant_body"), F.col("timestamp").alias("created_ts"))


def publish(docs: DataFrame, bootstrap: str, topic: str, checkpoint: str, trigger: dict | None = None):
    """Publish a stream of JSON documents (column ``doc``) as unkeyed records, at least once."""
    return (docs.select(F.col("doc").alias("value")).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap).option("topic", topic)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "0 seconds"})).start())
