"""Readers for the three landed topics, always with a declared schema.

Locally a topic is a Parquet table in the topic's record shape (position, broker time, value). On a
cluster the same readers point at the landed Parquet of the raw and document topics; the Kafka option
builders in :mod:`auditflow.sources.kafka` read the live topics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditflow import schemas

AUDIT_RAW = "audit_raw"
ALLOWLIST_LOG = "allowlist_log"
ECS_TOPIC = "ecs_topic"

_SCHEMAS = {
    AUDIT_RAW: schemas.RAW_TOPIC,
    ALLOWLIST_LOG: schemas.ALLOWLIST_LOG,
    ECS_TOPIC: schemas.ECS_TOPIC,
}


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside a data folder (one ``<name>.parquet`` per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_path(spark, table_path(data_dir, name), name)


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The Parquet table at ``path``, which holds records of table ``name``."""
    accept_repeated_members(spark)
    return spark.read.schema(_SCHEMAS[name]).parquet(path)


def accept_repeated_members(spark: SparkSession) -> None:
    """JSON allows a member name to repeat; with this setting the last one counts, else the text is rejected."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def read_audit_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw audit topic records: topic_partition, topic_offset, broker_ts, line."""
    return read_table(spark, data_dir, AUDIT_RAW)


def read_allowlist_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allowlist changelog: log_offset, grant_key, grant_body (null = tombstone), created_ts."""
    return read_table(spark, data_dir, ALLOWLIST_LOG)


def read_ecs_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised-document topic records: topic_partition, topic_offset, broker_ts, doc."""
    return read_table(spark, data_dir, ECS_TOPIC)


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """Read a landed topic table as a stream, from the earliest file, with its declared schema."""
    return stream_path(spark, table_path(data_dir, name), name, max_files_per_trigger)


def stream_path(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the Parquet table at ``path``, one file or a folder of part files, as a stream.

    The file source takes a single file only by a pattern, so the path is given as one that matches it alone.
    """
    path = path.rstrip("/")
    return stream_folder(spark, f"{path[:-1]}[{path[-1]}]", name, max_files_per_trigger)


def stream_folder(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
                  ) -> DataFrame:
    """Read every Parquet file that lands in ``folder`` as a stream of table ``name``'s records."""
    accept_repeated_members(spark)
    reader = spark.readStream.schema(_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
