"""Shared pieces of the streaming jobs: triggers and batch-tagged, retry-safe writes.

A ``foreachBatch`` function may run again for the same batch id after a failure. Every table written
from one therefore tags its rows with the batch id, only ever appends, and is read through a resolver
(latest per key, or distinct rows) for which a repeated batch changes nothing. Decisions that depend on
earlier output (first alert, first landing) read only batches with a smaller id, so a retried batch
decides exactly as it did the first time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


BATCH = "batch_id"


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start ``writer`` with its checkpoint; ``trigger`` is passed to ``DataStreamWriter.trigger``
    (default: process what is available now, then stop)."""
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, surfacing its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_batch(df: DataFrame, batch_id: int, path: str, partition_by: list[str] | None = None) -> None:
    """Append ``df`` tagged with ``batch_id`` to the table at ``path``."""
    writer = df.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def earlier_batches(spark, path: str, batch_id: int, schema: str) -> DataFrame:
    """Rows of a batch-tagged table written by batches before ``batch_id`` (empty if none yet)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], f"{schema}, {BATCH} bigint")
    return spark.read.parquet(path).filter(F.col(BATCH) < batch_id)


def path_exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def committed(spark, path: str) -> list[str]:
    """Names of the folders in ``path`` that hold a Parquet file, in order.

    Such a folder is written as one file, which appears as a whole or not at all, so it can commit a batch."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/*/*.parquet")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted({f.getPath().getParent().getName() for f in found or []})


def commit_batch(spark, path: str) -> None:
    """Write the folder ``path`` so that :func:`committed` names it."""
    spark.range(1).coalesce(1).write.parquet(path)
