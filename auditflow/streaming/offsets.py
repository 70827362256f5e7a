"""Which topic offsets a table already holds, so that each record enters it once.

Offsets are kept as ranges for each topic partition: their number grows with the gaps, not with the records. A batch
writes its rows under a new attempt name and then the ranges with that batch included. That last write makes
the rows count: a batch that was stopped before it leaves rows that nobody reads, and one that is run again after it finds
all its records there. One stream at a time may write to a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditflow.streaming.common import committed

RANGES = "topic_partition int, block bigint, first bigint, last bigint"
#: Ranges end at multiples of this many offsets, so that a busy topic partition is dealt out to many tasks.
BLOCK_BITS = 20
ATTEMPT = "attempt"


def _block(offset: Column | str) -> Column:
    return F.shiftright(offset, BLOCK_BITS)


def attempts(spark: SparkSession, path: str) -> list[str]:
    """Attempts whose rows count. States are named by a number and the attempt that led to them."""
    return [name.partition("-")[2] for name in committed(spark, path)]


def new_attempt() -> str:
    return uuid.uuid4().hex


def held_ranges(spark: SparkSession, path: str) -> DataFrame:
    """The offsets that the table holds: inclusive ranges that neither overlap nor touch within a block."""
    states = committed(spark, path)
    return spark.read.schema(RANGES).parquet(f"{path}/{states[-1]}") if states else spark.createDataFrame([], RANGES)


def unseen(batch: DataFrame, path: str) -> DataFrame:
    """The records of ``batch`` that the table doesn't hold yet."""
    if not committed(batch.sparkSession, path):
        return batch  # a join would shuffle all records by their few blocks
    held = held_ranges(batch.sparkSession, path).withColumnRenamed("topic_partition", "_partition")
    inside = ((F.col("topic_partition") == F.col("_partition")) & (_block("topic_offset") == F.col("block"))
              & F.col("topic_offset").between(F.col("first"), F.col("last")))
    return batch.join(held, inside, "left_anti")


def _runs(batch: DataFrame) -> DataFrame:
    """The offsets of ``batch`` as ranges, each within 64 offsets.

    Offsets are first gathered as the bits of one number for every 64, so that hardly more than a row for each of these is shuffled.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("topic_offset").bitwiseAND(63).cast("int"))
    words = (batch.groupBy("topic_partition", _block("topic_offset").alias("block"), F.shiftright("topic_offset", 6).alias("word"))
             .agg(F.bit_or(bit).alias("bits")))
    places = lambda bits: F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: F.getbit(bits, i) == 1)
    first = F.col("bits").bitwiseAND(F.bitwise_not(F.shiftleft("bits", 1)))
    last = F.col("bits").bitwiseAND(F.bitwise_not(F.shiftrightunsigned("bits", 1)))
    run = lambda a, b: F.struct((F.col("word") * 64 + a).alias("first"), (F.col("word") * 64 + b).alias("last"))
    return words.select("topic_partition", "block", F.inline(F.zip_with(places(first), places(last), run)))


def commit(batch: DataFrame, path: str, attempt: str) -> None:
    """Count the attempt's rows, and all records of ``batch`` as held."""
    spark = batch.sparkSession
    order = Window.partitionBy("topic_partition", "block").orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("first") > before + 1, F.lit(True))
    merged = (held_ranges(spark, path).unionByName(_runs(batch)).withColumn("starts", starts.cast("int"))
              .withColumn("number", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("topic_partition", "block", "number").agg(F.min("first").alias("first"), F.max("last").alias("last")))
    # Only the merged ranges go to the one task that writes them.
    merged.drop("number").repartition(1).write.parquet(f"{path}/{len(committed(spark, path)):012d}-{attempt}")
