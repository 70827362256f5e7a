"""Reading the text tables, and the settings that work on whole texts needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


#: Rows in one Arrow batch. Texts can be long, so batches are far smaller than Spark's default of 10,000.
BATCH_ROWS = 500
#: Long texts fill a batch before it has that many rows.
BATCH_BYTES = 4 << 20


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder (one ``<name>.parquet`` each)."""
    bound_batches(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def bound_batches(spark: SparkSession) -> None:
    """Limit how many texts a Python worker holds at a time."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
