"""A corpus as token ids in Parquet, for training jobs that read parts of it.

One row is one document: its id, where its tokens start, how many there are, and the ids as a list. Rows
are in the order of the ids. Token ids are dictionary-encoded (a vocabulary fits one dictionary page),
the other numbers delta-encoded. Row groups are small and pages carry indexes, so a reader of some documents,
or of the counts only, touches little else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditflow.llm.encoding import WordEncoder

LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",  # delta encoding for numbers without a dictionary
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#part_start": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.row.count.limit": "1000",
}


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 0, most_words: int = 300_000) -> None:
    """Encode the texts of ``docs`` (``doc_id``, ``text``) and write them to the new folder ``path``.

    Each document's ids end with ``end_id``; a null text counts as empty and has that id alone. Documents are
    ordered by ``doc_id``, null first, and rows that repeat an id by their text. Each task remembers the ids of up to about
    ``most_words`` words; fewer take less memory and more time.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, start = WordEncoder(tokenizer_json, most_words), np.uint32(end_id).tobytes(), 0
        part = TaskContext.get().partitionId()
        for batch in batches:
            rows = [x + end for x in encoder.encode(x or "" for x in batch.column("text").to_pylist())]
            ends = np.cumsum([0, *(len(x) // 4 for x in rows)])
            ids = pa.array(np.frombuffer(b"".join(rows), "<u4").view("<i4"))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.full(len(rows), part, np.int32)), pa.array(start + ends[:-1]),
                pa.array(np.diff(ends)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)],
                ["doc_id", "part", "part_start", "n_tokens", "ids"])
            start += int(ends[-1])

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, "doc_id bigint, part int, part_start bigint, n_tokens bigint, ids array<int>")
     .write.options(**LAYOUT).parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents in a token folder: ``doc_id``, ``start`` (tokens of all documents before it),
    ``n_tokens`` and ``ids``. Columns that a query doesn't use aren't read."""
    rows = spark.read.schema("doc_id bigint, part int, part_start bigint, n_tokens bigint, ids array<int>").parquet(path)
    # One row for each task that wrote: few enough for one window and for a broadcast.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    return rows.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids")


def ids_crc32(ids: Column | str) -> Column:
    """Checksum of a list of token ids, taken as little-endian unsigned 32-bit integers."""

    def run(lists: pa.Array) -> pa.Array:
        import zlib

        ends, values = lists.offsets.to_numpy(), memoryview(lists.values.to_numpy().astype("<i4", copy=False))
        return pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())

    return F.arrow_udf(run, "bigint")(ids)
