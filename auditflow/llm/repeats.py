"""Passages that repeat across documents, found by hashes of word sequences at minimiser positions.

Of the word sequences that start in any stretch of a passage, the one with the smallest hash is kept. The choice depends
on the passage alone, so two copies of it keep the same sequences.

Kept sequences that occur only once drop out. Around the others, every passage of the least length is compared with its
equals in other documents. Counts are combined before each shuffle, so a passage that a third of all documents share
costs no task more than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.session import stored


BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
INVERSE = pow(BASE, -1, 1 << 64)


class Words:
    """The words of a text as numbers, with a hash of every run of them."""

    def __init__(self, text: bytes, numbers: dict[bytes, int]):
        words = text.lower().split()
        for w in set(words).difference(numbers):
            numbers[w] = xxhash.xxh64_intdigest(w)
        self.size = len(words)
        values = np.fromiter(map(numbers.__getitem__, words), np.uint64, len(words))
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * powers(BASE, len(words)), dtype=np.uint64)))

    def runs(self, length: int) -> np.ndarray:
        """Hashes of all runs of ``length`` words."""
        n = max(0, self.size - length + 1)
        mixed = (self.sums[length:length + n] - self.sums[:n]) * powers(INVERSE, n)
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def minimisers(words: Words, length: int, prefix: int) -> tuple[np.ndarray, np.ndarray]:
    """For each passage of ``length`` words where its kept suffix starts, and the hashes of all suffixes'
    first ``prefix`` words."""
    starts = words.runs(prefix)
    width = length - prefix + 1
    if len(starts) < width:
        return np.zeros(0, np.int64), starts
    return np.lib.stride_tricks.sliding_window_view(starts, width).argmin(axis=1) + np.arange(len(starts) - width + 1), starts


def repeated_passages(docs: DataFrame, length: int = 50, prefix: int = 20) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``) the words in passages that other documents have too.

    Returns ``doc_id``, ``spans`` (word ranges, each of at least ``length`` words), ``n_repeated`` (words in
    them) and ``first_doc_id``, the smallest id among the documents that share one of the passages. Words are
    separated by ASCII white space; A-Z count as a-z. Rows with the same text are copies of each other; rows
    that repeat an id have their spans together. Documents without a repeat have no spans.
    """

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[bytes, int] = {}
        for batch in batches:
            ids, rows = [], []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                kept, starts = minimisers(Words(text or b"", numbers), length, prefix)
                rows.append(np.unique(starts[kept]))
                ids += [doc] * len(rows[-1])
            numbers = numbers if len(numbers) < 300_000 else {}
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(np.concatenate(rows).view(np.int64))], ["doc_id", "suffix"])

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[bytes, int] = {}
        for batch in batches:
            out = []
            for doc, text, shared in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), batch.column("shared")):
                words = Words(text or b"", numbers)
                kept, starts = minimisers(words, length, prefix)
                at = np.flatnonzero(np.isin(starts[kept], shared.values.to_numpy().view(np.uint64)))
                passages = words.runs(length)[at].view(np.int64)
                first = np.zeros(len(at), bool)
                first[np.unique(passages, return_index=True)[1]] = True
                out.append((pa.array([doc] * len(at), pa.int64()), pa.array(at.astype(np.int32)), pa.array(passages), pa.array(first.astype(np.int32))))
            numbers = numbers if len(numbers) < 300_000 else {}
            yield pa.RecordBatch.from_arrays([pa.concat_arrays(c) for c in zip(*out)], ["doc_id", "start", "passage", "new"])

    kept = stored(docs.select("doc_id", "text").mapInArrow(suffixes, "doc_id bigint, suffix bigint"), "suffixes")
    # Stored, so that the join below can split a suffix or passage that very many documents share.
    equal = stored(kept.groupBy("suffix").agg(F.count("*").alias("n")).filter("n > 1").select("suffix"), "equal_suffixes")
    shared = kept.join(equal, "suffix").groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("suffix").alias("shared"))
    around = stored(docs.join(shared, F.col("doc_id").eqNullSafe(F.col("_id"))).select("doc_id", "text", "shared")
                      .mapInArrow(extended, "doc_id bigint, start int, passage bigint, new int"), "passages")
    repeated = stored(around.groupBy("passage").agg(F.sum("new").alias("n"), F.min("doc_id").alias("first_doc_id"))
                .filter("n > 1").select("passage", "first_doc_id"), "repeated_passages")
    found = (around.join(repeated, "passage").groupBy(F.col("doc_id").alias("_id"))
             .agg(F.array_sort(F.collect_set("start")).alias("starts"), F.min("first_doc_id").alias("first_doc_id"))
             .withColumn("spans", _spans(length)("starts")))
    spans = F.coalesce("spans", F.array().cast("array<struct<start: int, stop: int>>"))
    return (docs.select("doc_id").join(found, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
            .select("doc_id", spans.alias("spans"), F.aggregate(spans, F.lit(0).cast("bigint"), lambda n, s: n + s["stop"] - s["start"]).alias("n_repeated"),
                    "first_doc_id"))


def _spans(length: int):
    """Word ranges that are covered by passages of ``length`` words, from their sorted starts."""

    def run(starts: pa.Array) -> pa.Array:
        out = []
        for x in starts:
            at = x.values.to_numpy()
            gaps = np.flatnonzero(np.diff(at) > length)
            out.append([{"start": int(a), "stop": int(b) + length} for a, b in zip(at[np.append(0, gaps + 1)], at[np.append(gaps, len(at) - 1)])])
        return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))

    return F.arrow_udf(run, "array<struct<start: int, stop: int>>")
