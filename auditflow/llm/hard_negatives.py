"""Hard negatives for contrastive training: rows of other labels that score almost as high as a positive.

An anchor's positives are its best rows of the same label. Each positive allows negatives with scores in a window
below its own, and the windows of one anchor overlap. Their upper limits cut the scores into slots that don't
overlap: every task keeps the best few rows of each slot, the tasks' rows are merged slot by slot, and a window
is answered by the best rows of its own slot and all lower ones.

Anchors are compared with all rows, in blocks: a block of anchors has a fixed size and goes to every task,
which multiplies it with its own rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditflow.session import run_dir, snapshot

#: Anchors that are compared in one pass over the rows, and rows that a task multiplies at a time.
ANCHORS, ROWS = 16_384, 1024
LOWEST = np.iinfo(np.int64).min
RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


class BestOfEach:
    """The ``k`` best (score, id) of each group: higher scores first, then smaller ids."""

    def __init__(self, groups: int, k: int):
        self.scores = np.full((groups, k), LOWEST)
        self.ids = np.zeros((groups, k), np.int64)

    def offer(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        k = self.scores.shape[1]
        better = score >= self.scores[group, -1]
        group, score, ids = group[better], score[better], ids[better]
        touched = np.unique(group)
        group = np.concatenate([group, np.repeat(touched, k)])
        score = np.concatenate([score, self.scores[touched].ravel()])
        ids = np.concatenate([ids, self.ids[touched].ravel()])
        order = np.lexsort((ids, ~score, group))  # ~ turns the order round and can't overflow
        group = group[order]
        rank = np.arange(len(group)) - np.searchsorted(group, group)
        order, group, rank = order[rank < k], group[rank < k], rank[rank < k]
        self.scores[group, rank], self.ids[group, rank] = score[order], ids[order]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group, score and id of all that were kept."""
        group, rank = np.nonzero(self.scores > LOWEST)
        return group, self.scores[group, rank], self.ids[group, rank]


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, with zeros after the end of shorter ones."""
    ends = vectors.offsets.to_numpy()
    values = vectors.values.to_numpy(zero_copy_only=False)
    size = np.diff(ends)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < size[:, None]] = values[ends[0]:ends[-1]]
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-numbered vectors, exact; beyond 64 bits the nearest number that fits."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2**24:
        return (a.astype(np.float32) @ b.astype(np.float32).T).astype(np.int64)
    if largest < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(a) @ whole(b).T, LOWEST + 1, -(LOWEST + 1)).astype(np.int64)


class Vectors:
    """Ids, labels and whole-numbered vectors of the rows of a batch that can take part."""

    def __init__(self, batch: pa.RecordBatch, width: int, scale: int):
        values = matrix(batch.column("embedding"), width)
        good = np.isfinite(values).all(axis=1)
        self.values = np.floor(values[good] * scale)
        self.ids, self.labels = (batch.column(c).to_numpy()[good] for c in ("vec_id", "label"))


def share(score: np.ndarray, percent: int) -> np.ndarray:
    """That share of each score, rounded down, without overflow."""
    return score // 100 * percent + score % 100 * percent // 100


def each_task(rows: DataFrame, groups: int, k: int, width: int, scale: int, candidates) -> DataFrame:
    """The best ``k`` candidates of each group in each task: ``number`` of the group, ``score`` and ``found_id``.

    ``candidates`` takes some rows and gives the groups, scores and ids that they offer, part by part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestOfEach(groups, k)
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                for found in candidates(Vectors(batch.slice(start, ROWS), width, scale)):
                    best.offer(*found)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best.found()], ["number", "score", "found_id"])

    return rows.mapInArrow(run, "number bigint, score bigint, found_id bigint")


def best_of_all(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of each group over all tasks, with their ``place`` from 1."""
    order = Window.partitionBy("number").orderBy(F.desc("score"), "found_id")
    return found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k)


def tiles(anchors: Vectors, rows: Vectors) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Scores of some anchors (from a number on) with the rows, and whether the labels are the same."""
    for start in range(0, len(anchors.ids), ROWS):
        part = slice(start, start + ROWS)
        yield start, products(anchors.values[part], rows.values), anchors.labels[part, None] == rows.labels


def negatives_of(rows: DataFrame, anchors: Vectors, positives: int, negatives: int, low: int, high: int, scale: int) -> DataFrame:
    """The result for one block of anchors."""
    width, count = anchors.values.shape[1], len(anchors.ids)

    def same_label(found: Vectors) -> Iterator[tuple[np.ndarray, ...]]:
        for start, scores, same in tiles(anchors, found):
            a, r = np.nonzero(same & (anchors.ids[start:start + ROWS, None] != found.ids))
            yield a + start, scores[a, r], found.ids[r]

    chosen = snapshot(best_of_all(each_task(rows, count, positives, width, scale, same_label), positives))
    upper, lower = np.full((2, count, positives), LOWEST)
    lower[:] = -(LOWEST + 1)
    table = chosen.toArrow()  # no more than count * positives rows
    number, place, score = (table.column(c).to_numpy() for c in ("number", "place", "score"))
    upper[number, place - 1], least = share(score, high), -share(-score, low)
    lower[number, place - 1] = np.where(least <= share(score, high), least, -(LOWEST + 1))
    lowest = lower.min(axis=1)

    def in_slots(found: Vectors) -> Iterator[tuple[np.ndarray, ...]]:
        for start, scores, same in tiles(anchors, found):
            part = slice(start, start + ROWS)
            a, r = np.nonzero(~same & (scores >= lowest[part, None]) & (scores <= upper[part, :1]))
            scores, a = scores[a, r], a + start
            # Upper limits fall from positive to positive. A slot is numbered by how many of them it lies under.
            slot = (scores[:, None] <= upper[a]).sum(axis=1)
            yield a * positives + slot - 1, scores, found.ids[r]

    slots = best_of_all(each_task(rows, count * positives, negatives, width, scale, in_slots), negatives)
    merged = (slots.groupBy(F.floor(F.col("number") / positives).alias("number"))
              .agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("down"), "found_id", (F.col("number") % positives + 1).alias("slot")))).alias("slots")))
    within = F.filter("slots", lambda x: (x["slot"] >= F.col("place")) & (-x["down"] >= F.col("least")))
    limits = spark_table(rows.sparkSession, number=number, place=place, positive_id=table.column("found_id").to_numpy(), positive_score=score,
                         least=lower[number, place - 1], anchor_id=anchors.ids[number])
    return (limits.join(merged, "number").select("anchor_id", "positive_id", "positive_score", F.posexplode(F.slice(within, 1, negatives)).alias("rank", "x"))
            .select("anchor_id", "positive_id", (F.col("rank") + 1).alias("rank"), F.col("x.found_id").alias("negative_id"),
                    "positive_score", (-F.col("x.down")).alias("negative_score")))


def spark_table(spark: SparkSession, **columns: np.ndarray) -> DataFrame:
    return spark.createDataFrame(pa.table({name: values.astype(np.int64) for name, values in columns.items()}))


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50,
                   high: int = 95, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the best negatives that score ``low`` to ``high`` percent of it.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``. A score is the inner product of two vectors whose
    components were multiplied by ``scale`` and rounded down, so it is exact. Returns ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``; of equal scores the smaller id comes
    first. Rows with a null id, label or vector, or a component that is null or not finite, take no part. Shorter
    vectors count as if zeros followed. Rows that repeat an id each count as a row, but as one anchor.
    """
    spark = rows.sparkSession
    data = (rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"),
                        F.col("embedding").cast("array<double>").alias("embedding"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).dropna())
    size = data.agg(F.count_if("is_anchor").alias("anchors"), F.max(F.size("embedding")).alias("width")).first()
    blocks = math.ceil(size.anchors / ANCHORS)
    path = run_dir(spark, "hard_negatives")
    spark.createDataFrame([], RESULT).write.parquet(path)
    for i in range(blocks):
        # About ANCHORS rows, whatever the size of the table.
        own = (data.filter(F.col("is_anchor") & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i))
               .groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*"))
        for batch in own.toArrow().combine_chunks().to_batches():
            anchors = Vectors(batch, size.width, scale)
            found = negatives_of(data.drop("is_anchor"), anchors, positives, negatives, low, high, scale)
            found.write.mode("append").parquet(path)
    return spark.read.schema(RESULT).parquet(path)
