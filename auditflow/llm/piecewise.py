"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash over seven bytes cuts a text wherever its value says so, and each piece gives one letter of
the signature. An edit changes the letters near it and no others, so the edit distance of two signatures
tells how much of the texts is alike. Signatures are comparable only at the same block size (the mean length
of a piece); each fingerprint has one for its block size and one for the double.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 7
SLOT_ROWS = 10_000
LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
#: The largest block size is chosen that gives this many cuts and no piece of over a quarter of the text.
LEAST_CUTS = 32


def fingerprint(data: bytes) -> str:
    """``block size:signature:signature at twice the block size`` of a text in UTF-8."""
    padded = np.frombuffer(bytes(WINDOW - 1) + data, np.uint8).astype(np.uint32)
    rolled = np.zeros(len(data), np.uint32)
    for i in range(WINDOW):
        rolled *= np.uint32(0x01000193)
        rolled += padded[i:i + len(data)]
    rolled ^= rolled >> np.uint32(15)
    rolled *= np.uint32(0x2C1B3C6D)
    sums = np.cumsum(rolled ^ (rolled >> np.uint32(13)), dtype=np.uint32)
    # A place is a cut at block size 2^k if the top k bits are 0, so the cuts of larger blocks are among them.
    power = max(2, (len(data) // LEAST_CUTS).bit_length())
    places = np.flatnonzero(rolled >> np.uint32(30) == 0)
    values = rolled[places]

    def cuts(power: int) -> np.ndarray:
        return places[values >> np.uint32(32 - power) == 0]

    def longest_piece(power: int) -> int:
        return np.diff(cuts(power), prepend=0, append=len(data)).max()

    enough = [p for p in range(max(2, (len(data) // LEAST_CUTS).bit_length()), 1, -1) if len(cuts(p)) >= LEAST_CUTS]
    # Repeated lines can have all the cuts of a size. A run of one character has none at any size.
    power = next((p for p in enough if longest_piece(p) <= len(data) // 4), enough[0] if enough else 2)
    return ":".join([str(1 << power), *(_signature(sums, cuts(p)) for p in (power, power + 1))])


def _signature(sums: np.ndarray, cuts: np.ndarray) -> str:
    if not len(sums):
        return ""
    ends = np.unique(np.append(cuts, len(sums) - 1))
    pieces = np.diff(sums[ends], prepend=np.uint32(0)) * np.uint32(0x9E3779B1)
    return LETTERS[pieces >> np.uint32(26)].tobytes().decode()


def edit_distance(a: str, b: str) -> int:
    """Levenshtein distance, a whole column of its table at a time in the bits of integers.

    Signatures of long texts of repeated lines have many thousands of letters, too many for a cell at a time.
    """
    start = len(commonprefix((a, b)))
    a, b = a[start:], b[start:]
    end = len(commonprefix((a[::-1], b[::-1])))
    a, b = a[:len(a) - end], b[:len(b) - end]
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    every, last, distance = (1 << len(a)) - 1, len(a) - 1, len(a)
    up, down = every, 0  # where the column's next cell is one more, and one less
    for x in b:
        same = places.get(x, 0)
        level = (((same & up) + up) ^ up) | same
        more, less = down | (every & ~(level | up)), up & level
        distance += (more >> last & 1) - (less >> last & 1)
        more, less = (more << 1 | 1) & every, less << 1 & every
        same |= down
        up, down = less | (every & ~(same | more)), more & same
    return distance


def compare(a: str | None, b: str | None) -> float:
    """How alike two fingerprints are, from 0 to 1; 0 if their block sizes differ by more than a factor of 2."""
    if a is None or b is None:
        return 0.0
    (size_a, *a), (size_b, *b) = a.split(":"), b.split(":")
    larger = int(size_a).bit_length() - int(size_b).bit_length()
    if abs(larger) > 1:
        return 0.0
    x, y = a[larger < 0], b[larger > 0]
    return 1 - edit_distance(x, y) / max(len(x), len(y), 1)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Column of how alike two columns of fingerprints are."""
    def run(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(map(compare, a.to_pylist(), b.to_pylist()), pa.float64())

    return F.arrow_udf(run, "double")(a, b)


def with_next(docs: DataFrame, slots: int) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) dealt out so that each partition can be read in order of the ids.

    Adds ``slot`` and ``guard``. A slot holds a range of ids, and as a guard the first document of the
    following slot (of the first one, after the last), so a reader of a slot sees every document's successor.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce("doc_id", F.lit((1 << 63) - 1)).cast("bigint").alias("key"))
    cuts = sorted(set(keyed.approxQuantile("key", [i / slots for i in range(1, slots)], 0.1 / slots)))
    cut = Bucketizer(splits=[-float("inf"), *(cuts or [0.0]), float("inf")], inputCol="number", outputCol="slot")
    dealt = cut.transform(keyed.withColumn("number", F.col("key").cast("double"))).drop("number")
    ring = Window.orderBy("slot")  # one row for each slot
    firsts = dealt.groupBy("slot").agg(F.min("key").alias("key")).select(
        "key", F.coalesce(F.lag("slot").over(ring), F.max("slot").over(Window.partitionBy())).alias("before"))
    return (dealt.join(F.broadcast(firsts), "key", "left")
            .withColumn("in", F.explode(F.when(F.col("before").isNull(), F.array(F.struct("slot", F.lit(False).alias("guard"))))
                                        .otherwise(F.array(F.struct("slot", F.lit(False).alias("guard")),
                                                           F.struct(F.col("before").alias("slot"), F.lit(True).alias("guard"))))))
            .select("doc_id", "text", "key", "in.slot", "in.guard"))


def edited_fingerprints(docs: DataFrame, slots: int | None = None) -> DataFrame:
    """Fingerprints of all texts and of an edited version of each, whose last half is the next document's first.

    Returns ``doc_id``, ``n_chars``, ``edited`` (SHA-256 of the edited text), ``fingerprint``,
    ``edited_fingerprint`` and ``next_fingerprint``. Documents are in order of their ids, null last, and rows
    that repeat an id in order of their texts; the first follows the last. Null texts count as empty. They are read in
    ``slots``, by default of about ``SLOT_ROWS`` documents.
    """
    if slots is None:
        slots = max(4 * docs.sparkSession.sparkContext.defaultParallelism, docs.count() // SLOT_ROWS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        waiting = None
        for batch in batches:
            out = []
            for doc, text, slot, guard in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "slot", "guard"))):
                own = fingerprint(text.encode())
                if waiting and waiting[2] == slot:
                    half = len(waiting[1]) // 2
                    edited = (waiting[1][:len(waiting[1]) - half] + text[:half]).encode()
                    out.append((waiting[0], len(waiting[1]), hashlib.sha256(edited).hexdigest(), waiting[3], fingerprint(edited), own))
                waiting = None if guard else (doc, text, slot, own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in out], pa.int64() if i < 2 else pa.string()) for i in range(6)],
                ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "next_fingerprint"])

    return (with_next(docs, slots).repartition("slot").sortWithinPartitions("slot", "guard", "key", "text")
            .select("doc_id", "text", "slot", "guard")
            .mapInArrow(run, "doc_id bigint, n_chars bigint, edited string, fingerprint string, edited_fingerprint string, next_fingerprint string"))
