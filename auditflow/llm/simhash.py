"""Near-duplicate documents by SimHash, linked with a self-join of binary tries.

A document's fingerprint has 64 bits; documents that share most word shingles differ in few of them.
Finding all fingerprints within a few bits of each other is a walk over a binary trie joined with itself:
pairs of nodes go down together, their differing bits add up, and a pair is dropped as soon as it has more
than allowed.

The trie is spread over the cluster by its top levels. If two fingerprints differ in at most ``k`` bits,
then of ``k + 1`` blocks of bits one is equal in both. So each fingerprint goes into ``k + 1`` tries, each
time with another block in front, and the walk needs no pairs that differ in the top block: every value of
it is a trie of its own. A trie that holds far more than the others is dealt out to several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditflow.llm.components import connected_components
from auditflow.session import snapshot, stored

BITS = 64
#: A trie is dealt out when it holds more fingerprints than this and than ``HOT`` times the mean.
SLICE, HOT = 1024, 4


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of the ``shingle``-word shingles of a text: a bit is set if over half of them have it.

    Words are separated by ASCII white space, A-Z count as a-z. A text of fewer words is one shingle, a
    text without words has fingerprint 0.
    """
    joined = b" ".join(text.lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist(), len(joined)][min(shingle, len(starts)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends)], np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def fingerprint_of(text: Column | str, shingle: int) -> Column:
    """Column of fingerprints (bigint) of a text column; null counts as the empty text."""

    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([fingerprint(x or b"", shingle) for x in batch.cast(pa.binary()).to_pylist()], pa.int64())

    return F.arrow_udf(run, "bigint")(text)


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (bigint) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits; ``component_id`` is the
    smallest id that links lead to, the document's own included (null if none of them has an id). Rows that
    repeat an id or a text get a row each. Null texts count as empty, and empty texts have fingerprint 0.
    """
    prints = snapshot(docs.select(F.col(id_column).alias("doc_id"),
                                  fingerprint_of(F.col(text_column), shingle).alias("fingerprint")))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(close_pairs(distinct.select("fingerprint"), max_bits))
    rooted = (distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = rooted.join(lowest, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_bits`` bits of each other.

    Not every close pair is listed: each task joins its tries and returns a link from every member of a
    group to one of it, so the output grows with the fingerprints, never with the pairs.
    """
    edges = [BITS * i // (max_bits + 1) for i in range(max_bits + 2)]
    turned = F.explode(F.array(*(
        F.struct(F.lit(i).alias("block"), _rotate(F.col("fingerprint"), low).alias("key"),
                 F.shiftrightunsigned(_rotate(F.col("fingerprint"), low), BITS - (high - low)).alias("top"))
        for i, (low, high) in enumerate(zip(edges, edges[1:])))))
    keys = prints.select("fingerprint", turned.alias("t")).select("fingerprint", "t.*")

    # At most 2^width values of the top block for each block, however many documents there are.
    sizes = snapshot(keys.groupBy("block", "top").count())
    mean = sizes.agg(F.avg("count")).first()[0] or 0.0
    slices = F.ceil(F.col("count") / F.lit(max(SLICE, HOT * mean))).cast("int")
    hot = sizes.withColumn("slices", slices).filter("slices > 1").select("block", "top", "slices")
    own = F.pmod(F.xxhash64("key"), F.col("slices")).cast("int")
    pairs = F.when(F.col("slices").isNull(), F.array(F.lit(0))).otherwise(F.transform(
        F.filter(F.sequence(F.lit(0), F.col("slices") - 1), lambda j: j != F.col("own")),
        lambda j: F.least(j, F.col("own")) * F.col("slices") + F.greatest(j, F.col("own"))))
    dealt = (keys.join(F.broadcast(hot), ["block", "top"], "left").withColumn("own", own)
             .select("fingerprint", "block", "key", "top", F.explode(pairs).alias("part")))
    width = {i: high - low for i, (low, high) in enumerate(zip(edges, edges[1:]))}

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_tries(batches):
            yield from _linked(table, width, max_bits)

    return (dealt.repartition("block", "top", "part").sortWithinPartitions("block", "top", "part", "key")
            .mapInArrow(join, "a bigint, b bigint"))


def _rotate(value: Column, by: int) -> Column:
    return F.shiftleft(value, by).bitwiseOR(F.shiftrightunsigned(value, BITS - by)) if by else value


def _whole_tries(batches: Iterator[pa.RecordBatch], least: int = 1 << 15) -> Iterator[pa.Table]:
    """Join the batches of a partition to tables of at least that many rows that hold whole tries only."""
    held, rows, enough = [], 0, least
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= enough:
            table = pa.Table.from_batches(held)
            last = int(_marks(table)[-1])
            if last:
                yield table.slice(0, last)
            held, rows = table.slice(last).to_batches(), rows - last
            enough = max(least, 2 * rows)
    if rows:
        yield pa.Table.from_batches(held)


def _marks(table: pa.Table) -> np.ndarray:
    """Row numbers at which another trie begins, the first included."""
    new = np.zeros(table.num_rows, bool)
    new[:1] = True
    for name in ("block", "top", "part"):
        column = table.column(name).to_numpy()
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def _linked(table: pa.Table, width: dict[int, int], max_bits: int) -> Iterator[pa.RecordBatch]:
    prints = table.column("fingerprint").to_numpy()
    starts = _marks(table)
    ends = np.append(starts[1:], table.num_rows)
    keys = table.column("key").to_numpy().view(np.uint64)
    blocks = table.column("block").to_numpy()[starts]
    for block in np.unique(blocks):
        mine = blocks == block
        root = trie_groups(keys, starts[mine], ends[mine], width[int(block)], max_bits)
        moved = np.flatnonzero(root != np.arange(len(root)))
        if len(moved):
            yield pa.RecordBatch.from_arrays([pa.array(prints[moved]), pa.array(prints[root[moved]])], ["a", "b"])


def trie_groups(keys: np.ndarray, starts: np.ndarray, ends: np.ndarray, depth: int, max_bits: int,
                most: int = 1 << 18) -> np.ndarray:
    """For each key the index of a key of its group: keys within ``max_bits`` bits belong together.

    ``keys[starts[i]:ends[i]]`` is one trie: sorted, distinct, and equal in the first ``depth`` bits. A node
    is a range of keys with a common prefix. ``most`` bounds the node pairs that are handled at a time.
    """
    parent = np.arange(len(keys))
    todo = [(depth, starts, ends, starts, ends, np.zeros(len(starts), np.int64))]
    while todo:
        depth, a0, a1, b0, b1, bits = todo.pop()
        if len(a0) > most:
            half = len(a0) // 2
            todo += [(depth, *(x[s] for x in (a0, a1, b0, b1, bits))) for s in (slice(half), slice(half, None))]
            continue
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        x, y = a0[single], b0[single]
        near = (x != y) & (np.bitwise_count(keys[x] ^ keys[y]) <= max_bits)
        _unite(parent, x[near], y[near])
        a0, a1, b0, b1, bits = (v[~single] for v in (a0, a1, b0, b1, bits))
        if not len(a0) or depth == BITS:
            continue
        ones = _ones(keys, depth)
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])  # a node's keys with a 0 come first
        same = a0 == b0
        children = ((a0, am, b0, bm, bits), (am, a1, bm, b1, bits), (a0, am, bm, b1, bits + 1),
                    (am[~same], a1[~same], b0[~same], bm[~same], bits[~same] + 1))
        a0, a1, b0, b1, bits = (np.concatenate(v) for v in zip(*children))
        live = (a0 < a1) & (b0 < b1) & (bits <= max_bits)
        todo.append((depth + 1, *(v[live] for v in (a0, a1, b0, b1, bits))))
    return _roots(parent, np.arange(len(keys)))


def _ones(keys: np.ndarray, depth: int) -> np.ndarray:
    """How many of the first ``i`` keys have the bit after the first ``depth`` bits, for every ``i``."""
    bit = (keys >> np.uint64(BITS - 1 - depth)) & np.uint64(1)
    return np.concatenate(([0], np.cumsum(bit.astype(np.int64))))


def _roots(parent: np.ndarray, of: np.ndarray) -> np.ndarray:
    up = parent[of]
    while (parent[up] != up).any():
        up = parent[up]
    return up


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while len(a):
        a, b = _roots(parent, a), _roots(parent, b)
        a, b = np.minimum(a, b), np.maximum(a, b)
        apart = a != b
        a, b = a[apart], b[apart]
        parent[b] = a  # of several writes to a root one stays; the others come round again


def without_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest ``doc_id``.

    Rows that repeat an id are one document and stay or go together; rows without an id stay.
    """
    found = near_duplicates(docs, shingle, max_bits)
    # Read from a file, so that Spark knows its size and moves no texts if it can be broadcast.
    surplus = stored(found.filter("doc_id != component_id").select("doc_id").distinct(), "near_duplicates")
    return docs.join(surplus, "doc_id", "left_anti").select(*docs.columns)
