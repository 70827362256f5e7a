"""What conversations share: the tree of their common beginnings.

Every distinct sequence of first turns is a node. Turns are laid out in columns, ``BLOCK`` of them to a row, and one
ROLLUP over these columns gives all nodes of a row at once. A longer conversation goes on in further rows, each
keyed by the node that the row before ended at. Nodes have a name that follows from their turns, so all rows are
rolled up together, however long the conversations are.

What a node knows of its subtree is added up the same way. Each node belongs to the conversation with the smallest id
among those that pass through it, so a conversation owns the last part of its path. What it owns is counted for the
whole conversation, and a second ROLLUP over such conversations adds these numbers up for every node above.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditflow.session import stored


#: Turns in a row of the ROLLUP.
BLOCK = 8
#: Turns, or ids, that are sorted together. Longer conversations are dealt out to several tasks.
SLOT_BITS = 12
TURNS = [f"turn{i}" for i in range(BLOCK)]


def add(a: Column, b: Column) -> Column:
    return a + b


def xor(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(b)


def with_earlier(rows: DataFrame, slot: Column, order: list[Column], totals: dict[str, tuple]) -> DataFrame:
    """Add for each (value, aggregate, sum of two) in ``totals`` the aggregate over earlier rows of the conversation.

    Slots, which may not fall along the order, are aggregated first, so no task sorts a whole long conversation.
    """
    near = Window.partitionBy("conv_id", "slot").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    far = Window.partitionBy("conv_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("slot", slot)
    slots = rows.groupBy("conv_id", "slot").agg(*(total(value).alias(f"{name}_in") for name, (value, total, _) in totals.items()))
    slots = (slots.select("conv_id", "slot", F.row_number().over(Window.partitionBy("conv_id").orderBy("slot")).alias("n"),
                          *(total(f"{name}_in").over(far).alias(f"{name}_before") for name, (_, total, _) in totals.items()))
             .filter("n > 1").drop("n"))  # most conversations have one slot
    zero = F.lit(0).cast("bigint")
    return rows.join(slots, ["conv_id", "slot"], "left").select(*rows.columns, *(
        both(F.coalesce(total(value).over(near), zero), F.coalesce(f"{name}_before", zero)).alias(name)
        for name, (value, total, both) in totals.items())).drop("slot")


def in_order(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 1), ``role`` and ``text`` of all turns in order of ``turn``, null first.

    Null roles and texts become empty. Turns with the same number are in order of role and text, and repeated
    rows are turns of their own. Rows without ``conv_id`` belong to no conversation and are left out.
    """
    turns = conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    slot = F.coalesce(F.shiftright("turn", SLOT_BITS), F.lit(-(1 << 62)))
    earlier = with_earlier(turns, slot, [F.col("turn").asc_nulls_first(), "role", "text"], {"earlier": (F.lit(1), F.sum, add)})
    return earlier.select("conv_id", (F.col("earlier") + 1).alias("place"), "role", "text")


def keys(turn: Column, place: Column) -> tuple[Column, Column]:
    """Two hashes of a turn at its place. A node is named by the XOR of those of its turns, 128 bits in all."""
    return F.xxhash64(turn["a"], turn["b"], place), F.xxhash64(place, turn["b"], turn["a"])


def turn_rows(turns: DataFrame, everyone: DataFrame) -> DataFrame:
    """Conversations as rows of ``BLOCK`` turns, with the node that each row starts from and the totals of the whole."""
    placed = turns.select("conv_id", "place", F.struct(F.xxhash64("role", "text").alias("a"), F.xxhash64("text", "role", F.lit(1)).alias("b"),
                                                       F.length("text").cast("bigint").alias("chars")).alias("turn"))
    a, b = keys(F.col("turn"), F.col("place"))
    sums = F.bit_xor(a).alias("a"), F.bit_xor(b).alias("b"), F.sum("turn.chars").alias("chars")
    block = F.floor((F.col("place") - 1) / BLOCK)
    rows = placed.groupBy("conv_id", block.alias("block")).agg(
        *(F.max(F.when((F.col("place") - 1) % BLOCK == i, F.col("turn"))).alias(t) for i, t in enumerate(TURNS)), *sums)
    rows = with_earlier(rows, F.shiftright("block", SLOT_BITS), [F.col("block")],
                        {"from_a": ("a", F.bit_xor, xor), "from_b": ("b", F.bit_xor, xor), "from_chars": ("chars", F.sum, add)})
    whole = placed.groupBy("conv_id").agg(F.count("*").alias("n_turns"), *sums).withColumnRenamed("chars", "all_chars")
    start = F.struct(F.coalesce("from_a", F.lit(0)).alias("a"), F.coalesce("from_b", F.lit(0)).alias("b"),
                     F.coalesce("from_chars", F.lit(0)).alias("chars"), F.coalesce("block", F.lit(0)).alias("block"))
    # A conversation without turns still has a row, at the root.
    return (everyone.select("conv_id").distinct().join(rows.drop("a", "b", "chars"), "conv_id", "left").join(whole, "conv_id", "left")
            .select("conv_id", start.alias("start"), *TURNS, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("a", "b", "all_chars", "n_turns"))))


def roll_up(rows: DataFrame, *totals: Column) -> DataFrame:
    """``totals`` for every node of the rows, with its name ``a``, ``b``, its ``depth``, its parent and its last turn."""
    found = rows.rollup("start", *TURNS).agg(F.grouping_id().alias("open"), *totals)
    level = BLOCK - F.bit_count("open")
    present = reduce(add, (F.col(t).isNotNull().cast("int") for t in TURNS))
    # Level 0 is the node that the row before ended at, but for the root.
    found = found.filter((present == level) & ((level > 0) | (F.col("start.block") == 0))).withColumn("level", level)
    first, last = F.col("start.block") * BLOCK, F.get(F.array(*TURNS), F.col("level") - 1)
    pairs = [keys(F.col(t), first + i + 1) for i, t in enumerate(TURNS)]
    name = [reduce(xor, (F.when(F.col(t).isNotNull(), pair[k]).otherwise(0) for t, pair in zip(TURNS, pairs)), F.col("start")[c])
            for k, c in enumerate("ab")]
    depth = first + F.col("level")
    up = [F.when(depth > 0, xor(n, k)) for n, k in zip(name, keys(last, depth))]
    chars = F.coalesce(last["chars"], F.lit(0))
    before = reduce(add, (F.coalesce(F.col(t)["chars"], F.lit(0)) for t in TURNS), F.col("start.chars")) - chars
    return found.select(name[0].alias("a"), name[1].alias("b"), up[0].alias("up_a"), up[1].alias("up_b"), depth.alias("depth"),
                        before.alias("before"), chars.alias("chars"), *found.columns[len(TURNS) + 2:-1])


def ends(rows: DataFrame) -> DataFrame:
    """For each node at which conversations end, the SHA-256 of their ids in ascending order, comma-joined.

    Ids are joined within ranges first. The hash has to see a node's ids one after another, but it holds none of them.
    """
    pieces = (rows.filter("start.block = 0").groupBy("a", "b", F.shiftright("conv_id", SLOT_BITS).alias("slot"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")))  # at most 2^SLOT_BITS ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        node = digest = None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
                if (a, b) == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    done.append({"a": node[0], "b": node[1], "ends": digest.hexdigest()})
                node, digest = (a, b), hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_pylist(done)
        if node:
            yield pa.RecordBatch.from_pylist([{"a": node[0], "b": node[1], "ends": digest.hexdigest()}])

    return pieces.repartition("a", "b").sortWithinPartitions("a", "b", "slot").select("a", "b", "ids").mapInArrow(run, "a bigint, b bigint, ends string")


def prefix_tree(turns: DataFrame, everyone: DataFrame | None = None) -> DataFrame:
    """The tree of common beginnings of conversations: one row for each node, from the root at depth 0.

    ``turns`` has ``conv_id``, ``place`` (from 1, without gaps), ``role`` and ``text``, neither null; ``everyone`` has the
    ``conv_id`` of all conversations, those without turns too. Members of a node are the conversations that begin with
    its turns. Returns ``conv_id``, the smallest member; ``depth``; ``parent_conv_id``; ``n_convs``, ``n_children`` and
    ``n_leaves``; ``saved_chars``, what the subtree's texts would take more if each member had its own copy; and
    ``ends_sha256``, of the ids of members that end here. Without conversations there is no root.
    """
    rows = stored(turn_rows(turns, turns if everyone is None else everyone), "conversation_rows")
    nodes = stored(roll_up(rows, F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum("all_chars").alias("total"),
                           F.max("n_turns").alias("deepest")), "conversation_nodes")
    owned = nodes.groupBy("conv_id").agg(F.min("before").alias("since"), F.max(F.col("before") + F.col("chars")).alias("until"),
                                         F.max((F.col("depth") == F.col("deepest")).cast("int")).alias("leaf"))
    below = roll_up(rows.join(owned, "conv_id"), F.sum(F.col("until") - F.col("since")).alias("distinct"), F.sum("leaf").alias("n_leaves"))
    parts = [
        nodes.join(owned.select("conv_id", "since"), "conv_id").select("a", "b", "up_a", "up_b", "conv_id", "depth", "n_convs", "total", "before", "since"),
        below.select("a", "b", "distinct", "n_leaves"),
        nodes.filter("depth > 0").select(F.col("up_a").alias("a"), F.col("up_b").alias("b"), F.lit(1).alias("n_children")),
        ends(rows),
    ]
    known = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), parts).groupBy("a", "b").agg(
        *(F.max(c).alias(c) for c in ("up_a", "up_b", "conv_id", "depth", "n_convs", "total", "before", "since", "distinct", "n_leaves", "ends")),
        F.coalesce(F.sum("n_children"), F.lit(0)).alias("n_children"))
    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    # All members' texts from here on, less one copy of each node's.
    saved = F.col("total") - F.col("n_convs") * F.col("before") - (F.col("distinct") + F.col("since") - F.col("before"))
    return known.join(parents, ["up_a", "up_b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", saved.alias("saved_chars"),
        F.coalesce("ends", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
