"""Mixing the sources of a corpus to target weights with weighted fair queueing.

Every source is a queue of its documents in shuffled order, started again when it runs out. A copy of a
document finishes at the virtual time ``words of its source up to and with it / target of its source``. All
copies are sorted by that time and taken until the budget is spent, so at any point of the mixture each
source has had its share.

Within a source the finish time rises with the shuffle hash. The decision for a source is thus one hash
limit for each time round, and documents meet it in a join on the source that moves no text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditflow.session import snapshot, stored

#: Running totals are summed in slots: this many for each source, and for each unit of virtual time.
SLOT_BITS = 12


def word_count(text: Column | str) -> Column:
    """Words of a text, separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def shuffle_hash(key: Column | str) -> Column:
    return F.xxhash64(F.lit("mixture"), key)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], rounds: int) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Sources in order of their names (null last) have ``weights``, repeating. They share the total size by
    weight; no target is above ``rounds`` times its source, and what a source can't take the others share.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row for each source from here on, so single-partition windows are small.
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), place)
    filled = Window.orderBy("full_at", "source")
    everyone = Window.partitionBy()
    rest = F.sum("source_size").over(everyone) - F.coalesce(F.sum("most").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * rounds)
            .withColumn("full_at", F.col("most") / F.col("weight"))
            # If all sources before this one are full, this is what each unit of weight gets.
            .withColumn("level", rest / F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("open", F.min(F.when(F.col("full_at") > F.col("level"), F.struct("full_at", "source", "level"))).over(everyone))
            .select("source", "source_size", F.least(F.col("most").cast("double"), F.coalesce(F.col("open.level") * F.col("weight"), F.col("most"))).alias("target")))


def running_total(rows: DataFrame, group: list[str], slot: str, order: list[str], value: str, out: str) -> DataFrame:
    """``rows`` with the sum of ``value`` up to each row, within ``group`` in the order of ``slot`` and ``order``.

    Slots are summed first, so that no task sorts a whole group.
    """
    before = Window.partitionBy(*group).orderBy(slot).rowsBetween(Window.unboundedPreceding, -1)
    slots = (rows.groupBy(*group, slot).agg(F.sum(value).alias("_sum"))
             .select(*(F.col(c).alias(f"_{c}") for c in (*group, slot)), F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before")))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*group, slot)]
    upto = Window.partitionBy(*group, slot).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.join(slots, same).withColumn(out, F.col("_before") + F.sum(value).over(upto))
            .drop("_before", *(f"_{c}" for c in (*group, slot))))


def mixture_limits(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), rounds: int = 3) -> tuple[DataFrame, DataFrame]:
    """The mixture of ``docs`` (``doc_id``, ``source``, ``size``): its rows, and the limits of each source.

    ``limits`` has ``source``, ``source_size``, ``target`` and ``upto``: for each time round the largest
    shuffle hash that is taken, or null.
    """
    slot = F.shiftrightunsigned("place", 64 - SLOT_BITS)
    rows = snapshot(docs.withColumn("place", shuffle_hash("doc_id")))
    # Read from a file, whose size tells Spark whether the sources are few enough for a broadcast.
    targets = stored(source_targets(rows, weights, rounds), "source_targets")
    # Signed order within a slot is the order of the hash, as all its rows share the top bits.
    served = running_total(rows.withColumn("slot", slot), ["source"], "slot", ["place", "size"], "size", "served")
    timed = served.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    queue = snapshot(timed.filter("target > 0").select(
        "source", "place", "size",
        F.posexplode(F.array(*((F.col("served") + F.col("source_size") * i) / F.col("target") for i in range(rounds)))).alias("round", "finish"))
        .filter("finish <= 2"))  # the budget is spent at about time 1
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    spent = running_total(queue.withColumn("tick", F.floor(F.col("finish") * (1 << SLOT_BITS))), [], "tick",
                          ["finish", "source", "place"], "size", "spent")
    last = spent.filter(F.col("spent") <= budget + 0.5).agg(F.max("finish")).first()[0] or 0.0
    unsigned = F.struct(F.shiftrightunsigned("place", 1).alias("high"), F.col("place").alias("place"))
    limit = [F.max(F.when(F.col("round") == i, unsigned)).alias(f"r{i}") for i in range(rounds)]
    limits = (queue.filter(F.col("finish") <= last).groupBy("source").agg(*limit)
              .select(F.col("source").alias("_source"), F.array(*(f"r{i}.place" for i in range(rounds))).alias("upto")))
    return rows, stored(targets.join(limits, F.col("source").eqNullSafe(F.col("_source")), "left")
                        .select("source", "source_size", "target", "upto"), "source_limits")


def copies(place: Column, upto: Column) -> Column:
    """How often a document with shuffle hash ``place`` is taken."""
    low = F.lit(-(1 << 63))  # turns the order of signed numbers into that of unsigned ones
    return F.coalesce(F.size(F.filter(upto, lambda x: place.bitwiseXOR(low) <= x.bitwiseXOR(low))), F.lit(0))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), rounds: int = 3) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``source``, ``text``) how much of it the mixture takes.

    Returns ``doc_id``, ``size`` in words, ``source_size``, ``target`` of the source and ``taken``, the words
    taken, repeats counted. Null texts have size 0; a null source is a source; rows that repeat an id are
    taken together. The same rows give the same mixture, whatever their partitions.
    """
    rows, limits = mixture_limits(docs.select("doc_id", "source", word_count("text").alias("size")), weights, rounds)
    limits = limits.withColumnRenamed("source", "_source")
    return (rows.join(limits, F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * copies(F.col("place"), F.col("upto"))).alias("taken")))


def mixed_corpus(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), rounds: int = 3) -> DataFrame:
    """The documents of the mixture with all their columns, one row for each time that one is taken."""
    _, limits = mixture_limits(docs.select("doc_id", "source", word_count("text").alias("size")), weights, rounds)
    # Whole rows as one column, so that no name in them can clash.
    rows = docs.select(F.struct("*").alias("row")).join(limits, F.col("row.source").eqNullSafe(F.col("source")))
    times = copies(shuffle_hash("row.doc_id"), F.col("upto"))
    return rows.withColumn("times", times).filter("times > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")
