"""Latest record per key, built to survive hot keys.

The winner per key is chosen with ``max_by`` in a grouped aggregation. Aggregation is partial: each
task first keeps one candidate per key, so a key that holds a third of all rows still sends at most one
row per task across the shuffle. A window with ``row_number`` would give the same answer but sort every
row of a hot key in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditflow.schemas import DELIVERY_ORDER, POSITION
from auditflow.session import snapshot

#: Most repeated positions whose chosen copies may be broadcast to every task.
BROADCAST_REPEATS_LIMIT = 5_000_000


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per distinct ``keys``: the row with the greatest ``order`` (compared column by column,
    NULLs lowest). All columns are returned unchanged, in their original order."""
    values = [c for c in df.columns if c not in keys]
    winner = F.max_by(F.struct(*values), F.struct(*order)).alias("_winner")
    return df.groupBy(*keys).agg(winner).select(*keys, "_winner.*").select(*df.columns)


def earliest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per distinct ``keys``: the row with the least ``order``; the mirror of :func:`latest_per_key`."""
    values = [c for c in df.columns if c not in keys]
    winner = F.min_by(F.struct(*values), F.struct(*order)).alias("_winner")
    return df.groupBy(*keys).agg(winner).select(*keys, "_winner.*").select(*df.columns)


def latest_delivery(rows: DataFrame, key: str = "row_id", only: Column | None = None) -> DataFrame:
    """One row per ``key``: the latest delivery by broker time, then partition, then offset.

    With ``only``, keys whose latest delivery doesn't meet that condition are left out. The others take part
    with their order alone, so their values never reach the shuffle.
    """
    if only is None:
        return latest_per_key(rows, [key], DELIVERY_ORDER)
    values = F.when(only, F.struct(*(c for c in rows.columns if c != key)))
    winner = F.max_by(values, F.struct(*DELIVERY_ORDER)).alias("_winner")
    return rows.groupBy(key).agg(winner).filter(F.col("_winner").isNotNull()).select(key, "_winner.*").select(*rows.columns)


def one_copy_per_position(scan: DataFrame, broadcast_limit: int | None = None) -> DataFrame:
    """Records of a raw topic scan with exact repeats of a position (a landing batch written twice)
    reduced to one physical copy, without shuffling the records themselves.

    Only positions travel through the shuffle: a count per position finds the repeated ones, which are
    few and are written once to the checkpoint folder. For those, the copy with the least (file, row
    index in file) is kept, read from the scan's ``_metadata``; that small table is broadcast and every
    other record passes through untouched. ``scan`` must be a plain file scan (``_metadata`` is read
    from it). When more than ``broadcast_limit`` positions repeat, the chosen copies are joined back by
    a shuffle instead.
    """
    limit = BROADCAST_REPEATS_LIMIT if broadcast_limit is None else broadcast_limit
    tagged = scan.select("*", F.struct(F.col("_metadata.file_path").alias("f"),
                                       F.col("_metadata.row_index").alias("i")).alias("_copy"))
    repeated = snapshot(scan.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("_n"))
                        .filter(F.col("_n") > 1).select(*POSITION))
    count = repeated.count()
    if count == 0:
        return scan
    small = count <= limit
    chosen = (tagged.join(F.broadcast(repeated) if small else repeated, POSITION, "left_semi")
              .groupBy(*POSITION).agg(F.min("_copy").alias("_keep")))
    joined = tagged.join(F.broadcast(chosen) if small else chosen, POSITION, "left")
    kept = joined.filter(F.col("_keep").isNull() | (F.col("_copy") == F.col("_keep")))
    return kept.select(*scan.columns)
