"""Evaluate costly expressions once per row.

Catalyst substitutes a projected expression into every later reference when it pushes a filter down or
merges projections, so an expensive expression (a JSON parse, a chain of member lookups) used twice
runs twice. Producing the values from a one-row generator (``inline`` of a one-element array) stops
that: filters on generator output stay above it, and later projections read the generated columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, *columns: Column, keep: list[str] | None = None) -> DataFrame:
    """``keep`` (default: all) columns of ``df`` followed by the named ``columns``, each evaluated once."""
    kept = df.columns if keep is None else keep
    return df.select(*kept, F.inline(F.array(F.struct(*columns))))


def spread(df: DataFrame, splits_of: DataFrame | None = None) -> DataFrame:
    """A table scan spread over at least as many partitions as the cluster has task slots.

    Parsing JSON costs far more CPU per byte than reading it, so a scan that yields fewer splits than
    there are cores (a small table stored as one row group) would parse on a few cores only. Such input
    is redistributed round-robin before the parse; a scan with enough splits is left as it is, so large
    tables are never shuffled for this. The splits are counted on ``splits_of`` when given (the plain
    scan ``df`` was derived from), else on ``df`` itself, which must then be a plain scan: counting the
    splits of a scan runs nothing. Streaming input is left as it is (use the source's own options, such
    as Kafka's ``minPartitions``).
    """
    if df.isStreaming:
        return df
    slots = df.sparkSession.sparkContext.defaultParallelism
    if (splits_of if splits_of is not None else df).rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots)
