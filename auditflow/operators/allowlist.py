"""The exec allowlist: a compacted changelog of ``<cluster>:<group>`` grants, folded to its live state.

Rules of the fold: a record is valid when its body is NULL (a tombstone) or exactly one JSON value of
any type, including the text ``null`` (a live grant); invalid records are quarantined and neither grant
nor revoke. Per key, compared exactly, the valid record with the greatest offset decides; the key is
live when that record's body is not NULL. The last record is picked first and NULLs are removed second;
the other order would revive revoked grants.

Every fold is a grouped aggregation with partial aggregation, so a key that appears in a third of all
records costs one candidate per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.functions.jsontext import is_strict_json
from auditflow.operators.dedupe import latest_per_key
from auditflow.operators.scan import last_before, quantile_bucket

LOG_COLUMNS = ["grant_key", "log_offset", "grant_body", "created_ts"]


def _valid(log: DataFrame) -> DataFrame:
    return log.withColumn("_valid", F.col("grant_body").isNull() | is_strict_json(F.col("grant_body")))


def valid_records(log: DataFrame) -> DataFrame:
    """Tombstones and records whose body is one JSON value."""
    return _valid(log).filter("_valid").drop("_valid")


def quarantine(log: DataFrame) -> DataFrame:
    """Records whose body is not JSON, with the reason; they take no part in any fold."""
    return (_valid(log).filter(~F.col("_valid")).drop("_valid")
            .withColumn("reason", F.lit("not_json")))


def fold(log: DataFrame) -> DataFrame:
    """Live grants: one row per live key with its deciding record's offset, body and creation time."""
    latest = latest_per_key(valid_records(log).select(*LOG_COLUMNS), ["grant_key"], ["log_offset"])
    return latest.filter(F.col("grant_body").isNotNull())


def fold_as_of(log: DataFrame, max_offset) -> DataFrame:
    """The live grants as they stood after the record at ``max_offset`` (later records are ignored)."""
    return fold(log.filter(F.col("log_offset") <= max_offset))


def compact(log: DataFrame) -> DataFrame:
    """Each key's final record, whatever its body: superseded records are dropped, final tombstones and
    final invalid bodies are kept. Folding the result gives the same live grants."""
    return latest_per_key(log.select(*LOG_COLUMNS), ["grant_key"], ["log_offset"])


def key_history(log: DataFrame, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Every period during which a key was live.

    A period opens at a grant while the key is not live and closes at the key's next tombstone; further
    grants only refresh it, and a tombstone on a key that is not live produces nothing. Each valid record
    is labelled with the offset of the key's last tombstone before it (an ordered scan that stays
    balanced on hot keys); the records sharing a label are one run of grants plus, if it has been
    revoked, the tombstone that closes it. One row per run that has at least one grant.
    """
    records = (valid_records(log).select(*LOG_COLUMNS)
               .withColumn("_tomb", F.when(F.col("grant_body").isNull(), F.col("log_offset"))))
    bucket = quantile_bucket(records, "log_offset", rows_per_bucket)
    labelled = last_before(records, ["grant_key"], bucket, ["log_offset"], "_tomb", "_run")
    is_grant = F.col("grant_body").isNotNull()
    periods = labelled.groupBy("grant_key", "_run").agg(
        F.min(F.when(is_grant, F.col("log_offset"))).alias("granted_offset"),
        F.min_by(F.col("created_ts"), F.when(is_grant, F.col("log_offset"))).alias("granted_ts"),
        F.max(F.col("_tomb")).alias("revoked_offset"),
        F.max_by(F.col("created_ts"), F.col("_tomb")).alias("revoked_ts"),
        F.count(F.when(is_grant, True)).alias("grants"),
    )
    return (periods.filter(F.col("grants") > 0)
            .select("grant_key", "granted_offset", "granted_ts", "revoked_offset", "revoked_ts", "grants"))


def grant_splits(live: DataFrame) -> DataFrame:
    """Every way to read a live key as ``<cluster>:<group>``: one row per colon in the key.

    Group names (and clusters) may contain colons, so the key is cut at each colon in turn; a row then
    matches a key exactly when its cluster equals some ``cluster`` and one of its roles the ``grp``.
    """
    parts = F.split(F.col("grant_key"), ":", -1)
    cuts = F.sequence(F.lit(1), F.size(parts) - 1)
    pairs = F.transform(cuts, lambda i: F.struct(
        F.array_join(F.slice(parts, F.lit(1), i), ":").alias("cluster"),
        F.array_join(F.slice(parts, i + 1, F.size(parts) - i), ":").alias("grp")))
    return (live.filter(F.size(parts) >= 2)
            .select(F.inline(pairs)))
