"""The shared steps of the audit flow, as DataFrame-to-DataFrame functions used by batch and streaming.

raw topic records -> decode (strict JSON, declared fields) -> audit events -> ECS rows
-> latest delivery per row_id -> exec approval against the folded allowlist.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditflow.operators import allowlist, approval, decode, dedupe, normalize
from auditflow.schemas import ECS_COLUMNS, POSITION


def events(raw: DataFrame) -> DataFrame:
    """Audit events of raw records (one per record given; pass distinct records for one per position)."""
    return decode.audit_events(raw)


def ecs_rows(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """ECS rows (position, ``keep`` columns, thirty leaves) of the audit events among raw records."""
    return normalize.ecs_rows(events(raw), keep)


def deduplicated(raw: DataFrame, columns: list[str] | None = None, only: Column | None = None) -> DataFrame:
    """One ECS row per row_id, the latest delivery, with its position and broker_ts.

    Name the ECS ``columns`` that are needed: the others are then neither computed nor shuffled. ``only``
    keeps the rows that meet a condition (see :func:`auditflow.operators.dedupe.latest_delivery`).

    Exact repeats of a raw record need no separate pass: they carry the same row_id and order and
    therefore the same winner.
    """
    names = ECS_COLUMNS if columns is None else ["row_id", *(c for c in columns if c != "row_id")]
    rows = ecs_rows(raw).select(*POSITION, "broker_ts", *names)
    return dedupe.latest_delivery(rows, only=only).select(*POSITION, "broker_ts", *names)


def deduplicated_execs(raw: DataFrame) -> DataFrame:
    """The exec rows of :func:`deduplicated`; other rows send only their key and order to the shuffle."""
    return deduplicated(raw, only=approval.is_exec(F.col("subresource")))


def approved(rows: DataFrame, log: DataFrame, key: list[str]) -> DataFrame:
    """``rows`` with approved_exec against the live grants of the whole changelog."""
    return approval.stamp(rows, allowlist.fold(log), key)


def exec_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(approval.is_exec(F.col("subresource")))
