"""Normalising audit events to Elastic Common Schema rows and documents.

* :func:`ecs_rows` projects decoded audit events onto the thirty leaves of the ECS document, as flat
  columns, in one ``select``;
* :func:`ecs_document` nests those columns into the document struct and :func:`serialize` encodes it as
  JSON, writing NULLs explicitly; ``approved_exec`` may be added per row and is then omitted, not NULL,
  on rows where it does not apply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditflow.functions import fields
from auditflow.schemas import POSITION

#: Dataset name stamped on every document.
DATASET = "k8s.audit"

#: Transport members a document envelope carries beside its payload.
TRANSPORT_FIELDS = ["date", "topic", "error", "key"]


def ecs_columns() -> list[Column]:
    """The thirty ECS leaves as flat, named columns over a decoded audit event."""
    c = F.col
    return [
        fields.timestamp_millis(c("stage_timestamp")).alias("at_timestamp"),
        c("audit_id").alias("event_id"),
        c("request_received_timestamp").alias("event_start"),
        c("stage_timestamp").alias("event_end"),
        fields.event_type(c("stage")).alias("event_type"),
        F.lit("event").alias("event_kind"),
        fields.event_action(c("subresource"), c("verb")).alias("event_action"),
        fields.event_outcome(c("status_code")).alias("event_outcome"),
        F.lit(DATASET).alias("event_dataset"),
        c("username").alias("user_name"),
        c("uid").alias("user_id"),
        fields.user_roles(c("groups")).alias("user_roles"),
        fields.source_ip(c("source_ips")).alias("source_ip"),
        c("stage"),
        c("level"),
        c("verb"),
        c("subresource"),
        c("request_uri"),
        c("stage_timestamp").alias("stage_timestamp_raw"),
        fields.row_id(c("audit_id"), c("stage")).alias("row_id"),
        fields.exec_command(c("request_uri")).alias("exec_command"),
        fields.authz_decision(c("annotations")).alias("authz_decision"),
        F.lit("kubernetes").alias("orchestrator_type"),
        c("cluster").alias("cluster_name"),
        c("namespace"),
        c("resource").alias("resource_type"),
        c("name").alias("resource_name"),
        c("verb").alias("http_method"),
        c("status_code"),
        c("user_agent"),
    ]


def ecs_rows(events: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One ECS row per audit event: its raw position, the columns in ``keep`` (default broker_ts), then
    the thirty leaves."""
    keep = ["broker_ts"] if keep is None else keep
    return events.select(*POSITION, *keep, *ecs_columns())


def ecs_document(approved_exec: Column | None = None, ingested: Column | None = None) -> Column:
    """The nested ECS document struct over an ECS row. With ``approved_exec``, the member
    ``k8s.audit.approved_exec`` is added; with ``ingested`` (opt-in, outside the default document),
    ``event.ingested``."""
    c = F.col
    audit = [c("stage"), c("level"), c("verb"), c("subresource"), c("request_uri"), c("stage_timestamp_raw"),
             c("row_id"), c("exec_command"), c("authz_decision")]
    if approved_exec is not None:
        audit.append(approved_exec.alias("approved_exec"))
    return F.struct(
        c("at_timestamp").alias("@timestamp"),
        F.struct(c("event_id").alias("id"), c("event_start").alias("start"), c("event_end").alias("end"),
                 c("event_type").alias("type"), c("event_kind").alias("kind"), c("event_action").alias("action"),
                 c("event_outcome").alias("outcome"), c("event_dataset").alias("dataset"),
                 *([ingested.alias("ingested")] if ingested is not None else [])).alias("event"),
        F.struct(c("user_name").alias("name"), c("user_id").alias("id"), c("user_roles").alias("roles")).alias("user"),
        F.struct(c("source_ip").alias("ip")).alias("source"),
        F.struct(F.struct(*audit).alias("audit")).alias("k8s"),
        F.struct(c("orchestrator_type").alias("type"), F.struct(c("cluster_name").alias("name")).alias("cluster"),
                 c("namespace"),
                 F.struct(c("resource_type").alias("type"), c("resource_name").alias("name")).alias("resource")
                 ).alias("orchestrator"),
        F.struct(F.struct(c("http_method").alias("method")).alias("request"),
                 F.struct(c("status_code")).alias("response")).alias("http"),
        F.struct(c("user_agent").alias("original")).alias("user_agent"),
    )


_KEEP_NULLS = {"ignoreNullFields": "false"}


def serialize(approved_exec: Column | None = None, ingested: Column | None = None) -> Column:
    """The ECS document of an ECS row as JSON text, NULLs written as JSON null.

    ``approved_exec``, when given, is written where it is not NULL and left out where it is NULL, so
    that non-exec rows carry no approval member while every other NULL stays explicit. ``ingested``
    (for example the record's broker time) adds ``event.ingested`` when asked for.
    """
    plain = F.to_json(ecs_document(ingested=ingested), _KEEP_NULLS)
    if approved_exec is None:
        return plain
    stamped = F.to_json(ecs_document(approved_exec, ingested), _KEEP_NULLS)
    return F.when(approved_exec.isNull(), plain).otherwise(stamped)


def serialized(rows: DataFrame, approved_col: str | None = None) -> DataFrame:
    """Position and JSON document of each ECS row."""
    approved = F.col(approved_col) if approved_col else None
    return rows.select(*POSITION, serialize(approved).alias("doc"))
