"""Declared schemas. Nothing in the flow infers a schema: every table, stream and JSON line is read
against one of these declarations.
"""

from __future__ import annotations

from pyspark.sql import types as T

#: A record of the raw audit topic, as landed (one audit-log line per record).
RAW_TOPIC = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

#: A record of the normalised-document topic.
ECS_TOPIC = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("doc", T.StringType()),
])

#: A record of the compacted allowlist changelog; a null body is a tombstone.
ALLOWLIST_LOG = T.StructType([
    T.StructField("log_offset", T.LongType()),
    T.StructField("grant_key", T.StringType()),
    T.StructField("grant_body", T.StringType()),
    T.StructField("created_ts", T.TimestampType()),
])

# The fields read from an audit event: (output column, JSON section or None for top level, JSON member,
# expected JSON type, Spark type). Anything else in the line is ignored.
AUDIT_FIELDS = [
    ("kind", None, "kind", "string", T.StringType()),
    ("level", None, "level", "string", T.StringType()),
    ("audit_id", None, "auditID", "string", T.StringType()),
    ("stage", None, "stage", "string", T.StringType()),
    ("request_uri", None, "requestURI", "string", T.StringType()),
    ("verb", None, "verb", "string", T.StringType()),
    ("username", "user", "username", "string", T.StringType()),
    ("uid", "user", "uid", "string", T.StringType()),
    ("groups", "user", "groups", "array<string>", T.ArrayType(T.StringType())),
    ("source_ips", None, "sourceIPs", "array<string>", T.ArrayType(T.StringType())),
    ("user_agent", None, "userAgent", "string", T.StringType()),
    ("resource", "objectRef", "resource", "string", T.StringType()),
    ("namespace", "objectRef", "namespace", "string", T.StringType()),
    ("name", "objectRef", "name", "string", T.StringType()),
    ("subresource", "objectRef", "subresource", "string", T.StringType()),
    ("status_code", "responseStatus", "code", "int", T.IntegerType()),
    ("request_received_timestamp", None, "requestReceivedTimestamp", "string", T.StringType()),
    ("stage_timestamp", None, "stageTimestamp", "string", T.StringType()),
    ("annotations", None, "annotations", "map<string,string>", T.MapType(T.StringType(), T.StringType())),
    ("cluster", None, "cluster", "string", T.StringType()),
]

#: The JSON members that must be objects when present and not null.
AUDIT_SECTIONS = ["user", "objectRef", "responseStatus"]

#: Columns of a decoded audit record, in order.
AUDIT_COLUMNS = [name for name, *_ in AUDIT_FIELDS]

#: Columns of a normalised (ECS) row, in order, after its raw position.
ECS_COLUMNS = [
    "at_timestamp", "event_id", "event_start", "event_end", "event_type", "event_kind", "event_action",
    "event_outcome", "event_dataset", "user_name", "user_id", "user_roles", "source_ip", "stage", "level",
    "verb", "subresource", "request_uri", "stage_timestamp_raw", "row_id", "exec_command", "authz_decision",
    "orchestrator_type", "cluster_name", "namespace", "resource_type", "resource_name", "http_method",
    "status_code", "user_agent",
]

POSITION = ["topic_partition", "topic_offset"]

#: Delivery order of topic records: the latest delivery is the greatest of these, compared in order.
DELIVERY_ORDER = ["broker_ts", "topic_partition", "topic_offset"]

# The ECS document layout: dotted JSON path -> (row column, JSON type). Sections are the path prefixes.
ECS_LAYOUT = [
    ("@timestamp", "at_timestamp", "string"),
    ("event.id", "event_id", "string"),
    ("event.start", "event_start", "string"),
    ("event.end", "event_end", "string"),
    ("event.type", "event_type", "array<string>"),
    ("event.kind", "event_kind", "string"),
    ("event.action", "event_action", "string"),
    ("event.outcome", "event_outcome", "string"),
    ("event.dataset", "event_dataset", "string"),
    ("user.name", "user_name", "string"),
    ("user.id", "user_id", "string"),
    ("user.roles", "user_roles", "array<string>"),
    ("source.ip", "source_ip", "string"),
    ("k8s.audit.stage", "stage", "string"),
    ("k8s.audit.level", "level", "string"),
    ("k8s.audit.verb", "verb", "string"),
    ("k8s.audit.subresource", "subresource", "string"),
    ("k8s.audit.request_uri", "request_uri", "string"),
    ("k8s.audit.stage_timestamp_raw", "stage_timestamp_raw", "string"),
    ("k8s.audit.row_id", "row_id", "string"),
    ("k8s.audit.exec_command", "exec_command", "array<string>"),
    ("k8s.audit.authz_decision", "authz_decision", "string"),
    ("orchestrator.type", "orchestrator_type", "string"),
    ("orchestrator.cluster.name", "cluster_name", "string"),
    ("orchestrator.namespace", "namespace", "string"),
    ("orchestrator.resource.type", "resource_type", "string"),
    ("orchestrator.resource.name", "resource_name", "string"),
    ("http.request.method", "http_method", "string"),
    ("http.response.status_code", "status_code", "int"),
    ("user_agent.original", "user_agent", "string"),
]

#: Leaves that are not part of the default document but may appear on enriched documents.
ECS_OPTIONAL_LEAVES = [("k8s.audit.approved_exec", "approved_exec", "boolean")]

#: Every object section of the document layout.
ECS_SECTIONS = ["event", "user", "source", "k8s", "k8s.audit", "orchestrator", "orchestrator.cluster",
                "orchestrator.resource", "http", "http.request", "http.response", "user_agent"]
