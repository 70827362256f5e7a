"""Column expressions: strict JSON checks and the derived audit fields."""

from auditflow.functions.fields import (
    authz_decision, epoch_seconds, event_action, event_outcome, event_time, event_type, exec_command,
    row_id, source_ip, timestamp_millis, user_roles,
)
from auditflow.functions.jsontext import has_json_type, is_strict_json, json_type, strict_json

__all__ = [
    "authz_decision", "epoch_seconds", "event_action", "event_outcome", "event_time", "event_type",
    "exec_command", "row_id", "source_ip", "timestamp_millis", "user_roles",
    "has_json_type", "is_strict_json", "json_type", "strict_json",
]
