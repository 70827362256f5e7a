"""Plain-Python restatement of the audit rules, record by record, used only to check the Spark jobs
on small inputs. It is deliberately naive: dictionaries, loops and the standard library."""

from __future__ import annotations

import datetime as dt
import json
import re
from urllib.parse import unquote_to_bytes

STRING_FIELDS = ["kind", "level", "auditID", "stage", "requestURI", "verb", "userAgent", "cluster",
                 "requestReceivedTimestamp", "stageTimestamp"]


def _no_constants(name):
    raise ValueError(name)


def strict_load(text):
    """(ok, value) for one strict RFC 8259 value."""
    if text is None:
        return False, None
    try:
        return True, json.loads(text, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return False, None


def _is_str_or_none(v):
    return v is None or isinstance(v, str)


def _is_str_list(v):
    return v is None or (isinstance(v, list) and all(e is None or isinstance(e, str) for e in v))


def _is_int(v):
    return v is None or (type(v) is int and -2**31 <= v < 2**31)


def decode(line):
    """(reason, record) where reason is None for an audit event."""
    if line is None:
        return "null", None
    ok, obj = strict_load(line)
    if not ok:
        return "malformed", None
    if not isinstance(obj, dict):
        return "not_object", None
    sections = {}
    for s in ("user", "objectRef", "responseStatus"):
        v = obj.get(s)
        if v is not None and not isinstance(v, dict):
            return "bad_type", None
        sections[s] = v or {}
    user, ref, resp = sections["user"], sections["objectRef"], sections["responseStatus"]
    good = all(_is_str_or_none(obj.get(f)) for f in STRING_FIELDS)
    good &= all(_is_str_or_none(user.get(f)) for f in ("username", "uid"))
    good &= all(_is_str_or_none(ref.get(f)) for f in ("resource", "namespace", "name", "subresource"))
    good &= _is_str_list(user.get("groups")) and _is_str_list(obj.get("sourceIPs"))
    good &= _is_int(resp.get("code"))
    ann = obj.get("annotations")
    good &= ann is None or (isinstance(ann, dict) and all(_is_str_or_none(x) for x in ann.values()))
    rec = {
        "kind": obj.get("kind"), "level": obj.get("level"), "audit_id": obj.get("auditID"),
        "stage": obj.get("stage"), "request_uri": obj.get("requestURI"), "verb": obj.get("verb"),
        "username": user.get("username"), "uid": user.get("uid"), "groups": user.get("groups"),
        "source_ips": obj.get("sourceIPs"), "user_agent": obj.get("userAgent"),
        "resource": ref.get("resource"), "namespace": ref.get("namespace"), "name": ref.get("name"),
        "subresource": ref.get("subresource"), "status_code": resp.get("code"),
        "request_received_timestamp": obj.get("requestReceivedTimestamp"),
        "stage_timestamp": obj.get("stageTimestamp"), "annotations": ann, "cluster": obj.get("cluster"),
    }
    if not good:
        return "bad_type", None
    if rec["kind"] != "Event":
        return "not_event", rec
    return None, rec


def millis(ts):
    if ts is None:
        return None
    m = re.match(r"(?s)^(.*?\.[0-9]{3})[0-9]+", ts)
    return ts if not m else m.group(1) + ts[m.end():]


def event_time(ts):
    if ts is None:
        return None
    m = re.match(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})$", ts)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    micros = int((frac or "0")[:6].ljust(6, "0"))
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micros)
    except ValueError:
        return None
    if zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        base -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return base


def _form_decode(text):
    return unquote_to_bytes(text.replace("+", " ")).decode("utf-8", errors="replace")


def exec_command(uri):
    uri = re.sub(r"[\t\r\n]", "", uri or "")
    m = re.match(r"^[^?#]*\?([^#]*)", uri)
    query = m.group(1) if m else ""
    out = []
    for piece in query.split("&"):
        if not piece:
            continue
        name, eq, value = piece.partition("=")
        if _form_decode(name) == "command":
            out.append(_form_decode(value) if eq else "")
    return out


#: The outcome of every response code in the test tables.
OUTCOMES = {None: "unknown", 101: "success", 200: "success", 201: "success",
            403: "failure", 404: "failure", 409: "failure", 422: "failure", 500: "failure"}


def normalize(rec):
    stage = rec["stage"]
    sub = rec["subresource"]
    ips = rec["source_ips"]
    ann = rec["annotations"] or {}
    return {
        "at_timestamp": millis(rec["stage_timestamp"]), "event_id": rec["audit_id"],
        "event_start": rec["request_received_timestamp"], "event_end": rec["stage_timestamp"],
        "event_type": ["start"] if stage == "ResponseStarted" else ["end"], "event_kind": "event",
        "event_action": sub if sub else rec["verb"], "event_outcome": OUTCOMES[rec["status_code"]],
        "event_dataset": "k8s.audit", "user_name": rec["username"], "user_id": rec["uid"],
        "user_roles": rec["groups"] if rec["groups"] is not None else [],
        "source_ip": ips[0] if ips else None, "stage": stage, "level": rec["level"], "verb": rec["verb"],
        "subresource": sub, "request_uri": rec["request_uri"], "stage_timestamp_raw": rec["stage_timestamp"],
        "row_id": f"{rec['audit_id'] if rec['audit_id'] is not None else 'None'}:"
                  f"{stage if stage is not None else 'None'}",
        "exec_command": exec_command(rec["request_uri"]), "authz_decision": ann.get("authorization.k8s.io/decision"),
        "orchestrator_type": "kubernetes", "cluster_name": rec["cluster"], "namespace": rec["namespace"],
        "resource_type": rec["resource"], "resource_name": rec["name"], "http_method": rec["verb"],
        "status_code": rec["status_code"], "user_agent": rec["user_agent"],
    }


def distinct_records(raw_rows):
    """raw_rows: iterable of (partition, offset, broker_ts, line); one per position."""
    seen = {}
    for r in raw_rows:
        seen[(r[0], r[1])] = r
    return list(seen.values())


def ecs_rows(raw_rows):
    """{position: (broker_ts, line, ecs dict)} for the audit events among distinct raw records."""
    out = {}
    for p, o, ts, line in distinct_records(raw_rows):
        reason, rec = decode(line)
        if reason is None:
            out[(p, o)] = (ts, line, normalize(rec))
    return out


def dedupe(rows):
    """{row_id: (position, broker_ts, ecs)} keeping the latest delivery."""
    best = {}
    for pos, (ts, _, doc) in rows.items():
        k = doc["row_id"]
        order = (ts, pos[0], pos[1])
        if k not in best or order > best[k][0]:
            best[k] = (order, pos, ts, doc)
    return {k: (v[1], v[2], v[3]) for k, v in best.items()}


def fold(log_rows, max_offset=None):
    """log_rows: (offset, key, body, created_ts). {key: (offset, body, ts)} of live grants."""
    state = {}
    for off, key, body, ts in sorted(log_rows, key=lambda r: r[0]):
        if max_offset is not None and off > max_offset:
            continue
        if body is None:
            state.pop(key, None)
            continue
        if not strict_load(body)[0]:
            continue
        state[key] = (off, body, ts)
    return state


def approve(doc, live_keys):
    if doc["subresource"] != "exec":
        return None
    c = doc["cluster_name"]
    return c is not None and any(f"{c}:{r}" in live_keys for r in doc["user_roles"] or [])


ECS_LEAVES = [
    ("@timestamp", "at_timestamp", "string"), ("event.id", "event_id", "string"),
    ("event.start", "event_start", "string"), ("event.end", "event_end", "string"),
    ("event.type", "event_type", "array"), ("event.kind", "event_kind", "string"),
    ("event.action", "event_action", "string"), ("event.outcome", "event_outcome", "string"),
    ("event.dataset", "event_dataset", "string"), ("user.name", "user_name", "string"),
    ("user.id", "user_id", "string"), ("user.roles", "user_roles", "array"), ("source.ip", "source_ip", "string"),
    ("k8s.audit.stage", "stage", "string"), ("k8s.audit.level", "level", "string"),
    ("k8s.audit.verb", "verb", "string"), ("k8s.audit.subresource", "subresource", "string"),
    ("k8s.audit.request_uri", "request_uri", "string"),
    ("k8s.audit.stage_timestamp_raw", "stage_timestamp_raw", "string"),
    ("k8s.audit.row_id", "row_id", "string"), ("k8s.audit.exec_command", "exec_command", "array"),
    ("k8s.audit.authz_decision", "authz_decision", "string"), ("orchestrator.type", "orchestrator_type", "string"),
    ("orchestrator.cluster.name", "cluster_name", "string"), ("orchestrator.namespace", "namespace", "string"),
    ("orchestrator.resource.type", "resource_type", "string"),
    ("orchestrator.resource.name", "resource_name", "string"), ("http.request.method", "http_method", "string"),
    ("http.response.status_code", "status_code", "int"), ("user_agent.original", "user_agent", "string"),
]
SECTIONS = ["event", "user", "source", "k8s", "k8s.audit", "orchestrator", "orchestrator.cluster",
            "orchestrator.resource", "http", "http.request", "http.response", "user_agent"]
_MISSING = object()


def walk(doc, path):
    cur = doc
    for part in [path] if path == "@timestamp" else path.split("."):
        if not isinstance(cur, dict) or part not in cur:
            return _MISSING
        cur = cur[part]
    return cur


def _typed_ok(v, kind):
    if v is None or v is _MISSING:
        return True
    if kind == "string":
        return isinstance(v, str)
    if kind == "array":
        return isinstance(v, list) and all(e is None or isinstance(e, str) for e in v)
    if kind == "int":
        return type(v) is int and -2**31 <= v < 2**31
    if kind == "boolean":
        return isinstance(v, bool)
    raise ValueError(kind)


def validate_doc(text):
    ok, doc = strict_load(text)
    if not ok:
        return "not_json"
    if not isinstance(doc, dict):
        return "not_object"
    for s in SECTIONS:
        v = walk(doc, s)
        if v is not _MISSING and v is not None and not isinstance(v, dict):
            return "wrong_type"
    for path, _, kind in ECS_LEAVES + [("k8s.audit.approved_exec", None, "boolean")]:
        if not _typed_ok(walk(doc, path), kind):
            return "wrong_type"
    rid = walk(doc, "k8s.audit.row_id")
    if rid is _MISSING or rid is None or rid == "":
        return "no_row_id"
    return None


def topic_index(topic_rows):
    """topic_rows: (partition, offset, broker_ts, doc). {row_id: parsed doc} of the latest valid record."""
    best = {}
    for p, o, ts, text in topic_rows:
        ok, doc = strict_load(text)
        if not ok or not isinstance(doc, dict):
            continue
        rid = walk(doc, "k8s.audit.row_id")
        if not isinstance(rid, str) or rid == "":
            continue
        if rid not in best or (ts, p, o) > best[rid][0]:
            best[rid] = ((ts, p, o), doc)
    return {k: v[1] for k, v in best.items()}


def diff(raw_doc, topic_doc):
    out = []
    for path, column, kind in ECS_LEAVES:
        t = walk(topic_doc, path)
        t = None if t is _MISSING else t
        r = raw_doc[column]
        same = _typed_ok(t, kind) and (t == r) and type(t) is type(r) if t is not None and r is not None else t == r
        if not same:
            out.append(path)
    return sorted(out)
