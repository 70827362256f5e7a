"""Strict decoding of raw records on hand-made lines. The lines are made up for the test."""

import json

from auditflow.operators import decode, normalize
from auditflow.schemas import AUDIT_COLUMNS, ECS_COLUMNS

GOOD = {
    "kind": "Event", "apiVersion": "audit.k8s.io/v1", "level": "RequestResponse", "auditID": "a-1",
    "stage": "ResponseStarted",
    "requestURI": "/api/v1/namespaces/ns/pods/p/exec?command=tail&command=-n&command=5%25+of+it&stdin=true",
    "verb": "create", "user": {"username": "alice", "uid": "u-1", "groups": ["sre:oncall", "system:authenticated"],
                               "extra": {"k": ["v"]}},
    "sourceIPs": ["2001:db8::1", "10.0.0.1"], "userAgent": "kubectl",
    "objectRef": {"resource": "pods", "namespace": "ns", "name": "p", "subresource": "exec", "apiVersion": "v1"},
    "responseStatus": {"metadata": {}, "code": 101},
    "requestReceivedTimestamp": "2026-03-02T01:02:03.123456Z", "stageTimestamp": "2026-03-02T01:02:03.987654321Z",
    "annotations": {"authorization.k8s.io/decision": "allow", "authorization.k8s.io/reason": ""},
    "cluster": "kc-1", "@timestamp": 1772413323.98,
}


def _with(**changes):
    doc = dict(GOOD)
    for k, v in changes.items():
        if v is _DROP:
            doc.pop(k, None)
        else:
            doc[k] = v
    return json.dumps(doc)


_DROP = object()

LINES = [
    ("good", _with()),
    ("spaces", "  " + _with() + " \n"),
    ("null_sections", _with(user=None, objectRef=None, responseStatus=None, annotations=None)),
    ("only_kind", '{"kind":"Event"}'),
    ("trailing", _with() + " x"),
    ("two_objects", _with() + _with()),
    ("trailing_bracket", _with() + "]"),
    ("truncated", _with()[:-5]),
    ("single_quotes", _with().replace('"', "'")),
    ("in_array", "[" + _with() + "]"),
    ("blank", ""),
    ("text", "plain text"),
    ("json_null", "null"),
    ("string", '"audit"'),
    ("empty_object", "{}"),
    ("Kind", _with(kind=_DROP).replace("{", '{"Kind":"Event",', 1)),
    ("pod", '{"kind":"Pod","apiVersion":"v1"}'),
    ("event_list", '{"kind":"EventList","items":[' + _with() + "]}"),
    ("lower_event", _with(kind="event")),
    ("code_text", _with(responseStatus={"code": "200"})),
    ("code_float", _with(responseStatus={"code": 200.0})),
    ("verb_number", _with(verb=5)),
    ("groups_mixed", _with(user={"username": "a", "groups": ["x", 1]})),
    ("user_string", _with(user="alice")),
    ("annotation_number", _with(annotations={"authorization.k8s.io/decision": 1})),
    ("nan", _with().replace('"@timestamp": 1772413323.98', '"@timestamp": NaN')),
    ("raw_tab", _with(userAgent="a\tb").replace("\\t", "\t")),
    ("null_line", None),
]
EXPECTED = {
    "good": None, "spaces": None, "null_sections": None, "only_kind": None,
    "trailing": "malformed", "two_objects": "malformed", "trailing_bracket": "malformed",
    "truncated": "malformed", "single_quotes": "malformed", "in_array": "not_object", "blank": "malformed",
    "text": "malformed", "json_null": "not_object", "string": "not_object", "empty_object": "not_event",
    "Kind": "not_event", "pod": "not_event", "event_list": "not_event", "lower_event": "not_event",
    "code_text": "bad_type", "code_float": "bad_type", "verb_number": "bad_type", "groups_mixed": "bad_type",
    "user_string": "bad_type", "annotation_number": "bad_type", "nan": "malformed", "raw_tab": "malformed",
    "null_line": "null",
}


def _raw(spark):
    rows = [(0, i, None, line) for i, (_, line) in enumerate(LINES)]
    return spark.createDataFrame(rows, "topic_partition int, topic_offset bigint, broker_ts timestamp, line string")


def test_reject_reasons(spark):
    got = {r.topic_offset: r[decode.REASON] for r in decode.decode_lines(_raw(spark)).collect()}
    assert {name: got[i] for i, (name, _) in enumerate(LINES)} == EXPECTED


def test_decoded_values_and_ecs_defaults(spark):
    events = decode.audit_events(_raw(spark))
    rows = {r.topic_offset: r for r in normalize.ecs_rows(events).collect()}
    good = rows[0]
    assert good.at_timestamp == "2026-03-02T01:02:03.987Z"
    assert good.exec_command == ["tail", "-n", "5% of it"]
    assert good.event_type == ["start"] and good.event_action == "exec" and good.event_outcome == "success"
    assert good.user_roles == ["sre:oncall", "system:authenticated"] and good.source_ip == "2001:db8::1"
    assert good.authz_decision == "allow" and good.row_id == "a-1:ResponseStarted"
    assert rows[1].asDict() == {**good.asDict(), "topic_offset": 1}
    only_kind = rows[3].asDict()
    assert only_kind["row_id"] == "None:None" and only_kind["event_outcome"] == "unknown"
    assert only_kind["event_type"] == ["end"] and only_kind["user_roles"] == [] and only_kind["exec_command"] == []
    assert only_kind["event_kind"] == "event" and only_kind["event_dataset"] == "k8s.audit"
    assert only_kind["orchestrator_type"] == "kubernetes"
    assert set(only_kind) == {"topic_partition", "topic_offset", "broker_ts", *ECS_COLUMNS}
    nulls = rows[2]
    assert nulls.user_name is None and nulls.user_roles == [] and nulls.status_code is None
    assert nulls.event_action == "create" and nulls.authz_decision is None


def test_decoded_records_keep_any_kind(spark):
    rec = decode.decoded_records(_raw(spark))
    kinds = {r.topic_offset: r.kind for r in rec.select("topic_offset", *AUDIT_COLUMNS).collect()}
    assert kinds[15] is None and kinds[16] == "Pod" and kinds[17] == "EventList" and kinds[14] is None
