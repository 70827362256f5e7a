"""Derived fields on hand-made rows, odd ones included, and argv extraction against a plain-Python
restatement on generated URIs. All values, including the malformed escapes, are made up for the test."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from auditflow.functions import fields
from tests import brute_force as bf


def _one(spark, expr, value, ddl="string"):
    return spark.createDataFrame([(value,)], f"x {ddl}").select(expr(F.col("x")).alias("y")).first()["y"]


def test_timestamp_millis_truncates_never_rounds(spark):
    cases = {
        "2026-03-02T01:49:06.999999999Z": "2026-03-02T01:49:06.999Z",
        "2026-03-02T01:49:06.123456+02:00": "2026-03-02T01:49:06.123+02:00",
        "2026-03-02T01:49:06.1234Z": "2026-03-02T01:49:06.123Z",
        "2026-03-02T01:49:06Z": "2026-03-02T01:49:06Z",
        "2026-03-02T01:49:06.1Z": "2026-03-02T01:49:06.1Z",
        "2026-03-02T01:49:06.123Z": "2026-03-02T01:49:06.123Z",
        "": "",
        None: None,
    }
    for raw, expected in cases.items():
        assert _one(spark, fields.timestamp_millis, raw) == expected, raw


def test_event_time_parses_rfc3339(spark):
    cases = {
        "2026-03-02T01:49:06.155557Z": dt.datetime(2026, 3, 2, 1, 49, 6, 155557),
        "2026-03-02T01:49:06.155557999Z": dt.datetime(2026, 3, 2, 1, 49, 6, 155557),
        "2026-03-02T01:49:06Z": dt.datetime(2026, 3, 2, 1, 49, 6),
        "2026-03-02T01:49:06.5+02:00": dt.datetime(2026, 3, 1, 23, 49, 6, 500000),
        "2026-03-02 01:49:06Z": None,
        "2026-03-02T01:49:06": None,
        "not a time": None,
        "": None,
        None: None,
    }
    for raw, expected in cases.items():
        assert _one(spark, fields.event_time, raw) == expected, raw
        assert bf.event_time(raw) == expected, raw


def test_outcome_action_type_ip_row_id(spark):
    rows = spark.createDataFrame(
        [(101, "exec", "get", "ResponseStarted", ["10.0.0.1", "10.0.0.2"], "a1"),
         (399, "", "watch", "RequestReceived", [], None),
         (400, None, None, None, None, "a3"),
         (500, "  ", "get", "Panic", [None, "::1"], "a4"),
         (None, "log", "get", "ResponseComplete", ["fe80::1"], None)],
        "code int, sub string, verb string, stage string, ips array<string>, aid string")
    got = rows.select(fields.event_outcome(F.col("code")).alias("o"),
                      fields.event_action(F.col("sub"), F.col("verb")).alias("a"),
                      fields.event_type(F.col("stage")).alias("t"),
                      fields.source_ip(F.col("ips")).alias("ip"),
                      fields.row_id(F.col("aid"), F.col("stage")).alias("r")).collect()
    assert [r.o for r in got] == ["success", "success", "failure", "failure", "unknown"]
    assert [r.a for r in got] == ["exec", "watch", None, "  ", "log"]
    assert [r.t for r in got] == [["start"], ["end"], ["end"], ["end"], ["end"]]
    assert [r.ip for r in got] == ["10.0.0.1", None, None, None, "fe80::1"]
    assert [r.r for r in got] == ["a1:ResponseStarted", "None:RequestReceived", "a3:None", "a4:Panic",
                                  "None:ResponseComplete"]


def test_exec_command_edge_cases(spark):
    base = "/api/v1/namespaces/ns/pods/p/exec?"
    cases = {
        base + "command=a+b": ["a b"],
        base + "command=&command": ["", ""],
        base + "%63ommand=id": ["id"],
        base + "command=a%20b%zz": ["a b%zz"],
        base + "command=a=b;c": ["a=b;c"],
        base + "command=%ff": ["�"],
        base + "xcommand=1": [],
        "/api/v1/x#command=x": [],
        base + "command=sh&container=app&command=-c&command=id%3B%20ls#command=no": ["sh", "-c", "id; ls"],
        base + "command=caf%C3%A9&command=%E2%82": ["café", "�"],
        base + "command=a\tb&command=\nc": ["ab", "c"],
        base + "&&command=x&&": ["x"],
        base + "command=%": ["%"],
        "": [],
        None: [],
    }
    for uri, expected in cases.items():
        assert _one(spark, fields.exec_command, uri) == expected, uri
        assert bf.exec_command(uri) == expected, uri


_URI_ALPHABET = st.sampled_from(list("ab=&%+#?;c0fFzZ") + ["command", "%63", "%2", "%C3%A9", "%E2%82", "\t", " ", "é"])


@settings(max_examples=8, deadline=None)
@given(st.lists(st.lists(_URI_ALPHABET, max_size=25), min_size=1, max_size=60))
def test_exec_command_matches_plain_python(spark, uris):
    uris = ["/p?" + "".join(parts) for parts in uris]
    got = (spark.createDataFrame([(u,) for u in uris], "uri string")
           .select("uri", fields.exec_command(F.col("uri")).alias("cmd")).collect())
    assert {r.uri: r.cmd for r in got} == {u: bf.exec_command(u) for u in uris}


def test_authz_decision_and_roles(spark):
    rows = spark.createDataFrame(
        [({"authorization.k8s.io/decision": "allow"}, ["a:b", "a:b", "c"]),
         ({"Authorization.k8s.io/decision": "allow"}, None),
         (None, [])],
        "ann map<string,string>, groups array<string>")
    got = rows.select(fields.authz_decision(F.col("ann")).alias("d"), fields.user_roles(F.col("groups")).alias("r")).collect()
    assert [r.d for r in got] == ["allow", None, None]
    assert [r.r for r in got] == [["a:b", "a:b", "c"], [], []]


def test_utc_calendar_helpers_ignore_the_session_zone(spark):
    instant = dt.datetime(2026, 3, 2, 23, 30, 5, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(instant,)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Kolkata", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = df.select(fields.utc_date(F.col("t")).alias("d"), fields.utc_hour_text(F.col("t")).alias("h"),
                            F.unix_seconds(fields.utc_hour(F.col("t"))).alias("s")).first()
            assert (row.d, row.h, row.s) == (dt.date(2026, 3, 2), "2026030223", 1772492400), zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
