"""Allowlist fold, compaction, history and exec approval on hand-made changelogs and rows. The keys,
grant bodies (some deliberately not JSON) and audit rows are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from auditflow.operators import allowlist, approval

LOG_DDL = "log_offset bigint, grant_key string, grant_body string, created_ts timestamp"
GRANT = '{"approved_by": "sec", "reason": "test"}'


def _ts(minute):
    return dt.datetime(2026, 3, 2) + dt.timedelta(minutes=minute)


def _log(spark, records):
    return spark.createDataFrame([(o, k, b, _ts(o)) for o, k, b in records], LOG_DDL)


def _live(df):
    return {r.grant_key: r.log_offset for r in df.collect()}


def test_fold_rules(spark):
    log = _log(spark, [
        (1, "c:a", GRANT), (2, "c:a", None),                      # grant, revoke -> gone
        (3, "c:b", GRANT), (4, "c:b", None), (5, "c:b", GRANT),   # grant, revoke, grant -> live
        (6, "c:orphan", None),                                     # revoking an unknown key
        (7, "c:null", "null"),                                     # JSON null text is a grant
        (8, "c:bad", GRANT), (9, "c:bad", "approved_by=x"),        # invalid body neither grants nor revokes
        (10, "c:cut", GRANT), (11, "c:cut", None), (12, "c:cut", '{"a": 1'),
        (13, "C:b", GRANT), (14, "c:b ", GRANT),                   # keys compare exactly
        (15, "c:dup", GRANT), (16, "c:dup", GRANT),
        (17, "c:ws", '  {"a": [1, 2]}  '), (18, "c:trail", '{"a": 1} x'),
    ])
    assert _live(allowlist.fold(log)) == {"c:b": 5, "c:null": 7, "c:bad": 8, "C:b": 13, "c:b ": 14, "c:dup": 16,
                                          "c:ws": 17}
    assert {r.log_offset for r in allowlist.quarantine(log).collect()} == {9, 12, 18}
    assert _live(allowlist.fold_as_of(log, 4)) == {}
    assert _live(allowlist.fold_as_of(log, 3)) == {"c:b": 3}


def test_compaction_keeps_final_records_and_preserves_fold(spark):
    log = _log(spark, [(1, "c:a", GRANT), (2, "c:a", None), (3, "c:b", GRANT), (4, "c:b", GRANT),
                       (5, "c:x", None), (6, "c:y", GRANT), (7, "c:y", "not json")])
    compacted = allowlist.compact(log)
    assert {(r.grant_key, r.log_offset, r.grant_body) for r in compacted.collect()} == {
        ("c:a", 2, None), ("c:b", 4, GRANT), ("c:x", 5, None), ("c:y", 7, "not json")}
    assert sorted(allowlist.compact(compacted).collect()) == sorted(compacted.collect())
    valid = log.filter(F.col("log_offset") != 7)
    assert _live(allowlist.fold(allowlist.compact(valid))) == _live(allowlist.fold(valid))


def test_key_history_periods(spark):
    log = _log(spark, [(1, "k:a", None), (2, "k:a", GRANT), (3, "k:a", GRANT), (4, "k:a", None), (5, "k:a", None),
                       (6, "k:a", GRANT), (7, "k:b", GRANT), (8, "k:b", "bad"), (9, "k:b", None)])
    got = {(r.grant_key, r.granted_offset, r.revoked_offset, r.grants) for r in allowlist.key_history(log).collect()}
    assert got == {("k:a", 2, 4, 2), ("k:a", 6, None, 1), ("k:b", 7, 9, 1)}


def test_key_history_spreads_a_hot_key_over_buckets(spark):
    records = [(i, "hot:g", None if i % 7 == 0 else GRANT) for i in range(1, 400)]
    log = _log(spark, [(o, k, b) for o, k, b in records])
    few = {tuple(r) for r in allowlist.key_history(log, rows_per_bucket=1_000_000).collect()}
    many = {tuple(r) for r in allowlist.key_history(log, rows_per_bucket=25).collect()}
    assert few == many and len(few) == 57


ROWS_DDL = "row_id string, cluster_name string, user_roles array<string>, subresource string"


def _stamp(spark, rows, keys, limit=approval.BROADCAST_PAIRS_LIMIT):
    df = spark.createDataFrame(rows, ROWS_DDL)
    live = spark.createDataFrame([(k,) for k in keys], "grant_key string")
    return {r.row_id: r.approved_exec for r in approval.stamp(df, live, ["row_id"], broadcast_limit=limit).collect()}


def test_exec_approval_rules(spark):
    rows = [
        ("two_roles", "c1", ["sre", "dev"], "exec"),
        ("colon_group", "c1", ["oidc:team:p00"], "exec"),
        ("other_cluster", "c2", ["sre"], "exec"),
        ("no_cluster", None, ["sre"], "exec"),
        ("no_roles", "c1", [], "exec"),
        ("null_role", "c1", [None], "exec"),
        ("attach", "c1", ["sre"], "attach"),
        ("no_sub", "c1", ["sre"], None),
        ("case", "C1", ["sre"], "exec"),
        ("colon_cluster", "a", ["b:c"], "exec"),
        ("cluster_with_colon", "a:b", ["c"], "exec"),
    ]
    keys = ["c1:sre", "c1:dev", "c1:oidc:team:p00", "a:b:c", "gone:sre"]
    expected = {"two_roles": True, "colon_group": True, "other_cluster": False, "no_cluster": False,
                "no_roles": False, "null_role": False, "attach": None, "no_sub": None, "case": False,
                "colon_cluster": True, "cluster_with_colon": True}
    assert _stamp(spark, rows, keys) == expected
    assert _stamp(spark, rows, keys, limit=0) == expected
    assert _stamp(spark, rows, []) == {k: (None if v is None else False) for k, v in expected.items()}


def test_exec_approval_as_of(spark):
    log = _log(spark, [(10, "c1:sre", GRANT), (20, "c1:sre", None), (30, "c1:dev", GRANT)])
    rows = spark.createDataFrame([
        ("before", "2026-03-02T00:05:00Z", "c1", "u", ["sre"]),
        ("at_grant", "2026-03-02T00:10:00.000000Z", "c1", "u", ["sre"]),
        ("during", "2026-03-02T00:15:00.5Z", "c1", "u", ["sre", "x"]),
        ("at_revoke", "2026-03-02T00:20:00Z", "c1", "u", ["sre"]),
        ("after", "2026-03-02T00:40:00Z", "c1", "u", ["sre", "dev"]),
        ("offset_zone", "2026-03-02T02:15:00+02:00", "c1", "u", ["sre"]),
        ("no_time", None, "c1", "u", ["sre"]),
        ("bad_time", "yesterday", "c1", "u", ["sre"]),
    ], "row_id string, stage_timestamp_raw string, cluster_name string, user_name string, user_roles array<string>")
    got = {r.row_id: r.approved_exec for r in approval.stamp_as_of(rows, log, bucket_seconds=300).collect()}
    assert got == {"before": False, "at_grant": True, "during": True, "at_revoke": False, "after": True,
                   "offset_zone": True, "no_time": False, "bad_time": False}
