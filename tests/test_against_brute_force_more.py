"""More of the Spark jobs against the plain-Python restatement, on whole tables."""

import math
import os

import pyarrow.parquet as pq
import pytest

from auditflow.plans import batch
from tests import brute_force as bf
from tests.test_against_brute_force import _log_rows, _naive, _raw_rows


def _topic_rows(path):
    t = pq.read_table(os.path.join(path, "ecs_topic.parquet")).to_pylist()
    return [(r["topic_partition"], r["topic_offset"], _naive(r["broker_ts"]), r["doc"]) for r in t]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def path(request, data_root):
    return os.path.join(data_root, request.param)


def test_ecs_topic_validate(spark, path):
    expected = {(p, o): bf.validate_doc(d) for p, o, _, d in _topic_rows(path)}
    got = {(r.topic_partition, r.topic_offset): (r.valid, r.problem) for r in batch.ecs_topic_validate(spark, path).collect()}
    assert got == {k: (v is None, v) for k, v in expected.items()}


def test_raw_ecs_diff(spark, path):
    raw_side = {k: doc for k, (_, _, doc) in bf.dedupe(bf.ecs_rows(_raw_rows(path))).items()}
    topic_side = bf.topic_index(_topic_rows(path))
    expected = {}
    for k in set(raw_side) | set(topic_side):
        if k not in topic_side:
            expected[k] = ("missing_in_ecs", None)
        elif k not in raw_side:
            expected[k] = ("missing_in_raw", None)
        else:
            d = bf.diff(raw_side[k], topic_side[k])
            expected[k] = ("same" if not d else "different", d)
    got = {r.row_id: (r.status, r.differing_fields) for r in batch.raw_ecs_diff(spark, path).collect()}
    assert got == expected


def test_unapproved_summary(spark, path):
    live = set(bf.fold(_log_rows(path)))
    groups = {}
    for _, (_, _, doc) in bf.dedupe(bf.ecs_rows(_raw_rows(path))).items():
        if bf.approve(doc, live) is not False:
            continue
        key = (doc["cluster_name"], doc["user_name"], tuple(doc["exec_command"]))
        g = groups.setdefault(key, [0, set(), []])
        g[0] += 1
        if doc["event_id"] is not None:
            g[1].add(doc["event_id"])
        t = bf.event_time(doc["stage_timestamp_raw"])
        if t is not None:
            g[2].append(t)
    expected = {k: (n, len(ids), min(ts) if ts else None, max(ts) if ts else None) for k, (n, ids, ts) in groups.items()}
    got = {(r.cluster_name, r.user_name, tuple(r.exec_command)): (r.rows, r.requests, r.first_seen, r.last_seen)
           for r in batch.unapproved_exec_summary(spark, path).collect()}
    assert got == expected


def test_shipping_lag_quantiles_within_rank_tolerance(spark, path):
    groups = {}
    for p, o, ts, line in bf.distinct_records(_raw_rows(path)):
        reason, rec = bf.decode(line)
        if reason is not None:
            continue
        t = bf.event_time(rec["stage_timestamp"])
        if t is None:
            continue
        lag = (ts - t) / __import__("datetime").timedelta(microseconds=1) / 1e6
        groups.setdefault((rec["cluster"], t.replace(minute=0, second=0, microsecond=0)), []).append(lag)
    got = {(r.cluster_name, r.event_hour): r for r in batch.shipping_lag_quantiles(spark, path).collect()}
    assert set(got) == set(groups)
    for key, lags in groups.items():
        lags.sort()
        row = got[key]
        assert row.rows == len(lags) and math.isclose(row.max_lag_seconds, lags[-1], abs_tol=1e-6)
        tol = max(1, 0.01 * len(lags))
        for q, value in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            exact_rank = math.ceil(q * len(lags))
            ranks = [i + 1 for i, v in enumerate(lags) if math.isclose(v, value, abs_tol=1e-6)]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= tol, (key, q)


def test_grant_usage(spark, path):
    live = bf.fold(_log_rows(path))
    usage = {k: [0, set(), set(), []] for k in live}
    for _, (_, _, doc) in bf.dedupe(bf.ecs_rows(_raw_rows(path))).items():
        if doc["subresource"] != "exec" or doc["cluster_name"] is None:
            continue
        for role in set(r for r in doc["user_roles"] if r is not None):
            key = f"{doc['cluster_name']}:{role}"
            if key in usage:
                u = usage[key]
                u[0] += 1
                if doc["event_id"] is not None:
                    u[1].add(doc["event_id"])
                if doc["user_name"] is not None:
                    u[2].add(doc["user_name"])
                t = bf.event_time(doc["stage_timestamp_raw"])
                if t is not None:
                    u[3].append(t)
    expected = {k: (live[k][0], n, len(ids), len(users), min(ts) if ts else None, max(ts) if ts else None)
                for k, (n, ids, users, ts) in usage.items()}
    got = {r.grant_key: tuple(r)[1:] for r in batch.grant_usage(spark, path).collect()}
    assert got == expected


def test_exec_sessions(spark, path):
    log = _log_rows(path)
    live = set(bf.fold(log))
    table = bf.dedupe(bf.ecs_rows(_raw_rows(path)))
    by_request = {}
    for _, (_, _, doc) in table.items():
        if doc["subresource"] == "exec" and doc["event_id"] is not None:
            by_request.setdefault(doc["event_id"], []).append(doc)

    def then(doc):
        t = bf.event_time(doc["stage_timestamp_raw"])
        return False if t is None else bf.approve(doc, set(bf.fold([r for r in log if r[3] <= t])))

    def order(doc):
        t = bf.event_time(doc["stage_timestamp_raw"])
        return (t is not None, t or 0, doc["row_id"])

    def final_key(doc):
        t = bf.event_time(doc["stage_timestamp_raw"])
        return (doc["stage"] == "ResponseComplete", t is not None, t or 0, doc["row_id"])

    expected = {}
    for event_id, docs in by_request.items():
        final = max(docs, key=final_key)
        starts = [bf.event_time(d["stage_timestamp_raw"]) for d in docs if d["stage"] == "ResponseStarted"]
        ends = [bf.event_time(d["stage_timestamp_raw"]) for d in docs if d["stage"] == "ResponseComplete"]
        starts, ends = [x for x in starts if x], [x for x in ends if x]
        started, ended = (min(starts) if starts else None), (max(ends) if ends else None)
        timed = [d for d in docs if bf.event_time(d["stage_timestamp_raw"]) is not None]
        first = min(timed, key=order) if timed else min(docs, key=lambda d: d["row_id"])
        duration = (ended - started) // __import__("datetime").timedelta(microseconds=1) if started and ended else None
        expected[event_id] = (final["cluster_name"], final["namespace"], final["resource_name"], final["user_name"],
                              tuple(final["exec_command"]), started, ended, duration, final["event_outcome"],
                              final["status_code"], then(first), any(bf.approve(d, live) for d in docs))
    got = {r.event_id: (r.cluster_name, r.namespace, r.resource_name, r.user_name, tuple(r.exec_command),
                        r.started_at, r.ended_at, r.duration_us, r.final_outcome, r.status_code, r.approved_then,
                        r.approved_now) for r in batch.exec_sessions(spark, path).collect()}
    assert got == expected


def _nested(doc):
    out = {}
    for path, column, _ in bf.ECS_LEAVES:
        parts = [path] if path == "@timestamp" else path.split(".")
        cur = out
        for p in parts[:-1]:
            cur = cur.setdefault(p, {})
        cur[parts[-1]] = doc[column]
    return out


def test_ecs_serialize_documents(spark, path):
    import json
    expected = {pos: _nested(doc) for pos, (_, _, doc) in bf.ecs_rows(_raw_rows(path)).items()}
    got = {(r.topic_partition, r.topic_offset): json.loads(r.doc) for r in batch.ecs_serialize(spark, path).collect()}
    assert got == expected


def test_exec_command_first_seen(spark, path):
    groups = {}
    for _, (_, _, doc) in bf.dedupe(bf.ecs_rows(_raw_rows(path))).items():
        t = bf.event_time(doc["stage_timestamp_raw"])
        if doc["subresource"] != "exec" or t is None:
            continue
        groups.setdefault(tuple(doc["exec_command"]), []).append((t, doc["row_id"], doc))
    expected = {}
    for cmd, items in groups.items():
        t0, _, d0 = min(items, key=lambda x: (x[0], x[1]))
        users = {d["user_name"] for _, _, d in items if d["user_name"] is not None}
        expected[cmd] = (t0, d0["user_name"], d0["cluster_name"], d0["namespace"], d0["resource_name"],
                         max(x[0] for x in items), len(items), len(users))
    got = {tuple(r.exec_command): (r.first_seen, r.first_user, r.first_cluster, r.first_namespace, r.first_pod,
                                   r.last_seen, r.exec_rows, r.users)
           for r in batch.exec_command_first_seen(spark, path).collect()}
    assert got == expected
