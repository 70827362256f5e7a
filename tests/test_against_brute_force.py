"""The Spark jobs against a record-by-record Python restatement of the same rules, on whole tables."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from auditflow.plans import batch
from tests import brute_force as bf

DIRS = ["sf0.01", "odd"]


def _naive(ts):
    if ts is None:
        return None
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def _raw_rows(path):
    t = pq.read_table(os.path.join(path, "audit_raw.parquet")).to_pylist()
    return [(r["topic_partition"], r["topic_offset"], _naive(r["broker_ts"]), r["line"]) for r in t]


def _log_rows(path):
    t = pq.read_table(os.path.join(path, "allowlist_log.parquet")).to_pylist()
    return [(r["log_offset"], r["grant_key"], r["grant_body"], _naive(r["created_ts"])) for r in t]


def _plain(v):
    if isinstance(v, dict):
        return {k: _plain(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [_plain(x) for x in v]
    return v


@pytest.fixture(scope="module", params=DIRS)
def case(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, _raw_rows(path), _log_rows(path)


def test_decode_partitions_every_record(spark, case):
    path, raw, _ = case
    expected = {}
    for p, o, _, line in bf.distinct_records(raw):
        expected[(p, o)] = bf.decode(line)[0]
    rejects = {(r.topic_partition, r.topic_offset): r.reason for r in batch.decode_rejects(spark, path).collect()}
    events = {(r.topic_partition, r.topic_offset) for r in batch.audit_event_filter(spark, path).collect()}
    assert not (set(rejects) & events)
    assert set(rejects) | events == set(expected)
    assert rejects == {k: v for k, v in expected.items() if v is not None}


def test_json_decode_values(spark, case):
    path, raw, _ = case
    expected = {}
    for p, o, _, line in bf.distinct_records(raw):
        reason, rec = bf.decode(line)
        if reason in (None, "not_event"):
            expected[(p, o)] = rec
    got = {}
    for r in batch.json_decode(spark, path).collect():
        d = r.asDict(recursive=True)
        got[(d.pop("topic_partition"), d.pop("topic_offset"))] = d
    assert set(got) == set(expected)
    for k, rec in expected.items():
        g = dict(got[k])
        g.pop("broker_ts")
        assert _plain(g) == _plain(rec), k


def test_ecs_normalize_matches(spark, case):
    path, raw, _ = case
    expected = {pos: doc for pos, (_, _, doc) in bf.ecs_rows(raw).items()}
    got = {}
    for r in batch.ecs_normalize(spark, path).collect():
        d = r.asDict(recursive=True)
        got[(d.pop("topic_partition"), d.pop("topic_offset"))] = d
    assert set(got) == set(expected)
    mismatches = [(k, c, got[k][c], expected[k][c]) for k in expected for c in expected[k]
                  if _plain(got[k][c]) != _plain(expected[k][c])]
    assert mismatches == []


def test_dedupe_row_id_matches(spark, case):
    path, raw, _ = case
    expected = bf.dedupe(bf.ecs_rows(raw))
    got = {r.row_id: r for r in batch.dedupe_row_id(spark, path).collect()}
    assert set(got) == set(expected)
    for k, (pos, ts, _) in expected.items():
        assert (got[k].topic_partition, got[k].topic_offset) == pos
        assert got[k].broker_ts == ts


def test_allowlist_state_matches(spark, case):
    path, _, log = case
    expected = bf.fold(log)
    got = {r.grant_key: (r.log_offset, r.grant_body, r.created_ts) for r in batch.allowlist_state(spark, path).collect()}
    assert got == expected


def test_exec_approval_batch_matches(spark, case):
    path, raw, log = case
    live = set(bf.fold(log))
    table = bf.dedupe(bf.ecs_rows(raw))
    expected = {k: bf.approve(doc, live) for k, (_, _, doc) in table.items()}
    got = {r.row_id: r.approved_exec for r in batch.exec_approval_batch(spark, path).collect()}
    assert got == expected


def test_exec_approval_as_of_matches(spark, case):
    path, raw, log = case
    table = bf.dedupe(bf.ecs_rows(raw))
    expected = {}
    for k, (_, _, doc) in table.items():
        if doc["subresource"] != "exec":
            continue
        t = bf.event_time(doc["stage_timestamp_raw"])
        if t is None:
            expected[k] = False
            continue
        state = bf.fold([r for r in log if r[3] <= t])
        expected[k] = bf.approve(doc, set(state))
    got = {r.row_id: r.approved_exec for r in batch.exec_approval_as_of(spark, path).collect()}
    assert got == expected


def test_key_history_matches(spark, case):
    path, _, log = case
    expected = set()
    live = {}
    for off, key, body, ts in sorted(log):
        if body is not None and not bf.strict_load(body)[0]:
            continue
        if body is None:
            if key in live:
                g_off, g_ts, n = live.pop(key)
                expected.add((key, g_off, g_ts, off, ts, n))
        elif key in live:
            g_off, g_ts, n = live[key]
            live[key] = (g_off, g_ts, n + 1)
        else:
            live[key] = (off, ts, 1)
    for key, (g_off, g_ts, n) in live.items():
        expected.add((key, g_off, g_ts, None, None, n))
    got = {tuple(r) for r in batch.allowlist_key_history(spark, path).collect()}
    assert got == expected
