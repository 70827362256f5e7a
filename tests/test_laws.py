"""Laws of the keyed operators, on generated changelogs and on whole tables. Generated keys and bodies
are made up for the test."""

import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from auditflow.operators import allowlist, approval, dedupe
from auditflow.plans import batch, pipeline
from auditflow.sources.tables import read_allowlist_log, read_audit_raw
from tests import brute_force as bf

_KEYS = st.sampled_from(["c1:a", "c1:a:b", "C1:a", "c2:a ", "c2:x"])
_BODIES = st.sampled_from([None, None, '{"ok": 1}', "null", "[1]", "not json", '{"cut": '])
_LOGS = st.lists(st.tuples(_KEYS, _BODIES), min_size=1, max_size=40)


def _log_df(spark, records):
    rows = [(i * 10, k, b, dt.datetime(2026, 3, 2) + dt.timedelta(minutes=i)) for i, (k, b) in enumerate(records)]
    return spark.createDataFrame(rows, "log_offset bigint, grant_key string, grant_body string, created_ts timestamp"), rows


def _hashable(v):
    return tuple(_hashable(x) for x in v) if isinstance(v, list) else v


def _set(df):
    return {tuple(_hashable(x) for x in r) for r in df.collect()}


@settings(max_examples=6, deadline=None)
@given(_LOGS)
def test_fold_matches_sequential_replay_and_compaction_laws(spark, records):
    log, rows = _log_df(spark, records)
    live = allowlist.fold(log).select(*allowlist.LOG_COLUMNS)
    assert {(k, o, b, t) for k, (o, b, t) in bf.fold(rows).items()} == _set(live)
    compacted = allowlist.compact(log)
    assert _set(allowlist.compact(compacted)) == _set(compacted)
    valid_only = log.filter(F.col("grant_body").isNull() | allowlist.is_strict_json(F.col("grant_body")))
    assert _set(allowlist.fold(allowlist.compact(valid_only))) == _set(allowlist.fold(valid_only))


def test_dedupe_is_idempotent(spark, sf_small):
    once = batch.dedupe_row_id(spark, sf_small)
    twice = dedupe.latest_delivery(once)
    assert _set(twice) == _set(once)


def test_approval_keeps_one_row_per_row_on_both_plans(spark, sf_small):
    rows = pipeline.ecs_rows(read_audit_raw(spark, sf_small).distinct())
    live = allowlist.fold(read_allowlist_log(spark, sf_small))
    key = ["topic_partition", "topic_offset"]
    small = approval.stamp(rows, live, key)
    large = approval.stamp(rows, live, key, broadcast_limit=0)
    assert small.count() == rows.count() == large.count()
    assert _set(small.select(*key, "approved_exec")) == _set(large.select(*key, "approved_exec"))


def test_every_raw_record_is_accounted_for(spark, sf_small):
    raw = read_audit_raw(spark, sf_small)
    positions = raw.select("topic_partition", "topic_offset").distinct()
    events = pipeline.events(raw).select("topic_partition", "topic_offset").distinct()
    rejected = batch.decode_rejects(spark, sf_small).select("topic_partition", "topic_offset")
    assert events.intersect(rejected).count() == 0
    assert _set(events.union(rejected)) == _set(positions)
    assert os.path.isdir(sf_small)
