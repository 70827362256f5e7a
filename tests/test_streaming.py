"""Streaming jobs: results equal the batch jobs, across a stop and restart, and re-reading records
changes nothing."""

import glob
import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from auditflow.operators import allowlist, decode, normalize
from auditflow.plans import batch, pipeline
from auditflow.sources.tables import read_allowlist_log, read_audit_raw, read_ecs_topic, stream_folder
from auditflow.streaming import flow, index, landing, monitor
from auditflow.streaming.common import run_to_end


def _stage(df, tmp, name, parts):
    """Write ``df`` as ``parts`` Parquet files under tmp/<name>; returns the file paths."""
    out = os.path.join(tmp, name)
    df.repartition(parts).write.parquet(out)
    return sorted(glob.glob(os.path.join(out, "*.parquet")))


def _deliver(files, folder):
    os.makedirs(folder, exist_ok=True)
    for f in files:
        shutil.copy(f, os.path.join(folder, f"{os.path.basename(os.path.dirname(f))}-{os.path.basename(f)}"))


@pytest.fixture(scope="module")
def raw(spark, sf_small):
    return read_audit_raw(spark, sf_small)


def test_normalize_stream_equals_batch_across_restart(spark, sf_small, raw, tmp_path):
    files = _stage(raw, str(tmp_path), "raw", 6)
    watched, topic, ck = str(tmp_path / "in"), str(tmp_path / "topic"), str(tmp_path / "ck")
    _deliver(files[:3], watched)
    run_to_end(flow.normalize_stream(stream_folder(spark, watched, "audit_raw", 1), topic, ck, partitions=4))
    _deliver(files[3:], watched)
    run_to_end(flow.normalize_stream(stream_folder(spark, watched, "audit_raw", 1), topic, ck, partitions=4))
    published = spark.read.parquet(topic)
    expected = batch.ecs_serialize(spark, sf_small)
    assert published.count() == pipeline.events(raw).count()
    got = {r.doc for r in published.select("doc").distinct().collect()}
    assert got == {r.doc for r in expected.select("doc").distinct().collect()}


def test_enrich_stream_omits_approval_on_non_exec(spark, sf_small, raw, tmp_path):
    watched, topic, ck = str(tmp_path / "in"), str(tmp_path / "topic"), str(tmp_path / "ck")
    _deliver(_stage(raw, str(tmp_path), "raw", 2), watched)
    run_to_end(flow.enrich_stream(stream_folder(spark, watched, "audit_raw"), read_allowlist_log(spark, sf_small),
                                  topic, ck))
    docs = [json.loads(r.doc) for r in spark.read.parquet(topic).select("doc").distinct().collect()]
    stamped = batch.exec_approval(spark, sf_small)
    expected = {(r.row_id, r.approved_exec) for r in stamped.collect()}
    seen = set()
    for d in docs:
        audit = d["k8s"]["audit"]
        if audit["subresource"] == "exec":
            assert isinstance(audit["approved_exec"], bool)
            seen.add((audit["row_id"], audit["approved_exec"]))
        else:
            assert "approved_exec" not in audit
            seen.add((audit["row_id"], None))
        assert "source" in d and d["source"].keys() == {"ip"}
    assert seen == expected


def test_raw_landing_is_idempotent(spark, raw, tmp_path):
    files = _stage(raw, str(tmp_path), "raw", 4)
    watched, table, ck = str(tmp_path / "in"), str(tmp_path / "table"), str(tmp_path / "ck")
    _deliver(files, watched)
    run_to_end(landing.land_raw_records(stream_folder(spark, watched, "audit_raw", 2), table, ck))
    first = sorted(landing.read_landed(spark, table).collect())
    again = _stage(raw.limit(1000), str(tmp_path), "again", 2)
    _deliver(again, watched)
    run_to_end(landing.land_raw_records(stream_folder(spark, watched, "audit_raw", 2), table, ck))
    landed = landing.read_landed(spark, table)
    assert sorted(landed.collect()) == first
    assert landed.count() == raw.select("topic_partition", "topic_offset").distinct().count()
    assert glob.glob(os.path.join(table, "landing_date=*"))


def test_index_sync_ignores_redelivery_and_restart(spark, sf_small, tmp_path):
    topic = read_ecs_topic(spark, sf_small)
    files = _stage(topic, str(tmp_path), "topic", 4)
    watched, entries, quarantine, ck = (str(tmp_path / n) for n in ("in", "entries", "quarantine", "ck"))
    _deliver(files[:2], watched)
    run_to_end(index.sync_index(stream_folder(spark, watched, "ecs_topic", 1), entries, quarantine, ck))
    _deliver(files[2:], watched)
    run_to_end(index.sync_index(stream_folder(spark, watched, "ecs_topic", 1), entries, quarantine, ck))
    resolved = {r.row_id: (r.topic_partition, r.topic_offset) for r in index.resolve_index(spark, entries).collect()}
    _deliver(_stage(topic, str(tmp_path), "again", 1), watched)
    run_to_end(index.sync_index(stream_folder(spark, watched, "ecs_topic", 1), entries, quarantine, ck))
    again = {r.row_id: (r.topic_partition, r.topic_offset) for r in index.resolve_index(spark, entries).collect()}
    assert again == resolved
    from auditflow.operators.documents import index_entries
    expected = {r.row_id: (r.topic_partition, r.topic_offset) for r in index_entries(topic).collect()}
    assert resolved == expected


def test_alerts_are_raised_once(spark, sf_small, raw, tmp_path):
    files = _stage(raw, str(tmp_path), "raw", 4)
    watched, alerts, ck = str(tmp_path / "in"), str(tmp_path / "alerts"), str(tmp_path / "ck")
    log = read_allowlist_log(spark, sf_small)
    _deliver(files[:2], watched)
    run_to_end(flow.alert_stream(stream_folder(spark, watched, "audit_raw", 1), log, alerts, ck))
    _deliver(files[2:] + _stage(raw, str(tmp_path), "again", 2), watched)
    run_to_end(flow.alert_stream(stream_folder(spark, watched, "audit_raw", 1), log, alerts, ck))
    table = spark.read.parquet(alerts)
    # A row_id comes again only as a correction: from an earlier delivery, in a later batch.
    written = {}
    for r in table.orderBy("batch_id").collect():
        place = (r.broker_ts, r.topic_partition, r.topic_offset)
        assert r.row_id not in written or place < written[r.row_id]
        written[r.row_id] = place
    assert flow.read_alerts(spark, alerts).count() == len(written)
    rows = pipeline.approved(pipeline.ecs_rows(raw.distinct()), log, ["topic_partition", "topic_offset"])
    expected = {r.row_id for r in rows.filter(F.col("approved_exec") == F.lit(False)).select("row_id").collect()}
    assert {r.row_id for r in flow.read_alerts(spark, alerts).collect()} == expected


def test_allowlist_stream_orders_by_offset(spark, sf_small, tmp_path):
    log = read_allowlist_log(spark, sf_small)
    late_first = log.filter(F.col("log_offset") >= log.agg(F.percentile_approx("log_offset", 0.5)).first()[0])
    early_later = log.subtract(late_first)
    watched, state, quarantine, ck = (str(tmp_path / n) for n in ("in", "state", "quarantine", "ck"))
    _deliver(_stage(late_first, str(tmp_path), "late", 1), watched)
    for q in monitor.allowlist_state_stream(stream_folder(spark, watched, "allowlist_log"), state, quarantine, ck):
        run_to_end(q)
    _deliver(_stage(early_later, str(tmp_path), "early", 1), watched)
    for q in monitor.allowlist_state_stream(stream_folder(spark, watched, "allowlist_log"), state, quarantine, ck):
        run_to_end(q)
    got = {tuple(r) for r in monitor.read_allowlist_state(spark, state).collect()}
    assert got == {tuple(r) for r in allowlist.fold(log).select(*allowlist.LOG_COLUMNS).collect()}
    assert spark.read.parquet(quarantine).count() == allowlist.quarantine(log).count()


def test_hop_counts_hourly_count_each_record_once(spark, raw, tmp_path):
    files = _stage(raw, str(tmp_path), "raw", 4)
    watched, counts, ck = (str(tmp_path / n) for n in ("in", "counts", "ck"))
    _deliver(files[:2], watched)
    run_to_end(monitor.hop_count_stream(stream_folder(spark, watched, "audit_raw", 1), "audit_raw", counts, ck))
    _deliver(files[2:] + _stage(raw, str(tmp_path), "again", 1), watched)
    run_to_end(monitor.hop_count_stream(stream_folder(spark, watched, "audit_raw", 1), "audit_raw", counts, ck))
    got = {(r.hop, r.hour_start): r.records for r in monitor.read_hop_counts(spark, counts).collect()}
    decoded = decode.decode_lines(raw.distinct()).withColumn("h", F.date_trunc("hour", "broker_ts"))
    expected = {}
    for r in decoded.select("h", decode.REASON).collect():
        for hop in ("raw", "normalized" if r[decode.REASON] is None else "rejected"):
            expected[(hop, r.h)] = expected.get((hop, r.h), 0) + 1
    assert got == expected
    for (hop, hour), n in got.items():
        if hop == "raw":
            assert n == got.get(("normalized", hour), 0) + got.get(("rejected", hour), 0)


def test_replay_replaces_only_what_it_produces(spark, sf_small, tmp_path):
    topic = read_ecs_topic(spark, sf_small)
    watched, entries, quarantine, ck = (str(tmp_path / n) for n in ("in", "entries", "quarantine", "ck"))
    _deliver(_stage(topic, str(tmp_path), "topic", 2), watched)
    run_to_end(index.sync_index(stream_folder(spark, watched, "ecs_topic"), entries, quarantine, ck))
    before = {r.row_id: r.doc for r in index.resolve_index(spark, entries).collect()}
    raw = read_audit_raw(spark, sf_small)
    as_of = raw.agg(F.max("broker_ts")).first()[0]
    run = index.replay(spark, raw, entries, F.lit(as_of), 168)
    after = {r.row_id: (r.doc, r.run) for r in index.resolve_index(spark, entries).collect()}
    replayed = {r.row_id: r.doc for r in index.replay_entries(raw, F.lit(as_of), 168, run).collect()}
    assert set(after) == set(before) | set(replayed)
    for row_id, (doc, r) in after.items():
        if row_id in replayed:
            assert (r, json.loads(doc)) == (run, json.loads(replayed[row_id]))
        else:
            assert json.loads(doc) == json.loads(before[row_id])
    index.replay(spark, raw, entries, F.lit(as_of), 168)
    twice = {r.row_id: json.loads(r.doc) for r in index.resolve_index(spark, entries).collect()}
    assert twice == {k: json.loads(d) for k, (d, _) in after.items()}
    assert normalize.DATASET == "k8s.audit"


def test_normalize_stream_reports_hop_counts(spark, raw, tmp_path):
    watched, topic, ck = str(tmp_path / "in"), str(tmp_path / "topic"), str(tmp_path / "ck")
    _deliver(_stage(raw, str(tmp_path), "raw", 1), watched)
    query = flow.normalize_stream(stream_folder(spark, watched, "audit_raw"), topic, ck)
    run_to_end(query)
    metrics = query.lastProgress["observedMetrics"]
    assert metrics["raw"]["records"] == raw.count()
    assert metrics["published"]["records"] == spark.read.parquet(topic).count()


def test_ingested_is_opt_in(spark, sf_tiny):
    rows = pipeline.ecs_rows(read_audit_raw(spark, sf_tiny))
    plain = json.loads(rows.select(normalize.serialize().alias("d")).first().d)
    extra = json.loads(rows.select(normalize.serialize(ingested=F.col("broker_ts")).alias("d")).first().d)
    assert "ingested" not in plain["event"] and extra["event"]["ingested"]
    assert {k: v for k, v in extra["event"].items() if k != "ingested"} == plain["event"]


def test_enrich_stream_with_a_large_allowlist_plan(spark, sf_small, raw, tmp_path, monkeypatch):
    from auditflow.operators import approval
    monkeypatch.setattr(approval, "BROADCAST_PAIRS_LIMIT", 0)
    watched, topic, ck = str(tmp_path / "in"), str(tmp_path / "topic"), str(tmp_path / "ck")
    _deliver(_stage(raw, str(tmp_path), "raw", 1), watched)
    live = allowlist.fold(read_allowlist_log(spark, sf_small))
    docs = flow.enriched_docs(stream_folder(spark, watched, "audit_raw"), live)
    assert "strategy=broadcast" not in docs._jdf.queryExecution().analyzed().toString()
    from auditflow.streaming.common import start
    run_to_end(start(docs.select("doc").writeStream.format("parquet").option("path", topic), ck))
    got = {json.dumps(json.loads(r.doc), sort_keys=True) for r in spark.read.parquet(topic).distinct().collect()}
    expected_docs = flow.enriched_docs(raw, live)
    expected = {json.dumps(json.loads(r.doc), sort_keys=True) for r in expected_docs.select("doc").distinct().collect()}
    assert got == expected


def test_approval_stream_sees_new_grants_and_repeats_with_an_offset_bound(spark, sf_small, raw, tmp_path):
    log = read_allowlist_log(spark, sf_small)
    cut = log.agg(F.percentile_approx("log_offset", 0.5)).first()[0]
    log_dir = str(tmp_path / "log")
    _deliver(_stage(log.filter(F.col("log_offset") <= cut), str(tmp_path), "log1", 1), log_dir)
    watched, stamps, ck = str(tmp_path / "in"), str(tmp_path / "stamps"), str(tmp_path / "ck")
    files = _stage(raw, str(tmp_path), "raw", 2)

    def read_log():
        return spark.read.parquet(log_dir)

    _deliver(files[:1], watched)
    run_to_end(flow.approval_stream(stream_folder(spark, watched, "audit_raw"), read_log, stamps, ck))
    _deliver(_stage(log.filter(F.col("log_offset") > cut), str(tmp_path), "log2", 1), log_dir)
    _deliver(files[1:], watched)
    run_to_end(flow.approval_stream(stream_folder(spark, watched, "audit_raw"), read_log, stamps, ck))
    table = flow.read_stamps(spark, stamps)
    offsets = sorted(r[0] for r in table.select("allowlist_offset").distinct().collect())
    assert len(offsets) == 2 and offsets[0] <= cut < offsets[1]
    for upto in offsets:
        part = table.filter(F.col("allowlist_offset") == upto)
        live = allowlist.fold_as_of(log, upto)
        rows = pipeline.ecs_rows(raw.distinct()).join(part.select("topic_partition", "topic_offset"),
                                                        ["topic_partition", "topic_offset"])
        expected = {(r.topic_partition, r.topic_offset): r.approved_exec
                    for r in approval_rows(rows, live).collect()}
        assert {(r.topic_partition, r.topic_offset): r.approved_exec for r in part.collect()} == expected
    again, ck2 = str(tmp_path / "again"), str(tmp_path / "ck2")
    run_to_end(flow.approval_stream(stream_folder(spark, watched, "audit_raw"), read_log, again, ck2,
                                    max_offset=offsets[0]))
    assert {r[0] for r in flow.read_stamps(spark, again).select("allowlist_offset").distinct().collect()} == {offsets[0]}


def approval_rows(rows, live):
    from auditflow.operators import approval
    return approval.stamp(rows, live, ["topic_partition", "topic_offset"])
