"""The rules of the queries on a few hand-made records with literal results. All records are made up."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from auditflow.functions.fields import event_outcome, event_time
from auditflow.functions.jsontext import is_strict_json
from auditflow.operators import approval
from auditflow.operators.documents import unwrapped
from auditflow.plans import activity, batch
from auditflow.schemas import ALLOWLIST_LOG, ECS_TOPIC, RAW_TOPIC
from auditflow.session import checkpoint_root
from auditflow.sources.tables import accept_repeated_members, stream_folder, stream_table
from auditflow.streaming import flow, index, job
from auditflow.streaming.common import run_to_end

START = datetime(2026, 3, 2, 10)


def at(minutes):
    return START + timedelta(minutes=minutes)


def line(audit_id, stage, minute, user="ann", code=101, command="ls", sub="exec", **more):
    stamp = at(minute).strftime("%Y-%m-%dT%H:%M:%S.123456Z")
    event = {"kind": "Event", "auditID": audit_id, "stage": stage, "verb": "create", "user": {"username": user, "groups": ["ops"]},
             "requestURI": f"/x?command={command}", "objectRef": {"resource": "pods", "namespace": "n", "name": "p", "subresource": sub},
             "responseStatus": {"code": code}, "requestReceivedTimestamp": at(0).strftime("%Y-%m-%dT%H:%M:%SZ"),
             "stageTimestamp": stamp, "cluster": "east"}
    return json.dumps(event | more)


RAW = [
    (0, 0, at(1), line("a", "ResponseStarted", 1)),
    (0, 1, at(9), line("a", "ResponseComplete", 9)),
    (1, 0, at(12), line("a", "ResponseComplete", 9)),  # the same event, delivered again
    (0, 2, at(20), line("b", "ResponseComplete", 20, user="bob", code=403, command="id")),
    (0, 3, at(21), line("c", "ResponseComplete", 21, sub="log", code=200)),
    (0, 4, at(1) - timedelta(days=8), "old"),
]
LOG = [(1, "east:ops", "{}", at(5)), (2, "east:ops", None, at(15)), (3, "east:idle", "{}", at(2))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(RAW, RAW_TOPIC).repartition(3).write.parquet(f"{out}/audit_raw.parquet")
    spark.createDataFrame(LOG, ALLOWLIST_LOG).write.parquet(f"{out}/allowlist_log.parquet")
    docs = [(0, 0, at(2), json.dumps({"k8s": {"audit": {"row_id": "a:ResponseStarted"}}}))]
    spark.createDataFrame(docs, ECS_TOPIC).write.parquet(f"{out}/ecs_topic.parquet")
    return out


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_exec_queries(spark, folder):
    assert rows(batch.denied_exec_attempts(spark, folder), "row_id", "user_name", "status_code") == [("b:ResponseComplete", "bob", 403)]
    counts = batch.exec_command_counts(spark, folder).select(F.concat_ws(" ", "exec_command").alias("c"), "exec_rows", "requests", "users")
    assert rows(counts, "*") == [("id", 1, 1, 1), ("ls", 2, 1, 1)]
    assert rows(batch.user_exec_profile(spark, folder), "*") == [("ann", 2, 1, 1, 0, 2), ("bob", 1, 1, 1, 1, 1)]


def test_request_and_delivery_queries(spark, folder):
    pairs = batch.request_stage_pairs(spark, folder).filter("event_id = 'a'").first()
    assert (pairs.stages, pairs.rows, pairs.duration_us) == (["ResponseComplete", "ResponseStarted"], 2, 540_123_456)
    assert rows(batch.redelivery_report(spark, folder), "row_id", "deliveries", "distinct_lines", "partitions") == [("a:ResponseComplete", 2, 1, 2)]
    assert batch.millisecond_collisions(spark, folder).count() == 0


def test_grant_queries(spark, folder):
    assert rows(batch.unused_grants(spark, folder), "grant_key") == [("east:idle",)]
    assert rows(batch.approval_drift(spark, folder), "row_id", "approved_then", "approved_now") == [("a:ResponseComplete", True, False)]


def test_retention_keeps_seven_days(spark, folder):
    assert rows(batch.raw_retention_purge(spark, folder), "topic_partition", "topic_offset") == [(0, 0), (0, 1), (0, 2), (0, 3), (1, 0)]


def test_purge_deletes_expired_dates_and_part_of_the_last(spark):
    raw = spark.createDataFrame([(0, i, t, str(i)) for i, t in enumerate(
        [None, at(-3000), at(-31), at(-30), at(0), at(5000)])], RAW_TOPIC)
    store = batch.purge_raw_store(raw, F.lit(at(30)), hours=1)
    assert rows(store, "topic_offset") == [(3,), (4,), (5,)]
    assert {str(r[0]) for r in store.select("landing_date").distinct().collect()} == {"2026-03-02", "2026-03-05"}
    assert batch.purge_raw_store(raw.limit(0), F.lit(None).cast("timestamp")).count() == 0


def test_activity_queries(spark, tmp_path):
    events = [("x", 0, 403, "east"), ("same", 0, 101, "east"), ("z2", 30, 101, "east"), ("z1", 30, 200, "east"), ("w", 31, 403, "east"),
              ("day", 31 + 1440, 101, "east"), ("late", 1472, 403, "east"), ("west", 5, 101, "west")]
    raw = [(0, i, at(minute), line(name, "s", minute, user="bob", code=code, cluster=cluster)) for i, (name, minute, code, cluster) in enumerate(events)]
    spark.createDataFrame(raw + raw[:2], RAW_TOPIC).write.parquet(f"{tmp_path}/audit_raw.parquet")
    data = str(tmp_path)
    assert rows(activity.exec_denied_then_allowed(spark, data), "row_id", "allowed_row_id") == [("w:s", "day:s"), ("x:s", "z1:s")]
    minute = 60_000_000
    gaps = activity.audit_silence_gaps(spark, data).select("cluster_name", "gap_us", F.col("gap_end").isNull())
    assert rows(gaps, "*") == [("east", 30 * minute, False), ("east", 1440 * minute, False), ("west", 1467 * minute, True)]
    noise = activity.audit_noise_report(spark, data).first()
    assert (noise.records, noise.bytes, noise.share, noise.covered_share) == (8, sum(len(r[3]) for r in raw), 1, 1)


def test_streams_read_tables_of_part_files_and_single_files(spark, folder, sf_tiny):
    for data, name in ((folder, "audit_raw"), (sf_tiny, "audit_raw")):
        query = stream_table(spark, data, name).writeStream.format("memory").queryName("seen").trigger(availableNow=True).start()
        query.awaitTermination()
        assert spark.table("seen").count() == spark.read.parquet(f"{data}/{name}.parquet").count() > 0


def test_greatest_offset_decides_approval_when_times_are_out_of_order(spark):
    log = spark.createDataFrame([(1, "east:ops", "{}", at(10)), (2, "east:ops", None, at(5))], ALLOWLIST_LOG)
    stamps = [(f"r{m}", at(m).strftime("%Y-%m-%dT%H:%M:%SZ"), "east", "ann", ["ops"]) for m in (7, 20)]
    execs = spark.createDataFrame(stamps, "row_id string, stage_timestamp_raw string, cluster_name string, user_name string, user_roles array<string>")
    assert rows(approval.stamp_as_of(execs, log), "row_id", "approved_exec") == [("r20", False), ("r7", False)]


def test_reading_the_topic_again_keeps_a_replay(spark, folder, tmp_path):
    def record(offset, minute, note):
        return 0, offset, at(minute), json.dumps({"k8s": {"audit": {"row_id": "a:ResponseStarted"}}, "note": note})

    topic, entries = str(tmp_path / "topic"), str(tmp_path / "entries")
    spark.createDataFrame([record(0, 50, "before")], ECS_TOPIC).write.parquet(topic)

    def sync(name):
        run_to_end(index.sync_index(stream_folder(spark, topic, "ecs_topic"), entries, str(tmp_path / "bad"), str(tmp_path / name)))
        return {r.row_id: json.loads(r.doc).get("note", "replayed") for r in index.resolve_index(spark, entries).collect()}

    assert sync("first") == {"a:ResponseStarted": "before"}
    index.replay(spark, spark.createDataFrame(RAW, RAW_TOPIC), entries, F.lit(at(30)), 168)
    assert sync("fresh")["a:ResponseStarted"] == "replayed"
    spark.createDataFrame([record(1, 60, "after")], ECS_TOPIC).write.mode("append").parquet(topic)
    assert sync("fresh")["a:ResponseStarted"] == "after"


def test_an_alert_has_the_values_of_its_earliest_delivery(spark, tmp_path):
    raw, alerts = str(tmp_path / "raw"), str(tmp_path / "alerts")
    log = spark.createDataFrame([], ALLOWLIST_LOG)
    for minute, user in ((30, "late"), (10, "early"), (20, "middle")):
        spark.createDataFrame([(0, minute, at(minute), line("a", "ResponseStarted", 1, user=user))], RAW_TOPIC).write.mode("append").parquet(raw)
        run_to_end(flow.alert_stream(stream_folder(spark, raw, "audit_raw"), log, alerts, str(tmp_path / "ck")))
    assert rows(flow.read_alerts(spark, alerts), "row_id", "user_name") == [("a:ResponseStarted", "early")]


def test_repeated_member_names_are_json_and_the_last_counts(spark):
    accept_repeated_members(spark)
    df = spark.createDataFrame([('{"a":1,"a":2}',)], "t string")
    assert df.select(is_strict_json(F.col("t")), F.try_variant_get(F.parse_json("t"), "$.a", "int")).first()[:] == (True, 2)


def test_date_time_forms(spark):
    texts = {"2026-03-02t10:00:00z": at(0), "2026-03-02T10:00:00.1234567Z": at(0).replace(microsecond=123456),
             "2026-03-03T09:30:00+23:30": at(0), "2026-03-01T15:00:00-19:00": at(0), "2026-03-02 10:00:00Z": None,
             "2026-03-02T10:00:00": None, "2026-13-02T10:00:00Z": None, "": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.x for r in df.select("t", event_time(F.col("t")).alias("x")).collect()} == texts


def test_outcomes(spark):
    df = spark.createDataFrame([(None,), (101,), (399,), (400,)], "c int")
    assert [r[0] for r in df.select(event_outcome(F.col("c"))).collect()] == ["unknown", "success", "success", "failure"]


def test_envelopes(spark):
    texts = [('{"date":1,"topic":"t","error":null,"key":null,"offset":5,"a":0,"payload":{"a":{"date":2},"b":null}}', {"offset": 5, "a": {"date": 2}, "b": None}),
             ('{"a":{"key":1}}', {"a": {"key": 1}}), ('{"payload":7,"key":1}', {"payload": 7})]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    assert [json.loads(r[0]) for r in df.select(unwrapped(F.col("t"))).collect()] == [x for _, x in texts]


def test_job_command(spark, folder, tmp_path):
    unnamed = str(tmp_path / "raw")
    spark.createDataFrame([(0, 0, at(6), line("a", "ResponseStarted", 6, cluster=None))], RAW_TOPIC).write.parquet(unnamed)
    for i, (options, name) in enumerate((([], None), (["--default-cluster", "east"], "east"))):
        out = str(tmp_path / f"out{i}")
        run_to_end(job.start_job(spark, [unnamed, f"{folder}/allowlist_log.parquet", out, f"{out}-ck", "--once", *options]))
        assert [json.loads(r.doc)["orchestrator"]["cluster"]["name"] for r in spark.read.parquet(out).collect()] == [name]
    assert job.kafka_topic("kafka://a:1,b:2/audit") == ("a:1,b:2", "audit") and job.kafka_topic("/data/x") is None


def test_a_cluster_needs_a_shared_checkpoint_folder():
    class Absent:
        def isDefined(self):
            return False

    class Session:  # stands for a session on a cluster without the setting
        conf = type("Conf", (), {"get": lambda self, key, default: default})()
        master = "spark://host:7077"
        sparkContext = property(lambda self: self)
        _jsc = property(lambda self: self)
        sc = lambda self: self
        getCheckpointDir = lambda self: Absent()

    with pytest.raises(ValueError):
        checkpoint_root(Session())
