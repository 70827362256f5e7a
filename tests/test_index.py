"""The search index over its life: consuming, replays, compaction, and stops in between. All records are made up."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from auditflow.schemas import ECS_TOPIC, RAW_TOPIC
from auditflow.sources.tables import stream_folder
from auditflow.streaming import index
from auditflow.streaming.common import run_to_end


def at(minute):
    return datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc) + datetime.timedelta(minutes=minute)


def raw_line(name, agent="new"):
    return json.dumps({"kind": "Event", "auditID": name, "stage": "Panic", "userAgent": agent, "stageTimestamp": "2026-03-02T00:00:00Z"})


class Life:
    """One index with its topic, and a consumer that can be stopped and go on."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.path, self.offset = spark, folder, f"{folder}/index", 0

    def send(self, minute, *names, note="live", partition=0):
        rows = []
        for name in names:
            rows.append((partition, self.offset, at(minute), json.dumps({"k8s": {"audit": {"row_id": f"{name}:Panic"}}, "note": note})))
            self.offset += 1
        self.spark.createDataFrame(rows, ECS_TOPIC).write.mode("append").parquet(f"{self.folder}/topic")

    def consume(self, checkpoint="checkpoint"):
        run_to_end(index.sync_index(stream_folder(self.spark, f"{self.folder}/topic", "ecs_topic"), self.path, f"{self.folder}/bad", f"{self.folder}/{checkpoint}"))

    def replay(self, *names, agent="replayed"):
        raw = self.spark.createDataFrame([(0, i, at(500), raw_line(x, agent)) for i, x in enumerate(names)], RAW_TOPIC)
        return index.replay(self.spark, raw, self.path, F.lit(at(500)), 168)

    def compact(self):
        index.compact_index(self.spark, self.path, f"{self.path}x")
        self.path += "x"

    def read(self):
        docs = [(r.row_id.removesuffix(":Panic"), json.loads(r.doc)) for r in index.resolve_index(self.spark, self.path).collect()]
        assert len(docs) == len(dict(docs))
        return {k: d.get("note") or d["user_agent"]["original"] for k, d in docs}


@pytest.fixture
def life(spark, tmp_path):
    return Life(spark, str(tmp_path))


@pytest.mark.parametrize("compact", [False, True])
def test_newer_documents_win_after_a_replay_and_compaction(life, compact):
    life.send(10, "a", "b", "c")
    life.consume()
    life.replay("a", "b", "d")
    if compact:
        life.compact()
    assert life.read() == {"a": "replayed", "b": "replayed", "c": "live", "d": "replayed"}
    life.send(5, "a", "e", note="newer")  # an earlier time than the replayed records, but a later step
    life.consume()
    assert life.read() == {"a": "newer", "b": "replayed", "c": "live", "d": "replayed", "e": "newer"}
    if compact:
        life.compact()
    life.consume("lost")  # without its checkpoint, the consumer reads everything again
    assert life.read() == {"a": "newer", "b": "replayed", "c": "live", "d": "replayed", "e": "newer"}


def test_stopped_replay_changes_nothing_and_can_start_again(life, monkeypatch):
    life.send(10, "a", "b")
    life.consume()
    with monkeypatch.context() as patch:
        patch.setattr(index, "_commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            life.replay("a")
    assert life.read() == {"a": "live", "b": "live"}
    life.send(20, "b", note="newer")
    life.consume()
    life.replay("a")
    assert life.read() == {"a": "replayed", "b": "newer"}


def test_empty_and_repeated_replays_leave_the_consumer_working(life):
    assert life.read() == {}
    life.replay()
    life.send(10, "a", "b")
    life.consume()
    life.replay()
    life.send(20, "b", note="newer", partition=1)
    life.consume()
    runs = [life.replay("a", agent="once"), life.replay("a", agent="twice")]
    assert runs == [5, 7]
    life.send(1, "c", partition=2)
    life.consume()
    assert life.read() == {"a": "twice", "b": "newer", "c": "live"}


def test_stopped_compaction_can_start_again(life, monkeypatch):
    life.send(10, "a", "a", "b")
    life.consume()
    with monkeypatch.context() as patch:
        patch.setattr(index, "_commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            life.compact()
    life.compact()
    assert life.read() == {"a": "live", "b": "live"}
    assert life.spark.read.parquet(f"{life.path}/entries/*").count() == 2 * 2  # the stopped write is there, and isn't read
    with pytest.raises(ValueError):
        index.compact_index(life.spark, life.path, life.path)
    life.compact()
    assert life.spark.read.parquet(f"{life.path}/entries/*").count() == 2


def test_compacted_entries_are_not_shuffled(life):
    life.send(10, "a", "b")
    life.consume()
    life.compact()
    assert "Exchange" not in index.resolve_index(life.spark, life.path)._jdf.queryExecution().executedPlan().toString()


def test_documents_are_not_held_in_memory(life, monkeypatch):
    held, commit = [], index._commit
    monkeypatch.setattr(index, "_commit", lambda spark, *rest: (held.append(len(spark.sparkContext._jsc.getPersistentRDDs())), commit(spark, *rest)))
    before = len(life.spark.sparkContext._jsc.getPersistentRDDs())
    life.send(10, "a", "b")
    life.spark.createDataFrame([(0, 9, at(11), "[]")], ECS_TOPIC).write.mode("append").parquet(f"{life.folder}/topic")
    life.consume()
    assert held == [before]
    assert life.read() == {"a": "live", "b": "live"}
    assert [(r.topic_offset, r.doc, r.reason) for r in life.spark.read.parquet(f"{life.folder}/bad").collect()] == [(9, "[]", "not_object")]
