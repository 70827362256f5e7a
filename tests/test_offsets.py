"""Offset ranges: each record enters a table once, and the state stays small. The offsets are made up."""

import random

import pytest

from auditflow.streaming import offsets


def batch(spark, positions):
    return spark.createDataFrame([(p, o, "x") for p, o in positions], "topic_partition int, topic_offset bigint, line string")


def held(spark, path):
    return sorted((r.topic_partition, r.first, r.last) for r in offsets.held_ranges(spark, path).collect())


@pytest.mark.parametrize("bits", [3, 20])
def test_ranges_hold_exactly_what_was_committed(spark, tmp_path, monkeypatch, bits):
    monkeypatch.setattr(offsets, "BLOCK_BITS", bits)
    rnd, path, seen = random.Random(bits), str(tmp_path / "held"), set()
    for i in range(4):
        own = [(rnd.randrange(2), rnd.randrange(30)) for _ in range(12)]
        rows = batch(spark, own)
        assert sorted({(r[0], r[1]) for r in offsets.unseen(rows, path).collect()}) == sorted(set(own) - seen)
        offsets.commit(rows, path, f"a{i}")
        seen |= set(own)
        ranges = held(spark, path)
        assert sorted((p, o) for p, a, b in ranges for o in range(a, b + 1)) == sorted(seen)
    assert offsets.attempts(spark, path) == ["a0", "a1", "a2", "a3"]


def test_state_grows_with_gaps_only(spark, tmp_path):
    path = str(tmp_path / "held")
    assert offsets.held_ranges(spark, path).count() == 0 and offsets.attempts(spark, path) == []
    offsets.commit(batch(spark, [(0, o) for o in range(0, 2000, 2)]), path, "even")
    assert len(held(spark, path)) == 1000
    offsets.commit(batch(spark, [(0, o) for o in range(1, 2000, 2)]), path, "odd")
    assert held(spark, path) == [(0, 0, 1999)]


def test_offsets_are_merged_by_many_tasks(spark, tmp_path):
    """One task writes the ranges, but it reads only them, not every offset."""
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.sparkContext.setJobGroup("merging", "")
    try:
        path = str(tmp_path / "held")
        offsets.commit(spark.range(-100, 3000, 1, 4).selectExpr("cast(id % 5 as int) topic_partition", "id topic_offset"), path, "a")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    tracker = spark.sparkContext.statusTracker()
    tasks = [tracker.getStageInfo(s).numTasks for j in tracker.getJobIdsForGroup("merging") for s in tracker.getJobInfo(j).stageIds]
    assert sorted(tasks)[:2] == [1, 4], tasks
