"""Shipping log files: exact line numbers over the splits of a file, and stops in between. The lines are made up."""

import os

import pytest

from auditflow.streaming import landing
from auditflow.streaming.common import run_to_end


@pytest.fixture
def small_splits(spark):
    names = {"spark.sql.files.maxPartitionBytes": "2000", "spark.sql.files.openCostInBytes": "10"}
    before = {k: spark.conf.get(k) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def put(folder, name, text):
    with open(os.path.join(folder, name + ".part"), "w", encoding="utf-8", newline="") as f:
        f.write(text)
    os.rename(os.path.join(folder, name + ".part"), os.path.join(folder, name))


def test_lines_are_numbered_over_splits(spark, small_splits, tmp_path, monkeypatch):
    logs, table, ck = (str(tmp_path / x) for x in ("logs", "store", "ck"))
    os.mkdir(logs)
    files = {"0-a.log": [f"line {i} " + "é" * (i % 70) for i in range(700)], "1-b.log": ["", "x\ry", "", " "], "2-c.log": [],
             "3-d.log": ['{"stageTimestamp":"2026-03-02T00:00:00.5Z"}', "y" * 9000, "", "end"]}
    for name, lines in list(files.items())[:3]:
        put(logs, name, "".join(x + "\n" for x in lines))
    run_to_end(landing.ship_log_files(spark, logs, table, ck))
    put(logs, "3-d.log", "\n".join(files["3-d.log"]))  # the last line has no newline
    with monkeypatch.context() as patch:
        patch.setattr(landing, "commit_batch", lambda *_: 1 / 0)
        with pytest.raises(Exception, match="division"):
            run_to_end(landing.ship_log_files(spark, logs, table, ck))
    run_to_end(landing.ship_log_files(spark, logs, table, ck))
    assert spark.read.parquet(table).count() > landing.read_shipped(spark, table).count()
    found = landing.read_shipped(spark, table)
    assert sorted((r.source_file, r.line_number, r.line) for r in found.collect()) == sorted(
        (name, i + 1, x) for name, lines in files.items() for i, x in enumerate(lines))
    assert [str(r.event_date) for r in found.filter("event_time is not null").collect()] == ["2026-03-02"]
