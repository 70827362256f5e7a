"""The batch table jobs: outputs, quarantine and reruns."""

from auditflow.plans import batch
from auditflow.sources.tables import read_allowlist_log, read_audit_raw


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ecs_table_job_rerun_and_quarantine(spark, sf_small, tmp_path):
    raw = read_audit_raw(spark, sf_small)
    table, quarantine = str(tmp_path / "table"), str(tmp_path / "quarantine")
    batch.build_ecs_table(spark, raw, table, quarantine)
    first = _rows(spark.read.parquet(table))
    batch.build_ecs_table(spark, raw, table, quarantine)
    assert _rows(spark.read.parquet(table)) == first
    assert first == _rows(batch.dedupe_row_id(spark, sf_small))
    assert _rows(spark.read.parquet(quarantine)) == _rows(batch.decode_rejects(spark, sf_small))
    winners = spark.read.parquet(table).select("topic_partition", "topic_offset")
    rejected = spark.read.parquet(quarantine).select("topic_partition", "topic_offset")
    assert winners.intersect(rejected).count() == 0


def test_approved_table_job(spark, sf_small, tmp_path):
    raw, log = read_audit_raw(spark, sf_small), read_allowlist_log(spark, sf_small)
    table, quarantine = str(tmp_path / "table"), str(tmp_path / "quarantine")
    batch.build_approved_table(spark, raw, log, table, quarantine)
    written = spark.read.parquet(table)
    assert written.count() == written.select("row_id").distinct().count()
    assert _rows(written.select("row_id", "approved_exec")) == \
        _rows(batch.exec_approval_batch(spark, sf_small).select("row_id", "approved_exec"))


def test_one_copy_per_position_keeps_every_position_once(spark, sf_small, tmp_path):
    from auditflow.operators.dedupe import one_copy_per_position
    raw = read_audit_raw(spark, sf_small)
    folder = str(tmp_path / "raw")
    raw.write.parquet(folder)
    raw.limit(700).write.mode("append").parquet(folder)
    scan = spark.read.schema(raw.schema).parquet(folder)
    expected = _rows(raw.distinct())
    for limit in (None, 0):
        kept = one_copy_per_position(scan, broadcast_limit=limit)
        assert kept.count() == len(expected)
        assert _rows(kept) == expected


def test_allowlist_state_job_quarantines_invalid_bodies(spark, sf_tiny, tmp_path):
    from auditflow.operators import allowlist
    log = read_allowlist_log(spark, sf_tiny)
    state, quarantine = str(tmp_path / "state"), str(tmp_path / "quarantine")
    batch.build_allowlist_state(log, state, quarantine)
    assert _rows(spark.read.parquet(state)) == _rows(allowlist.fold(log).select(*allowlist.LOG_COLUMNS))
    bad = spark.read.parquet(quarantine)
    assert bad.count() == allowlist.quarantine(log).count() > 0
    assert {r.reason for r in bad.collect()} == {"not_json"}
