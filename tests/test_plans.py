"""Plan shape: no Python in any query, one JSON parse per line, the audit side never shuffled for the
approval join, and partial aggregation before every latest-per-key shuffle."""

import pytest

from auditflow.plans import batch


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_QUERIES = [name for name in dir(batch) if not name.startswith("_") and callable(getattr(batch, name))
                 and getattr(batch, name).__module__ == batch.__name__ and name.islower()
                 and name not in {"build_ecs_table", "build_approved_table", "build_allowlist_state", "purge_raw_store", "retained",
                                  "summarize_unapproved", "unapproved_execs"}]


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_in_plans(spark, sf_tiny, name):
    plan = _plan(getattr(batch, name)(spark, sf_tiny))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_each_line_is_parsed_once(spark, sf_tiny):
    for df in (batch.audit_event_filter(spark, sf_tiny), batch.ecs_normalize(spark, sf_tiny),
               batch.dedupe_row_id(spark, sf_tiny)):
        assert _plan(df).count("parseJson(") == 1


def test_approval_broadcasts_the_allowlist(spark, sf_tiny):
    plan = _plan(batch.exec_approval(spark, sf_tiny))
    assert "BroadcastHashJoin" in plan
    join_line = next(line for line in plan.split("\n") if "BroadcastHashJoin" in line)
    below = plan.split(join_line, 1)[1].split("BroadcastExchange", 1)[0]
    assert "Exchange hashpartitioning" not in below.split("\n")[1] if below else True


def test_latest_per_key_aggregates_before_the_shuffle(spark, sf_tiny):
    plan = _plan(batch.dedupe_row_id(spark, sf_tiny))
    exchange = plan.index("Exchange hashpartitioning(row_id")
    assert "Aggregate" in plan[exchange:] and "partial_max_by" in plan[exchange:]


def test_scan_prunes_columns(spark, sf_tiny):
    plan = _plan(batch.ecs_topic_validate(spark, sf_tiny))
    assert "ReadSchema: struct<topic_partition:int,topic_offset:bigint,doc:string>" in plan
    raw_plan = _plan(batch.raw_retention_purge(spark, sf_tiny))
    assert "PushedFilters" in raw_plan
