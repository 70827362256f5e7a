"""Activity after unapproved execs against a plain search through all rows, on tables and on made-up cases."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from auditflow.functions.fields import event_time
from auditflow.plans import batch
from auditflow.plans.followup import exec_followup_activity
from auditflow.schemas import ALLOWLIST_LOG, RAW_TOPIC

DAY = datetime.timedelta(hours=24)


def expected(spark, folder):
    table = [r for r in batch.dedupe_row_id(spark, folder).withColumn("t", event_time(F.col("stage_timestamp_raw"))).collect()]
    groups = {}
    for r in table:
        if None not in (r.event_id, r.t, r.user_name, r.cluster_name):
            groups.setdefault((r.user_name, r.cluster_name), []).append(r)
    out = []
    for e in batch.unapproved_exec_hunt(spark, folder).withColumn("t", event_time(F.col("stage_timestamp_raw"))).collect():
        after = [r for r in groups.get((e.user_name, e.cluster_name), []) if e.t and e.t < r.t <= e.t + DAY and r.event_id != e.event_id]
        out.append((e.row_id, e.t, e.user_name, e.cluster_name, len({r.event_id for r in after}),
                    len({r.event_id for r in after if r.subresource == "exec"}), len({r.event_id for r in after if r.resource_type == "secrets"}),
                    len({r.namespace for r in after} - {None})))
    return sorted(out, key=str)


def found(spark, folder):
    return sorted((tuple(r) for r in exec_followup_activity(spark, folder).collect()), key=str)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_equals_plain_search(spark, data_root, name):
    got = found(spark, f"{data_root}/{name}")
    assert got == expected(spark, f"{data_root}/{name}") and any(r[4] > 1 for r in got)


def test_edges_of_the_day_and_the_own_request(spark, tmp_path):
    def row(offset, name, stage, hours, namespace, sub="exec", resource="pods", user="bob"):
        time = (datetime.datetime(2026, 3, 2) + datetime.timedelta(hours=hours)).isoformat() + "Z"
        line = {"kind": "Event", "auditID": name, "stage": stage, "stageTimestamp": time, "verb": "get", "cluster": "east",
                "user": {"username": user}, "objectRef": {"subresource": sub, "namespace": namespace, "resource": resource}}
        return 0, offset, datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc), json.dumps(line)

    raw = [row(0, "x", "s", 0, "a"), row(1, "x", "e", 1, "own"), row(2, "y", "s", 0, "a", ""), row(3, "y", "e", 24, "b", ""),
           row(4, "z", "s", 24.001, "c"), row(5, "long", "s", -1, "d", "", "secrets"), row(6, "long", "e", 30, "d", "", "secrets"),
           row(7, "k", "s", 2, "own", "", "secrets"), row(8, "k", "e", 3, "own", "", "secrets"), row(9, "w", "s", 5, "f", user="eve")]
    spark.createDataFrame(raw + raw[:3], RAW_TOPIC).write.parquet(f"{tmp_path}/audit_raw.parquet")
    spark.createDataFrame([], ALLOWLIST_LOG).write.parquet(f"{tmp_path}/allowlist_log.parquet")
    got = found(spark, str(tmp_path))
    assert got == expected(spark, str(tmp_path))
    assert {r[0]: r[4:] for r in got}["x:s"] == (2, 0, 1, 2)
