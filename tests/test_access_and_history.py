"""Made-up cases for access drafts, object lifetimes and shifts in activity."""

import datetime
import json

import pytest

from auditflow.plans.access import grant_proposals, least_privilege_roles
from auditflow.plans.history import object_lifetimes, user_activity_shift
from auditflow.schemas import ALLOWLIST_LOG, RAW_TOPIC

START = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)


def at(hours):
    return (START + datetime.timedelta(hours=hours)).replace(tzinfo=None)


@pytest.fixture
def folder(spark, tmp_path):
    """Writes made-up audit events, given as dictionaries, and live grants."""

    def write(events, grants=()):
        rows = []
        for i, e in enumerate(events):
            ref = {"resource": "pods", "namespace": "a", "name": "web", **e.get("ref", {})}
            line = {"kind": "Event", "auditID": f"r{i:02}", "stage": "ResponseComplete", "verb": e.get("verb", "get"), "cluster": "east",
                    "stageTimestamp": at(e.get("hours", i)).isoformat() + "Z", "responseStatus": {"code": e.get("code", 200)},
                    "user": {"username": e.get("user", "bob"), "groups": e.get("groups", [])}, "objectRef": ref}
            rows.append((0, i, START, json.dumps(line)))
        spark.createDataFrame(rows + rows[:2], RAW_TOPIC).write.parquet(f"{tmp_path}/audit_raw.parquet")
        log = [(i, key, "{}", START) for i, key in enumerate(grants)]
        spark.createDataFrame(log, ALLOWLIST_LOG).write.parquet(f"{tmp_path}/allowlist_log.parquet")
        return str(tmp_path)

    return write


def test_grants_go_to_the_smallest_group(spark, folder):
    run = {"ref": {"subresource": "exec"}}
    path = folder([
        {**run, "groups": ["system:authenticated", "devs", "ops"]},
        {**run, "groups": ["ops", "devs", None, "ops"], "user": "eve"},
        {"groups": ["devs"], "user": "ann"},  # a third member, though not by an exec
        {**run, "groups": ["system:authenticated"], "user": "guest"},
        {**run, "groups": ["admins", "ops"], "user": "root"},  # approved
        {**run, "groups": ["qa"], "code": 403},
        {**run, "groups": ["b", "a"], "user": "tie"},
    ], grants=["east:admins"])
    got = {r.grant_key: (r.exec_rows, r.users, r.members) for r in grant_proposals(spark, path).collect()}
    # Of groups with as many members, the first by name.
    assert got == {"east:devs": (2, 2, 3), None: (1, 1, None), "east:a": (1, 1, 1)}


def test_resources_with_the_same_verbs_share_a_rule(spark, folder):
    path = folder([
        {}, {"verb": "list"}, {"ref": {"resource": "nodes"}}, {"ref": {"resource": "nodes"}, "verb": "list", "code": 404},
        {"ref": {"subresource": "log"}}, {"verb": "delete", "code": 403},
        {"ref": {"resource": "deployments", "apiGroup": "apps"}}, {"ref": {"resource": "secrets", "apiGroup": 7}},
    ])
    got = {(r.api_group, *r.verbs): (r.resources, r.last_used) for r in least_privilege_roles(spark, path).collect()}
    assert {k: v[0] for k, v in got.items()} == {("", "get", "list"): ["nodes", "pods"], ("", "get"): ["pods/log", "secrets"], ("apps", "get"): ["deployments"]}
    assert got["", "get", "list"][1] == at(3)


def test_lifetimes(spark, folder):
    path = folder([
        {"verb": "patch"}, {"verb": "delete", "user": "eve"}, {"verb": "delete"},  # the last one finds nothing to delete
        {"verb": "create"}, {"verb": "update"}, {"verb": "update", "user": "ann", "hours": 30}, {"verb": "create", "hours": 60},
        {"verb": "create", "ref": {"namespace": None}}, {"verb": "update", "ref": {"namespace": None}, "code": 409},
    ])
    got = {r.first_row_id[:3]: (r.created_time, r.changes, r.changed_by, r.deleted_by) for r in object_lifetimes(spark, path).collect()}
    assert got == {"r00": (None, 1, "bob", "eve"), "r02": (None, 0, None, "bob"), "r03": (at(3), 2, "ann", None),
                   "r06": (at(60), 0, None, None), "r07": (at(7), 0, None, None)}


def test_shift_of_activity(spark, folder):
    path = folder([
        {"hours": 1}, {"hours": 2}, {"hours": 3, "verb": "list"}, {"hours": 4, "verb": "list"},
        {"hours": 25}, {"hours": 26, "verb": "list"},  # as before
        {"hours": 49}, {"hours": 50, "verb": "delete"}, {"hours": 51, "verb": "delete"}, {"hours": 52, "verb": "create"},
        {"hours": 49, "user": "new"},
    ])
    got = {(r.user_name, r.day.day): tuple(r)[2:] for r in user_activity_shift(spark, path).collect()}
    assert got == {("bob", 2): (4, 0, 2, None), ("bob", 3): (2, 4, 0, 0.0), ("bob", 4): (4, 6, 2, 0.75), ("new", 4): (1, 0, 1, None)}
