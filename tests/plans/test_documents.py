"""Tests for document administration. All users and organisations are fictional."""

import hashlib
import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from opsflow.plans.documents import (
    audit,
    cloning,
    exports,
    removal,
    retention,
    state,
    users,
)
from opsflow.sinks.store import Store
from opsflow.sources.documents import ROOT
from tests.support import documents, collect_sorted_rows


def stored(spark, output: str) -> dict[str, str | None]:
    rows = collect_sorted_rows(
        state.read_state(spark, output), "document_name", "document_data"
    )
    assert len(dict(rows)) == len(rows)
    return {name.removeprefix(ROOT): data for name, data in rows}


def test_cloning_merges_profile_and_rewrites_child_documents(spark, output):
    export = {
        "users/d": {
            "platform": "android",
            "iv": None,
            "fcmTokens": ["x"],
            "fullName": "Donor",
        },
        "users/t": {
            "fullName": "Target",
            "appVersion": "1",
            "employeePin": "own",
            "rate": 1.5,
        },
        "users/u": {},
        "users/d/history/wf.d.step": {"label": "L", "id": "old", "context": 1},
        "users/d/history/wf.a.step": {"label": "loses the collision"},
        "users/d/actions/wf.step": {},
        "users/d/actions/cut.d.1": "{",
        "users/t/history/wf.t.step": {"label": "replaced"},
        "cloneRequests/t": {"donorId": "d"},
        "cloneRequests/u": {"donorId": "gone"},
        "cloneRequests/gone": {"donorId": "d"},
    }
    result = cloning.clone_profiles(documents(spark, export), output)
    assert collect_sorted_rows(result.skipped) == [
        ("gone", "d", "target"),
        ("u", "gone", "donor"),
    ]
    cloned_children = collect_sorted_rows(
        result.children, "new_id", "workflow_instance_id", "replaced"
    )
    assert cloned_children == [("wf.step", "", False), ("wf.t.step", "wf.t", True)]

    stored_documents = stored(spark, output)
    assert stored_documents.keys() == {*export, "users/t/actions/wf.step"}
    assert json.loads(stored_documents["users/t"]) == {
        **dict.fromkeys(cloning.DEVICE_FIELDS),
        **{
            "fullName": "Target",
            "rate": 1.5,
            "platform": "android",
            "fcmTokens": ["x"],
        },
        **{"iv": None, "hasPin": "", "employeePin": "", "id": "t", "deviceName": "t"},
    }
    child = json.loads(stored_documents["users/t/history/wf.t.step"])
    employee = child.pop("context")["employee"]
    assert child == {"label": "L", "id": "wf.t.step", "workflowInstanceId": "wf.t"}
    assert len(employee) == 30
    assert {
        "id": "t",
        "fullName": "Target",
        "employeePin": None,
    }.items() <= employee.items()


def test_employee_snapshot_has_all_fields_and_null_pin(spark):
    copied_fields = """appVersion companyName debug deviceModel deviceName email employeeId firstName
                  fullName hasPin inviteCode iv jobTitle language lastName location manager
                  managerId mobilePhone orgId passwordAdmin role team""".split()
    user_values = {name: f"own {name}" for name in copied_fields} | {
        "debug": True,
        "team": {"n": [1]},
    }
    fixed_values = {
        "deactivatedAt": "",
        "employeePin": None,
        "mdm": False,
        "platform": "ios",
    }
    fixed_values |= {"startDate": "2020-08-04", "timeZone": ""}
    full_profile = user_values | dict.fromkeys(
        [*fixed_values, "id", "unlisted"], "overruled"
    )
    export_df = documents(
        spark, {"users/a": full_profile, "users/b": {}, "users/c": "{"}
    )
    snapshots_df = cloning.with_context(export_df, "document_id")
    context_a, context_b, context_c = (
        context
        for _, context in collect_sorted_rows(snapshots_df, "document_id", "context")
    )
    assert (
        json.loads(context_a)
        == {"employee": {"id": "a", **user_values, **fixed_values}}
        and context_c is None
    )
    assert json.loads(context_b) == {
        "employee": {"id": "b", **dict.fromkeys(user_values), **fixed_values}
    }


def test_retention_purges_removed_and_replaced_content_from_all_files(
    spark, output, monkeypatch
):
    export = {
        "orgs/o": {"name": "GONE school"},
        "users/purged": {"orgId": "o", "lastName": "GONE"},
        "users/deleted": {"orgId": "p", "lastName": "GONE"},
        "users/replaced": "GONE",
        "users/rewritten": "same",
        "users/null": None,
        "pendingWrites/1": {"path": "users/replaced", "body": "new"},
        "pendingWrites/2": {"path": "users/rewritten", "body": "same"},
        "pendingWrites/3": {"body": "GONE"},
        "purgeRequests/1": {"orgId": "o"},
        "deleteRequests/1": {"orgId": "p", "values": ["deleted"]},
    }

    def raise_interrupt(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(Store, "expire", raise_interrupt)
        retention.apply_requests(documents(spark, export), output)
    latest_state = stored(spark, output)
    expiry = retention.expire_states(spark, output)
    assert stored(spark, output) == latest_state and expiry.folders_left == []
    file_contents = [
        pq.ParquetFile(path).read().to_pylist()
        for path in Path(output).rglob("*.parquet")
    ]
    assert "GONE" not in str(file_contents)

    audit_rows = collect_sorted_rows(
        expiry.audit({"consumed": 0, "purged": 1, "deleted": 2})
    )
    assert audit_rows[-1][3] == hashlib.sha256(b"same").hexdigest()
    assert [(row[0].removeprefix(ROOT), *row[1:3], *row[4:]) for row in audit_rows] == [
        ("deleteRequests/1", 0, 3, None, True),
        ("orgs/o", 0, 1, "purged", False),
        *((f"pendingWrites/{write_id}", 0, 0, "consumed", False) for write_id in "123"),
        ("purgeRequests/1", 0, 3, None, True),
        ("users/deleted", 0, 2, "deleted", False),
        ("users/null", 0, 3, None, True),
        ("users/purged", 0, 1, "purged", False),
        ("users/replaced", 0, 0, "replaced", False),
        ("users/replaced", 1, 3, None, True),
        ("users/rewritten", 0, 3, None, True),
    ]
    with pytest.raises(ValueError, match="newest"):
        retention.expire_states(spark, output, keep=0)


def test_latest_write_replaces_entire_document(spark, output):
    export = {
        "users/a": {"kept": False},
        "users/b": "not json",
        "pendingWrites/1": {
            "path": "users/a",
            "body": "newer",
            "writtenAt": {"_seconds": 2},
        },
        "pendingWrites/2": {"path": "users/a", "body": "undated"},
        "pendingWrites/3": {"path": "users/c", "body": "{}"},
        "pendingWrites/4": {"path": "users/b", "body": {}},
    }
    outcomes = collect_sorted_rows(
        state.apply_pending_writes(documents(spark, export), output)
    )
    assert [row[-1] for row in outcomes] == ["replaced", "kept", "inserted"]
    assert stored(spark, output) == {
        "users/a": "newer",
        "users/b": "not json",
        "users/c": "{}",
    }


def test_purge_removes_only_documents_owned_by_existing_org(spark, output):
    expected_removed = {
        "orgs/o": None,
        "users/u": {"orgId": "o"},
        "users/u/actions/1": None,
        "orgConfigs/c": {"org_id": "o"},
    }
    expected_retained = {
        "purgeRequests/1": {"orgId": "o"},
        "purgeRequests/2": {"orgId": "o"},
        "purgeRequests/3": {"orgId": "unknown"},
        "users/v": {"orgId": "unknown"},
        "users/u/notes/1": {},
        "orgConfigs/d": {"orgId": "o"},
    }
    removed_df = removal.purge_tenants(
        documents(spark, {**expected_removed, **expected_retained}), output
    )
    assert (
        removed_df.count() == len(expected_removed)
        and stored(spark, output).keys() == expected_retained.keys()
    )
    orphans = collect_sorted_rows(
        removal.find_orphans(state.read_state(spark, output)), "reason", "missing_id"
    )
    assert orphans == [("no_org", "unknown"), ("no_org_id", None), ("no_user", "u")]


def test_user_deletion_is_scoped_to_org_and_does_not_cascade(spark, output):
    export = {
        "deleteRequests/1": {"orgId": "o", "values": ["a", "Lee", 7]},
        "deleteRequests/2": {"orgId": "o", "values": ["b"]},
        "users/a": {"orgId": "o"},
        "users/b": {"orgId": "o", "lastName": "Lee"},
        "users/7": {"orgId": "o"},
        "users/c": {"orgId": "other", "lastName": "Lee"},
        "users/a/history/1": {},
    }
    removed_df = removal.delete_listed_users(documents(spark, export), output)
    assert collect_sorted_rows(removed_df) == [
        ("a", "o", None, "id", 1),
        ("b", "o", "Lee", "both", 0),
    ]
    assert export.keys() - stored(spark, output).keys() == {"users/a", "users/b"}


def test_seeded_employees_report_to_their_orgs_new_manager(spark, tmp_path, output):
    export_df = documents(spark, {"orgs/o": {"name": "Oak"}, "orgs/p": None})
    seeded_df = users.seed_users(export_df, output, employees=2, seed=5)
    accounts = sorted(seeded_df.collect())
    assert len({account.user_id for account in accounts}) == 6
    for manager, *employees in (accounts[:3], accounts[3:]):
        assert (manager.role, manager.manager_id, manager.manager) == (
            "manager",
            "",
            "",
        )
        assert re.fullmatch("[A-Za-z0-9]{20}", manager.user_id)
        assert re.fullmatch(
            "QA_F_[A-Za-z0-9]{8} QA_L_[A-Za-z0-9]{8}", manager.full_name
        )
        for employee in employees:
            assert (employee.manager_id, employee.manager) == (
                manager.user_id,
                manager.full_name,
            )
    document = json.loads(stored(spark, output)[f"users/{accounts[0].user_id}"])
    assert len(document) == 26 and document["companyName"] == "Oak"

    reseeded_df = users.seed_users(
        export_df, str(tmp_path / "again"), ["o"], employees=2, seed=5
    )
    assert sorted(reseeded_df.collect()) == accounts[:3]
    with pytest.raises(ValueError, match="exist already"):
        users.seed_users(state.read_state(spark, output), output, seed=5)
    with pytest.raises(ValueError, match="unknown organisations: q"):
        users.seed_users(export_df, output, ["o", "q"])


def test_manager_chains(spark):
    managers = {
        "top": "",
        "mid": "top",
        "lost": "gone",
        "below": "lost",
        "self": "self",
    }
    export = {
        f"users/{user}": {"managerId": manager} for user, manager in managers.items()
    }
    assert collect_sorted_rows(
        users.resolve_manager_chains(documents(spark, export))
    ) == [
        ("below", "broken", "lost", 1),
        ("lost", "broken", "lost", 0),
        ("mid", "complete", "top", 1),
        ("self", "cycle", None, None),
        ("top", "complete", "top", 0),
    ]


def test_user_exports_are_named_per_org_and_fully_quoted(spark, tmp_path, output):
    export_df = documents(
        spark,
        {
            "orgs/o=1": {"name": "Oak"},
            "users/a": {"orgId": "o=1", "firstName": 'A\t"B"', "employeeId": "hidden"},
            "users/b": {"orgId": "gone"},
        },
    )
    assert collect_sorted_rows(
        exports.export_users(export_df, output, epoch=17).users_per_org
    ) == [("o=1", 1)]
    (part_file,) = Path(output, "17", "list=17_o%3D1_users").glob("*.csv")
    header, line = part_file.read_text().splitlines()
    assert header.startswith('"Org_Name"\t"User_Id"\t') and header.count("\t") == 9
    assert line == '"Oak"\t"a"\t"A\t""B"""' + '\t""' * 6 + '\t"user_never_logged_in"'
    assert (
        exports.export_users(export_df, str(tmp_path / "none"), "gone").users.count()
        == 0
    )
    assert not list(tmp_path.glob("none/*"))


def test_documents_with_same_id_are_exported_separately_per_user(spark, output):
    export = {f"users/{user}/actions/aRisk": {"by": user} for user in "ab"}
    export |= {"users/a/actions/cutRisk": "{", "users/a/actions/risk": {}}
    result = exports.export_matching(
        documents(spark, export), output, "actions", "Risk"
    )
    assert json.loads((Path(output) / "b" / "aRisk.doc").read_text()) == {"by": "b"}
    assert result.documents.count() == 2
    assert collect_sorted_rows(result.unreadable) == [
        (f"{ROOT}users/a/actions/cutRisk", "{")
    ]


def test_schema_profile_uses_last_value_for_duplicate_keys(spark):
    export = {
        "c/1": '{"a": 1, "a": "x", "b": null}',
        "c/2": {},
        "c/3": "[]",
        "c/4": "null",
    }
    profile_df = audit.profile_schema(documents(spark, export))
    assert collect_sorted_rows(profile_df) == [
        ("c", "a", "string", 1, 2),
        ("c", "b", "null", 1, 2),
    ]
