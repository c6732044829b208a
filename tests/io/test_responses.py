"""Tests for saved API responses. All accounts, instances, issues and people are synthetic."""

import datetime as dt
import json
import os
from pathlib import Path

import pytest
from opsflow.plans.inventory import instances
from opsflow.plans.projects import timeline
from opsflow.plans.rosters import reconcile
from opsflow.sinks.workbooks import serialize_workbook
from opsflow.sources import responses
from tests.support import collect_sorted_rows, naive_datetime


def save(folder: Path, path: str, content: dict | bytes) -> Path:
    file = folder / path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(
        content if isinstance(content, bytes) else json.dumps(content).encode()
    )
    return file


def make_billing_page(amount: str) -> dict:
    metrics = {
        "UsageQuantity": {"Amount": "9"},
        "BlendedCost": {"Unit": "USD", "Amount": amount},
    }
    groups = [{"Metrics": metrics, "Keys": ["Compute", "Hours"]}]
    return {
        "ResultsByTime": [{"Groups": groups, "TimePeriod": {"Start": "2023-09-01"}}]
    }


def test_reads_ec2_and_rds_inventory(spark, tmp_path):
    server = {
        "InstanceId": "i-1",
        "LaunchTime": "2023-09-01T12:00:00+02:00",
        "State": {"Code": 16, "Name": "running"},
        "Tags": [{"Value": "web", "Key": "Name"}],
    }
    database = {
        "DBInstanceIdentifier": "db-1",
        "InstanceCreateTime": "2023-01-02T03:04:05.250Z",
    }
    save(
        tmp_path,
        "a+b c/007/west/ec2.json",
        {"Reservations": [{"Instances": [server]}, {}]},
    )
    save(tmp_path, "a+b c/007/west/rds.json", {"DBInstances": [database]})
    pages_df = responses.read_inventory_responses(spark, str(tmp_path))
    summary_df = instances.summarize(instances.compute_instances(pages_df))
    assert collect_sorted_rows(summary_df) == [
        ("i-1", "web", "N/A", "2023-09-01 10:00:00", "running")
    ]
    columns = (
        "profile_name",
        "account_id",
        "region_name",
        "db_identifier",
        "create_time",
    )
    assert collect_sorted_rows(instances.database_instances(pages_df), *columns) == [
        ("a+b c", "007", "west", "db-1", naive_datetime("2023-01-02 03:04:05.250"))
    ]


def test_resolves_issue_start_date_by_field_name(spark, tmp_path):
    def make_page(
        start_field: str, key: str, issue_type: str, start_date: str, **fields: object
    ) -> dict:
        common = {
            "project": {"key": "APP"},
            "status": {"name": "Open"},
            "summary": "Work",
        }
        content = {
            **common,
            "issuetype": {"name": issue_type},
            "customfield_9": {"a": 1},
            **fields,
        }
        issue = {"key": key, "fields": {**content, start_field: start_date}}
        return {"names": {start_field: "Start date"}, "issues": [issue]}

    links = [{"inwardIssue": {"key": "T1"}}, {"outwardIssue": {"key": "T1"}}]
    epic = make_page(
        "customfield_1",
        "E1",
        "Epic",
        "2023-01-01",
        duedate="2023-03-01",
        issuelinks=links,
    )
    task = {"parent": {"key": "E1"}, "progress": {"percent": 40}}
    save(tmp_path, "1.json", epic)
    save(
        tmp_path,
        "2.json",
        make_page("customfield_2", "T1", "Task", "2023-01-05", **task),
    )
    stale_file = save(
        tmp_path, "3.json", make_page("customfield_2", "T1", "Task", "2022-12-31")
    )
    os.utime(stale_file, (1, 1))
    tasks_df = timeline.task_rows(responses.read_issues(spark, str(tmp_path)), ["APP"])
    assert collect_sorted_rows(
        tasks_df.selectExpr("task", "membership", "day(task_start)", "percent_done")
    ) == [
        ("E1", "epic", 1, None),
        ("T1", "child", 5, 40),
        ("T1", "link", 5, 40),
    ]


def test_reads_workbooks_and_master_sheets_from_folders(spark, tmp_path):
    upload = [
        ["Name", "Loc", "Job Title", "Email", "Org Level 1"],
        ["Ash, Al"],
        ["Birch, Bo"],
    ]
    save(tmp_path, "Acme/layout_a/staff.xlsx", serialize_workbook(upload))
    save(tmp_path, "Acme/layout_a/empty.xlsx", b"")
    save(
        tmp_path,
        "acme/master/users.json",
        {"range": "A:Z", "values": [["user_id"], ["AlAsh"]]},
    )
    sheets_df = responses.read_roster_files(spark, str(tmp_path))
    rosters = reconcile.Rosters.read(sheets_df, sheets_df)
    assert collect_sorted_rows(reconcile.new_users(rosters), "org_name", "user_id") == [
        ("acme", "BoBirch")
    ]
    statuses = collect_sorted_rows(rosters.uploads, "file_name", "status")
    assert statuses == [("empty.xlsx", "unreadable"), ("staff.xlsx", "ok")]


def test_truncated_master_sheet_fails_import(spark, tmp_path):
    # This file is deliberately corrupted for the test.
    save(tmp_path, "acme/master/users.json", b'{"values": [["user_id"], ["Al')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        responses.read_roster_files(spark, str(tmp_path)).collect()
