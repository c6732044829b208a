"""Tests for roster reconciliation. All people in the hand-written sheets are fictional."""

import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from opsflow.plans.rosters import queries, reconcile
from opsflow.plans.rosters.layouts import LAYOUTS, ROSTER_COLUMNS, Layout
from opsflow.sinks.workbooks import serialize_workbook
from tests.brute_force import read_sheet1
from tests.support import make_input_table, collect_sorted_rows, read_sample_rows

HEADER_A = ["Email", "Name", "Loc", "Job Title", "Org Level 1", "Email"]


def make_sheets_df(spark, *rows: tuple):
    """Build a DataFrame from (org, kind, content) rows, where content is a grid or file bytes."""
    records = []
    for sheet_id, (org, kind, content) in enumerate(rows):
        record = {
            "sheet_id": sheet_id,
            "org_name": org,
            "sheet_kind": kind,
            "file_name": "s.xlsx",
        }
        if kind == "master":
            record["grid"] = content
        else:
            record["workbook"] = (
                serialize_workbook(content) if isinstance(content, list) else content
            )
        records.append(record)
    return make_input_table(spark, "roster_sheets", records)


def test_user_is_new_only_if_neither_email_nor_id_is_in_master(spark, output):
    upload = [
        HEADER_A,
        ["known@x.example", "Ash, Al"],
        ["bo@x.example", "Birch, Bo"],
        ["KNOWN@x.example", "Cedar, Cy", "2"],
        [None, "Dale, Di", "1"],
        ["eve@x.example", "No Comma"],
    ]
    master = [["email", "user_id"], ["known@x.example"], ["", "BoBirch"], None]
    sheets_df = make_sheets_df(
        spark,
        ("Acme", "layout_a", upload),
        ("ACME", "master", master),
        ("acme", "layout_b", upload),
        ("acme", "layout_a", b"not a workbook"),
        ("other", "layout_z", None),
    )
    result = reconcile.export_differences(
        reconcile.Rosters.read(sheets_df, sheets_df), output, epoch=17
    )
    assert collect_sorted_rows(result.new_users, "list_position", "user_id") == [
        (1, "DiDale"),
        (2, "CyCedar"),
    ]
    assert collect_sorted_rows(result.rejected, "row_no", "reject_reason") == [
        (6, "bad_name")
    ]
    assert collect_sorted_rows(result.counts) == [
        (0, "acme", "ok", 3, 4, 1, 2),
        (2, "acme", "missing_header", 3, 0, 0, 0),
        (3, "acme", "unreadable", 3, 0, 0, 0),
        (4, "other", "unknown_layout", 0, 0, 0, 0),
    ]
    (workbook_path,) = Path(output).rglob("*.xlsx")
    assert workbook_path.name == "17_acme_difference_s.xlsx"
    _, exported_rows = read_sheet1(workbook_path.read_bytes())
    assert exported_rows[1] == list(ROSTER_COLUMNS)
    assert [exported_rows[2][0], exported_rows[3][0]] == ["DiDale", "CyCedar"]


def test_custom_layout_can_be_assigned_to_org(spark):
    custom_layouts = {
        **LAYOUTS,
        "badges": Layout(["Badge"], lambda badge: {"user_id": badge}),
    }
    sheets_df = make_sheets_df(spark, ("acme", "layout_a", [["Badge"], ["42"]]))
    rosters = reconcile.Rosters.read(
        sheets_df, sheets_df, custom_layouts, {"Acme": "badges"}
    )
    assert collect_sorted_rows(rosters.roster, "user_id", "email") == [("42", None)]


def reference_roster_row(kind: str, values_by_heading: dict) -> tuple:
    first, second, third, fourth, fifth, *sixth = map(
        values_by_heading.get, LAYOUTS[kind].headings
    )
    if kind == "layout_b":
        return (first, second, third, "Main Campus", first, fourth, fifth, *sixth, None)
    if "," not in (first or ""):
        return (None, None, None, second, fourth, third, fifth, None, "bad_name")
    last_name, given_name, *_ = first.strip().split(",")
    last_name = re.sub(r"[ \-.']", "", last_name)
    given_name = given_name.strip().split(" ")[0]
    return (
        (given_name + last_name).replace("-", ""),
        given_name,
        last_name,
        second,
        fourth,
        third,
        fifth,
        None,
        None,
    )


@pytest.fixture(scope="module")
def plain(data_dir):
    """Compute the expected cells, statuses and roster from the sample uploads, row by row."""
    cells, uploads, roster = [], {}, []
    for sheet in read_sample_rows(data_dir, "roster_sheets"):
        sheet_id, kind = sheet["sheet_id"], sheet["sheet_kind"]
        if kind == "master":
            continue
        status, rows = read_sheet1(sheet["workbook"])
        header = dict(enumerate(rows.pop(1, []), 1))
        if kind not in LAYOUTS:
            status = "unknown_layout"
        elif status == "ok" and set(LAYOUTS[kind].headings) - set(header.values()):
            status = "missing_header"
        uploads[sheet_id] = (sheet["org_name"].lower(), status)
        for row_no, row in rows.items():
            cell_values = {col_no: text for col_no, text in enumerate(row, 1) if text}
            cells += [
                (sheet_id, row_no, col_no, header.get(col_no), text)
                for col_no, text in cell_values.items()
            ]
            if status == "ok":
                values_by_heading = {
                    name: cell_values.get(col_no)
                    for col_no, name in reversed(header.items())
                }
                roster.append(
                    (sheet_id, row_no, *reference_roster_row(kind, values_by_heading))
                )
    return sorted(cells), uploads, sorted(roster)


def test_sample_cells_and_roster(spark, data_dir, plain):
    cells, uploads, roster = plain
    assert collect_sorted_rows(queries.workbook_cells(spark, data_dir)) == cells
    assert collect_sorted_rows(queries.roster_conform(spark, data_dir)) == roster
    unreadable_sheets = collect_sorted_rows(
        queries.unreadable_workbooks(spark, data_dir), "sheet_id", "sheet_status"
    )
    assert unreadable_sheets and all(
        uploads[sheet_id][1] == status for sheet_id, status in unreadable_sheets
    )


def test_sample_new_users_counts_and_collisions(spark, data_dir, plain):
    _, uploads, roster = plain
    master_rows = collect_sorted_rows(
        queries.master_sheet_records(spark, data_dir), "org_name", "user_id", "email"
    )
    master_ids = Counter(
        (org.lower(), user_id) for org, user_id, _ in master_rows if user_id is not None
    )
    master_emails = {
        (org.lower(), email) for org, _, email in master_rows if email is not None
    }
    valid_rows = [
        (row[0], row[1], uploads[row[0]][0], row[2], row[6])
        for row in roster
        if not row[-1]
    ]

    new_users = [
        (sheet_id, row_no)
        for sheet_id, row_no, org, user_id, email in valid_rows
        if (org, user_id) not in master_ids and (org, email) not in master_emails
    ]
    assert (
        collect_sorted_rows(
            queries.roster_new_users(spark, data_dir), "sheet_id", "row_no"
        )
        == new_users
    )

    master_counts = Counter(org.lower() for org, *_ in master_rows)
    total_counts, valid_counts, new_counts = (
        Counter(row[0] for row in rows) for rows in (roster, valid_rows, new_users)
    )
    assert collect_sorted_rows(queries.roster_run_counts(spark, data_dir)) == [
        (
            sheet,
            org,
            status,
            master_counts[org],
            valid_counts[sheet],
            total_counts[sheet] - valid_counts[sheet],
            new_counts[sheet],
        )
        for sheet, (org, status) in sorted(uploads.items())
    ]

    records_by_user = defaultdict(list)
    for sheet_id, _, org, user_id, email in valid_rows:
        if None not in (user_id, email):
            records_by_user[org, user_id].append((email, sheet_id))
    assert collect_sorted_rows(queries.roster_id_collisions(spark, data_dir)) == [
        (
            *user_key,
            sorted(dict(records)),
            len(records),
            len({sheet for _, sheet in records}),
            user_key in master_ids,
        )
        for user_key, records in sorted(records_by_user.items())
        if len(dict(records)) > 1
    ]
