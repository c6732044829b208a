import datetime as dt
import itertools
import random

import pytest

from opsflow.plans.projects import hierarchy, timeline
from opsflow.sinks.store import Store
from tests.support import make_input_table, collect_sorted_rows


def make_issue(
    key: str, parent=None, percent=None, start="2023-01-01", blockers=(), **columns
) -> dict:
    return {
        "issue_key": key,
        "project_key": "APP",
        "issue_type": "Epic" if key.startswith("E") else "Task",
        "status_name": "Open",
        "summary": "Work",
        "parent_key": parent,
        "percent_done": percent,
        "due_date": "2023-02-01",
        "custom_fields": [{"field_name": "Start date", "field_value": start}],
        "issue_links": [
            {"link_type": "Blocks", "inward_key": blocker} for blocker in blockers
        ],
        **columns,
    }


def issues(spark, *rows: dict):
    return make_input_table(spark, "tracker_issues", list(rows))


def test_completion_rolls_up_one_level(spark, output):
    issues_df = issues(
        spark,
        make_issue("E1", percent=99, blockers=["T1", "E2", "E3", "GONE"]),
        make_issue("T1", "E1", 20),
        make_issue("E2", percent=41),
        make_issue("E3", percent=1, start=""),
        make_issue("T2", "E3", 20),
        make_issue("T3", "E3", 21, due_date=None),
    )
    result = timeline.publish_timeline(issues_df, ["APP"], output)
    columns = ("project", "row_num", "task", "task_percent", "project_percent")
    assert collect_sorted_rows(result.tasks, *columns) == [
        ("E1", 1, "E1", 27, 27),
        ("E1", 2, "E2", 0, 27),
        ("E1", 3, "T1", 20, 27),
        ("E1", 4, "T1", 20, 27),
        ("E2", 1, "E2", 0, 0),
        ("E3", 1, "T2", 20, None),
        ("E3", 2, "T3", 21, None),
    ]
    assert set(collect_sorted_rows(result.tasks, "task_finish")) == {
        (dt.date(2023, 2, 1),)
    }
    assert [row.task for row in result.in_chart_order().head(4)] == [
        "T1",
        "T1",
        "E2",
        "E1",
    ]
    assert collect_sorted_rows(result.rejected) == [
        ("E1", "E3", "no_start"),
        ("E3", "E3", "no_start"),
    ]


def test_each_run_overwrites_task_table(spark, output):
    for key in ("E1", "E2"):
        timeline.publish_timeline(issues(spark, make_issue(key)), ["APP"], output)
    assert collect_sorted_rows(Store(spark, output).read_latest("tasks"), "task") == [
        ("E2",)
    ]


@pytest.mark.usefixtures("many_partitions")
def test_gantt_pages_match_batched_series(spark):
    child_issues = [make_issue(f"T{i}", "E1", i or None) for i in range(60)]
    undated_issue = make_issue("T99", "E1", start=None)
    issues_df = issues(
        spark,
        make_issue("E1", blockers=["T7", "T7"]),
        make_issue("E2"),
        undated_issue,
        *child_issues,
    )
    expected = [
        (project, page_no, len(page), list(page))
        for project, _, tasks in collect_sorted_rows(
            timeline.build_gantt_series(issues_df, ["APP"])
        )
        for page_no, page in enumerate(itertools.batched(tasks, 25), start=1)
    ]
    assert [size for _, _, size, _ in expected] == [25, 25, 13, 1]
    assert (
        collect_sorted_rows(
            timeline.build_gantt_pages(issues_df, ["APP"], tasks_per_page=25)
        )
        == expected
    )


def test_hierarchy_rollup_averages_only_leaf_issues(spark):
    tree = [
        make_issue("E1", "GONE", 99),
        make_issue("T1", "E1", 99),
        make_issue("T2", "T1", 10),
    ]
    issues_df = issues(spark, *tree, make_issue("T3", "E1"), make_issue("T9", "T9", 5))
    assert collect_sorted_rows(hierarchy.roll_up_hierarchy(issues_df)) == [
        ("E1", "E1", 0, 3, 10.0),
        ("T1", "E1", 1, 1, 10.0),
        ("T2", "E1", 2, 0, 10.0),
        ("T3", "E1", 1, 0, None),
        ("T9", None, None, None, None),
    ]


def test_epic_is_excluded_from_its_own_blockers(spark):
    done_issue = make_issue("T1", blockers=["T2", "GONE"], status_name="Done")
    issues_df = issues(
        spark,
        make_issue("E1", blockers=["T1"]),
        done_issue,
        make_issue("T2", blockers=["E1"]),
    )
    blockers = collect_sorted_rows(hierarchy.find_epic_blockers(issues_df))
    assert blockers == [("E1", "T1", 1, False), ("E1", "T2", 2, True)]


def reference_slippage(schedule: dict[str, tuple[int, int, list[str]]]) -> list[tuple]:
    """Compute each issue's slippage and the blocker causing it, in topological order."""
    finish_days, slippage = {}, {}
    for _ in schedule:
        for key, (start, finish, linked_keys) in schedule.items():
            blockers = sorted(set(linked_keys) & schedule.keys())
            if key not in finish_days and finish_days.keys() >= set(blockers):
                latest_blocker = max(blockers, key=finish_days.get, default=None)
                slip_days = (
                    max(0, finish_days[latest_blocker] + 1 - start) if blockers else 0
                )
                finish_days[key], slippage[key] = finish + slip_days, (
                    slip_days,
                    latest_blocker if slip_days else None,
                    False,
                )
    return [(key, *slippage.get(key, (None, None, True))) for key in sorted(schedule)]


def test_slippage_handles_long_chains_multiple_blockers_and_cycles(spark):
    rng, schedule = random.Random(3), {}

    def add_issue(key: str, blockers: list[str]) -> None:
        start = rng.randrange(20)
        schedule[key] = (start, start + rng.randrange(3), blockers)

    for n in range(100):
        add_issue(f"chain {n}", [f"chain {n - 1}"] * 2)
        add_issue(
            f"ladder {n}", [f"ladder {n - 1}", f"ladder {n - 2}", "done", "undated"]
        )
        add_issue(
            f"tangle {n}",
            [f"tangle {rng.randrange(130)}" for _ in range(rng.randrange(4))],
        )
    add_issue("loop", ["loop"])
    add_issue("behind", ["loop", "chain 5"])

    def to_date_string(day_offset: int) -> str:
        return str(dt.date(2023, 1, 1) + dt.timedelta(days=day_offset))

    rows = [
        make_issue(
            key,
            start=to_date_string(start),
            due_date=to_date_string(finish),
            blockers=blockers,
        )
        for key, (start, finish, blockers) in schedule.items()
    ]
    rows += [
        make_issue("done", status_name="Done"),
        make_issue("undated", start="2023-02-02"),
    ]
    result_df = hierarchy.compute_schedule_slippage(issues(spark, *rows))
    assert collect_sorted_rows(
        result_df.drop("planned_start", "planned_finish")
    ) == reference_slippage(schedule)
