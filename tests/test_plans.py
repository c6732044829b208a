"""Check query plans for predicate pushdown, column pruning and redundant scans or parsing."""

import re

import pytest

from opsflow.catalog import all_queries
from opsflow.plans.clinical import queries as clinical
from opsflow.plans.contacts.sync import sync_contacts
from opsflow.plans.courses import activity
from opsflow.sources.tables import read_table
from tests.support import explain_plan, sample_dir, settings


def test_extract_lessons_pushes_down_path_filter_and_parses_json_once(spark, data_dir):
    lessons_df = activity.extract_lessons(
        read_table(spark, data_dir, "store_documents")
    )
    plan = explain_plan(lessons_df.filter("score > 0"), "formatted")
    assert "StringStartsWith(document_name,db/main/documents/users)" in plan
    assert plan.count("parseJson") == 1 and "Exchange" not in plan


def test_visit_episodes_prunes_columns_and_aggregates_before_shuffle(spark, data_dir):
    plan = explain_plan(clinical.visit_episodes(spark, data_dir), "formatted")
    read_schema = plan.split("ReadSchema:")[1].splitlines()[0]
    assert "pv1" in read_schema and ",pid" not in read_schema
    assert "partial_max_by" in plan


def count_file_scans(source: str, plans: list[str]) -> int:
    return len(re.findall(rf"FileScan .*{source}", "\n".join(plans)))


@pytest.fixture
def whole_paths(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


@pytest.mark.usefixtures("whole_paths")
@pytest.mark.parametrize(
    ("name", "source", "scans", "writes"),
    [
        ("roster_new_users", "roster_sheets", 2, 6),
        ("clone_profiles", "store_documents", 3, 6),
        ("course_progress_report", "store_documents", 2, 1),
    ],
)
def test_job_stays_within_scan_and_write_limits(
    spark, written_plans, name, source, scans, writes
):
    result_df = all_queries()[name](spark, sample_dir("sf0.001"))
    assert (
        0 < count_file_scans(source, [*written_plans, explain_plan(result_df)]) <= scans
    )
    assert len(written_plans) <= writes


def test_tag_search_filters_pages_before_shuffle(spark, data_dir):
    plan = explain_plan(all_queries()["instances_by_name_prefix"](spark, data_dir))
    assert "exists(" in plan.partition("Exchange")[2]
