import csv
import json
from pathlib import Path

from opsflow.plans.inventory import attributes, instances
from opsflow.plans.inventory.listings import COMPUTE, DATABASE, export_listing
from tests.support import make_input_table, collect_sorted_rows, utc


def instance(
    instance_id: str, *tags: tuple, launched: str = "", state: str = "running"
) -> dict:
    return {
        "instance_id": instance_id,
        "launch_time": utc(launched) if launched else None,
        "state_name": state,
        "tags": [{"tag_key": key, "tag_value": value} for key, value in tags],
    }


def pages(spark, **instances_by_region: list):
    rows = [
        {
            "response_id": response_id,
            "profile_name": "main",
            "region_name": region,
            "reservations": [None, {"instances": region_instances}],
        }
        for response_id, (region, region_instances) in enumerate(
            instances_by_region.items()
        )
    ]
    return make_input_table(spark, "inventory_responses", rows + rows)


def test_listing_is_sorted_newest_first_per_region(spark, output):
    responses_df = pages(
        spark,
        north=[
            instance("a"),
            instance("b", ("Name", 'x\t"y"'), launched="2023-01-01"),
            None,
        ],
        south=[instance("c", launched="2023-02-01"), instance("d", state="terminated")],
        unasked=[instance("e")],
    )
    regions = ["north", "south", "empty"]
    listing = export_listing(responses_df, COMPUTE, output, ["main"], regions, epoch=17)
    assert listing.folder == f"{output}/17_ec2_instances"
    rows = [
        row
        for part_file in sorted(Path(listing.folder).glob("*.csv"))
        for row in csv.DictReader(part_file.read_text().splitlines(), delimiter="\t")
    ]
    assert [row["instance_id"] + row["list_position"] for row in rows] == [
        "b1",
        "a2",
        "c1",
    ]
    assert json.loads(rows[0]["tags"]) == [{"tag_key": "Name", "tag_value": 'x\t"y"'}]
    assert collect_sorted_rows(listing.without_instances) == [("main", "empty")]


def test_empty_listing_writes_no_files(spark, output):
    listing = export_listing(pages(spark, north=[instance("a")]), DATABASE, output)
    assert listing.folder is None and not Path(output).exists()
    assert collect_sorted_rows(listing.without_instances) == [("main", "north")]


def test_tag_filter_matches_any_duplicate_tag_and_requires_all_conditions(spark):
    with_duplicate_tags = instance(
        "a", ("Name", "first"), ("Name", "web-1"), ("Name", ""), ("env", "stage")
    )
    without_env = instance("b", ("Name", "web-2"))
    instances_df = instances.compute_instances(
        pages(spark, north=[with_duplicate_tags, without_env])
    )
    matched_df = instances.filter_by_tags(
        instances_df, {"Name": "web-*", "env": "stage"}
    )
    assert collect_sorted_rows(instances.summarize(matched_df)) == [
        ("a", "", "N/A", "N/A", "running")
    ]
    assert collect_sorted_rows(instances.addresses(matched_df), "instance_name") == [
        ("first",)
    ]


def test_tag_coverage_deduplicates_resources_and_uses_last_tags(spark):
    records = [
        instance("a", ("old", "x")),
        instance("a", ("env", "x"), ("env", "")),
        instance("b"),
    ]
    coverage_df = instances.calculate_tag_coverage(
        instances.union_resources(pages(spark, north=records))
    )
    assert collect_sorted_rows(coverage_df) == [("main", "compute", "env", 0, 0, 2)]


def test_saved_listings_are_exported_with_every_attribute(spark, tmp_path, output):
    running = {"State": {"Name": "running"}}
    older = {
        **running,
        "LaunchTime": "2023-01-01T12:00:00+02:00",
        "note": '[a\t"b"\n',
        "x": None,
    }
    newer = {
        **running,
        "LaunchTime": "2023-01-01T11:00:00Z",
        "Note": [],
        "region": 1.50,
    }
    listing = {
        "Reservations": [{"Instances": [older, {"gone": 1}]}, {"Instances": [newer]}]
    }
    folder = tmp_path / "saved/main/007/west"
    folder.mkdir(parents=True)
    (folder / "1.json").write_text(json.dumps(listing, indent=1))
    (folder / "2.json").write_text('{"Reservations": [')

    responses_df = attributes.read_saved_responses(spark, str(tmp_path / "saved"))
    export = attributes.export_attributes(responses_df, output, epoch=17)
    assert collect_sorted_rows(export.unreadable) == [
        ("main", "west", "main/007/west/2.json")
    ]
    assert [path.name for path in Path(output).iterdir()] == ["17_ec2_instances"]
    header = min(Path(output).rglob("*.csv")).read_text().partition("\n")[0]
    assert (
        header.split("\t")
        == "profile region LaunchTime Note State note region x".split()
    )
    cells_df = export.cells().filter("attribute NOT IN ('State', 'LaunchTime')")
    assert [row[3:] for row in collect_sorted_rows(cells_df)] == [
        (1, "Note", None, "[]"),
        (1, "region", "1.5", None),
        (2, "note", older["note"], None),
    ]
