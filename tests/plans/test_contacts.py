"""Tests for the contact sync. All contacts are synthetic."""

import json

import pytest

from opsflow.plans.contacts import sync
from opsflow.plans.contacts.export_files import read_export_files, sync_export_files
from opsflow.sinks.store import Store
from tests.support import collect_sorted_rows, table

EXPORT_SCHEMA = "record_id bigint, mail string, name string, seats int, start_date string, end_date string"


def test_sync_preserves_types_nulls_and_empty_values(spark, output):
    rows = [
        (1, "a@x.example", 'Al "A"\n', 3, "2018-04-11T00:00:00.000-05:00", ""),
        (2, None, "No Mail", None, None, None),
        (3, "c@x.example", None, None, None, "2018-04-11T00:00-05:00"),
        (4, "", None, None, None, None),
    ]
    result = sync.sync_contacts(table(spark, EXPORT_SCHEMA, rows), output, key="mail")
    rejected = collect_sorted_rows(result.rejected, "record_id", "reject_reason")
    assert rejected == [(2, "no_email"), (3, "bad_end_date")]
    ((payload,),) = collect_sorted_rows(result.outbox.messages(), "payload")
    first, second = json.loads(payload)
    assert first == {
        "email": "a@x.example",
        "properties": [
            {"property": "name", "value": 'Al "A"\n'},
            {"property": "seats", "value": 3},
            {"property": "start_date", "value": 1523404800000},
            {"property": "end_date", "value": ""},
        ],
    }
    assert [prop["value"] for prop in second["properties"]] == [None] * 4


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("sizes", [[], [999], [900, 100], [900, 900, 1]])
def test_batches_respect_size_limit_and_export_order(spark, output, sizes):
    ids_df = spark.range(sum(sizes))
    export_df = ids_df.selectExpr(
        "-7 * id AS record_id", "string(id) AS mail", "1 AS n"
    )
    outbox = sync.sync_contacts(export_df, output, key="mail").outbox
    batches = [
        json.loads(payload)
        for _, payload in collect_sorted_rows(
            outbox.messages(), "message_no", "payload"
        )
    ]
    assert list(map(len, batches)) == sizes
    batched_ids = [int(contact["email"]) for batch in batches for contact in batch]
    assert batched_ids == list(reversed(range(sum(sizes))))


def test_supports_arbitrary_property_names(spark, output):
    names = ["position", "batch_no", "reject_reason", "record", "a.b `c`"]
    export_df = spark.createDataFrame(
        [(1, "a@x.example", *names)], ["record_id", "mail", *names]
    )
    ((contact_json,),) = collect_sorted_rows(
        sync.sync_contacts(export_df, output, key="mail").contacts, "contact_json"
    )
    assert json.loads(contact_json)["properties"] == [
        {"property": name, "value": name} for name in names
    ]


def test_missing_key_column_raises(spark, output):
    with pytest.raises(ValueError, match="technical_contact_email"):
        sync.sync_contacts(table(spark, EXPORT_SCHEMA, []), output)


def test_sync_preserves_nested_columns(spark, output):
    nested_exprs = ["named_struct('n', 1) AS plan", "array('x') AS tags"]
    export_df = spark.range(1).selectExpr(
        "id AS record_id", "'a@x.example' AS mail", *nested_exprs
    )
    ((contact_json,),) = collect_sorted_rows(
        sync.sync_contacts(export_df, output, key="mail").contacts, "contact_json"
    )
    assert [prop["value"] for prop in json.loads(contact_json)["properties"]] == [
        {"n": 1},
        ["x"],
    ]


def test_delivery_report_lists_attempts_per_batch(spark, output):
    export_df = spark.range(1000).selectExpr(
        "2 * id AS record_id", "string(id) AS mail", "1 AS n"
    )
    outbox = sync.sync_contacts(export_df, output, key="mail").outbox
    for _ in range(2):
        outbox.deliver(lambda batch_no, payload: 202 if batch_no == 1 else 503)
    expected = [(1, 900, 0, 1798, 1, 202, True), (2, 100, 1800, 1998, 2, 503, False)]
    assert collect_sorted_rows(sync.build_delivery_report(outbox)) == expected


def make_export_files(spark, export_dir, **records_by_file: list):
    export_dir.mkdir()
    for name, records in records_by_file.items():
        (export_dir / f"{name}.json").write_text(json.dumps(records, indent=1))
    return read_export_files(spark, [str(export_dir)])


@pytest.mark.usefixtures("many_partitions")
def test_batches_each_file_separately_in_order_and_handles_nested_dates(
    spark, tmp_path, output
):
    terms = [
        {"end_date": {"was": "pending"}, "other_date": "2018-01-01", "start_date": 1}
    ]
    nested_record = {
        "z": 1.5,
        "mail": "é",
        "end_date": "1970-01-02",
        "start_date": "",
        "terms": terms,
    }
    small_export = [{"mail": None}, nested_record, {"mail": "x", "end_date": 20180101}]
    large_export = [{"mail": str(-index)} for index in range(1000)]
    files_df = make_export_files(
        spark, tmp_path / "exports", a=small_export, b=large_export, empty=[]
    )
    result = sync_export_files(files_df, output, key="mail")
    rejected = collect_sorted_rows(result.rejected, "file_position", "reject_reason")
    assert rejected == [(1, "no_email"), (3, "bad_end_date")]

    messages = collect_sorted_rows(result.outbox.messages(), "message_no", "payload")
    (contact,), *batches = (json.loads(payload) for _, payload in messages)
    assert [len(batch) for batch in batches] == [900, 100]
    assert [
        {"mail": record["email"]} for batch in batches for record in batch
    ] == large_export
    assert [tuple(prop.values()) for prop in contact["properties"]] == [
        ("z", 1.5),
        ("end_date", 86_400_000),
        ("start_date", ""),
        (
            "terms",
            [{"end_date": 86_400_000, "other_date": "2018-01-01", "start_date": ""}],
        ),
    ]


def test_record_missing_key_field_aborts_sync_without_committing(
    spark, tmp_path, output
):
    files_df = make_export_files(
        spark, tmp_path / "exports", a=[{"mail": "x"}, {"Mail": "y"}]
    )
    with pytest.raises(ValueError, match="record 2 of .*a.json"):
        sync_export_files(files_df, output, key="mail")
    assert not Store(spark, output).commit_numbers()


def test_large_file_is_read_in_chunks(spark, tmp_path, output):
    records = [{"mail": str(index), "note": '"},{' * 20} for index in range(1, 2001)]
    files_df = make_export_files(spark, tmp_path / "exports", a=records)
    max_chunk_length = max(
        len(content) for (content,) in collect_sorted_rows(files_df, "content")
    )
    assert max_chunk_length < (tmp_path / "exports" / "a.json").stat().st_size / 5
    contacts_df = sync_export_files(files_df, output, key="mail").contacts
    assert collect_sorted_rows(contacts_df, "file_position", "email") == [
        (n, str(n)) for n in range(1, 2001)
    ]


def test_syncs_in_memory_json_content(spark, output):
    files_df = table(
        spark, "file string, content string", [("a", '[{"mail": null}, {"mail": "x"}]')]
    )
    contacts_df = sync_export_files(files_df, output, key="mail").contacts
    assert collect_sorted_rows(contacts_df, "file", "file_position", "email") == [
        ("a", 2, "x")
    ]
