"""Tests for the CLI. All users and keys are synthetic test data."""

import io
import json
import re
import shutil
from pathlib import Path
from urllib.error import HTTPError

import pytest

from opsflow.cli import build_parser, main
from opsflow.plans.documents.state import read_state, write_state
from opsflow.sinks import outbox
from tests.builders import pid
from tests.support import documents, collect_sorted_rows, sample_dir


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str) -> str:
        main(command.split(), spark)
        return capsys.readouterr().out

    return run_command


def test_help_lists_commands():
    assert "load-feeds" in build_parser().format_help()


def test_unknown_query_error_lists_available_queries(run):
    with pytest.raises(SystemExit, match="url_roots"):
        run("query --name nothing --data anywhere")


def test_daily_spend_reports_on_loaded_ledger(run, output):
    run(
        f"load-costs --responses {sample_dir('sf0.001')}/cost_responses.parquet --ledger {output}"
    )
    stdout = run(f"daily-spend --ledger {output} --start 2023-09-10 --end 2023-09-11")
    assert "2023-09-10" in stdout and "2023-09-11" not in stdout


def test_job_reads_state_written_by_previous_job(spark, run, tmp_path, output):
    export = {"orgs/o": {}, "users/donor": {"platform": "android"}, "users/target": {}}
    documents(spark, export).write.parquet(f"{tmp_path}/export")
    run(f"seed-users --documents {tmp_path}/export --output {output} --employees 2")
    clone_args = "--targets target --donors donor"
    run(f"clone-profiles --documents {output}#documents --output {output} {clone_args}")
    data_by_id = dict(
        collect_sorted_rows(read_state(spark, output), "document_id", "document_data")
    )
    assert (
        len(data_by_id) == 6
        and json.loads(data_by_id["target"])["platform"] == "android"
    )


def test_full_and_daily_feed_loads_with_state_filter(run, tmp_path, output):
    day_dir = tmp_path / "landing/east/2023/9/1"
    day_dir.mkdir(parents=True)
    (day_dir / "1.json").write_text(json.dumps({"PID": pid("LEE~LI", address="^^^NV")}))
    common_args = (
        f"--dictionary {sample_dir('sf0.001')}/hl7_dictionary.parquet --states NV"
    )
    run(
        f"load-all-segments --sources east={day_dir} --output {output} --number-repetitions {common_args}"
    )
    assert re.search(
        r"LEE\| +LI\|", run(f"patient-table --store {output} --name v5_east")
    )

    daily_args = f"--landing {tmp_path}/landing --feeds east --first-day 2023-09-01 --output {output}2"
    run(f"load-days {daily_args} {common_args}")
    (day_dir / "2.json").write_text("{}")
    assert "|east|2023-09-01|1|1|1|1|" in run(
        f"load-days {daily_args} {common_args}"
    ).replace(" ", "")


def test_sync_contacts_accepts_export_without_record_numbers(run, tmp_path, output):
    (tmp_path / "export.json").write_text(
        '[{"mail": null}, {"mail": "a", "plan": {"n": 1}}]'
    )
    stdout = run(
        f"sync-contacts --paths {tmp_path}/export.json --key mail --outbox {output}"
    )
    assert "|no_email|1|" in stdout.replace(" ", "")


def test_expire_states_reports_but_keeps_directories_from_other_runs(
    spark, run, tmp_path, output
):
    for _ in range(2):
        write_state(documents(spark, {"users/a": {}}), output)
    other_run_store = shutil.copytree(output, tmp_path / "copy")
    run(f"expire-states --store {other_run_store} --report {tmp_path}/left")
    ((reported_dir,),) = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/left"))
    assert "/documents/commit=00000000-" in reported_dir and Path(reported_dir).is_dir()


def test_encrypt_decrypt_round_trip_with_key_file(run, tmp_path):
    Path(tmp_path, "plain").mkdir()
    Path(tmp_path, "plain", "note").write_text("hello")
    Path(tmp_path, "key").write_text("ab" * 32 + "\n")
    for command, source, target in (
        ("encrypt", "plain", "sealed"),
        ("decrypt", "sealed", "back"),
    ):
        path_args = f"--folder {tmp_path}/{source} --output {tmp_path}/{target}"
        run(f"{command}-files {path_args} --key-file {tmp_path}/key")
    assert Path(tmp_path, "back", "restored", "note").read_text() == "hello"


def test_http_sender_returns_status_code_on_http_error(monkeypatch):
    def raise_http_error(request, timeout):
        assert (request.data, request.get_method()) == (b"[]", "POST")
        raise HTTPError(request.full_url, 429, "slow down", {}, io.BytesIO())

    monkeypatch.setattr(outbox, "urlopen", raise_http_error)
    assert outbox.http_sender("https://crm.example/batch")(1, "[]") == 429
