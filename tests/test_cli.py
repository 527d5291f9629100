"""End-to-end CLI tests against a small extract."""

import json
import shlex

import pytest

from scanroom.cli import main
from scanroom.cli.commands import COMMANDS
from scanroom.session import parallel_map
from scanroom.sinks.output import Output
from tests.support.rows import (
    NOW,
    ago,
    batch_row,
    event_row,
    collect_sorted,
    write_extract,
)

# Maps each command line to the job name it publishes under.
JOB_BY_COMMAND = {
    "report-scans --site belfast scotland": "site-scans",
    "report-identification --period monthly": "identification-monthly",
    "report-storage --account 1 2": "storage",
    "report-qa --cohort monthly": "qa-cohorts",
    "report-status": "status-snapshot",
    "backfill-qa --since 2024-02-01": "qa-backfill",
    "merge-counts thursday": "daily-counts",
    "store-events thursday --table form_event": "event-store",
    "ingest-metadata": "batch-metadata",
    "diff-schedules": "schedule-edits",
    "intake --no-load-balance": "intake",
    "check-workflow": "workflow-health",
    "check-hung --minutes 5": "hung-batches",
    "check-backlog": "backlog",
    "check-integrity": "integrity-audit",
    "check-collisions": "routing-collisions",
    "route --no-load-balance --max-pages 9": "routing",
    "load --first-id 50": "loader",
    "purge --nights 1 --protect-images": "purge",
    "clear-down logs --log-days 30": "clear-down-logs",
    "clear-down-nightly --job backups failed-markers": "nightly-clear-down",
    "review-select": "review-feed",
    "review-queue": "review-queue",
    "track-schedules --limit 5": "schedule-history",
    "score breaches 2024-02-01": "breach-model",
    "stream form-states --files 1": "form-states",
    "stream-routes --bypass-ocr": "live-routes",
}


@pytest.fixture
def scanroom(spark, tmp_path):
    extract = write_extract(
        tmp_path / "extract",
        scan_batch=[
            batch_row(1, "done", ago(days=50), status=6, processed=ago(days=10)),
            batch_row(2, "stuck", ago(days=50), status=1),
        ],
        form_event=[event_row(1, 3, ago(days=1))],
        staff_account=[(1, "ann")],
    )

    def run_cli(line):
        common_args = [
            "--data",
            extract,
            "--out",
            str(tmp_path / "out"),
            "--as-of",
            NOW.isoformat(),
        ]
        name, *options = shlex.split(line)
        main([name, *common_args, *options], spark)

    return run_cli


def test_each_command_publishes_job_output(spark, scanroom, tmp_path):
    parallel_map(spark, scanroom, JOB_BY_COMMAND)
    outputs = {
        job: Output(spark, str(tmp_path / "out" / job))
        for job in JOB_BY_COMMAND.values()
    }
    assert [job for job, output in outputs.items() if not output.current().stored] == []


def test_report_respects_as_of_and_can_be_printed(scanroom, capsys):
    scanroom("report-identification --as-of 2024-03-01")
    scanroom("print identification-daily report")
    assert capsys.readouterr().out == ""
    scanroom("report-identification")
    scanroom("print identification-daily report")
    assert capsys.readouterr().out == "ann = 1\n"
    scanroom("print-superseded identification-daily")
    assert len(capsys.readouterr().out.splitlines()) == 3


def test_alerts_are_printed_with_their_findings(scanroom, capsys):
    scanroom("check-stale 1")
    scanroom("check-all --as-of 2024-02-16")
    scanroom("print-alerts")
    assert capsys.readouterr().out.splitlines() == [
        "2024-02-15 12:00:00 stale_batches: 1 batches still have status 1 after more than 30 days",
        "    stuck",
    ]


def test_job_reads_upstream_job_output(scanroom, tmp_path, capsys):
    (tmp_path / "disk" / "ENW_1").mkdir(parents=True)
    scanroom(f"list-files Batches_DATA={tmp_path / 'disk'}")
    scanroom("check-backlog --use file-listing --limit 0")
    scanroom("print backlog findings")
    assert json.loads(capsys.readouterr().out) == {"n_batches": 1, "breach": True}
    with pytest.raises(LookupError, match="published nothing"):
        scanroom("check-backlog --use file-lisitng")


def test_text_files_can_be_ingested_and_used(scanroom, tmp_path, capsys):
    (tmp_path / "accounts.csv").write_text("account_id,account_username\n1,renamed\n")
    (tmp_path / "feed.txt").write_text("B F 01 AB \n")
    scanroom(f"ingest-export staff_account {tmp_path / 'accounts.csv'}")
    scanroom(f"ingest-feed {tmp_path / 'feed.txt'}")
    scanroom("report-identification --use export-staff_account")
    scanroom("review-ledger --use feed-lines")
    scanroom("print identification-daily report")
    scanroom("print review-queue ledger")
    assert capsys.readouterr().out.splitlines() == [
        "renamed = 1",
        '{"batch_barcode":"B","form_barcode":"F"}',
    ]


def test_named_query_respects_as_of(spark, scanroom, tmp_path):
    scanroom("query purge_eligibility --as-of 2024-04-01")
    result_df = (
        Output(spark, str(tmp_path / "out" / "purge_eligibility"))
        .current()
        .read("rows")
    )
    assert collect_sorted(result_df) == [(1, 0, 0, "purge")]


@pytest.mark.parametrize(
    "line",
    [
        "purge --data extract",
        "check-stale --out out",
        "clear-down logs --out out",
        "clear-down-nightly --out out",
        "report-scans --site paris --out out",
        "list-files just-a-path --out out",
        "purge --days -1 --out out",
        "extract-database jdbc:example --out out",
        "purge --as-of 2024-02-15T12:00Z --out out",
    ],
)
def test_rejects_invalid_arguments(spark, line, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(line.split(), spark)
    assert exc_info.value.code == 2
    assert "error" in capsys.readouterr().err


@pytest.mark.parametrize("name", [command.name for command in COMMANDS])
def test_each_command_has_help(name, capsys):
    with pytest.raises(SystemExit):
        main([name, "--help"])
    assert "--as-of" in capsys.readouterr().out
