"""Tests for the health checks, their thresholds and their alerts."""

import pytest

from scanroom.plans import checks
from scanroom.sinks.output import iter_report_lines
from scanroom.vocabulary import DATA, FIRST_QUEUE, PRE_OCR, SECOND_QUEUE
from tests.support.rows import (
    NOW,
    TICK,
    ago,
    collect_alerts,
    batch_row,
    listing_rows,
    listing_row,
    form,
    collect_published,
    report,
    collect_sorted,
)


def make_batch_folders(area, count):
    return listing_rows(area, *(f"ENW_{number}/" for number in range(count)))


def test_stale_batches_are_reported_in_id_order_with_one_alert(run):
    job = run(
        scan_batch=[
            batch_row(10, "a", ago(days=40), status=1),
            batch_row(9, "z", ago(days=30) - TICK, status=1),
            batch_row(8, "just in time", ago(days=30), status=1),
            batch_row(7, "moved on", ago(days=40), status=2),
        ]
    )
    checks.stale_batches(job, status=1)
    checks.stale_batches(job, status=3)
    assert report(job, "stale-batches-1") == ["z", "a"]
    assert collect_alerts(job, "subject") == [
        "2 batches still have status 1 after more than 30 days"
    ]


def test_stale_check_requires_status(run):
    with pytest.raises(ValueError, match="status"):
        checks.stale_batches(run(), status=None)


def test_workflow_report_lists_sorted_forms_before_folders(run):
    job = run(
        form_status_type=[(3, "unreadable"), (14, None)],
        scan_batch=[
            batch_row(1, "new", NOW),
            batch_row(2, None, None),
            batch_row(3, "old", ago(days=1)),
        ],
        envelope=[(1, 1), (2, 2), (3, 3)],
        form=[form(1, 3, 14), form(2, 2, 3), form(3, 1, 3), form(4, 3, 3, barcode="X4")]
        + [form(5, 1, 15), form(6, 99, 3)],
        file_listing=listing_rows(PRE_OCR, "a/SCAN", "NI/")
        + listing_rows(FIRST_QUEUE, "ENW_1/"),
    )
    checks.workflow_health(job)
    findings = [
        "Batch: old - form id: 4 form barcode: X4 has status: 3 (unreadable)",
        "Batch: new - form id: 3 form barcode:  has status: 3 (unreadable)",
        "Batch:  - form id: 2 form barcode:  has status: 3 (unreadable)",
        "Batch: old - form id: 1 form barcode:  has status: 14 ()",
        "Batches_PRE_OCR contains unprocessed folder SCAN",
    ]
    assert report(job, "workflow-health") == [
        f"{line} - please investigate" for line in findings
    ]
    assert collect_alerts(job) == [("workflow_health", 5)]


def test_hung_batches_alert_lists_folders(run):
    hung_paths = ["docinfo.txt", "a/ENW_1/docinfo.txt", "ENW_2/DOCINFO.TXT"]
    boundary_row = listing_row(DATA, "ENW_3/docinfo.txt", mtime=ago(minutes=120))
    job = run(
        file_listing=[
            *listing_rows(DATA, *hung_paths, mtime=ago(minutes=120) - TICK),
            boundary_row,
        ]
    )
    checks.hung_batches(job)
    [(n_findings, attachment)] = collect_alerts(job, "n_findings", "report")
    assert n_findings == 2
    assert sorted(iter_report_lines(job.spark, attachment)) == [DATA, "ENW_1"]


@pytest.mark.parametrize("waiting", [0, 50, 51])
def test_backlog_alerts_only_above_threshold(run, waiting):
    job = run(
        file_listing=make_batch_folders(DATA, waiting)
        + listing_rows(DATA, ".lock", "ENW_0/inner/")
    )
    assert collect_sorted(checks.check_backlog(job)) == [(waiting, waiting == 51)]
    assert collect_alerts(job) == ([("backlog", 51)] if waiting == 51 else [])


@pytest.mark.parametrize(
    ("depth", "expected"), [(25, []), (26, [("queue_overload", 26)])]
)
def test_overload_requires_both_queues_above_threshold(run, depth, expected):
    job = run(
        file_listing=make_batch_folders(FIRST_QUEUE, 40)
        + make_batch_folders(SECOND_QUEUE, depth)
    )
    assert (
        collect_sorted(checks.all_checks(job), "check_name", "n_findings") == expected
    )
    assert collect_alerts(job) == expected


def test_all_checks_attaches_findings_of_triggered_checks(run):
    queued = make_batch_folders(FIRST_QUEUE, 26) + make_batch_folders(SECOND_QUEUE, 27)
    job = run(
        scan_batch=[
            batch_row(n, name, ago(days=31), status=1)
            for n, name in enumerate([" a", None])
        ],
        file_listing=queued + listing_rows(DATA, *map(str, range(50))),
    )
    checks.all_checks(job)
    assert collect_published(job, checks.ALL_CHECKS, "findings") == [
        ("queue_overload", FIRST_QUEUE, f"{FIRST_QUEUE} count is 26"),
        ("queue_overload", SECOND_QUEUE, f"{SECOND_QUEUE} count is 27"),
        ("stale_batches", "0", " a"),
        ("stale_batches", "1", ""),
    ]
    attachments = dict(collect_alerts(job, "check_name", "report"))
    assert list(iter_report_lines(job.spark, attachments["stale_batches"])) == [
        " a",
        "",
    ]


def test_integrity_audit_publishes_orphan_keys(run):
    job = run(
        scan_batch=[batch_row(1)], envelope=[(1, 1), (2, 7), (3, 7), (4, 8), (5, None)]
    )
    summary = collect_sorted(checks.check_integrity(job))
    assert len(summary) == 10
    assert [row for row in summary if row[1]] == [("envelope_batch_id", 5, 1, 3, 2)]
    assert collect_published(job, "integrity-audit", "missing_keys") == [
        ("envelope_batch_id", 7, 2),
        ("envelope_batch_id", 8, 1),
    ]
