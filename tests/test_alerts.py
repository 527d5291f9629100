"""Tests that alerts are recorded exactly once, regardless of where a job crashes."""

import pytest

from scanroom.operators.routing import RoutingPolicy
from scanroom.plans import checks, routing, schedules
from scanroom.sources.tables import stream_tables
from scanroom.streaming import files
from scanroom.vocabulary import DATA, OCR_QUEUES, SCHEDULES
from tests.support.rows import (
    NOW,
    ago,
    collect_alerts,
    batch_row,
    append_table_file,
    listing_row,
)
from tests.support.stops import crash_around_publish

INPUT_TABLES = {
    "scan_batch": [batch_row(1, "stuck", ago(days=40), status=1)],
    "file_listing": [
        listing_row(DATA, "ENW_1/"),
        listing_row(DATA, "ENW_1/docinfo.txt", mtime=ago(hours=3)),
        *(listing_row(queue, "NI_1/") for queue in OCR_QUEUES),
        listing_row(SCHEDULES, "owner/current", text="new"),
        listing_row(SCHEDULES, "owner/bak.1", mtime=ago(days=1), text="old"),
    ],
}


def hung_stream(job):
    return files.hung_batches(job, stream_tables(job.spark, f"{job.out}-in"))


# Maps each job's output folder to its entry point and expected alerts.
JOBS = {
    "stale-batches-1": (lambda job: checks.stale_batches(job, 1), ["stale_batches"]),
    "workflow-health": (checks.workflow_health, ["workflow_health"]),
    "hung-batches": (checks.hung_batches, ["hung_batches"]),
    "backlog": (lambda job: checks.check_backlog(job, limit=0), ["backlog"]),
    "all-checks": (
        checks.all_checks,
        ["hung_batches", "stale_batches", "workflow_health"],
    ),
    "routing": (
        lambda job: routing.route_batches(job, RoutingPolicy(queue_limit=0)),
        ["queue_overload"],
    ),
    "schedule-history": (schedules.track_changes, ["schedule_changed"]),
    "hung-stays": (hung_stream, ["hung_batch", "hung_batch"]),
}


@pytest.mark.parametrize("name", JOBS)
def test_alerts_are_recorded_exactly_once_despite_publish_crashes(name, run):
    (run_job, expected), job = JOBS[name], run(**INPUT_TABLES)
    arrivals = [
        (DATA, f"{parent}/B/docinfo.txt", "created", ago(hours=3)) for parent in "xy"
    ]
    append_table_file(f"{job.out}-in", "file_event", arrivals)

    with crash_around_publish(name, is_after=False):
        run_job(job)
    assert collect_alerts(job, "check_name") == ["job_failed"]
    with crash_around_publish(name, is_after=True):
        run_job(job)
    run_job(job)
    assert collect_alerts(job, "check_name") == sorted(
        [*expected, "job_failed", "job_failed"]
    )


def test_unresolved_finding_alerts_again_at_later_as_of(run):
    for as_of in (ago(hours=1), NOW):
        checks.check_backlog(run(as_of, **INPUT_TABLES), limit=0)
    assert collect_alerts(run(), "raised_at") == [ago(hours=1), NOW]
