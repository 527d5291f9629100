"""Tests for incrementally merging nightly deliveries into the stored daily counts."""

from pathlib import Path

from scanroom.plans.daily_counts import JOB, merge_delivery, read_counts
from tests.support.rows import NOW, ago, event_row, collect_published, collect_sorted

BACKFILL_EVENTS = [
    event_row(1, 3, ago(days=days), recorded=ago(days=days)) for days in (2, 1, 1)
]
NIGHTLY_EVENTS = [
    event_row(None, 3, ago(days=1)),
    event_row(2, 3, NOW),
    event_row(3, None, NOW),
    event_row(4, 3, None),
]


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(run):
    backfill = run(form_event=BACKFILL_EVENTS)
    nightly = run(form_event=NIGHTLY_EVENTS)
    assert merge_delivery(backfill, "backfill")
    partitions_before = set(backfill.output(JOB).current().paths("counts"))
    assert merge_delivery(nightly, "thursday")
    assert not merge_delivery(nightly, "thursday")

    assert collect_sorted(read_counts(nightly), "event_day", "n_events", "n_late") == [
        (ago(days=2).date(), 1, 0),
        (ago(days=1).date(), 3, 1),
        (NOW.date(), 1, 0),
    ]
    assert collect_published(nightly, JOB, "quarantine", "form_event_form_id") == [3, 4]
    unchanged_partitions = partitions_before & set(
        nightly.output(JOB).current().paths("counts")
    )
    assert [Path(partition).name for partition in unchanged_partitions] == [
        "event_day=2024-02-13"
    ]


def test_empty_delivery_leaves_counts_unchanged(run):
    for name, events in [("first", []), ("second", BACKFILL_EVENTS), ("third", [])]:
        merge_delivery(run(form_event=events), name)
    assert collect_sorted(read_counts(run()), "n_events") == [1, 2]
