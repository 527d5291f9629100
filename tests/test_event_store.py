"""Tests for the date-partitioned event store."""

import re
from dataclasses import replace

from scanroom.functions.times import Period
from scanroom.operators.reports import get_storage_events
from scanroom.plans import reports
from scanroom.plans.event_store import JOB, describe_store, store_delivery
from scanroom.sources.tables import published_tables
from tests.support.rows import ago, event_row, collect_sorted

YESTERDAY, EARLIER = ago(days=1), ago(days=2)


def test_late_events_are_appended_once_and_reports_prune_partitions(run, plan_of):
    backfill = run(
        form_event=[
            event_row(1, 3, YESTERDAY),
            event_row(1, 3, EARLIER),
            event_row(None, 3, None),
        ],
        batch_event=[(7, 6, 88, YESTERDAY)],
        staff_account=[(1, "ann"), (88, "bo")],
    )
    assert store_delivery(backfill, "first") == ["form_event", "batch_event"]
    paths_before = backfill.output(JOB).current().paths("form_event")
    late_run = run(
        form_event=[event_row(1, 3, YESTERDAY), event_row(2, 3, ago(hours=23))]
    )
    assert store_delivery(late_run, "second", ["form_event"]) == ["form_event"]
    assert store_delivery(late_run, "second", ["form_event"]) == []

    assert collect_sorted(describe_store(late_run)) == [
        ("batch_event", YESTERDAY.date(), 1, 1, YESTERDAY, YESTERDAY),
        ("form_event", None, 1, 0, None, None),
        ("form_event", EARLIER.date(), 1, 1, EARLIER, EARLIER),
        ("form_event", YESTERDAY.date(), 3, 2, YESTERDAY, ago(hours=23)),
    ]
    store = late_run.output(JOB).current()
    [added_path] = set(store.paths("form_event")) ^ set(paths_before)
    assert added_path.endswith("event_day=2024-02-14")

    report_run = replace(backfill, tables=published_tables(store, backfill.tables))
    assert collect_sorted(reports.report_identifications(report_run), "line") == [
        "ann = 3"
    ]
    assert collect_sorted(reports.report_storage(report_run), "line") == ["bo = 1"]
    events_df = get_storage_events(report_run.tables.batch_event)
    plan = plan_of(
        events_df.where(Period.day_before(report_run.as_of).contains("event_day"))
    )
    assert re.search(r"PartitionFilters: \[[^]]*event_day#\d+ >= 2024-02-14", plan)
