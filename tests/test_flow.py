"""Tests for tie-breaking and boundary conditions in form and batch folder event flows."""

from datetime import timedelta

from scanroom.operators import file_events, form_flow, productivity
from scanroom.vocabulary import DATA, FIRST_QUEUE, POST_OCR, SECOND_QUEUE
from tests.support.rows import (
    NOW,
    TICK,
    batch_row,
    listing_rows,
    event_row,
    form,
    collect_sorted,
)


def at(minutes):
    return NOW + timedelta(minutes=minutes)


def make_file_events(area, path, *minutes):
    """Build an event at `abs(m)` minutes after NOW for each m: created if m > 0, else removed."""
    return [
        (area, path, "created" if m > 0 else "removed", at(abs(m))) for m in minutes
    ]


def test_intervals_ignore_repeated_events_and_unmatched_removals(tables):
    events_df = tables(
        file_event=make_file_events(DATA, "ENW_1", -1, 2, 2, 3, -4, -5, -6, 6, 7)
    ).file_event
    assert collect_sorted(
        file_events.build_batch_intervals(events_df),
        "entered",
        "left_at",
        "stay_seconds",
    ) == [
        (at(2), at(4), 120),
        (at(6), at(6), 0),
        (at(7), None, None),
    ]


def test_depth_is_cumulative_across_hours(tables):
    events = (
        make_file_events(DATA, "ENW_1", 1, -130)
        + make_file_events(DATA, "a/NI_2", 59)
        + make_file_events(DATA, "x", 1)
    )
    assert collect_sorted(
        file_events.depth_timeline(tables(file_event=events).file_event)
    ) == [
        (DATA, at(0), 2, 0, 2),
        (DATA, at(120), 0, 1, 1),
    ]


def test_queue_depth_is_measured_just_before_arrival(tables):
    events = [
        *make_file_events(FIRST_QUEUE, "ENW_1", 1, -3),
        *make_file_events(FIRST_QUEUE, "ENW_2", 1),
        *make_file_events(SECOND_QUEUE, "ENW_3", 2),
        *make_file_events(FIRST_QUEUE, "ENW_4", 3),
    ]
    assert collect_sorted(
        file_events.queue_balance(tables(file_event=events).file_event)
    ) == [
        (FIRST_QUEUE, NOW.date(), 3, 1, 1),
        (SECOND_QUEUE, NOW.date(), 1, 0, -2),
    ]


def test_simultaneous_failure_markers_are_deduplicated(tables):
    events = [
        *make_file_events(DATA, "A/batch.failed", 1, 5),
        *make_file_events(POST_OCR, "A/batch.processed", 5),
        *make_file_events(DATA, "B/batch.failed", 1),
        *make_file_events(POST_OCR, "B/batch.failed", 1, -2),
    ]
    retry_loops_df = file_events.find_retry_loops(tables(file_event=events).file_event)
    assert collect_sorted(retry_loops_df) == [("A", 2, at(1), at(5), True)]


def test_listing_drift_prefers_removal_on_timestamp_tie(tables):
    inputs = tables(
        file_event=make_file_events(DATA, "a", 1, -1)
        + make_file_events(DATA, "b", 2)
        + make_file_events("logs", "c", 3),
        file_listing=listing_rows(DATA, "a") + listing_rows("logs", "c"),
    )
    assert collect_sorted(
        file_events.find_listing_drift(inputs.file_event, inputs.file_listing)
    ) == [
        (DATA, "a", "missed_arrival", at(1)),
        (DATA, "b", "missed_removal", at(2)),
    ]


def test_session_continues_at_exact_30_minute_gap_across_midnight(tables):
    events = [
        event_row(1, 3, at(700)),
        event_row(1, 3, at(730)),
        event_row(None, 2, at(760) + TICK),
    ]
    assert collect_sorted(
        productivity.sessionize_events(tables(form_event=events).form_event)
    ) == [
        (1, at(700), at(730), 2, 2, 1),
        (1, at(760) + TICK, at(760) + TICK, 1, 0, 0),
    ]


def test_outcomes_are_attributed_to_latest_identifier_with_lowest_id_tiebreak(tables):
    identifications = [(1, 9), (3, 7), (3, 8), (4, None), (6, 5)]
    events = [
        event_row(1, 3, at(minute), creator) for minute, creator in identifications
    ]
    events += [
        event_row(1, 5, at(0)),
        event_row(1, 5, at(2)),
        event_row(1, 8, at(3)),
        event_row(1, 8, at(5)),
    ]
    inputs = tables(form_event=events, staff_account=[(7, "kim")])
    outcomes_df = productivity.count_outcomes_by_identifier(
        inputs.form_event, inputs.staff_account
    )
    assert collect_sorted(outcomes_df) == [(7, "kim", 0, 2, 0), (9, None, 1, 0, 0)]


def test_transitions_ignore_duplicate_events(tables):
    events = [
        event_row(1, 3, at(0)),
        event_row(1, 2, at(0)),
        event_row(1, 2, at(0), 5),
        event_row(1, 3, at(1)),
    ]
    assert collect_sorted(
        form_flow.summarize_transitions(tables(form_event=events).form_event)
    ) == [
        (2, 3, 1, 1, 0.0, 0),
        (3, 3, 1, 1, 60.0, 60),
    ]


def test_turnaround_ignores_outcomes_before_qa_request(tables):
    inputs = tables(
        scan_batch=[batch_row(1, scanned=at(2))],
        envelope=[(1, 1)],
        form=[form(1, 1), form(2)],
        form_event=[
            event_row(1, type_id, at(minute))
            for minute, type_id in enumerate([3, 8, 4, 4, 19])
        ],
    )
    assert collect_sorted(form_flow.compute_turnaround(inputs)) == [
        (1, at(2), at(0), at(2), at(4), -120, 120),
        (2, *[None] * 6),
    ]


def test_qa_deadline_window_bounds_are_inclusive(tables):
    events = [event_row(form_id, 4, at(0)) for form_id in (1, 1, 2, 3)]
    events += [event_row(1, 19, at(0)), event_row(1, 8, at(0))]
    events += [event_row(2, 5, at(24 * 60)), event_row(3, 5, at(24 * 60) + TICK)]
    outcomes_df = form_flow.match_qa_outcomes(
        form_flow.filter_qa_events(tables(form_event=events).form_event)
    )
    assert collect_sorted(outcomes_df, "form_id", "outcome_type") == [
        (1, 8),
        (2, 5),
        (3, None),
    ]
