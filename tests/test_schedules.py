"""Tests for schedule version history."""

from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from scanroom.functions.diffs import find_lcs_pairs
from scanroom.operators import schedules
from scanroom.plans.schedules import JOB, report_edits, track_changes
from tests.support.rows import (
    NOW,
    ago,
    collect_alerts,
    listing_row,
    collect_published,
    collect_sorted,
)


def make_owner_entries(owner, current_text, *saved_texts):
    """Build listing rows for an owner's schedule files. Saved version n is 100 - n days old."""
    files = [
        listing_row("schedules", f"{owner}/bak.{n}", mtime=ago(days=100 - n), text=text)
        for n, text in enumerate(saved_texts)
    ]
    if current_text is not None:
        files.append(listing_row("schedules", f"{owner}/current", text=current_text))
    return files


def test_saves_version_for_new_or_changed_schedule(run):
    job = run(
        file_listing=make_owner_entries("new", "a\n")
        + make_owner_entries("edited", "a\nc\nc\n", "x", "a\nb\n")
        + make_owner_entries("shuffled", "b\na\n", "a\nb\n")
        + make_owner_entries("steady", "", None)
        + make_owner_entries("left", None, "a\n")
    )
    assert collect_sorted(track_changes(job)) == [
        ("edited", "changed", "edited/bak.1", None, 3),
        ("new", "first", None, None, 1),
        ("shuffled", "changed", "shuffled/bak.0", None, 2),
        ("steady", "same", "steady/bak.0", None, 1),
    ]
    history = collect_published(job, JOB, "versions", "owner", "saved_at")
    assert [owner for owner, saved_at in history if saved_at == NOW] == [
        "edited",
        "new",
        "shuffled",
    ]
    assert ("left", ago(days=100)) in history

    assert set(collect_sorted(track_changes(job), "outcome")) == {"same"}
    assert collect_alerts(job, "n_findings", "body") == [
        (2, "< 2 (moved): b\n> 1 (moved): b\n"),
        (3, "< 2: b\n> 2: c\n> 3: c\n"),
    ]


def test_drops_only_oldest_version_at_limit_even_if_unchanged(run):
    def make_versions(count):
        return ["a"] * count

    listing = make_owner_entries("under", "b", *make_versions(49)) + make_owner_entries(
        "at", "a", *make_versions(50)
    )
    job = run(
        file_listing=listing + make_owner_entries("over", "b", *make_versions(60))
    )
    assert collect_sorted(
        track_changes(job), "owner", "dropped_path", "n_versions"
    ) == [
        ("at", "at/bak.0", 49),
        ("over", "over/bak.0", 60),
        ("under", None, 50),
    ]
    assert len(collect_published(job, JOB, "versions")) == 49 + 60 + 50


def test_changes_with_same_timestamp_preserve_order(run):
    for text in ("z", "a"):
        track_changes(run(file_listing=make_owner_entries("o", text)))
    outcome = track_changes(run(file_listing=make_owner_entries("o", "a")))
    assert collect_sorted(outcome, "outcome", "n_versions") == [("same", 2)]


def test_reintroduced_line_starts_new_validity_period(tables):
    listing = tables(
        file_listing=make_owner_entries("o", "z", "a\nb\nb\n\n", "b", None, "a")
    ).file_listing
    assert collect_sorted(
        schedules.build_line_history(schedules.get_saved_versions(listing))
    ) == [
        ("o", "a", 1, ago(days=100), ago(days=99)),
        ("o", "a", 4, ago(days=97), None),
        ("o", "b", 1, ago(days=100), ago(days=98)),
    ]


def test_reports_edits_with_line_numbers_and_alerts_once_per_owner(run):
    job = run(
        file_listing=make_owner_entries("swapped", "B\nA\n", "A\nB\n")
        + make_owner_entries("blank", "a\n\nc", "x", "a\nb\n")
        + make_owner_entries("unended", "a", "a\n")
        + make_owner_entries("new", "a\n")
    )
    assert collect_sorted(report_edits(job)) == [
        ("blank", "<", 2, "b", False),
        ("blank", ">", 2, "", False),
        ("blank", ">", 3, "c", False),
        ("swapped", "<", 2, "B", True),
        ("swapped", ">", 1, "B", True),
    ]
    assert collect_alerts(job, "subject", "n_findings") == [
        ("The schedule of blank differs from blank/bak.1", 3),
        ("The schedule of swapped differs from swapped/bak.0", 2),
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(old=st.text("abc", max_size=6), new=st.text("abc", max_size=6))
def test_find_lcs_pairs_returns_earliest_longest_common_subsequence(old, new):
    _, expected_old, expected_new = min(
        (-size, old_indices, new_indices)
        for size in range(len(old) + 1)
        for old_indices in combinations(range(len(old)), size)
        for new_indices in combinations(range(len(new)), size)
        if [old[i] for i in old_indices] == [new[i] for i in new_indices]
    )
    assert list(find_lcs_pairs(list(old), list(new))) == list(
        zip(expected_old, expected_new)
    )
