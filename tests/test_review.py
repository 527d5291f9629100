"""Tests for the review feed, queue, ledger and outcomes."""

from dataclasses import replace

import pytest

from scanroom.operators import review
from scanroom.plans.review import merge_ledger, publish_feed, queue_items
from scanroom.sources.tables import published_tables
from tests.support.rows import (
    NOW,
    ago,
    batch_row,
    listing_rows,
    listing_row,
    form,
    collect_published,
    collect_sorted,
)

FEED_LINES = [
    (5, "B F1 later X"),
    (2, "B F1 01 AB "),
    (3, "B F2 02 CD"),
    (4, "B seen 03 EF"),
    (6, "B  04 GH"),
]
FILE_LISTING = [
    *listing_rows("ledger", "B/", "B/seen/", "B/F2"),
    *listing_rows(
        "image", "v1/day1/B/F1/1.TIF", "v2/day1/B/F1/1.TIF", "v1/day1/B/seen/1.TIF"
    ),
    *listing_rows(
        "image", "v1/day1/B/F1/2.tif", "v1/day1/B/F1/.3.TIF", "v1/day1/B/F1/x/4.TIF"
    ),
    *listing_rows("image", ".v3/day1/B/F1/1.TIF", "v1/day2/B/F1/1.TIF"),
]


@pytest.mark.parametrize(
    ("line", "fields"),
    [
        ("A B C D ", [("A", "B", "C", "D")]),
        ("A:B C D E", [("A", "B", "C", "E")]),
        ("A B", [("A", "B", "B", "B")]),
        ("A\tB\r", [("A\tB\r",) * 4]),
        ("A  C D  ", [("A", "", "C", "")]),
        ("A B \n", [("A", "B", "\n", "\n")]),
        (" ", []),
        (None, []),
    ],
)
def test_parse_feed_extracts_first_three_and_last_fields(tables, line, fields):
    parsed = review.parse_feed(tables(review_feed_line=[(1, line)]).review_feed_line)
    assert collect_sorted(parsed.drop("seq")) == fields


def test_queues_each_new_form_once(run):
    job = run(review_feed_line=FEED_LINES, file_listing=FILE_LISTING)
    assert collect_sorted(queue_items(job), "seq", "item_name", "n_images") == [
        (2, "B_F1_01_AB", 2),
        (3, "B_F2_02_CD", 0),
    ]
    assert collect_sorted(queue_items(job)) == []
    assert collect_published(job, "review-queue", "ledger", "form_barcode") == [
        "F1",
        "F2",
        "seen",
    ]
    assert collect_published(job, "review-queue", "image_copies") == [
        ("B", "F1", "v1/day1/B/F1/1.TIF", "B_F1_01_AB/1.TIF", 1, NOW),
        ("B", "F1", "v2/day1/B/F1/1.TIF", "B_F1_01_AB/1.TIF", 1, NOW),
    ]


def test_merge_ledger_is_idempotent(run):
    job = run(review_feed_line=FEED_LINES, file_listing=FILE_LISTING)
    merged = collect_sorted(merge_ledger(job))
    assert merged == [("B", "F1", True), ("B", "F2", True), ("B", "seen", False)]
    assert collect_sorted(merge_ledger(job), "is_new") == [False] * 3
    assert collect_sorted(queue_items(job)) == []


def test_selected_candidates_are_queued_with_their_images(run):
    form_dirs = ["007/ab1", "007/X6", "88/3", "88/X4", "99/X4"]
    job = run(
        scan_batch=[batch_row(7), batch_row(8)],
        batch_label=[(7, " 007 "), (8, "8/8")],
        envelope=[(1, 7), (2, 8)],
        form=[
            form(1, 1, 17, barcode=" ab1 ", company="01"),
            form(2, 1, 13, barcode="two words", company="01"),
            form(3, 2, None, barcode="3", company="01"),
            form(4, 2, 5, barcode="X4"),
            form(5, 1, 5, barcode="X5", company="01"),
            form(6, 1, 8, barcode="X6"),
            form(7, 1, 8, barcode="X7"),
        ],
        form_sorting=[(1, "AB", ago(days=1)), (5, "AB", NOW), (6, "a:b", None)],
        file_listing=listing_rows(
            "image", *(f"v1/day1/{form_dir}/1.TIF" for form_dir in form_dirs)
        ),
    )
    assert collect_sorted(
        publish_feed(job), "form_id", "reason", "unresolved", "line_text"
    ) == [
        (1, "held", None, "007 ab1 01 AB"),
        (2, "invalid_status", "form_barcode", None),
        (3, "no_status", None, "88 3 01 OTHER"),
        (4, "no_company", "batch_barcode", None),
        (6, "unsorted", None, "007 X6  OTHER"),
    ]
    with_feed = published_tables(
        job.output("review-feed").current(), fallback=job.tables
    )
    assert collect_sorted(
        queue_items(replace(job, tables=with_feed)), "seq", "item_name", "n_images"
    ) == [
        (1, "007_ab1_01_AB", 1),
        (3, "88_3_01_OTHER", 1),
        (6, "007_X6__OTHER", 1),
    ]


def test_feed_gaps_are_pending_forms_missing_from_feed_and_ledger(tables):
    barcodes = ["F1", "seen", "missed", None, "sorted"]
    inputs = tables(
        scan_batch=[batch_row(1)],
        batch_label=[(1, "B")],
        envelope=[(1, 1)],
        form=[
            form(form_id, 1, 17, barcode=barcode)
            for form_id, barcode in enumerate(barcodes)
        ],
        form_sorting=[
            (form_id, "AB", NOW if form_id == 4 else None) for form_id in range(5)
        ],
        review_feed_line=FEED_LINES,
        file_listing=FILE_LISTING,
    )
    assert collect_sorted(review.find_feed_gaps(inputs, NOW)) == [
        (2, "B", "missed", "", "AB")
    ]


def test_copy_is_complete_if_size_matches_any_source(tables):
    listing = [
        *listing_rows("image", *(f"v2/day1/B/F/{page}.TIF" for page in "123"), size=10),
        *listing_rows("image", "v1/day1/B/F/1.TIF", "v1/day1/B/F/2.TIF", size=20),
        *listing_rows("Work", "B_F_c_t/", "B_F_c_t/1.TIF", size=10),
        listing_row("Work", "B_F_c_t/2.TIF", size=5),
    ]
    assert collect_sorted(
        review.find_missing_copies(tables(file_listing=listing).file_listing)
    ) == [
        ("B_F_c_t", "2.TIF", "size_differs", "v1/day1/B/F/2.TIF"),
        ("B_F_c_t", "3.TIF", "missing", "v2/day1/B/F/3.TIF"),
    ]


def test_outcome_summary_deduplicates_items_across_areas(tables):
    listing = [
        *listing_rows("Work", "1_A/", "2_A/", mtime=ago(days=9)),
        *listing_rows("Work", "3_A/", "loose/", mtime=ago(days=2)),
        *listing_rows("Release", "1_A/", "2_A/"),
        listing_row("Identified_Breach", "1_A/"),
    ]
    assert collect_sorted(
        review.summarize_outcomes(tables(file_listing=listing).file_listing)
    ) == [
        ("A", 1, 1, 1, 0.5, ago(days=2)),
        ("loose", 1, 0, 0, None, ago(days=2)),
    ]


def test_feed_conflicts_are_later_lines_that_differ_from_first(tables):
    feed = tables(
        review_feed_line=[*FEED_LINES, (7, "B F1 later X"), (8, "B F1 01 AB")]
    ).review_feed_line
    assert collect_sorted(review.find_feed_conflicts(feed)) == [
        ("B", "F1", "later", "X", 5, 2, "01", "AB")
    ]
