"""Test queries on a small sample dataset against manually calculated results."""

from datetime import date, datetime

import pytest

from scanroom.queries.catalog import get_all_queries
from scanroom.session import parallel_map
from scanroom.vocabulary import DATA, FIRST_QUEUE, POST_OCR, PRE_OCR, SECOND_QUEUE
from tests.support.rows import (
    NOW,
    ago,
    batch_row,
    listing_rows,
    listing_row,
    event_row,
    form,
    collect_sorted,
    write_extract,
)

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
LAST_OF_JANUARY = datetime(2024, 1, 31, 23, 59, 59)
YESTERDAY = ago(days=1)

INPUT_TABLES = {
    "staff_account": [(1, "ann"), (2, "ann"), (88, None)],
    "form_status_type": [(17, "held")],
    "scan_batch": [
        batch_row(1, "due", ago(days=14), "scan_sim_1", 6, ago(days=40)),
        batch_row(2, "blocked", ago(days=8), "scan_sim_3", 6, ago(days=30)),
        batch_row(3, "empty", ago(days=7), "scan_sim_1", 6, ago(days=29)),
        batch_row(4, "future", ago(days=-8), "SCAN_NI", 2),
        batch_row(5, "undated", None, "scan_ni", 6),
    ],
    "envelope": [(1, 1), (2, 2), (4, 4), (5, 5), (6, None)],
    "form": [
        form(1, 1, 8, image=70, barcode=" X1 "),
        form(2, 1, None, image=70, barcode="X1"),
        form(3, 2, 17, barcode="X1"),
        form(4, 4, 17, barcode="x1"),
        form(5, 5, 99, barcode="X1\t"),
        form(6, 6, 8, barcode="07"),
        form(7, None, 17, barcode="07"),
        *(form(number, barcode=" ") for number in (8, 9)),
    ],
    "covering_letter": [(1, 1, 70), (2, 1, None)],
    "form_event": [
        *[event_row(1, 3, LAST_OF_JANUARY)] * 2,
        event_row(3, 19, YESTERDAY),
        event_row(99, 3, YESTERDAY),
        event_row(99, 3, YESTERDAY, creator=2),
        event_row(99, 3, NOW, creator=2),
        event_row(None, 3, YESTERDAY),
        event_row(1, 3, YESTERDAY, creator=404),
        event_row(1, 3, None),
    ],
    "batch_event": [
        (None, 6, 88, YESTERDAY),
        (1, 6, 1, YESTERDAY),
        (1, 5, 88, YESTERDAY),
    ],
    "file_listing": [
        *listing_rows(
            PRE_OCR, "batch.scanned", "s1/B/batch.scanned", "C/batch.scanned", size=0
        ),
        *listing_rows(
            PRE_OCR,
            "D/batch.scanned",
            "C/1_COVLETT/",
            "C/1_COVLETT/2_FORM/",
            "C/3_FORM/",
        ),
        listing_row(
            PRE_OCR, "C/3_FORM/unlisted/.a.tif", size=8_500_001, mtime=ago(days=3)
        ),
        listing_row(PRE_OCR, "C/3_FORM2/"),
        listing_row(PRE_OCR, "C/3_FORM2/a.tif", size=8_500_000),
        listing_row(DATA, "B/docinfo.txt", text="a 151\r\nb 999 x"),
        listing_row(DATA, "C/docinfo.txt", text="a 150\nb 0"),
        listing_row(SECOND_QUEUE, "deep/NI_1"),
        listing_row("ledger", "B/seen/"),
    ],
    "file_event": [
        (PRE_OCR, "C/batch.scanned", "created", None),
        (PRE_OCR, "C/batch.scanned", "removed", NOW),
        (PRE_OCR, "C/batch.scanned", "created", NOW),
        (PRE_OCR, "batch.scanned", "created", NOW),
    ],
    "review_feed_line": [
        (4, "B F late X"),
        (3, "B:F 01 "),
        (5, "B seen 1 X"),
        (6, "B  1"),
        (7, "b F\r"),
    ],
}

EXPECTED = {
    "staff_productivity_rollup": [
        ("account", 1, None, 3, 1, 1, 2),
        ("account", 2, None, 2, 0, 0, 2),
        ("account", 88, None, 0, 0, 1, 1),
        ("account_month", 1, JANUARY, 2, 0, 0, 1),
        ("account_month", 1, FEBRUARY, 1, 1, 1, 1),
        ("account_month", 2, FEBRUARY, 2, 0, 0, 2),
        ("account_month", 88, FEBRUARY, 0, 0, 1, 1),
        ("month", None, JANUARY, 2, 0, 0, 1),
        ("month", None, FEBRUARY, 3, 1, 2, 2),
        ("total", None, None, 5, 1, 2, 3),
    ],
    "scan_volume_trend": [
        ("cardiff", date(2024, 2, 1), 1, 2, 2),
        ("cardiff", date(2024, 2, 7), 1, 1, 3),
        ("cardiff", date(2024, 2, 8), 1, 0, 1),
        ("other", date(2024, 2, 23), 1, 1, 1),
    ],
    "open_form_ageing": [
        (17, 0, "held", 1, 1, 0),
        (17, 1, "held", 1, 1, 1),
        (99, None, None, 1, 1, 0),
    ],
    "rescanned_barcodes": [("07", 2, 1, 0, 6, 7), ("X1", 3, 1, 2, 1, 3)],
    "purge_forecast": [
        (date(2024, 2, 15), False, 1, 2, 4),
        (date(2024, 2, 15), True, 1, 1, 1),
        (date(2024, 2, 16), False, 1, 0, 0),
    ],
    "purge_key_expansion": [
        (1, "envelope", 1),
        (1, "form", 1),
        (1, "form", 2),
        (1, "form_image", 70),
        (1, "letter", 1),
        (1, "letter", 2),
        (1, "letter_image", 70),
    ],
    "folder_sizes": [
        (PRE_OCR, "C/1_COVLETT", 0, 0, None),
        (PRE_OCR, "C/1_COVLETT/2_FORM", 0, 0, None),
        (PRE_OCR, "C/3_FORM", 1, 8_500_001, ago(days=3)),
        (PRE_OCR, "C/3_FORM2", 1, 8_500_000, NOW),
        ("ledger", "B/seen", 0, 0, None),
    ],
    "batch_page_bypass": [
        ("C", "C", PRE_OCR, 150, False),
        ("D", "D", PRE_OCR, 1, False),
        ("s1/B", "B", "s1", 151, True),
    ],
    "stream_daily_counts": [
        ("identification", date(2024, 1, 31), "ann", 2),
        ("identification", date(2024, 2, 14), "ann", 2),
        ("storage", date(2024, 2, 14), None, 1),
    ],
    "stream_document_routes": [
        ("C", "C/1_COVLETT", "kind", POST_OCR),
        ("C", "C/1_COVLETT/2_FORM", "enclosed", POST_OCR),
        ("C", "C/3_FORM", "oversized", POST_OCR),
        ("C", "C/3_FORM2", "ocr", FIRST_QUEUE),
    ],
    "stream_review_items": [
        ("B", "F", 3, "B_F_01_01"),
        ("b", "F\r", 7, "b_F\r_F\r_F\r"),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    extract = write_extract(tmp_path_factory.mktemp("office"), **INPUT_TABLES)
    query_results = parallel_map(
        spark,
        lambda name: collect_sorted(get_all_queries()[name](spark, extract)),
        EXPECTED,
    )
    return dict(zip(EXPECTED, query_results))


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(name, results):
    assert results[name] == EXPECTED[name]
