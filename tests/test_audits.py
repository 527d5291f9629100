"""Tests for reconciling tables against files on disk, and files against their backups."""

from scanroom.operators import audits
from scanroom.vocabulary import (
    DATA,
    DATA_BACKUP,
    POST_OCR,
    POST_OCR_BACKUP,
    PRE_OCR,
    PRE_OCR_BACKUP,
)
from tests.support.rows import (
    NOW,
    TICK,
    ago,
    batch_row,
    listing_rows,
    listing_row,
    form,
    collect_sorted,
)


def test_detects_unknown_lost_and_leftover_batches(tables):
    statuses = [
        ("NI_lost", 1),
        ("NI_done", 6),
        ("NI_mixed", 6),
        ("NI_mixed", None),
        ("EFS_1", 1),
    ]
    inputs = tables(
        scan_batch=[
            batch_row(n, name, status=status)
            for n, (name, status) in enumerate(statuses)
        ],
        file_listing=listing_rows(
            DATA, "NI_done/", "a/NI_done/", "NI_mixed/", "NI_new/", "NI_lost"
        ),
    )
    assert collect_sorted(
        audits.reconcile_folders(inputs.scan_batch, inputs.file_listing)
    ) == [
        ("NI_done", "left_over", 2, 1),
        ("NI_lost", "lost", 0, 1),
        ("NI_new", "unknown", 1, 0),
    ]


def test_reconciles_page_index_with_folders(tables):
    listing = [
        *listing_rows(
            PRE_OCR,
            "s/B/batch.scanned",
            "s/B/fine/",
            "s/B/twice/",
            "s/B/extra/",
            "s/B/file",
        ),
        listing_row(
            DATA,
            "B/docinfo.txt",
            text="fine 1\nfine 01\ntwice 2\ntwice 3\nfile 4\nextra x",
        ),
    ]
    assert collect_sorted(
        audits.reconcile_page_indexes(tables(file_listing=listing).file_listing)
    ) == [
        ("s/B", "extra", "not_indexed", None),
        ("s/B", "file", "not_on_disk", 4),
        ("s/B", "twice", "conflict", 3),
    ]


def test_compares_only_batches_present_in_both_backups(tables):
    listing = [
        *listing_rows(
            PRE_OCR_BACKUP,
            "A/",
            "A/1.tif",
            "A/2.tif",
            "A/3.tif",
            "B/",
            "B/1.tif",
            size=5,
        ),
        *listing_rows(POST_OCR_BACKUP, "A/", "A/1.tif", "A/3.tif/", size=5),
        listing_row(POST_OCR_BACKUP, "A/2.tif", size=4),
    ]
    assert collect_sorted(
        audits.find_backup_gaps(tables(file_listing=listing).file_listing)
    ) == [
        ("A/2.tif", "A", "size_differs", 5, 4),
        ("A/3.tif", "A", "missing", 5, None),
    ]


def test_loaded_batch_requires_files_in_matching_backup_area(tables):
    listing = [
        *listing_rows(
            POST_OCR, "A/batch.processed", "A/1.tif", "A/2.tif", "A/3.tif", "B/1.tif"
        ),
        listing_row(POST_OCR_BACKUP, "A/1.tif"),
        listing_row(POST_OCR_BACKUP, "A/2.tif", size=0),
        listing_row(DATA_BACKUP, "A/3.tif"),
    ]
    assert collect_sorted(
        audits.find_files_without_backup(tables(file_listing=listing).file_listing)
    ) == [
        (POST_OCR, "A/2.tif", "size_differs", 1, 0),
        (POST_OCR, "A/3.tif", "missing", 1, None),
    ]


def test_detects_stale_locks(tables):
    cutoff = ago(hours=24)
    locks = [
        (2, 1, cutoff),
        (2, 1, cutoff - TICK),
        (2, 2, NOW),
        (1, 2, NOW),
        (1, 1),
        (3, 9),
    ]
    inputs = tables(
        form=[form(1, status=None), form(2, status=8)],
        covering_letter=[(2,)],
        linked_record=[
            (n, "entity_lock", None, None, *lock) for n, lock in enumerate(locks)
        ],
    )
    assert collect_sorted(
        audits.find_stale_locks(inputs, NOW), "record_id", "entity", "finding"
    ) == [
        (1, "form", "expired"),
        (2, "form", "form_closed"),
        (4, "letter", "no_entity"),
    ]


def test_reconciles_metadata_with_loaded_forms_by_barcode(tables):
    forms_xml = "".join(
        f"<form><barcode>{code}</barcode></form>" for code in ["A", "B", "B", ""]
    )
    inputs = tables(
        batch_metadata=[
            (1, DATA_BACKUP, "loaded", f"<batch>{forms_xml}</batch>"),
            (2, DATA_BACKUP, "unreadable", None),
            (3, DATA, "waiting", f"<batch>{forms_xml}</batch>"),
        ],
        scan_batch=[batch_row(1, "loaded"), batch_row(2, "unreadable")],
        envelope=[(1, 1), (2, 2)],
        form=[form(9, 2, barcode="A")]
        + [
            form(form_id, 1, barcode=code)
            for form_id, code in enumerate([" A", "B", "C", " "])
        ],
    )
    mismatches = collect_sorted(audits.reconcile_metadata(inputs))
    assert mismatches == [("loaded", "B", 2, 1), ("loaded", "C", 0, 1)]
