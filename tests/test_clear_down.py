"""Tests for the file retention jobs and their nightly run."""

from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from scanroom.operators import expiry, subtrees
from scanroom.plans.clear_down import (
    NIGHTLY,
    run_clear_down,
    run_nightly,
    get_nightly_status,
)
from scanroom.plans.run import Run
from scanroom.sources.tables import published_tables, read_tables
from scanroom.vocabulary import DATA, DATA_BACKUP, HEADERS, LOGS, POST_OCR, RESCAN
from tests.support.properties import few_examples
from tests.support.rows import (
    NOW,
    TICK,
    ago,
    collect_alerts,
    append_table_file,
    listing_rows,
    listing_row,
    make_tables,
    collect_published,
    collect_sorted,
)
from tests.support.stops import stopping_at

BACKUP_ENTRIES = [
    *listing_rows(
        DATA_BACKUP, "ENW_1/", "ENW_1/SC_2/", "ENW_file", "SCAN/", mtime=ago(days=29)
    ),
    *listing_rows(
        DATA_BACKUP, "ENW_1/young.tif", "ENW_1/SC_2/x/deep.tif", "ENW_10/a.tif", size=10
    ),
    listing_row(DATA_BACKUP, "ENW_10/", mtime=ago(days=29) + TICK),
    listing_row(RESCAN, "old/NI_1/", mtime=ago(days=16)),
    *listing_rows(RESCAN, "NI_2/", "NI_2/a.tif", mtime=ago(days=15), size=3),
    *listing_rows(HEADERS, "a.pdf", "b.PDF", mtime=ago(days=29), size=7),
]
LOG_FILES = [
    *listing_rows(
        LOGS, "monitoring/a/catalog", "monitoring/old.log/", mtime=ago(days=91)
    ),
    *listing_rows(
        LOGS, "monitoring/a.log.gz", "monitoring2/a.log", "a.log", mtime=ago(days=91)
    ),
    listing_row(LOGS, "monitoring/young.log", mtime=ago(days=91) + TICK),
]
MARKER_ENTRIES = [
    *listing_rows(
        DATA, "A/", "A/batch.processed", "A/batch.failed", "A/in/batch.processed"
    ),
    *listing_rows(
        POST_OCR, "A/", "A/batch.failed", "B/batch.failed/", "batch.processed"
    ),
]
REVIEW_ENTRIES = listing_rows("Release", "1_a/", "1_a/p.TIF", "9.txt", "0_b/", "x/1_c/")


def test_backups_expire_recursively_by_age_in_whole_days(run):
    job = run(file_listing=BACKUP_ENTRIES)
    assert collect_sorted(run_clear_down(job, "backups")) == [
        (DATA_BACKUP, "ENW_1", "backup", 4, 20),
        (HEADERS, "a.pdf", "header", 1, 7),
        (RESCAN, "old/NI_1", "rescan", 1, 0),
    ]
    remaining = published_tables(job.output("clear-down-backups").current())
    assert remaining.file_listing.count() == len(BACKUP_ENTRIES) - 6
    assert collect_sorted(run_clear_down(Run(remaining, job.out, NOW), "backups")) == []
    assert (
        len(collect_published(job, "clear-down-backups", "file_listing"))
        == len(BACKUP_ENTRIES) - 6
    )


def test_forecast_uses_earliest_expiry_per_file(tables):
    forecast_df = expiry.forecast_expiry(
        tables(file_listing=BACKUP_ENTRIES).file_listing, NOW
    )
    assert collect_sorted(forecast_df) == [
        (DATA_BACKUP, None, 1, 1),
        (DATA_BACKUP, date(2024, 2, 15), 3, 30),
        (HEADERS, None, 1, 7),
        (HEADERS, date(2024, 2, 15), 1, 7),
        (RESCAN, date(2024, 2, 16), 1, 3),
    ]


def test_expiry_rule_matches_prefixes_literally(tables):
    inputs = tables(
        file_listing=listing_rows("tmp", "a.(b/", "a.(b/c", "ax(b/", mtime=ago(days=1))
    )
    rule = expiry.ExpiryRule("scratch", ("tmp",), keep_days=0, prefixes=("a.(",))
    expired_df = expiry.expired_entries(inputs.file_listing, NOW, [rule])
    assert collect_sorted(expired_df) == [("tmp", "a.(b", "scratch", 2, 1)]


def test_logs_expire_only_in_job_folders(run):
    removed_df = run_clear_down(run(file_listing=LOG_FILES), "logs", log_days=90)
    assert collect_sorted(removed_df, "rel_path", "age_days") == [
        ("monitoring/a/catalog", 91)
    ]


def test_removes_only_failure_markers(run):
    job = run(file_listing=MARKER_ENTRIES)
    removed_df = run_clear_down(job, "failed-markers")
    assert collect_sorted(removed_df, "area", "batch_path") == [
        (DATA, "A"),
        (POST_OCR, "A"),
    ]
    assert (
        len(collect_published(job, "clear-down-failed-markers", "file_listing"))
        == len(MARKER_ENTRIES) - 2
    )


def test_processed_batches_are_detected_per_area(tables):
    processed_df = expiry.processed_batches(
        tables(file_listing=MARKER_ENTRIES).file_listing
    )
    assert collect_sorted(processed_df) == [(DATA, "A", "processed", 3, 3)]


def test_released_reviews_start_with_nonzero_digit(tables):
    released_df = expiry.released_reviews(
        tables(file_listing=REVIEW_ENTRIES).file_listing
    )
    assert collect_sorted(released_df, "rel_path", "n_entries", "n_bytes") == [
        ("1_a", 2, 1),
        ("9.txt", 1, 1),
    ]


def test_clear_down_rejects_invalid_arguments(run):
    with pytest.raises(ValueError, match="days to keep"):
        run_clear_down(run(), "logs")
    with pytest.raises(ValueError, match="jobs are"):
        run_nightly(run(), 90, ["everything"])


def test_clear_down_fails_without_a_listing(spark, tmp_path):
    job = Run(read_tables(spark, str(tmp_path / "nothing")), str(tmp_path / "out"), NOW)
    with pytest.raises(AnalysisException):
        run_clear_down(job, "backups")
    assert collect_alerts(job) == [("job_failed", 1)]


def test_nightly_run_skips_finished_jobs_and_publishes_last(run, monkeypatch):
    def crash(*_, **__):
        raise OSError("stopped")

    job = run(
        snapshot="tonight",
        file_listing=BACKUP_ENTRIES + LOG_FILES + MARKER_ENTRIES + REVIEW_ENTRIES,
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(expiry, "released_reviews", crash)
        run_nightly(job, 90)
    assert job.output(NIGHTLY).current().number == 0
    pending = [
        name
        for name, status in get_nightly_status(job, 90).items()
        if status == "pending"
    ]
    assert pending == ["released-reviews"]

    monkeypatch.setattr(expiry, "outermost_totals", crash)
    assert collect_sorted(run_nightly(job, 90), "area", "n_removed", "n_kept") == [
        (DATA, 4, 0),
        (DATA_BACKUP, 4, 4),
        (HEADERS, 1, 1),
        (POST_OCR, 1, 3),
        (RESCAN, 1, 2),
        ("Release", 3, 2),
        (LOGS, 1, 5),
    ]
    assert set(get_nightly_status(job, 90).values()) == {"finished"}
    assert len(collect_published(job, NIGHTLY, "file_listing")) == 17


@pytest.mark.parametrize("is_extract", [True, False])
def test_nightly_run_restarts_on_changed_or_unknown_snapshot(
    spark, run, tmp_path, is_extract
):
    all_rows = []

    def append_and_create_run(*rows):
        all_rows.extend(rows)
        append_table_file(tmp_path, "file_listing", rows, "disk=1")
        in_memory_run = run(file_listing=all_rows)
        return (
            Run(read_tables(spark, str(tmp_path)), in_memory_run.out, NOW)
            if is_extract
            else in_memory_run
        )

    jobs = ["failed-markers"]
    with stopping_at(expiry, "space_summary"):
        run_nightly(
            append_and_create_run(listing_row(DATA, "A/batch.failed")), None, jobs
        )
    summary_df = run_nightly(
        append_and_create_run(listing_row(DATA, "B/batch.failed")), None, jobs
    )
    assert collect_sorted(summary_df, "n_removed", "n_kept") == [(2, 0)]


AREA_PATHS = st.tuples(
    st.sampled_from(["x", "y"]),
    st.lists(st.sampled_from(["a", "ab", "b"]), min_size=1, max_size=4).map("/".join),
)


@few_examples
@given(listed=st.sets(AREA_PATHS, min_size=15), roots=st.sets(AREA_PATHS, max_size=6))
def test_exclude_subtrees_matches_prefix_filter(spark, listed, roots):
    def make_listing(entries):
        return make_tables(
            spark, file_listing=[listing_row(*entry) for entry in entries]
        ).file_listing

    def is_removed(area, path):
        return any(
            area == root_area and f"{path}/".startswith(f"{root}/")
            for root_area, root in roots
        )

    remaining_df = subtrees.exclude_subtrees(make_listing(listed), make_listing(roots))
    assert collect_sorted(remaining_df, "area", "rel_path") == sorted(
        p for p in listed if not is_removed(*p)
    )
