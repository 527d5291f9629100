"""End-to-end tests for the scan intake cycle, including resuming after a failure."""

from collections import Counter
from dataclasses import replace

import pytest

from scanroom.operators import expiry
from scanroom.plans import intake
from scanroom.plans.intake import JOB, get_cycle_status, run_cycle
from scanroom.plans.run import Run
from scanroom.queries.catalog import load_sql
from scanroom.sources.tables import read_tables
from scanroom.vocabulary import (
    DATA,
    DATA_BACKUP,
    POST_OCR,
    POST_OCR_BACKUP,
    PRE_OCR,
    PRE_OCR_BACKUP,
    SECOND_QUEUE,
)
from tests.support.duck import query_duckdb
from tests.support.rows import (
    NOW,
    ago,
    collect_alerts,
    batch_row,
    listing_rows,
    make_tables,
    collect_published,
    collect_sorted,
)
from tests.support.stops import stop, stopping_at

EARLIER_MTIME = {"mtime": ago(hours=1)}
INPUT_TABLES = {
    "scan_batch": [batch_row(1, "retried", status=1)],
    "file_listing": [
        *listing_rows(
            DATA,
            "retried/",
            "retried/docinfo.txt",
            text="1_ENVELOPE 1",
            size=12,
            **EARLIER_MTIME,
        ),
        *listing_rows(
            POST_OCR,
            "retried/",
            "retried/batch.failed",
            "retried/1_ENVELOPE/a.tif",
            **EARLIER_MTIME,
        ),
        *listing_rows(DATA_BACKUP, "retried/docinfo.txt", "retried/older.txt"),
        *listing_rows(DATA, "faulty/", "faulty/batch.failed", size=0, **EARLIER_MTIME),
        *listing_rows(POST_OCR, "faulty/", **EARLIER_MTIME),
        *listing_rows(
            PRE_OCR,
            "s1/new/",
            "s1/new/batch.scanned",
            "s1/new/1_COVLETT/",
            "s1/new/2_FORM/",
        ),
        *listing_rows(PRE_OCR, "s1/new/1_COVLETT/a.tif", "s1/new/2_FORM/a.tif", size=5),
        *listing_rows(PRE_OCR, "hollow/batch.scanned", "hollow/.lock"),
        *listing_rows(PRE_OCR, "outer/batch.scanned", "outer/inner/batch.scanned"),
        *listing_rows(PRE_OCR_BACKUP, "again/a.tif"),
        *listing_rows("logs", "untouched.log"),
    ],
    "resubmitted_listing": listing_rows(
        PRE_OCR, "again/batch.scanned", "again/a.tif", "again/b.tif"
    ),
}


@pytest.fixture(scope="module")
def cycle(spark, tmp_path_factory):
    """Interrupt a cycle in its last step, then resume it without rerunning the completed steps."""
    job = Run(
        make_tables(spark, "noon", **INPUT_TABLES),
        str(tmp_path_factory.mktemp("out")),
        NOW,
    )
    with stopping_at(expiry, "processed_batches"):
        run_cycle(job)
    assert job.output(JOB).current().number == 0
    assert list(get_cycle_status(job).values()) == [
        "finished",
        "finished",
        "finished",
        "pending",
    ]
    for snapshot in (None, "evening"):
        other_job = replace(job, tables=make_tables(spark, snapshot, **INPUT_TABLES))
        assert set(get_cycle_status(other_job).values()) == {"pending"}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(intake, "load_into", stop)
        patch.setattr(intake, "ready_entries", stop)
        return job, collect_sorted(run_cycle(job))


def test_cycle_returns_file_changes(cycle):
    _, changes = cycle
    assert changes == [
        (DATA, "retried/docinfo.txt", "removed", None),
        (DATA_BACKUP, "retried/docinfo.txt", "resized", 12),
        (SECOND_QUEUE, "new/2_FORM/a.tif", "added", 5),
        (POST_OCR, "faulty/batch.failed", "added", 0),
        (POST_OCR, "new/1_COVLETT/a.tif", "added", 5),
        (POST_OCR, "retried/1_ENVELOPE/a.tif", "removed", None),
        (POST_OCR, "retried/batch.failed", "removed", None),
        (POST_OCR_BACKUP, "retried/1_ENVELOPE/a.tif", "added", 1),
        (PRE_OCR, "hollow/.lock", "removed", None),
        (PRE_OCR, "hollow/batch.scanned", "removed", None),
        (PRE_OCR, "s1/new/1_COVLETT/a.tif", "removed", None),
        (PRE_OCR, "s1/new/2_FORM/a.tif", "removed", None),
        (PRE_OCR, "s1/new/batch.scanned", "removed", None),
        (PRE_OCR_BACKUP, "hollow/.lock", "added", 1),
        (PRE_OCR_BACKUP, "new/1_COVLETT/a.tif", "added", 5),
        (PRE_OCR_BACKUP, "new/2_FORM/a.tif", "added", 5),
    ]


def test_colliding_and_nested_batches_are_held_with_one_alert_each(cycle):
    job, _ = cycle
    held_batches = [
        ("again", "collision"),
        ("outer", "nested"),
        ("outer/inner", "nested"),
    ]
    assert collect_published(job, JOB, "held_batches") == held_batches
    assert collect_alerts(job, "check_name") == ["batch_held"] * 3 + ["job_failed"]


def test_updated_listing_and_tables_are_published_together(cycle):
    job, _ = cycle
    listing = collect_published(job, JOB, "file_listing", "area", "rel_path")
    assert len(listing) == len(set(listing))
    assert {
        (PRE_OCR, "again/b.tif"),
        (SECOND_QUEUE, "new"),
        ("logs", "untouched.log"),
    } < {*listing}
    assert not {(PRE_OCR, "s1/new"), (DATA, "retried"), (POST_OCR, "retried")} & set(
        listing
    )
    assert collect_published(job, JOB, "scan_batch", "batch_id", "batch_status_id") == [
        (1, 2)
    ]
    assert collect_published(job, JOB, "envelope") == [(1, 1)]
    assert set(get_cycle_status(job).values()) == {"finished"}


def is_within(path, folder):
    return f"{path}/".startswith(f"{folder}/")


def test_sample_changes_match_file_system_simulation(spark, samples, tmp_path):
    extract = str(samples / "sf0.01")
    job = Run(read_tables(spark, extract), str(tmp_path), NOW)
    changes = collect_sorted(run_cycle(job))

    def query_combined_listings(statement):
        union_sql = "FROM file_listing UNION ALL BY NAME FROM resubmitted_listing"
        sql = f"WITH seen AS ({union_sql}) FROM (WITH file_listing AS (FROM seen) FROM ({statement}))"
        return [tuple(row.values()) for row in query_duckdb(extract, sql).to_pylist()]

    # Map each (area, path) to its size, or to None for a directory.
    sizes_sql = "SELECT area, rel_path, if(is_dir, NULL, size_bytes) FROM file_listing"
    initial_fs = {
        (area, path): size for area, path, size in query_combined_listings(sizes_sql)
    }
    backup_areas = {DATA: DATA_BACKUP, POST_OCR: POST_OCR_BACKUP}

    def find_markers(marker):
        return [
            (a, p) for a, p in fs if a in backup_areas and p.split("/")[-1] == marker
        ]

    fs = dict(initial_fs)
    for key in find_markers("batch.failed"):
        if fs[key] is not None:
            del fs[key]
    for name, outcome in collect_published(
        job, JOB, "outcomes", "batch_name", "outcome"
    ):
        if outcome == "processed":
            batch_entries = [
                (a, p) for a, p in fs if a in backup_areas and is_within(p, name)
            ]
            fs |= {
                (backup_areas[area], path): fs[area, path]
                for area, path in batch_entries
            }
        if outcome != "waiting":
            fs |= {(area, f"{name}/batch.{outcome}"): 0 for area in backup_areas}

    ready_paths = [
        row[0] for row in query_combined_listings(load_sql("batch_disposition"))
    ]
    backups = query_combined_listings(load_sql("pre_ocr_backup_plan"))
    plan = query_combined_listings(load_sql("route_scanned_batches"))
    plan += [
        (folder, path, PRE_OCR_BACKUP, dest_path)
        for folder, path, dest_path, *_ in backups
    ]
    copies = [
        (folder, (area, dest_path), fs[PRE_OCR, path])
        for folder, path, area, dest_path in plan
        if area
    ]
    copies = [copy for copy in copies if copy[2] is not None]
    n_sources = Counter(dest for _, dest, _ in copies)
    held_paths = {
        folder for folder, dest, _ in copies if dest in fs or n_sources[dest] > 1
    }
    held_paths |= {
        x
        for a in ready_paths
        for b in ready_paths
        if a != b and is_within(a, b)
        for x in (a, b)
    }
    fs |= {dest: size for folder, dest, size in copies if folder not in held_paths}

    deleted_folders = [
        (PRE_OCR, folder) for folder in ready_paths if folder not in held_paths
    ]
    deleted_folders += [
        (area, path.rpartition("/")[0])
        for area, path in find_markers("batch.processed")
    ]
    final_fs = {
        (area, path): size
        for (area, path), size in fs.items()
        if not any(
            area == folder_area and is_within(path, folder)
            for folder_area, folder in deleted_folders
        )
    }
    sizes = [
        (*key, initial_fs.get(key), final_fs.get(key))
        for key in sorted({*initial_fs, *final_fs})
    ]
    assert changes == [
        (
            area,
            path,
            (
                "added"
                if old_size is None
                else "removed" if new_size is None else "resized"
            ),
            new_size,
        )
        for area, path, old_size, new_size in sizes
        if old_size != new_size
    ]
    assert (
        collect_published(job, JOB, "held_batches", "batch_path")
        == sorted(held_paths)
        != []
    )
