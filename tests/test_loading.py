"""Tests for loading batch folders into the workflow tables."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from scanroom.errors import SettingsError
from scanroom.operators import audits, loading
from scanroom.plans.loading import JOB, load_batches
from scanroom.plans.run import Run
from scanroom.sources.tables import Tables, published_tables, read_tables
from scanroom.vocabulary import (
    DATA,
    DATA_BACKUP,
    FIRST_QUEUE,
    POST_OCR,
    POST_OCR_BACKUP,
)
from tests.support.duck import query_duckdb
from tests.support.rows import (
    NOW,
    TICK,
    ago,
    batch_row,
    listing_rows,
    listing_row,
    form,
    collect_published,
    collect_sorted,
)

SETTLED_MTIME = ago(seconds=100)


def make_batch_entries(name, *documents, index=None, mtime=SETTLED_MTIME):
    """Build listing rows for a batch's two folders: one image per document and, by default, a matching index."""
    index_text = (
        "".join(f"{document} 2\n" for document in documents) if index is None else index
    )
    images = [f"{name}/{document}/image.tif" for document in documents]
    return [
        *listing_rows(
            DATA, f"{name}/", f"{name}/docinfo.txt", mtime=mtime, text=index_text
        ),
        *listing_rows(POST_OCR, f"{name}/", *images, mtime=mtime),
    ]


def collect_loaded_forms(job):
    """Return each loaded form's image folder, batch name and envelope id by joining on the foreign keys."""
    version = job.output(JOB).current()
    forms = version.read("form")
    images = version.read("image_files")
    envelopes = version.read("envelope")
    batches = version.read("scan_batch")
    joined = (
        forms.join(images, forms.form_image_id == images.image_id)
        .join(envelopes, forms.form_envelope_id == envelopes.envelope_id)
        .join(batches, envelopes.envelope_batch_id == batches.batch_id)
    )
    return collect_sorted(joined, "backup_path", "batch_name", "envelope_id")


def test_batch_is_settled_when_both_folders_have_no_recent_changes(tables):
    listing = [
        *make_batch_entries("quiet", "1_ENVELOPE"),
        *make_batch_entries("busy", "1_ENVELOPE"),
        listing_row(POST_OCR, "busy/2_FORM/image.tif", mtime=SETTLED_MTIME + TICK),
        listing_row(DATA, "half/", mtime=SETTLED_MTIME),
    ]
    settled = loading.find_settled_batches(
        tables(file_listing=listing).file_listing, NOW
    )
    assert collect_sorted(settled, "batch_name", "last_change", "n_files") == [
        ("quiet", SETTLED_MTIME, 2)
    ]


def test_forms_are_assigned_to_preceding_envelope(run):
    documents = [
        "1_ENVELOPE",
        "2_COVLETT",
        "3_FORM",
        "9_ENVELOPE",
        "10_FORM",
        "11_FORM",
    ]
    job = run(file_listing=make_batch_entries("A", *documents))
    assert collect_sorted(load_batches(job, first_id=500)) == [
        ("A", "processed", None, 2, 3, 1)
    ]
    envelope_by_path = {
        path: envelope for path, _, envelope in collect_loaded_forms(job)
    }
    assert (
        envelope_by_path["A/3_FORM"]
        != envelope_by_path["A/10_FORM"]
        == envelope_by_path["A/11_FORM"]
    )
    letter_envelope_ids = collect_published(
        job, JOB, "covering_letter", "covering_letter_envelope_id"
    )
    assert letter_envelope_ids == [envelope_by_path["A/3_FORM"]]
    assert min(envelope_by_path.values()) >= 500
    assert set(collect_published(job, JOB, "backup_copies", "area", "backup_area")) == {
        (DATA, DATA_BACKUP),
        (POST_OCR, POST_OCR_BACKUP),
    }


def test_invalid_batches_fail_and_queued_batches_wait(run):
    job = run(
        file_listing=[
            *make_batch_entries("A", "1_ENVELOPE", index="junk"),
            *make_batch_entries("B", "1_ENVELOPE", "FORM"),
            *make_batch_entries("C", "1_ENVELOPE", index="1_ENVELOPE 1\n2_FORM 4"),
            *make_batch_entries("D", "1_FORM", "2_ENVELOPE"),
            *make_batch_entries("E", "1_ENVELOPE"),
            listing_row(FIRST_QUEUE, "E/"),
            *make_batch_entries("F", "1_ENVELOPE"),
            listing_row(DATA, "F/batch.failed", mtime=SETTLED_MTIME),
        ]
    )
    assert collect_sorted(load_batches(job), "batch_name", "outcome", "reason") == [
        ("A", "failed", "no_page_index"),
        ("B", "failed", "unnumbered_document"),
        ("C", "failed", "missing_image"),
        ("D", "failed", "outside_envelope"),
        ("E", "waiting", "in_ocr_queue"),
    ]
    assert collect_published(job, JOB, "scan_batch") == []
    assert collect_published(job, JOB, "markers") == [
        (area, f"{name}/batch.failed", NOW)
        for area in (DATA, POST_OCR)
        for name in "ABCD"
    ]


def test_incremental_run_loads_only_new_batches_with_new_ids(run):
    first_batch = make_batch_entries("A", "1_ENVELOPE", "2_FORM")
    load_batches(run(file_listing=first_batch))
    job = run(
        file_listing=first_batch + make_batch_entries("B", "1_ENVELOPE", "2_FORM")
    )
    assert collect_sorted(load_batches(job), "batch_name") == ["B"]
    assert [row[:2] for row in collect_loaded_forms(job)] == [
        ("A/2_FORM", "A"),
        ("B/2_FORM", "B"),
    ]


def test_loads_new_scan_with_reused_batch_name(run):
    load_batches(
        run(file_listing=make_batch_entries("A", "1_ENVELOPE", mtime=ago(days=1)))
    )
    job = run(file_listing=make_batch_entries("A", "1_ENVELOPE"))
    load_batches(job)
    assert collect_published(job, JOB, "scan_batch", "batch_id", "batch_name") == [
        (1, "A"),
        (2, "A"),
    ]


def test_first_id_is_required_without_workflow_tables(spark, run):
    job = run(file_listing=make_batch_entries("A", "1_ENVELOPE"))
    job = replace(job, tables=Tables.of(spark, file_listing=job.tables.file_listing))
    with pytest.raises(SettingsError, match="first id"):
        load_batches(job)
    load_batches(job, first_id=70)
    assert collect_published(job, JOB, "envelope") == [(70, 70)]


def test_updates_pending_batch_status_and_applies_metadata(run):
    form_xml = (
        '<form folder="2_FORM"><barcode>X1</barcode><company>007</company></form>'
    )
    job = run(
        file_listing=make_batch_entries("A", "1_ENVELOPE", "2_FORM"),
        scan_batch=[
            batch_row(3, "A", status=6),
            batch_row(4, "A", NOW, status=1),
            batch_row(5, "A", status=1),
        ],
        form=[form(40, image=900)],
        batch_metadata=[
            (1, DATA, "A", f"<batch><scanner>s1</scanner>{form_xml}</batch>")
        ],
    )
    load_batches(job)
    assert collect_published(job, JOB, "scan_batch") == [
        batch_row(3, "A", status=6),
        batch_row(4, "A", NOW, "s1", status=2),
        batch_row(5, "A", status=1),
    ]
    existing_form, (form_id, _, _, image_id, *codes) = collect_published(
        job, JOB, "form"
    )
    assert (existing_form, codes) == (form(40, image=900), ["X1", None, "007"])
    assert form_id > 40 and image_id > 900
    assert collect_published(job, JOB, "linked_record", "source_table", "image_id") == [
        ("image", image_id)
    ]

    previous_version = job.output(JOB).current()
    assert load_batches(
        replace(job, tables=published_tables(previous_version, job.tables))
    ).isEmpty()
    assert set(previous_version.paths("form")) < set(
        job.output(JOB).current().paths("form")
    )
    assert len(collect_published(job, JOB, "form")) == 2


@pytest.fixture(scope="module")
def sample_load(spark, samples, tmp_path_factory):
    job = Run(
        read_tables(spark, str(samples / "sf0.01")),
        str(tmp_path_factory.mktemp("out")),
        NOW,
    )
    return job, dict(collect_sorted(load_batches(job), "batch_name", "outcome"))


def test_sample_load_preserves_existing_rows_and_adds_no_duplicate_or_orphan_keys(
    sample_load,
):
    job, _ = sample_load
    before = job.tables
    after = published_tables(job.output(JOB).current(), job.tables)
    for name, key in loading.LOADED_TABLES.items():
        keys_before = collect_sorted(before[name], key)
        keys_after = collect_sorted(after[name], key)
        assert len(keys_after) == len(set(keys_after)) and set(keys_before) <= set(
            keys_after
        )
        assert len(keys_after) > len(keys_before) or name == "scan_batch"
    is_loaded = F.col("batch_id").isin(
        collect_published(job, JOB, "loaded_batches", "batch_id")
    )
    for tables, status in ((before, 1), (after, 2)):
        assert set(
            collect_sorted(tables.scan_batch.where(is_loaded), "batch_status_id")
        ) == {status}
    orphans = [
        collect_sorted(audits.missing_keys(audits.count_references(t)))
        for t in (before, after)
    ]
    assert orphans[0] == orphans[1]


def test_sample_load_matches_sequential_folder_traversal(samples, sample_load):
    (job, outcomes), extract = sample_load, str(samples / "sf0.01")
    listing = query_duckdb(
        extract,
        f"SELECT rel_path FROM file_listing WHERE area = '{POST_OCR}' AND is_dir",
    )
    parts = [
        path.split("/")
        for path in listing["rel_path"].to_pylist()
        if path.count("/") == 1
    ]
    documents = [
        (name, int(folder.split("_")[0]), folder.split("_")[1], folder)
        for name, folder in parts
        if outcomes.get(name) == "processed" and not folder.startswith(".")
    ]
    expected = []
    for name, _, doc_type, folder in sorted(documents):
        if doc_type == "ENVELOPE":
            expected.append([])
        elif doc_type != "COVLETT":
            expected[-1].append(f"{name}/{folder}")

    forms_by_envelope = {}
    for path, _, envelope in collect_loaded_forms(job):
        forms_by_envelope.setdefault(envelope, []).append(path)
    assert len(forms_by_envelope) > 10
    assert sorted(forms_by_envelope.values()) == sorted(
        sorted(forms) for forms in expected if forms
    )
