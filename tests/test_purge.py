"""Tests for the retention purge: eligibility, cascading deletes and failure recovery."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from scanroom.errors import SchemaError
from scanroom.operators import image_sharing, purge
from scanroom.operators.workflow import filter_linked_records
from scanroom.plans.purge import (
    backfill_purges,
    build_post_purge_run,
    purge_linked_tables,
    run_purge,
    start_purge,
)
from scanroom.plans.run import Run
from scanroom.sources.schemas import LINKED_COLUMNS
from scanroom.sources.tables import Tables, read_tables
from tests.support.rows import (
    NOW,
    TICK,
    ago,
    collect_alerts,
    batch_row,
    append_table_file,
    event_row,
    form,
    collect_published,
    collect_sorted,
    write_extract,
)


def finished(batch_id, days_ago=40):
    return batch_row(batch_id, status=6, processed=ago(days=days_ago))


# Batch 1 is purged, along with form 100 (image 500) and letter 200 (image 600). Batch 2 is blocked
# and batch 3 is within the retention period. Letter 100 and form 200 are retained, even though
# they share their ids with the purged form and letter.
PURGED_LINKS = [
    (1, "image", None, 500),
    (2, "image", None, 600),
    (3, "image_event", None, 500),
    (4, "image_exception", None, 500),
    (5, "image_comment", None, 500),
    (6, "form_issue", 100),
    (7, "attachment", 100, 700),
    (8, "attachment", 200, 500),
    (9, "entity_lock", None, None, 2, 100),
    (10, "entity_lock", None, None, 1, 200),
]
RETAINED_LINKS = [
    (11, "image", 100, 700),
    (12, "image_event", None, 600),
    (13, "form_issue", 200, 500),
    (14, "attachment", 200, 600),
    (15, "attachment", None, None),
    (16, "entity_lock", 100, 500, 1, 100),
    (17, "entity_lock", None, None, 2, 200),
    (18, "entity_lock", None, None, 3, 100),
    (19, "unheard_of", 100, 500, 2, 100),
]
INPUT_TABLES = {
    "scan_batch": [finished(1), finished(2), finished(3, days_ago=29)],
    "envelope": [(10, 1), (20, 2), (30, 3), (40, None)],
    "form": [
        form(100, 10, 8, 500),
        form(200, 20, 5, 500),
        form(300, 30, 8),
        form(400, None, 8),
    ],
    "covering_letter": [(200, 10, 600), (100, 20, None)],
    "form_event": [event_row(form_id, 3, NOW) for form_id in (100, 100, 99, 200, None)],
    "batch_event": [(1, 6), (2, 6), (None, 6)],
    "linked_record": PURGED_LINKS + RETAINED_LINKS,
}


def build_deletions(inputs, *batch_ids):
    batches = inputs.scan_batch.where(F.col("batch_id").isin(*batch_ids)).select(
        "batch_id"
    )
    return purge.Deletions(batches, purge.get_documents_in_batches(inputs, batches))


@pytest.mark.parametrize(
    ("as_of", "due"),
    [(NOW, [1, 2]), (datetime(2024, 2, 15), [1]), (datetime(2024, 2, 16), [1, 2])],
)
def test_retention_check_truncates_only_processed_date_to_midnight(tables, as_of, due):
    cutoff = datetime(2024, 1, 17)
    dates = [datetime(2024, 1, 15, 23), cutoff - TICK, cutoff, None]
    batches = [
        batch_row(n, status=6, processed=day) for n, day in enumerate(dates, start=1)
    ]
    inputs = tables(
        scan_batch=[*batches, batch_row(9, status=5, processed=ago(days=99))]
    )
    assert collect_sorted(purge.find_due_batches(inputs.scan_batch, as_of)) == due


def test_open_form_blocks_purge_but_null_status_does_not(tables):
    inputs = tables(
        scan_batch=[finished(1), finished(2), finished(3)],
        envelope=[(10, 1), (20, 2), (21, 2)],
        form=[form(1, 10, None), form(2, 10, 12), form(3, 20, 10), form(4, 21, 17)],
    )
    assert collect_sorted(purge.evaluate_eligibility(inputs, NOW)) == [
        (1, 2, 0, "purge"),
        (2, 2, 1, "blocked"),
        (3, 0, 0, "purge"),
    ]


def test_purge_applies_per_table_cascade_rules_and_is_idempotent(run):
    job = run(snapshot="monday", **INPUT_TABLES)
    counts = {
        name: tuple(row_counts) for name, *row_counts in collect_sorted(run_purge(job))
    }
    assert collect_published(job, "purge", "linked_record", "record_id") == list(
        range(11, 20)
    )
    assert (
        collect_published(job, "purge", "scan_batch") == INPUT_TABLES["scan_batch"][1:]
    )
    assert collect_published(job, "purge", "envelope") == INPUT_TABLES["envelope"][1:]
    assert collect_published(job, "purge", "form") == INPUT_TABLES["form"][1:]
    assert collect_published(job, "purge", "covering_letter") == [(100, 20, None)]
    assert collect_published(job, "purge", "form_event", "form_event_form_id") == [
        None,
        99,
        200,
    ]
    assert collect_published(job, "purge", "batch_event", "batch_event_batch_id") == [
        None,
        2,
    ]
    assert collect_published(job, "purge", "blocked") == [(2, 1)]
    assert len(counts) == 13
    assert (counts["form_event"], counts["entity_lock"]) == ((2, 3), (2, 3))

    rerun_counts = run_purge(build_post_purge_run(job, NOW))
    assert collect_sorted(rerun_counts) == [
        (name, 0, n_kept) for name, (_, n_kept) in counts.items()
    ]


def test_retained_rows_preserve_undeclared_columns(spark, tables):
    inputs = tables(**INPUT_TABLES)
    with_extra_column = Tables.of(
        spark, form=inputs.form.withColumn("entity_id", F.lit("its own"))
    )
    retained_df = purge.survivors(
        with_extra_column, "form", build_deletions(inputs, 1, 2, 3)
    )
    assert collect_sorted(retained_df, "form_id", "entity_id") == [(400, "its own")]


def test_finds_dangling_references(tables):
    inputs = tables(**INPUT_TABLES)
    assert collect_sorted(
        purge.find_dangling_references(inputs, build_deletions(inputs, 1))
    ) == [
        ("attachment", 14, 600),
        ("form", 200, 500),
        ("image_event", 12, 600),
    ]


def test_failed_purge_publishes_nothing_and_resumes(run):
    failed_job = run(
        snapshot="monday", **{**INPUT_TABLES, "form_event": OSError("unreadable")}
    )
    with pytest.raises(OSError):
        run_purge(failed_job)
    output = failed_job.output("purge")
    assert output.current().number == 0
    assert collect_alerts(failed_job) == [("job_failed", 1)]
    written_before_failure = output.folder.names("data/form-*")

    restarted_job = run(snapshot="monday", **INPUT_TABLES)
    run_purge(restarted_job)
    assert output.folder.names("data/form-*") == written_before_failure != []
    assert collect_published(
        restarted_job, "purge", "form_event", "form_event_form_id"
    ) == [None, 99, 200]


def test_interrupted_purge_is_not_resumed_on_different_extract(spark, tmp_path):
    def make_run(name, *batches):
        extract = write_extract(tmp_path / name, scan_batch=batches)
        return Run(read_tables(spark, extract), str(tmp_path / "out"), NOW)

    start_purge(make_run("monday", batch_row(1)), ["scan_batch"])
    tuesday_job = make_run("tuesday", batch_row(1), batch_row(2))
    run_purge(tuesday_job)
    assert collect_published(tuesday_job, "purge", "scan_batch", "batch_id") == [1, 2]

    wednesday_job = make_run("wednesday", batch_row(3))
    assert collect_sorted(
        build_post_purge_run(wednesday_job, NOW).tables.scan_batch, "batch_id"
    ) == [3]


CLOSED = form(100, 10, 8)
REOPENED = form(101, 10, 5)
SINGLE_BATCH_TABLES = {"scan_batch": [finished(1)], "envelope": [(10, 1)]}


def collect_retained_ids(job):
    return [
        [row[0] for row in collect_published(job, "purge", name)]
        for name in [*SINGLE_BATCH_TABLES, "form"]
    ]


def test_new_open_form_in_nested_partition_prevents_resume_and_retains_batch(
    spark, tmp_path
):
    extract = write_extract(tmp_path / "extract", form=None, **SINGLE_BATCH_TABLES)
    job = Run(read_tables(spark, extract), str(tmp_path / "out"), NOW)
    append_table_file(extract, "form", [CLOSED], "site=a/week=1")
    for _ in range(2):
        start_purge(job, SINGLE_BATCH_TABLES)
    assert len(job.output("purge").folder.names("data/envelope-*")) == 1

    append_table_file(extract, "form", [REOPENED], "site=a/week=1")
    run_purge(job)
    assert collect_retained_ids(job) == [[1], [10], [100, 101]]


def test_tables_without_snapshot_id_are_never_resumed_or_treated_as_purged(
    spark, tables, tmp_path
):
    def make_run(*forms):
        inputs = tables(form=forms, **SINGLE_BATCH_TABLES)
        dfs = {name: inputs[name] for name in purge.PURGED_TABLES}
        return Run(Tables.of(spark, **dfs), str(tmp_path), NOW)

    start_purge(make_run(CLOSED), [*SINGLE_BATCH_TABLES, "form"])
    job = make_run(CLOSED, REOPENED)
    run_purge(job)
    assert collect_retained_ids(job) == [[1], [10], [100, 101]]
    assert build_post_purge_run(job, NOW).tables is job.tables


@pytest.fixture
def separately(spark, tables, tmp_path):
    """Return a factory for runs with seven separate linked tables and optional table overrides."""
    inputs = tables(**INPUT_TABLES)
    dfs = {name: inputs[name] for name in purge.PURGED_TABLES[:-1]}
    for name, columns in LINKED_COLUMNS.items():
        linked_df = filter_linked_records(inputs.linked_record, name).select(
            *columns.values(), "record_id"
        )
        dfs[name] = linked_df.toDF(*columns, "extra")

    def make_run(**overrides):
        input_dfs = {
            name: df for name, df in {**dfs, **overrides}.items() if df is not None
        }
        return Run(Tables.of(spark, **input_dfs), str(tmp_path), NOW)

    return make_run


def test_purging_separate_linked_tables_deletes_same_rows_and_preserves_columns(
    separately,
):
    job = separately()
    counts = {
        name: tuple(rest)
        for name, *rest in collect_sorted(run_purge(job, separate_links=True))
    }
    assert (len(counts), counts["entity_lock"]) == (13, (2, 3))
    version = job.output("purge").current()
    assert "linked_record" not in version
    assert version.read("attachment").columns == [
        *LINKED_COLUMNS["attachment"],
        "extra",
    ]
    retained_ids = [
        n
        for name in LINKED_COLUMNS
        for n in collect_sorted(version.read(name), "extra")
    ]
    assert sorted(retained_ids) == list(range(11, 19))


def test_missing_linked_table_or_column_fails_without_publishing(spark, separately):
    with pytest.raises(LookupError, match="form_issue"):
        purge_linked_tables(separately(form_issue=None))
    job = separately(entity_lock=spark.range(1).toDF("entity_lock_entity_id"))
    with pytest.raises(SchemaError, match="entity_lock_type_id"):
        purge_linked_tables(job)
    assert job.output("purge-linked").current().number == 0


def test_backfill_skips_completed_runs_and_does_not_expose_partial_output(run):
    batches = [finished(1, 31), finished(2, 30), finished(3, 29)]
    job = run(snapshot="monday", scan_batch=batches, envelope=[(20, 2)])
    backfill_purges(replace(job, as_of=ago(days=1)), nights=1)
    start_purge(build_post_purge_run(job, NOW), ["scan_batch"])
    assert collect_published(job, "purge", "scan_batch", "batch_id") == [2, 3]
    assert collect_published(job, "purge", "envelope") == [(20, 2)]

    log = backfill_purges(job, nights=2).where(F.col("n_deleted") > 0)
    assert job.output("purge").current().number == 2
    assert collect_sorted(log) == [
        (date(2024, 2, 14), "scan_batch", 1, 2),
        (date(2024, 2, 15), "envelope", 1, 0),
        (date(2024, 2, 15), "scan_batch", 1, 1),
    ]


# Batch 1 is retained and depends on batch 2, which depends on batch 3. Batches 4 and 5 depend only
# on each other. Batch 6 references an image from batch 1, and shares a cover sheet with batch 7
# that neither of them owns.
SHARED_LINK_TABLES = {
    "scan_batch": [batch_row(1), *map(finished, range(2, 9))],
    "envelope": [(n, n) for n in range(1, 9)],
    "form": [form(n, n, 8, image=100 + n) for n in range(1, 9)],
    "linked_record": [
        (record_id, "attachment", *image_ref)
        for record_id, image_ref in enumerate(
            [(1, 102), (2, 103), (4, 105), (5, 104), (6, 101), (6, 999), (7, 999)]
        )
    ],
}


def test_groups_batches_by_shared_images(tables):
    groups = image_sharing.group_batches_by_shared_images(tables(**SHARED_LINK_TABLES))
    assert {
        batch_id: (group, size) for batch_id, group, size in collect_sorted(groups)
    } == {
        **dict.fromkeys([1, 2, 3, 6, 7], (1, 5)),
        **dict.fromkeys([4, 5], (4, 2)),
        8: (8, 1),
    }


def test_protect_images_retains_transitive_dependencies_but_not_isolated_cycles(run):
    job = run(**SHARED_LINK_TABLES)
    run_purge(job, protect_images=True)
    assert collect_published(job, "purge", "scan_batch", "batch_id") == [1, 2, 3]
    holds = collect_published(job, "purge", "holds")
    assert [(batch_id, hops) for batch_id, is_held, hops in holds if is_held] == [
        (2, 1),
        (3, 2),
    ]


def test_purge_rejects_missing_or_invalid_settings(tables):
    with pytest.raises(ValueError, match="output"):
        Run(tables(), "", NOW)
    with pytest.raises(ValueError, match="clock"):
        Run(tables(), "out", None)
    with pytest.raises(ValueError, match="days"):
        purge.RetentionPolicy(days=-1)


def test_counts_unpurgeable_rows_per_table(tables):
    counts = collect_sorted(purge.find_unpurgeable_rows(tables(**INPUT_TABLES)))
    assert {
        name: n_unpurgeable for name, _, n_unpurgeable in counts if n_unpurgeable
    } == {
        "attachment": 1,
        "batch_event": 1,
        "entity_lock": 1,
        "envelope": 1,
        "form": 1,
        "form_event": 2,
        "image": 1,
        "image_event": 1,
    }
