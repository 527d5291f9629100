"""The retention purge.

The input is never modified. The retained rows of all tables are published atomically as one
version, so readers never see a partially deleted batch. An interrupted purge keeps the tables it
has written. A run with the same `as_of` time and settings resumes from there, provided its input
is known to be unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanroom.errors import SettingsError
from scanroom.operators import image_sharing, purge
from scanroom.operators.purge import (
    PURGED_TABLES,
    SEPARATE_TABLES,
    STANDARD_RETENTION,
    RetentionPolicy,
)
from scanroom.operators.workflow import envelope_counts, with_merged_links
from scanroom.plans.run import Run
from scanroom.session import parallel_map, run_concurrently
from scanroom.sinks.output import Draft
from scanroom.sources.schemas import EVENT_DAY, repartition_by_event_day
from scanroom.sources.tables import Tables, published_tables
from scanroom.vocabulary import LINKED_SOURCES

JOB = "purge"
LINKED_JOB = "purge-linked"

_HIERARCHY = ("scan_batch", "envelope", "form", "covering_letter")


def _write_retained_rows(
    run: Run,
    draft: Draft,
    table_names: Iterable[str],
    policy: RetentionPolicy,
    protect_images: bool,
) -> None:
    tables, write_once = run.tables, draft.write_once
    parallel_map(run.spark, tables.__getitem__, _HIERARCHY)
    due_batches = write_once(
        "due_batches", lambda: purge.count_open_forms(tables, run.as_of, policy)
    )
    batches, key_counts = purge.filter_purgeable_batches(due_batches), envelope_counts(
        tables
    )
    draft.withdraw("holds")
    if protect_images:
        holds = write_once(
            "holds", partial(image_sharing.held_batches, tables, batches)
        )
        batches = holds.where(~F.col("held")).select("batch_id")
    documents, _ = run_concurrently(
        run.spark,
        lambda: write_once(
            "deleted_documents",
            lambda: purge.get_documents_in_batches(tables, batches, key_counts),
        ),
        lambda: write_once(
            "blocked", lambda: purge.filter_blocked_batches(due_batches)
        ),
    )
    deletions = purge.Deletions(batches, documents, key_counts)

    def write_table(name: str) -> None:
        get_retained_rows = partial(purge.survivors, tables, name, deletions)
        if EVENT_DAY in tables[name].columns:
            write_once(
                name,
                lambda: repartition_by_event_day(name, get_retained_rows()),
                EVENT_DAY,
            )
        else:
            write_once(name, get_retained_rows)

    parallel_map(run.spark, write_table, table_names)


def _get_table_names(separate_links: bool) -> Sequence[str]:
    return SEPARATE_TABLES if separate_links else PURGED_TABLES


def run_purge(
    run: Run,
    policy: RetentionPolicy = STANDARD_RETENTION,
    protect_images: bool = False,
    separate_links: bool = False,
) -> DataFrame:
    """Purge the due batches and return the deleted and retained row counts per source table.

    Along with the retained rows, this publishes `due_batches`, the subset `blocked` by an open
    form, `deleted_documents` and a `log` of every run's counts. Event tables that are partitioned
    by day keep their partitioning.

    With `protect_images`, a due batch is also retained if a remaining batch references one of its
    images; `holds` lists those batches. With `separate_links`, the seven tables that make up
    `linked_record` are read and published individually.
    """
    table_names = _get_table_names(separate_links)
    with run.alerting_on_failure(JOB):
        input_fingerprint = run.tables.identify(table_names)
    with run.job(
        JOB,
        resume_as=run.identity(input_fingerprint, policy, protect_images, table_names),
    ) as draft:
        if not input_fingerprint or input_fingerprint != published_tables(
            draft.base
        ).identify(table_names):
            draft.notes["origin"] = input_fingerprint
        draft.withdraw(*PURGED_TABLES, *SEPARATE_TABLES)
        tables = with_merged_links(run.tables) if separate_links else run.tables
        _write_retained_rows(
            replace(run, tables=tables), draft, table_names, policy, protect_images
        )
        counts = purge.count_deletions(
            tables, Tables(run.spark, draft.read), table_names
        )
        log_rows = draft.append(
            "log", counts.select(F.lit(run.as_of.date()).alias("run_day"), "*")
        )
    return log_rows.drop("run_day")


def purge_linked_tables(
    run: Run, policy: RetentionPolicy = STANDARD_RETENTION
) -> dict[str, DataFrame]:
    """Purge only the seven linked tables and return the retained rows of each.

    Intended for users who maintain these tables separately. They are published together under
    their own names. A missing table or column raises an error.
    """
    with run.alerting_on_failure(LINKED_JOB):
        input_fingerprint = run.tables.identify([*_HIERARCHY, *LINKED_SOURCES])
    with run.job(
        LINKED_JOB, resume_as=run.identity(input_fingerprint, policy)
    ) as draft:
        _write_retained_rows(run, draft, LINKED_SOURCES, policy, protect_images=False)
    return {name: draft.read(name) for name in LINKED_SOURCES}


def start_purge(
    run: Run,
    table_names: Iterable[str],
    policy: RetentionPolicy = STANDARD_RETENTION,
    protect_images: bool = False,
) -> None:
    """Stage the retained rows of the given tables. A later `run_purge` resumes and publishes."""
    with run.alerting_on_failure(JOB):
        input_fingerprint = run.tables.identify(PURGED_TABLES)
        draft = run.output(JOB).draft(
            run.identity(input_fingerprint, policy, protect_images, PURGED_TABLES)
        )
        _write_retained_rows(run, draft, table_names, policy, protect_images)


def build_post_purge_run(
    run: Run, as_of: datetime, separate_links: bool = False
) -> Run:
    """Return a copy of `run` at `as_of` that reads the latest purge output.

    The run keeps its own tables unless that output is known to derive from the same input.
    """
    latest_version = run.output(JOB).current()
    input_fingerprint = run.tables.identify(_get_table_names(separate_links))
    if not input_fingerprint or input_fingerprint != latest_version.notes.get("origin"):
        return replace(run, as_of=as_of)
    return replace(
        run, as_of=as_of, tables=published_tables(latest_version, fallback=run.tables)
    )


def backfill_purges(
    run: Run,
    nights: int,
    policy: RetentionPolicy = STANDARD_RETENTION,
    protect_images: bool = False,
    separate_links: bool = False,
) -> DataFrame:
    """Backfill the last `nights` nightly purges in order, each reading the previous one's output.

    Nights that are already published are skipped. Returns the log for the whole date range.
    """
    if nights < 1:
        raise SettingsError("there must be at least one night to catch up on")
    run_times = [
        run.as_of - timedelta(days=days_ago) for days_ago in reversed(range(nights))
    ]
    published_as_of = run.output(JOB).current().notes.get("as_of")
    tables = build_post_purge_run(run, run.as_of, separate_links).tables
    for as_of in run_times:
        if (
            published_as_of is None
            or datetime.fromisoformat(published_as_of).date() < as_of.date()
        ):
            run_purge(
                Run(tables, run.out, as_of), policy, protect_images, separate_links
            )
            tables = published_tables(run.output(JOB).current(), fallback=run.tables)
    log = run.output(JOB).current().read("log")
    return log.where(
        F.col("run_day").between(run_times[0].date(), run_times[-1].date())
    )
