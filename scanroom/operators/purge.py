"""Table retention: select the batches to purge and cascade the deletes to related tables.

The cascade is set-based. `Deletions` holds the batches, forms and letters to delete, computed once.
`survivors` then anti-joins each table against them, independently of all the other tables.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanroom.errors import SettingsError
from scanroom.functions import times
from scanroom.functions.columns import explode_rows, all_not_null, map_lookup, total
from scanroom.operators.frames import union_all, add_placeholder_rows
from scanroom.operators.skew import KeyCounts, salted_join
from scanroom.operators.workflow import (
    FORM,
    LETTER,
    LOCKED_ENTITIES,
    documents,
    get_envelopes_in_batches,
    select_form_events,
    is_open,
    filter_linked_records,
    with_form_totals,
)
from scanroom.sinks.scratch import materialize
from scanroom.sources.schemas import LINKED_COLUMNS
from scanroom.sources.tables import Tables
from scanroom.vocabulary import (
    ATTACHMENT,
    BATCH_FINISHED,
    CLOSED_FORM_STATUSES,
    ENTITY_LOCK,
    FORM_ISSUE,
    IMAGE,
    IMAGE_NOTES,
    LINKED_SOURCES,
)

# The tables that the purge deletes from. `linked_record` combines seven source tables.
PURGED_TABLES = (
    "scan_batch",
    "batch_event",
    "envelope",
    "form",
    "form_event",
    "covering_letter",
    "linked_record",
)

# `PURGED_TABLES` with `linked_record` replaced by its seven source tables.
SEPARATE_TABLES = (*PURGED_TABLES[:-1], *LINKED_SOURCES)

_OWNER_KEY = ("_id", "_entity")


@dataclass(frozen=True)
class RetentionPolicy:
    """Policy that purges a batch `days` after it reached `status`, if all its forms are closed."""

    days: int = 30
    status: int = BATCH_FINISHED
    closed_statuses: tuple[int, ...] = CLOSED_FORM_STATUSES

    def __post_init__(self) -> None:
        if self.days < 0 or not self.closed_statuses:
            raise SettingsError(
                "retention needs days of 0 or more and at least one closed status"
            )

    def is_due(self, as_of: datetime) -> Column:
        """Check if a batch is finished and was processed on a day that began over `days` ago."""
        cutoff = as_of - timedelta(days=self.days)
        if cutoff != times.start_of_day(cutoff):
            cutoff = times.start_of_day(cutoff) + timedelta(days=1)
        is_expired = F.col("batch_processed_date") < times.timestamp_ntz_lit(cutoff)
        return (F.col("batch_status_id") == self.status) & is_expired


STANDARD_RETENTION = RetentionPolicy()


def find_due_batches(
    scan_batch: DataFrame, as_of: datetime, policy: RetentionPolicy = STANDARD_RETENTION
) -> DataFrame:
    """Return the ids of finished batches whose retention period has expired."""
    return scan_batch.where(policy.is_due(as_of)).select("batch_id")


def evaluate_eligibility(
    tables: Tables, as_of: datetime, policy: RetentionPolicy = STANDARD_RETENTION
) -> DataFrame:
    """Return each due batch's form counts and `verdict`: `blocked` by an open form, or `purge`."""
    form_counts = with_form_totals(
        find_due_batches(tables.scan_batch, as_of, policy),
        tables.form,
        tables,
        n_forms=F.count("*"),
        n_open_forms=F.count_if(is_open(policy.closed_statuses)),
    )
    verdict = F.when(F.col("n_open_forms") > 0, "blocked").otherwise("purge")
    return form_counts.withColumn("verdict", verdict)


def count_open_forms(
    tables: Tables, as_of: datetime, policy: RetentionPolicy = STANDARD_RETENTION
) -> DataFrame:
    """Return `n_open_forms` for each due batch.

    Unlike `evaluate_eligibility`, this filters out the many closed forms before aggregating.
    """
    return with_form_totals(
        find_due_batches(tables.scan_batch, as_of, policy),
        tables.form.where(is_open(policy.closed_statuses)),
        tables,
        n_open_forms=F.count("*"),
    )


def filter_blocked_batches(form_counts: DataFrame) -> DataFrame:
    """Filter the output of `count_open_forms` to batches blocked by an open form."""
    return form_counts.where(F.col("n_open_forms") > 0)


def filter_purgeable_batches(form_counts: DataFrame) -> DataFrame:
    """Return the batch ids from `count_open_forms` that have no open forms, or no forms at all."""
    return form_counts.where(F.col("n_open_forms") == 0).select("batch_id")


def get_documents_in_batches(
    tables: Tables, batches: DataFrame, key_counts: KeyCounts | None = None
) -> DataFrame:
    """Return the batches' forms and letters as `batch_id`, `entity`, `entity_id` and `image_id`."""
    joined = salted_join(
        documents(tables),
        get_envelopes_in_batches(tables, batches, key_counts),
        ["envelope_id"],
    )
    return joined.select("batch_id", "entity", "entity_id", "image_id")


def get_batch_contents(tables: Tables, batches: DataFrame) -> DataFrame:
    """List each batch's envelopes, forms, letters and their images as `entity` and `entity_id`."""
    document_and_image = explode_rows(
        [
            {"entity": F.col("entity"), "entity_id": F.col("entity_id")},
            {
                "entity": F.concat("entity", F.lit("_image")),
                "entity_id": F.col("image_id"),
            },
        ]
    )
    contents = get_documents_in_batches(tables, batches).select(
        "batch_id", document_and_image
    )
    envelopes = get_envelopes_in_batches(tables, batches).select(
        "batch_id", F.lit("envelope"), "envelope_id"
    )
    return contents.where(all_not_null("entity_id")).distinct().union(envelopes)


@dataclass(frozen=True)
class Deletions:
    """The ids of the `batches` to delete and their `documents` from `get_documents_in_batches`.

    Both DataFrames are joined with many tables, so they should be materialized.
    """

    batches: DataFrame
    documents: DataFrame
    envelope_counts: KeyCounts | None = None

    def ids(self, entity: str) -> DataFrame:
        """Return the deleted ids for the given entity type (form or letter)."""
        return self.documents.where(F.col("entity") == entity).select("entity_id")

    def images(self) -> DataFrame:
        """Return each distinct deleted `image_id`, with `was_a_form` if a deleted form owned it."""
        return (
            self.documents.where(all_not_null("image_id"))
            .groupBy("image_id")
            .agg(F.bool_or(F.col("entity") == FORM).alias("was_a_form"))
        )


def _exclude_child_rows(
    df: DataFrame, foreign_key: str, parent_ids: DataFrame
) -> DataFrame:
    return salted_join(df, parent_ids.toDF(foreign_key), [foreign_key], "left_anti")


def _get_retained_envelopes(envelope: DataFrame, deletions: Deletions) -> DataFrame:
    keyed = envelope.select(
        F.struct("*").alias("row"), F.col("envelope_batch_id").alias("batch_id")
    )
    retained = salted_join(
        keyed, deletions.batches, ["batch_id"], "left_anti", deletions.envelope_counts
    )
    return retained.select("row.*")


def _get_retained_events(
    form_event: DataFrame, deleted_form_ids: DataFrame
) -> DataFrame:
    """Exclude the events of purged forms.

    Ids increase over time and purged forms are old, so most events have a form id above the
    maximum deleted id and skip the join.
    """
    form_id = F.col("form_event_form_id")
    max_deleted_id = deleted_form_ids.agg(F.max("entity_id")).first()[0]
    if max_deleted_id is None:
        return form_event
    older_events = _exclude_child_rows(
        form_event.where(form_id <= max_deleted_id),
        "form_event_form_id",
        deleted_form_ids,
    )
    return form_event.where((form_id > max_deleted_id) | form_id.isNull()).unionByName(
        older_events
    )


def _record_owner_columns() -> dict[str, Column]:
    """Build the join key from a `linked_record` issue, attachment or lock to its form or letter."""
    is_lock = F.col("source_table") == ENTITY_LOCK
    owner_id = F.when(is_lock, F.col("lock_entity_id")).otherwise(F.col("form_id"))
    entity = F.when(is_lock, map_lookup("lock_type_id", LOCKED_ENTITIES)).otherwise(
        FORM
    )
    return dict(zip(_OWNER_KEY, (owner_id, entity)))


def _exclude_deleted_owners(
    df: DataFrame,
    owner_columns: dict[str, Column],
    deletions: Deletions,
    key_counts: KeyCounts | None = None,
) -> DataFrame:
    deleted = deletions.documents.select("entity_id", "entity").toDF(*_OWNER_KEY)
    return salted_join(
        df.withColumns(owner_columns), deleted, _OWNER_KEY, "left_anti", key_counts
    ).drop(*_OWNER_KEY)


def _get_retained_links(records: DataFrame, deletions: Deletions) -> DataFrame:
    """Cascade the deletes to the seven source tables in `linked_record`.

    The rules are asymmetric. An image is deleted with any form or letter that owns it, even if a
    retained document shares it, but its notes and attachments are deleted only for a form's image.
    """
    source = F.col("source_table")
    has_owner = source.isin(FORM_ISSUE, ATTACHMENT, ENTITY_LOCK)
    is_deleted_with_image = F.when(source == IMAGE, all_not_null("was_a_form")).when(
        source.isin(*IMAGE_NOTES, ATTACHMENT), F.col("was_a_form")
    )
    key_counts = KeyCounts(
        records.withColumns(_record_owner_columns()), _OWNER_KEY, ["image_id"]
    )
    retained_owned = _exclude_deleted_owners(
        records.where(has_owner), _record_owner_columns(), deletions, key_counts
    )
    remaining = records.where(~has_owner | source.isNull()).unionByName(retained_owned)
    joined = salted_join(
        remaining, deletions.images(), ["image_id"], "left", like=key_counts
    )
    return joined.where(~is_deleted_with_image.eqNullSafe(True))


def _get_retained_source_rows(
    df: DataFrame, name: str, deletions: Deletions
) -> DataFrame:
    """Cascade the deletes to a single linked source table, using only the joins it needs."""
    first_column, *other_columns = LINKED_COLUMNS[name]
    if name == ENTITY_LOCK:
        owner_columns = dict(
            zip(
                _OWNER_KEY,
                (F.col(*other_columns), map_lookup(first_column, LOCKED_ENTITIES)),
            )
        )
        return _exclude_deleted_owners(df, owner_columns, deletions)
    images = deletions.images().where(F.col("was_a_form") | F.lit(name == IMAGE))
    deleted_ids = {
        "form_id": deletions.ids(FORM),
        "image_id": images.select("image_id"),
    }
    for foreign_key, parent_key in LINKED_COLUMNS[name].items():
        df = _exclude_child_rows(df, foreign_key, deleted_ids[parent_key])
    return df


def survivors(tables: Tables, name: str, deletions: Deletions) -> DataFrame:
    """Return the rows of a table that are retained after the purge, with all columns unchanged."""
    df = tables[name]
    batch_ids = deletions.batches
    form_ids = deletions.ids(FORM)
    if name in LINKED_SOURCES:
        return _get_retained_source_rows(df, name, deletions).select(df.columns)

    def exclude_ids(primary_key: str, ids: DataFrame) -> DataFrame:
        return df.join(ids.toDF(primary_key), primary_key, "left_anti")

    rules = {
        "scan_batch": lambda: exclude_ids("batch_id", batch_ids),
        "batch_event": lambda: _exclude_child_rows(
            df, "batch_event_batch_id", batch_ids
        ),
        "envelope": lambda: _get_retained_envelopes(df, deletions),
        "form": lambda: exclude_ids("form_id", form_ids),
        "form_event": lambda: _get_retained_events(df, form_ids),
        "covering_letter": lambda: exclude_ids(
            "covering_letter_id", deletions.ids(LETTER)
        ),
        "linked_record": lambda: _get_retained_links(df, deletions),
    }
    return rules[name]().select(df.columns)


def _count_rows_by_table(
    tables: Tables, table_names: Iterable[str], count_column: str
) -> DataFrame:
    row_count = F.count("*").alias(count_column)
    source = F.col("source_table").alias("table_name")
    return union_all(
        (
            filter_linked_records(tables[name], *LINKED_SOURCES)
            .groupBy(source)
            .agg(row_count)
            if name == "linked_record"
            else tables[name].agg(F.lit(name).alias("table_name"), row_count)
        )
        for name in table_names
    )


def count_deletions(
    before: Tables, after: Tables, table_names: Iterable[str] = PURGED_TABLES
) -> DataFrame:
    """Count the rows that a purge deleted and retained in each source table."""
    counts = union_all(
        [
            _count_rows_by_table(before, table_names, "n_rows"),
            _count_rows_by_table(after, table_names, "n_kept"),
        ]
    )
    n_deleted = total("n_rows") - total("n_kept")
    return (
        add_placeholder_rows(counts, "table_name", LINKED_SOURCES)
        .groupBy("table_name")
        .agg(n_deleted.alias("n_deleted"), total("n_kept").alias("n_kept"))
    )


def find_dangling_references(tables: Tables, deletions: Deletions) -> DataFrame:
    """Return the rows that a purge would retain even though they reference an image it deletes."""
    deleted_images = deletions.images()
    all_documents = documents(tables)
    retained_documents = all_documents.join(
        deletions.documents, ["entity_id", "entity"], "left_anti"
    )
    table_name = F.when(F.col("entity") == FORM, "form").otherwise("covering_letter")
    dangling_documents = salted_join(
        retained_documents, deleted_images, ["image_id"], like=all_documents
    )

    # Deleting a form's image cascades to notes and attachments, so only a letter's can orphan them.
    links = filter_linked_records(tables.linked_record, *IMAGE_NOTES).unionByName(
        _exclude_deleted_owners(
            filter_linked_records(tables.linked_record, ATTACHMENT),
            _record_owner_columns(),
            deletions,
        )
    )
    letter_images = deleted_images.where(~F.col("was_a_form"))
    dangling_links = salted_join(
        links, letter_images, ["image_id"], like=tables.linked_record
    )
    return (
        dangling_documents.select(table_name, "entity_id", "image_id")
        .union(dangling_links.select("source_table", "record_id", "image_id"))
        .toDF("table_name", "row_id", "image_id")
    )


def forecast_purges(
    tables: Tables, as_of: datetime, policy: RetentionPolicy = STANDARD_RETENTION
) -> DataFrame:
    """Count the batches, forms and events due on each upcoming day, split by `blocked`."""
    event_counts = (
        select_form_events(tables.form_event)
        .groupBy("form_id")
        .agg(F.count("*").alias("n_events"))
    )
    finished_batches = tables.scan_batch.where(
        (F.col("batch_status_id") == policy.status)
        & all_not_null("batch_processed_date")
    )
    batch_totals = with_form_totals(
        finished_batches,
        tables.form.join(event_counts, "form_id", "left"),
        tables,
        n_forms=F.count("*"),
        n_open_forms=F.count_if(is_open(policy.closed_statuses)),
        n_form_events=total("n_events"),
    )
    due_day = F.date_add(times.to_day("batch_processed_date"), policy.days)
    return batch_totals.groupBy(
        F.greatest(due_day, F.lit(as_of.date())).alias("due_day"),
        (F.col("n_open_forms") > 0).alias("blocked"),
    ).agg(
        F.count("*").alias("n_batches"),
        F.sum("n_forms").alias("n_forms"),
        F.sum("n_form_events").alias("n_form_events"),
    )


def find_unpurgeable_rows(tables: Tables) -> DataFrame:
    """Count the rows per source table that would remain even if every batch were purged.

    These are orphaned rows and rows that the cascade does not cover, such as an attachment's own
    image. They need a separate retention rule.
    """
    batches = tables.scan_batch.select("batch_id")
    deletions = Deletions(
        batches, materialize(get_documents_in_batches(tables, batches))
    )
    remaining = Tables(tables.spark, lambda name: survivors(tables, name, deletions))
    return count_deletions(tables, remaining).select(
        "table_name",
        (F.col("n_deleted") + F.col("n_kept")).alias("n_rows"),
        F.col("n_kept").alias("n_stranded"),
    )
