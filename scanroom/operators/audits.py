"""Referential integrity checks and reconciliation between the tables and the file system."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanroom.functions import paths, text, times
from scanroom.functions.columns import explode_rows, all_not_null, map_lookup, total
from scanroom.operators.frames import union_all, add_placeholder_rows
from scanroom.operators.page_index import page_counts
from scanroom.operators.routing import find_ready_batches
from scanroom.operators.skew import salted_join, enable_skew_join
from scanroom.operators.subtrees import ENTRY_KEY, get_directories, files, filter_areas
from scanroom.operators.workflow import (
    FORM,
    LETTER,
    LOCKED_ENTITIES,
    is_open,
    filter_linked_records,
    with_batch,
)
from scanroom.sinks.scratch import materialize
from scanroom.sources.metadata import parse_metadata
from scanroom.sources.schemas import SCHEMAS
from scanroom.sources.tables import Tables
from scanroom.vocabulary import (
    BATCH_FINISHED,
    BATCH_NOT_LOADED,
    BATCH_PREFIXES,
    DATA_BACKUP,
    ENTITY_LOCK,
    FAILED_MARKER,
    IMAGE,
    LOADER_AREAS,
    LOADER_BACKUPS,
    POST_OCR_BACKUP,
    PRE_OCR,
    PRE_OCR_BACKUP,
    PROCESSED_MARKER,
    SCAN_SUFFIX,
    WORKING_AREAS,
)

# The longest a clerk is expected to hold a lock on a form or letter.
LOCK_TTL = timedelta(hours=24)

# Referenced table -> {foreign key column: referencing table}.
FOREIGN_KEYS = {
    "scan_batch": {
        "envelope_batch_id": "envelope",
        "batch_event_batch_id": "batch_event",
    },
    "envelope": {
        "form_envelope_id": "form",
        "covering_letter_envelope_id": "covering_letter",
    },
    "form_status_type": {"form_status": "form"},
    "form": {"form_event_form_id": "form_event"},
    "staff_account": {
        "form_event_creator_id": "form_event",
        "batch_event_creator_id": "batch_event",
    },
    IMAGE: {"form_image_id": "form", "covering_letter_image_id": "covering_letter"},
}


def _target_keys(tables: Tables, target: str) -> DataFrame:
    if target == IMAGE:
        return (
            filter_linked_records(tables.linked_record, IMAGE)
            .where(all_not_null("image_id"))
            .select("image_id")
        )
    return tables[target].select(SCHEMAS[target].names[0])


def _count_target_references(
    tables: Tables, target: str, foreign_keys: Mapping[str, str]
) -> DataFrame:
    """Count references to `target` per key, using a union and aggregation to avoid joins."""
    key_dfs = [_target_keys(tables, target)]
    key_dfs += [tables[table].select(column) for column, table in foreign_keys.items()]
    keys = union_all(
        df.toDF("key").withColumn("side", F.lit(side))
        for side, df in enumerate(key_dfs)
    )
    counts = [
        F.count_if(F.col("side") == side).alias(name)
        for side, name in enumerate(["n_targets", *foreign_keys])
    ]
    is_found = F.col("n_targets") > 0
    return (
        keys.groupBy("key")
        .agg(*counts)
        .select(
            is_found.alias("is_found"),
            F.when(~is_found, F.col("key")).alias("key"),
            explode_rows(
                {"column_name": column, "n_rows": F.col(column)}
                for column in foreign_keys
            ),
        )
    )


def count_references(tables: Tables) -> DataFrame:
    """Return `n_rows` per foreign key column and unmatched `key`, including null keys.

    Matched keys are aggregated into one row per column, with `is_found` set to true.
    """
    return (
        union_all(
            _count_target_references(tables, *entry) for entry in FOREIGN_KEYS.items()
        )
        .where(F.col("n_rows") > 0)
        .groupBy("column_name", "is_found", "key")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def missing_keys(reference_counts: DataFrame) -> DataFrame:
    """Return the non-null, unmatched foreign keys from the output of `count_references`."""
    return reference_counts.where(all_not_null("key")).select(
        "column_name", "key", "n_rows"
    )


def summarize_integrity(reference_counts: DataFrame) -> DataFrame:
    """Count total, null and orphan rows, and distinct missing keys, per foreign key column."""
    columns = [
        column for foreign_keys in FOREIGN_KEYS.values() for column in foreign_keys
    ]
    is_null = ~F.col("is_found") & ~all_not_null("key")
    return (
        add_placeholder_rows(reference_counts, "column_name", columns)
        .groupBy("column_name")
        .agg(
            total("n_rows").alias("n_rows"),
            total(F.when(is_null, F.col("n_rows"))).alias("n_null"),
            total(F.when(all_not_null("key"), F.col("n_rows"))).alias("n_orphan"),
            F.count("key").alias("n_missing_keys"),
        )
    )


def reconcile_folders(scan_batch: DataFrame, listing: DataFrame) -> DataFrame:
    """Return batch names that are inconsistent between the working areas and the batch table.

    A folder without a batch is `unknown`, an unloaded batch without a folder is `lost`, and a
    folder whose batches are all finished is `left_over`.
    """
    folders = (
        get_directories(listing, *WORKING_AREAS)
        .where(paths.is_batch_named())
        .select(paths.name().alias("batch_name"))
    )
    batches = scan_batch.where(
        text.starts_with_any(F.col("batch_name"), BATCH_PREFIXES)
    )
    status = F.col("batch_status_id")
    n_batches = F.count("batch_id")
    n_folders = F.count_if(~all_not_null("batch_id"))
    finding = (
        F.when(n_batches == 0, "unknown")
        .when(n_folders == 0, F.when(F.bool_or(status == BATCH_NOT_LOADED), "lost"))
        .when(F.count_if(status == BATCH_FINISHED) == n_batches, "left_over")
    )
    return (
        union_all([folders, batches])
        .groupBy("batch_name")
        .agg(
            finding.alias("finding"),
            n_folders.alias("n_folders"),
            n_batches.alias("n_batches"),
        )
        .where(all_not_null("finding"))
    )


def reconcile_page_indexes(listing: DataFrame) -> DataFrame:
    """Flag folders in ready batches as `not_on_disk`, `not_indexed` or in page count `conflict`."""
    batches = find_ready_batches(listing)
    index_entries = page_counts(listing)
    folders = index_entries.groupBy("batch_name", "folder").agg(
        F.min("pages").alias("min_pages"), F.max("pages").alias("max_pages")
    )
    indexed = salted_join(folders, batches, ["batch_name"], like=index_entries)
    subfolders = (
        get_directories(listing, PRE_OCR)
        .where(~paths.is_top_level())
        .select(
            paths.parent().alias("batch_path"), paths.name().alias("folder"), "is_dir"
        )
    )
    on_disk = salted_join(subfolders, batches, ["batch_path"], "left_semi")
    finding = (
        F.when(~all_not_null("is_dir"), "not_on_disk")
        .when(~all_not_null("max_pages"), "not_indexed")
        .when(F.col("min_pages") != F.col("max_pages"), "conflict")
    )
    return (
        indexed.join(on_disk, ["batch_path", "folder"], "full")
        .select("batch_path", "folder", finding.alias("finding"), "max_pages")
        .where(all_not_null("finding"))
    )


def reconcile_metadata(tables: Tables) -> DataFrame:
    """Return barcodes whose counts differ between a batch's metadata backup and its loaded forms.

    Only batches with readable metadata are compared. Missing barcodes are grouped under null.
    """
    parsed = parse_metadata(filter_areas(tables.batch_metadata, DATA_BACKUP))
    metadata = materialize(
        parsed.select("batch_name", "readable", "form_no", "barcode")
    )
    readable_batches = metadata.where(
        F.col("readable") & (F.col("form_no") <= 1)
    ).select("batch_name")
    batches = salted_join(
        tables.scan_batch, readable_batches, ["batch_name"], "left_semi"
    )
    forms = with_batch(tables.form, tables, batches=batches)
    expected = metadata.where(F.col("form_no") > 0).select(
        "batch_name", "barcode", "form_no"
    )
    loaded = forms.select(
        "batch_name", text.trim_to_null("form_barcode").alias("barcode"), "form_id"
    )
    return (
        union_all([expected, loaded])
        .groupBy("batch_name", "barcode")
        .agg(
            F.count("form_no").alias("n_described"),
            F.count("form_id").alias("n_loaded"),
        )
        .where(F.col("n_described") != F.col("n_loaded"))
    )


def find_backup_gaps(listing: DataFrame) -> DataFrame:
    """Flag images as `missing` or `size_differs` after OCR, for batches with both backups."""

    def get_image_sizes(area: str, size_col: str) -> DataFrame:
        images = files(listing, area, suffix=SCAN_SUFFIX).where(~paths.is_top_level())
        return images.select("rel_path", F.col("size_bytes").alias(size_col))

    def get_batch_names(area: str) -> DataFrame:
        batch_dirs = get_directories(listing, area).where(paths.is_top_level())
        return batch_dirs.select(F.col("rel_path").alias("batch_name"))

    common_batches = get_batch_names(PRE_OCR_BACKUP).join(
        get_batch_names(POST_OCR_BACKUP), "batch_name"
    )
    finding = F.when(all_not_null("post_bytes"), "size_differs").otherwise("missing")
    return (
        get_image_sizes(PRE_OCR_BACKUP, "pre_bytes")
        .join(get_image_sizes(POST_OCR_BACKUP, "post_bytes"), "rel_path", "left")
        .where(~F.col("pre_bytes").eqNullSafe(F.col("post_bytes")))
        .withColumn("batch_name", paths.take_segments(1))
        .join(enable_skew_join(common_batches), "batch_name")
        .select(
            "rel_path",
            "batch_name",
            finding.alias("finding"),
            "pre_bytes",
            "post_bytes",
        )
    )


def find_files_without_backup(listing: DataFrame) -> DataFrame:
    """Compare files in loaded batches with their backups, flagging `missing` or `size_differs`.

    Cleanup checks only the processed marker, so it would delete the only complete copy.
    """
    batch_key = ["area", "batch_name"]
    entries = filter_areas(listing, *LOADER_AREAS).withColumn(
        "batch_name", paths.take_segments(1)
    )
    is_batch_marker = paths.is_marker(PROCESSED_MARKER) & (paths.depth() == 2)
    backups = (
        files(listing, *LOADER_BACKUPS.values())
        .select(*ENTRY_KEY, "size_bytes")
        .toDF("backup_area", "rel_path", "backup_bytes")
    )
    finding = F.when(all_not_null("backup_bytes"), "size_differs").otherwise("missing")
    data_files = entries.where(
        ~F.col("is_dir") & ~paths.name().isin(PROCESSED_MARKER, FAILED_MARKER)
    )
    return (
        salted_join(
            data_files,
            entries.where(is_batch_marker).select(batch_key),
            batch_key,
            "left_semi",
        )
        .withColumn("backup_area", map_lookup("area", LOADER_BACKUPS))
        .join(backups, ["rel_path", "backup_area"], "left")
        .where(~F.col("size_bytes").eqNullSafe(F.col("backup_bytes")))
        .select(*ENTRY_KEY, finding.alias("finding"), "size_bytes", "backup_bytes")
    )


def find_stale_locks(
    tables: Tables, as_of: datetime, ttl: timedelta = LOCK_TTL
) -> DataFrame:
    """Return stale locks on forms and letters, with the first matching reason.

    The reasons, in order, are `no_entity`, `form_closed` and `expired` (held longer than `ttl`).
    """
    locks = (
        filter_linked_records(tables.linked_record, ENTITY_LOCK)
        .where(F.col("lock_type_id").isin(*LOCKED_ENTITIES))
        .select(
            "record_id",
            map_lookup("lock_type_id", LOCKED_ENTITIES).alias("entity"),
            F.col("lock_entity_id").alias("entity_id"),
            F.col("created_at").alias("locked_at"),
        )
    )
    forms = tables.form.select(
        F.lit(FORM), "form_id", F.coalesce(~is_open(), F.lit(False))
    )
    letters = tables.covering_letter.select(
        F.lit(LETTER), "covering_letter_id", F.lit(False)
    )
    entities = forms.union(letters).toDF("entity", "entity_id", "is_closed")
    finding = (
        F.when(~all_not_null("is_closed"), "no_entity")
        .when(F.col("is_closed"), "form_closed")
        .when(F.col("locked_at") < times.timestamp_ntz_lit(as_of - ttl), "expired")
    )
    return (
        salted_join(locks, entities, ["entity_id", "entity"], "left")
        .select(*locks.columns, finding.alias("finding"))
        .where(all_not_null("finding"))
    )
