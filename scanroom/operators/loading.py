"""Load settled batch folders into the workflow tables.

A batch arrives as two top-level folders with the same name: its page index in the data area and its
documents in the image area. Documents are numbered in scanning order, and every form or letter
belongs to the last envelope scanned before it.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanroom.functions import paths, times
from scanroom.functions.columns import all_not_null, map_lookup, total
from scanroom.operators.frames import assign_sequential_ids, union_all
from scanroom.operators.histories import Histories
from scanroom.operators.page_index import page_counts
from scanroom.operators.routing import document_kind
from scanroom.operators.skew import salted_join
from scanroom.operators.subtrees import get_directories, file_bytes, filter_areas
from scanroom.operators.workflow import conform_to_schema, filter_linked_records
from scanroom.sources.tables import Tables
from scanroom.vocabulary import (
    BATCH_LOADED,
    BATCH_NOT_LOADED,
    ENVELOPE_KIND,
    FAILED_MARKER,
    FORM_LOADED,
    IMAGE,
    LETTER_KIND,
    LOADER_AREAS,
    LOADER_BACKUPS,
    OCR_QUEUES,
    POST_OCR,
    PROCESSED_MARKER,
    SCAN_SUFFIX,
)

# How long both folders must remain unmodified before a batch is loaded.
QUIET_TIME = timedelta(seconds=100)

PROCESSED = "processed"
FAILED = "failed"
WAITING = "waiting"

# The loader's target tables, mapped to their id columns.
LOADED_TABLES = {
    "scan_batch": "batch_id",
    "envelope": "envelope_id",
    "form": "form_id",
    "covering_letter": "covering_letter_id",
    "linked_record": "record_id",
}


def find_settled_batches(
    listing: DataFrame, as_of: datetime, quiet_time: timedelta = QUIET_TIME
) -> DataFrame:
    """Return the batches whose two folders both exist and have been unmodified for `quiet_time`.

    `is_marked` is true if either folder directly contains a loader marker file.
    """
    is_marker = (paths.depth() == 2) & paths.name().isin(
        PROCESSED_MARKER, FAILED_MARKER
    )
    is_settled = F.col("last_change") <= times.timestamp_ntz_lit(as_of - quiet_time)
    return (
        filter_areas(listing, *LOADER_AREAS)
        .groupBy(paths.take_segments(1).alias("batch_name"))
        .agg(
            F.count_if(F.col("is_dir") & paths.is_top_level()).alias("n_folders"),
            F.min("mtime").alias("first_change"),
            F.max("mtime").alias("last_change"),
            F.count_if(~F.col("is_dir")).alias("n_files"),
            total(file_bytes()).alias("n_bytes"),
            F.bool_or(is_marker).alias("is_marked"),
        )
        .where((F.col("n_folders") == len(LOADER_AREAS)) & is_settled)
        .drop("n_folders")
    )


def get_batch_documents(listing: DataFrame, batches: DataFrame) -> DataFrame:
    """Return one row per document folder found on disk or in the page index of the given batches.

    `position` is the numeric prefix of the folder name, and `pages` comes from the index.
    """
    is_image = (
        ~F.col("is_dir")
        & F.lower("rel_path").endswith(SCAN_SUFFIX)
        & ~paths.is_hidden()
    )
    on_disk = (
        filter_areas(listing, POST_OCR)
        .where((paths.depth() > 2) | ((paths.depth() == 2) & F.col("is_dir")))
        .select(
            paths.take_segments(1).alias("batch_name"),
            paths.segment(2).alias("folder"),
            F.when(is_image, F.col("size_bytes")).alias("image_bytes"),
        )
        .where(~F.col("folder").startswith("."))
    )
    position = F.regexp_substr("folder", F.lit("^[0-9]+(?=_)")).try_cast("long")
    folder_refs = union_all([on_disk, page_counts(listing)])
    return (
        salted_join(
            folder_refs, batches.select("batch_name"), ["batch_name"], "left_semi"
        )
        .groupBy("batch_name", "folder")
        .agg(
            F.max("pages").alias("pages"),
            F.count("image_bytes").alias("n_files"),
            total("image_bytes").alias("size_bytes"),
        )
        .withColumns({"position": position, "kind": document_kind(F.col("folder"))})
    )


def _is_envelope() -> Column:
    return F.col("kind") == ENVELOPE_KIND


def _is_letter() -> Column:
    return F.col("kind") == LETTER_KIND


def _is_form() -> Column:
    return ~F.col("kind").isin(ENVELOPE_KIND, LETTER_KIND)


def classify_batches(
    batches: DataFrame, documents: DataFrame, listing: DataFrame
) -> DataFrame:
    """Assign each batch an `outcome` and, unless it is `processed`, a `reason`.

    A batch is `waiting` while part of it is still in an OCR queue. It has `failed` if it has no
    usable page index, or if a document has no number, no image or no preceding envelope.
    """
    position = F.col("position")
    batch_stats = documents.groupBy("batch_name").agg(
        F.count("pages").alias("n_indexed"),
        F.bool_or(position.isNull()).alias("has_unnumbered"),
        F.bool_or(F.col("n_files") == 0).alias("has_imageless"),
        F.min(F.when(_is_envelope(), position)).alias("first_envelope"),
        F.min(position).alias("first_position"),
        F.count_if(_is_envelope()).alias("n_envelopes"),
        F.count_if(_is_form()).alias("n_forms"),
        F.count_if(_is_letter()).alias("n_letters"),
    )
    queued_batches = (
        get_directories(listing, *OCR_QUEUES)
        .where(paths.is_top_level())
        .select(F.col("rel_path").alias("batch_name"), F.lit(True).alias("is_queued"))
        .distinct()
    )
    reason = (
        F.when(F.col("is_queued"), "in_ocr_queue")
        .when(F.col("n_indexed") == 0, "no_page_index")
        .when(F.col("has_unnumbered"), "unnumbered_document")
        .when(F.col("has_imageless"), "missing_image")
        .when(
            ~F.col("first_envelope").eqNullSafe(F.col("first_position")),
            "outside_envelope",
        )
    )
    outcome = (
        F.when(F.col("is_queued"), WAITING)
        .when(all_not_null("reason"), FAILED)
        .otherwise(PROCESSED)
    )
    count_columns = ["n_envelopes", "n_forms", "n_letters"]
    return (
        batches.join(batch_stats, "batch_name", "left")
        .join(queued_batches, "batch_name", "left")
        .fillna(0, ["n_indexed", *count_columns])
        .withColumn("reason", reason)
        .select(
            "batch_name",
            outcome.alias("outcome"),
            "reason",
            "first_change",
            *count_columns,
        )
    )


def get_max_ids(tables: Tables) -> dict[str, int]:
    """Return the maximum `image_id` and id of each of the `LOADED_TABLES`, defaulting to 0."""
    id_sources = [
        (key, tables[name].select(key)) for name, key in LOADED_TABLES.items()
    ]
    id_sources += [
        (
            "image_id",
            filter_linked_records(tables.linked_record, IMAGE).select("image_id"),
        ),
        ("image_id", tables.form.select("form_image_id")),
        ("image_id", tables.covering_letter.select("covering_letter_image_id")),
    ]
    all_ids = union_all(
        df.toDF("id").withColumn("key", F.lit(key)) for key, df in id_sources
    )
    max_ids = dict(all_ids.groupBy("key").max("id").collect())
    return {key: max_ids.get(key) or 0 for key, _ in id_sources}


def assign_batch_ids(
    classified_batches: DataFrame, scan_batch: DataFrame, first_id: int
) -> DataFrame:
    """Return the batches to load, reusing a pending row's `batch_id` or assigning a new one."""
    pending = (
        scan_batch.where(F.col("batch_status_id") == BATCH_NOT_LOADED)
        .groupBy("batch_name")
        .agg(F.min("batch_id").alias("waiting_id"))
    )
    accepted = classified_batches.where(F.col("outcome") == PROCESSED).select(
        "batch_name", "first_change"
    )
    return (
        assign_sequential_ids(accepted, ["batch_name"], "new_id", first_id)
        .join(pending, "batch_name", "left")
        .select(F.coalesce("waiting_id", "new_id").alias("batch_id"), *accepted.columns)
    )


def with_scan_details(batches: DataFrame, metadata: DataFrame) -> DataFrame:
    """Add `scanner` and `person` from each batch's parsed metadata, where available."""
    details = metadata.where(F.col("form_no") <= 1).select(
        "batch_name", "scanner", "person"
    )
    return batches.join(details, "batch_name", "left")


def assign_document_numbers(
    documents: DataFrame, batches: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Assign a zero-based sequential `number` to the documents of the given batches.

    `barcode` and `company` come from the first form in the metadata that references the folder.
    """
    folder_metadata = metadata.groupBy("batch_name", "folder").agg(
        *(F.min_by(name, "form_no").alias(name) for name in ("barcode", "company"))
    )
    accepted = salted_join(
        documents, batches.select("batch_name", "batch_id"), ["batch_name"]
    )
    enriched = accepted.join(folder_metadata, ["batch_name", "folder"], "left")
    return assign_sequential_ids(enriched, ["batch_id", "folder"], "number", first=0)


def with_envelopes(documents: DataFrame) -> DataFrame:
    """Add `envelope_number` by forward-filling each envelope's own `number` within its batch."""
    envelope_number = F.when(_is_envelope(), F.col("number"))
    flagged_documents = documents.withColumn("is_content", ~_is_envelope())
    return (
        Histories.of(
            flagged_documents, ["batch_id"], ["position", "is_content", "folder"]
        )
        .with_previous("envelope_number", envelope_number)
        .rows()
        .withColumn("envelope_number", F.coalesce(envelope_number, "envelope_number"))
        .drop("is_content", "copies")
    )


def upsert_loaded_batches(
    scan_batch: DataFrame, loaded_batches: DataFrame, max_existing_id: int
) -> DataFrame:
    """Mark matching pending rows as loaded, fill their null scan details and insert new batches."""
    upserts = conform_to_schema(
        "scan_batch",
        loaded_batches,
        batch_id=F.col("batch_id"),
        batch_name=F.col("batch_name"),
        batch_scanned=F.col("first_change"),
        batch_scan_person=F.col("person"),
        batch_scanner_name=F.col("scanner"),
        batch_status_id=F.lit(BATCH_LOADED),
    )
    status = F.col("batch_status_id")
    update = F.when(status == BATCH_NOT_LOADED, F.col("_loaded"))
    fill_columns = ("batch_scanned", "batch_scan_person", "batch_scanner_name")
    updated = (
        scan_batch.join(
            upserts.select("batch_id", F.struct("*").alias("_loaded")),
            "batch_id",
            "left",
        )
        .withColumns({name: F.coalesce(name, update[name]) for name in fill_columns})
        .withColumn("batch_status_id", F.coalesce(update["batch_status_id"], status))
        .select(scan_batch.columns)
    )
    return union_all([updated, upserts.where(F.col("batch_id") > max_existing_id)])


def build_table_rows(
    documents: DataFrame, first_ids: Mapping[str, int], as_of: datetime
) -> dict[str, DataFrame]:
    """Build the documents' rows for each workflow table, plus image locations in `image_files`.

    Each id is its offset in `first_ids` plus the document number, so ids are unique but have gaps.
    """
    ids = {key: F.col("number") + first_id for key, first_id in first_ids.items()}
    envelope_id = F.col("envelope_number") + first_ids["envelope_id"]
    image_id = ids["image_id"]
    forms_and_letters = documents.where(~_is_envelope())
    return {
        "envelope": conform_to_schema(
            "envelope",
            documents.where(_is_envelope()),
            envelope_id=envelope_id,
            envelope_batch_id=F.col("batch_id"),
        ),
        "form": conform_to_schema(
            "form",
            documents.where(_is_form()),
            form_id=ids["form_id"],
            form_envelope_id=envelope_id,
            form_status=F.lit(FORM_LOADED),
            form_image_id=image_id,
            form_barcode=F.col("barcode"),
            form_incorporation_number=F.col("company"),
        ),
        "covering_letter": conform_to_schema(
            "covering_letter",
            documents.where(_is_letter()),
            covering_letter_id=ids["covering_letter_id"],
            covering_letter_envelope_id=envelope_id,
            covering_letter_image_id=image_id,
        ),
        "linked_record": conform_to_schema(
            "linked_record",
            forms_and_letters,
            record_id=ids["record_id"],
            source_table=F.lit(IMAGE),
            image_id=image_id,
            created_at=times.timestamp_ntz_lit(as_of),
        ),
        "image_files": forms_and_letters.select(
            image_id.alias("image_id"),
            paths.join("batch_name", "folder").alias("backup_path"),
            "pages",
            "n_files",
            "size_bytes",
        ),
    }


def plan_markers(classified_batches: DataFrame) -> DataFrame:
    """Return the marker files to write to both folders of every processed or failed batch."""
    marker = F.when(F.col("outcome") == PROCESSED, PROCESSED_MARKER).otherwise(
        FAILED_MARKER
    )
    return classified_batches.where(F.col("outcome") != WAITING).select(
        F.explode(F.lit(list(LOADER_AREAS))).alias("area"),
        paths.join("batch_name", marker).alias("rel_path"),
    )


def plan_backups(listing: DataFrame, batches: DataFrame) -> DataFrame:
    """Map every entry of the loaded batches to its `backup_area`, preserving the relative path."""
    backup_area = map_lookup("area", LOADER_BACKUPS)
    entries = filter_areas(listing, *LOADER_AREAS).withColumn(
        "batch_name", paths.take_segments(1)
    )
    return salted_join(entries, batches, ["batch_name"], "left_semi").select(
        "area", "rel_path", backup_area.alias("backup_area"), "is_dir", "size_bytes"
    )
