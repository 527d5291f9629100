"""Health checks and alerts for the workflow tables and working areas.

Each check returns its findings. The matching `build_*_alert` function returns one row of
`check_name`, `n_findings` and `subject` if the alert fires, and no rows otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanroom.functions import paths, text, times
from scanroom.operators.frames import union_all
from scanroom.operators.queues import QUEUE_LIMIT, unpivot_queue_depths, min_queue_depth
from scanroom.operators.subtrees import filter_areas
from scanroom.operators.workflow import get_forms_in_status
from scanroom.sources.tables import Tables
from scanroom.vocabulary import (
    DATA,
    INVALID_FORM_STATUSES,
    PAGE_INDEX,
    POST_OCR,
    PRE_OCR,
    PROCESSING_FAILED,
)

CHECKS = (
    "stale_batches",
    "workflow_health",
    "hung_batches",
    "backlog",
    "queue_overload",
)

# Alert thresholds for stale batches, hung page indexes and the data area backlog.
STALE_DAYS = 30
HUNG_THRESHOLD = timedelta(minutes=120)
BACKLOG_LIMIT = 50

# Areas and name prefixes used to find unprocessed batches. `SC` needs no underscore here.
UNPROCESSED_AREAS = (DATA, PRE_OCR, POST_OCR, PROCESSING_FAILED)
UNPROCESSED_PREFIXES = ("ENW_", "SC", "NI_")

# Message templates for the health report.
INVALID_FORM_MESSAGE = (
    "Batch: {batch_name} - form id: {form_id} form barcode: {form_barcode} "
    "has status: {form_status} ({description}) - please investigate"
)
UNPROCESSED_MESSAGE = "{area} contains unprocessed folder {name} - please investigate"


def stale_batches(
    scan_batch: DataFrame, status: int, as_of: datetime, max_age_days: int = STALE_DAYS
) -> DataFrame:
    """Return the batches still in `status` more than `max_age_days` after they were scanned."""
    is_past_cutoff = F.col("batch_scanned") < times.timestamp_ntz_lit(
        as_of - timedelta(days=max_age_days)
    )
    stale_df = scan_batch.where((F.col("batch_status_id") == status) & is_past_cutoff)
    return stale_df.select("batch_id", "batch_name")


def find_invalid_forms(
    tables: Tables, statuses: Iterable[int] = INVALID_FORM_STATUSES
) -> DataFrame:
    """Return the forms whose status requires manual review, with their batch and a message."""
    return get_forms_in_status(tables, statuses).select(
        "form_id",
        "form_barcode",
        "form_incorporation_number",
        "batch_name",
        "batch_scanned",
        "form_status",
        "description",
        text.format_template(INVALID_FORM_MESSAGE).alias("message"),
    )


def find_unprocessed_entries(listing: DataFrame) -> DataFrame:
    """Return the batch-named entries remaining in areas that should be empty, with a message."""
    return (
        filter_areas(listing, *UNPROCESSED_AREAS)
        .where(paths.is_batch_named(prefixes=UNPROCESSED_PREFIXES))
        .withColumn("name", paths.name())
        .select(
            "area",
            "rel_path",
            text.format_template(UNPROCESSED_MESSAGE).alias("message"),
        )
    )


def get_workflow_findings(tables: Tables) -> DataFrame:
    """Union invalid forms and unprocessed entries. Form rows include their status and scan time."""
    forms_df = find_invalid_forms(tables).select(
        F.lit("invalid_form").alias("section"),
        F.col("form_id").cast("string").alias("item"),
        "message",
        "form_status",
        "batch_scanned",
    )
    entries_df = find_unprocessed_entries(tables.file_listing).select(
        F.lit("unprocessed_entry").alias("section"),
        paths.join("area", "rel_path").alias("item"),
        "message",
    )
    return union_all([forms_df, entries_df])


def find_hung_page_indexes(
    listing: DataFrame, as_of: datetime, max_age: timedelta = HUNG_THRESHOLD
) -> DataFrame:
    """Return page indexes that have waited over `max_age` for the loader, with their folders."""
    return (
        filter_areas(listing, DATA)
        .where(
            paths.is_named(PAGE_INDEX)
            & (F.col("mtime") < times.timestamp_ntz_lit(as_of - max_age))
        )
        .select("rel_path", paths.parent_folder_name(DATA).alias("batch_folder"))
    )


def is_waiting_batch() -> Column:
    """Return a predicate for entries that count towards the backlog: top-level and not hidden."""
    return paths.is_top_level() & ~F.col("rel_path").startswith(".")


def measure_backlog(listing: DataFrame, limit: int = BACKLOG_LIMIT) -> DataFrame:
    """Return one row with the data area's pending batch count and whether it exceeds `limit`."""
    return (
        filter_areas(listing, DATA)
        .where(is_waiting_batch())
        .agg(F.count("*").alias("n_batches"))
        .withColumn("breach", F.col("n_batches") > limit)
    )


def _build_threshold_alert(
    df: DataFrame, metric: Column, threshold: int, check_name: str, subject: str
) -> DataFrame:
    return (
        df.withColumn("n_findings", metric)
        .where(F.col("n_findings") > threshold)
        .select(
            F.lit(check_name).alias("check_name"),
            "n_findings",
            text.format_template(subject).alias("subject"),
        )
    )


def _alert_on_any(findings_df: DataFrame, check_name: str, subject: str) -> DataFrame:
    return _build_threshold_alert(
        findings_df.groupBy().count(), F.col("count"), 0, check_name, subject
    )


def build_stale_alert(
    stale_df: DataFrame, status: int, max_age_days: int = STALE_DAYS
) -> DataFrame:
    """Build an alert if `stale_batches` returned any rows."""
    subject = f"{{n_findings}} batches still have status {status} after more than {max_age_days} days"
    return _alert_on_any(stale_df, "stale_batches", subject)


def build_workflow_alert(findings_df: DataFrame) -> DataFrame:
    """Build an alert if `get_workflow_findings` returned any rows."""
    subject = "{n_findings} forms and folders need investigating"
    return _alert_on_any(findings_df, "workflow_health", subject)


def build_hung_alert(hung_df: DataFrame) -> DataFrame:
    """Build an alert if `find_hung_page_indexes` returned any rows."""
    subject = "{n_findings} page indexes have waited too long to be loaded"
    return _alert_on_any(hung_df, "hung_batches", subject)


def build_backlog_alert(backlog_df: DataFrame) -> DataFrame:
    """Build an alert if `measure_backlog` reported a breach."""
    subject = f"{{n_findings}} batches are waiting in {DATA}"
    return _build_threshold_alert(
        backlog_df.where(F.col("breach")), F.col("n_batches"), 0, "backlog", subject
    )


def build_queue_alert(depths_df: DataFrame, limit: int = QUEUE_LIMIT) -> DataFrame:
    """Build an alert if `get_queue_depths` reported both queues above `limit`."""
    subject = "The OCR queues hold {first_depth} and {second_depth} batches"
    return _build_threshold_alert(
        depths_df, min_queue_depth(), limit, "queue_overload", subject
    )


def get_all_findings(
    tables: Tables,
    as_of: datetime,
    stale_status: int,
    backlog_df: DataFrame,
    depths_df: DataFrame,
) -> DataFrame:
    """Return `check_name`, `item` and a human-readable `line` for every finding of the `CHECKS`.

    `backlog_df` is the output of `measure_backlog`, and `depths_df` that of `get_queue_depths`.
    """
    finding_specs = [
        (
            stale_batches(tables.scan_batch, stale_status, as_of),
            "{batch_id}",
            "{batch_name}",
        ),
        (get_workflow_findings(tables), "{item}", "{message}"),
        (
            find_hung_page_indexes(tables.file_listing, as_of),
            "{rel_path}",
            "{batch_folder}",
        ),
        (backlog_df.where(F.col("breach")), DATA, f"{{n_batches}} batches in {DATA}"),
        (
            unpivot_queue_depths(depths_df).where(F.col("overloaded")),
            "{queue}",
            "{queue} count is {depth}",
        ),
    ]
    return union_all(
        df.select(
            F.lit(check_name),
            text.format_template(item_template),
            text.format_template(line_template),
        ).toDF("check_name", "item", "line")
        for check_name, (df, item_template, line_template) in zip(CHECKS, finding_specs)
    )


def build_all_alerts(
    findings_df: DataFrame,
    stale_status: int,
    backlog_df: DataFrame,
    depths_df: DataFrame,
) -> DataFrame:
    """Build the alerts for the output of `get_all_findings`."""

    def filter_findings(check_name: str) -> DataFrame:
        return findings_df.where(F.col("check_name") == check_name)

    return union_all(
        [
            build_stale_alert(filter_findings("stale_batches"), stale_status),
            build_workflow_alert(filter_findings("workflow_health")),
            build_hung_alert(filter_findings("hung_batches")),
            build_backlog_alert(backlog_df),
            build_queue_alert(depths_df),
        ]
    )
