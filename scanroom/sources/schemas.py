"""Schema definitions for all input tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from scanroom.errors import SchemaError
from scanroom.functions import times

LONG = LongType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()
FLAG = BooleanType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "scan_batch": _build_schema(
        batch_id=LONG,
        batch_name=TEXT,
        batch_scanned=TIME,
        batch_scan_person=TEXT,
        batch_scanner_name=TEXT,
        batch_status_id=INT,
        batch_processed_date=TIME,
    ),
    "envelope": _build_schema(envelope_id=LONG, envelope_batch_id=LONG),
    "form": _build_schema(
        form_id=LONG,
        form_envelope_id=LONG,
        form_status=LONG,
        form_image_id=LONG,
        form_barcode=TEXT,
        form_barcode_date=TIME,
        form_incorporation_number=TEXT,
    ),
    "covering_letter": _build_schema(
        covering_letter_id=LONG,
        covering_letter_envelope_id=LONG,
        covering_letter_image_id=LONG,
    ),
    "form_status_type": _build_schema(
        form_status_type_id=LONG, form_status_type_description=TEXT
    ),
    "staff_account": _build_schema(account_id=LONG, account_username=TEXT),
    "form_event": _build_schema(
        form_event_form_id=LONG,
        form_event_type_id=INT,
        form_event_creator_id=LONG,
        form_event_occurred=TIME,
        form_event_recorded=TIME,
    ),
    "batch_event": _build_schema(
        batch_event_batch_id=LONG,
        batch_event_type_id=INT,
        batch_event_creator_id=LONG,
        batch_event_occurred=TIME,
    ),
    "linked_record": _build_schema(
        record_id=LONG,
        source_table=TEXT,
        form_id=LONG,
        image_id=LONG,
        lock_type_id=INT,
        lock_entity_id=LONG,
        created_at=TIME,
        note_text=TEXT,
    ),
    "file_listing": _build_schema(
        area=TEXT,
        rel_path=TEXT,
        is_dir=FLAG,
        size_bytes=LONG,
        mtime=TIME,
        file_text=TEXT,
    ),
    "file_event": _build_schema(
        area=TEXT, rel_path=TEXT, change_type=TEXT, event_time=TIME
    ),
    "review_feed_line": _build_schema(seq=LONG, line_text=TEXT),
    "batch_label": _build_schema(batch_id=LONG, batch_barcode=TEXT),
    "form_sorting": _build_schema(form_id=LONG, doc_type=TEXT, sorted_at=TIME),
    "batch_metadata": _build_schema(
        metadata_id=LONG, area=TEXT, batch_name=TEXT, xml_text=TEXT
    ),
    "resubmitted_listing": _build_schema(
        area=TEXT, rel_path=TEXT, is_dir=FLAG, size_bytes=LONG, mtime=TIME
    ),
}

# The seven tables that can be supplied in place of `linked_record`, each with a mapping from its
# reference columns to the equivalent `linked_record` columns.
LINKED_COLUMNS = {
    "image": {"image_id": "image_id"},
    "image_event": {"image_event_image_id": "image_id"},
    "image_exception": {"image_exception_image_id": "image_id"},
    "image_comment": {"image_id": "image_id"},
    "form_issue": {"form_issue_form_id": "form_id"},
    "attachment": {"attachment_form_id": "form_id", "attachment_image_id": "image_id"},
    "entity_lock": {
        "entity_lock_type_id": "lock_type_id",
        "entity_lock_entity_id": "lock_entity_id",
    },
}


def _build_linked_schema(table: str) -> StructType:
    if table not in LINKED_COLUMNS:
        return SCHEMAS[table]
    linked_schema = SCHEMAS["linked_record"]
    return _build_schema(
        **{
            source: linked_schema[target].dataType
            for source, target in LINKED_COLUMNS[table].items()
        }
    )


# An optional column of both event tables: the calendar day on which the event occurred.
EVENT_DAY = "event_day"
EVENT_TABLES = ("form_event", "batch_event")


def with_event_day(table: str, rows: DataFrame) -> DataFrame:
    """Add `event_day` to an event table if it is missing. Other tables are returned unchanged.

    Spark can skip Parquet row groups by date, but not by TIMESTAMP_NTZ. When this column is stored
    or used as the partition column, daily and monthly reports scan only the days they need.
    """
    occurred_col = f"{table}_occurred"
    if occurred_col not in rows.columns or EVENT_DAY in rows.columns:
        return rows
    return rows.withColumn(EVENT_DAY, times.to_day(occurred_col))


def repartition_by_event_day(table: str, rows: DataFrame) -> DataFrame:
    """Rebalance an event table by day before writing, to avoid small files and split skewed days."""
    return with_event_day(table, rows).hint("rebalance", EVENT_DAY)


def require_columns(table: str, actual_columns: Iterable[str]) -> None:
    """Raise `SchemaError` unless all the table's declared columns are present."""
    missing = sorted(set(_build_linked_schema(table).names) - set(actual_columns))
    if missing:
        raise SchemaError(f"{table} lacks the declared columns {', '.join(missing)}")


def conform_to_schema(table: str, rows: DataFrame) -> DataFrame:
    """Cast the declared columns to their schema types and pass extra columns through unchanged.

    A missing column raises an error instead of being filled with nulls: without `form_status`, for
    example, no form would block a purge.
    """
    actual_types = {field.name: field.dataType for field in rows.schema}
    require_columns(table, actual_types)
    casts = {
        field.name: F.col(field.name).cast(field.dataType)
        for field in _build_linked_schema(table)
        if actual_types[field.name] != field.dataType
    }
    return rows.withColumns(casts) if casts else rows
