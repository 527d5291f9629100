"""Shared joins across the batch, envelope and form hierarchy, and normalized event views."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanroom.functions.columns import all_not_null
from scanroom.operators.frames import union_all
from scanroom.operators.skew import KeyCounts, salted_join
from scanroom.sources.schemas import EVENT_DAY, LINKED_COLUMNS, SCHEMAS, with_event_day
from scanroom.sources.tables import Tables
from scanroom.vocabulary import CLOSED_FORM_STATUSES, FORM_LOCK, LETTER_LOCK

FORM = "form"
LETTER = "letter"
LOCKED_ENTITIES = {FORM_LOCK: FORM, LETTER_LOCK: LETTER}


def is_open(closed_statuses: Iterable[int] = CLOSED_FORM_STATUSES) -> Column:
    """Return whether a form is still open. A form with a null status is neither open nor closed."""
    return ~F.col("form_status").isin(*closed_statuses)


def _select_events(
    table_name: str, rows: DataFrame, type_ids: Sequence[int]
) -> DataFrame:
    unprefixed = [
        F.col(name).alias(name.removeprefix(f"{table_name}_"))
        for name in SCHEMAS[table_name].names
    ]
    events = with_event_day(table_name, rows).select(*unprefixed, EVENT_DAY)
    return events.where(F.col("type_id").isin(*type_ids)) if type_ids else events


def select_form_events(form_event: DataFrame, *type_ids: int) -> DataFrame:
    """Return form events with unprefixed columns and `event_day`, optionally filtered by type."""
    return _select_events("form_event", form_event, type_ids)


def select_batch_events(batch_event: DataFrame, *type_ids: int) -> DataFrame:
    """Return batch events with unprefixed columns and `event_day`, optionally filtered by type."""
    return _select_events("batch_event", batch_event, type_ids)


def filter_linked_records(linked_record: DataFrame, *source_tables: str) -> DataFrame:
    """Return the linked records from the given source tables."""
    return linked_record.where(F.col("source_table").isin(*source_tables))


def union_linked_tables(tables: Tables) -> DataFrame:
    """Union the seven linked tables under the `linked_record` schema.

    The source tables have no row numbers, so `record_id` is null.
    """

    def to_linked_records(name: str) -> DataFrame:
        column_map = {
            target: F.col(source) for source, target in LINKED_COLUMNS[name].items()
        }
        column_map |= {
            column: F.col(column)
            for column in {"created_at", "note_text"} & {*tables[name].columns}
        }
        return conform_to_schema(
            "linked_record", tables[name], source_table=F.lit(name), **column_map
        )

    return union_all(map(to_linked_records, LINKED_COLUMNS))


def with_merged_links(tables: Tables) -> Tables:
    """Return `tables` with `linked_record` defined as the union of the seven linked tables."""
    return Tables(
        tables.spark,
        lambda name: (
            union_linked_tables(tables) if name == "linked_record" else tables[name]
        ),
    )


def conform_to_schema(name: str, rows: DataFrame, **values: Column) -> DataFrame:
    """Select and cast `values` to the named table's schema, filling other columns with null."""
    typed_columns = [
        F.lit(values.get(field.name)).cast(field.dataType) for field in SCHEMAS[name]
    ]
    return rows.select(typed_columns).toDF(*SCHEMAS[name].names)


def get_envelopes(tables: Tables) -> DataFrame:
    """Return `envelope_id` and `batch_id` for envelopes with a non-null batch ID."""
    return tables.envelope.where(all_not_null("envelope_batch_id")).select(
        "envelope_id", F.col("envelope_batch_id").alias("batch_id")
    )


def envelope_counts(tables: Tables) -> KeyCounts:
    """Return the `batch_id` key distribution across all envelopes."""
    return KeyCounts(
        tables.envelope.select("envelope_batch_id").toDF("batch_id"), ["batch_id"]
    )


def get_envelopes_in_batches(
    tables: Tables, batches: DataFrame, key_counts: KeyCounts | None = None
) -> DataFrame:
    """Inner-join the result of `get_envelopes` to `batches`, keeping the batch columns."""
    return salted_join(get_envelopes(tables), batches, ["batch_id"], like=key_counts)


def documents(tables: Tables) -> DataFrame:
    """Union forms and covering letters as `entity`, `entity_id`, `envelope_id` and `image_id`."""
    columns = ("entity", "entity_id", "envelope_id", "image_id")
    forms = tables.form.select(
        F.lit(FORM), "form_id", "form_envelope_id", "form_image_id"
    )
    letters = tables.covering_letter.select(
        F.lit(LETTER),
        "covering_letter_id",
        "covering_letter_envelope_id",
        "covering_letter_image_id",
    )
    return forms.toDF(*columns).unionByName(letters.toDF(*columns))


def with_batch_id(forms: DataFrame, tables: Tables, how: str = "inner") -> DataFrame:
    """Add `batch_id` from each form's envelope, dropping forms without one unless `how="left"`."""
    envelopes = get_envelopes(tables).withColumnRenamed(
        "envelope_id", "form_envelope_id"
    )
    return salted_join(forms, envelopes, ["form_envelope_id"], how)


def with_batch(
    forms: DataFrame,
    tables: Tables,
    how: str = "inner",
    batches: DataFrame | None = None,
) -> DataFrame:
    """Add the batch columns, dropping forms with no matching envelope or batch unless `how="left"`.

    If `batches` is given, it is joined in place of `scan_batch`.
    """
    envelopes = get_envelopes_in_batches(
        tables, tables.scan_batch if batches is None else batches
    )
    envelopes = envelopes.withColumnRenamed("envelope_id", "form_envelope_id")
    return salted_join(forms, envelopes, ["form_envelope_id"], how)


def get_status_descriptions(tables: Tables) -> DataFrame:
    """Return the lookup table from `form_status` to `description`."""
    return tables.form_status_type.select(
        F.col("form_status_type_id").alias("form_status"),
        F.col("form_status_type_description").alias("description"),
    )


def get_forms_in_status(tables: Tables, statuses: Iterable[int]) -> DataFrame:
    """Return the forms in the given statuses that have a matching envelope, batch and status row.

    Few forms match, so unlike `with_batch` this starts from the forms and joins only their batches.
    """
    status_filter = F.col("form_status").isin(*statuses)
    forms = with_batch_id(tables.form.where(status_filter), tables)
    forms_with_batch = salted_join(forms, tables.scan_batch, ["batch_id"])
    # Safe to broadcast: there is at most one description per requested status.
    return forms_with_batch.join(
        F.broadcast(get_status_descriptions(tables).where(status_filter)), "form_status"
    )


def with_form_totals(
    batches: DataFrame, forms: DataFrame, tables: Tables, **aggregates: Column
) -> DataFrame:
    """Add additive aggregates over each batch's forms, defaulting to 0 for batches with no forms.

    Forms are pre-aggregated by envelope and then by batch, so neither join is skewed by a hot key.
    """
    batch_totals = (
        forms.groupBy(F.col("form_envelope_id").alias("envelope_id"))
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .join(get_envelopes(tables), "envelope_id")
        .groupBy("batch_id")
        .agg(*(F.sum(name).alias(name) for name in aggregates))
    )
    return batches.join(batch_totals, "batch_id", "left").fillna(0, list(aggregates))
