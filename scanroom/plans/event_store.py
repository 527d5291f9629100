"""Form and batch event history, partitioned by event day.

Partition pruning lets reports on these tables read only the days they need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanroom.errors import SettingsError
from scanroom.operators.frames import union_all
from scanroom.plans.run import Run
from scanroom.session import parallel_map
from scanroom.sources.schemas import (
    EVENT_DAY,
    EVENT_TABLES,
    SCHEMAS,
    repartition_by_event_day,
)

JOB = "event-store"


def store_delivery(
    run: Run, delivery_name: str, table_names: Sequence[str] = EVENT_TABLES
) -> list[str]:
    """Append the run's events to tables that don't have this delivery yet and return their names.

    No rows are dropped: those without a timestamp go to the null partition. Late-arriving rows are
    appended to their day's partition as new files. Other partitions are neither read nor written.
    """
    if not table_names or not set(table_names) <= set(EVENT_TABLES):
        raise SettingsError(f"the event tables are {', '.join(EVENT_TABLES)}")
    ingested = run.output(JOB).current().notes
    pending_tables = [
        name
        for name in dict.fromkeys(table_names)
        if delivery_name not in ingested.get(name, [])
    ]

    def append_events(name: str) -> None:
        draft.add_to_partitions(
            name, repartition_by_event_day(name, run.tables[name]), EVENT_DAY
        )
        draft.notes[name] = [*ingested.get(name, []), delivery_name]

    if pending_tables:
        with run.job(JOB) as draft:
            parallel_map(run.spark, append_events, pending_tables)
    return pending_tables


def describe_store(run: Run) -> DataFrame:
    """Return the row count, distinct form or batch count and time range per table and day."""
    store = run.output(JOB).current()
    events = union_all(
        store.read(name)
        .select(F.lit(name), EVENT_DAY, SCHEMAS[name].names[0], f"{name}_occurred")
        .toDF("table_name", EVENT_DAY, "subject", "occurred")
        for name in EVENT_TABLES
        if name in store
    )
    return events.groupBy("table_name", EVENT_DAY).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("subject").alias("n_subjects"),
        F.min("occurred").alias("first_occurred"),
        F.max("occurred").alias("last_occurred"),
    )
