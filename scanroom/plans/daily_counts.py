"""Daily event counts, updated incrementally from nightly deliveries of form events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanroom.operators import productivity
from scanroom.plans.run import Run
from scanroom.session import run_concurrently
from scanroom.sinks.output import Draft
from scanroom.sinks.scratch import scratch_tables
from scanroom.sources.schemas import EVENT_DAY

JOB = "daily-counts"


def merge_delivery(run: Run, delivery_name: str) -> bool:
    """Merge the run's form events into `counts`, unless `delivery_name` was already processed.

    Only the day partitions present in the delivery are read and overwritten, so late-arriving rows
    correct historical counts. Rows that can't be counted go to `quarantine`. Returns whether the
    delivery was new.
    """
    if delivery_name in run.output(JOB).current().notes.get("deliveries", []):
        return False
    with run.job(JOB) as draft:
        events = run.tables.form_event
        run_concurrently(
            run.spark,
            lambda: _merge_counts(draft, productivity.compute_daily_counts(events)),
            lambda: draft.append(
                "quarantine", productivity.find_uncountable_events(events)
            ),
        )
        draft.notes["deliveries"] = [*draft.notes.get("deliveries", []), delivery_name]
    return True


def _merge_counts(draft: Draft, counts: DataFrame) -> None:
    def repartition_by_day(df: DataFrame) -> DataFrame:
        return df.repartition(
            counts.sparkSession.sparkContext.defaultParallelism, EVENT_DAY
        )

    if "counts" not in draft:
        draft.write("counts", repartition_by_day(counts), EVENT_DAY)
        return
    with scratch_tables(counts.sparkSession) as materialize:
        new_counts = materialize(counts)
        affected_days = [
            day for (day,) in new_counts.select(EVENT_DAY).distinct().collect()
        ]
        existing_counts = draft.read("counts").where(
            F.col(EVENT_DAY).isin(affected_days)
        )
        merged = productivity.merge_daily_counts(existing_counts, new_counts)
        draft.replace_partitions(
            "counts", repartition_by_day(merged), EVENT_DAY, affected_days
        )


def read_counts(run: Run) -> DataFrame:
    """Read the stored counts for all deliveries processed so far."""
    return run.output(JOB).current().read("counts")
