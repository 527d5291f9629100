"""Batch dwell times and queue depths, derived from file events in the working areas.

Polling can duplicate or miss events, so they are treated as state transitions: `created` opens a
*presence interval* for a path in an area unless one is already open, and `removed` closes the open
interval, if any. When timestamps tie, `created` sorts first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanroom.functions import paths, times
from scanroom.functions.columns import explode_rows, all_not_null, total
from scanroom.operators.histories import Histories
from scanroom.operators.subtrees import ENTRY_KEY, filter_areas
from scanroom.sinks.scratch import materialize
from scanroom.vocabulary import (
    FAILED_MARKER,
    FIRST_QUEUE,
    LOADER_AREAS,
    OCR_QUEUES,
    PROCESSED_MARKER,
    SECOND_QUEUE,
    WORKING_AREAS,
)

CREATED = "created"
REMOVED = "removed"


def get_path_changes(file_event: DataFrame) -> DataFrame:
    """Return timestamped arrivals and removals: `area`, `rel_path`, `event_time`, `is_removal`."""
    change_type = F.col("change_type")
    return file_event.where(
        change_type.isin(CREATED, REMOVED) & all_not_null("event_time")
    ).select(*ENTRY_KEY, "event_time", (change_type == REMOVED).alias("is_removal"))


def _filter_state_changes(changes_df: DataFrame) -> Histories:
    """Keep only the changes that open or close a presence interval."""
    return (
        Histories.of(changes_df, ENTRY_KEY, ["event_time", "is_removal"])
        .with_previous("was_removed", F.col("is_removal"))
        .where(F.col("is_removal") != F.coalesce("was_removed", F.lit(True)))
    )


def build_presence_intervals(changes_df: DataFrame) -> DataFrame:
    """Return one row per presence interval, from `entered` to `left_at` (null if still open)."""
    return (
        _filter_state_changes(changes_df)
        .with_next("left_at", F.col("event_time"))
        .rows()
        .where(~F.col("is_removal"))
        .select(*ENTRY_KEY, F.col("event_time").alias("entered"), "left_at")
    )


def _get_batch_changes(file_event: DataFrame) -> DataFrame:
    return get_path_changes(file_event).where(paths.is_batch_named())


def build_batch_intervals(file_event: DataFrame) -> DataFrame:
    """Return the presence intervals of batch folders, with their duration in seconds."""
    return build_presence_intervals(_get_batch_changes(file_event)).select(
        *ENTRY_KEY,
        "entered",
        paths.name().alias("batch_name"),
        "left_at",
        times.seconds_between("entered", "left_at").alias("stay_seconds"),
    )


def depth_timeline(file_event: DataFrame) -> DataFrame:
    """Count batch folder arrivals and removals per area and hour, with the end-of-hour `depth`."""
    hourly_df = (
        _filter_state_changes(_get_batch_changes(file_event))
        .rows()
        .groupBy("area", times.start_of_hour("event_time").alias("hour_start"))
        .agg(
            F.count_if(~F.col("is_removal")).alias("n_arrived"),
            F.count_if("is_removal").alias("n_left"),
        )
    )
    # Each window partition has at most one row per hour, regardless of event volume.
    cumulative_window = Window.partitionBy("area").orderBy("hour_start")
    return hourly_df.withColumn(
        "depth", F.sum(F.col("n_arrived") - F.col("n_left")).over(cumulative_window)
    )


def queue_balance(file_event: DataFrame) -> DataFrame:
    """Count arrivals per OCR queue and day, and how many were routed to the deeper queue.

    Only the depth difference is needed, so it is tracked as one global running total: `lead`, the
    first queue's depth minus the second's.
    """
    is_arrival = ~F.col("is_removal")
    is_first_queue = F.col("area") == FIRST_QUEUE
    deltas_df = (
        _filter_state_changes(_get_batch_changes(filter_areas(file_event, *OCR_QUEUES)))
        .rows()
        .groupBy(F.lit(0).alias("timeline"), "event_time")
        .agg(
            F.sum(F.when(is_arrival == is_first_queue, 1).otherwise(-1)).alias("gain"),
            F.count_if(is_arrival & is_first_queue).alias("to_first"),
            F.count_if(is_arrival & ~is_first_queue).alias("to_second"),
        )
    )
    queue_rows = explode_rows(
        [
            {
                "queue": FIRST_QUEUE,
                "excess": F.col("lead"),
                "n_arrivals": F.col("to_first"),
            },
            {
                "queue": SECOND_QUEUE,
                "excess": -F.col("lead"),
                "n_arrivals": F.col("to_second"),
            },
        ]
    )
    return (
        Histories.of(materialize(deltas_df), ["timeline"], ["event_time"])
        .with_total_before("lead", F.col("gain"))
        .rows()
        .select("event_time", queue_rows)
        .where(F.col("n_arrivals") > 0)
        .groupBy("queue", times.to_day("event_time").alias("arrival_day"))
        .agg(
            F.sum("n_arrivals").alias("n_arrivals"),
            total(F.when(F.col("excess") > 0, F.col("n_arrivals"))).alias(
                "n_to_deeper"
            ),
            F.max("excess").alias("max_excess"),
        )
    )


def find_retry_loops(file_event: DataFrame, min_failures: int = 2) -> DataFrame:
    """Return batches with at least `min_failures` load failures, and whether they `recovered`."""

    def get_marker_time(marker: str) -> Column:
        return F.when(paths.is_marker(marker), F.col("event_time"))

    failed_at = get_marker_time(FAILED_MARKER)
    processed_at = get_marker_time(PROCESSED_MARKER)
    is_outcome = paths.is_marker(FAILED_MARKER) | paths.is_marker(PROCESSED_MARKER)
    return (
        filter_areas(file_event, *LOADER_AREAS)
        .where((F.col("change_type") == CREATED) & is_outcome & (paths.depth() == 2))
        .groupBy(paths.take_segments(1).alias("batch_name"))
        .agg(
            F.count_distinct(failed_at).alias("n_failures"),
            F.min(failed_at).alias("first_failed"),
            F.max(failed_at).alias("last_failed"),
            F.coalesce(F.max(processed_at) >= F.max(failed_at), F.lit(False)).alias(
                "recovered"
            ),
        )
        .where(F.col("n_failures") >= min_failures)
    )


def get_latest_changes(file_event: DataFrame) -> DataFrame:
    """Return each path's `last_event_time` and `is_present` state. Supports streaming input."""
    last_event_time = F.max("event_time")
    is_removed = last_event_time.eqNullSafe(
        F.max(F.when(F.col("is_removal"), F.col("event_time")))
    )
    return (
        get_path_changes(file_event)
        .groupBy("rel_path", "area")
        .agg(
            last_event_time.alias("last_event_time"), (~is_removed).alias("is_present")
        )
    )


def _filter_to_polled_areas(listing: DataFrame, file_event: DataFrame) -> DataFrame:
    """Filter the listing to the working areas if no events come from other areas.

    This avoids scanning the backups, which make up most of a listing.
    """
    is_working_area = F.col("area").isin(*WORKING_AREAS)
    return (
        listing.where(is_working_area)
        if file_event.where(~is_working_area).count() == 0
        else listing
    )


def find_listing_drift(file_event: DataFrame, listing: DataFrame) -> DataFrame:
    """Return paths whose latest event contradicts the listing, meaning polling missed an event."""
    listed_df = _filter_to_polled_areas(listing, file_event).withColumn(
        "is_listed", F.lit(True)
    )
    finding = F.when(F.col("is_present"), "missed_removal").otherwise("missed_arrival")
    return (
        get_latest_changes(file_event)
        .join(listed_df, ["rel_path", "area"], "left")
        .where(F.col("is_present") != all_not_null("is_listed"))
        .select(*ENTRY_KEY, finding.alias("finding"), "last_event_time")
    )
