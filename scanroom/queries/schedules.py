"""Queries for tracking changes to each owner's job schedule."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from scanroom.operators import schedules
from scanroom.plans.schedules import report_edits, track_changes
from scanroom.queries.defaults import AS_OF, create_isolated_run
from scanroom.sources.tables import read_tables


def track_schedule_changes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Save new or changed schedules and return the outcome for each owner.

    A mistake in a schedule can stop jobs silently, so every change raises an alert and can be
    rolled back.
    """
    return track_changes(create_isolated_run(spark, data_dir, as_of))


def schedule_line_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines added to or removed from each schedule since it was last saved.

    Only content changes are reported; lines that were just reordered are ignored.
    """
    listing = read_tables(spark, data_dir).file_listing
    current = schedules.get_current_schedules(listing)
    versions = schedules.get_saved_versions(listing)
    return schedules.line_changes(schedules.compare_with_saved(current, versions))


def schedule_ordered_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each schedule's removed, added and moved lines since its last save, by line number.

    Order matters in a schedule, as a setting applies only to the lines after it. Each owner with an
    edited schedule gets an alert that lists the edits.
    """
    return report_edits(create_isolated_run(spark, data_dir))


def schedule_line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity intervals of each line in each saved schedule.

    Use this to find when a job was unscheduled or rescheduled.
    """
    listing = read_tables(spark, data_dir).file_listing
    return schedules.build_line_history(schedules.get_saved_versions(listing))
