"""Queries on the movement of batch folders through the working areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanroom.operators import file_events
from scanroom.sources.tables import read_tables


def batch_stage_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entry and exit times per batch folder and area.

    The dwell times show which area is the bottleneck.
    """
    return file_events.build_batch_intervals(read_tables(spark, data_dir).file_event)


def area_depth_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly batch folder counts per area.

    Use this to backtest how often a proposed alert threshold would have fired.
    """
    return file_events.depth_timeline(read_tables(spark, data_dir).file_event)


def queue_choice_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often batches were routed to the deeper OCR queue.

    The queue is chosen once per run, so a large run can overload it. This quantifies the imbalance.
    """
    return file_events.queue_balance(read_tables(spark, data_dir).file_event)


def failed_retry_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches that have failed to load more than once.

    Clearing their markers only repeats the failure; unrecovered batches need manual intervention.
    """
    return file_events.find_retry_loops(read_tables(spark, data_dir).file_event)


def listing_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile file events with the full listing to find arrivals and removals missed by polling.

    This indicates the reliability of the streaming jobs, which see only the events.
    """
    tables = read_tables(spark, data_dir)
    return file_events.find_listing_drift(tables.file_event, tables.file_listing)
