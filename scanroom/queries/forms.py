"""Queries on the progress of forms through the workflow."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from scanroom.operators import estimates, form_flow
from scanroom.queries.defaults import AS_OF
from scanroom.sources.tables import read_tables


def scan_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count batches and forms per site and day, with a rolling seven-day total.

    The rolling total smooths out weekday peaks and shows whether a site is outgrowing its scanner
    capacity.
    """
    return form_flow.volume_trend(read_tables(spark, data_dir))


def form_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each form's milestones from scanning to QA and the wait times between them.

    This shows whether a delayed form was waiting for a clerk or for a QA checker.
    """
    return form_flow.compute_turnaround(read_tables(spark, data_dir))


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and duration of transitions between workflow steps.

    This exposes loops and skipped steps, which the intended workflow does not have.
    """
    return form_flow.summarize_transitions(read_tables(spark, data_dir).form_event)


def open_form_ageing(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize open forms, and the purges they block, by status and age in weeks.

    This highlights the few old forms that would unblock entire batches if closed.
    """
    return form_flow.open_form_ageing(read_tables(spark, data_dir), as_of)


def rescanned_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find barcodes shared by multiple forms and count how many of those forms were accepted.

    Rescans are normal, but a barcode accepted twice means the same paper form was filed twice.
    """
    return form_flow.find_duplicate_barcodes(read_tables(spark, data_dir))


def approx_distinct_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct form counts per workflow step by day, by month and overall.

    Retries inflate raw event counts, so distinct forms give the actual throughput.
    """
    return estimates.estimate_distinct_forms(read_tables(spark, data_dir).form_event)


def approx_turnaround_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of identification wait time per scanner.

    Values are in seconds. They show whether mail waits longer at some sites than at others.
    """
    return estimates.identification_wait_quantiles(read_tables(spark, data_dir))
