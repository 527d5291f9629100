"""Queries for disk usage, retention cleanup and expiry forecasts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from scanroom.operators import estimates, expiry, subtrees
from scanroom.plans.clear_down import run_clear_down, run_nightly
from scanroom.queries.defaults import AS_OF, create_isolated_run
from scanroom.sources.tables import read_tables

_LOG_DAYS = 90


def backup_clear_down(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return expired backups, rescans and header sheets, with the reclaimable space for each.

    Backups use most of the disk space. Retention is 28 days for backups and 15 days for rescans.
    """
    return run_clear_down(create_isolated_run(spark, data_dir, as_of), "backups")


def log_housekeeping(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the job log files older than 90 days.

    The log volume is shared with other teams, so only these jobs' own folders are checked.
    """
    run = create_isolated_run(spark, data_dir, as_of)
    return run_clear_down(run, "logs", _LOG_DAYS, write_listing=False).drop(
        "area", "rule_name"
    )


def clear_failed_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure markers to remove so that their batches are retried.

    The loader skips a marked batch even if the cause of the failure has since been fixed.
    """
    return run_clear_down(create_isolated_run(spark, data_dir), "failed-markers").drop(
        "rule_name"
    )


def review_release_clear_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passed reviews to remove, with the reclaimable space for each.

    Released items need no further processing, and removing them resets the folder for the next day.
    """
    return run_clear_down(
        create_isolated_run(spark, data_dir), "released-reviews"
    ).drop("area", "rule_name")


def processed_batch_clear_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the working folders of loaded batches, with the reclaimable space for each.

    If left in place, they would count towards the backlog and hung-batch alerts.
    """
    folders = expiry.processed_batches(read_tables(spark, data_dir).file_listing)
    return folders.withColumnRenamed("rel_path", "batch_path").drop("rule_name")


def nightly_clear_down_run(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run all five clear-down jobs and return the removed and retained totals per area.

    The jobs share one listing and one as-of time, so an entry selected by two jobs is counted once.
    """
    return run_nightly(create_isolated_run(spark, data_dir, as_of), _LOG_DAYS)


def file_expiry_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Forecast how much backup space expires on each future day, and how much never expires.

    This shows whether retention will free up a full disk or manual intervention is needed.
    """
    return expiry.forecast_expiry(read_tables(spark, data_dir).file_listing, as_of)


def folder_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recursive file count, total size and latest modification time per directory.

    This breaks down disk usage without walking the file system again.
    """
    return subtrees.folder_sizes(read_tables(spark, data_dir).file_listing)


def approx_image_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return image size quantiles per document kind, compared with the OCR size limit.

    The quantiles are approximate. They show how much a different limit would divert from OCR.
    """
    return estimates.image_size_quantiles(read_tables(spark, data_dir).file_listing)
