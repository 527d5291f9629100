"""Health checks and audits that reconcile the tables with each other and with files on disk."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from scanroom.operators import audits
from scanroom.plans import checks
from scanroom.queries.defaults import AS_OF, create_isolated_run
from scanroom.sources.tables import read_tables
from scanroom.vocabulary import BATCH_NOT_LOADED


def stale_batch_check(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find batches that are still not loaded more than 30 days after scanning.

    They have no forms yet, so would otherwise go undetected. Any such batch raises an alert.
    """
    return checks.stale_batches(
        create_isolated_run(spark, data_dir, as_of), BATCH_NOT_LOADED
    )


def workflow_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a message for each form with an invalid status and each stuck batch folder.

    Both need manual intervention, so any finding raises an alert.
    """
    return checks.workflow_health(create_isolated_run(spark, data_dir))


def hung_batch_check(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find page indexes that the loader hasn't picked up within two hours.

    These raise an alert, as they are the first sign that OCR or the loader has stopped.
    """
    return checks.hung_batches(create_isolated_run(spark, data_dir, as_of))


def backlog_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the batches waiting for the loader and flag whether the count exceeds 50.

    A larger backlog means that loading isn't keeping up with scanning, and raises an alert.
    """
    return checks.check_backlog(create_isolated_run(spark, data_dir))


def alert_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return one row per triggered health check.

    This gives on-call staff a single point-in-time view instead of five checks run at different
    times.
    """
    return checks.all_checks(create_isolated_run(spark, data_dir, as_of))


def alert_findings(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the batches, forms, folders and counts that triggered each health check.

    An alert reports only the number of findings, so these details are attached for triage.
    """
    run = create_isolated_run(spark, data_dir, as_of)
    checks.all_checks(run)
    return run.output(checks.ALL_CHECKS).current().read("findings")


def referential_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows per foreign key.

    Inner joins silently drop these rows, so reports and purges miss them. The job also publishes
    the missing keys for repair.
    """
    return checks.check_integrity(create_isolated_run(spark, data_dir))


def disk_database_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find folders without a batch record, batches without a folder, and finished batches' folders.

    Each indicates a failed handoff between the file system and the database.
    """
    tables = read_tables(spark, data_dir)
    return audits.reconcile_folders(tables.scan_batch, tables.file_listing)


def page_index_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between each ready batch's document folders and its page index.

    A document lost by the scanner is cheapest to rescan before the batch is split up.
    """
    return audits.reconcile_page_indexes(read_tables(spark, data_dir).file_listing)


def metadata_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find barcodes whose count in a batch's scanner metadata differs from the count loaded.

    A form lost during loading is absent from the tables but still appears in the backed-up
    metadata.
    """
    return audits.reconcile_metadata(read_tables(spark, data_dir))


def backup_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find images in the pre-OCR backup that are missing or different in the post-OCR backup.

    They can be restored from the pre-OCR backup until it expires.
    """
    return audits.find_backup_gaps(read_tables(spark, data_dir).file_listing)


def processed_backup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files in loaded batches that lack a complete backup and would be lost on cleanup.

    Run this before cleanup, which checks only the processed marker.
    """
    return audits.find_files_without_backup(read_tables(spark, data_dir).file_listing)


def stale_lock_audit(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find locks on missing or closed documents, and locks held for more than a day.

    A stale lock blocks all other clerks from the document.
    """
    return audits.find_stale_locks(read_tables(spark, data_dir), as_of)
