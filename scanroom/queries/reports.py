"""Reports on scanning activity and staff productivity."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from scanroom.operators import productivity
from scanroom.operators.reports import (
    QA_COHORT_LAGS,
    get_identification_events,
    count_late_events_per_user,
)
from scanroom.plans import reports
from scanroom.queries.defaults import AS_OF, create_isolated_run
from scanroom.sources.tables import read_tables
from scanroom.vocabulary import SITE_SCANNERS


def site_scan_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the batches that each site scanned in the last 24 hours.

    Each site reconciles this list with the mail it opened. The job also writes one text report
    per site.
    """
    return reports.report_site_scans(
        create_isolated_run(spark, data_dir, as_of), SITE_SCANNERS
    )


def identification_daily_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the forms each user identified on the previous day.

    Team leaders use this to track clerk output. Accounts that share a username are aggregated
    together.
    """
    return reports.report_identifications(
        create_isolated_run(spark, data_dir, as_of), "daily"
    )


def identification_monthly_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the forms each user identified in the previous calendar month.

    This recomputes the daily report's metric over the full month, so it includes late-arriving
    events.
    """
    return reports.report_identifications(
        create_isolated_run(spark, data_dir, as_of), "monthly"
    )


def identification_restatements(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find the users and days that the daily report undercounted due to late-arriving events.

    This shows whose figures need correcting, and whether the report should run later in the day.
    """
    tables = read_tables(spark, data_dir)
    return count_late_events_per_user(
        get_identification_events(tables.form_event), tables.staff_account, as_of
    )


def storage_daily_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the batches each storage team member stored on the previous day.

    This shows whether paper storage is keeping up with scanning.
    """
    return reports.report_storage(create_isolated_run(spark, data_dir, as_of))


def qa_cohort_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count outcomes per checker for the cohorts of forms sent to QA 7 and 31 days ago.

    The lag gives the checks time to finish, so checkers can be compared on the same daily cohort.
    """
    return reports.report_qa_cohorts(
        create_isolated_run(spark, data_dir, as_of), list(QA_COHORT_LAGS)
    )


def qa_cohort_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outcomes per checker for every daily cohort of forms sent to QA.

    This backfills days when the weekly report didn't run and corrects days affected by
    late-arriving events.
    """
    return reports.backfill_qa_cohorts(create_isolated_run(spark, data_dir))


def status_snapshot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the barcodes of held forms, excluding electronic, Scottish and Northern Irish batches.

    Staff use this export to release held forms, oldest barcode date first.
    """
    return reports.export_status_snapshot(create_isolated_run(spark, data_dir))


def staff_productivity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up all three activity types by account and month, with subtotals and a grand total.

    This combines the separate daily reports and adds days worked, so that part-time staff can be
    compared fairly.
    """
    return productivity.build_rollup(read_tables(spark, data_dir))


def qa_outcomes_by_identifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count QA outcomes by the clerk who identified the form.

    Each outcome is attributed to the clerk who had most recently identified the form, giving a
    quality metric alongside volume.
    """
    tables = read_tables(spark, data_dir)
    return productivity.count_outcomes_by_identifier(
        tables.form_event, tables.staff_account
    )


def operator_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's events, splitting on gaps of more than 30 minutes.

    Sessions allow event counts to be converted to a rate per active hour.
    """
    return productivity.sessionize_events(read_tables(spark, data_dir).form_event)
