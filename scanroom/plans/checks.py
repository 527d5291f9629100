"""Monitoring jobs. Each publishes its `findings` and records one alert if there are any."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanroom.errors import SettingsError
from scanroom.functions import text
from scanroom.functions.columns import map_lookup
from scanroom.operators import audits, health, queues
from scanroom.plans.run import Run
from scanroom.session import parallel_map, run_concurrently
from scanroom.sinks.scratch import scratch_tables
from scanroom.vocabulary import BATCH_NOT_LOADED

ALL_CHECKS = "all-checks"

_PUBLISHED_OUTPUTS = ("findings", "report")


def stale_batches(
    run: Run, status: int, stale_days: int = health.STALE_DAYS
) -> DataFrame:
    """Report the batches that are still in `status` `stale_days` days after scanning."""
    if status is None:
        raise SettingsError("the stale batch check needs the status to look for")
    with run.job(f"stale-batches-{status}", reports=_PUBLISHED_OUTPUTS) as draft:
        results = health.stale_batches(
            run.tables.scan_batch, status, run.as_of, stale_days
        )
        findings = draft.write("findings", results)
        batch_names = findings.orderBy("batch_id").select(
            text.format_template("{batch_name}")
        )
        report = draft.write_report("report", batch_names)
        run.alert(draft, health.build_stale_alert(findings, status, stale_days), report)
    return findings


def workflow_health(run: Run) -> DataFrame:
    """Report forms in an invalid status, followed by unprocessed batch folders."""
    sort_columns = map(
        F.asc_nulls_last, ["section", "form_status", "batch_scanned", "item"]
    )
    with run.job("workflow-health", reports=_PUBLISHED_OUTPUTS) as draft:
        findings = draft.write("findings", health.get_workflow_findings(run.tables))
        report = draft.write_report(
            "report", findings.orderBy(*sort_columns).select("message")
        )
        run.alert(draft, health.build_workflow_alert(findings), report)
    return findings.select("section", "item", "message")


def hung_batches(run: Run, after: timedelta = health.HUNG_THRESHOLD) -> DataFrame:
    """Report the batches whose page index has waited for the loader past the `after` threshold."""
    with run.job("hung-batches", reports=_PUBLISHED_OUTPUTS) as draft:
        results = health.find_hung_page_indexes(
            run.tables.file_listing, run.as_of, after
        )
        findings = draft.write("findings", results)
        report = draft.write_report("report", findings.select("batch_folder"))
        run.alert(draft, health.build_hung_alert(findings), report)
    return findings


def check_backlog(run: Run, limit: int = health.BACKLOG_LIMIT) -> DataFrame:
    """Count the batches waiting in the data area and alert if the count exceeds `limit`."""
    with run.job("backlog", reports=_PUBLISHED_OUTPUTS) as draft:
        backlog = draft.write(
            "findings", health.measure_backlog(run.tables.file_listing, limit)
        )
        run.alert(draft, health.build_backlog_alert(backlog))
    return backlog


def all_checks(run: Run, stale_status: int = BATCH_NOT_LOADED) -> DataFrame:
    """Run every check with the same `as_of` time and return the triggered alerts.

    The alerts are published together with the combined `findings` and one report per check.
    """
    with run.job(ALL_CHECKS, reports=["findings", *health.CHECKS]) as draft:
        listing = run.tables.file_listing
        backlog, queue_depths = run_concurrently(
            run.spark,
            lambda: draft.write("waiting_batches", health.measure_backlog(listing)),
            lambda: draft.write("queue_depths", queues.get_queue_depths(listing)),
        )
        results = health.get_all_findings(
            run.tables, run.as_of, stale_status, backlog, queue_depths
        )
        findings = draft.write("findings", results, partition_by="check_name")

        def write_check_report(check_name: str) -> str:
            check_findings = findings.where(F.col("check_name") == check_name)
            return draft.write_report(
                check_name, check_findings.orderBy("item").select("line")
            )

        reports = dict(
            zip(
                health.CHECKS,
                parallel_map(run.spark, write_check_report, health.CHECKS),
            )
        )
        alerts = health.build_all_alerts(findings, stale_status, backlog, queue_depths)
        run.alert(draft, alerts.withColumn("report", map_lookup("check_name", reports)))
    return alerts


def check_integrity(run: Run) -> DataFrame:
    """Publish all orphaned foreign keys as `missing_keys` and return the counts per column."""
    with run.job("integrity-audit") as draft, scratch_tables(run.spark) as materialize:
        reference_counts = materialize(audits.count_references(run.tables))
        summary, _ = run_concurrently(
            run.spark,
            lambda: draft.write(
                "summary", audits.summarize_integrity(reference_counts)
            ),
            lambda: draft.write("missing_keys", audits.missing_keys(reference_counts)),
        )
    return summary
