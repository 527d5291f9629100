"""Report jobs. Each publishes a typed `rows` table and one headerless text report per variant."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanroom.functions import text
from scanroom.functions.times import Period
from scanroom.operators import reports
from scanroom.plans.run import Run
from scanroom.session import parallel_map
from scanroom.sinks.scratch import scratch_tables
from scanroom.vocabulary import FORM_HELD, SITE_SCANNERS, STORAGE_TEAM

# Sites whose report contains only the sorted batch names.
NAME_ONLY_SITES = ("cardiff",)

IDENTIFICATION_PERIODS = {"daily": Period.day_before, "monthly": Period.month_before}


def _publish_report(
    run: Run,
    job_name: str,
    variants: Iterable[str],
    compute_rows: Callable[[], DataFrame],
    format_lines: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    """Compute the report rows once and publish them with a text report for each variant."""
    with run.job(job_name, reports=["rows", *variants]) as draft:
        rows = draft.write("rows", compute_rows())
        parallel_map(
            run.spark,
            lambda variant: draft.write_report(variant, format_lines(rows, variant)),
            variants,
        )
    return rows


def _select_lines(rows: DataFrame, variant: str) -> DataFrame:
    return rows.select("line")


def report_site_scans(
    run: Run, sites: Iterable[str] = ("cardiff",), scanners: Sequence[str] = ()
) -> DataFrame:
    """Report batches scanned in the last 24 hours per site, or for `scanners` if provided."""
    scanner_groups: Mapping[str, Sequence[str]] = (
        {"scanners": scanners}
        if scanners
        else {site: SITE_SCANNERS[site] for site in sites}
    )

    def compute_rows() -> DataFrame:
        return reports.get_recent_batches(
            run.tables.scan_batch, run.as_of, scanner_groups
        )

    def format_lines(rows: DataFrame, site: str) -> DataFrame:
        batches = rows.where(F.col("site") == site).drop("site")
        if site in NAME_ONLY_SITES:
            return batches.orderBy(F.asc_nulls_last("batch_name")).select(
                text.format_template("{batch_name}")
            )
        return batches.select(text.to_csv_line(*batches.columns))

    return _publish_report(
        run, "site-scans", scanner_groups, compute_rows, format_lines
    )


def report_identifications(run: Run, period: str = "daily") -> DataFrame:
    """Report identification counts per user for the previous day (`daily`) or month (`monthly`)."""
    report_period = IDENTIFICATION_PERIODS[period](run.as_of)

    def compute_rows() -> DataFrame:
        events = reports.get_identification_events(run.tables.form_event)
        return reports.count_events_per_user(
            events, run.tables.staff_account, report_period
        )

    return _publish_report(
        run, f"identification-{period}", ["report"], compute_rows, _select_lines
    )


def report_storage(run: Run, account_ids: Iterable[int] = STORAGE_TEAM) -> DataFrame:
    """Report how many batches each of the given accounts stored on the previous day."""

    def compute_rows() -> DataFrame:
        events = reports.get_storage_events(run.tables.batch_event, account_ids)
        yesterday = Period.day_before(run.as_of)
        return reports.count_events_per_user(
            events, run.tables.staff_account, yesterday
        )

    return _publish_report(run, "storage", ["report"], compute_rows, _select_lines)


def report_qa_cohorts(run: Run, variants: Sequence[str] = ("weekly",)) -> DataFrame:
    """Report QA outcomes per checker for the `weekly` or `monthly` cohort, or both in one pass."""
    lags = {variant: reports.QA_COHORT_LAGS[variant] for variant in variants}

    def compute_rows() -> DataFrame:
        events = run.tables.form_event
        accounts = run.tables.staff_account
        return reports.count_qa_cohort_outcomes(
            events, accounts, run.as_of, lags, materialize
        )

    def format_lines(rows: DataFrame, variant: str) -> DataFrame:
        line = text.to_csv_line("account_username", "n_events")
        return rows.where(F.col("report") == variant).select(line)

    with scratch_tables(run.spark) as materialize:
        return _publish_report(run, "qa-cohorts", lags, compute_rows, format_lines)


def backfill_qa_cohorts(run: Run, period: Period | None = None) -> DataFrame:
    """Rebuild QA statistics for all cohort days, or overwrite only the partitions in `period`."""
    with run.job("qa-backfill") as draft:
        tables = run.tables
        outcomes = reports.count_qa_outcomes_by_cohort_day(
            tables.form_event, tables.staff_account, period
        )
        partitioned = outcomes.repartition(
            run.spark.sparkContext.defaultParallelism, "cohort_day"
        )
        if period:
            draft.replace_partitions(
                "outcomes", partitioned, "cohort_day", period.days()
            )
        else:
            draft.write("outcomes", partitioned, "cohort_day")
    return draft.read("outcomes")


def export_status_snapshot(
    run: Run, statuses: Iterable[int] = (FORM_HELD,)
) -> DataFrame:
    """Export the barcodes of forms in the given statuses, oldest barcode date first."""

    def compute_rows() -> DataFrame:
        return reports.build_status_snapshot(run.tables, statuses)

    def format_lines(rows: DataFrame, variant: str) -> DataFrame:
        return rows.orderBy(F.asc_nulls_last("barcode_date"), "form_id").select("line")

    return _publish_report(
        run, "status-snapshot", ["report"], compute_rows, format_lines
    )
