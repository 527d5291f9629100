"""Recurring reports: recent scans, staff productivity, QA cohorts and held forms."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanroom.functions import text, times
from scanroom.functions.columns import any_of, explode_rows, all_not_null
from scanroom.functions.times import Period
from scanroom.operators.skew import salted_join
from scanroom.operators.workflow import (
    select_batch_events,
    select_form_events,
    get_forms_in_status,
)
from scanroom.sinks.scratch import Materializer
from scanroom.sources.tables import Tables
from scanroom.vocabulary import (
    BATCH_STORED,
    FORM_HELD,
    FORM_IDENTIFIED,
    FORM_SENT_TO_QA,
    QA_OUTCOMES,
    SITE_SCANNERS,
    STORAGE_TEAM,
)

# Number of days between the run date and each QA report's single cohort day.
QA_COHORT_LAGS = {"weekly": 7, "monthly": 31}

# Batch families (name prefixes) excluded from the snapshot of held forms.
SNAPSHOT_EXCLUDED_FAMILIES = ("EFS", "SC", "NI")


def site_of_scanner(sites: Mapping[str, Iterable[str]] = SITE_SCANNERS) -> Column:
    """Map a batch's scanner to its site, or to null if the scanner is unknown."""
    scanner = F.col("batch_scanner_name")
    return F.coalesce(
        *(F.when(scanner.isin(*names), site) for site, names in sites.items())
    )


def get_recent_batches(
    scan_batch: DataFrame,
    as_of: datetime,
    sites: Mapping[str, Sequence[str]] = SITE_SCANNERS,
    lookback: timedelta = timedelta(days=1),
) -> DataFrame:
    """Return batches scanned at `sites` within the lookback window, including future scan times."""
    scanners = [name for names in sites.values() for name in names]
    return scan_batch.where(
        F.col("batch_scanner_name").isin(scanners)
        & (F.col("batch_scanned") > times.timestamp_ntz_lit(as_of - lookback))
    ).select(
        site_of_scanner(sites).alias("site"),
        "batch_id",
        "batch_scanned",
        "batch_name",
        "batch_scan_person",
    )


def get_identification_events(form_event: DataFrame) -> DataFrame:
    """Return form identification events with a non-null `form_id`."""
    return select_form_events(form_event, FORM_IDENTIFIED).where(
        all_not_null("form_id")
    )


def get_storage_events(
    batch_event: DataFrame, account_ids: Iterable[int] = STORAGE_TEAM
) -> DataFrame:
    """Return batch storage events created by the given accounts."""
    return select_batch_events(batch_event, BATCH_STORED).where(
        F.col("creator_id").isin(*account_ids)
    )


def aggregate_by_username(
    counts: DataFrame, staff_account: DataFrame, *keys: str
) -> DataFrame:
    """Sum per-creator counts by `keys` and username, dropping creators with no staff account."""
    metric_cols = [name for name in counts.columns if name not in ("creator_id", *keys)]
    return (
        counts.join(staff_account, F.col("creator_id") == F.col("account_id"))
        .groupBy(*keys, "account_username")
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
    )


def count_events_per_user(
    events: DataFrame, staff_account: DataFrame, period: Period
) -> DataFrame:
    """Count events per username within `period` and add the formatted report `line`."""
    counts = (
        events.where(period.contains("event_day"))
        .groupBy("creator_id")
        .agg(F.count("*").alias("n_events"))
    )
    line = text.format_template("{account_username} = {n_events}")
    return aggregate_by_username(counts, staff_account).withColumn("line", line)


def count_late_events_per_user(
    events: DataFrame, staff_account: DataFrame, as_of: datetime
) -> DataFrame:
    """Count late-arriving events that past daily reports missed (`n_missed`), per day and user.

    Assumes each report ran on the following day, at the same time of day as `as_of`.
    """
    report_delay = timedelta(days=1) + (as_of - times.start_of_day(as_of))
    reported_at = F.col("event_day").cast("timestamp_ntz") + times.interval_lit(
        report_delay
    )
    counts = (
        events.where(F.col("event_day") < as_of.date())
        .groupBy("event_day", "creator_id")
        .agg(
            F.count("*").alias("n_events"),
            F.count_if(F.col("recorded") > reported_at).alias("n_missed"),
        )
    )
    return aggregate_by_username(counts, staff_account, "event_day").where(
        F.col("n_missed") > 0
    )


def _aggregate_by_checker(
    outcomes: DataFrame, cohort_col: str, staff_account: DataFrame
) -> DataFrame:
    """Sum the QA outcomes' `count` column by cohort and checker."""
    return (
        outcomes.groupBy(cohort_col, F.col("creator_id").alias("account_id"))
        .agg(F.sum("count").alias("n_events"))
        .join(staff_account, "account_id")
        .select(cohort_col, "account_id", "account_username", "n_events")
    )


def count_qa_cohort_outcomes(
    form_event: DataFrame,
    staff_account: DataFrame,
    as_of: datetime,
    lags: Mapping[str, int] = QA_COHORT_LAGS,
    keep: Materializer = lambda df: df,
) -> DataFrame:
    """Count outcomes of any date per checker for forms sent to QA on each `report`'s cohort day.

    Outcomes are filtered by cohort before aggregation. Materializing the cohorts with `keep` gives
    Spark their size, so it can broadcast small cohorts and avoid shuffling the event history.
    """
    day_filters = {
        report: Period.day_before(as_of, lag).contains("event_day")
        for report, lag in lags.items()
    }
    cohorts = keep(
        select_form_events(form_event, FORM_SENT_TO_QA)
        .where(any_of(day_filters.values()))
        .select(
            "form_id",
            explode_rows(
                {"report": name, "member": day_filters[name]} for name in lags
            ),
        )
        .where(F.col("member"))
        .select("report", "form_id")
        .distinct()
    )
    outcomes = salted_join(
        select_form_events(form_event, *QA_OUTCOMES), cohorts, ["form_id"]
    )
    return _aggregate_by_checker(
        outcomes.withColumn("count", F.lit(1)), "report", staff_account
    )


def count_qa_outcomes_by_cohort_day(
    form_event: DataFrame, staff_account: DataFrame, period: Period | None = None
) -> DataFrame:
    """Count QA outcomes per checker and `cohort_day`, optionally limiting cohort days to `period`.

    Both sides are pre-aggregated before the join, because a form in a retry loop has thousands of
    rows on each side.
    """
    sent_to_qa = select_form_events(form_event, FORM_SENT_TO_QA)
    sent_to_qa = sent_to_qa.where(
        period.contains("event_day") if period else all_not_null("event_day")
    )
    cohorts = sent_to_qa.select(
        F.col("event_day").alias("cohort_day"), "form_id"
    ).distinct()
    outcomes = (
        select_form_events(form_event, *QA_OUTCOMES)
        .groupBy("form_id", "creator_id")
        .count()
    )
    return _aggregate_by_checker(
        outcomes.join(cohorts, "form_id"), "cohort_day", staff_account
    )


def build_status_snapshot(
    tables: Tables,
    statuses: Iterable[int] = (FORM_HELD,),
    excluded_families: Iterable[str] = SNAPSHOT_EXCLUDED_FAMILIES,
) -> DataFrame:
    """Return the barcode, barcode date, batch name and export `line` of forms in `statuses`.

    A batch belongs to a family if its name is the family prefix plus at least two characters, so
    `SCAN` matches `SC` but `SC_` doesn't. Batches with a null name are also excluded.
    """
    forms = get_forms_in_status(tables, statuses).where(all_not_null("batch_name"))
    for family in excluded_families:
        is_short_name = F.length("batch_name") < len(family) + 2
        forms = forms.where(is_short_name | ~F.col("batch_name").startswith(family))
    return (
        forms.select(
            "form_id",
            text.trim_to_null("form_barcode").alias("barcode"),
            F.col("form_barcode_date").alias("barcode_date"),
            text.trim_to_null("batch_name").alias("batch_name"),
            times.to_day("form_barcode_date").alias("day"),
        )
        .withColumn("line", text.format_template("{barcode},{day},{batch_name}"))
        .drop("day")
    )
