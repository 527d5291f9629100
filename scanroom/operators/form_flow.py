"""Form workflow metrics: volumes, turnaround times, event transitions and open form ageing."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanroom.functions import text, times
from scanroom.functions.columns import all_not_null, total
from scanroom.operators.histories import Histories
from scanroom.operators.purge import STANDARD_RETENTION, RetentionPolicy
from scanroom.operators.reports import site_of_scanner
from scanroom.operators.skew import salted_join
from scanroom.operators.workflow import (
    select_form_events,
    is_open,
    get_status_descriptions,
    with_batch,
    with_batch_id,
    with_form_totals,
)
from scanroom.sources.tables import Tables
from scanroom.vocabulary import (
    FORM_ACCEPTED,
    FORM_IDENTIFIED,
    FORM_SENT_TO_QA,
    QA_OUTCOMES,
)

# The maximum expected time between a form's QA request and its outcome.
QA_DEADLINE = timedelta(hours=24)


def volume_trend(tables: Tables) -> DataFrame:
    """Count batches and forms scanned per site and day, with a rolling seven-day form total."""
    scanned_df = tables.scan_batch.where(all_not_null("batch_scanned"))
    daily_df = (
        with_form_totals(scanned_df, tables.form, tables, n_forms=F.count("*"))
        .groupBy(
            F.coalesce(site_of_scanner(), F.lit("other")).alias("site"),
            times.to_day("batch_scanned").alias("scan_day"),
        )
        .agg(F.count("*").alias("n_batches"), F.sum("n_forms").alias("n_forms"))
    )
    rolling_window = (
        Window.partitionBy("site").orderBy(F.unix_date("scan_day")).rangeBetween(-6, 0)
    )
    return daily_df.withColumn("forms_7d", F.sum("n_forms").over(rolling_window))


def get_first_event_times(form_event: DataFrame, **event_types: int) -> DataFrame:
    """Return each form's earliest time for each event type, in a column named by its keyword."""
    return (
        select_form_events(form_event, *event_types.values())
        .where(all_not_null("form_id", "occurred"))
        .groupBy("form_id")
        .agg(
            *(
                F.min(F.when(F.col("type_id") == type_id, F.col("occurred"))).alias(
                    output_col
                )
                for output_col, type_id in event_types.items()
            )
        )
    )


def compute_turnaround(tables: Tables) -> DataFrame:
    """Return each form's scan, identification and QA timestamps, and its turnaround times."""
    events_df = tables.form_event
    first_times_df = get_first_event_times(
        events_df, identified=FORM_IDENTIFIED, sent_to_qa=FORM_SENT_TO_QA
    )
    outcomes_df = select_form_events(events_df, *QA_OUTCOMES).select(
        "form_id", "occurred"
    )
    qa_checks_df = salted_join(outcomes_df, first_times_df, ["form_id"]).where(
        "occurred >= sent_to_qa"
    )
    # Both branches use all columns of `first_times_df`, so Spark reuses its scan and shuffle.
    milestones_df = (
        qa_checks_df.unionByName(first_times_df, allowMissingColumns=True)
        .groupBy(first_times_df.columns)
        .agg(F.min("occurred").alias("checked"))
    )
    return (
        with_batch(tables.form, tables, "left")
        .withColumnRenamed("batch_scanned", "scanned")
        .join(milestones_df, "form_id", "left")
        .select(
            "form_id",
            "scanned",
            "identified",
            "sent_to_qa",
            "checked",
            times.seconds_between("scanned", "identified").alias("identify_seconds"),
            times.seconds_between("sent_to_qa", "checked").alias("qa_seconds"),
        )
    )


def filter_qa_events(form_event: DataFrame) -> DataFrame:
    """Return the QA requests and outcomes with a non-null form ID and timestamp."""
    return (
        select_form_events(form_event, FORM_SENT_TO_QA, *QA_OUTCOMES)
        .where(all_not_null("form_id", "occurred"))
        .select("form_id", "occurred", "type_id", "event_day")
    )


def match_qa_outcomes(
    events_df: DataFrame, deadline: timedelta = QA_DEADLINE
) -> DataFrame:
    """Match each distinct QA request to its next outcome within `deadline`, if any.

    `events_df` is the output of `filter_qa_events`.
    """
    outcome = F.when(F.col("is_outcome"), F.struct("occurred", "type_id"))
    is_within_deadline = F.col("answer.occurred") <= F.col(
        "occurred"
    ) + times.interval_lit(deadline)
    flagged_df = events_df.select(
        "form_id",
        "occurred",
        (F.col("type_id") != FORM_SENT_TO_QA).alias("is_outcome"),
        "type_id",
    )

    def select_distinct_requests(requests_df: DataFrame) -> DataFrame:
        return requests_df.select(
            "form_id",
            F.col("occurred").alias("sent_to_qa"),
            F.when(is_within_deadline, F.col("answer.occurred")).alias("checked"),
            F.when(is_within_deadline, F.col("answer.type_id")).alias("outcome_type"),
        ).distinct()

    return (
        Histories.of(flagged_df, ["form_id"], ["occurred", "is_outcome", "type_id"])
        .with_next("answer", outcome)
        .where(~F.col("is_outcome"))
        .apply(select_distinct_requests)
        .rows()
    )


def get_latest_events(form_event: DataFrame) -> DataFrame:
    """Return each form's latest event and event count. Supports streaming input.

    Timestamp ties are broken by the highest `type_id`, then the highest `creator_id`.
    """
    return (
        select_form_events(form_event)
        .where(all_not_null("form_id", "type_id", "occurred"))
        .groupBy("form_id")
        .agg(
            F.max(F.struct("occurred", "type_id", "creator_id")).alias("last"),
            F.count("*").alias("n_events"),
        )
        .select("form_id", "last.*", "n_events")
        .toDF("form_id", "last_occurred", "last_type_id", "last_creator_id", "n_events")
    )


def summarize_transitions(form_event: DataFrame) -> DataFrame:
    """Aggregate transition counts and durations for each pair of consecutive form event types.

    An event with the same type and timestamp as the previous one is a duplicate and is ignored.
    """
    event_cols = ["form_id", "occurred", "type_id"]
    events_df = (
        select_form_events(form_event)
        .where(all_not_null(*event_cols))
        .select(event_cols)
    )
    current_event = F.struct("type_id", "occurred")
    transition_cols = [
        F.col("previous.type_id").alias("from_type"),
        F.col("type_id").alias("to_type"),
    ]
    elapsed_seconds = times.seconds_between("previous.occurred", "occurred")

    # Short histories are still partitioned by form here, so grouping them needs no extra shuffle.
    def aggregate_by_form(transitions_df: DataFrame) -> DataFrame:
        return transitions_df.groupBy("form_id", *transition_cols).agg(
            F.count("*").alias("n_steps"),
            F.sum(elapsed_seconds).cast("double").alias("seconds"),
            F.max(elapsed_seconds).alias("longest"),
        )

    return (
        Histories.of(events_df, ["form_id"], ["occurred", "type_id"])
        .with_previous("previous", current_event)
        .where(F.col("previous") != current_event)
        .apply(aggregate_by_form)
        .rows()
        .groupBy("from_type", "to_type")
        .agg(
            total("n_steps").alias("n_transitions"),
            F.count("*").alias("n_forms"),
            (F.sum("seconds") / F.sum("n_steps")).alias("mean_seconds"),
            F.max("longest").alias("max_seconds"),
        )
    )


def open_form_ageing(
    tables: Tables, as_of: datetime, policy: RetentionPolicy = STANDARD_RETENTION
) -> DataFrame:
    """Count open forms and the batch purges they block, by status and weeks since scanning."""
    age_days = F.datediff(F.lit(as_of.date()), times.to_day("batch_scanned"))
    age_weeks = F.when(age_days < 0, 0).otherwise(F.floor(age_days / 7).cast("int"))
    open_forms_df = with_batch_id(
        tables.form.where(is_open(policy.closed_statuses)), tables
    )
    form_counts_df = open_forms_df.groupBy("batch_id", "form_status").count()
    return (
        form_counts_df.join(tables.scan_batch, "batch_id")
        .groupBy("form_status", age_weeks.alias("age_weeks"))
        .agg(
            F.sum("count").alias("n_forms"),
            F.count("*").alias("n_batches"),
            F.count_if(policy.is_due(as_of)).alias("n_blocked_batches"),
        )
        .join(get_status_descriptions(tables), "form_status", "left")
        .select(
            "form_status",
            "age_weeks",
            "description",
            "n_forms",
            "n_batches",
            "n_blocked_batches",
        )
    )


def find_duplicate_barcodes(tables: Tables) -> DataFrame:
    """Return the barcodes loaded more than once, with the number of accepted forms for each."""
    forms_df = tables.form.withColumn(
        "barcode", text.trim_to_null("form_barcode")
    ).where(all_not_null("barcode"))
    return (
        with_batch_id(forms_df, tables, "left")
        .groupBy("barcode")
        .agg(
            F.count("*").alias("n_forms"),
            F.count_if(F.col("form_status") == FORM_ACCEPTED).alias("n_accepted"),
            F.count_distinct("batch_id").alias("n_batches"),
            F.min("form_id").alias("first_form_id"),
            F.max("form_id").alias("last_form_id"),
        )
        .where(F.col("n_forms") > 1)
    )
