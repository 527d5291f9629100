"""Streaming jobs over form and batch events."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanroom.functions import times
from scanroom.functions.columns import all_not_null
from scanroom.operators import form_flow, reports
from scanroom.operators.frames import union_all
from scanroom.operators.skew import salted_join
from scanroom.plans.run import Run
from scanroom.sinks.output import Draft
from scanroom.sources.tables import Tables
from scanroom.streaming.increments import consume_stream
from scanroom.vocabulary import STORAGE_TEAM


def form_states(run: Run, streams: Tables) -> DataFrame:
    """Maintain each form's latest event and event count. Only changed forms are written."""

    def upsert_states(updates: DataFrame, draft: Draft) -> None:
        draft.upsert("states", updates, ["form_id"])

    states = form_flow.get_latest_events(streams.form_event)
    return consume_stream(
        run, "form-states", states, upsert_states, mode="update"
    ).read("states")


def daily_counts(
    run: Run, streams: Tables, accounts: Iterable[int] = STORAGE_TEAM
) -> DataFrame:
    """Maintain daily identification and storage counts, and return those for completed days.

    Counts are stored by creator ID and resolved to usernames on read, as in the daily reports.
    """
    key_columns = ["report", "event_day", "creator_id"]

    def upsert_counts(updates: DataFrame, draft: Draft) -> None:
        draft.upsert("counts", updates, key_columns)

    events_by_report = {
        "identification": reports.get_identification_events(streams.form_event),
        "storage": reports.get_storage_events(streams.batch_event, accounts),
    }
    counts = (
        union_all(
            df.withColumn("report", F.lit(report))
            for report, df in events_by_report.items()
        )
        .where(all_not_null("event_day"))
        .groupBy(key_columns)
        .agg(F.count("*").alias("n_events"))
    )
    stored_counts = consume_stream(
        run, "live-daily-counts", counts, upsert_counts, mode="update"
    ).read("counts")
    completed_days = stored_counts.where(F.col("event_day") < F.lit(run.as_of.date()))
    return reports.aggregate_by_username(
        completed_days, run.tables.staff_account, "report", "event_day"
    )


def qa_matches(
    run: Run, streams: Tables, within: timedelta = form_flow.QA_DEADLINE
) -> DataFrame:
    """Match QA requests with their outcomes, and return those whose deadline has passed.

    A stream-stream join would have to drop events older than the watermark. QA events are stored in
    a table instead, and each micro-batch recomputes matches only for the affected forms and days.
    """

    def update_matches(new_events: DataFrame, draft: Draft) -> None:
        events = draft.append("events", new_events)
        if "events" in draft.base and not events.isEmpty():
            matches = _affected_matches(draft.read("events"), events, within)
        else:
            matches = form_flow.match_qa_outcomes(events, within)
        draft.upsert("matches", matches, ["form_id", "sent_to_qa"])

    version = consume_stream(
        run,
        "qa-matches",
        form_flow.filter_qa_events(streams.form_event),
        update_matches,
    )
    return version.read("matches").where(
        F.col("sent_to_qa") < times.timestamp_ntz_lit(run.as_of - within)
    )


def _affected_matches(
    history: DataFrame, new_events: DataFrame, within: timedelta
) -> DataFrame:
    """Recompute matches for new QA requests and for any request that a new outcome may resolve."""
    epoch_day = F.unix_date("event_day")
    min_day, max_day = new_events.agg(F.min(epoch_day), F.max(epoch_day)).first()
    window_days = math.ceil(within / timedelta(days=1))

    def date_lit(days_since_epoch: int) -> Column:
        return F.date_from_unix_date(F.lit(days_since_epoch))

    window_events = history.where(
        F.col("event_day").between(
            date_lit(min_day - window_days), date_lit(max_day + window_days)
        )
    )
    affected_events = salted_join(
        window_events, new_events.select("form_id").distinct(), ["form_id"]
    )
    return form_flow.match_qa_outcomes(affected_events, within).where(
        times.to_day("sent_to_qa") <= date_lit(max_day)
    )
