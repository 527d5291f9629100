"""Staff productivity metrics: activity rollups, sessions, QA outcomes and daily event counts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanroom.functions import times
from scanroom.functions.columns import hash_bucket, all_not_null, total
from scanroom.operators.frames import (
    NUM_BUCKETS,
    estimate_num_partitions,
    repartition_by_keys,
)
from scanroom.operators.histories import Histories
from scanroom.operators.skew import KeyCounts, salted_join
from scanroom.operators.workflow import select_batch_events, select_form_events
from scanroom.sinks.scratch import materialize
from scanroom.sources.tables import Tables
from scanroom.vocabulary import BATCH_STORED, FORM_IDENTIFIED, QA_OUTCOMES

SESSION_GAP = timedelta(minutes=30)
DAILY_COUNT_KEY = ["event_day", "type_id", "creator_id"]


def build_rollup(tables: Tables) -> DataFrame:
    """Count identification, QA and storage events per account and month, with all subtotals."""
    day = F.col("event_day").alias("day")
    account = F.col("creator_id").alias("account_id")
    form_work_type = F.when(
        F.col("type_id") == FORM_IDENTIFIED, "identified"
    ).otherwise("checked")
    form_events = select_form_events(tables.form_event, FORM_IDENTIFIED, *QA_OUTCOMES)
    batch_events = select_batch_events(tables.batch_event, BATCH_STORED)
    daily_counts = (
        form_events.where(all_not_null("form_id", "occurred"))
        .select(account, day, form_work_type.alias("work"))
        .union(
            batch_events.where(all_not_null("occurred")).select(
                account, day, F.lit("stored")
            )
        )
        .groupBy("account_id", "day", "work")
        .count()
        .join(tables.staff_account, "account_id", "left_semi")
    )
    grains = F.lit(["account_month", "account", "month", "total"])
    count_exprs = [
        total(F.when(F.col("work") == work_type, F.col("count"))).alias(
            f"n_{work_type}"
        )
        for work_type in ("identified", "checked", "stored")
    ]
    cubed = (
        daily_counts.withColumn("month_start", F.trunc("day", "month"))
        .cube("account_id", "month_start")
        .agg(
            *count_exprs,
            F.count_distinct("day").alias("n_active_days"),
            grains[F.grouping_id().cast("int")].alias("grain"),
        )
    )
    return cubed.select("grain", *cubed.columns[:-1])


def _get_daily_session_bounds(events: DataFrame, gap: timedelta) -> DataFrame:
    """Return one row per session and day, with its `started` time and `last` event time that day.

    Events in a time bucket of width `gap` always belong to one session. The window therefore runs
    over buckets, which are few even for the busiest service account.
    """
    creator_window = Window.partitionBy("creator_id").orderBy("first")
    idle_time = F.col("first") - F.lag("last").over(creator_window)
    return (
        events.groupBy("creator_id", "event_day", times.slot("occurred", gap))
        .agg(F.min("occurred").alias("first"), F.max("occurred").alias("last"))
        .withColumn(
            "start",
            F.when(
                idle_time.isNull() | (idle_time > times.interval_lit(gap)),
                F.col("first"),
            ),
        )
        .withColumn("started", F.max("start").over(creator_window))
        .groupBy("creator_id", "event_day", "started")
        .agg(F.max("last").alias("last"))
    )


def sessionize_events(form_event: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Split each creator's events into sessions separated by more than `gap` of inactivity.

    Session bounds scale with the number of staff and days, not with event volume. Once
    materialized, they are normally small enough to broadcast, which avoids sorting the events.

    The forms per session do scale with event volume, so they are deduplicated in fixed-size
    partitions. Hot (creator, form) keys are salted across several partitions.
    """
    events = select_form_events(form_event).where(
        all_not_null("creator_id", "occurred")
    )
    day_key = ["creator_id", "event_day"]
    form_key = ["creator_id", "form_id"]
    key_counts = KeyCounts(events, day_key, form_key)
    num_partitions = estimate_num_partitions(
        events.sparkSession, key_counts.size(form_key)
    )
    hot_buckets = list(key_counts.crowded(form_key, num_partitions))
    is_hot = hash_bucket(form_key, NUM_BUCKETS).isin(hot_buckets)
    salted_events = events.withColumn("share", F.when(is_hot, F.spark_partition_id()))
    bounds = materialize(_get_daily_session_bounds(events, gap))
    joined = salted_join(
        salted_events, bounds, day_key, like=key_counts, partitions=num_partitions
    )
    session_events = joined.where(
        F.col("occurred").between(F.col("started"), F.col("last"))
    )
    # Spark drops a constant `share` from the grouping but not the partitioning, adding a shuffle.
    partition_keys = (
        [*form_key, "started", "share"] if hot_buckets else [*form_key, "started"]
    )
    n_unsalted_forms = F.count_if(all_not_null("form_id") & ~all_not_null("share"))
    return (
        repartition_by_keys(session_events, partition_keys, num_partitions)
        .groupBy(*form_key, "started", "share")
        .agg(
            F.max("occurred").alias("ended"),
            F.count("*").alias("n_events"),
            F.count_if(F.col("type_id") == FORM_IDENTIFIED).alias("n_identified"),
        )
        .withColumn("dealt_form", F.when(all_not_null("share"), F.col("form_id")))
        .groupBy("creator_id", "started")
        .agg(
            F.max("ended").alias("ended"),
            total("n_events").alias("n_events"),
            total("n_identified").alias("n_identified"),
            (n_unsalted_forms + F.count_distinct("dealt_form")).alias("n_forms"),
        )
    )


def count_outcomes_by_identifier(
    form_event: DataFrame, staff_account: DataFrame
) -> DataFrame:
    """Count QA outcomes by the clerk who had last identified the form at the time."""
    is_outcome = F.col("type_id") != FORM_IDENTIFIED
    identified_by = F.when(~is_outcome, F.col("creator_id"))
    # On timestamp ties, identifications sort before outcomes, and the lowest creator id sorts last
    # so that it takes precedence.
    events = (
        select_form_events(form_event, FORM_IDENTIFIED, *QA_OUTCOMES)
        .where(
            all_not_null("form_id", "occurred")
            & (is_outcome | all_not_null("creator_id"))
        )
        .select(
            "form_id",
            "occurred",
            "type_id",
            is_outcome.alias("is_outcome"),
            identified_by.alias("identifier"),
            F.coalesce(F.bitwise_not(identified_by), F.lit(0)).alias("precedence"),
        )
    )
    count_exprs = {
        f"n_type_{outcome}": total(F.when(F.col("type_id") == outcome, F.col("copies")))
        for outcome in QA_OUTCOMES
    }
    return (
        Histories.of(events, ["form_id"], ["occurred", "is_outcome", "precedence"])
        .with_previous("account_id", F.col("identifier"))
        .rows()
        .where(F.col("is_outcome") & all_not_null("account_id"))
        .groupBy("account_id")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .join(staff_account, "account_id", "left")
        .select("account_id", "account_username", *count_exprs)
    )


def _is_countable() -> Column:
    return all_not_null(
        "form_event_occurred", "form_event_type_id", "form_event_creator_id"
    )


def find_uncountable_events(form_event: DataFrame) -> DataFrame:
    """Return the events that `compute_daily_counts` skips for a null timestamp, type or creator."""
    return form_event.where(~_is_countable())


def compute_daily_counts(form_event: DataFrame) -> DataFrame:
    """Count events per day, type and creator. `n_late` counts those recorded on a later day."""
    return (
        select_form_events(form_event.where(_is_countable()))
        .groupBy(DAILY_COUNT_KEY)
        .agg(
            F.count("*").alias("n_events"),
            F.count_if(times.to_day("recorded") > F.col("event_day")).alias("n_late"),
        )
    )


def merge_daily_counts(existing_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Merge two `compute_daily_counts` results by summing the counts per key."""
    return (
        existing_counts.unionByName(new_counts)
        .groupBy(DAILY_COUNT_KEY)
        .agg(F.sum("n_events").alias("n_events"), F.sum("n_late").alias("n_late"))
    )
