"""Streaming jobs over file creation and removal events in the working areas."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanroom.functions import paths, text, times
from scanroom.functions.columns import hash_bucket
from scanroom.operators import file_events, health, routing
from scanroom.operators.frames import anti_join_history, union_all
from scanroom.operators.routing import STANDARD_ROUTING, RoutingPolicy
from scanroom.operators.skew import salted_join
from scanroom.operators.subtrees import ENTRY_KEY, filter_areas
from scanroom.plans.run import Run
from scanroom.session import run_concurrently
from scanroom.sinks.output import Draft
from scanroom.sinks.scratch import scratch_tables
from scanroom.sources.tables import Tables
from scanroom.streaming.increments import consume_stream
from scanroom.vocabulary import DATA, PAGE_INDEX, PRE_OCR, SCANNED_MARKER

_ROUTES_JOB = "live-routes"

# Default number of hash buckets for the page index history. The first run fixes the bucket count.
HISTORY_BUCKETS = 16


def document_routes(
    run: Run, streams: Tables, policy: RoutingPolicy = STANDARD_ROUTING
) -> DataFrame:
    """Route each batch's documents once, when its scanned marker first appears.

    The listing may lag behind the events, so a batch stays `pending` until a listing includes its
    marker. Each run routes any of its documents that have been listed since the previous run.
    """
    listing = run.tables.file_listing

    def route_batches(markers: DataFrame, draft: Draft) -> None:
        batches = markers.distinct()
        is_first_increment = "routes" not in draft
        if not is_first_increment:
            new_batches = anti_join_history(
                draft.read("batches"), batches, ["batch_path"]
            )
            batches = new_batches.union(draft.read("pending")).distinct()
        listed_batches = routing.find_ready_batches(listing).select(
            "batch_path", F.lit(True).alias("is_shown")
        )
        with scratch_tables(run.spark) as materializer:
            candidates = materializer(
                batches.join(listed_batches, "batch_path", "left").fillna(False)
            )
            routes = routing.route_documents(listing, candidates, policy)
            if not is_first_increment:
                routes = anti_join_history(
                    draft.read("routes"), materializer(routes), routes.columns[:2]
                )
            run_concurrently(
                run.spark,
                lambda: draft.append("routes", routes),
                lambda: draft.append(
                    "batches", candidates.where("is_shown").drop("is_shown")
                ),
                lambda: draft.write(
                    "pending", candidates.where("NOT is_shown").drop("is_shown")
                ),
            )

    ready_batches = (
        filter_areas(streams.file_event, PRE_OCR)
        .where(
            (F.col("change_type") == file_events.CREATED)
            & paths.is_marker(SCANNED_MARKER)
        )
        .select(paths.parent().alias("batch_path"))
    )
    previous_version = run.output(_ROUTES_JOB).current()
    version = consume_stream(run, _ROUTES_JOB, ready_batches, route_batches)
    if version.number > previous_version.number or version.read("pending").isEmpty():
        return version.read("routes")
    # No new events arrived, but the listing may have been updated, so retry the pending batches.
    with run.job(_ROUTES_JOB) as draft:
        route_batches(draft.read("pending").limit(0), draft)
    return draft.read("routes")


def area_depths(run: Run, streams: Tables) -> DataFrame:
    """Maintain counts of the entries present in each area, for the backlog and queue alerts.

    The streaming state holds the latest event for each path, so a late event can't overwrite a
    newer one. The stored `present` table holds only current entries, so it stays small.
    """

    def update_depths(increment: DataFrame, draft: Draft) -> None:
        with scratch_tables(run.spark) as materializer:
            updates = materializer(increment)
            present, areas = (
                updates.where(F.col("is_present")).select(ENTRY_KEY),
                updates,
            )
            if "present" in draft.base:
                unchanged = draft.base.read("present").join(
                    updates, ENTRY_KEY, "left_anti"
                )
                present = unchanged.unionByName(present)
                areas = union_all([updates, draft.base.read("depths")])
            # Rows with a null path keep an emptied area in the result, with counts of 0.
            entries = union_all([draft.write("present", present), areas.select("area")])
            depths = entries.groupBy("area").agg(
                F.count_if(health.is_waiting_batch()).alias("n_top_level"),
                F.count_if(paths.is_batch_named()).alias("n_batch_folders"),
            )
            draft.write("depths", depths)

    changes = file_events.get_latest_changes(streams.file_event)
    return consume_stream(
        run, "area-depths", changes, update_depths, mode="update"
    ).read("depths")


def hung_batches(
    run: Run,
    streams: Tables,
    after: timedelta = health.HUNG_THRESHOLD,
    parts: int = HISTORY_BUCKETS,
) -> DataFrame:
    """Alert once on each page index present for longer than `after`, and return all such indexes.

    Each micro-batch upserts the presence intervals of its paths into `stays`. The intervals are
    then compared with the run's as-of time, so an alert fires even if the path has no new events.
    A late-arriving removal event can drop an interval from the result again.
    """

    def update_intervals(new_events: DataFrame, draft: Draft) -> None:
        bucket = hash_bucket(ENTRY_KEY, draft.notes.setdefault("parts", parts))
        bucketed = new_events.withColumn("part", bucket).hint("rebalance", "part")
        events = draft.add_to_partitions("events", bucketed, "part")
        with scratch_tables(run.spark) as materializer:
            if "events" in draft.base:
                events = materializer(
                    read_affected_history(draft.read("events"), events)
                )
            draft.upsert(
                "stays",
                file_events.build_presence_intervals(events.drop("part")),
                ENTRY_KEY,
            )

    index_events = filter_areas(streams.file_event, DATA).where(
        paths.is_named(PAGE_INDEX)
    )
    intervals = consume_stream(
        run, "index-stays", file_events.get_path_changes(index_events), update_intervals
    ).read("stays")

    duration = F.least("left_at", times.timestamp_ntz_lit(run.as_of)) - F.col("entered")
    newly_hung = hung = intervals.where(duration > times.interval_lit(after)).select(
        "rel_path",
        F.col("entered").alias("arrived"),
        paths.parent_folder_name(DATA).alias("batch_folder"),
    )
    with run.job("hung-stays") as draft:
        if "alerted" in draft:
            newly_hung = hung.join(
                draft.read("alerted"), ["rel_path", "arrived"], "left_anti"
            )
        alerts = draft.append("alerted", newly_hung).select(
            F.lit("hung_batch").alias("check_name"),
            F.lit(1).alias("n_findings"),
            text.format_template(
                "{rel_path} was not loaded in time after {arrived}"
            ).alias("subject"),
        )
        run.alert(draft, alerts)
    return hung


def read_affected_history(history: DataFrame, new_events: DataFrame) -> DataFrame:
    """Return the full event history of the paths in `new_events`, pruning unaffected partitions."""
    buckets = [bucket for (bucket,) in new_events.select("part").distinct().collect()]
    affected_keys = new_events.select(ENTRY_KEY).distinct()
    return salted_join(
        history.where(F.col("part").isin(buckets)), affected_keys, ENTRY_KEY
    )
