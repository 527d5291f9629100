"""Batch routing job. File moves are planned and published but never executed here."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanroom.operators import expiry, health, queues, routing
from scanroom.operators.frames import anti_join_history
from scanroom.operators.listing_changes import merge_resubmitted
from scanroom.operators.routing import STANDARD_ROUTING, RoutingPolicy
from scanroom.operators.subtrees import filter_areas
from scanroom.plans.run import Run
from scanroom.session import run_concurrently
from scanroom.sinks.output import Draft
from scanroom.sinks.scratch import Materializer, scratch_tables
from scanroom.sources.tables import Tables
from scanroom.vocabulary import PRE_OCR

JOB = "routing"

_MARKER_KEY = ["batch_path", "marked_at"]


def choose_queue(
    run: Run, draft: Draft, listing: DataFrame, policy: RoutingPolicy
) -> str:
    """Select the run's queue. Queue depths are measured and alerted on only when load balancing."""
    if policy.fixed_queue:
        draft.withdraw("queue_depths")
        draft.notes["queue"] = policy.fixed_queue
    else:
        depths = draft.write("queue_depths", queues.get_queue_depths(listing))
        run.alert(draft, health.build_queue_alert(depths, policy.queue_limit))
        draft.notes["queue"] = depths.select(queues.shallower_queue()).first()[0]
    return draft.notes["queue"]


def ready_entries(
    listing: DataFrame,
    policy: RoutingPolicy,
    materialize: Materializer,
    consumed_markers: DataFrame | None = None,
) -> DataFrame:
    """Materialize `get_batch_entries` for the ready batches, reading the scan area once.

    Batches whose markers are in `consumed_markers` are excluded.
    """
    scans = materialize(
        filter_areas(listing, PRE_OCR).select(
            "area", "rel_path", "is_dir", "size_bytes", "mtime"
        )
    )
    ready_batches = routing.find_ready_batches(scans).select(_MARKER_KEY)
    if consumed_markers is not None:
        ready_batches = anti_join_history(consumed_markers, ready_batches, _MARKER_KEY)
    return materialize(
        routing.get_batch_entries(
            scans, routing.with_bypass(ready_batches, listing, policy), policy
        )
    )


def get_latest_listing(tables: Tables) -> tuple[DataFrame, list[str]]:
    """The listing with any `resubmitted_listing` laid over it, and the areas that this touches."""
    if "resubmitted_listing" in tables:
        return merge_resubmitted(tables.file_listing, tables.resubmitted_listing)
    return tables.file_listing, []


def route_batches(run: Run, policy: RoutingPolicy = STANDARD_ROUTING) -> DataFrame:
    """Route ready batches whose markers have not been consumed, and return the planned moves.

    Appends to `consumed_markers`, `backups` and `moves` are committed atomically in one version, so
    a failed run consumes nothing and reruns are idempotent. A rescanned batch has a newer marker
    and is routed again. `processed_folders` lists the loaded batches that can now be removed.
    """
    with run.job(JOB) as draft, scratch_tables(run.spark) as materialize:
        listing = run.tables.file_listing
        consumed_markers = (
            draft.read("consumed_markers") if "consumed_markers" in draft else None
        )
        entries, queue, _ = run_concurrently(
            run.spark,
            lambda: ready_entries(listing, policy, materialize, consumed_markers),
            lambda: choose_queue(run, draft, listing, policy),
            lambda: draft.write("processed_folders", expiry.processed_batches(listing)),
        )

        def append_with_run_at(table_name: str, df: DataFrame) -> DataFrame:
            return draft.append(table_name, run.stamped(df))

        def append_markers_and_moves() -> DataFrame:
            dispositions = append_with_run_at(
                "consumed_markers", routing.compute_dispositions(entries, policy)
            )
            return append_with_run_at(
                "moves", routing.plan_moves(entries, dispositions, F.lit(queue))
            )

        moves, _ = run_concurrently(
            run.spark,
            append_markers_and_moves,
            lambda: append_with_run_at("backups", routing.plan_entry_backups(entries)),
        )
    return moves.select("batch_path", "rel_path", "dest_area", "dest_path")


def check_collisions(run: Run, policy: RoutingPolicy = STANDARD_ROUTING) -> DataFrame:
    """Dry-run routing for all ready batches and publish the `collisions` it would cause.

    Newly rescanned batches are included.
    """
    with run.job("routing-collisions") as draft, scratch_tables(
        run.spark
    ) as materialize:
        listing, _ = get_latest_listing(run.tables)
        entries = ready_entries(listing, policy, materialize)
        dispositions = routing.compute_dispositions(entries, policy)
        queue = routing.choose_queue(listing, policy)
        moves = routing.plan_moves(entries, dispositions, queue)
        planned_writes = routing.get_planned_writes(
            moves, routing.plan_entry_backups(entries)
        )
        collisions = draft.write(
            "collisions", routing.find_collisions(listing, planned_writes)
        )
    return collisions
