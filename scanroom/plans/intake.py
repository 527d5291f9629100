"""The scan intake cycle: retry, load, route and clear, each on the previous step's output listing.

The listing and the workflow tables are the only state. A cycle reads them and publishes their new
versions atomically, so rerunning it on the same input gives the same result, and the next cycle
starts from this cycle's output. The listed files themselves are never modified.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanroom.functions import paths, text
from scanroom.operators import expiry, routing
from scanroom.operators.frames import union_all
from scanroom.operators.listing_changes import (
    apply_changes,
    merge_changes,
    diff_files,
    build_upserts,
)
from scanroom.operators.loading import LOADED_TABLES
from scanroom.operators.routing import STANDARD_ROUTING, RoutingPolicy
from scanroom.operators.skew import salted_join
from scanroom.operators.subtrees import ENTRY_KEY, filter_areas, explode_ancestors
from scanroom.plans.listings import publish_listing
from scanroom.plans.loading import load_into
from scanroom.plans.routing import choose_queue, get_latest_listing, ready_entries
from scanroom.plans.run import Run
from scanroom.session import run_concurrently
from scanroom.sinks.alerts import ALERTS
from scanroom.sinks.output import Draft
from scanroom.sinks.scratch import scratch_tables
from scanroom.vocabulary import (
    BACKUP_AREAS,
    LOADER_AREAS,
    LOADER_BACKUPS,
    OCR_QUEUES,
    POST_OCR,
    PRE_OCR,
    PRE_OCR_BACKUP,
)

JOB = "intake"

# Steps in execution order, mapped to the areas each may modify.
STEPS = {
    "retry": LOADER_AREAS,
    "load": (*LOADER_AREAS, *LOADER_BACKUPS.values()),
    "route": (PRE_OCR, PRE_OCR_BACKUP, POST_OCR, *OCR_QUEUES),
    "clear": LOADER_AREAS,
}

_INPUTS = ("file_listing", "resubmitted_listing", "batch_metadata", *LOADED_TABLES)
_CHANGED_AREAS = (PRE_OCR, *OCR_QUEUES, *LOADER_AREAS, *BACKUP_AREAS)


def run_cycle(run: Run, policy: RoutingPolicy = STANDARD_ROUTING) -> DataFrame:
    """Run the four steps with one `as_of` time and return the files added, removed or resized.

    Each step writes its plans and its `<step>_changes`. A restart skips completed steps, provided
    the input is known to be unchanged. Outputs are published only after all steps finish, along
    with their `status`, the new `file_listing`, the loaded tables, `held_batches` and
    `file_changes`.
    """
    actions = {
        "retry": _retry,
        "load": _load,
        "route": partial(_route, policy),
        "clear": _clear,
    }
    with run.job(JOB, resume_as=_get_cycle_fingerprint(run, policy)) as draft:
        draft.withdraw(*(name for name in draft.base.stored if name != ALERTS))
        draft.notes.clear()
        initial_listing, resubmitted_areas = get_latest_listing(run.tables)
        listing, changes = initial_listing, []
        for step, areas in STEPS.items():
            draft.do_once(
                step, partial(_run_step, run, draft, step, actions[step], listing)
            )
            changes.append(draft.read(f"{step}_changes"))
            listing = apply_changes(listing, changes[-1], areas)
        net_changes = draft.write("net_changes", merge_changes(*changes))
        final_listing = apply_changes(initial_listing, net_changes, _CHANGED_AREAS)
        file_changes, _ = run_concurrently(
            run.spark,
            lambda: draft.write(
                "file_changes", diff_files(initial_listing, net_changes, _CHANGED_AREAS)
            ),
            lambda: publish_listing(
                run, draft, final_listing, [*_CHANGED_AREAS, *resubmitted_areas]
            ),
        )
    return file_changes


def get_cycle_status(
    run: Run, policy: RoutingPolicy = STANDARD_ROUTING
) -> dict[str, str]:
    """Return the status, `finished` or `pending`, of each step in this run's cycle."""
    draft = run.output(JOB).draft(_get_cycle_fingerprint(run, policy))
    is_published = draft.base.notes.get("as_of") == run.as_of.isoformat()
    return {
        step: "finished" if is_published or draft.is_done(step) else "pending"
        for step in STEPS
    }


def _get_cycle_fingerprint(run: Run, policy: RoutingPolicy) -> str | None:
    with run.alerting_on_failure(JOB):
        return run.identity(run.tables.identify(_INPUTS), policy)


def _run_step(
    run: Run,
    draft: Draft,
    step: str,
    action: Callable[[Run, Draft, DataFrame], DataFrame],
    listing: DataFrame,
) -> None:
    empty_changes = build_upserts(listing.limit(0), "area", "rel_path", run.as_of)
    draft.write(
        f"{step}_changes", union_all([empty_changes, action(run, draft, listing)])
    )
    draft.notes.setdefault("status", {})[step] = "finished"


def _retry(run: Run, draft: Draft, listing: DataFrame) -> DataFrame:
    """Return the keys of the failure markers to remove."""
    return expiry.failed_markers(listing).select(ENTRY_KEY)


def _load(run: Run, draft: Draft, listing: DataFrame) -> DataFrame:
    """Load the settled batches and return the resulting listing upserts.

    The upserts add backups of the successfully loaded batches and markers in both batch folders.
    """
    load_into(run, draft, listing)
    backup_upserts = build_upserts(
        draft.read("backup_copies"), "backup_area", "rel_path", run.as_of
    )
    markers = draft.read("markers")
    return backup_upserts.union(
        build_upserts(
            markers, "area", "rel_path", run.as_of, is_dir=False, size_bytes=0
        )
    )


def _route(
    policy: RoutingPolicy, run: Run, draft: Draft, listing: DataFrame
) -> DataFrame:
    """Plan backups and moves for ready batches, holding any that risk an overwrite or a split."""
    with scratch_tables(run.spark) as materialize:
        entries, queue = run_concurrently(
            run.spark,
            lambda: ready_entries(listing, policy, materialize),
            lambda: choose_queue(run, draft, listing, policy),
        )
        dispositions = materialize(routing.compute_dispositions(entries, policy))
        moves = routing.plan_moves(entries, dispositions, F.lit(queue))
        backups = routing.plan_entry_backups(entries)
        writes = materialize(routing.get_planned_writes(moves, backups))
        collisions = draft.write("collisions", routing.find_collisions(listing, writes))
        held_batches = draft.write(
            "held_batches",
            routing.find_unsafe_batches(dispositions, writes, collisions),
        )

        def make_write_task(name: str, df: DataFrame) -> Callable[[], DataFrame]:
            return lambda: draft.write(
                name, salted_join(df, held_batches, ["batch_path"], "left_anti")
            )

        moves, backups, routed_entries, _ = run_concurrently(
            run.spark,
            make_write_task("moves", moves),
            make_write_task("backups", backups),
            make_write_task("routed_entries", entries.select("batch_path", "rel_path")),
            lambda: run.alert(draft, _build_held_batch_alerts(held_batches)),
        )
    upserts = build_upserts(
        routing.get_planned_writes(moves, backups), "dest_area", "dest_path", run.as_of
    )
    top_level_dirs = build_upserts(
        upserts, "area", paths.take_segments(1), run.as_of, is_dir=True, size_bytes=0
    )
    # Leave existing directories unchanged. No file can already exist, or its batch would be held.
    inserts = merge_changes(top_level_dirs, upserts).join(
        filter_areas(listing, *STEPS["route"]), ENTRY_KEY, "left_anti"
    )
    return union_all(
        [inserts, routed_entries.select(F.lit(PRE_OCR).alias("area"), "rel_path")]
    )


def _build_held_batch_alerts(held_batches: DataFrame) -> DataFrame:
    return held_batches.select(
        F.lit("batch_held").alias("check_name"),
        F.lit(1).alias("n_findings"),
        text.format_template("{batch_path} was not routed: {reason}").alias("subject"),
    )


def _clear(run: Run, draft: Draft, listing: DataFrame) -> DataFrame:
    """Return the keys to remove for loaded batch folders and all their contents."""
    folders = draft.write("processed_folders", expiry.processed_batches(listing))
    entries = explode_ancestors(
        filter_areas(listing, *LOADER_AREAS).select(ENTRY_KEY), include_self=True
    )
    roots = folders.select("area", F.col("rel_path").alias("folder"))
    return salted_join(entries, roots, ["area", "folder"], "left_semi").select(
        ENTRY_KEY
    )
