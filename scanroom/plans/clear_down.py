"""File clear-down jobs. They publish deletion candidates and never delete files themselves."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from scanroom.errors import SettingsError
from scanroom.operators import expiry
from scanroom.operators.frames import union_all
from scanroom.operators.subtrees import (
    ENTRY_KEY,
    get_root_areas_and_depths,
    exclude_subtrees,
)
from scanroom.plans.listings import publish_listing
from scanroom.plans.run import Run
from scanroom.session import parallel_map
from scanroom.sinks.output import Draft

NIGHTLY = "nightly-clear-down"
ALL_JOBS = (
    "backups",
    "logs",
    "failed-markers",
    "processed-batches",
    "released-reviews",
)

Selector = Callable[[DataFrame], DataFrame]


def _build_selectors(
    run: Run, jobs: Sequence[str], log_days: int | None
) -> dict[str, Selector]:
    """Map each job to the function that selects its removals from a listing."""
    if not jobs or not set(jobs) <= set(ALL_JOBS):
        raise SettingsError(f"the clear-down jobs are {', '.join(ALL_JOBS)}")
    if "logs" in jobs and log_days is None:
        raise SettingsError("clearing down logs needs the number of days to keep")
    selectors = {
        "backups": partial(expiry.expired_entries, as_of=run.as_of),
        "logs": partial(expiry.expired_logs, as_of=run.as_of, keep_days=log_days),
        "failed-markers": expiry.failed_markers,
        "processed-batches": expiry.processed_batches,
        "released-reviews": expiry.released_reviews,
    }
    return {job: selectors[job] for job in jobs}


def _publish_remaining_listing(
    run: Run, draft: Draft, roots: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Publish the listing without the given subtrees and return it with the changed areas."""
    changed_areas, _ = areas_and_depths = get_root_areas_and_depths(roots)
    remaining = exclude_subtrees(run.tables.file_listing, roots, areas_and_depths)
    return publish_listing(run, draft, remaining, changed_areas), changed_areas


def _get_nightly_fingerprint(run: Run, log_days: int | None) -> str | None:
    with run.alerting_on_failure(NIGHTLY):
        return run.identity(run.tables.identify(["file_listing"]), log_days)


def run_clear_down(
    run: Run, job: str, log_days: int | None = None, write_listing: bool = True
) -> DataFrame:
    """Run one clear-down job and publish its `removals` and, optionally, the new `file_listing`."""
    select_removals = _build_selectors(run, [job], log_days)[job]
    with run.job(f"clear-down-{job}") as draft:
        removals = draft.write("removals", select_removals(run.tables.file_listing))
        draft.withdraw("file_listing")
        if write_listing:
            _publish_remaining_listing(run, draft, removals)
    return removals


def run_nightly(
    run: Run, log_days: int | None, jobs: Sequence[str] = ALL_JOBS
) -> DataFrame:
    """Run clear-down jobs on the same listing and return the removed and retained totals per area.

    Each job's removals are written under the job name. A restart skips jobs whose removals are
    already written, provided the listing is known to be unchanged. Removals are published only
    after all jobs finish, along with their `status`, the new `file_listing` and the `summary`.
    """
    selectors = _build_selectors(run, jobs, log_days)
    with run.job(NIGHTLY, resume_as=_get_nightly_fingerprint(run, log_days)) as draft:
        listing = run.tables.file_listing
        draft.withdraw(*ALL_JOBS)
        removals = parallel_map(
            run.spark,
            lambda job: draft.write_once(job, partial(selectors[job], listing)),
            selectors,
        )
        roots = union_all(job_removals.select(ENTRY_KEY) for job_removals in removals)
        remaining, changed_areas = _publish_remaining_listing(run, draft, roots)
        summary = draft.write(
            "summary", expiry.space_summary(listing, remaining, changed_areas)
        )
        draft.notes["status"] = dict.fromkeys(selectors, "finished")
    return summary


def get_nightly_status(run: Run, log_days: int | None) -> dict[str, str]:
    """Return the status, `finished` or `pending`, of each job in this run's nightly clear-down."""
    draft = run.output(NIGHTLY).draft(_get_nightly_fingerprint(run, log_days))
    is_published = draft.base.notes.get("as_of") == run.as_of.isoformat()
    published_status = draft.base.notes["status"] if is_published else {}
    return {
        job: "finished" if draft.is_done(job) else published_status.get(job, "pending")
        for job in ALL_JOBS
    }
