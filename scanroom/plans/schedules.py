"""Jobs that maintain a bounded version history of each owner's schedule and report changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanroom.errors import SettingsError
from scanroom.operators import schedules
from scanroom.plans.run import Run
from scanroom.session import run_concurrently

JOB = "schedule-history"


def track_changes(run: Run, limit: int = schedules.VERSION_LIMIT) -> DataFrame:
    """Save new and changed schedules, alert on each change, and return the outcome per owner.

    The first run seeds the history from the listing; later runs read the job's `versions` table.
    """
    if limit < 2:
        raise SettingsError(
            "a limit below 2 would drop the only version of an unchanged schedule"
        )
    with run.job(JOB) as draft:
        listing = run.tables.file_listing
        if "versions" in draft.base:
            versions = draft.base.read("versions")
        else:
            versions = schedules.get_saved_versions(listing)
        current = schedules.get_current_schedules(listing)
        comparison = draft.write(
            "outcomes", schedules.compare_with_saved(current, versions, limit)
        )
        updated_versions = schedules.update_versions(versions, comparison, run.as_of)
        run_concurrently(
            run.spark,
            lambda: draft.write("versions", updated_versions),
            lambda: run.alert(
                draft,
                schedules.build_change_alerts(schedules.diff_lines_ordered(comparison)),
            ),
        )
    return comparison.drop("previous_text", "text")


def report_edits(run: Run) -> DataFrame:
    """Return and alert on the lines removed, added or moved since each owner's last saved version.

    Unlike `track_changes`, this does not save a new schedule version.
    """
    with run.job("schedule-edits") as draft:
        listing = run.tables.file_listing
        current = schedules.get_current_schedules(listing)
        versions = schedules.get_saved_versions(listing)
        comparison = schedules.compare_with_saved(current, versions)
        changes = draft.write("changes", schedules.diff_lines_ordered(comparison))
        run.alert(
            draft, schedules.build_change_alerts(changes.where(F.size("edits") > 0))
        )
    return changes.select("owner", F.inline("edits"))
