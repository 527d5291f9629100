"""Version history of each owner's job schedule.

There are two inputs: `current` has one `text` per `owner`, and `versions` has the saved versions,
ordered per owner by `saved_at` and then `version_path`. Both can be read from the file listing, but
any text data with the same schema can be tracked.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanroom.functions import paths, text, times
from scanroom.functions.columns import explode_rows, all_not_null
from scanroom.functions.diffs import diff_lines
from scanroom.operators.histories import Histories
from scanroom.operators.subtrees import files
from scanroom.vocabulary import SCHEDULES

# Retention limit: once an owner has this many versions, each run drops the oldest.
VERSION_LIMIT = 50

_CURRENT_NAME = "current"
_VERSION_PREFIX = "bak."
_VERSION_ORDER = ("saved_at", "version_path")
_LINE_ENDING_MESSAGE = "Only the ending of the last line changed."


def _get_schedule_files(listing: DataFrame, condition: Column) -> DataFrame:
    return (
        files(listing, SCHEDULES)
        .where((paths.depth() == 2) & condition)
        .select(
            paths.take_segments(1).alias("owner"),
            F.col("rel_path").alias("version_path"),
            F.col("mtime").alias("saved_at"),
            F.coalesce("file_text", F.lit("")).alias("text"),
        )
    )


def get_current_schedules(listing: DataFrame) -> DataFrame:
    """Return the current schedule for each owner."""
    return _get_schedule_files(listing, paths.is_named(_CURRENT_NAME)).select(
        "owner", "text"
    )


def get_saved_versions(listing: DataFrame) -> DataFrame:
    """Return the saved schedule versions for all owners."""
    return _get_schedule_files(listing, paths.name().startswith(_VERSION_PREFIX))


def compare_with_saved(
    current: DataFrame, versions: DataFrame, max_versions: int = VERSION_LIMIT
) -> DataFrame:
    """Compare each owner's current schedule with their latest saved version.

    `outcome` is `first`, `changed` or `same`; the first two create a new version. `dropped_path` is
    the oldest version if `max_versions` was reached before the run, regardless of the outcome.
    """
    version_stats = versions.groupBy("owner").agg(
        F.count("*").alias("n_before"),
        F.min(F.struct(*_VERSION_ORDER)).alias("oldest"),
        F.max(F.struct(*_VERSION_ORDER, "text")).alias("newest"),
    )
    is_unchanged = F.col("text").eqNullSafe(F.col("newest.text"))
    is_at_limit = F.col("n_before") >= max_versions
    outcome = (
        F.when(is_unchanged, "same")
        .when(all_not_null("newest"), "changed")
        .otherwise("first")
    )
    n_after = F.col("n_before") + (~is_unchanged).cast("int") - is_at_limit.cast("int")
    return (
        current.join(version_stats, "owner", "left")
        .fillna(0, ["n_before"])
        .select(
            "owner",
            outcome.alias("outcome"),
            F.col("newest.version_path").alias("previous_path"),
            F.when(is_at_limit, F.col("oldest.version_path")).alias("dropped_path"),
            n_after.alias("n_versions"),
            F.col("newest.text").alias("previous_text"),
            "text",
        )
    )


def update_versions(
    versions: DataFrame, comparison: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the version history with expired versions removed and new versions added."""
    expired_paths = (
        comparison.where(all_not_null("dropped_path"))
        .select("dropped_path")
        .toDF("version_path")
    )
    timestamped_path = paths.join(
        "owner", F.lit(f"{_VERSION_PREFIX}{as_of:%Y-%m-%d_%H-%M-%S}")
    )
    # Another change with the same timestamp needs a unique name that still sorts last.
    previous_path = F.col("previous_path")
    new_path = F.when(
        previous_path.startswith(timestamped_path), F.concat(previous_path, F.lit("+"))
    ).otherwise(timestamped_path)
    new_versions = comparison.where(F.col("outcome") != "same").select(
        "owner",
        new_path.alias("version_path"),
        times.timestamp_ntz_lit(as_of).alias("saved_at"),
        "text",
    )
    return new_versions.unionByName(
        versions.join(expired_paths, "version_path", "left_anti")
    )


def line_changes(comparison: DataFrame) -> DataFrame:
    """Return the lines removed (`<`) and added (`>`) since the latest version, ignoring order."""
    weighted_lines = explode_rows(
        [
            {"lines": text.split_lines("previous_text"), "weight": -1},
            {"lines": text.split_lines("text"), "weight": 1},
        ]
    )
    return (
        comparison.where(F.col("outcome") == "changed")
        .select("owner", weighted_lines)
        .select("owner", "weight", F.explode("lines").alias("line"))
        .groupBy("owner", "line")
        .agg(F.sum("weight").alias("gain"))
        .where(F.col("gain") != 0)
        .select(
            "owner",
            "line",
            F.when(F.col("gain") < 0, "<").otherwise(">").alias("side"),
            F.abs("gain").alias("n_lines"),
        )
    )


def diff_lines_ordered(comparison: DataFrame) -> DataFrame:
    """Return `owner`, `previous_path` and the `edits` from `diff_lines` for each changed schedule.

    The `edits` array is bounded by the size of the two texts, which already fit in one row.
    """
    edits = diff_lines(text.split_lines("previous_text"), text.split_lines("text"))
    changed_schedules = comparison.where(F.col("outcome") == "changed")
    return changed_schedules.select("owner", "previous_path", edits.alias("edits"))


def build_change_alerts(changes: DataFrame) -> DataFrame:
    """Build one alert per `diff_lines_ordered` row, listing the edits by line number in its body."""

    def format_edit(edit: Column) -> Column:
        moved_suffix = F.when(edit.moved, " (moved)").otherwise("")
        return F.format_string(
            "%s %d%s: %s\n", edit.side, edit.line_no, moved_suffix, edit.line
        )

    diff_text = F.array_join(F.transform("edits", format_edit), "")
    return changes.select(
        F.lit("schedule_changed").alias("check_name"),
        F.size("edits").alias("n_findings"),
        text.format_template(
            "The schedule of {owner} differs from {previous_path}"
        ).alias("subject"),
        F.when(F.size("edits") > 0, diff_text)
        .otherwise(_LINE_ENDING_MESSAGE)
        .alias("body"),
    )


def build_line_history(versions: DataFrame) -> DataFrame:
    """Build validity intervals (SCD Type 2) for each non-empty line in an owner's saved schedules.

    Consecutive versions are compared as sets, so only the few changed lines are exploded into rows.
    """
    lines = F.array_remove(text.split_lines("text"), "")
    previous_lines = F.coalesce("previous_lines", F.array().cast("array<string>"))
    changes = explode_rows(
        [
            {"is_added": True, "changed": F.array_except("lines", previous_lines)},
            {"is_added": False, "changed": F.array_except(previous_lines, "lines")},
        ]
    )
    return (
        Histories.of(
            versions.withColumn("lines", lines).drop("text"), ["owner"], _VERSION_ORDER
        )
        .with_total_before("n_earlier", F.lit(1))
        .with_previous("previous_lines", F.col("lines"))
        .apply(
            lambda df: df.select("*", changes).withColumn("line", F.explode("changed"))
        )
        .split_by("line")
        .with_next("valid_to", F.col("saved_at"))
        .rows()
        .where(F.col("is_added"))
        .select(
            "owner",
            "line",
            (F.col("n_earlier") + 1).cast("int").alias("first_version"),
            F.col("saved_at").alias("valid_from"),
            "valid_to",
        )
    )
