"""File retention: select expired entries from the listing and compute the space they free.

The selection functions return `area`, `rel_path` and `rule_name`. A selected folder represents its
entire subtree.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanroom.errors import SettingsError
from scanroom.functions import paths, text, times
from scanroom.functions.columns import all_not_null, total
from scanroom.operators.frames import union_all
from scanroom.operators.subtrees import (
    ENTRY_KEY,
    file_bytes,
    files,
    filter_areas,
    outermost_totals,
    aggregate_by_path,
    with_min_inherited_mark,
)
from scanroom.vocabulary import (
    BACKUP_AREAS,
    BATCH_PREFIXES,
    FAILED_MARKER,
    HEADERS,
    LOADER_AREAS,
    LOGS,
    PROCESSED_MARKER,
    RESCAN,
    REVIEW_RELEASED,
)


@dataclass(frozen=True)
class ExpiryRule:
    """Retention rule: a matching entry expires once its own age in whole days exceeds `keep_days`.

    Attributes:
        prefixes, suffix: Filters on the entry name. By default, any name matches.
        is_dir: Match only directories (True) or only files (False). By default, both match.
        below: Match only under these top-level folders. By default, any location matches.
    """

    name: str
    areas: tuple[str, ...]
    keep_days: int
    prefixes: tuple[str, ...] = ()
    suffix: str = ""
    is_dir: bool | None = None
    below: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.keep_days is None or self.keep_days < 0:
            raise SettingsError(
                f"the {self.name} rule needs a number of days to keep, 0 or more"
            )

    @property
    def lifetime(self) -> timedelta:
        """Time from an entry's last modification to its expiry."""
        return timedelta(days=self.keep_days + 1)

    @property
    def name_pattern(self) -> str:
        """Regular expression for the entry names that the rule matches."""
        prefixes = "|".join(map(re.escape, self.prefixes))
        return f"(?={prefixes})[^/]*+(?<={re.escape(self.suffix)})"

    def matches(self) -> Column:
        """Return a predicate for entries that match the rule, regardless of age."""
        condition = F.col("area").isin(*self.areas)
        if self.is_dir is not None:
            condition &= F.col("is_dir") == self.is_dir
        if self.suffix:
            condition &= F.col("rel_path").endswith(self.suffix)
        if self.prefixes:
            condition &= text.starts_with_any(paths.name(), self.prefixes)
        if self.below:
            condition &= text.starts_with_any(
                F.col("rel_path"), (f"{folder}/" for folder in self.below)
            )
        return condition

    def has_expired(self, as_of: datetime) -> Column:
        """Return a predicate for matching entries that have expired by `as_of`."""
        return self.matches() & (
            F.col("mtime") <= times.timestamp_ntz_lit(as_of - self.lifetime)
        )


# Retention periods for backups, rescans and header sheets.
BACKUP_RULES = (
    ExpiryRule(
        "backup", BACKUP_AREAS, keep_days=28, prefixes=BATCH_PREFIXES, is_dir=True
    ),
    ExpiryRule("rescan", (RESCAN,), keep_days=15, prefixes=BATCH_PREFIXES, is_dir=True),
    ExpiryRule("header", (HEADERS,), keep_days=28, suffix=".pdf"),
)

# The folders on the shared log volume that belong to the office's jobs.
LOG_FOLDERS = (
    "backup-clear-down",
    "batch-clear-down",
    "clear-failed-flags",
    "file-loader",
    "monitoring",
    "move-scan-files",
)


def _filter_to_rule_areas(listing: DataFrame, rules: Iterable[ExpiryRule]) -> DataFrame:
    return filter_areas(
        listing, *sorted({area for rule in rules for area in rule.areas})
    )


def _aggregate_by_expiry_folder(
    entries_df: DataFrame, rules: Iterable[ExpiryRule]
) -> DataFrame:
    """Aggregate entries by the innermost folder whose name matches a rule's pattern.

    Nothing below that folder can expire independently, so its entries all expire together.
    """
    name_pattern = "|".join(sorted({rule.name_pattern for rule in rules}))
    return aggregate_by_path(entries_df, paths.truncate_after_last_match(name_pattern))


def expired_entries(
    listing: DataFrame, as_of: datetime, rules: Sequence[ExpiryRule] = BACKUP_RULES
) -> DataFrame:
    """Return the outermost expired entries, with `n_entries` and `n_bytes` for each subtree."""
    entries_df = _filter_to_rule_areas(listing, rules)
    first_expired_rule = F.coalesce(
        *(F.when(rule.has_expired(as_of), rule.name) for rule in rules)
    )
    expired_df = entries_df.select(
        *ENTRY_KEY, first_expired_rule.alias("rule_name")
    ).where(all_not_null("rule_name"))
    return outermost_totals(expired_df, _aggregate_by_expiry_folder(entries_df, rules))


def expired_logs(
    listing: DataFrame,
    as_of: datetime,
    keep_days: int,
    folders: Iterable[str] = LOG_FOLDERS,
) -> DataFrame:
    """Return job log files more than `keep_days` whole days old, with their age and size."""
    rule = ExpiryRule(
        "log", (LOGS,), keep_days, suffix="log", is_dir=False, below=tuple(folders)
    )
    return listing.where(rule.has_expired(as_of)).select(
        *ENTRY_KEY,
        F.lit(rule.name).alias("rule_name"),
        times.age_in_days("mtime", as_of).alias("age_days"),
        "size_bytes",
    )


def processed_batches(listing: DataFrame) -> DataFrame:
    """Return the outermost folders marked as processed, with their subtree totals."""
    entries_df = filter_areas(listing, *LOADER_AREAS).where(~paths.is_top_level())
    processed_df = entries_df.where(paths.is_marker(PROCESSED_MARKER)).select(
        "area", paths.parent().alias("rel_path"), F.lit("processed").alias("rule_name")
    )
    return outermost_totals(processed_df, aggregate_by_path(entries_df, paths.parent()))


def failed_markers(listing: DataFrame) -> DataFrame:
    """Return the failure markers. Deleting one makes the loader retry its `batch_path`."""
    markers_df = files(listing, *LOADER_AREAS).where(paths.is_named(FAILED_MARKER))
    return markers_df.select(
        *ENTRY_KEY,
        F.lit("failed_marker").alias("rule_name"),
        paths.parent().alias("batch_path"),
    )


def released_reviews(listing: DataFrame) -> DataFrame:
    """Return the released reviews (names starting with 1-9), with entry counts and sizes."""
    return (
        filter_areas(listing, REVIEW_RELEASED)
        .where(F.col("rel_path").rlike("^[1-9]"))
        .groupBy(
            "area",
            paths.take_segments(1).alias("rel_path"),
            F.lit("released").alias("rule_name"),
        )
        .agg(
            F.count("*").alias("n_entries"),
            total(file_bytes()).alias("n_bytes"),
            F.bool_or(paths.is_top_level()).alias("is_listed"),
        )
        .where(F.col("is_listed"))
        .drop("is_listed")
    )


def space_summary(
    before_df: DataFrame, after_df: DataFrame, changed: Sequence[str]
) -> DataFrame:
    """Summarize the entries and file bytes that a cleanup removed and retained in each area.

    Only the `changed` areas are read from `before_df`.
    """

    def select_sizes(listing: DataFrame, size_col: str) -> DataFrame:
        return listing.select("area", file_bytes().alias(size_col))

    def zero_if_unchanged(delta: Column) -> Column:
        return F.when(F.col("area").isin(*changed), delta).otherwise(0)

    return (
        union_all(
            [
                select_sizes(filter_areas(before_df, *changed), "listed"),
                select_sizes(after_df, "kept"),
            ]
        )
        .groupBy("area")
        .agg(
            zero_if_unchanged(F.count("listed") - F.count("kept")).alias("n_removed"),
            F.count("kept").alias("n_kept"),
            zero_if_unchanged(total("listed") - total("kept")).alias("bytes_removed"),
            total("kept").alias("bytes_kept"),
        )
    )


def forecast_expiry(
    listing: DataFrame, as_of: datetime, rules: Sequence[ExpiryRule] = BACKUP_RULES
) -> DataFrame:
    """Forecast the files and bytes expiring per area and day. The day is null if no rule applies."""
    entries_df = _filter_to_rule_areas(listing, rules)
    modified_date = times.to_day("mtime")
    as_of_date = F.lit(as_of.date())
    expiry_dates = [
        F.when(
            rule.matches(),
            F.greatest(F.date_add(modified_date, rule.lifetime.days), as_of_date),
        )
        for rule in rules
    ]
    expiry_df = entries_df.select(
        *ENTRY_KEY, F.array_min(F.array(expiry_dates)).alias("mark")
    )
    file_totals_df = _aggregate_by_expiry_folder(
        entries_df.where(~F.col("is_dir")), rules
    )
    return (
        with_min_inherited_mark(file_totals_df, expiry_df.where(all_not_null("mark")))
        .groupBy("area", F.col("mark").alias("expiry_day"))
        .agg(F.sum("n_files").alias("n_files"), F.sum("n_bytes").alias("n_bytes"))
    )
