"""Change sets that model the filesystem effects of a job's plans on a listing.

An upsert holds the entry's new state, while a delete holds only its `area` and `rel_path`. A change
set has at most one row per entry, so there are no hot keys when applying it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanroom.functions import times
from scanroom.functions.columns import all_not_null
from scanroom.operators.frames import union_all
from scanroom.operators.subtrees import ENTRY_KEY, files


def build_upserts(
    df: DataFrame,
    area: Column | str,
    path: Column | str,
    as_of: datetime,
    **overrides: object,
) -> DataFrame:
    """Build one upsert per row, using the row's own values unless given in `overrides`."""
    entries = df.withColumns({name: F.lit(value) for name, value in overrides.items()})
    return entries.select(
        area, path, "is_dir", "size_bytes", times.timestamp_ntz_lit(as_of)
    ).toDF(*ENTRY_KEY, "is_dir", "size_bytes", "mtime")


def merge_changes(*change_sets: DataFrame) -> DataFrame:
    """Merge change sets into one row per entry, preferring the last set and, within it, files."""
    combined = union_all(
        df.withColumn("turn", F.lit(i)) for i, df in enumerate(change_sets)
    )
    value_columns = [
        name for name in combined.columns if name not in (*ENTRY_KEY, "turn")
    ]
    latest = F.max(F.struct("turn", ~F.col("is_dir"), *value_columns)).alias("last")
    return (
        combined.groupBy(ENTRY_KEY)
        .agg(latest)
        .select(*ENTRY_KEY, *(f"last.{c}" for c in value_columns))
    )


def apply_changes(
    listing: DataFrame, changes: DataFrame, areas: Sequence[str]
) -> DataFrame:
    """Apply changes to the listing. All changes must be in `areas`; other areas skip the join."""
    is_affected = F.col("area").isin(*areas)
    unchanged = listing.where(is_affected).join(changes, ENTRY_KEY, "left_anti")
    return union_all(
        [listing.where(~is_affected), unchanged, changes.where(all_not_null("is_dir"))]
    )


def merge_resubmitted(
    listing: DataFrame, resubmitted: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Upsert the entries of rescanned batches and return the new listing and affected areas."""
    areas = [area for (area,) in resubmitted.select("area").distinct().collect()]
    return apply_changes(listing, resubmitted, areas), areas


def diff_files(
    listing: DataFrame, changes: DataFrame, areas: Sequence[str]
) -> DataFrame:
    """Return the files `added`, `removed` or `resized` by changes to the given areas."""
    before = files(listing, *areas).select(
        *ENTRY_KEY, F.col("size_bytes").alias("old_size")
    )
    old_size = F.col("old_size")
    new_size = F.when(~F.col("is_dir"), F.col("size_bytes"))
    change_type = (
        F.when(old_size.isNull(), "added")
        .when(new_size.isNull(), "removed")
        .otherwise("resized")
    )
    return (
        changes.join(before, ENTRY_KEY, "left")
        .where(~old_size.eqNullSafe(new_size))
        .select(*ENTRY_KEY, change_type.alias("change"), new_size.alias("size_bytes"))
    )
