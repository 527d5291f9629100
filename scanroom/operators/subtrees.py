"""Subtree operations on a file listing, implemented with equi-joins.

Joining on a path prefix would compare every entry with every folder. Instead, each path is exploded
into its few ancestor folders, which serve as exact join keys. When only totals are needed, entries
are pre-aggregated by folder, so even a very large batch contributes only a few rows to the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanroom.functions import paths
from scanroom.functions.columns import all_not_null, total
from scanroom.operators.skew import salted_join

ENTRY_KEY = ["area", "rel_path"]


def filter_areas(entries: DataFrame, *areas: str) -> DataFrame:
    """Return the entries in the given areas."""
    return entries.where(F.col("area").isin(*areas))


def files(listing: DataFrame, *areas: str, suffix: str = "") -> DataFrame:
    """Return the files in the given areas, optionally filtered by file name `suffix`."""
    area_files = filter_areas(listing, *areas).where(~F.col("is_dir"))
    return (
        area_files.where(F.col("rel_path").endswith(suffix)) if suffix else area_files
    )


def get_directories(listing: DataFrame, *areas: str) -> DataFrame:
    """Return the directories in the given areas."""
    return filter_areas(listing, *areas).where(F.col("is_dir"))


def file_bytes() -> Column:
    """Return the file size in bytes, or 0 for a directory, whose listed size is not meaningful."""
    return F.when(F.col("is_dir"), 0).otherwise(F.col("size_bytes"))


def explode_ancestors(entries: DataFrame, include_self: bool = False) -> DataFrame:
    """Explode each entry into one row per ancestor `folder`, with the folder's depth as `level`."""
    if include_self:
        max_depth = paths.depth()
    else:
        entries = entries.where(~paths.is_top_level())
        max_depth = paths.depth() - 1
    exploded = entries.withColumn("level", F.explode(F.sequence(F.lit(1), max_depth)))
    return exploded.withColumn("folder", paths.take_segments(F.col("level")))


def aggregate_by_path(entries: DataFrame, path: Column) -> DataFrame:
    """Compute `n_entries`, `n_files` and `n_bytes` by area and `path`.

    `path` is the entry's own path or one of its ancestors.
    """
    return entries.groupBy("area", path.alias("rel_path")).agg(
        F.count("*").alias("n_entries"),
        F.count_if(~F.col("is_dir")).alias("n_files"),
        total(file_bytes()).alias("n_bytes"),
    )


def with_min_inherited_mark(totals: DataFrame, marks: DataFrame) -> DataFrame:
    """Add the minimum `mark` across each row's path and its ancestors, or null if there is none."""
    return (
        explode_ancestors(totals, include_self=True)
        .join(marks.withColumnRenamed("rel_path", "folder"), ["folder", "area"], "left")
        .groupBy(totals.columns)
        .agg(F.min("mark").alias("mark"))
    )


def outermost_totals(roots: DataFrame, totals: DataFrame) -> DataFrame:
    """Roll up the `aggregate_by_path` totals to the roots that are not nested in another root."""
    detail_columns = [column for column in roots.columns if column not in ENTRY_KEY]
    # Among the roots containing a path, the outermost is a prefix of the others, so it sorts first.
    marks = roots.select(
        *ENTRY_KEY, F.struct("rel_path", *detail_columns).alias("mark")
    )
    return (
        with_min_inherited_mark(totals, marks)
        .where(all_not_null("mark"))
        .groupBy("area", "mark")
        .agg(F.sum("n_entries").alias("n_entries"), F.sum("n_bytes").alias("n_bytes"))
        .select("area", "mark.*", "n_entries", "n_bytes")
    )


def get_root_areas_and_depths(roots: DataFrame) -> tuple[list[str], list[int]]:
    """Collect the sorted distinct areas and depths of the roots. Both have low cardinality."""
    area_depths = roots.select("area", paths.depth()).distinct().collect()
    return sorted({area for area, _ in area_depths}), sorted(
        {depth for _, depth in area_depths}
    )


def exclude_subtrees(
    listing: DataFrame,
    roots: DataFrame,
    areas_and_depths: tuple[list[str], list[int]] | None = None,
) -> DataFrame:
    """Return the listing without the roots and their descendants. `roots` should be materialized.

    Roots occur at only a few depths, and an entry has only one folder at each depth, so one
    anti-join per depth avoids exploding the listing. Areas without roots bypass the joins.
    """
    areas, depths = areas_and_depths or get_root_areas_and_depths(roots)
    is_affected = F.col("area").isin(areas)
    remaining = affected = listing.where(is_affected)
    for depth in depths:
        roots_at_depth = roots.where(paths.depth() == depth).select(ENTRY_KEY)
        left, right, skew_reference = (
            df.withColumn("_folder", paths.take_segments(depth))
            for df in (remaining, roots_at_depth, affected)
        )
        remaining = salted_join(
            left, right, ["_folder", "area"], "left_anti", skew_reference
        ).drop("_folder")
    return listing.where(~is_affected).unionByName(remaining)


def folder_sizes(listing: DataFrame) -> DataFrame:
    """Compute each directory's recursive file count, total size and latest file `mtime`."""
    is_file = ~F.col("is_dir")
    # Key directories by their own path and files by their ancestors, so one groupBy covers both.
    is_own_level = F.col("level") == paths.depth()
    return (
        explode_ancestors(listing, include_self=True)
        .where(is_own_level != is_file)
        .groupBy("area", F.col("folder").alias("rel_path"))
        .agg(
            F.bool_or("is_dir").alias("is_listed"),
            F.count_if(is_file).alias("n_files"),
            total(file_bytes()).alias("n_bytes"),
            F.max(F.when(is_file, F.col("mtime"))).alias("newest_file"),
        )
        .where(F.col("is_listed"))
        .drop("is_listed")
    )
