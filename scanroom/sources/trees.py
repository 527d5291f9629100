"""Distributed listing of live directory trees on volumes mounted on every executor.

Spark's built-in file sources can't produce this listing: they omit directories, empty files (such
as the workflow's marker files) and names that start with a dot or an underscore.
"""

from __future__ import annotations

import os
import stat
from collections.abc import Callable, Iterator, Mapping
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanroom.functions import paths
from scanroom.operators.frames import union_all
from scanroom.sinks.scratch import Materializer, materialize
from scanroom.vocabulary import PAGE_INDEX, SCHEDULES

# Maximum entries a task visits beyond its input before deferring the rest to the next pass.
ENTRIES_PER_TASK = 100_000

# A row with only an area and a path is an entry that has been discovered but not yet visited.
_WALK_SCHEMA = "area string, path binary, is_dir boolean, size_bytes long, mtime timestamp_ntz, text binary"
_WALK_TYPES = (
    pa.string(),
    pa.binary(),
    pa.bool_(),
    pa.int64(),
    pa.timestamp("us"),
    pa.binary(),
)
_ROWS_PER_BATCH = 10_000


def list_trees(
    spark: SparkSession,
    roots: Mapping[str, str],
    entries_per_task: int = ENTRIES_PER_TASK,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Recursively list each area's root as `file_listing` rows, with name, parent and depth.

    The first pass reads only the names in the roots. Each later pass repartitions the unvisited
    entries across all tasks, so a large subtree doesn't skew the task that discovered it.
    Symbolic links are listed as files and not followed. Timestamps are in UTC.
    """
    for area, root in roots.items():
        if not os.path.isdir(root):
            raise NotADirectoryError(f"the root of {area} is not a folder: {root}")

    pending = spark.range(1).select(
        F.explode(F.lit(list(roots))).alias("area"),
        F.lit("").cast("binary").alias("path"),
    )
    n_pending = len(roots)
    entry_budget = 0
    pass_results = []
    while n_pending:
        n_tasks = max(
            spark.sparkContext.defaultParallelism, n_pending // ENTRIES_PER_TASK
        )
        repartitioned = pending.repartition(min(n_tasks, n_pending), "area", "path")
        entries = materializer(
            repartitioned.mapInArrow(_make_walker(roots, entry_budget), _WALK_SCHEMA)
        )
        pass_results.append(entries.where(F.col("is_dir").isNotNull()))
        pending = entries.where(F.col("is_dir").isNull()).select("area", "path")
        n_pending = pending.count()
        entry_budget = entries_per_task

    return (
        union_all(pass_results)
        .withColumn("rel_path", F.make_valid_utf8(F.col("path").cast("string")))
        .select(
            "area",
            "rel_path",
            paths.name().alias("name"),
            paths.parent().alias("parent"),
            paths.depth().alias("depth"),
            "is_dir",
            "size_bytes",
            "mtime",
            F.make_valid_utf8(F.col("text").cast("string")).alias("file_text"),
        )
    )


def _make_walker(roots: Mapping[str, str], entry_budget: int) -> Callable:
    """Build a self-contained `mapInArrow` function, so executors don't need this package."""
    real_roots = {
        area: os.fsencode(os.path.realpath(root)) for area, root in roots.items()
    }

    def visit_entry(area: str, path: bytes) -> Iterator[tuple]:
        full_path = os.path.join(real_roots[area], path)
        info = os.lstat(full_path)
        is_dir, text = stat.S_ISDIR(info.st_mode), None
        has_text = area == SCHEDULES or os.path.basename(path) == PAGE_INDEX.encode()
        if has_text and stat.S_ISREG(info.st_mode):
            with open(full_path, "rb") as file:
                text = file.read()
        if path:
            size = None if is_dir else info.st_size
            yield area, path, is_dir, size, info.st_mtime_ns // 1000, text
        if is_dir:
            with os.scandir(full_path) as children:
                for child in children:
                    yield area, os.path.join(path, child.name), None, None, None, None

    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        remaining_budget = entry_budget
        for batch in batches:
            stack = list(zip(batch["area"].to_pylist(), batch["path"].to_pylist()))
            while stack:
                area, path = stack.pop()
                try:
                    for row in visit_entry(area, path):
                        if row[2] is None and remaining_budget > 0:
                            remaining_budget -= 1
                            stack.append(row[:2])
                        else:
                            yield row
                except FileNotFoundError:
                    # Entries can be moved mid-listing, but a missing root means a missing mount.
                    if not os.path.isdir(real_roots[area]):
                        raise

    def walk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = traverse(batches)
        column_names = [column.split()[0] for column in _WALK_SCHEMA.split(", ")]
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                list(map(pa.array, zip(*chunk), _WALK_TYPES)), column_names
            )

    return walk_partition
