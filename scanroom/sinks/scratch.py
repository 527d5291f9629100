"""Intermediate tables materialized in the cluster's shared scratch directory.

A materialized table survives executor loss, truncates the lineage, and gives Spark accurate size
statistics for deciding whether one side of a join is small enough to broadcast.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from scanroom.errors import SettingsError
from scanroom.sinks.folders import TemporaryFolder

Materializer = Callable[[DataFrame], DataFrame]


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise SettingsError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="scanroom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/scanroom-{uuid4().hex}"


def _materialize_to_parquet(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `rows` to Parquet and read them back. Like a checkpoint, the files outlive the call."""
    return _materialize_to_parquet(
        rows, new_scratch_path(rows.sparkSession), compression
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `materialize` whose tables are deleted when the `with` block exits."""
    with TemporaryFolder(spark, get_scratch_dir(spark)) as folder:
        yield lambda rows: _materialize_to_parquet(rows, f"{folder.path}/{uuid4().hex}")
