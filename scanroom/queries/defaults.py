"""Default `as_of` timestamp and output location for queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from scanroom.plans.run import Run
from scanroom.sinks.scratch import new_scratch_path
from scanroom.sources.tables import read_tables

# A fixed default keeps query results reproducible regardless of the run date.
AS_OF = datetime(2024, 2, 15, 12)


def create_isolated_run(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> Run:
    """Create a run over an extract, sharing no output or state with other runs."""
    return Run(read_tables(spark, data_dir), new_scratch_path(spark), as_of)
