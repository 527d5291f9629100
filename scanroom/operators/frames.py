"""General-purpose DataFrame utilities shared by the operators."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanroom.functions.columns import hash_bucket

# Key statistics use this many hash buckets, so their size is independent of the table's.
NUM_BUCKETS = 4096

# Session config key for the target rows per task when shuffles are sized by row count.
ROWS_PER_TASK_KEY = "spark.scanroom.rowsPerTask"

_DEFAULT_ROWS_PER_TASK = 500_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def add_placeholder_rows(
    df: DataFrame, column: str, values: Iterable[str]
) -> DataFrame:
    """Append one row per value, null in all other columns, so aggregations include empty groups."""
    single_row_df = df.sparkSession.range(1, numPartitions=1)
    return union_all(
        [df, single_row_df.select(F.explode(F.lit(list(values))).alias(column))]
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the auto-broadcast threshold."""
    spark = df.sparkSession
    threshold_bytes = _parse_byte_size(
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )
    if threshold_bytes < 0:
        return False
    [(plan_text,)] = spark.sql("EXPLAIN COST SELECT * FROM {rows}", rows=df).collect()
    size_match = re.search(r"sizeInBytes=([^,)]+)", plan_text)
    return bool(size_match) and _parse_byte_size(size_match[1]) <= threshold_bytes


def _parse_byte_size(size: str) -> float:
    """Parse a Spark size string, such as `256k`, `10MB`, `1.5 GiB` or `2.1E+22 B`, into bytes."""
    number, unit_prefix = re.fullmatch(
        r"(.*\d)\s*([kmgtpe]?)i?b?", size.strip().lower()
    ).groups()
    return float(number) * 1024 ** " kmgtpe".index(unit_prefix)


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per sort or aggregation task."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, str(_DEFAULT_ROWS_PER_TASK)))


def estimate_num_partitions(spark: SparkSession, num_rows: int) -> int | None:
    """Return a partition count that bounds rows per task, at least `spark.sql.shuffle.partitions`.

    Return None if the rows fit in one task, which leaves the count to Spark. Spark itself never
    adds partitions, and coalesces them by compressed size, which is a poor proxy for sort memory.
    """
    num_tasks = math.ceil(num_rows / get_rows_per_task(spark))
    return (
        max(num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
        if num_tasks > 1
        else None
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Hash-partition `df` by `keys`, using a partition count from `estimate_num_partitions`."""
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def anti_join_history(
    history_df: DataFrame, df: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the rows of `df` whose keys are not in an ever-growing history table.

    A plain anti-join would shuffle the entire history even for a few rows. If only the keys of `df`
    are small enough to broadcast, a semi-join first filters the history without a shuffle.
    """
    if not is_broadcastable(history_df.select(keys)) and is_broadcastable(
        df.select(keys)
    ):
        history_df = history_df.join(df, keys, "left_semi")
    return df.join(history_df, keys, "left_anti")


def count_bucket_rows(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Count the rows in each of the `NUM_BUCKETS` hash buckets of `keys`."""
    return count_bucket_rows_by_key_sets(df, [keys])[0]


def count_bucket_rows_by_key_sets(
    df: DataFrame, key_sets: Sequence[Sequence[str]]
) -> list[list[int]]:
    """Compute `count_bucket_rows` for several key sets in a single scan."""
    offsets = range(0, len(key_sets) * NUM_BUCKETS, NUM_BUCKETS)
    buckets = [
        offset + hash_bucket(keys, NUM_BUCKETS)
        for offset, keys in zip(offsets, key_sets)
    ]
    counts_df = (
        df.select(F.explode(F.array(buckets)).alias("bucket")).groupBy("bucket").count()
    )
    bucket_counts = dict(counts_df.collect())
    return [
        [bucket_counts.get(offset + bucket, 0) for bucket in range(NUM_BUCKETS)]
        for offset in offsets
    ]


def assign_sequential_ids(
    df: DataFrame, keys: Sequence[str], output_col: str, first: int = 1
) -> DataFrame:
    """Assign consecutive IDs to rows with unique keys, deterministically across retries.

    Rows are numbered within hash buckets, so only the bucket counts are collected to the driver.
    """
    offsets = list(accumulate(count_bucket_rows(df, keys), initial=first))
    # Serializing the list as JSON sends it to the JVM in one call; `lit` would make one per item.
    bucket_offsets = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")
    bucket = hash_bucket(keys, NUM_BUCKETS)
    row_number = F.row_number().over(Window.partitionBy(bucket).orderBy(*keys))
    return df.withColumn(output_col, bucket_offsets[bucket] + row_number - 1)
