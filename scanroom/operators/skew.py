"""Join helpers that preserve parallelism when join keys are skewed.

Adaptive query execution (AQE) only splits join partitions that are large in bytes. A million
duplicates of one event compress too well to be detected, so `salted_join` uses row counts instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanroom.functions.columns import hash_bucket
from scanroom.operators.frames import (
    NUM_BUCKETS,
    count_bucket_rows_by_key_sets,
    is_broadcastable,
    repartition_by_keys,
    get_rows_per_task,
)

# Session config key for the row count above which a key is considered hot.
HOT_KEY_SETTING = "spark.scanroom.hotKeyRows"

_MIN_HOT_KEY_ROWS = 20_000


def _get_hot_key_threshold(
    spark: SparkSession, n_rows: int, partitions: int | None
) -> int:
    """Return the row count above which a key is considered hot.

    Unless configured, this is half an average shuffle partition, with a lower bound well above the
    average bucket size.
    """
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_threshold = min(_MIN_HOT_KEY_ROWS, get_rows_per_task(spark))
    default = max(n_rows // (2 * partitions), 4 * n_rows // NUM_BUCKETS, min_threshold)
    return int(spark.conf.get(HOT_KEY_SETTING, str(default)))


class KeyCounts:
    """Row counts per hash bucket for one or more key sets, computed lazily in a single scan."""

    def __init__(self, rows: DataFrame, *key_sets: Sequence[str]) -> None:
        self.rows = rows
        self._key_sets = list(map(tuple, key_sets))

    @cached_property
    def _sizes(self) -> dict[tuple[str, ...], list[int]]:
        return dict(
            zip(
                self._key_sets, count_bucket_rows_by_key_sets(self.rows, self._key_sets)
            )
        )

    def size(
        self, keys: Sequence[str], buckets: Iterable[int] = range(NUM_BUCKETS)
    ) -> int:
        """Return the total row count of the given hash buckets (all buckets by default)."""
        return sum(self._sizes[tuple(keys)][bucket] for bucket in buckets)

    def crowded(
        self, keys: Sequence[str], partitions: int | None = None
    ) -> dict[int, int]:
        """Map each skewed hash bucket to its skew factor: its size over the average, rounded up.

        The hot key threshold depends on the number of shuffle `partitions`, which defaults to the
        session setting.
        """
        bucket_sizes = self._sizes[tuple(keys)]
        n_rows = sum(bucket_sizes)
        threshold = _get_hot_key_threshold(self.rows.sparkSession, n_rows, partitions)
        return {
            bucket: math.ceil(size * NUM_BUCKETS / n_rows)
            for bucket, size in enumerate(bucket_sizes)
            if size > threshold
        }


def find_skewed_buckets(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return the skewed buckets and their skew factors for one key set. See `KeyCounts.crowded`."""
    return KeyCounts(rows, keys).crowded(keys)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | KeyCounts | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Join `rows` to a `lookup` that has few rows per key, salting any hot keys.

    Supports inner, left, semi and anti joins. The salt is derived from the input partition ID, so
    it is stable across task retries. A hot key's lookup rows are replicated once per salt value,
    which at most doubles the lookup.

    Detecting hot keys takes an extra scan of `rows`. If that is expensive, set `like` to a cheaper
    DataFrame with a similar key distribution, or to a `KeyCounts` shared with other joins. Salting
    is skipped if either side is broadcastable or no key is hot. If `partitions` is given and both
    sides are large, they are repartitioned to that many partitions for the join.
    """
    like = rows if like is None else like
    key_counts = like if isinstance(like, KeyCounts) else KeyCounts(like, keys)
    profiled_rows = key_counts.rows
    can_broadcast = is_broadcastable(profiled_rows.select(*keys)) or is_broadcastable(
        lookup
    )
    skewed_buckets = {} if can_broadcast else key_counts.crowded(keys, partitions)

    def join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if partitions and not can_broadcast:
            left = repartition_by_keys(left, on, partitions)
            right = repartition_by_keys(right, on, partitions)
        return left.join(right, on, how)

    if not skewed_buckets:
        return join(rows, lookup, list(keys))
    # Ints and longs hash differently, so cast the keys to the same types on both sides.
    bucket = hash_bucket(
        [F.col(key).cast(profiled_rows.schema[key].dataType) for key in keys],
        NUM_BUCKETS,
    )
    n_salts_by_bucket = F.map_from_arrays(
        F.lit(list(skewed_buckets)), F.lit(list(skewed_buckets.values()))
    )
    n_salts = F.coalesce(F.try_element_at(n_salts_by_bucket, bucket), F.lit(1))
    salted_rows = rows.withColumn("_share", F.spark_partition_id() % n_salts)
    replicated_lookup = lookup.withColumn(
        "_share", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return join(salted_rows, replicated_lookup, [*keys, "_share"]).drop("_share")


def enable_skew_join(aggregated: DataFrame) -> DataFrame:
    """Enable AQE skew join handling for a DataFrame that was just aggregated by the join key.

    AQE only splits skewed partitions if both sides come directly from the join's own shuffle, which
    this side would skip without the rebalance hint. This is cheaper than salting when the other
    side has no duplicate rows and is expensive to count.
    """
    return aggregated.hint("rebalance")
