"""Skew-tolerant window operations over each key's ordered history.

A standard window sends all rows for a key to one task, so a hot key, such as a form stuck in a
retry loop, can bottleneck the whole job. `Histories` uses that window, with its single shuffle,
only for short histories. Long histories are range-partitioned into slices that are processed in
parallel; one summary row per slice then propagates state from earlier slices to later ones. Both
strategies give the same results, so the choice affects only performance. In both, a larger input
increases the number of tasks rather than their size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanroom.functions.columns import hash_bucket
from scanroom.operators.frames import (
    NUM_BUCKETS,
    estimate_num_partitions,
    repartition_by_keys,
)
from scanroom.operators.skew import KeyCounts
from scanroom.sinks.scratch import materialize


@dataclass(frozen=True)
class Histories:
    """Rows partitioned by non-null `keys` and ordered by the non-null columns in `order`.

    Range partitioning cannot split identical rows, so long histories are deduplicated. Every row
    therefore has a `copies` column with the number of input rows it represents.
    """

    keys: Sequence[str]
    order: Sequence[str]
    short: DataFrame
    long: DataFrame | None

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Histories:
        """Split rows into short and long histories, scanning the key columns once to detect skew."""
        short_df, long_df = rows, None
        key_counts = KeyCounts(rows, keys)
        num_partitions = estimate_num_partitions(
            rows.sparkSession, key_counts.size(keys)
        )
        skewed_buckets = list(key_counts.crowded(keys, num_partitions))
        if skewed_buckets:
            is_skewed = hash_bucket(keys, NUM_BUCKETS).isin(skewed_buckets)
            short_df = rows.where(~is_skewed)
            long_df = _range_partition(
                rows.where(is_skewed),
                keys,
                order,
                key_counts.size(keys, skewed_buckets),
            )
        short_df = repartition_by_keys(short_df, keys, num_partitions).withColumn(
            "copies", F.lit(1).cast("long")
        )
        return cls(keys, order, short_df, long_df)

    def rows(self) -> DataFrame:
        """Return all rows as one DataFrame, including any added columns."""
        return (
            self.short
            if self.long is None
            else self.short.unionByName(self.long.drop("_slice"))
        )

    def apply(self, transform: Callable[[DataFrame], DataFrame]) -> Histories:
        """Apply a per-key transformation. It must keep all columns if a window operation follows."""
        long_df = None if self.long is None else transform(self.long)
        return replace(self, short=transform(self.short), long=long_df)

    def where(self, condition: Column) -> Histories:
        """Filter rows by `condition`."""
        return self.apply(lambda rows: rows.where(condition))

    def split_by(self, *columns: str) -> Histories:
        """Add `columns` to the partition keys."""
        return replace(self, keys=(*self.keys, *columns))

    def with_previous(self, output_col: str, value: Column) -> Histories:
        """Add a column with the previous non-null `value`."""
        return self._with_nearest(output_col, value, F.max_by, F.asc)

    def with_next(self, output_col: str, value: Column) -> Histories:
        """Add a column with the next non-null `value`."""
        return self._with_nearest(output_col, value, F.min_by, F.desc)

    def with_total_before(self, output_col: str, value: Column) -> Histories:
        """Add the running total of `value`, excluding the current row (0 for the first row)."""
        return self._scan(
            output_col,
            value,
            fold=lambda column, window: F.coalesce(
                F.sum(column).over(window), F.lit(0)
            ),
            summary=F.sum(value),
            combine=lambda local_total, offset: local_total + offset,
            direction=F.asc,
        )

    def _with_nearest(
        self, output_col: str, value: Column, agg_func: Callable, direction: Callable
    ) -> Histories:
        return self._scan(
            output_col,
            value,
            fold=lambda column, window: F.last(column, ignorenulls=True).over(window),
            summary=agg_func(value, F.when(value.isNotNull(), F.struct(*self.order))),
            combine=F.coalesce,
            direction=direction,
        )

    def _scan(
        self,
        output_col: str,
        value: Column,
        fold: Callable,
        summary: Column,
        combine: Callable,
        direction: Callable,
    ) -> Histories:
        """Add an exclusive prefix scan using `fold`; `summary` is the same aggregate per slice."""

        def aggregate_preceding(
            column: Column, keys: Sequence[str], order: Sequence[str]
        ) -> Column:
            window = Window.partitionBy(*keys).orderBy(*map(direction, order))
            return fold(column, window.rowsBetween(Window.unboundedPreceding, -1))

        short_df = self.short.withColumn(
            output_col, aggregate_preceding(value, self.keys, self.order)
        )
        if self.long is None:
            return replace(self, short=short_df)

        slice_keys = ["_slice", *self.keys]
        summaries_df = self.long.groupBy(slice_keys).agg(summary.alias("_summary"))
        prefixes_df = summaries_df.select(
            *slice_keys,
            aggregate_preceding(F.col("_summary"), self.keys, ["_slice"]).alias(
                "_carried"
            ),
        )
        combined_value = combine(
            aggregate_preceding(value, slice_keys, self.order), F.col("_carried")
        )
        long_df = (
            self.long.join(prefixes_df, slice_keys)
            .withColumn(output_col, combined_value)
            .drop("_carried")
        )
        return replace(self, short=short_df, long=long_df)


def _range_partition(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], num_rows: int
) -> DataFrame:
    """Deduplicate and range-partition rows into even slices, materialized to keep `_slice` stable."""
    deduplicated_df = rows.groupBy(rows.columns).agg(F.count("*").alias("copies"))
    num_partitions = estimate_num_partitions(rows.sparkSession, num_rows)
    if num_partitions:
        partitioned_df = deduplicated_df.repartitionByRange(
            num_partitions, *keys, *order
        )
    else:
        partitioned_df = deduplicated_df.repartitionByRange(*keys, *order)
    slices_df = materialize(partitioned_df.withColumn("_slice", F.spark_partition_id()))
    return (
        repartition_by_keys(slices_df, ["_slice", *keys], num_partitions)
        if num_partitions
        else slices_df
    )
