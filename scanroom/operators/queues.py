"""Measure the depth of the two OCR queues and select the one that receives the next batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanroom.functions import paths
from scanroom.functions.columns import explode_rows
from scanroom.operators.subtrees import filter_areas
from scanroom.vocabulary import FIRST_QUEUE, OCR_QUEUES, SECOND_QUEUE

# OCR is overloaded when every queue holds more batches than this.
QUEUE_LIMIT = 25


def get_queue_depths(listing: DataFrame) -> DataFrame:
    """Return exactly one row with the number of batch-named entries anywhere in each queue."""
    return (
        filter_areas(listing, *OCR_QUEUES)
        .where(paths.is_batch_named())
        .agg(
            F.count_if(F.col("area") == FIRST_QUEUE).alias("first_depth"),
            F.count_if(F.col("area") == SECOND_QUEUE).alias("second_depth"),
        )
    )


def shallower_queue() -> Column:
    """Select the less loaded queue from `get_queue_depths` output. Ties go to the second queue."""
    return F.when(F.col("first_depth") < F.col("second_depth"), FIRST_QUEUE).otherwise(
        SECOND_QUEUE
    )


def min_queue_depth() -> Column:
    """Return the minimum queue depth from `get_queue_depths` output."""
    return F.least("first_depth", "second_depth")


def get_queue_choice(listing: DataFrame, limit: int = QUEUE_LIMIT) -> DataFrame:
    """Return one row per queue: its `depth`, whether it is `chosen` and if OCR is `overloaded`."""
    return unpivot_queue_depths(get_queue_depths(listing), limit)


def unpivot_queue_depths(
    queue_depths: DataFrame, limit: int = QUEUE_LIMIT
) -> DataFrame:
    """Unpivot `get_queue_depths` output into the per-queue rows of `get_queue_choice`."""
    depth_columns = {
        FIRST_QUEUE: F.col("first_depth"),
        SECOND_QUEUE: F.col("second_depth"),
    }
    chosen_queue = shallower_queue()
    is_overloaded = min_queue_depth() > limit
    return queue_depths.select(
        explode_rows(
            {
                "queue": queue,
                "depth": depth,
                "chosen": chosen_queue == queue,
                "overloaded": is_overloaded,
            }
            for queue, depth in depth_columns.items()
        )
    )
