"""Approximate statistics using fixed-size sketches, which scale to groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanroom.functions import paths, times
from scanroom.functions.columns import explode_rows, all_not_null
from scanroom.operators.form_flow import get_first_event_times
from scanroom.operators.routing import STANDARD_ROUTING, document_kind
from scanroom.operators.subtrees import files
from scanroom.operators.workflow import select_form_events, with_batch
from scanroom.sources.tables import Tables
from scanroom.vocabulary import FORM_IDENTIFIED, PRE_OCR, PRE_OCR_BACKUP, SCAN_SUFFIX

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_distinct_forms(form_event: DataFrame) -> DataFrame:
    """Count events and estimate distinct forms per event type by day, by month and overall.

    Events are scanned once. Monthly and overall estimates are rolled up from the daily sketches.
    """
    daily_sketches = (
        select_form_events(form_event)
        .where(all_not_null("form_id", "type_id", "occurred"))
        .groupBy(F.col("event_day").alias("day"), "type_id")
        .agg(
            F.count("*").alias("n_events"),
            F.hll_sketch_agg("form_id", DISTINCT_SKETCH_BITS).alias("forms"),
        )
    )
    periods = explode_rows(
        [
            {"grain": "day", "period_start": F.col("day")},
            {"grain": "month", "period_start": F.trunc("day", "month")},
            {"grain": "all", "period_start": F.lit(None).cast("date")},
        ]
    )
    return (
        daily_sketches.select("*", periods)
        .groupBy("grain", "period_start", "type_id")
        .agg(
            F.sum("n_events").alias("n_events"),
            F.hll_sketch_estimate(F.hll_union_agg("forms")).alias("approx_forms"),
        )
    )


def _approx_quantiles(column: str) -> list[Column]:
    estimates = F.percentile_approx(column, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(QUANTILES)]


def identification_wait_quantiles(tables: Tables) -> DataFrame:
    """Estimate per-scanner quantiles of seconds from scanning to a form's first identification."""
    identification_times = get_first_event_times(
        tables.form_event, identified=FORM_IDENTIFIED
    )
    return (
        with_batch(tables.form, tables)
        .join(identification_times, "form_id")
        .withColumn("wait", times.seconds_between("batch_scanned", "identified"))
        .where(F.col("wait") >= 0)
        .groupBy("batch_scanner_name")
        .agg(F.count("*").alias("n_forms"), *_approx_quantiles("wait"))
    )


def image_size_quantiles(
    listing: DataFrame, max_bytes: int = STANDARD_ROUTING.max_image_bytes
) -> DataFrame:
    """Estimate image size quantiles and count images over `max_bytes`, per document kind."""
    folder = paths.parent_folder_name("")
    return (
        files(listing, PRE_OCR, PRE_OCR_BACKUP, suffix=SCAN_SUFFIX)
        .where(folder.contains("_"))
        .groupBy(document_kind(folder).alias("kind"))
        .agg(
            F.count("*").alias("n_images"),
            F.count_if(F.col("size_bytes") > max_bytes).alias("n_over_limit"),
            *_approx_quantiles("size_bytes"),
        )
    )
