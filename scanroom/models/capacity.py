"""Models for staffing and OCR capacity. Both are fitted in closed form by aggregation."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanroom.functions import times
from scanroom.functions.columns import explode_rows, all_not_null
from scanroom.operators.workflow import with_form_totals
from scanroom.sources.tables import Tables
from scanroom.vocabulary import BATCH_FINISHED

_SECONDS_PER_HOUR = 3600


def fit_processing_time(tables: Tables) -> DataFrame:
    """Fit a per-scanner linear regression of processing hours on form count for finished batches.

    The coefficients are null for a scanner whose batches all have the same number of forms.
    """
    finished_batches = tables.scan_batch.where(
        (F.col("batch_status_id") == BATCH_FINISHED)
        & (F.col("batch_processed_date") >= F.col("batch_scanned"))
    )
    hours = (
        times.seconds_between("batch_scanned", "batch_processed_date")
        / _SECONDS_PER_HOUR
    )
    has_variance = F.min("n_forms") < F.max("n_forms")
    return (
        with_form_totals(finished_batches, tables.form, tables, n_forms=F.count("*"))
        .groupBy("batch_scanner_name")
        .agg(
            F.count("*").alias("n_batches"),
            F.when(has_variance, F.regr_intercept(hours, "n_forms")).alias(
                "base_hours"
            ),
            F.when(has_variance, F.regr_slope(hours, "n_forms")).alias(
                "hours_per_form"
            ),
        )
    )


def forecast_volume(
    scan_batch: DataFrame, start_date: date, days: int = 14, half_life_days: float = 21
) -> DataFrame:
    """Return `predicted` and `actual` daily batch counts per scanner, starting at `start_date`.

    Training uses only earlier batches, with weights that halve every `half_life_days` so that the
    forecast follows trends. Low-volume scanners have no clear weekly seasonality, so the forecast
    is the office-wide rate for the weekday multiplied by the scanner's share of the volume.
    """
    batches = scan_batch.where(all_not_null("batch_scanner_name", "batch_scanned"))
    daily_counts = batches.groupBy(
        "batch_scanner_name", times.to_day("batch_scanned").alias("scan_day")
    ).agg(F.count("*").alias("actual"))
    decay = 0.5 ** (1 / half_life_days)
    training = (
        daily_counts.where(F.col("scan_day") < F.lit(start_date))
        .withColumn("age", F.datediff(F.lit(start_date), "scan_day"))
        .withColumn("weighted", F.col("actual") * F.pow(decay, F.col("age")))
    )

    weekday = F.pmod(-F.col("age"), 7)
    weekday_stats = (
        training.groupBy(weekday).agg(F.sum("weighted"), F.max("age")).collect()
    )
    rates = _weekday_rates(weekday_stats, decay)
    office_total = sum(weighted_count for _, weighted_count, _ in weekday_stats)
    horizon = explode_rows(
        {
            "scan_day": start_date + timedelta(days=offset),
            "rate": rates.get(offset % 7, 0.0),
        }
        for offset in range(days)
    )
    share = F.coalesce(F.try_divide(F.sum("weighted"), F.lit(office_total)), F.lit(0.0))
    return (
        training.groupBy("batch_scanner_name")
        .agg(share.alias("share"))
        .select("*", horizon)
        .join(daily_counts, ["batch_scanner_name", "scan_day"], "left")
        .select(
            "batch_scanner_name",
            "scan_day",
            F.coalesce("actual", F.lit(0)).alias("actual"),
            (F.col("share") * F.col("rate")).alias("predicted"),
        )
    )


def _weekday_rates(
    weekday_stats: list[tuple[int, float, int]], decay: float
) -> dict[int, float]:
    """Return the weighted mean batch count per weekday, including days with no batches."""
    max_age = max((age for _, _, age in weekday_stats), default=0)
    return {
        weekday: weighted_count
        / sum(decay**age for age in range(7 - weekday, max_age + 1, 7))
        for weekday, weighted_count, _ in weekday_stats
    }
