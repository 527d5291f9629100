"""Model queries. The classifiers and the forecast hold out the latest weeks for evaluation."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from scanroom.models import capacity
from scanroom.plans import scoring
from scanroom.queries.defaults import create_isolated_run
from scanroom.sources.tables import read_tables

# Default training data cutoff for each model.
REJECTION_CUTOFF = datetime(2024, 1, 22)
BREACH_CUTOFF = datetime(2024, 2, 1)
FORECAST_START = date(2024, 1, 29)


def form_rejection_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = REJECTION_CUTOFF
) -> DataFrame:
    """Score the rejection risk of each recently scanned form.

    QA can't check every form, so it can prioritize by score. The trained model is saved.
    """
    return scoring.score_rejections(create_isolated_run(spark, data_dir), cutoff)


def review_breach_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = BREACH_CUTOFF
) -> DataFrame:
    """Score the breach risk of each pending or recent review item.

    Prioritizing the queue by score finds breaches sooner. The trained model is saved.
    """
    return scoring.score_breaches(create_isolated_run(spark, data_dir), cutoff)


def scan_volume_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_START
) -> DataFrame:
    """Return forecast and actual daily batch counts per scanner over a two-week horizon.

    Used to plan shifts and OCR capacity. Actual counts are included to evaluate the forecast.
    """
    return capacity.forecast_volume(read_tables(spark, data_dir).scan_batch, first_day)


def processing_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit batch processing time per scanner as fixed hours (intercept) and hours per form (slope).

    The linear fit estimates a batch's completion time from its size.
    """
    return capacity.fit_processing_time(read_tables(spark, data_dir))
