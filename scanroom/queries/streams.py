"""Streaming queries, each run from the beginning over all the data in the extract."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from scanroom.queries.defaults import AS_OF, create_isolated_run
from scanroom.sources.tables import stream_tables
from scanroom.streaming import files, forms, review


def stream_document_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route of every document in the batches whose scanned marker has arrived.

    Each batch is routed exactly once, in the micro-batch that contains its marker.
    """
    routes = files.document_routes(
        create_isolated_run(spark, data_dir), stream_tables(spark, data_dir)
    )
    return routes.drop("kind")


def stream_review_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review queue, deduplicated by form.

    Only the feed lines that are new since the last call are read.
    """
    queue = review.review_queue(
        create_isolated_run(spark, data_dir), stream_tables(spark, data_dir)
    )
    return queue.select("batch_barcode", "form_barcode", "seq", "item_name")


def stream_hung_batches(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return every occurrence of a page index waiting for more than two hours.

    Unlike the scheduled check, this also detects waits that ended between two checks. Each
    occurrence raises one alert.
    """
    return files.hung_batches(
        create_isolated_run(spark, data_dir, as_of), stream_tables(spark, data_dir)
    )


def stream_area_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current number of entries and batch folders in each working area.

    This provides the metrics for the backlog and queue alerts without listing the file system.
    """
    return files.area_depths(
        create_isolated_run(spark, data_dir), stream_tables(spark, data_dir)
    )


def stream_daily_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the identification and storage reports for every closed day.

    Unlike a printed report, a day's counts are updated when late events arrive.
    """
    return forms.daily_counts(
        create_isolated_run(spark, data_dir, as_of), stream_tables(spark, data_dir)
    )


def stream_qa_outcomes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return every QA request older than one day, with the outcome received within that day.

    Requests with no outcome are the checks that missed their deadline.
    """
    return forms.qa_matches(
        create_isolated_run(spark, data_dir, as_of), stream_tables(spark, data_dir)
    )


def stream_form_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest workflow step for each form.

    Use this to look up a form's current state without scanning all events.
    """
    return forms.form_states(
        create_isolated_run(spark, data_dir), stream_tables(spark, data_dir)
    )
