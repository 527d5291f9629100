"""Queries on the manual review process, from candidate selection to outcomes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from scanroom.operators import review
from scanroom.plans.review import merge_ledger, publish_feed, queue_items
from scanroom.queries.defaults import AS_OF, create_isolated_run
from scanroom.sources.tables import read_tables


def select_review_candidates(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the forms that need manual review, each with its reason and feed line.

    A form qualifies if it is awaiting sorting, or if it is unfinished and either held, without a
    valid status or without a company.
    """
    return publish_feed(create_isolated_run(spark, data_dir, as_of))


def parse_review_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each non-empty feed line into its four fields.

    The review queue uses the same parsing, so this helps debug unexpected work folder names.
    """
    return review.parse_feed(read_tables(spark, data_dir).review_feed_line)


def review_feed_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find forms that reappear in the feed with a different company or document type.

    The queue keeps only the first line per form, so later corrections would otherwise be missed.
    """
    return review.find_feed_conflicts(read_tables(spark, data_dir).review_feed_line)


def review_feed_gaps(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find forms awaiting sorting that appear in neither the feed nor the ledger.

    Unless queued manually, they will be sorted without review.
    """
    return review.find_feed_gaps(read_tables(spark, data_dir), as_of)


def review_queue_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue the feed's forms that are not in the ledger and return them with image counts.

    The hourly feed repeats a form until it is resolved, so the ledger deduplicates it to ensure a
    single review.
    """
    return queue_items(create_isolated_run(spark, data_dir))


def review_image_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the image copies for the feed's unseen forms.

    Reviewers use copies in a work folder so that the image store is never modified.
    """
    tables = read_tables(spark, data_dir)
    new_items = review.find_new_items(
        tables.review_feed_line, review.get_seen_pairs(tables.file_listing)
    )
    return review.plan_image_copies(new_items, tables.file_listing).drop(
        *review.BARCODE_KEY
    )


def review_ledger_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's forms into the ledger and return it with new entries flagged.

    The queue skips these forms afterwards. The merge is idempotent.
    """
    return merge_ledger(create_isolated_run(spark, data_dir))


def review_missing_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages that are missing or incomplete in pending reviews.

    Failed copies are never retried, so a form could pass review with pages missing.
    """
    return review.find_missing_copies(read_tables(spark, data_dir).file_listing)


def review_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pending reviews and the breach rate per document type.

    This shows which types are worth reviewing and where the backlog is growing.
    """
    return review.summarize_outcomes(read_tables(spark, data_dir).file_listing)
