"""Jobs that populate the review queue. Image copies are planned but never executed here."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanroom.operators import review
from scanroom.operators.review import BARCODE_KEY
from scanroom.plans.run import Run
from scanroom.session import run_concurrently
from scanroom.sinks.output import Draft

QUEUE_JOB = "review-queue"


def publish_feed(run: Run) -> DataFrame:
    """Select the forms that need review and publish them as `candidates` and as feed lines."""
    with run.job("review-feed") as draft:
        candidates = draft.write(
            "candidates", review.select_candidates(run.tables, run.as_of)
        )
        feed_lines = candidates.where(F.col("line_text").isNotNull())
        draft.write(
            "review_feed_line",
            feed_lines.select(F.col("form_id").alias("seq"), "line_text"),
        )
    return candidates


def enqueue(run: Run, feed: DataFrame, draft: Draft) -> DataFrame:
    """Append the feed's unseen forms to `items`, `image_copies` and `ledger`, and return them.

    Forms are deduplicated against both the listing's ledger area and the `ledger` table, which is
    seeded from that area.
    """
    listing = run.tables.file_listing
    has_ledger = "ledger" in draft.base
    seen_pairs = review.get_seen_pairs(listing)
    if has_ledger:
        seen_pairs = seen_pairs.unionByName(draft.base.read("ledger"))
    new_items = draft.append(
        "items", run.stamped(review.find_new_items(feed, seen_pairs))
    ).drop("run_at")
    ledger_pairs = new_items.select(BARCODE_KEY)
    if not has_ledger:
        ledger_pairs = review.get_ledger_pairs(listing).unionByName(ledger_pairs)
    image_copies, _ = run_concurrently(
        run.spark,
        lambda: draft.append(
            "image_copies", run.stamped(review.plan_image_copies(new_items, listing))
        ),
        lambda: draft.append("ledger", ledger_pairs),
    )
    return review.with_image_counts(new_items, image_copies)


def queue_items(run: Run) -> DataFrame:
    """Enqueue the feed's unseen forms and return them.

    Items and ledger are published atomically, so no form is marked as seen without being queued.
    """
    with run.job(QUEUE_JOB) as draft:
        new_items = enqueue(run, run.tables.review_feed_line, draft)
    return new_items


def merge_ledger(run: Run) -> DataFrame:
    """Mark the feed's forms as seen without queueing them, e.g. if they were reviewed elsewhere.

    Returns the full ledger, with inserted barcode pairs flagged by `is_new`.
    """
    with run.job(QUEUE_JOB) as draft:
        if "ledger" not in draft.base:
            draft.append("ledger", review.get_ledger_pairs(run.tables.file_listing))
        existing = draft.read("ledger")
        inserted = draft.append(
            "ledger", review.find_unseen_pairs(run.tables.review_feed_line, existing)
        )
    return existing.withColumn("is_new", F.lit(False)).unionByName(
        inserted.withColumn("is_new", F.lit(True))
    )
