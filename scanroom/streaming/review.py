"""Streaming job that enqueues forms for review as feed lines arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from scanroom.plans.review import QUEUE_JOB, enqueue
from scanroom.plans.run import Run
from scanroom.sources.tables import Tables
from scanroom.streaming.increments import consume_stream


def review_queue(run: Run, streams: Tables) -> DataFrame:
    """Enqueue each form once, using its first feed line, and return the full queue.

    A form can reappear at any time, so the deduplication ledger is a table that never expires.
    The ledger is shared with the scheduled job, so either job can take over from the other.
    """
    return consume_stream(
        run, QUEUE_JOB, streams.review_feed_line, partial(enqueue, run)
    ).read("items")
