"""Queries for routing scanned batches through or around OCR and loading the workflow tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from scanroom.operators import loading, page_index, queues, routing
from scanroom.plans.ingest import ingest_metadata
from scanroom.plans.intake import run_cycle
from scanroom.plans.loading import load_batches
from scanroom.plans.routing import check_collisions, route_batches
from scanroom.queries.defaults import AS_OF, create_isolated_run
from scanroom.sources.tables import read_tables

_BOTH_BYPASSES = routing.RoutingPolicy(allow_batch_bypass=True)


def parse_page_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each document's page count from the page indexes of pending batches.

    Routing and loading both use these counts. Lines that don't consist of a folder and a plain
    number are ignored.
    """
    return page_index.page_counts(read_tables(spark, data_dir).file_listing)


def ocr_queue_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the depth of both OCR queues, the queue to use next, and whether OCR is overloaded.

    Sending each run to the shorter queue balances the load across both OCR servers.
    """
    return queues.get_queue_choice(read_tables(spark, data_dir).file_listing)


def batch_page_bypass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ready batches, flagging those with a document over the OCR page limit.

    One such document would block a whole queue, so its batch can be sent directly to the loader.
    """
    listing = read_tables(spark, data_dir).file_listing
    batches = routing.find_ready_batches(listing).drop("marked_at")
    return routing.with_page_bypass(batches, listing, _BOTH_BYPASSES)


def document_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending document's route and the reason for it, with batch bypass enabled.

    Envelopes and letters have no text to extract, and oversized images stall OCR.
    """
    listing = read_tables(spark, data_dir).file_listing
    return routing.route_documents(
        listing, routing.find_ready_batches(listing), _BOTH_BYPASSES
    )


def batch_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each ready batch still needs OCR after documents are diverted.

    A folder with no visible entries left is dropped rather than sent through OCR empty.
    """
    listing = read_tables(spark, data_dir).file_listing
    dispositions = routing.with_disposition(
        routing.find_ready_batches(listing), listing
    )
    return dispositions.select("batch_path", "n_diverted", "n_left", "disposition")


def pre_ocr_backup_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the copies that back up each ready batch before routing splits it.

    If OCR corrupts a batch, it can be resubmitted from this backup without being rescanned.
    """
    listing = read_tables(spark, data_dir).file_listing
    return routing.plan_backups(listing, routing.find_ready_batches(listing))


def route_scanned_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the destination of every entry in every ready batch under the default policy.

    Routing is the first processing step for a scanned batch. The job publishes this plan along
    with the backups that must be made first.
    """
    return route_batches(create_isolated_run(spark, data_dir))


def routing_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the paths where routing or backing up the ready batches would overwrite a file.

    A rescan reuses its batch's name, so an unchecked move or copy would silently overwrite a scan.
    """
    return check_collisions(create_isolated_run(spark, data_dir))


def routing_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents that would go to OCR under each of the sixteen routing policies.

    When OCR is overloaded, this shows which policy flag would reduce the load most.
    """
    return routing.compare_policies(read_tables(spark, data_dir).file_listing)


def settled_batches(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the batches whose index and image folders have both been unmodified for 100 seconds.

    Loading any sooner could pick up a batch that is still being written.
    """
    settled = loading.find_settled_batches(
        read_tables(spark, data_dir).file_listing, as_of
    )
    return settled.select("batch_name", "last_change", "n_files", "n_bytes")


def parse_batch_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the scanner, person, and each form's barcode and company from every batch's XML file.

    The loader populates its rows from these values. Unparseable files are quarantined with their
    raw text.
    """
    return ingest_metadata(create_isolated_run(spark, data_dir))


def load_scanned_batches(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Load the settled batches and return each one's status: processed, failed or waiting.

    Loading makes a form available to the clerks. The job publishes the updated tables, the markers
    and the backups atomically.
    """
    return load_batches(create_isolated_run(spark, data_dir, as_of))


def intake_cycle_run(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Retry, load, route and clear down batches, and return the files added, removed or resized.

    Each of the four jobs passes its updated listing to the next, so none acts on stale state. A
    batch that would overwrite a file is held back and raises an alert.
    """
    return run_cycle(create_isolated_run(spark, data_dir, as_of))
