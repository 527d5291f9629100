"""Retention purge of the workflow tables, and pre-purge impact analysis."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from scanroom.operators import image_sharing, purge
from scanroom.plans.purge import (
    backfill_purges,
    build_post_purge_run,
    run_purge,
    start_purge,
)
from scanroom.queries.defaults import AS_OF, create_isolated_run
from scanroom.sinks.scratch import materialize
from scanroom.sources.tables import Tables, read_tables


def _get_purgeable_batches(tables: Tables, as_of: datetime) -> DataFrame:
    return materialize(
        purge.filter_purgeable_batches(purge.count_open_forms(tables, as_of))
    )


def _plan_deletions(tables: Tables, as_of: datetime) -> purge.Deletions:
    batches = _get_purgeable_batches(tables, as_of)
    return purge.Deletions(
        batches, materialize(purge.get_documents_in_batches(tables, batches))
    )


def retention_purge(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Purge batches finished 30 days ago and count the rows deleted and retained per table.

    Scanned mail has a limited retention period. A batch with an open form is retained in full. The
    purged tables are published together.
    """
    return run_purge(create_isolated_run(spark, data_dir, as_of))


def purge_catch_up_with_restart(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Backfill three nightly purges, simulating an interruption partway through the second.

    This demonstrates recovery from an outage without manual repair. Returns row counts per night
    and table.
    """
    run = create_isolated_run(spark, data_dir, as_of)
    backfill_purges(replace(run, as_of=as_of - timedelta(days=2)), nights=1)
    start_purge(
        build_post_purge_run(run, as_of - timedelta(days=1)),
        ["scan_batch", "envelope", "form"],
    )
    return backfill_purges(run, nights=3)


def purge_eligibility(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the batches due for purging and whether each is blocked by an open form.

    Blocked batches remain past their retention period until those forms are closed.
    """
    return purge.evaluate_eligibility(read_tables(spark, data_dir), as_of)


def purge_key_expansion(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List the envelopes, forms, letters and images that would be deleted with each batch.

    This is a dry run. The list can be approved before the purge, or used to delete the same rows
    from the live database.
    """
    tables = read_tables(spark, data_dir)
    return purge.get_batch_contents(tables, _get_purgeable_batches(tables, as_of))


def purge_linked_records(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the images, notes, issues, attachments and locks that the purge would retain.

    Each source has its own deletion rule. Use this to inspect them without running the purge.
    """
    tables = read_tables(spark, data_dir)
    return purge.survivors(tables, "linked_record", _plan_deletions(tables, as_of))


def purge_dangling_references(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find rows that would reference a deleted image after the purge.

    These are expected, because the purge deletes an image even if another form shares it.
    """
    tables = read_tables(spark, data_dir)
    return purge.find_dangling_references(tables, _plan_deletions(tables, as_of))


def purge_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Forecast the volume due for purging each day, and how much of it is blocked.

    Use this to size upcoming purges. Anything overdue is counted under the `as_of` date.
    """
    return purge.forecast_purges(read_tables(spark, data_dir), as_of)


def shared_image_batch_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of batches linked by shared images.

    Deleting a whole component at once leaves no dangling image references.
    """
    return image_sharing.group_batches_by_shared_images(read_tables(spark, data_dir))


def safe_purge_closure(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Identify purgeable batches that must be held because a retained batch uses their images.

    A held batch can depend on other batches in turn, so holds propagate transitively.
    """
    tables = read_tables(spark, data_dir)
    return image_sharing.held_batches(tables, _get_purgeable_batches(tables, as_of))


def purge_stranded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orphaned rows in each table that no purge will delete.

    Their link to a batch is broken or missing, so they remain past the retention period.
    """
    return purge.find_unpurgeable_rows(read_tables(spark, data_dir))
