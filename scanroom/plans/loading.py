"""The loader job, which ingests settled batch folders into the workflow tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanroom.errors import SettingsError
from scanroom.operators import loading
from scanroom.operators.frames import anti_join_history, union_all
from scanroom.operators.loading import LOADED_TABLES, QUIET_TIME
from scanroom.operators.skew import salted_join
from scanroom.operators.subtrees import filter_areas
from scanroom.operators.workflow import conform_to_schema
from scanroom.plans.run import Run
from scanroom.session import parallel_map, run_concurrently
from scanroom.sinks.output import Draft
from scanroom.sinks.scratch import Materializer, scratch_tables
from scanroom.sources.metadata import parse_metadata
from scanroom.sources.tables import Tables
from scanroom.vocabulary import DATA

JOB = "loader"

_LEDGER = "loaded_batches"


def load_batches(
    run: Run, first_id: int | None = None, quiet_time: timedelta = QUIET_TIME
) -> DataFrame:
    """Load the settled batches that have no marker file and return the outcome of each.

    The five `LOADED_TABLES` are published atomically and in full: the run's input rows, previously
    loaded rows not yet in the input, and the new rows. A batch that already has a pending row has
    that row updated. IDs continue from the highest ever seen and are at least `first_id`, which is
    required only if the run has no workflow tables. `markers` lists the marker files to create and
    `backup_copies` the files to copy.

    A batch is identified by its name and its oldest entry, so it is loaded only once, while a
    rescan is loaded as a new batch. A failed batch is retried once its failure marker is removed.
    """
    with run.job(JOB) as draft:
        outcomes = load_into(run, draft, run.tables.file_listing, first_id, quiet_time)
    return outcomes.drop("first_change")


def load_into(
    run: Run,
    draft: Draft,
    listing: DataFrame,
    first_id: int | None = None,
    quiet_time: timedelta = QUIET_TIME,
) -> DataFrame:
    """Load batches from `listing` into any job's `draft`. See `load_batches` for details."""
    tables = _get_workflow_tables(run, first_id)
    with scratch_tables(run.spark) as materialize:
        max_ids, (outcomes, batch_documents) = run_concurrently(
            run.spark,
            lambda: loading.get_max_ids(tables),
            lambda: _classify_ready_batches(
                run, draft, listing, quiet_time, materialize
            ),
        )
        # The input owns IDs up to its high-water mark and may purge them, so never carry them over.
        previous_ids = draft.notes.get("known_ids", max_ids)
        known_ids = {key: max(max_ids[key], previous_ids[key]) for key in max_ids}
        last_ids = draft.notes.get("last_ids", known_ids)
        first_ids = {
            key: max(known_ids[key] + 1, last_ids[key] + 1, first_id or 0)
            for key in known_ids
        }

        def build_scan_batch() -> DataFrame:
            if _LEDGER not in draft:
                return tables.scan_batch
            return loading.upsert_loaded_batches(
                tables.scan_batch, draft.read(_LEDGER), known_ids["batch_id"]
            )

        metadata = materialize(_read_metadata(run, outcomes))
        batches_with_ids = loading.assign_batch_ids(
            outcomes, build_scan_batch(), first_ids["batch_id"]
        )
        batches = draft.append(
            _LEDGER, loading.with_scan_details(batches_with_ids, metadata)
        )
        documents = materialize(
            loading.assign_document_numbers(batch_documents, batches, metadata)
        )
        documents = materialize(loading.with_envelopes(documents))
        # Every loaded batch has a document, so the document count bounds the number of IDs used.
        n_documents = documents.count()
        draft.notes["known_ids"] = known_ids
        draft.notes["last_ids"] = {
            key: start_id + n_documents - 1 for key, start_id in first_ids.items()
        }

        new_rows = {
            **loading.build_table_rows(documents, first_ids, run.as_of),
            "markers": run.stamped(loading.plan_markers(outcomes)),
            "backup_copies": run.stamped(loading.plan_backups(listing, batches)),
        }

        def write_table(name: str) -> None:
            if name == "scan_batch":
                draft.write(name, build_scan_batch())
            elif name in LOADED_TABLES:
                _append_rows(
                    draft, tables, name, new_rows[name], known_ids[LOADED_TABLES[name]]
                )
            else:
                draft.append(name, new_rows[name])

        parallel_map(run.spark, write_table, ["scan_batch", *new_rows])
    return outcomes


def _create_empty_table(run: Run, name: str) -> DataFrame:
    return conform_to_schema(name, run.spark.range(0))


def _get_workflow_tables(run: Run, first_id: int | None) -> Tables:
    if any(parallel_map(run.spark, run.tables.__contains__, LOADED_TABLES)):
        return run.tables
    if first_id is None:
        raise SettingsError("without the workflow tables, the loader needs a first id")
    return Tables(run.spark, lambda name: _create_empty_table(run, name))


def _classify_ready_batches(
    run: Run,
    draft: Draft,
    listing: DataFrame,
    quiet_time: timedelta,
    materialize: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Write the `outcomes` of batches ready to load and return them with the batch documents."""
    pending = loading.find_settled_batches(listing, run.as_of, quiet_time).where(
        ~F.col("is_marked")
    )
    if _LEDGER in draft:
        pending = anti_join_history(
            draft.read(_LEDGER), pending, ["batch_name", "first_change"]
        )
    pending = materialize(pending)
    documents = materialize(loading.get_batch_documents(listing, pending))
    return (
        draft.write("outcomes", loading.classify_batches(pending, documents, listing)),
        documents,
    )


def _read_metadata(run: Run, batches: DataFrame) -> DataFrame:
    """Parse the metadata files of the given batches. The `batch_metadata` table is optional."""
    name = "batch_metadata"
    files = filter_areas(
        run.tables[name] if name in run.tables else _create_empty_table(run, name), DATA
    )
    return parse_metadata(
        salted_join(files, batches, ["batch_name"], "left_semi")
    ).drop("xml_text")


def _append_rows(
    draft: Draft, tables: Tables, name: str, new_rows: DataFrame, max_known_id: int
) -> None:
    """Write a table with `new_rows` appended, reusing its existing files if a job published it."""
    dfs = [tables[name].limit(0), new_rows]
    if name in draft:
        dfs.append(draft.read(name).where(F.col(LOADED_TABLES[name]) > max_known_id))
    if draft.take_over(name, tables.publisher(name)):
        draft.append(name, union_all(dfs))
    else:
        draft.write(name, union_all([tables[name], *dfs]))
