"""Tests that streaming results are independent of micro-batching, arrival order and restarts."""

import os
import time
from dataclasses import replace
from datetime import timedelta
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from scanroom.errors import SchemaError
from scanroom.plans.run import Run
from scanroom.queries.catalog import load_sql
from scanroom.sinks.output import Draft
from scanroom.sources.tables import read_tables, stream_tables
from scanroom.streaming import files, forms, review
from tests.support.awkward import generate_edge_case_tables
from tests.support.duck import query_duckdb, assert_same_rows
from tests.support.rows import (
    NOW,
    ago,
    collect_alerts,
    append_table_file,
    listing_rows,
    event_row,
    collect_published,
    collect_sorted,
)

STREAMS = {
    "stream_document_routes": files.document_routes,
    "stream_area_depths": files.area_depths,
    "stream_hung_batches": files.hung_batches,
    "stream_daily_counts": forms.daily_counts,
    "stream_form_state": forms.form_states,
    "stream_qa_outcomes": forms.qa_matches,
    "stream_review_items": review.review_queue,
}


def make_micro_batches(n_batches):
    """Split edge-case rows into micro-batches, shuffling events but keeping feed lines in order."""
    rows_by_table = generate_edge_case_tables(seed=1)
    stream_rows = {
        name: rows_by_table[name]
        for name in ("form_event", "batch_event", "file_event")
    }
    for events in stream_rows.values():
        Random(0).shuffle(events)
    stream_rows["review_feed_line"] = sorted(rows_by_table["review_feed_line"])
    for i in range(n_batches):
        yield {
            name: rows[len(rows) * i // n_batches : len(rows) * (i + 1) // n_batches]
            for name, rows in stream_rows.items()
        }


def stop_before(publish):
    def failing_publish(draft):
        raise OSError("stopped before publishing")

    return failing_publish


def stop_after(publish):
    def publish_then_fail(draft):
        publish(draft)
        raise OSError("stopped before the checkpoint was written")

    return publish_then_fail


@pytest.mark.parametrize("name", STREAMS)
def test_stream_handles_late_data_and_recovers_from_failures(
    name, spark, awkward_extract, tmp_path, monkeypatch
):
    job = Run(read_tables(spark, awkward_extract), str(tmp_path / "out"), NOW)

    def run_stream():
        return STREAMS[name](job, stream_tables(spark, str(tmp_path / "in")))

    for micro_batch, inject_failure in zip(
        make_micro_batches(3), [stop_after, stop_before, stop_after]
    ):
        for table, rows in micro_batch.items():
            append_table_file(tmp_path / "in", table, rows)
        with monkeypatch.context() as patch:
            patch.setattr(Draft, "publish", inject_failure(Draft.publish))
            with pytest.raises(StreamingQueryException, match="stopped"):
                run_stream()
        result = run_stream()

    expected = query_duckdb(awkward_extract, load_sql(name))
    assert_same_rows(result.select(expected.column_names).toArrow(), expected)


@pytest.fixture
def streams(spark, tmp_path):
    """Provide a helper that appends rows to an input table and returns the streaming sources."""

    def append_and_stream(table, *rows):
        append_table_file(tmp_path / "in", table, rows)
        return stream_tables(spark, str(tmp_path / "in"), files_per_increment=1)

    return append_and_stream


def test_hung_page_index_alerts_once_without_new_events(run, streams):
    page_index = ("Batches_DATA", "B/docinfo.txt")
    sources = streams("file_event", (*page_index, "created", ago(minutes=121)))
    assert collect_sorted(files.hung_batches(run(as_of=ago(minutes=1)), sources)) == []
    for _ in range(2):
        assert collect_sorted(files.hung_batches(run(), sources), "batch_folder") == [
            "B"
        ]
    assert collect_alerts(run()) == [("hung_batch", 1)]

    sources_with_removal = streams(
        "file_event", (*page_index, "removed", ago(minutes=100))
    )
    assert collect_sorted(files.hung_batches(run(), sources_with_removal)) == []


def test_batch_routes_are_finalized_once_marker_appears_in_listing(run, streams):
    area = "Batches_PRE_OCR"
    marker = "B/batch.scanned"
    sources = streams("file_event", (area, marker, "created", NOW))

    def run_routing(*listed_paths):
        routes = files.document_routes(
            run(file_listing=listing_rows(area, *listed_paths)), sources
        )
        return collect_sorted(routes, "document_path"), collect_published(
            run(), "live-routes", "pending"
        )

    assert run_routing() == ([], ["B"])
    assert run_routing("B/1_FORM/") == (["B/1_FORM"], ["B"])
    assert run_routing("B/1_FORM/", "B/2_FORM/", marker) == (
        ["B/1_FORM", "B/2_FORM"],
        [],
    )
    streams("file_event", (area, marker, "created", NOW))
    assert run_routing("B/1_FORM/", "B/2_FORM/", "B/3_FORM/", marker) == (
        ["B/1_FORM", "B/2_FORM"],
        [],
    )


def test_late_event_updates_only_adjacent_qa_matches(run, streams):
    streams("form_event", event_row(1, 4, ago(days=9)), event_row(1, 8, ago(days=4)))
    streams("form_event", event_row(1, 4, ago(days=7)), event_row(1, 19, ago(days=6)))
    streams("form_event", event_row(1, 1, NOW))
    streams("form_event", event_row(1, 4, ago(days=5)))
    matches = forms.qa_matches(
        run(), streams("form_event", event_row(1, 5, ago(days=8)))
    )
    assert collect_sorted(matches, "sent_to_qa", "outcome_type") == [
        (ago(days=9), 5),
        (ago(days=7), 19),
        (ago(days=5), 8),
    ]


def test_emptied_area_is_reported_with_zero_depth(run, streams):
    streams("file_event", ("A", "ENW_1", "created", ago(hours=2)))
    streams("file_event", ("A", "ENW_1", "removed", ago(hours=1)))
    depths = files.area_depths(
        run(), streams("file_event", ("B", "x/NI_1", "created", NOW))
    )
    assert collect_sorted(depths) == [("A", 0, 0), ("B", 0, 1)]


def test_stream_starts_with_empty_source_directory(spark, run, streams, tmp_path):
    (tmp_path / "in" / "form_event.parquet").mkdir(parents=True)
    assert (
        collect_sorted(
            forms.form_states(run(), stream_tables(spark, str(tmp_path / "in")))
        )
        == []
    )
    states = forms.form_states(run(), streams("form_event", event_row(1, 3, NOW)))
    assert collect_sorted(states) == [(1, NOW, 3, 1, 1)]


def test_stream_reads_new_file_with_old_mtime(run, streams, tmp_path):
    forms.form_states(run(), streams("form_event", event_row(1, 3, NOW)))
    sources = streams("form_event", event_row(2, 3, NOW))
    last_year = time.time() - timedelta(days=365).total_seconds()
    os.utime(
        tmp_path / "in" / "form_event.parquet" / "part-1.parquet",
        (last_year, last_year),
    )
    assert collect_sorted(forms.form_states(run(), sources), "form_id") == [1, 2]


def test_stream_raises_schema_error_on_missing_column(spark, tables, run, tmp_path):
    events = tables(form_event=[event_row(1, 3, NOW)]).form_event
    events.drop("form_event_occurred").write.parquet(
        str(tmp_path / "in" / "form_event.parquet")
    )
    with pytest.raises(SchemaError, match="form_event_occurred"):
        forms.form_states(run(), stream_tables(spark, str(tmp_path / "in")))


def test_stream_rejects_output_from_different_checkpoint(run, streams):
    original_job = run()
    forms.form_states(original_job, streams("form_event", event_row(1, 3, NOW)))
    relocated_job = replace(original_job, out=f"{original_job.out}-copy")
    draft = relocated_job.output("form-states").draft()
    draft.notes.update(original_job.output("form-states").current().notes)
    draft.publish()
    with pytest.raises(StreamingQueryException, match="belong"):
        forms.form_states(relocated_job, streams("form_event", event_row(2, 3, NOW)))
