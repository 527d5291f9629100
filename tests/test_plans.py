"""Tests for the physical plan properties that the jobs need in order to scale."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from scanroom.functions.times import Period
from scanroom.operators import form_flow, health, reports, routing
from scanroom.operators.frames import anti_join_history, is_broadcastable
from scanroom.plans.clear_down import run_clear_down
from scanroom.plans.purge import run_purge
from scanroom.plans.routing import route_batches
from scanroom.sinks.scratch import materialize
from scanroom.sources.exports import read_feed_files
from scanroom.sources.schemas import EVENT_DAY, SCHEMAS, with_event_day
from scanroom.sources.tables import Tables, published_tables, read_tables
from scanroom.streaming.files import read_affected_history
from tests.support.rows import NOW, batch_row, listing_rows, form, collect_sorted
from tests.support.stops import stop


@pytest.fixture(scope="module")
def sample(spark, samples):
    return read_tables(spark, str(samples / "sf0.001"))


def test_filters_and_projections_are_pushed_down(sample, plan_of):
    plan = plan_of(health.find_hung_page_indexes(sample.file_listing, NOW))
    assert "EqualTo(area,Batches_DATA)" in plan
    assert "file_text" not in plan
    assert "Exchange" not in plan

    plan = plan_of(
        reports.count_qa_cohort_outcomes(sample.form_event, sample.staff_account, NOW)
    )
    assert "EqualTo(form_event_type_id,4)" in plan
    assert "In(form_event_type_id" in plan
    assert "form_event_recorded" not in plan


def test_daily_report_prunes_event_day_partitions(sample, plan_of, tmp_path):
    def build_daily_report(events):
        identified = reports.get_identification_events(events)
        return reports.count_events_per_user(
            identified, sample.staff_account, Period.day_before(NOW)
        )

    path = str(tmp_path / "by_day")
    with_event_day("form_event", sample.form_event).write.partitionBy(
        EVENT_DAY
    ).parquet(path)
    pruned = build_daily_report(sample.spark.read.parquet(path))
    assert re.search(
        r"PartitionFilters: \[[^]]*event_day#\d+ >= 2024-02-14", plan_of(pruned)
    )
    assert (
        set(pruned.collect())
        == set(build_daily_report(sample.form_event).collect())
        != set()
    )


def test_anti_join_filters_large_history_with_broadcast_semi_join(spark, plan_of):
    history_df = spark.range(5_000_000)
    incoming_df = spark.range(4_999_998, 5_000_002)
    unmatched_df = anti_join_history(history_df, incoming_df, ["id"])
    assert re.search("BroadcastHashJoin .* LeftSemi", plan_of(unmatched_df))
    assert collect_sorted(unmatched_df) == [5_000_000, 5_000_001]


def with_published_tables(job, output_name):
    return replace(
        job, tables=published_tables(job.output(output_name).current(), job.tables)
    )


def test_clear_down_preserves_area_partitioning_and_reuses_unchanged_partitions(
    run, plan_of
):
    listing = [
        *listing_rows("Batches_DATA", "A/", "A/batch.failed"),
        *listing_rows("Release", "1_a/"),
    ]
    first_job = run(file_listing=listing + listing_rows("logs", "kept.log"))
    run_clear_down(first_job, "released-reviews")
    second_job = with_published_tables(first_job, "clear-down-released-reviews")
    run_clear_down(second_job, "failed-markers")
    remaining_df = with_published_tables(
        second_job, "clear-down-failed-markers"
    ).tables.file_listing

    assert collect_sorted(remaining_df, "rel_path") == ["A", "kept.log"]
    [reused_file] = set(remaining_df.inputFiles()) & set(
        second_job.tables.file_listing.inputFiles()
    )
    assert "/area=logs/" in reused_file
    plan = plan_of(health.measure_backlog(remaining_df))
    assert re.search(r"PartitionFilters: \[[^]]*area#\d+ = Batches_DATA", plan)


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_routing_scans_listing_at_most_four_times_and_skips_page_index_parsing(
    spark, run, configure, monkeypatch, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    monkeypatch.setattr(routing, "page_counts", stop)
    n_rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            n_rows_read.add(len(batch))
            yield batch

    job = run(
        file_listing=listing_rows("Batches_PRE_OCR", "B/batch.scanned", "B/1_FORM/")
    )
    listing = job.tables.file_listing.mapInArrow(
        count_rows_read, SCHEMAS["file_listing"]
    )
    assert (
        route_batches(
            replace(job, tables=Tables.of(spark, file_listing=listing))
        ).count()
        == 1
    )
    assert n_rows_read.value <= 4 * 2


def test_qa_cohort_join_avoids_shuffle_on_form_id(sample, plan_of):
    outcomes = reports.count_qa_cohort_outcomes(
        sample.form_event, sample.staff_account, NOW, keep=materialize
    )
    [shuffle_keys] = re.findall(r"hashpartitioning\((.*?)\)", plan_of(outcomes))
    assert "form_id" not in shuffle_keys


def test_feed_reader_avoids_collect_aggregates_and_single_partition(
    spark, plan_of, tmp_path
):
    (tmp_path / "list.txt").write_text("B F")
    plan = plan_of(read_feed_files(spark, str(tmp_path)))
    assert not re.search("collect_|SinglePartition", plan)


def test_hung_batch_stream_reads_only_affected_history_partitions(
    spark, plan_of, tmp_path
):
    paths = spark.range(4).select(
        F.lit("A").alias("area"), F.col("id").alias("rel_path")
    )
    paths.withColumn("part", F.col("rel_path") % 2).write.parquet(
        f"{tmp_path}/all", partitionBy="part"
    )
    history_df = spark.read.parquet(f"{tmp_path}/all")
    affected_df = read_affected_history(
        history_df, materialize(history_df.where("rel_path = 3"))
    )
    assert re.search(r"PartitionFilters: \[[^]]*part#\d+ = 1", plan_of(affected_df))
    assert collect_sorted(affected_df, "rel_path") == [3]


@pytest.mark.parametrize(
    ("threshold", "expected"),
    [("8000", True), ("7k", False), ("1MB", True), ("-1", False)],
)
def test_is_broadcastable_respects_broadcast_threshold(
    spark, configure, threshold, expected
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    assert is_broadcastable(spark.range(1000)) == expected
    assert not is_broadcastable(spark.range(2**62).join(spark.range(2**62), "id"))


def test_turnaround_computes_first_events_per_form_once(sample, plan_of, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    assert (
        plan_of(form_flow.compute_turnaround(sample)).count("form_event.parquet") == 2
    )
