"""Tests for routing newly scanned batches to OCR or bypassing it."""

from collections import Counter
from itertools import product

import pytest

from scanroom.operators import page_index, queues, routing
from scanroom.operators.routing import POLICY_FLAGS, RoutingPolicy
from scanroom.plans.routing import check_collisions, route_batches
from scanroom.session import parallel_map
from scanroom.sinks.output import Draft
from scanroom.vocabulary import (
    DATA,
    FIRST_QUEUE,
    POST_OCR,
    PRE_OCR,
    PRE_OCR_BACKUP,
    SECOND_QUEUE,
)
from tests.support.rows import (
    ago,
    collect_alerts,
    listing_rows,
    listing_row,
    collect_published,
    collect_sorted,
)

SCAN_ENTRIES = [
    *listing_rows(PRE_OCR, "s1/ENW_1/", "s1/ENW_1/batch.scanned", "s1/ENW_1/note.txt"),
    *listing_rows(PRE_OCR, "s1/ENW_1/1_ENVELOPE/", "s1/ENW_1/1_ENVELOPE/9_FORM/"),
    *listing_rows(PRE_OCR, "s1/ENW_1/2_FORM/", "s1/ENW_1/2_FORM/a.tif", size=8_500_000),
    *listing_rows(
        PRE_OCR, "s1/ENW_1/x/3_FORM/", "s1/ENW_1/x/3_FORM/y/a.tif", size=8_500_001
    ),
    *listing_rows(PRE_OCR, "ENW_2/batch.scanned", "ENW_2/1_COVLETT/", "ENW_2/.lock"),
    *listing_rows(
        PRE_OCR,
        "ENW_3/batch.scanned",
        "ENW_3/1_FORM/",
        "ENW_3/1_FORM/a.TIF",
        size=9_000_000,
    ),
    *listing_rows(PRE_OCR, "batch.scanned", "ENW_unready/1_FORM/"),
    listing_row(DATA, "ENW_1/docinfo.txt", text="2_FORM 150"),
    listing_row(DATA, "ENW_3/docinfo.txt", text="1_FORM 151\r\n"),
    listing_row(SECOND_QUEUE, "NI_9/"),
]


def test_page_index_skips_malformed_lines(tables):
    lines = [
        "a 1",
        "\tb \t 007\r ",
        "c +5",
        "d 1.0",
        "e 1 2",
        "",
        "f ٣",
        f"g {'9' * 19}",
        "a 1",
    ]
    inputs = tables(
        file_listing=[listing_row(DATA, "B/docinfo.txt", text="\n".join(lines))]
    )
    assert collect_sorted(page_index.page_counts(inputs.file_listing)) == [
        ("B", 1, "a", 1),
        ("B", 2, "b", 7),
        ("B", 9, "a", 1),
    ]


def test_selects_second_queue_on_tie(tables):
    assert collect_sorted(queues.get_queue_choice(tables().file_listing)) == [
        (FIRST_QUEUE, 0, False, False),
        (SECOND_QUEUE, 0, True, False),
    ]


def test_documents_are_routed_by_first_matching_rule(tables):
    listing = tables(file_listing=SCAN_ENTRIES).file_listing
    policy = RoutingPolicy(allow_batch_bypass=True)
    routes = routing.route_documents(
        listing, routing.find_ready_batches(listing), policy
    )
    assert collect_sorted(routes, "document_path", "reason", "destination") == [
        ("ENW_2/1_COVLETT", "kind", POST_OCR),
        ("ENW_3/1_FORM", "long_batch", POST_OCR),
        ("s1/ENW_1/1_ENVELOPE", "kind", POST_OCR),
        ("s1/ENW_1/1_ENVELOPE/9_FORM", "enclosed", POST_OCR),
        ("s1/ENW_1/2_FORM", "ocr", FIRST_QUEUE),
        ("s1/ENW_1/x/3_FORM", "oversized", POST_OCR),
    ]


def test_policy_comparison_matches_routing_under_each_policy(spark, tables):
    listing = tables(file_listing=SCAN_ENTRIES).file_listing
    flag_combinations = list(product([False, True], repeat=len(POLICY_FLAGS)))

    def count_destinations(flags):
        policy = RoutingPolicy(**dict(zip(POLICY_FLAGS, flags)))
        routes = routing.route_documents(
            listing, routing.find_ready_batches(listing), policy
        )
        return Counter(collect_sorted(routes, "destination"))

    comparison = collect_sorted(routing.compare_policies(listing))
    assert [row[:4] for row in comparison] == flag_combinations
    assert parallel_map(spark, count_destinations, flag_combinations) == [
        Counter({queue: n_ocr}) + Counter({POST_OCR: n_skipped})
        for *_, queue, n_ocr, n_skipped in comparison
    ]


def test_routing_job_publishes_moves_backups_and_markers(run):
    job = run(
        file_listing=SCAN_ENTRIES + listing_rows(POST_OCR, "NI_1/batch.processed")
    )
    assert collect_sorted(route_batches(job), "rel_path", "dest_area", "dest_path") == [
        ("ENW_2/.lock", None, None),
        ("ENW_2/1_COVLETT", POST_OCR, "ENW_2/1_COVLETT"),
        ("ENW_3/1_FORM", FIRST_QUEUE, "ENW_3/1_FORM"),
        ("ENW_3/1_FORM/a.TIF", FIRST_QUEUE, "ENW_3/1_FORM/a.TIF"),
        ("s1/ENW_1/1_ENVELOPE", POST_OCR, "ENW_1/1_ENVELOPE"),
        ("s1/ENW_1/1_ENVELOPE/9_FORM", POST_OCR, "ENW_1/1_ENVELOPE/9_FORM"),
        ("s1/ENW_1/2_FORM", FIRST_QUEUE, "ENW_1/2_FORM"),
        ("s1/ENW_1/2_FORM/a.tif", FIRST_QUEUE, "ENW_1/2_FORM/a.tif"),
        ("s1/ENW_1/note.txt", FIRST_QUEUE, "ENW_1/note.txt"),
        ("s1/ENW_1/x/3_FORM", POST_OCR, "ENW_1/3_FORM"),
        ("s1/ENW_1/x/3_FORM/y/a.tif", POST_OCR, "ENW_1/3_FORM/y/a.tif"),
    ]
    assert collect_published(
        job, "routing", "consumed_markers", "batch_path", "disposition"
    ) == [
        ("ENW_2", "drop_empty"),
        ("ENW_3", "move"),
        ("s1/ENW_1", "move"),
    ]
    backups = collect_published(job, "routing", "backups", "backup_path")
    assert len(backups) == 12
    assert {"ENW_1", "ENW_1/x/3_FORM/y/a.tif", "ENW_2/.lock"} <= set(backups)
    assert collect_published(job, "routing", "processed_folders", "rel_path") == [
        "NI_1"
    ]
    assert collect_alerts(job) == []


@pytest.mark.parametrize(
    ("changes", "path", "destination"),
    [
        ({"bypass_ocr": True}, "s1/ENW_1/x/3_FORM", (POST_OCR, "ENW_1/x/3_FORM")),
        ({"allow_batch_bypass": True}, "ENW_3/1_FORM", (POST_OCR, "ENW_3/1_FORM")),
        ({"allow_doc_bypass": False}, "ENW_2/.lock", (FIRST_QUEUE, "ENW_2/.lock")),
        ({"load_balance": False}, "ENW_3/1_FORM", (SECOND_QUEUE, "ENW_3/1_FORM")),
    ],
)
def test_each_policy_flag_changes_move_destination(run, changes, path, destination):
    moves = route_batches(run(file_listing=SCAN_ENTRIES), RoutingPolicy(**changes))
    assert (path, *destination) in collect_sorted(
        moves, "rel_path", "dest_area", "dest_path"
    )


def test_queue_overload_alerts_only_when_load_balancing(run):
    job = run(
        file_listing=listing_rows(FIRST_QUEUE, "SC_1/")
        + listing_rows(SECOND_QUEUE, "a/NI_1")
    )
    route_batches(job, RoutingPolicy(queue_limit=0, load_balance=False))
    assert collect_alerts(job) == []
    route_batches(job, RoutingPolicy(queue_limit=0))
    assert collect_alerts(job) == [("queue_overload", 1)]


def test_batch_is_routed_exactly_once_after_restart(run, monkeypatch):
    def make_run(scanned_at):
        return run(
            file_listing=listing_rows(
                PRE_OCR, "B/batch.scanned", "B/1_FORM/", mtime=scanned_at
            )
        )

    def failing_publish(draft):
        raise OSError("stopped just before publishing")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Draft, "publish", failing_publish)
        route_batches(make_run(ago(hours=1)))
    assert route_batches(make_run(ago(hours=1))).count() == 1
    assert route_batches(make_run(ago(hours=1))).count() == 0
    assert route_batches(make_run(ago(minutes=1))).count() == 1


def test_detects_collisions_between_batches_and_with_existing_files(run):
    colliding_paths = [
        "s1/B/batch.scanned",
        "s1/B/a.tif",
        "s2/B/batch.scanned",
        "s2/B/a.tif",
        "s2/B/b.tif",
    ]
    job = run(
        file_listing=listing_rows(PRE_OCR, *colliding_paths)
        + listing_rows(PRE_OCR_BACKUP, "B/", "B/b.tif")
    )
    assert collect_sorted(check_collisions(job)) == [
        (SECOND_QUEUE, "B/a.tif", 2, "s1/B/a.tif", False),
        (PRE_OCR_BACKUP, "B/a.tif", 2, "s1/B/a.tif", False),
        (PRE_OCR_BACKUP, "B/b.tif", 1, "s2/B/b.tif", True),
    ]
