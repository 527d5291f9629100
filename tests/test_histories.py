"""Tests that splitting a hot key's history into slices does not change the results."""

from random import Random

import pytest
from pyspark.sql import functions as F

from scanroom.operators.frames import assign_sequential_ids
from scanroom.operators.histories import Histories
from scanroom.operators.skew import HOT_KEY_SETTING
from scanroom.operators.workflow import select_form_events
from tests.support.rows import ago, event_row, collect_sorted


def reference_neighbours_and_sums(history):
    """Yield each row's previous and next non-null values and exclusive running sum, by brute force."""
    for index, (key, time, _) in enumerate(history):
        before = [value for *_, value in history[:index] if value is not None]
        after = [value for *_, value in history[index + 1 :] if value is not None]
        yield key, time, before[-1] if before else None, (
            after[0] if after else None
        ), sum(before)


@pytest.mark.parametrize(("long_above", "n_long"), [(0, 311), (100, 300), (1000, 0)])
def test_window_lookups_match_reference_implementation(
    tables, configure, long_above, n_long
):
    configure(
        {
            HOT_KEY_SETTING: long_above,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    rng = Random(0)
    histories = [
        [
            (key, ago(minutes=-minute), rng.choice([None] * 9 + [minute]))
            for minute in sorted(rng.sample(range(900), size))
        ]
        for key, size in enumerate([1, 10, 300])
    ]
    rows = [
        event_row(key, value, time)
        for history in histories
        for key, time, value in history
    ]
    rng.shuffle(rows)

    value = F.col("type_id")
    result = Histories.of(
        select_form_events(tables(form_event=rows).form_event),
        ["form_id"],
        ["occurred"],
    )
    assert (0 if result.long is None else result.long.count()) == n_long
    result = (
        result.with_previous("a", value)
        .with_next("b", value)
        .with_total_before("c", value)
    )
    expected = [
        row for history in histories for row in reference_neighbours_and_sums(history)
    ]
    assert (
        collect_sorted(result.rows(), "form_id", "occurred", "a", "b", "c") == expected
    )


def test_sequential_ids_are_consecutive_regardless_of_partitioning(spark):
    results = [
        collect_sorted(
            assign_sequential_ids(
                spark.range(10_000, numPartitions=n), ["id"], "number", first=7
            )
        )
        for n in (1, 5)
    ]
    assert results[0] == results[1]
    assert sorted(number for _, number in results[0]) == list(range(7, 10_007))
