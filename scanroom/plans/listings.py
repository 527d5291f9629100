"""Publish a job's updated file listing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scanroom.operators.subtrees import filter_areas
from scanroom.plans.run import Run
from scanroom.sinks.output import Draft

_LISTING = "file_listing"


def publish_listing(
    run: Run, draft: Draft, new_listing: DataFrame, changed_areas: Sequence[str]
) -> DataFrame:
    """Publish `new_listing`, partitioned by area.

    It must differ from the run's listing only in `changed_areas`. If a job published the run's
    listing, the unchanged partitions are reused rather than rewritten.
    """
    if draft.take_over(_LISTING, run.tables.publisher(_LISTING), "area"):
        draft.replace_partitions(
            _LISTING, filter_areas(new_listing, *changed_areas), "area", changed_areas
        )
        return draft.read(_LISTING)
    return draft.write(_LISTING, new_listing, "area")
