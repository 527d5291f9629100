"""Features for breach prediction, derived from a review item's name and files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanroom.functions import paths
from scanroom.operators.review import get_review_items
from scanroom.operators.subtrees import files
from scanroom.vocabulary import REVIEW_AREAS, REVIEW_BREACHED, REVIEW_RELEASED

FEATURES = ["doc_type", "doc_family", "length"]


def build_examples(listing: DataFrame) -> DataFrame:
    """Return `area`, `item_name`, `seen_at`, `FEATURES` and `label` (null if undecided) per item.

    `doc_family` is the type's non-numeric prefix, so rare types share signal with related ones.
    """
    page_counts = (
        files(listing, *REVIEW_AREAS)
        .where(~paths.is_top_level())
        .groupBy("area", paths.take_segments(1).alias("item_name"))
        .count()
    )
    area = F.col("area")
    return (
        get_review_items(listing, *REVIEW_AREAS)
        .join(page_counts, ["area", "item_name"], "left")
        .select(
            "area",
            "item_name",
            F.col("mtime").alias("seen_at"),
            F.when(area == REVIEW_BREACHED, 1)
            .when(area == REVIEW_RELEASED, 0)
            .alias("label"),
            "doc_type",
            F.regexp_extract("doc_type", "^[^0-9]*", 0).alias("doc_family"),
            F.log1p(F.coalesce("count", F.lit(0))).alias("length"),
        )
    )
