"""Dependencies between batches that reference the same images.

A cover sheet can be attached in a third of all batches, so batches are never joined pairwise.
They are connected through the shared image instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanroom.functions.columns import explode_rows, all_not_null
from scanroom.operators.graphs import connected_components, shortest_distances
from scanroom.operators.skew import salted_join
from scanroom.operators.workflow import (
    documents,
    get_envelopes_in_batches,
    filter_linked_records,
)
from scanroom.sinks.scratch import scratch_tables
from scanroom.sources.tables import Tables
from scanroom.vocabulary import ATTACHMENT


def get_image_references(tables: Tables, batches: DataFrame) -> DataFrame:
    """Return one row per batch and referenced image.

    `owns` is true if the image belongs to one of the batch's forms or letters.
    """
    owned = documents(tables).select(
        "envelope_id", "image_id", F.lit(True).alias("owns")
    )
    forms = tables.form.select("form_id", "form_envelope_id")
    attached = (
        salted_join(
            filter_linked_records(tables.linked_record, ATTACHMENT), forms, ["form_id"]
        )
        .select("form_envelope_id", "image_id", F.lit(False))
        .distinct()
    )
    image_refs = owned.union(attached).where(all_not_null("image_id"))
    return (
        salted_join(
            image_refs,
            get_envelopes_in_batches(tables, batches),
            ["envelope_id"],
            like=owned,
        )
        .groupBy(*batches.columns, "image_id")
        .agg(F.bool_or("owns").alias("owns"))
    )


def _filter_shared_images(image_refs: DataFrame, agg_expr: Column) -> DataFrame:
    """Keep references to images shared by multiple batches, adding `agg_expr` per image."""
    image_stats = image_refs.groupBy("image_id").agg(
        F.count("*").alias("n_batches"), agg_expr
    )
    return salted_join(
        image_refs, image_stats.where(F.col("n_batches") > 1), ["image_id"]
    )


def group_batches_by_shared_images(tables: Tables) -> DataFrame:
    """Assign each batch to its connected component in the graph of shared images."""
    with scratch_tables(tables.spark) as checkpoint:
        image_refs = checkpoint(
            get_image_references(tables, tables.scan_batch.select("batch_id"))
        )
        shared_refs = _filter_shared_images(
            image_refs, F.min("batch_id").alias("first_batch")
        )
        components = connected_components(shared_refs.select("batch_id", "first_batch"))
    sizes = components.groupBy("root").agg((F.count("*") + 1).alias("size"))
    roots = sizes.withColumn("node", F.col("root"))
    grouped = salted_join(components, sizes, ["root"]).unionByName(roots)
    return tables.scan_batch.join(
        grouped, F.col("batch_id") == F.col("node"), "left"
    ).select(
        "batch_id",
        F.coalesce("root", "batch_id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def held_batches(tables: Tables, due: DataFrame) -> DataFrame:
    """Flag the `due` batches that must be `held` so that no retained batch loses an image.

    A batch depends on the owners of the images it references. `hops` is the length of the shortest
    dependency path from a batch that is not due.
    """

    def make_node(is_image: bool, id_column: str) -> Column:
        return F.struct(F.lit(is_image).alias("is_image"), F.col(id_column).alias("id"))

    batch_node = make_node(False, "batch_id")
    image_node = make_node(True, "image_id")
    is_not_due = F.col("is_due").isNull()
    # An image used by a batch that is not due needs no node: its owners are one hop from the start.
    intermediate_node = F.when(~F.col("is_needed"), image_node)
    edges = explode_rows(
        [
            {"source": batch_node, "target": intermediate_node, "length": 0},
            {
                "source": intermediate_node,
                "target": F.when(F.col("owns"), batch_node),
                "length": 1,
            },
        ]
    )
    with scratch_tables(tables.spark) as checkpoint:
        due_flags = due.select("batch_id", F.lit(True).alias("is_due"))
        batches = tables.scan_batch.select("batch_id").join(
            due_flags, "batch_id", "left"
        )
        image_refs = checkpoint(get_image_references(tables, batches))
        due_refs = _filter_shared_images(
            image_refs, F.bool_or(is_not_due).alias("is_needed")
        ).where(~is_not_due)
        distances = shortest_distances(
            due_refs.select(edges).where(all_not_null("target"))
        )
    hops = distances.where(~F.col("node.is_image")).select(
        F.col("node.id").alias("batch_id"), F.col("distance").cast("int").alias("hops")
    )
    due_with_hops = due.join(hops, "batch_id", "left")
    return due_with_hops.select("batch_id", all_not_null("hops").alias("held"), "hops")
