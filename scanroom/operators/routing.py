"""Route newly scanned batches to an OCR queue, or bypass OCR and send them to the loader.

A *ready batch* is a folder in the scan area that contains the scanned marker. Its *documents* are
the descendant directories with an underscore in their name. A document and all its contents are
*diverted* (bypass OCR) if it has no text to extract or its image is too large. Batches can be
nested; each is evaluated independently.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanroom.functions import paths, text
from scanroom.functions.columns import explode_rows, all_not_null, total
from scanroom.operators.frames import union_all
from scanroom.operators.page_index import page_counts
from scanroom.operators.queues import QUEUE_LIMIT, get_queue_depths, shallower_queue
from scanroom.operators.skew import salted_join
from scanroom.operators.subtrees import (
    ENTRY_KEY,
    get_directories,
    files,
    filter_areas,
    explode_ancestors,
)
from scanroom.vocabulary import (
    ENVELOPE_KIND,
    LETTER_KIND,
    OCR_QUEUES,
    POST_OCR,
    PRE_OCR,
    PRE_OCR_BACKUP,
    SCAN_SUFFIX,
    SCANNED_MARKER,
    SECOND_QUEUE,
)

POLICY_FLAGS = ("bypass_ocr", "allow_batch_bypass", "allow_doc_bypass", "load_balance")

_DESTINATION_KEY = ["dest_area", "dest_path"]


@dataclass(frozen=True)
class RoutingPolicy:
    """Flags and thresholds that control routing.

    Attributes:
        bypass_ocr: Send every batch unchanged to the loader. Intended for OCR outages.
        allow_batch_bypass: Bypass OCR for batches with a document longer than `max_pages`.
        allow_doc_bypass: Divert documents with an image larger than `max_image_bytes`, and drop
            batch folders left empty by diversion.
        load_balance: Use the queue with the lower depth instead of always using the second.
        queue_limit: Queue depth threshold for the alert covering both queues.
    """

    bypass_ocr: bool = False
    allow_batch_bypass: bool = False
    allow_doc_bypass: bool = True
    load_balance: bool = True
    max_pages: int = 150
    max_image_bytes: int = 8_500_000
    queue_limit: int = QUEUE_LIMIT

    @property
    def counts_pages(self) -> bool:
        """Whether a document longer than `max_pages` makes its batch bypass OCR."""
        return self.allow_batch_bypass and not self.bypass_ocr

    @property
    def fixed_queue(self) -> str | None:
        """The destination for non-diverted documents, or None if it depends on queue depth."""
        if self.bypass_ocr:
            return POST_OCR
        return None if self.load_balance else SECOND_QUEUE


STANDARD_ROUTING = RoutingPolicy()


def choose_queue(
    listing: DataFrame, policy: RoutingPolicy = STANDARD_ROUTING
) -> Column:
    """Return the destination shared by all non-diverted documents in a run."""
    if policy.fixed_queue:
        return F.lit(policy.fixed_queue)
    return get_queue_depths(listing).select(shallower_queue()).scalar()


def document_kind(folder_name: Column) -> Column:
    """Extract the document kind from a folder name, e.g. `FORM` from `3_FORM`."""
    return text.field(folder_name, "_", 2)


def find_ready_batches(listing: DataFrame) -> DataFrame:
    """Return the path, name, scanner folder and marker timestamp of each ready batch."""
    return (
        filter_areas(listing, PRE_OCR)
        .where(paths.is_marker(SCANNED_MARKER))
        .withColumn("batch_path", paths.parent())
        .select(
            "batch_path",
            paths.name("batch_path").alias("batch_name"),
            paths.parent_folder_name(PRE_OCR, "batch_path").alias("scanner_folder"),
            F.col("mtime").alias("marked_at"),
        )
    )


def with_page_bypass(
    batches: DataFrame, listing: DataFrame, policy: RoutingPolicy
) -> DataFrame:
    """Add `max_pages`, the page count of each batch's longest document, and the `bypass` flag."""
    max_pages = page_counts(listing).groupBy(F.col("batch_name").alias("_name"))
    max_pages = max_pages.agg(F.max("pages").alias("_pages"))
    return (
        batches.join(max_pages, paths.name("batch_path") == F.col("_name"), "left")
        .withColumn("max_pages", F.greatest("_pages", F.lit(1)))
        .withColumn(
            "bypass",
            F.lit(policy.counts_pages) & (F.col("max_pages") > policy.max_pages),
        )
        .drop("_name", "_pages")
    )


def with_bypass(
    batches: DataFrame, listing: DataFrame, policy: RoutingPolicy
) -> DataFrame:
    """Add just the `bypass` flag, reading page indexes only if the policy uses page counts."""
    if policy.counts_pages:
        return with_page_bypass(batches, listing, policy).drop("max_pages")
    return batches.withColumn("bypass", F.lit(False))


def documents(listing: DataFrame) -> DataFrame:
    """Return the path and `kind` of every document folder in the scan area."""
    document_dirs = get_directories(listing, PRE_OCR).where(paths.name().contains("_"))
    return document_dirs.select("rel_path", document_kind(paths.name()).alias("kind"))


def find_diverted_documents(
    listing: DataFrame, policy: RoutingPolicy = STANDARD_ROUTING
) -> DataFrame:
    """Return documents that directly match a diversion rule, with the `cause`: kind or oversized."""
    kind_cause = F.when(F.col("kind").isin(ENVELOPE_KIND, LETTER_KIND), "kind")
    candidates = documents(listing).withColumn("cause", kind_cause)
    if policy.allow_doc_bypass:
        images = files(listing, PRE_OCR, suffix=SCAN_SUFFIX)
        oversized_image_dirs = (
            explode_ancestors(
                images.where(F.col("size_bytes") > policy.max_image_bytes)
            )
            .select(
                F.col("folder").alias("rel_path"), F.lit("oversized").alias("by_size")
            )
            .distinct()
        )
        candidates = candidates.join(oversized_image_dirs, "rel_path", "left")
        candidates = candidates.withColumn("cause", F.coalesce("cause", "by_size"))
    is_ocr_enabled = F.lit(not policy.bypass_ocr)
    return candidates.where(is_ocr_enabled & all_not_null("cause")).select(
        "rel_path", "cause"
    )


def _join_entries_to_batches(
    entries: DataFrame,
    batches: DataFrame,
    diverted_docs: DataFrame,
    include_self: bool = False,
) -> DataFrame:
    """Join each entry to every batch that contains it, keeping the entry's columns.

    With `include_self`, a batch's own directory also matches. `batch` is a struct of the batch's
    columns. `diversions` lists the `level` and `cause` of each diverted document on the path from
    the batch down to and including the entry, outermost first.
    """
    folder_lookup = union_all(
        [
            batches.select(
                F.col("batch_path").alias("folder"), F.struct("*").alias("batch")
            ),
            diverted_docs.withColumnRenamed("rel_path", "folder"),
        ]
    )
    ancestors = explode_ancestors(entries, include_self=True)
    contains_entry = (F.col("folder") != F.col("rel_path")) | F.lit(include_self)
    diversion = F.when(all_not_null("cause"), F.struct("level", "cause"))
    # Both collected arrays are bounded by path depth: at most one element per segment.
    ancestor_matches = (
        salted_join(ancestors, folder_lookup, ["folder"])
        .groupBy(entries.columns)
        .agg(
            F.collect_list(F.when(contains_entry, F.col("batch"))).alias("batches"),
            F.sort_array(F.collect_list(diversion)).alias("diversions"),
        )
    )
    batch_entries = ancestor_matches.select(
        *entries.columns, "diversions", F.explode("batches").alias("batch")
    )
    batch_entries = batch_entries.withColumn(
        "batch_level", paths.depth("batch.batch_path")
    )
    batch_diversions = F.filter(
        "diversions", lambda document: document["level"] > F.col("batch_level")
    )
    return batch_entries.withColumn("diversions", batch_diversions)


def route_documents(
    listing: DataFrame, batches: DataFrame, policy: RoutingPolicy = STANDARD_ROUTING
) -> DataFrame:
    """Return the `destination` and first matching `reason` for each document in `batches`."""
    flagged_batches = with_bypass(batches.select("batch_path"), listing, policy)
    batch_docs = _join_entries_to_batches(
        documents(listing), flagged_batches, find_diverted_documents(listing, policy)
    )
    innermost_diversion = F.try_element_at("diversions", F.lit(-1))
    reason = (
        F.when(F.lit(policy.bypass_ocr), "ocr_off")
        .when(F.col("batch.bypass"), "long_batch")
        .when(
            innermost_diversion["level"] == paths.depth(), innermost_diversion["cause"]
        )
        .when(innermost_diversion.isNotNull(), "enclosed")
        .otherwise("ocr")
    )
    destination = F.when(F.col("reason") == "ocr", choose_queue(listing, policy))
    return batch_docs.select(
        "batch.batch_path",
        F.col("rel_path").alias("document_path"),
        "kind",
        reason.alias("reason"),
    ).withColumn("destination", destination.otherwise(POST_OCR))


def _child_counts(is_child: Column, is_diverted: Column) -> list[Column]:
    return [
        F.count_if(is_child & is_diverted).alias("n_diverted"),
        F.count_if(is_child & ~is_diverted & ~paths.is_hidden()).alias("n_left"),
    ]


def _disposition(policy: RoutingPolicy) -> Column:
    is_dropped = (
        F.lit(policy.allow_doc_bypass) & ~F.col("bypass") & (F.col("n_left") == 0)
    )
    return F.when(is_dropped, "drop_empty").otherwise("move")


def with_disposition(
    batches: DataFrame, listing: DataFrame, policy: RoutingPolicy = STANDARD_ROUTING
) -> DataFrame:
    """Add `bypass` and each batch folder's `disposition` after its diverted children are moved.

    `n_diverted` counts the diverted children and `n_left` the remaining non-hidden ones.
    `disposition` is `drop_empty` or `move`.
    """
    child_counts = (
        filter_areas(listing, PRE_OCR)
        .where(~paths.is_top_level())
        .join(find_diverted_documents(listing, policy), "rel_path", "left")
        .groupBy(paths.parent().alias("batch_path"))
        .agg(*_child_counts(~paths.is_marker(SCANNED_MARKER), all_not_null("cause")))
    )
    return (
        with_bypass(batches, listing, policy)
        .join(child_counts, "batch_path", "left")
        .fillna(0, ["n_diverted", "n_left"])
        .withColumn("disposition", _disposition(policy))
    )


def get_batch_entries(
    listing: DataFrame, batches: DataFrame, policy: RoutingPolicy = STANDARD_ROUTING
) -> DataFrame:
    """Return each batch's directory and its descendants, the input to all routing plans.

    `batches` must have `batch_path`, `marked_at` and `bypass`, which are propagated to each entry.
    `diverted_at` is the depth of the outermost diverted document that is or contains the entry.
    """
    entries = filter_areas(listing, PRE_OCR).select("rel_path", "is_dir", "size_bytes")
    diverted_docs = find_diverted_documents(listing, policy)
    return _join_entries_to_batches(
        entries, batches, diverted_docs, include_self=True
    ).select(
        "batch.*",
        *entries.columns,
        "batch_level",
        F.get("diversions.level", 0).alias("diverted_at"),
    )


def compute_dispositions(
    entries: DataFrame, policy: RoutingPolicy = STANDARD_ROUTING
) -> DataFrame:
    """Compute the `with_disposition` result from `get_batch_entries` rows, which include markers."""
    is_child = (paths.depth() == F.col("batch_level") + 1) & ~_is_own_marker()
    child_counts = entries.groupBy("batch_path", "marked_at", "bypass").agg(
        *_child_counts(is_child, all_not_null("diverted_at"))
    )
    return child_counts.withColumn("disposition", _disposition(policy))


def plan_moves(entries: DataFrame, dispositions: DataFrame, queue: Column) -> DataFrame:
    """Return the destination area and path of each batch entry.

    `entries` comes from `get_batch_entries` and `dispositions` from `compute_dispositions`.
    A diverted document moves to the top level of its batch's folder in the loader area, regardless
    of its original depth. Both columns are null for entries dropped with an emptied batch folder.
    """
    batch_contents = entries.where(
        (F.col("rel_path") != F.col("batch_path")) & ~_is_own_marker()
    )
    dropped_batches = dispositions.where(F.col("disposition") != "move").select(
        "batch_path", "disposition"
    )
    is_diverted = all_not_null("diverted_at") & ~F.col("bypass")
    is_moved = ~all_not_null("disposition")
    dest_area = F.when(is_diverted | F.col("bypass"), POST_OCR).when(is_moved, queue)
    dest_path = F.when(
        is_diverted,
        paths.join(paths.name("batch_path"), paths.segments_from(F.col("diverted_at"))),
    ).when(is_moved, paths.segments_from(F.col("batch_level")))
    return salted_join(batch_contents, dropped_batches, ["batch_path"], "left").select(
        "batch_path",
        "rel_path",
        dest_area.alias("dest_area"),
        dest_path.alias("dest_path"),
        "is_dir",
        "size_bytes",
    )


def _is_own_marker() -> Column:
    return F.col("rel_path") == paths.join("batch_path", F.lit(SCANNED_MARKER))


def plan_entry_backups(entries: DataFrame) -> DataFrame:
    """Return the pre-move backup path of each `get_batch_entries` row, excluding batch markers."""
    backup_path = paths.segments_from(F.col("batch_level")).alias("backup_path")
    return entries.where(~_is_own_marker()).select(
        "batch_path", "rel_path", backup_path, "is_dir", "size_bytes"
    )


def plan_backups(listing: DataFrame, batches: DataFrame) -> DataFrame:
    """Run `plan_entry_backups` for the given batches without evaluating diversion rules."""
    ancestors = explode_ancestors(filter_areas(listing, PRE_OCR), include_self=True)
    entries = ancestors.withColumnsRenamed(
        {"folder": "batch_path", "level": "batch_level"}
    )
    return plan_entry_backups(
        salted_join(entries, batches, ["batch_path"], "left_semi")
    )


def get_planned_writes(moves: DataFrame, backups: DataFrame) -> DataFrame:
    """Union the writes from the move and backup plans, using the `plan_moves` schema."""
    backup_writes = backups.withColumnRenamed("backup_path", "dest_path")
    return moves.where(all_not_null("dest_area")).unionByName(
        backup_writes.withColumn("dest_area", F.lit(PRE_OCR_BACKUP))
    )


def find_collisions(listing: DataFrame, writes: DataFrame) -> DataFrame:
    """Find destinations where a file from `get_planned_writes` would cause an overwrite.

    A destination collides if several files target it (`n_sources`) or it exists (`is_taken`).
    """
    existing_paths = (
        filter_areas(listing, *OCR_QUEUES, POST_OCR, PRE_OCR_BACKUP)
        .select(*ENTRY_KEY, F.lit(True))
        .toDF(*_DESTINATION_KEY, "is_taken")
    )
    return (
        writes.where(~F.col("is_dir"))
        .groupBy(_DESTINATION_KEY)
        .agg(F.count("*").alias("n_sources"), F.min("rel_path").alias("first_source"))
        .join(existing_paths, _DESTINATION_KEY, "left")
        .fillna(False, ["is_taken"])
        .where(F.col("is_taken") | (F.col("n_sources") > 1))
    )


def find_unsafe_batches(
    batches: DataFrame, writes: DataFrame, collisions: DataFrame
) -> DataFrame:
    """Return batches that can't be routed as planned, with `reason` `collision` or `nested`.

    `collision` takes precedence. Nested batches share entries, which can only be moved once, so
    both the outer and the inner batch are unsafe.
    """
    colliding_writes = salted_join(
        writes.where(~F.col("is_dir")), collisions, _DESTINATION_KEY, "left_semi"
    )
    ancestors = explode_ancestors(batches.select(F.col("batch_path").alias("rel_path")))
    nested_pairs = salted_join(
        ancestors, batches.select(F.col("batch_path").alias("folder")), ["folder"]
    )
    return (
        colliding_writes.select("batch_path", F.lit("collision").alias("reason"))
        .union(
            nested_pairs.select(
                F.explode(F.array("folder", "rel_path")), F.lit("nested")
            )
        )
        .groupBy("batch_path")
        .agg(F.min("reason").alias("reason"))
    )


def compare_policies(
    listing: DataFrame, base_policy: RoutingPolicy = STANDARD_ROUTING
) -> DataFrame:
    """Count the pending documents that would go through OCR for each combination of the four flags.

    Documents are evaluated once with all rules enabled, then counted by the rules they match.
    """
    all_rules_policy = replace(
        base_policy, bypass_ocr=False, allow_batch_bypass=True, allow_doc_bypass=True
    )
    batches = with_page_bypass(find_ready_batches(listing), listing, all_rules_policy)
    batch_docs = _join_entries_to_batches(
        documents(listing),
        batches.select("batch_path", "bypass"),
        find_diverted_documents(listing, all_rules_policy),
    )
    rule_counts = batch_docs.groupBy(
        F.col("batch.bypass").alias("by_pages"),
        F.array_contains("diversions.cause", "kind").alias("by_kind"),
        F.array_contains("diversions.cause", "oversized").alias("by_size"),
    ).count()
    # Queue depths always yield one row, so every combination appears even with no pending documents.
    routing_stats = union_all(
        [
            rule_counts,
            get_queue_depths(listing).select(shallower_queue().alias("shallower")),
        ]
    )

    flag_combinations = product([False, True], repeat=len(POLICY_FLAGS))
    skips_ocr = (
        F.col("bypass_ocr")
        | F.col("by_kind")
        | (F.col("allow_batch_bypass") & F.col("by_pages"))
        | (F.col("allow_doc_bypass") & F.col("by_size"))
    )
    queue = (
        F.when(F.col("bypass_ocr"), POST_OCR)
        .when(F.col("load_balance"), F.max("shallower"))
        .otherwise(SECOND_QUEUE)
    )
    return (
        routing_stats.select(
            "*",
            explode_rows(dict(zip(POLICY_FLAGS, flags)) for flags in flag_combinations),
        )
        .groupBy(*POLICY_FLAGS)
        .agg(
            queue.alias("queue"),
            total(F.when(~skips_ocr, F.col("count"))).alias("n_ocr"),
            total(F.when(skips_ocr, F.col("count"))).alias("n_skipped"),
        )
    )
