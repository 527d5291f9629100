"""Manual review of scanned forms: the request feed, the ledger of seen forms, and outcomes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanroom.functions import paths, text, times
from scanroom.functions.columns import all_not_null
from scanroom.operators.frames import anti_join_history
from scanroom.operators.skew import salted_join, enable_skew_join
from scanroom.operators.subtrees import get_directories, files, explode_ancestors
from scanroom.operators.workflow import is_open, with_batch
from scanroom.sinks.scratch import materialize
from scanroom.sources.tables import Tables
from scanroom.vocabulary import (
    FORM_HELD,
    INVALID_FORM_STATUSES,
    REVIEW_AREAS,
    REVIEW_BREACHED,
    REVIEW_IMAGES,
    REVIEW_LEDGER,
    REVIEW_PENDING,
    REVIEW_RELEASED,
)

BARCODE_KEY = ["batch_barcode", "form_barcode"]
FEED_FIELDS = [*BARCODE_KEY, "company_number", "doc_type"]

# Source image path layout: <volume>/day1/<batch barcode>/<form barcode>/<page>.TIF.
_SOURCE_FOLDER = "day1"
_SOURCE_SUFFIX = ".TIF"


def select_candidates(tables: Tables, as_of: datetime) -> DataFrame:
    """Select the forms that need manual review and format each as a feed line.

    `reason` is `unsorted` for forms awaiting sorting. For other unfinished forms it is the first
    match among `held`, `invalid_status`, `no_status` and `no_company`.

    The batch barcode comes from the batch label. If the label is missing or invalid, it falls back
    to the batch folder containing the form's images, provided there is exactly one. If either
    barcode is missing, `unresolved` holds that column's name and `line_text` is null.
    """
    status = F.col("form_status")
    barcode = _clean_feed_field("form_barcode")
    company_number = _clean_feed_field("form_incorporation_number")
    sorting = tables.form_sorting.select(
        "form_id",
        _clean_feed_field("doc_type").alias("doc_type"),
        F.coalesce(
            F.col("sorted_at") > times.timestamp_ntz_lit(as_of), F.lit(True)
        ).alias("is_unsorted"),
    )
    reason = (
        F.when(F.col("is_unsorted"), "unsorted")
        .when(status == FORM_HELD, "held")
        .when(status.isin(*INVALID_FORM_STATUSES), "invalid_status")
        .when(status.isNull(), "no_status")
        .when(is_open() & company_number.isNull(), "no_company")
    )
    forms = tables.form.join(sorting, "form_id", "left").select(
        "form_id",
        "form_envelope_id",
        reason.alias("reason"),
        barcode.alias("form_barcode"),
        F.coalesce(company_number, F.lit("")).alias("company_number"),
        F.coalesce("doc_type", F.lit("OTHER")).alias("doc_type"),
    )
    candidates = _with_batch_barcode(
        with_batch(forms.where(all_not_null("reason")), tables), tables
    )
    missing_field = F.coalesce(
        *(F.when(~all_not_null(name), name) for name in reversed(BARCODE_KEY))
    )
    return candidates.select(
        "form_id",
        "reason",
        *FEED_FIELDS,
        missing_field.alias("unresolved"),
        F.when(all_not_null(*BARCODE_KEY), F.concat_ws(" ", *FEED_FIELDS)).alias(
            "line_text"
        ),
    )


def _with_batch_barcode(forms: DataFrame, tables: Tables) -> DataFrame:
    labels = tables.batch_label.select(
        "batch_id", _clean_feed_field("batch_barcode").alias("label")
    )
    min_barcode = F.min("batch_barcode")
    max_barcode = F.max("batch_barcode")
    images_by_form = get_source_images(tables.file_listing).groupBy("form_barcode")
    fallback_barcodes = images_by_form.agg(
        F.when(min_barcode == max_barcode, min_barcode).alias("on_disk")
    )
    forms = materialize(forms)
    labelled_forms = salted_join(forms, labels, ["batch_id"], "left")
    enriched_forms = salted_join(
        labelled_forms, fallback_barcodes, ["form_barcode"], "left", like=forms
    )
    return enriched_forms.withColumn(
        "batch_barcode", F.coalesce("label", _clean_feed_field("on_disk"))
    )


def _clean_feed_field(col_name: str) -> Column:
    """Trim a value, returning null if it is invalid in a feed line or the derived folder name."""
    return F.regexp_substr(F.trim(col_name), F.lit(r"\A[^\s:/_]+\z"))


def find_feed_gaps(tables: Tables, as_of: datetime) -> DataFrame:
    """Return forms awaiting sorting that appear in neither the feed nor the ledger."""
    unsorted_forms = select_candidates(tables, as_of).where(
        (F.col("reason") == "unsorted") & all_not_null(*BARCODE_KEY)
    )
    known_pairs = (
        parse_requests(tables.review_feed_line)
        .select(BARCODE_KEY)
        .union(get_seen_pairs(tables.file_listing))
    )
    missing_forms = salted_join(
        unsorted_forms, known_pairs.distinct(), BARCODE_KEY, "left_anti"
    )
    return missing_forms.select("form_id", *FEED_FIELDS)


def parse_feed(feed: DataFrame) -> DataFrame:
    """Split feed lines on spaces and colons, and extract the first three fields and the last.

    One trailing space is ignored. Missing fields are filled with the line's last field.
    """
    line = F.regexp_replace("line_text", r" \z", "")
    tokenized = feed.where(~F.col("line_text").isin("", " ")).select(
        "seq", F.split(F.replace(line, F.lit(":"), F.lit(" ")), " ").alias("fields")
    )
    last_field = F.element_at("fields", -1)
    leading_fields = [
        F.coalesce(F.get("fields", index), last_field) for index in range(3)
    ]
    return tokenized.select("seq", *leading_fields, last_field).toDF(
        "seq", *FEED_FIELDS
    )


def parse_requests(feed: DataFrame) -> DataFrame:
    """Parse the feed and keep the lines with a non-empty form barcode."""
    return parse_feed(feed).where(F.col("form_barcode") != "")


def get_ledger_pairs(listing: DataFrame) -> DataFrame:
    """Return one barcode pair per `<batch>/<form>` directory in the ledger area."""
    ledger_dirs = get_directories(listing, REVIEW_LEDGER).where(paths.depth() == 2)
    return ledger_dirs.select(paths.take_segments(1), paths.name()).toDF(*BARCODE_KEY)


def get_seen_pairs(listing: DataFrame) -> DataFrame:
    """Return all barcode pairs with a ledger directory, including barcodes containing a slash."""
    ancestors = explode_ancestors(get_directories(listing, REVIEW_LEDGER))
    return ancestors.select("folder", paths.segments_from(F.col("level") + 1)).toDF(
        *BARCODE_KEY
    )


def find_unseen_pairs(feed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the distinct barcode pairs that are in the feed but not in the ledger."""
    return anti_join_history(
        ledger, parse_requests(feed).select(BARCODE_KEY).distinct(), BARCODE_KEY
    )


def deduplicate_requests(feed: DataFrame) -> DataFrame:
    """Deduplicate requests by barcode pair, keeping the first by `seq`."""
    return (
        parse_requests(feed)
        .groupBy(BARCODE_KEY)
        .agg(F.min(F.struct("seq", "company_number", "doc_type")).alias("first"))
        .select(*BARCODE_KEY, "first.company_number", "first.doc_type", "first.seq")
    )


def find_new_items(feed: DataFrame, seen_pairs: DataFrame) -> DataFrame:
    """Return the first request for each unseen pair, with its work folder name as `item_name`."""
    new_requests = anti_join_history(
        seen_pairs, deduplicate_requests(feed), BARCODE_KEY
    )
    return new_requests.withColumn("item_name", F.concat_ws("_", *FEED_FIELDS))


def find_feed_conflicts(feed: DataFrame) -> DataFrame:
    """Find later requests whose company number or document type differs from the form's first.

    The work folder is named from the first request only, so these corrections appear nowhere else.
    """
    detail_cols = ["company_number", "doc_type"]
    variants = (
        parse_requests(feed)
        .groupBy(FEED_FIELDS)
        .agg(F.min("seq").alias("seq"), F.count("*").alias("n_lines"))
    )
    first_request = F.min(F.struct("seq", *detail_cols)).alias("first")
    variant_stats = variants.groupBy(BARCODE_KEY).agg(
        first_request, F.count("*").alias("n_variants")
    )
    return (
        variants.join(
            enable_skew_join(variant_stats.where(F.col("n_variants") > 1)), BARCODE_KEY
        )
        .where(F.col("seq") > F.col("first.seq"))
        .select(
            *variants.columns,
            *(F.col("first")[name].alias(f"queued_{name}") for name in detail_cols),
        )
    )


def get_source_images(listing: DataFrame) -> DataFrame:
    """Return the page images available to copy for review, with their barcode pairs."""
    is_source = (
        (paths.depth() == 5)
        & (paths.segment(2) == _SOURCE_FOLDER)
        & ~F.col("rel_path").startswith(".")
        & ~paths.is_hidden()
    )
    return (
        files(listing, REVIEW_IMAGES, suffix=_SOURCE_SUFFIX)
        .where(is_source)
        .select(
            paths.segment(3).alias("batch_barcode"),
            paths.segment(4).alias("form_barcode"),
            paths.name().alias("file_name"),
            F.col("rel_path").alias("source_path"),
            "size_bytes",
        )
    )


def plan_image_copies(items: DataFrame, listing: DataFrame) -> DataFrame:
    """Map each item's source images to their destination `work_path` in the pending area."""
    work_path = paths.join("item_name", "file_name").alias("work_path")
    copies = salted_join(get_source_images(listing), items, BARCODE_KEY)
    return copies.select(*BARCODE_KEY, "source_path", work_path, "size_bytes")


def with_image_counts(items: DataFrame, copies: DataFrame) -> DataFrame:
    """Add `n_images`, the number of planned image copies per item."""
    counts = copies.groupBy(BARCODE_KEY).agg(F.count("*").alias("n_images"))
    return items.join(counts, BARCODE_KEY, "left").fillna(0, ["n_images"])


def get_review_items(listing: DataFrame, *areas: str) -> DataFrame:
    """Return `area`, `item_name`, `doc_type` and `mtime` for each review folder in `areas`."""
    return (
        get_directories(listing, *areas)
        .where(paths.is_top_level())
        .select(
            "area",
            F.col("rel_path").alias("item_name"),
            F.substring_index("rel_path", "_", -1).alias("doc_type"),
            "mtime",
        )
    )


def find_missing_copies(listing: DataFrame) -> DataFrame:
    """Reconcile pending items with their source images, reporting `missing` or `size_differs`.

    A form is added to the ledger before its images are copied, so nothing else retries a failed copy.
    """
    page_key = ["item_name", "file_name"]
    pending_items = (
        get_review_items(listing, REVIEW_PENDING)
        .where(F.col("item_name").contains("_"))
        .select(
            "item_name",
            text.field("item_name", "_", 1),
            text.field("item_name", "_", 2),
        )
        .toDF("item_name", *BARCODE_KEY)
    )
    copies = (
        files(listing, REVIEW_PENDING)
        .where(paths.depth() == 2)
        .select(paths.take_segments(1), paths.name(), "size_bytes")
        .toDF(*page_key, "copied_bytes")
    )
    size_matches = F.bool_or(F.col("size_bytes") == F.col("copied_bytes"))
    finding = F.when(size_matches.isNull(), "missing").when(
        ~size_matches, "size_differs"
    )
    return (
        salted_join(get_source_images(listing), pending_items, BARCODE_KEY)
        .join(copies, page_key, "left")
        .groupBy(page_key)
        .agg(finding.alias("finding"), F.min("source_path").alias("source_path"))
        .where(all_not_null("finding"))
    )


def summarize_outcomes(listing: DataFrame) -> DataFrame:
    """Count pending, released and breached items per document type.

    An item that is both breached and released counts as breached.
    """
    items = (
        get_review_items(listing, *REVIEW_AREAS)
        .groupBy("item_name", "doc_type")
        .agg(
            F.bool_or(F.col("area") == REVIEW_BREACHED).alias("is_breached"),
            F.bool_or(F.col("area") == REVIEW_RELEASED).alias("is_released"),
            F.min("mtime").alias("mtime"),
        )
    )
    is_breached = F.col("is_breached")
    is_finished = is_breached | F.col("is_released")
    return items.groupBy("doc_type").agg(
        F.count_if(~is_finished).alias("n_pending"),
        F.count_if(is_finished & ~is_breached).alias("n_released"),
        F.count_if(is_breached).alias("n_breached"),
        F.try_divide(F.count_if(is_breached), F.count_if(is_finished)).alias(
            "breach_rate"
        ),
        F.min(F.when(~is_finished, F.col("mtime"))).alias("oldest_pending"),
    )
