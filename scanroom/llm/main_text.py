"""Extract article text from web pages using per-host wrapper induction.

Each page is parsed once into text blocks and a *layout*: its tokens with repeats collapsed. Spark
aggregates statistics by host, layout and slot, reducing a host's many pages to a few layouts before
alignment. The layouts are then aligned into wrappers, the wrappers' article slots are selected, and
each page is filtered to the blocks in those slots.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanroom.functions.columns import total
from scanroom.llm.article_slots import Slot, select_article_slots
from scanroom.llm.batches import sizes_to_offsets, chunks
from scanroom.llm.expressions import null_to_empty
from scanroom.llm.markup import TEXT, read_page
from scanroom.llm.tasks import BROADCAST_BYTES
from scanroom.llm.wrappers import align_all, collapse_repeats, from_tokens
from scanroom.operators.skew import salted_join
from scanroom.sinks.scratch import materialize

LAYOUTS_PER_WRAPPER = 256

# Number of hash buckets. Distinct text counts are estimated from each bucket's min and max hash.
_NUM_BUCKETS = 128
_WHOLE_PAGE_SLOT = -1

_BLOCK_TYPE = pa.struct(
    {
        "slot": pa.int32(),
        "text": pa.string(),
        "link_chars": pa.int32(),
        "is_repeat": pa.bool_(),
    }
)
_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"
)


def extract_main_text(
    pages: DataFrame,
    layouts_per_wrapper: int = LAYOUTS_PER_WRAPPER,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each page's `page_id`, `url` and article `text`, with blocks in order, one per line.

    Null or empty `html` and boilerplate-only pages produce empty text. Pages without a host are
    treated as one site. If a host has a single page, only its own markup and text lengths are used.
    Returns one row per input row, including null or duplicate ids. Duplicate pages are not mistaken
    for a template. Other columns are ignored.
    """
    parsed_df = materialize(parse_pages(pages), compression="zstd")
    slots_df = materialize(
        infer_wrappers(parsed_df, layouts_per_wrapper).select(F.inline("layouts"))
    )
    if slots_df.agg(total(16 + 4 * F.size("slots"))).first()[0] <= broadcast_bytes:
        joined_df = parsed_df.join(F.broadcast(slots_df), "layout_id", "left")
    else:
        joined_df = salted_join(parsed_df, slots_df, ["layout_id"], "left")
    article_blocks = F.filter(
        "blocks", lambda block: F.array_contains("slots", block.slot)
    )
    return joined_df.select(
        "page_id", "url", F.array_join(article_blocks["text"], "\n").alias("text")
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse pages into `host`, `layout`, their hash `layout_id`, and `blocks` tagged by slot."""

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        infer_layout_cached = lru_cache(maxsize=1024)(_infer_layout)
        for batch in chunks(batches, "html"):
            layouts, blocks = [], []
            for page in map(read_page, batch["html"].to_pylist()):
                layout, slots = infer_layout_cached(" ".join(page.tokens))
                layouts.append(layout)
                blocks.append(
                    _flag_repeated_blocks(zip(slots, page.blocks, page.link_chars))
                )
            output_batch = batch.drop_columns("html").append_column(
                "layout", pa.array(layouts)
            )
            yield output_batch.append_column(
                "blocks", pa.array(blocks, pa.list_(_BLOCK_TYPE))
            )

    schema = (
        "page_id long, url string, layout string,"
        "blocks array<struct<slot int, text string, link_chars int, is_repeat boolean>>"
    )
    return (
        pages.select(
            F.col("page_id").cast("long"), "url", null_to_empty("html").alias("html")
        )
        .mapInArrow(parse_partition, schema)
        .withColumn(
            "host", F.lower(F.regexp_extract(null_to_empty("url"), _HOST_PATTERN, 1))
        )
        .withColumn("layout_id", F.xxhash64("host", "layout"))
    )


def _flag_repeated_blocks(blocks: Iterable[tuple]) -> list[tuple]:
    """Flag duplicate blocks so they count once, since repeats in a page don't imply a template."""
    first_index: dict[tuple, int] = {}
    return [
        (*block, first_index.setdefault(block, i) < i) for i, block in enumerate(blocks)
    ]


def _infer_layout(tokens: str) -> tuple[str, list[int]]:
    """Return the serialized layout for a page's tokens and the slot index of each block."""
    layout = collapse_repeats(from_tokens(tokens.split()))
    paths = enumerate(layout.slot_paths())
    block_slots = sorted(
        (block, slot) for slot, path in paths for block in path[-1].members
    )
    return str(layout), [slot for _, slot in block_slots]


def infer_wrappers(
    parsed_pages: DataFrame, layouts_per_wrapper: int = LAYOUTS_PER_WRAPPER
) -> DataFrame:
    """Align each host's layouts, returning `host`, the serialized `wrapper` and its `layouts`.

    Each layout entry holds its `layout_id` and article `slots`. Hosts with more than
    `layouts_per_wrapper` layouts are split across several wrappers to limit the work per task.
    """
    layouts_df = materialize(
        parsed_pages.select("layout_id", "host", "layout")
        .distinct()
        .join(_aggregate_layout_stats(parsed_pages), "layout_id")
    )
    n_wrappers = F.ceil(F.count("*") / layouts_per_wrapper).alias("n_wrappers")
    sharded_hosts_df = (
        layouts_df.groupBy("host").agg(n_wrappers).where(F.col("n_wrappers") > 1)
    )
    return (
        salted_join(layouts_df, sharded_hosts_df, ["host"], "left")
        .withColumn("share", F.pmod("layout_id", F.coalesce("n_wrappers", F.lit(1))))
        .groupBy("host", "share")
        .applyInArrow(
            _infer_wrapper,
            "host string, wrapper string, layouts array<struct<layout_id long, slots array<int>>>",
        )
    )


def _aggregate_layout_stats(parsed_pages: DataFrame) -> DataFrame:
    """Aggregate totals and min/max hashes by layout and bucket, per slot and for whole pages."""

    def build_stats(slot: Column, text: Column, link_chars: Column) -> Column:
        return F.struct(
            slot.alias("slot"),
            F.xxhash64(text).alias("hash"),
            F.length(text).alias("chars"),
            link_chars.alias("link_chars"),
        )

    unique_blocks = F.filter("blocks", lambda block: ~block.is_repeat)
    block_stats = F.transform(
        unique_blocks,
        lambda block: build_stats(block.slot, block.text, block.link_chars),
    )
    page_stats = build_stats(
        F.lit(_WHOLE_PAGE_SLOT), F.array_join("blocks.text", "\n"), F.lit(0)
    )
    normalized_hash = F.shiftrightunsigned("hash", 11) / 2.0**53
    bucket_stats_df = (
        parsed_pages.select(
            "layout_id", F.inline(F.array_append(block_stats, page_stats))
        )
        .groupBy(
            "layout_id", "slot", F.pmod("hash", F.lit(_NUM_BUCKETS)).alias("bucket")
        )
        .agg(
            F.min(normalized_hash).alias("lowest"),
            F.max(normalized_hash).alias("highest"),
            F.count("*").alias("n_blocks"),
            F.sum("chars").alias("chars"),
            F.sum("link_chars").alias("link_chars"),
        )
    )
    return bucket_stats_df.groupBy("layout_id").agg(
        F.collect_list(F.struct(*bucket_stats_df.columns[1:])).alias("evidence")
    )


class _LayoutStats:
    """Layout statistics indexed by member: each layout's whole page, followed by its slots."""

    def __init__(self, layouts: pa.Table) -> None:
        sizes = [1 + layout.count(TEXT) for layout in layouts["layout"].to_pylist()]
        self.pages = sizes_to_offsets(np.array(sizes))
        stats = layouts["evidence"].combine_chunks()
        fields = (field.to_numpy() for field in stats.flatten().flatten())
        slot, bucket, min_hash, max_hash, *totals = fields
        member = (
            self.pages[stats.value_parent_indices().to_numpy()]
            + slot
            - _WHOLE_PAGE_SLOT
        )
        self._lowest = np.ones((self.pages[-1], _NUM_BUCKETS), np.float32)
        self._lowest[member, bucket] = np.minimum(min_hash, 0.999)
        self._highest = np.zeros_like(self._lowest)
        self._highest[member, bucket] = np.minimum(max_hash, 0.999)
        self._totals = np.stack(
            [np.bincount(member, values, self.pages[-1]) for values in totals]
        )

    def layouts_of(self, members: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.pages, members, "right") - 1

    def of_slot(self, path: tuple) -> Slot:
        members = np.array(path[-1].members)
        pages = self.pages[np.unique(self.layouts_of(members))]
        n_blocks, chars, link_chars = self._totals[:, members].sum(axis=1)
        n_pages = self._totals[0, pages].sum()
        total_pages = self._totals[0, self.pages[:-1]].sum()
        n_deduplicated_blocks = n_blocks / n_pages * self._distinct(pages)
        novelty = min(1.0, self._distinct(members) / n_deduplicated_blocks)
        return Slot(
            path, n_pages / total_pages, chars / n_pages, link_chars / chars, novelty
        )

    def _distinct(self, members: np.ndarray) -> float:
        """Estimate the distinct count, floored at the stored hash count (exact for small sets)."""
        min_hash = self._lowest[members].min(axis=0)
        max_hash = self._highest[members].max(axis=0)
        n_filled = np.count_nonzero(min_hash < 1)
        n_seen = n_filled + np.count_nonzero(min_hash < max_hash)
        return max(n_seen, _NUM_BUCKETS * n_filled / min_hash.sum(dtype=float))


def _infer_wrapper(layouts: pa.Table) -> pa.Table:
    layouts = layouts.sort_by("layout")
    stats = _LayoutStats(layouts)
    layout_offsets = zip(layouts["layout"].to_pylist(), stats.pages.tolist())
    wrapper = align_all(
        [from_tokens(layout.split(), offset + 1) for layout, offset in layout_offsets]
    )

    # For each layout, map the wrapper slots it uses to the layout's own slot indices.
    slots = [stats.of_slot(path) for path in wrapper.slot_paths()]
    slot_maps: list[dict[Slot, list[int]]] = [{} for _ in range(len(layouts))]
    for slot in slots:
        members = np.array(slot.path[-1].members)
        for member, layout_idx in zip(members, stats.layouts_of(members)):
            slot_maps[layout_idx].setdefault(slot, []).append(
                member - stats.pages[layout_idx] - 1
            )

    content_slots = [slot for slot in slots if not slot.is_furniture]
    novelty = (
        max(content_slots, key=lambda slot: slot.weight * slot.page_share).novelty
        if content_slots
        else 1
    )
    selected_slots = [
        (
            layout_id,
            [
                i
                for slot in select_article_slots(slot_map, novelty)
                for i in slot_map[slot]
            ],
        )
        for layout_id, slot_map in zip(layouts["layout_id"].to_pylist(), slot_maps)
    ]
    layouts_type = pa.list_(
        pa.struct({"layout_id": pa.int64(), "slots": pa.list_(pa.int32())})
    )
    layouts_array = pa.array([selected_slots], layouts_type)
    return pa.table(
        {
            "host": layouts["host"][:1],
            "wrapper": [str(wrapper)],
            "layouts": layouts_array,
        }
    )
