"""Count tokens per document section or field.

Tokenizing sections separately would miscount tokens that cross a boundary. Instead, the full text
is tokenized once and token spans are joined to the sections they overlap. Both sides of this
interval join come from the same row, so it needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanroom.errors import SettingsError
from scanroom.llm.batches import (
    sizes_to_offsets,
    chunks,
    to_list_array,
    parent_indices,
    concat_ranges,
    to_struct_array,
    segment_sums,
)
from scanroom.llm.encoding import Encoder, broadcast_encoder
from scanroom.llm.expressions import let, null_to_empty, prefix_scan

# How to attribute a token that overlaps multiple sections: to the section with the largest
# character overlap (ties go to the first), the first listed section, or the last listed section.
ATTRIBUTION_RULES = ("majority", "first", "last")

_SECTIONS_TYPE = "array<struct<name string, start long, end long>>"


def line_sections(text: Column | str) -> Column:
    """Return one section per line, newline included. The first is named `lead`, the rest `body`."""

    def build_sections(lines: Column) -> Column:
        names = F.transform(
            lines, lambda _, i: F.when(i == 0, "lead").otherwise("body")
        )
        n_newlines = F.size(lines) - 1
        lengths = F.transform(
            lines, lambda line, i: F.length(line) + (i < n_newlines).cast("int")
        )
        return _sections_from_lengths(names, lengths, gap=0)

    return let(F.split(null_to_empty(text), "\n"), build_sections)


def concat_fields_with_sections(
    fields: Mapping[str, Column | str], separator: str
) -> tuple[Column, Column]:
    """Return the fields joined by `separator` and a section per field, treating nulls as empty."""
    values = [null_to_empty(value) for value in fields.values()]
    sections = _sections_from_lengths(
        F.lit(list(fields)), F.array(*map(F.length, values)), len(separator)
    )
    return F.concat_ws(separator, *values), sections


def _sections_from_lengths(names: Column, lengths: Column, gap: int) -> Column:
    def build_section(part: Column) -> Column:
        end = part["reach"] - gap
        return F.struct(
            part["name"].alias("name"),
            (end - part["n"]).alias("start"),
            end.alias("end"),
        )

    cumulative_lengths = prefix_scan(F.transform(lengths, lambda length: length + gap))
    parts = F.arrays_zip(names, lengths, cumulative_lengths)
    return F.transform(
        parts.cast("array<struct<name string, n long, reach long>>"), build_section
    )


def count_section_tokens(
    docs: DataFrame,
    sections: Column,
    tokenizer_path: str,
    rule: str = "majority",
    text: Column | str = "text",
) -> DataFrame:
    """Count tokens per section, attributing each token to at most one section.

    `rule` must be one of `ATTRIBUTION_RULES`. `sections` is an array of (`name`, `start`, `end`)
    structs with offsets in code points. Sections may overlap, leave gaps or be empty, and are
    clipped to the text. A null bound is treated as 0.

    Returns one row per section: `doc_id`, the `section` index, the three section fields,
    `n_tokens`, how many of those cross the section's boundaries (`n_crossing`), the document total
    (`doc_tokens`) and the number of tokens that overlap no section (`unassigned_tokens`).

    Each row is a separate document, even with a null or duplicate id. Null text is treated as
    empty, and a document with no sections produces one row with a null section. Other columns are
    ignored.
    """
    if rule not in ATTRIBUTION_RULES:
        raise SettingsError(f"the rule must be one of {', '.join(ATTRIBUTION_RULES)}")
    get_encoder = broadcast_encoder(tokenizer_path, with_spans=True)

    def attribute_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", limit=2 << 20):
            yield _attribute_tokens(batch, get_encoder(), rule)

    inputs = docs.select(
        F.col("doc_id").cast("long"),
        null_to_empty(text).alias("text"),
        F.coalesce(sections.cast(_SECTIONS_TYPE), F.array()).alias("sections"),
    )
    doc_counts = inputs.mapInArrow(
        attribute_batches,
        "doc_id long, doc_tokens long, unassigned_tokens long, sections array<struct<"
        "name string, start long, end long, n_tokens long, n_crossing long>>",
    )
    exploded = doc_counts.select(
        "*", F.posexplode_outer("sections").alias("section", "counts")
    )
    return exploded.select(
        "doc_id", "section", "counts.*", "doc_tokens", "unassigned_tokens"
    )


def _attribute_tokens(
    batch: pa.RecordBatch, encoder: Encoder, rule: str
) -> pa.RecordBatch:
    tokens, token_offsets = encoder.tokens(batch["text"])
    token_starts = tokens[:, 1]
    token_ends = tokens[:, 2]
    n_sections = pc.list_value_length(batch["sections"]).to_numpy()
    names, *bounds = batch["sections"].flatten().flatten()
    doc_idx = parent_indices(n_sections)
    n_chars = pc.utf8_length(batch["text"]).to_numpy()
    clipped = (
        bound.fill_null(0).to_numpy().clip(0, n_chars[doc_idx]) for bound in bounds
    )
    starts, ends = (
        (sizes_to_offsets(n_chars)[doc_idx] + bound).astype(tokens.dtype)
        for bound in clipped
    )

    # Interval join: tokens are sorted by position, so each section overlaps a contiguous range.
    first_token_idx = np.searchsorted(token_ends, starts, "right")
    n_pairs = np.where(
        starts < ends, np.searchsorted(token_starts, ends) - first_token_idx, 0
    ).clip(0)
    section_idx = parent_indices(n_pairs)
    token_idx = concat_ranges(first_token_idx, n_pairs)
    pair_starts = token_starts[token_idx]
    pair_ends = token_ends[token_idx]
    overlap = np.minimum(pair_ends, ends[section_idx]) - np.maximum(
        pair_starts, starts[section_idx]
    )

    sections_per_token = np.bincount(token_idx, minlength=len(tokens))
    conflicts = np.flatnonzero((sections_per_token > 1)[token_idx])
    priority = {
        "majority": overlap[conflicts],
        "first": -section_idx[conflicts],
        "last": section_idx[conflicts],
    }[rule]
    conflicts = conflicts[
        np.lexsort((-priority.astype(np.int64), token_idx[conflicts]))
    ]
    is_assigned = np.ones(len(token_idx), bool)
    is_assigned[conflicts[1:][np.diff(token_idx[conflicts]) == 0]] = False

    counts = to_struct_array(
        name=names,
        start=bounds[0],
        end=bounds[1],
        n_tokens=segment_sums(is_assigned, sizes_to_offsets(n_pairs)),
        n_crossing=segment_sums(
            is_assigned & (overlap < pair_ends - pair_starts), sizes_to_offsets(n_pairs)
        ),
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "doc_tokens": np.diff(token_offsets),
            "unassigned_tokens": segment_sums(sections_per_token == 0, token_offsets),
            "sections": to_list_array(counts, sizes_to_offsets(n_sections)),
        }
    )
