"""Spark expressions for text spans. Offsets are zero-based code points, and ends are exclusive."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_lit(value: object, schema: str) -> Column:
    """Build a nested literal via JSON, so it takes one JVM call and is parsed once per plan."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it in a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an array's inclusive prefix scan. Stride doubling takes O(n log n), not O(n²)."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(initial: Column) -> Column:
        last_step = F.floor(F.log2(F.greatest(F.size(initial), F.lit(1))))
        return F.aggregate(F.sequence(F.lit(0), last_step), initial, scan_step)

    return let(values, scan)


def find_match_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Return the `start` and `end` of each leftmost regex match, with its `group` as `value`."""

    def make_span(match: Column, end: Column) -> Column:
        return F.struct((end - F.length(match)).alias("start"), end.alias("end"))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        deltas = F.zip_with(
            gaps, matches, lambda a, b: (F.length(a) + F.length(b)).cast("long")
        )
        values = F.regexp_extract_all(text, F.lit(pattern), group) if group else matches
        positions = F.zip_with(matches, prefix_scan(deltas), make_span)
        spans = F.zip_with(
            positions, values, lambda span, value: span.withField("value", value)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def running_max_ends(spans: Column) -> Column:
    """Return the maximum `end` before each span (0 for the first), then the overall maximum."""
    return prefix_scan(F.array_prepend(spans["end"], F.lit(0).cast("long")), F.greatest)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span with `replacement`. Spans must be sorted by `start`.

    Overlapping or adjacent spans are merged. Text with no spans is unchanged, even if null.
    """

    def rewrite(spans: Column, chars: Column, max_ends: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def rewrite_segment(span: Column, i: Column) -> Column:
            is_disjoint = (i == 0) | (span.start > max_ends[i])
            return F.when(
                is_disjoint,
                F.concat(substring(max_ends[i], span.start), F.lit(replacement)),
            )

        suffix = substring(max_ends[F.size(spans)], F.size(chars))
        return F.concat(F.array_join(F.transform(spans, rewrite_segment), ""), suffix)

    def rewrite_if_needed(spans: Column) -> Column:
        rewritten = let(
            F.split(text, ""),
            lambda chars: let(
                running_max_ends(spans), lambda ends: rewrite(spans, chars, ends)
            ),
        )
        return F.when(F.size(spans) > 0, rewritten).otherwise(text)

    return let(spans, rewrite_if_needed)
