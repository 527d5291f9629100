"""Column expressions for `/`-separated relative paths.

Functions read the `rel_path` column by default.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from scanroom.functions.text import field, starts_with_any
from scanroom.vocabulary import BATCH_PREFIXES


def _to_column(path: Column | str) -> Column:
    return F.col(path) if isinstance(path, str) else path


def name(path: Column | str = "rel_path") -> Column:
    """Return the basename (the last path segment)."""
    return F.substring_index(path, "/", -1)


def depth(path: Column | str = "rel_path") -> Column:
    """Return the number of path segments."""
    return F.octet_length(path) - F.octet_length(F.replace(path, F.lit("/"))) + 1


def segment(position: int, path: Column | str = "rel_path") -> Column:
    """Return the segment at a 1-based position, or an empty string if the path is too short."""
    return field(path, "/", position)


def take_segments(n_segments: Column | int, path: Column | str = "rel_path") -> Column:
    """Return the first `n_segments` segments as a path. A negative count takes from the end."""
    return F.call_function(
        "substring_index", _to_column(path), F.lit("/"), F.lit(n_segments)
    )


def segments_from(position: Column | int, path: Column | str = "rel_path") -> Column:
    """Return the path suffix starting at a 1-based segment position."""
    return take_segments(position - depth(path) - 1, path)


def parent(path: Column | str = "rel_path") -> Column:
    """Return the parent path, or an empty string for a top-level entry."""
    return take_segments(depth(path) - 1, path)


def truncate_after_last_match(pattern: str, path: Column | str = "rel_path") -> Column:
    """Truncate the path after the last segment matching the regex; empty if none matches."""
    return F.regexp_extract(path, rf"(?s)\A(?:.*/)?(?:{pattern})(?=/|\z)", 0)


def parent_folder_name(default: str, path: Column | str = "rel_path") -> Column:
    """Return the name of the parent folder, or `default` for a top-level entry."""
    return F.when(is_top_level(path), default).otherwise(
        take_segments(1, take_segments(-2, path))
    )


def is_top_level(path: Column | str = "rel_path") -> Column:
    """Return whether the entry is directly under the root of its area."""
    return ~_to_column(path).contains("/")


def is_hidden(path: Column | str = "rel_path") -> Column:
    """Return whether the basename starts with a dot."""
    return name(path).startswith(".")


def is_named(entry_name: str, path: Column | str = "rel_path") -> Column:
    """Return whether the basename equals `entry_name`, at any depth."""
    return name(path) == entry_name


def is_marker(marker: str, path: Column | str = "rel_path") -> Column:
    """Return whether the entry is a marker file with the given name inside a folder."""
    return _to_column(path).endswith(f"/{marker}")


def is_batch_named(
    path: Column | str = "rel_path", prefixes: Iterable[str] = BATCH_PREFIXES
) -> Column:
    """Return whether the basename starts with a batch folder prefix."""
    return starts_with_any(name(path), prefixes)


def join(*segments: Column | str) -> Column:
    """Join columns into a path."""
    return F.concat_ws("/", *segments)
