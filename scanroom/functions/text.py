"""Column expressions for parsing text and formatting report lines."""

from __future__ import annotations

from collections.abc import Iterable
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from scanroom.functions.columns import any_of

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def field(text: Column | str, separator: str, position: int) -> Column:
    """Return the field at a 1-based position; empty if missing. Faster than `split_part`."""
    prefix = F.substring_index(F.concat(text, F.lit(separator)), separator, position)
    return F.substring_index(prefix, separator, -1)


def starts_with_any(text: Column, prefixes: Iterable[str]) -> Column:
    """Return whether the text starts with any of the literal prefixes."""
    return any_of(text.startswith(prefix) for prefix in prefixes)


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def split_lines(text: Column | str) -> Column:
    """Split text into lines, ignoring one trailing newline. Null or empty text returns `[]`."""
    lines = F.split(F.regexp_replace(text, r"\n\z", ""), "\n")
    return F.when(F.length(text) > 0, lines).otherwise(F.array().cast("array<string>"))


def format_template(template: str) -> Column:
    """Replace `{column}` placeholders with column values, treating null as an empty string."""
    parts = []
    for literal, column, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if column:
            parts.append(F.col(column).cast("string"))
    return F.concat_ws("", *parts)


def to_csv_line(*columns: str) -> Column:
    """Format the columns as one CSV record, quoting values as needed."""
    return F.to_csv(F.struct(*columns), _CSV_OPTIONS)
