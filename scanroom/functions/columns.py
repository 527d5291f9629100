"""General-purpose column expressions with no direct Spark built-in."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike `dropna`, this is pushed down to the scan."""
    return reduce(operator.and_, (F.col(column).isNotNull() for column in columns))


def any_of(conditions: Iterable[Column]) -> Column:
    """Return whether any of the conditions is true."""
    return reduce(operator.or_, conditions, F.lit(False))


def total(column: Column | str) -> Column:
    """Sum the column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def map_lookup(column: str, mapping: Mapping[object, object]) -> Column:
    """Look up the column's value in a small mapping, returning null if the key is missing."""
    return F.coalesce(
        *(F.when(F.col(column) == key, value) for key, value in mapping.items())
    )


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into the given rows of literals or columns. Use within `select`."""
    row_fields = (
        [F.lit(value).alias(name) for name, value in row.items()] for row in rows
    )
    return F.inline(F.array(*map(F.struct, row_fields)))


def hash_bucket(keys: Sequence[Column | str], n_buckets: int) -> Column:
    """Hash the keys to a deterministic bucket id in `[0, n_buckets)`."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).cast("int")
