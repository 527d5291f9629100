"""Helpers for distributing functions, models and side tables to executors."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, TypeVar

import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from scanroom.functions.columns import total
from scanroom.llm.batches import chunks
from scanroom.sinks.folders import Folder
from scanroom.sinks.scratch import new_scratch_path

Data = TypeVar("Data")
Built = TypeVar("Built")

# Data that scales with the input is broadcast only if its measured size is within this threshold.
BROADCAST_BYTES = 16 << 20


def broadcast_with_worker_cache(
    data: Data, build: Callable[[Data], Built]
) -> Callable[[], Built]:
    """Broadcast raw `data` and return a getter for `build(data)`, cached per worker."""
    broadcast = SparkSession.active().sparkContext.broadcast({"data": data})

    def get_or_build() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["data"])
        return broadcast.value["built"]

    return get_or_build


def map_chunks(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    kind: pa.DataType,
    **size: int,
) -> Column:
    """Apply `func` to chunks of texts in an Arrow UDF, returning a column of type `kind`.

    Nulls are treated as empty strings.
    """

    @F.arrow_udf(from_arrow_type(kind))
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in chunks(batches, **size):
            yield func(texts.fill_null("")).cast(kind)

    return map_batches(text)


def map_texts(
    text: Column | str, func: Callable[[bytes], object], kind: pa.DataType
) -> Column:
    """Apply `func` to each text's UTF-8 bytes, returning a column of type `kind`.

    Nulls are treated as empty strings.
    """

    def apply_to_chunk(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, texts.cast(pa.large_binary()).to_pylist())), kind
        )

    return map_chunks(text, apply_to_chunk, kind)


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Return a directory's fully qualified URI, converting Hadoop's S3 schemes to Arrow's."""
    return re.sub("^s3[an]:", "s3:", Folder(spark, path).uri)


class SideTable(NamedTuple):
    """A table scanned by every task: its measured size and a callable that returns its blocks."""

    n_bytes: int
    blocks: Callable[[], Iterable]


def build_side_table(
    rows: DataFrame,
    row_bytes: Column,
    prepare: Callable[[pa.RecordBatch], object],
    limit: int = BROADCAST_BYTES,
) -> SideTable:
    """Make `rows` available to every task, applying `prepare` to blocks of about `limit` bytes.

    Tables within the limit are broadcast and prepared once per worker. Larger tables are streamed
    from Parquet files in the shared scratch directory.
    """
    n_rows, n_bytes = rows.agg(F.count("*"), total(row_bytes)).first()
    if n_bytes <= limit:
        arrow_table = rows.toArrow().combine_chunks()
        get_blocks = broadcast_with_worker_cache(
            arrow_table, lambda table: list(map(prepare, table.to_batches()))
        )
        return SideTable(n_bytes, get_blocks)
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    uri = to_arrow_uri(rows.sparkSession, path)
    rows_per_block = max(1, n_rows * limit // n_bytes)

    def stream_blocks() -> Iterable:
        fs, base_path = FileSystem.from_uri(uri)
        dataset = ds.dataset(base_path, filesystem=fs, format="parquet")
        batches = dataset.to_batches(
            batch_size=rows_per_block, batch_readahead=1, fragment_readahead=1
        )
        return map(prepare, batches)

    return SideTable(n_bytes, stream_blocks)
