"""Readers for CSV exports of the workflow tables and for the review feed's text files."""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from scanroom.functions.columns import all_not_null
from scanroom.operators.histories import Histories
from scanroom.sinks.scratch import Materializer, materialize
from scanroom.sources.schemas import SCHEMAS, require_columns

# RFC 4180 quoting with a header. Leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Holds the raw text of a row whose field count doesn't match the header.
CORRUPT_RECORD_COLUMN = "_row"

# The number of low bits that `monotonically_increasing_id` uses for the row index in a partition.
_ROW_POSITION_BITS = 33


def _read_csv_as_strings(
    spark: SparkSession, path: str, table: str, multi_line: bool
) -> DataFrame:
    """Read every column in the header as a string, plus `CORRUPT_RECORD_COLUMN`."""
    [header] = spark.read.text(path, lineSep="\n").first() or [""]
    [column_names] = csv.reader([header])
    require_columns(table, column_names)
    # If the parser auto-detects the line separator, it also normalizes line endings inside values.
    line_sep = "\r\n" if header.endswith("\r") else "\n"
    schema = StructType(
        [
            StructField(name, StringType())
            for name in [*column_names, CORRUPT_RECORD_COLUMN]
        ]
    )
    return spark.read.options(
        **CSV_DIALECT, columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN
    ).csv(path, schema, multiLine=multi_line, lineSep=line_sep, enforceSchema=False)


def read_export(
    spark: SparkSession, path: str, table: str, multi_line: bool = True
) -> DataFrame:
    """Read a CSV export and cast it to its table's schema, retaining rows with invalid values.

    A value that can't be cast becomes null. `bad_column` names the row's first such column, or
    `CORRUPT_RECORD_COLUMN` if the row has missing or extra fields, and `raw` holds an invalid row's
    original strings. Raises `SchemaError` if the header lacks a declared column; a file whose
    header differs from the others fails when it is read.

    Values may contain newlines, so each file is read by a single task. If they never do, disable
    `multi_line` to let Spark split large files.
    """
    schema = SCHEMAS[table]
    typed_columns = [
        F.nullif(c.name, F.lit("")).try_cast(c.dataType).alias(c.name) for c in schema
    ]
    cast_failures = [
        F.when((F.col("raw")[name] != "") & ~all_not_null(name), name)
        for name in schema.names
    ]
    is_corrupt = F.col("raw")[CORRUPT_RECORD_COLUMN].isNotNull()
    return (
        _read_csv_as_strings(spark, path, table, multi_line)
        .select(*typed_columns, F.struct("*").alias("raw"))
        .withColumn(
            "bad_column",
            F.coalesce(F.when(is_corrupt, CORRUPT_RECORD_COLUMN), *cast_failures),
        )
        .select(
            *schema.names,
            "bad_column",
            F.when(all_not_null("bad_column"), F.col("raw")).alias("raw"),
        )
    )


def read_feed_files(
    spark: SparkSession, path: str, materializer: Materializer = materialize
) -> DataFrame:
    """Read the hourly review lists as `review_feed_line` rows.

    `seq` increases monotonically, with gaps, by file path and then by line position. Large files
    are split into blocks. Each task numbers its own lines, so only the blocks need a global order.
    """
    block_keys = ["file_path", "file_block_start"]
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("value").alias("line_text"),
        *(f"_metadata.{column}" for column in block_keys),
    )
    blocks = materializer(lines.select(F.lit(0).alias("feed"), *block_keys).distinct())
    ordered_blocks = Histories.of(blocks, ["feed"], block_keys).with_total_before(
        "pos", F.lit(1)
    )
    block_positions = ordered_blocks.rows().select(*block_keys, "pos")
    row_position = F.monotonically_increasing_id().bitwiseAND(2**_ROW_POSITION_BITS - 1)
    return (
        lines.withColumn("place", row_position)
        .join(block_positions, block_keys)
        .select(
            (F.shiftleft("pos", _ROW_POSITION_BITS) + F.col("place")).alias("seq"),
            "line_text",
        )
    )
