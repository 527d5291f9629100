"""Parse batch page indexes, which list one document folder and its page count per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanroom.functions import paths
from scanroom.operators.subtrees import files
from scanroom.vocabulary import DATA, PAGE_INDEX

# A folder and an unsigned count that fits a bigint, delimited by spaces or tabs. CRLF is allowed.
_VALID_LINE = r"\A[ \t]*+([^ \t]++)[ \t]++([0-9]{1,18})\r?[ \t]*+\z"


def page_counts(listing: DataFrame) -> DataFrame:
    """Parse pending batches' valid index lines to `batch_name`, `line_no`, `folder` and `pages`."""
    lines = (
        files(listing, DATA, suffix=f"/{PAGE_INDEX}")
        .where(paths.depth() == 2)
        .select(
            paths.take_segments(1).alias("batch_name"),
            F.posexplode(F.split("file_text", "\n")).alias("position", "line"),
        )
    )
    return lines.where(F.col("line").rlike(_VALID_LINE)).select(
        "batch_name",
        (F.col("position") + 1).alias("line_no"),
        F.regexp_extract("line", _VALID_LINE, 1).alias("folder"),
        F.regexp_extract("line", _VALID_LINE, 2).try_cast("long").alias("pages"),
    )
