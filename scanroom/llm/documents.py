"""Transformations for document DataFrames, which have an integer `doc_id` and a `text` column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanroom.llm.expressions import null_to_empty, replace_spans


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select the operator inputs `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether the CRC-32 of `doc_id` as a string, mod `n_folds`, is `fold`. False for null."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    return remainder.eqNullSafe(fold)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return the `doc_id`, `text` and boolean `label` of at most `max_rows` labelled documents.

    Documents with the lowest id hashes are selected, so the sample is deterministic. Null ids and
    labels are ignored, as are ids with conflicting labels or texts. Duplicate rows count once.
    """
    consistent_labels = (
        labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(
            F.min(F.col(label_col) != 0).alias("label"),
            F.max(F.col(label_col) != 0).alias("highest"),
        )
        .where(F.col("label") == F.col("highest"))
        .join(select_id_and_text(docs), "doc_id", "left_semi")
    )
    sampled_labels = consistent_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    return (
        select_id_and_text(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(
            F.min("text").alias("text"),
            (F.min(F.xxhash64("text")) == F.max(F.xxhash64("text"))).alias(
                "is_one_text"
            ),
        )
        .where(F.col("is_one_text"))
        .select("doc_id", "text", "label")
    )


def replace_document_spans(
    docs: DataFrame, spans: Column, replacement: str
) -> DataFrame:
    """Replace spans of `text` and update `n_chars` if present, keeping all rows and columns."""
    with_spans = docs.select(F.struct("*").alias("row"), spans.alias("spans"))
    rewritten = with_spans.select(
        "row",
        replace_spans(F.col("row.text"), F.col("spans"), replacement).alias("text"),
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        is_unchanged = F.col("text").eqNullSafe(F.col("row.text"))
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_unchanged, F.col("row.n_chars")).otherwise(length)
        )
    return rewritten.select(row.alias("row")).select("row.*")
