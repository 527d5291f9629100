"""Queries that run each operator with production settings on the tables in a data directory.

Large outputs such as token ids and item lists are reduced to digests, so that two runs are easy to
compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanroom.llm import (
    decontamination,
    likelihood,
    main_text,
    packing,
    quality,
    simhash,
    token_counts,
    token_files,
    toxicity,
)
from scanroom.llm.documents import in_fold
from scanroom.llm.encoding import resolve_tokenizer_path
from scanroom.sinks.scratch import new_scratch_path
from scanroom.sources.tables import table_path

# Vocabulary files in the tokenizer directory, and the end-of-document token id for each use case.
BYTE_TOKENIZER = "byte_bpe_50k.json"
PACKED_END_ID = 1
WORD_TOKENIZER = "word_bpe_49k.json"
STORED_END_ID = 2
PIECE_VOCABULARY = "piece_bpe_32k.model"

TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `pages` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed 2048-token training sequences."""
    docs = read_table(spark, data_dir, "documents")
    chunks = packing.chunk_documents(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), PACKED_END_ID
    )
    return packing.assign_to_sequences(
        chunks.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a quarter of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    train_labels = read_table(spark, data_dir, "labels").where(~held_out)
    model = toxicity.train_toxicity_model(docs, train_labels)
    scores = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scores.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, filter result and first matching learned rule, if any."""
    docs = read_table(spark, data_dir, "documents")
    quality_filter = quality.QualityFilter().learn(
        docs, read_table(spark, data_dir, "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_filter.judge(docs).select(
        "doc_id", *count_cols, "base_failed", "kept", "rule"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the lowest id in its connected component.

    Documents are connected when their fingerprints are within a Hamming distance of 4.
    """
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a subword model fitted to 90% of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 10)
    word_counts = likelihood.count_words(docs, ~held_out)
    model = likelihood.PieceModel.from_sentencepiece(
        resolve_tokenizer_path(PIECE_VOCABULARY)
    )
    scores = likelihood.score_documents(docs, word_counts, model.adapted(word_counts))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each line of each document, tokenizing the full text once."""
    return token_counts.count_section_tokens(
        read_table(spark, data_dir, "documents"),
        token_counts.line_sections("text"),
        resolve_tokenizer_path(BYTE_TOKENIZER),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    texts = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and the items they match."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return decontamination.find_leaks(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files in the shared scratch directory and read them back."""
    output_dir = new_scratch_path(spark)
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, output_dir, resolve_tokenizer_path(WORD_TOKENIZER), STORED_END_ID
    )
    stored = token_files.read_token_files(spark, output_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
