"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUT_DIR

`DATA_DIR` contains the tables `documents`, `labels` and `benchmark`. Every stage except the last
returns rows of its input and preserves the input schema. All stages accept null and duplicate ids,
null texts and empty tables; see each stage's docstring for how they are handled.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanroom.llm import decontamination, packing, quality, secret_scan, simhash
from scanroom.llm.encoding import resolve_tokenizer_path
from scanroom.llm.queries import BYTE_TOKENIZER, PACKED_END_ID, read_table
from scanroom.session import build_session
from scanroom.sinks.scratch import scratch_tables


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short or repetitive, or that the learned rules reject."""
    training_dfs = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    return quality.QualityFilter().learn(*training_dfs).apply(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates and repeated rows, keeping the lowest id in each cluster."""
    return simhash.drop_near_duplicates(
        docs, simhash.SimHash(shingle_words=4, max_distance=4)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item. Null texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and update `n_chars`. All rows are kept and other texts are unchanged."""
    return secret_scan.mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into sequences, one row per chunk. A null text becomes one end token."""
    chunks_df = packing.chunk_documents(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), PACKED_END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.assign_to_sequences(
        chunks_df.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scans", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed chunks.

    Each stage reads the previous stage's output from Parquet in the shared directory, so losing an
    executor recomputes at most one stage. Packing materializes its chunks, so the scratch tables
    can be deleted afterwards.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline and write its sequences, padded with the end token."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    args = parser.parse_args()
    chunks_df = run(build_session("corpus-pipeline"), args.data_dir)
    packing.assemble_sequences(chunks_df, PACKED_END_ID).write.parquet(args.out_dir)


if __name__ == "__main__":
    main()
