"""Compute document likelihoods under a unigram language model over subword pieces.

A text's probability is the sum over all its segmentations (Kudo, 2018). Pieces never span
whitespace, so the sum factorizes over words. Each distinct word in the corpus is therefore scored
once, and word scores are summed per document. Frequent words are looked up in a size-bounded
broadcast table, which keeps hot keys out of the join used for the remaining words.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from scanroom.functions.columns import total
from scanroom.llm.batches import (
    NOT_WHITE_SPACE,
    chunks,
    to_list_array,
    split_words,
    segment_sums,
)
from scanroom.llm.documents import select_id_and_text
from scanroom.llm.lattice import Lattice, PieceTrie
from scanroom.llm.tasks import map_chunks, broadcast_with_worker_cache
from scanroom.sinks.scratch import materialize

# End-of-document token, also used as its own piece. Words contain no whitespace, so none collide.
END_TOKEN = "\n"

FREQUENT_WORD_BYTES = 64 << 20

_LATTICE_BYTES = 1 << 18
_VALID_PIECE_PATTERN = re.compile(rb" ?[^\sA-Z]*")
_SUM_COLUMNS = ("n_known", "base_score", "score")


@dataclass(frozen=True)
class PieceModel:
    """UTF-8 pieces and their natural log probabilities. A leading space marks a word start."""

    pieces: list[bytes]
    log_probs: np.ndarray

    @classmethod
    def from_sentencepiece(cls, path: str) -> PieceModel:
        """Load pieces and scores from a SentencePiece model, adding byte fallback pieces.

        Unigram scores are log probabilities. BPE scores are ranks, which are converted to
        probabilities using Zipf's law. Pieces that cannot occur in a lowercased word are dropped.
        """
        processor = SentencePieceProcessor(model_file=path)
        special_checks = (processor.is_control, processor.is_unknown, processor.is_byte)
        ids = [
            i
            for i in range(len(processor))
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array(processor.get_score(ids))
        ranks = np.argsort(np.argsort(-scores, kind="stable"))
        raw_weights = (
            1 / (ranks + 10) if (scores == scores.round()).all() else np.exp(scores)
        )
        weights = Counter(
            {bytes([byte]): raw_weights.min() / 10 for byte in range(256)}
        )
        for piece, weight in zip(processor.id_to_piece(ids), raw_weights):
            if _VALID_PIECE_PATTERN.fullmatch(
                piece_bytes := piece.replace("▁", " ").encode()
            ):
                weights[piece_bytes] += weight
        return cls(
            list(weights), np.log(np.array(list(weights.values())) / weights.total())
        )

    def adapted(
        self, word_counts: DataFrame, n_iter: int = 2, prior: float = 1000
    ) -> PieceModel:
        """Return a model with the same pieces, refit to training words by expectation maximization.

        The current model contributes `prior` pseudocounts in total, so no probability drops to 0.
        """
        get_trie, log_probs = (
            broadcast_with_worker_cache(self.pieces, PieceTrie),
            self.log_probs,
        )
        train_df = word_counts.where(F.col("n_train") > 0).select(
            _word_with_boundary_marker().alias("word"), "n_train"
        )

        def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            partial_counts = np.zeros(len(log_probs))
            for batch in chunks(batches, "word", _LATTICE_BYTES):
                lattice = Lattice(batch["word"], get_trie())
                partial_counts += lattice.expected_counts(
                    log_probs, batch["n_train"].to_numpy()
                )
            yield pa.record_batch(
                {
                    "piece": np.flatnonzero(partial_counts),
                    "uses": partial_counts[partial_counts > 0],
                }
            )

        for _ in range(n_iter):
            counts_df = (
                train_df.mapInArrow(run_e_step, "piece long, uses double")
                .groupBy("piece")
                .sum("uses")
            )
            piece_ids, piece_counts = (
                column.to_numpy() for column in counts_df.toArrow().columns
            )
            counts = prior * np.exp(self.log_probs) + np.bincount(
                piece_ids, piece_counts, len(log_probs)
            )
            log_probs = np.log(counts / counts.sum())
        return PieceModel(self.pieces, log_probs)

    def log10_probability(self, text: Column) -> Column:
        """Return a non-empty string's log10 marginal, using the forward algorithm in log space."""
        get_trie = broadcast_with_worker_cache(self.pieces, PieceTrie)
        log_probs = self.log_probs

        def score_chunk(words: pa.Array) -> pa.Array:
            return pa.array(
                Lattice(words, get_trie()).log_marginals(log_probs) / math.log(10)
            )

        return map_chunks(text, score_chunk, pa.float64(), limit=_LATTICE_BYTES)


def _word_with_boundary_marker() -> Column:
    return F.when(F.col("word") == END_TOKEN, END_TOKEN).otherwise(
        F.concat(F.lit(" "), "word")
    )


def count_words(docs: DataFrame, is_training: Column) -> DataFrame:
    """Count occurrences of each `word` in training rows (`n_train`) and in all rows (`n_all`).

    Text is ASCII-lowercased and split on ASCII whitespace. Each row adds one `END_TOKEN`, even if
    its text is null. A null `is_training` is treated as false.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            words = split_words(pc.ascii_lower(batch["text"]), NOT_WHITE_SPACE)
            train_mask = batch["trains"].to_numpy(zero_copy_only=False)
            n_distinct = len(words.vocabulary)
            train_codes = words.codes[np.repeat(train_mask, np.diff(words.bounds))]
            yield pa.record_batch(
                {
                    "word": pa.concat_arrays([words.vocabulary, pa.array([END_TOKEN])]),
                    "n_train": np.append(
                        np.bincount(train_codes, minlength=n_distinct), train_mask.sum()
                    ),
                    "n_all": np.append(np.bincount(words.codes), len(batch)),
                }
            )

    counts_df = (
        docs.select("text", F.coalesce(is_training, F.lit(False)).alias("trains"))
        .mapInArrow(count_partition, "word string, n_train long, n_all long")
        .groupBy("word")
        .agg(F.sum("n_train").alias("n_train"), F.sum("n_all").alias("n_all"))
    )
    return materialize(counts_df)


def score_documents(
    docs: DataFrame,
    word_counts: DataFrame,
    model: PieceModel,
    smoothing: float = 0.1,
    frequent_word_bytes: int = FREQUENT_WORD_BYTES,
) -> DataFrame:
    """Compute each document's `score`, the log10 probability of its words and `END_TOKEN`.

    `word_counts` must come from `count_words` on the same documents. `base_score` is a baseline
    from a word-level model with additive `smoothing`. `n_tokens` counts the words and end token,
    `n_known` counts those seen in training, and `train_tokens` is the total training token count.

    Returns one row per input row, including null or duplicate ids. Null text is treated as empty.
    With no training rows, scores are those of the supplied model. Other columns are ignored.
    """
    n_train, n_all = F.col("n_train"), F.col("n_all")
    train_tokens, n_distinct, all_tokens = word_counts.agg(
        total(n_train), F.count_if(n_train > 0), total(n_all)
    ).first()
    base_score = F.log10(
        (n_train + smoothing) / (train_tokens + smoothing * (n_distinct + 1))
    )
    # Bound the broadcast size: a word's token share must be at least its share of the byte budget.
    is_frequent = (
        n_all / max(1, all_tokens)
        >= (F.octet_length("word") + 24) / frequent_word_bytes
    )
    scored_df = word_counts.withColumn(
        "score", model.log10_probability(_word_with_boundary_marker())
    )
    score_columns = [
        (n_train > 0).cast("long").alias("n_known"),
        base_score.alias("base_score"),
        "score",
    ]

    # Rows with the same id and text are aggregated together, then exploded back into duplicates.
    key_columns = ["doc_id", "text_hash"]
    frequent_scores = (
        scored_df.where(is_frequent).select("word", *score_columns).toArrow()
    )
    partial_sums_df = materialize(_sum_frequent_words(docs, frequent_scores))
    rare_scores_df = (
        partial_sums_df.select(*key_columns, F.explode("rare_words").alias("word"))
        .join(scored_df.where(~is_frequent).select("word", "n_train", "score"), "word")
        .select(*key_columns, *score_columns)
    )
    n_copies = F.count("n_tokens")
    return (
        partial_sums_df.drop("rare_words")
        .unionByName(rare_scores_df, allowMissingColumns=True)
        .groupBy(*key_columns)
        .agg(
            F.max("n_tokens").alias("n_tokens"),
            *((F.sum(name) / n_copies).alias(name) for name in _SUM_COLUMNS),
            n_copies.alias("n_copies"),
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "n_copies")))
        .select(
            "doc_id",
            "n_tokens",
            F.col("n_known").cast("long"),
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
        )
    )


def _sum_frequent_words(docs: DataFrame, frequent_scores: pa.Table) -> DataFrame:
    """Sum each row's frequent-token scores and collect its remaining tokens in `rare_words`."""
    get_lookup = broadcast_with_worker_cache(
        frequent_scores, lambda table: table.combine_chunks()
    )

    def sum_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            words = split_words(pc.ascii_lower(batch["text"]), NOT_WHITE_SPACE)
            vocabulary = pa.concat_arrays([words.vocabulary, pa.array([END_TOKEN])])
            codes = np.insert(words.codes, words.bounds[1:], len(words.vocabulary))
            offsets = words.bounds + np.arange(len(words.bounds))
            scores = get_lookup().take(pc.index_in(vocabulary, get_lookup()["word"]))
            rare_positions = np.flatnonzero(scores["word"].is_null().to_numpy()[codes])
            sums = {
                name: segment_sums(scores[name].fill_null(0).to_numpy()[codes], offsets)
                for name in _SUM_COLUMNS
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "n_tokens": np.diff(offsets),
                    **sums,
                    "rare_words": to_list_array(
                        vocabulary.take(codes[rare_positions]),
                        np.searchsorted(rare_positions, offsets),
                    ),
                }
            )

    schema = (
        "doc_id long, text_hash long, n_tokens long, n_known long, base_score double, score double,"
        "rare_words array<string>"
    )
    return (
        select_id_and_text(docs)
        .withColumn("text_hash", F.xxhash64("text"))
        .mapInArrow(sum_scores, schema)
    )
