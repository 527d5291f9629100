"""Filter low-quality documents with interpretable rules learned from labelled data."""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanroom.llm.decision_lists import Rule, first_matching_rule, learn_rules
from scanroom.llm.documents import sample_labelled_documents
from scanroom.llm.tasks import map_texts

# UTF-8 bytes counted by each statistic. Every code point has exactly one byte outside 0x80-0xBF.
_COUNTED_BYTES = {
    "word_chars": bytes(
        {*range(0x80), *range(0xC0, 0x100)} - set(string.whitespace.encode())
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_marks": string.punctuation.encode(),
}
_BYTE_CLASSES = np.array(
    [
        [byte in class_bytes for byte in range(256)]
        for class_bytes in _COUNTED_BYTES.values()
    ],
    int,
)
_WORD_COUNTS = (
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)
_STATISTICS_TYPE = pa.struct(
    dict.fromkeys([*_WORD_COUNTS, *_COUNTED_BYTES], pa.int64())
)

# Ratio features available to rules in addition to `n_words`, as (numerator, denominator).
_RATIOS = {
    "chars_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "marks_per_word": ("n_marks", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}


def text_statistics(text: Column | str) -> Column:
    """Return a struct of word, line and character counts, all 0 for null text.

    Words are split on ASCII whitespace. `n_lines` counts non-blank lines, and `n_dup_lines` counts
    those that duplicate an earlier line. `n_repeat_words` counts the words covered by any trigram
    that occurs more than once.
    """
    return map_texts(text, _compute_statistics, _STATISTICS_TYPE)


def _compute_statistics(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = 0
    if len(trigram_counts) < len(trigrams):
        is_repeated = (
            np.fromiter(map(trigram_counts.get, trigrams), int, len(trigrams)) > 1
        )
        n_repeat_words = np.count_nonzero(np.convolve(is_repeated, [1, 1, 1]))
    byte_counts = _BYTE_CLASSES @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len(set(words)),
        n_repeat_words,
        len(lines),
        n_dup_lines,
        *byte_counts,
    )


def _build_features(counts: Column) -> dict[str, Column]:
    ratios = {
        name: counts[numerator] / F.greatest(counts[denominator], F.lit(1))
        for name, (numerator, denominator) in _RATIOS.items()
    }
    return {"n_words": counts["n_words"], **ratios}


@dataclass(frozen=True)
class QualityFilter:
    """Document filter that applies two fixed thresholds, then the learned rules in order.

    Rows are evaluated independently, including those with a null or duplicate id. Null and empty
    texts have a word count of 0.
    """

    rules: Sequence[Rule] = ()
    min_words: int = 50
    max_repeat_percent: int = 50

    def learn(
        self, docs: DataFrame, labels: DataFrame, max_rows: int = 20_000
    ) -> QualityFilter:
        """Return a copy of this filter with rules fitted to the labelled documents.

        The rules target documents that pass the fixed thresholds but have `labels.quality` 0.
        Training uses at most `max_rows` from `sample_labelled_documents`, and collects only a few
        numbers per row to the driver. No rules are learned unless both classes are present.
        """
        counts = F.col("counts")
        features = _build_features(counts)
        examples = (
            sample_labelled_documents(docs, labels, "quality", max_rows)
            .withColumn("counts", text_statistics("text"))
            .withColumns({**features, "order": F.xxhash64("doc_id")})
            .select(
                *features,
                "order",
                "label",
                (~self._fails_limits(counts)).alias("passes"),
            )
            .toArrow()
        )
        examples = examples.filter(examples["passes"]).sort_by("order")
        feature_values = {name: examples[name].to_numpy() for name in features}
        return replace(
            self, rules=learn_rules(feature_values, ~examples["label"].to_numpy())
        )

    def judge(self, docs: DataFrame) -> DataFrame:
        """Evaluate each document against the filter without dropping any rows.

        Returns `doc_id`, the `text_statistics` fields, `base_failed`, `kept` and the first matching
        `rule`. Other input columns are ignored.
        """
        counts = F.col("counts")
        return docs.select("doc_id", text_statistics("text").alias("counts")).select(
            "doc_id",
            "counts.*",
            self._fails_limits(counts).alias("base_failed"),
            self._keeps(counts).alias("kept"),
            first_matching_rule(self.rules, _build_features(counts)).alias("rule"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass the filter, with all columns unchanged."""
        return docs.where(self._keeps(text_statistics("text")))

    def _fails_limits(self, counts: Column) -> Column:
        n_words = counts["n_words"]
        n_repeated = counts["n_repeat_words"]
        return (n_words < self.min_words) | (
            100 * n_repeated > self.max_repeat_percent * n_words
        )

    def _keeps(self, counts: Column) -> Column:
        return (
            ~self._fails_limits(counts)
            & first_matching_rule(self.rules, _build_features(counts)).isNull()
        )
