"""A toxicity classifier with bias mitigation for identity terms.

The model is a logistic regression over words and word stems, trained with counterfactual logit
pairing (Garg et al., 2019): identity terms in the labelled sentences are swapped, and any change in
score is penalised. Weights are sparse and non-negative, so the model is interpretable as a lexicon
and benign words can't offset toxic ones with negative weights.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanroom.llm.batches import (
    ALPHANUMERIC,
    chunks,
    to_list_array,
    parent_indices,
    split_words,
    to_struct_array,
)
from scanroom.llm.documents import sample_labelled_documents
from scanroom.llm.expressions import nested_lit
from scanroom.llm.tasks import map_chunks
from scanroom.session import run_concurrently
from scanroom.sinks.scratch import scratch_tables

# Terms for sexuality, gender, origin, religion, age and disability.
IDENTITY_TERMS = (
    *("lesbian", "gay", "bisexual", "queer", "straight", "heterosexual", "homosexual"),
    *("male", "female", "transgender", "trans", "nonbinary", "men", "women"),
    *(
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "hispanic",
    ),
    *("indian", "japanese", "latino", "mexican", "white"),
    *(
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    *("elderly", "old", "young", "blind", "deaf", "disabled"),
)

_STEM_LENGTHS = (4, 5, 6, 7)
_SWAPS_PER_MENTION = 3
_MAX_SPAN_WORDS = 100
_TRAINING_STEPS = 300
_L1, _L2 = 0.03, 0.003
_TERM_COUNTS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "terms": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression weights for words and stems (suffixed with `*`), plus a bias term.

    Features approximate raw term counts in short texts and term frequency per `span_words` in
    longer ones, where incidental matches would otherwise accumulate.
    """

    lexicon: Mapping[str, float]
    bias: float
    span_words: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null and empty texts use only the bias."""
        terms = pa.array(list(self.lexicon), pa.string())
        weights = np.array(list(self.lexicon.values()), float)

        def score_chunk(texts: pa.Array) -> pa.Array:
            features = _build_feature_matrix(
                _count_terms_in_chunk(texts, terms), self.span_words
            )
            return pa.array(_sigmoid(features.times(weights) + self.bias))

        return map_chunks(text, score_chunk, pa.float64())


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    pairing_weight: float = 1.0,
    max_rows: int = 30_000,
    max_terms: int = 8192,
) -> ToxicityModel:
    """Fit the model to `labels.toxic` on up to `max_rows` rows from `sample_labelled_documents`.

    `pairing_weight` scales the mean squared logit difference between a sentence and its
    counterfactual, over at most `max_rows` pairs. Identity terms must be single lowercase words.
    Spark selects the `max_terms` most predictive terms, and only their counts are collected to the
    driver. If there are no toxic examples, the lexicon is empty and nothing is flagged.
    """
    with scratch_tables(docs.sparkSession) as materialize:
        sample = materialize(sample_labelled_documents(docs, labels, "toxic", max_rows))
        terms = _select_predictive_terms(sample, max_terms)
        examples = sample.select(
            "doc_id", "label", _count_terms("text", terms).alias("counts")
        )
        pairs = generate_counterfactuals(sample, identity_terms, max_rows).select(
            *(
                _count_terms(column, terms).alias(column)
                for column in ("sentence", "swapped")
            )
        )
        examples, pairs = run_concurrently(
            docs.sparkSession, examples.toArrow, pairs.toArrow
        )
    examples = examples.sort_by("doc_id")
    counts = examples["counts"].combine_chunks()
    span_words = min(_MAX_SPAN_WORDS, pc.mean(counts.field("n_words")).as_py() or 1)
    weights, bias = _fit(
        _build_feature_matrix(counts, span_words),
        examples["label"].to_numpy(),
        [
            _build_feature_matrix(column.combine_chunks(), span_words)
            for column in pairs.columns
        ],
        pairing_weight,
        len(terms),
    )
    lexicon = {term: weight for term, weight in zip(terms, weights) if weight}
    return ToxicityModel(lexicon, bias, span_words)


def generate_counterfactuals(
    docs: DataFrame, identity_terms: Sequence[str], max_pairs: int
) -> DataFrame:
    """Pair each distinct `sentence` containing an identity term with a few `swapped` variants."""
    identity_array = nested_lit(list(identity_terms), "array<string>")
    words = F.split("sentence", r"[^\pL\pN]+")
    mentions = (
        docs.where(F.size(_count_terms("text", identity_terms)["terms"]) > 0)
        .select(F.explode(F.split(F.lower("text"), r"[.!?\n]")).alias("sentence"))
        .select(
            "sentence", F.explode(F.array_intersect(identity_array, words)).alias("own")
        )
        .withColumn("swap", F.explode(F.sequence(F.lit(1), F.lit(_SWAPS_PER_MENTION))))
    )
    index = F.pmod(
        F.xxhash64("sentence", "own", "swap"), F.lit(max(1, len(identity_terms) - 1))
    )
    replacement = F.get(
        F.array_except(identity_array, F.array("own")), index.cast("int")
    )
    word_pattern = F.concat(F.lit(r"(?<![\pL\pN])"), "own", F.lit(r"(?![\pL\pN])"))
    swapped = F.regexp_replace("sentence", word_pattern, replacement)
    pairs = mentions.select("sentence", swapped.alias("swapped"))
    return pairs.distinct().orderBy(F.xxhash64("sentence", "swapped")).limit(max_pairs)


def _select_predictive_terms(sample: DataFrame, max_terms: int) -> list[str]:
    """Return terms at least twice as common in toxic documents, ranked by weight of evidence."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            is_toxic = batch["label"].to_numpy(zero_copy_only=False)
            doc_indices, codes, vocabularies = _extract_terms(batch["text"])
            for encoded in map(pc.dictionary_encode, vocabularies):
                n_terms = len(encoded.dictionary)
                docs, terms, _ = _count_doc_term_pairs(
                    doc_indices, [encoded.indices], codes, n_terms
                )
                toxic_count, clean_count = (
                    np.bincount(terms[is_toxic[docs] == label], minlength=n_terms)
                    for label in (True, False)
                )
                yield pa.record_batch(
                    {
                        "term": encoded.dictionary,
                        "toxic": toxic_count,
                        "clean": clean_count,
                    }
                )

    n_toxic, n_clean = sample.agg(
        F.count_if("label"), F.count_if(~F.col("label"))
    ).first()
    toxic_count = F.sum("toxic")
    clean_count = F.sum("clean")
    lift = toxic_count / max(1, n_toxic) / ((clean_count + 1) / (n_clean + 1))
    ranked_terms = (
        sample.select("text", "label")
        .mapInArrow(count_documents, "term string, toxic long, clean long")
        .groupBy("term")
        .agg(
            F.when((toxic_count > 1) & (lift >= 2), toxic_count * F.log(lift)).alias(
                "evidence"
            )
        )
        .dropna()
        .orderBy(F.desc("evidence"), "term")
    )
    return [row.term for row in ranked_terms.limit(max_terms).collect()]


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Return each token's document index and code, plus word and stem arrays indexed by code."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pN\pM]", " "
    )
    words = split_words(normalized, ALPHANUMERIC)
    lengths = pc.utf8_length(words.vocabulary)
    stems = [
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words.vocabulary, 0, length),
            pc.if_else(pc.greater_equal(lengths, length), "*", None),
            "",
        )
        for length in _STEM_LENGTHS
    ]
    return (
        parent_indices(np.diff(words.bounds)),
        words.codes,
        [words.vocabulary, *stems],
    )


def _count_doc_term_pairs(
    doc_indices: np.ndarray,
    term_lookups: list[pa.Array],
    codes: np.ndarray,
    n_terms: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count occurrences per (document, term). Each lookup maps a word code to a term ID or null."""
    keys = []
    for lookup in term_lookups:
        term_ids = lookup.fill_null(-1).to_numpy()[codes]
        keys.append(doc_indices[term_ids >= 0] * n_terms + term_ids[term_ids >= 0])
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return *np.divmod(unique_keys, max(1, n_terms)), counts


def _count_terms_in_chunk(texts: pa.Array, terms: pa.Array) -> pa.StructArray:
    doc_indices, codes, vocabularies = _extract_terms(texts)
    docs, term_ids, counts = _count_doc_term_pairs(
        doc_indices,
        [pc.index_in(vocab, terms) for vocab in vocabularies],
        codes,
        len(terms),
    )
    offsets = np.searchsorted(docs, np.arange(len(texts) + 1))
    return to_struct_array(
        n_words=np.bincount(doc_indices, minlength=len(texts)),
        terms=to_list_array(pa.array(term_ids), offsets),
        counts=to_list_array(pa.array(counts), offsets),
    )


def _count_terms(text_col: str, terms: Sequence[str]) -> Column:
    vocab = pa.array(terms, pa.string())
    return map_chunks(
        text_col, lambda texts: _count_terms_in_chunk(texts, vocab), _TERM_COUNTS_TYPE
    )


class _SparseMatrix(NamedTuple):
    """A sparse document-term matrix in coordinate (COO) format."""

    n_rows: int
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.n_rows)

    def gradient(self, errors: np.ndarray, n_terms: int) -> np.ndarray:
        return np.bincount(self.column, self.value * errors[self.row], n_terms)


def _build_feature_matrix(
    term_counts: pa.StructArray, span_words: float
) -> _SparseMatrix:
    n_words, terms, counts = term_counts.flatten()
    row_indices = pc.list_parent_indices(terms).to_numpy()
    values = counts.flatten().to_numpy() / (
        1 + n_words.to_numpy()[row_indices] / span_words
    )
    return _SparseMatrix(
        len(term_counts), row_indices, terms.flatten().to_numpy(), values
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit(
    features: _SparseMatrix,
    is_toxic: np.ndarray,
    pairs: list[_SparseMatrix],
    pairing_weight: float,
    n_terms: int,
) -> tuple[list[float], float]:
    """Fit non-negative weights with Adam on log loss plus logit pairing and elastic net terms."""
    sentences, swapped = pairs
    pair_scale = 2 * pairing_weight * features.n_rows / max(1, sentences.n_rows)
    params, moment1, moment2 = np.zeros((3, n_terms + 1))
    weights, bias = params[:-1], params[-1:]
    bias += np.log((is_toxic.sum() + 0.1) / ((~is_toxic).sum() + 1))
    for step in range(1, _TRAINING_STEPS + 1):
        errors = _sigmoid(features.times(weights) + bias) - is_toxic
        pair_errors = pair_scale * (sentences.times(weights) - swapped.times(weights))
        pair_grad = sentences.gradient(pair_errors, n_terms) - swapped.gradient(
            pair_errors, n_terms
        )
        penalty_grad = pair_grad + _L1 + _L2 * weights
        grad = np.append(
            features.gradient(errors, n_terms) + penalty_grad, errors.sum()
        )
        moment1 += 0.1 * (grad - moment1)
        moment2 += 0.05 * (grad**2 - moment2)
        params -= (
            0.2 * (1 - step / _TRAINING_STEPS) * moment1 / (np.sqrt(moment2) + 1e-8)
        )
        np.maximum(weights, 0, out=weights)
    return weights.tolist(), float(bias[0])
