"""Tests for the subword lattice and document likelihood scoring."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scanroom.llm.encoding import resolve_tokenizer_path
from scanroom.llm.lattice import Lattice, PieceTrie
from scanroom.llm.likelihood import PieceModel, count_words, score_documents
from scanroom.llm.queries import PIECE_VOCABULARY
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose

PIECES = [
    *(bytes([byte]) for byte in range(256)),
    b"ab",
    b"aa",
    b"aab",
    b"bab",
    b" a",
    b"abaab",
]
LOG_PROBS = np.log(np.random.default_rng(0).dirichlet(np.ones(len(PIECES))))


def segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(word[len(piece) :]))


@settings(deadline=None, database=None)
@given(words=st.lists(st.text("abé", min_size=1, max_size=7), min_size=1, max_size=5))
def test_forward_backward_matches_exhaustive_segmentation(words):
    marginals = []
    piece_counts = np.zeros(len(PIECES))
    for count, word in enumerate(words):
        paths = [
            (path, math.exp(LOG_PROBS[path].sum()))
            for path in segmentations(word.encode())
        ]
        marginals.append(sum(weight for _, weight in paths))
        for path, weight in paths:
            np.add.at(piece_counts, path, count * weight / marginals[-1])
    lattice = Lattice(pa.array(words), PieceTrie(PIECES))
    assert lattice.log_marginals(LOG_PROBS) == pytest.approx(np.log(marginals))
    assert lattice.expected_counts(LOG_PROBS, np.arange(len(words))) == pytest.approx(
        piece_counts
    )


def reference_score(words):
    """Compute the log10 likelihood with the forward algorithm over the full, unsplit text."""
    text = b"".join(b" " + word for word in words) + b"\n"
    weights = dict(zip(PIECES, LOG_PROBS))
    forward = [0.0]
    for end in range(1, len(text) + 1):
        starts = (
            start for start in range(max(0, end - 5), end) if text[start:end] in weights
        )
        forward.append(
            np.logaddexp.reduce([forward[s] + weights[text[s:end]] for s in starts])
        )
    return forward[-1] / math.log(10)


@pytest.fixture(scope="module")
def expected():
    """Return the expected score rows when training on documents with doc_id <= 4."""
    texts = [
        (doc_id, (text or "").encode().lower().split())
        for doc_id, text in EDGE_CASE_ROWS
    ]
    vocab = Counter(
        w for n, words in texts if n is not None and n <= 4 for w in [*words, "end"]
    )
    normalizer = vocab.total() + 0.1 * (len(vocab) + 1)
    rows = []
    for doc_id, words in texts:
        counts = np.array([vocab[word] for word in [*words, "end"]])
        base = np.log10((counts + 0.1) / normalizer).sum()
        n_known = np.count_nonzero(counts)
        rows.append(
            (
                doc_id or 0,
                len(counts),
                n_known,
                vocab.total(),
                base,
                reference_score(words),
            )
        )
    return np.array(sorted(rows))


@pytest.mark.parametrize("frequent_word_bytes", [1, 20_000, 1 << 40])
def test_scores_are_independent_of_frequent_word_budget(
    spark, expected, frequent_word_bytes
):
    docs = documents(spark, EDGE_CASE_ROWS)
    model = PieceModel(PIECES, LOG_PROBS)
    counts = count_words(docs, F.col("doc_id") <= 4)
    scores = score_documents(
        docs, counts, model, frequent_word_bytes=frequent_word_bytes
    )
    assert np.array(sorted(scores.fillna(0).collect())) == pytest.approx(
        expected, rel=1e-9
    )


def test_fitting_improves_held_out_likelihood_and_preserves_normalization(spark):
    # The reversed text is garbled on purpose.
    docs = documents(
        spark, [*((n, prose(n)) for n in range(50)), (50, prose(49)[::-1])]
    )
    counts = count_words(docs, F.col("doc_id") < 49)
    pretrained = PieceModel.from_sentencepiece(resolve_tokenizer_path(PIECE_VOCABULARY))
    fitted = pretrained.adapted(counts)
    assert np.exp([pretrained.log_probs, fitted.log_probs]).sum(
        axis=1
    ) == pytest.approx(1)
    before, after = (
        dict(score_documents(docs, counts, model).select("doc_id", "score").collect())
        for model in (pretrained, fitted)
    )
    assert after[49] > max(before[49], after[50]) + 100
