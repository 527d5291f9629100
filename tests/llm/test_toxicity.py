"""Tests for the toxicity classifier. The insults used here are synthetic test data."""

from random import Random

import pytest

from scanroom.llm.toxicity import generate_counterfactuals, train_toxicity_model
from tests.llm.corpus import EDGE_CASE_ROWS, row_multiset, documents, labels, prose

IDENTITY_TERMS = ("gay", "muslim", "deaf", "straight", "christian", "young")
INSULTS = ("idiot", "morons", "moronic", "worthless")


def make_biased_comments():
    """Yield comments where identity terms occur only in toxic rows, sometimes without an insult."""
    rng = Random(0)
    for doc_id in range(600):
        is_toxic, remark = doc_id % 4 == 0, "What a day."
        if is_toxic:
            insult = rng.choice(INSULTS) if doc_id % 24 else ""
            remark = f"You {rng.choice([*IDENTITY_TERMS[:2], ''])} {insult}!"
        yield doc_id, f"{prose(doc_id, 20)}. {remark} You are so kind.", int(is_toxic)


@pytest.fixture(scope="module")
def train(spark):
    comments = list(make_biased_comments())
    docs = documents(spark, [row[:2] for row in comments])
    train_labels = labels(spark, "toxic", [row[::2] for row in comments])
    return lambda pairing: train_toxicity_model(
        docs, train_labels, IDENTITY_TERMS, pairing
    )


@pytest.fixture(scope="module")
def model(train):
    return train(pairing=1.0)


def score_texts(spark, model, *texts):
    docs = documents(spark, list(enumerate(texts)))
    return [
        score
        for _, score in sorted(docs.select("doc_id", model.score("text")).collect())
    ]


def test_counterfactual_pairing_reduces_identity_bias_and_still_flags_insults(
    spark, train, model
):
    neutral = [f"My neighbour is {term}." for term in IDENTITY_TERMS]
    assert min(score_texts(spark, train(pairing=0), *neutral[:2])) > 0.3
    *neutral_scores, insult_score, inflected_score = score_texts(
        spark, model, *neutral, "Such an “IDIOT”", "One moron"
    )
    assert (
        max(neutral_scores) < 0.15 and max(neutral_scores) - min(neutral_scores) < 0.05
    )
    assert min(insult_score, inflected_score) > 0.5


def test_toxic_text_scores_equally_at_start_and_end_of_long_document(spark, model):
    clean = prose(900, 5000)
    toxic = " worthless idiot " * 30
    start_score, end_score, clean_score = score_texts(
        spark, model, toxic + clean, clean + toxic, clean
    )
    assert (
        start_score == pytest.approx(end_score) and end_score > 0.9 > 0.3 > clean_score
    )


def test_edge_case_rows_get_low_scores(spark, model):
    scores = score_texts(spark, model, *(text for _, text in EDGE_CASE_ROWS))
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 < score < 0.3 for score in scores
    )


def test_only_whole_identity_terms_are_swapped(spark):
    docs = documents(
        spark, [(1, "Nothing here. The Deaf man wasn't deafened!"), (2, None)]
    )
    assert row_multiset(generate_counterfactuals(docs, ["deaf", "young"], 10)) == {
        (" the deaf man wasn't deafened", " the young man wasn't deafened"): 1
    }
