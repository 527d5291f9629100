"""Tests for text statistics and quality rules learned from labels. The junk texts are synthetic."""

import re
from collections import Counter

import numpy as np

from scanroom.llm.decision_lists import Rule, Threshold, learn_rules
from scanroom.llm.documents import sample_labelled_documents
from scanroom.llm.quality import QualityFilter
from tests.llm.corpus import EDGE_CASE_ROWS, row_multiset, documents, labels, prose

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text):
    words = re.findall("[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search("[^ \t-\r]", line)]
    trigrams = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeat_starts = [
        i for i in range(len(words) - 2) if trigrams[tuple(words[i : i + 3])] > 1
    ]
    n_repeated = len({i + offset for i in repeat_starts for offset in range(3)})
    n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        n_repeated,
        failed,
        not failed,
    )


def test_statistics_and_fixed_thresholds_match_reference(spark):
    def make_numeric_text(n):
        return " ".join(map(str, range(n)))

    texts = [
        "a a a",
        "a a a a",
        "x\nx\n x\n \n \nx\r\n<#>",
        make_numeric_text(49),
        make_numeric_text(50),
    ]
    texts += [f"{make_numeric_text(n)} {make_numeric_text(20)}" for n in (59, 60)]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    results = QualityFilter().judge(documents(spark, rows))
    assert row_multiset(
        results, "doc_id", *COUNT_COLUMNS, "base_failed", "kept"
    ) == Counter((doc_id, *reference_counts(text or "")) for doc_id, text in rows)


def test_sequential_covering_learns_conjunction_and_second_rule_despite_label_noise():
    rng = np.random.default_rng(0)
    train, test = ({name: rng.random(4000) for name in "abcd"} for _ in range(2))

    def true_labels(features):
        return (features["a"] > 0.6) & (features["b"] <= 0.4) | (features["c"] > 0.9)

    rules = learn_rules(train, true_labels(train) ^ (rng.random(4000) < 0.03))
    assert (
        np.mean(
            np.any([rule.holds(test) for rule in rules], axis=0) == true_labels(test)
        )
        > 0.99
    )
    assert len(rules) <= 4
    assert learn_rules(train, rng.random(4000) < 0.1) == []
    assert (
        learn_rules(train, np.ones(4000, bool))
        == learn_rules(train, np.zeros(4000, bool))
        == []
    )


def test_learned_rules_reject_held_out_junk_that_passes_fixed_thresholds(spark):
    transforms = [str, str, str, str.upper, lambda text: text.replace(" ", " | ")]
    docs = documents(spark, [(n, transforms[n % 5](prose(n))) for n in range(200)])
    train_labels = labels(spark, "quality", [(n, int(n % 5 < 3)) for n in range(100)])
    quality_filter = QualityFilter().learn(docs, train_labels)
    assert row_multiset(quality_filter.apply(docs)) == row_multiset(
        docs.where("doc_id % 5 < 3")
    )


def test_reports_first_matching_rule(spark):
    rules = [Rule((Threshold("n_words", True, limit),)) for limit in (100, 60)]
    docs = documents(spark, [(n, prose(n, n)) for n in (60, 61, 101)])
    assert set(
        row_multiset(QualityFilter(rules).judge(docs), "doc_id", "kept", "rule")
    ) == {
        (60, True, None),
        (61, False, "n_words > 60"),
        (101, False, "n_words > 100"),
    }


def test_labelled_sample_respects_limit_and_excludes_ambiguous_rows(spark):
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (4, "One"), *((n, "text") for n in range(10, 30))]
    )
    label_rows = [
        (1, 1),
        (None, 1),
        (-5, 0),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 1),
        (4, 1),
        (404, 1),
    ]
    sample = sample_labelled_documents(
        docs, labels(spark, "quality", label_rows), "quality", 100
    )
    assert row_multiset(sample) == Counter([(-5, "", False), (4, "One", True)])
    many_labels = labels(spark, "quality", [(n, 1) for n in range(10, 300)])
    assert sample_labelled_documents(docs, many_labels, "quality", 7).count() == 7
