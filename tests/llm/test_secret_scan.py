"""Tests for secret scanning. All credentials used here are fake."""

import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from scanroom.llm import queries
from scanroom.llm.randomness import (
    ENCODINGS,
    combined_p_value,
    infer_encoding,
    p_values,
)
from tests.llm.corpus import documents

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}
FRAGMENTS = [
    "ToKen",
    "api_key",
    "paſſwd",
    *"=:'\" \n😀é",
    "AKIA",
    "A7" * 4,
    "0f" * 6,
    "abc",
    "x.y",
]
BASE62 = ENCODINGS[5].alphabet


def random_string(seed, alphabet, length):
    return "".join(Random(seed).choices(alphabet, k=length))


def reference_spans(text):
    spans = sorted(
        (match.start(), order, kind, match.end())
        for order, (kind, (pattern, min_length)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    return tuple((kind, start, end) for start, _, kind, end in spans)


def evaluate_on_values(spark, test_fn, values):
    text_col = F.col("text")
    results = documents(spark, list(enumerate(values))).select(
        "doc_id", test_fn(text_col, infer_encoding(text_col)["alphabet"])
    )
    return [result for _, result in sorted(results.collect())]


def test_false_rejection_rate_is_consistent_with_significance_level(spark):
    values = [
        random_string(n, ENCODINGS[n % 8].alphabet, 24 + n % 5 * 10)
        for n in range(2000)
    ]
    pvals = np.array(evaluate_on_values(spark, combined_p_value, values))
    assert 0.01 < np.mean(pvals < 0.05) < 0.06 and np.mean(pvals < 0.005) < 0.01


@pytest.mark.parametrize(
    ("test", "value"),
    [
        ("symbols", "a3f3a33fa3ff3a3f33af3fa33a3f3a3f"),
        ("classes", "thequickbrownfxjmpsvlazydg"),
        ("runs", "08192a3b4c5d6e7f08192a3b4c5d6e7f"),
        ("serial", "0123456789abcdeffedcba9876543210"),
    ],
)
def test_each_randomness_test_detects_its_target_pattern(spark, test, value):
    [pvals] = evaluate_on_values(spark, p_values, [value])
    assert pvals[test] < 1e-4
