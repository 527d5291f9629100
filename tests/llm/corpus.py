"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

from __future__ import annotations

from collections import Counter
from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scanroom.llm.encoding import resolve_tokenizer_path

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row key spans counts leaks score kept fingerprint ids start length nth word".split()


def prose(seed, n_words=80):
    """Generate sentences of random pseudo-words. Different seeds have almost no phrase overlap."""
    rng = Random(seed)
    syllables = "an be con de er for in ing le ma no ou ra st the ti".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(word + rng.choice([" "] * 9 + [". ", ", ", ".\n"]) for word in words)


# Nulls in both columns, duplicate rows and IDs, blank texts, special characters and long texts.
EDGE_CASE_ROWS = [
    (1, prose(1)),
    (1, prose(1)),
    (1, prose(2)),
    (None, prose(3)),
    (None, None),
    (-5, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "One"),
    (5, "Ünï ÇÖDE 😀 é 漢字 nb sp \x00\x1c it's  <|endoftext|>  x .\n\n\nEnd, 12345 "),
    (2**62, prose(4, 30_000)),
    (6, "a" * 20_000),
]


def table(spark, rows, **columns):
    """Build a two-partition DataFrame with the given Arrow types, plus `CONFLICTING_COLUMNS`."""
    schema = pa.schema(columns)
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, r)) for r in rows], schema)
    )
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def documents(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def labels(spark, column, rows):
    return table(spark, rows, doc_id=pa.int64(), **{column: pa.int32()})


def row_multiset(df, *columns):
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


@cache
def tokenizer(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_encode(name, text):
    """Encode the full text directly with the tokenizer, as a reference result."""
    return tokenizer(name).encode(text or "", add_special_tokens=False)


def ids_to_bytes(ids):
    return np.array(ids, "<u4").tobytes()
