"""Tests for the corpus pipeline and full-table queries. The credential used here is fake."""

import html
import re
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from scanroom.llm import queries
from scanroom.llm.sql import BENCHMARK_LEAKS_SQL
from scanroom.session import parallel_map
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    ids_to_bytes,
    reference_encode,
    prose,
)

TABLES = {
    "documents": {"doc_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}
CLEAN_DOCUMENTS = {doc_id: prose(doc_id, 600) for doc_id in range(20)}


def write_tables(data_dir, **rows_by_table):
    for name, columns in TABLES.items():
        records = [dict(zip(columns, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write a dataset of clean documents plus one kind of defect for each stage."""
    junk_docs = {
        doc_id: prose(doc_id, 600).replace(" ", "### ") for doc_id in range(20, 30)
    }
    bad_docs = {
        30: CLEAN_DOCUMENTS[0],
        31: f"{CLEAN_DOCUMENTS[1]} more",
        32: prose(32, 600),
        33: None,
    }
    bad_docs[34] = f"password=made-up-1 {prose(34, 600)}"
    return write_tables(
        tmp_path_factory.mktemp("planted"),
        documents={**CLEAN_DOCUMENTS, **junk_docs, **bad_docs}.items(),
        labels=[(doc_id, int(doc_id in CLEAN_DOCUMENTS), 0) for doc_id in range(28)],
        benchmark=[(1, bad_docs[32][500:700])],
    )


def test_pipeline_removes_defects_and_packs_remaining_documents(spark, planted):
    expected_texts = {**CLEAN_DOCUMENTS, 34: f"password=<SECRET> {prose(34, 600)}"}
    assert row_multiset(
        corpus_pipeline.run(spark, planted), "doc_id", "ids"
    ) == Counter(
        (doc_id, ids_to_bytes([*reference_encode(queries.BYTE_TOKENIZER, text).ids, 1]))
        for doc_id, text in expected_texts.items()
    )


@pytest.mark.parametrize(
    ("rows", "n_kept"), [(EDGE_CASE_ROWS, [5, 8, 12, 12]), ([], [0, 0, 0, 0])]
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, planted, rows, n_kept
):
    docs = documents(spark, rows)
    *cleaned, packed = parallel_map(
        spark, lambda stage: stage[1](spark, docs, planted), corpus_pipeline.STAGES
    )
    assert [result.dtypes for result in cleaned] == [docs.dtypes] * 4
    assert [result.count() for result in cleaned] == n_kept
    assert packed.where("start = 0").count() == len(rows)


@pytest.fixture(scope="module")
def sample(samples):
    return {
        name: pq.read_table(samples / "sf0.01" / f"{name}.parquet") for name in TABLES
    }


def column_by_id(table, column, key="doc_id"):
    return dict(zip(table[key].to_pylist(), table[column].to_pylist()))
