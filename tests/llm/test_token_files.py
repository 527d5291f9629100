"""Tests for seekable token files. All file corruption here is injected deliberately."""

from collections import Counter
from itertools import accumulate
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from scanroom.llm import tasks
from scanroom.llm.encoding import resolve_tokenizer_path
from scanroom.llm.queries import WORD_TOKENIZER
from scanroom.llm.seekable import CorruptTokenFileError, TokenFile, TokenFileWriter
from scanroom.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    ids_to_bytes,
    reference_encode,
)

DOCUMENTS = {None: [1], -3: [70_000, 2, 3], 8: [4, 5]}


def make_token_file_bytes():
    stream = pa.BufferOutputStream()
    writer = TokenFileWriter(stream, id_bytes=4)
    for doc_id, ids in DOCUMENTS.items():
        writer.add(doc_id, np.array(ids))
    writer.finish()
    return bytearray(stream.getvalue())


def read(content, *frames):
    token_file = TokenFile(pa.BufferReader(bytes(content)))
    return [ids.tolist() for ids in token_file.documents(np.array(frames))]


def test_standard_zstd_reader_returns_raw_token_ids():
    reader = zstandard.ZstdDecompressor().stream_reader(
        make_token_file_bytes(), read_across_frames=True
    )
    assert reader.read() == ids_to_bytes(sum(DOCUMENTS.values(), []))


def test_corrupt_frame_raises_without_affecting_other_documents():
    content = make_token_file_bytes()
    content[content.index(ids_to_bytes([70_000]))] ^= 1
    assert read(content, 0, 2) == [[1], [4, 5]]
    with pytest.raises(CorruptTokenFileError, match="frame 1"):
        read(content, 1)


def test_truncated_file_or_corrupt_doc_id_raises():
    content = make_token_file_bytes()
    for corrupted in (
        content[:-1],
        content[-20:],
        b"",
        content.replace(b"\xfd\xff", b"\xfc\xff"),
    ):
        with pytest.raises(CorruptTokenFileError):
            read(corrupted, 0)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "with space"
    write_token_files(
        documents(spark, EDGE_CASE_ROWS),
        str(path),
        resolve_tokenizer_path(WORD_TOKENIZER),
        2,
        3,
    )
    (path / "tokens-00000000-00000-left-by-a-lost-task.zst").write_bytes(b"half a file")
    return str(path)


def test_edge_case_rows_round_trip_in_doc_id_order(spark, folder):
    rows = read_token_files(spark, folder).orderBy("start").collect()
    assert Counter((row.doc_id, row.ids) for row in rows) == Counter(
        (doc_id, ids_to_bytes([*reference_encode(WORD_TOKENIZER, text).ids, 2]))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        -5,
        1,
        1,
        1,
        2,
        3,
        4,
        5,
        6,
        2**62,
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]


def test_to_arrow_uri_converts_s3a_scheme_to_s3(spark, monkeypatch):
    monkeypatch.setattr(tasks, "Folder", lambda _, path: SimpleNamespace(uri=path))
    assert tasks.to_arrow_uri(spark, "s3a://example/ids") == "s3://example/ids"
    assert tasks.to_arrow_uri(spark, "hdfs://example/s3a:") == "hdfs://example/s3a:"


def test_reads_only_requested_documents(spark, folder):
    requested_docs = documents(spark, [(1,), (5,), (5,), (404,), (None,)])
    all_docs = read_token_files(spark, folder)
    assert row_multiset(
        read_token_files(spark, folder, requested_docs)
    ) == row_multiset(all_docs.where("doc_id IN (1, 5)"))
