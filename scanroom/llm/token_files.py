"""Read and write a corpus as seekable token files, sorted by ascending `doc_id`.

Each task attempt writes uniquely named files, and Spark commits a manifest listing only those from
committed attempts. Readers rely solely on the manifest, so failed or retried tasks are safe.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, islice
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scanroom.llm.batches import (
    CHUNK_BYTES,
    bounded_slices,
    sizes_to_offsets,
    chunks,
    pack_bytes,
)
from scanroom.llm.documents import select_id_and_text
from scanroom.llm.encoding import TOKEN_ID_DTYPE, broadcast_encoder
from scanroom.llm.seekable import TokenFile, TokenFileWriter
from scanroom.llm.tasks import to_arrow_uri

_MANIFEST_SCHEMA = "file string, n_tokens long, doc_ids array<long>"


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    docs_per_file: int = 250_000,
) -> None:
    """Tokenize each document, append `end_id`, and write the files and manifest to a new directory.

    `output_dir` must be accessible to both Spark and Arrow from every executor. Each row is a
    separate document: null ids sort first, and ties on id are broken by a hash of the text. Null or
    empty text is stored as just `end_id`. Empty input produces no token files. Other columns are
    ignored.
    """
    uri = to_arrow_uri(docs.sparkSession, output_dir)
    get_encoder = broadcast_encoder(tokenizer_path)
    max_token_id = max(
        end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values()
    )
    id_bytes = 2 if max_token_id < 1 << 16 else 4

    def encode_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        for batch in chunks(batches, "text"):
            token_ids, offsets = get_encoder().ids(batch["text"], end_id)
            yield from zip(
                batch["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1])
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        documents = encode_documents(batches)
        for file_idx, first_doc in enumerate(documents):
            filename = f"tokens-{TaskContext.get().partitionId():08}-{file_idx:05}-{uuid4().hex}.zst"
            fs.create_dir(path)
            with fs.open_output_stream(
                f"{path}/{filename}", None, buffer_size=1 << 20
            ) as stream:
                writer = TokenFileWriter(stream, id_bytes)
                for doc_id, token_ids in chain(
                    [first_doc], islice(documents, docs_per_file - 1)
                ):
                    writer.add(doc_id, token_ids)
                writer.finish()
            doc_ids = pa.array([writer.doc_ids], pa.list_(pa.int64()))
            yield pa.record_batch(
                {"file": [filename], "n_tokens": [writer.n_tokens], "doc_ids": doc_ids}
            )

    sort_cols = ["doc_id", "tie"]
    keyed = select_id_and_text(docs).withColumn("tie", F.xxhash64("text"))
    sorted_docs = keyed.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{output_dir}/manifest"
    )


def read_token_files(
    spark: SparkSession, input_dir: str, requested_ids: DataFrame | None = None
) -> DataFrame:
    """Read each document's `doc_id`, corpus-wide token offset (`start`), `n_tokens` and `ids`.

    If `requested_ids` is given, only documents whose `doc_id` appears in it are read and
    decompressed. Unknown and null ids match nothing. A frame checksum mismatch fails the read.
    """
    uri = to_arrow_uri(spark, input_dir)
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{input_dir}/manifest")
    # Filenames sort in corpus order. The unpartitioned window holds only one small row per file.
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("file"))
    requests = manifest.select(
        "file", (cumulative_tokens - F.col("n_tokens")).alias("start")
    )
    if requested_ids is not None:
        doc_locations = manifest.select(
            "file", F.posexplode("doc_ids").alias("frame", "doc_id")
        )
        matched = doc_locations.join(
            requested_ids.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        frames = matched.groupBy("file").agg(
            F.array_sort(F.collect_list("frame")).alias("frames")
        )
        requests = requests.join(frames, "file")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for request in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{request['file']}") as file:
                yield from _read_document_batches(
                    TokenFile(file), request["start"], request.get("frames")
                )

    repartitioned = requests.repartition(max(1, manifest.count()))
    return repartitioned.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_document_batches(
    file: TokenFile, base_offset: int, frames: list[int] | None
) -> Iterator[pa.RecordBatch]:
    doc_offsets = base_offset + sizes_to_offsets(file.n_tokens)
    selected_frames = (
        np.arange(len(file.n_tokens)) if frames is None else np.array(frames)
    )
    for batch_slice in bounded_slices(
        file.n_tokens[selected_frames], CHUNK_BYTES // TOKEN_ID_DTYPE.itemsize
    ):
        batch_frames = selected_frames[batch_slice]
        token_ids = np.concatenate(
            list(file.documents(batch_frames)), dtype=TOKEN_ID_DTYPE
        )
        yield pa.record_batch(
            {
                "doc_id": file.doc_ids.take(batch_frames),
                "start": doc_offsets[batch_frames],
                "n_tokens": file.n_tokens[batch_frames],
                "ids": pack_bytes(
                    token_ids, sizes_to_offsets(file.n_tokens[batch_frames])
                ),
            }
        )
