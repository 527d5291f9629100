"""Read and write token files in the Zstandard seekable format, with one frame per document.

    frame per document | skippable frame: id width, null ids, doc_ids | skippable frame: seek table

The standard seek table stores each frame's compressed and decompressed sizes and the low 32 bits of
its content's XXH64. Any Zstandard tool can decompress the file to raw little-endian token ids.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

# Magic numbers for the doc_id index frame, the seek table frame and the seek table footer.
_INDEX_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

_SKIPPABLE_HEADER_FORMAT = "<II"  # magic, payload size
_INDEX_FORMAT = (
    "<IBI"  # index checksum, bytes per token id, number of leading null doc_ids
)
_FOOTER_FORMAT = "<IBI"  # number of frames, flags, magic
_SEEK_ENTRY_DTYPE = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])


class CorruptTokenFileError(ValueError):
    """Raised when a token file is truncated, is malformed or fails checksum validation."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER_FORMAT, magic, len(payload)) + payload


class TokenFileWriter:
    """Writes tokenized documents to a stream. Documents with a null id must be added first."""

    def __init__(self, stream: pa.NativeFile, id_bytes: int, level: int = 3) -> None:
        self.doc_ids: list[int | None] = []
        self.n_tokens = 0
        self._stream = stream
        self._id_type = np.dtype(f"<u{id_bytes}")
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries: list[tuple[int, int, int]] = []

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        """Write one document as an independently decompressible frame."""
        uncompressed = token_ids.astype(self._id_type).tobytes()
        self._write(self._compressor.compress(uncompressed), uncompressed)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        """Write the doc_id index and the seek table."""
        doc_ids = np.array([doc_id or 0 for doc_id in self.doc_ids], "<i8").tobytes()
        fields = self._id_type.itemsize, self.doc_ids.count(None)
        checksum = _checksum(struct.pack(_INDEX_FORMAT, 0, *fields) + doc_ids)
        self._write(
            _build_skippable_frame(
                _INDEX_MAGIC, struct.pack(_INDEX_FORMAT, checksum, *fields) + doc_ids
            ),
            b"",
        )
        footer = struct.pack(
            _FOOTER_FORMAT, len(self._entries), _CHECKSUM_FLAG, _FOOTER_MAGIC
        )
        seek_table = np.array(self._entries, _SEEK_ENTRY_DTYPE).tobytes()
        self._stream.write(_build_skippable_frame(_TABLE_MAGIC, seek_table + footer))

    def _write(self, frame: bytes, uncompressed: bytes) -> None:
        self._stream.write(frame)
        self._entries.append((len(frame), len(uncompressed), _checksum(uncompressed)))


class TokenFile:
    """Token file reader that loads the index and seek table up front and documents on demand."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        footer_offset = file.size() - struct.calcsize(_FOOTER_FORMAT)
        n_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, self._read(footer_offset, file.size())
        )
        if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC) or not n_frames:
            raise CorruptTokenFileError("the file doesn't end with a seek table")
        seek_table = np.frombuffer(
            self._read(
                footer_offset - n_frames * _SEEK_ENTRY_DTYPE.itemsize, footer_offset
            ),
            _SEEK_ENTRY_DTYPE,
        )
        self._entries = seek_table[:-1]
        self._starts = [0, *np.cumsum(seek_table["packed"], dtype=np.int64).tolist()]
        index = self._read(
            self._starts[-2] + struct.calcsize(_SKIPPABLE_HEADER_FORMAT),
            self._starts[-1],
        )
        checksum, id_bytes, n_nulls = struct.unpack_from(_INDEX_FORMAT, index)
        if checksum != _checksum(bytes(4) + index[4:]):
            raise CorruptTokenFileError("the ids of the documents fail their checksum")
        doc_ids = np.frombuffer(index[struct.calcsize(_INDEX_FORMAT) :], "<i8")
        self._id_type = np.dtype(f"<u{id_bytes}")
        self.doc_ids = pa.array(doc_ids, mask=np.arange(len(doc_ids)) < n_nulls)
        self.n_tokens = self._entries["plain"].astype(np.int64) // id_bytes

    def documents(self, frame_indices: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each requested frame's checksum-verified token ids, coalescing adjacent reads."""
        decompressor = zstandard.ZstdDecompressor()
        for run in np.split(
            frame_indices, np.flatnonzero(np.diff(frame_indices) != 1) + 1
        ):
            run_offset = self._starts[run[0]]
            compressed = memoryview(self._read(run_offset, self._starts[run[-1] + 1]))
            for frame, checksum in zip(
                run.tolist(), self._entries["checksum"][run].tolist()
            ):
                start = self._starts[frame] - run_offset
                end = self._starts[frame + 1] - run_offset
                try:
                    uncompressed = decompressor.decompress(compressed[start:end])
                except zstandard.ZstdError as error:
                    raise CorruptTokenFileError(
                        f"frame {frame} can't be unpacked"
                    ) from error
                if _checksum(uncompressed) != checksum:
                    raise CorruptTokenFileError(f"frame {frame} fails its checksum")
                yield np.frombuffer(uncompressed, self._id_type)

    def _read(self, start: int, end: int) -> bytes:
        if not 0 <= start <= end <= self._file.size():
            raise CorruptTokenFileError("the file is shorter than its seek table says")
        return self._file.read_at(end - start, start)
