"""Encode texts as token ids using a `tokenizers` file.

A tokenizer spends most of its time on repeated words. Texts are therefore split at boundaries that
no token crosses, and each worker encodes each distinct segment once. If these optimizations change
the tokens of a probe text, the encoder falls back to encoding whole texts.
"""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Collection
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from scanroom.errors import SettingsError
from scanroom.llm.batches import (
    WordCache,
    sizes_to_offsets,
    chunks,
    byte_to_char_offsets,
    pack_bytes,
    unpack_bytes,
)
from scanroom.llm.tasks import broadcast_with_worker_cache

# DataFrames store a sequence of ids as one binary value of little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# UTF-8 lead bytes of Latin and Cyrillic letters. The only non-letters with these lead bytes are the
# multiplication and division signs, which are excluded by their trailing bytes.
_LETTER_LEAD_BYTES = {*range(0xC3, 0xCA), 0xD0, 0xD1}
_MATH_SIGN_TRAIL_BYTES = "×÷".encode()[1::2]

# Covers every type of split point, to check whether splitting is safe for a tokenizer.
_PROBE_TEXT = "One word, then  two.\nIt's 12 345, e.g. (this). x.. é, я 漢字 \t end!\n\n A_b-c? U.S. end. "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise SettingsError(
            "name the folder of the tokenizer files, or set TOKENIZER_DIR"
        )
    return os.path.join(directory, name)


def broadcast_encoder(path: str, with_spans: bool = False) -> Callable[[], Encoder]:
    """Read the tokenizer on the driver and broadcast it. Each worker caches its own encoder."""
    return broadcast_with_worker_cache(
        Path(path).read_text("utf-8"), partial(Encoder, with_spans=with_spans)
    )


class Encoder:
    """Produces the same tokens as tokenizing whole texts, without adding special tokens."""

    def __init__(self, tokenizer_json: str, with_spans: bool = False) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._width = 3 if with_spans else 1
        added_tokens = list(
            map(str, self._tokenizer.get_added_tokens_decoder().values())
        )
        self._marks = set(f" {string.punctuation}".encode()) - set(
            "".join(added_tokens).encode()
        )
        self._may_cut, self._spellings = True, (
            {} if with_spans else self._find_spellings()
        )
        self._memo = WordCache(
            self._encode_each if self._spellings else self._encode_fully
        )
        probe = pa.array(
            [" ".join([_PROBE_TEXT, *added_tokens, "".join(added_tokens)])]
        )
        if self.tokens(probe)[0].tobytes() != self._encode_fully(probe)[0].as_py():
            self._may_cut, self._spellings, self._memo = (
                False,
                {},
                WordCache(self._encode_fully),
            )

    def ids(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the text offsets."""
        tokens, offsets = self.tokens(texts)
        return np.insert(tokens[:, 0], offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return one row per token and the row offsets of each text.

        Each row holds the token id. With spans enabled, it also holds the token's start and end as
        code point offsets into the concatenated texts.
        """
        data, offsets = unpack_bytes(texts)
        is_split = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            is_split[1:-1] = self._ends_word(data)
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        raw, raw_offsets = unpack_bytes(
            self._memo(pack_bytes(data, splits, pa.string()))
        )
        tokens = raw.view(TOKEN_ID_DTYPE).reshape(-1, self._width)
        token_offsets = raw_offsets // (TOKEN_ID_DTYPE.itemsize * self._width)
        if self._width > 1:
            shifts = np.repeat(
                byte_to_char_offsets(data, splits[:-1]).astype(TOKEN_ID_DTYPE),
                np.diff(token_offsets),
            )
            tokens = np.stack(
                [tokens[:, 0], tokens[:, 1] + shifts, tokens[:, 2] + shifts]
            ).T
        return tokens, token_offsets[np.searchsorted(splits, offsets)]

    def _ends_word(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of word endings over all bytes but the last.

        A word ends at a letter before a delimiter, or at a visible ASCII character before a space.
        """
        is_letter = _byte_mask(data, string.ascii_letters.encode()).copy()
        is_letter[1:] |= _byte_mask(data[:-1], _LETTER_LEAD_BYTES) & ~_byte_mask(
            data[1:], _MATH_SIGN_TRAIL_BYTES
        )
        is_visible = (data[:-1] > ord(" ")) & (data[:-1] < 127)
        return is_letter[:-1] & _byte_mask(data[1:], self._marks) | is_visible & (
            data[1:] == ord(" ")
        )

    def _find_spellings(self) -> dict[int, str]:
        """Map each letter and the leading space to its normalized, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if pre_tokenizer is None:
            return {}

        def preprocess(text: str) -> list[str]:
            normalized = normalizer.normalize_str(text) if normalizer else text
            return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        non_ascii = (
            bytes([lead, trail]).decode()
            for lead in _LETTER_LEAD_BYTES
            for trail in range(0x80, 0xC0)
        )
        pieces_by_code = {
            ord(letter): preprocess(f"a{letter}a")
            for letter in (*string.ascii_letters, *non_ascii)
        }
        char_map = {
            code: pieces[0][1:-1]
            for code, pieces in pieces_by_code.items()
            if len(pieces) == 1
        }
        return char_map and {**char_map, ord(" "): preprocess(" a")[-1][:-1]}

    def _encode_each(self, segments: pa.Array) -> pa.Array:
        """Encode segments. Plain words bypass preprocessing, which is slower than encoding them."""
        letters = "".join(map(chr, self._spellings)).strip()
        is_plain = pc.match_substring_regex(segments, f"^ ?[{letters}]+$").to_numpy(
            False
        )
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word in segments.filter(is_plain).to_numpy(False):
            ids += [token.id for token in tokenize(word.translate(self._spellings))]
            offsets.append(len(ids))
        plain = pack_bytes(np.array(ids, TOKEN_ID_DTYPE), np.array(offsets))
        encoded = pa.concat_arrays(
            [plain, self._encode_fully(segments.filter(~is_plain))]
        )
        positions = np.where(
            is_plain, np.cumsum(is_plain), len(plain) + np.cumsum(~is_plain)
        )
        return encoded.take(positions - 1)

    def _encode_fully(self, segments: pa.Array) -> pa.Array:
        encoded = [pa.array([], pa.binary())]
        for chunk in chunks([segments], limit=8192):
            encoding = self._tokenizer.encode(
                chunk.to_pylist(), is_pretokenized=True, add_special_tokens=False
            )
            rows = np.array(encoding.ids, TOKEN_ID_DTYPE).reshape(-1, 1)
            if self._width > 1:
                rows = np.hstack(
                    [rows, np.array(encoding.offsets, TOKEN_ID_DTYPE).reshape(-1, 2)]
                )
            sizes = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(chunk)
            )
            encoded.append(
                pack_bytes(rows.ravel(), sizes_to_offsets(sizes) * self._width)
            )
        return pa.concat_arrays(encoded)


def _byte_mask(data: np.ndarray, byte_values: Collection[int]) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(n in byte_values for n in range(256))), bool
    )
