"""Token ids of whole text columns through a tokenizer file.

A tokenizer's pre-tokenisation always starts a new piece where white space
follows a solid character, so a text's ids are the ids of its (white space,
word) chunks end to end.  Workers keep the ids of chunks they have met; texts
holding white space outside ASCII are encoded in one piece.
"""

from __future__ import annotations

import json
import os
import re
import string
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from audra.llm.words import SOLID, Texts, mix, texts_of

# UTF-8 forms of white space (and separators) that are not in SPACES.
OTHER_SPACES = re.compile(rb"[\x1c-\x1f]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8b\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
OTHER_FIRST = np.zeros(256, bool)
OTHER_FIRST[[0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3]] = True
# How byte-level vocabularies write each byte: visible Latin-1 characters as themselves, the others from U+0100 on.
VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_SIGNS = {byte: chr(0x100 + k) for k, byte in enumerate(sorted(set(range(256)) - set(VISIBLE)))}
# Letters below this one have been letters in every Unicode version.
LAST_LATIN = "\u0220"
SPACE = ord(" ")
MARKS = string.punctuation.encode()
# Masks of the first 0 to 8 bytes of a little-endian number.
FIRST_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


class KnownChunks:
    """Ids of chunks met before, in tables of fixed size.

    Chunks and ids are held as plain numbers, some 50 MB in all, since workers outlive the job that filled them.
    A chunk has one possible place and takes it from the one before; long ones and those of many ids have none.
    """

    PLACE_BITS = 20
    WORDS = 3  # of 8 bytes for a chunk; the last byte is its size
    IDS = 6

    def __init__(self):
        self.chunks = np.zeros((1 << self.PLACE_BITS, self.WORDS), np.uint64)
        self.ids = np.zeros((1 << self.PLACE_BITS, self.IDS), np.uint32)  # each plus one, then zeros

    def keys(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each chunk as numbers, its place, and whether it is short enough to have one."""
        sizes = np.diff(offsets)
        padded = np.concatenate([data, np.zeros(8 * self.WORDS, np.uint8)])
        at_byte = np.ndarray(len(data) + 8 * self.WORDS - 7, "<u8", padded, strides=(1,))
        starts = 8 * np.arange(self.WORDS)
        filled = np.clip(sizes[:, None] - starts, 0, 8)
        keys = at_byte[offsets[:-1, None] + starts] & FIRST_BYTES[filled]
        short = sizes < 8 * self.WORDS
        keys[:, -1] |= np.where(short, sizes, 0).astype(np.uint64) << np.uint64(56)
        mixed = np.zeros(len(keys), np.uint64)
        for word in keys.T:
            mixed = mix(mixed ^ word)
        return keys, (mixed >> np.uint64(64 - self.PLACE_BITS)).astype(np.int64), short

    def find(self, keys: np.ndarray, places: np.ndarray) -> np.ndarray:
        return (self.chunks[places] == keys).all(axis=1)

    def store(self, keys: np.ndarray, places: np.ndarray, ids: np.ndarray) -> None:
        places, first = np.unique(places, return_index=True)
        self.chunks[places], self.ids[places] = keys[first], ids[first]


class Encoder:
    """Encodes slices of texts as the tokenizer itself does whole ones; its control strings in a text give their own ids."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.known = KnownChunks()
        self.marks: dict[bytes, list[int]] = {}
        kind = json.loads(self.tokenizer.to_str())
        added = [re.escape(token["content"].encode()) for token in kind["added_tokens"]]
        self.added = re.compile(b"|".join(added) or b"(?!)")
        pre = kind["pre_tokenizer"] or {}
        self.byte_level = not kind["normalizer"] and pre.get("type") == "ByteLevel" and pre.get("use_regex") and not pre.get("add_prefix_space")

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids begin (one more entry at the end)."""
        data, offsets = texts
        solid = SOLID[data]
        begins = np.zeros(len(data), bool)
        begins[1:] = solid[:-1] & ~solid[1:]
        end = 0
        for at in np.flatnonzero(OTHER_FIRST[data]):
            if at >= end and OTHER_SPACES.match(data[at : at + 3].tobytes()):
                row = int(np.searchsorted(offsets, at, "right")) - 1
                end = offsets[row + 1]
                begins[offsets[row] : end] = False
        begins[offsets[offsets < len(data)]] = True
        first = np.flatnonzero(begins)
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(first), [None, pa.py_buffer(np.append(first, len(data)).astype(np.int64)), pa.py_buffer(data)]
        ).dictionary_encode()
        ids, begin_of = self._encode_distinct(chunks.dictionary)
        codes = chunks.indices.to_numpy()
        lengths = np.diff(begin_of)[codes]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        at = np.arange(ends[-1]) + np.repeat(begin_of[codes] - ends[:-1], lengths)
        return ids[at], ends[np.searchsorted(first, offsets)]

    def _encode_distinct(self, chunks: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks end to end, and where each chunk's ids begin (one more entry at the end)."""
        data, offsets = texts_of(chunks)
        keys, places, short = self.known.keys(data, offsets)
        found = short & self.known.find(keys, places)
        missing = np.flatnonzero(~found)
        parts = self._encode_missing(chunks.take(pa.array(missing)).to_pylist())
        rows = np.zeros((len(chunks), KnownChunks.IDS), np.uint32)
        rows[found] = self.known.ids[places[found]]
        sizes = np.count_nonzero(rows, axis=1)
        sizes[missing] = np.fromiter(map(len, parts), np.int64, len(parts))
        begin_of = np.concatenate([[0], np.cumsum(sizes)])
        ids = np.zeros(begin_of[-1], np.uint32)
        new = np.repeat(~found, sizes)
        ids[new] = np.fromiter(chain.from_iterable(parts), np.uint32)
        ids[~new] = rows[rows > 0] - np.uint32(1)
        kept = missing[short[missing] & (sizes[missing] <= KnownChunks.IDS)]
        column = np.arange(KnownChunks.IDS)
        used = column < sizes[kept, None]
        rows = np.zeros((len(kept), KnownChunks.IDS), np.uint32)
        rows[used] = ids[(begin_of[kept, None] + column)[used]] + np.uint32(1)
        self.known.store(keys[kept], places[kept], rows)
        return ids, begin_of

    def _encode_missing(self, chunks: list[bytes]) -> list[list[int]]:
        parts = [self._encode_word(chunk) if self.byte_level and not self.added.search(chunk) else None for chunk in chunks]
        others = [k for k, part in enumerate(parts) if part is None]
        found = self.tokenizer.encode_batch_fast([chunks[k].decode("utf-8", "replace") for k in others], add_special_tokens=False)
        for k, encoding in zip(others, found, strict=True):
            parts[k] = encoding.ids
        return parts

    def _encode_word(self, chunk: bytes) -> list[int] | None:
        """Ids of a Latin word with at most a space before it and ASCII marks after it, or None.

        Byte-level pre-tokenisation splits it into the word and the marks, which go straight to the tokenizer's model.
        """
        word = chunk.rstrip(MARKS)
        if len(chunk) > 64 or not word:
            return None
        if word.isascii():
            signs = word.decode()
            if not signs[word[0] == SPACE :].isalpha():
                return None
            signs = signs.replace(" ", BYTE_SIGNS[SPACE])
        else:
            letters = word[word[0] == SPACE :].decode("utf-8", "replace")
            if not letters.isalpha() or max(letters) >= LAST_LATIN:
                return None
            signs = word.decode("latin-1").translate(BYTE_SIGNS)
        ids = [token.id for token in self.model.tokenize(signs)]
        if len(word) < len(chunk):
            ids += self._encode_marks(chunk[len(word) :])
        return ids

    def _encode_marks(self, marks: bytes) -> list[int]:
        if marks not in self.marks:
            ids = [token.id for token in self.model.tokenize(marks.decode())]
            if len(marks) > 4:
                return ids
            self.marks[marks] = ids
        return self.marks[marks]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per worker process and file."""
    return Encoder(path)


def tokenizer_path(path: str | None, name: str = "byte_bpe_50k.json") -> str:
    """``path``, or the named file in the folder that TOKENIZER_DIR gives."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)
