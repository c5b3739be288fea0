"""Vectorised word splitting over Arrow text columns, shared by the corpus operators.

A word is a maximal run of bytes other than space and ``\\x09``-``\\x0D``.  Texts
are handled as UTF-8 bytes, so the definition needs no decoding, and a null
text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = b" \t\n\v\f\r"
SOLID = np.ones(256, bool)
SOLID[list(SPACES)] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

# Text handled at once by one Python worker; bounds its memory whatever the batch size.
SLICE_BYTES = 1_000_000


class Texts(NamedTuple):
    """Texts of one slice: their bytes end to end, and where each begins (one more entry at the end)."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of one slice: first and next byte of each, and where each text's words begin (one more entry at the end)."""

    begins: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def texts_of(column: pa.Array) -> Texts:
    """A whole Arrow column of texts (binary or string)."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut Arrow batches into row slices of bounded text size (one row at least)."""
    for batch in batches:
        data, ends = texts_of(batch.column(column))
        row = 0
        while row < batch.num_rows:
            to = max(row + 1, int(np.searchsorted(ends, ends[row] + SLICE_BYTES, "right")) - 1)
            yield batch.slice(row, to - row), Texts(data[ends[row] : ends[to]], ends[row : to + 1] - ends[row])
            row = to


def text_function(measure: Callable[[pa.RecordBatch, Texts], pa.Array], kind: str) -> Callable[..., Column]:
    """A column function of a text column (and others) from one that handles slices of rows.

    Only its arguments go to Python, and once; all other columns of a row stay in the JVM.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays(list(columns), ["text", *map(str, range(1, len(columns)))])
        return pa.concat_arrays([measure(rows, texts) for rows, texts in slices(iter([batch]))])

    return F.arrow_udf(apply, kind).asNondeterministic()


def count_words(text: Column) -> Column:
    """Words of each text; null has none."""
    return text_function(lambda _, texts: pa.array(np.diff(split_words(texts).offsets)), "long")(text.cast("binary"))


def split_words(texts: Texts) -> Words:
    data, offsets = texts
    solid = SOLID[data]
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    inner = offsets[(offsets < len(data)) & (offsets > 0)]
    begins[inner] = solid[inner]  # texts that meet without white space between them
    ends[inner - 1] = solid[inner - 1]
    first = np.flatnonzero(begins)
    return Words(first, np.flatnonzero(ends) + 1, np.searchsorted(first, offsets))


# A byte string's hash is the sum of a random number per byte times a power of
# BASE, modulo 2**64, so that sums up to each byte give any span's hash.
BASE = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(7).integers(1 << 63, 1 << 64, 256, np.uint64)


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def hash_spans(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, the same in every task; A-Z count as lower case on request."""
    codes = BYTE_CODES[LOWER] if lower else BYTE_CODES
    return hash_stretches(codes[data], begins, ends)


def hash_stretches(codes: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the codes from each begin to before its end."""
    size = 1 << max(10, int(len(codes)).bit_length())
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers(BASE, size)[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[begins]) * _powers(pow(BASE, -1, 1 << 64), size)[begins])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` values that begin at each position; the last ``length - 1`` have none."""
    n = max(0, len(hashes) - length + 1)
    out = np.full(n, length, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(length):
            out = mix(out * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n])
    return out


def make_bitmap(rows: DataFrame, bits: int) -> np.ndarray:
    """One bit for each value of the leading ``bits`` bits of a 64-bit hash, set where ``rows`` (key) has such a hash."""
    bit = F.shiftrightunsigned("key", 64 - bits) + 1
    parts = rows.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    out = np.zeros((1 << bits) // 8, np.uint8)
    for part, found in parts.toLocalIterator():
        out[(part - 1) * len(found) : part * len(found)] = np.frombuffer(found, np.uint8)
    return out


def in_bitmap(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bitmap has each hash's bit, which may be another hash's too."""
    bit = keys >> np.uint64(65 - (8 * len(bitmap)).bit_length())
    return (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0
