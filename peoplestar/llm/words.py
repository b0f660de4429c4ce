"""Vectorised word splitting and hashing for Arrow text columns.

Words are found and hashed for a whole slice of documents at once, on the UTF-8
bytes, so that a Python task costs a few nanoseconds per byte. Separators are
ASCII in every rule used here, which makes byte-wise splitting exact for UTF-8.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Bytes of text that are processed together; bounds a task's working memory.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _word_bytes(is_separator) -> np.ndarray:
    return np.array([not is_separator(b) for b in range(256)])


#: Words are runs of anything but ASCII white space.
SPACED = _word_bytes(lambda b: b == 0x20 or 0x09 <= b <= 0x0D)
#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
ALPHANUMERIC = _word_bytes(lambda b: b < 0x30 or 0x3A <= b < 0x41 or 0x5B <= b < 0x61 or 0x7B <= b < 0x80)


class Words(NamedTuple):
    """Words of a slice of documents, in order.

    ``first[i]:first[i + 1]`` are the words of document ``i``; ``starts`` and
    ``ends`` are byte positions in the slice.
    """

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2**64, kept for the next slice of the same worker."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, SLICE_BYTES), base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if size <= 4 * SLICE_BYTES:
            _powers[base] = table
    return table


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and document offsets of a text column; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if column.buffers()[2] is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = SPACED) -> Words:
    """Split and hash the words of documents; A-Z count as lower case."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), none, none)
    inside = word_bytes[data]
    filled = offsets[:-1][offsets[1:] > offsets[:-1]]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[filled] = inside[filled]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:]
    last = np.append(filled[1:], len(data)) - 1
    finishes[last] = inside[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), first, starts, ends)
    codes = np.where(inside, _LOWER[data].astype(np.uint64) + np.uint64(1), np.uint64(0))
    codes *= _power_table(_BASE, len(data))[: len(data)]
    hashes = np.add.reduceat(codes, starts) * _power_table(_BASE_INVERSE, len(data))[starts]
    return Words(mix(hashes), first, starts, ends)


def hash_word(word: str) -> int:
    """The hash that :func:`find_words` gives one word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(find_words(data, np.array([0, len(data)])).hashes[0])


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each document's runs of ``size`` words.

    A document with fewer words has its whole word sequence as one shingle; a
    document without words has none. Returns the hashes and the documents' bounds.
    """
    count = np.diff(words.first)
    order = np.zeros(len(words.hashes), np.uint64)
    rolling = order.copy()
    n = len(words.hashes)
    for k in range(min(size, n)):
        rolling[: n - k] = mix(rolling[: n - k] + words.hashes[k:] + np.uint64(k + 1))
    parts, bounds = [], np.zeros(len(count) + 1, np.int64)
    for i, c in enumerate(count.tolist()):
        a = words.first[i]
        if c >= size:
            own = np.unique(rolling[a : a + c - size + 1])
        elif c:
            whole = np.zeros(1, np.uint64)
            for k in range(c):
                whole = mix(whole + words.hashes[a + k] + np.uint64(k + 1))
            own = mix(whole + np.uint64(c << 32))
        else:
            own = np.zeros(0, np.uint64)
        parts.append(own)
        bounds[i + 1] = bounds[i] + len(own)
    return (np.concatenate(parts) if parts else order), bounds


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``size`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_buffers(batch.column(text))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1
            to = min(max(to, at + 1), batch.num_rows)
            yield batch.slice(at, to - at)
            at = to


def hash_stems(data: np.ndarray, words: Words, characters: int = 4) -> np.ndarray:
    """Hashes of the first few characters of each word, for grouping its inflected forms."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    begins = (data & 0xC0) != 0x80
    at = np.append(np.flatnonzero(begins), np.full(characters, len(data)))
    ends = np.minimum(words.ends, at[np.searchsorted(at, words.starts) + characters])
    codes = (_LOWER[data].astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(data))[: len(data)]
    spans = np.column_stack([words.starts, ends]).ravel()
    sums = np.add.reduceat(np.append(codes, np.uint64(0)), spans)[::2]
    return mix(sums * _power_table(_BASE_INVERSE, len(data))[words.starts])


def with_text_result(docs: DataFrame, of_texts: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: T.DataType,
                     name: str, keep: Sequence[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` of ``docs`` and, as ``name``, what ``of_texts`` makes of the texts' bytes and offsets."""
    keep = [c for c in keep if c != name]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            found = of_texts(*text_buffers(batch.column(text_col)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(found.tolist())], [*keep, name])

    schema = T.StructType([*(docs.schema[c] for c in keep), T.StructField(name, kind)])
    return docs.select(*dict.fromkeys([*keep, text_col])).mapInArrow(apply, schema)
