"""Vectorised word splitting and hashing over the UTF-8 bytes of many texts.

Every word class used here is a set of ASCII bytes plus all bytes from 0x80, so words
can be cut on bytes without decoding. Texts are handled in runs of about
``CHUNK_BYTES``, so memory does not grow with a partition; one longer text stands alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

CHUNK_BYTES = 2 << 20
#: Words are hashed in runs of about so many bytes, so that a very long text takes little memory besides its own.
HASH_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def byte_class(separators: Sequence[int]) -> np.ndarray:
    """Which bytes belong to words, given those that separate them."""
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    return inside


#: Words are runs without white space (space and 0x09 to 0x0D).
SPACED = byte_class([0x20, *range(0x09, 0x0E)])
#: Words are runs of digits, lower-case ASCII letters and characters beyond ASCII.
LETTERS = byte_class([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
#: "Words" are the non-empty lines of a text.
LINES = byte_class([0x0A])
#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * _MIX_1
    h = (h ^ (h >> np.uint64(27))) * _MIX_2
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """Words of a run of texts, in order; text ``i`` owns words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray  # bytes of all texts
    offsets: np.ndarray  # text i has bytes offsets[i]:offsets[i + 1]
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    bounds: np.ndarray

    def hashes(self, prefixes: Sequence[int] = ()) -> np.ndarray | list[np.ndarray]:
        """A 64-bit hash of each word; with ``prefixes``, also one of its first bytes for each length."""
        none = np.zeros(0, dtype=np.uint64)
        cuts = np.flatnonzero(np.diff(np.cumsum(self.end - self.start) // HASH_BYTES)) + 1
        parts = [self._hashes(slice(a, b), prefixes) for a, b in pairwise([0, *cuts.tolist(), len(self.start)]) if b > a]
        kinds = [np.concatenate([none, *(part[k] for part in parts)]) for k in range(len(prefixes) + 1)]
        return kinds if prefixes else kinds[0]

    def _hashes(self, some: slice, prefixes: Sequence[int]) -> list[np.ndarray]:
        start = self.start[some]
        lengths = self.end[some] - start
        first = np.cumsum(lengths) - lengths
        within = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
        powers = np.cumprod(np.full(int(lengths.max()), _BASE, dtype=np.uint64))
        values = (self.data[within + np.repeat(start, lengths)].astype(np.uint64) + np.uint64(1)) * powers[within]
        if not prefixes:
            return [mix(np.add.reduceat(values, first))]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
        return [mix(sums[first + np.minimum(lengths, most)] - sums[first] + np.uint64(salt))
                for salt, most in enumerate([int(lengths.max()), *prefixes])]

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def count_bytes(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]


def split(texts: pa.Array, inside: np.ndarray, lower: bool = False) -> Words:
    """Words of each text; a null text has none."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8)[offsets[0]:offsets[-1]] if buffer else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    data = LOWER[data] if lower else data
    member = np.zeros(len(data) + 2, dtype=bool)
    member[1:-1] = inside[data]
    first, last = member[1:-1] & ~member[:-2], member[1:-1] & ~member[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]  # a word ends with its text
    first[edges] = member[1:-1][edges]
    last[edges - 1] = member[1:-1][edges - 1]
    start = np.flatnonzero(first)
    return Words(data, offsets, start, np.flatnonzero(last) + 1, np.searchsorted(start, offsets))


def ngrams(word_hashes: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words within one text, and the position of its first word."""
    total = len(word_hashes)
    if total < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    rolled = np.zeros(total - n + 1, dtype=np.uint64)
    for k in range(n):
        rolled = rolled * _BASE + word_hashes[k:total - n + 1 + k]
    left = np.repeat(bounds[1:], np.diff(bounds))[:len(rolled)] - np.arange(len(rolled))
    at = np.flatnonzero(left >= n)
    return mix(rolled[at]), at


def runs(texts: pa.Array, most_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a text column into runs of rows with about ``most_bytes`` of text each."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0)).astype(np.int64)
    cuts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // most_bytes)) + 1
    edges = [0, *cuts.tolist(), len(texts)]
    return ((a, b) for a, b in zip(edges, edges[1:], strict=False) if b > a)


def derive_columns(documents: DataFrame, keep: Sequence[str], text: str, fields: Sequence[StructField],
                   compute: Callable[[pa.RecordBatch], Sequence]) -> DataFrame:
    """``keep`` plus one computed column per field, from the rows' whole texts.

    ``compute`` gets a record batch with ``keep`` and ``text`` and returns an array for
    each field. It runs inside the scan's tasks; nothing is shuffled. A computed column
    takes the place of a kept one of the same name.
    """
    keep = [c for c in keep if c not in {f.name for f in fields}]
    schema = StructType([documents.schema[c] for c in keep] + list(fields))
    names = [f.name for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in runs(batch.column(text)):
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in keep] + [pa.array(x) for x in compute(part)], names)

    return documents.select(*dict.fromkeys([*keep, text])).mapInArrow(run, schema)
