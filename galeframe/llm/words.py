"""Word hashes of a column of texts, computed on whole Arrow batches with NumPy.

A word is a maximal run of ASCII letters and digits and of all bytes of
non-ASCII characters, in lower case.  Its hash is a polynomial over its bytes
taken from running sums, so the cost is a few vector operations per byte and
no Python call per word.  The byte buffer is cut into pieces at word ends,
which bounds the working memory for texts of any length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 21
BASE = 0x9E3779B97F4A7C15
NGRAM_BASE = 0xC2B2AE3D27D4EB4F


class Words(NamedTuple):
    """Words of a batch in reading order; ``bounds[i]:bounds[i + 1]`` are those of text i."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def small_batches(batches: Iterable[pa.RecordBatch], column: str = "text",
                  size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(at, end - at)
            at = end


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


@lru_cache(maxsize=2)
def _word_bytes(marks: bool) -> np.ndarray:
    table = np.zeros(256, bool)
    for first, last in ("09", "az", "AZ"):
        table[ord(first):ord(last) + 1] = True
    table[128:] = True
    if marks:
        table = ~table
        table[:33] = False
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of the SplitMix64 generator)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def words_of(texts: pa.Array | pa.ChunkedArray, marks: bool = False, prefix: int | None = None) -> Words:
    """Hash every word of every text; a null text has none.

    With ``marks``, runs of ASCII punctuation and symbols take the place of words.
    With ``prefix``, only so many leading bytes of a word enter its hash.
    ``starts`` and ``ends`` count bytes from the start of the word's own text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    texts = pc.utf8_lower(texts)
    texts = pc.binary_join_element_wise(texts, pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
    count = len(texts)
    if count == 0:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(1, np.int64))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + count + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    table = _word_bytes(marks)
    hashes, starts, ends = [], [], []
    at = 0
    while at < len(data):
        end = min(at + PIECE_BYTES, len(data))
        while end < len(data) and table[data[end - 1]]:
            gap = np.flatnonzero(~table[data[end:end + PIECE_BYTES]])
            end = end + int(gap[0]) + 1 if len(gap) else min(end + PIECE_BYTES, len(data))
        piece = data[at:end]
        inside = np.zeros(len(piece) + 2, np.int8)
        inside[1:-1] = table[piece]
        edges = np.flatnonzero(np.diff(inside))
        first, last = edges[0::2], edges[1::2]
        size = max(PIECE_BYTES, 1 << int(len(piece)).bit_length()) + 1
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * _powers(BASE, size)[:len(piece)], out=sums[1:])
        inverse = _powers(pow(BASE, -1, 1 << 64), size)
        stop = last if prefix is None else np.minimum(last, first + prefix)
        hashes.append(mix((sums[stop] - sums[first]) * inverse[first]))
        starts.append(first + at)
        ends.append(last + at)
        at = end
    hashes, starts, ends = np.concatenate(hashes), np.concatenate(starts), np.concatenate(ends)
    bounds = np.searchsorted(starts, offsets)
    own = np.repeat(offsets[:-1], np.diff(bounds))
    return Words(hashes, starts - own, ends - own, bounds)


def ngrams(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` successive words inside one text, and their bounds per text."""
    lengths = np.maximum(np.diff(bounds) - size + 1, 0)
    new_bounds = np.concatenate(([0], np.cumsum(lengths)))
    if new_bounds[-1] == 0:
        return np.zeros(0, np.uint64), new_bounds
    count = len(hashes) - size + 1
    rolled = np.zeros(count, np.uint64)
    for k in range(size):
        rolled *= np.uint64(NGRAM_BASE)
        rolled += hashes[k:k + count]
    keep = np.repeat(bounds[:-1] - new_bounds[:-1], lengths) + np.arange(new_bounds[-1])
    return mix(rolled[keep]), new_bounds
