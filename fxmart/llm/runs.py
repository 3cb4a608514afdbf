"""Hashes of words and of runs of words or bytes, for many texts at once.

A text's symbols (its bytes, or its words) are numbers. The hash of a run of
symbols is a polynomial in an odd base modulo 2**64; running sums give it for
any run in a few array operations, whatever its length. Every function works on
texts laid end to end, with ``offsets`` saying where each begins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes of text to hash at a time: each needs some tens of bytes of memory.
PIECE = 1 << 20

BASE = 0x9E3779B97F4A7C15
#: The base's inverse modulo 2**64.
INVERSE = pow(BASE, -1, 1 << 64)


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit of the result depends on every bit given."""
    x = x.astype(np.uint64) + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) & 0xFFFFFFFFFFFFFFFF)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mixed(np.arange(256, dtype=np.uint64))


@lru_cache(4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, out=out)


def powers(base: int, count: int) -> np.ndarray:
    """base**0 to base**(count - 1), modulo 2**64."""
    return _powers(base, max(PIECE + 1, 1 << (count - 1).bit_length()))[:count]


def running(values: np.ndarray) -> np.ndarray:
    """Running sums from which ``run_hash`` takes the hash of any run of ``values``."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.multiply(values, powers(BASE, len(values)), out=sums[1:])
    return np.cumsum(sums, out=sums)


def run_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each run from ``starts`` to ``ends`` (exclusive), wherever it stands."""
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(sums))[starts])


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batches cut so that each holds few bytes of text (or one text), with the bytes and offsets of their texts."""
    for batch in batches:
        texts = batch.column(column).cast(pa.large_binary())
        if texts.null_count:
            texts = texts.fill_null(b"")
        if not len(texts):
            continue
        offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        begin = 0
        while begin < len(texts):
            end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + PIECE, "right")) - 1)
            yield batch.slice(begin, end - begin), data[offsets[begin] : offsets[end]], offsets[begin : end + 1] - offsets[begin]
            begin = end


def words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of the texts: first byte, end, and where each text's words begin in those two.

    is_word: for each of the 256 bytes, whether it is part of a word. Words end where texts end.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    starts = np.flatnonzero(inside[1:] & (border | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (border | ~inside[1:]))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word."""
    return run_hash(running(BYTE_VALUES[data]), starts, ends)


def first_fit(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of ``width`` symbols can begin without leaving their text, and the text of each."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    before = np.cumsum(counts) - counts
    return np.arange(len(text)) - before[text] + offsets[text], text


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    least, reach = values, 1
    while 2 * reach <= width:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    return np.minimum(least[: len(values) - width + 1], least[width - reach :][: len(values) - width + 1]) if width > reach else least
