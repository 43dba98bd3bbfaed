"""Words, lines and shingles of whole texts as numpy arrays of hashes.

A word is a run of bytes outside space, tab, LF, VT, FF and CR. All of these
are single bytes in UTF-8, so a text is cut on its raw bytes, straight from
the Arrow buffer and for many documents at once. Hashes are 64 bits wide and
the same in every process, so they can be compared between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Documents are taken together up to about this many bytes.
BLOCK_BYTES = 1 << 20
#: And up to about this many where only their sets of shingles are wanted, which need many times the memory.
SHINGLE_BYTES = 1 << 18

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: A-Z to a-z; all other bytes stay.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_WINDOW = np.random.default_rng(21).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix finaliser)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and their inverses."""
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each byte span; equal bytes give equal hashes anywhere."""
    size = 1 << max(18, int(len(data)).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Block:
    """Some whole documents: their bytes and their words.

    ``bounds`` holds the first byte of each document and the end of the last;
    ``first`` the first word of each document and the number of all words.
    """

    at: int
    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def word_hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def document_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.first))


def byte_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first document, bytes, bounds) for runs of whole documents; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        to = min(to, len(texts))
        yield at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def word_blocks(texts: pa.Array, fold: bool = False, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The words of all texts, in blocks of whole documents; ``fold`` lower-cases A-Z first."""
    for at, data, bounds in byte_blocks(texts, size):
        if fold:
            data = FOLDED[data]
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = ~SPACES[data]
        opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        edges = bounds[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        opens[edges] = inside[1:-1][edges]
        closes[edges - 1] = inside[1:-1][edges - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        yield Block(at, data, bounds, starts, ends, np.searchsorted(starts, bounds))


def run_places(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each k the places from ``starts[k]`` on, ``counts[k]`` of them, one run behind the other."""
    ends = np.cumsum(counts)
    return np.repeat(starts - (ends - counts), counts) + np.arange(counts.sum())


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` words."""
    count = len(words) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = words[:count] * _WINDOW[0]
    for k in range(1, width):
        total += words[k : k + count] * _WINDOW[k]
    return mix(total)


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``width`` words, A-Z lower-cased.

    A text with fewer words has one shingle, all its words; without words it has none.
    """
    for block in word_blocks(texts, fold=True, size=SHINGLE_BYTES):
        words, first = block.word_hashes(), block.first.tolist()
        runs = window_hashes(words, width)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= width:
                found = np.sort(runs[a : b - width + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            else:
                yield window_hashes(words[a:b], b - a) if b > a else runs[:0]
