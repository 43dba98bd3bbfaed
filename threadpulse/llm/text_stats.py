"""Counts over whole texts that quality rules are built on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.llm.tables import nullable
from threadpulse.llm.words import Block, mix, span_hashes, window_hashes, word_blocks

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True
#: Runs of this many words that come twice count as repeated.
WINDOW = 5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks"]


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between each bound and the next."""
    total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def _again(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it comes twice or more, and whether an equal one stands before it."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    later[order[1:][same]] = True
    return twice, later


def _repeated_words(block: Block, owner: np.ndarray) -> np.ndarray:
    """Marks the words inside a window that comes twice or more in its document."""
    runs = window_hashes(block.word_hashes(), WINDOW)
    inside = np.zeros(len(owner), bool)
    if len(runs):
        whole = np.flatnonzero(owner[: len(runs)] == owner[WINDOW - 1 :])
        twice, _ = _again(runs[whole] + mix(owner[whole]))
        starts = whole[twice]
        for k in range(WINDOW):
            inside[starts + k] = True
    return inside


def _block_counts(block: Block) -> np.ndarray:
    data, bounds, owner = block.data, block.bounds, block.document_of_word()
    depth = np.zeros(len(data) + 1, np.int8)
    depth[block.starts] = 1
    depth[block.ends] -= 1
    in_word = np.cumsum(depth[:-1], dtype=np.int8).astype(bool)
    breaks = data == 10
    cuts = np.unique(np.concatenate((bounds, np.flatnonzero(breaks) + 1)))
    starts, ends = cuts[:-1], cuts[1:]
    filled = np.searchsorted(block.starts, ends) > np.searchsorted(block.starts, starts)
    starts, ends = starts[filled], ends[filled]
    ends = ends - breaks[ends - 1]
    line_owner = np.searchsorted(bounds, starts, "right") - 1
    _, later = _again(span_hashes(data, starts, ends) + mix(line_owner)) if len(starts) else (None, np.zeros(0, bool))
    size = len(block)
    return np.stack(
        [
            np.diff(block.first),
            _sums(in_word & ((data & 0xC0) != 0x80), bounds),
            _sums(SYMBOLS[data], bounds),
            np.bincount(line_owner[later], minlength=size),
            _sums(_repeated_words(block, owner), block.first),
            np.bincount(line_owner, minlength=size),
            _sums((data >= 65) & (data <= 90), bounds),
            _sums((data == 33) | (data == 63), bounds),
        ]
    )


def text_counts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and counts of each whole ``text`` (null counts as empty).

    ``n_words`` and ``word_chars`` (code points in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier
    line), ``n_repeat_words`` (words in runs of five that come twice or more),
    ``n_lines`` (with a word), ``n_upper`` (A-Z) and ``n_marks`` (``!`` and ``?``).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [np.zeros((len(COUNTS), 0), np.int64), *(_block_counts(b) for b in word_blocks(batch["text"]))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *(pa.array(x, pa.int64()) for x in np.concatenate(counts, axis=1))], [*keep, *COUNTS]
            )

    schema = docs.select(*keep, *(F.lit(0).cast("long").alias(k) for k in COUNTS)).schema
    return docs.select(*keep, "text").mapInArrow(run, nullable(schema))
