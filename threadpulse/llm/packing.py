"""Packing documents into training sequences of a fixed length, cutting only those that are longer.

Sum of squares: each piece goes into the open sequence where the sum, over all
gaps, of the squared number of open sequences with that gap becomes smallest.
This keeps many different gaps open, so that later pieces fill them exactly. A
new sequence starts only when the piece fits into none. Pieces come from the
longest to the shortest.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.llm.token_ids import PassingEncoder

#: Documents that are packed together: enough to fill all but one or two sequences.
GROUP = 20_000
#: Placed pieces leave a task in Arrow batches of so many, as each can have 8 KB of ids.
PIECES = 1000
_FULL = np.iinfo(np.int64).max


class OpenSequences:
    """Sequences with room left, by their gap; sequences are numbered from 0."""

    def __init__(self, capacity: int):
        self.capacity, self.started = capacity, 0
        self.counts = np.zeros(capacity + 1, np.int64)
        self.open: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece of this length (1 to the capacity), and the offset there."""
        before, after = self.counts[length:], self.counts[: len(self.counts) - length]
        change = 2 * (after - before) + 2  # of the sum of squares
        change[0] = 1 - 2 * before[0]  # a full sequence is not open any more
        change[before == 0] = _FULL
        best = int(change.argmin())
        if change[best] == _FULL:
            gap, sequence = self.capacity, self.started
            self.started += 1
        else:
            gap = best + length
            self.counts[gap] -= 1
            sequence = self.open[gap].pop()
        if gap > length:
            self.counts[gap - length] += 1
            self.open[gap - length].append(sequence)
        return sequence, self.capacity - gap


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """``doc_id, piece, start, length, ids``: each document's tokens and an end token, in pieces of at most ``capacity``.

    Of a longer document all pieces but the first have ``capacity`` tokens.
    ``ids`` are little-endian unsigned 32-bit numbers.
    """
    end = np.array([end_id], "<u4").tobytes()
    encoder = docs.sparkSession.sparkContext.broadcast(PassingEncoder(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"].to_pylist()
            for at, found in encoder.value.blocks(batch):
                rows = []
                for doc_id, ids in zip(doc_ids[at:], found):
                    ids += end
                    cuts = [0, *range((len(ids) // 4 - 1) % capacity + 1, len(ids) // 4 + 1, capacity)]
                    rows += [(doc_id, k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], ["doc_id", "piece", "start", "length", "ids"]
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """The pieces of ``docs`` (``doc_id, text``; null counts as empty) with ``sequence_id`` and ``offset``.

    The pieces of a sequence fill it from offset 0 without gaps; order by both
    columns and join ``ids`` to get it. An empty text is its end token.
    Documents are packed in groups of about ``GROUP``, dealt out by their id, so
    a task that runs again gives the same sequences.
    """
    groups = max(1, round(docs.count() / GROUP))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(capacity)
        for batch in (b.slice(at, PIECES) for b in batches for at in range(0, max(1, len(b)), PIECES)):
            places = np.array([sequences.place(n) for n in batch["length"].to_pylist()], np.int64).reshape(-1, 2)
            numbers = places[:, 0] + (batch["_group"].to_numpy() << 40)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(numbers), pa.array(places[:, 1])], [*batch.schema.names[:-1], "sequence_id", "offset"]
            )

    pieces = cut_documents(docs, tokenizer, capacity, end_id)
    return (
        pieces.repartition(groups, "doc_id").sortWithinPartitions(F.desc("length"), "doc_id", "piece")
        .withColumn("_group", F.spark_partition_id().cast("long"))
        .mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long")
    )
