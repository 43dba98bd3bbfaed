"""Token files compressed by Re-Pair grammars, with random access to each document.

A file table holds one row for each shard of some hundred thousand tokens, in
ascending order of document ids. In a shard, frequent pairs of neighbouring
symbols are replaced by new symbols, again and again; a rule says which pair a
new symbol stands for, so common words and phrases become single symbols. The
length of each rule's expansion is stored as well, so a reader can tell where
the symbols of a document lead and expand just those.

Pairs with the end token are never replaced, so each document is a run of
whole symbols.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadpulse.llm.token_ids import encoded_blocks
from threadpulse.llm.words import run_places

#: Rounds of replacement, and how often a pair must occur in the shard.
ROUNDS = 3
LEAST_COUNT = 12
SLOT_BITS = 19
SLOTS = 1 << SLOT_BITS
#: Symbols are stored in 16 bits where the vocabulary and the rules fit.
SYMBOLS = 1 << 16

SHARD = (
    "part int, shard int, n_tokens long, doc_ids array<long>, token_starts array<long>, symbol_starts array<long>, "
    "vocabulary long, rules binary, lengths binary, symbols binary, wide boolean"
)


def compress(ids: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The symbols for ``ids``, the rules (a pair of symbols each), and the number of the first rule.

    Pairs are counted in ``SLOTS`` by a hash; of those that share a slot, one is
    counted and the others wait for a later round.
    """
    vocabulary = int(ids.max(initial=end_id)) + 1
    symbols, rules, made = ids.astype(np.uint32), [np.zeros((0, 2), np.uint32)], 0
    most = max(0, SYMBOLS - vocabulary) or SYMBOLS
    # a pair is one number, of 32 bits where all symbols have 16
    kind, half, factor = (np.uint32, 16, 0x9E3779B1) if vocabulary < SYMBOLS else (np.uint64, 32, 0x9E3779B97F4A7C15)
    for _ in range(ROUNDS):
        pairs = symbols[:-1].astype(kind)
        pairs <<= kind(half)
        pairs |= symbols[1:]
        slot = ((pairs * kind(factor)) >> kind(2 * half - SLOT_BITS)).astype(np.intp)
        holder = np.zeros(SLOTS, kind)
        holder[slot] = pairs  # one of the pairs in each slot
        inside = symbols != end_id
        slot[(holder.take(slot) != pairs) | ~inside[:-1] | ~inside[1:]] = SLOTS  # behind all slots: not counted now
        counts = np.bincount(slot, minlength=SLOTS + 1)[:SLOTS].astype(np.int32)
        often = np.flatnonzero(counts >= LEAST_COUNT)
        if len(often) > most - made:
            often = often[np.argsort(-counts[often], kind="stable")[: most - made]]
        if not len(often):
            break
        chosen = np.zeros(SLOTS + 1, np.int32)
        chosen[often] = counts[often]
        weight = np.zeros(len(slot) + 2, np.int32)
        inner = weight[1:-1]
        inner[:] = chosen.take(slot)
        at = np.flatnonzero((inner > 0) & (inner >= weight[:-2]) & (inner > weight[2:]))  # of overlapping pairs, the most frequent
        slot = slot[at]
        used = np.flatnonzero(np.bincount(slot, minlength=SLOTS))
        number = np.zeros(SLOTS, np.uint32)
        number[used] = np.arange(vocabulary + made, vocabulary + made + len(used), dtype=np.uint32)
        rules.append(np.stack((holder[used] >> kind(half), holder[used] & kind((1 << half) - 1)), axis=1).astype(np.uint32))
        made += len(used)
        symbols[at] = number[slot]
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        symbols = symbols[stays]
    return symbols, np.concatenate(rules), vocabulary


def expansion_lengths(rules: np.ndarray, vocabulary: int) -> np.ndarray:
    """How many tokens each rule stands for."""
    lengths = np.ones(vocabulary + len(rules), np.int64)
    for k, (a, b) in enumerate(rules.tolist(), vocabulary):
        lengths[k] = lengths[a] + lengths[b]
    return lengths[vocabulary:]


def expand(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, vocabulary: int) -> np.ndarray:
    """The tokens of any run of symbols."""
    tokens, flat = np.arange(vocabulary), rules.ravel()
    parts = np.concatenate((tokens, flat))
    starts, sizes = np.concatenate((tokens, np.arange(vocabulary, len(parts), 2))), np.repeat((1, 2), (vocabulary, len(rules)))
    while flat.max(initial=0) >= vocabulary:  # rules inside rules, all of one depth at once
        flat = parts[run_places(starts[flat], sizes[flat])]
    sizes = np.concatenate((np.ones(vocabulary, np.int64), lengths))
    return np.concatenate((tokens, flat)).astype(np.uint32)[run_places((np.cumsum(sizes) - sizes)[symbols], sizes[symbols])]


def _shard(part: int, number: int, doc_ids: list[int], found: list[bytes], end_id: int) -> dict:
    ids = np.frombuffer(b"".join(found), "<u4")
    token_starts = np.cumsum([0, *(len(x) // 4 for x in found)])
    symbols, rules, vocabulary = compress(ids, end_id)
    lengths = expansion_lengths(rules, vocabulary)
    sizes = np.concatenate((np.ones(vocabulary, np.int64), lengths))[symbols]
    wide = vocabulary + len(rules) > SYMBOLS
    return {
        "part": part, "shard": number, "n_tokens": len(ids), "doc_ids": doc_ids, "token_starts": token_starts.tolist(),
        "symbol_starts": np.searchsorted(np.concatenate(([0], np.cumsum(sizes))), token_starts).tolist(), "vocabulary": vocabulary,
        "rules": rules.astype("<u4").tobytes(), "lengths": lengths.astype("<u4").tobytes(),
        "symbols": symbols.astype("<u4" if wide else "<u2").tobytes(), "wide": wide,
    }


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, files: int | None = None) -> None:
    """Write the tokens of ``docs`` (``doc_id, text``; null counts as empty), each with ``end_id`` behind it, to a new folder.

    Ranges of ids are dealt out to ``files`` tasks, or as many as the session's shuffles have.
    """
    spark = docs.sparkSession
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    end = np.array([end_id], "<u4").tobytes()
    kinds = spark.createDataFrame([], SHARD).toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            doc_ids = batch["doc_id"].to_pylist()
            for at, found in encoded_blocks(batch, tokenizer):
                row = _shard(part, number, doc_ids[at : at + len(found)], [x + end for x in found], end_id)
                yield pa.RecordBatch.from_pylist([row], kinds)
                number += 1

    docs.select("doc_id", "text").repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id").mapInArrow(run, SHARD).write.parquet(path)


def document_ids(shard: dict, k: int) -> np.ndarray:
    """The tokens of the shard's document at place ``k``, expanding nothing else."""
    symbols, rules, lengths = _arrays(shard)
    a, b = shard["symbol_starts"][k : k + 2]
    return expand(symbols[a:b], rules, lengths, shard["vocabulary"])


def _arrays(shard: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    symbols = np.frombuffer(shard["symbols"], "<u4" if shard["wide"] else "<u2").astype(np.int64)
    return symbols, np.frombuffer(shard["rules"], "<u4").astype(np.int64).reshape(-1, 2), np.frombuffer(shard["lengths"], "<u4").astype(np.int64)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of all documents in a folder: ``start`` counts the tokens of all documents before."""
    shards = spark.read.schema(SHARD).parquet(path)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one small row for each written range
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    within = Window.partitionBy("part").orderBy("shard")
    places = shards.select("part", "shard", (F.sum("n_tokens").over(within) - F.col("n_tokens")).alias("after")).join(parts, "part")
    placed = shards.join(places.selectExpr("part", "shard", "before + after as first"), ["part", "shard"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                shard = batch.slice(i, 1).to_pylist()[0]
                symbols, rules, lengths = _arrays(shard)
                ids, bounds = expand(symbols, rules, lengths, shard["vocabulary"]).astype("<u4", copy=False).tobytes(), shard["token_starts"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(shard["doc_ids"], pa.int64()),
                        pa.array(np.array(bounds[:-1], np.int64) + shard["first"]),
                        pa.array([ids[4 * a : 4 * b] for a, b in zip(bounds, bounds[1:])], pa.binary()),
                    ],
                    ["doc_id", "start", "ids"],
                )

    return placed.mapInArrow(run, "doc_id long, start long, ids binary")
