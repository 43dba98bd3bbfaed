"""Language identification by cross-parsing entropy.

Each language is known by a piece of labelled text. A new text is parsed into
the fewest phrases that all occur in that piece, each as long as possible; a
text in the same language needs few long phrases, any other text many short
ones. A suffix automaton of the piece answers whether a phrase can go on in one
table lookup for each byte. Coding a phrase costs about the logarithm of the
piece's length, so phrases times that logarithm is the text's cost in a
language, and the cheapest language wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.llm.tables import nullable
from threadpulse.llm.words import byte_blocks

#: Bytes that can stand in a letter: a-z after folding, and all of UTF-8's longer characters. The rest separates words.
_SYMBOLS = np.zeros(256, dtype=np.uint8)
_SYMBOLS[97:123] = np.arange(1, 27)
_SYMBOLS[65:91] = np.arange(1, 27)
_SYMBOLS[0x80:0xA0] = np.arange(27, 59)
_SYMBOLS[0xA0:0xC0] = np.arange(27, 59)  # for Latin letters, upper and lower case of the same one
_SYMBOLS[0xC2:0xF5] = np.arange(59, 110)
WIDTH = 110
#: A longer text is parsed in stretches of this many bytes, side by side; each starts a new phrase.
STRETCH = 2048


@dataclass
class Profile:
    """A language's automaton as the moves out of each state: how many, by which symbols and to which states.

    This is what travels to the workers. The table they parse with is about fifty times as large.
    """

    lang: str
    counts: np.ndarray
    by: np.ndarray
    to: np.ndarray
    bits: float

    @cached_property
    def steps(self) -> np.ndarray:
        """For each state and symbol, twice the next row, plus 1 where a new phrase starts there."""
        first, rows = int(self.counts[0]), self.to * np.int32(2 * WIDTH)
        start = np.full(WIDTH, 1, np.int32)  # an unknown symbol is a phrase of its own
        start[self.by[:first]] = rows[:first] + 1
        steps = np.tile(start, len(self.counts))
        states = np.repeat(np.arange(len(self.counts)), self.counts)
        steps[states[first:] * WIDTH + self.by[first:]] = rows[first:]
        return steps


def symbols(data: np.ndarray) -> np.ndarray:
    """Letters without case; every run of other bytes as one separator."""
    found = _SYMBOLS[data]
    return found[(found > 0) | np.concatenate(([True], found[:-1] > 0))] if len(found) else found


def suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``; state 0 is the start."""
    moves, link, length, last = [{}], [-1], [0], 0
    for symbol in text:
        new = len(moves)
        moves.append({}), link.append(0), length.append(length[last] + 1)
        at, last = last, new
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at < 0:
            continue
        then = moves[at][symbol]
        if length[then] > length[at] + 1:  # only its shorter substrings end here too: split it
            split = len(moves)
            moves.append(dict(moves[then])), link.append(link[then]), length.append(length[at] + 1)
            link[then] = split
            while at >= 0 and moves[at].get(symbol) == then:
                moves[at][symbol] = split
                at = link[at]
            then = split
        link[new] = then
    return moves


def profile(lang: str, text: bytes) -> Profile:
    known = symbols(np.frombuffer(text, np.uint8))
    moves = suffix_automaton(known.tolist())
    counts = np.array([len(out) for out in moves], np.uint8)
    by, to = (np.array([x for out in moves for x in part(out)], kind) for part, kind in ((dict.keys, np.uint8), (dict.values, np.int32)))
    return Profile(lang, counts, by, to, float(np.log2(max(2, len(known)))))


def phrases(steps: np.ndarray, lanes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Phrases of each stretch of symbols; ``lanes`` has one column a stretch, longest first."""
    row, count = np.zeros(len(lengths), np.int32), np.zeros(len(lengths), np.int32)
    running = np.searchsorted(-lengths, -np.arange(len(lanes)), "left").tolist()
    for symbol, n in zip(lanes, running):
        found = steps.take(row[:n] + symbol[:n])
        count[:n] += found & 1
        np.right_shift(found, 1, out=row[:n])
    return count


def _costs(profiles: list[Profile], data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Bits of each document in each language."""
    parts = [symbols(data[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
    stretches = [(k, p[i : i + STRETCH]) for k, p in enumerate(parts) for i in range(0, len(p), STRETCH)]
    costs = np.zeros((len(parts), len(profiles)))
    if stretches:
        stretches.sort(key=lambda x: -len(x[1]))
        lengths = np.array([len(x[1]) for x in stretches])
        lanes = np.zeros((len(stretches), int(lengths[0])), np.uint8)
        lanes[np.arange(lanes.shape[1]) < lengths[:, None]] = np.concatenate([x[1] for x in stretches])
        lanes, owner = np.ascontiguousarray(lanes.T), np.array([x[0] for x in stretches])
        for k, known in enumerate(profiles):
            costs[:, k] = np.bincount(owner, phrases(known.steps, lanes, lengths), len(parts)) * known.bits
    return costs


def learn_profiles(labelled: DataFrame, documents: int = 120, characters: int = 250) -> list[Profile]:
    """A profile for each ``lang`` of ``labelled`` (``doc_id, text, lang``).

    Fitted on a bounded sample: of at most ``documents`` texts a language,
    chosen by a hash of their id, ``characters`` from their middle.
    """
    ranked = labelled.where("lang is not null and text rlike '\\\\p{L}'").selectExpr(
        "lang", f"substring(text, cast(greatest(1, (length(text) - {characters}) / 2) as int), {characters}) as part",
        "row_number() over (partition by lang order by xxhash64(doc_id), doc_id) as place",
    )
    rows = ranked.where(F.col("place") <= documents).groupBy("lang").agg(F.concat_ws(" ", F.sort_array(F.collect_list("part"))).alias("text"))
    return [profile(r.lang, r.text.encode()) for r in rows.orderBy("lang").collect()]


def identify_languages(docs: DataFrame, profiles: list[Profile]) -> DataFrame:
    """All columns of ``docs``, then ``lang_pred`` and ``score``, in place of any such columns.

    ``score`` is the winner's share if each language's bits were a code length
    for the text: 1 when all others cost far more, 1/k when k tie (the first
    name wins). A text that is null or has no letter is ``und`` with score 0,
    and so is every text when there is no profile.
    """
    docs = docs.drop("lang_pred", "score")
    known = docs.sparkSession.sparkContext.broadcast(profiles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([p.lang for p in known.value] or ["und"], dtype=object)
        for batch in batches:
            best, score = [np.zeros(0, int)], [np.zeros(0)]
            for _, data, bounds in byte_blocks(batch["text"]) if known.value else ():
                costs = _costs(known.value, data, bounds)
                best.append(costs.argmin(axis=1))
                score.append(1 / np.exp2(np.maximum(costs.min(axis=1)[:, None] - costs, -1000)).sum(axis=1))
            if not known.value:
                best, score = [np.zeros(len(batch), int)], [np.zeros(len(batch))]
            none = ~batch["_letters"].to_numpy(zero_copy_only=False).astype(bool)
            langs, scores = names[np.concatenate(best)], np.concatenate(score)
            langs[none], scores[none] = "und", 0
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(langs, pa.string()), pa.array(scores)], [*batch.schema.names[:-1], "lang_pred", "score"]
            )

    schema = docs.limit(0).withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0)}).schema
    return docs.withColumn("_letters", F.expr("coalesce(text rlike '\\\\p{L}', false)")).mapInArrow(run, nullable(schema))
