"""BPE encoding and decoding with a tokenization automaton compiled from a merge list.

The automaton reads token ids and accepts exactly the sequences that BPE makes.
It starts as one state with a loop for each byte. Every merge ``u v`` then adds
one gadget, in the order of the list: the state behind ``u`` is copied without
its arc ``v``, the arcs ``u`` lead to the copy, and new arcs ``uv`` lead where
``v`` led before. As the automaton is deterministic and each text has one
tokenization, each beginning of a word is reached on one path only, so a word is
encoded by following arcs, without trying merges.

Files are those of the ``tokenizers`` library with a byte-level BPE model.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.llm.tables import nullable

#: Contractions, words, numbers and other signs, each with one space before it, and white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_SAFE_SPACE = regex.compile(r"(?<=\S) (?=\S)")
_NEVER = 1 << 40


def byte_signs() -> dict[str, int]:
    """The sign that stands for each byte in a vocabulary file: itself if it is visible, else the next one from U+0100."""
    visible = {b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


class TokenizationAutomaton:
    """States, arcs and arc labels for one vocabulary.

    A state is a token and a time: behind token ``t``, all arcs are gone that
    merges ``t x`` before that time removed, and those that were gone behind its
    right half when ``t`` was made. ``arcs`` is the transition table; a row's
    entry is worked out from the gadgets when it is first read.
    """

    def __init__(self, labels: dict[bytes, int], merges: list[tuple[int, int, int]], most_arcs: int = 4_000_000):
        self.labels = {token: i for token, i in labels.items() if len(token) == 1}
        self.removed: dict[tuple[int, int], int] = {}  # (u, v) -> time of its merge
        self.halves: dict[int, tuple[int, int, int]] = {}  # uv -> u, v, time
        self.arcs: dict[tuple[int, int], bool] = {}
        self.most_arcs = most_arcs
        text = {i: token for token, i in self.labels.items()}
        for time, (u, v, uv) in enumerate(merges):
            if u not in text or v not in text or not self._arc(u, v):
                continue  # u never stands before v when this merge has its turn
            if uv in text:
                raise ValueError(f"two merges make token {uv}")
            text[uv] = text[u] + text[v]
            self.labels[text[uv]] = uv
            self.halves[uv] = u, v, time
            self.removed[u, v] = time
        self.longest = max(map(len, self.labels), default=0)

    def _arc(self, before: int, token: int) -> bool:
        """Whether ``token`` may follow ``before``, by the gadgets so far."""
        until = _NEVER
        while True:
            left, made = token, _NEVER
            while True:
                gone = self.removed.get((before, left))
                if gone is not None and gone < until and gone <= made:
                    return False
                if left not in self.halves:
                    break
                left, _, made = self.halves[left]
            if before not in self.halves:
                return True
            _, before, until = self.halves[before]

    def follows(self, before: int, token: int) -> bool:
        """The transition table's entry for the state behind ``before`` and the arc ``token``."""
        found = self.arcs.get((before, token))
        if found is None:
            if len(self.arcs) >= self.most_arcs:
                self.arcs.clear()
            found = self.arcs[before, token] = self._arc(before, token)
        return found

    def encode(self, word: bytes) -> list[int]:
        """The one accepted sequence of labels that spells ``word``."""
        label, follows, size = self.labels.get, self.follows, len(word)
        found, starts, at, end = [], [], 0, min(size, self.longest)
        while at < size:
            while end > at:  # the longest arc first
                token = label(word[at:end])
                if token is not None and (not found or follows(found[-1], token)):
                    break
                end -= 1
            if end > at:
                found.append(token)
                starts.append(at)
                at, end = end, min(size, end + self.longest)
            else:  # no arc leads on; no place is reached twice, as each beginning has one accepted path
                found.pop()
                at, end = starts.pop(), at - 1
        return found


class Tokenizer:
    """Encodes whole texts and decodes ids; remembers at most ``most_pieces`` pieces and as many words."""

    def __init__(self, path: str, most_pieces: int = 300_000):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, steps = spec["model"], spec["pre_tokenizer"]
        if model["type"] != "BPE" or steps["type"] != "ByteLevel" or spec["normalizer"] or steps["add_prefix_space"] or not steps["use_regex"]:
            raise ValueError(f"{path} is not a plain byte-level BPE file")
        signs, vocabulary = byte_signs(), model["vocab"]
        labels = {bytes(signs[s] for s in token): i for token, i in vocabulary.items() if signs.keys() >= set(token)}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.automaton = TokenizationAutomaton(labels, [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.spelling = {i: token for token, i in labels.items()} | {i: t.encode() for t, i in self.special.items()}
        self.special_text = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.most_pieces = most_pieces
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def encode(self, text: str, special: bool = True) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers; with ``special``, strings of added tokens become those tokens."""
        if not special or self.special_text is None:
            return self._plain(text)
        parts = self.special_text.split(text)
        parts[::2] = map(self._plain, parts[::2])
        parts[1::2] = (self.special[p].to_bytes(4, "little") for p in parts[1::2])
        return b"".join(parts)

    def _plain(self, text: str) -> bytes:
        """Cut at single spaces between other characters, where a new word starts in any case."""
        if not text:
            return b""
        first, *rest = text.split(" ")
        if any(not p or p[0].isspace() or p[-1].isspace() for p in (first, *rest)):
            first, *rest = _SAFE_SPACE.split(text)
        pieces = [first, *(" " + p for p in rest)]
        try:
            return b"".join(map(self.pieces.__getitem__, pieces))
        except KeyError:
            return b"".join(map(self._piece, pieces))

    def _piece(self, piece: str) -> bytes:
        found = self.pieces.get(piece)
        if found is None:
            if len(self.pieces) >= self.most_pieces:
                self.pieces.clear()
            found = self.pieces[piece] = b"".join(map(self._word, WORDS.findall(piece)))
        return found

    def _word(self, word: str) -> bytes:
        found = self.words.get(word)
        if found is None:
            if len(self.words) >= self.most_pieces:
                self.words.clear()
            found = self.words[word] = np.array(self.automaton.encode(word.encode()), "<u4").tobytes()
        return found

    def decode(self, ids: bytes) -> str:
        """The text that the labels of ``ids`` spell; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.spelling.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


@lru_cache(maxsize=1)
def tokenizer(path: str) -> Tokenizer:
    """One compiled automaton for each Python worker."""
    return Tokenizer(path)


def encode_with_automaton(docs: DataFrame, path: str, special: bool = True) -> DataFrame:
    """All columns of ``docs`` but ``text``, then ``token_ids`` as little-endian unsigned 32-bit numbers.

    A null text counts as empty and has no ids; a column ``token_ids`` of
    ``docs`` is replaced. ``special`` as in :meth:`Tokenizer.encode`.
    """
    docs = docs.drop("token_ids")
    rest = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [tokenizer(path).encode(t.as_py() or "", special) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(ids, pa.binary())], [*rest, "token_ids"])

    schema = docs.select(*rest, F.lit(b"").alias("token_ids")).schema
    return docs.select(*rest, "text").mapInArrow(run, nullable(schema))


def decode_with_automaton(encoded: DataFrame, path: str) -> DataFrame:
    """All columns, then ``decoded``: the text of ``token_ids``; null ids give an empty text."""
    encoded = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [tokenizer(path).decode(x.as_py() or b"") for x in batch["token_ids"]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, nullable(encoded.withColumn("decoded", F.lit("")).schema))
