"""Token ids of whole texts with a byte-level BPE file of the ``tokenizers`` library.

The pre-tokenizer of such a file cuts a text into words, numbers, other signs
and white space, and no token reaches across a cut. Most cuts can be told from
two or three neighbouring bytes, so many texts are cut at once. Each distinct
piece is encoded once and kept, as most words of a corpus come again and again.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from threadpulse.llm.bpe_automaton import byte_signs
from threadpulse.llm.words import SPACES, byte_blocks, run_places

#: Texts are encoded together up to about this many bytes.
BLOCK_BYTES = 4_000_000

_BYTES = np.arange(256)
_LETTER = (_BYTES | 32 >= ord("a")) & (_BYTES | 32 <= ord("z")) & (_BYTES < 128)
_VISIBLE = (_BYTES > 32) & (_BYTES < 127)
#: Bytes that begin a character which is certainly no white space.
_SOLID = _VISIBLE | (_BYTES >= 0xC3) & ~np.isin(_BYTES, [0xE1, 0xE2, 0xE3])
#: Words of letters up to U+023F, in UTF-8.
_WORD = re.compile(rb" ?(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF]|[\xC4-\xC8][\x80-\xBF])+")
#: The code point of each byte's sign in the vocabulary. A line break stays, to stand between words.
_SIGNS = np.zeros(256, "<u4")
_SIGNS[list(byte_signs().values())] = list(map(ord, byte_signs()))
_SIGNS[10] = 10
#: Two neighbouring bytes share a bit where a piece starts. 1, 8: at the second byte, which ends a word or is white space behind
#: a visible sign. 2: at the first, the space in front of a word. 4: at the second, behind a single break, if a visible sign is before.
_FIRST = (_LETTER | _VISIBLE << 3 | (_BYTES == 32) << 1 | (SPACES & (_BYTES != 32)) << 2).astype(np.uint8).tobytes()
_NEXT = ((~_LETTER & (_BYTES < 128)) | SPACES << 3 | _SOLID * 6).astype(np.uint8).tobytes()


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where pieces of the texts ``data[bounds[k]:bounds[k + 1]]`` start that have the same ids on their own, and the end.

    Cuts stand between an ASCII letter and another ASCII sign, before white space
    behind a visible sign, before the last space in front of a word, and behind a
    single line break or tab.
    """
    spelled = data.tobytes()
    first, following = (np.frombuffer(spelled.translate(kinds), np.uint8) for kinds in (_FIRST, _NEXT))
    common = np.zeros(len(data), np.uint8)
    common[:-1] = first[:-1] & following[1:]
    common[bounds[1:][bounds[1:] > 0] - 1] = 0  # the next text does not count
    cut = np.zeros(len(data) + 1, bool)
    cut[:-1] = common & 2
    cut[1:] |= common & 9 > 0
    cut[2:] |= (common[1:] & 4 > 0) & (first[:-1] & 8 > 0)
    cut[bounds] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without adding special tokens.

    Strings of special tokens in a text are ordinary text. At most about
    ``most_pieces`` pieces are remembered.
    """

    def __init__(self, path: str, most_pieces: int = 800_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        steps = json.loads(self.tokenizer.to_str())
        cutter = steps["pre_tokenizer"] or {}
        self.cuts = steps["normalizer"] is None and cutter.get("type") == "ByteLevel" and cutter["use_regex"] and not cutter["add_prefix_space"]
        self.most_pieces = most_pieces
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as bytes."""
        return [ids for _, data, bounds in byte_blocks(pa.array(texts, pa.large_string()), BLOCK_BYTES) for ids in self.encode_block(data, bounds)]

    def encode_block(self, data: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """The ids of each text ``data[bounds[k]:bounds[k + 1]]``, in UTF-8, as bytes."""
        starts = piece_starts(data, bounds) if self.cuts else np.unique(bounds)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data)])
        pieces = pieces.dictionary_encode()
        _, edges, spelled = pieces.dictionary.buffers()
        edges, spelled = np.frombuffer(edges, np.int64)[: len(pieces.dictionary) + 1].tolist(), spelled.to_pybytes() if spelled else b""
        found = self._ids([spelled[a:b] for a, b in zip(edges, edges[1:])])
        sizes, places = np.fromiter(map(len, found), np.int64, len(found)) // 4, pieces.indices.to_numpy()
        counts = sizes[places]
        ids = np.frombuffer(b"".join(found), "<u4")[run_places((np.cumsum(sizes) - sizes)[places], counts)].tobytes()
        ends = np.concatenate(([0], np.cumsum(counts)))
        cuts = (4 * ends[np.searchsorted(starts, bounds)]).tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def _ids(self, pieces: list[bytes]) -> list[bytes]:
        if len(self.known) > self.most_pieces:  # those that come again and again stay
            self.known = {piece: self.known[piece] for piece in pieces if piece in self.known}
        known, tokenize = self.known, self.model.tokenize
        new = [piece for piece in pieces if piece not in known]
        words = list(filter(_WORD.fullmatch, new)) if self.cuts else []  # one word each: only the model has work to do
        signs = _SIGNS[np.frombuffer(b"\n".join(words), np.uint8)].tobytes().decode("utf-32-le")
        for word, spelled in zip(words, signs.split("\n")):
            ids = [token.id for token in tokenize(spelled)]
            known[word] = pack(f"<{len(ids)}I", *ids)
        others = [piece for piece in new if piece not in known]
        found = self.tokenizer.encode_batch_fast([piece.decode() for piece in others], add_special_tokens=False)
        known.update(zip(others, (np.array(e.ids, "<u4").tobytes() for e in found)))
        return list(map(known.__getitem__, pieces))


@lru_cache(maxsize=1)
def encoder(path: str) -> PieceEncoder:
    """One encoder for each Python worker."""
    return PieceEncoder(path)


@dataclass
class PassingEncoder:
    """An encoder to broadcast, with less memory: a worker makes it at first use and drops it when it turns to another job."""

    path: str
    most_pieces: int = 200_000
    block_bytes: int = 2_000_000

    @cached_property
    def made(self) -> PieceEncoder:
        return PieceEncoder(self.path, self.most_pieces)

    def blocks(self, batch: pa.RecordBatch) -> Iterator[tuple[int, list[bytes]]]:
        """As ``encoded_blocks``."""
        for at, data, bounds in byte_blocks(batch["text"], self.block_bytes):
            yield at, self.made.encode_block(data, bounds)


def encoded_blocks(batch: pa.RecordBatch, path: str) -> Iterator[tuple[int, list[bytes]]]:
    """(index of the first text, ids of each) for runs of the column ``text``; null counts as empty."""
    for at, data, bounds in byte_blocks(batch["text"], BLOCK_BYTES):
        yield at, encoder(path).encode_block(data, bounds)
