"""Byte-level BPE encoding and decoding with the ``tiktoken`` library and a local rank file.

The library applies its split pattern to a whole text at once, which costs
much memory on very long ones. Those are cut beforehand at single spaces
between two other characters: a match of the pattern never reaches across the
start of such a space, so the ids stay the same.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.llm.tables import nullable

#: Contractions, words, numbers and other signs, each with one space before it, and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts with more characters than this are cut.
LONG = 100_000
_SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")


@lru_cache(maxsize=2)
def encoding(rank_file: str, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The vocabulary of a rank file: on each line a token in base64 and its id. One for each Python worker."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def safe_parts(text: str, size: int = LONG) -> Iterator[str]:
    """The text in parts of about ``size`` characters that can be encoded on their own."""
    at = 0
    while len(text) - at > size and (space := _SAFE_SPACE.search(text, at + size)):
        yield text[at : space.start()]
        at = space.start()
    yield text[at:]


def encode_text(text: str, vocabulary: tiktoken.Encoding) -> np.ndarray:
    """The ids of a whole text; strings of special tokens are ordinary text."""
    return np.concatenate([vocabulary.encode_to_numpy(p, disallowed_special=()) for p in safe_parts(text)]).astype("<u4")


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """All columns of ``docs`` but ``text``, then ``token_ids``: its ids as little-endian unsigned 32-bit numbers.

    A null text counts as empty and has no ids.
    """
    docs = docs.drop("token_ids")
    rest = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = encoding(rank_file)
        for batch in batches:
            ids = [encode_text(t.as_py() or "", vocabulary).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(ids, pa.binary())], [*rest, "token_ids"])

    schema = docs.select(*rest, F.lit(b"").alias("token_ids")).schema
    return docs.select(*rest, "text").mapInArrow(run, nullable(schema))


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """All columns, then ``decoded``: the bytes that ``token_ids`` stand for, which need not be whole characters."""
    encoded = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = encoding(rank_file)
        for batch in batches:
            found = [vocabulary.decode_bytes(np.frombuffer(x.as_py() or b"", "<u4").tolist()) for x in batch["token_ids"]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, nullable(encoded.withColumn("decoded", F.lit(b"")).schema))
