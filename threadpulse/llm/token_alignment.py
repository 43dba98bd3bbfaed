"""Which tokens of two tokenizers cover the same text, for a whole corpus.

Tokenizer A is a byte-level BPE file of the ``tokenizers`` library, B a
``sentencepiece`` model, which puts a space before each text; A gets that
space as well, so both spell the same bytes. After full tokenization, the
places where tokens end cut the text into stretches. Each stretch lies in one
token of both, and each pair of tokens that overlap shares exactly one, so the
stretches are the links. Where both tokenizers have an end, a group is complete.
This is worked out for many documents at once.

How often a pair of ids is
linked in the whole corpus is counted by Spark. Documents are kept in blocks
for that: each sends every id pair it holds to the count once, with a number,
and gets the corpus count back, so nothing grows with how often a pair occurs.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from threadpulse.llm.bpe_automaton import byte_signs
from threadpulse.llm.tables import written
from threadpulse.llm.token_ids import encoder
from threadpulse.llm.words import run_places

#: Documents are kept together up to about this many characters.
BLOCK_CHARACTERS = 2_000_000
BLOCKS = (
    "block string, doc_ids array<bigint>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, n_links array<bigint>, "
    "groups_sha256 array<string>, pairs array<bigint>, linked array<bigint>, ends array<bigint>, places array<int>, times array<int>"
)
SCORES = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"


class Vocabulary:
    """The bytes of each token."""

    def __init__(self, spellings: dict[int, bytes]):
        self.spellings = spellings
        tokens = [spellings.get(i, b"") for i in range(max(spellings, default=-1) + 1)]
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(tokens), np.uint8)

    def spell(self, ids: np.ndarray) -> bytes:
        return self.letters[run_places(self.starts[ids], self.lengths[ids])].tobytes()


def byte_level_vocabulary(path: str) -> Vocabulary:
    signs = byte_signs()
    vocabulary = Tokenizer.from_file(path).get_vocab()
    return Vocabulary({i: bytes(signs[s] for s in token) for token, i in vocabulary.items() if signs.keys() >= set(token)})


def piece_vocabulary(model: sentencepiece.SentencePieceProcessor) -> Vocabulary:
    def spelling(i: int) -> bytes:
        piece = model.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()

    return Vocabulary({i: spelling(i) for i in range(model.get_piece_size())})


class Aligner:
    """Aligns two token sequences that spell the same bytes, of one document or of many in a row."""

    def __init__(self, a: Vocabulary, b: Vocabulary):
        self.a, self.b = a, b
        signs = [f"{i}{sign}" for v, last in ((a, "|"), (b, ";")) for i in range(len(v.lengths)) for sign in (",", last)]
        names = np.array(signs, "S")  # how an id is written inside a group and at its end; filled up with zero bytes
        self.names, self.name_sizes = names.view(np.uint8).reshape(len(names), -1), np.char.str_len(names)

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Links as ``a << 32 | b``, the place of each one's first token, and whether a group ends there.

        Then the names of all tokens, ordered by group, and within one those of ``a`` first.
        """
        ends_a, ends_b = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        in_a, in_b = np.zeros((2, int(ends_a[-1]) + 1 if len(a) else 1), bool)
        in_a[ends_a], in_b[ends_b] = True, True
        ends = np.flatnonzero(in_a | in_b)
        at_a, at_b = in_a[ends], in_b[ends]
        of_a, of_b = np.cumsum(at_a) - at_a, np.cumsum(at_b) - at_b
        links = a[of_a].astype(np.int64) << 32 | b[of_b].astype(np.int64)
        last_a, last_b = in_b[ends_a], in_a[ends_b]
        until_a, until_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1  # tokens up to the end of each group
        names = np.zeros(len(a) + len(b), np.int64)
        names[np.arange(len(a)) + np.append(0, until_b)[np.cumsum(last_a) - last_a]] = 2 * a.astype(np.int64) + last_a
        names[np.arange(len(b)) + np.append(until_a, 0)[np.cumsum(last_b) - last_b]] = 2 * (len(self.a.lengths) + b.astype(np.int64)) + last_b
        return links, of_a, at_a & at_b, names

    def write(self, names: np.ndarray) -> bytes:
        """The groups as text, with a semicolon behind each."""
        text = self.names[names]
        return text[text != 0].tobytes()


@lru_cache(maxsize=1)
def _tools(a_path: str, b_path: str):
    """Both tokenizers and an aligner, one set for each Python worker."""
    model = sentencepiece.SentencePieceProcessor(model_file=b_path)
    return encoder(a_path), model, Aligner(byte_level_vocabulary(a_path), piece_vocabulary(model))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[str]]]:
    """Document ids and texts (null: empty) in blocks of whole documents."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            ids.append(doc_id)
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= BLOCK_CHARACTERS:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def aligned_blocks(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Aligned documents in blocks (``BLOCKS``). Blocks get new names each time, so write them before using them twice.

    ``pairs`` are the distinct id pairs of a block and ``linked`` their number of
    links. Document k holds the pairs at ``places[ends[k - 1]:ends[k]]``, each as
    many times as ``times`` says.
    """
    schema = docs.sparkSession.createDataFrame([], BLOCKS).schema
    arrow = to_arrow_schema(schema)

    def block(ids: list[int], texts: list[str]) -> dict:
        first, model, aligner = _tools(a_path, b_path)
        spaced = [" " + t if t else "" for t in texts]
        both = []
        for a, b, text in zip(first.encode(spaced), (model.encode(t, num_threads=1) if t else [] for t in texts), spaced):
            a, b, spelled = np.frombuffer(a, "<u4"), np.array(b, "<u4"), text.encode()
            both.append((a, b) if aligner.a.spell(a) == spelled == aligner.b.spell(b) else (a[:0], b[:0]))
        n_a, n_b = (np.array([len(x) for x in side], np.int64) for side in zip(*both))
        links, of_a, closed, names = aligner.align(*(np.concatenate(side) for side in zip(*both)))
        ends = np.searchsorted(of_a, np.cumsum(n_a))  # a document's links are those of its first tokenizer's tokens
        groups = np.diff(np.append(0, np.cumsum(closed))[np.append(0, ends)])
        written_to = np.append(0, np.cumsum(aligner.name_sizes[names]))[np.append(0, np.cumsum(n_a + n_b))].tolist()
        text = aligner.write(names)
        digests = [hashlib.sha256(text[p : q - 1]).hexdigest() if q > p else "" for p, q in zip(written_to, written_to[1:])]
        held, times = zip(*(np.unique(x, return_counts=True) for x in np.split(links, ends[:-1])))
        times = np.concatenate(times)
        pairs, places = np.unique(np.concatenate(held), return_inverse=True)
        return {
            "block": uuid.uuid4().hex, "doc_ids": ids, "n_a": n_a, "n_b": n_b, "n_groups": groups, "n_links": np.diff(ends, prepend=0), "groups_sha256": digests,
            "pairs": pairs, "linked": np.bincount(places, times, len(pairs)).astype(np.int64), "ends": np.cumsum([len(h) for h in held]), "places": places, "times": times,
        }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _texts(batches):
            row = block(ids, texts)
            yield pa.RecordBatch.from_arrays([pa.array([row[f.name]], f.type) for f in arrow], schema=arrow)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """``pair, count, best``: links of each id pair in the corpus, and whether no other pair of its B id has more."""
    counts = blocks.select(F.explode(F.arrays_zip("pairs", "linked")).alias("p")).groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.linked").alias("count"))
    most = counts.groupBy(F.expr("pair & 4294967295").alias("b_id")).agg(F.max("count").alias("most"))
    return counts.withColumn("b_id", F.expr("pair & 4294967295")).join(most, "b_id").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def align_tokenizers(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """How the tokens of both tokenizers fit together in each document (``SCORES``).

    Strings of special tokens in a text are ordinary text. ``n_groups`` counts
    the smallest runs of tokens that cover the same bytes, ``n_links`` the pairs of
    overlapping tokens, ``n_best`` those whose id pair is the most frequent one of
    its B id (ties included), and ``count_sum`` adds up the frequencies of all
    links. ``groups_sha256`` is a digest of the groups, written as
    ``a1,a2|b1;a3|b2,b3``. Documents without text, and those that a tokenizer does
    not spell in full, have zeros and an empty digest. Rows that share an id are
    counted one by one. Only ``doc_id`` and ``text`` are read.
    """
    blocks = written(aligned_blocks(docs, a_path, b_path), "aligned-blocks")
    counts = written(pair_counts(blocks), "pair-counts")
    asked = blocks.select("block", F.posexplode("pairs").alias("place", "pair"))
    told = asked.join(counts, "pair").groupBy("block").agg(F.array_sort(F.collect_list(F.struct("place", "count", "best"))).alias("told"))
    told = told.select("block", F.col("told.count").alias("counts"), F.col("told.best").alias("best"))
    whole = blocks.drop("pairs", "linked").join(told, "block", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch[name][k].values for name in batch.schema.names[1:]}
                ends = row["ends"].to_numpy()
                counts, best = (row[c].to_numpy(zero_copy_only=False) if row[c] else np.zeros(0, np.int64) for c in ("counts", "best"))
                places, times = row["places"].to_numpy(), row["times"].to_numpy().astype(np.int64)

                def sums(values: np.ndarray) -> np.ndarray:
                    total = np.concatenate(([0], np.cumsum(values[places] * times)))
                    return np.diff(total[np.concatenate(([0], ends))])

                yield pa.RecordBatch.from_arrays(
                    [row["doc_ids"], row["n_a"], row["n_b"], row["n_groups"], row["n_links"], pa.array(sums(best.astype(np.int64))), pa.array(sums(counts)), row["groups_sha256"]],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"],
                )

    return whole.mapInArrow(run, SCORES)
