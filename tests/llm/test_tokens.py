"""Token ids equal the library's; packing and token files give every document back."""

from __future__ import annotations

import hashlib
import os
import pickle
import random
import sys

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from threadpulse.llm.byte_bpe import decode_ids, encode_texts, encoding, safe_parts
from threadpulse.llm.packing import pack_documents
from threadpulse.llm.token_files import SHARD, compress, document_ids, expand, expansion_lengths, read_token_files, write_token_files
from threadpulse.llm.token_ids import PassingEncoder, PieceEncoder

SIGNS = [" ", " ", "  ", "\n", "\t", "a", "foo", "é", "1", "!?", "'s", "<|endoftext|>", "\xa0", "\u3000", "\x1c", "\x85", "日本"]


def _tokenizer(folder):
    path = os.path.join(folder, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return path, lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_pieces_have_the_ids_of_whole_texts(tokenizer_dir):
    path, encode = _tokenizer(tokenizer_dir)
    draw = random.Random(3)
    texts = ["".join(draw.choices(SIGNS, k=draw.randrange(12))) for _ in range(3000)]
    found = PieceEncoder(path, most_pieces=100).encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [encode(t) for t in texts]


def test_packed_pieces_fill_sequences_and_make_up_the_documents(odd_documents, no_documents, tokenizer_dir):
    path, encode = _tokenizer(tokenizer_dir)
    packed = pack_documents(odd_documents, path, capacity=64, end_id=0).toPandas()
    for _, rows in packed.sort_values("offset").groupby("sequence_id"):
        ends = rows.offset + rows.length
        assert rows.offset.tolist() == [0, *ends[:-1]] and ends.iloc[-1] <= 64
    texts = {r.doc_id: r.text for r in odd_documents.collect()}
    for doc_id, rows in packed.sort_values("piece").groupby("doc_id"):
        assert np.frombuffer(b"".join(rows.ids), "<u4").tolist() == encode(texts[doc_id]) + [0]
        assert (rows.length.iloc[1:] == 64).all()
    assert set(packed.doc_id) == set(texts)
    assert packed.sequence_id.nunique() <= -(-packed.length.sum() // 64) + 1
    assert pack_documents(no_documents, path).count() == 0


def test_token_files_round_trip(spark, odd_documents, no_documents, tokenizer_dir, scratch_dir):
    path, encode = _tokenizer(tokenizer_dir)
    write_token_files(odd_documents, f"{scratch_dir}/tokens", path, end_id=2, files=3)
    rows = sorted(read_token_files(spark, f"{scratch_dir}/tokens").collect())
    start = 0
    for row, doc in zip(rows, sorted(odd_documents.collect()), strict=True):
        ids = encode(doc.text) + [2]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (doc.doc_id, start, ids)
        start += len(ids)
    for shard in spark.read.schema(SHARD).parquet(f"{scratch_dir}/tokens").collect():
        for k, doc_id in enumerate(shard.doc_ids):
            assert document_ids(shard.asDict(), k).tobytes() == bytes(rows[doc_id].ids)
    write_token_files(no_documents, f"{scratch_dir}/none", path, end_id=2)
    assert read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_grammars_make_repetitive_ids_shorter():
    ids = np.array(([5, 6, 7, 8] * 50 + [2]) * 20, np.uint32)
    symbols, rules, vocabulary = compress(ids, end_id=2)
    assert len(symbols) < len(ids) / 3
    lengths = expansion_lengths(rules, vocabulary)
    assert (expand(symbols.astype(np.int64), rules.astype(np.int64), lengths, vocabulary) == ids).all()


def test_rules_are_expanded_together():
    rules = np.stack((np.arange(5000) % 70, np.arange(5000) % 90), axis=1)
    rules[4000:] += 100  # rules inside rules
    lengths, steps = expansion_lengths(rules, vocabulary=100), []
    before = sys.gettrace()
    sys.settrace(lambda frame, event, arg: lambda *_: steps.append(1))
    found = expand(np.array([5, 100, 5098]), rules, lengths, vocabulary=100)
    sys.settrace(before)
    assert found.tolist() == [5, 0, 0, 4998 % 70, 4998 % 70, 4998 % 90, 4998 % 90]
    assert len(steps) < len(rules)


def test_large_vocabularies_keep_their_ids():
    ids = np.array(([70_000, 5, 135_536, 70_000] * 50 + [2]) * 20, np.uint32)  # 135,536 is 70,000 and 65,536
    symbols, rules, vocabulary = compress(ids, end_id=2)
    lengths = expansion_lengths(rules, vocabulary)
    assert (expand(symbols.astype(np.int64), rules.astype(np.int64), lengths, vocabulary) == ids).all()
    assert len(symbols) < len(ids) / 3


def test_runs_of_the_first_token_become_shorter():
    assert len(compress(np.array([0, 0, 5, 2] * 20, np.uint32), end_id=2)[0]) == 40


def test_byte_bpe_round_trip(odd_documents, no_documents, tokenizer_dir):
    ranks = os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    texts = {r.doc_id: r.text or "" for r in odd_documents.collect()}
    rows = decode_ids(encode_texts(odd_documents.withColumnRenamed("score", "decoded"), ranks), ranks).collect()
    for row in rows:
        assert bytes(row.decoded) == texts[row.doc_id].encode()
        assert np.frombuffer(row.token_ids, "<u4").tolist() == encoding(ranks).encode_ordinary(texts[row.doc_id])
    assert len(rows) == len(texts) and encode_texts(no_documents, ranks).count() == 0
    assert hashlib.sha256(b"").hexdigest()[:4] == "e3b0"


def test_long_texts_are_cut_where_no_token_changes(tokenizer_dir):
    vocabulary, draw = encoding(os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")), random.Random(1)
    for _ in range(500):
        text = "".join(draw.choices(SIGNS, k=30))
        assert [i for part in safe_parts(text, 5) for i in vocabulary.encode_ordinary(part)] == vocabulary.encode_ordinary(text)


def test_words_are_encoded_once_whatever_sign_follows(tokenizer_dir):
    encoder = PieceEncoder(_tokenizer(tokenizer_dir)[0])
    encoder.encode(["foo bar, bar. bar! bar\nfoo bar: bar"])
    assert set(encoder.known) == {b"foo", b" bar", b",", b".", b"!", b"\n", b":"}


def test_a_full_encoder_keeps_the_words_that_come_again(tokenizer_dir):
    encoder = PieceEncoder(_tokenizer(tokenizer_dir)[0], most_pieces=3)
    encoder.encode(["foo bar baz qux"])
    encoder.encode(["foo new"])
    assert set(encoder.known) == {b"foo", b" new"}


def test_an_encoder_travels_without_its_words(tokenizer_dir):
    sent = PassingEncoder(_tokenizer(tokenizer_dir)[0])
    found = [ids for _, part in sent.blocks(pa.record_batch({"text": ["foo", None]})) for ids in part]
    assert found == sent.made.encode(["foo", ""]) and len(pickle.dumps(PassingEncoder(sent.path))) < 1000
