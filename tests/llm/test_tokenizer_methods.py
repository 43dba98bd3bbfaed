"""The automaton gives the library's ids; aligned tokens equal those found by comparing all ends."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer as LibraryTokenizer

from threadpulse.llm.bpe_automaton import TokenizationAutomaton, Tokenizer, decode_with_automaton, encode_with_automaton
from threadpulse.llm.token_alignment import Aligner, Vocabulary, align_tokenizers, byte_level_vocabulary, piece_vocabulary

SIGNS = [" ", " ", "  ", "\n", "\t", "a", "aa", "foo", "é", "1", "!?", "'s", "<|endoftext|>", "\xa0", "　", "\x1c", "日本", "the", "ing", "▁"]


@pytest.fixture(scope="module")
def json_file(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_50k.json")


def test_automaton_accepts_what_merging_in_order_makes():
    """Against merges applied one after another to every word over three letters."""
    labels, merges = {b"a": 0, b"b": 1, b"c": 2}, []
    for k, (u, v) in enumerate([(b"a", b"a"), (b"b", b"c"), (b"a", b"b"), (b"aa", b"b"), (b"ab", b"bc"), (b"bc", b"a")]):
        labels[u + v] = 3 + k
        merges.append((labels[u], labels[v], 3 + k))
    automaton = TokenizationAutomaton(labels, merges)

    def merged(ids):
        for u, v, uv in merges:
            at = 0
            while at < len(ids) - 1:
                if ids[at] == u and ids[at + 1] == v:
                    ids[at : at + 2] = [uv]
                at += 1
        return ids

    words = [b""]
    for _ in range(7):
        words = [w + x for w in words for x in (b"a", b"b", b"c")]
        assert all(automaton.encode(w) == merged([labels[bytes([x])] for x in w]) for w in words)


@pytest.mark.parametrize("special", [True, False])
def test_ids_and_text_equal_those_of_the_library(json_file, special):
    library, own, draw = LibraryTokenizer.from_file(json_file), Tokenizer(json_file, most_pieces=50), random.Random(9)
    library.encode_special_tokens = not special
    texts = ["".join(draw.choices(SIGNS, k=draw.randrange(15))) for _ in range(3000)] + ["a" * 5000, "-" * 300, " " * 300]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text, special), "<u4").tolist() == ids
        assert own.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids, skip_special_tokens=False)


def test_automaton_round_trip_of_odd_documents(odd_documents, no_documents, json_file):
    encoded = encode_with_automaton(odd_documents.withColumnRenamed("score", "decoded"), json_file)
    texts = {r.doc_id: r.text or "" for r in odd_documents.collect()}
    assert {r.doc_id: r.decoded for r in decode_with_automaton(encoded, json_file).collect()} == texts
    assert encode_with_automaton(no_documents, json_file).count() == 0


def test_alignment_equals_comparing_all_ends(odd_documents, no_documents, json_file, tokenizer_dir):
    pieces = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    library, model = LibraryTokenizer.from_file(json_file), sentencepiece.SentencePieceProcessor(model_file=pieces)
    library.encode_special_tokens = True
    spell_a, spell_b = byte_level_vocabulary(json_file).spellings, piece_vocabulary(model).spellings
    draw = random.Random(2)
    more = [(100 + k, "".join(draw.choices(SIGNS, k=draw.randrange(40)))) for k in range(300)]
    docs = odd_documents.select("doc_id", "text", "score").unionByName(odd_documents.sparkSession.createDataFrame(more, "doc_id long, text string"), allowMissingColumns=True)
    expected, counts = {}, Counter()
    for row in docs.collect():
        text = " " + (row.text or "")
        a, b = library.encode(text, add_special_tokens=False).ids, model.encode(row.text or "")
        spelled = b"".join(spell_a[i] for i in a), b"".join(spell_b[i] for i in b)
        if not row.text or spelled != (text.encode(),) * 2:
            expected[row.doc_id] = [], (0, 0, 0), ""
            continue
        ends_a, ends_b = np.cumsum([len(spell_a[i]) for i in a]), np.cumsum([len(spell_b[i]) for i in b])
        steps, both = np.union1d(ends_a, ends_b), np.intersect1d(ends_a, ends_b)
        links = [(a[i], b[j]) for i, j in zip(np.searchsorted(ends_a, steps), np.searchsorted(ends_b, steps))]
        to_a, to_b = np.searchsorted(ends_a, both) + 1, np.searchsorted(ends_b, both) + 1
        groups = [",".join(map(str, a[p:q])) + "|" + ",".join(map(str, b[r:s])) for p, q, r, s in zip([0, *to_a], to_a, [0, *to_b], to_b)]
        expected[row.doc_id] = links, (len(a), len(b), len(groups)), hashlib.sha256(";".join(groups).encode()).hexdigest()
        counts.update(links)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    found = align_tokenizers(docs, json_file, pieces).collect()
    assert len(found) == len(expected)
    for row in found:
        links, sizes, digest = expected[row.doc_id]
        assert (row.n_a, row.n_b, row.n_groups) == sizes and row.groups_sha256 == digest and row.n_links == len(links)
        assert row.n_best == sum(counts[x] == most[x[1]] for x in links) and row.count_sum == sum(counts[x] for x in links)
    assert align_tokenizers(no_documents, json_file, pieces).count() == 0


def test_documents_in_a_row_are_aligned_like_single_ones():
    aligner = Aligner(Vocabulary({0: b" ab", 1: b"c", 2: b" "}), Vocabulary({0: b" a", 1: b"bc", 2: b" "}))
    links, tokens, closed, names = aligner.align(np.array([0, 1, 2, 0, 1]), np.array([0, 1, 2, 0, 1]))
    assert [(x >> 32, x & 0xFFFFFFFF) for x in links.tolist()] == [(0, 0), (0, 1), (1, 1), (2, 2), (0, 0), (0, 1), (1, 1)]
    assert tokens.tolist() == [0, 0, 1, 2, 3, 3, 4] and closed.tolist() == [False, False, True, True, False, False, True]
    assert aligner.write(names) == b"0,1|0,1;2|2;0,1|0,1;"
