"""Token counts, token pieces and packing against the tokenizer library, on made-up texts."""

import os
import random
import zlib
from array import array

import numpy as np
import pytest

from eventlens.llm import token_counts
from eventlens.llm import packing
from eventlens.llm.token_counts import counter, count_tokens

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(VOCABULARY)


def odd_texts():
    rng = random.Random(5)
    signs = [" ", "  ", "\n", "\t", " \n", " ", " ", "\x1c", "\x85", "'s", "'ll", "It", "ünd", "ß", "12", "½", "²", "٣", "́", "!!", "...", "<|endoftext|>", "<|end", "日本", "🙂", "a", "the", "Zx", "_", "​", "﻿", "\x00"]
    texts = ["", " ", "  ", "   ", " a", "  a", "a ", "a  ", "a  \nb", "x" * 3000, "ab" * 900, " " * 500, "<|endoftext|>", "a  <|endoftext|>  b"]
    return texts + ["".join(rng.choice(signs) for _ in range(rng.randint(1, 30))) for _ in range(3000)]


def test_counts_equal_library(tokenizer):
    count = counter(VOCABULARY).count
    for text in odd_texts():
        assert count(text) == len(tokenizer.encode(text, add_special_tokens=False).ids), repr(text)


def test_ids_equal_library(tokenizer):
    encode = packing.encoder(VOCABULARY).encode
    for text in odd_texts():
        assert list(array("I", encode(text))) == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("text", ["a" + " " * 2_000_000 + "b", "\n" * 1_200_000 + "<|endoftext|> a", "a b" + " \t" * 600_000, " " * 150_000 + "\nb" + " " * 150_000 + " é"])
def test_long_white_space(tokenizer, text):
    assert list(array("I", packing.encoder(VOCABULARY).encode(text))) == tokenizer.encode(text, add_special_tokens=False).ids


def test_every_character_splits_alike(tokenizer):
    count = counter(VOCABULARY).count
    texts = [f"a{chr(c)}b {chr(c)}{chr(c)} 1{chr(c)}" for c in range(0x3100) if not 0xD800 <= c < 0xE000]
    wrong = [t for t, e in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False)) if count(t) != len(e.ids)]
    assert not wrong


def test_count_tokens_table(spark):
    table = spark.createDataFrame([(1, None, 1), (2, "é a", 2), (None, "a " * 1100, 3)], "doc_id long, text string, n_tokens int")
    got = {tuple(r) for r in count_tokens(table, VOCABULARY).collect()}
    assert got == {(1, 0, 0, False), (2, 4, 2, False), (None, 2200, 1101, True)}
    assert count_tokens(table.limit(0), VOCABULARY).count() == 0


def test_pieces_and_packing(spark, tokenizer):
    rng = random.Random(6)
    texts = [None, "", *odd_texts()[:60], *(" ".join(rng.choice(["the", "of", "zq"]) for _ in range(rng.randint(1, 400))) for _ in range(150))]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = packing.pack(packing.tokenize(table, VOCABULARY, capacity=64), 64).collect()
    by_document, by_sequence = {}, {}
    for r in rows:
        by_document.setdefault(r.id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert len(by_document) == len(texts)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        pieces = sorted(by_document[i], key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(-(-len(ids) // 64)))
        at = 0
        for r in pieces:
            assert r.start == at and r.ids_crc32 == zlib.crc32(array("I", ids[at : at + r.length]).tobytes())
            at += r.length
        assert at == len(ids) and all(r.length == 64 for r in pieces[1:])
    for group in by_sequence.values():
        at = 0
        for r in sorted(group, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64
    assert len(by_sequence) <= 1.02 * sum(r.length for r in rows) / 64 + 1


def test_best_fit_keeps_every_limit():
    rng = np.random.default_rng(7)
    lengths = -np.sort(-rng.integers(1, 100, 800))
    sequence, offset = packing.best_fit(lengths, 100, 3, 5000.0)
    for s in range(sequence.max() + 1):
        own = lengths[sequence == s]
        assert own.sum() <= 100 and len(own) <= 3 and ((own**2).sum() <= 5000 or len(own) == 1)
        assert sorted(offset[sequence == s]) == [0, *np.cumsum(own[np.argsort(offset[sequence == s])])[:-1]]


def test_pack_empty_table(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.tokenize(table, VOCABULARY)).count() == 0


def test_pack_keeps_binding_limits(spark):
    rng = random.Random(8)
    rows = [(i, 0, 0, rng.randint(1, 70), i) for i in range(600)]
    table = spark.createDataFrame(rows, "id long, piece int, start long, length long, ids_crc32 long")
    groups = {}
    for r in packing.pack(table, 100, documents=3, cost=5000.0).collect():
        groups.setdefault(r.sequence_id, []).append(r.length)
    assert sum(map(len, groups.values())) == 600
    assert all(sum(g) <= 100 and len(g) <= 3 and sum(n * n for n in g) <= 5000 for g in groups.values())
    assert any(len(g) == 3 and sum(g) < 99 for g in groups.values())


def test_long_words_are_not_remembered():
    found = token_counts.Remembered(len)
    assert [found[w] for w in ("ab", "a" * 1000, "b" * 60, "ab")] == [2, 1000, 60, 2]
    assert sorted(map(len, found)) == [2, 60]
