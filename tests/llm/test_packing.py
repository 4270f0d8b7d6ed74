"""Packing: every token in one piece, full sequences, and proportions that hold."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm.packing import WordTokenizer, corpus_packing, default_tokenizer, pack

ODD = ["Ünï çödé's ÅNGSTRÖM½ x²y it's'll a'b'S 3rd ŉ Ĳ ǅ ÷×", "I'M e\u0301 İstanbul ΣΑΣ Straße ẞ a\u00a0b\u00adc",
       "", None, "<|endoftext|> a<|startoftext|>b c", "don't  stop now\x1ehere", "É é ﬁ İ ß", "😀👍 12 345", "x" * 5000]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


def plain_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def check(rows, texts, tokenizer):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert pieces.keys() == texts.keys()
    for i, own in pieces.items():
        ids, at = plain_ids(tokenizer, texts[i]), 0
        for r in sorted(own, key=lambda r: r["start"]):
            part = np.array(ids[at:at + r["length"]], "<u4")
            assert (r["start"], r["doc_tokens"], r["ids_crc32"]) == (at, len(ids), zlib.crc32(part.tobytes()))
            at += r["length"]
        assert at == len(ids)
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at and length > 0
            at += length
        assert at == 2048 or at & (at - 1) == 0 and at < 2048
    return sequences


def test_documents(spark, base, tokenizer):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    check(corpus_packing(spark, base).collect(), texts, tokenizer)


def test_windows_keep_the_mixture(spark, tokenizer):
    rows = [(i, "word " * (50 + i * 37 % 900), "abc"[min(i % 6, 2)], 1) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, n int")
    packed = pack(docs, default_tokenizer()).toPandas()
    shares = packed.groupby("source")["length"].sum() / packed["length"].sum()
    window = packed["sequence_id"] // 10
    by_window = packed.pivot_table(index=window, columns="source", values="length", aggfunc="sum", fill_value=0)
    inner = by_window.iloc[:-2]
    assert (inner.div(inner.sum(axis=1), axis=0) - shares).abs().to_numpy().max() < 0.06


def test_odd_rows(spark, tokenizer):
    docs = spark.createDataFrame([(i, t, None if i % 2 else "s", "x") for i, t in enumerate(ODD)],
                                 "doc_id bigint, text string, source string, ids string")
    check(pack(docs, default_tokenizer()).collect(), dict(enumerate(ODD)), tokenizer)
    assert pack(docs.limit(0), default_tokenizer()).count() == 0


def test_word_tokenizer_starts_afresh(monkeypatch, tokenizer):
    monkeypatch.setattr("tessera.llm.packing.CACHED_WORDS", 3)
    words = WordTokenizer(os.fspath(default_tokenizer()))
    for texts in (["a b c", "c d e f"], ["f g", "a"], ["", "a <|startoftext|> b"]):
        for text, ids in zip(texts, words.encode(texts)):
            assert np.frombuffer(ids, "<u4").tolist() == plain_ids(tokenizer, text)[:-1]


def test_every_letter_of_the_short_way(tokenizer):
    words = WordTokenizer(default_tokenizer())
    assert words.direct
    for char in [*map(chr, range(33, 0x300)), "Əliyev", "ƁƆƐ"]:
        for word in (char, f"a{char}B", char * 2):
            ids = np.array(tokenizer.encode(word, add_special_tokens=False).ids, "<u4")
            assert words.encode([word]) == [ids.tobytes()], word
