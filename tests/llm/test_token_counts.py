"""Token counts against a full unigram tokenizer over the same vocabulary."""

import os
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer, models

from tessera.llm.token_counts import UnigramCounter, corpus_token_counts, count_tokens, load_counter

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = [None, "", " ", "  a   b  ", "a\n\nb \n", "字漢😀́", "▁a ▁▁", "\tx\r\n", "a" * 300]


@pytest.fixture(scope="module")
def full():
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    vocabulary = [(model.id_to_piece(i), model.get_score(i)) for i in range(model.vocab_size())]
    # entries that never match text score so low that no path takes them
    vocabulary = [(p, s if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i)) else -9e8)
                  for i, (p, s) in enumerate(vocabulary)]
    return Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))


def full_count(full, text):
    return len(full.encode("▁" + text.replace(" ", "▁")).ids) if text else 0


def test_documents_and_odd_texts(spark, base, full):
    docs = spark.read.parquet(f"{base}/documents.parquet")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for r in corpus_token_counts(spark, base).collect():
        assert r["n_tokens"] == full_count(full, texts[r["doc_id"]])
    odd = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id int, text string, n_tokens string")
    assert [r["n_tokens"] for r in count_tokens(odd, MODEL).orderBy("doc_id").collect()] == [full_count(full, t) for t in ODD]
    assert count_tokens(odd.limit(0), MODEL).count() == 0


def test_ties_as_in_the_full_tokenizer():
    rng = random.Random(5)
    for _ in range(60):
        pieces = {"".join(rng.choices("ab▁", k=1)[:1]): -2.0 for _ in range(2)} | {"▁": -2.0}
        pieces |= {"▁" * rng.randrange(2) + "".join(rng.choices("abc", k=rng.randrange(1, 4))): -float(rng.randrange(1, 5))
                   for _ in range(8)}
        full = Tokenizer(models.Unigram([("<unk>", -4.0), *pieces.items()], unk_id=0, byte_fallback=False))
        counter = UnigramCounter(pieces | {"\u0000": -4.0})
        for _ in range(30):
            word = "▁" + "".join(rng.choices("ab" if {"a", "b"} <= pieces.keys() else "a", k=9))
            if set(word) <= {p for p in pieces if len(p) == 1}:
                assert counter.word(word) == len(full.encode(word).ids), (pieces, word)


def test_pieces_across_words_are_refused():
    with pytest.raises(ValueError):
        UnigramCounter({"a▁b": -1.0})
    assert load_counter(MODEL) is load_counter(MODEL)
