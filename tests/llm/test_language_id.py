"""Language identification: held-out accuracy, mixed texts, the shortcut against a full pass."""

import unicodedata

import numpy as np
import pytest

from tessera.llm import language_id
from tessera.llm.language_id import LanguageModel, corpus_languages, fit_languages, identify_languages, keep_languages, letters


def test_held_out_accuracy(spark, base):
    found = corpus_languages(spark, base).join(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang"), "doc_id")
    rows = [r for r in found.collect() if r["held_out"] and r["lang"]]
    assert len(rows) > 250
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.98


@pytest.fixture(scope="module")
def model():
    grams, scripts = {}, {}
    for lang, text in {"en": "the and that with this from have", "de": "der und das mit nicht von sich", "ru": "это как что для при"}.items():
        for word in letters(text) * 20:
            scripts[lang, language_id.script(word[0])] = scripts.get((lang, language_id.script(word[0])), 0) + len(word)
            for gram in language_id._grams(word):
                grams[lang, gram] = grams.get((lang, gram), 0) + 1
    return LanguageModel(grams, scripts)


def test_spans_of_mixed_text(model):
    words = letters("the and that with " * 5 + "der und das mit " * 5 + "что как для " * 5)
    assert model.spans(words) == [("en", 0, 20), ("de", 20, 20), ("ru", 40, 15)]
    assert model.spans(letters("漢字 αβγ")) in ([(lang, 0, 2)] for lang in model.languages)


def test_letters_are_those_of_unicode():
    assert letters("①②③ ² ½ ٣ Ⅻ") == []
    assert letters("हिन्दी भाषा x2y e\u0301té") == ["हिन्दी", "भाषा", "x", "y", "e\u0301té"]
    for char in map(chr, range(0x300)):
        assert bool(letters(char)) == unicodedata.category(char).startswith("L"), char


def test_shortcut_equals_full_pass(model, monkeypatch):
    rng = np.random.default_rng(3)
    for _ in range(300):
        scores = -rng.exponential(rng.choice([1, 4, 9]), (rng.integers(1, 40), 3))
        best, n = -np.inf, len(scores)
        total = scores[0]
        for s in scores[1:]:
            total = np.maximum(total, total.max() - language_id.SWITCH_PENALTY) + s
        path = model.label(scores)
        own = scores[np.arange(n), path].sum() - language_id.SWITCH_PENALTY * (np.diff(path) != 0).sum()
        assert own == pytest.approx(total.max()) and best < own


def test_odd_rows(spark, base):
    docs = spark.read.parquet(f"{base}/documents.parquet")
    model = fit_languages(docs, per_language=50)
    odd = spark.createDataFrame([(1, None, "x"), (2, "", None), (3, "12 $$ _", "en"), (4, "é" * 9000, None)],
                                "doc_id bigint, text string, score string")
    assert [r["lang_pred"] for r in identify_languages(odd, model).orderBy("doc_id").collect()][:3] == ["und"] * 3
    assert identify_languages(odd.limit(0), model).count() == 0
    assert keep_languages(docs).count() > 0.98 * docs.count()
    assert keep_languages(docs.limit(0)).columns == docs.columns
    assert keep_languages(docs.limit(0)).count() == 0
