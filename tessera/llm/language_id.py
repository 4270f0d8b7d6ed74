"""Languages of texts, also of parts of mixed ones.

Each word is scored under every language that uses its script, by the frequencies of its
character n-grams in labelled texts. A Viterbi pass over the words, with a penalty for changing
the language, labels spans; the language with the most letters is the text's.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections import Counter
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import read_table

UNKNOWN = "und"
SAMPLE_PER_LANGUAGE = 2000  # labelled texts per language that the model is fitted on, about
SIZES = (2, 3)  # characters in an n-gram; a word is padded with a space on either side
MIN_GRAM = 3  # rarer n-grams are left out of the model
SMOOTHING = 0.5
SWITCH_PENALTY = 12.0  # log likelihood that another language must gain
SCRIPT_SHARE = 0.01  # a language uses a script that writes at least this share of its letters
CACHED_WORDS = 300_000
SLICE_DOCS = 256



def _characters(*kinds: str) -> str:
    """All characters of some general categories of Unicode, as ranges for a pattern."""
    of_kind = [c for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c))[0] in kinds]
    starts = [c for i, c in enumerate(of_kind) if i == 0 or of_kind[i - 1] != c - 1]
    ends = [c for i, c in enumerate(of_kind) if i == len(of_kind) - 1 or of_kind[i + 1] != c + 1]
    return "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(starts, ends, strict=True))


_WORD = re.compile(f"[{_characters('L')}][{_characters('L', 'M')}]*")  # marks, such as Indic vowel signs, belong to their letter
# Where no marks and, but for 0-9, no numerals occur, a pattern that is much faster finds the same.
_PLAIN = re.compile("[\0-\u00b1\u00b4-\u00b8\u00ba\u00bb\u00bf-\u02ff]*")
_PLAIN_WORD = re.compile(r"[^\W\d_]+")


@lru_cache(maxsize=65536)
def script(char: str) -> str:
    """A letter's script, the first word of its name in Unicode (LATIN, GREEK, CJK, ...)."""
    return unicodedata.name(char, "OTHER").split(" ")[0].split("-")[0]


def letters(text: str | None) -> list[str]:
    """Runs of letters, lower-cased."""
    if not text:
        return []
    text = text.lower()
    return (_PLAIN_WORD if _PLAIN.fullmatch(text) else _WORD).findall(text)


def _grams(word: str) -> list[str]:
    padded = f" {word} "
    return [padded[i:i + n] for n in SIZES for i in range(len(padded) - n + 1)]


class LanguageModel:
    """Per-word scores and the spans they give. ``grams`` maps (language, n-gram) to its count,
    ``scripts`` (language, script) to its letters."""

    def __init__(self, grams: dict[tuple[str, str], int], scripts: dict[tuple[str, str], int]):
        self.languages = sorted({lang for lang, _ in grams})
        index = {lang: i for i, lang in enumerate(self.languages)}
        counts: dict[str, np.ndarray] = {}
        for (lang, gram), n in grams.items():
            counts.setdefault(gram, np.zeros(len(index)))[index[lang]] = n
        totals = np.zeros((max(SIZES) + 1, len(index)))
        kinds = np.zeros(max(SIZES) + 1)
        for gram, n in counts.items():
            totals[len(gram)] += n
            kinds[len(gram)] += 1
        base = totals + SMOOTHING * (kinds[:, None] + 1)
        self.row = {g: i for i, g in enumerate(counts)}  # rows of the score table; unseen n-grams come last
        unseen = np.log(SMOOTHING) - np.log(base)
        self.gram_scores = np.concatenate([[np.log(n + SMOOTHING) - np.log(base[len(g)]) for g, n in counts.items()], unseen]
                                          if counts else [unseen])
        written = Counter()
        for (lang, _), n in scripts.items():
            written[lang] += n
        self.users: dict[str, np.ndarray] = {}
        for (lang, name), n in scripts.items():
            if lang in index and n >= SCRIPT_SHARE * written[lang]:
                self.users.setdefault(name, np.zeros(len(index), bool))[index[lang]] = True
        self.known: dict[str, int] = {}
        self.table = np.zeros((1024, len(index)))

    def score_words(self, words: list[str]) -> np.ndarray:
        """Log likelihoods of each word, per language, relative to the best. Languages that don't
        use the word's script are out of the question; a script that none uses says nothing."""
        row, unseen, at, starts = self.row, len(self.row), [], []
        for word in words:
            starts.append(len(at))
            padded = f" {word} "
            for n in SIZES:
                at += [row.get(padded[i:i + n], unseen + n) for i in range(len(padded) - n + 1)]
        # n-grams of several sizes tell the same letters again
        total = np.add.reduceat(self.gram_scores[at], starts, axis=0) / len(SIZES)
        nobody = np.zeros(len(self.languages), bool)
        users = np.array([self.users.get(script(w[0]), nobody) for w in words])
        possible = np.where(users, total, -np.inf).max(axis=1, keepdims=True)
        total = np.where(users, total - possible, -2 * SWITCH_PENALTY)
        return np.where(users.any(axis=1, keepdims=True), total, 0.0)

    def rows(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Score-table rows of the words of each text."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = list(set(chain.from_iterable(texts)).difference(self.known)) if self.languages else []
        if new:
            first, last = len(self.known), len(self.known) + len(new)
            if last > len(self.table):
                self.table = np.concatenate([self.table, np.zeros((last, len(self.languages)))])
            self.table[first:last] = self.score_words(new)
            self.known.update(zip(new, range(first, last), strict=True))
        if not self.languages:
            return [np.zeros(0, np.int64)] * len(texts)
        return [np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)) for words in texts]

    def label(self, scores: np.ndarray) -> np.ndarray:
        """The language of each word on the best path, by index.

        Where no stretch of words gains more than the penalty by leaving the overall best
        language, the best path never leaves it, and the pass over the words isn't needed."""
        sums = np.cumsum(scores, axis=0)
        best = int(sums[-1].argmax())
        gain = np.vstack([np.zeros(scores.shape[1]), sums - sums[:, [best]]])
        if (gain - np.minimum.accumulate(gain, axis=0)).max() <= SWITCH_PENALTY:
            return np.full(len(scores), best)
        rows = scores.tolist()
        total, back = rows[0], []
        for row in rows[1:]:
            top = max(total)
            floor, leader = top - SWITCH_PENALTY, total.index(top)
            back.append([i if t >= floor else leader for i, t in enumerate(total)])
            total = [(t if t >= floor else floor) + s for t, s in zip(total, row, strict=True)]
        path = [total.index(max(total))]
        for before in reversed(back):
            path.append(before[path[-1]])
        return np.array(path[::-1])

    def spans(self, words: list[str]) -> list[tuple[str, int, int]]:
        """(language, first word, words) of each stretch in one language."""
        if not words or not self.languages:
            return []
        path = self.label(self.table[self.rows([words])[0]])
        starts = np.concatenate([[0], np.flatnonzero(np.diff(path)) + 1, [len(path)]])
        return [(self.languages[path[a]], int(a), int(b - a)) for a, b in zip(starts[:-1], starts[1:], strict=True)]

    def predict(self, words: list[str], rows: np.ndarray) -> tuple[str, float, int]:
        """(language, its share of the letters, number of spans)."""
        if not words or not self.languages:
            return UNKNOWN, 0.0, 0
        path = self.label(self.table[rows])
        if (path == path[0]).all():
            return self.languages[path[0]], 1.0, 1
        lengths = np.fromiter(map(len, words), np.float64, len(words))
        share = np.bincount(path, lengths, len(self.languages)) / lengths.sum()
        best = int(share.argmax())
        return self.languages[best], float(share[best]), int((np.diff(path) != 0).sum()) + 1


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                  per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """A model of the languages of ``labelled``; rows with a null text or language are left out.

    Fitted on about ``per_language`` texts of each language, chosen by a hash of their id, which
    bounds the model whatever the size of the table. The n-grams are counted in the tasks."""
    known = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    place = F.pmod(F.xxhash64(F.lit(3), F.col(id_col)), F.lit(1_000_000))
    chosen = F.lit(False)
    for lang, n in sizes.items():
        chosen = chosen | ((F.col(lang_col) == lang) & (place < int(min(1.0, per_language / n) * 1_000_000)))

    def run(batches):
        grams, scripts = Counter(), Counter()
        for batch in batches:
            words: dict[str, Counter] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words.setdefault(lang, Counter()).update(letters(text))
            for lang, counts in words.items():
                for word, n in counts.items():
                    scripts[lang, script(word[0])] += n * len(word)
                    for gram in _grams(word):
                        grams[lang, gram] += n
        rows = [(*k, n, False) for k, n in grams.items()] + [(*k, n, True) for k, n in scripts.items()]
        columns = list(zip(*rows, strict=True)) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64(), pa.bool_()), strict=True)],
            ["lang", "item", "n", "is_script"])

    counted = (known.where(chosen).select(lang_col, text_col)
               .mapInArrow(run, "lang string, item string, n bigint, is_script boolean")
               .groupBy("lang", "item", "is_script").agg(F.sum("n").alias("n"))
               .where(F.col("is_script") | (F.col("n") >= MIN_GRAM)).toPandas())
    split = {flag: {(r.lang, r.item): r.n for r in counted[counted["is_script"] == flag].itertuples()} for flag in (True, False)}
    return LanguageModel(split[False], split[True])


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, lang_pred, score, n_spans) per row of ``docs``.

    ``score`` is the share of the text's letters in spans of the predicted language. Texts
    without a letter and null texts are ``und`` with score 0. Whole texts are read; repeated
    rows get equal results; other columns are not read."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_DOCS):
                part = batch.slice(at, SLICE_DOCS)
                texts = [letters(t) for t in part.column(1).to_pylist()]
                found = [shared.value.predict(w, r) for w, r in zip(texts, shared.value.rows(texts), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *[pa.array(c, t) for c, t in zip(
                        zip(*found, strict=True), (pa.string(), pa.float64(), pa.int64()), strict=True)]],
                    [id_col, "lang_pred", "score", "n_spans"])

    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {id_type}, lang_pred string, score double, n_spans bigint")


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to a fold, by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds)) == fold


def corpus_languages(spark, base: str) -> DataFrame:
    """Languages of the ``documents`` table, learnt from the labels of two thirds of it."""
    docs = read_table(spark, base, "documents")
    fold = held_out("doc_id", 3, 1)
    model = fit_languages(docs.where(~fold))
    return identify_languages(docs, model).select("doc_id", fold.alias("held_out"), "lang_pred", "score", "n_spans")


def keep_languages(docs: DataFrame, languages: list[str] | None = None, min_score: float = 0.5, id_col: str = "doc_id",
                   text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` in one of ``languages`` (default: any that the model knows) whose
    predicted language holds at least ``min_score`` of the letters, all columns. The model is
    learnt from the labels of ``docs`` itself; without labels nothing can be told and no row stays."""
    model = fit_languages(docs, text_col, lang_col, id_col)
    wanted = set(languages if languages is not None else model.languages)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_DOCS):
                part = batch.slice(start, SLICE_DOCS)
                texts = [letters(t) for t in part.column(at).to_pylist()]
                found = [shared.value.predict(w, r) for w, r in zip(texts, shared.value.rows(texts), strict=True)]
                yield part.filter(pa.array([lang in wanted and score >= min_score for lang, score, _ in found], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
