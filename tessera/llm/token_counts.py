"""Token counts under a unigram vocabulary, without producing the tokens.

An Aho-Corasick automaton over the vocabulary lists every piece that ends at each character;
a forward pass keeps, per position, the best score and the number of pieces of the path that
has it. No piece spans the gap between two words, so a text's count is the sum over its
words, and each distinct word is segmented once per worker.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tessera.session import read_table

SPACE = "▁"  # how the vocabulary writes a space
UNKNOWN_PENALTY = 10.0  # an unknown character scores this much below the lowest piece
CACHED_WORDS = 400_000  # distinct words a worker remembers before it starts afresh

_loaded: dict[str, UnigramCounter] = {}


class UnigramCounter:
    """Counts pieces of words. ``pieces`` maps a piece to its score; where two paths score
    the same, the one whose last piece is longer wins. Unknown characters count as many
    pieces as they have UTF-8 bytes."""

    def __init__(self, pieces: dict[str, float]):
        self.matches = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.single = {p for p in pieces if len(p) == 1}
        self.unknown = min(pieces.values()) - UNKNOWN_PENALTY
        if any(re.search(f"[^{SPACE}]{SPACE}|\n", p) for p in pieces):
            raise ValueError("a piece spans two words; texts can't be counted word by word")
        self.counts: dict[str, int] = {}

    def word(self, word: str) -> int:
        """Pieces of a word that begins with its space marks."""
        best, pieces = [0.0] + [None] * len(word), [0] * (len(word) + 1)
        ends = self.matches.iter(word)
        match = next(ends, None)
        for end, char in enumerate(word, 1):
            score, count = None, 0
            if char not in self.single:
                score, count = best[end - 1] + self.unknown, pieces[end - 1] + len(char.encode("utf-8", "replace"))
            # matches at one end come longest first
            known, known_count = None, 0
            while match is not None and match[0] == end - 1:
                length, own = match[1]
                total = best[end - length] + own
                if known is None or total > known:
                    known, known_count = total, pieces[end - length] + 1
                match = next(ends, None)
            if known is not None and (score is None or known >= score):
                score, count = known, known_count
            best[end], pieces[end] = score, count
        return pieces[-1]

    def text(self, text: str) -> int:
        """Pieces of a text, which gets a space mark in front; an empty text has none."""
        if not text:
            return 0
        if SPACE in text:
            text = text.replace(SPACE, " ")
        total = text.count("\n")  # never part of a piece: one byte each
        lines = f" {text}".split("\n") if total else [f" {text}"]
        words = chain.from_iterable(re.findall(" *[^ ]+| +", line) for line in lines if line)
        counts = self.counts
        for word in words:
            known = counts.get(word)
            if known is None:
                known = counts[word] = self.word(word.replace(" ", SPACE))
            total += known
        if len(counts) > CACHED_WORDS:
            counts.clear()
        return total


def load_counter(model_path: str) -> UnigramCounter:
    """The counter for a vocabulary file, one per process. Control, byte and unknown entries
    never match text."""
    if model_path not in _loaded:
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        _loaded[model_path] = UnigramCounter({
            model.id_to_piece(i): model.get_score(i) for i in range(model.vocab_size())
            if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i))})
    return _loaded[model_path]


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, n_tokens) per row: the pieces of the whole text's best segmentation under the
    vocabulary at ``model_path``, a file that every worker can open. Null and empty texts
    have 0. Repeated rows and ids stay as they are; other columns are not read."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches):
        counter = load_counter(model_path)
        for batch in batches:
            counts = [counter.text(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], [id_col, "n_tokens"])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, n_tokens bigint")


def corpus_token_counts(spark, base: str, model_path: str | None = None) -> DataFrame:
    """Token counts of the ``documents`` table. The vocabulary defaults to
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, base, "documents"), model_path)
