"""Packing documents into token sequences that keep a target mixture of sources.

Documents are tokenized once and dealt to shards by a hash of their id. Within a shard every
source is a queue, served by deficit round-robin: a window of ``length`` tokens credits each
source with its share, sources in credit are served in turn, and what a source received too
much or too little is carried to the next window. Each shard starts from the deficits that
the shards before it leave, so the proportions hold over the whole output.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.session import read_table, run_dir

SHARD_TOKENS = 4_000_000  # tokens that one task packs, about; they are held in memory
CACHED_WORDS = 300_000  # distinct words a worker remembers before it starts afresh
SLICE_DOCS = 256

_SMALL = "\u00df-\u00f6\u00f8-\u024f"
# ASCII signs, and Latin letters whose lower case is one of _SMALL
_LATIN = re.compile("[!-~" + "".join(c for c in map(chr, range(0xC0, 0x250)) if c.isalpha() and re.fullmatch(f"[{_SMALL}]", c.lower())) + "]+")
_PARTS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[a-z{_SMALL}]+|[0-9]|[^a-z0-9{_SMALL}]+")
_PROBE = "It's 12 o'clock, Élan ßtraße won't (x+y)!! naïve ŠKODA don'ts 3.14 A's"  # tells whether a tokenizer splits texts this way
# How byte-level vocabularies write bytes: visible Latin-1 characters as themselves, the others from U+0100 on
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_LETTERS = {b: chr(b) for b in _VISIBLE} | {b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - set(_VISIBLE)))}

_loaded: dict[str, WordTokenizer] = {}


class _Known(dict):
    """Encoded words; one that isn't there yet is encoded when it is looked up."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: bytes) -> bytes:
        found = self[word] = self.encode(word.decode())
        return found


class WordTokenizer:
    """Token ids of whole texts, as little-endian unsigned 32-bit numbers, for a tokenizer
    that lower-cases, drops white space and splits at it: a text's ids are those of its words in
    a row, so each distinct word is encoded once.

    Words of Latin letters, digits and ASCII signs are split by the tokenizer's pattern here and
    go straight to its merges; any other word takes the tokenizer's whole way, and so do all
    words of a tokenizer that splits them otherwise."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known = _Known(self._word)
        self.parts: dict[str, bytes] = {}
        self.direct = True
        words, whole = _PROBE.split(), self._whole(_PROBE)
        if b"".join(map(self._whole, words)) != whole:
            raise ValueError(f"{path} doesn't encode texts word by word")
        self.direct = b"".join(map(self._word, words)) == whole

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _part(self, part: str) -> bytes:
        written = part if part.isascii() else "".join(map(_BYTE_LETTERS.__getitem__, part.encode()))
        return b"".join([t.id.to_bytes(4, "little") for t in self.merges.tokenize(written)])

    def _word(self, word: str) -> bytes:
        if not self.direct or not _LATIN.fullmatch(word) or "<|" in word and any(s in word for s in self.special):
            return self._whole(word)
        found = []
        for part in _PARTS.findall(word.lower()):
            ids = self.parts.get(part)
            if ids is None:
                ids = self.parts[part] = self._part(part)
            found.append(ids)
        return b"".join(found)

    def encode(self, texts: list[str]) -> list[bytes]:
        of_word = self.known.__getitem__
        out = [b"".join(map(of_word, t.encode().split())) for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
            self.parts.clear()
        return out


def load_tokenizer(path: str) -> WordTokenizer:
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]


def tokenized(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str, text_col: str,
              source_col: str) -> DataFrame:
    """(id, source, n, ids) per row, with ``end_id`` after each text's ids. Ids below 65,536
    are stored in two bytes."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches):
        tokenizer = load_tokenizer(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_DOCS):
                part = batch.slice(at, SLICE_DOCS)
                encoded = tokenizer.encode([t or "" for t in part.column(2).to_pylist()])
                ids = [np.append(np.frombuffer(e, "<u4"), np.uint32(end_id)) for e in encoded]
                stored = [i.astype("<u2") if i.max() < 65536 else i for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array([len(i) for i in ids], pa.int64()),
                     pa.array([i.tobytes() for i in stored], pa.binary())], ["id", "source", "n", "ids"])

    return docs.select(F.col(id_col), F.col(source_col).cast("string"), F.col(text_col)).mapInArrow(
        run, f"id {id_type}, source string, n bigint, ids binary")


def fill_windows(queues: dict[str, deque], credit: dict[str, float], shares: dict[str, float],
                 length: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, start, tokens, sequence, offset) of every piece, by deficit round-robin.

    ``queues`` hold (document, tokens). In each window the sources in credit are served in
    turn, a document at a time or as much of it as fits; when none in credit has documents
    left, the one with the most credit is. Sequences hold ``length`` tokens; the rest at the end
    is cut into sequences whose lengths are powers of two, so nothing is padded."""
    turns = deque(sorted(queues))
    left = sum(n for q in queues.values() for _, n in q)
    sequence = used = 0
    room = length
    done: dict[str, int] = dict.fromkeys(turns, 0)  # tokens already taken from a queue's head
    while left:
        if used == 0:
            room = length if left >= length else 1 << (left.bit_length() - 1)
            for source in turns:
                credit[source] += shares[source] * room
        for _ in range(len(turns)):
            if queues[turns[0]] and credit[turns[0]] > 0:
                break
            turns.rotate(-1)
        else:
            best = max((s for s in turns if queues[s]), key=lambda s: credit[s])
            turns.rotate(-turns.index(best))
        source = turns[0]
        document, tokens = queues[source][0]
        start = done[source]
        taken = min(tokens - start, room - used)
        yield document, start, taken, sequence, used
        credit[source] -= taken
        used, left = used + taken, left - taken
        if start + taken == tokens:
            queues[source].popleft()
            done[source] = 0
            turns.rotate(-1)
        else:
            done[source] = start + taken
        if used == room:
            sequence, used = sequence + 1, 0


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 1, length: int = 2048, id_col: str = "doc_id",
         text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per piece of a document: (id_col, start, length, ids_crc32, doc_tokens,
    sequence_id, offset, source).

    Every token of every document, and the ``end_id`` after it, lies in exactly one piece.
    Sequences hold ``length`` tokens, the last few of a shard a power of two, so there is no
    padding. The target mixture is each source's share of all tokens, which lets every queue
    run to its end. Null and empty texts are their ``end_id`` alone; a null source is a
    source; rows that repeat an id are packed one by one; other columns are not read."""
    spark = docs.sparkSession
    folder = run_dir(spark, "pack")
    tokenized(docs, tokenizer_path, end_id, id_col, text_col, source_col).write.parquet(f"{folder}/tokens")
    tokens = spark.read.parquet(f"{folder}/tokens").withColumn(
        "source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    total = tokens.agg(F.sum("n")).first()[0] or 0
    shards = total // SHARD_TOKENS + 1
    # the length keeps rows apart that repeat one id many times but differ
    dealt = tokens.withColumn("shard", F.pmod(F.xxhash64("id", "n"), F.lit(shards)))

    # credit of a source at the start of a shard: its share of the tokens before, less its own
    dealt.groupBy("shard", "source").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/amounts")
    amounts = spark.read.parquet(f"{folder}/amounts")
    shares = amounts.groupBy("source").agg((F.sum("n") / max(total, 1)).alias("share"))
    sizes = amounts.groupBy("shard").agg(F.sum("n").alias("all"))
    before = sizes.select("shard", (F.sum("all").over(Window.orderBy("shard")) - F.col("all")).alias("before"))
    own = Window.partitionBy("source").orderBy("shard")
    carried = (amounts.join(shares, "source").join(before, "shard")
               .select("shard", "source", "share",
                       (F.col("share") * F.col("before") - F.sum("n").over(own) + F.col("n")).alias("credit")))

    id_type = docs.schema[id_col].dataType.simpleString()

    def run(key, documents: pa.Table, sources: pa.Table) -> pa.Table:
        documents = documents.sort_by([("id", "ascending"), ("n", "ascending")])
        queues = {s: deque() for s in sources["source"].to_pylist()}
        names, counts = documents["source"].to_pylist(), documents["n"].to_pylist()
        for i, (source, n) in enumerate(zip(names, counts, strict=True)):
            queues[source].append((i, n))
        credit = dict(zip(queues, sources["credit"].to_pylist(), strict=True))
        share = dict(zip(queues, sources["share"].to_pylist(), strict=True))
        pieces = np.array(list(fill_windows(queues, credit, share, length)), np.int64).reshape(-1, 5)
        checks, data = [], documents["ids"]
        for document, start, taken in pieces[:, :3].tolist():
            raw = data[document].as_buffer()
            ids = np.frombuffer(raw, "<u2" if raw.size == 2 * counts[document] else "<u4")[start:start + taken]
            checks.append(zlib.crc32(ids.astype("<u4").tobytes()))
        rows = pa.array(pieces[:, 0])
        return pa.table({
            id_col: documents["id"].take(rows), "start": pieces[:, 1], "length": pieces[:, 2],
            "ids_crc32": pa.array(checks, pa.int64()), "doc_tokens": documents["n"].take(rows),
            "sequence_id": pieces[:, 3] + (key[0].as_py() << 32), "offset": pieces[:, 4],
            "source": pa.array([names[i][1:] if names[i] else None for i in pieces[:, 0]], pa.string())})

    return dealt.groupBy("shard").cogroup(carried.groupBy("shard")).applyInArrow(
        run, f"`{id_col}` {id_type}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
             "sequence_id bigint, offset bigint, source string")


def corpus_packing(spark, base: str, tokenizer_path: str | None = None) -> DataFrame:
    """The ``documents`` table packed into sequences of 2,048 tokens. The tokenizer defaults
    to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    return pack(read_table(spark, base, "documents"), tokenizer_path or default_tokenizer())


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
