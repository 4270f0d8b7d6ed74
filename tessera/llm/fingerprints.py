"""SimHash fingerprints of documents, and all pairs of them within a Hamming radius.

Every term of a text votes with its number of occurrences on each bit of the fingerprint: for
it where the term's hash has the bit, against it elsewhere. The share of bits on which two
fingerprints agree then tells the angle between the two texts' term vectors.

Two fingerprints within ``radius`` bits differ in at most ``radius // BLOCKS`` bits of at least
one of BLOCKS blocks. There is a table per block, in which the fingerprints are keyed by that block
as if it were permuted to the front; looking a fingerprint up in all tables, under its own block and
under every block so few bits away, finds all its neighbours.
"""

from __future__ import annotations

from itertools import combinations
from math import pi

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.wordhash import scramble, shingle_hashes, text_slices, word_hashes
from tessera.session import run_dir

BITS = 256
TERM_WORDS = 2  # a term is so many words in a row
BLOCKS = 9  # long enough that few unrelated fingerprints meet in a table
RADIUS = 26  # copies of 100 words and more with one word in a hundred replaced: 99 % lie within it

_BIT_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float64) * 2 - 1


def fingerprint(terms: np.ndarray) -> bytes:
    """The signed votes of 64-bit term hashes on BITS bits. Occurrences add up because a
    repeated term votes again. No terms: all bits 0."""
    n = BITS // 8
    hashes = np.stack([scramble(terms + np.uint64(i * 0x9E3779B97F4A7C15 % (1 << 64))) for i in range(BITS // 64)], axis=1)
    values = hashes.view(np.uint8).reshape(len(terms), n)
    counts = np.bincount((values + np.arange(n) * 256).ravel(), minlength=n * 256).reshape(n, 256)
    return np.packbits((counts @ _BIT_OF_BYTE > 0).ravel()).tobytes()


def fingerprints(docs: DataFrame, columns: dict[str, str], id_col: str = "doc_id", term_words: int = TERM_WORDS) -> DataFrame:
    """(id_col, and a fingerprint in lowercase hex for each text column). ``columns`` maps text
    columns to the names of their fingerprints. A-Z count as a-z. Null, empty and blank
    texts have the fingerprint 0; equal texts have equal ones. Other columns are not read."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def of_column(texts: pa.Array) -> list[str]:
        found = []
        for _, rows, raw, offsets in text_slices(texts):
            terms, bounds = shingle_hashes(*word_hashes(raw, offsets), term_words)
            found += [fingerprint(terms[bounds[i]:bounds[i + 1]]).hex() for i in range(rows)]
        return found

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(of_column(c), pa.string()) for c in batch.columns[1:]]],
                [id_col, *columns.values()])

    return docs.select(id_col, *columns).mapInArrow(
        run, ", ".join([f"`{id_col}` {id_type}", *[f"`{c}` string" for c in columns.values()]]))


def _words(fp: Column) -> list[Column]:
    """The fingerprint's bits as numbers of 64 bits."""
    return [F.conv(F.substring(fp, 1 + 16 * i, 16), 16, -10).cast("bigint") for i in range(BITS // 64)]


def _differing(a: list[Column], b: list[Column]) -> Column:
    return sum((F.bit_count(x.bitwiseXOR(y)) for x, y in zip(a, b, strict=True)), F.lit(0))


def distance(a: Column, b: Column) -> Column:
    """Bits on which two fingerprints differ."""
    return _differing(_words(a), _words(b))


def likeness(a: Column, b: Column) -> Column:
    """The cosine of the two texts' term vectors as the fingerprints tell it, 0 to 1."""
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * (pi / BITS)))


def within_radius(queries: DataFrame, table: DataFrame, column: str = "fingerprint", radius: int = RADIUS) -> DataFrame:
    """(a, b, distance): every fingerprint of ``queries`` with every one of ``table`` at most
    ``radius`` bits away, itself included. Both are taken as distinct non-null fingerprints,
    so copies meet once, and how many can lie near one is bounded by the radius."""
    cuts = [BITS // 4 * i // BLOCKS for i in range(BLOCKS + 1)]  # in hex digits

    def keyed(df: DataFrame, name: str, flips: int) -> DataFrame:
        """The fingerprint as numbers, under each block with every choice of up to ``flips`` bits flipped."""
        fp, numbers, blocks, choices = F.col(column), [f"{name}{i}" for i in range(BITS // 64)], [], []
        for i, (start, end) in enumerate(zip(cuts, cuts[1:])):
            blocks.append(F.conv(F.substring(fp, start + 1, end - start), 16, 10).cast("bigint") + F.lit(i << 32))
            masks = [sum(1 << b for b in bits) for n in range(flips + 1) for bits in combinations(range(4 * (end - start)), n)]
            choices.append(F.split(F.lit(" ".join(map(str, masks))), " ").cast("array<bigint>"))
        rows = df.select(column).where(fp.isNotNull()).distinct().select(
            *[w.alias(n) for w, n in zip(_words(fp), numbers, strict=True)], F.posexplode(F.array(*blocks)).alias("place", "key"))
        if flips:
            rows = rows.withColumn("mask", F.explode(F.array(*choices)[F.col("place")])).withColumn("key", F.col("key").bitwiseXOR(F.col("mask")))
        return rows.select(*numbers, "key")

    a, b = ([F.col(f"{name}{i}") for i in range(BITS // 64)] for name in "ab")
    # merged, since the flipped keys are far more than the size that Spark expects of them
    met = keyed(queries, "a", radius // BLOCKS).hint("merge").join(keyed(table, "b", 0), "key").where(_differing(a, b) <= radius)
    text = [F.concat(*[F.lpad(F.lower(F.hex(w)), 16, "0") for w in words]).alias(name) for name, words in (("a", a), ("b", b))]
    return met.select(*a, *b).distinct().select(*text, _differing(a, b).alias("distance"))


def near_counts(prints: DataFrame, queried: Column, column: str = "fingerprint", radius: int = RADIUS) -> DataFrame:
    """(column, n_near): for the distinct fingerprints of the rows that ``queried`` selects, how
    many rows of ``prints`` lie within the radius, those with the same one included."""
    sizes = prints.groupBy(F.col(column).alias("b")).agg(F.count("*").alias("rows"))
    return (within_radius(prints.where(queried), prints, column, radius).join(sizes, "b")
            .groupBy(F.col("a").alias(column)).agg(F.sum("rows").alias("n_near")))


def edited_likeness(texts: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per text: fingerprints of it and of its edited form, how alike the two are, how like the
    next text it is, and for every hundredth id the number of texts within the search radius.

    ``texts`` are (id_col, text, edited, next_id) with distinct whole-number ids. Null texts count as empty."""
    # the digests ride along as part of the id, so texts are read once
    keyed = texts.select(F.struct(F.col(id_col), "next_id", F.coalesce(F.length("text"), F.lit(0)).cast("bigint").alias("n_chars"),
                                  F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256")).alias("key"), "text", "edited")
    folder = run_dir(texts.sparkSession, "edited_likeness")
    fingerprints(keyed, {"text": "fingerprint", "edited": "edited_fingerprint"}, "key").select(
        "key.*", "fingerprint", "edited_fingerprint").write.parquet(folder)
    prints = texts.sparkSession.read.parquet(folder)
    following = prints.select(F.col(id_col).alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    queried = F.col(id_col) % 100 == 0
    counts = prints.where(queried).join(near_counts(prints, queried), "fingerprint").select(id_col, "n_near")
    return (prints.join(following, "next_id").join(counts, id_col, "left")
            .select(id_col, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                    likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"), "n_near"))
