"""Near-duplicate documents by bottom-k sketches from one hash function.

1. Every text becomes its set of word shingles, hashed to 64 bits. Documents with equal sets
   collapse to one representative, the smallest id.
2. The ``sketch_size`` smallest hashes of a set are its sketch. Similar sets share most of
   them, so inverted lists of sketch values bring similar documents together. Each document
   enters only the lists of its least frequent values: as many as it takes for two similar
   sets to meet in at least one (prefix filtering), which keeps common phrases out of the
   lists.
3. In a large corpus most documents of a list have just that one phrase in common. So each
   brings a signature of 128 bits, of which similar sets have most in common, and only pairs
   with close signatures leave a list. They are confirmed on their full sets.
4. A long list may hold a large group of near copies. Its documents are not paired up: close
   signatures connect them to families, whose documents are dealt to tasks in blocks. Each
   pair of blocks is compared on full sets, and only links between parts that are not yet
   connected come out.
5. Links and copies give connected components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.wordhash import scramble, shingle_hashes, text_slices, word_hashes
from tessera.operators.broadcast import bounded_broadcast
from tessera.session import read_table, run_dir

MISS = 1e-7  # accepted chance that the sketches, or the signatures, of a pair at the threshold fail to meet
FREQUENCY_SLOTS = 1 << 20  # size of the table of approximate value frequencies
SIGNATURE_BITS = 128
LIST_BLOCK = 4096  # documents of a long list whose signatures one task compares


def likely_overlap(k: int, percent: float) -> int:
    """The number of the k smallest hashes of a union that two sets at the threshold share,
    but for a chance of MISS."""
    p, tail = percent / 100, 0.0
    for shared in range(k + 1):
        tail += comb(k, shared) * p**shared * (1 - p) ** (k - shared)
        if tail > MISS:
            return max(1, shared)
    return k


def _list_array(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    values = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


_ORDERS = scramble(np.arange(1, SIGNATURE_BITS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def _shingle_sets(texts: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, rows, raw, offsets in text_slices(texts):
        hashes, bounds = shingle_hashes(*word_hashes(raw, offsets), shingle)
        for i in range(rows):
            yield np.unique(hashes[bounds[i]:bounds[i + 1]])


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Two 64-bit numbers per set. Each of their bits is one of the element that comes first in an order
    of its own, so it is equal for two sets with the chance (1 + similarity) / 2."""
    out = np.zeros((len(bounds) - 1, 2), np.uint64)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        low = hashes.astype(np.uint32)
        for i, order in enumerate(_ORDERS):
            first = np.minimum.reduceat(low * order, bounds[filled])
            out[filled, i // 64] |= (first >> np.uint32(8) & np.uint32(1)).astype(np.uint64) << np.uint64(i % 64)
    return out


def sketches(docs: DataFrame, id_col: str, text_col: str, shingle: int, size: int) -> DataFrame:
    """(id, n, set_a, set_b, bits_a, bits_b, sketch) per row: the set's size, 128 bits that identify it,
    its signature, and its smallest hashes in order."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches):
        for batch in batches:
            at = 0
            for _, rows, raw, offsets in text_slices(batch.column(1)):
                hashes, bounds = shingle_hashes(*word_hashes(raw, offsets), shingle)
                sets = [np.unique(hashes[bounds[i]:bounds[i + 1]]) for i in range(rows)]
                with np.errstate(over="ignore"):
                    a = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
                    b = np.array([scramble(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
                bits = signatures(hashes, bounds).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, rows), pa.array([len(s) for s in sets], pa.int64()), pa.array(a), pa.array(b),
                     pa.array(bits[:, 0]), pa.array(bits[:, 1]), _list_array([s[:size] for s in sets])],
                    ["id", "n", "set_a", "set_b", "bits_a", "bits_b", "sketch"])
                at += rows

    return docs.select(id_col, text_col).mapInArrow(
        run, f"id {id_type}, n bigint, set_a bigint, set_b bigint, bits_a bigint, bits_b bigint, sketch array<bigint>")


def _value_slot(values: np.ndarray) -> np.ndarray:
    return (values.view(np.uint64) >> np.uint64(7)) % np.uint64(FREQUENCY_SLOTS)


def _value_frequencies(reps: DataFrame) -> np.ndarray:
    """How many sketches hold a value of each slot, over all documents: a table of fixed size
    whatever the input. Values that share a slot share a frequency, which only changes the
    order in which lists are chosen."""

    def run(batches):
        total = np.zeros(FREQUENCY_SLOTS, np.int64)
        for batch in batches:
            values = batch.column(0).flatten().to_numpy(zero_copy_only=False)
            total += np.bincount(_value_slot(values).astype(np.int64), minlength=FREQUENCY_SLOTS)
        often = np.flatnonzero(total > 1)
        yield pa.RecordBatch.from_arrays([pa.array(often), pa.array(total[often])], ["slot", "times"])

    parts = reps.select("sketch").mapInArrow(run, "slot bigint, times bigint")
    counts = parts.groupBy("slot").agg(F.sum("times").alias("times")).toArrow()  # two columns of numbers; as row objects they take hundreds of MB
    table = np.ones(FREQUENCY_SLOTS, np.int64)
    table[counts["slot"].to_numpy()] = counts["times"].to_numpy()
    return table


def _list_entries(reps: DataFrame, sketch_size: int, percent: int) -> DataFrame:
    """(value, id, n, bits_a, bits_b): each document in the lists of its rarest sketch values."""
    frequencies = reps.sparkSession.sparkContext.broadcast(_value_frequencies(reps))
    sampled = likely_overlap(sketch_size, percent)
    id_type = reps.schema["id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            sizes = batch.column(1).to_numpy()
            column = batch.column(4)
            flat = column.flatten().to_numpy(zero_copy_only=False)
            lengths = np.diff(column.offsets.to_numpy())
            times = frequencies.value[_value_slot(flat).astype(np.int64)]
            rows, values, at = [], [], 0
            for i, length in enumerate(lengths):
                # while every possible partner is held whole, the overlap is known exactly
                whole = sizes[i] * 100 <= sketch_size * percent
                shared = -(-int(sizes[i]) * percent // 100) if whole else min(sampled, int(length))
                own = flat[at:at + length]
                rarest = np.lexsort((own, times[at:at + length]))[:length - shared + 1]
                rows.append(np.full(len(rarest), i))
                values.append(own[rarest])
                at += length
            if rows:
                row = pa.array(np.concatenate(rows).astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(values)), *[batch.column(k).take(row) for k in range(4)]],
                    ["value", "id", "n", "bits_a", "bits_b"])

    return reps.select("id", "n", "bits_a", "bits_b", "sketch").mapInArrow(
        run, f"value bigint, id {id_type}, n bigint, bits_a bigint, bits_b bigint")


def connecting_links(ids: np.ndarray, similar: Callable[[int], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join the documents of one block as all similar pairs would; ``similar`` finds the places
    of all that are similar to the one at a place.

    A document is compared with all others at once. Once it belongs to the largest part, its
    own comparison can be left out: each pair with a document outside that part is made from
    the other side."""
    part, compared, links = np.arange(len(ids)), np.zeros(len(ids), bool), []
    while True:
        largest = np.bincount(part).argmax()
        waiting = np.flatnonzero(~compared & (part != largest)) if compared.any() else np.array([0])
        if not len(waiting):
            return links
        own = waiting[0]
        compared[own] = True
        for other in similar(own):
            if part[other] != part[own]:
                links.append((ids[own], ids[other]))
                part[part == part[other]] = part[own]


def links_within(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """The connecting links of documents with these sorted sets."""
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    flat = np.concatenate(sets)

    def similar(own: int) -> np.ndarray:
        place = np.minimum(np.searchsorted(sets[own], flat), sizes[own] - 1)
        counts = np.concatenate([[0], np.cumsum(sets[own][place] == flat)])
        shared = counts[starts[1:]] - counts[starts[:-1]]
        return np.flatnonzero(100 * shared >= percent * (sizes + sizes[own] - shared))

    return connecting_links(ids, similar)


def _in_block_pairs(members: DataFrame) -> DataFrame:
    """``members`` dealt to as many blocks as their column ``blocks`` says, each row once for every pair
    (i, j) of blocks that holds its own."""
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    return (members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")).drop("own", "other", "blocks"))


def _close_in_lists(entries: DataFrame, apart: int) -> DataFrame:
    """(a, b): links that connect what all pairs of a list would whose signatures differ in ``apart`` bits at most."""
    id_type = entries.schema["id"].dataType.simpleString()

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        a, b = pdf["bits_a"].to_numpy().view(np.uint64), pdf["bits_b"].to_numpy().view(np.uint64)
        found = connecting_links(pdf["id"].to_numpy(), lambda own: np.flatnonzero(
            np.bitwise_count(a ^ a[own]) + np.bitwise_count(b ^ b[own]) <= apart))
        return pd.DataFrame(found, columns=["a", "b"])

    dealt = _in_block_pairs(entries.withColumn("blocks", F.ceil(F.col("length") / LIST_BLOCK).cast("int")))
    return dealt.select("value", "i", "j", "id", "bits_a", "bits_b").groupBy("value", "i", "j").applyInPandas(run, f"a {id_type}, b {id_type}")


def _links_in_families(members: DataFrame, texts: DataFrame, shingle: int, percent: int, block: int) -> DataFrame:
    """Links among the (id, family, n) of ``members`` that connect what all similar pairs of a
    family would. Blocks of documents with about ``block`` shingles meet in pairs, one task for each."""
    id_type = members.schema["id"].dataType.simpleString()
    sized = members.join(members.groupBy("family").agg(F.ceil(F.sum("n") / block).cast("int").alias("blocks")), "family")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        found = links_within(pdf["id"].to_numpy(), list(_shingle_sets(pa.array(pdf["text"], pa.large_string()), shingle)), percent)
        return pd.DataFrame(found, columns=["a", "b"])

    return (_in_block_pairs(sized).select("id", "family", "i", "j").join(texts, "id")
            .groupBy("family", "i", "j").applyInPandas(run, f"a {id_type}, b {id_type}"))


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The (a, b) of ``pairs`` that are similar on their full sets. Texts are joined and not their sets,
    which take more room."""
    id_type = pairs.schema["a"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            similar = []
            for a, b in zip(_shingle_sets(batch.column(2), shingle), _shingle_sets(batch.column(3), shingle), strict=True):
                shared = len(np.intersect1d(a, b, assume_unique=True))
                similar.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(run, f"a {id_type}, b {id_type}"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                    percent: int = 80, sketch_size: int = 32, list_limit: int = 64, block: int = 2_000_000) -> DataFrame:
    """(id_col, n_shingles, component_id, kept) per row of ``docs``.

    Words are runs of non-white-space, A-Z in lower case; a text of fewer than ``shingle``
    words has its whole sequence as its one shingle. Two documents are linked when their sets
    hold at least ``percent`` % of their union in common; ``component_id`` is the smallest id
    reachable over links and ``kept`` marks the document that has it. Null, empty and blank
    texts have no shingles and are linked with nothing. Rows that repeat an id get equal
    results; a row with a null id is its own component, null, and is kept. Other columns are
    not read.

    Every link is found but for twice the chance MISS for a pair right at the threshold (less
    above it); links are confirmed on full sets."""
    spark = docs.sparkSession
    folder = run_dir(spark, "near_duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sketched = stored(sketches(docs, id_col, text_col, shingle, sketch_size), "sketches")
    filled = sketched.where((F.col("n") > 0) & F.col("id").isNotNull())
    reps = stored(filled.groupBy("set_a", "set_b").agg(F.min_by(F.struct("id", "n", "bits_a", "bits_b", "sketch"), "id").alias("r"))
                  .select("set_a", "set_b", "r.*"), "representatives")

    entries = stored(_list_entries(reps, sketch_size, percent), "entries")
    lists = stored(entries.groupBy("value").agg(F.count("*").alias("length")).where("length > 1"), "lists")
    apart = SIGNATURE_BITS - likely_overlap(SIGNATURE_BITS, (100 + percent) / 2)  # bits in which similar sets may differ
    short = entries.join(lists.where(F.col("length") <= list_limit).select("value"), "value")
    a, b = (short.select("value", *[F.col(c).alias(f"{c}_{side}") for c in ("id", "n", "bits_a", "bits_b")]) for side in "xy")
    differing = sum(F.bit_count(F.col(f"{c}_x").bitwiseXOR(F.col(f"{c}_y"))) for c in ("bits_a", "bits_b"))
    likely = stored(a.join(b, "value")
                    .where((F.col("id_x") < F.col("id_y")) & (100 * F.least("n_x", "n_y") >= percent * F.greatest("n_x", "n_y"))
                           & (differing <= apart))
                    .select(F.col("id_x").alias("a"), F.col("id_y").alias("b")).distinct(), "likely")

    crowded = stored(_close_in_lists(entries.join(bounded_broadcast(lists.where(F.col("length") > list_limit)), "value"), apart), "crowded")
    families = stored(components(crowded, "a", "b").select("id", F.col("component").alias("family")), "families")

    involved = stored(likely.select(F.col("a").alias("id")).union(likely.select("b")).union(families.select("id"))
                      .distinct(), "involved")
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(bounded_broadcast(involved), "id", "left_semi")
    texts = stored(chosen.where("text is not null").distinct(), "texts")
    links = stored(_confirmed(likely, texts, shingle, percent).union(
        _links_in_families(families.join(reps.select("id", "n"), "id"), texts, shingle, percent, block)), "links")
    joined = stored(components(links, "a", "b"), "components")

    class_of = reps.select("set_a", "set_b", "id").join(joined, "id", "left").select(
        "set_a", "set_b", F.coalesce("component", "id").alias("_class"))
    result = sketched.select("id", "n", "set_a", "set_b").join(class_of, ["set_a", "set_b"], "left")
    component = F.when((F.col("n") > 0) & F.col("id").isNotNull(), F.col("_class")).otherwise(F.col("id"))
    return result.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
                         F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns. Rows that
    repeat an id are one document: one of them stays. Rows with a null id all stay."""
    classes = near_duplicates(docs, id_col, text_col, **settings)
    folder = run_dir(docs.sparkSession, "drop_near_duplicates")
    classes.groupBy(id_col).agg(F.max("kept").alias("_kept"), F.count("*").alias("_rows")).where(
        F.col(id_col).isNotNull() & (~F.col("_kept") | (F.col("_rows") > 1))).write.parquet(folder)
    marked = docs.sparkSession.read.parquet(folder)
    single = docs.join(marked.select(id_col), id_col, "left_anti").select(*docs.columns)
    repeated = marked.where("_kept").select(id_col)
    if repeated.isEmpty():
        return single
    return single.union(docs.join(repeated, id_col, "left_semi").dropDuplicates([id_col]).select(*docs.columns))


def corpus_near_duplicates(spark, base: str) -> DataFrame:
    """Near-duplicate classes of the ``documents`` table on two-word shingles."""
    return near_duplicates(read_table(spark, base, "documents"), shingle=2)
