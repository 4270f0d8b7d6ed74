"""Periodic runs of words: stretches that repeat the words of one period at least twice.

A stretch has period q where its words equal the words q places on, so a run of period q shows as
an interval of such places. Documents are cut into overlapping tiles: one set of tiles holds the
short periods, and each further octave of periods has tiles in proportion to it, so no task needs
more of a document than the periods it looks for. In a tile, a run of an octave [P, 2P) always
covers a boundary, a multiple of P. The Z-functions of the text after and before the boundary tell
how far each shift by a period of the octave matches; they are read off prefix hashes. The
intervals found in different tiles are then stitched together by document and period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.wordhash import scramble, shingle_hashes, text_slices, word_hashes

LEAST_WORDS = 12  # shorter runs don't count
STRIDE = 1 << 15  # words from one tile of the first set to the next
SHORT = 1 << 12  # octaves up to the one that starts here share the first set
SOLVED_WORDS = 1 << 18  # words of tiles that are solved side by side, about

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def tile_plan(words: int, least: int, stride: int, short: int) -> Iterator[tuple[int, int, int]]:
    """(octave, start, end) of all tiles of a document; octave 0 stands for all short ones.

    Neighbours overlap by more than any run of the octave needs to show in one of them."""
    octave = 0
    while octave == 0 or 2 * octave <= words:
        longest = octave or short
        step = max(stride, 8 * longest)
        for start in range(0, max(1, words - 4 * longest), step):
            yield octave, start, min(words, start + step + 4 * longest + least)
        octave = 2 * longest


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


class _Hashes:
    """Hashes of any stretch of a sequence."""

    def __init__(self, words: np.ndarray):
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scramble(words) * _powers(_BASE, len(words))[:-1])])
        self.down = _powers(_INVERSE, len(words))

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.down[start]

    def match(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from a and from b on are the same, ``limit`` at most; with ``back`` those before them."""
        low, high = np.zeros(len(a), np.int64), limit.astype(np.int64)
        while (low < high).any():
            middle = (low + high + 1) // 2
            step = middle if back else 0
            same = self.of(a - step, middle) == self.of(b - step, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def matching_intervals(words: np.ndarray, octaves: list[int], least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(period, from, to): for the periods q of the octaves, all maximal intervals of places whose
    word equals the one q places on, if they are long enough for a run."""
    n, found = len(words), [np.zeros((3, 0), np.int64)]
    hashes = _Hashes(words)
    for p in octaves:
        if 2 * p > n:
            break
        # a run's interval has as many places, so this many on one side of a boundary or the other
        side = (max(p, least + 1 - 2 * p, (least + 1) // 2) + 2) // 2
        if side > n:
            continue
        grams = hashes.of(np.arange(n - side + 1), side)
        boundaries, periods = np.arange(0, n, p), np.arange(p, 2 * p)
        met = []
        for shift in (0, 1 - side):  # stretches that start at the boundary, and those that end there
            at = boundaries[(boundaries + shift >= 0) & (boundaries + shift + p < len(grams))] + shift
            there = at[:, None] + periods
            same = (grams[np.minimum(there, len(grams) - 1)] == grams[at][:, None]) & (there < len(grams))
            row, column = np.nonzero(same)
            met.append((at[row] - shift) * np.int64(p) + column)
        place = np.unique(np.concatenate(met))
        b, q = place // p, place % p + p
        if not len(b):
            continue
        start = b - hashes.match(b, b + q, np.minimum(b, p), back=True)
        end = b + hashes.match(b, b + q, np.minimum(n - b - q, p))
        order = np.lexsort((start, q))
        q, start, end = q[order], start[order], end[order]
        # pieces from neighbouring boundaries touch
        first = np.flatnonzero(np.concatenate([[True], (q[1:] != q[:-1]) | (start[1:] > end[:-1])]))
        q, start, end = q[first], start[first], np.maximum.reduceat(end, first)
        long = end - start >= np.maximum(q, least - q)
        found.append(np.stack([q[long], start[long], end[long]]))
    return tuple(np.concatenate(found, axis=1))


def _tiles(docs: DataFrame, id_col: str, text_col: str, least: int, stride: int, short: int) -> DataFrame:
    """Tiles of all documents that can have a run: some stretch of half the least length occurs twice."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches):
        for batch in batches:
            for first, rows, raw, offsets in text_slices(batch.column(2)):
                words, bounds = word_hashes(raw, offsets, lower=False)
                grams, gram_bounds = shingle_hashes(words, bounds, (least + 1) // 2)
                row = np.repeat(np.arange(rows), np.diff(gram_bounds))
                keys = scramble(grams + row.astype(np.uint64) * np.uint64(_BASE))
                order = np.argsort(keys)
                repeated = np.unique(row[order[1:][keys[order[1:]] == keys[order[:-1]]]])
                out = [(r, *tile) for r in repeated for tile in tile_plan(int(bounds[r + 1] - bounds[r]), least, stride, short)]
                if out:
                    at = pa.array([first + r for r, *_ in out])
                    numbers = {r: np.unique(words[bounds[r]:bounds[r + 1]], return_inverse=True)[1].astype("<u4") for r in repeated}
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(at), batch.column(1).take(at), pa.array([t[1] for t in out], pa.int64()),
                         pa.array([t[2] for t in out], pa.int64()),
                         pa.array([numbers[r][start:end].tobytes() for r, _, start, end in out], pa.binary())],
                        ["id", "digest", "octave", "start", "words"])

    return docs.select(id_col, F.xxhash64(text_col), text_col).mapInArrow(
        run, f"id {id_type}, digest bigint, octave bigint, start bigint, words binary")


def _solved(tiles: DataFrame, least: int, short: int) -> DataFrame:
    """(id, digest, period, from, to) of the intervals in each tile."""
    id_type = tiles.schema["id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            octaves, starts = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            sizes = np.array([len(w.as_buffer()) // 4 for w in batch.column(4)], np.int64)
            order = np.lexsort((sizes, octaves))  # tiles of like size are solved side by side
            slice_of = np.cumsum(sizes[order]) // SOLVED_WORDS
            cuts = np.flatnonzero(np.diff(slice_of, prepend=-1) | np.diff(octaves[order], prepend=-1))
            for tiles in np.split(order, cuts[1:]) if len(order) else []:
                texts = [np.frombuffer(batch.column(4)[int(t)].as_buffer(), "<u4") for t in tiles]
                # words of different tiles never match
                words = np.concatenate([t.astype(np.uint64) + (np.uint64(i) << np.uint64(32)) for i, t in enumerate(texts)])
                octave, longest = int(octaves[tiles[0]]), int(sizes[tiles].max())
                periods = [octave] if octave else [1 << i for i in range(short.bit_length()) if 2 << i <= longest]
                q, start, end = matching_intervals(words, periods, least)
                edges = np.cumsum(sizes[tiles]) - sizes[tiles]
                tile = np.searchsorted(edges, start, side="right") - 1
                shift, at = starts[tiles][tile] - edges[tile], pa.array(tiles[tile])
                yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), pa.array(q), pa.array(start + shift),
                                                  pa.array(end + shift)], ["id", "digest", "period", "from", "to"])

    return tiles.mapInArrow(run, f"id {id_type}, digest bigint, period bigint, `from` bigint, `to` bigint")


def word_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = LEAST_WORDS,
              stride: int = STRIDE, short: int = SHORT) -> DataFrame:
    """(id, digest, start, length, period) of every run of every text; ``digest`` is the text's
    ``xxhash64``, which keeps rows apart that repeat an id.

    Words are runs of non-white-space, numbered from 0. A run has its smallest period, at least two
    periods and ``least`` words, and no neighbouring word continues it."""
    tiles = _tiles(docs, id_col, text_col, least, stride, short)
    # dealt anew, since the tiles of one long document come from one task
    spark = docs.sparkSession
    pieces = _solved(tiles.repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))), least, short)
    of_period = Window.partitionBy("id", "digest", "period").orderBy("from", "to")
    reached = F.max("to").over(of_period.rowsBetween(Window.unboundedPreceding, -1))
    stitched = (pieces.withColumn("new", F.coalesce(F.col("from") > reached, F.lit(True)).cast("int"))
                .withColumn("part", F.sum("new").over(of_period.rowsBetween(Window.unboundedPreceding, 0)))
                .groupBy("id", "digest", "period", "part").agg(F.min("from").alias("start"), F.max("to").alias("end")))
    # a multiple of a run's period gives the same stretch
    return (stitched.groupBy("id", "digest", "start", (F.col("end") - F.col("start") + F.col("period")).alias("length"))
            .agg(F.min("period").alias("period")))


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = LEAST_WORDS,
                  **tiling: int) -> DataFrame:
    """(id_col, runs, collapsed) per row: all runs as (start, period, length) in that order, and the
    text without what they repeat, its words joined by single spaces. A word is dropped if a
    run holds it after the run's first period.

    Null, empty and blank texts have no runs and become empty. Rows that repeat an id are treated
    one by one; other columns are not read."""
    runs = (word_runs(docs, id_col, text_col, least, **tiling).groupBy("id", "digest")
            .agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs")))
    texts = docs.select(F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_digest"), F.col(text_col).alias("_text"))
    joined = texts.join(runs, F.col("_id").eqNullSafe(F.col("id")) & (F.col("_digest") == F.col("digest")), "left")
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches):
        for batch in batches:
            out = []
            for text, found in zip(batch.column(1), batch.column(2), strict=True):
                words = (text.as_py() or "").encode().split()
                if found.is_valid:
                    starts, periods, lengths = (found.values.field(i).to_numpy() for i in range(3))
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, starts + periods, 1)
                    np.add.at(change, starts + lengths, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                out.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(out, pa.binary()).cast(pa.string())],
                                             [id_col, "runs", "collapsed"])

    return joined.select("_id", "_text", "runs").mapInArrow(
        run, f"`{id_col}` {id_type}, runs array<struct<start:bigint,period:bigint,length:bigint>>, collapsed string").withColumn(
        "runs", F.coalesce("runs", F.array()))


def run_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text: how many runs it has, its longest one (the first of equally long ones; nulls
    without a run), and digests of the list of runs and of the collapsed text."""
    found = collapse_runs(docs, id_col, text_col)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(id_col, F.size("runs").cast("bigint").alias("n_runs"), longest.alias("_longest"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        id_col, "n_runs", F.col("_longest.start").alias("start"), (-F.col("_longest.less")).alias("length"), F.col("_longest.period").alias("period"),
        F.floor(-1000 * F.col("_longest.less") / F.col("_longest.period")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
