"""Hard negatives of embeddings: for an anchor and each of its nearest rows of the same label, the
best rows of other labels within a window of scores below that row's.

All scores come from threshold joins. A join looks for the rows that reach a threshold with a
query. Its inverted index has a list per dimension; of each row it leaves out the last dimensions
once their norm is too small to reach the threshold. Partial scores are summed up list by list,
and a row is dropped when the norms of what is left can't lift it to the threshold with any query.
The first thresholds are guessed from a sample of rows; they are lowered for the windows that
stay short of rows, until each is full or its lower end is reached. So results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import run_dir

SHARD_ROWS = 100_000  # rows that one task searches at most, about; they are held in memory
LEAST_ROWS = 1_000  # smaller shards aren't worth a task
QUERIES_PER_TASK = 50_000
SAMPLE_ROWS = 4096  # rows that the first thresholds are guessed from
EXPECTED = (4, 64)  # rows to expect above a threshold, as a multiple of those wanted, round by round
LISTS = 8  # dimensions whose lists are summed up before rows are dropped
PAIRS = 2_000_000  # partial scores held at once

_WINDOWS = "array<struct<low:double,high:double>>"


def _matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of vectors; shorter ones end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if not len(vectors):
        return np.zeros((0, 1))
    lengths = np.diff(vectors.offsets.to_numpy())
    flat, width = vectors.flatten().to_numpy(zero_copy_only=False), max(1, int(lengths.max()))
    if (lengths == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def _tails(rows: np.ndarray) -> np.ndarray:
    """Norms of what each row holds from each dimension on, and 0 after the last. Rounded up."""
    squares = np.cumsum(rows[:, ::-1] ** 2, axis=1)[:, ::-1]
    return np.concatenate([np.sqrt(squares) * (1 + 1e-9), np.zeros((len(rows), 1))], axis=1)


def threshold_pairs(queries: np.ndarray, thresholds: np.ndarray, rows: np.ndarray,
                    tails: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, row, score) of all pairs whose inner product reaches the query's threshold."""
    dims, own = rows.shape[1], _tails(queries)
    # a row's dimensions that the index holds: the rest can't reach the threshold by itself
    held = (tails[:, :dims] * own[:, 0].max() >= thresholds.min()).sum(axis=1)
    if thresholds.min() <= 0:
        held[:] = dims
    held = -(-held // LISTS) * LISTS
    order = np.argsort(-held, kind="stable")[:np.count_nonzero(held)]  # each list is then a first part of the rows
    partial = np.zeros((len(queries), len(order)))
    for at in range(0, dims, LISTS):
        listed, to = int(np.searchsorted(-held[order], -at)), min(at + LISTS, dims)
        partial[:, :listed] += queries[:, at:to] @ rows[order[:listed], at:to].T
        if to < dims:
            reach = partial + own[:, to, None] * tails[order, np.minimum(held[order], to)]
            alive = (reach >= thresholds[:, None]).any(axis=0)
            if not alive.all():
                order, partial = order[alive], partial[:, alive]
    rest = np.minimum(held[order], dims)
    q, r = np.nonzero(partial + own[:, 0, None] * tails[order, rest] >= thresholds[:, None])
    scores, short = partial[q, r], rest[r] < dims
    for part in np.array_split(np.flatnonzero(short), 1 + np.count_nonzero(short) * dims // PAIRS):
        inside = np.arange(dims) >= rest[r[part], None]  # what the lists left out
        scores[part] += np.einsum("ij,ij->i", queries[q[part]] * inside, rows[order[r[part]]])
    enough = scores >= thresholds[q]
    return q[enough], order[r[enough]], scores[enough]


def _best_in_windows(found: Iterator, ids: np.ndarray, wanted: int) -> list[np.ndarray]:
    """[query, window, id, score] columns: of each query and window the best ``wanted`` rows."""
    out = []
    for q, r, scores, lows, highs in found:
        order = np.lexsort((ids[r], -scores, q))
        q, r, scores = q[order], r[order], scores[order]
        for window in range(lows.shape[1]):
            inside = np.flatnonzero((scores >= lows[q, window]) & (scores <= highs[q, window]))
            first = np.searchsorted(q[inside], q[inside], side="left")
            inside = inside[np.arange(len(inside)) - first < wanted]
            out.append((q[inside], np.full(len(inside), window), r[inside], scores[inside]))
    return out


def _search(rows: pa.Table, queries: pa.Table, same_label: bool, wanted: int) -> pa.Table:
    """The best rows of one shard for every query and window."""
    rows = rows.sort_by("id")
    ids = rows["id"].to_numpy()
    once = np.flatnonzero(np.diff(ids, prepend=ids[:1] - 1))  # a repeated id counts once
    ids, labels, vectors = ids[once], rows["label"].to_numpy()[once], _matrix(rows["vector"])[once]
    asked, asked_labels, asked_ids = _matrix(queries["vector"]), queries["label"].to_numpy(), queries["id"].to_numpy()
    width = max(vectors.shape[1], asked.shape[1])
    vectors, asked = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (vectors, asked))
    strongest = np.argsort(-(vectors ** 2).sum(axis=0), kind="stable")  # then the norms of the rest fall soon
    vectors, asked = vectors[:, strongest], asked[:, strongest]
    tails = _tails(vectors)
    windows = queries["windows"].combine_chunks()
    bounds, count = windows.flatten(), np.diff(windows.offsets.to_numpy())
    lows, highs = np.full((len(asked), count.max()), np.inf), np.full((len(asked), count.max()), -np.inf)
    filled = np.arange(count.max()) < count[:, None]
    lows[filled], highs[filled] = (bounds.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
    lowest = lows.min(axis=1)
    by_threshold = np.argsort(-lowest, kind="stable")  # queries that share an index have like thresholds
    step = max(1, PAIRS // max(1, len(ids)))
    batches = [by_threshold[at:at + step] for at in range(0, len(asked), step)]

    def pairs():
        for batch in batches:
            q, r, scores = threshold_pairs(asked[batch], lowest[batch], vectors, tails)
            same = labels[r] == asked_labels[batch][q]
            fits = same & (ids[r] != asked_ids[batch][q]) if same_label else ~same
            yield q[fits], r[fits], scores[fits], lows[batch], highs[batch]

    out, each = [], _best_in_windows(pairs(), ids, wanted)
    per_batch = lows.shape[1]
    for i, (q, window, r, scores) in enumerate(each):
        out.append((batches[i // per_batch][q], window, r, scores))
    q, window, r, scores = (np.concatenate(c) for c in zip(*out, strict=True))
    return pa.table({"id": asked_ids[q], "window": pa.array(window, pa.int32()), "found": ids[r], "score": scores})


def _numbers(n: int) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint"))


class ThresholdJoin:
    """Searches of stored (id, label, vector) rows."""

    def __init__(self, rows: DataFrame, folder: str):
        self.rows, self.folder, self.searches = rows, folder, 0
        self.total = rows.count()
        spark = rows.sparkSession
        wide = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.shards = max(-(-self.total // SHARD_ROWS), min(wide, -(-self.total // LEAST_ROWS)), 1)
        place = F.pmod(F.xxhash64(F.lit(3), "id"), F.lit(max(1, self.total)))
        sample = rows.where(place < SAMPLE_ROWS).toArrow()  # about SAMPLE_ROWS rows, whatever the table's size
        self.sample = spark.sparkContext.broadcast((sample["id"].to_numpy(), sample["label"].to_numpy(), _matrix(sample["vector"])))

    def _guessed(self, queries: DataFrame, same_label: bool, expected: int) -> DataFrame:
        """Raises the lower end of every window to where it should still hold ``expected`` rows."""
        sample, total = self.sample, self.total

        def run(batches):
            ids, labels, vectors = sample.value
            place = max(1, round(expected * len(ids) / max(1, total)))
            for batch in batches:
                asked = _matrix(batch["vector"])
                width = max(vectors.shape[1], asked.shape[1])
                scores = np.pad(asked, ((0, 0), (0, width - asked.shape[1]))) @ np.pad(vectors, ((0, 0), (0, width - vectors.shape[1]))).T
                raised = []
                for own, label, id_, windows in zip(scores, batch["label"].to_pylist(), batch["id"].to_pylist(),
                                                    batch["windows"].to_pylist(), strict=True):
                    fits = np.sort(own[(labels == label) & (ids != id_) if same_label else labels != label])
                    ends = np.searchsorted(fits, [w["high"] for w in windows], side="right") - place
                    raised.append([{"low": max(w["low"], fits[e]) if e >= 0 else w["low"], "high": w["high"]}
                                   for w, e in zip(windows, ends, strict=True)])
                windows = pa.array(raised, batch.schema.field("windows").type)
                yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], batch["vector"], windows], ["id", "label", "vector", "windows"])

        return queries.mapInArrow(run, f"id bigint, label int, vector array<double>, windows {_WINDOWS}")

    def best(self, queries: DataFrame, same_label: bool, wanted: int) -> DataFrame:
        """(id, window, found, score, rank): for each query and window its ``wanted`` best rows, of
        its own label or of the others, fewer only where the window holds no more.

        ``queries`` are (id, label, vector, windows), the ids distinct."""
        spark, done = queries.sparkSession, None
        groups = -(-queries.count() // QUERIES_PER_TASK) or 1
        waiting = queries
        for expected in (*EXPECTED, None):
            self.searches += 1
            folder = f"{self.folder}/search-{self.searches}"
            asked = waiting if expected is None else self._guessed(waiting, same_label, expected * wanted)
            asked.write.parquet(f"{folder}/asked")
            asked = spark.read.parquet(f"{folder}/asked")
            grouped = asked.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)))
            rows = self.rows.select("*", F.pmod(F.xxhash64("id"), F.lit(self.shards)).alias("shard"),
                                    F.explode(_numbers(groups)).alias("group"))
            dealt = grouped.withColumn("shard", F.explode(_numbers(self.shards)))

            def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
                if not rows.num_rows or not queries.num_rows:
                    return pa.table({"id": pa.array([], pa.int64()), "window": pa.array([], pa.int32()),
                                     "found": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
                return _search(rows, queries, same_label, wanted)

            order = Window.partitionBy("id", "window").orderBy(F.desc("score"), "found")
            found = rows.groupBy("group", "shard").cogroup(dealt.groupBy("group", "shard")).applyInArrow(
                search, "id bigint, window int, found bigint, score double")
            found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted).write.parquet(f"{folder}/found")
            found = spark.read.parquet(f"{folder}/found")
            if expected is None:
                return found if done is None else done.union(found)
            # a window is complete when it is full, or was searched down to its own lower end
            full = found.where(F.col("rank") == wanted).select("id", F.col("window").cast("int"), F.lit(True).alias("full"))
            ends = waiting.select("id", F.posexplode("windows").alias("window", "own"))
            open_ = (asked.select("id", F.posexplode("windows").alias("window", "tried")).join(ends, ["id", "window"])
                     .join(full, ["id", "window"], "left").where(F.col("full").isNull() & (F.col("tried.low") > F.col("own.low")))
                     .select("id").distinct())
            open_.write.parquet(f"{folder}/open")
            open_ = spark.read.parquet(f"{folder}/open")
            complete = found.join(open_, "id", "left_anti").select(*found.columns)
            done = complete if done is None else done.union(complete)
            if open_.isEmpty():
                return done
            waiting = waiting.join(open_, "id", "left_semi")
        return done


def hard_negatives(rows: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, levels: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Components are cut to whole ``levels``-ths; a score is the inner product of the whole numbers,
    higher ones first, ties by smaller id. For each row that ``anchors`` selects and each of its best
    ``positives`` other rows of the same label, these are the best ``negatives`` rows of other labels
    whose score lies between ``low`` and ``high`` % of the positive's; fewer where there are no more.

    Rows with a null id, label or vector or with a component that is null or no finite number take
    no part. Shorter vectors end in zeros, an empty one has only zeros. Of rows that repeat an id
    one counts. Other columns are not read. Scores are exact while they stay below 2^53.

    Rows are dealt to shards by a hash of their id, so equal vectors spread over all of them."""
    spark = rows.sparkSession
    folder = run_dir(spark, "hard_negatives")
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(finite, F.lit(False)))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * levels).cast("double"))
    usable.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("int").alias("label"), whole.alias("vector"),
                  F.coalesce(anchors, F.lit(False)).alias("anchor")).write.parquet(f"{folder}/rows")
    stored = spark.read.parquet(f"{folder}/rows")
    join = ThresholdJoin(stored.drop("anchor"), folder)
    asked = stored.where("anchor").drop("anchor").dropDuplicates(["id"])

    def window(lowest: Column, highest: Column) -> Column:
        return F.struct(lowest.cast("double").alias("low"), highest.cast("double").alias("high"))

    everything = F.array(window(F.lit(float("-inf")), F.lit(float("inf"))))
    near = join.best(asked.withColumn("windows", everything), True, positives)
    near = near.select("id", F.col("found").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).alias("window"))
    # windows in the order of the positives; at most `positives` to an anchor
    score = F.col("positive_score").cast("decimal(20,0)")
    ends = near.select("id", "window", window(F.ceil(score * low / 100), F.floor(score * high / 100)).alias("ends"))
    windows = ends.groupBy("id").agg(F.transform(F.sort_array(F.collect_list(F.struct("window", "ends"))), lambda w: w["ends"]).alias("windows"))
    far = join.best(asked.join(windows, "id"), False, negatives)
    return (near.join(far, ["id", "window"]).select(
        F.col("id").alias("anchor_id"), "positive_id", F.col("rank").cast("int"), F.col("found").alias("negative_id"),
        F.col("positive_score").cast("bigint"), F.col("score").cast("bigint").alias("negative_score")))
