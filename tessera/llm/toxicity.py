"""Toxicity of documents from their nearest labelled examples.

Documents are TF-IDF vectors over the terms that tell the classes apart. An inverted index of
labelled examples keeps, per term and block of examples, the largest weight; blocks are scored
in the order of the bound this gives, until no block left can hold a nearer example, so the
neighbours are exact. Their votes, weighted by distance, are calibrated on the examples themselves,
and the neighbours are returned as evidence.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import read_table

EXAMPLES_PER_CLASS = 5000  # labelled documents of each class that the index is fitted on, about
MAX_TERMS = 5000
MIN_DOCUMENTS = 3  # examples that hold a term of the index
MIN_ODDS_RATIO = 4.0  # a term is this much likelier in one class
MIN_EVIDENCE = 40.0  # G statistic of a term: far above what chance, or a group of copies, gives
BLOCK = 512  # examples per block of the index
NEIGHBOURS = 15
PRIOR = 0.5  # weight of the vote that the rate among all labels has beside the neighbours

STEM = 5  # letters that a longer word's beginning has

_WORD = re.compile(r"[^\W\d_]+")


def terms(text: str | None) -> list[str]:
    """Words, and the beginnings of longer words, by which inflected and compound forms meet."""
    words = _WORD.findall(text.lower()) if text else []
    return words + [w[:STEM] + "~" for w in words if len(w) > STEM]


class ExampleIndex:
    """Labelled examples under their terms. ``examples`` are (id, label, {term: count}) and
    ``weight`` holds, per label, how many labelled documents an example stands for."""

    def __init__(self, examples: list[tuple[int, int, dict[str, int]]], idf: dict[str, float], weight: tuple[float, float]):
        self.idf, self.number = idf, {t: i for i, t in enumerate(idf)}
        vectors = [(i, label, self.vector(counts)) for i, label, counts in examples]
        empty = [label for _, label, (at, _) in vectors if not len(at)]
        # like examples side by side: then few blocks have a high bound
        filled = sorted((v for v in vectors if len(v[2][0])), key=lambda v: (-int(v[2][0][v[2][1].argmax()]), v[0]))
        self.ids = np.array([i for i, _, _ in filled], np.int64)
        self.labels = np.array([label for _, label, _ in filled], np.float64)
        rows = np.repeat(np.arange(len(filled)), [len(v[2][0]) for v in filled]) if filled else np.zeros(0, np.int64)
        at = np.concatenate([v[2][0] for v in filled]) if filled else np.zeros(0, np.int64)
        values = np.concatenate([v[2][1] for v in filled]) if filled else np.zeros(0)
        order = np.lexsort((rows, at))
        self.rows, self.values = rows[order], values[order]
        blocks = max(1, -(-len(filled) // BLOCK))
        # postings of term t in block b lie between starts[t * blocks + b] and the next entry
        self.starts = np.searchsorted(at[order] * blocks + self.rows // BLOCK, np.arange(len(idf) * blocks + 1))
        self.highest = np.zeros((len(idf), blocks))
        np.maximum.at(self.highest, (at[order], self.rows // BLOCK), self.values)
        toxic, clean = sum(empty), len(empty) - sum(empty)
        ones = sum(label for _, label, _ in examples) * weight[1]
        self.rate = rate = ones / max(1.0, ones + sum(1 - label for _, label, _ in examples) * weight[0])
        self.without_terms = (toxic * weight[1] + 2 * rate) / (toxic * weight[1] + clean * weight[0] + 2)
        self.slope, self.offset = None, 0.0  # without a fitted curve the vote itself is the score
        self._calibrate(filled, weight)

    def vector(self, counts: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        """The unit TF-IDF vector as (term numbers, weights)."""
        known = sorted((self.number[t], (1 + np.log(n)) * self.idf[t]) for t, n in counts.items() if t in self.number)
        at, values = np.array([k for k, _ in known], np.int64), np.array([v for _, v in known], np.float64)
        return at, values / (np.sqrt((values ** 2).sum()) or 1.0)

    def nearest(self, at: np.ndarray, values: np.ndarray, k: int = NEIGHBOURS, leave_out: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """(examples, cosines) of the k nearest that share a term, ties in index order."""
        bounds = values @ self.highest[at]
        found, cosines = np.zeros(0, np.int64), np.zeros(0)
        blocks = self.highest.shape[1]
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(found) == k and bounds[block] * (1 + 1e-9) < cosines[-1]:
                break
            scores = np.zeros(BLOCK)
            for term, value in zip(at, values, strict=True):
                a, b = self.starts[term * blocks + block:term * blocks + block + 2]
                scores[self.rows[a:b] - block * BLOCK] += value * self.values[a:b]
            near = np.flatnonzero(scores > 0)
            near = near[near + block * BLOCK != leave_out]
            found, cosines = np.append(found, near + block * BLOCK), np.append(cosines, scores[near])
            best = np.lexsort((found, -cosines))[:k]
            found, cosines = found[best], cosines[best]
        return found, cosines

    def vote(self, found: np.ndarray, cosines: np.ndarray) -> float:
        """The share of toxic neighbours, each weighted by its nearness: far ones leave the usual rate."""
        weights = cosines ** 2
        return float((weights @ self.labels[found] + PRIOR * self.rate) / (weights.sum() + PRIOR))

    def _calibrate(self, filled: list, weight: tuple[float, float]) -> None:
        """Fits a logistic curve to the votes that each example's neighbours give it."""
        if not 0 < self.labels.sum() < len(self.labels):
            return
        votes = np.array([self.vote(*self.nearest(*v, leave_out=i)) for i, (_, _, v) in enumerate(filled)])
        sizes = np.where(self.labels == 1, weight[1], weight[0])
        ones, zeros = self.labels.sum(), (1 - self.labels).sum()
        goal = np.where(self.labels == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
        x, curve = np.stack([votes, np.ones(len(votes))], axis=1), np.array([4.0, -2.0])
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
            slope = x.T @ (sizes * (p - goal)) + 1e-3 * curve
            step = np.linalg.solve((x * (sizes * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope)
            curve -= np.clip(step, -2, 2)
        self.slope, self.offset = curve

    def score(self, counts: dict[str, int]) -> tuple[float, list[tuple[int, float, bool]]]:
        """(probability, evidence), the evidence being (id, cosine, toxic) of the nearest examples."""
        at, values = self.vector(counts)
        found, cosines = self.nearest(at, values) if len(at) else (at, values)
        if not len(found):
            return float(self.without_terms), []
        vote = self.vote(found, cosines)
        evidence = [(int(self.ids[i]), float(c), bool(self.labels[i])) for i, c in zip(found[:3], cosines[:3], strict=True)]
        if self.slope is None:
            return vote, evidence
        return float(1 / (1 + np.exp(-np.clip(self.slope * vote + self.offset, -30, 30)))), evidence


def _sampled(labels: DataFrame, per_class: int) -> tuple[DataFrame, tuple[float, float]]:
    """About ``per_class`` labels of each class, chosen by a hash of their id, and how many
    labels one of them stands for."""
    sizes = {r[0]: r[1] for r in labels.groupBy("label").count().collect()}
    rates = [min(1.0, per_class / max(1, sizes.get(label, 0))) for label in (0, 1)]
    place = F.pmod(F.xxhash64(F.lit(5), "id"), F.lit(1_000_000))
    rate = F.when(F.col("label") == 1, rates[1]).otherwise(rates[0])
    return labels.where(place < rate * 1_000_000), (1 / rates[0], 1 / rates[1])


def fit_examples(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 per_class: int = EXAMPLES_PER_CLASS) -> ExampleIndex:
    """An index of labelled documents. ``labels`` is (id_col, label_col 0 or 1); null labels,
    and labels without a document, are left out. A sample of about ``per_class`` labels per
    class bounds the index whatever the size of the tables; terms are counted in the tasks."""
    usable = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropDuplicates(["id"])
    sample, weight = _sampled(usable, per_class)
    # bounded by per_class rows of two numbers for each class
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")

    def count(batches):
        for batch in batches:
            counted = [Counter(terms(t)) for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([list(c) for c in counted], pa.list_(pa.string())),
                 pa.array([list(c.values()) for c in counted], pa.list_(pa.int32()))], ["id", "label", "terms", "times"])

    counted = chosen.select("id", "label", "text").mapInArrow(
        count, "id bigint, label int, terms array<string>, times array<int>").persist()
    n = {r[0]: r[1] for r in counted.groupBy("label").count().collect()}
    clean, toxic = n.get(0, 0), n.get(1, 0)
    a, b = F.col("toxic"), F.col("clean")  # examples that hold the term
    c, d = toxic - a, clean - b
    odds = F.log((a + 0.5) * (d + 0.5) / ((b + 0.5) * (c + 0.5)))
    rate = max(toxic, 1) / max(toxic + clean, 2)  # what a term that tells nothing would show
    evidence = 2 * (F.when(a > 0, a * F.log(a / ((a + b) * rate))).otherwise(0.0)
                    + F.when(b > 0, b * F.log(b / ((a + b) * max(1 - rate, 1e-9)))).otherwise(0.0))
    telling = (counted.select("label", F.explode("terms").alias("term")).groupBy("term")
               .agg(F.sum("label").cast("double").alias("toxic"), F.sum(1 - F.col("label")).cast("double").alias("clean"))
               .where((a + b >= MIN_DOCUMENTS) & (F.abs(odds) >= float(np.log(MIN_ODDS_RATIO))) & (evidence >= MIN_EVIDENCE))
               .select("term", (a + b).alias("documents"), evidence.alias("evidence")).orderBy(F.desc("evidence"), "term").limit(MAX_TERMS).collect())
    idf = {r["term"]: float(np.log((toxic + clean + 1) / r["documents"])) for r in telling}
    wanted = F.array(*[F.lit(t) for t in idf]) if idf else F.array().cast("array<string>")
    pairs = F.filter(F.arrays_zip("terms", "times"), lambda p: F.array_contains(F.col("wanted"), p["terms"]))
    found = counted.withColumn("wanted", wanted).select("id", "label", pairs.alias("p")).collect()
    counted.unpersist()
    examples = [(r["id"], r["label"], {p["terms"]: p["times"] for p in r["p"]}) for r in found]
    return ExampleIndex(sorted(examples, key=lambda e: e[0]), idf, weight)


def score_toxicity(docs: DataFrame, index: ExampleIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, score, predicted, evidence) per row of ``docs``.

    ``score`` is the calibrated probability that the whole text is toxic, ``predicted`` is 1 from
    0.5 up, ``evidence`` the nearest examples with their cosine and label. A text without a term
    of the index, null and empty ones included, gets the rate of such examples and no evidence.
    Repeated rows get equal results; other columns are not read."""
    shared = docs.sparkSession.sparkContext.broadcast(index)
    id_type = docs.schema[id_col].dataType.simpleString()
    evidence_type = pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64()), ("toxic", pa.bool_())]))

    def run(batches):
        examples = shared.value
        known = examples.number.keys()
        for batch in batches:
            scores, evidence = [], []
            for text in batch.column(1):
                score, near = examples.score(Counter(filter(known.__contains__, terms(text.as_py()))))
                scores.append(score)
                evidence.append([{"doc_id": i, "cosine": c, "toxic": t} for i, c, t in near])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array([int(s >= 0.5) for s in scores], pa.int32()),
                 pa.array(evidence, evidence_type)], [id_col, "score", "predicted", "evidence"])

    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {id_type}, score double, predicted int, evidence array<struct<doc_id:bigint,cosine:double,toxic:boolean>>")


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of the rows, by the CRC-32 of their id as text."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(5)) == 0


def corpus_toxicity(spark, base: str) -> DataFrame:
    """Toxicity of the ``documents`` table, learnt from four fifths of its ``labels``."""
    docs = read_table(spark, base, "documents")
    index = fit_examples(docs, read_table(spark, base, "labels").where(~held_out()))
    return score_toxicity(docs, index).select("doc_id", held_out().alias("held_out"), "score", "predicted", "evidence")
