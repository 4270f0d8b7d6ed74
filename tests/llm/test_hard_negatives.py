"""Mined negatives against a comparison of every anchor with every row."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import hard_negatives as module
from tessera.llm.hard_negatives import _tails, hard_negatives, threshold_pairs

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, window int, score double"  # with clashing names


def by_brute_force(rows, positives=5, negatives=10):
    good = {i: (v, label) for i, v, label in rows
            if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    whole = {i: [math.floor(256 * np.float32(x).astype(float)) for x in v] for i, (v, _) in good.items()}
    out = set()
    for a in good:
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(whole[a], whole[b])), b) for b in good)
        same = [(-s, b) for s, b in scored if b != a and good[b][1] == good[a][1]][:positives]
        for p, b in same:
            fits = [(-s, c) for s, c in scored if good[c][1] != good[a][1] and 30 * p <= -100 * s <= 90 * p]
            out |= {(a, b, rank, c, p, s) for rank, (s, c) in enumerate(fits[:negatives], 1)}
    return out


def made_up(rng, n, dims=12):
    centres = [[rng.gauss(0, 1) for _ in range(dims)] for _ in range(6)]
    rows = []
    for i in range(n):
        v = [x + rng.gauss(0, 0.4) for x in rng.choice(centres)]
        if i % 3 == 0:
            v = centres[0]  # one vector holds a third of the rows
        norm = math.sqrt(sum(x * x for x in v))
        rows.append((i, [x / norm for x in v], rng.randrange(4)))
    return rows


def mined(spark, rows):
    df = spark.createDataFrame([(*r, "x", 1, 0.5) for r in rows], SCHEMA)
    return sorted(tuple(r) for r in hard_negatives(df, F.col("vec_id") % 10 == 0).collect())


def test_equals_brute_force(spark, monkeypatch):
    rng = random.Random(4)
    rows = made_up(rng, 400)
    odd = [(1000, None, 1), (1010, [0.5] * 12, None), (1020, [float("nan")] * 12, 1), (1030, [None] * 12, 1), (None, [0.1] * 12, 1),
           (1040, [], 1), (1050, [0.3, -0.2], 2), (1060, [float("inf")] * 12, 3), (1070, [-x for x in rows[0][1]], 9)]
    want = sorted(by_brute_force(rows + odd))
    assert mined(spark, rows + odd + rows[:7]) == want  # repeated rows count once
    monkeypatch.setattr(module, "SAMPLE_ROWS", 40)
    monkeypatch.setattr(module, "LEAST_ROWS", 60)
    monkeypatch.setattr(module, "EXPECTED", (1, 2))  # thresholds have to be lowered
    assert mined(spark, rows + odd) == want


def test_no_rows(spark):
    assert mined(spark, []) == []


def test_threshold_pairs_are_complete():
    rng = np.random.default_rng(1)
    for spread in (0.1, 1.0):
        rows, queries = (np.floor(100 * rng.normal(size=(n, 20)) * spread ** np.arange(20)) for n in (300, 9))
        scores = queries @ rows.T
        for share in (0.0, 0.5, 0.9, 0.99):
            thresholds = np.quantile(scores, share, axis=1)
            q, r, s = threshold_pairs(queries, thresholds, rows, _tails(rows))
            want = scores >= thresholds[:, None]
            assert want.sum() == len(q) and want[q, r].all() and (scores[q, r] == s).all()
