"""Runs against a search of every period at every place."""

import random

import numpy as np
from pyspark.sql import functions as F

from tessera.llm.word_runs import collapse_runs, matching_intervals, run_digests

SCHEMA = "doc_id bigint, text string, digest string, start int, runs string"  # with clashing names


def plain_runs(words, least=12):
    """(start, period, length) by definition."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i - start + q >= max(least, 2 * q):
                    found.setdefault((start, i - start + q), q)  # a multiple of the period gives the same stretch
                start = i + 1
    return sorted((start, q, length) for (start, length), q in found.items())


def plain_text(words, runs):
    dropped = {i for start, q, length in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up(rng, longest=300):
    """Words of a small alphabet with repeated stretches, some inside others."""
    words = [rng.choice("abcdefgh") * rng.randint(1, 2) for _ in range(rng.randint(0, longest))]
    for _ in range(rng.randint(0, 4)):
        at, period = rng.randint(0, len(words)), rng.choice([1, 2, 3, 5, 17, 40])
        words[at:at] = [words[(at + i % period) % len(words)] if words else "x" for i in range(rng.randint(1, 5 * period + 9))]
    return words


def test_equals_the_definition(spark):
    rng = random.Random(8)
    texts = [made_up(rng) for _ in range(60)] + [["a"] * 200, ["a", "b"] * 5 + ["a"], ["a", "b"] * 6, ["A", "a"] * 3 + ["a"] * 12, []]
    rows = [(i, rng.choice([" ", "\n", " \t"]).join(w), "x", 1, "y") for i, w in enumerate(texts)]
    odd = [(None, rows[60][1], "x", 1, "y"), (3, rows[60][1], None, 1, "y"), (900, None, "x", 1, "y"), (901, " \n", "x", 1, "y")]
    want = {(i, r[1]): plain_runs(w) for i, (r, w) in enumerate(zip(rows, texts, strict=True))}

    def check(**tiling):
        docs = spark.createDataFrame(rows + odd + rows[:3], SCHEMA)  # repeated rows and ids
        found = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in collapse_runs(docs, **tiling).collect()]
        expected = [(i, plain_runs((t or "").split()), plain_text((t or "").split(), plain_runs((t or "").split())))
                    for i, t, *_ in rows + odd + rows[:3]]
        assert sorted(found, key=str) == sorted(expected, key=str)

    check()
    assert want[(60, rows[60][1])] == [(0, 1, 200)]
    check(stride=16, short=2)  # many tiles, of several sets


def test_intervals_of_random_words():
    rng = random.Random(3)
    for _ in range(30):
        words = made_up(rng, 150)
        numbers = np.array([hash(w) % 1000 for w in words], np.uint64)
        q, start, end = matching_intervals(numbers, [1 << i for i in range(10)])
        found = {}
        for a, b, p in sorted(zip(start.tolist(), (end - start + q).tolist(), q.tolist(), strict=True)):
            found.setdefault((a, b), p)
        assert sorted((a, p, b) for (a, b), p in found.items()) == plain_runs(numbers.tolist())


def test_digests_of_no_runs(spark):
    import hashlib
    row = run_digests(spark.createDataFrame([(1, " a  b\n", "", 0, "")], SCHEMA)).first()
    assert (row["n_runs"], row["start"], row["exponent_milli"]) == (0, None, None)
    assert row["runs_sha256"] == hashlib.sha256(b"").hexdigest() and row["collapsed_sha256"] == hashlib.sha256(b"a b").hexdigest()
    assert run_digests(spark.createDataFrame([], SCHEMA)).where(F.lit(True)).count() == 0
