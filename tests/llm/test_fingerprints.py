"""Fingerprints against a plain vote, the search against all pairs."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from tessera.llm.fingerprints import BITS, RADIUS, distance, edited_likeness, fingerprint, fingerprints, likeness, near_counts, within_radius


def flipped(rng, fp, bits):
    value = int(fp, 16)
    for b in rng.sample(range(BITS), bits):
        value ^= 1 << b
    return f"{value:0{BITS // 4}x}"


def test_search_finds_all_within_the_radius(spark):
    rng = random.Random(4)
    prints = [f"{rng.getrandbits(BITS):0{BITS // 4}x}" for _ in range(30)]
    prints += [flipped(rng, p, rng.randrange(bits)) for p in prints for bits in [14] * 12 + [36] * 12]
    df = spark.createDataFrame([(i, p, 1) for i, p in enumerate([*prints, prints[0], None])], "doc_id int, fingerprint string, key int")
    apart = {(a, b): bin(int(a, 16) ^ int(b, 16)).count("1") for a in prints for b in prints}
    for radius in (8, 20, RADIUS):
        near = {k: v for k, v in apart.items() if v <= radius}
        assert {(r["a"], r["b"]): r["distance"] for r in within_radius(df, df, radius=radius).collect()} == near
    counts = {r["fingerprint"]: r["n_near"] for r in near_counts(df, F.col("doc_id") % 10 == 0).collect()}
    rows = [*prints, prints[0]]
    assert counts == {p: sum((p, q) in near for q in rows) for p in rows[::10]}


def test_lightly_edited_copies_are_near(spark):
    rng = random.Random(6)
    rows = []
    for i in range(60):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([100, 400, 1500]))]
        edited = list(words)
        for at in rng.sample(range(len(words)), len(words) // 100):
            edited[at] = f"x{rng.randrange(5000)}"
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(edited))]
    prints = fingerprints(spark.createDataFrame(rows, "doc_id int, text string"), {"text": "fingerprint"}).persist()
    found = near_counts(prints, F.col("doc_id") % 2 == 0).collect()
    assert len(found) == 60 and sum(r["n_near"] == 2 for r in found) >= 57


def test_likeness_follows_shared_text(spark):
    rng = random.Random(9)
    text = [" ".join(f"w{rng.randrange(3000)}" for _ in range(400)) for _ in range(40)]
    half = [a[:len(a) // 2] + b[:len(b) // 2] for a, b in zip(text, text[1:] + text[:1])]
    df = spark.createDataFrame(list(zip(range(40), text, half)), "doc_id int, text string, half string")
    prints = fingerprints(df, {"text": "a", "half": "b"}).select(likeness(F.col("a"), F.col("b")).alias("near"), "a").collect()
    assert all(0.2 < r["near"] < 0.8 for r in prints)
    first = prints[0]["a"]
    assert sum(likely < 0.35 for likely in (r[0] for r in spark.createDataFrame([(r["a"],) for r in prints[1:]], "a string")
               .select(likeness(F.col("a"), F.lit(first))).collect())) == 39


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One word"), (5, "one  WORD"), (6, "other"), (7, "é")]
    df = spark.createDataFrame(rows, "doc_id int, text string")
    found = {r["doc_id"]: r["fingerprint"] for r in fingerprints(df, {"text": "fingerprint"}).collect()}
    assert found[1] == found[2] == found[3] == "0" * (BITS // 4)
    assert found[4] == found[5] and len(set(found.values())) == 4
    same = df.select(distance(F.lit(found[4]), F.lit(found[5])), distance(F.lit("f" * (BITS // 4)), F.lit(found[1]))).first()
    assert tuple(same) == (0, BITS)
    assert fingerprints(df.limit(0), {"text": "fingerprint"}).count() == 0


def test_bits_are_signed_votes():
    rng = np.random.default_rng(2)
    terms = rng.integers(0, 2**63, 5).astype(np.uint64)
    alone = [np.unpackbits(np.frombuffer(fingerprint(t[None]), np.uint8)).astype(int) * 2 - 1 for t in terms]
    times = [3, 1, 2, 1, 2]
    votes = sum(n * a for n, a in zip(times, alone, strict=True))
    together = np.unpackbits(np.frombuffer(fingerprint(np.repeat(terms, times)), np.uint8))
    assert (together == (votes > 0)).all()


def test_edited_likeness(spark):
    texts = [(i, f"some words of text {i % 250}", f"some words of text {i}", (i + 1) % 300) for i in range(300)] + [(300, None, None, 0)]
    rows = {r["doc_id"]: r for r in edited_likeness(spark.createDataFrame(texts, "doc_id bigint, text string, edited string, next_id bigint")).collect()}
    assert len(rows) == 301
    for i, text, edited, following in texts:
        r = rows[i]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text or ""), hashlib.sha256((edited or "").encode()).hexdigest())
        assert (r["near_edited"] == 1) == (text == edited) and (r["near_next"] == 1) == (text == texts[following][1])
        near = sum(bin(int(r["fingerprint"], 16) ^ int(x["fingerprint"], 16)).count("1") <= RADIUS for x in rows.values())
        assert r["n_near"] == (near if i % 100 == 0 else None)
