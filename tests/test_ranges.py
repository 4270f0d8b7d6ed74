"""Range joins of nested and overlapping ranges against a test of every pair."""

import random

from pyspark.sql import functions as F

from tessera.operators.ranges import aligned_blocks, range_join

ALL = (0, 2**32 - 1)


def made_up_ranges(rng, n=60):
    out = [ALL, (0, 0), (7, 7), (2**31, 2**32 - 1), (1, 2**32 - 2), (65535, 65536)]
    for _ in range(n):
        lo = rng.randrange(2**32)
        out.append((lo, min(2**32 - 1, lo + rng.randrange(2 ** rng.randint(0, 32)))))
    return out


def test_range_join_of_any_width(spark):
    rng = random.Random(2)
    ranges = made_up_ranges(rng)
    points = [rng.choice(rng.choice(ranges)) for _ in range(100)] + [rng.randrange(2**32) for _ in range(100)]
    df = spark.createDataFrame([(x,) for x in points] + [(None,), (2**33,)], "x bigint")
    rules = spark.createDataFrame(ranges, "lo bigint, hi bigint")
    want = sorted((x, lo, hi) for x in points for lo, hi in ranges if lo <= x <= hi)
    inner = range_join(df, "x", rules, "lo", "hi", "inner")
    assert sorted(tuple(r) for r in inner.collect()) == want
    merged = range_join(df, "x", rules.where("hi < 4294967295"), "lo", "hi", broadcast_max_rows=0)
    part = [(x, lo, hi) for x, lo, hi in want if hi < ALL[1]]
    missing = [(x, None, None) for x in points if x not in {p[0] for p in part}] + [(None, None, None), (2**33, None, None)]
    assert sorted((tuple(r) for r in merged.collect()), key=str) == sorted(part + missing, key=str)


def test_range_join_with_buckets_of_one_size(spark):
    ranges = [(0, 9), (5, 200_000), (5, 200_000), (131_071, 131_072), (300_000, 300_000), (9, 3), (None, 7), (7, None)]
    points = [0, 5, 5, 9, 10, 65_536, 131_071, 131_072, 200_000, 200_001, 300_000, 2**32 - 1, None, None]
    df = spark.createDataFrame([(x,) for x in points], "x bigint")
    rules = spark.createDataFrame(ranges, "lo bigint, hi bigint")
    met = [(x, lo, hi) for x in points for lo, hi in ranges if None not in (x, lo, hi) and lo <= x <= hi]
    alone = [(x, None, None) for x in points if x not in {m[0] for m in met}]
    for most in (0, 100):
        assert sorted(tuple(r) for r in range_join(df, "x", rules, "lo", "hi", "inner", broadcast_max_rows=most).collect()) == sorted(met)
        left = range_join(df, "x", rules, "lo", "hi", broadcast_max_rows=most).collect()
        assert sorted((tuple(r) for r in left), key=str) == sorted(met + alone, key=str)


def test_aligned_blocks_cover_ranges_exactly(spark):
    ranges = made_up_ranges(random.Random(5))
    rows = aligned_blocks(spark.createDataFrame(ranges, "lo bigint, hi bigint").distinct(), "lo", "hi").collect()
    for lo, hi in set(ranges):
        blocks = sorted((r["block"] << r["level"], (r["block"] + 1) << r["level"]) for r in rows if (r["lo"], r["hi"]) == (lo, hi))
        assert len(blocks) <= 62
        assert blocks[0][0] == lo and blocks[-1][1] == hi + 1
        assert all(a[1] == b[0] for a, b in zip(blocks, blocks[1:]))


def test_no_ranges(spark):
    df = spark.createDataFrame([(1,)], "x bigint")
    none = spark.createDataFrame([], "lo bigint, hi bigint")
    assert [tuple(r) for r in range_join(df, "x", none, "lo", "hi").collect()] == [(1, None, None)]
    assert range_join(df, "x", none, "lo", "hi", "inner").where(F.lit(True)).count() == 0
