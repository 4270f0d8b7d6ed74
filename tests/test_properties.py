"""Random inputs checked against plain-Python statements of the same rules."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tessera.functions.text import space_tokens


def split_on_spaces(s: str) -> list[str]:
    """Tokens at single spaces, trailing empty tokens dropped, '' is one empty token."""
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def dotted_number(s: str):
    if not re.fullmatch(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", s):
        return None
    parts = [int(p) for p in s.split(".")]
    if any(p > 255 for p in parts):
        return None
    return parts[0] * 2 ** 24 + parts[1] * 2 ** 16 + parts[2] * 2 ** 8 + parts[3]


@settings(max_examples=20, deadline=None, database=None)
@given(st.lists(st.text(alphabet=" abé\t", max_size=12), min_size=1, max_size=20))
def test_tokenizer_matches_definition(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, value string")
    got = {r.i: r.t for r in df.select("i", space_tokens(F.col("value")).alias("t")).collect()}
    assert [got[i] for i in range(len(lines))] == [split_on_spaces(s) for s in lines]


octet = st.one_of(st.integers(0, 300).map(str), st.just("007"), st.just(""), st.just("x"))


def java_salt(s: str) -> str:
    h = 0
    for ch in s:
        h = (31 * h + ord(ch)) & 0xFFFFFFFF
    return f"{(h & 0x7FFFFFFF) % 100:02d}"


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.text(alphabet="0123456789 a", min_size=0, max_size=20), min_size=1, max_size=20))
def test_salt_matches_java_hash(spark, values):
    from tessera.functions.hashing import salt_prefix
    df = spark.createDataFrame([(i, s) for i, s in enumerate(values)], "i int, s string")
    got = {r.i: r.p for r in df.select("i", salt_prefix(F.col("s")).alias("p")).collect()}
    assert [got[i] for i in range(len(values))] == [java_salt(s) for s in values]


@settings(max_examples=6, deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 60), max_size=15), min_size=1, max_size=4))
def test_consumed_offsets_match_sets(spark, tmp_path_factory, batches):
    from tessera.streaming.offsets import ConsumedOffsets
    consumed = ConsumedOffsets(spark, str(tmp_path_factory.mktemp("offsets")))
    seen: set[int] = set()
    for batch_id, offsets in enumerate(batches):
        df = spark.createDataFrame([("t", 0, o) for o in offsets], "topic string, partition int, offset long")
        fresh = consumed.unseen(df, batch_id)
        assert sorted(r.offset for r in fresh.collect()) == sorted(set(offsets) - seen)
        consumed.commit(fresh, batch_id)
        seen |= set(offsets)
    if seen:
        spans = sorted((r.lo, r.hi) for r in consumed.current().collect())
        covered = {o for lo, hi in spans for o in range(lo, hi + 1)}
        assert covered == seen
        assert all(b[0] > a[1] + 1 for a, b in zip(spans, spans[1:]))


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.one_of(st.none(), st.floats(0, 5, allow_nan=False)), min_size=1, max_size=60))
def test_positions_match_sorted_order(spark, scores):
    from tessera.operators.positions import with_position
    df = spark.createDataFrame([(i, s) for i, s in enumerate(scores)], "id long, fv double").repartition(3)
    got = {r.id: r.pos for r in with_position(df, [F.desc_nulls_last("fv"), F.asc("id")]).collect()}
    order = sorted(range(len(scores)), key=lambda i: (scores[i] is None, -(scores[i] or 0), i))
    assert got == {i: p for p, i in enumerate(order)}


cell = st.tuples(st.sampled_from(["r1", "r2"]), st.sampled_from(["f1", "f3"]), st.sampled_from(["a", "b"]),
                 st.integers(1, 6), st.sampled_from(["x", "y", "z"]))


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(cell, max_size=12), st.lists(cell, max_size=6))
def test_cell_mutations_match_model(spark, store_rows, change_rows):
    from tessera.operators import cells as C
    schema = "row_key string, family string, qualifier string, version long, value string"
    store = {}
    for rk, fam, q, v, val in store_rows:
        store.setdefault((rk, fam, q, v), val)
    store_df = spark.createDataFrame([k + (val,) for k, val in store.items()], schema)
    changes = spark.createDataFrame(change_rows, schema)
    limits = {"f1": 2, "f3": 1}
    merged = dict(store)
    puts = {}
    for rk, fam, q, v, val in change_rows:
        puts[(rk, fam, q, v)] = max(puts.get((rk, fam, q, v), val), val)
    merged.update(puts)
    want = {}
    for cell_key in {k[:3] for k in merged}:
        versions = sorted((k[3] for k in merged if k[:3] == cell_key), reverse=True)[:limits[cell_key[1]]]
        for v in versions:
            want[cell_key + (v,)] = merged[cell_key + (v,)]
    got = {(r.row_key, r.family, r.qualifier, r.version): r.value
           for r in C.apply_puts(store_df, changes, limits).collect()}
    assert got == want
    targets = {(rk, fam, q) for rk, fam, q, _, _ in change_rows}
    newest = {}
    for k in store:
        newest[k[:3]] = max(newest.get(k[:3], k[3]), k[3])
    kept = {k: v for k, v in store.items() if not (k[:3] in targets and k[3] == newest[k[:3]])}
    got = {(r.row_key, r.family, r.qualifier, r.version): r.value
           for r in C.apply_deletes(store_df, changes).collect()}
    assert got == kept
