"""Near-duplicate classes against a comparison of all pairs."""

import random
import re
import tracemalloc

from pyspark.sql import functions as F

from tessera.llm import near_duplicates as module
from tessera.llm.near_duplicates import corpus_near_duplicates, drop_near_duplicates, near_duplicates

SCHEMA = "doc_id bigint, text string, lang string, n bigint, sketch string"  # with clashing names


def shingle_set(text, size):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def all_pairs(texts, size, percent=80):
    """{id: (set size, smallest id reachable)} by comparing every pair."""
    sets = {i: shingle_set(t, size) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(texts)
    for x, a in enumerate(ids):
        for b in ids[x + 1:]:
            small, large = sorted((len(sets[a]), len(sets[b])))
            if small and 100 * small >= percent * large:
                shared = len(sets[a] & sets[b])
                if 100 * shared >= percent * (small + large - shared):
                    p, q = sorted((find(a), find(b)))
                    root[q] = p
    return {i: (len(sets[i]), find(i)) for i in ids}


def result(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in df.collect()}


def edited_copies(seed, copies, length, edits):
    """Texts made up for the test: copies of one text with a few words replaced."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(500)}" for _ in range(length)]
    for _ in range(copies):
        words = list(base)
        for _ in range(rng.randrange(edits + 1)):
            words[rng.randrange(length)] = f"x{rng.randrange(10 ** 6)}"
        yield " ".join(words)


def test_matches_all_pairs_on_documents(spark, base):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    assert result(corpus_near_duplicates(spark, base)) == all_pairs(docs, 2)


def test_group_of_near_copies_compared_in_blocks(spark):
    texts = dict(enumerate([*edited_copies(1, 150, 60, 9), *edited_copies(2, 20, 12, 2), *edited_copies(3, 90, 300, 60)]))
    df = spark.createDataFrame([(i, t, None, 1, "s") for i, t in texts.items()], SCHEMA)
    assert result(near_duplicates(df, shingle=2, list_limit=10, block=1500)) == all_pairs(texts, 2)


def test_common_phrases_bring_no_unlike_documents_together(spark, tmp_path, monkeypatch):
    """All pairs of words are common here, so every list is long, but few documents need a comparison on full sets."""
    rng = random.Random(4)
    texts = {i: " ".join(rng.choice("abcdefghijkl") for _ in range(40)) for i in range(200)}
    texts |= {200 + i: f"{texts[7]} x{i}" for i in range(3)}
    monkeypatch.setattr(module, "run_dir", lambda *_: str(tmp_path))
    df = spark.createDataFrame([(i, t, None, 1, "s") for i, t in texts.items()], SCHEMA)
    assert result(near_duplicates(df, shingle=2, list_limit=10)) == all_pairs(texts, 2)
    compared = {r["id"] for r in spark.read.parquet(f"{tmp_path}/involved").collect()}
    assert compared >= {7, 200, 201, 202} and len(compared) < 30


def test_odd_rows(spark):
    texts = {1: None, 2: "", 3: " \n\t ", 4: "One", 5: "one ", 6: "two", 7: "a b c d e f", 8: "A  b\nc d e f",
             9: "é x y z", 10: "b c d e f"}
    df = spark.createDataFrame([(i, t, None, None, None) for i, t in texts.items()], SCHEMA)
    assert result(near_duplicates(df)) == all_pairs(texts, 5)
    assert near_duplicates(df.limit(0)).count() == 0
    repeated = df.union(df.where("doc_id = 7")).union(df.where("doc_id = 6").withColumn("doc_id", F.lit(None).cast("bigint")))
    left = drop_near_duplicates(repeated)
    assert left.columns == df.columns
    assert sorted((r["doc_id"] or 0) for r in left.collect()) == [0, 1, 2, 3, 4, 6, 7, 9, 10]


def test_value_frequencies_reach_the_driver_as_numbers(spark):
    # made-up sketches that fill every slot of the table
    sketches = spark.range(module.FREQUENCY_SLOTS).select(F.array(F.col("id") * 128, F.col("id") * 128).alias("sketch"))
    setting = "spark.sql.execution.arrow.pyspark.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # as in a session without this package's settings
    tracemalloc.start()
    try:
        table = module._value_frequencies(sketches)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
        spark.conf.set(setting, before)
    assert (table == 2).all()
    assert peak < 8 * table.nbytes
    assert (module._value_frequencies(sketches.limit(0)) == 1).all()
