"""Quality measures against plain Python definitions."""

import re
from collections import Counter

from pyspark.sql import functions as F

from tessera.llm.quality_rules import corpus_quality, judge_documents, keep_good_documents, measures

WORD = r"[^\x20\x09-\x0D]+"
ODD = [None, "", " \n ", "a", "a b c a b c", "a a a a a", "x y z\n\nx y z\n x y z", "#*$%&|<>  é😀", "\x0bq\x0cq\rq\tq",
       "a b c d\na b c d\n\t\na b c", " ".join("ab cd ef gh".split() * 40), "a,b a,b a,b\r\na,b"]


def plain_measures(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures_of_documents_and_odd_texts(spark, base):
    docs = spark.read.parquet(f"{base}/documents.parquet").select("text").union(
        spark.createDataFrame([(t,) for t in ODD], "text string"))
    for text, found in docs.select("text", measures(F.col("text"))).collect():
        assert tuple(found) == plain_measures(text), text and text[:200]


def test_verdicts(spark, base):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    rows = corpus_quality(spark, base).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n, *_, repeated = plain_measures(texts[r["doc_id"]])
        assert r["base_failed"] == (n < 50 or 2 * repeated > n)
        assert not (r["kept"] and r["base_failed"])
    assert sum(r["kept"] for r in rows) > 0.9 * sum(not r["base_failed"] for r in rows)


def test_hosts_that_mostly_fail_are_rejected(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, good, f"good{i % 20}", 1) for i in range(600)]
    rows += [(1000 + i, good if i < 5 else "short", "bad", 1) for i in range(300)]
    rows += [(2000, "short", "small", 1), (2001, good, "small", 1), (2002, good, None, 1), (2003, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, host int")
    kept = {r["doc_id"] for r in judge_documents(docs).where("kept").collect()}
    assert kept == {*range(600), 2001, 2002}
    left = keep_good_documents(docs)
    assert left.columns == docs.columns and {r["doc_id"] for r in left.collect()} == kept
    assert judge_documents(docs.limit(0)).count() == keep_good_documents(docs.limit(0)).count() == 0
