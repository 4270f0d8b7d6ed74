"""Mixing: targets against step-by-step resharing, samples against their promises."""

import pytest

from tessera.llm.mixing import corpus_mix, mix, take_mix, targets


def reshared(sizes, weights, most=3):
    """Shares the total by weight again and again until no source is above its limit."""
    total, target, free = sum(sizes), [0.0] * len(sizes), set(range(len(sizes)))
    while free:
        level = (total - sum(t for i, t in enumerate(target) if i not in free)) / sum(weights[i] for i in free)
        above = {i for i in free if level * weights[i] >= most * sizes[i]}
        for i in above or free:
            target[i] = most * sizes[i] if above else level * weights[i]
        free -= above or free
    return target


@pytest.mark.parametrize("sizes", [[100, 5, 3000, 0, 40, 900], [10], [7, 7, 7], [0, 0], [1, 10 ** 9, 1]])
def test_targets(spark, sizes):
    weights = [float(1 + i % 3) for i in range(len(sizes))]
    df = spark.createDataFrame([(f"s{i}", s, w) for i, (s, w) in enumerate(zip(sizes, weights))],
                               "source string, source_size bigint, weight double")
    found = [r["target"] for r in targets(df).orderBy("source").collect()]
    assert found == pytest.approx(reshared(sizes, weights))


def test_documents_mix(spark, base):
    rows = corpus_mix(spark, base).collect()
    assert len(rows) == spark.read.parquet(f"{base}/documents.parquet").count()
    source = {r["doc_id"]: r["source"] for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    taken, target = {}, {}
    for r in rows:
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[source[r["doc_id"]]] = taken.get(source[r["doc_id"]], 0) + r["taken"]
        target[source[r["doc_id"]]] = r["target"]
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in rows))
    for s in target:
        assert taken[s] == pytest.approx(target[s], rel=0.05), s  # sources of 50 documents here
    assert sorted(rows) == sorted(corpus_mix(spark, base).collect())


def test_odd_rows_and_copies(spark):
    rows = [(i, "w " * (i % 7), None if i % 3 == 0 else f"s{i % 3}", i, "r") for i in range(300)]
    rows += [(1, "w", "s1", 1, "r"), (None, None, "s2", None, None), (500, "", "empty", 0, "r")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int, rank string")
    weights = spark.createDataFrame([("s1", 1.0), ("s2", 1.0), (None, 8.0)], "source string, weight double")
    plan = mix(docs, weights).collect()
    assert len(plan) == len(rows)
    copies = take_mix(docs, weights)
    assert copies.columns == docs.columns
    assert copies.count() == sum(r["copies"] for r in plan)
    assert mix(docs.limit(0)).count() == take_mix(docs.limit(0)).count() == 0
