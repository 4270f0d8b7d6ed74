"""Toxicity: exact neighbours, held-out accuracy, odd rows."""

import numpy as np

from tessera.llm.toxicity import ExampleIndex, corpus_toxicity, fit_examples, score_toxicity


def test_neighbours_equal_a_full_comparison():
    rng = np.random.default_rng(8)
    names = [f"t{i}" for i in range(60)]
    idf = {t: float(rng.uniform(0.5, 4)) for t in names}

    def counts():
        return {names[i]: int(rng.integers(1, 5)) for i in rng.choice(60, rng.integers(0, 6), replace=False)}

    index = ExampleIndex([(i, int(rng.random() < 0.4), counts()) for i in range(900)], idf, (1.0, 1.0))
    full = np.zeros((len(index.ids), 60))
    blocks = index.highest.shape[1]
    for t in range(60):
        a, b = index.starts[t * blocks], index.starts[(t + 1) * blocks]
        full[index.rows[a:b], t] = index.values[a:b]
    for _ in range(200):
        at, values = index.vector(counts())
        if len(at):
            cosines = full[:, at] @ values
            found, near = index.nearest(at, values)
            best = np.sort(cosines)[::-1][:15]
            assert np.allclose(near, best[best > 0]) and np.allclose(cosines[found], near)


def test_held_out_accuracy(spark, base):
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{base}/labels.parquet").collect()}
    scored = corpus_toxicity(spark, base).collect()
    assert len(scored) == spark.read.parquet(f"{base}/documents.parquet").count()
    rows = [r for r in scored if r["held_out"] and labels.get(r["doc_id"]) is not None]
    toxic = [r["score"] for r in rows if labels[r["doc_id"]] == 1]
    clean = [r["score"] for r in rows if labels[r["doc_id"]] == 0]
    assert len(toxic) > 3 and np.mean(np.array(clean) < 0.5) > 0.97
    assert np.mean(np.array(toxic) >= 0.5) >= 0.6
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in scored)


def test_odd_rows(spark):
    rows = [(i, "you zork and zork again" if i % 4 == 0 else "a calm and plain text", "x") for i in range(80)]
    docs = spark.createDataFrame([*rows, (100, None, None), (101, "", None), (102, "ZORK!", None), (102, "ZORK!", None)],
                                 "doc_id bigint, text string, score string")
    labels = spark.createDataFrame([*[(i, int(i % 4 == 0)) for i in range(80)], (100, None), (999, 1)], "doc_id bigint, toxic int")
    index = fit_examples(docs, labels)
    found = score_toxicity(docs, index).collect()
    assert len(found) == 84
    scores = {r["doc_id"]: r["score"] for r in found}
    # a text that is like the toxic examples, and one that shares a single word with them
    assert scores[0] > 0.8 and scores[102] >= 0.5 and max(scores[1], scores[100], scores[101]) < 0.3
    assert score_toxicity(docs.limit(0), index).count() == 0
    assert {r["predicted"] for r in score_toxicity(docs, fit_examples(docs, labels.limit(0))).collect()} == {0}
