"""The corpus pipeline: what each stage leaves."""

import corpus_pipeline


def test_stages(spark, base, tmp_path):
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, base).write.parquet(str(tmp_path / str(i)))
        docs = spark.read.parquet(str(tmp_path / str(i)))
        counts.append(docs.count())
        if i < 4:
            assert docs.columns == columns
        if i == 2:
            assert docs.select("doc_id").distinct().count() == counts[-1]
    raw, good, known, single, mixed, pieces = counts
    assert raw > good > 0.5 * raw and good >= known > 0.97 * good and known > single > 0.5 * known
    assert pieces >= mixed > 0
    assert docs.selectExpr("sum(length)").first()[0] > 0


def test_empty_and_odd_tables(spark, base, tmp_path):
    docs = spark.read.parquet(f"{base}/documents.parquet").limit(0)
    odd = docs.sparkSession.createDataFrame([(1, None, None, None, None), (1, None, None, None, None), (None, "a b", "en", "s", 3)], docs.schema)
    for name, table in (("none", docs), ("odd", odd)):
        for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
            stage(spark, table, base).write.parquet(str(tmp_path / f"{name}{i}"))
            table = spark.read.parquet(str(tmp_path / f"{name}{i}"))
        assert table.count() == 0
