from pyspark.sql import functions as F

from tessera.plans import order_streams as os_
from tests.compare import assert_same_rows
from tests.streams import publish, split_table


def test_order_streams_match_sql(spark, base, duck):
    assert_same_rows(os_.order_revenue_total(spark, base), duck, os_.ORDER_REVENUE_TOTAL_SQL)
    assert_same_rows(os_.order_revenue_by_category(spark, base), duck, os_.ORDER_REVENUE_BY_CATEGORY_SQL)
    assert_same_rows(os_.order_revenue_by_province(spark, base), duck, os_.ORDER_REVENUE_BY_PROVINCE_SQL)
    assert_same_rows(os_.order_sliding_category_counts(spark, base), duck, os_.ORDER_SLIDING_CATEGORY_COUNTS_SQL)
    assert_same_rows(os_.order_window_totals(spark, base), duck, os_.ORDER_WINDOW_TOTALS_SQL)


def test_revenue_survives_restart_and_batching(spark, base, duck, tmp_path):
    work = str(tmp_path / "data")
    files = split_table(spark, base, "order_records", work, 4, extra_tables=["ip_rules"])
    target = str(tmp_path / "run")
    publish(files[:2], work, "order_records")
    os_.order_revenue_by_category(spark, work, max_files=1, target=target)
    publish(files[2:], work, "order_records")
    result = os_.order_revenue_by_category(spark, work, max_files=1, target=target)
    assert_same_rows(result, duck, os_.ORDER_REVENUE_BY_CATEGORY_SQL)
    last = os_.offset_ledger(spark, target)
    expected = {(r[1], r[2]): r[3] for r in duck.execute(
        'SELECT \'order_revenue\', topic, "partition", max("offset") + 1 FROM order_records GROUP BY 2, 3').fetchall()}
    assert {(r.topic, r.partition): r.until_offset for r in last.collect()} == expected
    assert {r.group_id for r in last.collect()} == {'order_revenue'}


def test_sliding_windows_survive_restart(spark, base, duck, tmp_path):
    work = str(tmp_path / "data")
    files = split_table(spark, base, "order_records", work, 3)
    target = str(tmp_path / "run")
    publish(files[:1], work, "order_records")
    os_.order_window_totals(spark, work, max_files=1, target=target)
    publish(files[1:], work, "order_records")
    assert_same_rows(os_.order_window_totals(spark, work, max_files=1, target=target), duck,
                     os_.ORDER_WINDOW_TOTALS_SQL)


def test_batch_counts_and_ranking(spark, base, tmp_path):
    work = str(tmp_path / "data")
    files = split_table(spark, base, "order_records", work, 3)
    publish(files, work, "order_records")
    counts = os_.order_batch_category_counts(spark, work, max_files=1)
    assert counts.select("batch_id").distinct().count() == 3
    total = counts.agg(F.sum("cnts")).first()[0]
    assert total == os_.order_revenue_total(spark, base).first().orders
    ranked = os_.order_batch_ranking(spark, work, max_files=1)
    for b in ranked.select("batch_id").distinct().collect():
        rows = ranked.where(F.col("batch_id") == b.batch_id).orderBy("rank").collect()
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        assert [r.cnts for r in rows] == sorted((r.cnts for r in rows), reverse=True)


def test_offset_intervals_merge(spark):
    from tessera.streaming.offsets import merge_intervals, offset_islands
    recs = spark.createDataFrame([("t", 0, o) for o in [1, 2, 3, 7, 8, 10]] + [("t", 1, 5)],
                                 "topic string, partition int, offset long")
    islands = {(r.partition, r.lo, r.hi) for r in offset_islands(recs).collect()}
    assert islands == {(0, 1, 3), (0, 7, 8), (0, 10, 10), (1, 5, 5)}
    more = spark.createDataFrame([("t", 0, 4, 6), ("t", 0, 9, 9)], "topic string, partition int, lo long, hi long")
    merged = merge_intervals(offset_islands(recs).unionByName(more))
    assert {(r.partition, r.lo, r.hi) for r in merged.collect()} == {(0, 1, 10), (1, 5, 5)}
