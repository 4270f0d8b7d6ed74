from pyspark.sql import functions as F

from tessera.plans import order_metrics
from tests.compare import assert_same_rows, rows_of_spark


def test_offset_ledger_matches_sql(spark, base, duck):
    assert_same_rows(order_metrics.order_offset_ledger(spark, base), duck, order_metrics.ORDER_OFFSET_LEDGER_SQL)


def test_runs_from_stored_offsets_equal_one_run(spark, small_base, tmp_path):
    records, rules = (spark.read.parquet(f"{small_base}/{t}.parquet") for t in ("order_records", "ip_rules"))
    whole = order_metrics.add_order_metrics(spark, records, rules, str(tmp_path / "whole"))
    parts = str(tmp_path / "parts")
    order_metrics.add_order_metrics(spark, records.where(F.col("offset") < 20), rules, parts)
    second = order_metrics.add_order_metrics(spark, records, rules, parts)
    assert rows_of_spark(second.drop("added")) == rows_of_spark(whole.drop("added"))
    assert 0 < second.where("metric = 'total'").first()["added"] < whole.where("metric = 'total'").first()["orders"]
    third = order_metrics.add_order_metrics(spark, records, rules, parts)
    assert rows_of_spark(third.drop("added")) == rows_of_spark(whole.drop("added"))
    assert third.agg(F.sum("added")).first()[0] == 0
