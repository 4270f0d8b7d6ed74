"""Steps that are retried over several runs, and tables that are published whole."""

import datetime

import pytest
from pyspark.sql import functions as F

from tessera.operators.retry import RetryQueue
from tessera.plans.order_retries import attribute_orders


def test_failed_records_come_back_until_they_are_dead(spark, tmp_path):
    known = set()

    def step(due):
        return due.withColumn("found", F.col("x").isin(list(known) or [-1])).withColumn("ok", F.col("found"))

    def new(*xs):
        return spark.createDataFrame([(x,) for x in xs], "x int")

    def stopped(due):
        raise RuntimeError("the run stops here")

    folder = str(tmp_path / "queue")
    RetryQueue(spark, folder, 3).run(step, new(1, 2, 3))
    known.add(1)
    with pytest.raises(RuntimeError):
        RetryQueue(spark, folder, 3).run(stopped, new())
    RetryQueue(spark, folder, 3).run(step, new(4))
    known.add(4)
    for _ in range(3):
        RetryQueue(spark, folder, 3).run(step, new())
    found = RetryQueue(spark, folder, 3).outcomes("x int, found boolean").collect()
    assert sorted((r["x"], r["status"], r["attempts"], r["v"]) for r in found) == [(1, "ok", 2, 1), (2, "dead", 3, 2), (3, "dead", 3, 2), (4, "ok", 2, 2)]


def test_orders_wait_for_their_rule(spark, tmp_path):
    day = datetime.datetime(2026, 3, 1, 12)
    rows = [("t", 0, i, b"raw %d" % i, ip, day + datetime.timedelta(later)) for i, (ip, later) in enumerate(
        [("0.0.1.0", 0), ("0.0.2.0", 0), ("0.0.3.0", 0), ("bad", 0), ("0.0.3.0", 2), ("0.0.9.9", 9)])]
    orders = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary, ip string, timestamp timestamp")
    rules = spark.createDataFrame([(256, 511, "A", "2026-03-01"), (512, 767, "B", "2026-03-04"), (768, 1023, "C", "2026-03-05")],
                                  "ip_lo bigint, ip_hi bigint, province string, known_from string")
    store = str(tmp_path / "store")
    part = attribute_orders(orders, rules, store, until=datetime.date(2026, 3, 3))
    assert [(r["offset"], r["ok"]) for r in part.collect()] == [(0, True)]
    found = attribute_orders(orders, rules, store)
    assert sorted((r["offset"], r["ok"], r["province"], r["attempts"], r["run_day"]) for r in found.collect()) == [
        (0, True, "A", 1, "2026-03-01"), (1, True, "B", 4, "2026-03-04"), (2, False, None, 4, "2026-03-04"), (3, False, None, 4, "2026-03-04"),
        (4, True, "C", 3, "2026-03-05"), (5, False, None, 4, "2026-03-13")]
    dead = spark.read.option("basePath", store).parquet(store).where("status = 'dead'")
    assert sorted(bytes(r["value"]) for r in dead.collect()) == [b"raw 2", b"raw 3", b"raw 5"]
