"""Orders whose province isn't known yet: tried again from day to day while IP rules arrive."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.ip import ip_number
from tessera.operators.broadcast import DEFAULT_MAX_BROADCAST_ROWS
from tessera.operators.ranges import explode_ranges
from tessera.operators.retry import RetryQueue
from tessera.session import ensure_utc, run_dir
from tessera.sources.topics import RECORD_KEYS

FIELDS = "topic string, partition int, offset bigint, value binary, n bigint"


def attribute_orders(orders: DataFrame, rules: DataFrame, store: str | None = None, tries: int = 4, until: datetime.date | None = None) -> DataFrame:
    """(topic, partition, offset, ok, province, attempts, run_day) of every order that is done.

    ``orders`` are (topic, partition, offset, value, ip, timestamp), ``rules`` disjoint (ip_lo, ip_hi, province,
    known_from). There is a run for each day, from the first order's on. It tries the orders of its day and
    those that wait, with the rules known by then. An order that fails ``tries`` times goes, with its raw
    value, to the dead letters: the queue's folders ``status=dead``. By default all runs that are due take
    place, with ``until`` those up to that day. Runs that ``store`` holds aren't repeated."""
    spark = orders.sparkSession
    ensure_utc(spark)
    store = store or run_dir(spark, "attribute_orders")
    work = run_dir(spark, "attribute_orders_input")
    (orders.select(*RECORD_KEYS, "value", ip_number(F.col("ip")).alias("n"), F.to_date("timestamp").cast("string").alias("day"))
     .write.partitionBy("day").parquet(f"{work}/orders"))
    by_day = spark.read.schema(f"{FIELDS}, day string").parquet(f"{work}/orders")
    explode_ranges(rules.select("ip_lo", "ip_hi", "province", "known_from"), "ip_lo", "ip_hi").write.parquet(f"{work}/rules")
    pieces = spark.read.parquet(f"{work}/rules")
    small = pieces.count() <= DEFAULT_MAX_BROADCAST_ROWS
    days = [r["day"] for r in by_day.select("day").distinct().collect()]  # a row a day
    queue = RetryQueue(spark, store, tries)
    if days:
        first = datetime.date.fromisoformat(min(days))
        last = until or datetime.date.fromisoformat(max(days)) + datetime.timedelta(tries - 1)
        for number in range(queue.next_run, (last - first).days + 1):
            day = str(first + datetime.timedelta(number))
            known = pieces.where(F.col("known_from") <= day)
            known = F.broadcast(known) if small else known

            def find_province(due: DataFrame, known: DataFrame = known) -> DataFrame:
                inside = (F.shiftright("n", 16) == known["_bucket"]) & (F.col("n") >= known["ip_lo"]) & (F.col("n") <= known["ip_hi"])
                return due.join(known, inside, "left").select(*due.columns, "province", F.col("province").isNotNull().alias("ok"))

            queue.run(find_province, by_day.where(F.col("day") == day).drop("day"))
        start = F.lit(str(first)).cast("date")
    else:
        return spark.createDataFrame([], "topic string, partition int, offset bigint, ok boolean, province string, attempts int, run_day string")
    return queue.outcomes(f"{FIELDS}, province string").select(
        *RECORD_KEYS, (F.col("status") == "ok").alias("ok"), "province", "attempts", F.date_add(start, F.col("v")).cast("string").alias("run_day"))
