"""Reach of web pages: their different visitors over any run of days, from stored daily bitmaps.

Distinct counts of single days can't be added up, since visitors return. So each day is stored once as
sets that can be united: every visitor IP has a number, given on its first day, and a day's visitors of
a URL are bitmaps over those numbers, in words of 64 of which only those with a visitor are kept. From
one date to the next, a period gains the visitors of its new day that none of its days had, and loses
those of the day it leaves behind that no later one has. Both follow from the united words of the days
before and after, and their running total is the reach of a period of any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators.positions import with_position
from tessera.plans.weblog import access_log
from tessera.session import run_dir
from tessera.sources.tables import read_back, write_partitioned
from tessera.streaming.sources import path_exists

IPS = "ip string, number bigint"
VISITORS = "url string, word bigint, bits bigint, day string"
HITS = "url string, pv bigint, day string"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return read_back(spark, path, schema) if path_exists(spark, path) else spark.createDataFrame([], schema)


def store_days(log: DataFrame, store: str, again: list[str] | None = None) -> None:
    """Adds the days of ``log`` that ``store`` doesn't hold yet; rows whose day is no date (yyyy-MM-dd) are
    left out. Stored days aren't touched, except those named in ``again``, which are replaced.

    A day counts as stored once its hits are, which are written last. After an interrupted run the day is
    written anew; numbers that were already given to IPs stay."""
    spark = log.sparkSession
    valid = F.col("day").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.try_to_date("day", "yyyy-MM-dd").isNotNull()
    known = _stored(spark, f"{store}/hits", HITS).select("day").distinct()
    if again:
        known = known.where(~F.col("day").isin(again))
    rows = log.where(valid).select("url", "ip", "day").join(F.broadcast(known), "day", "left_anti")  # a row a day
    folder = run_dir(spark, "store_days")
    rows.groupBy("url", "ip", "day").agg(F.count("*").alias("n")).write.parquet(folder)
    counted = spark.read.parquet(folder)
    visitors = counted.where("ip is not null")

    ips = _stored(spark, f"{store}/ips", IPS)
    fresh = with_position(visitors.select("ip").distinct().join(ips, "ip", "left_anti"), [F.col("ip")], "number")
    first = (ips.agg(F.max("number")).first()[0] or -1) + 1
    fresh.select("ip", (F.col("number") + first).alias("number")).write.mode("append").parquet(f"{store}/ips")

    numbered = visitors.join(_stored(spark, f"{store}/ips", IPS), "ip")
    sets = numbered.groupBy("url", F.shiftright("number", 6).alias("word"), "day").agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(number & 63 AS INT))")).alias("bits")).select("url", "word", "bits", "day")
    write_partitioned(sets, f"{store}/visitors", ["day"], computed=again)
    write_partitioned(counted.groupBy("url", "day").agg(F.sum("n").alias("pv")).select("url", "pv", "day"), f"{store}/hits", ["day"], computed=again)


def _day_number(day: Column) -> Column:
    return F.datediff(day.cast("date"), F.lit("1970-01-01").cast("date"))


def reach(spark: SparkSession, store: str, lengths: list[int]) -> DataFrame:
    """(url, last_day, days, pv, visitors) for every period of ``lengths`` days that ends on a date between
    the first and the last stored day and in which the URL has a hit. Reads only the store."""
    hits = _stored(spark, f"{store}/hits", HITS).withColumn("d", _day_number(F.col("day")))
    last = hits.agg(F.max("d")).first()[0] or 0

    words = _stored(spark, f"{store}/visitors", VISITORS).withColumn("d", _day_number(F.col("day")))
    days = Window.partitionBy("url", "word").orderBy("d")

    def not_in(first: int, last: int) -> Column:
        """How many of a word's visitors have no visit from so many days later to so many days later."""
        others = F.coalesce(F.bit_or("bits").over(days.rangeBetween(first, last)), F.lit(0))
        return F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(others))).cast("bigint")

    def change(shift: int, n: int, visitors: Column) -> Column:
        return F.struct((F.col("d") + shift).alias("d"), F.lit(n).alias("days"), visitors.alias("change"))

    changes = words.select("url", F.array(*[c for n in lengths for c in (change(0, n, not_in(-n, -1)), change(n, n, -not_in(1, n)))]).alias("changes"))
    views = hits.select("url", "d", "pv", F.explode(F.array(*[F.lit(n) for n in lengths])).alias("days")).select(
        "url", F.explode(F.sequence(F.col("d"), F.col("d") + F.col("days") - 1)).alias("d"), "days", "pv")
    found = (changes.select("url", F.inline("changes")).select("*", F.lit(None).cast("bigint").alias("pv"))
             .unionByName(views.withColumn("change", F.lit(0).cast("bigint")))
             .where(F.col("d") <= last).groupBy("url", "d", "days").agg(F.sum("pv").alias("pv"), F.sum("change").alias("change")))
    total = F.sum("change").over(Window.partitionBy("url", "days").orderBy("d"))
    return (found.withColumn("visitors", total).where("pv IS NOT NULL")
            .select("url", F.date_add(F.lit("1970-01-01").cast("date"), F.col("d")).cast("string").alias("last_day"), "days", "pv", "visitors"))


VISITOR_REACH_BY_PERIOD_SQL = """
WITH l AS (SELECT url, ip, TRY_CAST(day AS DATE) AS d FROM access_log
           WHERE regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(day AS DATE) IS NOT NULL),
ends AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS last FROM l),
periods AS (SELECT last, days FROM ends CROSS JOIN (SELECT unnest([7, 30]) AS days))
SELECT url, strftime(last, '%Y-%m-%d') AS last_day, days, count(*) AS pv, count(DISTINCT ip) AS visitors
FROM l JOIN periods ON d <= last AND d > last - days GROUP BY url, last, days
"""


def visitor_reach_by_period(spark: SparkSession, base: str, lengths: tuple[int, ...] = (7, 30), store: str | None = None) -> DataFrame:
    """Page views and exact distinct visitor IPs of every URL over each week and month of days. With the same
    ``store`` a later run only adds the days that are new."""
    store = store or run_dir(spark, "visitor_reach")
    store_days(access_log(spark, base), store)
    return reach(spark, store, list(lengths))
