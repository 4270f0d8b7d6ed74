"""Reports over device readings by equipment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.plans.devices import READINGS_CTE, readings
from tessera.session import read_table, run_dir

EQUIPMENT_DAILY_REPORT_SQL = READINGS_CTE + """
, d AS (SELECT *, strftime(ts, '%Y-%m-%d') AS day FROM g),
s AS (SELECT equipment_id, day, count(*) AS n, avg(v) AS a, max(v) AS hi, min(v) AS lo, sum(v) AS t FROM d GROUP BY 1, 2)
SELECT e.equipment_id, days.day, e.op, coalesce(s.n, 0) AS n,
       CASE e.op WHEN 'AVG' THEN s.a WHEN 'MAX' THEN s.hi WHEN 'MIN' THEN s.lo WHEN 'SUM' THEN s.t END AS value
FROM equipment_ops e CROSS JOIN (SELECT DISTINCT day FROM d) days
LEFT JOIN s ON s.equipment_id = e.equipment_id AND s.day = days.day
"""


def equipment_daily_report(spark: SparkSession, base: str) -> DataFrame:
    """A row per registered equipment and day with readings: how many it sent, and their mean,
    maximum, minimum or sum, as its aggregate type says. Silent equipment has 0 and no value."""
    folder = run_dir(spark, "equipment_daily_report")
    (readings(spark, base).groupBy("equipment_id", F.date_format("ts", "yyyy-MM-dd").alias("day"))
     .agg(F.count(F.lit(1)).alias("n"), F.avg("v").alias("AVG"), F.max("v").alias("MAX"), F.min("v").alias("MIN"), F.sum("v").alias("SUM"))
     .write.parquet(folder))
    stats = spark.read.parquet(folder)
    days = sorted(r["day"] for r in stats.select("day").distinct().collect())  # a row per day
    registered = read_table(spark, base, "equipment_ops").select(
        "equipment_id", "op", F.explode(F.array(*map(F.lit, days)).cast("array<string>")).alias("day"))
    value = F.coalesce(*[F.when(F.col("op") == op, F.col(op)) for op in ("AVG", "MAX", "MIN", "SUM")])
    return registered.join(stats, ["equipment_id", "day"], "left").select(
        "equipment_id", "day", "op", F.coalesce("n", F.lit(0)).alias("n"), value.alias("value"))


READINGS_SECONDARY_SORT_SQL = READINGS_CTE + """
SELECT equipment_id, row_number() OVER (PARTITION BY equipment_id ORDER BY v DESC, ts, "partition", "offset", topic) AS pos,
       v, topic, "partition", "offset" FROM g
"""


def readings_secondary_sort(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Readings grouped by equipment, each group from its highest reading down, with their place.

    ``target/sorted`` holds them in that order, file after file, and ``target/first`` the first
    of each equipment. Files are cut by the whole sort order, so an equipment with many readings
    spans several; a place is that within the file plus the group's rows in the files before."""
    target = target or run_dir(spark, "readings_secondary_sort")
    within = [F.col("v").desc(), "ts", "partition", "offset", "topic"]
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (readings(spark, base).select("equipment_id", "v", "ts", "topic", "partition", "offset")
     .repartitionByRange(files, "equipment_id", *within).sortWithinPartitions("equipment_id", *within)
     .withColumn("file", F.spark_partition_id()).write.mode("overwrite").parquet(f"{target}/sorted"))
    rows = spark.read.parquet(f"{target}/sorted")
    sizes = rows.groupBy("equipment_id", "file").agg(F.count(F.lit(1)).alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("equipment_id").orderBy("file")) - F.col("n")
    place = F.row_number().over(Window.partitionBy("equipment_id", "file").orderBy(*within))
    placed = (rows.withColumn("_place", place)
              .join(sizes.select("equipment_id", "file", earlier.alias("_earlier")), ["equipment_id", "file"])
              .select("equipment_id", (F.col("_earlier") + F.col("_place")).alias("pos"), "v", "topic", "partition", "offset"))
    placed.where("pos = 1").write.mode("overwrite").parquet(f"{target}/first")
    return placed
