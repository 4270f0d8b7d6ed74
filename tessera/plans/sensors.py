"""Checks of what sensors report: readings far from the usual ones, and regular series without gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators.positions import with_position
from tessera.plans.devices import READINGS_CTE, readings
from tessera.session import run_dir

READING_OUTLIERS_SQL = READINGS_CTE + """
, m AS (SELECT equipment_id, median(v) AS median FROM g GROUP BY equipment_id),
s AS (SELECT equipment_id, any_value(median) AS median, median(abs(v - median)) AS spread FROM g JOIN m USING (equipment_id) GROUP BY equipment_id)
SELECT topic, "partition", "offset", equipment_id, v, median, spread FROM g JOIN s USING (equipment_id)
WHERE abs(v - median) > 4.4478 * spread
"""


def exact_medians(rows: DataFrame, key: str, value: str) -> DataFrame:
    """The median of ``value`` (not null) per ``key``; of an even number of values the mean of the middle two.

    All rows are sorted together, spread over the cluster by ranges, and numbered. The middle of a group is then found by
    its numbers, so no task ever holds a group, however many rows and different values that has."""
    numbered = with_position(rows.select(key, value), [F.col(key), F.col(value)])
    ends = numbered.groupBy(F.col(key).alias("_key")).agg(F.min("pos").alias("_first"), F.max("pos").alias("_last"))
    middle = F.col("_first") + F.col("_last")
    at_middle = (F.col("pos") == F.floor(middle / 2)) | (F.col("pos") == F.ceil(middle / 2))
    return (numbered.join(ends, F.col(key).eqNullSafe(F.col("_key")) & at_middle)
            .groupBy(key).agg(F.avg(value).alias("median")))


def reading_outliers(spark: SparkSession, base: str, limit: float = 4.4478, target: str | None = None) -> DataFrame:
    """Readings further from their equipment's median than ``limit`` times the median distance from it. The default
    is three standard deviations where readings are normally distributed; a few wild readings don't move it.

    The good readings are parsed once and stored, since three passes read them."""
    target = target or run_dir(spark, "reading_outliers")
    readings(spark, base).select("topic", "partition", "offset", "equipment_id", "v").write.parquet(target)
    good = spark.read.parquet(target)
    away = good.join(exact_medians(good, "equipment_id", "v"), "equipment_id").withColumn("distance", F.abs(F.col("v") - F.col("median")))
    spreads = exact_medians(away, "equipment_id", "distance").withColumnRenamed("median", "spread")
    return (away.join(spreads, "equipment_id").where(F.col("distance") > limit * F.col("spread"))
            .select("topic", "partition", "offset", "equipment_id", "v", "median", "spread"))


EQUIPMENT_HOURLY_SERIES_SQL = READINGS_CTE + """
, h AS (SELECT equipment_id, date_trunc('hour', ts) AS hour, count(*) AS n, avg(v) AS value FROM g GROUP BY 1, 2),
e AS (SELECT equipment_id, unnest(generate_series(min(hour), (SELECT max(hour) FROM h), INTERVAL 1 HOUR)) AS hour FROM h GROUP BY 1)
SELECT equipment_id, hour, coalesce(n, 0) AS n,
       last_value(value IGNORE NULLS) OVER (PARTITION BY equipment_id ORDER BY hour) AS value
FROM e LEFT JOIN h USING (equipment_id, hour)
"""


def equipment_hourly_series(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The mean reading of every equipment and hour, from its first reading to the latest one of any equipment. Hours
    without a reading repeat the value before them, with ``n`` 0.

    The hours that have readings are stored first. Each then fills the gap up to the next one, without a join."""
    target = target or run_dir(spark, "equipment_hourly_series")
    hour = F.date_trunc("hour", "ts").alias("hour")
    (readings(spark, base).where("ts IS NOT NULL").groupBy("equipment_id", hour)
     .agg(F.count(F.lit(1)).alias("n"), F.avg("v").alias("value")).write.parquet(target))
    hours = spark.read.parquet(target)
    latest = hours.agg(F.max("hour")).first()[0]
    step = F.expr("INTERVAL 1 HOUR")
    following = F.lead("hour").over(Window.partitionBy("equipment_id").orderBy("hour"))  # a row per hour at most
    until = F.coalesce(F.col("following") - step, F.lit(latest).cast("timestamp"))
    return (hours.withColumn("following", following)
            .select("equipment_id", F.col("hour").alias("own"), "n", "value", F.explode(F.sequence("hour", until, step)).alias("hour"))
            .select("equipment_id", "hour", F.when(F.col("hour") == F.col("own"), F.col("n")).otherwise(F.lit(0)).alias("n"), "value"))
