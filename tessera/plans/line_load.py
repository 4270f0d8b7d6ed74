"""How many phone calls are in progress at once, for planning the lines a network needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.session import read_table

PEAK_CONCURRENT_CALLS_SQL = """
WITH t AS (SELECT epoch(try_strptime(call_time, '%Y%m%d%H%M%S'))::BIGINT AS s, duration FROM call_records
           WHERE regexp_full_match(call_time, '[0-9]{14}') AND duration > 0),
c AS (SELECT s, s + duration AS e FROM t WHERE s IS NOT NULL),
p AS (SELECT s AS sec FROM c UNION SELECT unnest(generate_series(s // 3600 * 3600 + 3600, e - 1, 3600)) FROM c),
n AS (SELECT sec, count(*) AS n FROM p JOIN c ON s <= sec AND sec < e GROUP BY sec)
SELECT make_timestamp(sec // 3600 * 3600000000) AS hour, n AS peak, make_timestamp(sec * 1000000) AS peak_at
FROM n QUALIFY row_number() OVER (PARTITION BY sec // 3600 ORDER BY n DESC, sec) = 1
"""


def peak_loads(spans: DataFrame, width: int = 3600) -> DataFrame:
    """The most ``spans`` (start, end: whole seconds, the end excluded) that overlap at one moment of each
    ``width`` seconds long period, and the first second with that many. Periods without any are left out.

    Starts and ends are summed per second before anything is ordered. Inside a period the load is what came over
    from the one before plus the changes so far, so each period is solved on its own; only one row per period
    goes through the running sum that links them."""
    def change(at, by) -> F.Column:
        return F.struct(at.alias("at"), F.lit(by).cast("bigint").alias("by"))

    start, end = F.col("start"), F.col("end")
    changes = F.array(change(start, 1), change(end, -1), change(start - start % width, 0), change(end - end % width, 0))
    seconds = spans.select(F.inline(changes)).groupBy("at").agg(F.sum("by").alias("by"))
    inside = Window.partitionBy("period").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    periods = (seconds.withColumn("period", F.col("at") - F.col("at") % width).withColumn("load", F.sum("by").over(inside))
               .groupBy("period").agg(F.sum("by").alias("net"), F.max(F.struct("load", (-F.col("at")).alias("before"))).alias("top")))
    order = Window.orderBy("period")  # one row per period
    linked = periods.select("period", "top", F.lead("period").over(order).alias("next"), F.sum("net").over(order).alias("left_over"), "net")
    own = F.struct("period", (F.col("left_over") - F.col("net") + F.col("top.load")).alias("peak"), (-F.col("top.before")).alias("peak_at"))
    # nothing starts or ends in the periods up to the next one, so what is left over goes on through them
    quiet = F.when((F.col("left_over") > 0) & (F.col("next") > F.col("period") + width),
                   F.sequence(F.col("period") + width, F.col("next") - width, F.lit(width).cast("bigint")))
    between = F.transform(quiet, lambda p: F.struct(p.alias("period"), F.col("left_over").alias("peak"), p.alias("peak_at")))
    return linked.select(F.inline(F.concat(F.array(own), F.coalesce(between, F.array())))).where("peak > 0")


def peak_concurrent_calls(spark: SparkSession, base: str) -> DataFrame:
    """The highest number of calls in progress at the same moment of every hour, and when it was first reached."""
    calls = read_table(spark, base, "call_records").where(F.col("call_time").rlike(r"^[0-9]{14}\z") & (F.col("duration") > 0))
    start = F.unix_seconds(F.try_to_timestamp("call_time", F.lit("yyyyMMddHHmmss")))
    spans = calls.select(start.alias("start"), "duration").where("start IS NOT NULL").select("start", (F.col("start") + F.col("duration")).alias("end"))
    return peak_loads(spans).select(F.timestamp_seconds("period").alias("hour"), "peak", F.timestamp_seconds("peak_at").alias("peak_at"))
