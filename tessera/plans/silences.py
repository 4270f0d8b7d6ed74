"""Equipment that stops sending: silences between readings, followed on the stream.

A silence is longer than a limit, so two readings within one limit-wide stretch of time never have one
between them. Per equipment and stretch the first and the last time are all that must be kept. These
merge by minimum and maximum: late, repeated and reordered readings end in the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.plans.devices import READINGS_CTE
from tessera.session import run_dir, table_path
from tessera.sources.topics import with_reading_fields
from tessera.streaming.sinks import run_until_done, write_batch
from tessera.streaming.sources import last_version, table_stream

SPANS = "equipment_id string, stretch bigint, first bigint, last bigint"
ALERTS = "equipment_id string, last_seen timestamp, resumed_at timestamp"


def silences(spans: DataFrame, limit: int) -> DataFrame:
    """The gaps of more than ``limit`` microseconds in ``spans``, the one that is still open included: it
    is measured up to the latest reading of any equipment."""
    following = F.lead("first").over(Window.partitionBy("equipment_id").orderBy("stretch"))  # a row per stretch of time at most
    latest = spans.agg(F.max("last")).first()[0]
    gaps = spans.select("equipment_id", "last", following.alias("next"))
    return gaps.where(F.coalesce("next", F.lit(latest)) - F.col("last") > limit).select(
        "equipment_id", F.timestamp_micros("last").alias("last_seen"), F.timestamp_micros("next").alias("resumed_at"))


EQUIPMENT_SILENCE_ALERTS_SQL = READINGS_CTE + """
SELECT equipment_id, ts AS last_seen, next AS resumed_at FROM (
  SELECT equipment_id, ts, lead(ts) OVER (PARTITION BY equipment_id ORDER BY ts) AS next, max(ts) OVER () AS latest FROM g)
WHERE coalesce(next, latest) > ts + INTERVAL 24 HOUR
"""


def equipment_silence_alerts(spark: SparkSession, base: str, limit_hours: float = 24, max_files: int | None = None,
                             target: str | None = None) -> DataFrame:
    """Every time that a piece of equipment sent no good reading for more than ``limit_hours``, with the last
    reading before it and the first after it (null while it lasts).

    The topic is read as a stream. Each micro-batch stores the merged state as version ``spans/v=<batch>`` and
    what it changes as ``alerts/batch_id=<batch>``: a silence is raised as soon as any equipment's readings show
    that the limit has passed, and written again when it ends. A replayed batch writes the same folders."""
    target = target or run_dir(spark, "equipment_silence_alerts")
    limit = int(limit_hours * 3_600_000_000)
    records = table_stream(spark, table_path(base, "device_messages"), max_files).select("value", "timestamp")

    def version(batch_id: int) -> DataFrame:
        if batch_id < 0:
            return spark.createDataFrame([], SPANS)
        return spark.read.schema(SPANS).parquet(f"{target}/spans/v={batch_id}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        at = F.unix_micros("timestamp")
        own = (with_reading_fields(batch).where("good")
               .select("equipment_id", F.floor(at / limit).alias("stretch"), at.alias("first"), at.alias("last")))
        merged = version(batch_id - 1).union(own).groupBy("equipment_id", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        merged.write.mode("overwrite").parquet(f"{target}/spans/v={batch_id}")
        changed = silences(version(batch_id), limit).exceptAll(silences(version(batch_id - 1), limit))
        write_batch(changed, f"{target}/alerts", batch_id)

    run_until_done(records.writeStream.foreachBatch(handle), f"{target}/checkpoint")
    last = last_version(spark, f"{target}/spans")
    return silences(version(-1 if last is None else last), limit)
