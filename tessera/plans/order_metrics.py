"""Order statistics that go on from stored offsets: each run reads every topic partition from
where the last one stopped and adds what is new.

Run N stores ``metrics/v=N``, the totals so far, and only then ``offsets/v=N``, the next offset
of each partition. A run that stops in between has moved no offset, so the next one writes the
same version again and nothing counts twice.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ranges import with_ip_label
from tessera.session import read_table, run_dir
from tessera.sources.topics import distinct_records, with_order_fields
from tessera.streaming.sources import last_version

MONEY = "decimal(38,2)"
PART = ["topic", "partition"]


def next_offsets(spark: SparkSession, target: str) -> DataFrame | None:
    """(topic, partition, until_offset) as the last finished run left it, None before the first."""
    version = last_version(spark, f"{target}/offsets")
    return None if version is None else spark.read.parquet(f"{target}/offsets/v={version}")


def unread(records: DataFrame, offsets: DataFrame | None) -> DataFrame:
    """Records at or after the next offset of their partition; a partition without one is new."""
    if offsets is None:
        return records
    start = F.broadcast(offsets.withColumnRenamed("until_offset", "_start"))  # a row per topic partition
    return records.join(start, PART, "left").where(F.col("offset") >= F.coalesce("_start", "offset")).drop("_start")


def add_order_metrics(spark: SparkSession, records: DataFrame, rules: DataFrame, target: str) -> DataFrame:
    """Adds the records not read before to the totals under ``target`` and returns these:
    (metric, name, revenue, orders, added), where ``added`` are the orders of this run."""
    version = last_version(spark, f"{target}/offsets")
    offsets = next_offsets(spark, target)
    new = unread(records.select(*PART, "offset", "value", "timestamp"), offsets)

    # where this run ends is fixed first, since more records may arrive while it works
    new.groupBy(*PART).agg((F.max("offset") + 1).alias("until_offset")).write.mode("overwrite").parquet(f"{target}/plan")
    plan = spark.read.parquet(f"{target}/plan")
    batch = new.join(F.broadcast(plan), PART).where(F.col("offset") < F.col("until_offset")).drop("until_offset")

    orders = with_ip_label(spark, with_order_fields(distinct_records(batch)).where("is_order").select("ip", "category", "amount"), rules)
    named = F.explode(F.create_map(F.lit("total"), F.lit("all"), F.lit("category"), F.col("category"), F.lit("province"), F.col("province")))
    totals = (orders.select(named.alias("metric", "name"), "amount").groupBy("metric", "name")
              .agg(F.sum("amount").cast(MONEY).alias("revenue"), F.count(F.lit(1)).alias("orders")).withColumn("added", F.col("orders")))
    if version is not None:
        totals = totals.unionByName(spark.read.parquet(f"{target}/metrics/v={version}").withColumn("added", F.lit(0).cast("bigint")))
    now = 0 if version is None else version + 1
    (totals.groupBy("metric", "name").agg(F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("orders").alias("orders"), F.sum("added").alias("added"))
     .write.mode("overwrite").parquet(f"{target}/metrics/v={now}"))
    (plan if offsets is None else plan.unionByName(offsets)).groupBy(*PART).agg(
        F.max("until_offset").alias("until_offset")).write.mode("overwrite").parquet(f"{target}/offsets/v={now}")
    return spark.read.parquet(f"{target}/metrics/v={now}")


ORDER_OFFSET_LEDGER_SQL = """
SELECT 'order_revenue' AS group_id, topic, "partition", max("offset") + 1 AS until_offset
FROM order_records GROUP BY topic, "partition"
"""


def order_offset_ledger(spark: SparkSession, base: str, group_id: str = "order_revenue", target: str | None = None) -> DataFrame:
    """The next offset to read of each partition, once all order records are in the totals of
    consumer group ``group_id``. Run again with the same ``target``, it starts from there."""
    folder = f"{target or run_dir(spark, 'order_offset_ledger')}/{group_id}"
    add_order_metrics(spark, read_table(spark, base, "order_records"), read_table(spark, base, "ip_rules"), folder)
    return next_offsets(spark, folder).select(F.lit(group_id).alias("group_id"), *PART, "until_offset")


def starting_offsets_json(offsets: DataFrame) -> str:
    """Next offsets, a row per topic partition, as the ``startingOffsets`` option of the Kafka source."""
    out: dict[str, dict[str, int]] = {}
    for r in offsets.collect():
        out.setdefault(r["topic"], {})[str(r["partition"])] = r["until_offset"]
    return json.dumps(out)
