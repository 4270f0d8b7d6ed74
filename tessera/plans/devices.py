"""Jobs over the ``iot`` topic: each record value should be a JSON object of strings
``{"v", "orgId", "devId", "equipmentId", "t"}`` (see ``tessera.sources.topics``)."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.broadcast import bounded_broadcast
from tessera.operators.layout import total_order
from tessera.session import read_table, run_dir, table_path
from tessera.sources.topics import (distinct_records, good_readings, value_text, with_json_fields, with_reading_fields)
from tessera.streaming.offsets import ConsumedOffsets, deduplicated_batches
from tessera.streaming.sinks import latest_per_key, read_deltas, run_until_done, write_batch
from tessera.streaming.sources import OLDEST_FILE, table_stream

# Good readings in DuckDB, shared by the DuckDB statements below that check these jobs.
READINGS_CTE = r"""
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
                  decode(value) AS s, "timestamp" AS ts FROM device_messages),
j AS (SELECT *, CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS js FROM r),
x AS (SELECT topic, "partition", "offset", ts, json_extract_string(js, '$.v') AS v_s,
             json_extract_string(js, '$.orgId') AS org_id, json_extract_string(js, '$.devId') AS dev_id,
             json_extract_string(js, '$.equipmentId') AS equipment_id, json_extract_string(js, '$.t') AS t FROM j),
g AS (SELECT topic, "partition", "offset", CAST(v_s AS DOUBLE) AS v, org_id, dev_id, equipment_id, t, ts FROM x
      WHERE v_s IS NOT NULL AND org_id IS NOT NULL AND org_id <> '' AND dev_id IS NOT NULL
        AND equipment_id IS NOT NULL AND t IS NOT NULL AND regexp_full_match(v_s, '[+-]?[0-9]+(\.[0-9]+)?'))
"""


def readings(spark: SparkSession, base: str) -> DataFrame:
    return good_readings(read_table(spark, base, "device_messages"))


DEVICE_MESSAGE_PARSE_SQL = READINGS_CTE + "SELECT * FROM g"


def device_message_parse(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Typed readings of the good records; records that are not good are written with their
    raw value to a quarantine table."""
    recs = distinct_records(read_table(spark, base, "device_messages"))
    parsed = with_reading_fields(recs)
    target = target or run_dir(spark, "device_message_parse")
    (parsed.where(~F.col("good")).select("topic", "partition", "offset", "key", "value", "timestamp")
     .write.mode("overwrite").parquet(f"{target}/quarantine"))
    return parsed.where("good").select("topic", "partition", "offset", "v", "org_id", "dev_id", "equipment_id", "t",
                                       F.col("timestamp").alias("ts"))


DEVICE_MESSAGE_ENRICH_SQL = READINGS_CTE + """
SELECT g.topic, g."partition", g."offset", g.equipment_id, g.v, e.op FROM g LEFT JOIN equipment_ops e
  ON g.equipment_id = e.equipment_id
"""


def with_equipment_op(spark: SparkSession, df: DataFrame, ops: DataFrame) -> DataFrame:
    """Adds the aggregate type ``op`` of each row's equipment (exact id match, op as
    stored). The equipment table is a fixed dimension, broadcast behind a size check."""
    dim = bounded_broadcast(ops.select(F.col("equipment_id").alias("_eq"), "op"))
    return df.join(dim, df["equipment_id"] == dim["_eq"], "left").drop("_eq")


def device_message_enrich(spark: SparkSession, base: str) -> DataFrame:
    g = readings(spark, base)
    return with_equipment_op(spark, g, read_table(spark, base, "equipment_ops")).select(
        "topic", "partition", "offset", "equipment_id", "v", "op")


def _snake(name: str) -> str:
    return re.sub(r"(?<!^)([A-Z])", r"_\1", name).lower()


MESSAGE_JSON_FIELDS_SQL = r"""
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", decode(value) AS s
           FROM device_messages),
j AS (SELECT *, CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS js FROM r)
SELECT topic, "partition", "offset", json_extract_string(js, '$.orgId') AS org_id,
       json_extract_string(js, '$.devId') AS dev_id, json_extract_string(js, '$.equipmentId') AS equipment_id,
       json_extract_string(js, '$.v') AS v, json_extract_string(js, '$.t') AS t FROM j
"""


def register_json_field_function(spark: SparkSession, name: str = "json_field") -> str:
    """Registers the SQL function ``name(json, field)``: a top-level field as text."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(js STRING, field STRING) RETURNS STRING "
              "RETURN get_json_object(js, concat('$.', field))")
    return name


def message_json_fields(spark: SparkSession, base: str, names: list[str] | None = None) -> DataFrame:
    """Named top-level fields of every distinct record as text (a string unquoted, a number
    as its JSON text), NULL when the value is not a JSON object or lacks the field. The
    extraction is also registered for SQL as ``json_field``."""
    names = names or ["orgId", "devId", "equipmentId", "v", "t"]
    register_json_field_function(spark)
    recs = distinct_records(read_table(spark, base, "device_messages"))
    parsed = with_json_fields(recs.select("topic", "partition", "offset", "value"), value_text(), names)
    return parsed.select("topic", "partition", "offset", *[F.col(f"`{n}`").alias(_snake(n)) for n in names])


MAX_READING_PER_EQUIPMENT_SQL = READINGS_CTE + "SELECT equipment_id, max(v) AS v_max, count(*) AS n FROM g GROUP BY 1"


def max_reading_per_equipment(spark: SparkSession, base: str) -> DataFrame:
    return readings(spark, base).groupBy("equipment_id").agg(F.max("v").alias("v_max"), F.count(F.lit(1)).alias("n"))


PEAK_READING_PER_EQUIPMENT_SQL = READINGS_CTE + """
SELECT equipment_id, v, org_id, dev_id, ts, "partition", "offset" FROM (
  SELECT *, row_number() OVER (PARTITION BY equipment_id ORDER BY v DESC, ts, "partition", "offset") AS rn FROM g)
WHERE rn = 1
"""


def peak_reading_per_equipment(spark: SparkSession, base: str) -> DataFrame:
    """The record with the highest reading per equipment, ties to the earliest record
    (timestamp, partition, offset). A min over a struct, so the hot equipment id is
    reduced map-side rather than sorted in one task."""
    g = good_readings(read_table(spark, base, "device_messages"), dedupe=False)  # repeats don't change it
    best = g.groupBy("equipment_id").agg(F.min(F.struct(
        (-F.col("v")).alias("nv"), "ts", "partition", "offset", "v", "org_id", "dev_id")).alias("b"))
    return best.select("equipment_id", "b.v", "b.org_id", "b.dev_id", "b.ts", "b.partition", "b.offset")


SUM_OF_EQUIPMENT_MAX_SQL = READINGS_CTE + """
SELECT sum(greatest(m, 0)) AS total, count(*) AS equipments FROM (SELECT max(v) AS m FROM g GROUP BY equipment_id)
"""


def sum_of_equipment_max(spark: SparkSession, base: str) -> DataFrame:
    # repeated records don't change a maximum
    readings_with_repeats = good_readings(read_table(spark, base, "device_messages"), dedupe=False)
    per = readings_with_repeats.groupBy("equipment_id").agg(F.greatest(F.max("v"), F.lit(0.0)).alias("m"))
    return per.agg(F.sum("m").alias("total"), F.count(F.lit(1)).alias("equipments"))


def readings_total_order(spark: SparkSession, base: str, n: int = 3, target: str | None = None) -> DataFrame:
    """Good readings written as ``n`` files ordered end to end: range partitioning on
    (v, equipment_id, partition, offset) from sampled split points, then a sort within each
    partition; file i holds the i-th range. Returns the rows read back with their file."""
    order = ["v", "equipment_id", "partition", "offset"]
    g = readings(spark, base).select(*order)
    target = target or run_dir(spark, "readings_total_order")
    total_order(g, order, n).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(F.col("file").cast("int"), *order)


# ---------------------------------------------------------------- streams

EQUIPMENT_TUMBLING_MINUTES_SQL = READINGS_CTE + """
SELECT time_bucket(INTERVAL 60 SECOND, ts) AS window_start, time_bucket(INTERVAL 60 SECOND, ts) + INTERVAL 60 SECOND AS window_end,
       equipment_id, count(*) AS n, avg(v) AS v_avg, max(v) AS v_max FROM g GROUP BY 1, 2, 3
"""


def equipment_tumbling_minutes(spark: SparkSession, base: str, max_files: int | None = None,
                               target: str | None = None) -> DataFrame:
    """Count, mean and maximum reading per equipment in 60-second tumbling windows of broker
    time, read as a stream. Redelivered records are dropped against the consumed offset
    intervals; each micro-batch stores its partial sums per window under its batch id, and
    the result re-aggregates them, so late records still count in their own window."""
    target = target or run_dir(spark, "equipment_tumbling_minutes")
    consumed = ConsumedOffsets(spark, f"{target}/offsets")
    records = table_stream(spark, table_path(base, "device_messages"), max_files).select(
        "topic", "partition", "offset", "value", "timestamp")

    def handle(fresh: DataFrame, batch_id: int) -> None:
        good = with_reading_fields(fresh).where("good")
        partial = (good.groupBy(F.window("timestamp", "60 seconds").alias("w"), "equipment_id")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("v").alias("s"), F.max("v").alias("m"))
                   .select(F.col("w.start").alias("window_start"), "equipment_id", "n", "s", "m"))
        write_batch(partial, f"{target}/deltas", batch_id)

    run_until_done(records.writeStream.foreachBatch(deduplicated_batches(consumed, handle)), f"{target}/checkpoint")
    d = read_deltas(spark, f"{target}/deltas", "window_start timestamp, equipment_id string, n long, s double, m double")
    agg = d.groupBy("window_start", "equipment_id").agg(F.sum("n").alias("n"), F.sum("s").alias("s"),
                                                         F.max("m").alias("v_max"))
    return agg.select("window_start", (F.col("window_start") + F.expr("INTERVAL 60 SECONDS")).alias("window_end"),
                      "equipment_id", "n", (F.col("s") / F.col("n")).alias("v_avg"), "v_max")


IOT_MINUTE_AVERAGES_SQL = READINGS_CTE + """
SELECT org_id || dev_id || g.equipment_id || strftime(ts, '%Y%m%d%H%M') AS row_key, org_id, dev_id, g.equipment_id,
       strftime(ts, '%Y%m%d%H%M') AS minute, avg(v) AS v, count(*) AS n
FROM g JOIN equipment_ops e ON g.equipment_id = e.equipment_id AND e.op = 'AVG' GROUP BY 1, 2, 3, 4, 5
"""


def clean_readings_stream(spark: SparkSession, base: str, target: str, max_files: int | None = None) -> str:
    """Streams the device topic once: redelivered records are dropped against the consumed
    offset intervals, records that are not good go to ``target/quarantine`` with their raw
    value, and good readings are appended to ``target/readings`` under their batch id (a
    replayed batch replaces its own folder). Returns the readings folder."""
    consumed = ConsumedOffsets(spark, f"{target}/offsets")
    records = table_stream(spark, table_path(base, "device_messages"), max_files).select(
        "topic", "partition", "offset", "value", "timestamp")

    def handle(fresh: DataFrame, batch_id: int) -> None:
        parsed = with_reading_fields(fresh)
        write_batch(parsed.where(~F.col("good")).select("topic", "partition", "offset", "value", "timestamp"),
                    f"{target}/quarantine", batch_id)
        write_batch(parsed.where("good").select("topic", "partition", "offset", "v", "org_id", "dev_id",
                                                "equipment_id", "t", "timestamp"), f"{target}/readings", batch_id)

    run_until_done(records.writeStream.foreachBatch(deduplicated_batches(consumed, handle)),
                   f"{target}/checkpoint_clean")
    return f"{target}/readings"


READING_SCHEMA = ("topic string, partition int, offset long, v double, org_id string, dev_id string, "
                  "equipment_id string, t string, timestamp timestamp, batch_id long")


def iot_minute_averages(spark: SparkSession, base: str, max_files: int | None = None,
                        state_horizon: str | None = None, target: str | None = None) -> DataFrame:
    """Mean reading per (organisation, device, equipment, minute of broker time) for
    equipment typed exactly ``AVG``, read as a stream.

    A cleaning stream removes redelivered records and quarantines bad ones; a second,
    stateful stream over the clean readings keeps (sum, count) per minute key and, every
    micro-batch, writes the updated means as cells ``f:v`` (mean) and ``f:t`` (minute) under
    the row key orgId+devId+equipmentId+yyyyMMddHHmm, with the batch id as cell version and
    folder (replay-safe). ``state_horizon`` (e.g. ``"1 hour"``) lets the aggregate forget
    minutes that far behind the newest reading, bounding its state for time-ordered topics;
    by default nothing is forgotten."""
    target = target or run_dir(spark, "iot_minute_averages")
    readings_dir = clean_readings_stream(spark, base, target, max_files)
    readings = spark.readStream.schema(READING_SCHEMA).option("maxFileAge", OLDEST_FILE).option("basePath", readings_dir).parquet(readings_dir)
    if state_horizon:
        readings = readings.withWatermark("timestamp", state_horizon)
    ops = read_table(spark, base, "equipment_ops").where(F.col("op") == "AVG")
    enriched = with_equipment_op(spark, readings, ops).where(F.col("op").isNotNull())
    minute = F.date_format("timestamp", "yyyyMMddHHmm")
    keys = [F.col("org_id"), F.col("dev_id"), F.col("equipment_id"), minute.alias("minute")]
    if state_horizon:
        keys.append(F.window("timestamp", "1 minute").alias("_w"))
    agg = enriched.groupBy(*keys).agg(F.sum("v").alias("s"), F.count(F.lit(1)).alias("n"))
    results = f"{target}/results"

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.concat("org_id", "dev_id", "equipment_id", "minute").alias("row_key"),
                            "org_id", "dev_id", "equipment_id", "minute", (F.col("s") / F.col("n")).alias("v"), "n")
        write_batch(rows, results, batch_id)
        stored = spark.read.parquet(f"{results}/batch_id={batch_id}")
        cells = stored.select("row_key", F.lit("f").alias("family"), F.explode(F.array(
            F.struct(F.lit("v").alias("q"), F.col("v").cast("string").alias("val")),
            F.struct(F.lit("t").alias("q"), F.col("minute").alias("val")))).alias("c"))
        write_batch(cells.select("row_key", "family", F.col("c.q").alias("qualifier"),
                                 F.lit(batch_id).cast("long").alias("version"), F.col("c.val").alias("value")),
                    f"{target}/cells", batch_id)

    run_until_done(agg.writeStream.outputMode("update").foreachBatch(sink), f"{target}/checkpoint")
    return latest_per_key(spark, results, ["org_id", "dev_id", "equipment_id", "minute"],
                          "row_key string, org_id string, dev_id string, equipment_id string, minute string, "
                          "v double, n long").select("row_key", "org_id", "dev_id", "equipment_id", "minute", "v", "n")
