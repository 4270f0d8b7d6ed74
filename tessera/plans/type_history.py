"""Readings with the aggregate type that their equipment had at the time, while types change.

Readings and type changes are two streams. Neither waits for the other: a reading gets its type from the
changes known so far, and a change that comes later corrects the stored readings that it applies to. So the
result is that of a join over all data, whatever the order of arrival, and no reading is dropped as late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators.broadcast import bounded_broadcast
from tessera.session import run_dir
from tessera.sources.topics import RECORD_KEYS, with_reading_fields
from tessera.streaming.offsets import ConsumedOffsets, deduplicated_batches
from tessera.streaming.sinks import read_deltas, run_until_done, write_batch
from tessera.streaming.sources import path_exists, table_stream

CHANGES = "equipment_id string, since timestamp, op string"
TYPED = "topic string, partition int, offset bigint, equipment_id string, v double, ts timestamp, op string, known bigint"


def types_in_force(changes: DataFrame) -> DataFrame:
    """(equipment_id, since, until, op) from the changes; the last type has no end. Of changes at the same
    instant the greatest text counts."""
    single = changes.groupBy("equipment_id", "since").agg(F.max("op").alias("op"))
    following = F.lead("since").over(Window.partitionBy("equipment_id").orderBy("since"))  # an equipment's few changes
    return single.withColumn("until", following)


def with_type(readings: DataFrame, types: DataFrame) -> DataFrame:
    """Adds ``op``, the type at the reading's ``ts``, null without one."""
    t = bounded_broadcast(types.withColumnsRenamed({"equipment_id": "_equipment", "op": "_op"}))
    at: Column = (readings["equipment_id"] == t["_equipment"]) & (readings["ts"] >= t["since"]) & (
        t["until"].isNull() | (readings["ts"] < t["until"]))
    return readings.join(t, at, "left").select(*readings.columns, F.col("_op").alias("op"))


def type_readings(spark: SparkSession, messages: str, changes: str, target: str | None = None, max_files: int | None = None) -> DataFrame:
    """(topic, partition, offset, equipment_id, v, op) of every good record of the table ``messages``, typed by
    the table ``changes`` (equipment_id, since, op).

    Takes in what is new in both and can be run again with the same ``target``, also after a stop. Changes are
    taken in first, and each result row carries the last batch of changes it knows: the newest one counts."""
    target = target or run_dir(spark, "type_readings")
    consumed = ConsumedOffsets(spark, f"{target}/offsets")

    def known_changes() -> DataFrame:
        if not path_exists(spark, f"{target}/changes"):
            return spark.createDataFrame([], f"{CHANGES}, batch_id bigint")
        return read_deltas(spark, f"{target}/changes", CHANGES)

    def typed() -> DataFrame:
        stored = [read_deltas(spark, f"{target}/{part}", TYPED).drop("batch_id") for part in ("typed", "corrected") if path_exists(spark, f"{target}/{part}")]
        return stored[0].union(stored[1]) if len(stored) == 2 else stored[0] if stored else spark.createDataFrame([], TYPED)

    def change(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("equipment_id", "since", "op"), f"{target}/changes", batch_id)
        if not path_exists(spark, f"{target}/typed"):
            return
        new = known_changes().where(F.col("batch_id") == batch_id).groupBy("equipment_id").agg(F.min("since").alias("_since"))
        late = (read_deltas(spark, f"{target}/typed", TYPED).join(new, "equipment_id").where(F.col("ts") >= F.col("_since"))
                .select(*RECORD_KEYS, "equipment_id", "v", "ts"))
        write_batch(with_type(late, types_in_force(known_changes())).withColumn("known", F.lit(batch_id).cast("bigint")), f"{target}/corrected", batch_id)

    def read(fresh: DataFrame, batch_id: int) -> None:
        good = with_reading_fields(fresh).where("good").select(*RECORD_KEYS, "equipment_id", "v", F.col("timestamp").alias("ts"))
        known = known_changes()
        last = known.agg(F.max("batch_id")).first()[0]
        write_batch(with_type(good, types_in_force(known)).withColumn("known", F.lit(-1 if last is None else last).cast("bigint")), f"{target}/typed", batch_id)

    run_until_done(table_stream(spark, changes, max_files).writeStream.foreachBatch(change), f"{target}/checkpoint_changes")
    records = table_stream(spark, messages, max_files).select(*RECORD_KEYS, "value", "timestamp")
    run_until_done(records.writeStream.foreachBatch(deduplicated_batches(consumed, read)), f"{target}/checkpoint")
    newest = typed().groupBy(*RECORD_KEYS).agg(F.max_by(F.struct("equipment_id", "v", "op"), "known").alias("r"))
    return newest.select(*RECORD_KEYS, "r.equipment_id", "r.v", "r.op")
