"""Consumed offsets of a topic kept as intervals, for exact de-duplication in micro-batches.

Topic offsets are dense per partition, so the set of offsets already consumed is a handful
of [lo, hi] intervals per (topic, partition): usually one. Inside ``foreachBatch`` the batch
is anti-joined with the intervals of the previous batch (dropping redelivered records), and
the intervals are then extended with the batch's offsets and stored as the version of this
batch. Replaying a batch recomputes the same version, so the step is idempotent by batch id,
exact however records are batched, and its state does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators.broadcast import bounded_broadcast
from tessera.operators.ranges import explode_ranges
from tessera.streaming.sources import path_exists

PART = ["topic", "partition"]
SCHEMA = "topic string, partition int, lo long, hi long"
# Offsets are matched against intervals within buckets of 2^BUCKET_BITS offsets, so a
# record meets only the intervals of its own bucket however fragmented they are.
BUCKET_BITS = 16


def merge_intervals(intervals: DataFrame) -> DataFrame:
    """Overlapping or adjacent [lo, hi] intervals of each (topic, partition) merged. The
    window runs per topic partition over its intervals only."""
    w = Window.partitionBy(*PART).orderBy("lo", "hi")
    reach = F.max("hi").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = intervals.withColumn("_new", F.when(reach.isNull() | (F.col("lo") > reach + 1), 1).otherwise(0))
    grouped = starts.withColumn("_g", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy(*PART, "_g").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).drop("_g")


def offset_islands(records: DataFrame, block_bits: int = 16) -> DataFrame:
    """Runs of consecutive offsets per (topic, partition) of distinct records, as
    intervals (offset minus its rank is constant along a run). Runs are found within blocks
    of 2^block_bits offsets, so a partition holding most of a batch is numbered by many
    tasks; runs cut at a block edge are joined again by ``merge_intervals``."""
    block = F.shiftright(F.col("offset"), block_bits)
    w = Window.partitionBy(*PART, "_block").orderBy("offset")
    ranked = (records.select(*PART, "offset").withColumn("_block", block)
              .withColumn("_island", F.col("offset") - F.row_number().over(w)))
    runs = ranked.groupBy(*PART, "_block", "_island").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    return merge_intervals(runs.drop("_block", "_island"))


class ConsumedOffsets:
    """Versioned offset intervals under ``root`` (``v=<batch id>``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _version(self, batch_id: int) -> str:
        return f"{self.root}/v={batch_id}"

    def before(self, batch_id: int) -> DataFrame | None:
        if batch_id == 0:
            return None
        if not path_exists(self.spark, self._version(batch_id - 1)):
            raise FileNotFoundError(f"the offsets consumed before batch {batch_id} are missing: {self._version(batch_id - 1)}")
        return self.spark.read.schema(SCHEMA).parquet(self._version(batch_id - 1))

    def unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Records of the batch not consumed by an earlier batch, one per offset."""
        distinct = batch.dropDuplicates(PART + ["offset"])
        seen = self.before(batch_id)
        if seen is None:
            return distinct
        # Only the parts of the stored intervals inside this batch's offset span per
        # partition matter; clipping keeps the exploded buckets proportional to the batch.
        span = distinct.groupBy(*PART).agg(F.min("offset").alias("_bmin"), F.max("offset").alias("_bmax"))
        clipped = (seen.join(span, PART)
                   .select(F.col("topic").alias("_t"), F.col("partition").alias("_p"),
                           F.greatest("lo", "_bmin").alias("lo"), F.least("hi", "_bmax").alias("hi"))
                   .where(F.col("lo") <= F.col("hi")))
        spans = explode_ranges(clipped, "lo", "hi", BUCKET_BITS)
        s = bounded_broadcast(spans)
        probe = distinct.withColumn("_ob", F.shiftright(F.col("offset"), BUCKET_BITS))
        cond = ((probe["topic"] == s["_t"]) & (probe["partition"] == s["_p"]) & (probe["_ob"] == s["_bucket"])
                & (probe["offset"] >= s["lo"]) & (probe["offset"] <= s["hi"]))
        return probe.join(s, cond, "left_anti").drop("_ob")

    def commit(self, fresh: DataFrame, batch_id: int) -> None:
        """Stores the intervals after this batch: earlier ones plus the batch's offsets."""
        islands = offset_islands(fresh)
        seen = self.before(batch_id)
        merged = merge_intervals(islands if seen is None else seen.unionByName(islands))
        merged.select(*PART, "lo", "hi").write.mode("overwrite").parquet(self._version(batch_id))

    def current(self) -> DataFrame:
        versions = self.spark.read.schema(f"{SCHEMA}, v long").option("basePath", self.root).parquet(self.root)
        last = versions.agg(F.max("v")).first()[0]
        return versions.where(F.col("v") == last).drop("v")


def ledger_from_intervals(intervals: DataFrame, group_id: str) -> DataFrame:
    """(group_id, topic, partition, until_offset): the next offset to read per partition."""
    return intervals.groupBy(*PART).agg((F.max("hi") + 1).alias("until_offset")).select(
        F.lit(group_id).alias("group_id"), *PART, "until_offset")


def deduplicated_batches(consumed: ConsumedOffsets, handle) -> callable:
    """A foreachBatch function that hands ``handle(fresh, batch_id)`` only the records not
    consumed before, then records their offsets; results are stored before offsets move."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = consumed.unseen(batch, batch_id).persist()
        try:
            handle(fresh, batch_id)
            consumed.commit(fresh, batch_id)
        finally:
            fresh.unpersist()
    return per_batch
