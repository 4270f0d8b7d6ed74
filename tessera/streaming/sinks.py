"""Batch-id-keyed sinks for ``foreachBatch`` and readers of their results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.streaming.sources import path_exists


def run_until_done(writer, checkpoint: str):
    """Starts a stream with the ``availableNow`` trigger (everything present now, in as
    many micro-batches as the source limits allow) and waits for it to finish."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def batch_folder(target: str, batch_id: int) -> str:
    return f"{target}/batch_id={batch_id}"


def write_batch(df: DataFrame, target: str, batch_id: int) -> None:
    """Writes one micro-batch's rows into its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(batch_folder(target, batch_id))


def keyed_upserts(target: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function for update- or complete-mode aggregates: each batch's changed
    rows are stored under its batch id."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, target, batch_id)
    return sink


def latest_per_key(spark: SparkSession, target: str, keys: list[str], schema: str) -> DataFrame:
    """The current value of every key written by ``keyed_upserts``: the row from the
    largest batch id holding that key."""
    batches = read_deltas(spark, target, schema)
    values = [c for c in batches.columns if c not in keys and c != "batch_id"]
    latest = batches.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def batch_deltas(target: str, summarize: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """foreachBatch function that stores ``summarize(batch)``, a partial aggregate of the
    batch alone, under the batch id. The engine keeps no state; totals are the
    re-aggregation of all deltas, so late rows still count in their own windows."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(summarize(batch), target, batch_id)
    return sink


def read_deltas(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """All stored deltas with their batch id."""
    return spark.read.schema(f"{schema}, batch_id long").option("basePath", target).parquet(target)


class VersionedTotals:
    """A totals table that each micro-batch adds its aggregate to.

    Version ``v=N`` holds the totals after batch N and is computed from version N-1 plus
    the batch, so re-running batch N rewrites the same version: additions are idempotent
    by batch id. ``after_store`` runs once the version is written (for example to record
    consumed offsets), so offsets never move ahead of stored results.
    """

    def __init__(self, spark: SparkSession, target: str, keys: list[str], sums: list[str],
                 schema: str, after_store: Callable[[DataFrame, int], None] | None = None):
        self.spark, self.target, self.keys, self.sums = spark, target, keys, sums
        self.schema, self.after_store = schema, after_store

    def version(self, batch_id: int) -> str:
        return f"{self.target}/v={batch_id}"

    def __call__(self, delta: DataFrame, batch_id: int) -> None:
        merged = delta.select(*self.keys, *self.sums)
        if batch_id > 0:
            if not path_exists(self.spark, self.version(batch_id - 1)):
                raise FileNotFoundError(f"the totals before batch {batch_id} are missing: {self.version(batch_id - 1)}")
            prev = self.spark.read.schema(self.schema).parquet(self.version(batch_id - 1))
            merged = prev.unionByName(merged)
        agg = [F.sum(c).alias(c) for c in self.sums]
        totals = merged.groupBy(*self.keys).agg(*agg) if self.keys else merged.agg(*agg)
        totals.write.mode("overwrite").parquet(self.version(batch_id))
        if self.after_store is not None:
            self.after_store(delta, batch_id)

    def current(self) -> DataFrame:
        versions = self.spark.read.schema(f"{self.schema}, v long").option("basePath", self.target).parquet(self.target)
        last = versions.agg(F.max("v")).first()[0]
        return versions.where(F.col("v") == last).drop("v")


def topic_sink(stream: DataFrame, topic: str, checkpoint: str, servers: str | None = None, path: str | None = None):
    """Starts a stream writing (key, value) records to ``topic``: Kafka when ``servers`` is
    given, else a Parquet folder at ``path`` with the same columns (exactly once through the
    file sink's log). Returns the started query."""
    records = stream.select("key", "value")
    if servers:
        w = (records.writeStream.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic))
    else:
        w = records.withColumn("topic", F.lit(topic)).writeStream.format("parquet").option("path", path)
    return w.option("checkpointLocation", checkpoint).start()
