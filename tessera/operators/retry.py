"""Steps that may fail for now: failed records wait in a stored queue for a later run and become dead letters in the end."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessera.streaming.sources import last_version


class RetryQueue:
    """Runs a step on new records together with those that failed in the run before.

    Run n is the folder ``v=<n>``, complete once it has its ``_SUCCESS``; it holds every record that the run
    tried under its status: ``ok``, ``waiting`` for the next run, or ``dead`` after ``tries`` attempts. An
    interrupted run is done again from what the complete ones left, so no attempt counts twice."""

    def __init__(self, spark: SparkSession, folder: str, tries: int = 4):
        self.spark, self.folder, self.tries = spark, folder, tries

    @property
    def next_run(self) -> int:
        last = last_version(self.spark, self.folder)
        return 0 if last is None else last + 1

    def run(self, step: Callable[[DataFrame], DataFrame], fresh: DataFrame) -> None:
        """The next run. ``step`` returns its rows with a boolean ``ok`` and the columns of its result."""
        number, due = self.next_run, fresh.withColumn("attempts", F.lit(0))
        if number:
            # the schema is given, since a run may have had nothing to do
            before = self.spark.read.schema(StructType([*due.schema, StructField("status", StringType())])).parquet(f"{self.folder}/v={number - 1}")
            due = due.union(before.where("status = 'waiting'").select(*due.columns))
        tried = step(due).withColumn("attempts", F.col("attempts") + 1)
        status = F.when(F.col("ok"), "ok").when(F.col("attempts") >= self.tries, "dead").otherwise("waiting")
        tried.withColumn("status", status).drop("ok").write.mode("overwrite").partitionBy("status").parquet(f"{self.folder}/v={number}")

    def outcomes(self, schema: str) -> DataFrame:
        """The records that are done, ``status`` being ok or dead, with the run ``v`` of their last attempt."""
        runs = self.spark.read.schema(f"{schema}, attempts int, v int, status string").option("basePath", self.folder)
        return runs.parquet(*[f"{self.folder}/v={n}" for n in range(self.next_run)]).where("status <> 'waiting'")
