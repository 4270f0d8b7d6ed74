"""A store of cell versions in a bucketed table, so that changes travel to the store and not the store to them.

Every state of the store is a folder of its own, cut into buckets by row key. Changes are shuffled into the same
buckets and merged there; the merged rows already lie where the next state's files need them. Each version carries the
number of the state that wrote it, so a later value replaces an earlier one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators.cells import CELL, COLUMNS, VERSIONED, version_limit
from tessera.streaming.sources import finished_folders


class BucketedCells:
    """The store under ``root``, which one writer changes at a time. ``buckets`` counts for a new store; an existing
    one keeps its own. A folder that a stopped job left half written is never read."""

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        newest = self._newest()
        self.buckets = int(newest.split("-")[1]) if newest else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _newest(self) -> str | None:
        return max(finished_folders(self.spark, self.root), default=None)  # names start with the number of the state

    def _next(self) -> int:
        newest = self._newest()
        return int(newest.split("-")[0]) + 1 if newest else 0

    def _bucketed(self, rows: DataFrame) -> DataFrame:
        return rows.select(*COLUMNS, F.lit(self._next()).cast("bigint").alias("state")).repartition(self.buckets, "row_key")

    def _publish(self, rows: DataFrame) -> None:
        name = f"{self._next():09d}-{self.buckets}-{uuid.uuid4().hex[:12]}"
        (rows.write.bucketBy(self.buckets, "row_key").sortBy("row_key").format("parquet")
         .option("path", f"{self.root}/{name}").saveAsTable(self._table(name)))

    @staticmethod
    def _table(name: str) -> str:
        return f"cells_{name.rsplit('-', 1)[1]}"

    def exists(self) -> bool:
        return self._newest() is not None

    def read(self) -> DataFrame:
        """The newest cells. Aggregations by row key or cell need no shuffle of them."""
        return self._stored().select(*COLUMNS)

    def _stored(self) -> DataFrame:
        name = self._newest()
        if name is None:
            raise FileNotFoundError(f"no store under {self.root}")
        # a session that didn't write the state itself doesn't know its table yet
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self._table(name)} (row_key STRING, family STRING, qualifier STRING, "
                       f"version BIGINT, value STRING, state BIGINT) USING parquet CLUSTERED BY (row_key) SORTED BY (row_key) "
                       f"INTO {self.buckets} BUCKETS LOCATION '{self.root}/{name}'")
        return self.spark.table(self._table(name))

    def load(self, cells: DataFrame) -> None:
        """Replaces what the store holds."""
        self._publish(self._bucketed(cells).dropDuplicates(VERSIONED))

    def merged(self, puts: DataFrame, max_versions: dict[str, int]) -> DataFrame:
        """The store with ``puts``: a put replaces the value of its version, the largest of several values wins, and
        each cell keeps its newest ``max_versions[family]``."""
        # a column added to the stored side here would hide from Spark that both sides have the same buckets
        both = self._stored().union(self._bucketed(puts))
        versions = both.groupBy(*VERSIONED).agg(F.max(F.struct("state", "value")).alias("_latest"))
        newest_first = Window.partitionBy(*CELL).orderBy(F.desc("version"))
        kept = versions.withColumn("_rn", F.row_number().over(newest_first)).where(F.col("_rn") <= version_limit(max_versions))
        return kept.select(*VERSIONED, "_latest.value", "_latest.state")

    def put(self, puts: DataFrame, max_versions: dict[str, int]) -> None:
        self._publish(self.merged(puts, max_versions))
