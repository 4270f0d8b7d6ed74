"""A table of the smallest value seen for every key, kept in sorted runs that are merged level by level.

Each addition is a step and writes one run with the keys that it changes. As soon as ``fanout`` runs of one
level lie side by side, they are merged into one run of the next. A row is therefore rewritten once per level, of
which there are log(steps), and not with every step. The runs' names say which steps they hold, so the newest
state follows from the finished folders alone: a run that was cut short is left out and written again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.streaming.sources import finished_folders


class LeveledMinimum:
    """``schema`` names the key and the value column, in this order. One writer at a time."""

    def __init__(self, spark: SparkSession, root: str, schema: str, fanout: int = 4):
        if fanout < 2:
            raise ValueError("at least two runs are merged at a time")
        self.spark, self.root, self.schema, self.fanout = spark, root.rstrip("/"), schema, fanout
        self.key, self.value = spark.createDataFrame([], schema).columns

    def runs(self) -> dict[tuple[int, int], str]:
        """The runs that make up the table, by their first and last step. Runs that went into a longer one
        are left out; their folders stay until someone removes them."""
        found = {}
        for name in sorted(finished_folders(self.spark, self.root)):
            first, last, _ = name.split("-")
            found.setdefault((int(first), int(last)), f"{self.root}/{name}")
        live, end = {}, -1
        for first, last in sorted(found, key=lambda steps: (steps[0], -steps[1])):
            if last > end:
                live[first, last] = found[first, last]
                end = last
        return live

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        """Sorted by key, so that a reader of some keys skips most files and row groups."""
        smallest = rows.groupBy(self.key).agg(F.min(self.value).alias(self.value))
        smallest.orderBy(self.key).write.parquet(f"{self.root}/{first:09d}-{last:09d}-{uuid.uuid4().hex[:8]}")

    def table(self) -> DataFrame:
        """Every key with its smallest value."""
        return self._read(list(self.runs().values())).groupBy(self.key).agg(F.min(self.value).alias(self.value))

    def lookup(self, keys: list) -> DataFrame:
        """The rows of some keys; the keys reach the scan as a filter."""
        return self.table().where(F.col(self.key).isin(keys))

    def unknown(self, rows: DataFrame) -> DataFrame:
        """The keys in ``rows`` that are new, or known with a larger value only.

        The stored runs are reduced to the keys at hand first. With few of these, Spark sends them to the runs,
        which then need no shuffle."""
        new = rows.groupBy(self.key).agg(F.min(self.value).alias(self.value))
        at_hand = new.select(F.col(self.key).alias("_key"), F.col(self.value).alias("_value"))
        stored = self._read(list(self.runs().values()))
        known = stored.join(at_hand, (F.col(self.key) == F.col("_key")) & (F.col(self.value) <= F.col("_value")), "left_semi")
        return new.join(known.select(self.key), self.key, "left_anti")

    def add(self, rows: DataFrame) -> None:
        """Adds (key, value) rows as the next step; rows without a key or value take no part. Adding the
        same rows again changes nothing."""
        step = max((last for _, last in self.runs()), default=-1) + 1
        self._write(self.unknown(rows.select(self.key, self.value).dropna()), step, step)
        self._merge_full_levels()

    def _merge_full_levels(self) -> None:
        """Also makes up for merges that an earlier run of the job didn't finish."""
        size = self.fanout
        live = self.runs()
        while live and size <= max(last for _, last in live) + 1:
            for start in range(0, max(last for _, last in live) + 2 - size, size):
                inside = [steps for steps in live if start <= steps[0] and steps[1] < start + size]
                if len(inside) > 1:
                    self._write(self._read([live[steps] for steps in inside]), start, start + size - 1)
            size *= self.fanout
            live = self.runs()
