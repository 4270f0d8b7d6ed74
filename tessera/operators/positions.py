"""Global row positions without gathering all rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.session import shared_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number within a partition in its low 33 bits


def with_position(df: DataFrame, order: list[Column], pos_col: str = "pos") -> DataFrame:
    """Adds the 0-based position of each row in ``order`` (which must be a total order, so
    that recomputed partitions come out identical).

    Rows are range partitioned on the order and sorted within their partition; the id
    Spark assigns then holds the partition number and the row's rank inside it. Adding the
    row counts of the partitions before it gives the global position; only those counts
    (one row per partition) pass through a single task, and no further shuffle is needed.
    The numbered rows are checkpointed to the shared checkpoint folder, so the input is
    read and sorted once and the ids cannot change if a task is recomputed."""
    shared_dir(df.sparkSession)  # makes sure a checkpoint folder is set
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = (ranged.withColumn("_id", F.monotonically_increasing_id())
              .withColumn("_pid", F.shiftright("_id", _ROW_BITS))
              .withColumn("_rn", F.col("_id").bitwiseAND((1 << _ROW_BITS) - 1))
              .checkpoint(eager=True))
    counts = tagged.groupBy("_pid").agg((F.max("_rn") + 1).alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(pos_col, (F.col("_off") + F.col("_rn")).cast("bigint"))
            .drop("_id", "_pid", "_rn", "_off"))
