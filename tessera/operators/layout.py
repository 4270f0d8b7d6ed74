"""Physical layouts of results: grouped and sorted partitions, folders per key, total order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def secondary_sort(df: DataFrame, key: str, order: list[tuple[str, bool]], first_only: bool = False) -> DataFrame:
    """All rows of a key in one partition, sorted by key then ``order`` (pairs of column
    name and ascending flag). With ``first_only`` only the first row per key, taken with a
    min over a struct of the sort values (negated for descending numeric columns) so that
    partial aggregation spares hot keys."""
    if not first_only:
        cols = [F.col(c).asc() if asc else F.col(c).desc() for c, asc in order]
        return df.repartition(key).sortWithinPartitions(key, *cols)
    sort_key = [(F.col(c) if asc else -F.col(c)).alias(f"_k{i}") for i, (c, asc) in enumerate(order)]
    firsts = df.groupBy(key).agg(F.min(F.struct(*sort_key, F.struct(*df.columns).alias("_row"))).alias("_m"))
    return firsts.select("_m._row.*")


def write_per_key(df: DataFrame, key: str, order: list[Column], path: str, fmt: str = "parquet") -> None:
    """One folder per ``key`` value, each holding that key's rows in ``order``."""
    (df.repartition(key).sortWithinPartitions(key, *order)
     .write.mode("overwrite").partitionBy(key).format(fmt).save(path))


def total_order(df: DataFrame, order: list[str], n: int, file_col: str = "file") -> DataFrame:
    """Rows range partitioned on ``order`` into ``n`` partitions from sampled split points
    and sorted within each; ``file_col`` is the partition (output file) number, so reading
    partitions 0..n-1 in turn gives one sorted sequence."""
    return df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn(file_col, F.spark_partition_id())
