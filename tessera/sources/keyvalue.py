"""Key/value files: Hadoop sequence files and key-sorted, indexed map files.

Both go through the RDD API, the only route Spark offers to these formats; each partition
writes its own file in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MAP_FILE_FORMAT = "org.apache.hadoop.mapreduce.lib.output.MapFileOutputFormat"


_KEY_OFFSET = "9223372036854775808"  # 2^63: lifts every 64-bit number to one that isn't negative


def _key_text(df: DataFrame, key: str) -> Column:
    """Whole-number keys as 20 digits whose text order is the numeric order, so that all keys of
    a file have one type whatever their size; other keys as they are."""
    if df.schema[key].dataType.typeName() not in ("byte", "short", "integer", "long"):
        return F.col(key)
    return F.lpad((F.col(key).cast("decimal(20,0)") + F.lit(_KEY_OFFSET).cast("decimal(20,0)")).cast("string"), 20, "0").alias(key)


def whole_number_key(key: Column) -> Column:
    """The number that a key written from a whole-number column stands for."""
    return (key.cast("decimal(20,0)") - F.lit(_KEY_OFFSET).cast("decimal(20,0)")).cast("bigint")


def write_sequence_file(df: DataFrame, key: str, value: str, path: str, codec: str | None = None) -> None:
    pairs = df.select(_key_text(df, key), value).rdd.map(lambda r: (r[0], r[1]))
    pairs.saveAsSequenceFile(path, compressionCodecClass=codec)


def read_sequence_file(spark: SparkSession, path: str, key: str = "key", value: str = "value") -> DataFrame:
    """(key, value) pairs; see ``whole_number_key`` for keys written from numbers."""
    return spark.sparkContext.sequenceFile(path).toDF(f"{key} string, {value} string")


def write_map_file(df: DataFrame, key: str, value: str, path: str, partitions: int | None = None) -> None:
    """Writes (key, value) pairs as map files: range partitioned on the key, sorted within
    each partition, so each file is key-sorted and the files cover ascending key ranges. Keys
    and values are ``Text``."""
    pairs = df.select(_key_text(df, key), value)
    ranged = pairs.repartitionByRange(partitions, key) if partitions else pairs.repartitionByRange(key)
    ranged.sortWithinPartitions(key).rdd.map(lambda r: (r[0], r[1])).saveAsNewAPIHadoopFile(
        path, _MAP_FILE_FORMAT, keyClass="org.apache.hadoop.io.Text", valueClass="org.apache.hadoop.io.Text")


def read_map_file(spark: SparkSession, path: str, key: str = "key", value: str = "value") -> DataFrame:
    """All pairs of a map-file folder (the ``data`` file of every part), read in parallel."""
    return spark.sparkContext.sequenceFile(f"{path}/part-*/data").toDF(f"{key} string, {value} string")
