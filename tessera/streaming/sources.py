"""Streams over Parquet tables, standing in for a topic or a growing folder of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import ensure_utc

# Files count however old they are. Spark's own limit passes over files that are a week older
# than the newest one seen, without a word.
OLDEST_FILE = "36500d"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def finished_folders(spark: SparkSession, root: str) -> list[str]:
    """The names of the completely written tables right under ``root``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p)]
    return [n for n in names if path_exists(spark, f"{root}/{n}/_SUCCESS")]


def last_version(spark: SparkSession, root: str) -> int | None:
    """The newest completely written folder ``v=<number>`` under ``root``, None without one."""
    return max((int(n[2:]) for n in finished_folders(spark, root) if n.startswith("v=")), default=None)


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """A stream of the rows of the table at ``path``: every file already there and every
    file that appears later. A table that is a single file is watched through its folder
    with a file-name filter."""
    ensure_utc(spark)
    schema = spark.read.format(fmt).load(path).schema
    reader = spark.readStream.schema(schema).format(fmt).option("maxFileAge", OLDEST_FILE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).load(parent)
    return reader.load(path)


def kafka_stream(spark: SparkSession, servers: str, topics: str, starting_offsets: str = "earliest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Records of Kafka ``topics`` (comma-separated) with the columns every topic job
    expects. ``starting_offsets`` is ``earliest``, ``latest`` or the JSON of per-partition
    offsets (see ``plans.orders.starting_offsets_json``). Needs the Kafka connector jar."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select("topic", "partition", "offset", "key", "value", "timestamp")


def text_stream(spark: SparkSession, path: str | None = None, host: str | None = None, port: int | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded text lines (``value``): from a socket when ``host`` is given, otherwise
    from files appearing under ``path``."""
    if host:
        return spark.readStream.format("socket").option("host", host).option("port", port).load()
    reader = spark.readStream.format("text").option("lineSep", "\n").option("maxFileAge", OLDEST_FILE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)
