"""Session construction and the shared folder that jobs write their tables to."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for all time arithmetic, adaptive execution so that
# shuffle partitions are coalesced and skewed join partitions split at run time.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

_LOCAL_ROOTS: dict[int, str] = {}
_SHIPPED: set[str] = set()  # applications whose Python workers have been sent this package


def build_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  app_name: str = "tessera", extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume. On a cluster pass the master and a
    shuffle partition count sized to the data (about 128-256 MB per partition)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(BASE_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ship_package(spark: SparkSession) -> None:
    """Sends this package's modules to the Python workers, once per application, so that
    functions applied inside tasks import wherever the session was started."""
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="tessera-"), "tessera.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(root)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def shared_dir(spark: SparkSession) -> str:
    """The folder that all executors see, where jobs keep tables, checkpoints and models.

    It is the session's ``spark.checkpoint.dir``. Only when the session names none (tests,
    a laptop) a private folder is created and registered as the checkpoint folder.
    """
    ship_package(spark)
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors see")
    key = id(spark.sparkContext)
    if key not in _LOCAL_ROOTS:
        root = tempfile.mkdtemp(prefix="tessera-")
        spark.sparkContext.setCheckpointDir(root)
        _LOCAL_ROOTS[key] = root
    return _LOCAL_ROOTS[key]


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/tessera/{job}/{uuid.uuid4().hex[:12]}"


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base`` (a Parquet file or folder ``name.parquet``)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def ensure_utc(spark: SparkSession) -> None:
    """Days, minutes and parsed times are defined in UTC; the session time zone decides how
    Spark formats and parses them, so jobs pin it."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, base: str, name: str):
    ensure_utc(spark)
    ship_package(spark)
    return spark.read.parquet(table_path(base, name))


def spread(df):
    """``df`` over at least the default parallelism, for CPU-heavy per-row work (such as
    tokenizing long texts) on inputs whose file splits give fewer partitions than cores.
    Large tables already have many splits and are returned unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
