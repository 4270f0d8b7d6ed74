"""Web access log jobs: page views and unique visitors, daily active and new users, the
known-user history, teacher rankings and log validation.

The access log is a table of (ip, uid, access_time, url, day) partitioned by ``day``, the
load partition. A row belongs to the day it was filed under, even when its access_time says
otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators.layout import write_per_key
from tessera.session import read_table, run_dir
from tessera.sources.tables import read_back, write_partitioned
from tessera.streaming.sources import last_version

ACCESS_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def access_log(spark: SparkSession, base: str, days: list[str] | None = None) -> DataFrame:
    df = read_table(spark, base, "access_log")
    if days is not None:
        df = df.where(F.col("day").isin(list(days)))
    return df


# ---------------------------------------------------------------- page views, visitors

PV_UV_BY_DAY_URL_SQL = """
SELECT day, url, count(*) AS pv, count(DISTINCT ip) AS uv
FROM access_log GROUP BY day, url
"""


def pv_uv(log: DataFrame) -> DataFrame:
    """Page views and distinct visitor IPs per (day, url)."""
    return log.groupBy("day", "url").agg(F.count(F.lit(1)).alias("pv"), F.countDistinct("ip").alias("uv"))


def pv_uv_by_day_url(spark: SparkSession, base: str, days: list[str] | None = None,
                     target: str | None = None) -> DataFrame:
    """Daily PV/UV per URL, stored as a table partitioned by day; rerunning some days
    replaces just those partitions. Returns the stored rows of the computed days."""
    result = pv_uv(access_log(spark, base, days).select("day", "url", "ip"))
    target = target or run_dir(spark, "pv_uv_by_day_url")
    write_partitioned(result.select("url", "pv", "uv", "day"), target, ["day"], computed=days)
    out = read_back(spark, target, "url string, pv bigint, uv bigint, day string")
    if days is not None:
        out = out.where(F.col("day").isin(list(days)))
    return out.select("day", "url", "pv", "uv")


def pv_uv_approximate(spark: SparkSession, base: str, lg_config_k: int = 14) -> DataFrame:
    """Daily PV per URL (exact) with an estimate of distinct visitor IPs from a mergeable
    HyperLogLog sketch (Apache DataSketches, 2^lg_config_k buckets: about 0.8% relative
    standard error at the default, and exact-in-practice coupon lists for small groups).
    Each ip is prefixed before hashing because the sketch skips empty strings, which count
    as one visitor here. The estimate is capped at pv, which is exact."""
    log = access_log(spark, base).select("day", "url", "ip")
    agg = log.groupBy("day", "url").agg(
        F.count(F.lit(1)).alias("pv"),
        F.hll_sketch_agg(F.concat(F.lit("#"), F.col("ip")), lg_config_k).alias("_sketch"))
    est = F.hll_sketch_estimate("_sketch")
    return agg.select("day", "url", "pv", F.least(est, F.col("pv")).alias("uv"))


URL_DAY_SUMMARY_SQL = """
SELECT day, url, count(*) AS cnts, max(ip) AS max_ip FROM access_log
GROUP BY day, url HAVING count(*) > 2
"""


def url_day_summary(spark: SparkSession, base: str, after: str | None = None, min_count: int = 2) -> DataFrame:
    """Hit count and largest IP text per (day, url), for days after ``after`` and groups
    with more than ``min_count`` hits, most hits first."""
    log = access_log(spark, base)
    if after is not None:
        log = log.where(F.col("day") > after)
    agg = log.groupBy("day", "url").agg(F.count(F.lit(1)).alias("cnts"), F.max("ip").alias("max_ip"))
    return agg.where(F.col("cnts") > min_count).orderBy(F.desc("cnts"), "day", "url")


HITS_PER_IP_SKEWED_SQL = "SELECT ip, count(*) AS cnts FROM access_log GROUP BY ip"


def hits_per_ip_skewed(spark: SparkSession, base: str) -> DataFrame:
    """Hits per visitor IP over the whole log. Each task counts its own rows first, so the proxy
    IP, a tenth of the log, reaches the shuffle as one row per task."""
    return access_log(spark, base).groupBy("ip").agg(F.count(F.lit(1)).alias("cnts"))


# ---------------------------------------------------------------- validation

def access_log_cleaning(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Keeps rows with a non-empty ip, a uid and url, and an access_time written exactly
    ``yyyy-MM-dd HH:mm:ss`` that is a real time on the row's own partition day. Other rows
    go to a quarantine table with the reason; kept rows are written partitioned by day.
    Both come from one scan and one write."""
    log = access_log(spark, base)
    parsed = F.try_to_timestamp(F.col("access_time"), F.lit("yyyy-MM-dd HH:mm:ss"))
    well_formed = F.coalesce(F.col("access_time").rlike(ACCESS_TIME_PATTERN), F.lit(False))
    reason = (F.when(F.col("ip").isNull() | (F.col("ip") == ""), "missing ip")
              .when(F.col("uid").isNull(), "missing uid")
              .when(F.col("url").isNull(), "missing url")
              .when(~well_formed | parsed.isNull(), "bad access_time")
              .when(F.substring("access_time", 1, 10) != F.col("day"), "access_time not on partition day"))
    status = F.when(reason.isNull(), "kept").otherwise("rejected")
    classified = log.withColumn("reason", reason).withColumn("status", status)
    target = target or run_dir(spark, "access_log_cleaning")
    # One pass writes both outcomes: status=kept is the clean table partitioned by day,
    # status=rejected the quarantine with its reasons.
    write_partitioned(classified, target, ["status", "day"])
    return read_back(spark, f"{target}/status=kept",
                     "ip string, uid string, access_time string, url string, reason string, day string").drop("reason")


def quarantined_rows(spark: SparkSession, target: str) -> DataFrame:
    """The rejected rows written by ``access_log_cleaning`` into ``target``."""
    return read_back(spark, f"{target}/status=rejected",
                     "ip string, uid string, access_time string, url string, reason string, day string")


# ---------------------------------------------------------------- active and new users

def _first_hit_key() -> F.Column:
    """Order of a user's hits within a day: access_time, then url, then ip, as text with
    nulls last. Wrapped in a struct so that ``min`` picks the first hit with partial
    aggregation, which a skewed user id cannot overload."""
    def nl(c):
        return [F.col(c).isNull(), F.col(c)]
    return F.struct(*nl("access_time"), *nl("url"), *nl("ip"))


DAILY_ACTIVE_USERS_SQL = """
SELECT day, uid, ip, access_time AS first_access, url FROM (
  SELECT *, row_number() OVER (PARTITION BY day, uid
     ORDER BY access_time ASC NULLS LAST, url ASC NULLS LAST, ip ASC NULLS LAST) AS rn
  FROM access_log WHERE uid IS NOT NULL) WHERE rn = 1
"""


def first_hits(log: DataFrame, keys: list[str]) -> DataFrame:
    """For each ``keys`` group of rows with a uid, the first hit (see ``_first_hit_key``)."""
    rows = log.where(F.col("uid").isNotNull())
    picked = rows.groupBy(*keys).agg(
        F.min(F.struct(_first_hit_key().alias("k"), F.struct("day", "uid", "ip", "access_time", "url").alias("r"))).alias("m"))
    return picked.select(F.col("m.r.day").alias("day"), F.col("m.r.uid").alias("uid"), F.col("m.r.ip").alias("ip"),
                         F.col("m.r.access_time").alias("first_access"), F.col("m.r.url").alias("url"))


def daily_active(log: DataFrame) -> DataFrame:
    return first_hits(log, ["day", "uid"])


def daily_active_users(spark: SparkSession, base: str, days: list[str] | None = None,
                       target: str | None = None) -> DataFrame:
    """Each user's first hit of each day, written as day partitions of the active-user
    table; rerunning a day overwrites that day only."""
    active = daily_active(access_log(spark, base, days))
    target = target or run_dir(spark, "daily_active_users")
    write_partitioned(active.select("uid", "ip", "first_access", "url", "day"), target, ["day"], computed=days)
    out = read_back(spark, target, "uid string, ip string, first_access string, url string, day string")
    return out.select("day", "uid", "ip", "first_access", "url")


DAILY_NEW_USERS_SQL = """
WITH dau AS (
  SELECT day, uid, ip, access_time AS first_access, url FROM (
    SELECT *, row_number() OVER (PARTITION BY day, uid
       ORDER BY access_time ASC NULLS LAST, url ASC NULLS LAST, ip ASC NULLS LAST) AS rn
    FROM access_log WHERE uid IS NOT NULL) WHERE rn = 1)
SELECT d.* FROM dau d JOIN (SELECT uid, min(day) AS first_day FROM dau GROUP BY uid) f
  ON d.uid = f.uid AND d.day = f.first_day
"""


def new_users(log: DataFrame) -> DataFrame:
    """Users on the first day they appear, with that day's first hit: the earliest hit
    over (day, access_time, url, ip), one aggregation over all days at once."""
    rows = log.where(F.col("uid").isNotNull())
    picked = rows.groupBy("uid").agg(
        F.min(F.struct(F.col("day"), _first_hit_key().alias("k"),
                       F.struct("day", "uid", "ip", "access_time", "url").alias("r"))).alias("m"))
    return picked.select(F.col("m.r.day").alias("day"), F.col("m.r.uid").alias("uid"), F.col("m.r.ip").alias("ip"),
                         F.col("m.r.access_time").alias("first_access"), F.col("m.r.url").alias("url"))


def new_users_for_day(log: DataFrame, day: str, history: DataFrame | None) -> DataFrame:
    """The new users of one day: that day's active users without a history entry from an
    earlier day. ``history`` is (uid, first_day) or None before the first day."""
    active = daily_active(log.where(F.col("day") == day))
    if history is None:
        return active
    earlier = history.where(F.col("first_day") < day).select("uid")
    return active.join(earlier, "uid", "left_anti").select("day", "uid", "ip", "first_access", "url")


def merge_history(history: DataFrame | None, new: DataFrame) -> DataFrame:
    """History merged with new (uid, first_day) rows, keyed by uid, keeping the earliest
    day; applying the same rows again changes nothing."""
    add = new.select("uid", F.col("day").alias("first_day"))
    merged = add if history is None else history.select("uid", "first_day").unionByName(add)
    return merged.groupBy("uid").agg(F.min("first_day").alias("first_day"))


NEW_USERS_SCHEMA = "uid string, ip string, first_access string, url string, day string"


def known_users(spark: SparkSession, history: str) -> DataFrame | None:
    """The newest version of the history table, None before the first."""
    version = last_version(spark, history)
    return None if version is None else spark.read.parquet(f"{history}/v={version}")


def extend_history(spark: SparkSession, history: str, new: DataFrame) -> DataFrame:
    """Merges (uid, day) rows into the history as its next version; older ones stay readable."""
    version = last_version(spark, history)
    path = f"{history}/v={0 if version is None else version + 1}"
    merge_history(known_users(spark, history), new).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def daily_new_users(spark: SparkSession, base: str, days: list[str] | None = None,
                    target: str | None = None) -> DataFrame:
    """New users of each day, written as day partitions of the new-user table, after which the
    user history is extended with them.

    Without a history under ``target``, all days up to the last one asked for are computed at
    once. With one, only the ``days`` themselves and the history are read."""
    log = access_log(spark, base)
    target = target or run_dir(spark, "daily_new_users")
    if days is not None and last_version(spark, f"{target}/history") is not None:
        stored = run_new_users_by_day(spark, log, days, target)
    else:
        fresh = new_users(log if days is None else log.where(F.col("day") <= max(days)))
        write_partitioned(fresh.select("uid", "ip", "first_access", "url", "day"), f"{target}/new_users", ["day"], computed=days)
        stored = read_back(spark, f"{target}/new_users", NEW_USERS_SCHEMA)
        extend_history(spark, f"{target}/history", stored)
    if days is not None:
        stored = stored.where(F.col("day").isin(list(days)))
    return stored.select("day", "uid", "ip", "first_access", "url")


def run_new_users_by_day(spark: SparkSession, log: DataFrame, days: list[str], target: str) -> DataFrame:
    """The incremental form: days in order, each writing its new-user partition and then
    the history version that includes it. Returns all new-user partitions written."""
    for day in sorted(days):
        fresh = new_users_for_day(log, day, known_users(spark, f"{target}/history"))
        write_partitioned(fresh.select("uid", "ip", "first_access", "url", "day"), f"{target}/new_users", ["day"],
                          computed=[day])
        stored = read_back(spark, f"{target}/new_users", NEW_USERS_SCHEMA)
        extend_history(spark, f"{target}/history", stored.where(F.col("day") == day))
    return read_back(spark, f"{target}/new_users", NEW_USERS_SCHEMA)


USER_HISTORY_MERGE_SQL = """
SELECT uid, min(day) AS first_day FROM access_log WHERE uid IS NOT NULL GROUP BY uid
"""


def user_history_merge(spark: SparkSession, base: str, days: list[str] | None = None, target: str | None = None) -> DataFrame:
    """The known-user table (uid, first_day) after merging the users of ``days`` (default: all)
    into the one under ``target``, keyed by uid, keeping the earliest day. Only those days are
    read. Replaying days leaves the table unchanged."""
    log = access_log(spark, base, days).where(F.col("uid").isNotNull())
    return extend_history(spark, target or run_dir(spark, "user_history_merge"), log.select("uid", "day"))


# ---------------------------------------------------------------- teachers per subject

def subject_teacher(log: DataFrame) -> DataFrame:
    """(subject, teacher) from urls like ``http://subject.site/teacher``: subject is the
    third '/'-field up to its first '.', teacher the whole fourth field. Rows with a null
    url or an empty teacher are skipped."""
    parts = F.split(F.col("url"), "/", -1)
    return (log.where(F.col("url").isNotNull())
            .select(F.substring_index(F.get(parts, 2), ".", 1).alias("subject"), F.get(parts, 3).alias("teacher"))
            .where(F.col("teacher").isNotNull() & (F.col("teacher") != "")))


def teacher_counts(spark: SparkSession, base: str) -> DataFrame:
    return subject_teacher(access_log(spark, base).select("url")).groupBy("subject", "teacher").agg(
        F.count(F.lit(1)).alias("cnts"))


TOP_TEACHER_PER_SUBJECT_SQL = """
WITH parts AS (SELECT string_split(url, '/') AS p FROM access_log WHERE url IS NOT NULL),
st AS (SELECT split_part(p[3], '.', 1) AS subject, p[4] AS teacher FROM parts
       WHERE len(p) >= 4 AND p[4] <> ''),
c AS (SELECT subject, teacher, count(*) AS cnts FROM st GROUP BY subject, teacher)
SELECT subject, teacher, cnts, rk FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY subject ORDER BY cnts DESC, teacher) AS INTEGER) AS rk FROM c)
WHERE rk <= 1
"""


def top_n_per_group(df: DataFrame, group: str, order: list, n: int, rank_col: str = "rk") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered 1..n without gaps. The
    filter on row_number is planned as a per-group limit before the shuffle."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_teacher_per_subject(spark: SparkSession, base: str, n: int = 1) -> DataFrame:
    """The n most visited teachers of each subject, ties to the smaller teacher text."""
    counts = teacher_counts(spark, base)
    return top_n_per_group(counts, "subject", [F.desc("cnts"), F.asc("teacher")], n).select(
        "subject", "teacher", "cnts", F.col("rk").cast("int").alias("rk"))


def ranked_teachers_per_subject(spark: SparkSession, base: str) -> DataFrame:
    """Every teacher of a subject with its count, one list per subject, count descending
    then teacher ascending. The list size is the number of distinct teachers of the
    subject, not the number of hits."""
    counts = teacher_counts(spark, base)
    listed = counts.groupBy("subject").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("cnts")).alias("neg"), F.col("teacher")))).alias("l"))
    return listed.select("subject", F.transform("l", lambda s: F.struct(
        s["teacher"].alias("teacher"), (-s["neg"]).alias("cnts"))).alias("teachers"))


def teacher_counts_by_subject_folders(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Teacher counts written as one folder per subject, rows in each folder ordered by
    count descending then teacher. Returns the rows read back from the folders."""
    counts = teacher_counts(spark, base)
    target = target or run_dir(spark, "teacher_counts_by_subject_folders")
    write_per_key(counts, "subject", [F.desc("cnts"), F.asc("teacher")], target)
    back = read_back(spark, target, "teacher string, cnts bigint, subject string")
    # every hit has a subject; the folder of the empty one is read as null
    return back.select(F.coalesce("subject", F.lit("")).alias("subject"), "teacher", "cnts")


# ---------------------------------------------------------------- loading day files

LOG_COLUMNS_DDL = "ip STRING, uid STRING, access_time STRING, url STRING"


def load_access_log_days(spark: SparkSession, day_files: str, target: str, table: str | None = None,
                         day_pattern: str = r"([0-9]{4}-[0-9]{2}-[0-9]{2})") -> DataFrame:
    """Creates a day-partitioned access-log table (and an empty table with the same
    layout), loads the comma-separated files under ``day_files`` into the partitions named
    by the day in each file name, and lists the partitions with their row counts.

    The files are read in one job and inserted with dynamic partitioning, so every file
    lands in its own day partition without a job per day."""
    import uuid
    table = table or f"access_log_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {table} ({LOG_COLUMNS_DDL}, day STRING) USING parquet PARTITIONED BY (day) "
              f"LOCATION '{target}/{table}'")
    spark.sql(f"CREATE TABLE {table}_layout LIKE {table} LOCATION '{target}/{table}_layout'")
    files = (spark.read.schema("ip string, uid string, access_time string, url string")
             .option("sep", ",").option("header", "false").csv(day_files)
             .withColumn("day", F.regexp_extract(F.col("_metadata.file_name"), day_pattern, 1)))
    files.select("ip", "uid", "access_time", "url", "day").write.insertInto(table)
    listed = spark.sql(f"SHOW PARTITIONS {table}").select(
        F.regexp_extract("partition", r"^day=(.*)$", 1).alias("day"))
    counts = spark.table(table).groupBy("day").agg(F.count(F.lit(1)).alias("rows"))
    return listed.join(counts, "day", "left").select("day", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def clean_log_lines(lines: DataFrame, day_col: str = "day") -> DataFrame:
    """Raw comma-separated log lines (``value``) with their file's ``day``: keeps lines of
    exactly four fields ip, uid, access_time, url whose access_time has two space-separated
    parts, the first equal to the day, and whose ip is not empty."""
    f = F.split(F.col("value"), ",", -1)
    t = F.split(F.get(f, 2), " ", -1)
    kept = lines.where((F.size(f) == 4) & (F.size(t) == 2) & (F.get(t, 0) == F.col(day_col)) & (F.get(f, 0) != ""))
    return kept.select(F.get(f, 0).alias("ip"), F.get(f, 1).alias("uid"), F.get(f, 2).alias("access_time"),
                       F.get(f, 3).alias("url"), F.col(day_col).alias("day"))


def read_log_day_files(spark: SparkSession, path: str,
                       day_pattern: str = r"([0-9]{4}-[0-9]{2}-[0-9]{2})") -> DataFrame:
    """Lines of the log files under ``path`` with the day named in each file's name."""
    return (spark.read.option("lineSep", "\n").text(path)
            .withColumn("day", F.regexp_extract(F.col("_metadata.file_name"), day_pattern, 1)))
