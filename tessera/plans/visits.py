"""What visitors do over time: how many new users come back, visits with their entry pages, and
hits that were loaded under the wrong day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.plans.weblog import ACCESS_TIME_PATTERN, access_log
from tessera.session import run_dir, table_path
from tessera.sources.tables import read_back, write_partitioned
from tessera.streaming.sinks import run_until_done
from tessera.streaming.sources import last_version, table_stream


def access_timestamp() -> Column:
    """``access_time`` as a time, NULL unless it is a real one written yyyy-MM-dd HH:mm:ss."""
    return F.when(F.col("access_time").rlike(ACCESS_TIME_PATTERN),
                  F.try_to_timestamp(F.col("access_time"), F.lit("yyyy-MM-dd HH:mm:ss")))


NEW_USER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT uid, day FROM access_log WHERE uid IS NOT NULL),
f AS (SELECT uid, min(day) AS first_day FROM a GROUP BY uid),
n AS (SELECT first_day, count(*) AS new_users FROM f GROUP BY first_day),
c AS (SELECT first_day, day, count(*) AS active_users FROM a JOIN f USING (uid) GROUP BY first_day, day)
SELECT n.first_day, d.day, n.new_users, coalesce(c.active_users, 0) AS active_users
FROM n JOIN (SELECT DISTINCT day FROM access_log) d ON d.day >= n.first_day
LEFT JOIN c ON c.first_day = n.first_day AND c.day = d.day
"""


def new_user_retention(spark: SparkSession, base: str) -> DataFrame:
    """For the users first seen on each day, how many are active on that and each later day.

    A user is reduced to the set of its days, so a busy one is as small as any other; the
    pairs of days come from a window over the distinct days alone."""
    log = access_log(spark, base).select("uid", "day").where(F.col("day").isNotNull())
    per_user = log.where(F.col("uid").isNotNull()).groupBy("uid").agg(F.collect_set("day").alias("days"))
    active = (per_user.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
              .groupBy("first_day", "day").agg(F.count(F.lit(1)).alias("active_users")))
    onwards = Window.orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    later = log.select("day").distinct().withColumn("later", F.collect_list("day").over(onwards))
    pairs = later.select(F.col("day").alias("first_day"), F.explode("later").alias("day"))
    new = F.max(F.when(F.col("day") == F.col("first_day"), F.col("active_users"))).over(Window.partitionBy("first_day"))
    return (pairs.join(active, ["first_day", "day"], "left").withColumn("new_users", new).where("new_users > 0")
            .select("first_day", "day", "new_users", F.coalesce("active_users", F.lit(0)).alias("active_users")))


USER_SESSIONS_SQL = """
WITH t AS (SELECT uid, url, access_time, try_strptime(access_time, '%Y-%m-%d %H:%M:%S') AS ts FROM access_log),
h AS (SELECT uid, url, ts FROM t WHERE uid IS NOT NULL AND ts IS NOT NULL
      AND regexp_full_match(access_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')),
g AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY uid ORDER BY ts) < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts FROM h),
s AS (SELECT *, sum(starts) OVER (PARTITION BY uid ORDER BY ts) AS n FROM g),
b AS (SELECT *, min(ts) OVER (PARTITION BY uid, n) AS session_start FROM s)
SELECT uid, session_start, max(ts) AS session_end, count(*) AS hits, count(DISTINCT url) AS urls,
       min(CASE WHEN ts = session_start THEN url END) AS entry_url
FROM b GROUP BY uid, session_start
"""


def sessions(hits: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Visits of each ``uid`` in (uid, ts, url): hits less than ``gap_seconds`` apart.

    Hits of a user on one page in one second are counted first, so what is ordered per user is
    bounded by the time span and the pages, not by the number of hits."""
    counted = hits.groupBy("uid", "ts", "url").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("uid").orderBy("ts")
    before = F.unix_seconds(F.lag("ts").over(order))
    starts = before.isNull() | (F.unix_seconds("ts") - before >= gap_seconds)
    begun = F.last(F.when(F.col("_starts"), F.col("ts")), ignorenulls=True)
    placed = (counted.withColumn("_starts", starts)
              .withColumn("session_start", begun.over(order.rangeBetween(Window.unboundedPreceding, Window.currentRow))))
    entry = F.min(F.struct("ts", F.col("url").isNull().alias("none"), "url"))
    return (placed.groupBy("uid", "session_start")
            .agg(F.max("ts").alias("session_end"), F.sum("n").alias("hits"), F.countDistinct("url").alias("urls"), entry.alias("e"))
            .select("uid", "session_start", "session_end", "hits", "urls", F.col("e.url").alias("entry_url")))


def user_sessions(spark: SparkSession, base: str, gap_seconds: int = 1800, target: str | None = None) -> DataFrame:
    """Each user's visits with their length, pages and entry page, written to a new folder. An
    existing ``target`` is left as it is, and the job fails."""
    hits = access_log(spark, base).select("uid", access_timestamp().alias("ts"), "url")
    target = target or run_dir(spark, "user_sessions")
    sessions(hits.where(F.col("uid").isNotNull() & F.col("ts").isNotNull()), gap_seconds).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


FINISHED_VISITS_STREAM_SQL = f"""
WITH v AS ({USER_SESSIONS_SQL})
SELECT * FROM v WHERE session_end + INTERVAL 30 MINUTE <= (SELECT max(session_end) FROM v) - INTERVAL 24 HOUR
"""


def finished_visits_stream(spark: SparkSession, base: str, gap_seconds: int = 1800, late_seconds: int = 86400,
                           max_files: int | None = None, target: str | None = None) -> DataFrame:
    """Each user's visits, put out once, when they are over: no hit for ``gap_seconds``, and none that
    can still arrive, since hits come at most ``late_seconds`` after newer ones.

    The open visits are the stream's state, merged as hits arrive in any order and dropped when they end,
    so it holds the users of the last day or so and not all that ever came. Visits still open when the input
    ends stay in the state; a later run with the same ``target`` goes on from there."""
    target = target or run_dir(spark, "finished_visits_stream")
    log = table_stream(spark, table_path(base, "access_log"), max_files)
    hits = log.select("uid", access_timestamp().alias("ts"), "url").where(F.col("uid").isNotNull() & F.col("ts").isNotNull())
    # Spark joins hits that are exactly the gap apart, which here start a new visit; times are whole seconds
    visit = F.session_window("ts", f"{gap_seconds * 1000 - 500} milliseconds")
    first = F.min(F.struct("ts", F.col("url").isNull().alias("none"), "url")).alias("first")
    visits = (hits.withWatermark("ts", f"{late_seconds} seconds").groupBy("uid", visit)
              .agg(first, F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("hits"), F.collect_set("url").alias("pages"))
              .select("uid", F.col("first.ts").alias("session_start"), "session_end", "hits",
                      F.size("pages").cast("bigint").alias("urls"), F.col("first.url").alias("entry_url")))
    run_until_done(visits.writeStream.outputMode("append").format("parquet").option("path", f"{target}/visits"), f"{target}/checkpoint")
    return spark.read.schema(visits.schema).parquet(f"{target}/visits")


HITS_SCHEMA = "ip string, uid string, access_time string, url string, loaded_day string, day string"


def refile_late_hits(spark: SparkSession, table: str) -> int:
    """Moves the hits of a table partitioned by ``day`` to the day of their access_time.

    The new contents of all days that lose or gain hits are first stored in the table's own folder
    ``_refiled`` and then replace those days. A run that stops between the two is finished by the next
    one, which puts the same contents in place. Days without a late hit are not touched. Returns the
    number of days that lost hits."""
    staged, finished = f"{table}/_refiled", f"{table}/_refiled_done"
    last = last_version(spark, staged)
    if last is not None and last != last_version(spark, finished):
        _replace_days(spark, table, last)
    own = F.when(access_timestamp().isNotNull(), F.substring("access_time", 1, 10)).otherwise(F.col("day"))
    rows = read_back(spark, table, HITS_SCHEMA).withColumn("own", own)
    moves = rows.where(~F.col("own").eqNullSafe(F.col("day"))).select("day", "own").distinct().collect()  # pairs of days
    if not moves:
        return 0
    touched = {d for move in moves for d in move}
    listed = F.coalesce(F.col("day").isin([d for d in touched if d is not None]), F.lit(False))
    listed = listed | F.col("day").isNull() if None in touched else listed
    new = (last or 0) + 1
    # a row without hits for each touched day, so that days which lose all of theirs are known
    marks = spark.createDataFrame([(d, True) for d in touched], "own string, mark boolean")
    (rows.where(listed).drop("day").withColumn("mark", F.lit(False)).unionByName(marks, allowMissingColumns=True)
     .withColumnRenamed("own", "day").write.mode("overwrite").parquet(f"{staged}/v={new}"))
    _replace_days(spark, table, new)
    return len({move["day"] for move in moves})


def _replace_days(spark: SparkSession, table: str, version: int) -> None:
    contents = spark.read.parquet(f"{table}/_refiled/v={version}")
    days = [r["day"] for r in contents.where("mark").select("day").collect()]
    write_partitioned(contents.where("not mark").drop("mark"), table, ["day"],
                      computed=["__HIVE_DEFAULT_PARTITION__" if d is None else d for d in days])
    spark.range(1).write.mode("overwrite").parquet(f"{table}/_refiled_done/v={version}")


def late_hits_refile(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The access log as a table by day, its late and early hits moved to the day they belong to.
    ``loaded_day`` is the day a hit was loaded under."""
    target = target or run_dir(spark, "late_hits_refile")
    write_partitioned(access_log(spark, base).select("ip", "uid", "access_time", "url", F.col("day").alias("loaded_day"), "day"),
                      target, ["day"])
    refile_late_hits(spark, target)
    return read_back(spark, target, HITS_SCHEMA).select("ip", "uid", "access_time", "url", "day", "loaded_day")
