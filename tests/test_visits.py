import contextlib

from pyspark.sql import functions as F

from tessera.plans import visits
from tests.compare import assert_same_rows, rows_of_spark


def test_retention_and_sessions_match_sql(spark, base, duck):
    assert_same_rows(visits.new_user_retention(spark, base), duck, visits.NEW_USER_RETENTION_SQL)
    assert_same_rows(visits.user_sessions(spark, base), duck, visits.USER_SESSIONS_SQL)


def test_late_hits_lie_in_their_own_day_and_stay_there(spark, base, tmp_path):
    target = str(tmp_path / "log")
    log = spark.read.parquet(f"{base}/access_log.parquet")
    own = F.when(visits.access_timestamp().isNotNull(), F.substring("access_time", 1, 10)).otherwise(F.col("day"))
    want = rows_of_spark(log.select("ip", "uid", "access_time", "url", own.alias("d"), "day"))
    assert rows_of_spark(visits.late_hits_refile(spark, base, target)) == want
    assert visits.refile_late_hits(spark, target) == 0


def test_late_hits_of_small_days(spark, tmp_path):
    # Made-up hits: day 1 loses its only one to a day that exists, one goes to a new day, one has no day.
    rows = [("a", "u", "2026-03-02 00:00:00", "x", "2026-03-01", "2026-03-01"), ("b", "u", "2026-03-02 00:00:01", "x", "2026-03-02", "2026-03-02"),
            ("c", "u", "2026-03-09 00:00:00", None, "2026-03-02", "2026-03-02"), ("d", None, "2026-03-02 00:00:02", "x", None, None),
            ("e", "u", "2026-02-30 00:00:00", "x", "2026-03-02", "2026-03-02"), ("f", "u", None, "x", None, None)]
    table = str(tmp_path / "log")
    spark.createDataFrame(rows, visits.HITS_SCHEMA).write.partitionBy("day").parquet(table)
    visits.refile_late_hits(spark, table)
    found = spark.read.schema(visits.HITS_SCHEMA).parquet(table).select("ip", "day").collect()
    assert sorted(map(tuple, found)) == [("a", "2026-03-02"), ("b", "2026-03-02"), ("c", "2026-03-09"), ("d", "2026-03-02"),
                                         ("e", "2026-03-02"), ("f", None)]


def test_an_interrupted_refile_is_finished_by_the_next(spark, tmp_path, monkeypatch):
    # made-up hits, the second one late
    rows = [("a", "u", "2026-03-01 00:00:00", "x", "2026-03-01", "2026-03-01"), ("b", "u", "2026-03-01 00:00:01", "x", "2026-03-02", "2026-03-02"),
            ("c", "u", "2026-03-01 00:00:01", "x", "2026-03-01", "2026-03-01")]
    for n, stop in enumerate(["before", "after"]):
        table = str(tmp_path / f"log{n}")
        spark.createDataFrame(rows, visits.HITS_SCHEMA).write.partitionBy("day").parquet(table)
        write = visits.write_partitioned

        def stopped(*args, write=write, stop=stop, **named):
            if stop == "after":
                write(*args, **named)
            raise RuntimeError("the job stops here")

        monkeypatch.setattr(visits, "write_partitioned", stopped)
        with contextlib.suppress(RuntimeError):
            visits.refile_late_hits(spark, table)
        monkeypatch.setattr(visits, "write_partitioned", write)
        visits.refile_late_hits(spark, table)
        found = spark.read.schema(visits.HITS_SCHEMA).parquet(table).select("ip", "day").collect()
        assert sorted(map(tuple, found)) == [("a", "2026-03-01"), ("b", "2026-03-01"), ("c", "2026-03-01")]
