import datetime

from pyspark.sql import functions as F

from tessera.plans import weblog_streams as ws
from tests.compare import assert_same_rows
from tests.streams import publish, split_table


def test_sliding_panes_equal_brute_force(spark):
    # Made-up hits: (url, pane, count) with a window of 5 panes of 4 seconds.
    panes = spark.createDataFrame([("a", 100, 2), ("a", 102, 1), ("a", 120, 1), ("b", 7, 3)], "url string, pane long, n long")
    got = {(r.window_start, r.url): r.cnts for r in ws.sliding_counts_from_panes(panes, "url", 5, 4).collect()}
    want = {}
    for url, pane, n in [("a", 100, 2), ("a", 102, 1), ("a", 120, 1), ("b", 7, 3)]:
        for start in range(pane - 4, pane + 1):
            key = (datetime.datetime.fromtimestamp(start * 4, datetime.timezone.utc).replace(tzinfo=None), url)
            want[key] = want.get(key, 0) + n
    got = {(k[0].replace(tzinfo=None) if k[0].tzinfo else k[0], k[1]): v for k, v in got.items()}
    assert got == want


def test_sliding_counts_shuffle_panes_once(spark):
    """Made-up hits around the place where blocks of window starts meet; one pane comes in two rows."""
    hits = [("a", 19_998, 2), ("a", 20_003, 1), ("a", 20_003, 4), (None, 40_000, 1)]
    out = ws.sliding_counts_from_panes(spark.createDataFrame(hits, "url string, pane long, n long"), "url", 5, 4)
    assert out._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    want = {}
    for url, pane, n in hits:
        for start in range(pane - 4, pane + 1):
            want[url, start * 4] = want.get((url, start * 4), 0) + n
    got = out.select("url", F.unix_seconds("window_start"), "cnts").collect()
    assert len(got) == len(want) and {(r[0], r[1]): r[2] for r in got} == want


def test_24h_windows_law(spark, small_base):
    out = ws.url_hits_24h_sliding(spark, small_base)
    total = out.agg(F.sum("cnts")).first()[0]
    counted = ws.hit_times(spark.read.parquet(f"{small_base}/access_log.parquet")).count()
    assert total == 21600 * counted
    assert out.where("window_end <> window_start + INTERVAL 86400 SECONDS").count() == 0


def test_keyed_state_survives_restart(spark, base, duck, tmp_path):
    work = str(tmp_path / "data")
    files = split_table(spark, base, "access_log", work, 3)
    target = str(tmp_path / "run")
    publish(files[:1], work, "access_log")
    ws.url_hits_keyed_state(spark, work, max_files=1, target=target)
    publish(files[1:], work, "access_log")
    assert_same_rows(ws.url_hits_keyed_state(spark, work, max_files=1, target=target), duck, ws.URL_HITS_KEYED_STATE_SQL)


def test_table_load_lists_each_day(spark, small_base, tmp_path):
    from tessera.plans import weblog
    import os
    log = spark.read.parquet(f"{small_base}/access_log.parquet")
    days = sorted(r.day for r in log.select("day").distinct().collect())
    src = tmp_path / "days"
    src.mkdir()
    for d in days[:3]:
        rows = log.where(F.col("day") == d).collect()
        with open(src / f"access_{d}.csv", "w", encoding="utf-8") as fh:
            for r in rows:
                fh.write(",".join("" if v is None else f'"{v}"' for v in (r.ip, r.uid, r.access_time, r.url)) + "\n")
    listed = weblog.load_access_log_days(spark, str(src), str(tmp_path / "warehouse"))
    got = {r.day: r.rows for r in listed.collect()}
    want = {d: log.where(F.col("day") == d).count() for d in days[:3]}
    assert got == want
    assert os.path.isdir(tmp_path / "warehouse")
