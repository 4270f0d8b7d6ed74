from pyspark.sql import functions as F

from tessera.plans import weblog
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark


def test_pv_uv_by_day_url_matches_sql(spark, base, duck):
    assert_same_rows(weblog.pv_uv_by_day_url(spark, base), duck, weblog.PV_UV_BY_DAY_URL_SQL)


def test_pv_uv_rerun_of_one_day_replaces_only_that_day(spark, base, tmp_path):
    target = str(tmp_path / "pvuv")
    all_days = weblog.pv_uv_by_day_url(spark, base, target=target)
    before = rows_of_spark(all_days)
    one = weblog.pv_uv_by_day_url(spark, base, days=["2026-03-02"], target=target)
    assert {r.day for r in one.collect()} == {"2026-03-02"}
    after = rows_of_spark(spark.read.schema("url string, pv bigint, uv bigint, day string").parquet(target)
                          .select("day", "url", "pv", "uv"))
    assert before == after


def test_pv_uv_laws(spark, base):
    df = weblog.pv_uv_by_day_url(spark, base)
    assert df.where("uv > pv").count() == 0
    assert df.agg(F.sum("pv")).first()[0] == spark.read.parquet(f"{base}/access_log.parquet").count()


def test_pv_uv_approximate_within_five_percent(spark, base, duck):
    approx = {(r.day, r.url): (r.pv, r.uv) for r in weblog.pv_uv_approximate(spark, base).collect()}
    for day, url, pv, uv in duck.execute(weblog.PV_UV_BY_DAY_URL_SQL).fetchall():
        got_pv, got_uv = approx[(day, url)]
        assert got_pv == pv and got_uv <= pv
        assert abs(got_uv - uv) <= 0.05 * uv


def test_url_day_summary_matches_sql(spark, base, duck):
    assert_same_rows(weblog.url_day_summary(spark, base), duck, weblog.URL_DAY_SUMMARY_SQL)


def test_hits_per_ip_skewed_matches_sql(spark, base, duck):
    assert_same_rows(weblog.hits_per_ip_skewed(spark, base), duck, weblog.HITS_PER_IP_SKEWED_SQL)


def test_daily_active_users_matches_sql(spark, base, duck):
    assert_same_rows(weblog.daily_active_users(spark, base), duck, weblog.DAILY_ACTIVE_USERS_SQL)


def test_daily_new_users_matches_sql_and_day_by_day(spark, base, duck, tmp_path):
    all_at_once = weblog.daily_new_users(spark, base)
    assert_same_rows(all_at_once, duck, weblog.DAILY_NEW_USERS_SQL)
    log = weblog.access_log(spark, base)
    days = sorted(r.day for r in log.select("day").distinct().collect())[:6]
    stepwise = weblog.run_new_users_by_day(spark, log.where(F.col("day").isin(days)), days, str(tmp_path / "nu"))
    expected = all_at_once.where(F.col("day").isin(days))
    assert rows_of_spark(stepwise.select("day", "uid", "ip", "first_access", "url")) == rows_of_spark(expected)


def test_new_users_of_later_days_go_on_from_the_history(spark, small_base, tmp_path):
    days = sorted(r.day for r in weblog.access_log(spark, small_base).select("day").distinct().collect())
    target = str(tmp_path / "nu")
    weblog.daily_new_users(spark, small_base, days[:3], target)
    later = weblog.daily_new_users(spark, small_base, days[3:5], target)
    want = weblog.daily_new_users(spark, small_base).where(F.col("day").isin(days[3:5]))
    assert rows_of_spark(later) == rows_of_spark(want)


def test_user_history_matches_sql(spark, base, duck, tmp_path):
    assert_same_rows(weblog.user_history_merge(spark, base), duck, weblog.USER_HISTORY_MERGE_SQL)
    days = sorted(r.day for r in weblog.access_log(spark, base).select("day").distinct().collect())
    for part in (days[5:], days[:5], days[3:9]):  # out of order, and some twice
        merged = weblog.user_history_merge(spark, base, part, str(tmp_path / "history"))
    assert_same_rows(merged, duck, weblog.USER_HISTORY_MERGE_SQL)


def test_top_teacher_matches_sql(spark, base, duck):
    assert_same_rows(weblog.top_teacher_per_subject(spark, base), duck, weblog.TOP_TEACHER_PER_SUBJECT_SQL)


def test_ranked_teachers_are_complete_and_ordered(spark, base):
    ranked = weblog.ranked_teachers_per_subject(spark, base).collect()
    counts = {(r.subject, r.teacher): r.cnts for r in weblog.teacher_counts(spark, base).collect()}
    flat = {(r.subject, t.teacher): t.cnts for r in ranked for t in r.teachers}
    assert flat == counts
    for r in ranked:
        keys = [(-t.cnts, t.teacher) for t in r.teachers]
        assert keys == sorted(keys)


def test_teacher_folders_hold_only_their_subject(spark, base, tmp_path):
    target = str(tmp_path / "folders")
    back = weblog.teacher_counts_by_subject_folders(spark, base, target=target)
    assert rows_of_spark(back) == rows_of_spark(weblog.teacher_counts(spark, base).select("subject", "teacher", "cnts"))


def test_access_log_cleaning_partitions_input(spark, base, tmp_path):
    target = str(tmp_path / "clean")
    kept = weblog.access_log_cleaning(spark, base, target=target)
    rejected = weblog.quarantined_rows(spark, target)
    total = spark.read.parquet(f"{base}/access_log.parquet").count()
    assert kept.count() + rejected.count() == total
    assert kept.where("substring(access_time, 1, 10) <> day").count() == 0
    assert rejected.where("reason IS NULL").count() == 0


def test_overlapping_rules_are_rejected(spark):
    from tessera.operators.ranges import assert_disjoint
    import pytest
    rules = spark.createDataFrame([(0, 100), (50, 60)], "ip_lo long, ip_hi long")
    with pytest.raises(ValueError):
        assert_disjoint(rules, "ip_lo", "ip_hi")
    assert_disjoint(spark.createDataFrame([(0, 100), (101, 300000)], "ip_lo long, ip_hi long"), "ip_lo", "ip_hi")


def test_ip_label_paths_agree(spark, base):
    from tessera.operators.ranges import with_ip_label
    log = spark.read.parquet(f"{base}/access_log.parquet").select("ip", "uid")
    rules = spark.read.parquet(f"{base}/ip_rules.parquet")
    broadcast_path = with_ip_label(spark, log, rules)
    shuffle_path = with_ip_label(spark, log, rules, broadcast_max_rows=0)
    assert rows_of_spark(broadcast_path) == rows_of_spark(shuffle_path)
