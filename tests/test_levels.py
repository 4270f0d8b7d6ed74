import random

from tessera.operators.levels import LeveledMinimum
from tessera.plans import user_levels, visits
from tests.compare import assert_same_rows

SCHEMA = "uid string, first_day string"


def stored(history):
    return {r["uid"]: r["first_day"] for r in history.table().collect()}


def test_levels_equal_the_full_table(spark, tmp_path):
    rng, want = random.Random(5), {}
    history = LeveledMinimum(spark, str(tmp_path / "h"), SCHEMA, fanout=2)
    assert stored(history) == {}
    days = [f"2026-03-{d:02d}" for d in range(1, 8)]
    rng.shuffle(days)
    for day in days:
        users = [f"u{rng.randrange(12)}" for _ in range(6)]
        for user in users:
            want[user] = min(day, want.get(user, day))
        history.add(spark.createDataFrame([(u, day) for u in users] + [(None, day), ("u1", None)], SCHEMA))
        assert stored(history) == want
    assert sorted(history.runs()) == [(0, 3), (4, 5), (6, 6)]
    assert [r["first_day"] for r in history.lookup(["u1", "nobody"]).collect()] == [want["u1"]] * ("u1" in want)


def test_a_step_writes_only_what_is_new(spark, tmp_path):
    history = LeveledMinimum(spark, str(tmp_path / "h"), SCHEMA)
    history.add(spark.createDataFrame([("a", "2026-03-02"), ("b", "2026-03-02")], SCHEMA))
    again = spark.createDataFrame([("a", "2026-03-03"), ("b", "2026-03-01"), ("c", "2026-03-03")], SCHEMA)
    history.add(again)
    assert {tuple(r) for r in spark.read.parquet(history.runs()[1, 1]).collect()} == {("b", "2026-03-01"), ("c", "2026-03-03")}
    history.add(again)
    assert spark.read.parquet(history.runs()[2, 2]).count() == 0


def test_a_merge_that_was_cut_short_is_made_up_for(spark, tmp_path, monkeypatch):
    history = LeveledMinimum(spark, str(tmp_path / "h"), SCHEMA, fanout=2)
    rows = [spark.createDataFrame([(u, "2026-03-01")], SCHEMA) for u in "abcd"]
    with monkeypatch.context() as stopped:
        stopped.setattr(history, "_merge_full_levels", lambda: None)
        for r in rows[:3]:
            history.add(r)
    (tmp_path / "h" / "000000000-000000001-cutshort").mkdir()  # a folder without its end mark
    assert len(history.runs()) == 3
    history.add(rows[3])
    assert list(history.runs()) == [(0, 3)]
    assert set(stored(history)) == set("abcd")


def test_user_history(spark, base, duck):
    assert_same_rows(user_levels.user_history_levels(spark, base, recent=3, fanout=2), duck, user_levels.USER_HISTORY_LEVELS_SQL)


def test_finished_visits(spark, base, duck):
    assert_same_rows(visits.finished_visits_stream(spark, base), duck, visits.FINISHED_VISITS_STREAM_SQL)


def test_visits_go_on_in_later_runs(spark, tmp_path):
    log, out = tmp_path / "access_log.parquet", str(tmp_path / "out")
    schema = "ip string, uid string, access_time string, url string, day string"

    def run(*hits):
        rows = [("1.1.1.1", uid, f"2026-03-01 {time}", url, "2026-03-01") for uid, time, url in hits]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(log))
        found = visits.finished_visits_stream(spark, str(tmp_path), late_seconds=0, target=out)
        return sorted((r["uid"], r["session_start"].strftime("%H:%M"), r["hits"], r["urls"], r["entry_url"]) for r in found.collect())

    assert run(("a", "10:00:00", "x"), ("a", "10:29:59", "y")) == []
    assert run(("a", "10:40:00", "y"), ("b", "10:45:00", None)) == []
    # b's next hit comes exactly half an hour later and starts a new visit
    assert run(("b", "11:15:00", "z")) == [("a", "10:00", 3, 2, "x"), ("b", "10:45", 1, 0, None)]
    assert run(("c", "12:00:00", "z")) == [("a", "10:00", 3, 2, "x"), ("b", "10:45", 1, 0, None), ("b", "11:15", 1, 1, "z")]
