import os

from pyspark.sql import functions as F

from tessera.plans import reach
from tests.compare import assert_same_rows

SCHEMA = "ip string, uid string, access_time string, url string, day string"


def test_reach_matches_direct_counts(spark, base, duck):
    assert_same_rows(reach.visitor_reach_by_period(spark, base), duck, reach.VISITOR_REACH_BY_PERIOD_SQL)


def files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.startswith("part-")}


def test_new_days_leave_stored_ones_alone(spark, tmp_path):
    # made-up hits with gaps between the days, an invalid day, null URLs and IPs
    rows = [("a", "u", "", "x", "2026-03-01"), ("a", "u", "", "x", "2026-03-01"), ("b", "u", "", "x", "2026-03-03"), (None, "u", "", "x", "2026-03-03"),
            ("", "u", "", None, "2026-03-03"), ("c", "u", "", "x", "2026-02-30"), ("c", "u", "", "x", None), ("a", "u", "", "x", "2026-03-07"),
            ("c", "u", "", "x", "2026-03-07"), ("b", "u", "", "y", "2026-03-09")]
    store = str(tmp_path / "store")
    reach.store_days(spark.createDataFrame(rows[:7], SCHEMA), store)
    before = files(store)
    reach.store_days(spark.createDataFrame(rows, SCHEMA), store)
    assert before <= files(store)
    got = {(r["url"], r["last_day"], r["days"]): (r["pv"], r["visitors"]) for r in reach.reach(spark, store, [1, 3, 6]).collect()}
    days = [f"2026-03-0{i}" for i in range(1, 10)]
    want = {}
    for n in (1, 3, 6):
        for i, last in enumerate(days):
            for url in ("x", "y", None):
                inside = [r for r in rows if r[3] == url and r[4] in days[max(0, i - n + 1):i + 1]]
                if inside:
                    want[(url, last, n)] = (len(inside), len({r[0] for r in inside if r[0] is not None}))
    assert got == want
    reach.store_days(spark.createDataFrame([("z", "u", "", "x", "2026-03-01")], SCHEMA), store, again=["2026-03-01", "2026-03-09"])
    assert [tuple(r) for r in reach.reach(spark, store, [1]).where("last_day in ('2026-03-01', '2026-03-09')").collect()] == [("x", "2026-03-01", 1, 1, 1)]


def test_a_stored_day_takes_room_by_its_visitors(spark, tmp_path):
    # made-up hits: every page has a single visitor among many
    rows = [(f"ip{i}", "u", "", f"page{i}", "2026-03-01") for i in range(200)]
    store = str(tmp_path / "store")
    reach.store_days(spark.createDataFrame(rows, SCHEMA), store)
    longest = spark.read.parquet(f"{store}/visitors").select(F.max(F.length(F.to_json(F.struct("*"))))).first()[0]
    assert longest < 200
    assert {tuple(r)[2:] for r in reach.reach(spark, store, [2]).collect()} == {(2, 1, 1)}
