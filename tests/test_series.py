import random
import statistics

from pyspark.sql import functions as F

from tessera.plans import line_load, sensors, store
from tests.compare import assert_same_rows


def test_row_history(spark, base, duck):
    assert_same_rows(store.cells_row_history(spark, base), duck, store.CELLS_ROW_HISTORY_SQL)


def test_row_history_keeps_stored_nulls(spark):
    cells = spark.createDataFrame([("r", "f", "a", 1, "x"), ("r", "f", "a", 3, None), ("r", "f", "b", 2, "y"), ("r", "f", "b", 2, "y"),
                                   ("r", "f", "other", 9, "z")], "row_key string, family string, qualifier string, version long, value string")
    got = {tuple(r) for r in store.row_history(cells, {"f:a": "a", "f:b": "b"}).collect()}
    assert got == {("r", 1, 2, "x", None), ("r", 2, 3, "x", "y"), ("r", 3, None, None, "y")}


def test_peak_calls(spark, base, duck):
    assert_same_rows(line_load.peak_concurrent_calls(spark, base), duck, line_load.PEAK_CONCURRENT_CALLS_SQL)


def test_peaks_equal_a_count_of_every_second(spark):
    rng = random.Random(3)
    for _ in range(3):
        spans = [(s, s + rng.choice([1, 4, 10, 35])) for s in (rng.randrange(100) for _ in range(12))] + [(200, 230), (240, 250)]
        want = {}
        for at in range(300):
            load = sum(s <= at < e for s, e in spans)
            if load > want.get(at // 10 * 10, (0, 0))[0]:
                want[at // 10 * 10] = (load, at)
        got = line_load.peak_loads(spark.createDataFrame(spans, "start long, end long"), 10).collect()
        assert {r["period"]: (r["peak"], r["peak_at"]) for r in got} == want and len(got) == len(want)


def test_outliers(spark, base, duck):
    assert_same_rows(sensors.reading_outliers(spark, base), duck, sensors.READING_OUTLIERS_SQL)


def test_medians_of_groups_of_any_size(spark):
    rng = random.Random(4)
    groups = {"one": [2.5], "even": [4.0, 1.0], "same": [7.0] * 9, "large": [rng.random() for _ in range(5000)], None: [1.0, 2.0, 9.0]}
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k string, v double")
    got = sensors.exact_medians(rows.repartition(5, F.rand(1)), "k", "v").collect()
    assert {r["k"]: r["median"] for r in got} == {k: statistics.median(v) for k, v in groups.items()}


def test_hourly_series(spark, base, duck):
    assert_same_rows(sensors.equipment_hourly_series(spark, base), duck, sensors.EQUIPMENT_HOURLY_SERIES_SQL)
