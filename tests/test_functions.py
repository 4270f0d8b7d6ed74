"""Edge cases of the parsing rules, on small made-up rows."""

from pyspark.sql import functions as F

from tessera.functions.text import text_lines
from tessera.operators import cells as C
from tessera.sources.topics import with_order_fields, with_reading_fields

RECORD = "topic string, partition int, offset long, value binary, timestamp timestamp"


def _records(spark, values):
    return spark.createDataFrame([("t", 0, i, bytearray(v.encode("utf-8")), None) for i, v in enumerate(values)], RECORD)


def test_order_lines(spark):
    # Made-up order lines: valid, two decimals, a word amount, a minus sign, too few fields,
    # a doubled inner space, trailing spaces, an empty line.
    lines = ["b1 1.2.3.4 书籍 x 12.50", "b2 1.2.3.4 c i -3", "b3 1.2.3.4 c i abc", "b4 1.2.3.4 c i -",
             "b5 1.2.3.4 c i", "b6  1.2.3.4 c 5", "b7 1.2.3.4 c i 7   ", "", "b8 1.2.3.4 c i 1.234"]
    rows = with_order_fields(_records(spark, lines)).orderBy("offset").collect()
    assert [r.is_order for r in rows] == [True, True, False, False, False, True, True, False, False]
    assert str(rows[0].amount) == "12.50" and rows[0].category == "书籍"
    assert rows[5].ip == "" and rows[5].category == "1.2.3.4" and str(rows[5].amount) == "5.00"


def test_reading_values(spark):
    # Made-up device messages covering the dirty shapes of the topic.
    values = ['{"v":"12.5","orgId":"o","devId":"d","equipmentId":"e","t":"1"}',
              '{ "t": 1, "equipmentId": "e", "devId": "d", "orgId": "o", "v": 7, "x": "long" }',
              '{"v":"NaN","orgId":"o","devId":"d","equipmentId":"e","t":"1"}',
              '{"v":"","orgId":"o","devId":"d","equipmentId":"e","t":"1"}',
              '{"v":"1","orgId":"","devId":"d","equipmentId":"e","t":"1"}',
              '{"v":"1","devId":"d","equipmentId":"e","t":"1"}',
              '{"v":"1","orgId":"o","devId":"d","equipmentId":"e","t":',
              '[{"v":"1","orgId":"o","devId":"d","equipmentId":"e","t":"1"}]',
              'plain text', '{"v":"-2.25","orgId":"o","devId":"d","equipmentId":"e","t":"2026-03-01 10:00:00"}']
    rows = with_reading_fields(_records(spark, values)).orderBy("offset").collect()
    assert [r.good for r in rows] == [True, True, False, False, False, False, False, False, False, True]
    assert rows[1].v == 7.0 and rows[1].t == "1" and rows[9].v == -2.25


def test_access_time_validation(spark, tmp_path):
    from tessera.plans import weblog
    # Made-up log rows: good, late, impossible date, T separator, date only, missing ip.
    rows = [("1.1.1.1", "u", "2026-03-01 10:00:00", "http://a.b/c", "2026-03-01"),
            ("1.1.1.1", "u", "2026-03-01 23:59:59", "http://a.b/c", "2026-03-02"),
            ("1.1.1.1", "u", "2026-02-30 10:00:00", "http://a.b/c", "2026-02-30"),
            ("1.1.1.1", "u", "2026-03-01T10:00:00", "http://a.b/c", "2026-03-01"),
            ("1.1.1.1", "u", "2026-03-01", "http://a.b/c", "2026-03-01"),
            ("", "u", "2026-03-01 10:00:00", "http://a.b/c", "2026-03-01")]
    base = tmp_path / "t"
    spark.createDataFrame(rows, "ip string, uid string, access_time string, url string, day string").write.parquet(
        str(base / "access_log.parquet"))
    kept = weblog.access_log_cleaning(spark, str(base), target=str(tmp_path / "out")).collect()
    assert [r.access_time for r in kept] == ["2026-03-01 10:00:00"]
    reasons = sorted(r.reason for r in weblog.quarantined_rows(spark, str(tmp_path / "out")).collect())
    assert reasons == sorted(["access_time not on partition day", "bad access_time", "bad access_time",
                              "bad access_time", "missing ip"])


def test_lines_keep_trailing_empty_line(spark):
    df = spark.createDataFrame([("a\n\nb\n",)], "text string")
    assert df.select(text_lines(F.col("text"))).first()[0] == ["a", "", "b", ""]


def test_cell_integers(spark):
    df = spark.createDataFrame([(" 42",), ("42 ",), ("unknown",), ("4.2",), ("-7",), ("",)], "value string")
    assert [r[0] for r in df.select(C.as_int(F.col("value"))).collect()] == [42, 42, None, None, -7, None]


def test_puts_keep_family_limits(spark):
    schema = "row_key string, family string, qualifier string, version long, value string"
    store = spark.createDataFrame([("r", "f3", "visits", v, str(v)) for v in (1, 2)] +
                                  [("r", "f1", "id", v, str(v)) for v in (1, 2, 3)], schema)
    puts = spark.createDataFrame([("r", "f3", "visits", 5, "a"), ("r", "f3", "visits", 5, "b"),
                                  ("r", "f1", "id", 2, "new"), ("n", "f2", "name", 1, "x")], schema)
    out = {(r.family, r.version): r.value for r in C.apply_puts(store, puts, {"f1": 3, "f2": 3, "f3": 1}).collect()}
    assert out == {("f3", 5): "b", ("f1", 3): "3", ("f1", 2): "new", ("f1", 1): "1", ("f2", 1): "x"}


def test_raw_log_lines(spark):
    from tessera.plans import weblog
    # Made-up raw log lines: good, five fields, T separator, other day, empty ip, date only.
    lines = spark.createDataFrame([("1.1.1.1,u,2026-03-01 10:00:00,http://a.b/c",), ("1.1.1.1,u,2026-03-01 10:00:00,x,y",),
                                   ("1.1.1.1,u,2026-03-01T10:00:00,x",), ("1.1.1.1,u,2026-03-02 10:00:00,x",),
                                   (",u,2026-03-01 10:00:00,x",), ("1.1.1.1,u,2026-03-01,x",)], "value string")
    got = weblog.clean_log_lines(lines.withColumn("day", F.lit("2026-03-01"))).collect()
    assert [(r.ip, r.url) for r in got] == [("1.1.1.1", "http://a.b/c")]
